"""Model inputs and classifiers on Spark MLlib, from one shared role spec of the feature columns.

Every feature column has a role: a number, a category, a code list (comma-separated codes), free
text or a grade. A model's pipeline is built from the roles of the columns it may use:

* numbers: taken as logarithms, with NULL and NaN as 0 and a missing-value flag;
* grades: one indicator per grade, so that a physician's opinion weighs as much as all codes together;
* categories and code lists: hashed together with their column's name, scaled to unit length;
* free text: its words hashed in the same way.

Nothing is fitted but the label order and the classifier. No code is dropped however rare it is, and
the width of the vectors does not depend on how many codes or texts there are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, Normalizer, SQLTransformer, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUMBER, CATEGORY, CODE_LIST, TEXT, GRADE = "number", "category", "code_list", "text", "grade"

# Role of every feature column of the claim feature rows.
FEATURE_ROLES = {
    "age": NUMBER, "yoyang_ilsu": NUMBER, "sangbyeong_nunique": NUMBER, "ipwon_biyul": NUMBER,
    "suga_cd_count": NUMBER, "exam_cd_count": NUMBER,
    "sex": CATEGORY, "jaehaebalsaeng_hyeongtae_fg_cd": CATEGORY, "code_nm": CATEGORY, "geunroja_fg": CATEGORY,
    "jongsaja_jiwi_cd": CATEGORY, "gy_hyeongtae_cd": CATEGORY, "jikjong_cd": CATEGORY,
    "gyotongsago_yn": CATEGORY, "janghae_grade": GRADE, "janghae_grade_old": CATEGORY,
    "sanghae_buwi_cd": CODE_LIST, "sangbyeong_cd": CODE_LIST, "sangse_sangbyeong_nm": TEXT,
    "sangbyeong_cd_major": CODE_LIST, "sangbyeong_cd_middle": CODE_LIST, "sangbyeong_cd_small": CODE_LIST,
    "main_sanghae_buwi_cd": CODE_LIST, "main_sangbyeong_cd": CODE_LIST, "main_sangse_sangbyeong_nm": TEXT,
    "main_sangbyeong_cd_major": CODE_LIST, "main_sangbyeong_cd_middle": CODE_LIST,
    "main_sangbyeong_cd_small": CODE_LIST, "suga_cd": CODE_LIST, "exam_cd": CODE_LIST, "bojogi_cd": CODE_LIST,
    "jaehae_wonin": TEXT, "juchiui_sogyeon": TEXT,
}

GRADES = [f"{g:02d}" for g in range(15)]
# Widths of the hashed vectors. Codes that share a place are told apart by the others of their row.
CODE_BUCKETS = 1 << 13
TEXT_BUCKETS = 1 << 12


@dataclass(frozen=True)
class ModelSpec:
    """What one model learns: its feature columns, its label column and the classifier settings."""

    name: str
    features: tuple[str, ...]
    label: str
    max_iter: int = 100
    reg_param: float = 0.01


def encoding_stages(columns: list[str]) -> list:
    """The MLlib stages that turn ``columns`` into the vector ``features``."""
    of = lambda role: [c for c in columns if FEATURE_ROLES[c] == role]
    parts = {}
    for c in of(NUMBER):
        parts[f"__num_{c}"] = f"ln(1 + greatest(coalesce(nanvl(CAST(`{c}` AS DOUBLE), 0D), 0D), 0D)) / 5"
        parts[f"__nul_{c}"] = f"CAST(`{c}` IS NULL OR isnan(CAST(`{c}` AS DOUBLE)) AS DOUBLE)"
    for c in of(GRADE):
        parts |= {f"__{c}_{g}": f"CAST(`{c}` <=> '{g}' AS DOUBLE)" for g in GRADES}

    def tokens(names: list[str], separator: str) -> str:
        items = [f"transform(filter(split(lower(CAST(`{c}` AS STRING)), '{separator}'), x -> x <> ''), x -> concat('{c}=', x))" for c in names]
        return f"concat({', '.join(f'coalesce({i}, array())' for i in items)})" if items else "CAST(array() AS ARRAY<STRING>)"

    single = [f"concat('{c}=', coalesce(CAST(`{c}` AS STRING), '<null>'))" for c in of(CATEGORY)]
    codes = f"concat(array({', '.join(single)}), {tokens(of(CODE_LIST), ' *, *')})" if single else tokens(of(CODE_LIST), " *, *")
    scalars = ", ".join(f"{sql} AS `{name}`" for name, sql in parts.items())
    words = tokens(of(TEXT), "[ ,]+")
    stages: list = [SQLTransformer(statement=f"SELECT *, {scalars}, {codes} AS `__codes`, {words} AS `__words` FROM __THIS__")]
    for name, width in (("codes", CODE_BUCKETS), ("words", TEXT_BUCKETS)):
        stages.append(HashingTF(inputCol=f"__{name}", outputCol=f"__{name}_found", numFeatures=width, binary=True))
        stages.append(Normalizer(inputCol=f"__{name}_found", outputCol=f"__{name}_unit"))
    return [*stages, VectorAssembler(inputCols=[*parts, "__codes_unit", "__words_unit"], outputCol="features")]


def encoder(columns: list[str]) -> Pipeline:
    """A pipeline that only encodes: its output column ``features`` is the model input vector."""
    return Pipeline(stages=encoding_stages(columns))


def classifier(spec: ModelSpec) -> Pipeline:
    """Encoding, label indexing (labels in ascending order) and multinomial logistic regression.

    The encoding sets how much each column weighs, so the classifier must not standardise it away.
    """
    label_index = StringIndexer(inputCol=spec.label, outputCol="__label", stringOrderType="alphabetAsc")
    model = LogisticRegression(featuresCol="features", labelCol="__label", family="auto",
                               maxIter=spec.max_iter, regParam=spec.reg_param, standardization=False)
    return Pipeline(stages=[*encoding_stages(list(spec.features)), label_index, model])


def labels_of(model: PipelineModel) -> list[str]:
    """The training labels of a fitted classifier, in the order of its probability vector."""
    for stage in model.stages:
        if isinstance(stage, StringIndexerModel):
            return list(stage.labelsArray[0])
    raise ValueError("the pipeline has no label indexer")


def score(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``predicted`` (a label), its ``probability`` and every class's
    probability as a map from label to probability."""
    names = labels_of(model)
    to_label = IndexToString(inputCol="prediction", outputCol="__predicted", labels=names)
    scored = to_label.transform(model.transform(rows))
    probs = vector_to_array("probability")
    label_array = F.array(*[F.lit(n) for n in names])
    return scored.select(
        *keep,
        F.col("__predicted").alias("predicted"),
        F.get(probs, F.col("prediction").cast("int")).alias("probability"),
        F.map_from_arrays(label_array, probs).alias("probabilities"),
    )
