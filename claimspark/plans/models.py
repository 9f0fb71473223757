"""Training, evaluating and applying the gate and part classifiers.

The gate model predicts whether a claim ends in a disability grade at all (``Y``/``N``); the
spine, arm and leg models predict the part grade. Each model trains on its training set with a
seeded hold-out of about a fifth of the claims (chosen by a hash of the claim number, so no
claim is on both sides), is saved with its label order below the shared folder, and is loaded
back from there for scoring. The alarm job's part models learn from the length of care alone, since
alarm rows have no physician opinion.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark import schemas
from claimspark.functions.grades import demote_low_margin
from claimspark.operators import models as ml
from claimspark.operators.sampling import uniform_hash
from claimspark.plans import features, training
from claimspark.settings import new_workspace
from claimspark.sources.store import path_exists
from claimspark.sources.tables import ClaimTables

KEY = schemas.KEY
HOLDOUT_SHARE = 0.2
DEFAULT_SEED = 42
MODEL_NAMES = {"gate": None, "spine": "8", "arm": "9", "leg": "10"}
# L2 strength of the logistic regressions, chosen on a validation part of the training side.
GATE_REG_PARAM = 0.01
PART_REG_PARAM = 0.002
# What the alarm job's part models learn from. Without an opinion, the length of care is what tells severe
# grades from light ones; the codes of so few graded claims would only drown it.
ALARM_PART_FEATURES = ("yoyang_ilsu",)
ALARM_REG_PARAM = 0.0005


def gate_spec() -> ml.ModelSpec:
    columns = [c for c in schemas.gate_feature_columns() if c != KEY]
    return ml.ModelSpec("gate", tuple(columns), schemas.GATE_LABEL, reg_param=GATE_REG_PARAM)


def part_spec(part: str, alarm: bool = False) -> ml.ModelSpec:
    name, label = schemas.PART_NAMES[part], schemas.part_label(part)
    if alarm:
        return ml.ModelSpec(f"{name}_alarm", ALARM_PART_FEATURES, label, reg_param=ALARM_REG_PARAM)
    columns = [c for c in schemas.part_feature_columns(part) if c != KEY]
    return ml.ModelSpec(name, tuple(columns), label, reg_param=PART_REG_PARAM)


def is_held_out(seed: int = DEFAULT_SEED, share: float = HOLDOUT_SHARE):
    """The seeded claim-level hold-out rule: a claim is held out when its hash is below ``share``."""
    return uniform_hash(seed, [KEY]) < F.lit(share)


def split(rows: DataFrame, seed: int = DEFAULT_SEED) -> tuple[DataFrame, DataFrame]:
    flagged = rows.withColumn("__held_out", is_held_out(seed))
    return (flagged.where(~F.col("__held_out")).drop("__held_out"),
            flagged.where(F.col("__held_out")).drop("__held_out"))


def fit_and_save(spec: ml.ModelSpec, rows: DataFrame, path: str, seed: int = DEFAULT_SEED) -> PipelineModel:
    """Fit on the training side of the split, save to ``path`` and return the reloaded model.

    Every step of the fit gathers a whole set of coefficients from each partition, so there is one per core.
    """
    train, _ = split(rows, seed)
    fitted = ml.classifier(spec).fit(train.coalesce(rows.sparkSession.sparkContext.defaultParallelism))
    fitted.write().save(path)
    return fitted


def held_out_predictions(model: PipelineModel, spec: ml.ModelSpec, rows: DataFrame,
                         seed: int = DEFAULT_SEED) -> DataFrame:
    _, test = split(rows, seed)
    scored = ml.score(model, test, [KEY, F.col(spec.label).alias("label")])
    return scored.select(KEY, "label", "predicted", "probability")


class ModelRun:
    """The models of one cutoff, saved below ``root``.

    A model that the folder holds is loaded and nothing is fitted; a missing one is fitted on its
    training set and saved. The default folder is a fresh one below the shared folder.
    """

    def __init__(self, tables: ClaimTables, cutoff: str | _dt.date = features.TRAINING_CUTOFF,
                 seed: int = DEFAULT_SEED, root: str | None = None):
        self.tables = tables
        self.seed = seed
        self.inputs = training.TrainingInputs(tables, cutoff, seed)
        self.root = root or new_workspace(tables.spark, "models")
        self._models: dict[str, PipelineModel] = {}

    def rows(self, name: str) -> DataFrame:
        part = MODEL_NAMES[name.removesuffix("_alarm")]
        return self.inputs.gate_set if part is None else self.inputs.part_set(part)

    def spec(self, name: str) -> ml.ModelSpec:
        alarm = name.endswith("_alarm")
        part = MODEL_NAMES[name.removesuffix("_alarm")]
        return gate_spec() if part is None else part_spec(part, alarm)

    def model(self, name: str) -> PipelineModel:
        if name not in self._models:
            saved = f"{self.root}/{name}"
            if not path_exists(self.tables.spark, f"{saved}/metadata/_SUCCESS"):
                fit_and_save(self.spec(name), self.rows(name), saved, self.seed)
            self._models[name] = PipelineModel.load(saved)
        return self._models[name]

    def held_out(self, name: str) -> DataFrame:
        return held_out_predictions(self.model(name), self.spec(name), self.rows(name), self.seed)

    def majority_rate(self, name: str) -> DataFrame:
        """One row, ``majority_rate``: share of the most common training label among the held-out rows."""
        spec = self.spec(name)
        train, test = split(self.rows(name), self.seed)
        top = (train.groupBy(spec.label).count().orderBy(F.desc("count"), F.asc(spec.label)).limit(1)
               .select(F.col(spec.label).alias("__top")))
        return test.crossJoin(F.broadcast(top)).agg(
            F.avg((F.col(spec.label) == F.col("__top")).cast("double")).alias("majority_rate"))


def evaluate_part_models(run: ModelRun, names: tuple[str, ...] = ("gate", "spine", "arm", "leg")) -> DataFrame:
    """Held-out rows, accuracy and majority-class baseline per model."""
    frames = []
    for name in names:
        quality = run.held_out(name).agg(
            F.count(F.lit(1)).alias("rows"), F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("accuracy"))
        frames.append(quality.crossJoin(run.majority_rate(name))
                      .select(F.lit(name).alias("model"), "rows", "accuracy", "majority_rate"))
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def score_part_grades(model: PipelineModel, rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """A part model's label, class probabilities and the margin rule on scoring rows."""
    keep = keep or [KEY]
    scored = ml.score(model, rows, keep)
    grade = demote_low_margin(F.col("predicted"), F.col("probabilities"), schemas.MARGIN_POSITIVE,
                              schemas.MARGIN_NEGATIVE, schemas.MARGIN)
    return scored.select(*keep, F.col("predicted").alias("raw"), grade.alias("grade"), "probabilities")


# Entry points over a folder of tables -------------------------------------------------------

def _run(spark: SparkSession, tables_dir: str) -> ModelRun:
    return ModelRun(ClaimTables(spark, tables_dir))


def run_train_gate_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir).held_out("gate")


def run_train_spine_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir).held_out("spine")


def run_train_arm_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir).held_out("arm")


def run_train_leg_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir).held_out("leg")


def run_train_alarm_part_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _run(spark, tables_dir)
    frames = [run.held_out(f"{schemas.PART_NAMES[p]}_alarm").select(F.lit(p).alias("part"), "*")
              for p in schemas.MODELLED_PARTS]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def run_evaluate_part_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluate_part_models(_run(spark, tables_dir))


def run_encode_model_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The spine model's input vectors for the training rows, with claim and label."""
    run = _run(spark, tables_dir)
    spec = run.spec("spine")
    rows = run.rows("spine")
    encoded = ml.encoder(list(spec.features)).fit(rows).transform(rows)
    return encoded.select(KEY, F.col(spec.label).alias("label"), "features")


def run_score_part_grades(spark: SparkSession, tables_dir: str, part: str = "8",
                          as_of: str | _dt.date = features.AS_OF) -> DataFrame:
    run = _run(spark, tables_dir)
    rows = features.claim_features_grading(run.tables, as_of)
    return score_part_grades(run.model(schemas.PART_NAMES[part]), rows)
