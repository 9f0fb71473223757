"""Per-claim list aggregates: diagnosis lists and treatment (fee code) lists.

A claim's lists hold distinct values, so the work is shaped to shuffle distinct rows, not raw ones. One
claim may hold a large share of all detail rows (a long-running claim entered again and again); its repeats
collapse before anything is grouped by claim. A claim's distinct diagnoses then cross the network once, as
one array, and all its lists are read off that array.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimspark import schemas
from claimspark.functions.codes import LIST_SEPARATOR, code_hierarchy
from claimspark.operators import cleaning

KEY = schemas.KEY
NULL_TOKEN = "None"

# (list column, source column, whether NULL is printed as a value, main diagnoses only)
_DIAGNOSIS_LISTS = [
    ("sanghae_buwi_cd", "sanghae_buwi_cd", False, False),
    ("sangbyeong_cd", "sangbyeong_cd", False, False),
    ("sangse_sangbyeong_nm", "sangse_sangbyeong_nm", True, False),
    ("main_sanghae_buwi_cd", "sanghae_buwi_cd", True, True),
    ("main_sangbyeong_cd", "sangbyeong_cd", False, True),
    ("main_sangse_sangbyeong_nm", "sangse_sangbyeong_nm", True, True),
]
_DIAGNOSIS_ORDER = ["sanghae_buwi_cd", "sangbyeong_fg", "sangbyeong_cd", "sangse_sangbyeong_nm"]


def ordered_distinct_lists(rows: DataFrame, key: str, order_cols: list[str],
                           lists: list[tuple[str, str, Callable[[Column], Column]]]) -> DataFrame:
    """Per key, distinct values of several columns in order of first appearance.

    ``lists`` holds (name, column, condition): a row adds its value to list ``name`` when the condition holds
    for it; NULL values take part as values. Columns are those of ``order_cols``. The result has one array
    column per list, of the distinct values ordered by the first row (under ``order_cols``, NULLs last) that
    holds them, and one row per key. ``rows`` should be distinct, as a key's rows are gathered in one array.
    """
    # Structs are compared field by field; the flag before each value puts NULLs last.
    row = F.struct(*[f for c in order_cols for f in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))])
    gathered = rows.groupBy(key).agg(F.array_sort(F.collect_list(row)).alias("rows"))
    values = lambda column, condition: F.transform(F.filter("rows", condition), lambda r: r[column])
    return gathered.select(key, *[F.array_distinct(values(column, condition)).alias(name) for name, column, condition in lists])


def _joined(values: Column, null_token: bool) -> Column:
    text = F.array_join(values, LIST_SEPARATOR, NULL_TOKEN) if null_token else F.array_join(values, LIST_SEPARATOR)
    return F.when(F.size(values) > 0, text)


def distinct_diagnoses(diagnoses_clean: DataFrame) -> DataFrame:
    """The columns that diagnosis lists are made of, each combination once per claim.

    Rows are dealt out by all their values, so a claim that holds a large share of the table is spread over all
    tasks, and only its distinct rows take part in what follows.
    """
    return diagnoses_clean.select(KEY, *_DIAGNOSIS_ORDER).distinct()


def diagnosis_lists(diagnoses_distinct: DataFrame) -> DataFrame:
    """Per claim, ordered distinct diagnosis lists over all and over main diagnoses.

    Rows are ordered by site, main flag, code and name (NULLs last); each list keeps its
    values in order of first appearance. NULL sites are skipped in the all-diagnosis site
    list; in the name lists and the main site list NULL prints as ``None``. Lists with no
    value are NULL. ``sangbyeong_nunique`` counts distinct codes.
    """
    def condition(source: str, null_token: bool, main_only: bool) -> Callable[[Column], Column]:
        main = lambda r: r["sangbyeong_fg"].eqNullSafe(F.lit(schemas.MAIN_DIAGNOSIS)) if main_only else F.lit(True)
        return lambda r: main(r) if null_token else main(r) & r[source].isNotNull()

    arrays = ordered_distinct_lists(
        diagnoses_distinct, KEY, _DIAGNOSIS_ORDER,
        [(name, source, condition(source, null_token, main_only)) for name, source, null_token, main_only in _DIAGNOSIS_LISTS])
    texts = {name: _joined(F.col(name), null_token) for name, _, null_token, _ in _DIAGNOSIS_LISTS}
    # A prefix first appears with the first code that has it.
    for codes in ("sangbyeong_cd", "main_sangbyeong_cd"):
        for i, level in enumerate(("major", "middle", "small")):
            prefixes = F.array_distinct(F.transform(codes, lambda c: code_hierarchy(c)[i]))
            texts[f"{codes}_{level}"] = _joined(prefixes, False)
    return arrays.select(
        KEY,
        F.size("sangbyeong_cd").cast("int").alias("sangbyeong_nunique"),
        *[texts[name].alias(name) for name in schemas.DIAGNOSIS_LIST_COLUMNS + schemas.MAIN_DIAGNOSIS_LIST_COLUMNS],
    )


def usable_treatments(surgeries: DataFrame, exams: DataFrame, braces: DataFrame, profile: str) -> DataFrame:
    """Claim, ``kind`` and fee code of all usable surgeries, exams and braces.

    ``profile`` is ``training`` (exam and brace date texts must have eight characters) or ``scoring``.
    """
    dated = profile == "training"
    return (
        cleaning.usable_surgeries(surgeries).select(KEY, F.lit("surgery").alias("kind"), "suga_cd")
        .unionByName(cleaning.usable_exams(exams, dated).select(KEY, F.lit("exam").alias("kind"), "suga_cd"))
        .unionByName(cleaning.usable_braces(braces, dated).select(KEY, F.lit("brace").alias("kind"), "suga_cd"))
    )


def treatment_lists(treatments: DataFrame) -> DataFrame:
    """Per claim, ascending distinct surgery, exam and brace fee codes, with surgery and exam counts.

    All kinds are aggregated in one pass: ``collect_set`` is merged map-side, so repeated codes never cross
    the shuffle.
    """
    def codes(kind: str) -> Column:
        return F.array_sort(F.collect_set(F.when(F.col("kind") == F.lit(kind), F.col("suga_cd"))))

    def rows(kind: str) -> Column:
        return F.count(F.when(F.col("kind") == F.lit(kind), F.lit(1)))

    agg = treatments.groupBy(KEY).agg(
        rows("surgery").alias("n_surgery"), rows("exam").alias("n_exam"),
        codes("surgery").alias("a_surgery"), codes("exam").alias("a_exam"), codes("brace").alias("a_brace"),
    )
    return agg.select(
        KEY,
        F.when(F.col("n_surgery") > 0, F.col("n_surgery").cast("double")).alias("suga_cd_count"),
        F.when(F.col("n_exam") > 0, F.col("n_exam").cast("double")).alias("exam_cd_count"),
        _joined(F.col("a_surgery"), False).alias("suga_cd"),
        _joined(F.col("a_exam"), False).alias("exam_cd"),
        _joined(F.col("a_brace"), False).alias("bojogi_cd"),
    )
