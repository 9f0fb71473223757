"""Keeping the four training tables up to date: each run adds only claims that no earlier run took.

A run finds the claims that are new to it, builds their training rows, and draws ungraded rows within quotas
counted over these claims alone. It writes the spine, arm and leg tables, then the gate table, and last the
list of claims it took, those without any row included. What was written after the newest such list belongs to
a run that stopped, and the next run starts by leaving it out. So nothing is lost, drawn again or added twice.

Several days can be loaded as one job: every claim then belongs to the run of its own day.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark import schemas
from claimspark.operators import cleaning
from claimspark.plans import features, training
from claimspark.settings import materialize, new_workspace
from claimspark.sources.store import RunTable
from claimspark.sources.tables import ClaimTables, as_date

KEY = schemas.KEY
LOAD_DAY = training.LOAD_DAY
DATES = ["first_input_ilsi", "last_change_ilsi"]
# In the order in which they are written.
TRAINING_TABLES = {"spine": "8", "arm": "9", "leg": "10", "gate": None}
log = logging.getLogger(__name__)


def training_columns(name: str) -> list[str]:
    """Features and label of a training table, without the dates that its rows are stamped with."""
    part = TRAINING_TABLES[name]
    if part is None:
        return [*schemas.gate_feature_columns(), schemas.GATE_LABEL]
    return [*schemas.part_feature_columns(part), schemas.part_label(part)]


class TrainingStore:
    """The four training tables and the list of claims taken, below ``root``; with ``database``, also in the catalog."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        def table(name: str, columns: list[str]) -> RunTable:
            return RunTable(spark, f"{root.rstrip('/')}/{name}", schemas.feature_schema([*columns, *DATES]), name=database and f"{database}.{name}")

        self.spark = spark
        self.tables = {name: table(f"training_{name}", training_columns(name)) for name in TRAINING_TABLES}
        self.taken = table("training_claims", [KEY])

    def open(self) -> None:
        """Create what is missing and leave out what a stopped run has written."""
        self.taken.create_if_missing()
        finished = self.taken.last_commit()
        for table in self.tables.values():
            table.create_if_missing()
            table.undo_after(finished)


def load_claims(tables: ClaimTables, store: TrainingStore, claims: DataFrame, seed: int = training.DEFAULT_SEED,
                only: str | None = None) -> DataFrame:
    """Load those of ``claims`` (claim and ``load_day``) that no run has taken.

    ``only`` names a single table to write, as the first step of a run that the next one begins again.

    Returns ``load_day``, ``training_table``, ``rows_appended`` and ``claims_appended`` for every day of ``claims``
    and every table, zeros included. The counts are those of the stored rows.
    """
    store.open()
    claims = materialize(claims.select(KEY, LOAD_DAY))
    new = materialize(claims.join(store.taken.read().select(KEY), KEY, "left_anti"))
    spark = store.spark
    counts = spark.createDataFrame([], f"{LOAD_DAY} date, training_table string, rows bigint, claims bigint")
    if new.isEmpty():
        log.info("training tables: no new claims")
    else:
        inputs = training.TrainingInputs(tables, seed=seed, runs=new)
        for name, part in TRAINING_TABLES.items():
            if only not in (None, name):
                continue
            rows = inputs.gate_set if part is None else inputs.part_set(part)
            written = store.tables[name].append(rows.withColumns({c: F.col(LOAD_DAY) for c in DATES}))
            own = store.tables[name].counts(written.pieces).select(F.col("run_day").alias(LOAD_DAY), F.lit(name).alias("training_table"), "rows", "claims")
            counts = counts.union(own)
        if only is None:
            store.taken.append(new.withColumns({c: F.col(LOAD_DAY) for c in DATES}))
    names = F.explode(F.array(*[F.lit(name) for name in TRAINING_TABLES])).alias("training_table")
    return (claims.select(LOAD_DAY).distinct().select(LOAD_DAY, names).join(counts, [LOAD_DAY, "training_table"], "left")
            .select(LOAD_DAY, "training_table", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows_appended"),
                    F.coalesce("claims", F.lit(0)).cast("bigint").alias("claims_appended")))


def claims_by_load_day(final_rulings: DataFrame, cutoff: str | _dt.date = features.TRAINING_CUTOFF) -> DataFrame:
    """Each claim first ruled on after ``cutoff``, with the day of that ruling."""
    first = final_rulings.groupBy(KEY).agg(F.min("last_change_ilsi").alias(LOAD_DAY))
    return first.where(F.col(LOAD_DAY) > F.lit(as_date(cutoff)))


def daily_training_loads(tables: ClaimTables, store: TrainingStore, cutoff: str | _dt.date = features.TRAINING_CUTOFF,
                         seed: int = training.DEFAULT_SEED) -> DataFrame:
    """One run for every day after ``cutoff`` with newly ruled claims; a claim belongs to its first day."""
    return load_claims(tables, store, claims_by_load_day(tables.final_rulings, cutoff), seed)


def training_tables_load(tables: ClaimTables, store: TrainingStore, cutoff: str | _dt.date = features.TRAINING_CUTOFF,
                         seed: int = training.DEFAULT_SEED, as_of: str | _dt.date = features.AS_OF) -> DataFrame:
    """One run at ``as_of`` for all claims first ruled on after ``cutoff`` that no earlier run took."""
    new = cleaning.new_training_claims(tables.final_rulings, cutoff).withColumn(LOAD_DAY, F.lit(as_date(as_of)))
    counted = load_claims(tables, store, new, seed)
    names = store.spark.createDataFrame([(name,) for name in TRAINING_TABLES], "training_table string")
    return names.join(counted, "training_table", "left").select(
        "training_table", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows_appended", "claims_appended")])


# Entry points over a folder of tables -------------------------------------------------------

def _loaded_set(spark: SparkSession, tables_dir: str, name: str, seed: int) -> DataFrame:
    """Rows of one training table after a load; the gate table is written after the other three."""
    tables, store = ClaimTables(spark, tables_dir), _new_store(spark)
    claims = cleaning.new_training_claims(tables.final_rulings, features.TRAINING_CUTOFF).withColumn(LOAD_DAY, F.lit(features.AS_OF))
    load_claims(tables, store, claims, seed, only=None if name == "gate" else name)
    return store.tables[name].read().select(*training_columns(name))


def _new_store(spark: SparkSession) -> TrainingStore:
    """A store in the cluster's shared folder, with a database of its own."""
    root = new_workspace(spark, "training")
    return TrainingStore(spark, root, "claims_" + root.rsplit("-", 1)[1])


def run_daily_training_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_training_loads(ClaimTables(spark, tables_dir), _new_store(spark))


def run_training_tables_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training_tables_load(ClaimTables(spark, tables_dir), _new_store(spark))


def run_training_gate_set(spark: SparkSession, tables_dir: str, seed: int = training.DEFAULT_SEED) -> DataFrame:
    return _loaded_set(spark, tables_dir, "gate", seed)


def run_training_spine_set(spark: SparkSession, tables_dir: str, seed: int = training.DEFAULT_SEED) -> DataFrame:
    return _loaded_set(spark, tables_dir, "spine", seed)


def run_training_arm_set(spark: SparkSession, tables_dir: str, seed: int = training.DEFAULT_SEED) -> DataFrame:
    return _loaded_set(spark, tables_dir, "arm", seed)


def run_training_leg_set(spark: SparkSession, tables_dir: str, seed: int = training.DEFAULT_SEED) -> DataFrame:
    return _loaded_set(spark, tables_dir, "leg", seed)
