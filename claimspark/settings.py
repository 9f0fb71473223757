"""Session settings and the shared folder that jobs write to."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on. Adaptive execution re-plans joins and shuffle sizes at run time
# and splits skewed join partitions; UTC keeps dates and timestamps stable across hosts. A union must not
# count as dealt out by a key: adaptive execution may deal its inputs out anew, each in another way, and a
# join or grouping behind the union would then fail or take a key's rows apart.
# Shuffles are cut into many small parts, and adaptive execution puts them together up to a given size. So the
# memory of a task stays the same while the tables grow. Claim numbers and codes take several times as much room in
# a task as in a compressed shuffle, and a task may sort several tables at once, hence the low size.
# Tables are read in small pieces for the same reason: a task that makes rows distinct or deals them out holds all rows
# of its piece, and Parquet keeps repeated codes in a fraction of the room that they take in memory.
SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.unionOutputPartitioning": "false",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **extra: str) -> SparkSession:
    """A session for local runs and tests; clusters pass their own settings."""
    builder = SparkSession.builder.master(master).appName("claimspark")
    settings = dict(SESSION_SETTINGS)
    settings.update({
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.ui.enabled": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    })
    settings.update(extra)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_session_settings(spark: SparkSession) -> None:
    """Turn on the runtime settings the jobs are written for, unless the caller chose otherwise."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Checkpoints, staged tables, saved models and job outputs live below it, so that every
    executor sees them and a lost executor loses nothing.
    """
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            base = current.rsplit("/", 1)[0]
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder the whole cluster shares")
    return base.rstrip("/")


def new_workspace(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/claimspark/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used for intermediate results that feed several outputs, so that they are neither computed
    again per output nor lost with an executor. It is an error if no shared folder is set.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/checkpoints")
    return df.checkpoint(eager=True)
