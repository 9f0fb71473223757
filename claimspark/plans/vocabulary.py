"""The vocabulary job: keep the code-token vocabulary of the text models up to date.

Each nightly training load brings a batch of gate training rows. The job takes the newest
batch, splits its eight code-list columns into tokens, finds the tokens the vocabulary lacks
and appends them with fresh consecutive ids. Old tokens and ids never change, so embeddings
trained on earlier versions stay valid. Every run writes a new vocabulary version; a rerun on
the same batch adds nothing.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark import schemas
from claimspark.functions.codes import strip_unicode_space
from claimspark.operators import vocabulary as vocab
from claimspark.plans import features, training
from claimspark.sources.tables import ClaimTables, scan_latest_batch

KEY = schemas.KEY
COLUMNS = schemas.VOCABULARY_COLUMNS
log = logging.getLogger(__name__)


def extract_code_tokens(batch: DataFrame, columns: list[str] = COLUMNS) -> DataFrame:
    """Distinct tokens of the batch, each with the first column that yields it."""
    return vocab.first_column_tokens(vocab.column_tokens(batch, columns)).select("token", "code_column")


def unseen_code_tokens(batch: DataFrame, vocabulary: DataFrame, columns: list[str] = COLUMNS) -> DataFrame:
    return vocab.unseen_tokens(extract_code_tokens(batch, columns), vocabulary)


def _column_rank(columns: list[str]):
    return F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("code_column"))


def extend_vocabulary(batch: DataFrame, vocabulary: DataFrame, columns: list[str] = COLUMNS) -> DataFrame:
    """The vocabulary plus the batch's unseen tokens, numbered by column order then token."""
    unseen = unseen_code_tokens(batch, vocabulary, columns).withColumn("__rank", _column_rank(columns))
    return vocab.extend(vocabulary, unseen, ["__rank", "token"])


def vocabulary_coverage_by_column(batch: DataFrame, vocabulary: DataFrame, columns: list[str] = COLUMNS) -> DataFrame:
    """Per column: distinct tokens its own values yield, and how many the vocabulary knows."""
    triples = vocab.column_tokens(batch, columns)
    known = vocabulary.select("token").distinct().withColumn("__known", F.lit(1))
    counts = (triples.join(known, "token", "left").groupBy("code_column")
              .agg(F.count(F.lit(1)).alias("tokens"), F.count("__known").alias("known")))
    spark = batch.sparkSession
    every = spark.createDataFrame([(c,) for c in columns], "code_column string")
    return every.join(counts, "code_column", "left").select(
        "code_column", F.coalesce("tokens", F.lit(0)).cast("bigint").alias("tokens"),
        F.coalesce("known", F.lit(0)).cast("bigint").alias("known"))


class VocabularyStore:
    """Versions of the vocabulary as Parquet folders ``<root>/v000001``, ``v000002``, ...

    A run reads the newest version and writes the next; nothing is overwritten. The first
    version is seeded from a given table.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def versions(self) -> list[int]:
        fs, path = self._fs()
        if not fs.exists(path):
            return []
        names = [status.getPath().getName() for status in fs.listStatus(path)]
        done = [n for n in names if n.startswith("v") and n[1:].isdigit()
                and fs.exists(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{n}/_SUCCESS"))]
        return sorted(int(n[1:]) for n in done)

    def path(self, version: int) -> str:
        return f"{self.root}/v{version:06d}"

    def latest(self) -> DataFrame | None:
        found = self.versions()
        if not found:
            return None
        return self.spark.read.schema(schemas.TABLE_SCHEMAS["code_vocabulary"]).parquet(self.path(found[-1]))

    def write(self, vocabulary: DataFrame) -> int:
        version = (self.versions() or [0])[-1] + 1
        vocabulary.select("token", "token_id").write.mode("errorifexists").parquet(self.path(version))
        return version


def refresh_vocabulary(batch: DataFrame, store: VocabularyStore, seed: DataFrame,
                       columns: list[str] = COLUMNS) -> DataFrame:
    """Extend the newest stored vocabulary (or ``seed``) with the batch and store a new version.

    Returns tokens added per column, in column order, and a ``total`` row with the new size.
    """
    current = store.latest()
    current = seed if current is None else current
    extended = extend_vocabulary(batch, current, columns)
    store.write(extended)
    stored = store.latest()
    added = (unseen_code_tokens(batch, current, columns).groupBy("code_column")
             .agg(F.count(F.lit(1)).alias("tokens_added")))
    spark = batch.sparkSession
    every = spark.createDataFrame([(c, i) for i, c in enumerate(columns)], "code_column string, __order int")
    per_column = every.join(added, "code_column", "left").select(
        "code_column", F.coalesce("tokens_added", F.lit(0)).cast("bigint").alias("tokens_added"), "__order")
    total = stored.agg(F.count(F.lit(1)).cast("bigint").alias("tokens_added")).select(
        F.lit("total").alias("code_column"), "tokens_added", F.lit(len(columns)).alias("__order"))
    report = per_column.unionByName(total).orderBy("__order").drop("__order")
    for row in report.collect():
        log.info("vocabulary %s: %d", row["code_column"], row["tokens_added"])
    return report


def batch_days(gate_rows: DataFrame, final_rulings: DataFrame) -> DataFrame:
    """Each gate row with the day of its claim's latest final-ruling change, as ``batch_day``."""
    days = final_rulings.groupBy(KEY).agg(F.max("last_change_ilsi").alias("batch_day"))
    return gate_rows.join(days, KEY, "inner")


def replay_vocabulary_growth(dated_rows: DataFrame, vocabulary: DataFrame, columns: list[str] = COLUMNS) -> DataFrame:
    """The tokens successive daily runs would add, with their ids, batch day and column.

    Running the days in order is the same as giving each token its first day and, within that
    day's rows, its first column; tokens already in the starting vocabulary are never added.
    Ids then count up over (day, column order, token), all in one distributed pass.
    """
    entries = F.explode(F.array(*[
        F.struct(F.lit(i).alias("rank"), F.lit(c).alias("code_column"), F.col(c).cast("string").alias("value"))
        for i, c in enumerate(columns)]))
    values = (dated_rows.select("batch_day", entries.alias("__e")).select("batch_day", "__e.*")
              .where(F.col("value").isNotNull()).distinct())
    pieces = values.select("batch_day", "rank", "code_column",
                           F.explode(F.split("value", vocab.TOKEN_SEPARATOR, -1)).alias("piece"))
    triples = pieces.select(strip_unicode_space("piece").alias("token"), "batch_day", "rank", "code_column")
    first = (triples.groupBy("token").agg(F.min(F.struct("batch_day", "rank", "code_column")).alias("__f"))
             .select("token", "__f.batch_day", "__f.rank", "__f.code_column"))
    new = vocab.unseen_tokens(first, vocabulary).crossJoin(F.broadcast(vocab.next_id(vocabulary)))
    numbered = vocab.consecutive_ids(new, ["batch_day", "rank", "token"], F.col("__start"), "token_id")
    return numbered.select("token", "token_id", "batch_day", "code_column")


# Entry points over a folder of tables -------------------------------------------------------

def newest_gate_batch(gate_table: DataFrame) -> DataFrame:
    """The rows of a stored gate training table tied at its newest last-change date."""
    return scan_latest_batch(gate_table, "last_change_ilsi")


def _batch(spark: SparkSession, tables_dir: str, cutoff: str | _dt.date = features.TRAINING_CUTOFF) -> DataFrame:
    return training.TrainingInputs(ClaimTables(spark, tables_dir), cutoff).gate_set


def run_extract_code_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract_code_tokens(_batch(spark, tables_dir))


def run_unseen_code_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unseen_code_tokens(_batch(spark, tables_dir), ClaimTables(spark, tables_dir).code_vocabulary)


def run_extend_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extend_vocabulary(_batch(spark, tables_dir), ClaimTables(spark, tables_dir).code_vocabulary)


def run_vocabulary_coverage_by_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vocabulary_coverage_by_column(_batch(spark, tables_dir), ClaimTables(spark, tables_dir).code_vocabulary)


def run_refresh_vocabulary(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    from claimspark.settings import new_workspace

    store = VocabularyStore(spark, store_root or f"{new_workspace(spark, 'vocabulary')}/code_vocabulary")
    return refresh_vocabulary(_batch(spark, tables_dir), store, ClaimTables(spark, tables_dir).code_vocabulary)


def run_replay_vocabulary_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = ClaimTables(spark, tables_dir)
    dated = batch_days(_batch(spark, tables_dir), tables.final_rulings)
    return replay_vocabulary_growth(dated, tables.code_vocabulary)
