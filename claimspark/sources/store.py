"""Stored tables that jobs add runs to: Parquet folders per run day, read through a list of versions.

Files are never changed. A write puts its rows into new folders and then adds a version: the list of the
folders that make up the table from then on. Readers follow the newest complete version, so a write that
covers many days shows at once or, if it is stopped, not at all. One job at a time may write to a table.

Predictions of earlier rows are not rewritten by later runs: ``read`` gives each row the predictions of the
latest later run that holds its claim. Corrections by claim are kept beside the rows and merged in the same
way. ``compact`` writes the merged rows in few files; from then on only claims of newer runs are merged.

A table with a name is also kept in Spark's catalog, with the folders of its newest version as partitions.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from claimspark import schemas

KEY = schemas.KEY
RUN_DAY = "run_day"
COMMIT = "commit"
NO_DISABILITY = [schemas.NO_GRADE, "N"]
_CORRECTIONS = f"{KEY} string, through date, written_at timestamp, predictions map<string,string>"
_PIECES = f"{RUN_DAY} date, {COMMIT} string, settled boolean"
_NO_DAY = "__HIVE_DEFAULT_PARTITION__"  # how Spark names the folder of rows without a day


def _files(spark: SparkSession, path: str):
    """The file system of ``path`` and the path as that knows it."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def path_exists(spark: SparkSession, path: str) -> bool:
    system, target = _files(spark, path)
    return bool(system.exists(target))


def _matching(spark: SparkSession, pattern: str) -> list[str]:
    system, target = _files(spark, pattern)
    return [str(status.getPath().toString()) for status in system.globStatus(target) or []]


class Piece(NamedTuple):
    """A folder of rows: of one run day (or of none) from one write. In settled rows all predictions
    known so far are merged."""

    run_day: _dt.date | None
    commit: str
    settled: bool


class Written(NamedTuple):
    """What one write added: its folders and how many rows they hold, counted while they were written."""

    pieces: list[Piece]
    rows: int


class RunTable:
    """One stored table at ``path`` with a declared schema.

    ``predictions`` names the text columns that later runs and corrections set on earlier rows; the
    first of them tells whether a row finds a disability. ``name`` (``database.table``) is its name in
    the catalog.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, predictions: tuple[str, ...] = (), name: str | None = None):
        self.spark = spark
        self.rows_path = f"{path.rstrip('/')}/rows"
        self.corrections_path = f"{path.rstrip('/')}/corrections"
        self.versions_path = f"{path.rstrip('/')}/versions"
        self.schema = schema
        self.predictions = predictions
        self.name = name

    def _newest(self) -> str | None:
        """The newest complete version."""
        done = _matching(self.spark, f"{self.versions_path}/v*/_SUCCESS")
        return max(done).rsplit("/", 1)[0] if done else None

    def pieces(self) -> list[Piece]:
        """The folders of rows that make up the table now."""
        newest = self._newest()
        return [Piece(*r) for r in self.spark.read.schema(_PIECES).parquet(newest).collect()] if newest else []

    def _publish(self, pieces: list[Piece]) -> None:
        """Make ``pieces`` the table: the single step that readers see."""
        newest = self._newest()
        number = int(newest.rsplit("/v", 1)[1]) + 1 if newest else 1
        listed = self.spark.createDataFrame([tuple(p) for p in pieces], _PIECES)
        # A version that an earlier job left unfinished has no mark of success and is written over.
        listed.coalesce(1).write.mode("overwrite").parquet(f"{self.versions_path}/v{number:08d}")
        self.register()

    def register(self) -> None:
        """Show the newest version under the table's name in the catalog, if it has one."""
        if not self.name:
            return
        if "." in self.name:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.name.split('.')[0]}")
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}, {RUN_DAY} DATE, {COMMIT} STRING) "
                       f"USING parquet PARTITIONED BY ({RUN_DAY}, {COMMIT}) LOCATION '{self.rows_path}'")
        day = lambda text: "NULL" if text == _NO_DAY else f"DATE'{text}'"
        spec = lambda text, commit: f"PARTITION ({RUN_DAY} = {day(text)}, {COMMIT} = '{commit}')"
        shown = {tuple(x.split("=", 1)[1] for x in r[0].split("/")) for r in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()}
        wanted = {(str(p.run_day or _NO_DAY), p.commit) for p in self.pieces()}
        if new := [spec(*p) for p in sorted(wanted - shown)]:
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(new)}")
        if old := [spec(*p) for p in sorted(shown - wanted)]:
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(old)}")

    def create_if_missing(self) -> bool:
        """Create the table empty when it does not exist; an existing table is left as it is."""
        if self._newest():
            self.register()
            return False
        self._publish([])
        return True

    def _stored(self, pieces: list[Piece] | None = None) -> DataFrame:
        pieces = self.pieces() if pieces is None else pieces
        full = StructType([*self.schema.fields, StructField(RUN_DAY, DateType()), StructField(COMMIT, StringType())])
        if not pieces:
            return self.spark.createDataFrame([], full).drop(COMMIT)
        folders = [f"{self.rows_path}/{RUN_DAY}={p.run_day or _NO_DAY}/{COMMIT}={p.commit}" for p in pieces]
        return self.spark.read.schema(full).option("basePath", self.rows_path).parquet(*folders).drop(COMMIT)

    def read_runs(self, first: _dt.date, last: _dt.date) -> DataFrame:
        """Rows of the runs from ``first`` to ``last`` as stored: with the predictions those runs made, or after
        a compaction with those known then."""
        return self._stored([p for p in self.pieces() if p.run_day and first <= p.run_day <= last]).select(*self.schema.names)

    def claims_by_run(self, days: list[_dt.date]) -> DataFrame:
        """The distinct claims that the runs of ``days`` hold, with their ``run_day``."""
        wanted = set(days)
        return self._stored([p for p in self.pieces() if p.run_day in wanted]).select(KEY, RUN_DAY).distinct()

    def read(self) -> DataFrame:
        """All rows, each with the latest predictions for its claim."""
        return self._merged().select(*self.schema.names)

    def _merged(self) -> DataFrame:
        pieces = self.pieces()
        stored = self._stored(pieces)
        newer = [p for p in pieces if not p.settled]
        corrections = self._corrections(pieces)
        if not self.predictions or not newer and corrections is None:
            return stored
        # Rows of claims that no newer run or correction holds are as they should be.
        touched = self._stored(newer).select(KEY)
        touched = touched if corrections is None else touched.union(corrections.select(KEY))
        relevant = stored if len(newer) == len(pieces) else stored.join(touched.distinct(), KEY, "left_semi")
        # A run that gives a claim several results passes on one of them: a disability before none.
        found = F.struct((~F.col(self.predictions[0]).isin(NO_DISABILITY)).alias("found"), *self.predictions)
        later = (
            relevant.where(F.col(self.predictions[0]).isNotNull())
            .groupBy(KEY, RUN_DAY).agg(F.max(found).alias("p"))
            .select(KEY, F.date_sub(RUN_DAY, 1).alias("through"), F.lit(True).alias("by_run"),
                    F.lit(None).cast("timestamp").alias("written_at"),
                    F.create_map(*[x for c in self.predictions for x in (F.lit(c), F.col(f"p.{c}"))]).alias("predictions"))
        )
        if corrections is not None:
            later = later.unionByName(corrections.withColumn("by_run", F.lit(False)))
        order = F.struct("through", "by_run", "written_at")
        # One entry per claim and run, at most as many as there are run days and corrections.
        changes = later.groupBy(KEY).agg(F.collect_list(F.struct(order.alias("order"), "predictions")).alias("changes"))

        def latest(name: str) -> Column:
            fitting = F.filter("changes", lambda c: (c["order"]["through"] >= F.col(RUN_DAY)) & F.map_contains_key(c["predictions"], name))
            newest = F.array_max(F.transform(fitting, lambda c: F.struct(c["order"].alias("order"), c["predictions"][name].alias("value"))))
            return F.when(F.size(fitting) > 0, newest["value"]).otherwise(F.col(name)).alias(name)

        merged = [latest(c) if c in self.predictions else F.col(c) for c in self.schema.names]
        return stored.join(changes, KEY, "left").select(*merged, RUN_DAY)

    def _corrections(self, pieces: list[Piece]) -> DataFrame | None:
        """Corrections made since the last compaction; none if there are none."""
        if not self.predictions:
            return None
        settled = max((p.commit for p in pieces if p.settled), default="")
        folders = [f for f in _matching(self.spark, f"{self.corrections_path}/*/_SUCCESS") if f.rsplit("/", 2)[1] > settled]
        return self.spark.read.schema(_CORRECTIONS).parquet(*[f.rsplit("/", 1)[0] for f in folders]) if folders else None

    def _new_commit(self) -> str:
        """A name for a write; later writes have greater names."""
        return f"{_dt.datetime.now(_dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"

    def _write(self, rows: DataFrame, run_day: Column, settled: bool = False) -> Written:
        """Write columns matched by name to the declared schema, missing ones as NULL."""
        commit = self._new_commit()
        conformed = rows.select(*[
            (F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in self.schema.fields
        ], run_day.alias(RUN_DAY)).withColumn(COMMIT, F.lit(commit))
        # Counted behind the last exchange, where a task that runs again is counted once.
        seen = Observation()
        counted = conformed.hint("rebalance", F.col(RUN_DAY)).observe(seen, F.count(F.lit(1)).alias("rows"))
        counted.write.mode("append").partitionBy(RUN_DAY, COMMIT).parquet(self.rows_path)
        days = [f.rsplit("/", 2)[1].split("=", 1)[1] for f in _matching(self.spark, f"{self.rows_path}/{RUN_DAY}=*/{COMMIT}={commit}")]
        pieces = [Piece(None if day == _NO_DAY else _dt.date.fromisoformat(day), commit, settled) for day in sorted(days)]
        return Written(pieces, seen.get.get("rows", 0) if pieces else 0)

    def counts(self, pieces: list[Piece]) -> DataFrame:
        """Per run day of ``pieces``, ``rows`` and distinct ``claims`` as stored; only the claim column is read."""
        return self._stored(pieces).groupBy(RUN_DAY).agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(KEY).alias("claims"))

    def append(self, rows: DataFrame, run_day: str = "first_input_ilsi") -> Written:
        """Add rows to the runs of the days in column ``run_day``."""
        self.create_if_missing()
        written = self._write(rows, F.col(run_day))
        self._publish(self.pieces() + written.pieces)
        return written

    def replace_runs(self, rows: DataFrame, run_day: Column, first: _dt.date, last: _dt.date) -> Written:
        """Store ``rows`` as the runs from ``first`` to ``last``; what these days held before goes, in one step."""
        written = self._write(rows, run_day)
        self._publish([p for p in self.pieces() if not (p.run_day and first <= p.run_day <= last)] + written.pieces)
        return written

    def last_commit(self) -> str:
        """The name of the newest write that the table holds; empty if it holds none."""
        return max((p.commit for p in self.pieces()), default="")

    def undo_after(self, commit: str) -> None:
        """Leave out what was written after ``commit``; the files stay where they are."""
        pieces = self.pieces()
        kept = [p for p in pieces if p.commit <= commit]
        if len(kept) < len(pieces):
            self._publish(kept)

    def update_by_key(self, updates: DataFrame, columns: list[str]) -> None:
        """Set prediction ``columns`` from ``updates`` (one row per claim) on all rows stored so far.

        Only the updates are written. Claims that the table lacks are ignored; other columns stay. A
        correction also holds for a rerun of the days that were stored when it was made, until the table is
        compacted.
        """
        through = max((p.run_day for p in self.pieces() if p.run_day), default=None)
        values = F.create_map(*[x for c in columns for x in (F.lit(c), F.col(c).cast("string"))])
        updates.select(
            KEY, F.lit(through).cast("date").alias("through"), F.current_timestamp().alias("written_at"), values.alias("predictions")
        ).write.parquet(f"{self.corrections_path}/{self._new_commit()}")

    def compact(self) -> bool:
        """Write all rows again with their latest predictions, in few files; whether there was anything to do.

        The table reads the same before and after. The old files stay, and readers follow them until the new
        ones are complete; a stopped compaction changes nothing and can be repeated.
        """
        pieces = self.pieces()
        if all(p.settled for p in pieces) and self._corrections(pieces) is None:
            return False
        self._publish(self._write(self._merged(), F.col(RUN_DAY), settled=True).pieces)
        return True


def grading_table(spark: SparkSession, root: str, database: str | None = None) -> RunTable:
    columns = ("final_janghae_grade", "buwi_8", "buwi_9", "buwi_10")
    name = f"{database}.grading_predictions" if database else None
    return RunTable(spark, f"{root.rstrip('/')}/grading_predictions", schemas.GRADING_TABLE_SCHEMA, columns, name)


def alarm_table(spark: SparkSession, root: str, database: str | None = None) -> RunTable:
    """Alarm predictions; a run is named by its alarm day, not by the date on which it ran."""
    columns = ("final_janghae_grade", "buwi_8", "buwi_9", "buwi_10")
    name = f"{database}.alarm_predictions" if database else None
    return RunTable(spark, f"{root.rstrip('/')}/alarm_predictions", schemas.ALARM_TABLE_SCHEMA, columns, name)
