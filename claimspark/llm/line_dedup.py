"""Line deduplication over windows of three sentences, long lines and short texts.

Lines are cut into sentences. Each run of three neighbouring sentences is hashed, and so is each line of
over 50 words and each text of fewer than three sentences. What occurs more than once anywhere is found
by a grouped count. The first occurrence (by ``doc_id``, then place) stays; the sentences of every later
one are removed. Only Spark expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.llm.expressions import let

WINDOW = 3
# A line of more words than this is a passage of its own.
LONG_LINE_WORDS = 50
# Tasks over which the places of one passage are spread; at most 31.
SALTS = 16


def _units(text: Column) -> Column:
    """The sentences and line ends of ``text`` in order, each with the space after it; joined they give ``text``."""
    return F.split(text, r"(?<=\n)|(?<=[.?!][ \t])(?=[^ \t\r\n])")


def _filled_units(text: Column) -> Column:
    """The same units but for an empty last one; reading them off is several times quicker than splitting."""
    return F.regexp_extract_all(text, F.lit(r"(?=[\s\S])(?:[^\n.?!]+|[.?!](?![ \t][^ \t\r\n]))*+(?:\n|[.?!][ \t]|\z)"), F.lit(0))


def _bare(text: Column) -> Column:
    # Most units hold none of these, and a search for one character is quick.
    for space in "\t\r\n":
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.trim(text)


def _windows(text: Column) -> Column:
    """Hash and first and last unit of each run of ``WINDOW`` units with a word, long line and short text.

    Blank lines are passed over: they neither make two runs differ nor form a run of their own.
    """
    units = F.filter(
        F.transform(_filled_units(text), lambda unit, i: F.struct(_bare(unit).alias("line"), i.alias("i"), unit.endswith("\n").alias("ends"))),
        lambda x: (x["line"] != "") | x["ends"],
    )
    span = lambda hashed, first, last: F.struct(hashed.alias("hash"), first.alias("first"), last.alias("last"))

    def runs(own: Column) -> Column:
        run = lambda k: span(
            F.xxhash64(*[F.get(own, k + j)["line"] for j in range(WINDOW)]), F.get(own, k)["i"], F.get(own, k + WINDOW - 1)["i"]
        )
        whole = F.array(span(F.xxhash64(F.lit("text"), F.array_join(own["line"], "\n")), F.get(own, F.lit(0))["i"], F.element_at(own, -1)["i"]))
        return (
            F.when(F.size(own) >= WINDOW, F.transform(F.sequence(F.lit(0), F.size(own) - WINDOW), run))
            .when(F.size(own) > 0, whole)
            .otherwise(F.array().cast("array<struct<hash:bigint,first:int,last:int>>"))
        )

    def long_lines(own: Column) -> Column:
        # A line starts after each unit that ends one.
        stops = F.concat(F.filter(F.transform(own, lambda x, k: F.when(x["ends"], k)), lambda k: k.isNotNull()), F.array(F.size(own) - 1))

        def lines(ends: Column) -> Column:
            def line(stop: Column, i: Column) -> Column:
                start = F.coalesce(F.get(ends, i - 1) + 1, F.lit(0))
                held = F.slice(own, start + 1, F.greatest(F.lit(0), stop - start + 1))
                # So many words need at least as many characters and spaces, which is quicker to see.
                long = lambda line: (F.char_length(line) > 2 * LONG_LINE_WORDS) & (F.size(F.split(line, " +")) > LONG_LINE_WORDS)
                whole = lambda x: span(F.xxhash64(F.lit("line"), F.array_join(x["line"], " ")), F.get(x, F.lit(0))["i"], F.element_at(x, -1)["i"])
                return let(F.array_join(held["line"], " "), lambda line: F.when(long(line), let(held, whole)))

            return F.array_compact(F.transform(ends, line))

        return F.when(F.size(own) > 0, let(stops, lines)).otherwise(F.array().cast("array<struct<hash:bigint,first:int,last:int>>"))

    worded = lambda x: F.filter(x, lambda u: u["line"] != "")
    return let(units, lambda x: F.concat(let(worded(x), runs), long_lines(x)))


def _without(text: Column, spans: Column) -> Column:
    """``text`` without the units in ``spans``; what is left of a line keeps its line end."""
    gone = F.array_distinct(F.flatten(F.transform(spans, lambda s: F.sequence(s["first"], s["last"]))))

    def rest(units: Column, removed: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(units) - 1), removed)

        def joined(own: Column) -> Column:
            def piece(i: Column, k: Column) -> Column:
                new_line = F.get(units, i - 1).endswith("\n") & ~F.get(units, F.get(own, k - 1)).endswith("\n")
                return F.concat(F.when(new_line, "\n").otherwise(""), F.get(units, i))

            return F.array_join(F.transform(own, piece), "")

        whole = let(kept, joined)
        return F.when(F.array_contains(removed, F.size(units) - 1), F.regexp_replace(whole, r"\n\z", "")).otherwise(whole)

    return let(_units(text), lambda units: let(gone, lambda removed: rest(units, removed)))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and ``removed_windows``: how many were cut.

    All rows and other columns stay (a column named ``removed_windows`` is replaced). Null texts stay
    null. A text may end up empty.
    Rows that repeat both ``doc_id`` and text are one document and treated alike.
    """
    columns = [c for c in docs.columns if c != "removed_windows"]
    rows = docs.select(F.struct(*columns).alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("digest"))
    # Windows are dealt out once, by hash and a part of the id, and both grouped and joined where they then lie.
    # A passage that very many documents share is so spread over ``SALTS`` tasks.
    windows = (
        docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("digest"), F.inline(_windows(F.col("text"))))
        .withColumn("salt", F.pmod(F.hash("id"), F.lit(SALTS)))
        # A join would add this to its own copy of the plan, and the windows would then be made twice.
        .where("hash is not null and salt is not null")
        .repartition("hash", "salt")
    )
    place = F.struct("id", "digest", "first", "last")
    # A run that overlaps its own first occurrence is a part of that, not a later one.
    within_origin = F.struct("id", "digest").eqNullSafe(F.struct("origin.id", "origin.digest")) & (F.col("first") <= F.col("origin.last"))
    salts = F.bit_or(F.expr("shiftleft(1, salt)")).alias("salts")
    each_salt = F.explode(F.expr(f"filter(sequence(0, {SALTS - 1}), s -> getbit(salts, s) = 1)")).alias("salt")
    # Most passages occur once. Only their hashes travel to be counted; places follow for the repeated ones.
    # Parts of different salts hold different ids, so a passage with two parts has two places.
    place_hash = F.xxhash64("id", "digest", "first", "last")
    repeated = (
        windows.groupBy("hash", "salt")
        .agg((F.min(place_hash) != F.max(place_hash)).alias("several"))
        .groupBy("hash")
        .agg(F.bool_or("several").alias("several"), salts)
        .where("several or bit_count(salts) > 1")
        .select("hash", each_salt)
    )
    origins = (
        windows.join(repeated, ["hash", "salt"])
        .groupBy("hash", "salt")
        .agg(F.min(place).alias("origin"))
        .groupBy("hash")
        .agg(F.min("origin").alias("origin"), salts)
        .select("hash", "origin", each_salt)
    )
    spans = (
        windows.join(origins, ["hash", "salt"])
        .where(~within_origin)
        .groupBy("id", "digest")
        .agg(F.array_sort(F.collect_set(F.struct("first", "last"))).alias("spans"))
        .select(F.col("id").alias("cut_id"), F.col("digest").alias("cut_digest"), "spans")
    )
    same = F.col("id").eqNullSafe(F.col("cut_id")) & (F.col("digest") == F.col("cut_digest"))
    text = F.col("row.text")
    cleaned = F.when(F.col("spans").isNull(), text).otherwise(_without(text, F.col("spans")))
    return rows.join(spans, same, "left").select(
        *[cleaned.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in columns],
        F.coalesce(F.size("spans"), F.lit(0)).alias("removed_windows"),
    )


def run_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text after line deduplication."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return remove_repeated_lines(docs).select("doc_id", "text", "removed_windows")
