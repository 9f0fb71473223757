"""Quality rules whose cut-offs carry a guarantee on how many good documents they reject.

Each document gets counts of words, symbols, repeated lines and repeated three-word windows. Four
shares derived from them are compared with a cut-off per stratum (the language). A cut-off is
admissible only if an exact binomial bound on labelled documents shows that it rejects at most a
set share of the good ones, at a confidence that is corrected for the number of rules and strata.
Among the admissible cut-offs the one that best separates bad from good labels is used; a stratum
with too few labels to show anything gets none, and keeps its documents.

All work is done by Spark expressions. Labelled documents are counted into histograms of at most
``BINS + 1`` rows per rule and stratum, so no stratum is ever sorted or gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from claimspark.llm.expressions import WORD_SPACE, count_of, let, words_of
from claimspark.settings import materialize, new_workspace

SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MIN_WORDS = 50
BINS = 1000
RULES = ("symbol_share", "capital_share", "duplicate_line_share", "repeated_word_share")

# Highest share of good documents that all rules together may reject in a stratum, and the
# probability that any of the certified cut-offs breaks its share of it.
MAX_FALSE_REJECTION = 0.05
ERROR_PROBABILITY = 0.1
# Bad documents that a cut-off must catch for each good one that it costs.
GOOD_WEIGHT = 20


def repeated_window_words(words: Column) -> Column:
    """Words that lie in a three-word window which occurs twice or more in ``words``."""

    def covered(positions: Column) -> Column:
        """Words covered by windows that start at the sorted ``positions``."""
        steps = F.transform(
            positions,
            lambda p, i: F.when(i + 1 < F.size(positions), F.least(F.lit(3), F.get(positions, i + 1) - p)).otherwise(3),
        )
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    def placed(windows: Column) -> Column:
        """Count for windows of which some repeat: sort them with their places, keep equal neighbours."""
        by_hash = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(
            by_hash,
            lambda s: let(
                F.sort_array(
                    F.transform(
                        F.filter(
                            s,
                            lambda x, i: (x["h"] == F.get(s, i - 1)["h"]) | (x["h"] == F.get(s, i + 1)["h"]),
                        ),
                        lambda x: x["i"],
                    )
                ),
                covered,
            ),
        )

    def counted(w: Column) -> Column:
        windows = F.transform(
            F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))
        )
        return let(
            windows,
            lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(placed(h)),
        )

    return let(words, lambda w: F.when(F.size(w) < 4, F.lit(0).cast("long")).otherwise(counted(w)))


def _repeated_lines(lines: Column) -> Column:
    return let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))


def with_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with one struct column ``quality_counts``; a null text counts as empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    worded_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = let(
        words_of(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            repeated_window_words(w).alias("n_repeat_words"),
        ),
    )
    counts = F.struct(
        counts.alias("words"),
        (F.char_length(text) - count_of(text, WORD_SPACE)).alias("word_chars"),
        count_of(text, SYMBOLS).alias("n_symbols"),
        count_of(text, CAPITALS).alias("n_capitals"),
        let(worded_lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), _repeated_lines(x).alias("n_dup_lines"))).alias("lines"),
    )
    return docs.withColumn("quality_counts", counts)


def _shares(c: Column) -> Column:
    """The rules' shares as an array in the order of ``RULES``; 0 where a document has no words."""
    share = lambda part, whole: F.coalesce(part / F.nullif(whole, F.lit(0)), F.lit(0.0))
    return F.array(
        share(c["n_symbols"], c["word_chars"]),
        share(c["n_capitals"], c["word_chars"]),
        share(c["lines"]["n_dup_lines"], c["lines"]["n_lines"]),
        share(c["words"]["n_repeat_words"], c["words"]["n_words"]),
    )


def _stratum(lang: Column) -> Column:
    return F.coalesce(lang.cast("string"), F.lit(""))


def binomial_tail(failures: Column, trials: Column, rate: float) -> Column:
    """Exact probability of at most ``failures`` among ``trials`` draws that each fail at ``rate``."""
    odds = rate / (1 - rate)
    first = F.struct((trials * F.log(F.lit(1 - rate))).alias("log_p"), F.pow(F.lit(1 - rate), trials).alias("total"))
    steps = F.when(failures >= 1, F.sequence(F.lit(1).cast("long"), failures)).otherwise(F.array().cast("array<bigint>"))

    def add(acc: Column, i: Column) -> Column:
        log_p = acc["log_p"] + F.log((trials - i + 1) / i * odds)
        return F.struct(log_p.alias("log_p"), (acc["total"] + F.exp(log_p)).alias("total"))

    return F.aggregate(steps, first, add, lambda acc: acc["total"])


def certified_cutoffs(
    counted: DataFrame,
    labels: DataFrame,
    max_false_rejection: float = MAX_FALSE_REJECTION,
    error_probability: float = ERROR_PROBABILITY,
) -> DataFrame:
    """One row per stratum with an array of cut-off bins in the order of ``RULES``; null where none is certified.

    ``counted`` holds ``doc_id``, ``lang`` and ``quality_counts``. Labels without a document and
    documents without a label take no part; a document with conflicting labels counts as good.
    """
    quality = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    shares = counted.select("doc_id", _stratum(F.col("lang")).alias("stratum"), _shares(F.col("quality_counts")).alias("shares"))
    histogram = (
        shares.join(quality, "doc_id")
        .select("stratum", "quality", F.posexplode("shares").alias("rule", "share"))
        .groupBy("stratum", "rule", F.least(F.floor(F.col("share") * BINS), F.lit(BINS)).alias("bin"))
        .agg(F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") != 1).alias("bad"))
    )
    whole = Window.partitionBy("stratum", "rule")
    from_top = whole.orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, 0)
    rule_rate = max_false_rejection / len(RULES)
    tested = (
        histogram.withColumn("good_cut", F.sum("good").over(from_top))
        .withColumn("bad_cut", F.sum("bad").over(from_top))
        .withColumn("goods", F.sum("good").over(whole))
        .crossJoin(F.broadcast(histogram.agg((F.count_distinct("stratum") * len(RULES)).alias("tests"))))
        .where(F.col("good_cut") <= F.col("goods") * rule_rate)
        .where(binomial_tail(F.col("good_cut"), F.col("goods"), rule_rate) <= F.lit(error_probability) / F.col("tests"))
        .withColumn("gain", F.col("bad_cut") - GOOD_WEIGHT * F.col("good_cut"))
        .where("gain > 0 and bin > 0")
    )
    best = tested.groupBy("stratum", "rule").agg(F.max(F.struct("gain", "bin"))["bin"].alias("cutoff"))
    picks = [F.max(F.when(F.col("rule") == i, F.col("cutoff"))) for i in range(len(RULES))]
    return best.groupBy("stratum").agg(F.array(*picks).alias("cutoffs"))


def judged(counted: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``counted`` with ``base_failed``, ``failed_rules`` and ``kept``; all rows and columns stay.

    ``cutoffs`` has one row per stratum and is broadcast: its size is the number of languages.
    """
    c = F.col("quality_counts")
    n, repeated = c["words"]["n_words"], c["words"]["n_repeat_words"]
    shares = _shares(c)
    over = [
        F.when(F.least(F.floor(shares[i] * BINS), F.lit(BINS)) >= F.col("quality_cutoffs")[i], F.lit(name))
        for i, name in enumerate(RULES)
    ]
    limits = cutoffs.select(F.col("stratum").alias("quality_stratum"), F.col("cutoffs").alias("quality_cutoffs"))
    return (
        counted.join(F.broadcast(limits), _stratum(F.col("lang")) == F.col("quality_stratum"), "left")
        .withColumn("base_failed", (n < MIN_WORDS) | (100 * repeated > 50 * n))
        .withColumn("failed_rules", F.array_compact(F.array(*over)))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .drop("quality_stratum", "quality_cutoffs")
    )


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the base limits and every certified rule, with their own columns.

    Documents are counted once and written with their counts to the cluster's shared folder; the
    cut-offs read only the counts from there, and texts are never shuffled.
    """
    spark = docs.sparkSession
    staged = f"{new_workspace(spark, 'quality')}/counted"
    whole = docs.select("doc_id", "lang", "text", F.struct(*docs.columns).alias("row"))
    with_counts(whole).drop("text").write.parquet(staged)
    counted = spark.read.parquet(staged)
    cutoffs = materialize(certified_cutoffs(counted.select("doc_id", "lang", "quality_counts"), labels))
    return judged(counted, cutoffs).where("kept").select("row.*")


def run_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    counted = materialize(with_counts(docs).select("doc_id", "lang", "quality_counts"))
    c = F.col("quality_counts")
    return judged(counted, certified_cutoffs(counted, labels)).select(
        "doc_id",
        c["words"]["n_words"].alias("n_words"),
        c["word_chars"].alias("word_chars"),
        c["n_symbols"].alias("n_symbols"),
        c["lines"]["n_dup_lines"].alias("n_dup_lines"),
        c["words"]["n_repeat_words"].alias("n_repeat_words"),
        "base_failed",
        "kept",
        "failed_rules",
    )
