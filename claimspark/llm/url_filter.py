"""URL filter: fixed host and path rules first, then association rules mined from labelled pages.

Spark's FP-growth finds combinations of URL tokens (host labels, path words, query keys) that go
with a good or a bad label. Rules that could never decide are dropped; each other rule is filed under
one of its tokens, and a URL looks up its own tokens in that index, so only rules that share a token
with it are tested. Everything runs as Spark expressions. A small index travels to every task, without
a shuffle of the pages; a large one is joined with the pages' tokens.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.llm.expressions import let
from claimspark.settings import materialize

# Share of the labelled pages, and number of them, that must show a combination of tokens.
MIN_SUPPORT = 0.005
MIN_PAGES = 20
MIN_CONFIDENCE = 0.9
# Most rules whose index travels to every task; each holds a few tokens, so it stays under a megabyte.
MAX_BROADCAST_RULES = 2000

# (verdict, host, path prefix): the host stands for itself and its subdomains.
FIXED_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fixed_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = FIXED_RULES) -> Column:
    """The longest rule that fits as a struct of ``rule`` and ``verdict``; null if none does."""
    ordered = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    fits = [
        F.when(
            ((host == name) | host.endswith("." + name)) & path.startswith(prefix),
            F.struct(F.lit(name + prefix).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, name, prefix in ordered
    ]
    return F.coalesce(*fits)


def url_tokens(url: Column) -> Column:
    """Distinct lower-case tokens: host labels and neighbouring pairs of them, path words, query keys.

    Tokens carry their place (``h:``, ``p:``, ``q:``); runs of digits count as one token ``0``, so
    that page numbers do not make every URL unique. A URL without ``://`` has no host tokens.
    """
    host, path = host_of(url), F.lower(path_of(url))
    query = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\?([^#]*)", 1))
    labels = F.array_remove(F.split(host, r"\."), "")
    pairs = let(labels, lambda x: F.transform(x, lambda label, i: F.concat_ws(".", label, F.get(x, i + 1))))
    words = F.array_remove(F.split(F.regexp_replace(path, "[0-9]+", "0"), r"[^\p{L}0-9]+"), "")
    keys = F.transform(F.array_remove(F.split(query, "&"), ""), lambda pair: F.split(pair, "=")[0])
    placed = lambda mark, tokens: F.transform(tokens, lambda t: F.concat(F.lit(mark), t))
    return F.array_distinct(F.concat(placed("h:", labels), placed("h:", pairs), placed("p:", words), placed("q:", keys)))


def tokens_together(pages: DataFrame, least: int) -> DataFrame:
    """``item`` and ``members``: tokens that occur on exactly the same ``pages`` (``page``, ``tokens``), named after
    the first of them.

    Tokens on fewer than ``least`` pages are left out, so the table is small however many pages there are.
    """
    own_pages = lambda seed: F.bit_xor(F.xxhash64("page", F.lit(seed)))
    spread = pages.select("page", F.explode("tokens").alias("token")).groupBy("token").agg(
        F.count("*").alias("n"), own_pages(0).alias("x"), own_pages(1).alias("y")
    )
    same = spread.where(F.col("n") >= least).groupBy("n", "x", "y")
    return same.agg(F.min("token").alias("item"), F.collect_list("token").alias("members")).select("item", "members")


def _for_each_member(rules: DataFrame, together: DataFrame) -> DataFrame:
    """``rules`` on items as rules on tokens: one for every choice of a member of each item."""
    choices = (
        rules.select("*", F.explode("tokens").alias("item"))
        .join(together, "item")
        .groupBy("tokens", "verdict", "confidence", "support")
        .agg(F.collect_list("members").alias("choices"))
    )
    extended = lambda made, members: F.flatten(F.transform(made, lambda head: F.transform(members, lambda t: F.array_append(head, t))))
    product = F.aggregate("choices", F.array(F.array().cast("array<string>")), extended)
    return choices.select(F.explode(product).alias("own"), "verdict", "confidence", "support").select(
        F.sort_array("own").alias("tokens"), "verdict", "confidence", "support"
    )


def mine_rules(
    urls: DataFrame,
    min_support: float = MIN_SUPPORT,
    min_pages: int = MIN_PAGES,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Association rules ``tokens -> verdict`` from rows of ``url`` and ``bad`` (boolean).

    Columns: ``tokens``, ``verdict``, ``confidence``, ``support``. A rule with no higher confidence than
    a rule on all but one of its tokens is left out: it would never win, since shorter rules come first
    on equal confidence. Too few rows to reach the support give no rules.

    Tokens that always occur together are mined as one item, since every subset of them would be a frequent
    combination of its own: a large site whose URLs share 30 tokens would give a billion.
    """
    verdict = F.when(F.col("bad"), F.lit("label:block")).otherwise(F.lit("label:allow"))
    pages = materialize(
        urls.where("url is not null and bad is not null").select(
            F.monotonically_increasing_id().alias("page"), url_tokens(F.col("url")).alias("tokens"), verdict.alias("label")
        )
    )
    n_pages = pages.count()
    support = min(1.0, max(min_support, min_pages / max(1, n_pages)))
    together = materialize(tokens_together(pages, math.ceil(support * n_pages)))
    # At most as many items as a page has tokens, divided by the support. Pages without any still count.
    baskets = (
        pages.select("page", "label", F.explode_outer("tokens").alias("item"))
        .join(F.broadcast(together.select("item", F.col("item").alias("known"))), "item", "left")
        .groupBy("page", "label")
        .agg(F.collect_set("known").alias("known"))
        .select(F.array_append("known", F.col("label")).alias("items"))
    )
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.where(F.col("consequent")[0].startswith("label:")).select(
        F.sort_array("antecedent").alias("tokens"),
        F.substring_index(F.col("consequent")[0], ":", -1).alias("verdict"),
        "confidence",
        "support",
    )
    return materialize(_for_each_member(without_redundant(materialize(rules)), together))


def without_redundant(rules: DataFrame) -> DataFrame:
    """``rules`` without those that a rule on all but one of their tokens always beats."""
    shorter = F.transform("tokens", lambda left_out: F.array_remove("tokens", left_out))
    beaten = (
        rules.where(F.size("tokens") > 1)
        .select(F.col("tokens").alias("own"), "verdict", F.col("confidence").alias("least"), F.explode(shorter).alias("tokens"))
        .join(rules.select("tokens", "confidence"), "tokens")
        .where("confidence >= least")
        .select(F.col("own").alias("tokens"), "verdict")
    )
    return rules.join(beaten, ["tokens", "verdict"], "left_anti")


def rules_by_token(rules: DataFrame) -> DataFrame:
    """``token`` and the ``rules`` filed under it: each under its least common token."""
    spread = rules.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count("*").alias("n"))
    filed = (
        rules.select("*", F.explode("tokens").alias("token"))
        .join(spread, "token")
        .groupBy("tokens", "verdict", "confidence", "support")
        .agg(F.min(F.struct("n", "token"))["token"].alias("token"))
    )
    entry = F.struct(
        F.col("confidence"), (-F.size("tokens")).alias("brevity"), F.col("support"), F.col("verdict"), F.col("tokens")
    )
    return filed.groupBy("token").agg(F.collect_list(entry).alias("rules"))


def _best(found: Column, own: Column) -> Column:
    """The first in rank of the rules ``found`` whose tokens are all among ``own``."""
    return F.array_max(F.filter(found, lambda r: F.size(F.array_except(r["tokens"], own)) == 0))


def _match_by_index(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``pages`` with ``mined_rule``, looked up in one map that every task holds."""
    index = rules_by_token(rules).agg(F.map_from_entries(F.collect_list(F.struct("token", "rules"))).alias("url_rule_index"))

    def best_match(own: Column) -> Column:
        found = F.flatten(F.array_compact(F.transform(own, lambda t: F.try_element_at(F.col("url_rule_index"), t))))
        return _best(found, own)

    mined = F.when(F.col("fixed_rule").isNull(), let(url_tokens(F.col("url")), best_match))
    return pages.crossJoin(F.broadcast(index)).withColumn("mined_rule", mined).drop("url_rule_index")


def _match_by_join(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``pages`` with ``mined_rule``, from a join of the distinct URLs' tokens with the filed rules."""
    urls = pages.where("fixed_rule is null and url is not null").select(F.col("url").alias("judged_url")).distinct()
    matched = (
        urls.withColumn("own", url_tokens(F.col("judged_url")))
        .withColumn("token", F.explode("own"))
        .join(rules_by_token(rules), "token")
        .select("judged_url", _best(F.col("rules"), F.col("own")).alias("mined_rule"))
        .groupBy("judged_url")
        .agg(F.max("mined_rule").alias("mined_rule"))
    )
    return pages.join(matched, F.col("url") == F.col("judged_url"), "left").drop("judged_url")


def judge_urls(pages: DataFrame, rules: DataFrame, max_broadcast_rules: int = MAX_BROADCAST_RULES) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``mined_tokens``; every row stays.

    A fixed rule decides where one fits. Elsewhere the mined rule of the highest confidence decides
    (then the shorter, then the better supported one), and a URL that no rule fits is allowed. A
    null URL has an empty host and path and is allowed. Columns of ``pages`` with the names of the
    new ones are replaced. Up to ``max_broadcast_rules`` rules travel to every task; more are joined.
    """
    match = _match_by_index if rules.count() <= max_broadcast_rules else _match_by_join
    named = (
        pages.drop("mined_rule")
        .withColumn("host", host_of(F.col("url")))
        .withColumn("path", path_of(F.col("url")))
        .withColumn("fixed_rule", fixed_rule(F.col("host"), F.col("path")))
    )
    return (
        match(named, rules)
        .withColumn("rule", F.col("fixed_rule")["rule"])
        .withColumn("verdict", F.coalesce(F.col("fixed_rule")["verdict"], F.col("mined_rule")["verdict"], F.lit("allow")))
        .withColumn("mined_tokens", F.col("mined_rule")["tokens"])
        .drop("fixed_rule", "mined_rule")
    )


def run_url_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict for every page. A page is bad where its label says toxic or of low quality."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    bad = (F.coalesce("toxic", F.lit(0)) == 1) | (F.coalesce("quality", F.lit(1)) == 0)
    marked = labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("page_id")).agg(F.max(bad).alias("bad"))
    rules = mine_rules(pages.join(marked, "page_id").select("url", "bad"))
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict", "mined_tokens")
