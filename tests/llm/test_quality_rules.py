import re
from collections import Counter
from math import comb

import pytest
from pyspark.sql import functions as F

from claimspark.llm import quality_rules as q

from .conftest import prose


def brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_counts_equal_brute_force(docs_of, odd_texts):
    texts = [*odd_texts, "a b c a b c a b\nx\nx \nx\n#$", "a a a a a", "a b a b a", prose(2, 40) + " " + prose(2, 40)]
    c = F.col("quality_counts")
    rows = q.with_counts(docs_of(enumerate(texts))).select(
        "doc_id", c["words"]["n_words"], c["word_chars"], c["n_symbols"], c["lines"]["n_dup_lines"], c["words"]["n_repeat_words"]
    )
    assert [tuple(r)[1:] for r in sorted(rows.collect())] == [brute(t) for t in texts]


@pytest.mark.parametrize("failures,trials", [(0, 10), (3, 200), (12, 900)])
def test_binomial_tail_is_exact(spark, failures, trials):
    tail = spark.range(1).select(q.binomial_tail(F.lit(failures).cast("long"), F.lit(trials).cast("long"), 0.02)).head()[0]
    assert tail == pytest.approx(sum(comb(trials, i) * 0.02**i * 0.98 ** (trials - i) for i in range(failures + 1)))


def test_certified_cutoff_drops_bad_and_keeps_good_documents(spark, docs_of):
    good = [(i, prose(i, 80)) for i in range(600)]
    bad = [(i, prose(i, 60) + " #$%" * 40) for i in range(600, 700)]
    labels = spark.createDataFrame([(i, int(i < 600)) for i in range(700)] + [(None, 1), (5, None), (9999, 0)], "doc_id long, quality int")
    docs = docs_of([*good, *bad, (None, None)])
    kept = q.keep_good_documents(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(600))


def test_without_labels_only_base_limits_count(spark, docs_of):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    docs = docs_of([(1, prose(1, 80) + " #$%" * 40), (2, "short"), (3, None)])
    assert [r.doc_id for r in q.keep_good_documents(docs, labels).collect()] == [1]
    assert q.keep_good_documents(docs_of([]), labels).count() == 0
