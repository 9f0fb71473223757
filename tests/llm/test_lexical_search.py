import math
import re
from collections import Counter

import numpy as np

from claimspark.llm.lexical_search import Heaps, search_items

from .conftest import prose



def terms_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def brute(rows, items):
    """Every item against every document, in whole numbers."""
    counted = [(i, Counter(terms_of(text))) for i, text in rows]
    n_docs, n_terms = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    found = []
    for item, text in items:
        scored = []
        for i, c in counted:
            length = 10 + 90 * c.total() * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * length))
                for t in set(terms_of(text)) if c[t]
            )
            if score > 0 and i is not None:
                scored.append((-score, i))
        found += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:10], 1)]
    return sorted(found, key=str)


def test_results_equal_brute_force(spark, docs_of, odd_texts):
    rows = list(enumerate(odd_texts))
    rows += [(len(rows) + k, prose(k % 40, 20 + k)) for k in range(300)]
    rows += [(None, prose(3, 50)), (7, prose(3, 50)), (7, prose(3, 50))]
    items = [(k, " ".join(prose(k, 60).split()[5:25])) for k in range(25)]
    items += [(90, None), (91, "..."), (92, "ONE naïve 東京 12345 one"), (93, prose(1, 300)), (93, prose(1, 300)), (None, "two words")]
    found = search_items(docs_of(rows), spark.createDataFrame(items, "item_id long, text string"))
    got = sorted((tuple(r) for r in found.collect()), key=str)
    assert got == brute(rows, items)
    assert any(rank == 10 for _, rank, _, _ in got)


def test_empty_tables(spark, docs_of):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert search_items(docs_of([]), items).count() == 0
    assert search_items(docs_of([(1, None), (2, " ")]), items).count() == 0
    assert search_items(docs_of([(1, "a")]), items.limit(0)).count() == 0


def test_items_in_several_blocks(spark, docs_of, monkeypatch):
    rows = [(k, prose(k, 40)) for k in range(50)]
    items = [(k, prose(k, 12)) for k in range(9)]
    monkeypatch.setattr("claimspark.llm.lexical_search.BLOCK_TERMS", 70)
    found = search_items(docs_of(rows), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((tuple(r) for r in found.collect()), key=str) == brute(rows, items)


def test_heaps_keep_the_lowest_ids_of_equal_scores():
    heaps = Heaps(1)
    for start in (40, 0, 20):
        heaps.add(np.arange(start, start + 20), np.full((20, 1), 5))
    assert heaps.ids[0].tolist() == list(range(10))
