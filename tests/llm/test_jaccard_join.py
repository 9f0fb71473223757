import random

import numpy as np

from claimspark.llm.jaccard_join import _band, _buckets, _first_sizes, _keys, _searches, _sets, differences, jaccard_groups

from .conftest import prose
from .test_near_duplicates import brute, edited


def test_groups_equal_brute_force(docs_of, odd_texts):
    rows = list(enumerate(odd_texts))
    draw = random.Random(4)
    for base in range(60):
        text = prose(base, draw.choice([5, 6, 8, 12, 20, 45, 90, 200]))
        for copy in range(6):
            text = edited(text, copy % 3, base * 100 + copy)
            rows.append((len(rows), text + " more" * (copy == 4)))
    # A passage that many otherwise different texts share.
    rows += [(len(rows) + k, f"{prose(7000, 40)} {prose(5000 + k, 30 + k)}") for k in range(40)]
    draw.shuffle(rows)
    found = jaccard_groups(docs_of(rows)).collect()
    group, sizes = brute(rows)
    assert {r.doc_id: r.component_id for r in found} == group
    assert {r.doc_id: r.n_shingles for r in found} == sizes


def test_every_similar_pair_meets(docs_of):
    """Pairs just at the threshold, where the number of segments is barely enough."""
    rows, pairs = [], []
    for k, size in enumerate([5, 6, 9, 10, 14, 18, 23, 27, 36, 45, 54, 90, 99, 180] * 6):
        draw = np.random.default_rng(k)
        words = [f"w{k}x{i}" for i in range(size + 4)]
        longer = words + [f"v{k}x{i}" for i in range(size // 4)] if draw.random() < 0.5 else words[: -max(1, size // 5)]
        rows += [(2 * k, " ".join(words)), (2 * k + 1, " ".join(longer))]
    group, _ = brute(rows)
    pairs = {(i + 1, i) for i in range(0, len(rows), 2) if group[i] == group[i + 1]}
    assert len(pairs) > 50
    docs = docs_of(rows)
    buckets = _buckets(_keys(docs, 5, 80)).persist()
    searches = _searches(buckets, _sets(docs, 5, 80))
    met = searches.alias("s").join(buckets.where("files").alias("f"), ["key", "cut"]).selectExpr("s.id a", "f.id b").where("a <> b").distinct()
    assert pairs <= {(max(r.a, r.b), min(r.a, r.b)) for r in met.collect()}
    buckets.unpersist()


def test_neighbouring_bands_hold_all_similar_sizes():
    first = _first_sizes(80)
    for size in range(1, 3000):
        own = np.searchsorted(first, size, "right") - 1
        assert np.searchsorted(first, size * 100 // 80, "right") - 1 <= own + 1
        assert _band(int(own), 80).spare(size, 80) >= 0
        assert _band(int(own), 80).segments > differences(size, size, 80)


def test_common_parts_are_left_out(docs_of):
    """Texts that share a long passage but are not similar aren't compared with each other."""
    shared = prose(1, 60)
    docs = docs_of([(k, f"{shared} {prose(100 + k, 90)}") for k in range(300)])
    buckets = _buckets(_keys(docs, 5, 80))
    assert buckets.count() > 300
    assert _searches(buckets, _sets(docs, 5, 80)).count() < 30


def test_odd_keys_and_empty_table(docs_of):
    text = prose(5, 60)
    found = jaccard_groups(docs_of([(None, text), (4, text), (4, text), (7, text), (8, None)])).collect()
    assert sorted(((r.doc_id, r.component_id) for r in found), key=str) == [(4, 4), (4, 4), (7, 4), (8, 8), (None, None)]
    assert jaccard_groups(docs_of([])).count() == 0
