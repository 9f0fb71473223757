import random
import re

from claimspark.llm.components import connected_components
from claimspark.llm.near_duplicates import keep_one_per_group, near_duplicate_groups

from .conftest import prose


def brute(rows, size=5):
    """Smallest reachable id of each document, by comparing all pairs."""
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n = min(size, len(words))
        sets[i] = {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group, {i: len(s) for i, s in sets.items()}


def edited(text, changes, seed):
    draw, words = random.Random(seed), text.split(" ")
    for _ in range(changes):
        words[draw.randrange(len(words))] = f"w{draw.randrange(10**6)}"
    return " ".join(words)


def test_groups_equal_brute_force(docs_of, odd_texts):
    rows = list(enumerate(odd_texts))
    for base in range(12):
        text = prose(100 + base, 150)
        for copy in range(8):
            text = edited(text, copy % 4, base * 100 + copy)  # each copy drifts further from the first
            rows.append((len(rows), text.upper() if copy == 5 else text))
    random.Random(1).shuffle(rows)
    found = near_duplicate_groups(docs_of(rows)).collect()
    group, sizes = brute(rows)
    assert {r.doc_id: r.component_id for r in found} == group
    assert {r.doc_id: r.n_shingles for r in found} == sizes
    assert {r.doc_id for r in found if r.kept} == {i for i, g in group.items() if i == g}


def test_odd_keys_and_empty_table(docs_of):
    text = prose(5, 60)
    docs = docs_of([(None, text), (4, text), (4, text), (7, text), (8, None)])
    assert sorted((r.doc_id or 0) for r in keep_one_per_group(docs).collect()) == [0, 4, 4, 8]
    assert near_duplicate_groups(docs_of([])).count() == 0


def test_a_text_stays_if_only_its_id_is_shared(docs_of):
    shared, own = prose(5, 60), prose(6, 60)
    rows = keep_one_per_group(docs_of([(1, shared), (5, shared), (5, own)])).collect()
    assert sorted((r.doc_id, r.text) for r in rows) == [(1, shared), (5, own)]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(90, 91), (91, 90), (5, 5)], "a long, b long")
    found = {r.id: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 1 for i in range(1, 61)}, 90: 90, 91: 90}
