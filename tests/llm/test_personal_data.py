import re

import pandas as pd

from claimspark.llm import personal_data as p

from .conftest import prose

# Addresses and numbers here are made up for the tests.
FORMS = [
    "a.b@c-d.example.org. and x@y or @z.com a@b@c.de", "1.2.3.4 256.1.1.1 1.2.3.4.5.6.7.8 001.02.3.255", "4111 1111 1111 1111 4111-1111-1111-1112 12 34",
    "+1 (555) 010-9999 +12 +49.30.1234567 8", "4111111111111111@mail.example 10.0.0.1@x.yz",
]
PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]",
]


def brute(text):
    digits = lambda m: [int(c) for c in m if c.isdigit()]
    luhn = lambda d: sum(d[-1::-2]) + sum(x * 2 - 9 * (x > 4) for x in d[-2::-2])
    holds = [
        lambda m: True,
        lambda m: all(int(x) <= 255 for x in m.split(".")),
        lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m)) % 10 == 0,
        lambda m: 10 <= len(digits(m)) <= 15,
    ]
    return sorted((m.start(), k, m.end()) for k, x in enumerate(PATTERNS) for m in re.finditer(x, text) if holds[k](m[0]))


def test_pattern_spans_equal_plain_patterns(odd_texts):
    for text in [*FORMS, " ".join(FORMS), *(t for t in odd_texts if t)]:
        assert p.pattern_spans(text) == brute(text)


def samples(first, n):
    """Labelled values with text around them."""
    rows = []
    for i in range(first, first + n):
        value = [f"{prose(i, 1)}@{prose(i + 1, 1)}.example", f"10.{i % 256}.{i * 7 % 256}.9", "4111 1111 1111 1111", f"+1 555 {i * 37 % 900 + 100} {i * 91 % 9000 + 1000}"][i % 4]
        rows.append((prose(i, 6)[:23] + " ", i % 4, value.replace("..", "."), " " + prose(i + 9, 6)[:23]))
    return pd.DataFrame(rows, columns=["before", "kind", "value", "after"])


def test_tagger_finds_unseen_forms_and_operator_keeps_rows(docs_of, odd_texts):
    tagger = p.train_tagger(samples(0, 800))
    held_out = samples(5000, 200)
    codes, tags = p.training_set(held_out, seed=3)
    exact = (tagger.tags(codes) == tags).all(axis=1).mean()
    assert exact > 0.85
    unseen = [r for r in held_out.itertuples() if r.kind in (1, 2)]
    broken = lambda r: r.value.replace(".", "[.]") if r.kind == 1 else r.value.replace(" ", "/")
    docs = docs_of([*enumerate(odd_texts), (90, FORMS[0]), *((100 + i, r.before + broken(r) + r.after) for i, r in enumerate(unseen))])
    found = p.find_personal_data(docs, tagger)
    assert sorted(found.columns) == sorted(docs.columns)
    rows = {r.doc_id: r.spans for r in found.collect()}
    assert len(rows) == docs.count() and rows[0] == rows[1] == []
    assert [(s.start, s.end) for s in rows[90] if s.by_pattern] == [(a, b) for a, _, b in brute(FORMS[0])]
    places = [(len(r.before), len(r.before) + len(broken(r))) for r in unseen]
    right = [places[i] in [(s.start, s.end) for s in rows[100 + i] if not s.by_pattern] for i in range(len(unseen))]
    assert sum(right) > 0.8 * len(right)


def test_no_labels_and_empty_table(docs_of):
    assert p.train_tagger(p.labelled_spans(docs_of([(1, "nothing"), (2, None)]))) is None
    assert p.find_personal_data(docs_of([]), None).count() == 0


def test_long_names_are_not_cut(docs_of):
    tagger = p.train_tagger(samples(0, 800))
    for address in ("christopher.montgomery-featherstone (at) mail.example", "christopher.montgomery-featherstone (at) mail (dot) example"):
        text = f"please write to {address} soon. Thanks"
        rows = p.find_personal_data(docs_of([(1, text)]), tagger).collect()
        assert [text[s.start : s.end] for s in rows[0].spans] == [address]


def test_values_in_many_documents_are_learned_once(docs_of):
    docs = docs_of([(i, f"{prose(i, 5)} sales@shop.example {prose(i + 1, 5)} u{i % 7}@mail.example") for i in range(200)])
    found = p.labelled_spans(docs, most=5)
    assert len(found) == 5 and found["value"].nunique() == 5
    assert len(p.labelled_spans(docs)) == 8
