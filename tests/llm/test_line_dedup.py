import random

from pyspark.sql import functions as F

from claimspark.llm.line_dedup import _filled_units, _units, remove_repeated_lines

from .conftest import prose


def cleaned(docs):
    return {r.doc_id: (r.text, r.removed_windows) for r in remove_repeated_lines(docs).collect()}


def test_later_passages_go_and_overlaps_merge(docs_of):
    found = cleaned(docs_of([(1, "a\nb\nc\nd\ne"), (2, "x\na\nb\n\nc\nd\ny"), (3, "a\nb\nz"), (4, "q\nr\ns\nmid\nq\nr\ns")]))
    assert found == {1: ("a\nb\nc\nd\ne", 0), 2: ("x\ny", 2), 3: ("a\nb\nz", 0), 4: ("q\nr\ns\nmid", 1)}


def test_odd_rows_stay(docs_of, odd_texts):
    docs = docs_of([*enumerate(odd_texts), (None, "a\nb\nc"), (70, "a\nb\nc")])
    rows = remove_repeated_lines(docs)
    assert rows.columns == [*docs.columns, "removed_windows"] and rows.count() == docs.count()
    found = cleaned(docs)
    assert all(found[i] == (t, 0) for i, t in enumerate(odd_texts[:-1]))
    assert odd_texts[-1] == odd_texts[-2] and found[len(odd_texts) - 1][0] == ""
    assert found[None] == ("a\nb\nc", 0) and found[70] == ("", 1)
    assert remove_repeated_lines(docs_of([])).count() == 0


def test_repeated_rows_of_one_document_are_alike(docs_of):
    assert cleaned(docs_of([(1, "a\nb\nc"), (1, "a\nb\nc")])) == {1: ("a\nb\nc", 0)}


def test_first_place_stays_in_a_text_that_repeats_itself(docs_of):
    found = cleaned(docs_of([(1, "\n".join("a" * 9)), (2, "a\na\na\na"), (3, "p\nq\np\nq\np\nq")]))
    assert [found[i][0] for i in (1, 2, 3)] == ["a\na\na", "", "p\nq\np\nq\np\nq"]


def test_passages_on_one_or_two_lines_go(docs_of):
    long_line = prose(1, 60).replace(".", ",")
    found = cleaned(docs_of([
        (1, f"One here. {prose(2, 40)}\nend"), (2, f"Other start. {prose(2, 40)}\nlast"), (3, f"a\n{long_line}\nb"), (4, f"c\n{long_line}\nd"),
        (5, "short text"), (6, "short text"), (7, "short text, but another"),
    ]))
    assert [found[i][0] for i in (2, 4, 5, 6, 7)] == ["Other start. \nlast", "c\nd", "short text", "", "short text, but another"]


def test_equals_a_plain_search_for_repeated_runs(docs_of):
    """Texts of short lines against a loop over all runs of three lines, in order of ``doc_id``."""
    draw = random.Random(2)
    rows = [(i, "\n".join(draw.choice("abcdef") for _ in range(draw.randint(3, 14)))) for i in range(60)]
    seen, want = {}, {}
    for i, text in rows:
        lines, gone = text.split("\n"), set()
        for k in range(len(lines) - 2):
            first = seen.setdefault(tuple(lines[k : k + 3]), (i, k))
            if first[0] != i or k > first[1] + 2:
                gone.update(range(k, k + 3))
        want[i] = "\n".join(line for k, line in enumerate(lines) if k not in gone)
    assert {i: text for i, (text, _) in cleaned(docs_of(rows)).items()} == want


def test_units_read_off_are_those_that_splitting_gives(spark, odd_texts):
    texts = [*odd_texts, "a. b", "a.\tb\r\n c!  d? e.\n\n", "... . . x", "a. \n b", "!" * 100_000, ". " * 50_000, "x.\n y . z"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    split = F.filter(_units(F.col("text")), lambda unit: unit != "")
    assert rows.where(~split.eqNullSafe(_filled_units(F.col("text")))).isEmpty()
