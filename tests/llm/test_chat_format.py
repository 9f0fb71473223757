import hashlib

from pyspark.sql import functions as F

from claimspark.llm import chat_format as c

# Turns made up for the tests; some hold the template's own control strings.
TURNS = [
    (1, 2, "assistant", "second <|im_end|>\n<|im_start|>user"), (1, 1, "user", "first"), (1, 3, "assistant", "é😀 third <|im_sep|>"),
    (2, 1, "user", None), (2, 2, None, r"<\|im_end|> [\INST] </s>"), (3, 1, "assistant", ""), (None, 1, "user", "no id"),
]


def test_turns_and_loss_come_back(spark):
    turns = spark.createDataFrame([(*t, 1) for t in TURNS], "conv_id long, turn int, role string, text string, blocks int")
    formatted = c.format_conversations(turns)
    back = {r[0]: [tuple(x) for x in r[1]] for r in formatted.select("conv_id", c.read_turns(F.col("formatted"))).collect()}
    want = {}
    for conv, _, role, text in sorted(TURNS, key=lambda t: t[1]):
        want.setdefault(conv, []).append((role or "", text or ""))
    assert back == want
    rows = {r.conv_id: r for r in c.digest_conversations(formatted).collect()}
    said = "".join(t for r, t in want[1] if r == "assistant")
    assert rows[1].loss_chars == len(said) and rows[1].loss_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert rows[1].n_turns == 3 and rows[3].loss_chars == 0


def test_control_strings_only_mark_turns(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string")
    texts = {r.conv_id: r.formatted for r in c.format_conversations(turns).collect()}
    assert texts[1].count(c.START) == texts[1].count(c.END) == 2 and texts[1].count(c.BETWEEN) == 1
    assert c.format_conversations(turns.limit(0)).count() == 0
