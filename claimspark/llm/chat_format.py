"""Chat formatting: one string per conversation, with a loss mask over what the assistant said.

A conversation's turns are collected as structs and sorted, neighbouring turns of one role are
merged into a block by an array aggregation, and the blocks are joined into one string:

    <|im_start|>role\\ntext<|im_sep|>text<|im_end|>\\n

Control strings inside texts and roles are escaped by a backslash after their first character, which
can be undone exactly. The mask lists the byte ranges of assistant texts, so that reading a range
costs no more than its length. Only Spark expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.llm.expressions import let

START, BETWEEN, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Strings that a chat tokenizer may read as control tokens: the marks above, and those of the
# [INST] template; group 2 holds the backslashes that earlier escapes have put in.
CONTROL = r"([<\[])(\\*)(\||/?s>|/?INST\]|</?SYS>>)"
ESCAPED = r"([<\[])\\(\\*)(\||/?s>|/?INST\]|</?SYS>>)"
LOSS_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def _merged(turns: Column) -> Column:
    """Blocks of neighbouring turns with one role: an array of structs ``role``, ``texts``."""
    block = "struct<role:string,texts:array<string>>"
    empty = F.struct(F.array().cast(f"array<{block}>").alias("done"), F.lit(None).cast(block).alias("open"))

    def add(acc: Column, turn: Column) -> Column:
        grown = F.struct(turn["role"].alias("role"), F.concat(acc["open"]["texts"], F.array(turn["text"])).alias("texts"))
        fresh = F.struct(turn["role"].alias("role"), F.array(turn["text"]).alias("texts"))
        closed = F.when(acc["open"].isNull(), acc["done"]).otherwise(F.array_append(acc["done"], acc["open"]))
        return F.when(
            acc["open"]["role"] == turn["role"], F.struct(acc["done"].alias("done"), grown.alias("open"))
        ).otherwise(F.struct(closed.alias("done"), fresh.alias("open")))

    return F.aggregate(turns, empty, add, lambda acc: F.array_append(acc["done"], acc["open"]))


def _pieces(block: Column) -> Column:
    """The strings of a block in order, each with whether it counts for the loss."""
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    fixed = lambda text: piece(text, F.lit(False))
    texts = F.flatten(
        F.transform(
            block["texts"],
            lambda t, i: F.array(
                fixed(F.when(i > 0, F.lit(BETWEEN)).otherwise(F.lit(""))),
                piece(t, block["role"] == LOSS_ROLE),
            ),
        )
    )
    return F.concat(F.array(fixed(F.concat(F.lit(START), block["role"], F.lit("\n")))), texts, F.array(fixed(F.lit(END + "\n"))))


def _mask(pieces: Column) -> Column:
    """Byte ranges of the pieces that count for the loss."""
    spans = "array<struct<start:bigint,stop:bigint>>"
    first = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(spans).alias("spans"))

    def add(acc: Column, p: Column) -> Column:
        end = acc["at"] + F.octet_length(p["text"])
        span = F.struct(acc["at"].alias("start"), end.alias("stop"))
        return F.struct(end.alias("at"), F.when(p["loss"], F.array_append(acc["spans"], span)).otherwise(acc["spans"]).alias("spans"))

    return F.aggregate(pieces, first, add, lambda acc: acc["spans"])


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_mask``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; more columns are ignored. Null roles
    and texts count as empty, null turn numbers come first, and repeated rows are kept, in the order
    of their role and text. Rows without a ``conv_id`` form one conversation.
    """
    line_free_role = F.regexp_replace(F.coalesce("role", F.lit("")), "\n", " ")
    turn = F.struct(
        F.col("turn"), escape(line_free_role).alias("role"), escape(F.coalesce("text", F.lit(""))).alias("text")
    )
    blocks = _merged(F.sort_array(F.collect_list(turn)))
    pieces = F.flatten(F.transform(F.col("blocks"), _pieces))
    return (
        turns.groupBy("conv_id")
        .agg(blocks.alias("blocks"))
        .select(
            "conv_id",
            let(
                pieces,
                lambda p: F.struct(F.array_join(F.transform(p, lambda x: x["text"]), "").alias("formatted"), _mask(p).alias("loss_mask")),
            ).alias("chat"),
        )
        .select("conv_id", "chat.formatted", "chat.loss_mask")
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of structs ``role`` and ``text``, unescaped."""
    blocks = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda _, i: i > 0)

    def turns(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        body = F.substr(block, F.char_length(role) + 2)
        texts = F.split(F.substr(body, F.lit(1), F.char_length(body) - len(END) - 1), r"<\|im_sep\|>")
        return F.transform(texts, lambda t: F.struct(unescape(role).alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def read_loss_text(formatted: Column, loss_mask: Column) -> Column:
    """All text under the loss mask, unescaped, in order and with nothing between."""
    return let(
        F.encode(formatted, "UTF-8"),
        lambda raw: F.array_join(
            F.transform(
                loss_mask,
                lambda s: unescape(
                    F.decode(F.substring(raw, (s["start"] + 1).cast("int"), (s["stop"] - s["start"]).cast("int")), "UTF-8")
                ),
            ),
            "",
        ),
    )


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Counts and digests of formatted conversations, read back from the strings and their masks."""
    turns = read_turns(F.col("formatted"))
    loss = read_loss_text(F.col("formatted"), F.col("loss_mask"))
    said = lambda t: F.array_join(F.transform(t, lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    return formatted.select(
        "conv_id",
        let(turns, lambda t: F.struct(F.size(t).cast("long").alias("n"), F.sha2(said(t), 256).alias("sha"))).alias("turns"),
        let(loss, lambda x: F.struct(F.char_length(x).cast("long").alias("n"), F.sha2(x, 256).alias("sha"))).alias("loss"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    ).select(
        "conv_id",
        F.col("turns.n").alias("n_turns"),
        F.col("turns.sha").alias("turns_sha256"),
        F.col("loss.n").alias("loss_chars"),
        F.col("loss.sha").alias("loss_sha256"),
        "formatted_chars",
    )
