"""Personal data in texts: email and IP addresses, card and phone numbers.

Patterns find the usual forms. A character tagger (bidirectional LSTM with CRF transitions) adds
spans in forms that no pattern covers: ``anna (at) mail (dot) example``, a card number in groups with
dots, a phone number without its plus. It learns from a bounded sample of the patterns' own spans in
the corpus, each also rewritten into such forms, and from numbers that are none of these.

Every span needs a digit, an ``@`` or an ``(at)``, so the tagger only reads the surroundings of those.
They are cut into overlapping windows. A span counts where its middle lies in the part of the text
that its window decides, and overlapping spans are settled over the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.llm.span_tagger import WIDTH, SpanTagger, character_codes, spans_of
from claimspark.settings import materialize

KINDS = ("email", "ip", "card", "phone")
# Most windows that the tagger learns from. They are drawn by hash from all windows of the corpus.
TRAINING_WINDOWS = 3000
CONTEXT = 24  # characters read on either side of a digit or at sign
LONGEST_LESSON = 40  # characters of the longest value that the tagger learns from
WINDOWS_AT_ONCE = 512

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SIGNAL = re.compile(r"[0-9]+|@|[(\[]at[)\]]", re.IGNORECASE)
# What is left of a domain after any of its parts: a word after a bracket or at sign, then words after dots.
_REST_OF_DOMAIN = re.compile(r"(?:(?<=[)\]@])\s?[A-Za-z0-9-]+)?(?:(?:\.|\s?[(\[]dot[)\]]\s?| dot )[A-Za-z0-9-]+)*", re.IGNORECASE)

Span = tuple[int, int, int]  # start, kind, end


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Email addresses, from their ``@`` outwards, so that long words are not tried at every letter."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(done, at + 1))


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ip(text: str) -> bool:
    parts = re.findall("[0-9]+", text)
    return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in parts)


def _is_card(text: str) -> bool:
    digits = _digits(text)
    if not 14 <= len(digits) <= 19:
        return False
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _is_phone(text: str) -> bool:
    return 10 <= len(_digits(text)) <= 15


def pattern_spans(text: str) -> list[Span]:
    """Spans of the usual forms, sorted by start and kind; of one kind they never overlap."""
    spans = [(start, 0, end) for start, end in _emails(text)]
    for kind, pattern, holds in ((1, _IP, _is_ip), (2, _CARD, _is_card), (3, _PHONE, _is_phone)):
        spans += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if holds(m[0])]
    return sorted(spans)


def _regions(text: str) -> Iterator[tuple[int, int]]:
    """Surroundings of digits and at signs, joined where they touch."""
    start = end = None
    for m in _SIGNAL.finditer(text):
        if end is None or m.start() - CONTEXT > end:
            if end is not None:
                yield start, end
            start = max(0, m.start() - CONTEXT)
        end = min(len(text), m.end() + CONTEXT)
    if end is not None:
        yield start, end


def _windows(text: str) -> Iterator[tuple[int, int, int]]:
    """Windows as (start, first place decided, end of the places decided); each place is decided once."""
    for start, end in _regions(text):
        low = start
        for at in range(start, max(start + 1, end - WIDTH // 2), WIDTH // 2):
            last = at + WIDTH >= end
            high = end if last else at + 3 * WIDTH // 4
            yield at, low, high
            low = high


def _plausible(kind: int, text: str) -> bool:
    """Whether a tagged span has the value that its kind needs."""
    if kind == 0:
        return bool(re.search(r"\w\s*(@|[(\[]at[)\]])\s*\w", text, re.IGNORECASE)) and len(text) >= 6
    return not re.search("[^\\W\\d_]", text) and (_is_ip, _is_card, _is_phone)[kind - 1](text)


def _cut_inside(text: str, start: int, end: int) -> bool:
    """Whether the span's digits go on beyond it."""
    return text[start].isdigit() and text[max(0, start - 1) : start].isalnum() or text[end - 1].isdigit() and text[end : end + 1].isalnum()


def _whole_address(text: str, start: int, end: int) -> tuple[int, int]:
    """The span of an address, up to the ends of the words it begins and ends in: names may be longer than
    what the tagger reads before an at sign."""
    while start > 0 and text[start] in _LOCAL and text[start - 1] in _LOCAL:
        start -= 1
    while end < len(text) and text[end - 1].isalnum() and text[end].isalnum():
        end += 1
    return start, _REST_OF_DOMAIN.match(text, end).end()


def tagged_spans(texts: Iterable[str], tagger: SpanTagger) -> Iterator[list[Span]]:
    """For each text the tagger's plausible spans, sorted; they do not overlap."""
    for text in texts:
        found: list[Span] = []
        windows = list(_windows(text))
        for i in range(0, len(windows), WINDOWS_AT_ONCE):
            part = windows[i : i + WINDOWS_AT_ONCE]
            for (at, low, high), tags in zip(part, tagger.tags(character_codes([text[w[0] : w[0] + WIDTH] for w in part]))):
                for kind, start, end in spans_of(tags):
                    start, end = at + start, min(len(text), at + end)
                    decides = low <= (start + end) // 2 < high
                    if kind == 0 and decides:
                        start, end = _whole_address(text, start, end)
                    if decides and _plausible(kind, text[start:end]) and not _cut_inside(text, start, end):
                        found.append((start, kind, end))
        settled: list[Span] = []
        for span in sorted(found, key=lambda s: (s[0], -s[2])):
            if not settled or span[0] >= settled[-1][2]:
                settled.append(span)
        yield settled


def _rewritten(kind: int, value: str, rng: np.random.Generator) -> str:
    """The value in a form that the patterns miss."""
    pick = lambda *forms: forms[rng.integers(len(forms))]
    if kind == 0:
        name, _, domain = value.partition("@")
        return name + pick(" (at) ", "(at)", " [at] ", "[at]", " @ ") + domain.replace(".", pick(".", " (dot) ", "[dot]", " dot "))
    if kind == 1:
        return value.replace(".", pick("[.]", "(.)", " . ", ","))
    digits = _digits(value)
    if kind == 2:
        return pick(".", "/", "_", " - ").join(digits[i : i + 4] for i in range(0, len(digits), 4))
    area, middle, rest = digits[-10:-7], digits[-7:-4], digits[-4:]
    return pick(f"({area}) {middle}-{rest}", f"{area}-{middle}-{rest}", f"{area}.{middle}.{rest}", f"00{digits[:-10]} {area} {middle} {rest}", f"{area}/{middle}{rest}")


def _other_number(rng: np.random.Generator) -> str:
    """A number that is no personal data: a date, an amount, a version, an identifier."""
    n = lambda low, high: int(rng.integers(low, high))
    forms = (
        f"{n(1900, 2100)}-{n(1, 13):02}-{n(1, 29):02}", f"{n(1, 29)}.{n(1, 13)}.{n(1900, 2100)}", f"{n(0, 24):02}:{n(0, 60):02}:{n(0, 60):02}",
        f"${n(1, 1000)},{n(0, 1000):03}.{n(0, 100):02}", f"{n(0, 20)}.{n(0, 20)}.{n(0, 100)}", rng.bytes(n(4, 21)).hex(), f"{n(1, 10**9)}", f"{n(1, 100)} @ {n(1, 100)}",
        f"{n(1, 10**6)}-{n(1, 10**6)}", f"{n(1900, 2000)}-{n(2000, 2100)}", f"{n(1, 100)}%",
    )
    return forms[n(0, len(forms))]


def training_set(samples: pd.DataFrame, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Codes and tags from rows of ``before``, ``kind``, ``value``, ``after``.

    Each row gives the value as it stands, a rewritten form and another number in its place.
    """
    rng = np.random.default_rng(seed)
    windows, tags = [], []
    for before, kind, value, after in samples[["before", "kind", "value", "after"]].itertuples(index=False):
        for form, tag in ((value, 2 * kind + 1), (_rewritten(kind, value, rng), 2 * kind + 1), (_other_number(rng), 0)):
            lead = before[len(before) - int(rng.integers(0, len(before) + 1)) :]
            row = np.zeros(WIDTH, np.int64)
            if tag:
                row[len(lead) : len(lead) + len(form)] = tag + 1
                row[len(lead) : len(lead) + 1] = tag
            windows.append(lead + form + after)
            tags.append(row)
    return character_codes(windows), np.array(tags)


def labelled_spans(docs: DataFrame, most: int = TRAINING_WINDOWS) -> pd.DataFrame:
    """At most ``most`` of the patterns' distinct values, each with the text around one of its places, drawn by hash.

    Values of more than ``LONGEST_LESSON`` characters would not fit a window and are not drawn.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (text[max(0, start - CONTEXT) : start], kind, text[start:end], text[end : end + CONTEXT])
                for text in batch["text"]
                for start, kind, end in pattern_spans(text)
                if end - start <= LONGEST_LESSON
            ]
            yield pd.DataFrame(rows, columns=["before", "kind", "value", "after"]).drop_duplicates(["kind", "value"])

    spans = docs.where("text is not null").select("text").mapInPandas(cut, "before string, kind int, value string, after string")
    place = F.min(F.struct("before", "after")).alias("place")
    values = materialize(spans.groupBy("kind", "value").agg(place).withColumn("draw", F.pmod(F.xxhash64("value", "kind"), F.lit(1 << 30))))
    # A limit on the draw leaves little more than ``most`` rows, so that tasks don't each send as many.
    share = min(1.0, (most + 8 * most**0.5) / max(1, values.count()))
    drawn = values.where(F.col("draw") <= int(share * (1 << 30))).orderBy("draw", "value", "kind").limit(most)
    return drawn.select("place.before", "kind", "value", "place.after").toPandas()


def train_tagger(samples: pd.DataFrame) -> SpanTagger | None:
    """A tagger fitted to labelled spans; none without any."""
    return SpanTagger(len(KINDS)).fit(*training_set(samples)) if len(samples) else None


def find_personal_data(docs: DataFrame, tagger: SpanTagger | None) -> DataFrame:
    """``docs`` with ``spans``: an array of structs ``kind``, ``start``, ``end`` and ``by_pattern``.

    Places count characters, with the end exclusive; spans are sorted by start, then in the order of
    ``KINDS``. Null and empty texts have no spans. All rows and other columns stay; a column named
    ``spans`` is replaced. Tagged spans that overlap one of the patterns' are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    @F.pandas_udf("array<struct<kind:string,start:int,end:int,by_pattern:boolean>>")
    def find(texts: pd.Series) -> pd.Series:
        own, rows = shared.value, []
        texts = texts.fillna("")
        tagged = tagged_spans(texts, own) if own else ([] for _ in texts)
        for text, extra in zip(texts, tagged):
            spans = [(*s, True) for s in pattern_spans(text)]
            spans += [(*s, False) for s in _apart(extra, spans)]
            rows.append([{"kind": KINDS[k], "start": a, "end": b, "by_pattern": p} for a, k, b, p in sorted(spans)])
        return pd.Series(rows, dtype=object)

    return docs.withColumn("spans", find(F.col("text")))


def _apart(extra: list[Span], spans: list[tuple]) -> Iterator[Span]:
    """Spans of ``extra`` that overlap none of ``spans``; both are sorted by start."""
    reach, i = 0, 0
    for span in extra:
        while i < len(spans) and spans[i][0] < span[2]:
            reach, i = max(reach, spans[i][2]), i + 1
        if reach <= span[0]:
            yield span


def run_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of the patterns' spans, and all spans, of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs, train_tagger(labelled_spans(docs)))
    said = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    sure = F.filter("spans", lambda s: s["by_pattern"])
    of_kind = lambda kind: F.size(F.filter("sure", lambda s: s["kind"] == kind))
    counts = [of_kind(k).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", "spans", sure.alias("sure")).select(
        "doc_id", *counts, F.sha2(said(F.col("sure")), 256).alias("base_sha256"), said(F.col("spans")).alias("spans")
    )
