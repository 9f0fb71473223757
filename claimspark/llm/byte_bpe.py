"""Byte-level BPE as a finite-state transducer, and its inverse.

The merges are compiled into a transducer that reads a word byte by byte. It rests on two facts:
every prefix of a word has one encoding, and a token may follow another exactly if merging their
joined bytes gives these two tokens back. A token may be under way at several places at once; the
state stands for all of them, and is named by the longest run of bytes read last that begins some
token. States and moves are made when first reached (the automaton is determinised lazily), and
there are at most as many as the vocabulary has prefixes. After each byte the state lists the
tokens that may end there, and the first that may follow what precedes it is the last token of the
prefix. Tokens are emitted once every place that is still open agrees on them.

Decoding goes from ids to bytes and from bytes to text by an incremental UTF-8 state machine, so a
stream of ids can be cut anywhere, also inside a character.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.llm.library_tokens import read_file

# How rank files of this kind split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Most entries of the tables that a Python worker keeps of token pairs, of pieces between spaces and of the words in
# these (up to a length): about 130 MB. A worker outlives its tasks, so its tables also take memory from the jobs that
# come next. Forgotten entries are worked out again, which costs time and changes no result.
MAX_PAIRS = 300_000
MAX_WORDS = 200_000
MAX_PARTS = 100_000
LONGEST_KEPT = 64
# Bytes of a word after which settled tokens are emitted, so that very long words need no more memory.
EMIT_EVERY = 4096
# Ids that a whole text's decoding takes from the stream in one step.
DECODE_AT_ONCE = 4096


class Transducer:
    """Encodes and decodes with the ranks of one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        # Prefix tree: 256 * node + byte to node, in the order of its nodes; node 0 is the root.
        self.child: dict[int, int] = {}
        self.token_at: dict[int, int] = {}
        self.length = {rank: len(token) for token, rank in ranks.items()}
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                node = self.child.setdefault(256 * node + byte, len(self.child) + 1)
            if self.merge(token) == (rank,):
                self.token_at[node] = rank
        self._edges = [0, *self.child]
        self._moves: dict[int, int] = {}
        self._shorter: dict[int, int] = {0: 0}
        self._endings: dict[int, tuple[tuple[int, int, dict[int, bool]], ...]] = {0: ()}
        # For each token, which others it may follow as far as known; -1 stands for the start of a word.
        self._after: dict[int, dict[int, bool]] = {}
        self._n_pairs = 0
        self._halves: dict[int, tuple[int, int] | None] = {}
        # Words met of late, and those met before them: words in use move on, the others are forgotten.
        self._words: dict[str, tuple[int, ...]] = {}
        self._older_words: dict[str, tuple[int, ...]] = {}
        # Pieces between spaces often differ in their punctuation alone and share their words.
        self._known_ids = lru_cache(MAX_PARTS)(self._ids_of)
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._odd_space = re.compile(r" \s| $|[\x1c-\x1f]").search

    def merge(self, word: bytes, below: int | None = None) -> tuple[int, ...]:
        """The definition: merge the neighbours of lowest rank, leftmost first, until none can be.

        With ``below``, only merges of a lower rank are made.
        """
        parts = [word[i : i + 1] for i in range(len(word))]
        while len(parts) > 1:
            joined = [(self.ranks.get(a + b, len(self.ranks) + 256), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
            rank, i = min(joined)
            if rank not in self.bytes_of or below is not None and rank >= below:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return tuple(self.ranks[p] for p in parts)

    def _may_follow(self, first: int, second: int) -> bool:
        if self._n_pairs >= MAX_PAIRS:
            for known in self._after.values():
                known.clear()
                known[-1] = True
            self._n_pairs = 0
        self._n_pairs += 1
        fits = self._after[second][first] = self._stay_apart(first, second)
        return fits

    def _halves_of(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; none for a single byte."""
        if token not in self._halves:
            word = self.bytes_of[token]
            parts = self.merge(word, below=token)
            self._halves[token] = (parts[0], parts[1]) if len(parts) == 2 else None
        return self._halves[token]

    def _stay_apart(self, first: int, second: int) -> bool:
        """Whether merging the joined bytes of two tokens gives these two back.

        Merges are undone from the last to the first, on the side where the later one was made. The tokens that then
        touch must not have a merge of their own that would have come before the one undone: on a tie, the left comes first.
        """
        ranks, bytes_of = self.ranks, self.bytes_of
        limit = len(ranks) + 256
        while True:
            joined = ranks.get(bytes_of[first] + bytes_of[second])
            if joined is not None and joined < limit:
                return False
            left, right = self._halves_of(first), self._halves_of(second)
            if left is None and right is None:
                return True
            if right is None or left is not None and first > second:
                limit, first = first, left[1]
            else:
                limit, second = second + 1, right[0]

    def _move(self, node: int, byte: int) -> int:
        """State after ``byte``: the longest prefix of a token that ends here."""
        key = 256 * node + byte
        following = self._moves.get(key)
        if following is None:
            following = self.child.get(key)
            if following is None:
                following = self._move(self._next_shorter(node), byte) if node else 0
            self._moves[key] = following
            self._tokens_ending(following)
        return following

    def _next_shorter(self, node: int) -> int:
        """The next shorter prefix of a token that ends where ``node`` does."""
        known = self._shorter.get(node)
        if known is None:
            parent, byte = divmod(self._edges[node], 256)
            known = self._shorter[node] = self._move(self._next_shorter(parent), byte) if parent else 0
        return known

    def _tokens_ending(self, node: int) -> tuple[tuple[int, int, dict[int, bool]], ...]:
        """Tokens that may end in this state, longest first, with their lengths and what is known of tokens before them."""
        known = self._endings.get(node)
        if known is None:
            token = self.token_at.get(node)
            own = () if token is None else ((token, self.length[token], self._after.setdefault(token, {-1: True})),)
            known = self._endings[node] = own + self._tokens_ending(self._next_shorter(node))
        return known

    def _path(self, last: list[int], place: int) -> list[int]:
        """Places at which tokens end on the way to ``place``, latest first."""
        places = []
        while place > 0:
            places.append(place)
            place -= self.length[last[place]]
        return places

    def encode_word(self, word: bytes) -> list[int]:
        """Tokens of one word (a match of the split pattern)."""
        whole = self.ranks.get(word)
        if whole is not None:
            return [whole]
        moves, endings, long = self._moves, self._endings, len(word) > EMIT_EVERY
        out: list[int] = []
        node, last = 0, [-1]  # last[i]: the last token of the encoding up to place i
        for byte in word:
            following = moves.get(256 * node + byte)
            node = self._move(node, byte) if following is None else following
            for token, length, after in endings[node]:
                if long and length > len(last):
                    continue  # it would begin among tokens that are settled
                before = last[-length]
                fits = after.get(before)
                if fits is None:
                    fits = self._may_follow(before, token)
                if fits:
                    last.append(token)
                    break
            if long and len(last) > EMIT_EVERY:
                last = self._emit(last, out)
        return out + [last[i] for i in reversed(self._path(last, len(last) - 1))]

    def _emit(self, last: list[int], out: list[int]) -> list[int]:
        """Move the tokens that every open place shares to ``out``; what is left of ``last``."""
        longest = max(self.length.values())
        paths = [self._path(last, place) for place in range(len(last) - longest, len(last))]
        settled = sorted(set(paths[0]).intersection(*paths[1:]))
        if not settled:
            return last
        out += [last[i] for i in reversed(self._path(last, settled[-1]))]
        return last[settled[-1] :]

    def _ids_of(self, word: str) -> tuple[int, ...]:
        return tuple(self.encode_word(word.encode("utf-8", "replace")))

    def _encode_piece(self, piece: str) -> tuple[int, ...]:
        return tuple(chain.from_iterable(
            self._known_ids(w) if len(w) <= LONGEST_KEPT else self._ids_of(w) for w in self._split(piece)))

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text.

        A single space before other than white space always starts a new word, so the text is cut
        there and each piece is looked up whole; a text with other spacing is split as one piece.
        """
        if self._odd_space(text):
            return list(self._encode_piece(text))
        first, *pieces = text.split(" ")
        fresh = set(pieces).difference(self._words)
        if len(self._words) + len(fresh) > MAX_WORDS // 2:
            self._older_words, self._words = self._words, {}
            fresh = set(pieces)
        words, older = self._words, self._older_words
        for piece in fresh:
            known = older.get(piece)
            words[piece] = self._encode_piece(" " + piece) if known is None else known
        return [*self._encode_piece(first), *chain.from_iterable(map(words.__getitem__, pieces))]

    def decode_stream(self, ids: Iterable[int], ids_at_once: int = 1) -> Iterator[str]:
        """Text of a stream of ids, as far as its characters are complete after every ``ids_at_once`` ids."""
        utf8 = codecs.getincrementaldecoder("utf-8")("replace")
        token_bytes = map(self.bytes_of.__getitem__, ids)
        while run := b"".join(islice(token_bytes, ids_at_once)):
            yield utf8.decode(run)
        yield utf8.decode(b"", True)

    def decode(self, ids: Iterable[int]) -> str:
        """Text of ``ids``."""
        return "".join(self.decode_stream(ids, DECODE_AT_ONCE))


@lru_cache(maxsize=2)
def _transducer(rank_file: bytes) -> Transducer:
    pairs = (line.split() for line in rank_file.splitlines() if line)
    return Transducer({base64.b64decode(token): int(rank) for token, rank in pairs})


def encode_documents(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """Per row of ``docs``: ``doc_id`` and ``ids``, the encoding of its whole text.

    The ids are decoded again, and a text that does not come back whole stops the job. A null text
    counts as empty and has no ids. Repeated rows give repeated results; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        bpe, rows = _transducer(shared.value), []
        for text in texts:
            ids = bpe.encode(text)
            if bpe.decode(ids) != text:
                raise ValueError("the vocabulary cannot express a text")
            rows.append(ids)
        return pd.Series(rows, dtype=object)

    return docs.select("doc_id", encode(F.coalesce("text", F.lit(""))).alias("ids"))


def digest_encodings(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256`` and ``exact``.

    Every whole text is encoded and its ids are decoded again; ``exact`` tells whether that gave the
    text back. A null text counts as empty: no ids, and the digest of nothing. Repeated rows give
    repeated results, other columns are ignored. Rows are independent: there is no shuffle, and a
    lost task only repeats its own rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = _transducer(shared.value)
        decimal = [str(i) for i in range(max(bpe.bytes_of) + 1)]
        for batch in batches:
            rows = []
            for text in batch["text"]:
                ids = bpe.encode(text)
                said = ",".join(map(decimal.__getitem__, ids)).encode()
                decoded = bpe.decode(ids)
                rows.append((len(ids), hashlib.sha256(said).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest(), decoded == text))
            out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256", "exact"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    schema = "doc_id string, n_tokens long, ids_sha256 string, decoded_sha256 string, exact boolean"
    kind = docs.schema["doc_id"].dataType
    texts = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(digest, schema).withColumn("doc_id", F.col("doc_id").cast(kind))


def read_default_ranks(spark: SparkSession) -> bytes:
    """The many-language vocabulary from the folder that TOKENIZER_DIR names."""
    return read_file(spark, f"file://{os.environ['TOKENIZER_DIR']}/{RANK_FILE}")


def run_byte_bpe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document with the many-language byte-level vocabulary."""
    return digest_encodings(spark.read.parquet(f"{tables_dir}/documents.parquet"), read_default_ranks(spark))
