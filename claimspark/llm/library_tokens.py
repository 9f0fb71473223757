"""Tokenizer files of public libraries, used inside Spark tasks."""

from __future__ import annotations

import hashlib
import json
import os
import re
from functools import lru_cache
from itertools import islice

import numpy as np
from pyspark.sql import SparkSession

# Words whose ids a task remembers: about 200 MB. A full table is emptied and fills again.
MAX_WORDS = 800_000
WORDS_AT_ONCE = 5_000

# Word-level BPE as CLIP has it: texts are lower-cased and cut into runs of letters, single digits, runs of other
# characters and English endings like 's; white space goes, and the last token of each piece is marked as its end.
PIECE_NORMALIZER = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "}, {"type": "Lowercase"}]
PIECE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# The same pattern for Latin-1 characters, which NFC leaves as they are.
_LETTER, _NUMBER, _SPACE = "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff", "0-9\xb2\xb3\xb9\xbc-\xbe", "\t-\r \x85\xa0"
_PIECE = f"'(?i:s|t|re|ve|m|ll|d)|[{_LETTER}]+|[{_NUMBER}]|[^{_SPACE}{_LETTER}{_NUMBER}]+"
LATIN_PIECE = re.compile(_PIECE)
# In other texts, words with any other character stay whole.
MIXED_PIECE = re.compile(f"[^ \n]*[^\0-\xff][^ \n]*|{_PIECE}")


def is_latin(text: str) -> bool:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


def read_file(spark: SparkSession, path: str) -> bytes:
    """A file's bytes, read by Spark, so any store it can reach will do."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").head()[0])


def cuts_pieces(settings: dict) -> bool:
    """Whether a tokenizer file lower-cases texts and cuts them into pieces by ``PIECE_PATTERN``."""
    steps = (settings.get("pre_tokenizer") or {}).get("pretokenizers", [])
    split = {"type": "Split", "pattern": {"Regex": PIECE_PATTERN}, "behavior": "Removed", "invert": True}
    byte_level = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False}
    return (
        settings.get("normalizer") == {"type": "Sequence", "normalizers": PIECE_NORMALIZER}
        and len(steps) == 2 and steps[0] == split and byte_level.items() <= steps[1].items()
        and settings["model"]["type"] == "BPE" and bool(settings["model"].get("end_of_word_suffix"))
    )


class LibraryTokenizer:
    """Ids of whole texts as ``tokenizers`` (a JSON file) or ``sentencepiece`` (a model file) gives them.

    Where the tokenizer drops white space, a text's ids are the ids of its words one after another,
    so each distinct word is encoded by the library once and then looked up. Where it also cuts words into
    pieces in a known way, a word is encoded once whatever its case and the punctuation around it.
    """

    def __init__(self, content: bytes) -> None:
        self.version = hashlib.sha256(content).hexdigest()
        self._words: dict[str, bytes] = {}
        self._json = None
        if content.lstrip()[:1] == b"{":
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            from tokenizers import Tokenizer

            self._json = Tokenizer.from_str(content.decode())
            added = self._json.get_added_tokens_decoder()
            self._special = {t.content: i for i, t in added.items() if t.special}
            self._added = [t.content for t in added.values()]
            settings = json.loads(content)
            self._ends = None
            if cuts_pieces(settings):
                suffix, vocabulary = settings["model"]["end_of_word_suffix"], settings["model"]["vocab"]
                self._ends = np.zeros(max(*vocabulary.values(), *added) + 1, bool)
                self._ends[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        else:
            from sentencepiece import SentencePieceProcessor

            self._pieces = SentencePieceProcessor(model_proto=content)
        self.drops_spaces = self._json is not None and all(self._whole(s).size == 0 for s in (" ", "\n", "\t", "\r\n  "))

    def _whole(self, text: str) -> np.ndarray:
        if self._json is None:
            return np.array(self._pieces.encode(text), "<u4")
        return np.array(self._json.encode(text, add_special_tokens=False).ids, "<u4")

    def _learn(self, words: set[str]) -> None:
        """Encode new words, many in one call: between them stands a special token, which the
        library cuts out before it looks at the text around it. Words that hold one go alone."""
        special = next(iter(self._special), None)
        plain = iter([w for w in words if special and w and not any(s in w for s in self._special)])
        while batch := list(islice(plain, WORDS_AT_ONCE)):
            ids = np.array(self._json.encode_batch_fast([special.join(batch)], add_special_tokens=False)[0].ids, "<u4")
            cuts = np.flatnonzero(ids == self._special[special]).tolist()
            for word, start, stop in zip(batch, [0, *(c + 1 for c in cuts)], [*cuts, len(ids)]):
                self._words[word] = ids[start:stop].tobytes()
        for word in words.difference(self._words):
            self._words[word] = self._whole(word).tobytes()

    def _learn_pieces(self, pieces: set[str]) -> None:
        """Encode new pieces in one call. Each ends where its last token is marked; if a piece has no such
        token, as its last character is not in the vocabulary, all of them are encoded one by one."""
        ids = np.array(self._json.encode_batch_fast([" ".join(pieces)], add_special_tokens=False)[0].ids, "<u4")
        stops = (np.flatnonzero(self._ends[ids]) + 1) * ids.itemsize
        if len(stops) != len(pieces):
            self._words.update((piece, self._whole(piece).tobytes()) for piece in pieces)
            return
        code, start = ids.tobytes(), 0
        for piece, stop in zip(pieces, stops.tolist()):
            self._words[piece] = code[start:stop]
            start = stop

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text`` as little-endian 32-bit integers."""
        if not self.drops_spaces:
            return self._whole(text)
        by_piece = self._ends is not None and not any(token in text for token in self._added)
        if not by_piece:
            pieces = text.replace("\n", " ").split(" ")
        elif is_latin(text):
            pieces = LATIN_PIECE.findall(text.lower())
        else:
            pieces = MIXED_PIECE.findall(text)
        fresh = set(pieces).difference(self._words)
        if fresh:
            if len(self._words) + len(fresh) > MAX_WORDS:
                self._words.clear()
                fresh = set(pieces)
            latin = set(filter(is_latin, fresh)) if by_piece else set()
            if latin:
                self._learn_pieces(latin)
            self._learn(fresh - latin)
        return np.frombuffer(b"".join(map(self._words.__getitem__, pieces)), "<u4")


@lru_cache(maxsize=2)
def tokenizer_of(content: bytes) -> LibraryTokenizer:
    """The tokenizer of a file's content; made once per Python process."""
    return LibraryTokenizer(content)
