"""Words of many texts as 64-bit hashes, computed by numpy over their bytes at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
# Which bytes stand between words: space and the controls tab to carriage return; between search terms:
# all of ASCII but letters and digits.
WORD_BREAKS = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
TERM_BREAKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
# Texts are hashed together up to about this many bytes; a longer text is hashed alone.
CHUNK_BYTES = 1 << 20

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _grown_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse, modulo 2**64."""
    if len(_powers[0]) < size:
        for k, base in enumerate((_MULTIPLIER, _INVERSE)):
            steps = np.full(max(size, CHUNK_BYTES * 2), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers[0][:size], _powers[1][:size]


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _hash_chunk(texts: list[bytes], breaks: np.ndarray) -> Iterator[np.ndarray]:
    joined = np.frombuffer(b"\n" + b"\n".join(texts).translate(_LOWER) + b"\n", np.uint8)
    space = breaks[joined]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, stops = edges[::2], edges[1::2]
    powers, inverses = _grown_powers(len(joined))
    sums = np.cumsum((joined + np.uint64(1)) * powers)
    words = mixed((sums[stops - 1] - sums[starts - 1]) * inverses[starts])
    ends = np.cumsum([len(t) + 1 for t in texts])
    cuts = np.searchsorted(starts, ends)
    yield from np.split(words, cuts[:-1]) if len(texts) else ()


def word_hashes(texts: Iterable[str | None], breaks: np.ndarray = WORD_BREAKS) -> Iterator[np.ndarray]:
    """For each text the hashes of its words in order: runs of characters between ``breaks`` (spaces,
    tabs and line ends, unless others are given), with A-Z lower-cased. Null and blank texts have none."""
    chunk, size = [], 0
    for text in texts:
        raw = (text or "").encode("utf-8", "replace")
        if chunk and size + len(raw) > CHUNK_BYTES:
            yield from _hash_chunk(chunk, breaks)
            chunk, size = [], 0
        chunk.append(raw)
        size += len(raw) + 1
    if chunk:
        yield from _hash_chunk(chunk, breaks)
