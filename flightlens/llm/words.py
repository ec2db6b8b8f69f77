"""Hashes of the words of many texts at once, with NumPy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Lower-case ASCII letters and digits and all bytes of other letters make words; the rest, as 0, parts them.
WORD_BYTES = np.arange(256, dtype=np.uint8)
WORD_BYTES[:128] = 0
WORD_BYTES[48:58] = np.arange(48, 58)
WORD_BYTES[97:123] = np.arange(97, 123)
WORD_BYTES[65:91] = np.arange(97, 123)

#: Texts taken at a time, at most, and their characters.
TEXTS, TEXT_SIZE = 512, 1 << 20

#: Bytes hashed at a time; the cut falls between words.
PIECE = 1 << 18

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Powers:
    """Powers of the hash's base and of its inverse, kept between calls."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> None:
        if len(self.up) < n:
            self.up, self.down = (self.of(base, n) for base in (_BASE, _INVERSE))

    @staticmethod
    def of(base: int, n: int) -> np.ndarray:
        out = np.full(n, base, np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64, out=out)


_powers = Powers()


def _hash_piece(b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    _powers.reach(len(b) + 1)
    word = np.concatenate([[False], b != 0, [False]])
    edges = np.flatnonzero(word[1:] != word[:-1])
    start, end = edges[::2], edges[1::2]
    # A running polynomial: the difference at a word's ends, moved back to power 0, is the word's own.
    sums = np.zeros(len(b) + 1, np.uint64)
    np.cumsum(_VALUES[b] * _powers.up[: len(b)], out=sums[1:])
    return start, end, scramble((sums[end] - sums[start]) * _powers.down[start])


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``hashes``, ``start`` and ``end`` of every word, and ``first``, where each text's words begin.

    Positions are bytes within the texts joined by one byte each.  ``first``
    has one entry more than there are texts.
    """
    joined = WORD_BYTES[np.frombuffer(b" ".join(texts) + b" ", np.uint8)]
    parts, at = [], 0
    while at < len(joined):
        to = min(at + PIECE, len(joined))
        if to < len(joined):
            gaps = np.flatnonzero(joined[at:to] == 0)
            # A word longer than a piece stays whole.
            to = at + int(gaps[-1]) + 1 if len(gaps) else to + int(np.argmax(joined[to:] == 0)) + 1
        start, end, hashes = _hash_piece(joined[at:to])
        parts.append((start + at, end + at, hashes))
        at = to
    start, end, hashes = (np.concatenate(x) for x in zip(*parts))
    offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return hashes, start, end, np.searchsorted(start, offsets)


def shingles(hashes: np.ndarray, first: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of runs of ``size`` words in each text, and where each text's runs begin.

    A text with fewer words, but at least one, has one run of all its words.
    """
    words = np.diff(first)
    counts = np.where(words > 0, np.maximum(words - size + 1, 1), 0)
    starts = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(starts[-1]) + np.repeat(first[:-1] - starts[:-1], counts)
    last = np.repeat(first[1:], counts)
    out = np.zeros(starts[-1], np.uint64)
    for i in range(size):
        inside = at + i < last
        word = hashes[np.minimum(at + i, len(hashes) - 1)] if len(hashes) else out
        out = out * np.uint64(_BASE) + np.where(inside, word, np.uint64(0))
    return scramble(out), starts


def number_repeats(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Tell repeats apart: mix into each value how often it came before in its text."""
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts)).astype(np.uint64)
    own = values ^ scramble(text + np.uint64(1))
    order = np.argsort(own, kind="stable")
    ranked = own[order]
    new = np.ones(len(ranked), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    place = np.arange(len(ranked))
    seen = np.empty(len(ranked), np.uint64)
    seen[order] = place - np.maximum.accumulate(np.where(new, place, 0))
    return np.where(seen > 0, scramble(values + seen * np.uint64(_BASE)), values)


def blocks(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """The texts in runs of bounded number and size, each with its place."""
    at, held, size = 0, [], 0
    for i, value in enumerate(texts):
        t = value.as_py() or ""
        if held and (len(held) >= TEXTS or size + len(t) > TEXT_SIZE):
            yield at, held
            at, held, size = i, [], 0
        held.append(t)
        size += len(t)
    if held:
        yield at, held
