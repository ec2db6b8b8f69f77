"""Byte-level BPE with a sentencepiece model written straight from a rank file.

A rank file lists byte strings with their merge rank.  Each becomes one
sentencepiece piece, spelled with one printable character per byte and scored
by its negative rank, so the library merges exactly the pairs a rank-based
byte BPE merges.  Texts are cut by the split pattern and each cut is encoded
on its own; decoding maps ids back to their bytes.
"""

from __future__ import annotations

import base64
import struct
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The split pattern published with the rank file.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

#: Byte b is spelled as the Braille pattern U+2800 + b: 256 code points in byte order.
FIRST_CHARACTER = 0x2800

#: Distinct pre-tokens whose ids a worker remembers before it starts afresh.
REMEMBERED = 200_000

#: Pre-tokens turned into ids at a time, so that a huge text needs no huge list of strings.
STEP = 50_000

#: Rows whose ids or bytes are handed back at a time.
ROWS = 1_000

_spell = {b: chr(FIRST_CHARACTER + b) for b in range(256)}


def spell(piece: bytes) -> str:
    """The piece with one printable character per byte."""
    return piece.decode("latin-1").translate(_spell)


def parse_ranks(lines: bytes) -> list[bytes]:
    """The vocabulary of a rank file (base64 piece, space, rank per line), by rank."""
    ranks = {int(rank): base64.b64decode(piece) for piece, rank in map(bytes.split, lines.splitlines())}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError("ranks must run from 0 without gaps")
    return [ranks[i] for i in range(len(ranks))]


def read_ranks(spark: SparkSession, path: str) -> list[bytes]:
    """The vocabulary at ``path``, a local file of the driver or any URI that Spark reads."""
    if "://" in path:
        return parse_ranks(bytes(spark.read.format("binaryFile").load(path).first()["content"]))
    with open(path, "rb") as f:
        return parse_ranks(f.read())


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value)


def _message(field: int, body: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(body)) + body


def serialise_model(vocabulary: list[bytes]) -> bytes:
    """A sentencepiece BPE model whose piece ids are the vocabulary's ranks.

    The normaliser is the identity: nothing is added, folded or escaped.  The
    unknown piece that the format asks for comes last and is never produced,
    as every single byte is a piece.
    """
    if missing := {bytes([b]) for b in range(256)} - set(vocabulary):
        raise ValueError(f"{len(missing)} single bytes are missing from the vocabulary")
    out = [
        _message(1, _message(1, spell(piece).encode()) + b"\x15" + struct.pack("<f", -rank))
        for rank, piece in enumerate(vocabulary)
    ]
    unknown = 2  # the piece type and the model type BPE have this value, too
    out.append(_message(1, _message(1, b"<unk>") + b"\x15" + struct.pack("<f", 0) + _number(3, unknown)))
    out.append(_message(2, _number(3, 2) + _number(4, len(vocabulary) + 1)))
    out.append(_message(3, _message(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, 0)))
    return b"".join(out)


def pack(ids: Iterable[int]) -> bytes:
    return array("i", ids).tobytes()


class Encoder:
    """Encodes texts by a serialised model, remembering the ids of pre-tokens."""

    def __init__(self, model: bytes, vocabulary: list[bytes], pattern: str = SPLIT_PATTERN):
        import regex
        import sentencepiece

        self.split = regex.compile(pattern)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.whole = {piece: rank for rank, piece in enumerate(vocabulary)}
        # Ids as packed 32-bit numbers: small, and quick to join.
        self.known: dict[str, bytes] = {}

    def learn(self, tokens: set[str]) -> None:
        """Encode new pre-tokens; one that is itself in the vocabulary is a single id."""
        rest = []
        for token in tokens:
            if (rank := self.whole.get(token.encode())) is None:
                rest.append(token)
            else:
                self.known[token] = pack((rank,))
        spelled = [spell(token.encode()) for token in rest]
        self.known.update(zip(rest, map(pack, self.pieces.encode(spelled, num_threads=1))))

    def cut(self, text: str) -> Iterator[list[str]]:
        """The pre-tokens of a text, in lists of bounded length."""
        if len(text) <= STEP:
            yield self.split.findall(text)
            return
        found = (m.group() for m in self.split.finditer(text))
        while tokens := list(islice(found, STEP)):
            yield tokens

    def encode_all(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """The ids of each text; pre-tokens of several texts are learned together."""
        waiting: list[tuple[bool, list[str]]] = []
        parts: list[np.ndarray] = []
        held = 0
        for last, tokens in self._cuts(texts):
            waiting.append((last, tokens))
            held += len(tokens)
            if held >= STEP:
                yield from self._ids(waiting, parts)
                waiting, held = [], 0
        yield from self._ids(waiting, parts)

    def _cuts(self, texts: Iterable[str]) -> Iterator[tuple[bool, list[str]]]:
        """Lists of pre-tokens; an empty one marked True ends each text."""
        for text in texts:
            for tokens in self.cut(text):
                yield False, tokens
            yield True, []

    def _ids(self, waiting: list[tuple[bool, list[str]]], parts: list[np.ndarray]) -> Iterator[np.ndarray]:
        new = set().union(*(tokens for _, tokens in waiting)).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = set().union(*(tokens for _, tokens in waiting))
        self.learn(new)
        for last, tokens in waiting:
            if last:
                yield np.concatenate([*parts, np.empty(0, np.int32)])
                parts.clear()
            else:
                parts.append(np.frombuffer(b"".join(map(self.known.__getitem__, tokens)), np.int32))


def slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The batches in parts of at most ``ROWS`` rows, which keeps what they turn into small."""
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            yield batch.slice(at, ROWS)
    # Idle workers live on for other tasks; they give back what Arrow holds.
    pa.default_memory_pool().release_unused()


@lru_cache(maxsize=1)
def _encoder(vocabulary: tuple[bytes, ...], pattern: str) -> Encoder:
    return Encoder(serialise_model(list(vocabulary)), list(vocabulary), pattern)


def encode(
    docs: DataFrame,
    vocabulary: list[bytes],
    text: str = "text",
    out: str = "ids",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Add the token ids of each whole text as an array of ints named ``out``.

    A null text counts as empty and has no ids.  All other columns pass
    through; a column named ``out`` is replaced.
    """
    held = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    @F.arrow_udf("array<int>")
    def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(held.value, pattern)
        for texts in slices(batches):
            ids = list(encoder.encode_all(t or "" for t in texts.to_pylist()))
            ends = np.cumsum([0, *map(len, ids)])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids) if ids else [], pa.int32()))

    return docs.withColumn(out, ids_of(F.col(text)))


def decode(docs: DataFrame, vocabulary: list[bytes], ids: str = "ids", out: str = "decoded") -> DataFrame:
    """Add the bytes that the token ids stand for, as a binary column.

    Null ids give null bytes; an id outside the vocabulary is an error.
    """
    held = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    @F.arrow_udf("binary")
    def bytes_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = pa.array(held.value, pa.binary())
        for lists in slices(batches):
            found = pc.take(pieces, lists.flatten())
            lengths = pc.fill_null(pc.list_value_length(lists), 0)
            ends = np.concatenate([[0], np.cumsum(lengths.to_numpy(zero_copy_only=False))])
            joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found), b"")
            yield pc.if_else(lists.is_valid(), joined, pa.scalar(None, pa.binary()))

    return docs.withColumn(out, bytes_of(F.col(ids)))
