"""How two tokenizers cut the same texts: aligned groups and linked token pairs.

A byte-level BPE (A) and a sentencepiece BPE (B) both cut a text's bytes into
tokens.  Byte offsets where a token of either ends cut them into groups, and
the two tokens that end there are linked.  How often a pair of ids is linked in
the whole corpus tells which A token a B token corresponds to best.

Equal texts give equal tokens, so texts are first shuffled into distinct ones;
each is tokenised once, its pairs count as often as the text occurs, and its
measures are joined back to the documents.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.llm.byte_bpe import SPLIT_PATTERN
from flightlens.session import cut_lineage

#: Characters tokenised together; a longer text goes alone.
STEP = 200_000

#: A shift that leaves room for both ids in one 64-bit pair.
SHIFT = 32


def byte_alphabet() -> dict[str, int]:
    """The character that byte-level BPE files write for each byte.

    Printable Latin-1 characters stand for themselves; all other bytes, in
    order, are written as the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


@dataclass(frozen=True)
class TokenizerPair:
    """Two tokenizers as the contents of their files, with the bytes of every token."""

    byte_level: str
    pieces: bytes

    @cached_property
    def a(self):
        """The file's vocabulary in tiktoken, which merges by rank: here an id is its merge's rank."""
        import tiktoken

        content = json.loads(self.byte_level)
        vocabulary, merges = content["model"]["vocab"], content["model"]["merges"]
        merged = [m.replace(" ", "") if isinstance(m, str) else "".join(m) for m in merges]
        if content["normalizer"] or content["pre_tokenizer"]["type"] != "ByteLevel" or any(vocabulary[m] != 256 + i for i, m in enumerate(merged)):
            raise ValueError("the file must hold a plain byte-level BPE whose ids follow the order of its merges")
        ranks = {token: i for i, token in enumerate(self.a_bytes.to_pylist()) if token}
        return tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def b(self):
        import sentencepiece

        return sentencepiece.SentencePieceProcessor(model_proto=self.pieces)

    @cached_property
    def a_bytes(self) -> pa.Array:
        alphabet = byte_alphabet()
        content = json.loads(self.byte_level)
        by_id = {i: bytes(map(alphabet.__getitem__, token)) for token, i in content["model"]["vocab"].items() if set(token) <= alphabet.keys()}
        return pa.array([by_id.get(i, b"") for i in range(max(by_id) + 1)], pa.binary())

    @cached_property
    def b_bytes(self) -> pa.Array:
        found = []
        for i in range(self.b.get_piece_size()):
            piece = self.b.id_to_piece(i)
            found.append(bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode())
        return pa.array(found, pa.binary())

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The ids of both tokenizers, without special tokens; A reads the text behind a space, which B adds itself."""
        for text, b in zip(texts, self.b.encode(texts, num_threads=1)):
            yield np.array(self.a.encode_ordinary(" " + text), np.int64), np.array(b, np.int64)


@lru_cache(maxsize=1)
def _opened(byte_level: str, pieces: bytes) -> TokenizerPair:
    return TokenizerPair(byte_level, pieces)


def read_tokenizers(spark: SparkSession, byte_level: str, pieces: str) -> TokenizerPair:
    """A pair from the paths of a ``tokenizers`` file and a sentencepiece model, local to the driver or URIs that Spark reads."""

    def content(path: str) -> bytes:
        if "://" in path:
            return bytes(spark.read.format("binaryFile").load(path).first()["content"])
        with open(path, "rb") as f:
            return f.read()

    return TokenizerPair(content(byte_level).decode(), content(pieces))


def joined(vocabulary: pa.Array, ids: np.ndarray) -> memoryview:
    """The bytes of the tokens one after another."""
    taken = vocabulary.take(pa.array(ids))
    ends = np.frombuffer(taken.buffers()[1], np.int32)
    return memoryview(taken.buffers()[2] or b"").cast("B")[: ends[len(ids)]]


class Aligner:
    """Aligns the tokens of texts and writes their groups."""

    def __init__(self, pair: TokenizerPair):
        self.pair = pair
        self.lengths = [pc.binary_length(x).to_numpy() for x in (pair.a_bytes, pair.b_bytes)]
        # Every id as decimal digits with each separator that can follow it.
        self.ids = max(map(len, self.lengths))
        self.written = pa.array([f"{i}{mark}".encode() for mark in ",|;" for i in range(self.ids)], pa.binary())

    def groups(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> memoryview:
        """All groups as text: ids of A, a bar, ids of B, with a semicolon between groups."""
        marks_a, marks_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        marks_a[last_a], marks_b[last_b] = self.ids, 2 * self.ids
        # A group's B tokens follow its A tokens, and precede those of the next group.
        group_a = np.searchsorted(last_a, np.arange(len(a))) * 2
        group_b = np.searchsorted(last_b, np.arange(len(b))) * 2 + 1
        order = np.argsort(np.concatenate([group_a, group_b]), kind="stable")
        return joined(self.written, np.concatenate([a + marks_a, b + marks_b])[order])[:-1]

    def align(self, text: str, a: np.ndarray, b: np.ndarray) -> tuple[int, int, int, str, np.ndarray] | None:
        """Token and group counts, a digest of the groups, and the linked pairs; None if a tokenizer changed the text."""
        whole = b" " + text.encode()
        if not text or joined(self.pair.a_bytes, a) != whole or joined(self.pair.b_bytes, b) != whole:
            return None
        # No token is empty, so at most one token of either side ends at an offset: a link for each group.
        ends = np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b])
        _, last_a, last_b = np.intersect1d(*ends, assume_unique=True, return_indices=True)
        digest = hashlib.sha256(self.groups(a, b, last_a, last_b)).hexdigest()
        return len(a), len(b), len(last_a), digest, a[last_a] << SHIFT | b[last_b]


def in_steps(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in lists of bounded length."""
    held, size = [], 0
    for text in texts:
        held.append(text.as_py())
        size += len(held[-1])
        if size >= STEP:
            yield held
            held, size = [], 0
    if held:
        yield held


ALIGNED = "n_a long, n_b long, n_groups long, groups_sha256 string, pairs array<long>, times array<int>"


def align_texts(texts: DataFrame, pair: TokenizerPair, text: str = "text", out: str = "aligned") -> DataFrame:
    """Add a struct of token counts, the digest of the groups, and each linked pair with its number of links.

    The struct is null for an empty text and for one that a tokenizer does not
    give back byte for byte.  Texts must not be null.
    """
    held = texts.sparkSession.sparkContext.broadcast((pair.byte_level, pair.pieces))

    @F.arrow_udf(ALIGNED)
    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pair = _opened(*held.value)
        aligner = Aligner(pair)
        kind = pa.struct(
            [("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("groups_sha256", pa.string()), ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int32()))]
        )
        for batch in batches:
            parts = [pa.array([], kind)]
            for texts in in_steps(batch):
                rows = []
                for text, (a, b) in zip(texts, pair.encode(texts)):
                    if found := aligner.align(text, a, b):
                        pairs, times = np.unique(found[-1], return_counts=True)
                        found = dict(zip(kind.names, [*found[:-1], pairs, times.astype(np.int32)]))
                    rows.append(found)
                parts.append(pa.array(rows, kind))
            yield pa.concat_arrays(parts)

    return texts.withColumn(out, align(F.col(text)))


def count_pairs(aligned: DataFrame, copies: str = "copies") -> DataFrame:
    """How many links of the corpus join each pair; ``aligned`` has ``pairs``, ``times`` and how often each text occurs."""
    links = aligned.select(copies, F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    return links.groupBy(F.col("link.pairs").alias("pair")).agg(F.sum(F.col(copies) * F.col("link.times")).alias("n"))


def best_of_b(pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each pair, whether no other pair of its B id has a higher count."""
    b = pairs & ((1 << SHIFT) - 1)
    highest = np.zeros(b.max(initial=0) + 1, np.int64)
    np.maximum.at(highest, b, counts)
    return counts == highest[b]


def add_pair_measures(aligned: DataFrame, pairs: np.ndarray, counts: np.ndarray) -> DataFrame:
    """Add ``n_best`` and ``count_sum``; ``pairs`` is sorted and holds every pair of ``aligned``."""
    held = aligned.sparkSession.sparkContext.broadcast((pairs, counts, best_of_b(pairs, counts)))

    @F.arrow_udf("n_best long, count_sum decimal(38,0)")
    def measure(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        pairs, counts, best = held.value
        for found, times in batches:
            n_best, sums = [], []
            for pair, number in zip(found, times):
                if not pair.is_valid:
                    n_best.append(0)
                    sums.append(0)
                    continue
                at = np.searchsorted(pairs, pair.values.to_numpy())
                number = number.values.to_numpy().astype(np.int64)
                n_best.append(int(number[best[at]].sum()))
                sums.append(int((number * counts[at]).sum()))
            yield pa.StructArray.from_arrays([pa.array(n_best, pa.int64()), pa.array(sums, pa.decimal128(38, 0))], ["n_best", "count_sum"])

    found = aligned.withColumn("_found", measure("pairs", "times"))
    return found.withColumns({"n_best": F.col("_found.n_best"), "count_sum": F.col("_found.count_sum").cast("long")}).drop("_found")


def align_tokens(docs: DataFrame, pair: TokenizerPair, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: token, group and link counts, how common its links are, and a digest of its groups.

    ``n_best`` counts the links whose pair is the most frequent one of its B
    id, ties included; ``count_sum`` adds up the corpus counts of all links.
    Documents whose text is null, empty or not given back byte for byte by
    both tokenizers have zeros and an empty digest.  Repeated rows and null
    keys stay as they are; other columns are ignored.
    """
    wanted = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    distinct = wanted.groupBy("text").agg(F.count("*").alias("copies"))
    aligned = align_texts(distinct, pair).select(F.sha2("text", 256).alias("digest"), "copies", "aligned.*")
    aligned = cut_lineage(aligned)
    # Linked tokens end at the same byte, so one of them is a suffix of the other.  A token has no more
    # suffixes than bytes, so both vocabularies together bound the pairs, whatever the corpus holds.
    counted = count_pairs(aligned).orderBy("pair").toArrow()
    pairs, counts = (counted[name].to_numpy() for name in ("pair", "n"))
    measured = add_pair_measures(aligned, pairs, counts).drop("pairs", "times", "copies")
    back = wanted.select("key", F.sha2("text", 256).alias("digest")).join(measured, "digest")
    number = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("n_a", "n_b", "n_groups")]
    return back.select(
        F.col("key").alias(key),
        *number,
        number[-1].alias("n_links"),
        "n_best",
        "count_sum",
        F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"),
    )
