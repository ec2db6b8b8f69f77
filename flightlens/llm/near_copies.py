"""Near-duplicate texts by order min-hash and banded alignment.

A text is its sequence of five-word shingles, each labelled with how often it
came before.  One sketch takes the few labelled shingles with the smallest
hashes and keeps them in text order, so two texts share it when they share
those shingles in the same order: the chance follows their edit similarity.
Texts that share any sketch are compared by aligning their shingles within a
band.  Linked texts form groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.components import Forest, connected_components
from flightlens.llm.words import blocks, hash_words, number_repeats, scramble, shingles
from flightlens.session import cut_lineage

#: Sketches per text, and shingles per sketch.  At similarity 0.8 two texts miss all with a chance under 1e-4.
SKETCHES, TAKEN = 14, 3

#: Members of a bucket compared in one task, from either of two blocks, and shingles counted at a time.
BLOCK, COLUMNS = 256, 4096

_SEEDS = scramble(np.arange(1, SKETCHES + 1).astype(np.uint64))


def labelled_shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Labelled shingle hashes of all texts, where each text's begin, and a digest of each text's words."""
    hashes, _, _, first = hash_words([t.encode() for t in texts])
    runs, starts = shingles(hashes, first)
    digests = [xxhash.xxh3_128_digest(hashes[a:b].tobytes()) for a, b in zip(first, first[1:])]
    return number_repeats(runs, starts), starts, digests


def sketches(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Order min-hash sketches, one row a text.

    Every text must have a shingle; one with fewer than a sketch takes gives all it has.
    """
    at, counts = starts[:-1], np.diff(starts)
    out = np.empty((len(at), SKETCHES), np.uint64)
    top = np.uint64(0xFFFFFFFFFFFFFFFF)
    place = np.arange(len(values))
    for i in range(SKETCHES):
        hashed = (values ^ _SEEDS[i]) * np.uint64(0xD6E8FEB86659FD93)
        hashed ^= hashed >> np.uint64(32)
        chosen = np.empty((TAKEN, len(at)), np.int64)
        for j in range(TAKEN):
            least = np.minimum.reduceat(hashed, at)
            hits = np.flatnonzero(hashed == np.repeat(least, counts))
            text = np.searchsorted(at, hits, side="right") - 1
            where = np.empty(len(at), np.int64)
            where[text[::-1]] = hits[::-1]
            chosen[j] = np.where(least == top, -1, place[where])
            hashed[where] = top
        chosen.sort(axis=0)  # text order
        key = np.full(len(at), i + 1, np.uint64)
        for row in chosen:
            key = scramble(key * np.uint64(0x9E3779B97F4A7C15) + np.where(row < 0, np.uint64(0), values[row]))
        out[:, i] = key
    return out


SKETCHED = "digest binary, n int, keys array<long>"


def sketch_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Sketches of each text; null for a text without words."""
    kind = pa.struct([("digest", pa.binary()), ("n", pa.int32()), ("keys", pa.list_(pa.int64()))])
    for texts in batches:
        rows = []
        for _, block in blocks(texts):
            values, starts, digests = labelled_shingles(block)
            full = np.flatnonzero(np.diff(starts))
            out: list = [None] * len(block)
            if len(full):
                keys = sketches(values, np.append(starts[full], starts[-1]))
                for i, k in zip(full, keys.view(np.int64)):
                    out[i] = {"digest": digests[i], "n": int(starts[i + 1] - starts[i]), "keys": k}
            rows += out
        yield pa.array(rows, kind)


def sequence_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The labelled shingles of each text in order, four bytes each."""
    for texts in batches:
        out = []
        for _, block in blocks(texts):
            values, starts, _ = labelled_shingles(block)
            short = (values >> np.uint64(32)).astype(np.uint32)
            out += [short[a:b].tobytes() for a, b in zip(starts, starts[1:])]
        yield pa.array(out, pa.binary())


def aligned_share(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Shingles aligned in order, over all shingles of both texts; 0 where it can't reach ``least``.

    Texts that reach ``least`` differ by so few shingles that no aligned pair
    lies farther from the diagonal than ``band``.  Labelled shingles come once
    in a text, so the best alignment in the band is the longest chain of
    common shingles that rises in both texts.
    """
    n, m = len(a), len(b)
    need = least / (1 + least) * (n + m)
    if min(n, m) < need - 1e-9:
        return 0.0
    band = n + m - 2 * need
    _, i, j = np.intersect1d(a, b, return_indices=True)
    near = np.abs(i - j) <= band
    i, j = i[near], j[near]
    if len(i) < need - 1e-9:
        return 0.0
    j = j[np.argsort(i)]
    common = len(j) if (np.diff(j) > 0).all() else longest_rise(j)
    share = common / (n + m - common)
    return share if share >= least else 0.0


def longest_rise(values: np.ndarray) -> int:
    """Length of the longest strictly rising subsequence."""
    from bisect import bisect_left

    ends: list[int] = []
    for v in values.tolist():
        k = bisect_left(ends, v)
        ends[k : k + 1] = [v]
    return len(ends)


def read_sequence(packed: pa.Scalar) -> np.ndarray:
    return np.frombuffer(packed.as_buffer(), np.uint32)


def verify(pairs: DataFrame, sequences: DataFrame, least: float) -> DataFrame:
    """The pairs ``a``, ``b`` of text ids whose alignment reaches ``least``."""

    @F.arrow_udf("boolean")
    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([aligned_share(read_sequence(x), read_sequence(y), least) > 0 for x, y in zip(a, b)], pa.bool_())

    one = sequences.select(F.col("id").alias("a"), F.col("sequence").alias("of_a"))
    other = sequences.select(F.col("id").alias("b"), F.col("sequence").alias("of_b"))
    return pairs.join(other, "b").join(one, "a").where(similar("of_a", "of_b")).select("a", "b")


def common_shingles(rows: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """How many shingles each of ``rows`` has in common with each of ``others``."""
    lengths = [len(x) for x in rows + others]
    values, column = np.unique(np.concatenate(rows + others), return_inverse=True)
    text = np.repeat(np.arange(len(lengths)), lengths)
    shared = np.cumsum(np.bincount(column, minlength=len(values)) > 1)
    column = np.where(np.diff(shared, prepend=0)[column] > 0, shared[column] - 1, -1)
    out = np.zeros((len(rows), len(others)), np.float32)
    order = np.argsort(column, kind="stable")
    column, text = column[order], text[order]
    for first in range(0, int(shared[-1]), COLUMNS):
        a, b = np.searchsorted(column, [first, first + COLUMNS])
        present = np.zeros((len(lengths), COLUMNS), np.float32)
        present[text[a:b], column[a:b] - first] = 1
        out += present[: len(rows)] @ present[len(rows) :].T
    return out


def missed_links(buckets: DataFrame, groups: DataFrame, sequences: DataFrame, least: float) -> DataFrame:
    """Links between members of one bucket that lie in different groups so far.

    Large buckets are cut into blocks, and each pair of blocks is compared in
    one task.  A matrix product counts the common shingles of all its pairs;
    those that have enough are aligned, unless a link found before joins them
    already.  So only links that join groups leave the task.
    """
    members = buckets.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "key", "id", F.coalesce("component", "id").alias("component")
    )
    sizes = members.groupBy("key").agg(
        F.count("*").alias("size"), F.min("component").alias("lo"), F.max("component").alias("hi")
    )
    mixed = sizes.where("lo <> hi").select("key", F.ceil(F.col("size") / BLOCK).cast("int").alias("parts"))
    dealt = members.join(mixed, "key").withColumn("part", F.expr("pmod(xxhash64(id), parts)").cast("int"))
    cells = F.expr("transform(sequence(0, parts - 1), p -> struct(least(p, part) as x, greatest(p, part) as y))")
    dealt = dealt.withColumn("cell", F.explode(cells)).join(sequences, "id")

    def compare(group: pa.Table) -> pa.Table:
        ids, part = group.column("id").to_numpy(), group.column("part").to_numpy()
        texts = [read_sequence(x) for x in group.column("sequence")]
        cell = group.column("cell")[0].as_py()
        left, right = np.flatnonzero(part == cell["x"]), np.flatnonzero(part == cell["y"])
        forest = Forest()
        for i, component in zip(ids.tolist(), group.column("component").to_pylist()):
            forest.join(i, component)
        forest.links.clear()
        if len(left) and len(right):
            common = common_shingles([texts[i] for i in left], [texts[j] for j in right])
            n = np.array([len(t) for t in texts], np.float32)
            enough = common >= least * (n[left][:, None] + n[right] - common) - 1e-3
            for i, j in zip(*np.nonzero(enough)):
                a, b = left[i], right[j]
                if forest.root(int(ids[a])) != forest.root(int(ids[b])) and aligned_share(texts[a], texts[b], least):
                    forest.join(int(ids[a]), int(ids[b]))
        a, b = np.array(forest.links, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    return dealt.groupBy("key", "cell").applyInArrow(compare, "a long, b long").distinct()


def group_near_copies(docs: DataFrame, least: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``class_id``, ``component_id`` and ``kept``.

    ``class_id`` is the smallest id with the same words in the same order,
    letter case and punctuation aside.  ``component_id`` is the smallest id
    that links of similarity ``least`` or more lead to, and ``kept`` marks the
    document that has it.  Texts without words, null included, link with
    nothing.  Repeated rows come back as often as they came; a null id is
    never linked.

    Copies are folded into one class first.  In each bucket of equal sketches
    every class is compared with the smallest one; then only members that are
    still in different groups are compared with each other, so a large group
    of near copies costs one comparison a member.
    """
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    sketched = cut_lineage(docs.select("id", F.arrow_udf(sketch_text, SKETCHED)("text").alias("s")).select("id", "s.*"))
    classes = cut_lineage(
        sketched.where("id is not null and digest is not null")
        .groupBy("digest")
        .agg(F.min(F.struct("id", "n", "keys")).alias("c"))
        .select("digest", "c.*")
    )
    buckets = classes.select("id", F.explode("keys").alias("key"))
    centres = buckets.groupBy("key").agg(F.min("id").alias("a"), F.count("*").alias("size")).where("size > 1")
    buckets = cut_lineage(buckets.join(centres.select("key", "a"), "key"))
    pairs = cut_lineage(buckets.where("id <> a").select("a", F.col("id").alias("b")).distinct())
    wanted = buckets.select("id").distinct()
    texts = docs.join(wanted, "id", "left_semi").dropDuplicates(["id"])
    sequences = cut_lineage(texts.select("id", F.arrow_udf(sequence_of, "binary")("text").alias("sequence")))
    links = cut_lineage(verify(pairs, sequences, least))
    more = missed_links(buckets, connected_components(links), sequences, least)
    groups = connected_components(links.union(more))

    of_class = classes.join(groups, F.col("id") == F.col("node"), "left").select(
        "digest", F.col("id").alias("class_id"), F.coalesce("component", "id").alias("component_id")
    )
    return (
        sketched.select("id", "digest")
        .join(of_class, "digest", "left")
        .select(
            F.col("id").alias("doc_id"),
            F.coalesce("class_id", "id").alias("class_id"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
