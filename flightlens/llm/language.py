"""Language identification by the nearest of several centroids per language.

A text becomes a vector of TF-IDF weights of its letter trigrams, hashed to a
fixed number of slots and scaled to unit length.  The vectors of each language
are clustered, and a new text takes the language of the centroid with the
largest cosine.  A text is rejected when it is farther from that centroid than
nearly all texts of the language with its length are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLOTS = 8192

#: Texts turned into vectors at a time: 8 MB of floats.
BLOCK = 256

#: Lengths in characters, from which on a language has a rejection floor each.
LENGTHS = 2 ** np.arange(14)

#: Texts that a floor is measured on at least, where half of the sample is not less.
FLOOR_TEXTS = 50

#: What no text is called when it has no letter.
UNDETERMINED = "und"

# ASCII letters stay, other ASCII characters become spaces, bytes of other letters stay.
_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[:128] = 32
_LETTERS[97:123] = np.arange(97, 123)


def trigram_counts(text: str) -> np.ndarray:
    """How often each hashed trigram of lower-case letters and single spaces occurs."""
    raw = _LETTERS[np.frombuffer(f" {text.lower()} ".encode(errors="replace"), np.uint8)]
    keep = np.ones(len(raw), bool)
    keep[1:] = (raw[1:] != 32) | (raw[:-1] != 32)
    b = raw[keep].astype(np.uint32)
    if len(b) < 3:
        return np.zeros(SLOTS)
    code = (b[:-2] << np.uint32(16)) | (b[1:-1] << np.uint32(8)) | b[2:]
    return np.bincount((code * np.uint32(2654435761)) >> np.uint32(19), minlength=SLOTS)


def vectors(texts: list[str], idf: np.ndarray) -> np.ndarray:
    """Unit vectors of damped trigram counts times ``idf``; zeros for a text without letters."""
    out = np.empty((len(texts), SLOTS), np.float32)
    for i, text in enumerate(texts):
        out[i] = trigram_counts(text)
    np.log1p(out, out=out)
    out *= idf
    out /= np.maximum(np.sqrt((out * out).sum(1, keepdims=True)), 1e-12)
    return out


def cluster(points: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Up to ``k`` unit centroids by cosine k-means, started from points far apart."""
    centres = points[:1]
    while len(centres) < min(k, len(points)):
        nearest = (points @ centres.T).max(1)
        if nearest.min() > 1 - 1e-6:
            break
        centres = np.vstack([centres, points[nearest.argmin()]])
    for _ in range(rounds):
        own = (points @ centres.T).argmax(1)
        sums = np.stack([points[own == i].sum(0) for i in range(len(centres))])
        length = np.sqrt((sums * sums).sum(1, keepdims=True))
        centres = np.where(length > 0, sums / np.maximum(length, 1e-12), centres).astype(np.float32)
    return centres


def rejection_floors(texts: list[str], idf: np.ndarray, k: int, percentile: float) -> np.ndarray:
    """For each of ``LENGTHS``, the cosine that all but ``percentile`` per cent of a language's texts exceed.

    The cosines are those of one half of the texts, cut to the length, with
    centroids of the other half.  Lengths that few texts have take the floor
    of the length before.
    """
    halves = [texts[::2], texts[1::2]] if len(texts) > 1 else [texts, texts]
    centres = [cluster(vectors(half, idf), k) for half in halves]
    floors = np.zeros(len(LENGTHS))
    for i, length in enumerate(LENGTHS.tolist()):
        cuts = [[t[:length] for t in half if len(t) >= length] for half in halves]
        if sum(map(len, cuts)) < min(FLOOR_TEXTS, (len(texts) + 1) // 2):
            floors[i:] = floors[i - 1] if i else 0
            break
        cosines = [(vectors(cut, idf) @ other.T).max(1) for cut, other in zip(cuts, centres[::-1]) if cut]
        floors[i] = np.percentile(np.concatenate(cosines), percentile)
    return floors


@dataclass(frozen=True)
class LanguageModel:
    """``centroids[i]`` belongs to ``languages[i]``; ``floors[i]`` has its least cosine for each of ``LENGTHS``."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    floors: np.ndarray


def document_frequencies(docs: DataFrame, text: str = "text") -> tuple[int, np.ndarray]:
    """The number of texts, and in how many of them each trigram slot occurs, over all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, seen = 0, np.zeros(SLOTS, np.int64)
        for batch in batches:
            for value in batch.column(0):
                if (t := value.as_py()) is not None:
                    n += 1
                    seen += trigram_counts(t) > 0
        slots = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays(
            [pa.array([-1, *slots], pa.int32()), pa.array([n, *seen[slots]], pa.int64())], ["slot", "n"]
        )

    rows = docs.select(text).mapInArrow(count, "slot int, n long").groupBy("slot").agg(F.sum("n")).collect()
    found = dict(rows)
    out = np.zeros(SLOTS, np.int64)
    for slot, n in rows:
        if slot >= 0:
            out[slot] = n
    return found.get(-1, 0), out


def fit(
    docs: DataFrame,
    language: str = "lang",
    text: str = "text",
    key: str = "doc_id",
    per_language: int = 500,
    clusters: int = 4,
    percentile: float = 1.0,
) -> LanguageModel:
    """Learn from the rows with a language and a text.

    Document frequencies count every row.  The centroids of a language come
    from at most ``per_language`` of its texts, those with the smallest hash
    of ``key``.  About ``percentile`` per cent of a language's own texts fall
    under its rejection floors (see :func:`rejection_floors`).  Rows with a null language
    or text are left out; without any row the model rejects every text.
    """
    known = docs.select(F.col(key).alias("k"), F.col(language).alias("l"), F.col(text).alias("t"))
    known = known.where("l is not null and t is not null")
    n, seen = document_frequencies(known, "t")
    idf = (np.log((1 + n) / (1 + seen)) + 1).astype(np.float32)
    order = Window.partitionBy("l").orderBy(F.xxhash64("k"), "k")
    chosen = known.select("k", "l").withColumn("place", F.row_number().over(order)).where(f"place <= {per_language}")
    # At most per_language rows a language, so small enough to send to every task.
    sample = known.join(F.broadcast(chosen.select("k", "l").distinct()), ["k", "l"])

    def centroids(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["k", "t"])
        points = vectors(group["t"].tolist(), idf)
        lettered = points.any(1)
        if not lettered.any():
            return pd.DataFrame({"l": [], "centroid": [], "floors": []})
        found = cluster(points[lettered], clusters)
        floors = rejection_floors(group["t"][lettered].tolist(), idf, clusters, percentile)
        return pd.DataFrame({"l": group["l"].iloc[0], "centroid": list(found), "floors": [floors] * len(found)})

    rows = sample.groupBy("l").applyInPandas(centroids, "l string, centroid array<float>, floors array<double>")
    found = sorted(rows.collect(), key=lambda r: (r.l, r.centroid))
    return LanguageModel(
        idf,
        np.array([r.centroid for r in found], np.float32).reshape(-1, SLOTS),
        [r.l for r in found],
        np.array([r.floors for r in found]).reshape(-1, len(LENGTHS)),
    )


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", out: str = "language") -> DataFrame:
    """Add a struct ``out`` with ``lang``, ``score`` and ``rejected`` for each whole text.

    ``score`` is the cosine with the nearest centroid, 0 to 1.  A text that is
    null or has no letter is ``und`` with score 0, and rejected.  One whose
    cosine is under its language's floor for its length keeps its nearest language and is
    rejected.  Of equal cosines the first language by name wins.  Other
    columns pass through.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double, rejected boolean")
    def nearest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        m = held.value
        for texts in batches:
            lang, score, rejected = [], [], []
            for at in range(0, len(texts), BLOCK):
                block = [t or "" for t in texts[at : at + BLOCK].to_pylist()]
                lettered = [any(map(str.isalpha, t)) for t in block]
                if len(m.languages):
                    cosines = vectors(block, m.idf) @ m.centroids.T
                    best, top = cosines.argmax(1), np.clip(cosines.max(1), 0, 1)
                else:
                    best, top = np.zeros(len(block), int), np.zeros(len(block))
                for t, ok, i, s in zip(block, lettered, best, top):
                    ok = ok and bool(m.languages)
                    lang.append(m.languages[i] if ok else UNDETERMINED)
                    score.append(float(s) if ok else 0.0)
                    rejected.append(not ok or float(s) < m.floors[i, min(len(t).bit_length(), len(LENGTHS)) - 1])
            yield pa.StructArray.from_arrays(
                [pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(rejected, pa.bool_())],
                ["lang", "score", "rejected"],
            )

    return docs.withColumn(out, nearest(F.col(text)))
