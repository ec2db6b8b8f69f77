"""Text quality by how well dictionaries of good and bad text compress a text.

One zstandard dictionary is built from texts labelled good and one from texts
labelled bad.  A text that the good dictionary shrinks further is likelier to
be good.  The difference of the two sizes, divided by the text's length,
becomes a probability through a logistic curve that also knows how
compressible and how long the text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEVEL = 3
DICTIONARY_BYTES = 1 << 17


def build_dictionary(texts: list[bytes]) -> bytes:
    """A trained dictionary, or the texts themselves when there are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"\n".join(texts)[-DICTIONARY_BYTES:]


def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    if len(dictionary) < 8:
        return zstandard.ZstdCompressor(level=LEVEL)
    held = zstandard.ZstdCompressionDict(dictionary)
    held.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=held)


def measures(texts: list[bytes], good: bytes, bad: bytes) -> np.ndarray:
    """Per text: the normalised size difference, the compressed share, log length, and products."""
    by_good, by_bad = compressor(good), compressor(bad)
    sizes = np.array([[len(by_good.compress(t)), len(by_bad.compress(t)), max(1, len(t))] for t in texts], float)
    g, b, n = sizes.reshape(-1, 3).T
    difference, share, length = np.clip((b - g) / n, -1, 1), np.minimum(g / n, 2), np.log(n)
    return np.stack(
        [difference, share, share**2, length, length**2, difference * length, share * length], axis=1
    )


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def score(self, texts: list[bytes]) -> np.ndarray:
        """The chance of a good label, 0 to 1."""
        x = (measures(texts, self.good, self.bad) - self.centre) / self.spread
        return _chance(np.clip(x, -8, 8) @ self.weights[1:] + self.weights[0])


def _chance(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def calibrate(x: np.ndarray, y: np.ndarray, ridge: float = 0.3, steps: int = 50) -> np.ndarray:
    """Logistic weights, the constant first, by damped Newton steps on the penalised likelihood."""
    x = np.column_stack([np.ones(len(x)), np.clip(x, -8, 8)])
    penalty = np.full(x.shape[1], ridge)

    def loss(w: np.ndarray) -> float:
        z = x @ w
        return float(np.logaddexp(0, -z)[y == 1].sum() + np.logaddexp(0, z)[y == 0].sum() + (penalty * w * w).sum() / 2)

    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = _chance(x @ w)
        slope = x.T @ (p - y) + penalty * w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), slope)
        size = 1.0
        while size > 1e-6 and loss(w - size * step) > loss(w):
            size /= 2
        w = w - size * step
        if np.abs(size * step).max() < 1e-8:
            break
    return w


def fit_texts(texts: list[bytes], labels: np.ndarray) -> QualityModel:
    """Fit on texts in memory.

    A dictionary shrinks the texts that it was built from better than any
    others, so the curve is fitted on sizes that dictionaries of the other
    half of the texts give.
    """

    def build(keep: np.ndarray) -> list[bytes]:
        chosen = [[t for t, y, k in zip(texts, labels, keep) if k and y == wanted] for wanted in (1, 0)]
        return [build_dictionary(x) for x in chosen]

    half = np.arange(len(texts)) % 2 == 0
    x = np.zeros((len(texts), 7))
    for part in (half, ~half):
        if part.any():
            x[part] = measures([t for t, k in zip(texts, part) if k], *build(~part))
    centre = x.mean(0) if len(x) else np.zeros(7)
    spread = np.maximum(x.std(0), 1e-9) if len(x) else np.ones(7)
    return QualityModel(*build(half | True), centre, spread, calibrate((x - centre) / spread, labels))


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", per_label: int = 1500) -> QualityModel:
    """Learn from labelled texts: at most ``per_label`` of either label.

    ``labels`` has the key and ``quality``, 1 or 0; rows with another or no
    label, and texts that are null, teach nothing.  The sample holds the
    smallest hashes of the key.  Without labels every score is 0.5.
    """
    wanted = labels.select(F.col(key).alias("k"), F.col("quality").cast("int").alias("y")).where("k is not null")
    ranked = [wanted.where(F.col("y") == y).orderBy(F.xxhash64("k"), "k").limit(per_label) for y in (1, 0)]
    # At most 2 * per_label ids, so small enough to send to every task.
    chosen = F.broadcast(ranked[0].unionByName(ranked[1]))
    sample = docs.select(F.col(key).alias("k"), F.col(text).alias("t")).where("t is not null").join(chosen, "k")
    rows = sorted(sample.orderBy(F.xxhash64("k")).limit(2 * per_label).collect(), key=lambda r: (r.y, r.k, r.t))
    return fit_texts([r.t.encode() for r in rows], np.array([r.y for r in rows], float))


def score(docs: DataFrame, model: QualityModel, text: str = "text", out: str = "score") -> DataFrame:
    """Add the chance, 0 to 1, that each whole text is labelled good.

    A null text counts as empty; an empty text has a score, too.  Other
    columns pass through; a column named ``out`` is replaced.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def chance(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            scores = held.value.score([(t or "").encode() for t in texts.to_pylist()]) if len(texts) else []
            yield pa.array(scores, pa.float64())

    return docs.withColumn(out, chance(F.col(text)))
