"""Toxicity of texts by a bag of character n-gram embeddings.

Every character n-gram has an embedding; the embeddings of a passage are
averaged and a linear softmax turns the average into the chance that the
passage is toxic.  Embeddings and softmax are trained together, in numpy.  A
misspelled word that no training text holds still shares most n-grams, and so
most of its embedding, with the word it disguises.

A few insults in a long text would vanish in an average over all of it, so a
text is read in overlapping passages and is as toxic as its worst passage.
Training does the same: each labelled text teaches through the passage that
the model finds worst at the time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters in an n-gram; the edge of a word counts as one.
SIZES = (3, 4, 5, 6)

#: Embeddings; n-grams share them by hash.
BUCKETS = 1 << 18
WIDTH = 8

#: Share of the training texts, two at least, that must hold an n-gram before it has a say.
SHARE = 1 / 400

#: Characters in half a passage; a passage is two neighbouring halves.
HALF = 32

#: A passage with fewer n-grams than this is averaged as if it had as many.
LEAST = 4 * HALF

#: Characters read at a time, so that a huge text needs no huge arrays; a multiple of ``HALF``.
STRETCH = HALF << 13


@lru_cache(maxsize=1)
def word_characters() -> np.ndarray:
    """For every code point, whether it is a letter or a digit."""
    return np.fromiter((chr(c).isalnum() for c in range(0x110000)), bool, 0x110000)


def code_points(text: str) -> np.ndarray:
    """The text in lower case as code points, everything but letters and digits as 0, 0 at both ends."""
    found = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.concatenate([[0], np.where(word_characters()[found], found, 0), [0]]).astype(np.uint32)


def ngrams(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every n-gram and where it begins; none reaches over the edge of a word."""
    buckets, starts = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    code, inside = np.zeros(len(points), np.uint32), np.ones(len(points), bool)
    for size in range(1, max(SIZES) + 1):
        n = len(points) - size + 1
        if n <= 0:
            break
        # The code of a longer n-gram goes on from that of the shorter one at the same place.
        code = (code[:n] ^ points[size - 1 :]) * np.uint32(0x9E3779B1)
        code ^= code >> np.uint32(15)
        inside = inside[:n]
        if size > 2:
            inside = inside & (points[size - 2 : size - 2 + n] != 0)
        if size in SIZES:
            starts.append(at := np.flatnonzero(inside))
            buckets.append((code[at] & np.uint32(BUCKETS - 1)).astype(np.int64))
    return np.concatenate(buckets), np.concatenate(starts)


def distinct(bucket: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The half passages with their n-grams, each once, so that a word repeated over and over weighs little."""
    both = np.sort(start // HALF * BUCKETS + bucket)
    both = both[np.diff(both, prepend=-1) != 0]
    return both // BUCKETS, both % BUCKETS


def stretches(text: str) -> Iterator[tuple[int, np.ndarray]]:
    """The code points in parts, each with its offset and the characters that its last n-grams need."""
    points = code_points(text)
    for at in range(0, len(points), STRETCH):
        yield at, points[at : at + STRETCH + max(SIZES) - 1]


def half_sums(text: str, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per half passage: the sum of its n-grams' values, and how many n-grams begin in it."""
    sums, counts = [], []
    for _, points in stretches(text):
        halves = -(-min(len(points), STRETCH) // HALF)
        half, bucket = distinct(*ngrams(points))
        sums.append(np.bincount(half, values[bucket], halves)[:halves])
        counts.append(np.bincount(half, minlength=halves)[:halves])
    return np.concatenate(sums), np.concatenate(counts)


def worst_passage(text: str, values: np.ndarray) -> tuple[float, int]:
    """The highest mean value of a passage and the half where it begins; 0 for a text without n-grams."""
    sums, counts = half_sums(text, values)
    if len(sums) > 1:
        sums, counts = sums[1:] + sums[:-1], counts[1:] + counts[:-1]
    # A passage with a handful of n-grams, such as one of symbols, says little.
    means = sums / np.maximum(counts, LEAST)
    at = int(np.argmax(means))
    return float(means[at]), at


def passage(text: str, half: int) -> np.ndarray:
    """The buckets of the n-grams that begin in the passage at a half."""
    points = code_points(text)[half * HALF : (half + 2) * HALF + max(SIZES) - 1]
    half, bucket = distinct(*ngrams(points))
    return bucket[half < 2]


@dataclass(frozen=True)
class ToxicityModel:
    """``values`` holds how far each n-gram's embedding moves the softmax towards toxic."""

    values: np.ndarray
    constant: float

    def score(self, text: str) -> float:
        """The chance, 0 to 1, that the text is toxic."""
        return float(chance(worst_passage(text, self.values)[0] + self.constant))


def chance(z: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


class Trainer:
    """Embeddings and softmax weights, moved together down the slope of the loss over all passages.

    The average of embeddings times the weights is the average of each
    embedding times the weights.  So a step multiplies every bucket once, and
    never copies an embedding per n-gram.
    """

    #: A passage has hundreds of n-grams; their mean is stretched to a length near 1, which suits ``rate``.
    scale = 30.0

    def __init__(self, known: np.ndarray, rate: float = 0.5, drag: float = 0.9, decay: float = 1e-3, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.known = known
        self.vectors = rng.normal(0, 0.01, (BUCKETS, WIDTH)) * known[:, None]
        self.weights = rng.normal(0, 1 / np.sqrt(WIDTH), (WIDTH, 2))
        self.constants = np.zeros(2)
        self.speed = [np.zeros_like(x) for x in (self.vectors, self.weights, self.constants)]
        self.rate, self.drag, self.decay = rate, drag, decay

    def model(self) -> ToxicityModel:
        towards_toxic = self.weights[:, 1] - self.weights[:, 0]
        return ToxicityModel(self.scale * (self.vectors @ towards_toxic), float(self.constants[1] - self.constants[0]))

    def steps(self, bags: list[np.ndarray], labels: np.ndarray, importance: np.ndarray, number: int) -> None:
        sizes = np.array([max(len(b), LEAST) for b in bags])
        bag = np.repeat(np.arange(len(bags)), [len(b) for b in bags])
        bucket = np.concatenate(bags)
        for _ in range(number):
            model = self.model()
            z = np.bincount(bag, model.values[bucket], len(bags)) / sizes + model.constant
            error = (chance(z) - labels) * importance
            pull = self.scale * self.known * np.bincount(bucket, (error / sizes)[bag], BUCKETS)
            both = np.stack([-pull, pull], axis=1)
            slopes = both @ self.weights.T, self.vectors.T @ both, np.array([-error.sum(), error.sum()])
            for x, slope, speed in zip((self.vectors, self.weights, self.constants), slopes, self.speed):
                speed *= self.drag
                speed -= self.rate * slope
                x += speed
            self.vectors *= 1 - self.rate * self.decay


def fit_texts(texts: list[str], labels: np.ndarray, turns: int = 5) -> ToxicityModel:
    """Fit on texts in memory; both labels weigh the same, however many texts they have."""
    if not len(texts):
        return ToxicityModel(np.zeros(BUCKETS), 0.0)
    sides = np.array([(labels == 0).sum(), (labels == 1).sum()])
    importance = 1 / (np.count_nonzero(sides) * sides[labels.astype(int)])
    # At first no passage is known to be worse than the others, so the whole text teaches.
    bags = [np.unique(ngrams(code_points(t))[0]) for t in texts]
    seen = sum(np.bincount(b, minlength=BUCKETS) for b in bags)
    trainer = Trainer(seen >= max(2, SHARE * len(texts)))
    trainer.steps(bags, labels, importance, 10)
    del bags
    for _ in range(turns):
        values = trainer.model().values
        worst = [passage(t, worst_passage(t, values)[1]) for t in texts]
        trainer.steps(worst, labels, importance, 25)
    return trainer.model()


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", per_label: int = 1500) -> ToxicityModel:
    """Learn from labelled texts: at most ``per_label`` of either label.

    ``labels`` has the key and ``toxic``, 1 or 0; rows with another or no
    label, and texts that are null, teach nothing.  The sample holds the
    smallest hashes of the key.  Without labels every score is 0.5.
    """
    wanted = labels.select(F.col(key).alias("k"), F.col("toxic").cast("int").alias("y")).where("k is not null")
    ranked = [wanted.where(F.col("y") == y).orderBy(F.xxhash64("k"), "k").limit(per_label) for y in (1, 0)]
    # At most 2 * per_label ids, so small enough to send to every task.
    chosen = F.broadcast(ranked[0].unionByName(ranked[1]))
    sample = docs.select(F.col(key).alias("k"), F.col(text).alias("t")).where("t is not null").join(chosen, "k")
    rows = sorted(sample.orderBy(F.xxhash64("k")).limit(2 * per_label).collect(), key=lambda r: (r.y, r.k, r.t))
    return fit_texts([r.t for r in rows], np.array([r.y for r in rows], float))


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", out: str = "score") -> DataFrame:
    """Add the chance, 0 to 1, that each whole text is toxic.

    A null text counts as empty.  A text without letters and digits has the
    score of a passage without n-grams.  Other columns pass through; a column
    named ``out`` is replaced.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def chances(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array((held.value.score(t.as_py() or "") for t in texts), pa.float64())

    return docs.withColumn(out, chances(F.col(text)))
