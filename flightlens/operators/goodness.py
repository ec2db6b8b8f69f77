"""Could a sample have come from its fitted power law at all?

A parametric bootstrap (Clauset, Shalizi and Newman 2009): synthetic samples
are drawn from the fit, each is fitted anew with a cutoff of its own, and the
share of them that lies at least as far from its fit as the real sample is the
p-value.  The synthetic samples are groups of one table, so all of them are
fitted together by the grouped fit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.operators.distributions import fit_power_law, positive_sample
from flightlens.operators.ranking import dense_positions
from flightlens.session import cut_lineage

SCHEMA = "xmin double, alpha double, ks double, n_tail long, n_samples long, p_value double, plausible boolean"


def synthetic_samples(sample: DataFrame, fit, n: int, first: int, last: int, seed: int) -> DataFrame:
    """Samples ``first`` to ``last - 1`` of ``n`` values each, as rows of ``replicate`` and ``x``.

    A value comes from the fitted tail as often as in the real sample; others
    are drawn from the real values below the cutoff.
    """
    below = n - fit.n_tail
    chance, which = F.rand(seed), F.rand(seed + 1)
    ids = sample.sparkSession.range(first * n, last * n)
    # Stored once: random numbers would differ if the rows were made again.
    drawn = cut_lineage(ids.select(F.floor(F.col("id") / n).alias("replicate"), (chance * n < fit.n_tail).alias("tail"), which.alias("u")))
    tail = drawn.where("tail").select("replicate", (fit.xmin * F.pow(1 - F.col("u"), F.lit(1 / (1 - fit.alpha)))).alias("x"))
    if not below:
        return tail
    body = dense_positions(sample.where(F.col("x") < fit.xmin), ["x"], "place").select("place", "x")
    picked = drawn.where("not tail").select("replicate", (F.floor(F.col("u") * below) + 1).alias("place"))
    return tail.unionByName(picked.join(body, "place").select("replicate", "x"))


def power_law_goodness(df: DataFrame, x: str = "x", samples: int = 2500, seed: int = 11) -> DataFrame:
    """One row: the fit, the number of synthetic samples, the p-value, and whether it is above 0.1.

    No row when the sample can't be fitted.  Synthetic samples that can't be
    fitted are drawn again.
    """
    sample = cut_lineage(positive_sample(df, x))
    spark = sample.sparkSession
    fit = fit_power_law(sample, "x").first()
    if fit is None or fit.xmin is None:
        return spark.createDataFrame([], SCHEMA)
    n = sample.count()
    fitted = farther = drawn = 0
    while fitted < samples:
        last = drawn + samples - fitted
        synthetic = synthetic_samples(sample, fit, n, drawn, last, seed + drawn)
        ks = fit_power_law(synthetic, "x", ["replicate"]).agg(F.count("*").alias("n"), F.count_if(F.col("ks") >= fit.ks).alias("farther")).first()
        fitted, farther, drawn = fitted + ks.n, farther + ks.farther, last
    p = farther / fitted
    return spark.createDataFrame([(fit.xmin, fit.alpha, fit.ks, fit.n_tail, fitted, p, p > 0.1)], SCHEMA)
