"""Heavy-tail fits over a positive numeric column, optionally per group.

Implements the continuous power-law fit with a KS-chosen cutoff (Clauset,
Shalizi and Newman 2009), a lognormal truncated at that cutoff, and the
normalised likelihood-ratio test between them (Vuong 1989), as Spark
aggregations.  Every function takes a DataFrame with a value column and
optional grouping columns ``by`` and fits each group on its own.

How the work is spread:

* The sample is reduced to a histogram (distinct value, count) per group
  with a partial aggregation; everything after that works on distinct
  values, never on raw rows.
* Cumulative tail counts and tail log sums are distributed running totals
  over a range-partitioned sort.
* The KS distance of a candidate cutoff needs every tail value above it, so
  the exact search costs O(D^2) for D distinct values.  Distinct values are
  cut into blocks of ``block_size``; each (candidate block, value block) pair
  with the value block at or above the candidate block is one row, handled
  by a vectorised NumPy step that returns only one partial maximum per
  candidate.  No task holds more than two blocks, and no pair of values is
  ever materialised as a row.
* Only the normal CDF needs Python (Spark SQL has no ``erfc``); it runs in
  Arrow-batched pandas UDFs over one row per group or per distinct value.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlens.operators.common import attach_row
from flightlens.operators.running import running_totals

DEFAULT_BLOCK = 2048


# -- normal distribution helpers (Arrow-batched) -------------------------------

def _erfc(a) -> np.ndarray:
    """Element-wise ``math.erfc`` (NumPy has no erfc)."""
    arr = np.asarray(a, dtype=float)
    return np.fromiter((math.erfc(v) for v in arr.ravel()), dtype=float, count=arr.size).reshape(arr.shape)


def _norm_sf(z: np.ndarray) -> np.ndarray:
    """1 - Phi(z), accurate in the upper tail."""
    return 0.5 * _erfc(np.asarray(z, dtype=float) / math.sqrt(2.0)).astype(float)


def _norm_pdf(z: np.ndarray) -> np.ndarray:
    return np.exp(-0.5 * z * z) / math.sqrt(2.0 * math.pi)


@F.pandas_udf(T.DoubleType())
def erfc_udf(x: pd.Series) -> pd.Series:
    """The complementary error function."""
    mask = x.notna()
    out = pd.Series(np.nan, index=x.index, dtype=float)
    if mask.any():
        out[mask] = _erfc(x[mask].to_numpy(dtype=float)).astype(float)
    return out


# Beyond this cutoff the tail's ratios come from their series in 1 / z^2.
_FAR = 30.0


def _mean_excess(z: np.ndarray) -> np.ndarray:
    """Mean of (Z - z) for a standard normal Z truncated to Z >= z."""
    near, u = np.minimum(z, _FAR), 1.0 / np.maximum(z, _FAR) ** 2
    series = (1 - 2 * u + 10 * u**2 - 74 * u**3 + 706 * u**4) * np.sqrt(u)
    return np.where(z > _FAR, series, _norm_pdf(near) / _norm_sf(near) - near)


def _log_sf(z: np.ndarray) -> np.ndarray:
    """Log of the normal's upper tail, also where the tail itself underflows."""
    near, far = np.minimum(z, _FAR), np.maximum(z, _FAR)
    u = 1.0 / far**2
    series = -0.5 * far**2 - np.log(far * math.sqrt(2 * math.pi)) + np.log1p(-u + 3 * u**2 - 15 * u**3)
    return np.where(z > _FAR, series, np.log(_norm_sf(near)))


def _truncation_ratio(z: np.ndarray) -> np.ndarray:
    """var/mean^2 of (Z - z) for a standard normal Z truncated to Z >= z."""
    near, u = np.minimum(z, _FAR), 1.0 / np.maximum(z, _FAR) ** 2
    lam = _norm_pdf(near) / _norm_sf(near)
    ratio = (1.0 + near * lam - lam * lam) / (lam - near) ** 2
    return np.where(z > _FAR, 1 - 2 * u + 18 * u**2 - 210 * u**3, ratio)


def _column(f: Callable[[np.ndarray], np.ndarray], z: Column) -> Column:
    @F.pandas_udf(T.DoubleType())
    def apply(values: pd.Series) -> pd.Series:
        return pd.Series(f(values.to_numpy(dtype=float)))

    return apply(z)


def _solve_truncated_lognormal(ratio: np.ndarray) -> np.ndarray:
    """z with _truncation_ratio(z) = ratio, by bisection; NaN when ratio >= 1."""
    ratio = np.asarray(ratio, dtype=float)
    lo = np.full(ratio.shape, -60.0)
    hi = np.full(ratio.shape, 1e7)
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        above = _truncation_ratio(mid) > ratio
        hi = np.where(above, mid, hi)
        lo = np.where(above, lo, mid)
    z = 0.5 * (lo + hi)
    return np.where((ratio > 0) & (ratio < 1), z, np.nan)


@F.pandas_udf(T.DoubleType())
def truncated_lognormal_z(ratio: pd.Series) -> pd.Series:
    """Standardised cutoff z of a lognormal truncated below, from var/mean^2 of log excesses."""
    mask = ratio.notna()
    out = pd.Series(np.nan, index=ratio.index, dtype=float)
    if mask.any():
        out[mask] = _solve_truncated_lognormal(ratio[mask].to_numpy(dtype=float))
    return out


# -- samples and histograms ----------------------------------------------------


def positive_sample(df: DataFrame, x: str, by: Sequence[str] = ()) -> DataFrame:
    """Grouping columns and ``x`` as a double, keeping only values above 0."""
    return df.select(*by, F.col(x).cast("double").alias("x")).where(
        F.col("x").isNotNull() & (F.col("x") > 0) & ~F.isnan("x")
    )


def tail_histogram(sample: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per group and distinct value: count, values at or above, and their log sum.

    Columns: by..., x, cnt, n_at_least, log_sum_at_least, n_total, n_distinct, idx
    (0-based rank of x within its group, ascending).  The tail sums are
    distributed running totals (:func:`flightlens.operators.running.running_totals`),
    so no group's distinct values need to fit in one task.
    """
    by = list(by)
    hist = sample.groupBy(*by, "x").agg(F.count("*").alias("cnt"))
    cum = running_totals(
        hist,
        by,
        [F.col("x").desc()],
        {
            "n_at_least": F.col("cnt"),
            "log_sum_at_least": F.col("cnt") * F.log("x"),
            "d_at_least": F.lit(1).cast("long"),
        },
    )
    groups = hist.groupBy(*by).agg(F.sum("cnt").alias("n_total"), F.count("*").alias("n_distinct"))
    with_group = cum.join(groups, by) if by else attach_row(cum, groups)
    return with_group.withColumn("idx", F.col("n_distinct") - F.col("d_at_least")).drop("d_at_least")


def empirical_ccdf(df: DataFrame, x: str = "x", by: Sequence[str] = ()) -> DataFrame:
    """Share of sample values at or above each distinct value.

    Columns: by..., x, n_at_least, ccdf.
    """
    h = tail_histogram(positive_sample(df, x, by), by)
    return h.select(
        *by, "x", "n_at_least", (F.col("n_at_least") / F.col("n_total")).alias("ccdf")
    )


# -- power law -------------------------------------------------------------------


def _ks_partials_schema(by_fields: list[T.StructField]) -> T.StructType:
    return T.StructType(
        by_fields
        + [
            T.StructField("xmin", T.DoubleType()),
            T.StructField("partial_ks", T.DoubleType()),
        ]
    )


def _ks_block_pairs(pairs, by: list[str]):
    """For each candidate of a block pair, the largest KS gap over the value block."""

    def run(batches):
        for pdf in batches:
            out_rows = []
            for rec in pdf.itertuples(index=False):
                cand = rec.cand
                vals = rec.vals
                cx = np.array([c["x"] for c in cand], dtype=float)
                cn = np.array([c["n_at_least"] for c in cand], dtype=float)
                ca = np.array([c["alpha"] for c in cand], dtype=float)
                vx = np.array([v["x"] for v in vals], dtype=float)
                vn = np.array([v["n_at_least"] for v in vals], dtype=float)
                # gap[i, j] = |N(x_j)/n_i - (x_j/xmin_i)^(1 - alpha_i)| for x_j >= xmin_i
                with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
                    ratio = vx[None, :] / cx[:, None]
                    model = np.power(ratio, (1.0 - ca)[:, None])
                    gap = np.abs(vn[None, :] / cn[:, None] - model)
                gap = np.where(vx[None, :] >= cx[:, None], gap, -np.inf)
                best = gap.max(axis=1)
                keys = {k: getattr(rec, k) for k in by}
                for xm, b in zip(cx, best):
                    if np.isfinite(b):
                        out_rows.append({**keys, "xmin": float(xm), "partial_ks": float(b)})
            if out_rows:
                yield pd.DataFrame(out_rows)

    return run


def power_law_candidates(h: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Every candidate cutoff (each distinct value but the largest) with its alpha."""
    n = F.col("n_at_least")
    return h.where(F.col("idx") < F.col("n_distinct") - 1).select(
        *by,
        "idx",
        "n_total",
        F.col("x").alias("xmin"),
        n.alias("n_tail"),
        (F.lit(1.0) + n / (F.col("log_sum_at_least") - n * F.log("x"))).alias("alpha"),
    )


def fit_power_law(
    df: DataFrame,
    x: str = "x",
    by: Sequence[str] = (),
    block_size: int = DEFAULT_BLOCK,
    sample_size_col: str | None = None,
) -> DataFrame:
    """Continuous power-law fit per group, cutoff chosen by the smallest KS distance.

    Columns: by..., xmin, alpha, ks, n_tail, plus the group's sample size
    under ``sample_size_col`` when given.  Groups with fewer than two
    distinct positive values give no row.
    """
    by = list(by)
    sample = positive_sample(df, x, by)
    h = tail_histogram(sample, by).withColumn("block", F.floor(F.col("idx") / block_size))
    cands = power_law_candidates(h, by).withColumn("block", F.floor(F.col("idx") / block_size))

    cand_blocks = cands.groupBy(*by, "block").agg(
        F.collect_list(F.struct(F.col("xmin").alias("x"), F.col("n_tail").alias("n_at_least"), "alpha")).alias(
            "cand"
        )
    )
    # A value block is needed by every candidate block at or below it.
    val_blocks = (
        h.groupBy(*by, F.col("block").alias("vblock"))
        .agg(F.collect_list(F.struct("x", "n_at_least")).alias("vals"))
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("vblock"))))
    )
    pairs = cand_blocks.join(val_blocks, [*by, "block"]).select(*by, "cand", "vals")

    by_fields = [f for f in sample.schema.fields if f.name in by]
    partials = pairs.mapInPandas(_ks_block_pairs(pairs, by), _ks_partials_schema(by_fields))
    ks = partials.groupBy(*by, "xmin").agg(F.max("partial_ks").alias("ks"))
    scored = cands.join(ks, [*by, "xmin"])
    best = scored.groupBy(*by).agg(
        F.min(F.struct("ks", "xmin", "alpha", "n_tail", "n_total")).alias("b")
    )
    extra = [] if sample_size_col is None else [F.col("b.n_total").cast("long").alias(sample_size_col)]
    return best.select(
        *by,
        *extra,
        F.col("b.xmin").alias("xmin"),
        F.col("b.alpha").alias("alpha"),
        F.col("b.ks").alias("ks"),
        F.col("b.n_tail").cast("long").alias("n_tail"),
    )


# -- lognormal and comparison ------------------------------------------------------


def attach_fit(rows: DataFrame, fits: DataFrame, by: Sequence[str]) -> DataFrame:
    """Join each row to its group's fit (one row per group).

    With grouping columns this is an equi-join the planner sizes itself.
    Without them the fit is a single row, so broadcasting it is bounded.
    """
    by = list(by)
    if by:
        return rows.join(fits, by)
    return attach_row(rows, fits)


def tail_rows(df: DataFrame, fits: DataFrame, x: str = "x", by: Sequence[str] = ()) -> DataFrame:
    """Sample values at or above their group's ``xmin`` (repeats kept), with the fit."""
    sample = positive_sample(df, x, by)
    return attach_fit(sample, fits, by).where(F.col("x") >= F.col("xmin"))


def fit_lognormal(
    df: DataFrame, x: str = "x", by: Sequence[str] = (), power_fit: DataFrame | None = None
) -> DataFrame:
    """Lognormal truncated at the power-law cutoff, fitted by maximum likelihood.

    Columns: by..., xmin, n_tail, mu, sigma, converged.
    """
    by = list(by)
    if power_fit is None:
        power_fit = fit_power_law(df, x, by)
    tail = tail_rows(df, power_fit.select(*by, "xmin"), x, by)
    y = F.log(F.col("x") / F.col("xmin"))
    moments = tail.groupBy(*by, "xmin").agg(
        F.count("*").alias("n_tail"), F.avg(y).alias("m"), F.var_pop(y).alias("v")
    )
    ratio = F.col("v") / (F.col("m") * F.col("m"))
    z = truncated_lognormal_z(ratio)
    fitted = moments.withColumn("z", F.when(ratio < 1, z))
    sigma = F.col("m") / _column(_mean_excess, F.col("z"))
    mu = F.log("xmin") - F.col("z") * sigma
    converged = F.col("z").isNotNull() & ~F.isnan("z")
    return fitted.select(
        *by,
        "xmin",
        F.col("n_tail").cast("long").alias("n_tail"),
        F.when(converged, mu).alias("mu"),
        F.when(converged, sigma).alias("sigma"),
        converged.alias("converged"),
    )


def compare_distributions(
    df: DataFrame,
    x: str = "x",
    by: Sequence[str] = (),
    power_fit: DataFrame | None = None,
    lognormal_fit: DataFrame | None = None,
) -> DataFrame:
    """Normalised log-likelihood ratio of power law against lognormal.

    Columns: by..., n_tail, r, p_value, preferred (power_law when r > 0,
    lognormal when r < 0).  Null when the lognormal did not converge.
    """
    by = list(by)
    if power_fit is None:
        power_fit = fit_power_law(df, x, by)
    if lognormal_fit is None:
        lognormal_fit = fit_lognormal(df, x, by, power_fit)
    fits = power_fit.select(*by, "xmin", "alpha").join(
        lognormal_fit.select(*by, "xmin", "mu", "sigma", "converged"), [*by, "xmin"]
    )
    fits = fits.withColumn(
        "log_tail_mass", _column(_log_sf, (F.log("xmin") - F.col("mu")) / F.col("sigma"))
    )
    tail = tail_rows(df, fits, x, by)
    lx = F.log("x")
    log_p = F.log(F.col("alpha") - 1) - F.log("xmin") - F.col("alpha") * F.log(F.col("x") / F.col("xmin"))
    zq = (lx - F.col("mu")) / F.col("sigma")
    log_q = (
        -0.5 * zq * zq
        - F.lit(0.5 * math.log(2.0 * math.pi))
        - lx
        - F.log("sigma")
        - F.col("log_tail_mass")
    )
    stats = tail.withColumn("d", log_p - log_q).groupBy(*by, "converged").agg(
        F.count("*").alias("n_tail"), F.sum("d").alias("sum_d"), F.stddev_pop("d").alias("sd_d")
    )
    r = F.col("sum_d") / (F.sqrt(F.col("n_tail")) * F.col("sd_d"))
    ok = F.col("converged") & (F.col("sd_d") > 0)
    out = stats.withColumn("r", F.when(ok, r))
    return out.select(
        *by,
        F.col("n_tail").cast("long").alias("n_tail"),
        "r",
        erfc_udf(F.abs(F.col("r")) / F.lit(math.sqrt(2.0))).alias("p_value"),
        F.when(F.col("r") > 0, "power_law").when(F.col("r") < 0, "lognormal").alias("preferred"),
    )


def fitted_ccdf(
    df: DataFrame,
    x: str = "x",
    by: Sequence[str] = (),
    power_fit: DataFrame | None = None,
    lognormal_fit: DataFrame | None = None,
) -> DataFrame:
    """Empirical, power-law and lognormal tail CCDFs at each distinct tail value.

    Columns: by..., x, empirical, power_law, lognormal.
    """
    by = list(by)
    if power_fit is None:
        power_fit = fit_power_law(df, x, by)
    if lognormal_fit is None:
        lognormal_fit = fit_lognormal(df, x, by, power_fit)
    fits = power_fit.select(*by, "xmin", "alpha", "n_tail").join(
        lognormal_fit.select(*by, "xmin", "mu", "sigma", "converged"), [*by, "xmin"]
    )
    h = tail_histogram(positive_sample(df, x, by), by)
    joined = attach_fit(h, fits, by).where(F.col("x") >= F.col("xmin"))
    log_tail = [_column(_log_sf, (F.log(c) - F.col("mu")) / F.col("sigma")) for c in ("x", "xmin")]
    lognormal = F.exp(log_tail[0] - log_tail[1])
    return joined.select(
        *by,
        "x",
        (F.col("n_at_least") / F.col("n_tail")).alias("empirical"),
        F.pow(F.col("x") / F.col("xmin"), F.lit(1.0) - F.col("alpha")).alias("power_law"),
        F.when(F.col("converged"), lognormal).alias("lognormal"),
    )
