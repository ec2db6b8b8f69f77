"""Heavy-tail fits: known parameters, blocking invariance and the fit equations."""

import math

import numpy as np
import pytest

from compare import duckdb_rows
from flightlens.operators import distributions as dist
from flightlens.plans import distributions as plans
from flightlens.plans.reference_sql import reference_sql


def _frame(spark, values, groups=None):
    if groups is None:
        return spark.createDataFrame([(float(v),) for v in values], "x double")
    return spark.createDataFrame([(g, float(v)) for g, v in zip(groups, values)], "g string, x double")


def test_recovers_pareto_exponent(spark):
    rng = np.random.default_rng(7)
    alpha = 2.5
    x = (1 - rng.random(4000)) ** (-1 / (alpha - 1))
    row = dist.fit_power_law(_frame(spark, x)).collect()[0]
    assert abs(row.alpha - alpha) < 0.15
    assert row.n_tail > 100


def test_recovers_truncated_lognormal(spark):
    rng = np.random.default_rng(11)
    x = rng.lognormal(3.0, 1.0, 60000)
    x = x[x >= 10]
    df = _frame(spark, x)
    cut = spark.createDataFrame([(10.0, 2.0, 0.0, 1)], "xmin double, alpha double, ks double, n_tail long")
    row = dist.fit_lognormal(df, power_fit=cut).collect()[0]
    assert row.converged
    assert abs(row.mu - 3.0) < 0.1
    assert abs(row.sigma - 1.0) < 0.05


def test_blocking_does_not_change_the_fit(spark):
    rng = np.random.default_rng(3)
    x = np.round((1 - rng.random(900)) ** (-1 / 1.8) * 10, 1)
    groups = ["a" if i % 3 else "b" for i in range(len(x))]
    df = _frame(spark, x, groups)
    small = sorted(dist.fit_power_law(df, by=["g"], block_size=7).collect())
    large = sorted(dist.fit_power_law(df, by=["g"], block_size=4096).collect())
    assert len(small) == 2
    for a, b in zip(small, large):
        assert a.g == b.g and a.xmin == b.xmin and a.n_tail == b.n_tail
        assert math.isclose(a.alpha, b.alpha, rel_tol=1e-12)
        assert math.isclose(a.ks, b.ks, rel_tol=1e-12)


def test_odd_values_are_ignored_and_thin_groups_give_no_row(spark):
    df = spark.createDataFrame(
        [("a", None), ("a", 0.0), ("a", -3.0), ("a", 5.0), ("a", 5.0), ("b", 2.0), ("b", 4.0), ("b", 8.0)],
        "g string, x double",
    )
    rows = dist.fit_power_law(df, by=["g"]).collect()
    assert [r.g for r in rows] == ["b"]
    ccdf = {r.x: r.ccdf for r in dist.empirical_ccdf(df, by=["g"]).where("g = 'a'").collect()}
    assert ccdf == {5.0: 1.0}


def _tail_sample(data_dir, xmin):
    sample = duckdb_rows(data_dir, reference_sql("popularity_sample"))["x"].to_numpy()
    return np.sort(sample[sample >= xmin])


def _sf(z):
    return 0.5 * math.erfc(z / math.sqrt(2))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.001"])
def test_lognormal_fit_and_comparison_follow_their_equations(spark, scale):
    from compare import data_root

    data_dir = str(data_root() / scale)
    power = plans.fit_power_law(spark, data_dir).collect()[0]
    logn = plans.fit_lognormal(spark, data_dir).collect()[0]
    test = plans.compare_distributions(spark, data_dir).collect()[0]
    curves = plans.fitted_ccdf(spark, data_dir).orderBy("x").collect()
    tail = _tail_sample(data_dir, power.xmin)
    assert logn.n_tail == len(tail) == test.n_tail
    y = np.log(tail / power.xmin)
    m, v = y.mean(), y.var()
    if v / m**2 >= 1:
        assert not logn.converged and logn.mu is None and test.r is None
        assert all(c.lognormal is None for c in curves)
        return
    assert logn.converged
    z = (math.log(power.xmin) - logn.mu) / logn.sigma
    lam = math.exp(-z * z / 2) / math.sqrt(2 * math.pi) / _sf(z)
    assert math.isclose(logn.sigma * (lam - z), m, rel_tol=1e-6)
    assert math.isclose(logn.sigma**2 * (1 + z * lam - lam * lam), v, rel_tol=1e-6)
    # The likelihood-ratio statistic, recomputed from its definition.
    a, xm, mu, s = power.alpha, power.xmin, logn.mu, logn.sigma
    log_p = np.log((a - 1) / xm) - a * np.log(tail / xm)
    zq = (np.log(tail) - mu) / s
    log_q = -0.5 * zq**2 - 0.5 * math.log(2 * math.pi) - np.log(tail * s) - math.log(_sf((math.log(xm) - mu) / s))
    d = log_p - log_q
    r = d.sum() / (math.sqrt(len(d)) * d.std())
    assert math.isclose(test.r, r, rel_tol=1e-6)
    assert math.isclose(test.p_value, math.erfc(abs(r) / math.sqrt(2)), rel_tol=1e-6)
    assert test.preferred == ("power_law" if r > 0 else "lognormal")
    assert curves[0].x == power.xmin
    assert curves[0].empirical == 1.0 and math.isclose(curves[0].power_law, 1.0)
    assert math.isclose(curves[0].lognormal, 1.0)
    assert all(b.empirical < c.empirical for b, c in zip(curves[1:], curves[:-1]))


def test_lognormal_cutoff_solves_its_equation_far_out():
    from flightlens.operators import distributions as dist

    for ratio in (0.3, 0.9, 0.999, 0.9999, 0.999999):
        (z,) = dist._solve_truncated_lognormal([ratio])
        # The truncated normal's moments by summing its density over a fine grid of excesses.
        t = np.linspace(0, 60 / max(z, 1), 2_000_001)
        w = np.exp(-z * t - t * t / 2)
        w[0] /= 2
        mean = (w * t).sum() / w.sum()
        assert abs((w * (t - mean) ** 2).sum() / w.sum() / mean**2 - ratio) < 2e-4 * (1 - ratio) + 1e-5
