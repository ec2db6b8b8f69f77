"""The bootstrap p-value against a plain one in NumPy, and on samples that are no power law."""

import numpy as np

from flightlens.operators.goodness import power_law_goodness


def plain_fit(x):
    """The cutoff with the smallest KS distance, its exponent and that distance."""
    x = np.sort(x)
    best = (np.inf, 0.0, 0.0)
    for xmin in np.unique(x)[:-1]:
        tail = x[x >= xmin]
        alpha = 1 + len(tail) / np.log(tail / xmin).sum()
        values, counts = np.unique(tail, return_counts=True)
        at_least = np.cumsum(counts[::-1])[::-1] / len(tail)
        best = min(best, (np.abs(at_least - (values / xmin) ** (1 - alpha)).max(), xmin, alpha))
    return best


def plain_p_value(x, samples, rng):
    ks, xmin, alpha = plain_fit(x)
    body, tail = x[x < xmin], (x >= xmin).mean()
    farther = 0
    for _ in range(samples):
        drawn = xmin * (1 - rng.random(len(x))) ** (1 / (1 - alpha))
        low = rng.random(len(x)) >= tail
        if len(body):
            drawn[low] = rng.choice(body, low.sum())
        farther += plain_fit(drawn)[0] >= ks
    return ks, farther / samples


def sample_of(spark, values):
    return spark.createDataFrame([(float(v),) for v in values], "x double")


def test_the_p_value_equals_a_plain_bootstrap(spark):
    rng = np.random.default_rng(5)
    values = np.concatenate([rng.uniform(0.5, 1, 40), (1 - rng.random(60)) ** (-1 / 1.4)])
    ks, p = plain_p_value(values, 1000, rng)
    (found,) = power_law_goodness(sample_of(spark, values), samples=1000).collect()
    assert abs(found.ks - ks) < 1e-9 and found.n_samples >= 1000
    assert abs(found.p_value - p) < 0.08 and found.plausible == (found.p_value > 0.1)


def test_a_sample_of_three_values_is_not_plausible(spark):
    (found,) = power_law_goodness(sample_of(spark, [1, 2, 3] * 100), samples=100).collect()
    assert found.p_value < 0.05 and not found.plausible


def test_a_sample_without_a_fit_gives_no_row(spark):
    assert power_law_goodness(sample_of(spark, [3.0, 3.0]), samples=10).collect() == []
