"""Heavy-tail questions: is airport popularity a power law or a lognormal?

The popularity sample is the departures-plus-arrivals count of every
three-character airport code in the cleaned flights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.functions import fields
from flightlens.operators import aggregates
from flightlens.operators import distributions as dist
from flightlens.operators.goodness import power_law_goodness
from flightlens.plans.flights import cleaned
from flightlens.session import cut_lineage


def popularity_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """n_flights of each three-character airport code.

    Checkpointed once (one row per airport): the fits read the sample in
    several branches, and each branch would otherwise re-clean the feed.
    """
    pop = aggregates.airport_popularity(cleaned(spark, data_dir, ()))
    return cut_lineage(pop.where(fields.is_airport_code("airport")).select("airport", "n_flights"))


def empirical_ccdf(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.empirical_ccdf(popularity_sample(spark, data_dir), "n_flights")


def fit_power_law(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.fit_power_law(popularity_sample(spark, data_dir), "n_flights")


def fit_lognormal(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.fit_lognormal(popularity_sample(spark, data_dir), "n_flights")


def compare_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.compare_distributions(popularity_sample(spark, data_dir), "n_flights")


def fitted_ccdf(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.fitted_ccdf(popularity_sample(spark, data_dir), "n_flights")


def power_law_goodness_of_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether airport popularity can plausibly come from its fitted power law."""
    return power_law_goodness(popularity_sample(spark, data_dir), "n_flights")


def fit_power_law_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The popularity power law fitted to each year's traffic on its own."""
    return yearly_popularity_fits(cleaned(spark, data_dir, ()))


def yearly_popularity_fits(flights: DataFrame) -> DataFrame:
    visits = flights.select(
        "year", F.explode(F.array("origin", "dest")).alias("airport")
    )
    per_year = (
        visits.where(fields.is_airport_code("airport"))
        .groupBy("year", "airport")
        .agg(F.count("*").alias("n_flights"))
    )
    return dist.fit_power_law(per_year, "n_flights", by=["year"])


def route_popularity_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Power-law and lognormal fits, and their test, for flights per directed route."""
    return route_fits(cleaned(spark, data_dir, ()))


def route_fits(flights: DataFrame) -> DataFrame:
    routes = cut_lineage(
        aggregates.three_letter(flights, "origin", "dest", distinct_ends=True)
        .groupBy("origin", "dest")
        .agg(F.count("*").alias("n"))
    )
    power = dist.fit_power_law(routes, "n")
    logn = dist.fit_lognormal(routes, "n", power_fit=power)
    test = dist.compare_distributions(routes, "n", power_fit=power, lognormal_fit=logn)
    n_routes = routes.agg(F.count("*").alias("n_routes"))
    return (
        power.join(logn.drop("n_tail"), "xmin")
        .join(test.drop("n_tail"), how="left")
        .join(F.broadcast(n_routes), how="inner")
        .select(
            "n_routes", "xmin", "alpha", "ks", "n_tail", "mu", "sigma", "converged", "r", "p_value", "preferred"
        )
    )


def delay_tail_fit_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier, a power law fitted to its positive arrival delays."""
    return carrier_delay_fits(cleaned(spark, data_dir, ()))


def carrier_delay_fits(flights: DataFrame) -> DataFrame:
    positive = flights.where(F.col("arr_delay") > 0).select("carrier", "arr_delay")
    fits = dist.fit_power_law(positive, "arr_delay", by=["carrier"], sample_size_col="n_positive")
    return fits.select("carrier", "n_positive", "xmin", "alpha", "ks", "n_tail")
