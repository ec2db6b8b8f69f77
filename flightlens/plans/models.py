"""Delay and cancellation models trained before July 2008 and scored after it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.operators import choices, models
from flightlens.plans.flights import cleaned, records
from flightlens.session import cut_lineage

SPLIT_DATE = dt.date(2008, 7, 1)


def _split(df: DataFrame):
    """Flights to learn from, written once as fitting reads them many times, and flights to score."""
    train = cut_lineage(df.where(F.col("flight_date") < F.lit(SPLIT_DATE)))
    test = df.where(F.col("flight_date") >= F.lit(SPLIT_DATE))
    return train, test


def _current_with_times(spark: SparkSession, data_dir: str) -> DataFrame:
    from flightlens.sources import feed

    return feed.current_versions(records(spark, data_dir), ["crs_dep_time", "cancelled"])


def arrival_delay_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Predicted arrival delay of every cleaned flight from July 2008 on."""
    train, test = _split(cleaned(spark, data_dir))
    model = models.fit_delay_model(train)
    if model_path is not None:
        models.save_model(model, model_path)
    return models.predict_delay(model, test)


def cancellation_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Probability of cancellation of every current flight from July 2008 on."""
    train, test = _split(_current_with_times(spark, data_dir))
    model = models.fit_cancellation_model(train)
    if model_path is not None:
        models.save_model(model, model_path)
    return models.predict_cancellation(model, test)


def predict_best_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flight of each route, half-day and date from July 2008 on that should arrive with the least delay."""
    flights = cut_lineage(cleaned(spark, data_dir, ("crs_dep_time",)))
    day = F.col("flight_date")
    return choices.choose_flights(flights.where(day < F.lit(SPLIT_DATE)), flights.where(day >= F.lit(SPLIT_DATE)))
