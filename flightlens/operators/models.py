"""Prediction models that use only what is known before departure.

Features: carrier, origin, dest, scheduled departure hour, month and day of
week of the flight date.  Categories are indexed and one-hot encoded; a
category never seen in training maps to the all-zero vector, so the model
falls back to its intercept instead of failing.  Training is Spark ML's
distributed linear and logistic regression (normal equations or L-BFGS over
tree aggregations), so the data never leaves the executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.functions import fields

CATEGORIES = ["carrier", "origin", "dest", "dep_hour", "month", "weekday"]
# Cancellations are rare and driven by the season.  On held-out months,
# airport, carrier, hour and weekday categories fit noise and raise the log
# loss above the constant rate, so this model uses the month alone.
CANCELLATION_CATEGORIES = ["month"]


def advance_features(flights: DataFrame) -> DataFrame:
    """Add the categorical features known before departure, as text."""
    hhmm = fields.pad_clock("crs_dep_time")
    return (
        flights.withColumn("dep_hour", F.coalesce(F.substring(hhmm, 1, 2), F.lit("unknown")))
        .withColumn("month", F.month("flight_date").cast("string"))
        .withColumn("weekday", F.dayofweek("flight_date").cast("string"))
        .withColumn("carrier", _category("carrier"))
        .withColumn("origin", _category("origin"))
        .withColumn("dest", _category("dest"))
    )


def _category(c: str):
    """Codes as categories; empty or missing codes share one category."""
    return F.when(F.col(c).isNull() | (F.col(c) == ""), F.lit("(none)")).otherwise(F.col(c))


def _encoders(categories=CATEGORIES):
    indexer = StringIndexer(
        inputCols=list(categories), outputCols=[f"{c}_idx" for c in categories], handleInvalid="keep"
    )
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in categories],
        outputCols=[f"{c}_vec" for c in categories],
        handleInvalid="keep",
        dropLast=True,
    )
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in categories], outputCol="features")
    return [indexer, encoder, assembler]


def fit_delay_model(train: DataFrame, label: str = "arr_delay", reg: float = 0.05) -> PipelineModel:
    """Ridge linear regression of the delay on the advance features."""
    lr = LinearRegression(featuresCol="features", labelCol=label, regParam=reg, elasticNetParam=0.0)
    return Pipeline(stages=[*_encoders(), lr]).fit(advance_features(train))


def fit_cancellation_model(train: DataFrame, label: str = "cancelled", reg: float = 0.01) -> PipelineModel:
    """Regularised logistic regression of cancellation on the month of the flight."""
    data = advance_features(train).withColumn("label", F.col(label).cast("double"))
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0)
    return Pipeline(stages=[*_encoders(CANCELLATION_CATEGORIES), lr]).fit(data)


def predict_delay(model: PipelineModel, flights: DataFrame) -> DataFrame:
    """record_id and predicted_arr_delay for every flight."""
    scored = model.transform(advance_features(flights))
    return scored.select("record_id", F.col("prediction").alias("predicted_arr_delay"))


def predict_cancellation(model: PipelineModel, flights: DataFrame) -> DataFrame:
    """record_id and p_cancelled (probability of the positive class)."""
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(advance_features(flights))
    return scored.select("record_id", vector_to_array("probability")[1].alias("p_cancelled"))


def save_model(model: PipelineModel, path: str) -> None:
    """Save a fitted pipeline to a new folder; scoring can load it later."""
    model.write().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
