"""Choose, before departure, the flight of a route and half-day to take.

Each flight gets a predicted arrival delay; of the flights that compete for a
traveller, the one with the lowest prediction is chosen.  A flight is
described by how late its carrier, airports, route and hour ran so far: target
encodings, which a linear regression weighs against each other.

Encodings of training flights are made out of fold.  A flight never counts in
its own encoding, so rare routes do not look more telling than they are.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.functions import fields
from flightlens.operators.trips import BEST_KEY
from flightlens.session import cut_lineage

#: What a flight shares with others, from the widest to the narrowest group.
GROUPS = [
    ["carrier"],
    ["dep_hour"],
    ["origin", "dest"],
    ["origin", "carrier"],
    ["dest", "carrier"],
    ["origin", "dest", "carrier"],
]
FOLDS = 5
#: The fold of flights to predict: all training flights count in their encodings.
NO_FOLD = -1
#: A group's mean is drawn to the overall mean as if this many average flights belonged to it.
PRIOR = 20


def eligible(flights: DataFrame) -> DataFrame:
    """The cleaned flights that can be chosen, with their half-day and scheduled hour."""
    usable = fields.is_airport_code("origin") & fields.is_airport_code("dest") & F.col("crs_dep_time").isNotNull()
    return flights.where(usable).withColumns(
        {"am_pm": fields.half_day("crs_dep_time"), "dep_hour": F.substring("crs_dep_time", 1, 2)}
    )


def encodings(train: DataFrame, group: list[str], out: str) -> DataFrame:
    """Per group and fold, the shrunk mean of ``delta`` over the group's flights of all other folds.

    The rows with fold ``NO_FOLD`` hold the mean over all of them.
    """
    by_fold = train.groupBy(*group, "fold").agg(F.sum("delta").alias("s"), F.count("*").alias("n"))
    totals = by_fold.groupBy(*group).agg(
        F.sum("s").alias("all_s"), F.sum("n").alias("all_n"), F.collect_list(F.struct("fold", "s", "n")).alias("folds")
    )  # at most one element per fold
    every = F.array(F.struct(F.lit(NO_FOLD).alias("fold"), F.lit(0.0).alias("s"), F.lit(0).cast("long").alias("n")))
    rest = totals.select(*group, "all_s", "all_n", F.inline(F.concat(every, "folds")))
    return rest.select(*group, "fold", ((F.col("all_s") - F.col("s")) / (F.col("all_n") - F.col("n") + PRIOR)).alias(out))


def encode(flights: DataFrame, tables: list[DataFrame]) -> DataFrame:
    """Add every encoding; a group that no training flight belongs to counts as average."""
    for i, (group, table) in enumerate(zip(GROUPS, tables)):
        flights = flights.join(table, [*group, "fold"], "left").fillna(0.0, [f"g{i}"])
    return flights


def fit(train: DataFrame) -> tuple[float, list[DataFrame], PipelineModel | None]:
    """The mean delay, the encodings and the regression of how far flights run from the mean.

    Without training flights every prediction is 0.
    """
    mean = train.agg(F.avg("arr_delay")).first()[0]
    if mean is None:
        return 0.0, [], None
    fold = F.pmod(F.xxhash64("record_id"), F.lit(FOLDS)).cast("int")
    train = cut_lineage(
        train.select("record_id", "carrier", "origin", "dest", "dep_hour", (F.col("arr_delay") - mean).alias("delta"), fold.alias("fold"))
    )
    tables = [cut_lineage(encodings(train, group, f"g{i}")) for i, group in enumerate(GROUPS)]
    assembler = VectorAssembler(inputCols=[f"g{i}" for i in range(len(GROUPS))], outputCol="features")
    regression = LinearRegression(labelCol="delta", regParam=0.1, elasticNetParam=0.0, standardization=False)
    return mean, tables, Pipeline(stages=[assembler, regression]).fit(encode(train, tables))


def predict(flights: DataFrame, mean: float, tables: list[DataFrame], model: PipelineModel | None) -> DataFrame:
    """Add ``predicted_arr_delay``, never null, from what is known before departure."""
    if model is None:
        return flights.withColumn("predicted_arr_delay", F.lit(mean))
    scored = model.transform(encode(flights.withColumn("fold", F.lit(NO_FOLD)), tables))
    return scored.withColumn("predicted_arr_delay", F.col("prediction") + mean)


def choose_flights(train: DataFrame, candidates: DataFrame) -> DataFrame:
    """For each route, half-day and date, the candidate with the lowest predicted arrival delay.

    Both inputs are cleaned flights; the delays of candidates are never read.
    Equal predictions go to the earlier flight, then by carrier, flight number
    and record.  Columns: the group, n_choices, the chosen flight and its
    prediction.
    """
    known = ["record_id", "carrier", "flight_num", "crs_dep_time", *BEST_KEY, "dep_hour"]
    predicted = predict(eligible(candidates).select(*known), *fit(eligible(train)))
    order = ["predicted_arr_delay", "crs_dep_time", "carrier", "flight_num", "record_id"]
    chosen = predicted.groupBy(*BEST_KEY).agg(F.count("*").alias("n_choices"), F.min(F.struct(*order)).alias("best"))
    columns = ["record_id", "carrier", "flight_num", "crs_dep_time", "predicted_arr_delay"]
    return chosen.select(*BEST_KEY, "n_choices", *[f"best.{c}" for c in columns])
