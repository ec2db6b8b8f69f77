"""Distributed running totals equal a sequential cumulative sum."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from flightlens.operators.ranking import dense_positions
from flightlens.operators.running import running_totals


def test_running_totals_match_pandas_across_partitions(spark):
    rng = np.random.default_rng(1)
    # One hot group holding most rows, as a skewed key would.
    groups = rng.choice(["hot", "b", "c"], size=3000, p=[0.8, 0.1, 0.1])
    pdf = pd.DataFrame({"g": groups, "x": rng.permutation(3000).astype(float), "w": rng.integers(1, 5, 3000)})
    df = spark.createDataFrame(pdf).repartition(7)
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        got = running_totals(df, ["g"], [F.col("x").desc()], {"cw": F.col("w"), "n": F.lit(1)}).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    exp = pdf.sort_values(["g", "x"], ascending=[True, False]).copy()
    exp["cw"] = exp.groupby("g").w.cumsum()
    exp["n"] = exp.groupby("g").cumcount() + 1
    merged = exp.merge(got, on=["g", "x"], suffixes=("", "_got"))
    assert len(merged) == len(pdf)
    assert (merged.cw == merged.cw_got).all() and (merged.n == merged.n_got).all()


def test_dense_positions_number_every_row_once(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5000).alias("k")).repartition(5)
    got = dense_positions(df, ["k"]).orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, 5001))
    assert [r.k for r in got] == list(range(5000))
