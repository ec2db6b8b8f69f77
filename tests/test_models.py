"""Models beat their constant baselines on the held-out second half of 2008."""

import math

import numpy as np

from compare import duckdb_rows
from flightlens.operators import models
from flightlens.plans import models as plans
from flightlens.plans.reference_sql import reference_sql


def test_arrival_delay_model_beats_the_training_mean(spark, sf001, tmp_path):
    flights = duckdb_rows(sf001, reference_sql("clean_flight_records"))
    cut = np.datetime64("2008-07-01")
    fd = flights.flight_date.to_numpy().astype("datetime64[D]")
    train, test = flights[fd < cut], flights[fd >= cut]
    path = str(tmp_path / "delay_model")
    got = plans.arrival_delay_model(spark, sf001, model_path=path).toPandas()
    assert len(got) == len(test) and got.predicted_arr_delay.notna().all()
    merged = test.merge(got, on="record_id")
    rmse = math.sqrt(((merged.arr_delay - merged.predicted_arr_delay) ** 2).mean())
    base = math.sqrt(((merged.arr_delay - train.arr_delay.mean()) ** 2).mean())
    assert rmse < base
    # The saved model scores without retraining, also for unseen codes.
    loaded = models.load_model(path)
    odd = spark.createDataFrame(
        [(1, "ZZ", "QQQ", "WWW", "0700", None)], "record_id long, carrier string, origin string, dest string, "
        "crs_dep_time string, flight_date date"
    )
    assert models.predict_delay(loaded, odd).collect()[0].predicted_arr_delay is not None


def _auc(y, p):
    order = np.argsort(p)
    ranks = np.empty(len(p))
    ranks[order] = np.arange(1, len(p) + 1)
    # Average ranks over ties.
    import pandas as pd

    ranks = pd.Series(p).rank().to_numpy()
    pos = y == 1
    n1, n0 = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


def test_cancellation_model_quality(spark, sf001):
    current = duckdb_rows(sf001, reference_sql("current_flight_versions"))
    fd = current.flight_date.to_numpy().astype("datetime64[D]")
    cut = np.datetime64("2008-07-01")
    train, test = current[fd < cut], current[fd >= cut]
    got = plans.cancellation_model(spark, sf001).toPandas()
    assert len(got) == len(test)
    assert got.p_cancelled.between(0, 1).all()
    merged = test.merge(got, on="record_id")
    y = merged.cancelled.to_numpy()
    p = np.clip(merged.p_cancelled.to_numpy(), 1e-15, 1 - 1e-15)
    rate = train.cancelled.mean()
    loss = -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))
    base = -np.mean(y * np.log(rate) + (1 - y) * np.log(1 - rate))
    assert loss <= base
    assert _auc(y, p) >= 0.55
