"""Learning jobs: held-out measures, the binned AUC and the leakage-free history features."""

import math

from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from helpers import tables
from holdfast.plans import model_jobs


def test_binned_auc_matches_pair_count(spark):
    # Made-up scores and labels, with ties.
    data = [(0.9, 1.0), (0.8, 1.0), (0.8, 0.0), (0.4, 1.0), (0.3, 0.0), (0.1, 0.0), (0.1, 1.0)]
    df = spark.createDataFrame([(Vectors.dense([1 - p, p]), y) for p, y in data], ["probability", "label"])
    pos = [p for p, y in data if y == 1.0]
    neg = [p for p, y in data if y == 0.0]
    want = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg) / (len(pos) * len(neg))
    assert math.isclose(model_jobs.binned_auc(df), want)


def test_outcome_model_measures(spark):
    m = {r["measure"]: r["value"] for r in model_jobs.outcome_model(spark, tables("sf0.01")).collect()}
    assert m["train_rows"] > 0 and m["test_rows"] > 0
    assert 0.0 <= m["auc"] <= 1.0
    assert m["accuracy"] >= m["majority_accuracy"] - 0.02


def test_history_counts_only_earlier_outcomes(spark):
    # Made-up events of one account: orders at t=10, 20, 30; outcomes at t=15 (confirmed) and t=20 (not).
    ev = spark.createDataFrame(
        [(1, 10, 0, 0, 1), (1, 15, 1, 1, None), (1, 20, 0, 0, 2), (1, 20, 1, 0, None), (1, 30, 0, 0, 3)],
        "acct bigint, t bigint, kind int, confirmed int, seq bigint")
    got = {r["seq"]: (r["x_prior_outcomes"], r["x_prior_confirm_rate"])
           for r in model_jobs.prior_counts(ev, "acct", "x").collect()}
    assert got == {1: (0, 0.5), 2: (1, 1.0), 3: (2, 0.5)}


def test_demand_forecast_beats_zero_on_held_out_day(spark):
    from holdfast.sources.tables import load
    d = tables("sf0.01")
    units = model_jobs.hourly_units(load(spark, d, "order_log"))
    span = units.agg(F.min("hour"), F.max("hour")).first()
    first, last = int(span[0]), int(span[1])
    day = 24 * 3600 * 1_000_000
    horizon = last + 3600 * 1_000_000 - day
    days = max(1, -(-(horizon - first) // day))
    fc = model_jobs.seasonal_forecast(units, load(spark, d, "product_accounts"), first, days, horizon)
    actual = units.filter(F.col("hour") >= horizon).select(
        "product_id", F.timestamp_micros("hour").alias("hour"), "units")
    j = fc.join(actual, ["product_id", "hour"], "left").fillna(0, ["units"])
    err = j.agg(F.avg((F.col("forecast_units") - F.col("units")) ** 2).alias("mse"),
                F.avg(F.col("units") ** 2).alias("zero_mse")).first()
    assert err["mse"] <= err["zero_mse"]
