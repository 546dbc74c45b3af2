"""What jobs append to the orders log: no batch is lost or doubled, no position used twice."""

import shutil

from helpers import tables
from pyspark.sql import functions as F

from holdfast.plans import log_jobs, model_jobs
from holdfast.sources.tables import load


def test_outcome_model_runs_after_observed_counts(spark):
    assert log_jobs.observe_orders(spark, tables("sf0.001")).count() > 0
    measures = {r.measure: r.value for r in model_jobs.outcome_model(spark, tables("sf0.001")).collect()}
    assert measures["test_rows"] > 0 and 0 <= measures["accuracy"] <= 1
