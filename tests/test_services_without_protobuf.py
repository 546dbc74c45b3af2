"""The continuous services need no protobuf package, which PySpark does not install by itself."""

import os
import subprocess
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
RUN = """
import datetime as dt, sys
from holdfast.operators.services import SIDES
from holdfast.schemas import ACCOUNT_SCHEMA, LOG_SCHEMA
from holdfast.session import build_session
from holdfast.streaming import jobs
from holdfast.streaming.services import service_replies

folder, side = sys.argv[1], SIDES[sys.argv[2]]
spark = build_session("local[2]", shuffle_partitions=2, driver_memory="1g")
spark.sparkContext.setCheckpointDir(f"{folder}/checkpoints")
now = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)
orders = [(k, now, k, (k, 1, 1, 6, 6, "NEW", None)) for k in (1, 2)]
spark.createDataFrame(orders, LOG_SCHEMA).write.parquet(f"{folder}/order_log.parquet")
spark.createDataFrame([(1, "a", 10, 0)], ACCOUNT_SCHEMA).write.parquet(f"{folder}/{side.ledger}_accounts.parquet")
jobs.start_listener(spark, folder, f"{folder}/out", side)
print(sorted((r.key, r.status) for r in service_replies(spark, f"{folder}/out").collect()))
spark.stop()
"""

SERVICE = """
import datetime as dt, sys
from holdfast.schemas import ACCOUNT_SCHEMA, SUBMISSION_SCHEMA
from holdfast.session import build_session
from holdfast.streaming.order_service import run_order_service

folder = sys.argv[1]
spark = build_session("local[2]", shuffle_partitions=2, driver_memory="1g")
spark.sparkContext.setCheckpointDir(f"{folder}/checkpoints")
now = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)
spark.createDataFrame([(1, now, None, 1, 1, 1, 6, "NEW", None)], SUBMISSION_SCHEMA).write.parquet(f"{folder}/submissions")
stream = spark.readStream.schema(SUBMISSION_SCHEMA).parquet(f"{folder}/submissions")
accounts = spark.createDataFrame([(1, "a", 10, 0)], ACCOUNT_SCHEMA)
print([(r.key, r.status) for r in run_order_service(spark, stream, accounts, accounts, f"{folder}/out").collect()])
spark.stop()
"""


def run_without_protobuf(tmp_path, script, *args):
    hidden = tmp_path / "hidden" / "google"  # stands before the installed package, if there is one
    hidden.mkdir(parents=True)
    (hidden / "__init__.py").write_text("raise ImportError('no protobuf here')\n")
    path = os.pathsep.join(p for p in (str(hidden.parent), ROOT, os.environ.get("PYTHONPATH")) if p)
    return subprocess.run([sys.executable, "-c", script, str(tmp_path), *args], env=os.environ | {"PYTHONPATH": path},
                          capture_output=True, text=True, timeout=240)


@pytest.mark.parametrize("side", ["payment", "stock"])
def test_listener(tmp_path, side):
    done = run_without_protobuf(tmp_path, RUN, side)
    assert "[(1, 'ACCEPT'), (2, 'REJECT')]" in done.stdout, done.stderr[-3000:]
