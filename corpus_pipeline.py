"""The training-corpus pipeline: raw documents in, token ids out.

Each stage works on all documents the one before it kept.  Their results are
written as Parquet and read again, so a stage never repeats earlier work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.llm import jobs
from holdfast.llm.scratch import Scratch
from holdfast.sources.tables import load

STAGES = [
    ("toxicity", jobs.drop_toxic),
    ("near_duplicates", jobs.keep_one_of_each_group),
    ("benchmark_leaks", jobs.drop_leaks),
    ("secrets", jobs.mask_secrets),
    ("tokens", jobs.encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` under ``sf_dir``."""
    scratch = Scratch(spark, "corpus")
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir))
    return docs
