"""A continuous archive of the raw broker topics, by topic and day.

Every micro-batch adds the records that the archive lacks, in one rename.  A
replayed batch, or a second run over the same records, finds them there and
adds nothing.  One archive takes one writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from holdfast.schemas import BROKER_SCHEMA
from holdfast.session import new_version_dir
from holdfast.sources.store import path_exists, rename_once
from holdfast.streaming.jobs import read_stream, run_until_done

ARCHIVE_SCHEMA = T.StructType([*BROKER_SCHEMA.fields, T.StructField("day", T.DateType())])
PLACE = ["topic", "partition", "offset"]


def utc_day(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """All archived records with their ``day``; filters on topic and day skip the other folders."""
    if not path_exists(spark, archive_dir):
        return spark.createDataFrame([], ARCHIVE_SCHEMA)
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(archive_dir).select(ARCHIVE_SCHEMA.names)


def restore_topic(spark: SparkSession, archive_dir: str, topic: str) -> DataFrame:
    """One topic's records as the broker had them, each partition in offset order."""
    return read_archive(spark, archive_dir).filter(F.col("topic") == topic).drop("day").orderBy("partition", "offset")


def archive_records(records: DataFrame, archive_dir: str) -> None:
    """Add the records that the archive lacks."""
    spark = records.sparkSession
    dated = records.withColumn("day", utc_day(F.col("timestamp"))).dropDuplicates(PLACE)
    first, last = dated.agg(F.min("day"), F.max("day")).first()
    # A record's day never changes, so only the days of this batch can hold it already.
    there = read_archive(spark, archive_dir).filter(F.col("day").between(first, last) | F.col("day").isNull())
    there = there.select(*[F.col(c).alias(f"there_{c}") for c in PLACE])
    new = dated.join(there, [F.col(c).eqNullSafe(F.col(f"there_{c}")) for c in PLACE], "left_anti")
    # Dealt by folder and stretch of offsets: few files a day, and no task with a whole busy one.
    new = new.repartition("topic", "day", F.floor(F.col("offset") / 1_000_000))
    rename_once(lambda path: new.write.partitionBy("topic", "day").parquet(path), spark,
                f"{archive_dir}/batch={uuid.uuid4().hex}")


def start_archive_topics(spark: SparkSession, tables_dir: str, out_dir: str, archive_dir: str, max_files: int | None = None) -> None:
    """Archive what the broker's topics have; ``out_dir`` keeps how far this stream has read."""
    stream = read_stream(spark, tables_dir, "broker_records", max_files)
    run_until_done(stream.writeStream.foreachBatch(lambda batch, _: archive_records(batch, archive_dir)), out_dir)


def archived_days(archive: DataFrame) -> DataFrame:
    """What the archive holds per topic, partition and day."""
    size = lambda c: F.coalesce(F.octet_length(c), F.lit(0)).cast("long")
    return archive.groupBy("topic", "partition", "day").agg(
        F.count(F.lit(1)).alias("records"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.count_if(F.col("value").isNull()).alias("delete_markers"), F.sum(size("key") + size("value")).alias("bytes"))


def stream_archive_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the broker's topics as a stream, and count what each day holds."""
    out = new_version_dir(spark, "streams/archive_topics")
    start_archive_topics(spark, tables_dir, out, f"{out}/archive")
    return archived_days(read_archive(spark, f"{out}/archive"))
