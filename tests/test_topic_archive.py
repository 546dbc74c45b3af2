"""The topic archive across batches, restarts and repeated runs."""

from collections import Counter

from helpers import tables

from holdfast.schemas import BROKER_SCHEMA
from holdfast.sources.tables import load
from holdfast.streaming import archive


def test_every_record_is_archived_once(spark, tmp_path):
    source = load(spark, tables("odd"), "broker_records").dropDuplicates(archive.PLACE).cache()
    early, late = source.filter("offset % 5 < 3"), source.filter("offset % 5 >= 2")  # some records arrive twice
    folder, kept = str(tmp_path / "tables"), str(tmp_path / "archive")
    early.repartition(3).write.parquet(f"{folder}/broker_records.parquet")
    archive.start_archive_topics(spark, folder, str(tmp_path / "a"), kept, max_files=2)
    assert archive.read_archive(spark, kept).count() == early.count()
    late.repartition(2).write.mode("append").parquet(f"{folder}/broker_records.parquet")
    archive.start_archive_topics(spark, folder, str(tmp_path / "a"), kept, max_files=1)  # goes on where it stopped
    archive.start_archive_topics(spark, folder, str(tmp_path / "b"), kept)  # starts over
    names = BROKER_SCHEMA.names
    as_text = lambda df: Counter(map(repr, df.select(names).collect()))
    assert as_text(archive.read_archive(spark, kept)) == as_text(source)
    restored = archive.restore_topic(spark, kept, "orders").collect()
    assert restored == source.filter("topic = 'orders'").select(names).orderBy("partition", "offset").collect()

    days = {}
    for r in source.collect():
        days.setdefault((r.topic, r.partition, r.timestamp.date()), []).append(r)
    expected = {(*place, len(rs), min(r.offset for r in rs), max(r.offset for r in rs), sum(r.value is None for r in rs),
                 sum(len(r.key or b"") + len(r.value or b"") for r in rs)) for place, rs in days.items()}
    assert {tuple(r) for r in archive.archived_days(archive.read_archive(spark, kept)).collect()} == expected
