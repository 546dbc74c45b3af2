"""Structured Streaming versions of the order jobs.

Every stream reads a stored table with the file source, in file order
(``max_files`` files per micro-batch when given), and runs to the end of the
available input (``availableNow``).  Each ``start_*`` function takes an
explicit output folder holding the checkpoint and the sinks, so stopping and
starting again on the same folder resumes where the checkpoint left off.
The registered ``stream_*`` jobs run into a fresh folder under the shared
storage root and return the final result read back from the sinks.

Copies of a record (rows sharing ``seq``) may arrive in different
micro-batches.  Jobs that judge records or run the saga drop them by comparing
with the positions taken before (:func:`unseen`), so no record is ever too late
to count.  The services keep the last position of each account as state.  Reply joins and hourly counts drop them under an
event-time watermark, which also bounds what they keep: the replies that may
still find a partner, as a table, and the counts in the session's state store
(RocksDB), checkpointed with the query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from holdfast.functions.status import validation_reason
from holdfast.operators.records import flatten
from holdfast.operators.replies import decide, pair_replies
from holdfast.operators.saga import final_state, run_saga
from holdfast.operators.services import PAYMENT, REPLY_COLUMNS, STOCK, Side
from holdfast.plans.appends import as_log_records
from holdfast.plans.intake_jobs import number_submissions
from holdfast.schemas import ACCOUNT_SCHEMA, BUSINESS_FIELDS, NEW, ORDER_FIELDS, OUTCOME_STATUSES, TABLE_SCHEMAS
from holdfast.session import checkpoint_dir, new_version_dir, rocksdb_state
from holdfast.sources.store import _fs, read_batches, write_version
from holdfast.sources.tables import load, table_path
from holdfast.sources.wire import decode_records
from holdfast.streaming.services import live_balances, serve, service_replies, write_service
from holdfast.streaming.sinks import append_once, publish_version, read_version_before, upsert_version, versions

REPLY_LATENESS = "24 hours"
LOG_LATENESS = "7 days"
SIDES = ("payment", "stock")
POSITIONS_SCHEMA = "seq bigint, batch bigint"
JOIN_COLUMNS = ["payment_seq", "stock_seq", "key", "payment_ts", "stock_ts", "ts", "payment_status", "stock_status"]
OUTCOME_COLUMNS = ["payment_seq", "stock_seq", "key", "ts", *BUSINESS_FIELDS, "status", "source"]


def read_stream(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A stored table as a stream with its fixed schema.

    A table stored as a folder of files streams file by file; a table stored
    as one file streams from its folder, filtered to that file's name.
    """
    checkpoint_dir(spark)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    path = table_path(tables_dir, name)
    fs, p = _fs(spark, path)
    if fs.isFile(p):
        return reader.option("pathGlobFilter", p.getName()).parquet(str(p.getParent()))
    return reader.parquet(path)


def one_per_seq_stream(stream: DataFrame, lateness: str) -> DataFrame:
    """Collapse copies of a record across micro-batches; state expires with the watermark."""
    return stream.withWatermark("ts", lateness).dropDuplicates(["seq", "ts"])


def unseen(batch: DataFrame, out_dir: str, batch_id: int) -> DataFrame:
    """The micro-batch's records once each, without those that earlier batches had.

    The positions of every batch are kept under ``out_dir``.  Only those in
    this batch's own range are read back, and a replayed batch ignores the
    positions it stored itself.
    """
    spark = batch.sparkSession
    first, last = batch.agg(F.min("seq"), F.max("seq")).first()
    taken = read_batches(spark, f"{out_dir}/positions", POSITIONS_SCHEMA).filter(
        (F.col("batch") < batch_id) & F.col("seq").between(first, last))
    append_once(batch.select("seq", F.lit(batch_id).cast("long").alias("batch")).distinct(),
                f"{out_dir}/positions", batch_id)
    return batch.dropDuplicates(["seq"]).join(taken, "seq", "left_anti")


def run_until_done(writer: DataStreamWriter, out_dir: str) -> None:
    """Process all available input with the checkpoint under ``out_dir``, then stop."""
    with rocksdb_state(SparkSession.active()):
        q = writer.option("checkpointLocation", f"{out_dir}/checkpoint").trigger(availableNow=True).start()
    q.awaitTermination()


def _fresh_dir(spark: SparkSession, name: str) -> str:
    return new_version_dir(spark, f"streams/{name}")


# --- reply pairing -----------------------------------------------------------

def reply_stream(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    """Both services' replies as one stream, flattened, with the ``side`` that each came from."""
    def side(name):
        replies = read_stream(spark, tables_dir, f"{name}_replies", max_files)
        return flatten(replies.filter(F.col("key").isNotNull() & F.col("value").isNotNull())).withColumn("side", F.lit(name))
    return side("payment").unionByName(side("stock"))


def _watermark(replies: DataFrame, lateness: str) -> F.Column | None:
    """``lateness`` before the side that is further behind; None until both sides have replied."""
    latest = [t for t in replies.agg(*[F.max(F.when(F.col("side") == side, F.unix_micros("ts"))) for side in SIDES]).first()]
    return None if None in latest else F.timestamp_micros(F.lit(min(latest))) - F.expr(f"INTERVAL {lateness}")


def pair_arrivals(batch: DataFrame, out_dir: str, batch_id: int, window_seconds: int,
                  lateness: str = REPLY_LATENESS) -> DataFrame:
    """The reply pairs that a micro-batch of :func:`reply_stream` completes.

    Replies that later ones may still pair with are kept as a table under ``out_dir``, one version per batch, and
    leave it once the watermark has passed them by the window.  Replies behind the watermark are too late to count.
    """
    spark = batch.sparkSession
    waiting = read_version_before(spark, f"{out_dir}/waiting", batch_id, batch.schema)
    since = _watermark(waiting, lateness)
    if since is not None:
        batch = batch.filter(F.col("ts") >= since).join(waiting.select("side", "key", "seq"), ["side", "key", "seq"], "left_anti")

    def on(side, replies):  # copies share their key, so that one shuffle serves both dropping and pairing them
        return replies.filter(F.col("side") == side).repartition("key").dropDuplicates(["key", "seq"])

    payment, stock = (on(side, batch) for side in SIDES)
    pairs = pair_replies(payment, on("stock", waiting).unionByName(stock), window_seconds).unionByName(
        pair_replies(on("payment", waiting), stock, window_seconds))
    known = waiting.unionByName(batch.select(*waiting.columns))
    until = _watermark(known, lateness)
    if until is not None:
        known = known.filter(F.col("ts") >= until - F.expr(f"INTERVAL {int(window_seconds)} SECONDS"))
    publish_version(known.dropDuplicates(["side", "key", "seq"]), f"{out_dir}/waiting", batch_id)
    return pairs


def start_join_replies(spark: SparkSession, tables_dir: str, out_dir: str, max_files: int | None = None,
                       window_seconds: int = 10) -> None:
    """Interval join of the two reply streams into a log of pairs."""
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        append_once(pair_arrivals(batch, out_dir, batch_id, window_seconds).select(*JOIN_COLUMNS), f"{out_dir}/pairs", batch_id)

    run_until_done(reply_stream(spark, tables_dir, max_files).writeStream.foreachBatch(each_batch), out_dir)


def stream_join_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reply pairs within ten seconds, joined as streams; the watermark bounds what is kept for later replies."""
    out = _fresh_dir(spark, "join_replies")
    start_join_replies(spark, tables_dir, out)
    return _read_log(spark, f"{out}/pairs")


def start_confirm_orders(spark: SparkSession, tables_dir: str, out_dir: str, max_files: int | None = None,
                         window_seconds: int = 10) -> None:
    """Join reply streams, decide outcomes and append them to the outcomes log per batch."""
    valid = F.col("payment_status").isNotNull() & F.col("stock_status").isNotNull()
    aside = ["payment_seq", "stock_seq", "key", "payment_status", "stock_status"]

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        decided = decide(pair_arrivals(batch, out_dir, batch_id, window_seconds))
        decided = decided.select(*OUTCOME_COLUMNS, "payment_status", "stock_status").persist()
        append_once(decided.filter(valid).select(*OUTCOME_COLUMNS), f"{out_dir}/outcomes", batch_id)
        append_once(decided.filter(~valid).select(*aside), f"{out_dir}/set_aside", batch_id)
        decided.unpersist()

    run_until_done(reply_stream(spark, tables_dir, max_files).writeStream.foreachBatch(each_batch), out_dir)


def stream_confirm_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcomes of reply pairs decided continuously and appended to the outcomes log."""
    out = _fresh_dir(spark, "confirm_orders")
    start_confirm_orders(spark, tables_dir, out)
    return _read_log(spark, f"{out}/outcomes")


def _read_log(spark: SparkSession, folder: str, schema=None) -> DataFrame:
    if schema is None:
        return spark.read.parquet(f"{folder}/batch-*")
    return read_batches(spark, folder, schema)


# --- broker records ----------------------------------------------------------

def start_decode_orders(spark: SparkSession, tables_dir: str, out_dir: str, max_files: int | None = None) -> None:
    """Decode broker records per micro-batch; undecodable ones go to the quarantine with raw bytes."""
    raw = read_stream(spark, tables_dir, "broker_records", max_files)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        decoded, set_aside = decode_records(batch)
        append_once(decoded, f"{out_dir}/decoded", batch_id)
        append_once(set_aside, f"{out_dir}/quarantine", batch_id)
        batch.unpersist()

    run_until_done(raw.writeStream.foreachBatch(each_batch), out_dir)


def stream_decode_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed orders decoded continuously from broker records."""
    out = _fresh_dir(spark, "decode_orders")
    start_decode_orders(spark, tables_dir, out)
    decoded, _ = decode_records(load(spark, tables_dir, "broker_records"))
    return read_batches(spark, f"{out}/decoded", decoded.schema)


# --- orders log --------------------------------------------------------------

def start_outcome_counts(spark: SparkSession, tables_dir: str, out_dir: str, max_files: int | None = None) -> None:
    """Hourly outcome counts in update mode, upserted into a keyed table each batch."""
    log = read_stream(spark, tables_dir, "order_log", max_files)
    outcomes = one_per_seq_stream(log, LOG_LATENESS).filter(
        F.col("value").isNotNull() & F.col("value.status").isin(*OUTCOME_STATUSES)
    )
    counts = outcomes.groupBy(
        F.window("ts", "1 hour").start.alias("window_start"),
        F.col("value.status").alias("status"),
        F.col("value.source").alias("source"),
    ).agg(F.count(F.lit(1)).alias("outcomes"), F.sum(F.col("value.price").cast("long")).alias("value"))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        upsert_version(batch, f"{out_dir}/counts", batch_id, ["window_start", "status", "source"])

    run_until_done(counts.writeStream.outputMode("update").foreachBatch(each_batch), out_dir)


def stream_outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly outcome counts maintained over the orders stream."""
    out = _fresh_dir(spark, "outcome_counts")
    start_outcome_counts(spark, tables_dir, out)
    return _latest_table(spark, f"{out}/counts")


def _latest_table(spark: SparkSession, folder: str) -> DataFrame:
    found = versions(spark, folder)
    if not found:
        raise RuntimeError(f"no version published in {folder}")
    return spark.read.parquet(f"{folder}/v-{found[-1]:012d}")


def start_latest_orders(spark: SparkSession, tables_dir: str, out_dir: str, max_files: int | None = None) -> None:
    """Keep the greatest-seq record of each key as the stream's state, delete markers included.

    The state is the table: a batch changes the keys it touches, and nothing else is written.  A marker stays,
    so that a late copy of an older record cannot bring a deleted key back.
    """
    log = read_stream(spark, tables_dir, "order_log", max_files).filter(F.col("key").isNotNull())
    latest = log.groupBy("key").agg(F.max(F.struct("seq", "value")).alias("last"))
    run_until_done(latest.writeStream.outputMode("update").format("noop"), out_dir)


def current_orders(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every order's current row, read from the state that :func:`start_latest_orders` keeps in ``out_dir``."""
    state = spark.read.format("statestore").load(f"{out_dir}/checkpoint")
    last = F.col("value")[state.schema["value"].dataType[0].name]
    return state.select("key.key", last["value"].alias("order")).filter("order is not null").select(
        "key", *[F.col("order")[f].alias(f) for f in ORDER_FIELDS])


def stream_latest_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order's latest state, kept current over the orders stream."""
    out = _fresh_dir(spark, "latest_orders")
    start_latest_orders(spark, tables_dir, out)
    return current_orders(spark, out)


def start_validate_order_log(spark: SparkSession, tables_dir: str, out_dir: str,
                             max_files: int | None = None) -> None:
    """Judge each record once; valid ones go to the clean log, others to the quarantine."""
    log = read_stream(spark, tables_dir, "order_log", max_files)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        # The batch itself is read again where needed: kept in memory, a task's part of it is many times its file's size.
        reason = validation_reason(F.col("key"), F.col("value"))
        judged = unseen(batch, out_dir, batch_id).withColumn("reason", reason).persist()
        append_once(judged.filter(F.col("reason").isNull()).select(*batch.columns), f"{out_dir}/clean", batch_id)
        append_once(judged.filter(F.col("reason").isNotNull()).select("seq", "key", "reason"),
                    f"{out_dir}/quarantine", batch_id)
        judged.unpersist()

    run_until_done(log.writeStream.foreachBatch(each_batch), out_dir)


def stream_validate_order_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine of invalid orders-log records, validated as a stream."""
    out = _fresh_dir(spark, "validate_order_log")
    start_validate_order_log(spark, tables_dir, out)
    schema = spark.createDataFrame([], "seq bigint, key bigint, reason string").schema
    return read_batches(spark, f"{out}/quarantine", schema)


# --- intake ------------------------------------------------------------------

def start_ingest_orders(spark: SparkSession, tables_dir: str, out_dir: str, start_id: int = 1,
                        max_files: int | None = None) -> None:
    """Number submissions consecutively across micro-batches and restarts.

    The last id issued is published per batch next to the log; a batch
    starts after the last id of the batch before it, so a replayed batch
    issues the same ids again and its log append is skipped.
    """
    subs = read_stream(spark, tables_dir, "order_submissions", max_files)
    marks = f"{out_dir}/last_id"
    mark_schema = spark.createDataFrame([], "last_id bigint").schema

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        prev = read_version_before(spark, marks, batch_id, mark_schema).first()
        first = (prev["last_id"] + 1) if prev else start_id
        numbered = number_submissions(batch, first).persist()
        issued = numbered.count()
        append_once(as_log_records(numbered), f"{out_dir}/log", batch_id)
        append_once(numbered, f"{out_dir}/orders", batch_id)
        publish_version(spark.createDataFrame([(first + issued - 1,)], mark_schema), marks, batch_id)
        numbered.unpersist()

    run_until_done(subs.writeStream.foreachBatch(each_batch), out_dir)


def stream_ingest_orders(spark: SparkSession, tables_dir: str, start_id: int = 1) -> DataFrame:
    """Submitted orders numbered continuously and appended to the orders log."""
    out = _fresh_dir(spark, "ingest_orders")
    start_ingest_orders(spark, tables_dir, out, start_id)
    return _read_log(spark, f"{out}/orders")


# --- services ----------------------------------------------------------------

ACCOUNT_TABLES = {"payment": "customer_accounts", "stock": "product_accounts"}


def start_listener(spark: SparkSession, tables_dir: str, out_dir: str, side: Side,
                   max_files: int | None = None) -> None:
    """One service over the orders stream, with live balances as its state.

    The log's files arrive in the order of its positions.
    """
    log = read_stream(spark, tables_dir, "order_log", max_files).filter(
        F.col("key").isNotNull() & F.col("value").isNotNull()
    )
    opening = load(spark, tables_dir, ACCOUNT_TABLES[side.name])
    run_until_done(serve(flatten(log), opening, side).writeStream.foreachBatch(write_service(out_dir, side)), out_dir)


def _listener(spark: SparkSession, tables_dir: str, side: Side) -> DataFrame:
    out = _fresh_dir(spark, f"{side.name}_listener")
    start_listener(spark, tables_dir, out, side)
    opening = load(spark, tables_dir, ACCOUNT_TABLES[side.name])
    write_version(live_balances(spark, f"{out}/checkpoint", opening), f"{side.name}_listener/balances")
    return service_replies(spark, out).select(*REPLY_COLUMNS)


def stream_payment_listener(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funds service over the orders stream: replies, with live customer balances kept."""
    return _listener(spark, tables_dir, PAYMENT)


def stream_stock_listener(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock service over the orders stream: replies, with live product balances kept."""
    return _listener(spark, tables_dir, STOCK)


# --- saga --------------------------------------------------------------------

def start_saga(spark: SparkSession, tables_dir: str, out_dir: str, max_files: int | None = None,
               compensation: str = "holder", log_dir: str | None = None) -> None:
    """The saga per micro-batch: reserve, pair, decide and settle, feeding balances forward.

    Each batch of new orders reserves against the balances its predecessor
    left after settlement, so holds released by one batch serve the next.
    Replies pair within their batch.  The orders log is read from
    ``log_dir`` when it arrives elsewhere than the account tables.
    """
    customers0 = load(spark, tables_dir, "customer_accounts")
    products0 = load(spark, tables_dir, "product_accounts")
    log = read_stream(spark, log_dir or tables_dir, "order_log", max_files).filter(
        F.col("key").isNotNull() & F.col("value").isNotNull() & (F.col("value.status") == NEW)
    )
    orders = flatten(log).withColumn("epoch", F.lit(0).cast("long"))

    def each_batch(arrived: DataFrame, batch_id: int) -> None:
        arrived = arrived.persist()
        batch = unseen(arrived, out_dir, batch_id).persist()
        cust_before = read_version_before(spark, f"{out_dir}/customers", batch_id, ACCOUNT_SCHEMA, customers0)
        prod_before = read_version_before(spark, f"{out_dir}/products", batch_id, ACCOUNT_SCHEMA, products0)
        cust = cust_before.join(batch.select(F.col("customer_id").alias("id")).distinct(), "id", "left_semi")
        prod = prod_before.join(batch.select(F.col("product_id").alias("id")).distinct(), "id", "left_semi")
        r = run_saga(batch, cust, prod, compensation, epochs=1)
        append_once(final_state(batch, r.pairs).withColumn("batch", F.lit(batch_id).cast("long")),
                    f"{out_dir}/outcomes", batch_id)
        for name, closing, before0 in (("customers", r.customers, customers0), ("products", r.products, products0)):
            changed = closing.select(*[F.col(f.name).cast(f.dataType) for f in ACCOUNT_SCHEMA])
            upsert_version(changed, f"{out_dir}/{name}", batch_id, ["id"], before0)
        batch.unpersist()
        arrived.unpersist()

    run_until_done(orders.writeStream.foreachBatch(each_batch), out_dir)


def stream_saga(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order's state after the continuous saga (latest batch wins per key).

    The orders log arrives day by day.  After each day the saga goes on from
    its checkpoint, so what one day's rollbacks release serves the next day's
    orders.
    """
    out = _fresh_dir(spark, "saga")
    log = load(spark, tables_dir, "order_log")
    day = F.date_trunc("day", "ts")
    for (start,) in log.select(day).distinct().orderBy(day).collect():
        end = F.lit(start) + F.expr("INTERVAL 1 DAY")
        arriving = log.filter((F.col("ts") >= F.lit(start)) & (F.col("ts") < end))
        arriving.write.mode("append").parquet(table_path(f"{out}/arrived", "order_log"))
        start_saga(spark, tables_dir, out, log_dir=f"{out}/arrived")
    states = _read_log(spark, f"{out}/outcomes")
    fields = [c for c in states.columns if c not in ("key", "batch")]
    last = states.groupBy("key").agg(F.max(F.struct("batch", *fields)).alias("s"))
    return last.select("key", *[F.col("s")[c].alias(c) for c in fields])
