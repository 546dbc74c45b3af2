"""Keyed balance ledgers: the ordered reservation fold and settlement sums.

Reservation is an ordered fold, not a running sum: an order is accepted only
if its amount is strictly below the *live* available balance, and a rejected
order consumes nothing, so a later, smaller order can still pass.  Each
account's events therefore have to be applied one after another.

Plan: the opening balance of every account is unioned with its events as a
first row, the union is hash-partitioned by account and sorted within each
partition by ``(account, phase, seq)``.  A busy account's events all meet in one
task, so stretches of the log are sorted by themselves before, and long runs of
one account are packed into one compressed row each: the task sorts the runs,
not their events.  ``mapInArrow`` then walks each
partition once, carrying the balance across Arrow batches, so memory is one
batch no matter how many events an account has.  Accounts never meet the
driver and no account group is materialised.  A very hot account is still one
task's work: its decisions depend on every earlier one, so it cannot be split
without changing results.  But its orders are accepted or rejected in runs,
and :func:`settle_account` finds where a run ends by cumulative sums.

Settlement (commit and release) never tests a balance, so it commutes and
reduces to grouped sums with map-side partial aggregation.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

OP_OPEN = 0
OP_RESERVE = 1
OP_COMMIT = 2
OP_RELEASE = 3
OP_NOOP = 4

ROW_EVENT = "event"
ROW_BALANCE = "balance"
ROW_UNKNOWN = "unknown"

#: From this many events on, an account's part of a batch is worked through in runs.
RUN_EVENTS = 1024
#: Runs shorter than this cost more than single steps, of which this many follow then.
SHORT_RUN = 64
SINGLE_STEPS = 4096
#: Log positions whose events of one account are sorted together before they are packed.
STRETCH = 4_000_000
#: Runs of one account and phase from this length on are packed.
PACK_EVENTS = 256


def settle_account(available: int, reserved: int, op: np.ndarray, amount: np.ndarray):
    """Apply one account's events in order.

    Returns which events are accepted reservations, and the available and
    reserved amounts after each event.
    """
    count = len(op)
    reserve = op == OP_RESERVE
    freed = np.where(op == OP_RELEASE, amount, 0)
    change = freed - np.where(reserve, amount, 0)
    accepted = np.zeros(count, bool)
    after = np.empty(count, np.int64)
    at, width = 0, SHORT_RUN
    while at < count:
        end = min(at + width, count)
        # What is left after each event if all these orders are accepted, up to the first that is not.
        left = available + np.cumsum(change[at:end])
        breaks = reserve[at:end] & (amount[at:end] >= left - change[at:end])
        run = int(breaks.argmax()) if breaks.any() else end - at
        if run:
            accepted[at : at + run] = reserve[at : at + run]
        else:  # the balance stands still until an order fits or a hold returns
            breaks = reserve[at:end] & (amount[at:end] < available) | (freed[at:end] != 0)
            run = int(breaks.argmax()) if breaks.any() else end - at
            left[:run] = available
        after[at : at + run] = left[:run]
        available = int(left[run - 1])
        at += run
        width = 2 * width if at == end else SHORT_RUN
        if run < SHORT_RUN:
            end = min(at + SINGLE_STEPS, count)
            steps = zip(reserve[at:end].tolist(), amount[at:end].tolist(), freed[at:end].tolist())
            for at, (asks, x, back) in enumerate(steps, at):
                if asks and x < available:
                    available -= x
                    accepted[at] = True
                available += back
                after[at] = available
            at = end
    held = np.where(accepted, amount, 0) - np.where((op == OP_COMMIT) | (op == OP_RELEASE), amount, 0)
    return accepted, after, reserved + np.cumsum(held)


def _pack(batches):
    """Compress the long runs in sorted batches; a run ends with its account, phase or stretch."""
    for batch in batches:
        if not batch.num_rows:
            continue
        account, phase, seq = (batch.column(c).fill_null(-1).to_numpy() for c in ("account", "phase", "seq"))
        # A task may have several stretches of one account, while those between them are in other tasks.
        group = np.stack([account, phase, seq // STRETCH])
        starts = np.flatnonzero(np.append(True, (group[:, 1:] != group[:, :-1]).any(axis=0)))
        sizes = np.diff(np.append(starts, batch.num_rows))
        packed = np.full(batch.num_rows, None, object)
        keep = np.ones(batch.num_rows, bool)
        for start, size in zip(starts[sizes >= PACK_EVENTS].tolist(), sizes[sizes >= PACK_EVENTS].tolist()):
            run, sink = batch.slice(start, size), pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, run.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_batch(run)
            packed[start] = sink.getvalue().to_pybytes()
            keep[start + 1 : start + size] = False
        yield batch.append_column("packed", pa.array(packed, pa.binary())).filter(pa.array(keep))


def _unpack(batches):
    """The events in order, with those of packed runs in the place of their row."""
    for batch in batches:
        packed = batch.column("packed")
        batch = batch.select([c for c in batch.schema.names if c != "packed"])
        done = 0
        for at in np.flatnonzero(packed.is_valid().to_numpy(zero_copy_only=False)).tolist():
            if at > done:
                yield batch.slice(done, at - done)
            yield from pa.ipc.open_stream(packed[at].as_py())
            done = at + 1
        if done < batch.num_rows:
            yield batch.slice(done)


def pack_runs(events: DataFrame) -> DataFrame:
    """Ledger events with each long run of one account as a single row, at the position of its first event.

    ``packed`` holds the events of such a row and is null for single events.
    """
    schema = T.StructType([*events.schema.fields, T.StructField("packed", T.BinaryType())])
    stretches = events.repartition("account", "phase", F.floor(F.col("seq") / STRETCH))
    return stretches.sortWithinPartitions("account", "phase", "seq").mapInArrow(_pack, schema)


def _fold_function(payload: list[str]):
    def fold(batches):
        cur = None
        known = False
        avail = 0
        held = 0
        out_schema = None
        for batch in _unpack(batches):
            accounts = batch.column("account").to_pylist()
            ops = batch.column("op").to_pylist()
            amounts = batch.column("amount").to_pylist()
            n = len(accounts)
            row_type = [None] * n
            decision = [None] * n
            av_after = [None] * n
            rs_after = [None] * n
            keep = [False] * n
            bal_acc, bal_av, bal_rs = [], [], []
            i = -1
            while i + 1 < n:
                i += 1
                a = accounts[i]
                if a == cur and known and i + RUN_EVENTS <= n and accounts[i + RUN_EVENTS - 1] == a:
                    end = bisect_right(accounts, a, i)
                    op, amount = (batch.column(c).slice(i, end - i).to_numpy() for c in ("op", "amount"))
                    accepted, after, still_held = settle_account(avail, held, op, amount)
                    row_type[i:end], keep[i:end] = [ROW_EVENT] * (end - i), [True] * (end - i)
                    decision[i:end] = np.where(op != OP_RESERVE, None, np.where(accepted, "ACCEPT", "REJECT")).tolist()
                    av_after[i:end], rs_after[i:end] = after.tolist(), still_held.tolist()
                    avail, held = av_after[end - 1], rs_after[end - 1]
                    i = end - 1
                    continue
                if a != cur:
                    if known:
                        bal_acc.append(cur)
                        bal_av.append(avail)
                        bal_rs.append(held)
                    cur = a
                    known = False
                op = ops[i]
                if op == OP_OPEN:
                    avail = amounts[i]
                    held = batch.column("seq")[i].as_py()
                    known = True
                    continue
                keep[i] = True
                if not known:
                    row_type[i] = ROW_UNKNOWN
                    continue
                x = amounts[i]
                if op == OP_RESERVE:
                    if x < avail:
                        avail -= x
                        held += x
                        decision[i] = "ACCEPT"
                    else:
                        decision[i] = "REJECT"
                elif op == OP_COMMIT:
                    held -= x
                elif op == OP_RELEASE:
                    held -= x
                    avail += x
                row_type[i] = ROW_EVENT
                av_after[i] = avail
                rs_after[i] = held
            mask = pa.array(keep, type=pa.bool_())
            cols = {
                "row_type": pa.array(row_type, type=pa.string()).filter(mask),
                "account": batch.column("account").filter(mask),
                "seq": batch.column("seq").filter(mask),
                "op": batch.column("op").filter(mask),
                "amount": batch.column("amount").filter(mask),
                "phase": batch.column("phase").filter(mask),
            }
            for p in payload:
                cols[p] = batch.column(p).filter(mask)
            cols["decision"] = pa.array(decision, type=pa.string()).filter(mask)
            cols["available_after"] = pa.array(av_after, type=pa.int64()).filter(mask)
            cols["reserved_after"] = pa.array(rs_after, type=pa.int64()).filter(mask)
            out = pa.RecordBatch.from_pydict(cols)
            out_schema = out.schema
            if out.num_rows:
                yield out
            if bal_acc:
                yield _balance_batch(out_schema, bal_acc, bal_av, bal_rs)
        if known and out_schema is not None:
            yield _balance_batch(out_schema, [cur], [avail], [held])

    return fold


def _balance_batch(schema: pa.Schema, accounts, avail, held) -> pa.RecordBatch:
    n = len(accounts)
    arrays = []
    for field in schema:
        if field.name == "row_type":
            arrays.append(pa.array([ROW_BALANCE] * n, type=pa.string()))
        elif field.name == "account":
            arrays.append(pa.array(accounts, type=field.type))
        elif field.name == "available_after":
            arrays.append(pa.array(avail, type=pa.int64()))
        elif field.name == "reserved_after":
            arrays.append(pa.array(held, type=pa.int64()))
        else:
            arrays.append(pa.nulls(n, type=field.type))
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def replay(events: DataFrame, accounts: DataFrame, payload: list[str] | None = None) -> DataFrame:
    """Apply ledger events to opening balances, per account in (phase, seq) order.

    ``events``: ``account`` (non-null), ``seq``, ``op`` (OP_* code), ``amount``,
    optional ``phase`` (events of a smaller phase apply first) and payload
    columns passed through.  ``accounts``: ``id``, ``available``, ``reserved``.

    Output rows are tagged by ``row_type``: ``event`` (with ``decision`` for
    reservations and the balance just after it), ``unknown`` (the account has
    no opening row; nothing applied), and one ``balance`` row per account
    with its closing ``available_after`` / ``reserved_after``.
    """
    payload = list(payload or [])
    if "phase" not in events.columns:
        events = events.withColumn("phase", F.lit(0))
    ev = events.select(
        F.col("account").cast("long").alias("account"),
        F.col("seq").cast("long").alias("seq"),
        F.col("op").cast("int").alias("op"),
        F.coalesce(F.col("amount").cast("long"), F.lit(0)).alias("amount"),
        F.col("phase").cast("int").alias("phase"),
        *payload,
    )
    payload_types = {f.name: f.dataType for f in ev.schema.fields if f.name in payload}
    # An opening row has no phase, so that it comes first; its amounts stand in the columns that events have.
    opens = accounts.select(
        F.col("id").alias("account"),
        F.col("reserved").cast("long").alias("seq"),
        F.lit(OP_OPEN).alias("op"),
        F.col("available").cast("long").alias("amount"),
        F.lit(None).cast("int").alias("phase"),
        *[F.lit(None).cast(payload_types[p]).alias(p) for p in payload],
        F.lit(None).cast("binary").alias("packed"),
    )
    out_schema = T.StructType(
        [
            T.StructField("row_type", T.StringType()),
            T.StructField("account", T.LongType()),
            T.StructField("seq", T.LongType()),
            T.StructField("op", T.IntegerType()),
            T.StructField("amount", T.LongType()),
            T.StructField("phase", T.IntegerType()),
            *[T.StructField(p, payload_types[p]) for p in payload],
            T.StructField("decision", T.StringType()),
            T.StructField("available_after", T.LongType()),
            T.StructField("reserved_after", T.LongType()),
        ]
    )
    ordered = (
        pack_runs(ev).unionByName(opens)
        .repartition("account")
        .sortWithinPartitions("account", F.asc_nulls_first("phase"), "seq")
    )
    return ordered.mapInArrow(_fold_function(payload), out_schema)


def balances(replayed: DataFrame, accounts: DataFrame) -> DataFrame:
    """Closing balances of every account: id, name, available, reserved."""
    closing = replayed.filter(F.col("row_type") == ROW_BALANCE).select(
        F.col("account").alias("id"),
        F.col("available_after").alias("available"),
        F.col("reserved_after").alias("reserved"),
    )
    return accounts.select("id", "name").join(closing, "id", "left").select(
        "id", "name", "available", "reserved"
    )


def settlement_sums(moves: DataFrame) -> DataFrame:
    """Per account: total committed and released amounts and record counts.

    ``moves``: account, kind ('commit' or 'release'), amount.
    """
    return moves.groupBy("account").agg(
        F.sum(F.when(F.col("kind") == "commit", F.col("amount")).otherwise(0)).cast("long").alias("committed"),
        F.sum(F.when(F.col("kind") == "release", F.col("amount")).otherwise(0)).cast("long").alias("released"),
        F.count(F.when(F.col("kind") == "commit", 1)).alias("commit_records"),
        F.count(F.when(F.col("kind") == "release", 1)).alias("release_records"),
    )


def apply_settlement(opening: DataFrame, sums: DataFrame) -> DataFrame:
    """Balances after settlement: reserved -= committed + released, available += released."""
    j = opening.join(sums.withColumnRenamed("account", "id"), "id", "left")
    committed = F.coalesce(F.col("committed"), F.lit(0))
    released = F.coalesce(F.col("released"), F.lit(0))
    return j.select(
        "id",
        "name",
        (F.col("available") + released).alias("available"),
        (F.col("reserved") - committed - released).alias("reserved"),
        committed.alias("committed"),
        released.alias("released"),
        F.coalesce(F.col("commit_records"), F.lit(0)).alias("commit_records"),
        F.coalesce(F.col("release_records"), F.lit(0)).alias("release_records"),
    )
