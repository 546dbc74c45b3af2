"""Whole-log positional computations without a single-partition window.

A window ordered over a whole log (``row_number() OVER (ORDER BY seq)``)
runs in one task.  Instead the position column is cut into ranges at
approximate quantiles; each range is sorted in its own task, and a tiny
per-range summary (one row per range) gives each range its offset.  The
summary is broadcast; its size is the number of ranges, never the data.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGE_COL = "_range"


def _range_count(df: DataFrame, ranges: int | None) -> int:
    if ranges:
        return max(1, int(ranges))
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def with_ranges(df: DataFrame, order_col: str, ranges: int | None = None) -> DataFrame:
    """Add ``_range``: a bucket number that never decreases as ``order_col`` grows."""
    n = _range_count(df, ranges)
    probs = [i / n for i in range(1, n)]
    if probs:
        found = df.select(F.percentile_approx(F.col(order_col), probs, max(10_000, 20 * n))).first()[0]
        cuts = sorted({float(x) for x in (found or []) if x is not None})
    else:
        cuts = []
    if not cuts:  # no rows, or a single range
        return df.withColumn(RANGE_COL, F.lit(0))
    splits = [float("-inf"), *cuts, float("inf")]
    dbl = "_order_dbl"
    bucketed = Bucketizer(splits=splits, inputCol=dbl, outputCol=RANGE_COL, handleInvalid="keep").transform(
        df.withColumn(dbl, F.col(order_col).cast("double"))
    )
    return bucketed.withColumn(RANGE_COL, F.col(RANGE_COL).cast("int")).drop(dbl)


def number_rows(df: DataFrame, order_cols, start: int = 1, out_col: str = "row_id",
                ranges: int | None = None) -> DataFrame:
    """Consecutive numbers ``start, start+1, ...`` in ``order_cols`` order.

    The order columns together must be unique and non-null; ranges are cut
    on the first one, so equal leading values share a range.
    """
    if isinstance(order_cols, str):
        order_cols = [order_cols]
    order_col = order_cols[0]
    ranged = with_ranges(df, order_col, ranges)
    sizes = ranged.groupBy(RANGE_COL).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        RANGE_COL,
        (F.sum("_n").over(Window.orderBy(RANGE_COL).rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    w = Window.partitionBy(RANGE_COL).orderBy(*order_cols)
    return (
        ranged.join(F.broadcast(offsets), RANGE_COL)
        .withColumn(out_col, F.lit(start) + F.col("_off") + F.row_number().over(w) - 1)
        .drop(RANGE_COL, "_off")
    )


def prior_max(df: DataFrame, order_col: str, value_col: str, out_col: str, ranges: int | None = None) -> DataFrame:
    """Greatest ``value_col`` over rows with a smaller ``order_col`` (null for the first)."""
    ranged = with_ranges(df, order_col, ranges)
    tops = ranged.groupBy(RANGE_COL).agg(F.max(value_col).alias("_top"))
    before = tops.select(
        RANGE_COL,
        F.max("_top").over(Window.orderBy(RANGE_COL).rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
    )
    w = Window.partitionBy(RANGE_COL).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.join(F.broadcast(before), RANGE_COL)
        .withColumn(out_col, F.greatest(F.col("_before"), F.max(value_col).over(w)))
        .drop(RANGE_COL, "_before")
    )


def running_max(df: DataFrame, keys: list[str], order_col: str, value_col: str, out_col: str,
                stretch: int = 1_000_000) -> DataFrame:
    """Greatest ``value_col`` of the same keys up to each row's own ``order_col``.

    A long key is walked in stretches of positions, each in its own task;
    what came before a stretch is known from the stretches' own maxima.
    """
    parts = df.withColumn("_stretch", F.floor(F.col(order_col) / stretch))
    earlier = Window.partitionBy(*keys).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.groupBy(*keys, "_stretch").agg(F.max(value_col).alias("_top")).select(
        *keys, "_stretch", F.max("_top").over(earlier).alias("_before"))
    within = Window.partitionBy(*keys, "_stretch").orderBy(order_col)
    return parts.join(before, [*keys, "_stretch"]).withColumn(
        out_col, F.greatest("_before", F.max(value_col).over(within))).drop("_stretch", "_before")


def number_within(df: DataFrame, keys: list[str], time_col: str, order_cols: list[str], out_col: str,
                  slot: str = "minute") -> DataFrame:
    """Number the rows of the same keys 0, 1, 2 and so on by time, then by ``order_cols``.

    Each ``slot`` of time is numbered in its own task and starts after the rows of all earlier ones.
    """
    parts = df.withColumn("_slot", F.date_trunc(slot, time_col))
    earlier = Window.partitionBy(*keys).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.groupBy(*keys, "_slot").agg(F.count(F.lit(1)).alias("_rows")).select(
        *keys, "_slot", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*keys, "_slot").orderBy(time_col, *order_cols)
    return parts.join(before, [*keys, "_slot"]).withColumn(
        out_col, F.col("_before") + F.row_number().over(within) - 1).drop("_slot", "_before")
