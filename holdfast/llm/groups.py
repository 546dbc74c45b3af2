"""Links inside groups of rows that share a key, and the components links form.

Used by the near-duplicate operators: rows that might be close share a bucket
key; within each bucket, pairs are compared in the task and only what they
add up to leaves it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.scratch import Scratch

PAIRS_AT_ONCE = 1 << 18


def deal_groups(members: DataFrame, key: list[str], spread: str, size: int) -> DataFrame:
    """Bring the rows of each key together, with large groups split over tasks.

    A group of more than ``size`` rows is cut into parts, and every two parts
    meet in one group of their own, so any two rows of a key still meet.  Adds
    ``part`` (the row's own part), ``low`` and ``high`` (the parts that meet
    here) and ``parts``; partitions are sorted by group.
    """
    large = members.groupBy(*key).agg(F.count("*").alias("rows")).filter(F.col("rows") > size)
    parts = F.coalesce(F.ceil(2 * F.col("rows") / size), F.lit(1))
    split = (
        members.join(large, key, "left")
        .withColumn("parts", parts.cast("int")).drop("rows")
        .withColumn("part", F.pmod(F.xxhash64(spread), "parts").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .filter("parts = 1 or other != part")
        .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
        .drop("other")
    )
    return split.repartition(*key, "low", "high").sortWithinPartitions(*key, "low", "high")


def whole_groups(batches: Iterator[pa.RecordBatch], key: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups from a sorted partition, with a number for the group of each row."""
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table]).combine_chunks()
        group = _numbered(table, key)
        last = int(np.searchsorted(group, group[-1]))
        if last:
            yield table.slice(0, last), group[:last]
        rest = table.slice(last)
    if rest is not None:
        yield rest, _numbered(rest, key)


def _numbered(table: pa.Table, key: list[str]) -> np.ndarray:
    new = np.zeros(table.num_rows, bool)
    for name in key:
        values = table.column(name).to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.cumsum(new)


def pairs_within(group: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows of the same group, in arrays of bounded size; ``group`` is sorted."""
    left, right, held = [], [], 0
    at = np.arange(len(group))
    step = 1
    while True:
        at = at[at + step < len(group)]
        at = at[group[at] == group[at + step]]
        if not len(at):
            break
        for k in range(0, len(at), PAIRS_AT_ONCE):
            left.append(at[k : k + PAIRS_AT_ONCE])
            right.append(left[-1] + step)
            held += len(left[-1])
            if held >= PAIRS_AT_ONCE:
                yield np.concatenate(left), np.concatenate(right)
                left, right, held = [], [], 0
        step += 1
    if held:
        yield np.concatenate(left), np.concatenate(right)


def join_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Give linked rows, and all rows already labelled like them, their least label."""
    while True:
        a, b = labels[left], labels[right]
        if (a == b).all():
            return
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Connected components of links between long ids ``a`` and ``b``.

    Returns ``node`` and ``root``, the least id of its component, for every
    node that has a link to another.  Each round first ties the larger
    neighbours of a node to its least neighbour, then does the same for the
    smaller ones, until every node is tied to its root alone.  The rounds grow
    with the logarithm of the longest chain; a node with very many links only
    ever adds its minimum, never its list of neighbours.
    """
    edges = scratch.keep(
        edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = _print(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").filter("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        tied = scratch.keep(small.union(least).distinct())
        scratch.drop(edges)
        edges, after = tied, _print(tied)
        if after == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = after


def _print(edges: DataFrame) -> tuple:
    """A fingerprint of a set of links, to see whether a round changed it."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))).first())
