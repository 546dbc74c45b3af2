"""Near-duplicate vectors by rotated binary codes with correction factors.

A random rotation turns each unit vector into a code of signs.  The inner
product of a code with another vector, divided by the code's stored
correction factor, estimates the cosine without bias, and the factor bounds
the error.  Only pairs whose upper bound reaches the threshold are computed
exactly.  Candidates come from tables keyed by the signs of further random
directions, as many as the wanted recall needs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.groups import components, deal_groups, join_labels, pairs_within, whole_groups
from holdfast.llm.scratch import Scratch

#: Standard deviations the confidence bound allows for.
BOUND = 4.5
#: Vectors of one bucket compared in one task.
GROUP_ROWS = 2048


def rotation(size: int) -> np.ndarray:
    """A random rotation of ``size`` dimensions, the same for every task."""
    q, r = np.linalg.qr(np.random.default_rng(5).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def encode(units: np.ndarray, rotated_by: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rotated vectors, their codes as +-1/sqrt(size), and the codes' correction factors."""
    rotated = units @ rotated_by.T
    codes = np.where(rotated >= 0, 1.0, -1.0) / math.sqrt(units.shape[1])
    return rotated, codes, np.einsum("ij,ij->i", codes, rotated)


def may_reach(threshold: float, estimates: np.ndarray, factors: np.ndarray, size: int) -> np.ndarray:
    """Whether the upper confidence bound of each estimate reaches the threshold."""
    spread = np.sqrt(np.maximum(0, 1 - factors**2) / max(1, size - 1)) / factors
    return estimates + BOUND * spread * math.sqrt(1 - threshold**2) >= threshold


def table_shape(count: int, threshold: float, recall: float) -> tuple[int, int]:
    """Signs per key and number of tables, so that a pair at the threshold meets with probability ``recall``."""
    signs = max(4, math.ceil(math.log2(max(count, 2) / 8)))
    meet = (1 - math.acos(threshold) / math.pi) ** signs
    return signs, math.ceil(math.log(1 - recall) / math.log(1 - meet))


def _keys(size: int, signs: int, tables: int):
    """Adds each vector's table keys, once as a list and once exploded by table."""
    directions = np.random.default_rng(7).standard_normal((size, signs * tables))
    weights = 1 << np.arange(signs, dtype=np.int64)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                units = _matrix(part.column(2), size)
                keys = ((units @ directions > 0).reshape(-1, tables, signs) * weights).sum(axis=2)
                row = np.repeat(np.arange(part.num_rows), tables)
                packed = pa.array([k.tobytes() for k in keys], pa.binary())
                vectors = pa.array([u.tobytes() for u in units], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(row), part.column(1).take(row), vectors.take(row), packed.take(row),
                     pa.array(np.tile(np.arange(tables, dtype=np.int32), part.num_rows)), pa.array(keys.ravel())],
                    ["node", "copies", "unit", "keys", "slot", "bucket"])

    return add


def _matrix(column, size: int) -> np.ndarray:
    values = np.array(column.to_pylist(), np.float64).reshape(-1, size)
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _link(size: int, threshold: float):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = rotation(size)
        for table, group in whole_groups(batches, ["slot", "bucket", "low", "high"]):
            node, copies, slot, part, parts, low, high = (
                table.column(c).to_numpy() for c in ("node", "copies", "slot", "part", "parts", "low", "high"))
            units = np.frombuffer(b"".join(table.column("unit").to_pylist()), np.float64).reshape(-1, size)
            keys = np.frombuffer(b"".join(table.column("keys").to_pylist()), np.int64).reshape(len(node), -1)
            rotated, codes, factors = encode(units, turn)
            labels, links = np.arange(len(node)), np.zeros(len(node), np.int64)
            earlier = np.arange(keys.shape[1])
            for left, right in pairs_within(group):
                estimates = np.einsum("ij,ij->i", codes[left], rotated[right]) / factors[left]
                near = np.flatnonzero(may_reach(threshold, estimates, factors[left], size))
                left, right = left[near], right[near]
                close = np.einsum("ij,ij->i", units[left], units[right]) >= threshold
                left, right = left[close], right[close]
                join_labels(labels, left, right)
                # A pair counts once: in its first common table and, within one part, beside the next part only.
                first = ~((keys[left] == keys[right]) & (earlier < slot[left, None])).any(axis=1)
                beside = (part[left] + 1) % parts[left]
                once = (part[left] != part[right]) | (parts[left] == 1) | (
                    (np.minimum(part[left], beside) == low[left]) & (np.maximum(part[left], beside) == high[left]))
                left, right = left[first & once], right[first & once]
                np.add.at(links, left, copies[right])
                np.add.at(links, right, copies[left])
            told = np.flatnonzero((links > 0) | (labels != np.arange(len(node))))
            yield pa.RecordBatch.from_arrays(
                [pa.array(node[told]), pa.array(node[labels[told]]), pa.array(links[told])], ["a", "b", "links"])

    return link


def near_duplicates(vectors: DataFrame, threshold: float = 0.95, recall: float = 0.999, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """Link vectors whose cosine is at least ``threshold``.

    Every reported link is exact, in double precision; a pair just at the
    threshold is found with probability ``recall``, closer pairs more surely.
    Returns one row per input row: the id column, ``n_links`` (other rows
    linked directly), ``component_id`` (the smallest id reachable over links)
    and ``kept`` (whether the row is that one).  Vectors that are null, empty
    or all zero, or hold null or non-finite numbers, link with nothing, and
    vectors of different lengths do not link.  Repeated rows are equal
    vectors and link with each other.  Null ids are linked, but are never the
    smallest.
    """
    scratch = Scratch(vectors.sparkSession, "vectors")
    vector = F.col(vector_col).cast("array<double>")
    usable = (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(usable & F.exists(vector, lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col(id_col).alias("id"), F.when(usable, vector).alias("vector"))
    copies = rows.filter("vector is not null").groupBy("vector").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    nodes = scratch.keep(copies.select(F.monotonically_increasing_id().alias("node"), "copies", "vector", "first"))
    parts = []
    for size, count in nodes.groupBy(F.size("vector")).count().collect():  # one row per length of vectors
        signs, tables = table_shape(count, threshold, recall)
        members = nodes.filter(F.size("vector") == size).select("node", "copies", "vector").mapInArrow(
            _keys(size, signs, tables), "node long, copies long, unit binary, keys binary, slot int, bucket long")
        parts.append(deal_groups(members, ["slot", "bucket"], "node", GROUP_ROWS).mapInArrow(
            _link(size, threshold), "a long, b long, links long"))
    spark = vectors.sparkSession
    found = spark.createDataFrame([], "a long, b long, links long")
    for part in parts:
        found = found.union(part)
    found = scratch.keep(found)
    roots = components(found.select("a", "b"), scratch)
    counts = found.groupBy("a").agg(F.sum("links").alias("links"))
    rooted = (
        nodes.join(roots, "node", "left").join(counts, F.col("a") == F.col("node"), "left")
        .select("vector", "copies", "first", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("root", "node").alias("root"))
    )
    least = rooted.groupBy("root").agg(F.min("first").alias("least"))
    groups = rooted.join(least, "root").select("vector", (F.col("links") + F.col("copies") - 1).alias("n_links"), "least")
    alone = rows.filter("vector is null").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("least"))
    linked = rows.filter("vector is not null").join(groups, "vector").select("id", "n_links", "least")
    return linked.union(alone).select(
        F.col("id").alias(id_col), "n_links", F.col("least").alias("component_id"),
        F.coalesce(F.col("id") == F.col("least"), F.lit(False)).alias("kept"))
