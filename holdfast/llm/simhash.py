"""Near-duplicate texts by SimHash fingerprints that differ in few bits.

Two fingerprints within the maximum distance agree on some of the blocks
their bits are cut into, so they share a bucket for one choice of blocks.
Inside a bucket, a table holds the distance of each fingerprint to a set of
reference fingerprints (pivots).  Distances to one pivot cannot differ by more
than the fingerprints themselves do, so the greatest difference over all
pivots discards most pairs, and only the rest are compared bit by bit.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.groups import components, deal_groups, join_labels, pairs_within, whole_groups
from holdfast.llm.scratch import Scratch

HASH_SEED = 42
PIVOTS = np.random.default_rng(11).integers(0, 1 << 64, 16, np.uint64)
#: Fingerprints of one bucket compared in one task.
GROUP_ROWS = 4096


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The majority bits of the hashes of all word shingles; 0 for a text without words."""
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, HASH_SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))[: len(words) - shingle_words + 1]
    digest = xxhash.xxh64_intdigest
    found = np.fromiter(
        (digest(joined[a:b], HASH_SEED) for a, b in zip(starts.tolist(), (ends[shingle_words - 1 :] - 1).tolist())),
        np.uint64, len(starts))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(found), 4096):
        ones += np.unpackbits(found[at : at + 4096].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(found)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and the 64-bit ``bits`` (as a signed long) of every row."""
    source = docs.select(id_col, text_col)
    kind = source.schema[0].dataType.simpleString()

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter((fingerprint(x.as_py(), shingle_words) for x in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], [id_col, "bits"])

    return source.mapInArrow(make, f"`{id_col}` {kind}, bits long")


def block_masks(max_distance: int, count: int) -> list[int]:
    """Masks of which any two fingerprints within the distance agree on at least one.

    Of ``max_distance + k`` blocks, k must be equal.  The k is the least whose
    blocks hold enough bits to tell ``count`` fingerprints apart.
    """
    k = 1
    while 64 * k / (max_distance + k) < math.log2(count + 1) and max_distance + k < 64:
        k += 1
    edges = [64 * i // (max_distance + k) for i in range(max_distance + k + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(blocks, k)]


def _link(max_distance: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, group in whole_groups(batches, ["mask", "bucket", "low", "high"]):
            signed = table.column("bits").to_numpy()
            bits = signed.view(np.uint64)
            distances = np.bitwise_count(bits[:, None] ^ PIVOTS).astype(np.int8)
            labels = np.arange(len(bits))
            for left, right in pairs_within(group):
                near = np.flatnonzero(np.abs(distances[left] - distances[right]).max(axis=1) <= max_distance)
                left, right = left[near], right[near]
                close = np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
                join_labels(labels, left[close], right[close])
            tied = np.flatnonzero(labels != np.arange(len(bits)))
            yield pa.RecordBatch.from_arrays([pa.array(signed[tied]), pa.array(signed[labels[tied]])], ["a", "b"])

    return link


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Group texts whose fingerprints are linked by steps of at most ``max_distance`` bits.

    Words are what white space separates, with A-Z lower-cased; repeated
    shingles count each time; a text shorter than a shingle is one shingle.
    Null, empty and blank texts have fingerprint zero and are linked like any
    other.  Returns one row per input row: the id column, ``fingerprint`` (16
    hexadecimal digits) and ``component_id``, the smallest id reachable over
    links.  Repeated rows stay; null ids are linked, but are never the
    smallest (a group of null ids alone has a null component).
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    known = scratch.keep(fingerprints(docs, shingle_words, id_col, text_col))
    firsts = scratch.keep(known.groupBy("bits").agg(F.min(id_col).alias("first")))
    masks = block_masks(max_distance, firsts.count())
    members = firsts.select("bits", F.posexplode(F.array([F.lit(m - (m >> 63 << 64)) for m in masks])).alias("mask", "kept"))
    members = members.select("mask", F.col("bits").bitwiseAND(F.col("kept")).alias("bucket"), "bits")
    links = deal_groups(members, ["mask", "bucket"], "bits", GROUP_ROWS).mapInArrow(_link(max_distance), "a long, b long")
    roots = components(links, scratch)
    rooted = firsts.join(roots, F.col("bits") == F.col("node"), "left").select(
        "bits", "first", F.coalesce("root", "bits").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = rooted.join(least, "root").select("bits", "component_id")
    return known.join(groups, "bits").select(
        id_col, F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
