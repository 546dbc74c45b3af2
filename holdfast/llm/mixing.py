"""Mix sources to target weights by balanced sampling.

Every source gets a share of the corpus by its weight, and with it a rate: how
often each of its documents is taken on average.  The whole part of the rate is
taken as it is.  The rest is a probability, and the cube method turns it into
whole documents: of three undecided ones, the probabilities move along the one
direction that changes neither the expected number of words nor of documents,
until one of them is 0 or 1.  The last two are drawn at random, and the few
words that then are too many or too few are made up by swapping documents of
that size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.groups import whole_groups
from holdfast.llm.scratch import Scratch
from holdfast.operators.positions import number_rows

#: Documents of one source balanced together.
BLOCK_DOCS = 8192
#: Probabilities this close to 0 or 1 are decided.
DECIDED = 1e-9


def _settle(p: dict[int, float], sizes: list[int], draw: float) -> None:
    """Move the probabilities of three documents until at least one is decided."""
    (a, pa_), (b, pb), (c, pc_) = p.items()
    x, y, z = sizes[a], sizes[b], sizes[c]
    move = (y - z, z - x, x - y) if x != y or y != z else (1, -1, 0)
    up = min((1 - q) / u if u > 0 else -q / u for q, u in zip((pa_, pb, pc_), move) if u)
    down = min(q / u if u > 0 else (q - 1) / u for q, u in zip((pa_, pb, pc_), move) if u)
    step = up if draw * (up + down) < down else -down
    for k, q, u in ((a, pa_, move[0]), (b, pb, move[1]), (c, pc_, move[2])):
        p[k] = q + step * u


def balanced_sample(sizes: np.ndarray, rate: float, draws: np.ndarray) -> np.ndarray:
    """Which documents to take, each with probability ``rate``, so that words and documents stay in proportion.

    The words taken differ from ``rate`` times all words by less than any single swap could mend.
    """
    taken = np.zeros(len(sizes), bool)
    if not DECIDED < rate < 1 - DECIDED:
        return taken | (rate >= 0.5)
    size, draw = sizes.tolist(), draws.tolist()
    open_ = {}
    for k in range(len(size)):
        open_[k] = rate
        if len(open_) == 3:
            _settle(open_, size, draw[k])
            for j, q in list(open_.items()):
                if not DECIDED < q < 1 - DECIDED:
                    taken[j] = q > 0.5
                    del open_[j]
    for j, q in open_.items():
        taken[j] = draw[j] < q
    owed = rate * sizes.sum() - sizes[taken].sum()
    swapped = np.zeros(len(sizes), bool)
    while True:
        free = np.flatnonzero((taken == (owed < 0)) & ~swapped & (sizes > 0))
        if not len(free):
            return taken
        k = free[np.argmin(np.abs(sizes[free] - abs(owed)))]
        if abs(sizes[k] - abs(owed)) >= abs(owed):
            return taken
        owed += sizes[k] if taken[k] else -sizes[k]
        taken[k], swapped[k] = not taken[k], True


def source_targets(sizes: DataFrame, weights: Sequence[int], most: int, scratch: Scratch) -> DataFrame:
    """Per ``source`` its ``place`` in code-point order (null last), words, documents and ``target`` words."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    # The first six bytes as a number: it never falls from one source to the next.
    begin = F.conv(F.rpad(F.hex(F.substring(F.encode("source", "UTF-8"), 1, 6)), 12, "0"), 16, 10).cast("long")
    placed = number_rows(totals.withColumn("begin", F.coalesce(begin, F.lit(1 << 48))), ["begin", "source"], 0, "place")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    sources = scratch.keep(placed.withColumn("weight", weight))
    words, weighed = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    left, open_weight = words or 0, weighed or 0
    exact = lambda number: F.lit(Decimal(number)).cast("decimal(19,0)")
    while True:  # the share per weight only rises, so a source at its limit stays there
        limit = F.col("source_size") * most
        full = limit.cast("decimal(19,0)") * exact(open_weight) <= F.col("weight").cast("decimal(19,0)") * exact(left)
        held, spent = sources.filter(full).agg(F.sum(limit), F.sum("weight")).first()
        rest = ((words or 0) - (held or 0), (weighed or 0) - (spent or 0))
        if rest == (left, open_weight) or not rest[1]:
            break
        left, open_weight = rest
    share = F.col("weight") * F.lit(float(left)) / F.lit(float(max(open_weight, 1)))
    return sources.withColumn("target", F.when(full, limit.cast("double")).otherwise(share)).drop("begin", "weight")


def mix_sources(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), most: int = 3, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often to take each document so that the sources mix by weight.

    In code-point order, with null as the last one, the sources weigh ``weights``, over and over.  They share
    as many words as there are, but none gets more than ``most`` times its own; what is left over goes to the
    others by weight.  Words are what white space separates.

    Returns per row the id, its ``size`` in words, ``source_size``, the ``target`` of its source, ``taken``
    words and ``copies``.  Null and empty texts have no words.  The result depends on the rows alone, not on
    their order or partitions; rows alike in id and text may trade places.  Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    size = F.coalesce(F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sizes = scratch.keep(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size"),
        F.xxhash64(id_col, text_col).alias("draw")))
    sources = source_targets(sizes, weights, most, scratch).withColumnRenamed("source", "name")
    blocks = F.ceil(F.col("docs") / BLOCK_DOCS)
    rows = sizes.join(sources, F.col("source").eqNullSafe(F.col("name"))).select(
        "id", "size", "source_size", "target", "place", F.pmod(F.xxhash64("draw"), blocks).alias("block"), "draw")
    rows = rows.repartition("place", "block").sortWithinPartitions("place", "block", F.desc("size"), "draw")

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, group in whole_groups(batches, ["place", "block"]):
            words, total, target = (table.column(c).to_numpy() for c in ("size", "source_size", "target"))
            draws = (table.column("draw").to_numpy().view(np.uint64) >> np.uint64(11)) * 2.0**-53
            copies = np.zeros(len(words), np.int64)
            edges = [0, *(np.flatnonzero(np.diff(group)) + 1), len(group)]
            for a, b in zip(edges, edges[1:]):
                rate = target[a] / max(total[a], 1)
                copies[a:b] = int(rate) + balanced_sample(words[a:b], rate - int(rate), draws[a:b])
            out = table.select(["id", "size", "source_size", "target"]).combine_chunks()
            out = out.append_column("taken", pa.array(words * copies)).append_column("copies", pa.array(copies))
            yield from out.to_batches()

    kind = sizes.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        take, f"id {kind}, size long, source_size long, target double, taken long, copies long").withColumnRenamed("id", id_col)
