"""Phrases of two and three words that occur together more often than their parts.

The words of all pieces of text form a weighted graph: two neighbouring words
are a node, and three neighbouring words an edge between overlapping nodes.
Only edges are counted in the texts.  The count of a node is what flows out of
it plus the pieces that end there, and the count of a word is the sum over the
nodes it begins plus the pieces it ends.  Where every occurrence of a node
comes from one edge and leaves by one edge, the edges are joined into one path,
which stands for a fixed wording and holds the counts of all its parts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.scratch import Scratch

NO_LANGUAGE = "und"
#: Bytes of text turned into edges at once.
TEXT_AT_ONCE = 4 << 20
#: Parts in which the best phrases of a language are first looked for.
RANK_PARTS = 32

NODE = ["lang", "node"]
EDGE = [*NODE, "next"]

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, 0x09]] = True
_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?\n\v\f\r"]] = True


def _substrings(source: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """The given stretches of a byte buffer as an array of strings."""
    offsets = np.concatenate(([0], np.cumsum(lengths)))
    where = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(source[where]))


def packed_edges(texts: pa.Array, langs: pa.Array, buckets: int) -> pa.RecordBatch:
    """The edges that start at each word of the texts, those of one bucket in one string.

    ``edges`` lists different edges, one a line, that occur ``n`` times here in texts of ``lang``.  An edge is
    shorter where its piece of text ends before the third word.  ``bucket`` depends on its first two words.
    """
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = _LOWER[np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)]
    first = (offsets - offsets[0])[:-1]
    breaks = _BREAK[data]
    inside = ~(breaks | _BLANK[data])
    opens = np.zeros(len(data) + 1, bool)
    opens[first] = True  # a text begins here, whatever stands before it
    starts = np.flatnonzero(inside & (opens[:-1] | ~np.concatenate(([False], inside[:-1]))))
    ends = np.flatnonzero(inside & (opens[1:] | ~np.concatenate((inside[1:], [False])))) + 1
    document = np.searchsorted(first, starts, "right") - 1
    piece = np.searchsorted(np.flatnonzero(breaks), starts) + document
    words = _substrings(data, starts, ends - starts).dictionary_encode()
    known, word = words.dictionary.cast(pa.string()), words.indices.to_numpy().astype(np.int64)
    lang = langs.cast(pa.large_string()).fill_null(NO_LANGUAGE).dictionary_encode()
    spoken = lang.indices.to_numpy()[document].astype(np.int64)
    # Words count from 1 here, and 0 stands for none.
    follows = np.concatenate((piece[1:] == piece[:-1], [False, False]))[: len(word)]
    second = np.where(follows, np.roll(word, -1) + 1, 0)
    third = np.where(follows & np.roll(follows, -1), np.roll(word, -2) + 1, 0)
    node = np.unique((spoken * len(known) + word) * (len(known) + 1) + second, return_inverse=True)[1]
    _, at, n = np.unique(node * (len(known) + 1) + third, return_index=True, return_counts=True)
    mark = np.fromiter((zlib.crc32(w.as_buffer()) for w in known), np.int64, len(known))
    bucket = (mark[word[at]] * 3 + np.concatenate(([0], mark))[second[at]]) % buckets
    order = np.lexsort((n, spoken[at], bucket))
    at, n, bucket = at[order], n[order], bucket[order]
    parts = [known.take(pa.array(w[at] - 1, mask=w[at] == 0)) for w in (word + 1, second, third)]
    edges = pc.binary_join_element_wise(*parts, " ", null_handling="skip")
    new = np.flatnonzero(np.concatenate(([True], (np.diff(n) != 0) | (np.diff(bucket) != 0) | (np.diff(spoken[at]) != 0)))[: len(at)])
    lists = pa.ListArray.from_arrays(pa.array(np.concatenate((new, [len(at)])), pa.int32()), edges)
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket[new]), lang.dictionary.take(pa.array(spoken[at[new]])).cast(pa.string()), pa.array(n[new]),
         pc.binary_join(lists, "\n")], ["bucket", "lang", "n", "edges"])


def text_edges(docs: DataFrame) -> DataFrame:
    """All edges of the texts (``lang``, ``edge``, ``n``), with those of one ``bucket`` in the same partition.

    They travel packed, which takes half the space of single rows.
    """
    buckets = 16 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, lang = batch.column(0).fill_null(""), batch.column(1)
            chunk = np.cumsum(pc.binary_length(text).to_numpy(), dtype=np.int64) // TEXT_AT_ONCE
            cuts = [0, *(np.flatnonzero(np.diff(chunk)) + 1), batch.num_rows]
            for a, b in zip(cuts, cuts[1:]):
                if b > a:
                    yield packed_edges(text.slice(a, b - a), lang.slice(a, b - a), buckets)

    packed = docs.select("text", "lang").mapInArrow(pack, "bucket long, lang string, n long, edges string")
    return packed.repartition("bucket").select("bucket", "lang", "n", F.explode(F.split("edges", "\n")).alias("edge"))


def word_graph(docs: DataFrame, min_count: int, scratch: Scratch) -> DataFrame:
    """Counts ``n`` of all words, and of nodes and edges with at least ``min_count`` occurrences, per ``lang``.

    Words and nodes stand in ``node``, with a null ``next``.  An edge has the word after its node in ``next``.
    """
    edges = text_edges(docs)
    node, word = F.substring_index("edge", " ", 2), F.substring_index("node", " ", 1)
    total = edges.groupBy("bucket", "lang", "edge").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count).select(
        "lang", node.alias("node"), F.expr("substring(edge, length(substring_index(edge, ' ', 2)) + 2)").alias("next"), "n")
    # Where a piece ends, its last edges have fewer words, and are part of the flow all the same.
    flow = edges.groupBy("bucket", "lang", node.alias("node")).agg(F.sum("n").alias("n"))
    parts = F.array(F.when((F.col("n") >= min_count) & (word != F.col("node")), F.col("node")), word)
    shorter = flow.select("lang", F.explode(parts).alias("node"), "n").filter("node is not null").groupBy(*NODE).agg(
        F.sum("n").alias("n"))
    return scratch.keep(total.unionByName(shorter.withColumn("next", F.lit(None).cast("string"))))


def fixed_wordings(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Join edges that only ever follow each other into paths.

    ``edges`` has ``lang``, ``node``, ``next``, ``n``, ``end`` (the node it leads to) and the counts ``node_n``
    and ``end_n`` of both nodes.  Returns per path its ``lang``, first ``node``, the words ``then`` after it,
    ``n``, and the counts ``node_n`` and ``end_n`` of its first and last node; the nodes between occur ``n``
    times.  Each round doubles the steps that an edge looks back, and no path is longer than a piece of text.
    """
    edge = F.struct(*EDGE)
    onward = edges.filter("n = node_n").select("lang", F.col("node").alias("end"), edge.alias("edge"))
    links = scratch.keep(edges.filter("n = end_n").select("lang", edge.alias("back"), "end").join(
        onward, ["lang", "end"]).select("edge", "back", F.lit(1).cast("long").alias("steps"), F.lit(True).alias("moved")))
    while links.filter("moved").limit(1).count():
        earlier = links.select(F.col("edge").alias("back"), F.col("back").alias("further"), F.col("steps").alias("more"))
        longer = scratch.keep(links.join(earlier, "back", "left").select(
            "edge", F.coalesce("further", "back").alias("back"),
            (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"), F.col("more").isNotNull().alias("moved")))
        scratch.drop(links)
        links = longer
    placed = edges.withColumn("edge", edge).join(links, "edge", "left").withColumn("steps", F.coalesce("steps", F.lit(0)))
    then = F.transform(F.array_sort(F.collect_list(F.struct("steps", "next"))), lambda x: x["next"])
    return placed.groupBy(F.coalesce("back", "edge").alias("head")).agg(
        F.first("n").alias("n"), then.alias("then"), F.min_by("node_n", "steps").alias("node_n"),
        F.max_by("end_n", "steps").alias("end_n")).select("head.lang", "head.node", "then", "n", "node_n", "end_n")


def _three_words(paths: DataFrame) -> DataFrame:
    """Each three neighbouring words of a path with the counts of its two nodes."""
    at = F.col("at")
    spread = paths.select("lang", F.concat(F.split("node", " "), "then").alias("words"), "n", "node_n", "end_n",
                          F.posexplode("then").alias("at", "third"))
    return spread.select(
        "lang", F.slice("words", at + 1, 3).alias("words"), F.col("n").alias("a"),
        F.when(at == 0, F.col("node_n")).otherwise(F.col("n")).alias("head_n"),
        F.when(at == F.size("words") - 3, F.col("end_n")).otherwise(F.col("n")).alias("tail_n"))


def _score(a: Column, left: Column, right: Column) -> Column:
    exact = [c.cast("decimal(13,0)") for c in (a, a, left, right)]
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (exact[0] * exact[1]), exact[2] * exact[3])


def collocations(docs: DataFrame, min_count: int = 10, absorbed_percent: int = 50, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of each language.

    Texts are cut into pieces at ``.,;:!?`` and line ends and pieces into words at blanks and tabs, with
    A-Z lower-cased.  A phrase of two or three words with at least ``min_count`` occurrences scores by the
    cut that explains it best: a million times its squared count over the product of the counts of both
    parts, rounded down.  A two-word phrase is left out if a phrase around it has ``absorbed_percent`` of its
    occurrences.

    Returns ``lang``, ``rank``, ``phrase``, its count ``a``, the counts ``l`` and ``r`` of the parts at that
    cut, the number ``n`` of words in the language, and ``score``.  A null text has no words, a null language
    is ``und``, repeated rows count each time, and an empty table gives no phrases.  Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "collocations")
    graph = word_graph(docs, min_count, scratch)
    single = ~F.col("node").contains(" ")
    words = graph.filter(F.col("next").isNull() & single).select("lang", F.col("node").alias("word"), "n")
    nodes = graph.filter(F.col("next").isNull() & ~single).select(*NODE, "n")
    end = F.concat_ws(" ", F.substring_index("node", " ", -1), "next")
    edges = scratch.keep(
        graph.filter("next != ''").withColumn("end", end)
        .join(nodes.withColumnRenamed("n", "node_n"), NODE)
        .join(nodes.select("lang", F.col("node").alias("end"), F.col("n").alias("end_n")), ["lang", "end"]))
    three = _three_words(fixed_wordings(edges, scratch))
    around = edges.select(*NODE, "n").unionAll(edges.select("lang", "end", "n")).groupBy(*NODE).agg(F.max("n").alias("around"))
    two = nodes.join(around, NODE, "left").filter(
        F.coalesce(100 * F.col("around") < absorbed_percent * F.col("n"), F.lit(True))).select(
        "lang", F.split("node", " ").alias("words"), F.col("n").alias("a"))
    candidates = three.unionByName(two, allowMissingColumns=True)
    for name, place in (("first_n", 1), ("last_n", -1)):
        count = words.filter(F.col("n") >= min_count).withColumnRenamed("n", name)
        candidates = candidates.withColumn("word", F.element_at("words", place)).join(count, ["lang", "word"]).drop("word")
    cuts = [(F.col("first_n"), F.coalesce("tail_n", "last_n")), (F.coalesce("head_n", "first_n"), F.col("last_n"))]
    cuts = [F.struct(_score(F.col("a"), left, right).alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r"))
            for k, (left, right) in enumerate(cuts)]
    scored = candidates.select("lang", F.array_join("words", " ").alias("phrase"), "a", reduce(F.least, cuts).alias("cut"))
    order = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))
    ahead = scored.withColumn("part", part).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).filter(F.col("rank") <= best)
    ranked = ahead.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.filter(F.col("rank") <= best).join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
