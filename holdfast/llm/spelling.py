"""Words that differ from a far more frequent word by one letter.

Two words are near if one inserted, deleted or replaced code point turns one
into the other: the lengths of their common beginning and common end then add
up to at least the longer length minus one.  Such words share a long
beginning, a long end or some of both, which brings them to the same bucket.
There, matrices of padded code points are compared tile by tile.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.groups import deal_groups, whole_groups
from holdfast.llm.scratch import Scratch

LETTERS = "A-Za-zÀ-ÿ"
#: Different words counted before a task hands them on.
COUNT_AT_ONCE = 500_000
#: Words of one bucket compared in one task.
GROUP_ROWS = 4096
#: Rows of a tile, and cells of all tiles compared at once.
TILE = 64
CELLS = 1 << 18


def count_words(texts: DataFrame, min_length: int, text_col: str = "text") -> DataFrame:
    """``word`` and its occurrences ``n``: runs of at least ``min_length`` letters, A-Z lower-cased."""
    runs = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        for batch in batches:
            for text in batch.column(0):
                text = text.as_py()
                if text:
                    seen.update(runs.findall(text.encode().lower().decode()))  # bytes lower-case A-Z only
                if len(seen) >= COUNT_AT_ONCE:
                    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(seen.values(), pa.int64())], ["word", "n"])
                    seen = Counter()
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(seen.values(), pa.int64())], ["word", "n"])

    return texts.select(text_col).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _cuts(longer):
    """Where a common beginning counts as short or long, for words of up to ``longer`` letters."""
    return (longer - 1) // 3, 2 * (longer - 1) // 3


def bucketed(words: DataFrame) -> DataFrame:
    """Each word with the buckets ``longer``, ``kind`` and ``bucket`` in which it meets all words near it.

    With a long common beginning they meet by that (kind 0), with a short one by their end (kind 1), and
    else by a shorter beginning and end (kind 2).
    """
    size, longer = F.length("word"), F.col("longer")
    low, high = F.floor((longer - 1) / 3).cast("int"), F.floor(2 * (longer - 1) / 3).cast("int")
    begin = lambda n: F.col("word").substr(F.lit(1), n)
    end = lambda n: F.col("word").substr(F.length("word") - n + 1, n)
    keys = F.array(F.xxhash64(begin(high)), F.xxhash64(end(longer - low)),
                   F.xxhash64(begin(low), end(longer - high)))
    return words.withColumn("longer", F.explode(F.array(size, size + 1))).select(
        "word", "n", "longer", F.posexplode(keys).alias("kind", "bucket"))


def _tiles(group: np.ndarray) -> np.ndarray:
    """First row and end of both blocks of every tile; blocks are stretches of equal ``group``."""
    edges = np.concatenate(([0], np.flatnonzero(np.diff(group)) + 1, [len(group)]))
    tiles = []
    for a, b in zip(edges[:-1], edges[1:]):
        if b - a > 1:
            blocks = [(x, min(x + TILE, b)) for x in range(a, b, TILE)]
            tiles += [(*blocks[i], *blocks[j]) for i in range(len(blocks)) for j in range(i, len(blocks))]
    return np.array(tiles, np.int64).reshape(-1, 4)


def _common(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many columns from the first on are equal, for all rows of ``left`` against all of ``right`` per tile."""
    same = np.ones((left.shape[0], left.shape[1], right.shape[1]), bool)
    length = np.zeros(same.shape, np.int32)
    for k in range(left.shape[2]):
        same &= left[:, :, None, k] == right[:, None, :, k]
        if not same.any():
            break
        length += same
    return length


def near_pairs(words: list[str], kind: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of the same group that are near, each in the one kind of bucket that fits it.

    The words of a group are equally long or one shorter, and ``group`` is sorted.
    """
    longer = max(map(len, words))
    size = np.fromiter(map(len, words), np.int64, len(words))
    begins = np.array(words, f"U{longer}").view(np.uint32).reshape(-1, longer)
    ends = begins[:, ::-1].copy()
    ends[size < longer, :-1] = ends[size < longer, 1:]  # the padding stands first there
    ends[size < longer, -1] = 0
    low, high = _cuts(longer)
    found = []
    tiles = _tiles(group)
    widest = np.maximum(tiles[:, 1] - tiles[:, 0], tiles[:, 3] - tiles[:, 2])
    width = 2
    while width // 2 < TILE:
        chosen = tiles[(widest <= width) & (widest > (width // 2 if width > 2 else 0))]
        step = max(1, CELLS // width**2)
        for part in (chosen[k : k + step] for k in range(0, len(chosen), step)):
            rows = [part[:, c, None] + np.arange(width) for c in (0, 2)]
            real = [r < part[:, c, None] for r, c in zip(rows, (1, 3))]
            i, j = (np.where(ok, r, 0) for r, ok in zip(rows, real))
            begin = _common(begins[i], begins[j])
            near = begin + _common(ends[i], ends[j]) >= longer - 1
            near &= real[0][:, :, None] & real[1][:, None, :] & (i[:, :, None] < j[:, None, :])
            near &= np.maximum(size[i][:, :, None], size[j][:, None, :]) == longer
            near &= np.where(begin >= high, 0, np.where(begin < low, 1, 2)) == kind[i][:, :, None]
            tile, a, b = np.nonzero(near)
            found.append((i[tile, a], j[tile, b]))
        width *= 2
    return tuple(np.concatenate([f[side] for f in found]) if found else np.zeros(0, np.int64) for side in (0, 1))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, group in whole_groups(batches, ["longer", "kind", "bucket", "low", "high"]):
        longer = table.column("longer").to_numpy()
        n, rank = table.column("n").to_numpy(), pc.rank(table.column("word").combine_chunks(), tiebreaker="dense").to_numpy()
        kind, part, parts, low, high = (table.column(c).to_numpy() for c in ("kind", "part", "parts", "low", "high"))
        lefts, rights = [], []
        for a in np.flatnonzero(np.concatenate(([True], longer[1:] != longer[:-1]))):
            b = int(np.searchsorted(longer[a:], longer[a], "right")) + a
            words = table.column("word").slice(a, b - a).to_pylist()
            if max(map(len, words)) == longer[a]:  # else all are shorter and meet elsewhere
                left, right = near_pairs(words, kind[a:b], group[a:b])
                lefts.append(left + a)
                rights.append(right + a)
        if not lefts:
            continue
        left, right = np.concatenate(lefts), np.concatenate(rights)
        # Rows of the same part meet with every other part, and count with the next one.
        other = np.where(low[left] == part[left], high[left], low[left])
        once = (parts[left] == 1) | (part[left] != part[right]) | (other == (part[left] + 1) % parts[left])
        left, right = left[once], right[once]
        word, near = np.concatenate((left, right)), np.concatenate((right, left))
        order = np.lexsort((rank[near], -n[near], word))
        word, near = word[order], near[order]
        first = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1]))[: len(word)])
        yield pa.RecordBatch.from_arrays(
            [table.column("word").take(pa.array(word[first])).combine_chunks(),
             pa.array(np.diff(np.concatenate((first, [len(word)])))), pa.array(n[near[first]]),
             table.column("word").take(pa.array(near[first])).combine_chunks()],
            ["word", "n_near", "near_n", "near"])


def spelling_variants(texts: DataFrame, min_length: int = 7, min_count: int = 2, times: int = 10,
                      text_col: str = "text") -> DataFrame:
    """Group the words of all texts by the usual spelling they deviate from.

    Words are runs of Latin letters of at least ``min_length`` code points, with A-Z lower-cased, that occur
    ``min_count`` times or more.  A word's ``form`` is the most frequent word near it (of equally frequent
    ones the first in code-point order), if that occurs at least ``times`` as often.

    Returns ``word``, ``form`` or null, ``root`` (where following the forms ends; the word itself without
    one), its occurrences ``n``, the number ``n_near`` of near words, and the ``form_n`` of the form.  Null
    and empty texts have no words, repeated rows count each time, and other columns are ignored.
    """
    scratch = Scratch(texts.sparkSession, "spelling")
    words = scratch.keep(count_words(texts, min_length, text_col).filter(F.col("n") >= min_count))
    members = deal_groups(bucketed(words), ["longer", "kind", "bucket"], "word", GROUP_ROWS)
    met = members.select("word", "n", "longer", "kind", "bucket", "part", "parts", "low", "high").mapInArrow(
        _compare, "word string, n_near long, near_n long, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = met.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    enough = -F.col("best.less") >= times * F.col("n")
    formed = scratch.keep(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(enough, F.col("best.near")).alias("form"),
        F.when(enough, -F.col("best.less")).alias("form_n")))
    roots = scratch.keep(formed.filter("form is not null").select("word", F.col("form").alias("root"), F.lit(True).alias("moved")))
    while roots.filter("moved").limit(1).count():
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = scratch.keep(roots.join(onward, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        scratch.drop(roots)
        roots = longer
    return formed.join(roots.drop("moved"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
