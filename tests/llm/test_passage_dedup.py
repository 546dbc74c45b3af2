"""Passage removal against a direct count of passages."""

import hashlib
import random

import numpy as np
from pyspark import cloudpickle

from holdfast.llm import passage_dedup

LENGTH = 50


def by_counting(docs):
    first = {}
    for doc, text in docs:
        raw = (text or "").encode()
        for i in range(len(raw) - LENGTH + 1):
            gram = raw[i : i + LENGTH]
            if doc is not None:
                first[gram] = min(first.get(gram, doc), doc)
    out = []
    for doc, text in docs:
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for i in range(len(raw) - LENGTH + 1):
            if doc is not None and first[raw[i : i + LENGTH]] < doc:
                gone[i : i + LENGTH] = [True] * LENGTH
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        rest = bytes(b for b, g in zip(raw, gone) if not g)
        out.append((doc, len(raw), sum(gone), spans, hashlib.sha256(rest).hexdigest()))
    return sorted(out, key=str)


def made_up_documents():
    rnd = random.Random(3)
    word = lambda: "".join(rnd.choice("abcdeé ") for _ in range(rnd.randint(1, 9)))
    passages = ["".join(word() for _ in range(rnd.randint(8, 40))) for _ in range(12)] + ["ab" * 60, "x" * 300]
    docs = []
    for doc in rnd.sample(range(-5, 400), 160):
        parts = ["".join(word() for _ in range(rnd.randint(0, 30)))]
        for _ in range(rnd.randint(0, 4)):
            p = rnd.choice(passages)
            a = rnd.randint(0, len(p) // 3)
            parts += [p[a : len(p) - rnd.randint(0, len(p) // 3)], word()]
        docs.append((doc, "".join(parts)))
    docs += [(900, None), (901, ""), (902, passages[0]), (902, passages[0]), (None, passages[0]), (903, "y" * 49)]
    return docs + [(1000 + i, passages[1] + passages[2]) for i in range(60)]


def result(spark, docs):
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(7)
    out = passage_dedup.remove_repeats(df)
    return sorted((tuple(r)[:5] for r in out.collect()), key=str)


def test_matches_direct_count(spark):
    docs = made_up_documents()
    assert result(spark, docs) == by_counting(docs)


def test_small_memory_bounds_change_nothing(spark, monkeypatch):
    docs = made_up_documents()
    for name, value in {"SLICE_BYTES": 300, "GATHERED_KEYS": 50, "GATHERED_BYTES": 3000, "BUCKET_BYTES": 2000,
                        "ORDERED_WINDOWS": 40}.items():
        monkeypatch.setattr(passage_dedup, name, value)
    cloudpickle.register_pickle_by_value(passage_dedup)  # the tasks need these values too
    try:
        assert result(spark, docs) == by_counting(docs)
    finally:
        cloudpickle.unregister_pickle_by_value(passage_dedup)


def test_empty_table_and_kept_bytes(spark):
    assert result(spark, []) == []
    long = "The passage that stands in both of the two documents here."
    df = spark.createDataFrame([(1, long + " one", "k"), (2, "two " + long, "k")], "doc_id long, text string, kept string")
    rows = {r.doc_id: r.kept for r in passage_dedup.remove_repeats(df).collect()}
    assert rows[1] == (long + " one").encode() and rows[2] == b"two "


def test_longest_previous_factors():
    rnd = random.Random(8)
    for least in (1, 3, 12):
        data = np.array([rnd.choice(b"ab") for _ in range(400)] + [97] * 60, np.uint8)
        starts = np.array(rnd.sample(range(len(data) - 12), 250))
        docs = np.array([rnd.randint(-3, 9) for _ in starts])
        shared = lambda a, b: next((k for k in range(12) if data[a + k] != data[b + k]), 12)
        direct = [max((shared(a, b) for b, other in zip(starts, docs) if other < doc), default=0) for a, doc in zip(starts, docs)]
        found = passage_dedup.previous_factors(data, starts, docs, 12, least)
        assert found.tolist() == [n if n >= least else 0 for n in direct]
