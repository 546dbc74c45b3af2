"""Target shares against a plain calculation; balance and limits of the sample."""

import random
from collections import defaultdict
from fractions import Fraction

import numpy as np

from holdfast.llm import mixing
from holdfast.llm.scratch import Scratch


def plain_targets(sizes, weights, most):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, full = sum(sizes.values()), set()
    while True:
        rest = [s for s in names if s not in full]
        left = total - sum(most * sizes[s] for s in full)
        target = {s: Fraction(left * weight[s], sum(weight[r] for r in rest)) for s in rest}
        over = {s for s in rest if target[s] > most * sizes[s]}
        if not over:
            return {s: float(target.get(s, most * sizes[s])) for s in names}
        full |= over


def check(got, rows):
    sizes = defaultdict(int)
    for _, source, text in rows:
        sizes[source] += len((text or "").split())
    targets = plain_targets(sizes, (5, 2, 1), 3)
    source_of = {i: s for i, s, _ in rows}
    taken = defaultdict(int)
    for r in got:
        s = source_of[r.doc_id]
        assert r.source_size == sizes[s] and abs(r.target - targets[s]) < 1e-6 * max(1, targets[s])
        assert r.taken == r.size * r.copies and 0 <= r.copies <= 3
        taken[s] += r.taken
    return taken, targets


def test_mix_meets_targets(spark):
    rnd = random.Random(3)
    names = [None, "", "big", "bigger", "é", "z", "z\x00", "smallest", "😀"]
    rows = [(i, rnd.choice([*names, "big", "big", "big", "big", "big"]), " \t".join(["w"] * int(rnd.paretovariate(0.9)) * 2)[:20000])
            for i in range(6000)]
    rows += [(7000, "blank", None), (7001, "blank", ""), (7002, "one", "a b c"), (-1, "z", None)]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, source string, text string, size int, place int")
    got = mixing.mix_sources(docs.repartition(7)).collect()
    assert len(got) == len(rows)
    taken, targets = check(got, rows)
    for s in names:
        assert abs(taken[s] - targets[s]) <= 3, (s, taken[s], targets[s])
    again = mixing.mix_sources(docs.repartition(2)).collect()
    assert sorted(got) == sorted(again)


def test_sample_keeps_words_documents_and_chances():
    rnd = np.random.default_rng(1)
    sizes = np.sort(np.minimum(rnd.pareto(1.2, 300) * 9 + 1, 400).astype(np.int64))[::-1]
    count, chance = [], np.zeros(300)
    for _ in range(400):
        taken = mixing.balanced_sample(sizes, 0.3, rnd.random(300))
        assert abs(sizes[taken].sum() - 0.3 * sizes.sum()) < 10
        count.append(taken.sum())
        chance += taken / 400
    assert abs(np.mean(count) - 90) < 2 and np.std(count) < 4  # independent draws: 7.9
    assert abs(chance - 0.3).max() < 0.15


def test_equal_limits_and_empty_table(spark):
    scratch = Scratch(spark, "test")
    sizes = spark.createDataFrame([("a", 5), ("b", 5), ("c", 0)], "source string, size long")
    assert {r.source: r.target for r in mixing.source_targets(sizes, [1], 1, scratch).collect()} == {"a": 5, "b": 5, "c": 0}
    assert mixing.mix_sources(spark.createDataFrame([], "doc_id long, source string, text string")).count() == 0
