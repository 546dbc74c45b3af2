"""SimHash groups, vector links and components against brute force."""

import random

import numpy as np
import xxhash

from holdfast.llm import groups, simhash, vectors
from holdfast.llm.scratch import Scratch


def roots(nodes, linked):
    """The least node reachable from each."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components(spark):
    rnd = random.Random(2)
    edges = [(i, i + 1) for i in range(40)] + [(rnd.randint(100, 400), rnd.randint(100, 400)) for _ in range(220)]
    edges += [(1000, n) for n in range(1001, 1300)] + [(5, 5), (-3, 900)]
    out = groups.components(spark.createDataFrame(edges, "a long, b long"), Scratch(spark, "test"))
    nodes = {n for a, b in edges if a != b for n in (a, b)}
    expected = roots(nodes, edges)
    assert {r.node: r.root for r in out.collect()} == {n: r for n, r in expected.items() if n != r} or {
        **{r.node: r.root for r in out.collect()}} == expected


def plain_fingerprint(text):
    words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def made_up_texts():
    rnd = random.Random(4)
    word = lambda: "".join(rnd.choice("abcdeÉ") for _ in range(rnd.randint(1, 7)))
    rows, doc = [], 0
    for _ in range(60):
        words = [word() for _ in range(rnd.randint(1, 300))]
        for _ in range(rnd.choice([1, 1, 2, 8])):
            copy = list(words)
            for _ in range(rnd.randint(0, 2)):
                copy[rnd.randrange(len(copy))] = word()
            rows.append((doc := doc + rnd.randint(1, 3), " \t".join(copy)))
    rnd.shuffle(rows)
    return rows + [(5000, None), (5001, ""), (5002, " \n"), (None, rows[0][1]), rows[1]]


def check_simhash(spark):
    rows = made_up_texts()
    prints = {plain_fingerprint(t) for _, t in rows}
    linked = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 4]
    assert linked
    root = roots(prints, linked)
    least = {}
    for doc, text in rows:
        if doc is not None:
            r = root[plain_fingerprint(text)]
            least[r] = min(least.get(r, doc), doc)
    expected = sorted([(d, f"{plain_fingerprint(t):016x}", least[root[plain_fingerprint(t)]]) for d, t in rows], key=str)
    df = spark.createDataFrame([(*r, "k") for r in rows], "doc_id long, text string, bits string")
    assert sorted((tuple(r) for r in simhash.near_duplicates(df).collect()), key=str) == expected


def test_simhash(spark):
    check_simhash(spark)


def test_simhash_with_split_groups(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP_ROWS", 3)
    monkeypatch.setattr(simhash, "block_masks", lambda distance, count: [0])
    check_simhash(spark)


def test_blocks_always_share_a_bucket():
    rnd = random.Random(6)
    for count in (1, 10**4, 10**7, 10**10):
        masks = simhash.block_masks(4, count)
        for _ in range(300):
            a = rnd.getrandbits(64)
            b = a
            for bit in rnd.sample(range(64), 4):
                b ^= 1 << bit
            assert any(a & m == b & m for m in masks)


def check_vectors(spark):
    rnd = np.random.default_rng(8)
    rows = []
    for _ in range(150):
        centre = rnd.standard_normal(32)
        for _ in range(rnd.choice([1, 1, 2, 12])):
            rows.append((centre + rnd.standard_normal(32) * 0.12).tolist())
    rows += [rows[0], [3 * x for x in rows[0]], [0.0] * 32, None, [], [1.0] * 31 + [float("nan")], [1.0] * 31 + [None], [1.0, 2.0], [2.0, 4.0]]
    ids = rnd.permutation(len(rows)).tolist()
    usable = [i for i, v in enumerate(rows) if v and None not in v and all(np.isfinite(v)) and any(v)]
    linked = [(i, j) for i in usable for j in usable if i < j and len(rows[i]) == len(rows[j])
              and np.dot(rows[i], rows[j]) / np.linalg.norm(rows[i]) / np.linalg.norm(rows[j]) >= 0.95]
    root = roots(ids, [(ids[i], ids[j]) for i, j in linked])
    count = dict.fromkeys(ids, 0)
    for i, j in linked:
        count[ids[i]] += 1
        count[ids[j]] += 1
    df = spark.createDataFrame(list(zip(ids, rows, ids)), "vec_id long, embedding array<double>, node long")
    out = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vectors.near_duplicates(df, recall=0.99999).collect()}
    assert out == {i: (count[i], root[i], root[i] == i) for i in ids}


def test_vectors(spark):
    check_vectors(spark)


def test_vectors_with_split_groups(spark, monkeypatch):
    monkeypatch.setattr(vectors, "GROUP_ROWS", 5)
    check_vectors(spark)


def test_estimates_are_unbiased_and_bounded():
    rnd = np.random.default_rng(1)
    a = rnd.standard_normal((4000, 64))
    b = a + rnd.standard_normal((4000, 64)) * 0.3
    a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (a, b))
    _, codes, factors = vectors.encode(a, vectors.rotation(64))
    estimates = np.einsum("ij,ij->i", codes, b @ vectors.rotation(64).T) / factors
    cosines = np.einsum("ij,ij->i", a, b)
    assert abs((estimates - cosines).mean()) < 0.003
    close = cosines >= 0.95
    assert close.sum() > 1000 and vectors.may_reach(0.95, estimates, factors, 64)[close].all()


def test_empty_tables(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert vectors.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
