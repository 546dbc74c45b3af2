"""Phrases and their scores against plain counting."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa

from holdfast.llm import collocations as C


def pieces_of(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [[w for w in re.split("[ \t]", piece) if w] for piece in re.split("[.,;:!?\n\v\f\r]", lower)]


def plain(rows, least, percent, best):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for words in pieces_of(text):
            for k in (1, 2, 3):
                counts["und" if lang is None else lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = set()
    for lang, f in counts.items():
        total = sum(v for g, v in f.items() if len(g) == 1)
        longer = {}
        for g, v in f.items():
            if len(g) == 3 and v >= least:
                for part in (g[:2], g[1:]):
                    longer[part] = max(longer.get(part, 0), v)
        found = []
        for g, a in f.items():
            if len(g) > 1 and a >= least and 100 * longer.get(g, -1) < percent * a:
                score, k = min((10**6 * a * a // (f[g[:k]] * f[g[k:]]), k) for k in range(1, len(g)))
                found.append((-score, -a, " ".join(g).encode(), f[g[:k]], f[g[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:best], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, total, -score))
    return out


def made_up_rows():
    rnd = random.Random(5)
    words = ["a", "B", "é", "ab", "İx", "c", "zz", "\x1fq"]
    wording = "one Two three four five six seven"
    rows = [(None, None), ("en", ""), ("en", " \t ."), ("", "a b"), ("x\ny z", "a b a b a b"), ("en", "last"), ("en", "first one")]
    for _ in range(400):
        text = "".join(rnd.choice(words) + rnd.choice([" ", " ", " ", "  ", "\t", ". ", "\n"]) for _ in range(rnd.randint(0, 12)))
        if rnd.random() < 0.3:
            text += rnd.choice(["", ", "]) + wording + rnd.choice(["", " " + rnd.choice(words), "!"])
        rows.append((rnd.choice(["en", "en", "fr", None, "x\ny"]), text))
    return rows


def test_equals_plain_counting(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(l, t, 1, "n") for l, t in rows], "lang string, text string, n int, next string")
    for least, best in ((3, 2000), (10, 7)):
        got = C.collocations(docs.repartition(5), least, 50, best).collect()
        assert {tuple(r) for r in got} == plain(rows, least, 50, best) and len(got) > 7


def test_counts_beyond_64_bits(spark):
    row = spark.range(1).select(C._score(*[C.F.lit(x).cast("long") for x in (3 * 10**11, 4 * 10**11, 9 * 10**11)]))
    assert row.first()[0] == 10**6 * 9 * 10**22 // (36 * 10**22)


def test_fixed_wording_is_one_path(spark):
    scratch = C.Scratch(spark, "test")
    docs = spark.createDataFrame([("en", "x a b c d e f y"), ("en", "z a b c d e f w")] * 2, "lang string, text string")
    graph = C.word_graph(docs, 4, scratch)
    nodes = {r.node: r.n for r in graph.filter("next is null").collect()}
    edges = [(r.lang, r.node, r.next, r.n, nodes[r.node], f"{r.node.split()[-1]} {r.next}") for r in graph.filter("next != ''").collect()]
    edges = spark.createDataFrame(
        [(*e, nodes[e[5]]) for e in edges],
        "lang string, node string, next string, n long, node_n long, end string, end_n long")
    (path,) = C.fixed_wordings(edges, scratch).collect()
    assert (path.lang, path.node, path.then, path.n) == ("en", "a b", ["c", "d", "e", "f"], 4)


def test_empty_table(spark):
    assert C.collocations(spark.createDataFrame([], "doc_id long, lang string, text string")).count() == 0


def test_edges_of_texts():
    batch = C.packed_edges(pa.array(["A b c", "d", "", "e. f\tg", "a B  c"]), pa.array(["en", None, "en", "fr", "en"]), 3)
    got = {(r["lang"], e, r["n"]) for r in batch.to_pylist() for e in r["edges"].split("\n")}
    assert got == {("en", "a b c", 2), ("en", "b c", 2), ("en", "c", 2), ("und", "d", 1), ("fr", "e", 1), ("fr", "f g", 1), ("fr", "g", 1)}
    assert C.packed_edges(pa.array([" "]), pa.array(["en"]), 3).num_rows == 0
