"""Near words and spelling groups against comparing all words with each other."""

import random
import re
from collections import Counter

from holdfast.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain(texts, length, least, times):
    seen = Counter()
    for text in texts:
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        seen.update(w for w in re.findall("[a-zÀ-ÿ]+", lower) if len(w) >= length)
    seen = {w: n for w, n in seen.items() if n >= least}
    near = {w: [v for v in seen if one_edit(w, v)] for w in seen}
    form = {w: min(near[w], key=lambda v: (-seen[v], v), default=None) for w in seen}
    form = {w: v if v and seen[v] >= times * seen[w] else None for w, v in form.items()}

    def root(w):
        return w if form[w] is None else root(form[w])

    return {(w, form[w], root(w), n, len(near[w]), seen.get(form[w])) for w, n in seen.items()}


def made_up_texts():
    rnd = random.Random(8)
    texts = [None, "", "123 -", "Ünterwegs ÜNTERWEGS ünterwegs", "x" * 3000 + " " + "x" * 2999, "x" * 3000 + "y " + "x" * 2999]
    texts += ["bcdefghijk"] * 300 + ["bcdefghij"] * 30 + ["bcdefghi"] * 3 + ["cdefghi"] * 2  # one leads to the next
    for _ in range(40):
        stem = "".join(rnd.choice("abÀÿ") for _ in range(rnd.randint(6, 11)))
        texts += [stem] * rnd.choice([2, 30, 30, 400])
        for _ in range(40):
            at, letter = rnd.randrange(len(stem)), rnd.choice(["", "a", "B", "ÿ"])
            texts += [stem[:at] + letter + stem[at + rnd.randint(0, 1) :]] * rnd.randint(1, 6)
    rnd.shuffle(texts)
    return [t if t is None or i % 3 else f"{t}-{t}" for i, t in enumerate(texts)]


def test_equals_comparing_all_words(spark, monkeypatch):
    texts = made_up_texts()
    docs = spark.createDataFrame([(t, 1, "w") for t in texts], "text string, n int, word string").repartition(3)
    expected = plain(texts, 7, 2, 10)
    assert sum(f is not None for _, f, *_ in expected) > 100 and any(f and f != r for _, f, r, *_ in expected)
    got = {tuple(r) for r in spelling.spelling_variants(docs).collect()}
    assert got == expected
    monkeypatch.setattr(spelling, "GROUP_ROWS", 8)  # most buckets are now split over tasks
    got = [tuple(r) for r in spelling.spelling_variants(docs).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_short_words(spark):
    texts = ["a"] * 30 + ["ab"] * 2 + ["b"] * 2 + ["abc"] * 300
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {tuple(r) for r in spelling.spelling_variants(docs, min_length=1).collect()} == plain(texts, 1, 2, 10)


def test_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
