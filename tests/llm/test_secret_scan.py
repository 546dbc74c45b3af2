"""Secrets against plain regular expressions. All credentials are made up for the test."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from holdfast.llm import secret_scan

BASE = {
    "assign": r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]+",
}


def plainly(text):
    spans = []
    for k, (kind, pattern) in enumerate(BASE.items()):
        for m in re.finditer(pattern, text or ""):
            if len(m[2] if kind == "assign" else m[0]) >= {"assign": 6, "access": 20, "hex": 24}[kind]:
                spans.append((m.start(), k, f"{kind}:{m.start()}:{m.end()}"))
    return [s[2] for s in sorted(spans)]


@pytest.fixture(scope="module")
def table(spark):
    rnd = random.Random(3)
    letters = secret_scan.ALPHABET[:62]
    secrets = [("".join(rnd.choice(letters) for _ in range(30)), True) for _ in range(400)]
    words = "order customer product reply status balance account stream table ledger window report service stock payment".split()
    names = [("_".join(rnd.choice(words) for _ in range(4)), False) for _ in range(400)] + [(None, True), ("x", None)]
    return secret_scan.train(spark.createDataFrame(secrets + names, "token string, secret boolean"))


def test_known_patterns(spark, table):
    rnd = random.Random(9)
    parts = ["password", "Token", "=", ": ", "'", "abc12", "secret", "api_key", "APIKEY", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "é🙂",
             " ", "hunter2hunter2", "\n", ".", "deadbeef", "x"]
    rows = [(i, "".join(rnd.choice(parts) for _ in range(rnd.randint(1, 30)))) for i in range(1500)]
    rows += [(2000, None), (2001, ""), (2002, "ab" * 40 + " ") , (2003, ("token=abcdef12 " * 700)), (None, "token=abcdef"), (2000, None)]
    df = spark.createDataFrame([(*r, "k") for r in rows], "doc_id long, text string, body string")
    out = secret_scan.find_secrets(df, table).collect()
    assert len(out) == len(rows)
    texts = dict(rows)
    for r in out:
        expected = plainly(texts[r.doc_id])
        assert [s for s in r.spans.split(",") if s and not s.startswith("random")] == expected
        assert r.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(s.startswith(k) for s in expected) for k in BASE)


def test_random_strings_and_masks(spark, table):
    key = "Zk3vQ9xT7bW2mLp8RfYc1N"
    text = f"use é {key} for order_status_report_window_12 and password: hunter22"
    df = spark.createDataFrame([(1, text), (2, None), (3, "nothing here")], "doc_id long, text string")
    spans = {r.doc_id: r.spans for r in secret_scan.find_secrets(df, table).collect()}
    start = text.index(key)
    assert spans[1] == f"random:{start}:{start + len(key)},assign:{text.index('password')}:{len(text)}" and spans[3] == ""
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(df, table).collect()}
    assert masked == {1: "use é [secret] for order_status_report_window_12 and [secret]", 2: None, 3: "nothing here"}


def test_running_totals(spark):
    rnd = random.Random(1)
    lists = [[rnd.randint(0, 9) for _ in range(n)] for n in (0, 1, 2, 127, 128, 129, 1000)]
    df = spark.createDataFrame([(x,) for x in lists], "sizes array<int>")
    for r in df.select("sizes", secret_scan.running_totals(F.col("sizes")).alias("before")).collect():
        assert r.before == [sum(r.sizes[:i]) for i in range(len(r.sizes))]


def test_shorter_strings_need_a_higher_ratio(spark, table):
    texts = ["key Zk3vQ9xT7bW2mLp8 here", "the stock_report_12 and window_table2 here", "Zk3vQ9xT7 is short"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.spans for r in secret_scan.find_secrets(df, table).collect()} == {0: "random:4:20", 1: "", 2: ""}
