"""Encoding against the tiktoken library, and the round trip."""

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from holdfast.llm import byte_bpe


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def texts():
    rnd = random.Random(1)
    some = ["", " ", "a", "Hello world, it's 2024!!", "naïve  Straße\n\n  x\t", "日本語のテキスト", "🙂🙂 👩‍👩‍👧", "\x00\x1c\u2028\u00a0 end ",
            "a" * 3000, " " * 500 + "x", "ab" * 700, "<|endoftext|>", "don'T we'll"]
    return some + ["".join(rnd.choice("aeiou tnsrh  .,é1\n漢😀") for _ in range(rnd.randint(1, 400))) for _ in range(150)]


def test_perfect_hash_is_minimal_and_exact(ranks):
    table = byte_bpe.PerfectHash(ranks)
    assert len(table.keys) == len(ranks) and None not in table.keys
    assert all(table.get(key) == rank for key, rank in ranks.items())
    assert table.get(b"surely no entry of it") is None


def test_ids_and_round_trip(spark, ranks):
    own = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = [(i, t, "x") for i, t in enumerate(texts())] + [(None, None, "x"), (0, "", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    found = byte_bpe.encode_table(df, byte_bpe.Codec(ranks)).collect()
    assert len(found) == len(rows)
    by_id = dict((i, t or "") for i, t, _ in rows)
    for r in found:
        ids = own.encode_ordinary(by_id[r.doc_id])
        assert r.token_ids == ids and r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(by_id[r.doc_id].encode()).hexdigest()


def test_empty_table(spark, ranks):
    assert byte_bpe.encode_table(spark.createDataFrame([], "doc_id long, text string"), byte_bpe.Codec(ranks)).count() == 0
