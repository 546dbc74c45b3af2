"""Benchmark questions in texts, as they stand and with changed values."""

import random

import pytest

from holdfast.llm import decontamination

QUESTION = "A baker named Anna sells 12 loaves of bread each day, and Anna earns 3 dollars for every loaf. How much money does she have after 7 days of work?"


def filler(n, seed=1):
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choice("abcdefgh") for _ in range(rnd.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def found(spark):
    other = QUESTION.replace("Anna", "Boris").replace("12", "1,500").replace("3 dollars", "2.5 euros").replace("7 days", "4 weeks")
    mixed = QUESTION.replace("and Anna", "and Clara").replace("Anna sells 12", "Dora sells 15").replace("3 dollars", "9 dollars").replace("7 days", "8 days")
    short = "The quick red fox runs over nine green hills"
    texts = [filler(50) + " " + QUESTION + " " + filler(60, 2), other + "\n" + filler(30, 3), mixed, filler(400, 4), None, "",
             filler(20, 5) + " of bread each day and she earns a living " + filler(20, 6), "before " + short.upper().lower() + " after",
             "Anna Boris Clara Dora Emil Fritz Georg Hans Ines Jan Karl Lena " * 5]
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)] + [(0, texts[0], "k"), (None, QUESTION, "k")],
                                 "doc_id long, text string, item string")
    items = spark.createDataFrame([(10, QUESTION, "k"), (11, short, "k"), (12, None, "k"), (None, QUESTION, "k"), (13, "too short", "k"),
                                   (14, "Max Moritz Peter Paul Mary Jane John Lisa Tom Tim Kim", "k"), (10, QUESTION, "k")],
                                  "item_id long, text string, doc string")
    return {(r.doc_id, r.item_id): r for r in decontamination.find_leaks(docs, items).collect()}


def test_copies_and_changed_copies(found):
    assert (0, 10) in found and not found[0, 10].changed and found[0, 10].share > 0.9
    assert (1, 10) in found and found[1, 10].changed
    assert (7, 11) in found


def test_nothing_else(found):
    assert set(found) - {(0, 10), (1, 10), (7, 11)} == set()


def test_many_questions_are_exchanged_instead_of_sent(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "SENT_WINDOWS", 0)
    docs = spark.createDataFrame([(1, "so " + QUESTION), (2, filler(90))], "doc_id long, text string")
    items = spark.createDataFrame([(5, QUESTION)], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, items).collect()] == [(1, 5)]
    assert decontamination.find_leaks(docs.limit(0), items.limit(0)).count() == 0


def test_letter_case_does_not_hide_a_question(spark):
    texts = [QUESTION.upper(), QUESTION.title(), QUESTION.lower(), "SO " + QUESTION.upper().replace("12", "15"), filler(40).upper()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(5, QUESTION), (6, "Who Wrote The Long Song About Anna And Boris In Spring")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.share, r.changed) for r in decontamination.find_leaks(docs, items).collect()}
    assert found == {(0, 5): (1, False), (1, 5): (1, False), (2, 5): (1, False), (3, 5): (1, True)}
    song = spark.createDataFrame([(1, "who wrote the long song about Anna and Boris in spring")], "doc_id long, text string")
    assert [r.item_id for r in decontamination.find_leaks(song, items).collect()] == [6]


def test_unchanged_words_count_beside_values_that_disagree(spark):
    texts = [QUESTION.replace("and Anna", "and Clara"), QUESTION.replace("and Anna", "and Clara").replace("Anna sells", "Dora sells")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(5, QUESTION)], "item_id long, text string")
    assert {(r.doc_id, r.changed) for r in decontamination.find_leaks(docs, items).collect()} == {(0, True), (1, True)}
