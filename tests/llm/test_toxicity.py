"""Toxicity on held-out texts of made-up words."""

import random

import numpy as np

from holdfast.llm import toxicity


def made_up(n, seed):
    rnd = random.Random(seed)
    word = lambda: "".join(rnd.choice("aeioutnsr") for _ in range(rnd.randint(2, 9)))
    rude = ["grumbo", "snarkel", "vexxip", "dwoltz"]
    rows = []
    for _ in range(n):
        toxic = rnd.random() < 0.15
        words = [word() for _ in range(rnd.randint(5, 120))]
        for _ in range(rnd.randint(1, 5) if toxic else 0):
            words.insert(rnd.randrange(len(words)), rnd.choice([*rude, "blorp" + word()]))
        rows.append((" ".join(words), int(toxic)))
    return rows


def test_held_out_texts(spark):
    model = toxicity.train(spark.createDataFrame(made_up(1500, 1) + [(None, 0), ("x", None), ("", 0)], "text string, toxic int"))
    held = made_up(600, 2)
    df = spark.createDataFrame([(i, t, "k") for i, (t, _) in enumerate(held)] + [(None, None, "k")], "doc_id long, text string, score string")
    out = {r.doc_id: r for r in toxicity.score_toxicity(df, model).collect()}
    assert len(out) == 601 and out[None].predicted == 0 and all(0 <= r.score <= 1 for r in out.values())
    right = np.mean([out[i].predicted == y for i, (_, y) in enumerate(held)])
    caught = np.mean([out[i].predicted for i, (_, y) in enumerate(held) if y])
    assert right > 0.97 and caught > 0.95


def test_without_labels_nothing_is_toxic(spark):
    empty = spark.createDataFrame([], "text string, toxic int")
    model = toxicity.train(empty)
    assert model.score("anything") < 0.3
    assert toxicity.score_toxicity(spark.createDataFrame([], "doc_id long, text string"), model).count() == 0


def test_label_model_weighs_correlated_voters_once():
    rnd = np.random.default_rng(3)
    truth = rnd.random(4000) < 0.3
    vote = lambda right: np.where(rnd.random(4000) < right, truth, ~truth).astype(float)
    poor = vote(0.65)
    votes = np.column_stack([vote(0.9), vote(0.85), vote(0.85), poor, poor, poor, poor])
    chance = toxicity.probable_labels(votes, votes[:, :3].mean(1))
    assert ((chance > 0.5) == truth).mean() > ((votes.mean(1) > 0.5) == truth).mean() + 0.05
