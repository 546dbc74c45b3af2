"""Toxicity scores from weak supervision.

Many cheap voters look at a text: word lists drawn from labelled texts, and
patterns of writing.  A generative label model estimates how accurate the
voters are and how they depend on each other, and turns their votes into
probable labels.  A linear classifier over words and word beginnings learns
these, so it also knows words that no list has.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.scratch import Scratch

#: Word beginnings that count as features beside whole words.
STEMS = (4, 5)
WORD_LISTS = 12
#: Standard errors that the log odds of a feature must differ by to count as more than chance.
SUREST_CHANCE = 3.0
WORD = re.compile(r"[^\W\d_]+")


def features(text: str | None) -> set[str]:
    """The distinct words of a text and, marked with a star, the beginnings of longer ones."""
    words = set(WORD.findall((text or "").lower()))
    return words.union(*({w[:n] + "*" for w in words if len(w) > n} for n in STEMS))


def patterns(text: str | None) -> list[bool]:
    """Votes that need no words: shouting, exclamation, asterisked words, direct address with an exclamation."""
    text = text or ""
    capitals = sum(map(str.isupper, text))
    return [capitals > 20 and capitals > 0.5 * sum(map(str.isalpha, text)), "!!" in text,
            re.search(r"\b\w\*{2,}\w*", text) is not None, re.search(r"\byou\b[^.?!]{0,40}!", text, re.I) is not None]


def probable_labels(votes: np.ndarray, start: np.ndarray, rounds: int = 30) -> np.ndarray:
    """The chance that each text is toxic, by a generative model of its votes.

    Each class has a mean vote per voter (its accuracy), and both share one
    covariance (the correlations), so voters that repeat each other count
    about once.  Expectation maximisation starts from the chances ``start``.
    """
    chance = start.astype(float)
    for _ in range(rounds):
        share = np.clip(chance.mean(), 1e-3, 1 - 1e-3)
        means = [(w @ votes + 0.5 * votes.mean(0)) / (w.sum() + 0.5) for w in (1 - chance, chance)]
        spread = sum((w[:, None] * (votes - m)).T @ (votes - m) for w, m in zip((1 - chance, chance), means)) / len(votes)
        spread += np.eye(votes.shape[1]) * 0.02
        weights = np.linalg.solve(spread, means[1] - means[0])
        odds = (votes - (means[0] + means[1]) / 2) @ weights + math.log(share / (1 - share))
        new = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(new - chance).max() < 1e-4:
            break
        chance = new
    return chance


def fit_linear(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, rounds: int = 20) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by Newton's method."""
    x = np.column_stack([x, np.ones(len(x), np.float32)])
    weights = np.zeros(x.shape[1])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-9
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = (chance - y) @ x / len(y) + ridge * weights
        bend = (x * (chance * (1 - chance) / len(y)).astype(np.float32)[:, None]).T @ x
        step = np.linalg.solve(bend + np.diag(ridge), slope)
        weights -= step * min(1.0, 5 / np.abs(step).max())
        if np.abs(step).max() < 1e-3:
            break
    return weights[:-1], float(weights[-1])


@dataclass
class ToxicityModel:
    """Weights of words and word beginnings."""

    weights: dict[str, float] = field(default_factory=dict)
    bias: float = -6.0

    def score(self, text: str | None) -> float:
        known = self.weights
        total = self.bias + sum(known[f] for f in features(text) if f in known)
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, total))))


def train(labelled: DataFrame, max_rows: int = 8000, max_features: int = 1000, text_col: str = "text",
          label_col: str = "toxic") -> ToxicityModel:
    """Fit a model to labelled texts, a random sample of about ``max_rows`` of them at most.

    ``max_features`` bounds the words and word beginnings it knows.  Rows with
    a null label are left out; without texts of both labels, the model
    calls nothing toxic.
    """
    scratch = Scratch(labelled.sparkSession, "toxicity")
    known = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label")).dropna(subset=["label"])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = part.column(0).to_pylist()
                yield pa.RecordBatch.from_arrays(
                    [part.column(1), pa.array([sorted(features(t)) for t in texts], pa.list_(pa.string())),
                     pa.array([patterns(t) for t in texts], pa.list_(pa.bool_()))], ["label", "features", "patterns"])

    sample = scratch.keep(known.mapInArrow(describe, "label int, features array<string>, patterns array<boolean>"))
    sizes = {r.label: r.n for r in sample.groupBy((F.col("label") > 0).cast("int").alias("label")).agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return ToxicityModel()
    positive, negative = sizes[1], sizes[0]
    toxic, clean = F.sum((F.col("label") > 0).cast("int")), F.sum((F.col("label") <= 0).cast("int"))
    odds = F.log((toxic + 0.5) / (positive + 1)) - F.log((clean + 0.5) / (negative + 1))
    # How surely a feature tells the classes apart: its log odds ratio in standard errors.
    told = (
        sample.select("label", F.explode("features").alias("feature")).groupBy("feature")
        .agg(toxic.alias("toxic"), clean.alias("clean"), odds.alias("odds")).filter("toxic + clean >= 3")
        .withColumn("surety", F.col("odds") / F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5)))
        .filter(F.abs("surety") >= SUREST_CHANCE).orderBy(F.abs("surety").desc(), "feature").limit(max_features).collect()
    )
    names = {r.feature: k for k, r in enumerate(told)}
    lists = [r.feature for r in told if r.odds > 1.5 and r.surety > 3]
    kept = F.array(*[F.lit(n) for n in names]) if names else F.array().cast("array<string>")
    few = sample.sample(min(1.0, max_rows / (positive + negative)), 23)
    rows = few.select("label", "patterns", F.array_intersect("features", kept).alias("features")).collect()
    if len({r.label > 0 for r in rows}) < 2 or not names:
        return ToxicityModel()
    x = np.zeros((len(rows), len(names)), np.float32)
    for i, r in enumerate(rows):
        x[i, [names[f] for f in r.features]] = 1
    label = np.array([r.label > 0 for r in rows], float)
    words = [x[:, [names[f] for f in lists[k::WORD_LISTS]]].max(1, initial=0) for k in range(WORD_LISTS)]
    votes = np.column_stack([*words, np.array([r.patterns for r in rows], float), label])
    weights, bias = fit_linear(x, probable_labels(votes, label))
    return ToxicityModel({f: float(w) for f, w in zip(names, weights) if abs(w) > 1e-3}, bias)


def training_rows(docs: DataFrame, labels: DataFrame, max_rows: int = 8000, held_out: Column | None = None) -> DataFrame:
    """Texts with their ``toxic`` label, a random sample of about ``max_rows`` at most.

    ``held_out`` is a condition on ``doc_id`` for labels that must not be used.
    """
    usable = labels.select("doc_id", "toxic").dropna()
    if held_out is not None:
        usable = usable.filter(~held_out)
    chosen = usable.sample(min(1.0, max_rows / max(usable.count(), 1)), 29)
    # About max_rows rows of two numbers each, whatever the size of the tables.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Score every whole text.

    Returns one row per input row: the id column, ``score`` (0 to 1, higher
    for likelier toxic) and ``predicted`` (1 from ``threshold`` on, else 0).
    Null and empty texts get the score of a text without known words.
    Repeated rows and null ids stay; other columns are not read.
    """
    source = docs.select(id_col, text_col)
    kind = source.schema[0].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.fromiter((model.score(x.as_py()) for x in batch.column(1)), float, batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))], [id_col, "score", "predicted"])

    return source.mapInArrow(score, f"`{id_col}` {kind}, score double, predicted int")
