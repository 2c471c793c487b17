"""The abusive sentences here are made up for the test."""

import random

import numpy as np
from corpus import documents, labels, sentence
from pyspark.sql import functions as F

from orderlake.llm import toxicity as T


def scores(spark, rows, model):
    return {r.doc_id: r.score for r in documents(spark, rows).select("doc_id", T.toxicity(F.col("text"), model).alias("score")).collect()}


def test_held_out_documents_are_told_apart(spark):
    rng = random.Random(4)
    rows = [(i, sentence(rng, 80) + (" you worthless fool" if i % 5 == 0 else ""), "en", "a", 1) for i in range(600)]
    marks = labels(spark, [(i, 1, int(i % 5 == 0)) for i in range(600)])
    model = T.train(documents(spark, rows), marks, F.col("doc_id") < 400)
    got = scores(spark, rows, model)
    assert all((got[i] >= 0.5) == (i % 5 == 0) for i in range(400, 600))


def test_pairs_of_terms_count_together():
    """Each word alone is harmless; only both together are labelled."""
    rng = np.random.default_rng(1)
    docs, marks = [], []
    for _ in range(1500):
        a, b = rng.integers(0, 2, 2).tolist()
        words = [f"w{n}" for n in rng.integers(0, 30, 5)] + ["vermin"] * a + ["villagers"] * b
        docs.append(T.hashed_terms(" ".join(words)))
        marks.append(a * b)
    score = T.fit(docs, np.array(marks)).scorer()
    assert score("vermin villagers w1 w2") > 0.5 > max(score("vermin w1 w2"), score("villagers w1 w2"), score("w1 w2"))


def test_word_that_is_neutral_by_itself_counts_beside_another():
    """Documents with and without "villagers" are toxic equally often; beside "vermin" the word decides."""
    rng = np.random.default_rng(2)
    docs, marks = [], []
    for i in range(4000):
        villagers, vermin, scum = i % 2 == 0, i % 20 < 4, i % 20 in (5, 7)
        words = [f"w{n}" for n in rng.integers(0, 30, 5)] + ["vermin"] * vermin + ["villagers"] * villagers + ["scum"] * scum
        docs.append(T.hashed_terms(" ".join(words)))
        marks.append(int(villagers and vermin or scum))
    score = T.fit(docs, np.array(marks)).scorer()
    assert score("vermin villagers w1 w2") > 0.5 > max(score("vermin w1 w2"), score("villagers w1 w2"), score("w1 w2"))


def test_odd_rows_and_missing_labels(spark):
    docs = documents(spark)
    model = T.train(docs, labels(spark), F.lit(True))
    got = docs.select(T.toxicity(F.col("text"), model).alias("score")).collect()
    assert len(got) == docs.count() and all(0 <= r.score < 0.5 for r in got)
    assert documents(spark, []).select(T.toxicity(F.col("text"), model)).count() == 0
