"""Toxicity scores from a factorization machine over hashed terms.

The score adds a weight for each term of a text and a learned strength for each pair of terms,
so two words that are harmless alone can count together.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents used for training, at most about this many, whatever the corpus holds.
MAX_TRAINING_DOCS = 5_000
#: Word beginnings of these lengths are terms too, so unseen forms of a known stem count.
STEMS = (3, 4, 5, 6)
#: A term needs so many training documents, and a share of toxic ones among them that chance
#: would miss by so many standard deviations.
MIN_DOCS = 3
MIN_DEVIATION = 4.0
FACTORS = 8
EPOCHS = 12
#: A missed toxic document counts as much as so many wrongly rejected ones.
TOXIC_WEIGHT = 2.0
_WORD = re.compile(r"[^\W_]+")
_CACHE = 200_000


def _word_terms(word: str) -> tuple[int, ...]:
    parts = [word, *(word[:n] + "*" for n in STEMS if len(word) > n)]
    return tuple(zlib.crc32(p.encode("utf-8", "replace")) for p in parts)


def hashed_terms(text: str | None) -> np.ndarray:
    """Sorted 32-bit hashes of the distinct lower-cased words of a text and of their beginnings."""
    words = set(_WORD.findall((text or "").lower()))
    return np.unique(np.array([t for w in words for t in _word_terms(w)], np.uint32))


@dataclass
class FactorizationMachine:
    """``terms`` are the sorted hashes the model knows; other terms count for nothing."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margin(self, known: np.ndarray) -> float:
        v = self.factors[known]
        total = v.sum(axis=0)
        return float(self.bias + self.weights[known].sum() + 0.5 * (total @ total - (v * v).sum()))

    def score(self, known: np.ndarray) -> float:
        """Probability of the toxic label, from positions in ``terms``."""
        return float(1 / (1 + np.exp(-np.clip(self.margin(known), -30, 30))))

    def scorer(self):
        """A function from texts to scores that remembers which words hold known terms."""
        index = {int(t): i for i, t in enumerate(self.terms)}
        seen: dict[str, tuple[int, ...]] = {}

        def known(word: str) -> tuple[int, ...]:
            found = seen.get(word)
            if found is None:
                if len(seen) >= _CACHE:
                    seen.clear()
                found = seen[word] = tuple(i for t in _word_terms(word) if (i := index.get(t)) is not None)
            return found

        def score(text: str | None) -> float:
            words = set(_WORD.findall((text or "").lower()))
            return self.score(np.array(sorted({i for w in words for i in known(w)}), np.int64))

        return score


def _telling(term_lists: list[np.ndarray], labels: np.ndarray, share: float) -> np.ndarray:
    """Sorted terms whose share of toxic documents is far from ``share``."""
    found, counts = np.unique(np.concatenate([*term_lists, np.zeros(0, np.uint32)]), return_counts=True)
    toxic = np.zeros(len(found))
    for terms in (t for t, label in zip(term_lists, labels) if label == 1):
        toxic[np.searchsorted(found, terms)] += 1
    surprise = np.abs(toxic - counts * share) / np.sqrt(counts * share * (1 - share) + 1e-9)
    return found[(counts >= MIN_DOCS) & (surprise >= MIN_DEVIATION)]


def fit(term_lists: list[np.ndarray], labels: np.ndarray, seed: int = 7) -> FactorizationMachine:
    """Logistic loss, AdaGrad steps, one document at a time in a fixed shuffled order.

    Rare terms and terms that say nothing about the label are left out; most words of a corpus
    are, and their chance weights would drown the rest.  A term that is neutral by itself stays if
    it tells toxic documents from others among those that hold a telling term.  Without documents of both labels the
    model always gives the labelled share of toxic documents.
    """
    share = (float(labels.sum()) + 0.5) / (len(labels) + 1) if len(labels) else 0.0
    bias = float(np.log(max(share, 1e-3) / (1 - min(share, 1 - 1e-3))))
    terms = _telling(term_lists, labels, share)
    beside = np.array([np.isin(held, terms).any() for held in term_lists], bool)
    if beside.any():
        among = [held for held, b in zip(term_lists, beside) if b]
        terms = np.union1d(terms, _telling(among, labels[beside], float(labels[beside].mean())))
    rng = np.random.default_rng(seed)
    model = FactorizationMachine(terms, bias, np.zeros(len(terms)), rng.normal(0, 0.01, (len(terms), FACTORS)))
    if len(set(labels.tolist())) < 2:
        model.factors[:] = 0
        return model
    docs = []
    for held in term_lists:
        at = np.searchsorted(terms, held)
        at, held = at[at < len(terms)], held[at < len(terms)]
        docs.append(at[terms[at] == held])
    w, v = model.weights, model.factors
    seen_w, seen_v, seen_b = np.full(len(terms), 1.0), np.full(v.shape, 1.0), 1.0
    weight = np.where(labels == 1, TOXIC_WEIGHT, 1.0)
    for _ in range(EPOCHS):
        for i in rng.permutation(len(docs)):
            x = docs[i]
            slope = weight[i] * (model.score(x) - labels[i])
            if abs(slope) < 1e-3:
                continue
            total = v[x].sum(axis=0)
            gw = slope + 1e-4 * w[x]
            gv = slope * (total - v[x]) + 1e-3 * v[x]
            seen_w[x] += gw * gw
            seen_v[x] += gv * gv
            seen_b += slope * slope
            w[x] -= 0.3 * gw / np.sqrt(seen_w[x])
            v[x] -= 0.02 * gv / np.sqrt(seen_v[x])
            model.bias -= 0.3 * slope / np.sqrt(seen_b)
    return model


def train(docs: DataFrame, labels: DataFrame, learn: Column, max_docs: int = MAX_TRAINING_DOCS) -> FactorizationMachine:
    """Fit on the labelled documents for which ``learn``, a condition on ``doc_id``, holds.

    If there are more than ``max_docs``, those with the smallest hashed ids are used.  This
    bounds what reaches the driver.  An id labelled twice counts as toxic if either label says so.
    """
    known = labels.filter(learn & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)

    @F.pandas_udf("binary")
    def terms(texts: pd.Series) -> pd.Series:
        return pd.Series([hashed_terms(t).tobytes() for t in texts])

    named = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = named.select("doc_id", "label", terms("text").alias("terms")).dropDuplicates(["doc_id"]).toArrow()
    rows = rows.sort_by("doc_id")
    term_lists = [np.frombuffer(t, np.uint32) for t in rows["terms"].to_pylist()]
    return fit(term_lists, rows["label"].to_numpy().astype(np.int64))


def toxicity(text: Column, model: FactorizationMachine) -> Column:
    """Score from 0 to 1; a null text scores like an empty one."""
    held: dict = {}

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if not held:
            held["score"] = model.scorer()
        return pd.Series([held["score"](t) for t in texts], dtype="float64")

    return score(text)
