"""Exact top-k search by inner product.

Vectors are cut into slices of falling length, so the best scores turn up early.  The longest
slice is searched first, and every query takes its k-th best score on to the next slices.  A
slice is skipped for a query once that score lies above what its longest vector could reach.
Inside a slice the first coordinates of a rotated space, which hold most of the length, give a
partial sum; the rest adds at most the product of the remaining lengths (Cauchy-Schwarz).
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.sources.tables import shared_dir

#: Vectors in a slice on average, queries that meet a slice in one task, and rows scored at a time.
SLICE = 1 << 14
QUERIES = 1 << 14
STEP = 1 << 10
#: Each search covers this many times as many slices as the one before it.
GROWTH = 8
#: Vectors, those with the smallest hashes, from which the rotation is found.  Any rotation is exact.
ROTATION_SAMPLE = 4096
HEAD_SHARE = 0.25
#: Share of the greatest possible score by which bounds are raised, so that rounding never hides a vector.
SLACK = 1e-6
#: Stands for "no score yet".
NONE = -(2**63 - 1)


def integer_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id, uid, v`` with ``v = floor(scale * x)``.

    Rows whose vector is null or holds a null or non-finite component are left out.  ``uid``
    tells repeated rows apart; it is fixed by writing the table to the shared folder.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    kept = rows.filter(F.col("embedding").isNotNull() & F.forall("embedding", finite))
    v = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    shared_dir(rows.sparkSession)
    return kept.select("vec_id", F.monotonically_increasing_id().alias("uid"), v.alias("v")).checkpoint()


def _matrix(vectors: pd.Series | list, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    return out


def rotation(vectors: DataFrame, width: int, sample: int = ROTATION_SAMPLE) -> np.ndarray:
    """Right singular vectors of a bounded sample, those with most weight first."""
    chosen = vectors.orderBy(F.xxhash64("uid"), "uid").limit(sample).select("v").toArrow()
    x = _matrix(chosen["v"].to_pylist(), width).astype(float)
    return np.linalg.eigh(x.T @ x)[1][:, ::-1]


def sliced_by_length(vectors: DataFrame, slices: int) -> DataFrame:
    """``vectors`` with their ``length`` and ``slice``; slice 0 holds the longest ones.

    Vectors of one length are spread over as many slices as they fill.
    """
    square = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    measured = vectors.withColumn("length", F.sqrt(square))
    dealt = measured.repartitionByRange(slices, F.desc("length"), F.xxhash64("uid"))
    return dealt.withColumn("slice", F.spark_partition_id()).checkpoint()


def slices_in_reach(queries: DataFrame, longest: DataFrame) -> DataFrame:
    """Each query with those of its slices that may hold a score of at least its ``floor``.

    ``queries`` names slices in ``slice``, ``longest`` the greatest length in each.  A query without
    ``floor`` has found too few vectors yet and skips none.
    """
    most = F.col("length") * F.col("longest")
    in_reach = F.col("floor").isNull() | (most + SLACK * (1 + most) >= F.col("floor"))
    return queries.join(longest, "slice").filter(in_reach).drop("longest")


class _Side:
    """Rows as a matrix, with their rotated heads and the lengths of what the heads leave out."""

    def __init__(self, rows: pd.DataFrame, turn: np.ndarray):
        self.rows = _matrix(rows["v"], len(turn))
        self.uids = rows["uid"].to_numpy(np.int64)
        turned = self.rows @ turn
        head = ceil(len(turn) * HEAD_SHARE)
        self.head, self.rest = turned[:, :head], np.sqrt((turned[:, head:] ** 2).sum(axis=1))
        self.length = rows["length"].to_numpy(float)
        # Products of whole numbers are exact in floating point up to 2^53.
        self.size = float(np.abs(self.rows.astype(float)).max(initial=0))
        self.floats = self.rows.astype(float)


def _scores(queries: _Side, q: np.ndarray, vectors: _Side, v: np.ndarray) -> np.ndarray:
    if queries.size * vectors.size * max(1, queries.rows.shape[1]) < 2**53:
        return (queries.floats[q] @ vectors.floats[v].T).astype(np.int64)
    return queries.rows[q] @ vectors.rows[v].T


def _search(queries: pd.DataFrame, vectors: pd.DataFrame, turn: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` best vectors of one slice for each query, as far as they reach its ``floor``."""
    vectors = vectors.sort_values("length", ascending=False, kind="stable")
    asked, held = _Side(queries, turn), _Side(vectors, turn)
    unnamed, ids = vectors["unnamed"].to_numpy(bool), vectors["vec_id"].to_numpy(np.int64)
    floor = queries["floor"].astype(float).fillna(-np.inf).to_numpy()
    score = np.full((len(queries), k), NONE, np.int64)
    place = np.zeros((len(queries), k), np.int64)
    for at in range(0, len(vectors), STEP):
        step = np.arange(at, min(at + STEP, len(vectors)))
        step = step[np.lexsort((ids[step], unnamed[step]))]  # of equal scores, argmax takes the first
        for start in range(0, len(queries), STEP):
            q = np.arange(start, min(start + STEP, len(queries)))
            most = asked.length[q] * held.length[step].max()
            q = q[most + SLACK * (1 + most) >= floor[q]]
            if not len(q):
                continue
            slack = SLACK * (1 + asked.length[q].max() * held.length[step].max())
            reach = asked.head[q] @ held.head[step].T + np.outer(asked.rest[q], held.rest[step]) + slack
            near = reach >= floor[q, None]
            q, v = q[near.any(axis=1)], step[near.any(axis=0)]
            if not len(q):
                continue
            scores = _scores(asked, q, held, v)
            scores[asked.uids[q][:, None] == held.uids[v]] = NONE
            best = []
            for _ in range(min(k, len(v))):
                top = scores.argmax(axis=1)
                best.append((scores[np.arange(len(q)), top], v[top]))
                scores[np.arange(len(q)), top] = NONE
            all_scores = np.column_stack([score[q], *[s for s, _ in best]])
            all_places = np.column_stack([place[q], *[p for _, p in best]])
            order = np.lexsort((ids[all_places], unnamed[all_places], -all_scores), axis=1)[:, :k]
            score[q] = np.take_along_axis(all_scores, order, axis=1)
            place[q] = np.take_along_axis(all_places, order, axis=1)
            full = score[q, -1] > NONE
            floor[q[full]] = np.maximum(floor[q[full]], score[q[full], -1])
    q, n = np.nonzero(score > NONE)
    found = place[q, n]
    vec_id = pd.Series(ids[found], dtype="Int64").mask(unnamed[found])
    return pd.DataFrame({"uid": asked.uids[q], "vec_id": vec_id, "score": score[q, n]})


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score`` for the ``k`` highest scores of each query row.

    ``vectors`` comes from ``integer_vectors``.  Candidates are all rows but the query's own, so
    a repeated row is a candidate of its copy.  Equal scores go to the smaller ``vec_id``, nulls
    last.  Queries without candidates have no rows.
    """
    count, width = vectors.agg(F.count("*"), F.max(F.size("v"))).first()
    turn = rotation(vectors, width or 0)
    held = sliced_by_length(vectors, ceil((count or 0) / SLICE) or 1)
    queries = held.filter(is_query).select("uid", F.col("vec_id").alias("query_id"), "v", "length")
    asked, last = queries.count(), held.agg(F.max("slice")).first()[0]
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    by_query = Window.partitionBy("uid").orderBy(F.desc("score"), F.col("vec_id").asc_nulls_last())
    best = vectors.sparkSession.createDataFrame([], "uid long, vec_id long, score long")
    first, size = 0, 1
    while last is not None and first <= last:
        # All tasks have work even if a search covers few slices: queries are dealt over several parts.
        parts = max(ceil(asked / QUERIES), min(asked, ceil(cores / size)), 1)
        part = held.filter(F.col("slice").between(first, first + size - 1))
        longest = part.groupBy("slice").agg(F.max("length").alias("longest"))
        floors = best.groupBy("uid").agg(F.when(F.count("*") == k, F.min("score")).alias("floor"))
        covered = F.explode(F.sequence(F.lit(first), F.lit(min(first + size - 1, last)))).alias("slice")
        pairs = slices_in_reach(queries.join(floors, "uid", "left").select("*", covered), longest)
        pairs = pairs.withColumn("part", F.pmod(F.xxhash64("uid"), F.lit(parts)))
        wanted = part.join(pairs.select("slice", "part").distinct(), "slice")
        # New names keep the columns of both sides apart, as both come from the same table.
        wanted = wanted.select(
            F.col("slice").alias("held_slice"),
            F.col("part").alias("held_part"),
            F.col("uid").alias("uid"),
            F.col("v").alias("v"),
            F.col("length").alias("length"),
            F.coalesce("vec_id", F.lit(0)).alias("vec_id"),
            F.col("vec_id").isNull().alias("unnamed"),
        )
        found = (
            pairs.groupBy("slice", "part")
            .cogroup(wanted.groupBy("held_slice", "held_part"))
            .applyInPandas(lambda q, v: _search(q, v, turn, k), "uid long, vec_id long, score long")
        )
        ranked = best.unionByName(found).withColumn("rank", F.row_number().over(by_query))
        best = ranked.filter(F.col("rank") <= k).drop("rank").checkpoint()
        first, size = first + size, size * GROWTH
    ranked = best.withColumn("rank", F.row_number().over(by_query)).join(queries.select("uid", "query_id"), "uid")
    return ranked.select("query_id", "rank", "vec_id", "score")
