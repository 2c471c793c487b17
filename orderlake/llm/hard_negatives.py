"""Hard negatives for contrastive training.

An anchor's positives are the nearest rows of its own label.  For each of them, the negatives are
the nearest rows of other labels whose score lies within a window below the positive's.

Scores are matrix products of a block of anchors and a slice of all rows.  A slice passes on only
the rows that can still be among the first, so a shuffle never carries all scores.  Each task then
gets its anchors' pairs sorted by anchor, falling score and id, and reads them once: a positive
opens a window, and the rows that follow fill it.  No anchor's pairs are held in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.shipping import ship_by_value
from orderlake.sources.tables import shared_dir

ship_by_value(__name__)

#: Rows and anchors multiplied at a time, on average.
SLICE = 1 << 12
ANCHORS = 1 << 10
_PAIR = "anchor long, anchor_id long, score long, negative boolean, vec_id long, uid long"


def labelled_vectors(rows: DataFrame, label: Column, scale: int = 256) -> DataFrame:
    """``vec_id, uid, label, v`` with ``v = floor(scale * x)``.

    Rows with a null label, a null vector, or a null or non-finite component are left out.
    ``uid`` tells repeated rows apart; it is fixed by writing the table to the shared folder.
    """
    shared_dir(rows.sparkSession)
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    v = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    kept = rows.select("vec_id", label.cast("long").alias("label"), "embedding")
    kept = kept.filter(F.col("label").isNotNull() & F.col("embedding").isNotNull() & F.forall("embedding", finite))
    return kept.select("vec_id", F.monotonically_increasing_id().alias("uid"), "label", v.alias("v")).checkpoint()


def _packed(rows: DataFrame, width: int, size: int, count: int, name: str, windows: int = 0) -> DataFrame:
    """Rows dealt by hash into packs of about ``size``, as one row of arrays each, ordered by id.

    The pack's number is ``name``.  ``windows`` is the length of the column ``near``, if there is one.
    """

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["vec_id", "uid"], na_position="last", kind="stable")
        matrix = np.zeros((len(part), width))
        for row, v in zip(matrix, part["v"]):
            row[: len(v)] = v
        near = np.full((len(part), windows), -1, np.int64)
        for row, scores in zip(near, part["near"] if windows else ()):
            row[: len(scores)] = scores
        ids = part["vec_id"].astype("Int64")
        arrays = (part["uid"].to_numpy(np.int64), ids.fillna(0).to_numpy(np.int64), ids.notna().to_numpy(bool))
        arrays += (part["label"].to_numpy(np.int64), matrix, near)
        number = int(part[name].iloc[0])
        return pd.DataFrame({name: [number]} | {f"{name}_{c}": [a.tobytes()] for c, a in zip(_ARRAYS, arrays)})

    number = F.pmod(F.xxhash64("uid", F.lit(name)), F.lit(max(1, ceil(count / size)))).cast("long")
    schema = f"{name} long, " + ", ".join(f"{name}_{c} binary" for c in _ARRAYS)
    return rows.withColumn(name, number).groupBy(name).applyInPandas(pack, schema)


_ARRAYS = ("uids", "ids", "named", "labels", "matrix", "near")
_TYPES = (np.int64, np.int64, bool, np.int64, float, np.int64)


def _unpacked(row, name: str) -> dict[str, np.ndarray]:
    out = {c: np.frombuffer(getattr(row, f"{name}_{c}"), t) for c, t in zip(_ARRAYS, _TYPES)}
    return out | {c: out[c].reshape(len(out["uids"]), -1) for c in ("matrix", "near") if len(out["uids"])}


def first_in_rows(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest allowed scores of each row; equal ones by column."""
    masked = np.where(allowed, scores, -np.inf)
    least = np.partition(masked, -k, axis=1)[:, -k] if masked.shape[1] > k else np.full(len(masked), -np.inf)
    row, column = np.nonzero((masked >= least[:, None]) & (masked > -np.inf))
    order = np.lexsort((column, -masked[row, column], row))
    row, column = row[order], column[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[kept], column[kept]


def _pairs(stored: DataFrame, asked: DataFrame, choose) -> DataFrame:
    """Anchor and row pairs that ``choose(anchors, rows, scores)`` picks from each block of anchors and slice of rows.

    ``asked`` holds every block once per slice.  Spark's size estimate misses that, so the join is
    told to sort and merge; otherwise the driver would gather all of these copies to broadcast them.
    """

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                rows, anchors = _unpacked(row, "slice"), _unpacked(row, "block")
                scores = anchors["matrix"] @ rows["matrix"].T
                a, v = choose(anchors, rows, scores)
                found = {"anchor": anchors["uids"][a], "anchor_id": anchors["ids"][a], "score": scores[a, v].astype(np.int64)}
                found["negative"] = anchors["labels"][a] != rows["labels"][v]
                found["vec_id"] = pd.Series(rows["ids"][v], dtype="Int64").where(rows["named"][v])
                yield pd.DataFrame(found | {"uid": rows["uids"][v]})

    return stored.join(asked.hint("merge"), "slice").mapInPandas(score, _PAIR)


def negatives_in_order(batches: Iterator[pd.DataFrame], positives: int, negatives: int, low: int, high: int) -> Iterator[pd.DataFrame]:
    """Negatives of each anchor's first positives, from pairs sorted by anchor, falling score, positives first, and id."""
    anchor, opened, windows = None, 0, []
    for batch in batches:
        out = []
        for row in batch.itertuples(index=False):
            if row.anchor != anchor:
                anchor, opened, windows = row.anchor, 0, []
            if not row.negative:
                if opened < positives:
                    opened += 1
                    windows.append([row.score, row.vec_id, 0])
                continue
            windows = [w for w in windows if w[2] < negatives and low * w[0] <= 100 * row.score]
            for window in windows:
                if 100 * row.score <= high * window[0]:
                    window[2] += 1
                    out.append((row.anchor_id, window[1], window[2], row.vec_id, window[0], row.score))
        columns = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
        yield pd.DataFrame(out, columns=columns).astype({c: "int64" for c in columns if c not in ("positive_id", "negative_id")} | {"positive_id": "Int64", "negative_id": "Int64"})


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` comes from ``labelled_vectors``.  For each anchor and each of its first
    ``positives`` rows of the same label, these are the first ``negatives`` rows of other labels
    with a score between ``low`` and ``high`` percent of the positive's.  Higher scores come first,
    then smaller ids, nulls last.  A repeated row is a candidate of its copy.  Shorter vectors are
    filled up with zeros.  Scores must stay below 2^53.  Anchors without such rows have none.
    """
    count, width, longest = vectors.agg(F.count("*"), F.max(F.size("v")), F.max(_length("v"))).first()
    if (longest or 0) >= 2**53:
        raise ValueError("vectors are too long for exact scores; use a smaller scale")
    slices = max(1, ceil(count / SLICE))
    each_slice = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long"))).alias("slice")
    stored = _packed(vectors, width or 0, SLICE, count, "slice").checkpoint()
    anchors = vectors.filter(is_anchor)
    asked = anchors.count()

    def same_label(a: dict, r: dict, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        allowed = (a["labels"][:, None] == r["labels"]) & (a["uids"][:, None] != r["uids"])
        return first_in_rows(scores, allowed, positives)

    nearest = _pairs(stored, _packed(anchors, width or 0, ANCHORS, asked, "block").select("*", each_slice), same_label)
    order = [F.desc("score"), F.col("vec_id").asc_nulls_last(), F.col("uid")]
    place = F.row_number().over(Window.partitionBy("anchor").orderBy(*order))
    nearest = nearest.withColumn("place", place).filter(F.col("place") <= positives).drop("place").checkpoint()

    def within_a_window(a: dict, r: dict, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        other = a["labels"][:, None] != r["labels"]
        found = []
        for score in a["near"].T:
            inside = (100 * scores >= low * score[:, None]) & (100 * scores <= high * score[:, None])
            found.append(first_in_rows(scores, other & inside & (score[:, None] >= 0), negatives))
        pairs = np.unique(np.concatenate([np.stack(f, axis=1) for f in found]), axis=0)
        return pairs[:, 0], pairs[:, 1]

    scores = nearest.groupBy(F.col("anchor").alias("uid")).agg(F.collect_set("score").alias("near"))
    windows = _packed(anchors.join(scores.hint("merge"), "uid"), width or 0, ANCHORS, asked, "block", windows=positives)
    pairs = nearest.unionByName(_pairs(stored, windows.select("*", each_slice), within_a_window))
    in_order = pairs.repartition("anchor").sortWithinPartitions("anchor", F.desc("score"), "negative", *order[1:])
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    return in_order.mapInPandas(lambda rows: negatives_in_order(rows, positives, negatives, low, high), schema)


def _length(name: str) -> Column:
    """Squared length of a vector, a bound on its scores."""
    return F.aggregate(name, F.lit(0.0), lambda total, x: total + x.cast("double") * x)
