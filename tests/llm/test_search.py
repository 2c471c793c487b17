import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlake.llm import search as S


def plain_top(rows, k):
    valid = [(i, v) for i, v in rows if v is not None and all(x is not None and np.isfinite(x) for x in v)]
    width = max((len(v) for _, v in valid), default=0)
    matrix = np.array([[int(np.floor(256 * float(np.float32(x)))) for x in v] + [0] * (width - len(v)) for _, v in valid], np.int64).reshape(len(valid), width)
    out = []
    for q, (i, _) in enumerate(valid):
        if i is not None and i % 50 == 0:
            order = sorted((-int(matrix[q] @ matrix[c]), valid[c][0] is None, valid[c][0] or 0) for c in range(len(valid)) if c != q)[:k]
            out += [(i, r, None if none else v, -s) for r, (s, none, v) in enumerate(order, 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("pack", [1 << 14, 64])
def test_exact_with_ties_repeats_and_odd_vectors(spark, monkeypatch, pack):
    monkeypatch.setattr(S, "SLICE", pack)
    monkeypatch.setattr(S, "STEP", 32)
    rng = np.random.default_rng(2)
    rows = [(i, (rng.normal(size=16) * rng.lognormal()).tolist()) for i in range(400)]
    rows += [rows[0], rows[50], rows[50], (500, None), (550, [float("nan")] * 16), (600, [None] + [1.0] * 15), (650, [1.0, 2.0]), (700, []), (None, [3.0] * 16), (750, [float("inf")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = S.top_k(S.integer_vectors(table), F.col("vec_id") % 50 == 0, k=5).collect()
    assert sorted(map(tuple, got), key=str) == plain_top(rows, 5)


def test_few_or_no_vectors(spark):
    one = lambda rows: S.top_k(S.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")), F.col("vec_id") % 50 == 0).count()
    assert one([]) == 0 and one([(0, [1.0])]) == 0 and one([(0, [1.0]), (1, [2.0])]) == 1


def test_short_slices_are_skipped(spark, monkeypatch):
    monkeypatch.setattr(S, "SLICE", 100)
    met = []
    reach = S.slices_in_reach

    def counted(queries, longest):
        pairs = reach(queries, longest)
        met.append((queries.count(), pairs.count()))
        return pairs

    monkeypatch.setattr(S, "slices_in_reach", counted)
    rng = np.random.default_rng(4)
    rows = [(i, (rng.normal(size=8) * 1.01 ** -i).tolist()) for i in range(2000)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = S.top_k(S.integer_vectors(table), F.col("vec_id") % 50 == 0, k=5).collect()
    assert sorted(map(tuple, got), key=str) == plain_top(rows, 5)
    assert met[0] == (40, 40) and sum(kept for _, kept in met) < 0.5 * sum(all_pairs for all_pairs, _ in met)
