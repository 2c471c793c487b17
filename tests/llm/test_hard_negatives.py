import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlake.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_negatives(rows, width):
    """All scores of every anchor in one sorted list."""
    kept = [(i, v, k) for i, v, k in rows if k is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    matrix = np.array([[int(np.floor(256 * float(np.float32(x)))) for x in v] + [0] * (width - len(v)) for _, v, _ in kept], np.int64).reshape(len(kept), width)
    out = []
    for a, (anchor, _, label) in enumerate(kept):
        if anchor is None or anchor % 50:
            continue
        scored = sorted((-int(matrix[a] @ matrix[c]), kept[c][0] is None, kept[c][0] or 0, c) for c in range(len(kept)) if c != a)
        for ps, _, _, p in [s for s in scored if kept[s[3]][2] == label][:5]:
            near = [s for s in scored if kept[s[3]][2] != label and -50 * ps <= -100 * s[0] <= -95 * ps][:3]
            out += [(anchor, kept[p][0], rank, kept[n][0], -ps, -ns) for rank, (ns, _, _, n) in enumerate(near, 1)]
    return sorted(out, key=str)


def mined(spark, rows, extra=False):
    table = spark.createDataFrame(rows, SCHEMA)
    table = table.select("*", *[F.lit(1).alias(c) for c in ("uid", "v", "score", "slice")]) if extra else table
    return H.mine_hard_negatives(H.labelled_vectors(table, F.col("label")), F.col("vec_id") % 50 == 0)


@pytest.mark.parametrize("size", [1 << 12, 64])
def test_equals_sorting_all_scores(spark, monkeypatch, size):
    monkeypatch.setattr(H, "SLICE", size)
    monkeypatch.setattr(H, "ANCHORS", 4)
    rng = np.random.default_rng(3)
    rows = [(i, (np.round(rng.normal(size=6), 1) + 0.4).tolist(), int(rng.integers(3))) for i in range(400)]
    rows += [rows[0], rows[50], rows[7], rows[7], (None, [1.0] * 6, 1), (None, [1.0] * 6, 2), (450, [2.0, 1.0], 0)]
    rows += [(500, None, 1), (550, [1.0] * 6, None), (600, [float("nan")] * 6, 1), (650, [None] * 6, 1), (700, [], 1), (750, [0.0] * 6, 2)]
    assert sorted(map(tuple, mined(spark, rows, extra=True).collect()), key=str) == plain_negatives(rows, 6)


def test_vectors_do_not_pass_through_the_driver(spark):
    rows = [(i, [1.0, i / 100], i % 2) for i in range(100)]
    plan = mined(spark, rows)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_few_or_no_rows(spark):
    assert mined(spark, []).count() == 0
    assert mined(spark, [(0, [1.0], 1)]).count() == 0
    assert mined(spark, [(0, [1.0], 1), (1, [1.0], 1)]).count() == 0
    got = mined(spark, [(0, [1.0], 1), (1, [1.0], 1), (2, [0.6], 2)]).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2, 65536, 256 * 153)]


def test_vectors_too_long_for_exact_scores(spark):
    with pytest.raises(ValueError):
        mined(spark, [(0, [1e9], 1), (1, [1.0], 1)])
