import random
from collections import defaultdict

import pytest
from corpus import documents, labels, odd_documents, sentence

from orderlake.llm.mixing import mixed_documents, mixed_sizes, source_targets


def plain_targets(sizes):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    left, open_, target = 1.5 * sum(sizes.values()), set(names), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        above = {s for s in open_ if level * weight[s] > 2 * sizes[s]}
        for s in above or open_:
            target[s] = 2.0 * sizes[s] if above else level * weight[s]
        left -= sum(target[s] for s in above)
        open_ = open_ - above if above else set()
    return target


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 1000, "é": 50, None: 7}, {"x": 0}, {"a": 5, "b": 0, "c": 100, "d": 100, "e": 1}])
def test_targets_match_repeated_sharing(spark, sizes):
    rows = [(s, n // 2) for s, n in sizes.items()] + [(s, n - n // 2) for s, n in sizes.items()]
    got = {r.source_key: r.target for r in source_targets(spark.createDataFrame(rows, "source string, size long")).collect()}
    for source, target in plain_targets(sizes).items():
        assert got["null" if source is None else "=" + source] == pytest.approx(target)


def test_sources_reach_their_targets_and_reruns_agree(spark):
    docs = documents(spark)
    marks = labels(spark, [(1, 1, 0), (1, 0, 0), (2, 0, 0)])
    got = mixed_sizes(docs, marks).collect()
    assert len(got) == len(odd_documents())
    assert sorted(map(str, got)) == sorted(map(str, mixed_sizes(docs, marks).collect()))
    taken = defaultdict(int)
    for r in got:
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source_size, r.target] += r.taken
    for (_, target), words in taken.items():
        assert abs(words - target) <= 1


def test_good_documents_are_drawn_more_often(spark):
    rng = random.Random(2)
    rows = [(i, sentence(rng, 20), "en", "abc"[i % 3], 1) for i in range(3000)]
    got = mixed_sizes(documents(spark, rows), labels(spark, [(i, i // 3 % 2, 0) for i in range(3000)])).collect()
    repeated = [r.doc_id // 3 % 2 for r in got if r.doc_id % 3 == 1 and r.taken == 2 * r.size]
    assert sum(repeated) > 1.3 * (len(repeated) - sum(repeated)) > 0


def test_mixed_documents_are_whole_rows(spark):
    docs = documents(spark, extra=True)
    mixed = mixed_documents(docs, labels(spark))
    assert mixed.columns == docs.columns
    originals = {str(r) for r in docs.collect()}
    rows = mixed.collect()
    assert rows and all(str(r) in originals for r in rows)


def test_empty_table(spark):
    docs = documents(spark, [])
    assert mixed_sizes(docs, labels(spark)).count() == 0 and mixed_documents(docs, labels(spark)).count() == 0
