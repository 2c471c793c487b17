import random
from collections import Counter

from corpus import documents, labels, odd_documents, sentence
from pyspark.sql import functions as F

from orderlake.llm import quality as Q


def plain_measures(text):
    text = text or ""
    words = text.encode().split()
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts, inside = Counter(windows), set()
    for i, w in enumerate(windows):
        if counts[w] > 1:
            inside |= set(range(i, i + 8))
    lines = [x for x in text.split("\n") if x.encode().split()]
    return len(words), sum(len(w.decode()) for w in words), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(inside)


def test_measures_match_plain_counts(spark):
    rng = random.Random(6)
    texts = [r[1] for r in odd_documents()] + ["a\na\n b\nb \n\n", " ".join(["one two three four five six seven eight nine"] * 2), "| # a b\x1cc\x85d"]
    texts += [sentence(rng, 40) + "\n" + sentence(rng, 10) * 2 for _ in range(5)]
    rows = [(i, t, "en", "a", 1) for i, t in enumerate(texts)]
    got = documents(spark, rows).select("doc_id", Q.measures(F.col("text")).alias("m")).select("doc_id", "m.*").collect()
    for r in got:
        assert tuple(r)[1:6] == plain_measures(texts[r.doc_id]), r.doc_id


def test_exact_bound():
    from math import comb

    exact = lambda k, n, p: sum(comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))
    for k, n, p in [(0, 10, 0.1), (3, 200, 0.05), (9, 1000, 0.02)]:
        assert abs(Q.at_most(k, n, p) - exact(k, n, p)) < 1e-12
    assert Q.best_safe([50, 3, 0], [900, 800, 100], 2000, 0.01, 1e-3) == 1
    assert Q.best_safe([50, 3, 0], [900, 800, 100], 100, 0.01, 1e-3) is None
    assert Q.best_safe([3, 0, 0], [50, 40, 40], 2000, 0.01, 1e-3) == 2


def test_noise_goes_and_good_documents_stay(spark):
    rng = random.Random(7)
    noisy = lambda i: i % 10 == 0
    rows = [(i, sentence(rng, 60).replace(" ", " ### " if noisy(i) else " "), "en", "a", 1) for i in range(4000)]
    judged = Q.judge(documents(spark, rows), labels(spark, [(i, int(not noisy(i)), 0) for i in range(4000)])).collect()
    assert all(r.kept != noisy(r.doc_id) for r in judged)


def test_few_hundred_labels_in_each_language_suffice(spark):
    rng = random.Random(8)
    noisy = lambda i: i % 5 == 0
    rows = [(i, sentence(rng, 60).replace(" ", " ### " if noisy(i) else " "), "abcd"[i % 4], "a", 1) for i in range(1200)]
    judged = Q.judge(documents(spark, rows), labels(spark, [(i, int(not noisy(i)), 0) for i in range(1200)])).collect()
    assert all(r.kept != noisy(r.doc_id) for r in judged)


def test_steps_stop_at_the_first_failure():
    assert Q.strictest_safe_step([9, 0, 0], 220, 0.02, 0.0125) == 1
    assert Q.strictest_safe_step([0, 0, 0], 210, 0.02, 0.0125) is None


def test_without_labels_only_base_rules_reject(spark):
    judged = Q.judge(documents(spark, extra=True), labels(spark)).collect()
    assert len(judged) == len(odd_documents()) and all(r.kept != r.base_failed for r in judged)
    assert Q.judge(documents(spark, []), labels(spark)).count() == 0
