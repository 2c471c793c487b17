import random

import pandas as pd
from corpus import documents, odd_documents, sentence

from orderlake.llm import repeats as R


def plain_cut(rows):
    first, marks = {}, []
    texts = [((i is None, i or 0), (t or "").encode()) for i, t, *_ in rows]
    for doc, text in texts:
        for p in range(len(text) - 99):
            w = text[p : p + 100]
            first[w] = min(first.get(w, (doc, p)), (doc, p))
    for doc, text in texts:
        cut = bytearray(len(text))
        for p in range(len(text) - 99):
            if first[text[p : p + 100]] < (doc, p):
                cut[p : p + 100] = b"\1" * 100
        spans = sum(c and not (i and cut[i - 1]) for i, c in enumerate(cut))
        marks.append((len(text), sum(cut), spans, bytes(b for b, c in zip(text, cut) if not c)))
    return marks


def check(spark, rows):
    got = R.remove_repeats(documents(spark, rows)).collect()
    expected = sorted((str(r[0]), *m) for r, m in zip(rows, plain_cut(rows)))
    assert sorted((str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == expected


def test_odd_rows(spark):
    check(spark, [r if r[0] != 15 else (15, "word " * 500, "en", "c", 1) for r in odd_documents()])


def test_shared_passages_at_many_offsets(spark):
    rng = random.Random(8)
    passages = [sentence(rng, 30) for _ in range(4)] + ["ab" * 90, "z" * 150]
    rows = []
    for i in range(60):
        parts = [sentence(rng, rng.randrange(0, 12)) + rng.choice(["", "x", "é"]) for _ in range(4)]
        parts.insert(rng.randrange(4), rng.choice(passages)[rng.randrange(30) :])
        rows.append((i * 7 % 60, " ".join(parts), "en", "a", 1))
    check(spark, rows)


def test_texts_longer_than_one_part(spark):
    rng = random.Random(9)
    long = "".join(rng.choice("abcdefgh ") for _ in range(R._PART + 5000))
    rows = [(1, long, "en", "a", 1), (2, "start " + long[R._PART - 300 : R._PART + 300], "en", "a", 1), (3, long[:250] + long[-250:], "en", "a", 1)]
    check(spark, rows)


def test_many_texts_without_id(spark):
    rng = random.Random(10)
    passage = sentence(rng, 30)
    rows = [(1, passage, "en", "a", 1)]
    rows += [(None, f"{i} {rng.random()} " * 6 + (passage if i % 3 == 0 else ""), "en", "a", 1) for i in range(900)]
    check(spark, rows)


def test_common_line_is_dealt_over_groups(spark):
    rng = random.Random(11)
    line = "".join(rng.choice("abcdefgh") for _ in range(110))
    fill = lambda: "".join(rng.choice("qrstuvwx") for _ in range(150))
    rows = [(i, fill() + (line[i % 2 * 50 :] + fill() if i % 3 == 0 else ""), "en", "a", 1) for i in range(1500)]
    check(spark, rows)
    texts = documents(spark, rows).selectExpr("doc_id as doc", "xxhash64(text) as mark", "cast(text as binary) as content")
    groups = R.window_runs(texts, R.common_grams(texts)).groupBy("gram").count()
    assert groups.selectExpr("max(count)").first()[0] < 50


def test_large_group_passes_windows_on(monkeypatch):
    monkeypatch.setattr(R, "MAX_WINDOWS", 50)
    text = sentence(random.Random(12), 60).encode()[:200]
    rows = pd.DataFrame({"doc": [1, 2], "mark": [5, 5], "run": [100, 100], "gram": [7, 7], "piece": [text, text]})
    found = pd.concat(R._first_windows(iter([rows])))
    assert found["undecided"].all() and found.groupby("doc").size().tolist() == [101, 101]


def test_empty_table(spark):
    assert R.remove_repeats(documents(spark, [])).count() == 0


def test_text_around_a_common_line_goes_by_its_rarer_words(spark):
    rng = random.Random(13)
    line = "".join(rng.choice("abcdefgh") for _ in range(60))
    fill = lambda: "".join(rng.choice("qrstuvwx") for _ in range(150))
    rows = [(i, fill() + line + fill(), "en", "a", 1) for i in range(600)]
    texts = documents(spark, rows).selectExpr("doc_id as doc", "xxhash64(text) as mark", "cast(text as binary) as content")
    groups = R.window_runs(texts, R.common_grams(texts)).groupBy("gram").count()
    # What is left in common are a few characters beside the line.
    assert groups.selectExpr("max(count)").first()[0] < R.COMMON
