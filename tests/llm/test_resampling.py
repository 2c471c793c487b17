import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from orderlake.llm import resampling as R
from tests.llm.corpus import documents, odd_documents

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def features(text):
    folded = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(folded)
    runs = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]


def plain_draw(docs, target):
    """Every run of words put together as text and hashed on its own."""
    s, t = Counter(), Counter()
    for text in docs.values():
        s.update(features(text)[1])
    for text in target:
        t.update(features(text)[1])
    total_s, total_t = sum(s.values()), sum(t.values())
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (total_s + 10_000) / ((s[b] + 1) * (total_t + 10_000)))) for b in s}
    rows = {}
    for i, text in docs.items():
        n, buckets = features(text)
        weight = sum(gain[b] for b in buckets) // len(buckets) if buckets else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [n, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    enough = sorted((-r[3], i) for i, r in rows.items() if r[0] >= 20)
    for rank, (_, i) in enumerate(enough[: 25 * len(enough) // 100], 1):
        rows[i][4] = rank
    return sorted((i, *r) for i, r in rows.items())


@pytest.mark.parametrize("known", [0, 5, 1 << 16])
def test_equals_hashing_every_run_as_text(spark, monkeypatch, known):
    monkeypatch.setattr(R, "KNOWN_WORDS", known)
    monkeypatch.setattr(R, "BLOCK", 2_000)
    rows = {r[0]: r[1] for r in odd_documents() if r[0] is not None}
    rows |= {100 + i: f"Salt-and TIMBER_{i} über {'x' * i} y " * (i % 9) for i in range(60)}
    docs = documents(spark, [(i, t, None, None, None) for i, t in rows.items()], extra=True)
    target = ["Salt and timber, salt and timber", None, "", "über allem"]
    got = R.draw_like(docs, spark.createDataFrame([(t,) for t in target], "text string")).collect()
    assert sorted(map(tuple, got), key=lambda r: r[0]) == plain_draw(rows, target)


def test_odd_rows_and_empty_tables(spark):
    none = spark.createDataFrame([], "text string")
    rows = R.draw_like(documents(spark), none).collect()
    assert len(rows) == len(odd_documents())
    enough = sum(r["n_words"] >= 20 for r in rows)
    assert sorted(r["rank"] for r in rows if r["rank"]) == list(range(1, 25 * enough // 100 + 1))
    assert R.draw_like(documents(spark, []), none).count() == 0


def test_crc_of_joined_strings():
    first, second = [b"", b"a", "größe ".encode(), b"x" * 999], [b"", b"bc", b"d" * 70_000, b" "]
    crc = lambda parts: np.array([zlib.crc32(p) for p in parts], np.uint32)
    joined = R.joined_crc(crc(first), crc(second), np.array([len(p) for p in second]))
    assert joined.tolist() == [zlib.crc32(a + b) for a, b in zip(first, second)]
