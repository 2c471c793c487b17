"""Drawing documents that resemble a target corpus.

Runs of neighbouring words fall into buckets by their CRC-32.  A bucket that is more common in
the target than in the documents gains weight, and documents with more weight are more likely to
be drawn (importance resampling with Gumbel noise, so no document is drawn twice).

Words are looked up with one pass of an Aho-Corasick automaton.  It holds frequent words between
their delimiters, each with its CRC and length.  The CRC of a run of words follows from those of
its parts, so runs are never put together as text.  Words that the automaton does not know are
hashed one by one; the result is the same.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.shipping import ship_by_value
from orderlake.sources.tables import shared_dir

ship_by_value(__name__)

BUCKETS = 10_000
#: Words of the automaton at most, their greatest length in bytes, and the texts they are counted in.
KNOWN_WORDS = 1 << 16
LONGEST_KNOWN = 32
SAMPLE_TEXTS = 5_000
#: Bytes scanned together.  A longer text is scanned on its own.
BLOCK = 1 << 19
#: Buckets whose counts travel in one row.
_ROW = 100

_UPPER = np.arange(65, 91)
_FOLD = np.arange(256)
_FOLD[_UPPER] += 32
_FOLD[[b for b in range(128) if not (48 <= b < 58 or 65 <= b < 91 or 97 <= b < 123)]] = 32
_FOLD = _FOLD.astype(np.uint8).tobytes()


def _zero_bytes(rounds: int = 31) -> np.ndarray:
    """Tables that append 1, 2, 4 and so on zero bytes to a CRC, one for each byte of the CRC."""
    crc = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        crc = (crc >> np.uint32(1)) ^ (np.uint32(0xEDB88320) * (crc & np.uint32(1)))
    byte = np.arange(256, dtype=np.uint32)
    tables = [np.stack([crc, byte, byte << np.uint32(8), byte << np.uint32(16)])]
    while len(tables) < rounds:
        tables.append(_appended(tables[-1], tables[-1]))
    return np.stack(tables)


def _appended(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    low, next_, third, high = (crc >> np.uint32(s) & np.uint32(255) for s in (0, 8, 16, 24))
    return table[0][low] ^ table[1][next_] ^ table[2][third] ^ table[3][high]


_ZEROS = _zero_bytes()
_SPACE = np.uint32(zlib.crc32(b" "))


def joined_crc(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of two strings in a row, from the CRC of each and the bytes in the second."""
    first = first.copy()
    for bit in range(int(length.max(initial=0)).bit_length()):
        chosen = np.flatnonzero(length >> bit & 1)
        first[chosen] = _appended(_ZEROS[bit], first[chosen])
    return first ^ second


class WordScanner:
    """CRC and length of every word of a text, found with an automaton of known words."""

    def __init__(self, known: list[str]):
        self.known, self.automaton = known, None

    def __getstate__(self) -> dict:
        return {"known": self.known, "automaton": None}

    def _build(self) -> None:
        self.automaton = ahocorasick.Automaton()
        for word in self.known:
            self.automaton.add_word(f" {word} ", zlib.crc32(word.encode("latin-1")) | len(word) << 32)
        self.automaton.make_automaton()

    def scan(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """``text`` has one space before, between and after its words."""
        if self.automaton is None:
            self._build()
        spaces = np.flatnonzero(np.frombuffer(text, np.uint8) == 32)
        payload = np.full(max(0, len(spaces) - 1), -1, np.int64)
        if self.known:
            found = chain.from_iterable(self.automaton.iter(text.decode("latin-1")))
            ends, values = np.fromiter(found, np.int64).reshape(-1, 2).T
            payload[np.searchsorted(spaces, ends) - 1] = values
        for i in np.flatnonzero(payload < 0).tolist():
            word = text[spaces[i] + 1 : spaces[i + 1]]
            payload[i] = zlib.crc32(word) | len(word) << 32
        return (payload & 0xFFFFFFFF).astype(np.uint32), payload >> 32



def _words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and all other characters beyond ASCII."""
    return bytes(text).translate(_FOLD).split() if text else []


def _blocks(texts: pd.Series) -> Iterator[tuple[bytes, np.ndarray]]:
    """Texts put together up to ``BLOCK`` bytes, with the number of words of each."""
    parts, counts, size = [], [], 0
    for text in texts:
        words = _words(text)
        parts += words
        counts.append(len(words))
        size += len(text) if text else 0
        if size >= BLOCK:
            yield b" " + b" ".join(parts) + b" " if parts else b" ", np.array(counts)
            parts, counts, size = [], [], 0
    if counts:
        yield b" " + b" ".join(parts) + b" " if parts else b" ", np.array(counts)


def run_buckets(scanner: WordScanner, texts: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For blocks of texts: words in each text, and text number and bucket of each run of one or two words."""
    for text, counts in _blocks(texts):
        crc, length = scanner.scan(text)
        owner = np.repeat(np.arange(len(counts)), counts)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        spaced = joined_crc(crc[inside], np.full(len(inside), _SPACE), np.ones(len(inside), np.int64))
        pairs = joined_crc(spaced, crc[inside + 1], length[inside + 1])
        buckets = np.concatenate([crc, pairs]).astype(np.int64) % BUCKETS
        yield counts, np.concatenate([owner, owner[inside]]), buckets


def known_words(texts: DataFrame) -> list[str]:
    """Frequent words of a bounded sample of ``texts``.  They only decide which words the automaton finds."""
    sample = texts.sample(min(1.0, SAMPLE_TEXTS / max(1, texts.count())), seed=1)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = pd.Series([w.decode("latin-1") for t in batch["content"] for w in _words(t) if len(w) <= LONGEST_KNOWN])
            counts = words.astype(object).value_counts()
            yield pd.DataFrame({"word": counts.index.astype(object), "n": counts.to_numpy(np.int64)})

    words = sample.mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [r["word"] for r in words.orderBy(F.desc("n"), "word").limit(KNOWN_WORDS).select("word").collect()]


def bucket_counts(texts: DataFrame, scanner: WordScanner) -> np.ndarray:
    """How many runs of words fall into each bucket, over all rows of ``texts`` (``content``)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, _, buckets in run_buckets(scanner, batch["content"]):
                total += np.bincount(buckets, minlength=BUCKETS)
        yield pd.DataFrame({"part": np.arange(BUCKETS // _ROW), "counts": list(total.reshape(-1, _ROW))})

    partial = texts.mapInPandas(count, "part int, counts array<long>")
    sums = partial.groupBy("part").agg(F.array(*[F.sum(F.col("counts")[i]) for i in range(_ROW)]).alias("counts"))
    out = np.zeros((BUCKETS // _ROW, _ROW), np.int64)
    for row in sums.collect():
        out[row["part"]] = row["counts"]
    return out.ravel()


def bucket_gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's share in the target and in the documents, floored."""
    docs_total, target_total = float(docs.sum()) + BUCKETS, float(target.sum()) + BUCKETS
    return np.floor(1000 * np.log((target + 1.0) * docs_total / ((docs + 1.0) * target_total))).astype(np.int64)


def noise(doc_id: int | None, seed: int) -> int:
    """Gumbel noise in thousandths, fixed by the document's id."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return int(np.floor(-1000 * np.log(-np.log((int(digest[:8], 16) + 0.5) / 4294967296))))


def draw_like(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score, rank`` for every row of ``docs``.

    ``rank`` numbers the documents drawn from 1, by falling score and then by id, nulls last; it
    is null for all others.  ``percent`` of the documents with ``min_words`` words or more are
    drawn.  ``target`` has a ``text`` column too.  A null text has no words, repeated rows count
    each for itself, and an empty target or table is allowed.  Other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    content = F.col("text").cast("binary").alias("content")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), content)
    wanted = target.select(content)
    scanner = WordScanner(known_words(texts.select("content")))
    gains = bucket_gains(bucket_counts(texts.select("content"), scanner), bucket_counts(wanted, scanner))

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words, features, weights = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for counts, owner, buckets in run_buckets(scanner, batch["content"]):
                n = np.bincount(owner, minlength=len(counts))
                total = np.bincount(owner, gains[buckets], minlength=len(counts)).astype(np.int64)
                words.append(counts)
                features.append(n)
                weights.append(total // np.maximum(n, 1))
            out = pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64")})
            out["n_words"], out["n_features"], out["weight"] = map(np.concatenate, (words, features, weights))
            ids = [None if pd.isna(i) else int(i) for i in out["doc_id"]]
            out["score"] = out["weight"] + np.array([noise(i, seed) for i in ids], np.int64)
            yield out

    columns = "doc_id long, n_words long, n_features long, weight long, score long"
    scored = texts.mapInPandas(weigh, columns).checkpoint()
    # Scores are spread over many values, so a document's place follows from the counts of higher
    # scores and its place among the few documents with the same score.
    enough = F.col("n_words") >= min_words
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    per_score = scored.filter(enough).groupBy("score").agg(F.count("*").alias("n"))
    above = per_score.select(F.col("score").alias("_score"), F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("_above"))
    quota = scored.filter(enough).count() * percent // 100
    same = Window.partitionBy("score").orderBy(F.col("doc_id").asc_nulls_last(), "weight", "n_features")
    candidates = scored.filter(enough).join(above, F.col("score") == F.col("_score"))
    place = F.col("_above") + F.row_number().over(same)
    ranked = candidates.withColumn("rank", F.when(place <= quota, place)).select(*scored.columns, "rank")
    rest = scored.filter(~enough).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest)
