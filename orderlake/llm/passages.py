"""Removing passages of many words that occur earlier in the corpus.

Every word is cut that lies in a run of ``window`` words which also starts earlier, so the first
occurrence of a passage stays.

Documents are compared with shards of the earlier text.  A shard holds the passages that share a
run of words, the *gram*.  Each window goes to the shard of its smallest gram, so equal windows
always meet, and grams found only once need no shard.  Within a shard, passages stream through a
suffix automaton of those before them: it gives the longest match that ends at each word, and
matches of ``window`` words or more are cut.

Two things keep shards small.  Grams common in a sample come last when a window chooses, so text
around a common line goes by its rarer words.  And passages that are equal as a whole are found
by a grouped minimum first; the automaton gets one of each.  A shard that is still large compares
its windows by grouped minima too, with the same result.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.shipping import ship_by_value
from orderlake.sources.tables import fresh_dir

ship_by_value(__name__)

#: Words hashed together.  Longer texts are cut into overlapping parts.
_PART_BITS = 16
_PART = 1 << _PART_BITS
_PLACE = np.uint64(2 * _PART - 1)
#: A run in one long: start, number of windows less one, and whether it may repeat a window of its own.
_COUNT_BITS = _PART_BITS + 1
_START = _COUNT_BITS + 1
#: A gram in so many texts of a sample of about ``SAMPLE_TEXTS`` is common.
SAMPLE_TEXTS = 5_000
COMMON = 25
#: Words in the automaton of one shard at most.
SHARD_WORDS = 50_000
_FACTORS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


class Sequences:
    """Hashes of any run of words: polynomials in two bases over 64-bit hashes of the words."""

    def __init__(self, size: int = 2 * _PART):
        powers = lambda f: np.concatenate([[np.uint64(1)], np.cumprod(np.full(size, f, np.uint64))])
        self.up = [powers(f) for f in _FACTORS]
        self.down = [powers(pow(f, -1, 2**64)) for f in _FACTORS]

    def read(self, words: list[bytes]) -> None:
        hashed = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
        self.sums = [np.concatenate([[np.uint64(0)], np.cumsum(hashed * up[: len(words)])]) for up in self.up]

    def hashes(self, starts: np.ndarray, stops: np.ndarray, base: int = 0) -> np.ndarray:
        mixed = (self.sums[base][stops] - self.sums[base][starts]) * self.down[base][starts]
        mixed ^= mixed >> np.uint64(29)
        mixed *= np.uint64(0xBF58476D1CE4E5B9)
        return mixed ^ (mixed >> np.uint64(32))


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbours."""
    low, have = values, 1
    while have * 2 <= width:
        low = np.minimum(low[:-have], low[have:])
        have *= 2
    rest = width - have
    return np.minimum(low[: len(low) - rest], low[rest:])


def _grams(sequences: Sequences, count: int, gram: int) -> np.ndarray:
    """A number for each run of ``gram`` words; the highest bit and those of a place are zero."""
    starts = np.arange(count - gram + 1)
    return (sequences.hashes(starts, starts + gram) >> np.uint64(1)) & ~_PLACE


def _runs(sequences: Sequences, ends: np.ndarray, common: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same smallest gram: first window, count, gram, hash, and possible repetition.

    ``ends`` gives for each word the end of its text.  A run may repeat a window of its own if
    some window holds its smallest gram twice, or if it is longer than a window's grams.
    """
    width = window - gram + 1
    grams = _grams(sequences, len(ends), gram)
    grams |= np.isin(grams, common).astype(np.uint64) << np.uint64(63)
    place = np.arange(len(grams), dtype=np.uint64)
    first, last = _smallest(grams | place, width), _smallest(grams | (_PLACE - place), width)
    chosen = first & ~_PLACE
    twice = (first ^ last) & _PLACE != _PLACE
    inside = np.arange(len(chosen)) + window <= ends[: len(chosen)]
    breaks = np.ones(len(chosen), bool)
    breaks[1:] = (chosen[1:] != chosen[:-1]) | (ends[1 : len(chosen)] != ends[: len(chosen) - 1])
    starts = np.flatnonzero(breaks & inside)
    if not len(starts):
        return (starts,) * 5
    counts = np.add.reduceat(inside.astype(np.int64), starts)
    hashes = sequences.hashes(starts, starts + counts + window - 1, 1).view(np.int64)
    loose = (np.add.reduceat(twice & inside, starts) > 0) | (counts > width)
    return starts, counts, chosen[starts].view(np.int64), hashes, loose


def _parts(texts: list[bytes], window: int) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray]]:
    """Short texts together and long ones in parts: words, text ends, and ``place, text, offset`` of each piece."""
    words, where, lengths = [], [], []
    for number, text in enumerate(texts):
        own = text.split()
        for offset in range(0, len(own) - window + 1, _PART):
            piece = own[offset : offset + _PART + window - 1]
            if words and len(words) + len(piece) > _PART + window:
                yield words, np.repeat(np.cumsum(lengths), lengths), np.array(where).T
                words, where, lengths = [], [], []
            where.append((len(words), number, offset))
            lengths.append(len(piece))
            words += piece
    if words:
        yield words, np.repeat(np.cumsum(lengths), lengths), np.array(where).T


def passage_runs(texts: DataFrame, common: np.ndarray, window: int, gram: int) -> DataFrame:
    """Runs of windows that share their smallest gram, for rows of ``(doc, mark, content)``.

    ``gram`` and ``hash`` come from different bases, so together they tell runs apart by over 100 bits.
    """

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequences = Sequences()
        for batch in batches:
            docs, marks = batch["doc"].to_numpy(np.int64), batch["mark"].to_numpy(np.int64)
            for words, ends, (places, numbers, offsets) in _parts([bytes(c) for c in batch["content"]], window):
                sequences.read(words)
                starts, counts, grams, hashes, loose = _runs(sequences, ends, common, window, gram)
                piece = np.searchsorted(places, starts, "right") - 1
                text, first = numbers[piece], starts - places[piece] + offsets[piece]
                run = first << _START | (counts - 1) << 1 | loose
                yield pd.DataFrame({"doc": docs[text], "mark": marks[text], "run": run, "gram": grams, "hash": hashes})

    return texts.mapInPandas(find, "doc long, mark long, run long, gram long, hash long")


def common_grams(texts: DataFrame, window: int, gram: int) -> np.ndarray:
    """Grams that stand in many texts of a bounded sample, sorted.  They only decide how work is dealt."""
    sample = texts.sample(min(1.0, SAMPLE_TEXTS / max(1, texts.count())), seed=1)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequences = Sequences()
        for batch in batches:
            for text in batch["content"]:
                for words, _, _ in _parts([bytes(text)], window):
                    sequences.read(words)
                    yield pd.DataFrame({"gram": np.unique(_grams(sequences, len(words), gram)).view(np.int64)})

    counts = sample.mapInPandas(find, "gram long").groupBy("gram").count().filter(F.col("count") >= COMMON)
    return np.array(sorted(r["gram"] for r in counts.select("gram").collect()), np.uint64)


class SuffixAutomaton:
    """All runs of words in the passages read so far, and the longest match with them."""

    def __init__(self):
        self.steps: list[dict] = [{}]
        self.link, self.length = [-1], [0]

    def _copy(self, state: int, length: int) -> int:
        self.steps.append(dict(self.steps[state]))
        self.link.append(self.link[state])
        self.length.append(length)
        self.link[state] = len(self.length) - 1
        return self.link[state]

    def _redirect(self, state: int, word: bytes, target: int) -> int:
        """The state of the run that ``word`` adds to ``state``, split off ``target`` if it is shorter."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._copy(target, self.length[state] + 1)
        while state >= 0 and self.steps[state].get(word) == target:
            self.steps[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.steps[last]:
            return self._redirect(last, word, self.steps[last][word])
        self.steps.append({})
        self.length.append(self.length[last] + 1)
        self.link.append(0)
        new = len(self.length) - 1
        while last >= 0 and word not in self.steps[last]:
            self.steps[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._redirect(last, word, self.steps[last][word])
        return new

    def read(self, words: list[bytes]) -> Iterator[int]:
        """Add a passage; for each of its words, yield the length of the longest earlier run that ends like it."""
        last = state = matched = 0
        for word in words:
            while state and word not in self.steps[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.steps[state]:
                state = self.steps[state][word]
                matched += 1
            last = self._extend(last, word)
            while state and matched <= self.length[self.link[state]]:
                state = self.link[state]
            yield matched


def _cuts(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["doc", "mark", "start", "stop"], dtype="int64")


def _match_in_shards(batches: Iterator[pd.DataFrame], window: int) -> Iterator[pd.DataFrame]:
    """Spans of passages found in earlier ones of their shard, from rows sorted by shard and place."""
    gram, automaton, before = None, None, None
    for batch in batches:
        out = []
        for row in batch.itertuples(index=False):
            if row.gram != gram:
                gram, automaton = row.gram, SuffixAutomaton()
            elif (row.doc, row.mark, row.start) == before:
                continue
            before = row.doc, row.mark, row.start
            spans: list[list[int]] = []
            for end, matched in enumerate(automaton.read(row.words.split()), row.start + 1):
                if matched >= window:
                    if spans and spans[-1][1] >= end - matched:
                        spans[-1] = [min(spans[-1][0], end - matched), end]
                    else:
                        spans.append([end - matched, end])
            out += [(row.doc, row.mark, a, b) for a, b in spans]
        yield _cuts(out)


def _windows(batches: Iterator[pd.DataFrame], window: int) -> Iterator[pd.DataFrame]:
    sequences = Sequences()
    for batch in batches:
        for row in batch.itertuples(index=False):
            words = row.words.split()
            for at in range(0, len(words) - window + 1, _PART):
                part = words[at : at + _PART + window - 1]
                sequences.read(part)
                starts = np.arange(len(part) - window + 1)
                found = {f"h{base + 1}": sequences.hashes(starts, starts + window, base).view(np.int64) for base in (0, 1)}
                yield pd.DataFrame({"doc": row.doc, "mark": row.mark, "start": starts + at + row.start} | found)


def _pieces(batches: Iterator[pd.DataFrame], window: int) -> Iterator[pd.DataFrame]:
    """The words of each listed run of windows."""
    for batch in batches:
        rows = []
        for row in batch.itertuples(index=False):
            words = bytes(row.content).split()
            for run in row.runs:
                start, windows = run["run"] >> _START, (run["run"] >> 1 & (1 << _COUNT_BITS) - 1) + 1
                piece = b" ".join(words[start : start + windows + window - 1])
                rows.append((run["gram"], run["large"], row.doc, row.mark, start, piece))
        yield pd.DataFrame(rows, columns=["gram", "large", "doc", "mark", "start", "words"])


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, content, cuts in zip(batch["doc_id"], batch["content"], batch["cuts"]):
            words = bytes(content).split()
            kept, at = [], 0
            for start, stop in sorted((c["start"], c["stop"]) for c in cuts) if cuts is not None else ():
                kept += words[at:start]
                at = max(at, stop)
            kept += words[at:]
            rows.append((doc_id, len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8", "replace")))
        columns = ["doc_id", "n_words", "n_removed", "kept"]
        yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for every row; ``kept`` is the remaining words with single spaces.

    Words are separated by ASCII white space.  A match never crosses documents, and passages are
    judged on the input, not on what is left.  Documents come in the order of their ids, nulls
    last; different texts with one id count as different documents, ordered by a hash.  A repeated
    row is no copy of itself.  A null text has no words, and other columns are ignored.
    """
    spark, folder = docs.sparkSession, fresh_dir(docs.sparkSession, "passages")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(os.path.join(folder, name))
        return spark.read.parquet(os.path.join(folder, name))

    gram = max(1, window * 2 // 5)
    content = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    doc_id = F.col("doc_id").cast("long")
    doc = F.coalesce(doc_id, F.lit(2**63 - 1)).alias("doc")
    texts = docs.select(doc_id.alias("doc_id"), doc, F.xxhash64(content).alias("mark"), content.alias("content"))
    known = texts.select("doc", "mark", "content")
    runs = passage_runs(known, common_grams(known, window, gram), window, gram)
    place, loose = F.struct("doc", "mark", "run"), F.col("run").bitwiseAND(F.lit(1))
    start = F.shiftright("run", _START)
    count = F.shiftright("run", 1).bitwiseAND(F.lit((1 << _COUNT_BITS) - 1)) + 1

    counts = runs.groupBy("gram").agg(F.count("*").alias("n"), F.max(loose).alias("loose"))
    shared = stored(runs.join(counts.filter("n > 1 or loose = 1").select("gram"), "gram"), "runs")
    first = shared.groupBy("gram", "hash").agg(F.min(place).alias("first"))
    placed = shared.join(first, ["gram", "hash"])
    copies = placed.filter(place > F.col("first"))
    copies = copies.select("doc", "mark", start.alias("start"), (start + count + (window - 1)).alias("stop"))

    words = F.shiftright("first.run", 1).bitwiseAND(F.lit((1 << _COUNT_BITS) - 1)) + window
    shards = first.groupBy("gram").agg(F.count("*").alias("passages"), F.sum(words).alias("size"))
    shards = shards.select("gram", "passages", (F.col("size") > SHARD_WORDS).alias("large"))
    alone = (F.col("passages") == 1) & (loose == 0)
    open_ = placed.filter(place == F.col("first")).join(shards, "gram").filter(~alone)
    listed = open_.groupBy("doc", "mark").agg(F.collect_set(F.struct("gram", "large", "run")).alias("runs"))
    schema = "gram long, large boolean, doc long, mark long, start long, words binary"
    pieces = stored(known.join(listed, ["doc", "mark"]).mapInPandas(lambda rows: _pieces(rows, window), schema), "pieces")

    in_order = pieces.filter("not large").drop("large").repartition("gram")
    in_order = in_order.sortWithinPartitions("gram", "doc", "mark", "start")
    matched = in_order.mapInPandas(lambda rows: _match_in_shards(rows, window), "doc long, mark long, start long, stop long")
    windows = pieces.filter("large").mapInPandas(lambda rows: _windows(rows, window), "doc long, mark long, start long, h1 long, h2 long")
    place = F.struct("doc", "mark", "start")
    earliest = windows.groupBy("h1", "h2").agg(F.min(place).alias("first"), F.max(place).alias("last")).filter("first < last")
    later = windows.join(earliest, ["h1", "h2"]).filter(place > F.col("first"))
    later = later.select("doc", "mark", "start", (F.col("start") + window).alias("stop"))

    cuts = copies.unionByName(matched).unionByName(later).groupBy("doc", "mark")
    cuts = cuts.agg(F.collect_set(F.struct("start", "stop")).alias("cuts"))
    rows = texts.join(cuts, ["doc", "mark"], "left").select("doc_id", "content", "cuts")
    return rows.mapInPandas(_cut, "doc_id long, n_words long, n_removed long, kept string")
