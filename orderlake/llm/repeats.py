"""Removing passages that occur earlier in the corpus, byte by byte.

Every string of ``WINDOW`` bytes that also starts earlier is cut, so the first occurrence of a
passage stays.  Positions are ranked by prefix doubling: the rank of a string follows from the
ranks of its two halves, at offsets 1, 2, 4 and so on.  Ranks are 64-bit fingerprints, so a
task can double them without a sort.  Spark sorts pairs of position and rank where ranks of
different places have to meet: first for strings of ``GRAM`` bytes, then for whole windows.
Positions whose rank is unique drop out after the first sort, and most do.

To keep the first sort small, windows that share their smallest ``GRAM`` rank travel as one run.
Equal windows have equal smallest ranks, wherever they are, so no match is lost.

A passage may stand in a large part of all texts.  Grams that are common in a sample come last when
a window chooses its smallest one, so windows around a common line go by the rarer text beside it.
Only windows wholly inside common text share a common gram.  Their runs are dealt over ``SHARES``
groups.  A window that is new in its group may still occur earlier in another one, so the first
places of such windows are compared once more, by rank.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.sources.tables import shared_dir

WINDOW = 100
GRAM = 32
_GRAMS = WINDOW - GRAM + 1
#: Windows ranked together.  Longer texts are cut into overlapping parts.
_PART_BITS = 17
_PART = 1 << _PART_BITS
#: A gram in so many of a sample of about so many texts is common; its runs are dealt over so many groups.
SAMPLE_TEXTS = 2_000
COMMON = 20
SHARES = 64
_GRAM_BITS = 63 - _PART_BITS
_IS_COMMON = np.uint64(1 << (_GRAM_BITS - 1))
#: Windows that a task remembers of one group before it passes them on.
MAX_WINDOWS = 200_000
#: A run in one long: start, and number of windows less one.
_COUNT_BITS = _PART_BITS + 1

_FACTOR = 0x9E3779B97F4A7C15
_SECOND_FACTOR = 0xD6E8FEB86659FD93


def _scrambled(ranks: np.ndarray) -> np.ndarray:
    ranks = ranks ^ (ranks >> np.uint64(29))
    ranks *= np.uint64(0xBF58476D1CE4E5B9)
    return ranks ^ (ranks >> np.uint64(32))


def _doubled(content: np.ndarray, base: int = _FACTOR) -> tuple[np.ndarray, np.ndarray]:
    """Ranks of the strings of ``GRAM`` and of ``WINDOW`` bytes at each position."""
    ranks, factor, length, short = content.astype(np.uint64) + np.uint64(1), base, 1, None
    while length * 2 <= WINDOW:
        ranks = ranks[:-length] * np.uint64(factor) + ranks[length:]
        factor, length = factor * factor % 2**64, length * 2
        if length == GRAM:
            short = _scrambled(ranks)
    ranks = _scrambled(ranks)
    rest = WINDOW - length
    return short, ranks[: len(ranks) - rest] * np.uint64(base) + ranks[rest:]


def _numbered(grams: np.ndarray) -> np.ndarray:
    """Ranks of grams cut to ``_GRAM_BITS`` bits, with the highest of them free."""
    return grams >> np.uint64(64 - _GRAM_BITS + 1)


class CommonGrams:
    """Finds common grams among many; a small table rules out most of them first."""

    def __init__(self, grams: np.ndarray):
        self.grams, self.table = np.sort(grams), np.zeros(1 << 16, bool)
        self.table[grams & np.uint64(0xFFFF)] = True

    def mark(self, grams: np.ndarray) -> np.ndarray:
        """The same grams with ``_IS_COMMON`` set for common ones, which puts them last."""
        likely = np.flatnonzero(self.table[grams & np.uint64(0xFFFF)])
        grams[likely[np.isin(grams[likely], self.grams)]] |= _IS_COMMON
        return grams


def _smallest(ranks: np.ndarray) -> np.ndarray:
    """Smallest of each ``_GRAMS`` neighbours."""
    low, width = ranks, 1
    while width * 2 <= _GRAMS:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    rest = _GRAMS - width
    return np.minimum(low[: len(low) - rest], low[rest:])


def _runs(content: np.ndarray, ends: np.ndarray, common: CommonGrams) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same smallest gram: first window, count, gram, rank of the run, and repetition.

    ``ends`` gives for each byte the end of its text.  A run may repeat a window of its own
    if some window holds its smallest gram twice, or if it is longer than a window's grams.
    """
    grams, windows = _doubled(content)
    place = np.arange(len(grams), dtype=np.uint64)
    high = common.mark(_numbered(grams)) << np.uint64(_PART_BITS + 1)
    first = _smallest(high | place)
    last = _smallest(high | (np.uint64(2 * _PART - 1) - place))
    gram = first >> np.uint64(_PART_BITS + 1)
    twice = (first ^ last) & np.uint64(2 * _PART - 1) != np.uint64(2 * _PART - 1)
    inside = np.arange(len(gram)) + WINDOW <= ends[: len(gram)]
    breaks = np.ones(len(gram), bool)
    breaks[1:] = (gram[1:] != gram[:-1]) | (ends[1 : len(gram)] != ends[: len(gram) - 1])
    starts = np.flatnonzero(breaks & inside)
    if not len(starts):
        return (starts,) * 5
    counts = np.add.reduceat(inside.astype(np.int64), starts)
    windows = np.where(inside, windows, np.uint64(0))
    ranks = _scrambled(np.add.reduceat(windows, starts) + counts.astype(np.uint64) * np.uint64(_FACTOR))
    return starts, counts, gram[starts], ranks, (np.add.reduceat(twice & inside, starts) > 0) | (counts > _GRAMS)


def _parts(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, list[tuple[int, int, int]]]]:
    """Short texts together and long texts in parts: bytes, text ends, and ``(place, text, offset)`` of each piece."""
    pieces: list[bytes] = []
    where: list[tuple[int, int, int]] = []
    size = 0
    for number, text in enumerate(texts):
        for offset in range(0, max(1, len(text) - WINDOW + 1), _PART):
            piece = text[offset : offset + _PART + WINDOW - 1]
            if len(piece) < WINDOW:
                continue
            if size + len(piece) > _PART + WINDOW:
                yield _joined(pieces, where)
                pieces, where, size = [], [], 0
            where.append((size, number, offset))
            pieces.append(piece)
            size += len(piece)
    if pieces:
        yield _joined(pieces, where)


def _joined(pieces: list[bytes], where: list) -> tuple:
    lengths = np.array([len(p) for p in pieces])
    return np.frombuffer(b"".join(pieces), np.uint8), np.repeat(np.cumsum(lengths), lengths), where


def _signed(values: np.ndarray) -> np.ndarray:
    return values.astype(np.uint64).view(np.int64)


def window_runs(texts: DataFrame, common: CommonGrams) -> DataFrame:
    """``doc, mark, run, gram, rank, loose`` for rows of ``(doc, mark, content)``.

    Above its own bits, a common gram has the number of its group, from 1.
    """

    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            docs, marks = batch["doc"].to_numpy(np.int64), batch["mark"].to_numpy(np.int64)
            for content, ends, where in _parts([bytes(c) for c in batch["content"]]):
                starts, counts, gram, ranks, loose = _runs(content, ends, common)
                places, numbers, offsets = np.array(where, np.int64).T
                piece = np.searchsorted(places, starts, "right") - 1
                first = starts - places[piece] + offsets[piece]
                text, run = numbers[piece], first << _COUNT_BITS | (counts - 1)
                share = _scrambled((docs[text] ^ marks[text]).view(np.uint64)) % np.uint64(SHARES) + np.uint64(1)
                gram = np.where(gram & _IS_COMMON > 0, share << np.uint64(_GRAM_BITS) | gram, gram)
                found = {"doc": docs[text], "mark": marks[text], "run": run}
                found |= {"gram": _signed(gram), "rank": _signed(ranks), "loose": loose}
                yield pd.DataFrame(found).astype({"loose": bool})

    return texts.mapInPandas(rank, "doc long, mark long, run long, gram long, rank long, loose boolean")


def common_grams(texts: DataFrame) -> CommonGrams:
    """Grams that stand in many texts of a bounded sample.  They only decide how work is dealt."""
    sample = texts.sample(min(1.0, SAMPLE_TEXTS / max(1, texts.count())), seed=1)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text in batch["content"]:
                for content, _, _ in _parts([bytes(text)]):
                    yield pd.DataFrame({"gram": np.unique(_numbered(_doubled(content)[0])).view(np.int64)})

    counts = sample.mapInPandas(find, "gram long").groupBy("gram").count().filter(F.col("count") >= COMMON)
    return CommonGrams(np.array([r["gram"] for r in counts.select("gram").collect()], np.uint64))


def _first_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cuts within runs that share a gram with others, and windows still to be compared by rank.

    Rows come by gram and then by position.  The windows that are new in a group are complete
    if the group holds all runs of its gram, is small, and never goes back in a document, as it
    may where texts share an id.  Otherwise they are passed on, with ``undecided`` set.
    """
    gram, seen, new, partial, before = None, {}, [], False, None
    for batch in batches:
        out = []
        lengths = batch["piece"].map(len).to_numpy(np.int64)
        content = np.frombuffer(b"".join(batch["piece"]), np.uint8)
        ranks, seconds = (_doubled(content, base)[1] if len(batch) else None for base in (_FACTOR, _SECOND_FACTOR))
        for row, at in zip(batch.itertuples(index=False), (np.cumsum(lengths) - lengths).tolist()):
            if row.gram != gram:
                out += new if partial else []
                gram, seen, new, partial = row.gram, {}, [], row.gram >> _GRAM_BITS > 0
            if (row.gram, row.doc, row.mark, row.run) == before:
                continue
            before = row.gram, row.doc, row.mark, row.run
            start, repeated = row.run >> _COUNT_BITS, []
            for place, rank in enumerate(ranks[at : at + len(row.piece) - WINDOW + 1].tolist(), start):
                here = row.doc, place
                first = seen.setdefault(rank, here)
                if first >= here:
                    partial = partial or first > here
                    second = int(seconds[at + place - start])
                    new.append((row.doc, row.mark, place, place + WINDOW, _as_long(rank), _as_long(second), True))
                elif repeated and repeated[-1][1] == place - 1:
                    repeated[-1][1] = place
                else:
                    repeated.append([place, place])
            out += [(row.doc, row.mark, a, b + WINDOW, 0, 0, False) for a, b in repeated]
            if len(new) >= MAX_WINDOWS:
                out += new
                seen, new, partial = {}, [], True
        yield _windows(out)
    yield _windows(new if partial else [])


def _as_long(rank: int) -> int:
    return rank - (1 << 64) if rank >> 63 else rank


def _windows(rows: list[tuple]) -> pd.DataFrame:
    columns = ["doc", "mark", "start", "stop", "rank", "second", "undecided"]
    return pd.DataFrame(rows, columns=columns).astype(dict.fromkeys(columns[:-1], "int64") | {"undecided": bool})


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, content, cuts in zip(batch["doc_id"], batch["content"], batch["cuts"]):
            content, kept, at, removed, spans = bytes(content), [], 0, 0, 0
            stop_before = -1
            for start, stop in sorted((c["start"], c["stop"]) for c in cuts) if cuts is not None else ():
                spans += start > stop_before
                if start > at:
                    kept.append(content[at:start])
                removed += max(0, stop - max(at, start))
                at, stop_before = max(at, stop), max(stop_before, stop)
            kept.append(content[at:])
            rest = b"".join(kept)
            rows.append((doc_id, len(content), removed, spans, rest))
        columns = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
        yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row; ``kept`` holds the remaining bytes.

    Matches never cross documents, and strings are judged on the input.  Rows without an id come
    last in the order of documents and count as one document; so do rows that share an id.  A
    repeated row is therefore no copy of itself.  A null text is empty.  Texts that share an id are
    told apart by a 64-bit hash.
    """
    shared_dir(docs.sparkSession)
    content = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    mark = F.xxhash64(content)
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    texts = docs.select(doc_id, doc.alias("doc"), mark.alias("mark"), content.alias("content"))

    by_gram = Window.partitionBy("gram")
    start = F.shiftright("run", _COUNT_BITS)
    place = F.struct(F.col("doc"), start)
    so_far = (Window.unboundedPreceding, Window.currentRow)
    by_rank = Window.partitionBy("gram", "rank").orderBy("doc", start).rowsBetween(*so_far)
    known = texts.select("doc", "mark", "content")
    ranked = window_runs(known, common_grams(known)).select(
        "doc",
        "mark",
        "run",
        "gram",
        "loose",
        (F.first(place).over(by_rank) < place).alias("copy"),
        (F.min("rank").over(by_gram) != F.max("rank").over(by_gram)).alias("several"),
    )
    count = F.col("run").bitwiseAND(F.lit((1 << _COUNT_BITS) - 1)) + 1
    shared = F.col("several") | F.col("loose") | (F.shiftright("gram", _GRAM_BITS) > 0)
    found = ranked.filter(F.col("copy") | shared).select("doc", "mark", "run", "gram", "copy").checkpoint()

    stop = start + count + WINDOW - 1
    copies = found.filter("copy").select("doc", "mark", start.alias("start"), stop.alias("stop"))
    open_ = found.filter("not copy").groupBy("doc", "mark").agg(F.collect_set(F.struct("run", "gram")).alias("runs"))
    piece = F.substring("content", (start + 1).cast("int"), (count + WINDOW - 1).cast("int"))
    pieces = texts.join(open_, ["doc", "mark"]).select("doc", "mark", "content", F.inline("runs"))
    pieces = pieces.select("doc", "mark", "run", "gram", piece.alias("piece"))
    in_order = pieces.repartition("gram").sortWithinPartitions("gram", "doc", start, "run", "mark")
    schema = "doc long, mark long, start long, stop long, rank long, second long, undecided boolean"
    resolved = in_order.mapInPandas(_first_windows, schema).checkpoint()
    undecided, place = resolved.filter("undecided"), F.struct("doc", "start")
    first = undecided.groupBy("rank", "second").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    later = undecided.join(first.filter("first < last").select("rank", "second", "first"), ["rank", "second"]).filter(F.col("first") < place)

    cuts = copies.unionByName(resolved.filter("not undecided").select(copies.columns))
    cuts = cuts.unionByName(later.select(copies.columns)).groupBy("doc", "mark")
    cuts = cuts.agg(F.collect_set(F.struct("start", "stop")).alias("cuts"))
    rows = texts.join(cuts, ["doc", "mark"], "left").select("doc_id", "content", "cuts")
    return rows.mapInPandas(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
