"""Near copies by SimHash: fingerprints, links within a few bits, and groups of linked documents.

A link joins two fingerprints that differ in at most ``max_bits`` bits.  Distances to a fixed
set of reference fingerprints are computed once per distinct fingerprint.  Two fingerprints
within ``max_bits`` of each other cannot differ by more than ``max_bits`` in any of those
distances, so most candidate pairs fall away before their bits are compared.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.components import connected_components
from orderlake.sources.tables import shared_dir

HASH_SEED = 42
BITS = 64
#: Reference fingerprints; eight distances of one byte each are kept in one long.
REFERENCES = 16
_CHUNK = 1 << 15


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: max(1, len(words) - shingle_words + 1)].tolist()
    ends = ends[min(shingle_words, len(words)) - 1 :].tolist()
    votes = np.zeros(BITS, np.int64)
    for i in range(0, len(starts), _CHUNK):
        places = zip(starts[i : i + _CHUNK], ends[i : i + _CHUNK])
        hashes = [xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in places]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(starts), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """64-bit SimHash of a text as a signed long.

    ASCII letters are lower-cased, and ASCII white space separates words.  Shingles of
    ``shingle_words`` words count as often as they occur; a shorter text is one shingle, and a
    text without words, or null, gets 0.  A bit is set when more than half the shingle hashes
    (XXH64 of the UTF-8 bytes) have it.
    """

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([0 if t is None else _fingerprint(bytes(t), shingle_words) for t in texts], dtype="int64")

    return simhash(text.cast("binary"))


def _references() -> list[int]:
    rng = np.random.default_rng(HASH_SEED)
    return [int(x) for x in rng.integers(-(2**63), 2**63 - 1, REFERENCES, dtype=np.int64)]


def _distance_tables(fp: Column) -> dict[str, Column]:
    """Distances to the references, eight to a long."""
    tables = {}
    for t in range(0, REFERENCES, 8):
        distances = [F.bit_count(fp.bitwiseXOR(F.lit(r))).cast("long") for r in _references()[t : t + 8]]
        parts = [F.shiftleft(d, 8 * i) for i, d in enumerate(distances)]
        tables[f"d{t // 8}"] = reduce(lambda a, b: a.bitwiseOR(b), parts)
    return tables


def _largest_difference(a: str, b: str) -> Column:
    """Largest difference between two fingerprints in their distance to any one reference."""
    byte = lambda side, t, i: F.shiftrightunsigned(F.col(f"{side}.d{t}"), 8 * i).bitwiseAND(F.lit(255))
    return F.greatest(*[F.abs(byte(a, t, i) - byte(b, t, i)) for t in range(REFERENCES // 8) for i in range(8)])


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _shared_bits(max_bits: int, regions: int) -> list[int]:
    """Masks of which at least one covers only equal bits of any two linked fingerprints."""
    cuts = [round(i * BITS / regions) for i in range(regions + 1)]
    region = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:])]
    return [_signed(sum(kept)) for kept in combinations(region, regions - max_bits)]


def fingerprint_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Every pair ``(a, b)``, ``a < b``, of distinct ``fp`` values that differ in 1 to ``max_bits`` bits.

    Differing bits fall into at most ``max_bits`` of ``max_bits + 4`` regions, so linked
    fingerprints agree on some combination of four whole regions.  Only fingerprints that do
    are paired; their reference distances are compared next, and the survivors' bits last.
    """
    masks = _shared_bits(max_bits, max_bits + 4)
    fp = F.col("fp")
    keyed = fingerprints.select("fp").distinct().select(
        "fp",
        *[c.alias(n) for n, c in _distance_tables(fp).items()],
        F.posexplode(F.array(*[fp.bitwiseAND(F.lit(m)) for m in masks])).alias("mask", "bits"),
    )
    differing = F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp")))
    near = (_largest_difference("a", "b") <= max_bits) & (differing <= max_bits)
    same = (F.col("a.mask") == F.col("b.mask")) & (F.col("a.bits") == F.col("b.bits")) & (F.col("a.fp") < F.col("b.fp"))
    pairs = keyed.alias("a").join(keyed.alias("b"), same & near)
    return pairs.select(F.col("a.fp").alias("a"), F.col("b.fp").alias("b")).distinct()


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """``doc_id``, ``fp``, ``component_id`` and ``component``, a fingerprint that names the group, for each document."""
    shared_dir(docs.sparkSession)
    marked = docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fp")).checkpoint()
    distinct = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    linked = connected_components(fingerprint_links(marked, max_bits))
    grouped = distinct.join(linked.withColumnRenamed("node", "fp"), "fp", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "fp"))
    named = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    names = grouped.join(named, "component").select("fp", "component_id", "component")
    return marked.join(names, "fp").select("doc_id", "fp", "component_id", "component")


def near_copy_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per document: ``doc_id``, ``fp`` (signed long) and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links, the document's
    own included.  Equal fingerprints are always linked, so texts without words form a group.
    Repeated rows each keep their row.  A null ``doc_id`` never names a group unless all ids in
    the group are null.  An empty table gives an empty result.
    """
    return _grouped(docs, shingle_words, max_bits).drop("component")


def drop_near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Keep one whole row of each group: that of the smallest ``doc_id``, nulls last.

    All columns of ``docs`` are returned as they were.
    """
    groups = _grouped(docs, shingle_words, max_bits)
    first = F.struct(F.col("doc_id").isNull(), "doc_id", "fp")
    kept = groups.groupBy("component").agg(F.min(first).alias("first"))
    kept = kept.select(F.col("first.doc_id").alias("kept_id"), F.col("first.fp").alias("kept_fp"))
    fp = fingerprint(F.col("text"), shingle_words).alias("fp")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), fp)
    same = F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("fp") == F.col("kept_fp"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["id", "fp"]).select("row.*")
