"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a budget of words.  A budget that covers a source once or more takes it whole
that many times.  The rest is drawn by exponential keys (Efraimidis and Spirakis): a document's
key is exponential with its quality weight as rate, and the smallest keys are taken until the
budget is full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.totals import totals_before

#: Weights dealt to the sources in order, again and again.
SOURCE_WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MAX_EPOCHS = 2
#: Rates for documents labelled good, labelled bad, and not labelled.
QUALITY_WEIGHTS = (2.0, 0.5, 1.0)

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _source_key(source: Column) -> Column:
    """A source as a string that is never null."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit("null"))


def source_targets(
    sizes: DataFrame,
    weights: tuple[float, ...] = SOURCE_WEIGHTS,
    total_share: float = TOTAL_SHARE,
    max_epochs: float = MAX_EPOCHS,
) -> DataFrame:
    """``(source_key, source_size, target)`` for rows of ``(source, size)``.

    Sources in order of code points, null last, receive ``weights`` in turn.  ``total_share``
    of all words is shared by weight.  No target exceeds ``max_epochs`` times its source's
    size; what is above is shared again among the others, until none is above.

    Such targets are ``min(limit, level * weight)`` for one common level.  With the sources
    in order of limit over weight, the level is the largest of the levels that result when the
    sources before each one are held at their limits.  The windows run over one row per source.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_order = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(0))
    turn = (F.row_number().over(in_order) - 1) % len(weights) + 1
    rows = per_source.select(
        _source_key(F.col("source")).alias("source_key"),
        "source_size",
        (F.col("source_size") * float(max_epochs)).alias("limit"),
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn).alias("weight"),
        (F.sum("source_size").over(everything) * float(total_share)).alias("total"),
    )
    by_limit = Window.partitionBy(F.lit(0)).orderBy(F.col("limit") / F.col("weight"), "source_key")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    held, weight_before = (F.coalesce(F.sum(c).over(before), F.lit(0.0)) for c in ("limit", "weight"))
    rows = rows.withColumn("level", (F.col("total") - held) / (F.sum("weight").over(everything) - weight_before))
    level = F.max("level").over(everything)
    return rows.select("source_key", "source_size", F.least("limit", level * F.col("weight")).alias("target"))


def mix(rows: DataFrame, targets: DataFrame, count: int) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` to rows of ``(source_key, size, weight, seed, ...)``.

    ``taken`` counts a document's words in the mix, repeats included.  ``seed`` is any stable
    number of the row and decides its draw, so reruns agree; equal rows draw equal keys.  The
    document at which a budget runs out gives only the words that still fit.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64("seed", F.lit("draw")), 11) + 0.5) / float(1 << 53)
    keyed = rows.withColumn("key", -F.log(uniform) / F.col("weight"))
    order = [F.col("key"), F.col("seed"), F.col("size")]
    place = F.least(1 - F.exp(-F.col("key")), F.lit(1 - 1e-12))
    summed = totals_before(keyed, "source_key", place, order, "size", count, "before")
    joined = summed.join(targets, "source_key")
    epochs = F.coalesce(F.floor(F.try_divide("target", F.col("source_size").cast("double"))), F.lit(0)).cast("long")
    rest = F.round(F.col("target") - epochs * F.col("source_size")).cast("long")
    drawn = F.least(F.greatest(rest - F.col("before"), F.lit(0)), F.col("size"))
    return joined.withColumn("taken", epochs * F.col("size") + drawn).drop("key", "before")


def quality_weight(quality: Column) -> Column:
    good, bad, unknown = QUALITY_WEIGHTS
    return F.when(quality == 1, good).when(quality == 0, bad).otherwise(unknown)


def _weighted(docs: DataFrame, labels: DataFrame, *carried: Column) -> DataFrame:
    quality = labels.groupBy(F.col("doc_id").alias("labelled")).agg(F.max("quality").alias("quality"))
    rows = docs.select(
        "doc_id",
        _source_key(F.col("source")).alias("source_key"),
        word_count(F.col("text")).alias("size"),
        F.xxhash64("doc_id", "text").alias("seed"),
        *carried,
    )
    rows = rows.join(quality, F.col("doc_id") == F.col("labelled"), "left")
    return rows.withColumn("weight", quality_weight(F.col("quality"))).drop("labelled", "quality")


def _targets(docs: DataFrame) -> DataFrame:
    return source_targets(docs.select("source", word_count(F.col("text")).alias("size")))


def mixed_sizes(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for every row of ``docs``.

    Null and empty texts have size 0 and take nothing.  A document labelled more than once
    has its best label.  An empty table gives an empty result.
    """
    mixed = mix(_weighted(docs, labels), _targets(docs), docs.count())
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def mixed_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, texts always whole.

    The document at which a budget runs out is taken if at least half of it fits.  Documents
    without words belong to no budget and are kept once.
    """
    rows = mix(_weighted(docs, labels, F.struct("*").alias("row")), _targets(docs), docs.count())
    copies = F.when(F.col("size") == 0, 1).otherwise(F.round(F.col("taken") / F.col("size")).cast("int"))
    return rows.filter(copies > 0).select("row", F.explode(F.sequence(F.lit(1), copies)).alias("copy")).select("row.*")
