"""Value anomalies in a text column: blanks, spelling variants, rare values and likely typos.

Everything works on the distinct values with their row counts, so the data is read once
and only one row per value is shuffled afterwards.

Typo candidates are found without comparing every rare value with every common one.  A
common value of length ``m`` is cut into ``k + 1`` segments; ``k`` edits can touch at most
``k`` of them, so any string within ``k`` edits contains one segment unchanged, shifted by
at most ``k``.  Each rare value emits the substrings it would need at those positions, an
equi-join on (length, segment, text) yields the candidates, and Spark's ``levenshtein``
confirms the exact distance.  Keys per value are bounded whatever the string length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.text import utrim, whitespace_key


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, value, rows)`` for every exact value of each column, NULL included."""
    stacked = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
        ).alias("kv")
    ).select("kv.*")
    return stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def _segments(low: Column, k: int) -> Column:
    """The ``k + 1`` consecutive segments a string of this length is cut into, as (index, text)."""
    n = F.length(low)
    return F.transform(
        F.sequence(F.lit(0), F.lit(k)),
        lambda i: F.struct(
            i.alias("seg"),
            F.substring(low, F.floor(i * n / (k + 1)).cast("int") + 1, _seg_len(n, i, k)).alias("text"),
        ),
    )


def _seg_len(n: Column, i: Column, k: int) -> Column:
    return (F.floor((i + 1) * n / (k + 1)) - F.floor(i * n / (k + 1))).cast("int")


def _probes(low: Column, k: int) -> Column:
    """Substrings that must contain a segment of any string within ``k`` edits of ``low``.

    For each length ``m`` such a string may have, each of its segments, and each shift of
    at most ``k``: (m, segment index, substring of ``low`` at the shifted position).
    """
    n = F.length(low)
    lengths = F.sequence(F.greatest(n - k, F.lit(0)), n + k)
    shifts = F.sequence(F.lit(-k), F.lit(k))

    def per_length(m: Column) -> Column:
        def per_segment(i: Column) -> Column:
            def per_shift(d: Column) -> Column:
                start = F.floor(i * m / (k + 1)).cast("int") + d
                size = _seg_len(m, i, k)
                ok = (start >= 0) & (start + size <= n)
                return F.struct(
                    m.alias("len"), i.alias("seg"), F.when(ok, F.substring(low, start + 1, size)).alias("text")
                )

            return F.transform(shifts, per_shift)

        return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(k)), per_segment))

    return F.flatten(F.transform(lengths, per_length))


def value_anomalies(
    df: DataFrame,
    columns: Sequence[str] = ("product_name", "shipping_state"),
    rare_max: int = 5,
    max_edits: int = 2,
) -> DataFrame:
    """One row per (column, issue, value): 'blank', 'variant', 'rare' or 'typo', with counts and an example."""
    counts = value_counts(df, columns)
    blank_cond = F.coalesce(utrim(F.col("value")), F.lit("")) == ""
    blank = counts.where(blank_cond).select(
        "column_name", F.lit("blank").alias("issue"), "value", "rows", F.lit(None).cast("string").alias("example")
    )

    nonnull = counts.where(F.col("value").isNotNull()).withColumn("_key", whitespace_key(F.col("value")))
    # For each value, the most frequent other value with the same key (ties by value).
    by_key = Window.partitionBy("column_name", "_key")
    ranked = nonnull.withColumn("_n_key", F.count(F.lit(1)).over(by_key)).where(F.col("_n_key") > 1)
    best2 = ranked.groupBy("column_name", "_key").agg(
        F.min_by(F.struct("value", "rows"), F.struct(F.negative("rows"), "value")).alias("_b1"),
    )
    others = ranked.join(best2, ["column_name", "_key"])
    # The top value's own example is the runner-up, found among the rest.
    runner_up = (
        others.where(F.col("value") != F.col("_b1.value"))
        .groupBy("column_name", "_key")
        .agg(F.min_by("value", F.struct(F.negative("rows"), "value")).alias("_b2"))
    )
    variant = others.join(runner_up, ["column_name", "_key"], "left").select(
        "column_name",
        F.lit("variant").alias("issue"),
        "value",
        "rows",
        F.when(F.col("value") == F.col("_b1.value"), F.col("_b2")).otherwise(F.col("_b1.value")).alias("example"),
    )

    rare_rows = nonnull.where(~blank_cond & (F.col("rows") <= rare_max))
    rare = rare_rows.select(
        "column_name", F.lit("rare").alias("issue"), "value", "rows", F.lit(None).cast("string").alias("example")
    )

    # Typo candidates by segment matching: a string within max_edits of a common value holds
    # one of that value's max_edits + 1 segments unchanged, shifted by at most max_edits.
    common = nonnull.where(F.col("rows") > rare_max)
    lower = F.lower(F.col("value"))
    common_keys = common.select(
        "column_name",
        F.col("value").alias("_cand"),
        F.col("rows").alias("_cand_rows"),
        lower.alias("_cand_low"),
        F.length(lower).alias("len"),
        F.explode(_segments(lower, max_edits)).alias("_s"),
    ).select("column_name", "_cand", "_cand_rows", "_cand_low", "len", "_s.seg", "_s.text")
    rare_keys = (
        rare_rows.select("column_name", "value", "rows", lower.alias("_low"), F.explode(_probes(lower, max_edits)).alias("_p"))
        .select("column_name", "value", "rows", "_low", "_p.len", "_p.seg", "_p.text")
        .where(F.col("text").isNotNull())
    )
    pairs = (
        rare_keys.join(common_keys, ["column_name", "len", "seg", "text"])
        .select("column_name", "value", "rows", "_low", "_cand", "_cand_rows", "_cand_low")
        .distinct()
        .withColumn("_edits", F.levenshtein("_low", "_cand_low", max_edits))
        .where(F.col("_edits") >= 0)
    )
    typo = pairs.groupBy("column_name", "value", "rows").agg(
        F.min_by("_cand", F.struct("_edits", F.negative("_cand_rows"), "_cand")).alias("example")
    ).select("column_name", F.lit("typo").alias("issue"), "value", "rows", "example")

    return blank.unionByName(variant).unionByName(rare).unionByName(typo)
