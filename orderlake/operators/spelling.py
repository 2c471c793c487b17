"""Folding misspelt product names into the right ones."""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake import schemas as S


def _shortened(name: str) -> Column:
    """Hashes of a name and of all names that lack one of its characters, with the place of that character."""
    at = F.sequence(F.lit(0), F.length(name))
    rest = lambda i: F.concat(F.substring(name, F.lit(1), F.greatest(i - 1, F.lit(0))), F.substring(name, i + 1, F.length(name)))
    return F.transform(at, lambda i: F.struct(F.when(i == 0, F.xxhash64(name)).otherwise(F.xxhash64(rest(i))).alias("hash"), i.alias("at")))


def _swapped(name: str, at: Column) -> Column:
    """The name with the characters at ``at`` and after it in each other's place."""
    part = lambda start, length: F.substring(name, start, length)
    return F.concat(part(F.lit(1), at - 1), part(at + 1, F.lit(1)), part(at, F.lit(1)), part(at + 2, F.length(name)))


def right_names(counts: DataFrame, ratio: int = 20) -> DataFrame:
    """``misspelt, product_name``: each misspelt name and the right one, from ``product_name, n``.

    A misspelling is one edit (a character added, dropped, replaced, or swapped with its neighbour)
    away from a name with at least ``ratio`` times its rows.  Of several, the one with most rows
    counts, then the smallest.  If that is misspelt itself, its own right name is taken.

    Names one edit apart are equal once each lacks at most one character, so an equi-join on
    shortened names finds all pairs.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2")
    named = counts.where("product_name IS NOT NULL")
    variants = named.select("product_name", "n", F.inline(_shortened("product_name")))
    frequent = variants.where(F.col("n") >= ratio).select(F.col("product_name").alias("right"), F.col("n").alias("rows"), "hash", F.col("at").alias("place"))
    pairs = variants.join(frequent, "hash").where(F.col("rows") >= ratio * F.col("n"))
    swap = (F.abs(F.col("at") - F.col("place")) == 1) & (F.least("at", "place") > 0)
    swap = swap & (_swapped("product_name", F.greatest(F.least("at", "place"), F.lit(1))) == F.col("right"))
    near = pairs.where((F.levenshtein("product_name", "right", 1) == 1) | swap)
    best = F.min(F.struct((-F.col("rows")).alias("rows"), "right"))["right"]
    links = near.groupBy(F.col("product_name").alias("misspelt")).agg(best.alias("product_name"))
    # Each step has at least `ratio` times the rows, which bounds the length of a chain; joining the
    # links with themselves doubles the steps taken.
    for _ in range(ceil(log2(63 / log2(ratio)))):
        onward = links.select(F.col("misspelt").alias("_from"), F.col("product_name").alias("_to"))
        links = links.join(onward, F.col("product_name") == F.col("_from"), "left")
        links = links.select("misspelt", F.coalesce("_to", "product_name").alias("product_name"))
    return links


def merged_products(silver: DataFrame, names: DataFrame) -> DataFrame:
    """Product totals with misspelt names counted under the right ones (``names`` from ``right_names``)."""
    totals = silver.groupBy(F.col("product_name").alias("written")).agg(
        F.sum("quantity").alias("units"), F.sum("revenue").cast(S.MONEY).alias("amount"), F.min("order_date").alias("first"), F.max("order_date").alias("last")
    )
    known = totals.join(names, F.col("written") == F.col("misspelt"), "left")
    known = known.withColumn("product_name", F.coalesce("product_name", "written"))
    return known.groupBy("product_name").agg(
        F.array_sort(F.collect_list("misspelt")).alias("misspellings"),
        F.sum("units").alias("total_units_sold"),
        F.sum("amount").cast(S.MONEY).alias("total_revenue"),
        F.min("first").alias("first_sold_date"),
        F.max("last").alias("last_sold_date"),
    )
