"""Products that a customer may like, judged by what customers with similar purchases bought.

Two products are alike if the same customers have both (cosine likeness).  A product's score
for a customer is the sum of its likeness to what the customer has.  That is a product of two
matrices, customers by products and products by products.  Both are stored in packs of bounded
size, and a task multiplies one pack of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.shipping import ship_by_value
from orderlake.operators.bundles import bucket_count, pair_counts
from orderlake.operators.ranking import group_positions
from orderlake.sources.tables import shared_dir

ship_by_value(__name__)

#: Cells of the largest matrix that a task holds at a time.
CELLS = 4_000_000
#: Purchases (customer and product) in a pack, on average.
PURCHASES = 500_000


def _likeness(baskets: DataFrame, catalogue: DataFrame) -> DataFrame:
    """``have, want, likeness`` for every ordered pair of products that some customer has both of."""
    pairs = pair_counts(baskets, bucket_count(baskets))
    side = lambda name: catalogue.select(
        F.col("product_name").alias(f"product_{name}"), F.col("product").alias(name), F.col("customers").alias(f"n_{name}")
    )
    numbered = pairs.join(side("a"), "product_a").join(side("b"), "product_b")
    likeness = F.col("together") / F.sqrt(F.col("n_a").cast("double") * F.col("n_b"))
    one = numbered.select(F.col("a").alias("have"), F.col("b").alias("want"), likeness.alias("likeness"))
    return one.unionByName(one.select(F.col("want").alias("have"), F.col("have").alias("want"), "likeness"))


def _pack_likeness(part: pd.DataFrame) -> pd.DataFrame:
    columns = {"have": np.int32, "want": np.int32, "likeness": np.float64}
    packed = {c: [part[c].to_numpy(t).tobytes()] for c, t in columns.items()}
    return pd.DataFrame({"block": [part["block"].iloc[0]], **packed})


def _pack_purchases(part: pd.DataFrame) -> pd.DataFrame:
    part = part.sort_values("customer_id", kind="stable")
    names, first = np.unique(part["customer_id"].to_numpy(object), return_index=True)
    packed = {"customers": [names.tolist()], "first": [first.astype(np.int64).tobytes()]}
    return pd.DataFrame({"pack": [part["pack"].iloc[0]], **packed, "products": [part["product"].to_numpy(np.int32).tobytes()]})


def recommend_products(silver: DataFrame, n: int = 5, min_customers: int = 5) -> DataFrame:
    """The ``n`` products with the highest scores that each customer does not have yet.

    Products that fewer than ``min_customers`` customers have are left out.  Scores are rounded to
    nine decimals, and equal ones go by name.  A customer without products like theirs has no rows.
    """
    shared_dir(silver.sparkSession)
    lines = silver.where("customer_id <> '' AND product_name IS NOT NULL")
    owned = lines.select("customer_id", "product_name").distinct().checkpoint()
    known = owned.groupBy("product_name").agg(F.count(F.lit(1)).alias("customers")).where(F.col("customers") >= min_customers)
    # Numbered by name, from 1, so that smaller numbers win ties.
    catalogue = group_positions(known.withColumn("_all", F.lit(1)), ["_all"], [F.col("product_name")], "product")
    catalogue = catalogue.drop("_all").checkpoint()
    purchases = owned.join(catalogue.select("product_name", "product"), "product_name")
    products, total = catalogue.count(), owned.count()
    width = max(1, CELLS // (products + 1))
    blocks, packs = products // width + 1, total // PURCHASES + 1

    baskets = purchases.select(F.lit("").alias("_scope"), F.col("customer_id").alias("order_id"), "product_name")
    alike = _likeness(baskets, catalogue).withColumn("block", F.floor(F.col("want") / width).cast("int"))
    alike = alike.groupBy("block").applyInPandas(_pack_likeness, "block int, have binary, want binary, likeness binary")
    bought = purchases.withColumn("pack", F.pmod(F.xxhash64("customer_id"), F.lit(packs)).cast("int"))
    bought = bought.select("pack", "customer_id", "product").groupBy("pack").applyInPandas(
        _pack_purchases, "pack int, customers array<string>, first binary, products binary"
    )

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                start = row.block * width
                likeness = np.zeros((products + 1, min(width, products + 1 - start)))
                have, want = np.frombuffer(row.have, np.int32), np.frombuffer(row.want, np.int32)
                likeness[have, want - start] = np.frombuffer(row.likeness)
                first, bought = np.frombuffer(row.first, np.int64), np.frombuffer(row.products, np.int32)
                ends = np.append(first[1:], len(bought))
                step = max(1, CELLS // (products + 1))
                for at in range(0, len(first), step):
                    yield best(row.customers[at : at + step], first[at : at + step], ends[at : at + step], bought, likeness, start)

    def best(customers, first, ends, bought, likeness, start) -> pd.DataFrame:
        theirs = bought[first[0] : ends[-1]]
        who = np.repeat(np.arange(len(first)), ends - first)
        has = np.zeros((len(first), products + 1))
        has[who, theirs] = 1
        scores = np.round(has @ likeness, 9)
        scores[has[:, start : start + likeness.shape[1]] > 0] = 0
        order = np.argsort(-scores, axis=1, kind="stable")[:, :n]
        top = np.take_along_axis(scores, order, axis=1)
        c, k = np.nonzero(top > 0)
        return pd.DataFrame({"customer_id": np.asarray(customers, object)[c], "product": order[c, k] + start, "score": top[c, k]})

    # Every pack meets every block once; both parts of the key spread the pairs over the tasks.
    numbers = lambda count, name: F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias(name)
    pairs = bought.select("*", numbers(blocks, "block")).join(alike.select("*", numbers(packs, "pack")), ["pack", "block"])
    found = pairs.mapInPandas(score, "customer_id string, product int, score double")
    by_customer = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product")
    ranked = found.withColumn("rank", F.row_number().over(by_customer)).where(F.col("rank") <= n)
    return ranked.join(catalogue, "product").select("customer_id", "rank", "product_name", "score")
