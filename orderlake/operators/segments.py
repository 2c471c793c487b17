"""Behavioural customer segments: k-means over each customer's product mix.

Each customer becomes a sparse vector of units per product, normalised to unit length so that
the mix, not the volume, decides the segment.  A vector is as long as the customer's own
list of products, however large the catalogue is.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer, StringIndexer
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def customer_segments_behavior(silver: DataFrame, k: int = 5, seed: int = 42, max_iter: int = 30) -> DataFrame:
    """One row per customer: its segment (0 to k-1), its lines and units, and the segment's size."""
    lines = silver.where(F.col("customer_id").isNotNull() & (F.col("customer_id") != "") & F.col("product_name").isNotNull())
    indexer = StringIndexer(inputCol="product_name", outputCol="product", stringOrderType="alphabetAsc").fit(lines)
    products = len(indexer.labels)
    units = (
        indexer.transform(lines)
        .groupBy("customer_id", F.col("product").cast("int").alias("product"))
        .agg(F.sum("quantity").cast("double").alias("u"), F.count(F.lit(1)).alias("n"))
    )
    per_customer = units.groupBy("customer_id").agg(
        F.sort_array(F.collect_list(F.struct("product", "u"))).alias("mix"),
        F.sum("n").alias("lines"),
        F.sum("u").cast("long").alias("units"),
    )

    @F.udf(VectorUDT(), useArrow=True)
    def vector(places, values):
        return Vectors.sparse(products, places, values)

    vectors = per_customer.select("customer_id", "lines", "units", vector("mix.product", "mix.u").alias("mix"))
    normed = Normalizer(inputCol="mix", outputCol="features", p=2.0).transform(vectors)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="segment").fit(normed)
    labelled = model.transform(normed).select("customer_id", F.col("segment").cast("int"), "lines", "units")
    sizes = labelled.groupBy("segment").agg(F.count(F.lit(1)).alias("segment_customers"))
    return labelled.join(F.broadcast(sizes), "segment").select(
        "customer_id", "segment", "lines", "units", "segment_customers"
    )
