"""Customer segments that mean something, on a large catalogue, and product pairs in bounded memory."""

import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from orderlake.operators import bundles as B
from orderlake.operators.segments import customer_segments_behavior


def test_planted_groups_are_found_among_25000_products(spark):
    """Customers buy from one of three shelves; the rest of the catalogue is bought once each."""
    rng = random.Random(1)
    rows = [(f"C{c}", f"shelf {c % 3} item {rng.randrange(5)}", 1 + rng.randrange(3)) for c in range(90) for _ in range(20)]
    rows += [("single", f"product {i}", 1) for i in range(25_000)]
    silver = spark.createDataFrame(rows, "customer_id string, product_name string, quantity long")
    got = {r.customer_id: r.segment for r in customer_segments_behavior(silver, k=3).collect()}
    assert len(got) == 91
    shelves = [{got[f"C{c}"] for c in range(90) if c % 3 == s} for s in range(3)]
    assert all(len(s) == 1 for s in shelves) and len(set.union(*shelves)) == 3


def test_pairs_do_not_depend_on_the_size_of_blocks(spark, monkeypatch):
    rng = random.Random(2)
    orders = {f"O{i}": {f"P{rng.randrange(60):02}" for _ in range(rng.randrange(1, 9))} for i in range(150)}
    rows = [(o, p) for o, products in orders.items() for p in products]
    want = Counter(pair for products in orders.values() for pair in combinations(sorted(products), 2))
    silver = spark.createDataFrame(rows, "order_id string, product_name string")
    for cells in (B.CELLS, 500):
        monkeypatch.setattr(B, "CELLS", cells)
        got = B.product_bundles(silver, min_orders=1).select("product_a", "product_b", F.col("together")).collect()
        assert {(r.product_a, r.product_b): r.together for r in got} == want
