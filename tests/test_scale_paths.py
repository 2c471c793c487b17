"""Operators built to survive hot keys and large groups give the same answers as the plain forms."""

import itertools
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import data_root
from orderlake.operators import bundles as B
from orderlake.operators.ranking import group_positions, rank_all
from orderlake.operators.validation import first_in_group_ids, ensure_row_id
from orderlake.sources.tables import ROW_ID
from rows import raw_frame, raw_row
import datetime as dt


def _triples(df):
    return {(r["k"], r["id"], r["position"]) for r in df.select("k", "id", "position").collect()}


def test_group_positions_match_row_number_with_a_hot_key(spark):
    rnd = random.Random(7)
    # One key holds most rows; others are small; one key is NULL.
    rows = [("hot", rnd.randint(0, 50), i) for i in range(3000)]
    rows += [(f"k{i % 40}", rnd.randint(0, 50), 10_000 + i) for i in range(400)]
    rows += [(None, rnd.randint(0, 5), 20_000 + i) for i in range(30)]
    df = spark.createDataFrame(rows, "k string, v int, id long")
    df = df.unionByName(spark.createDataFrame([("single", 1, 30_000)], df.schema))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = _triples(group_positions(df, ["k"], [F.col("v"), F.col("id")]))
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    want = df.where("k is distinct from 'single'").withColumn("position", F.row_number().over(Window.partitionBy("k").orderBy("v", "id")))
    assert got == _triples(want)


def test_ranks_over_a_whole_table(spark):
    rnd = random.Random(5)
    rows = [(i, rnd.choice([None, 1.0, rnd.random(), float(rnd.randrange(9))])) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, v double")
    falling = Window.orderBy(F.desc_nulls_last("v"))
    want = df.select("id", F.rank().over(falling), F.row_number().over(falling.orderBy(F.desc_nulls_last("v"), "id")))
    got = rank_all(rank_all(df, "v", "r"), "v", "n", tie_breaker="id").select("id", "r", "n")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert rank_all(df.limit(0), "v", "r").count() == 0


def test_first_in_group_matches_window_with_copies(spark):
    d = dt.date(2026, 5, 17)
    rows = [raw_row(d, order_id="", product_name="P")] * 50
    rows += [raw_row(d, order_id="", product_name="P", quantity=str(q)) for q in range(10)]
    rows += [raw_row(d, order_id=None, product_name=None)] * 3
    raw = ensure_row_id(raw_frame(spark, rows))
    firsts = first_in_group_ids(raw)
    assert firsts.count() == 2
    chosen = raw.join(firsts.select(ROW_ID), ROW_ID).select("quantity", "order_id").collect()
    got = sorted(("-" if r["order_id"] is None else r["order_id"], r["quantity"]) for r in chosen)
    assert got == [("", "0"), ("-", "2")]


def _brute_pairs(baskets):
    orders = {}
    for o, p in baskets:
        orders.setdefault(o, set()).add(p)
    together = {}
    for items in orders.values():
        for a, b in itertools.combinations(sorted(items), 2):
            together[(a, b)] = together.get((a, b), 0) + 1
    return together, orders


def test_bundles_match_brute_force_with_a_huge_basket(spark):
    rnd = random.Random(3)
    products = [f"P{i:02d}" for i in range(30)]
    baskets = [(f"O{o}", rnd.choice(products)) for o in range(600) for _ in range(rnd.randint(1, 4))]
    baskets += [("BIG", p) for p in products]  # one order holding every product
    baskets += baskets[:40]  # repeated lines count once
    silver = spark.createDataFrame(baskets, "order_id string, product_name string")
    got = {(r["product_a"], r["product_b"]): r for r in B.product_bundles(silver, 2, buckets=5).collect()}
    together, orders = _brute_pairs(baskets)
    want = {k: v for k, v in together.items() if v >= 2}
    assert set(got) == set(want)
    n = len(orders)
    for (a, b), t in want.items():
        r = got[(a, b)]
        na = sum(1 for items in orders.values() if a in items)
        nb = sum(1 for items in orders.values() if b in items)
        assert (r["together"], r["orders_a"], r["orders_b"]) == (t, na, nb)
        assert abs(r["lift"] - t * n / (na * nb)) < 1e-9


def test_sketches_stay_within_their_error(spark):
    from orderlake.operators.approx import approx_line_revenue_quantiles, approx_unique_customers

    silver = spark.read.parquet(data_root("sf0.01") + "/silver_orders.parquet")
    exact = silver.groupBy("order_date", "store_name").agg(F.count_distinct("customer_id").alias("exact"))
    joined = approx_unique_customers(silver).join(exact, ["order_date", "store_name"]).collect()
    errors = [abs(r["approx_customers"] - r["exact"]) / max(r["exact"], 1) for r in joined]
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert all(abs(r["approx_customers"] - r["exact"]) <= max(0.15 * r["exact"], 1) for r in joined)

    q = approx_line_revenue_quantiles(silver).collect()
    w = Window.partitionBy("category").orderBy("revenue")
    ranked = silver.select("category", F.col("revenue").cast("double").alias("revenue"), F.row_number().over(w).alias("pos"))
    for row in q:
        values = [
            r["revenue"]
            for r in ranked.where(F.col("category").eqNullSafe(F.lit(row["category"]))).orderBy("pos").collect()
        ]
        n = len(values)
        assert n == row["lines"]
        for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            lo, hi = max(1, int(p * n - 0.01 * n)), min(n, int(p * n + 0.01 * n) + 1)
            assert values[lo - 1] <= row[name] <= values[hi - 1], (row["category"], name)


def _lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_typo_candidates_match_brute_force(spark):
    from orderlake.operators.anomalies import value_anomalies

    rnd = random.Random(11)
    alphabet = "abcdefgh "
    common = ["".join(rnd.choice(alphabet) for _ in range(n)) for n in (1, 2, 3, 8, 15, 40, 300)]
    rare = []
    for c in common:
        for _ in range(4):
            s = list(c)
            for _ in range(rnd.randint(0, 3)):
                op, pos = rnd.choice("ids"), rnd.randint(0, len(s))
                if op == "i":
                    s.insert(pos, rnd.choice(alphabet))
                elif s and pos < len(s):
                    if op == "d":
                        del s[pos]
                    else:
                        s[pos] = rnd.choice(alphabet)
            rare.append("X" + "".join(s) if rnd.random() < 0.2 else "".join(s))
    rows = [(c,) for c in common for _ in range(7)] + [(r,) for r in rare]
    df = spark.createDataFrame(rows, "product_name string")
    got = {
        r["value"]: r["example"]
        for r in value_anomalies(df, ["product_name"], rare_max=5, max_edits=2).where("issue = 'typo'").collect()
    }
    counts = {}
    for (v,) in rows:
        counts[v] = counts.get(v, 0) + 1
    commons = [v for v, n in counts.items() if n > 5]
    want = {}
    for v, n in counts.items():
        if n > 5 or not v.strip():
            continue
        near = [(_lev(v.lower(), c.lower()), -counts[c], c) for c in commons]
        near = [x for x in near if x[0] <= 2]
        if near:
            want[v] = min(near)[2]
    assert got == want


def test_subtotals_count_orders_and_customers_without_copying_lines(spark):
    from orderlake.operators.marts import revenue_subtotals

    rnd = random.Random(9)
    rows = [
        (dt.date(2026, rnd.randint(1, 3), 5), rnd.choice("NS"), rnd.choice(["Toys", "Home", None]), f"O{rnd.randint(0, 60)}",
         rnd.choice(["", "", None, f"C{rnd.randint(0, 20)}"]), 2, 1)
        for _ in range(300)
    ]
    silver = spark.createDataFrame(
        rows, "order_date date, store_name string, category string, order_id string, customer_id string, quantity long, revenue int"
    )
    out = revenue_subtotals(silver.withColumn("revenue", F.col("revenue").cast("decimal(38,9)")))
    want = {}
    for n in range(4):
        for subset in itertools.combinations(range(3), n):
            for day, store, category, order, customer, quantity, revenue in rows:
                values = (day.replace(day=1), store, category)
                key = (",".join(["month", "store_name", "category"][i] for i in subset), *[values[i] if i in subset else None for i in range(3)])
                group = want.setdefault(key, [0, 0, set(), set()])
                group[0] += revenue
                group[1] += quantity
                group[2].add(order)
                group[3] |= {customer} - {None}
    assert {tuple(r)[:4]: tuple(r)[4:] for r in out.collect()} == {k: (r, u, len(o), len(c)) for k, (r, u, o, c) in want.items()}
    # Subtotals are formed from sums of each finest group, not from eight copies of every line.
    expanded = [n for n in out._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Expand" in n]
    assert expanded and not any("customer_id#" in n for n in expanded)
