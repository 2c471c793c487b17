"""Persons behind several identifiers, recommendations, and restated months.  All customers are made up."""

import datetime as dt
import os
import random
from collections import defaultdict
from decimal import Decimal
from math import sqrt

from orderlake.operators import recommend as R
from orderlake.operators.insights import restated_revenue
from orderlake.operators.persons import resolve_customers
from orderlake.sources.tables import fresh_dir

LINE = "customer_id string, customer_email string, order_id string, revenue decimal(38,9)"


def test_a_long_chain_of_lines_is_one_person(spark):
    chain = [(f"C{i // 2:03}", f"m{(i + 1) // 2:03}@x.org", f"O{i}", Decimal(1)) for i in range(200)]
    others = [
        ("Z1", " M900@X.org ", "P1", Decimal(5)),
        ("Z2", "m900@x.org", "P1", Decimal(5)),
        ("Z3", "not an address", "P2", Decimal(7)),
        ("", "only@x.org", "P3", Decimal(8)),
        ("", None, "P4", Decimal(9)),
        (None, "not an address", "P5", Decimal(9)),
    ]
    lines = spark.createDataFrame(chain + others + others[:1], LINE)
    path = os.path.join(fresh_dir(spark, "persons"), "identifiers")
    got = {(r.customer_id, r.email): r for r in resolve_customers(lines, path).collect()}
    assert set(got) == {("C000", "m000@x.org"), ("Z1", "m900@x.org"), ("Z3", None), (None, "only@x.org")}
    first = got["C000", "m000@x.org"]
    assert (len(first.customer_ids), len(first.emails), first.orders, first.revenue) == (100, 101, 200, 200)
    assert got["Z1", "m900@x.org"][2:] == (["Z1", "Z2"], ["m900@x.org"], 1, 15)
    assert got["Z3", None].emails == got[None, "only@x.org"].customer_ids == []
    stored = spark.read.parquet(path)
    assert stored.count() == stored.select("identifier").distinct().count() == 201 + 3 + 1 + 1
    assert resolve_customers(lines.limit(0), path + "-empty").count() == 0


def plain_recommendations(owned, n, least):
    buyers = defaultdict(set)
    for customer, products in owned.items():
        for p in products:
            buyers[p].add(customer)
    buyers = {p: c for p, c in buyers.items() if len(c) >= least}
    alike = lambda p, q: len(buyers[p] & buyers[q]) / sqrt(len(buyers[p]) * len(buyers[q]))
    found = set()
    for customer, products in owned.items():
        scores = {q: round(sum(alike(p, q) for p in products & set(buyers)), 9) for q in set(buyers) - products}
        best = sorted((-s, q) for q, s in scores.items() if s > 0)[:n]
        found |= {(customer, rank, q, -s) for rank, (s, q) in enumerate(best, 1)}
    return found


def test_recommendations_do_not_depend_on_the_size_of_packs(spark, monkeypatch):
    rng = random.Random(4)
    owned = {f"C{i}": {f"P{int(rng.random() ** 2 * 40):02}" for _ in range(rng.randrange(1, 7))} for i in range(120)}
    owned["everything"] = {f"P{i:02}" for i in range(40)}
    rows = [(c, p) for c, products in owned.items() for p in products] * 2 + [("", "P01"), (None, "P02"), ("C1", None)]
    silver = spark.createDataFrame(rows, "customer_id string, product_name string")
    for cells, purchases in ((R.CELLS, R.PURCHASES), (300, 100)):
        monkeypatch.setattr(R, "CELLS", cells)
        monkeypatch.setattr(R, "PURCHASES", purchases)
        got = {tuple(r) for r in R.recommend_products(silver, 3, 4).collect()}
        assert got == plain_recommendations(owned, 3, 4)
    assert R.recommend_products(silver.limit(0)).count() == 0


def test_restated_months(spark):
    day = lambda text: dt.date.fromisoformat(text)
    rows = [
        ("A", "O1", "2025-05-31", "2025-06-01", 10),
        ("A", "O2", "2025-05-02", "2025-07-05", 4),
        ("A", "O2", "2025-05-02", "2025-07-06", -1),
        ("A", "O3", "2025-05-02", "2025-08-01", 99),
        ("B", "O4", "2025-05-02", "2025-07-05", 6),
        ("C", "O5", "2025-05-02", "2025-07-01", 6),
        ("A", "O6", "2025-07-01", "2025-07-05", 50),
    ]
    silver = spark.createDataFrame(
        [(s, o, day(d), day(load), Decimal(r)) for s, o, d, load, r in rows],
        "store_name string, order_id string, order_date date, load_date date, revenue decimal(38,9)",
    )
    got = {r.store_name: tuple(r)[2:] for r in restated_revenue(silver, day("2025-07-01"), day("2025-07-31")).collect()}
    assert got == {"A": (10, 13, 3, 0.3, 1, day("2025-07-06")), "B": (0, 6, 6, None, 1, day("2025-07-05"))}
