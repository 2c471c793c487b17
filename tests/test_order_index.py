"""The stored index of order ids finds what a search of all silver finds."""

import datetime as dt

from pyspark.sql import functions as F

from orderlake.operators.validation import Rule
from orderlake.plans import quality as Q
from orderlake.sources.layers import read_layer
from rows import raw_row
from test_loads import AS_OF, D1, D2, D3, NOW, fresh_layers

APRIL = dt.date(2026, 4, 30)


def rows():
    return [
        raw_row(APRIL, order_id="A"),
        raw_row(D1, order_id="A", product_name="Chair"),
        raw_row(D1, order_id="B", quantity="0"),
        raw_row(D2, order_id="B"),
        raw_row(D2, order_id="b "),
        raw_row(D3, order_id="B", product_name="Chair"),
        raw_row(D3, order_id=""),
        raw_row(D3, order_id="C"),
    ]


def from_silver(spark, layers):
    silver = read_layer(spark, layers, "silver_orders").groupBy("order_id")
    return sorted(map(tuple, silver.agg(F.min("load_date"), F.max("load_date")).collect()))


def test_rules_of_the_caller(spark):
    records = [
        raw_row(D1, order_id="F", unit_price="0", revenue="0"),
        raw_row(D1, order_id="F"),
        raw_row(D2, order_id="F"),
        raw_row(D2, order_id="G", customer_id=None, quantity="x"),
        raw_row(D3, order_id="H", customer_id=None),
    ]
    layers = fresh_layers(spark, records)
    rules = [Rule("no_customer", F.col("customer_id").isNull()), Rule("free_item", "unit_price = 0", blocking=True)]
    rules.append(Rule("undecided", "CAST(NULL AS BOOLEAN)", blocking=True))
    got = Q.backfill_dq(spark, layers, AS_OF, NOW, rules=rules)
    # The free item comes first in its file, so its copy is a duplicate, but the next load may bring the order.
    assert sorted((r.order_id, r.load_date, r.dq_flags) for r in got.collect()) == [("F", D2, []), ("H", D3, ["no_customer"])]
    reasons = {tuple(r.failure_reasons) for r in read_layer(spark, layers, "dead_letter").collect()}
    assert reasons == {("free_item",), ("duplicate_order_product_in_file",), ("invalid_quantity",)}
