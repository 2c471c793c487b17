"""Marts updated from changed loads equal marts built anew."""

import datetime as dt
from decimal import Decimal

from orderlake import schemas as S
from orderlake.plans import mart_updates as U
from orderlake.plans.quality import build_marts
from orderlake.sources.layers import overwrite_loads, read_layer
from test_loads import D1, D2, D3, NOW, fresh_layers

DAY = dt.date(2026, 5, 10)


def line(load, order="O", customer="C", store="North", product="Lamp", category="Home", day=DAY, quantity=1):
    return (order, day, customer, None, product, category, quantity, None, Decimal(quantity * 2), store, None, None, None, [], "f", load, NOW)


def test_added_replaced_and_emptied_loads(spark):
    layers = fresh_layers(spark, [])

    def hold(load, *rows):
        overwrite_loads(spark, spark.createDataFrame(rows, S.SILVER_SCHEMA), layers.path("silver_orders"), [load])

    def check():
        silver = read_layer(spark, layers, "silver_orders")
        for name, built in build_marts(silver).items():
            stored = read_layer(spark, layers, name)
            assert sorted(map(str, stored.collect())) == sorted(map(str, built.select(*stored.columns).collect())), name

    hold(D1, line(D1), line(D1, quantity=3), line(D1, order="P", customer=None, category=None))
    hold(D2, line(D2), line(D2, order="Q", store="South", day=DAY - dt.timedelta(9)))
    U.build_updatable_marts(spark, layers)
    check()
    # An order that another load still has goes on counting; a store without rows disappears.
    hold(D1, line(D1, order="R", product="Chair", category="Garden"))
    hold(D2)
    hold(D3, line(D3, order="R", customer="D"))
    for _ in range(2):
        U.update_marts_for_loads(spark, layers, [D1, D2, D3])
        check()
    hold(D1)
    hold(D3)
    assert U.update_marts_for_loads(spark, layers, [D1, D3]).count() == 0
    check()

