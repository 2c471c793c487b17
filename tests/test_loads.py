"""Validation against stored layers: multi-load scenarios, replay, empty loads, backfill equivalence."""

import datetime as dt
import os
import tempfile

from orderlake.plans import quality as Q
from orderlake.sources.layers import Layers, create_layer_tables, overwrite_loads, read_layer
from rows import raw_frame, raw_row

D1, D2, D3 = dt.date(2026, 5, 17), dt.date(2026, 5, 18), dt.date(2026, 5, 19)
AS_OF = dt.date(2026, 5, 20)
NOW = dt.datetime(2026, 5, 20, tzinfo=dt.timezone.utc)


def fresh_layers(spark, raw_rows):
    layers = Layers(root=tempfile.mkdtemp(prefix="layers-"))
    create_layer_tables(spark, layers)
    raw = raw_frame(spark, raw_rows)
    raw.write.mode("overwrite").partitionBy("load_date", "source_file").parquet(layers.path("raw_orders"))
    return layers


def silver_reasons(spark, layers):
    silver = read_layer(spark, layers, "silver_orders")
    dead = read_layer(spark, layers, "dead_letter")
    accepted = sorted((r["order_id"], r["product_name"], r["load_date"]) for r in silver.collect())
    rejected = sorted((r["load_date"], tuple(r["failure_reasons"])) for r in dead.collect())
    return accepted, rejected


def test_order_seen_on_an_earlier_day_is_rejected_later(spark):
    rows = [raw_row(D1, order_id="O1"), raw_row(D2, order_id="O1", product_name="Chair")]
    layers = fresh_layers(spark, rows)
    for d in (D1, D2):
        Q.run_dq_for_load(spark, layers, d, AS_OF, NOW).collect()
    accepted, rejected = silver_reasons(spark, layers)
    assert accepted == [("O1", "Desk Lamp", D1)]
    assert rejected == [(D2, ("duplicate_order_id_seen_previously",))]


def test_wholly_rejected_order_may_return(spark):
    rows = [raw_row(D1, order_id="O2", quantity="0"), raw_row(D2, order_id="O2")]
    layers = fresh_layers(spark, rows)
    for d in (D1, D2):
        Q.run_dq_for_load(spark, layers, d, AS_OF, NOW).collect()
    accepted, _ = silver_reasons(spark, layers)
    assert accepted == [("O2", "Desk Lamp", D2)]


def test_later_day_first_rejects_the_earlier_day(spark):
    rows = [raw_row(D1, order_id="O3"), raw_row(D2, order_id="O3", product_name="Chair")]
    layers = fresh_layers(spark, rows)
    for d in (D2, D1):
        Q.run_dq_for_load(spark, layers, d, AS_OF, NOW).collect()
    accepted, rejected = silver_reasons(spark, layers)
    assert accepted == [("O3", "Chair", D2)]
    assert rejected == [(D1, ("duplicate_order_id_seen_previously",))]


def test_replay_is_repeatable_and_clears_old_rejects(spark):
    layers = fresh_layers(spark, [raw_row(D1, order_id="O4"), raw_row(D1, order_id="")])
    first = Q.run_dq_for_load(spark, layers, D1, AS_OF, NOW).collect()[0]
    assert (first["rows_loaded_to_silver"], first["rows_to_dead_letter"]) == (1, 1)
    again = Q.run_dq_for_load(spark, layers, D1, AS_OF, NOW).collect()[0]
    assert again == first
    # The load is corrected: the bad row is gone, so its dead-letter partition must end empty.
    fixed = raw_frame(spark, [raw_row(D1, order_id="O4")])
    fixed.write.mode("overwrite").partitionBy("load_date", "source_file").parquet(layers.path("raw_orders"))
    third = Q.run_dq_for_load(spark, layers, D1, AS_OF, NOW).collect()[0]
    assert (third["rows_loaded_to_silver"], third["rows_to_dead_letter"]) == (1, 0)
    assert read_layer(spark, layers, "dead_letter").count() == 0


def test_load_with_no_rows(spark):
    layers = fresh_layers(spark, [raw_row(D1, order_id="O5")])
    row = Q.run_dq_for_load(spark, layers, D3, AS_OF, NOW).collect()[0]
    assert (row["rows_loaded_to_silver"], row["rows_to_dead_letter"], row["reject_rate"]) == (0, 0, None)


def test_backfill_equals_day_by_day(spark):
    rows = [
        raw_row(D1, order_id="P1"),
        raw_row(D1, order_id="P1"),
        raw_row(D1, order_id="P2", quantity="abc"),
        raw_row(D2, order_id="P2"),
        raw_row(D2, order_id="P1", product_name="Chair"),
        raw_row(D2, order_id="P3", store_name=" "),
        raw_row(D3, order_id="P3"),
        raw_row(D3, order_id="P4", revenue="25.00"),
        raw_row(D3, order_id="", product_name="Blank"),
        raw_row(D3, order_id=None, product_name="Null"),
    ]
    one_by_one = fresh_layers(spark, rows)
    for d in (D1, D2, D3):
        Q.run_dq_for_load(spark, one_by_one, d, AS_OF, NOW).collect()
    at_once = fresh_layers(spark, rows)
    Q.backfill_dq(spark, at_once, AS_OF, NOW)

    def snapshot(layers):
        s = read_layer(spark, layers, "silver_orders").drop("loaded_at")
        d = read_layer(spark, layers, "dead_letter").select("raw_row", "failure_reasons", "load_date")
        return sorted(map(str, s.collect())), sorted(map(str, d.collect()))

    assert snapshot(one_by_one) == snapshot(at_once)


def test_empty_listed_loads_are_cleared(spark):
    layers = fresh_layers(spark, [raw_row(D1, order_id="Q1")])
    Q.run_dq_for_load(spark, layers, D1, AS_OF, NOW).collect()
    silver = read_layer(spark, layers, "silver_orders")
    overwrite_loads(spark, silver.where("false"), layers.path("silver_orders"), [D1])
    assert read_layer(spark, layers, "silver_orders").count() == 0
    assert os.path.isdir(os.path.join(layers.path("silver_orders"), "load_date=2026-05-17"))


def test_declaring_layers_twice_creates_nothing_new(spark):
    layers = Layers(root=tempfile.mkdtemp(prefix="declare-"))
    first = {r["table_name"]: r["created"] for r in create_layer_tables(spark, layers).collect()}
    second = {r["table_name"]: r["created"] for r in create_layer_tables(spark, layers).collect()}
    assert set(first) == {"raw_orders", "silver_orders", "dead_letter", "fct_daily_revenue", "dim_product", "dim_store", "load_ledger"}
    assert all(first.values()) and not any(second.values())
    assert read_layer(spark, layers, "silver_orders").count() == 0
