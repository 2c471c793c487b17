"""Streaming jobs: restart without double counting, equality with batch runs; k-means invariants."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from conftest import data_root
from orderlake.operators.segments import customer_segments_behavior
from orderlake.plans import quality as Q
from orderlake.sources.layers import Layers, create_layer_tables, read_layer
from orderlake.streaming import revenue as R
from orderlake.streaming import validate as V
from rows import raw_frame, raw_row


def _rows(df):
    return sorted(map(str, df.collect()))


def test_daily_revenue_stream_survives_a_restart(spark):
    silver = spark.read.parquet(data_root("sf0.001") + "/silver_orders.parquet")
    work = tempfile.mkdtemp(prefix="revenue-stream-")
    source, root, cp = (os.path.join(work, x) for x in ("in", "out", "cp"))
    loads = sorted(r[0] for r in silver.select("load_date").distinct().collect())
    cut1, cut2 = loads[len(loads) // 3], loads[2 * len(loads) // 3]
    parts = [silver.where(F.col("load_date") < cut1), silver.where(F.col("load_date").between(cut1, cut2)),
             silver.where(F.col("load_date") > cut2)]
    for p in parts[:2]:
        p.coalesce(1).write.mode("append").parquet(source)
    R.start_daily_revenue_stream(spark, source, root, cp).awaitTermination()
    # Stopped; more rows (including late ones for old days) arrive; the stream restarts.
    parts[2].coalesce(1).write.mode("append").parquet(source)
    R.start_daily_revenue_stream(spark, source, root, cp).awaitTermination()
    R.start_daily_revenue_stream(spark, source, root, cp).awaitTermination()
    assert _rows(R.read_daily_revenue(spark, root)) == _rows(R.full_rebuild(silver))


def test_arrival_runs():
    def f(t, ld):
        return (dt.datetime(2026, 1, t), f"f{t}", dt.date(2026, 1, ld))

    files = [f(1, 1), f(2, 2), f(3, 1), f(4, 3), f(5, 3)]
    names = lambda held: [[x[1] for x in r] for r in V.arrival_runs(files, held)]
    assert names(set()) == [["f1", "f2"], ["f3", "f4"], ["f5"]]
    assert names({dt.date(2026, 1, 2)}) == [["f1"], ["f2"], ["f3", "f4"], ["f5"]]


def test_validation_does_not_depend_on_how_files_fall_into_batches(spark):
    """The second day holds an order that the first day brings again, and then gets another file."""
    day1, day2 = dt.date(2026, 5, 17), dt.date(2026, 5, 18)
    at = lambda hour: dt.datetime(2026, 5, 19, hour, tzinfo=dt.timezone.utc)
    files = [
        [raw_row(day2, order_id="X", loaded_at=at(1))],
        [raw_row(day1, order_id="X", loaded_at=at(2))],
        [raw_row(day2, order_id="Y", source_file="orders_20260518_b.csv", loaded_at=at(3))],
    ]
    results = []
    for sizes in ([1, 1, 1], [1, 2], [2, 1], [3]):
        layers = Layers(root=tempfile.mkdtemp(prefix="batches-"))
        create_layer_tables(spark, layers)
        rest = iter(files)
        for size in sizes:
            rows = [row for _ in range(size) for row in next(rest)]
            V.validate_batch(spark, layers, raw_frame(spark, rows), dt.date(2026, 5, 20), at(4))
        silver = read_layer(spark, layers, "silver_orders").select("order_id", "load_date")
        results.append(sorted(map(tuple, silver.collect())))
    assert results == [[("X", day2), ("Y", day2)]] * 4


def test_validation_stream_equals_file_by_file(spark):
    d1, d2, d3 = dt.date(2026, 5, 17), dt.date(2026, 5, 18), dt.date(2026, 5, 19)
    def t(day, h):
        return dt.datetime(2026, 5, day, h, tzinfo=dt.timezone.utc)

    files = [
        [raw_row(d1, order_id="S1", loaded_at=t(17, 4)), raw_row(d1, order_id="S2", loaded_at=t(17, 4))],
        [raw_row(d2, order_id="S1", product_name="Chair", loaded_at=t(18, 4)), raw_row(d2, order_id="S3", loaded_at=t(18, 4))],
        # A late second file for the first day shares an order with the second day.
        [raw_row(d1, order_id="S3", source_file="orders_20260517_b.csv", loaded_at=t(19, 1))],
        [raw_row(d3, order_id="S2", loaded_at=t(19, 4)), raw_row(d3, order_id="S4", quantity="x", loaded_at=t(19, 4))],
    ]
    as_of, now = dt.date(2026, 5, 20), dt.datetime(2026, 5, 20, tzinfo=dt.timezone.utc)

    def layers():
        lay = Layers(root=tempfile.mkdtemp(prefix="stream-val-"))
        create_layer_tables(spark, lay)
        return lay

    one_by_one = layers()
    for rows in files:
        raw_frame(spark, rows).write.mode("append").partitionBy("load_date", "source_file").parquet(
            one_by_one.path("raw_orders")
        )
        Q.run_dq_for_load(spark, one_by_one, rows[0][14], as_of, now).collect()

    streamed = layers()
    source = tempfile.mkdtemp(prefix="raw-files-")
    for rows in files:
        raw_frame(spark, rows).coalesce(1).write.mode("append").parquet(source)
    V.start_validation_stream(spark, source, streamed, os.path.join(streamed.root, "cp"), as_of, now, 2).awaitTermination()

    # The same files, but the stream stops after two of them and restarts from its checkpoint.
    restarted = layers()
    source2 = tempfile.mkdtemp(prefix="raw-files-")
    cp = os.path.join(restarted.root, "cp")
    for rows in files[:2]:
        raw_frame(spark, rows).coalesce(1).write.mode("append").parquet(source2)
    V.start_validation_stream(spark, source2, restarted, cp, as_of, now, 1).awaitTermination()
    for rows in files[2:]:
        raw_frame(spark, rows).coalesce(1).write.mode("append").parquet(source2)
    V.start_validation_stream(spark, source2, restarted, cp, as_of, now, 1).awaitTermination()

    def snapshot(lay):
        s = read_layer(spark, lay, "silver_orders").drop("loaded_at")
        d = read_layer(spark, lay, "dead_letter").select("failure_reasons", "load_date", "source_file")
        return _rows(s), _rows(d)

    assert snapshot(streamed) == snapshot(one_by_one)
    assert snapshot(restarted) == snapshot(one_by_one)


def test_behaviour_segments_cover_every_customer(spark):
    silver = spark.read.parquet(data_root("sf0.001") + "/silver_orders.parquet")
    out = customer_segments_behavior(silver, k=4, seed=1).cache()
    customers = silver.where("customer_id IS NOT NULL AND customer_id <> ''").select("customer_id").distinct().count()
    assert out.count() == customers == out.select("customer_id").distinct().count()
    segs = out.groupBy("segment", "segment_customers").count().collect()
    assert all(0 <= r["segment"] < 4 and r["count"] == r["segment_customers"] for r in segs)
    lines = out.agg(F.sum("lines")).first()[0]
    assert lines == silver.where("customer_id IS NOT NULL AND customer_id <> ''").count()


def test_a_new_checkpoint_adds_to_what_earlier_streams_left(spark):
    silver = spark.read.parquet(data_root("sf0.001") + "/silver_orders.parquet").limit(400).cache()
    work = tempfile.mkdtemp(prefix="two-streams-")
    half = F.pmod(F.xxhash64(*silver.columns), F.lit(2))
    for n in (0, 1):
        source = os.path.join(work, f"in-{n}")
        silver.where(half == n).coalesce(1).write.parquet(source)
        R.start_daily_revenue_stream(spark, source, os.path.join(work, "out"), os.path.join(work, f"cp-{n}")).awaitTermination()
    assert _rows(R.read_daily_revenue(spark, os.path.join(work, "out"))) == _rows(R.full_rebuild(silver))
