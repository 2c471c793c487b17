"""Ingesting small made-up export files: failures and replays, bad records, large loads, questions that only read."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from orderlake import schemas as S
from orderlake.plans.query import query_marts
from orderlake.sources.layers import Layers, create_layer_tables, overwrite_partitions
from rows import BASE, raw_row

NOW = dt.datetime(2026, 5, 20, 6, tzinfo=dt.timezone.utc)
HEADER = ",".join(S.CSV_FIELDS)
RECORD = ",".join(BASE[c] for c in S.CSV_FIELDS)


def landing(*files):
    """A landing folder with the given ``(name, lines)`` and the arrival events of its files."""
    root = tempfile.mkdtemp(prefix="landing-")
    os.makedirs(os.path.join(root, "incoming"))
    events = []
    for i, (name, lines) in enumerate(files):
        with open(os.path.join(root, "incoming", name), "w") as f:
            f.write("\n".join(lines) + "\n")
        events.append((f"e{i}", "shop", f"incoming/{name}", "1", NOW))
    return root, events


def layers(spark):
    made = Layers(root=tempfile.mkdtemp(prefix="ingest-"))
    create_layer_tables(spark, made)
    return made


def test_a_large_load_is_written_by_many_tasks(spark):
    values = dict(zip(S.RAW_FIELDS, raw_row()))
    values["order_id"] = F.sha2(F.col("id").cast("string"), 256)
    rows = spark.range(200_000).select(*[F.lit(v).alias(c) for c, v in values.items()])
    path = tempfile.mkdtemp(prefix="large-load-")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        overwrite_partitions(rows, path, ["load_date"])
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    written = spark.read.parquet(path)
    assert written.count() == 200_000
    assert written.select(F.input_file_name()).distinct().count() > 3


def test_questions_cannot_write(spark):
    target = tempfile.mkdtemp(prefix="not-written-")
    for sql in (
        f"WITH q AS (SELECT 1 AS a) INSERT OVERWRITE DIRECTORY '{target}' USING parquet SELECT * FROM q",
        "DROP TABLE x",
        "",
        "SELECT 1; SELECT 2",
    ):
        with pytest.raises(ValueError):
            query_marts(spark, sql)
    assert os.listdir(target) == []
    assert [r.a for r in query_marts(spark, "WITH q AS (SELECT :n AS a) SELECT a FROM q ORDER BY a;", {"n": 3}).collect()] == [3]
