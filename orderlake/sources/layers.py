"""Stored layers: raw, silver, dead letter, marts and the ledger, as partitioned Parquet.

Layout:

* raw is partitioned by ``load_date`` and ``source_file``, so one file's rows can be
  replaced without touching the rest of its day;
* silver and the dead letter are partitioned by ``load_date``, the unit of replay;
* the marts and the ledger are unpartitioned and small.

Changes are partition overwrites or appends.  Overwriting a partition path also clears it
when the new content is empty, which dynamic partition overwrite would not do.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake import schemas as S

LAYER_SCHEMAS: dict[str, T.StructType] = {
    "raw_orders": S.RAW_SCHEMA,
    "silver_orders": S.SILVER_SCHEMA,
    "dead_letter": S.DEAD_LETTER_SCHEMA,
    "fct_daily_revenue": S.FCT_DAILY_REVENUE_SCHEMA,
    "dim_product": S.DIM_PRODUCT_SCHEMA,
    "dim_store": S.DIM_STORE_SCHEMA,
    "load_ledger": S.LEDGER_SCHEMA,
}

LAYER_PARTITIONS: dict[str, list[str]] = {
    "raw_orders": ["load_date", "source_file"],
    "silver_orders": ["load_date"],
    "dead_letter": ["load_date"],
    "fct_daily_revenue": [],
    "dim_product": [],
    "dim_store": [],
    "load_ledger": [],
}

# Sort order inside silver and daily-mart files: Parquet min/max statistics on these
# columns then let date and store filters skip row groups.
SILVER_SORT = ["order_date", "store_name"]


@dataclass
class Layers:
    """Where each layer lives.

    ``paths`` may point a layer at an existing table to read.  ``history`` names a table that a
    layer partitioned by load date continues: its loads are read in place until the layer holds
    a partition of its own for them.
    """

    root: str
    paths: dict[str, str] = field(default_factory=dict)
    history: dict[str, str] = field(default_factory=dict)

    def path(self, name: str) -> str:
        return self.paths.get(name) or os.path.join(self.root, name)


# Independent small writes (empty partitions, new tables) are submitted as concurrent Spark
# jobs; each is metadata-bound, so running them side by side hides their fixed latency.
WRITE_THREADS = 8


def run_concurrently(tasks: Iterable[Callable[[], object]], threads: int = WRITE_THREADS) -> list:
    """Run independent Spark actions from a few driver threads; re-raise the first failure."""
    tasks = list(tasks)
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(threads, len(tasks))) as pool:
        return [f.result() for f in [pool.submit(t) for t in tasks]]


def file_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def create_layer_tables(spark: SparkSession, layers: Layers) -> DataFrame:
    """Declare every layer table that does not exist yet; safe to repeat.

    Returns one row per table: name, location, partition columns, column count and whether
    this call created it.
    """
    rows, pending = [], []
    for name, schema in LAYER_SCHEMAS.items():
        path = layers.path(name)
        created = not file_exists(spark, path)
        if created:
            pending.append(_empty_table_writer(spark, schema, LAYER_PARTITIONS[name], path))
        rows.append((name, path, LAYER_PARTITIONS[name], len(schema.fields), created))
    run_concurrently(pending)
    out = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("location", T.StringType()),
            T.StructField("partition_columns", T.ArrayType(T.StringType())),
            T.StructField("columns", T.IntegerType()),
            T.StructField("created", T.BooleanType()),
        ]
    )
    return spark.createDataFrame(rows, out)


def read_layer_loads(spark: SparkSession, layers: Layers, name: str, load_dates: list[dt.date]) -> DataFrame:
    """Read only the ``load_date`` partitions listed, so just those folders are listed and scanned."""
    schema = LAYER_SCHEMAS[name]
    root = layers.path(name)
    folders = [_partition_dir(root, {"load_date": d}) for d in sorted(set(load_dates))]
    present = [f for f in folders if file_exists(spark, f)]
    if not present or not file_exists(spark, root) or not _is_dir(spark, root):
        return read_layer(spark, layers, name).where(F.col("load_date").isin(list(load_dates)))
    return (
        spark.read.schema(schema)
        .option("basePath", root)
        .parquet(*present)
        .select(*[f.name for f in schema.fields])
    )


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()


def _empty_table_writer(spark: SparkSession, schema: T.StructType, parts: list[str], path: str):
    def write() -> None:
        spark.createDataFrame([], schema).write.mode("errorifexists").partitionBy(*parts).parquet(path)

    return write


def read_layer(spark: SparkSession, layers: Layers, name: str) -> DataFrame:
    """Read a layer with its declared schema, so partition values keep their types."""
    schema = LAYER_SCHEMAS[name]
    columns = [f.name for f in schema.fields]
    own = spark.read.schema(schema).parquet(layers.path(name)).select(*columns)
    if name not in layers.history:
        return own
    earlier = spark.read.schema(schema).parquet(layers.history[name]).select(*columns)
    return earlier.where(~F.col("load_date").isin(_own_loads(spark, layers, name))).unionByName(own)


def _own_loads(spark: SparkSession, layers: Layers, name: str) -> list[dt.date]:
    """Load dates with a partition folder of their own, empty ones included: a metadata listing."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(layers.path(name) + "/load_date=*")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    values = [st.getPath().getName().partition("=")[2] for st in fs.globStatus(pattern) or []]
    return sorted(dt.date.fromisoformat(v) for v in values if v[:1].isdigit())


def loads_held(spark: SparkSession, layers: Layers, name: str) -> set[dt.date]:
    """Load dates that a layer or its history holds."""
    held = set(_own_loads(spark, layers, name))
    if name in layers.history:
        held |= set(loads_present(spark.read.parquet(layers.history[name])))
    return held


def _partition_dir(path: str, spec: dict[str, object]) -> str:
    parts = [f"{k}={_partition_text(v)}" for k, v in spec.items()]
    return os.path.join(path, *parts)


def _partition_text(v: object) -> str:
    if isinstance(v, dt.date):
        return v.isoformat()
    return str(v)


def overwrite_partition(df: DataFrame, path: str, spec: dict[str, object], sort: list[str] | None = None) -> None:
    """Replace one partition with ``df`` (which holds no partition columns), even when empty."""
    data = df.drop(*spec.keys())
    if sort:
        data = data.sortWithinPartitions(*sort)
    data.write.mode("overwrite").parquet(_partition_dir(path, spec))


def overwrite_loads(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    load_dates: list[dt.date],
    sort: list[str] | None = None,
    present: set[dt.date] | None = None,
) -> None:
    """Replace the ``load_date`` partitions listed, in one write; listed loads with no rows end empty.

    The rows are written with dynamic partition overwrite (only partitions present in
    ``df`` are replaced), then each listed load that got no rows is overwritten empty.
    ``present``, the load dates that have rows, may be passed when already known.
    """
    overwrite_partitions(df, path, ["load_date"], sort)
    if present is None:
        present = {r[0] for r in df.select("load_date").distinct().collect()}
    empty = spark.createDataFrame([], df.drop("load_date").schema)
    run_concurrently(
        [_partition_writer(empty, path, {"load_date": d}) for d in load_dates if d not in present]
    )


def overwrite_partitions(df: DataFrame, path: str, keys: list[str], sort: list[str] | None = None) -> None:
    """Replace the partitions that ``df`` has rows for.

    Rows are gathered by partition, and a large partition is split by size over many tasks.
    """
    data = df.hint("rebalance", *keys)
    if sort:
        data = data.sortWithinPartitions(*keys, *sort)
    data.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(path)


def _partition_writer(df: DataFrame, path: str, spec: dict[str, object]):
    def write() -> None:
        overwrite_partition(df, path, spec)

    return write


def overwrite_folders_empty(empty: DataFrame, folders: list[str]) -> None:
    """Overwrite each partition folder with no rows, concurrently."""

    def writer(folder: str):
        return lambda: empty.write.mode("overwrite").parquet(folder)

    run_concurrently([writer(f) for f in folders])


def overwrite_table(df: DataFrame, path: str, sort: list[str] | None = None) -> None:
    data = df.sortWithinPartitions(*sort) if sort else df
    data.write.mode("overwrite").parquet(path)


def append_rows(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def copy_into_layer(spark: SparkSession, df: DataFrame, layers: Layers, name: str) -> None:
    """Write an existing table into a layer with the layer's partitioning (initial load or migration)."""
    parts = LAYER_PARTITIONS[name]
    cols = [f.name for f in LAYER_SCHEMAS[name].fields]
    data = df.select(*cols)
    if parts:
        data = data.hint("rebalance", *parts)
    if name == "silver_orders":
        data = data.sortWithinPartitions(*parts, *SILVER_SORT)
    data.write.mode("overwrite").partitionBy(*parts).parquet(layers.path(name))


def loads_present(df: DataFrame) -> list[dt.date]:
    """Distinct load dates of ``df``: one value per day, collected for planning partition writes."""
    return sorted(r[0] for r in df.select("load_date").distinct().collect() if r[0] is not None)
