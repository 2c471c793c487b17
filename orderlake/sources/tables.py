"""Reading the pipeline's Parquet tables and finding where derived tables may be written."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WAREHOUSE_CONF = "spark.orderlake.warehouse.dir"

ROW_ID = "_row_id"


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))


def read_table_with_row_id(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table with a stable per-row id taken from the Parquet file position.

    The id is the same on every re-read of the same files, so two branches of one plan
    (or a retried task) agree on it.  Exact copies of a record get different ids.
    """
    df = spark.read.parquet(table_path(root, name))
    return df.select(
        "*",
        F.struct(
            F.xxhash64(F.col("_metadata.file_path")).alias("file"), F.col("_metadata.row_index").alias("row")
        ).alias(ROW_ID),
    )


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over at least the cluster's default parallelism before CPU-heavy row work.

    A large input already has more scan partitions than that and is returned unchanged; a
    small input held in one file (one task) is redistributed, a cheap shuffle.  Rows with a
    stable row id are hashed on it, which places them the same way on every retry without
    the sort that deterministic round-robin placement needs.
    """
    spark = df.sparkSession
    target = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    if ROW_ID in df.columns:
        return df.repartition(target, F.col(ROW_ID))
    return df.repartition(target)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder that ``spark.checkpoint.dir`` names.

    A local session without the setting gets a fresh temporary folder.  On a cluster that would be
    a different disk on every machine, so a missing setting is an error there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="orderlake-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def warehouse_dir(spark: SparkSession) -> str:
    """Root for stored layer tables: ``spark.orderlake.warehouse.dir`` or a folder beside the checkpoints."""
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured
    return os.path.join(shared_dir(spark), "warehouse")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the warehouse root for one run of a job."""
    return os.path.join(warehouse_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def stored(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Store ``df`` as Parquet in a folder of its own, so later writes do not re-read their own output.

    Columns are compressed there, and each later step reads only those it needs.
    """
    path = fresh_dir(spark, "staged")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
