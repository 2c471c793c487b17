"""Validating raw loads continuously as their files stream in.

Files arrive whole, in ``(loaded_at, source_file)`` order.  Each file's load date is
validated again over all raw rows of that date seen so far; the cross-load reason sees
silver, which holds what earlier validations accepted.

Within a micro-batch, files are cut into runs of new loads with rising dates.  Validating a
run in one pass equals validating its files one by one (each later load sees the earlier ones'
accepted rows through the raw history), so a batch costs one validation pass per run instead
of one per file, and the result does not depend on how files fall into batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake import schemas as S
from orderlake.plans import quality as Q
from orderlake.sources.layers import Layers, loads_held, overwrite_partitions
from orderlake.sources.tables import shared_dir


def arrival_runs(files: list[tuple[dt.datetime, str, dt.date]], held: set[dt.date]) -> list[list[tuple[dt.datetime, str, dt.date]]]:
    """Split files, in arrival order, so that one pass can validate each run of loads."""
    rest = iter(files)
    return [[next(rest) for _ in run] for run in Q.validation_runs([f[2] for f in files], held)]


def validate_batch(
    spark: SparkSession, layers: Layers, batch: DataFrame, as_of: dt.date, now: dt.datetime
) -> None:
    """Append a batch of whole raw files to the raw layer and validate their loads in arrival order."""
    shared_dir(spark)
    batch = batch.select(*S.RAW_FIELDS).checkpoint(eager=True)
    files = sorted(
        (r["loaded_at"], r["source_file"], r["load_date"])
        for r in batch.select("loaded_at", "source_file", "load_date").distinct().collect()
    )
    held = loads_held(spark, layers, "silver_orders")
    for run in arrival_runs(files, held):
        rows = batch.where(F.col("source_file").isin([f[1] for f in run]))
        overwrite_partitions(rows, layers.path("raw_orders"), ["load_date", "source_file"])
        Q.backfill_dq(spark, layers, as_of, now, load_dates=[f[2] for f in run])


def start_validation_stream(
    spark: SparkSession,
    source_dir: str,
    layers: Layers,
    checkpoint: str,
    as_of: dt.date,
    now: dt.datetime,
    files_per_trigger: int = 1,
) -> StreamingQuery:
    """Stream raw files from ``source_dir`` (Parquet, arrival order) into silver and the dead letter.

    Progress lives in ``checkpoint``; a restart resumes with the files not yet processed.
    Replaying a batch replaces the same partitions, so it changes nothing.
    """
    stream = (
        spark.readStream.schema(S.RAW_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source_dir)
    )
    return (
        stream.writeStream.foreachBatch(lambda df, _: validate_batch(spark, layers, df, as_of, now))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
