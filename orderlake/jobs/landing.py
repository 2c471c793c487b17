"""Landing-bucket and ledger jobs over the object listing, arrival events and the load ledger.

Clocks default to the latest instant recorded in the table a job reads, so results are
repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import schemas as S
from orderlake.functions.parsing import utc_date
from orderlake.jobs import sqltext as Q
from orderlake.jobs.common import max_instant, table
from orderlake.jobs.layers import layers_from_tables
from orderlake.operators import landing as L
from orderlake.operators import ledger as G
from orderlake.sources.layers import append_rows, overwrite_table, read_layer
from orderlake.sources.tables import shared_dir

_BASE = "regexp_extract({c}, '([^/]*)$', 1)"
_DIGITS = (
    "CASE WHEN regexp_full_match(lower({fn}), 'orders_[0-9]{{8}}[.]csv') THEN substring({fn}, 8, 8) END"
)


def _base(c: str) -> str:
    return _BASE.format(c=c)


def _digits(fn: str) -> str:
    return _DIGITS.format(fn=fn)


def landing_file_dates(spark: SparkSession, root: str) -> DataFrame:
    """Which landing objects the loader takes, their file names and load dates."""
    return L.landing_file_dates(table(spark, root, "landing_objects"))


LANDING_FILE_DATES_SQL = f"""
SELECT object_name, sel AS selected, fn AS file_name,
  CASE WHEN sel THEN CASE WHEN dg IS NULL THEN 'fallback' WHEN nd IS NULL THEN 'invalid' ELSE 'name' END END AS date_source,
  CASE WHEN sel THEN CASE WHEN dg IS NULL THEN CAST(created_at AS DATE) ELSE nd END END AS load_date
FROM (
  SELECT *, CAST(try_strptime(dg, '%Y%m%d') AS DATE) AS nd FROM (
    SELECT *, starts_with(object_name, 'incoming/') AND ends_with(lower(object_name), '.csv') AS sel,
      {_base('object_name')} AS fn, {_digits(_base('object_name'))} AS dg
    FROM landing_objects))
"""


def header_check(spark: SparkSession, root: str) -> DataFrame:
    """Missing and extra columns of each landed CSV header."""
    return L.header_check(table(spark, root, "landing_objects"))


_REQUIRED = "[" + ", ".join(f"'{c}'" for c in sorted(S.CSV_FIELDS)) + "]"

HEADER_CHECK_SQL = f"""
SELECT object_name,
  list_filter({_REQUIRED}, lambda r: NOT list_contains(names, r)) AS missing_columns,
  list_filter(names, lambda x: NOT list_contains({_REQUIRED}, x)) AS extra_columns,
  len(list_filter({_REQUIRED}, lambda r: NOT list_contains(names, r))) = 0 AS ok
FROM (SELECT object_name, list_transform(string_split(header_line, ','), lambda x: lower({Q.utrim('x')})) AS names
      FROM landing_objects WHERE ends_with(lower(object_name), '.csv') AND header_line IS NOT NULL)
"""


def oversized_files(spark: SparkSession, root: str) -> DataFrame:
    """Records per loaded file against the 5,000,000-row limit."""
    return L.oversized_files(table(spark, root, "raw_orders"), 5_000_000)


OVERSIZED_FILES_SQL = """
SELECT source_file, load_date, count(*) AS records, count(*) > 5000000 AS over_limit
FROM raw_orders GROUP BY source_file, load_date
"""


def archive_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Archive path of every successfully processed file."""
    return L.archive_manifest(table(spark, root, "load_ledger"))


ARCHIVE_MANIFEST_SQL = f"""
SELECT pipeline_id, object_name,
  'archive/' || strftime(coalesce(CAST(try_strptime({_digits('file_name')}, '%Y%m%d') AS DATE), CAST(processed_at AS DATE)), '%Y/%m/%d')
  || '/' || file_name AS archive_path
FROM load_ledger WHERE pipeline_status = 'SUCCESS'
"""


def stale_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """Objects left in ``incoming/`` for a week or more, as of the newest object's creation."""
    objects = table(spark, root, "landing_objects")
    return L.stale_landing_files(objects, max_instant(objects, "created_at"), 7)


STALE_LANDING_FILES_SQL = """
WITH n AS (SELECT max(created_at) AS now FROM landing_objects)
SELECT object_name, created_at, CAST(floor((epoch_us(n.now) - epoch_us(created_at)) / 86400000000) AS INTEGER) AS age_days
FROM landing_objects, n
WHERE starts_with(object_name, 'incoming/') AND epoch_us(n.now) - epoch_us(created_at) >= 7 * 86400000000
"""


def missing_loads(spark: SparkSession, root: str) -> DataFrame:
    """Arrival status of every day's file over the span of the recorded events."""
    events = table(spark, root, "file_events")
    span = events.agg(F.min(utc_date(F.col("arrived_at"))), F.max(utc_date(F.col("arrived_at")))).first()
    return L.missing_loads(events, span[0], span[1])


MISSING_LOADS_SQL = """
WITH b AS (SELECT CAST(min(arrived_at) AS DATE) AS s, CAST(max(arrived_at) AS DATE) AS e FROM file_events),
days AS (SELECT CAST(unnest(generate_series(CAST(s AS TIMESTAMP), CAST(e AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS load_day FROM b),
arr AS (
  SELECT CAST(try_strptime(regexp_extract(lower(object_name), '^incoming/orders_([0-9]{8})[.]csv$', 1), '%Y%m%d') AS DATE) AS load_day,
    min(arrived_at) AS first_arrival
  FROM file_events WHERE regexp_full_match(lower(object_name), 'incoming/orders_[0-9]{8}[.]csv') GROUP BY 1)
SELECT load_day, first_arrival,
  CASE WHEN first_arrival IS NULL THEN 'missing'
       WHEN first_arrival < timezone('Asia/Kolkata', CAST(load_day AS TIMESTAMP) + INTERVAL 10 HOUR) THEN 'on_time'
       ELSE 'late' END AS status
FROM days LEFT JOIN arr USING (load_day)
"""


def unfinished_files(spark: SparkSession, root: str) -> DataFrame:
    """Failed runs and runs stuck in progress, as of the latest ledger entry."""
    ledger = table(spark, root, "load_ledger")
    return G.unfinished_files(ledger, max_instant(ledger, "processed_at"))


UNFINISHED_FILES_SQL = """
SELECT pipeline_id, file_name, object_name, generation, pipeline_status, processed_at FROM load_ledger
WHERE pipeline_status = 'FAILED' OR (pipeline_status = 'IN_PROGRESS'
  AND processed_at < (SELECT max(processed_at) FROM load_ledger) - INTERVAL 540 SECOND)
"""


def fail_stuck_runs(spark: SparkSession, root: str) -> DataFrame:
    """Mark stuck runs FAILED in a working copy of the ledger and store it; return the stored ledger."""
    layers = layers_from_tables(spark, root, "ledger-recovery", copy=("load_ledger",), read_in_place=())
    ledger = read_layer(spark, layers, "load_ledger")
    now = max_instant(ledger, "processed_at")
    shared_dir(spark)
    # The new ledger replaces the table it is read from, so materialise it first.
    updated = G.fail_stuck_runs(ledger, now).checkpoint(eager=True)
    overwrite_table(updated, layers.path("load_ledger"))
    return read_layer(spark, layers, "load_ledger")


FAIL_STUCK_RUNS_SQL = """
WITH n AS (SELECT max(processed_at) AS now FROM load_ledger)
SELECT pipeline_id, event_id, dedupe_key, bucket_name, object_name, generation, file_name,
  CASE WHEN stuck THEN 'FAILED' ELSE pipeline_status END AS pipeline_status, processed_at,
  CASE WHEN stuck THEN now ELSE updated_at END AS updated_at
FROM (SELECT l.*, n.now, pipeline_status = 'IN_PROGRESS' AND processed_at < n.now - INTERVAL 540 SECOND AS stuck
      FROM load_ledger l, n)
"""


def claim_files(spark: SparkSession, root: str) -> DataFrame:
    """Claim the new file events in a working copy of the ledger; return the claimed rows."""
    layers = layers_from_tables(spark, root, "claims", copy=("load_ledger",), read_in_place=())
    events = table(spark, root, "file_events")
    now = max_instant(events, "arrived_at")
    shared_dir(spark)
    claimed = G.claim_files(events, read_layer(spark, layers, "load_ledger"), now).checkpoint(eager=True)
    append_rows(claimed.withColumn("updated_at", F.lit(None).cast("timestamp")), layers.path("load_ledger"))
    return claimed


_RUN_ID = (
    "substring(h, 1, 8) || '-' || substring(h, 9, 4) || '-' || substring(h, 13, 4) || '-' || "
    "substring(h, 17, 4) || '-' || substring(h, 21, 12)"
)

CLAIM_FILES_SQL = f"""
WITH c AS (
  SELECT e.*, bucket_name || '/' || object_name || '/' || generation AS dedupe_key, {_base('object_name')} AS file_name
  FROM file_events e
  WHERE starts_with(object_name, 'incoming/') AND ends_with(lower(object_name), '.csv')),
n AS (
  SELECT * FROM c
  WHERE event_id NOT IN (SELECT event_id FROM load_ledger)
    AND dedupe_key NOT IN (SELECT dedupe_key FROM load_ledger)
    AND file_name NOT IN (SELECT file_name FROM load_ledger)),
f AS (SELECT * FROM n QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY arrived_at, event_id) = 1),
p AS (SELECT *, sha256(dedupe_key || chr(1) || event_id) AS h
      FROM f QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrived_at, file_name) = 1)
SELECT {_RUN_ID} AS pipeline_id, event_id, dedupe_key, bucket_name, object_name, generation, file_name,
  'IN_PROGRESS' AS pipeline_status, (SELECT max(arrived_at) FROM file_events) AS processed_at
FROM p
"""
