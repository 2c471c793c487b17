"""Publishing repaired dead letters and erasing customers: changes to rows that the layers already hold.

Both rewrite only the loads that change, and both may be repeated after a failure.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import schemas as S
from orderlake.operators import privacy
from orderlake.operators.repair import REJECTED, repaired_rows
from orderlake.plans.order_index import has_index, index_loads
from orderlake.plans.quality import refresh_marts
from orderlake.sources.layers import (
    LAYER_PARTITIONS,
    SILVER_SORT,
    Layers,
    loads_present,
    overwrite_loads,
    overwrite_partitions,
    read_layer,
)
from orderlake.sources.tables import shared_dir


def _without(rows: DataFrame, others: DataFrame) -> DataFrame:
    """Rows that equal none of ``others``; NULLs are equal."""
    renamed = others.select([F.col(c).alias(f"_{c}") for c in others.columns]).distinct()
    return rows.join(renamed, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in others.columns], "left_anti")


def repair_dead_letters(spark: SparkSession, layers: Layers, as_of: dt.date) -> DataFrame:
    """Repair what can be repaired, move it from the dead letter to silver, and refresh the marts; return these rows.

    Silver is written first.  If the run fails before the dead letter is, the next one repairs the
    same records and replaces the rows already added.
    """
    shared_dir(spark)
    dead, silver = read_layer(spark, layers, "dead_letter"), read_layer(spark, layers, "silver_orders")
    repaired = repaired_rows(dead, silver.select("order_id", "load_date"), as_of).checkpoint()
    rows, loads = repaired.select(*S.SILVER_FIELDS), loads_present(repaired)
    if not loads:
        return rows
    changed = F.col("load_date").isin(loads)
    after = _without(silver.where(changed), rows).unionByName(rows).checkpoint()
    left = _without(dead.where(changed), repaired.select(*REJECTED, "source_file", "load_date")).checkpoint()
    overwrite_loads(spark, after, layers.path("silver_orders"), loads, sort=SILVER_SORT)
    overwrite_loads(spark, left, layers.path("dead_letter"), loads)
    if has_index(spark, layers):
        index_loads(spark, layers, loads)
    refresh_marts(spark, layers)
    return rows


def erase_customers(spark: SparkSession, layers: Layers, customers: Sequence[str]) -> DataFrame:
    """Erase the personal data of ``customers`` from raw, silver and the dead letter; count the rows by table and load.

    See ``operators.privacy`` for the rows that are theirs.  Sales stay, and the marts are refreshed.
    Rows found by an e-mail alone are erased first, in all tables, while the rows that link it to a
    customer are still there.  So a run that failed halfway may simply be repeated.
    """
    shared_dir(spark)
    names = ("raw_orders", "silver_orders", "dead_letter")
    emails = privacy.customer_emails([read_layer(spark, layers, name) for name in names], customers).checkpoint()
    counts: Counter = Counter()
    for mark in (lambda t: privacy.mark_by_email(t, customers, emails), lambda t: privacy.mark_by_id(t, customers)):
        for name in names:
            counts.update({(name, load): n for load, n in _erase(spark, layers, name, mark).items()})
    if counts:
        refresh_marts(spark, layers)
    rows = [(name, load, n) for (name, load), n in sorted(counts.items())]
    return spark.createDataFrame(rows, "table_name string, load_date date, rows_erased long")


def _erase(spark: SparkSession, layers: Layers, name: str, mark: Callable[[DataFrame], DataFrame]) -> dict[dt.date, int]:
    """Erase the marked rows of one layer, rewriting only loads that have some; return their number by load."""
    table = read_layer(spark, layers, name)
    by_load = mark(table).where(privacy.THEIRS).groupBy("load_date").count()
    found = {r["load_date"]: r["count"] for r in by_load.collect()}
    if found:
        rows = mark(table.where(F.col("load_date").isin(list(found))))
        erased = privacy.erase_marked(rows).select(*table.columns).checkpoint()
        sort = SILVER_SORT if name == "silver_orders" else None
        overwrite_partitions(erased, layers.path(name), LAYER_PARTITIONS[name], sort=sort)
    return found
