"""Setting up a working copy of the layers from a folder of given tables.

Jobs that must write (replace partitions, overwrite marts, append to the ledger) never
touch the given tables: they build a fresh set of layers under the warehouse root, copy
the tables they will change into it with the layer's partitioning, and read the rest in
place.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession

from orderlake.sources.layers import Layers, copy_into_layer, create_layer_tables, run_concurrently
from orderlake.sources.tables import fresh_dir, read_table, table_path


def layers_from_tables(
    spark: SparkSession,
    root: str,
    label: str,
    copy: Iterable[str] = (),
    read_in_place: Iterable[str] = ("raw_orders",),
    history: Iterable[str] = (),
) -> Layers:
    """Fresh layers under the warehouse.

    ``copy`` tables are written in, ``read_in_place`` ones only read, and ``history`` ones
    continued: new loads are written beside them.
    """
    copy = list(copy)
    paths = {name: table_path(root, name) for name in read_in_place if name not in copy}
    layers = Layers(root=fresh_dir(spark, label), paths=paths, history={name: table_path(root, name) for name in history})
    run_concurrently([_copier(spark, root, layers, name) for name in copy])
    create_layer_tables(spark, layers)
    return layers


def _copier(spark: SparkSession, root: str, layers: Layers, name: str):
    return lambda: copy_into_layer(spark, read_table(spark, root, name), layers, name)
