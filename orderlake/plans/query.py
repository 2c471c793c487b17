"""Ad-hoc, parameterised questions over the marts and the line fact.

The marts are exposed as temporary views named ``fct_orders``, ``fct_daily_revenue``,
``dim_product`` and ``dim_store``; a question is Spark SQL with named parameter markers
(``:start``), bound by ``args`` so values are never spliced into the text.
"""

from __future__ import annotations

from typing import Any

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import marts as M

VIEWS = ("fct_orders", "fct_daily_revenue", "dim_product", "dim_store")


def register_marts(silver: DataFrame, marts: dict[str, DataFrame] | None = None) -> list[str]:
    """Expose the marts as temporary views; stored marts may be passed in place of building them."""
    built = {
        "fct_orders": M.fct_orders(silver),
        "fct_daily_revenue": M.fct_daily_revenue(silver),
        "dim_product": M.dim_product(silver),
        "dim_store": M.dim_store(silver),
    }
    built.update(marts or {})
    for name in VIEWS:
        built[name].createOrReplaceTempView(name)
    return list(VIEWS)


def query_marts(spark: SparkSession, sql: str, args: dict[str, Any] | None = None) -> DataFrame:
    """Run one read-only question (a ``SELECT`` or ``WITH`` query) with bound parameters."""
    words = sql.split(None, 1)
    if not words or words[0].upper() not in ("SELECT", "WITH"):
        raise ValueError("only SELECT or WITH queries may be run over the marts")
    try:
        # Spark's grammar allows no command inside parentheses, whatever precedes it.
        spark.sql(f"SELECT * FROM (\n{sql.rstrip().rstrip(';')}\n) AS question LIMIT 0", args=args or {})
    except ParseException as error:
        raise ValueError(f"not a query that only reads: {error}") from error
    return spark.sql(sql, args=args or {})
