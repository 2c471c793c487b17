"""Which customer ids and e-mail addresses belong to the same person.

An order line with a customer id and a valid e-mail links the two.  A person is everything
that such links connect, through however many lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake import schemas as S
from orderlake.operators.components import connected_components
from orderlake.operators.privacy import contact

CUSTOMER, EMAIL = "customer:", "email:"


def _identified(lines: DataFrame) -> DataFrame:
    """``lines`` with ``_customer`` and ``_email``, their identifiers marked by kind; NULL where there is none."""
    customer, email = contact(lines)
    return lines.select(
        "*",
        F.when(customer != "", F.concat(F.lit(CUSTOMER), customer)).alias("_customer"),
        F.concat(F.lit(EMAIL), email).alias("_email"),
    )


def person_identifiers(lines: DataFrame) -> DataFrame:
    """``identifier, person``: every identifier in ``lines`` once; a person is named by their smallest identifier.

    Repeated lines are dropped first, so a customer with very many orders adds only a few links.
    """
    links = _identified(lines).select("_customer", "_email").distinct()
    both = links.where("_customer IS NOT NULL AND _email IS NOT NULL")
    linked = connected_components(both.select(F.col("_customer").alias("a"), F.col("_email").alias("b")))
    every = links.select(F.explode(F.array_compact(F.array("_customer", "_email"))).alias("identifier")).distinct()
    found = every.join(linked, F.col("identifier") == F.col("node"), "left")
    return found.select("identifier", F.coalesce("component", "identifier").alias("person"))


def person_totals(lines: DataFrame, identifiers: DataFrame) -> DataFrame:
    """One row per person: their identifiers, orders and revenue; lines without an identifier are left out.

    Lines are summed by order before they meet ``identifiers``, so a customer with a large part of
    all lines takes no more room than their orders.  The lists grow with a person's identifiers.
    """

    def listed(kind: str) -> Column:
        value = F.when(F.col("identifier").startswith(kind), F.substring("identifier", len(kind) + 1, 1 << 30))
        return F.array_sort(F.collect_list(value))

    persons = identifiers.groupBy("person").agg(listed(CUSTOMER).alias("customer_ids"), listed(EMAIL).alias("emails"))
    known = _identified(lines).select(F.coalesce("_customer", "_email").alias("identifier"), "order_id", "revenue")
    orders = known.where("identifier IS NOT NULL").groupBy("identifier", "order_id").agg(F.sum("revenue").alias("revenue"))
    totals = orders.join(identifiers, "identifier").groupBy("person").agg(
        F.count_distinct("order_id").alias("orders"), F.sum("revenue").cast(S.MONEY).alias("revenue")
    )
    return persons.join(totals, "person").select(
        F.get("customer_ids", F.lit(0)).alias("customer_id"),
        F.get("emails", F.lit(0)).alias("email"),
        "customer_ids",
        "emails",
        "orders",
        "revenue",
    )


def resolve_customers(lines: DataFrame, path: str) -> DataFrame:
    """Persons with their totals; the map from identifiers to persons is stored as Parquet at ``path``."""
    person_identifiers(lines).write.parquet(path)
    return person_totals(lines, lines.sparkSession.read.parquet(path))
