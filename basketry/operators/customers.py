"""How customers buy: grades by recency, frequency and value, and what follows what."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions import line_value
from basketry.operators.ranking import positions
from basketry.operators.spend import user_copies
from basketry.session import staged, tasks_for

GRADES = 5


def grade(df: DataFrame, value: Column) -> Column:
    """A grade of each row from 1 to ``GRADES``, the highest for the greatest values.

    With L of N rows strictly lower, the grade is 1 + GRADES x L / N rounded down.
    It follows from the few values at which the next grade begins, so no task ranks
    all rows.  ``value`` is a whole number; null is lower than any.
    """
    total = df.count()
    lowest = [-(-total * step // GRADES) for step in range(1, GRADES)]
    ordered = positions(df.select(value.alias("value")), F.col("value").asc_nulls_first())
    bounds = {r["position"]: r["value"] for r in ordered.where(F.col("position").isin(lowest)).collect()}
    passed = [F.coalesce(value > F.lit(bounds.get(at)).cast("bigint"), value.isNotNull()).cast("int") for at in lowest]
    return sum(passed, F.lit(1))


def customer_segments(lines: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """When last, how often and for how much each customer bought, each with its grade.

    ``user_id, last_purchase_at, purchases, total_purchase_value, recency_score,
    frequency_score, value_score``; lines count and are valued as in
    :func:`basketry.operators.spend.spend_by_user`.
    """
    prices = products.where(F.col("product_id").isNotNull()).select("product_id", "price")
    customers = (
        lines.join(prices, "product_id")
        .groupBy("user_id")
        .agg(
            F.max("purchased_at").alias("last_purchase_at"),
            F.countDistinct("purchase_id").alias("purchases"),
            F.sum(line_value()).alias("value"),
        )
        .join(user_copies(users), "user_id")
        .select(
            "user_id",
            "last_purchase_at",
            "purchases",
            F.coalesce(F.col("value") * F.col("copies"), F.lit(0)).cast("bigint").alias("total_purchase_value"),
        )
    )
    customers = staged(customers, "customers")
    return customers.withColumns(
        {
            "recency_score": grade(customers, F.unix_micros("last_purchase_at")),
            "frequency_score": grade(customers, F.col("purchases")),
            "value_score": grade(customers, F.col("total_purchase_value")),
        }
    )


def next_purchase_products(lines: DataFrame) -> DataFrame:
    """How often a product was bought in the purchase right after one with another product.

    ``product_id, next_product_id, users, times``.  A user's purchases follow each other by
    their first line's time, then by id.  All purchases are numbered in one order by user
    and time, so a customer with very many of them is spread over tasks.
    """
    whole = lines.where(
        "user_id is not null and purchase_id is not null and product_id is not null and purchased_at is not null"
    ).repartition(tasks_for(lines.sparkSession, lines.count()), "user_id", "purchase_id")
    purchases = whole.groupBy("user_id", "purchase_id").agg(F.min("purchased_at").alias("first_at"))
    order = positions(purchases, F.col("user_id"), F.col("first_at"), F.col("purchase_id"))
    items = staged(
        whole.select("user_id", "purchase_id", "product_id")
        .distinct()
        .join(order, ["user_id", "purchase_id"])
        .select("user_id", "position", "product_id"),
        "purchase-order",
    )
    sizes = items.groupBy("user_id", "position").agg(F.count(F.lit(1)).alias("size"))
    pairs = sizes.agg(F.sum(F.col("size") * F.col("size"))).first()[0] or 0  # about as many as successive purchases give
    tasks = tasks_for(lines.sparkSession, pairs)
    following = items.select("user_id", (F.col("position") - 1).alias("position"), F.col("product_id").alias("next_product_id"))
    return (
        items.repartition(tasks, "user_id", "position")
        .join(following, ["user_id", "position"])
        # All that is counted of a pair is in one task, so both counts follow from this one shuffle.
        .repartition(tasks, "product_id", "next_product_id")
        .groupBy("product_id", "next_product_id", "user_id")
        .agg(F.count(F.lit(1)).alias("times"))
        .groupBy("product_id", "next_product_id")
        .agg(F.count(F.lit(1)).alias("users"), F.sum("times").alias("times"))
    )
