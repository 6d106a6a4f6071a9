"""Per-user, per-purchase, per-product and per-day profiles of the lines.

All are single aggregates with map-side partial aggregation; distinct
counts are planned by Spark as a two-level aggregate, so a hot key is
pre-reduced to its distinct values before its final group is formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions import line_value, sum_or_zero, utc_day, utc_hour
from basketry.session import tasks_for


def user_purchase_summary(lines: DataFrame) -> DataFrame:
    """Lines, purchases, products, units and first/last purchase time per user."""
    return (
        lines.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.countDistinct("purchase_id").alias("purchases"),
            F.countDistinct("product_id").alias("products"),
            sum_or_zero("quantity").alias("units"),
            F.min("purchased_at").alias("first_purchase_at"),
            F.max("purchased_at").alias("last_purchase_at"),
        )
    )


def purchase_summary(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, buyers, products, units, value and time per purchase.

    ``value`` counts only lines whose product is in the catalogue; every
    line counts for the other figures.
    """
    prices = products.where(F.col("product_id").isNotNull()).select("product_id", "price")
    priced = lines.where(F.col("purchase_id").isNotNull()).join(prices, "product_id", "left")
    # Each purchase is whole in one task, and all figures follow from that one shuffle.
    whole = priced.repartition(tasks_for(lines.sparkSession, lines.count()), "purchase_id")
    distinct = lambda column, name: (
        whole.groupBy("purchase_id", column).agg(F.lit(1)).groupBy("purchase_id").agg(F.count(column).alias(name))
    )
    totals = whole.groupBy("purchase_id").agg(
        F.count(F.lit(1)).alias("lines"),
        sum_or_zero("quantity").alias("units"),
        sum_or_zero(line_value()).alias("value"),
        F.min("purchased_at").alias("purchased_at"),
    )
    return (
        totals.join(distinct("user_id", "users"), "purchase_id")
        .join(distinct("product_id", "products"), "purchase_id")
        .select("purchase_id", "lines", "users", "products", "units", "value", "purchased_at")
    )


def shared_purchases(lines: DataFrame) -> DataFrame:
    """Purchases whose lines belong to two or more users, with the users."""
    buyers = (
        lines.where(F.col("purchase_id").isNotNull() & F.col("user_id").isNotNull())
        .select("purchase_id", "user_id")
        .distinct()
    )
    counted = buyers.groupBy("purchase_id").agg(F.count(F.lit(1)).alias("user_count"))
    shared = counted.where(F.col("user_count") >= 2)
    # Only shared purchases gather their user list, and each list is bounded
    # by that purchase's distinct buyers.
    return (
        buyers.join(shared, "purchase_id", "left_semi")
        .groupBy("purchase_id")
        .agg(
            F.count(F.lit(1)).alias("user_count"),
            F.sort_array(F.collect_list("user_id")).alias("user_ids"),
        )
    )


def basket_size_distribution(lines: DataFrame) -> DataFrame:
    """How many purchases have each number of distinct products."""
    sizes = (
        lines.where(F.col("purchase_id").isNotNull())
        .groupBy("purchase_id")
        .agg(F.countDistinct("product_id").alias("basket_size"))
    )
    return sizes.groupBy("basket_size").agg(F.count(F.lit(1)).alias("purchases"))


def product_purchase_counts(lines: DataFrame) -> DataFrame:
    """Distinct purchases containing each product: ``product_id, purchases``."""
    return (
        lines.where(F.col("purchase_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.countDistinct("purchase_id").alias("purchases"))
    )


def repeat_buyers_per_product(lines: DataFrame) -> DataFrame:
    """Buyers per product and how many of them bought it in two or more purchases."""
    per_user = (
        lines.where(
            F.col("user_id").isNotNull() & F.col("purchase_id").isNotNull() & F.col("product_id").isNotNull()
        )
        .groupBy("product_id", "user_id")
        .agg(F.countDistinct("purchase_id").alias("purchases"))
    )
    return per_user.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count(F.when(F.col("purchases") >= 2, True)).alias("repeat_buyers"),
    )


def daily_revenue(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, units and revenue per UTC calendar day of purchase."""
    prices = products.where(F.col("product_id").isNotNull()).select("product_id", "price")
    dated = lines.where(F.col("purchased_at").isNotNull()).join(prices, "product_id", "left")
    return dated.groupBy(utc_day("purchased_at").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"),
        sum_or_zero("quantity").alias("units"),
        sum_or_zero(line_value()).alias("revenue"),
    )


def late_arrivals(lines: DataFrame, threshold_seconds: int = 24 * 3600) -> DataFrame:
    """Lines that reached the platform more than ``threshold_seconds`` after purchase."""
    delay = F.floor(
        (F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("purchased_at"))) / F.lit(1_000_000)
    ).cast("bigint")
    return (
        lines.where(F.col("purchased_at").isNotNull())
        .withColumn("delay_seconds", delay)
        .where(
            F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("purchased_at"))
            > F.lit(threshold_seconds * 1_000_000)
        )
    )


def hourly_line_counts(lines: DataFrame) -> DataFrame:
    """Lines, units and distinct purchases per UTC hour of purchase time."""
    return (
        lines.where(F.col("purchased_at").isNotNull())
        .groupBy(utc_hour("purchased_at").alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            sum_or_zero("quantity").alias("units"),
            F.countDistinct("purchase_id").alias("purchases"),
        )
    )
