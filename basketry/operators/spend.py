"""Spend at current prices: valued lines and their per-user aggregates.

A purchase line is valued at its product's current price and counted once
for every users row carrying its user id (the users snapshot may list an id
twice, and each listing multiplies the spend).  Lines whose user or product
is null or unknown are not valued.

Lines are joined to the catalogue, summed per group, and only the sums are
joined to the users.  Map-side partial aggregation shrinks a reseller account
with a large share of all lines before anything is shuffled by user, and the
second join reuses the partitioning of the sums.  Spark picks the join
strategies from the sizes of the tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions import line_value, sum_or_zero, utc_day
from basketry.operators.relational import at_least


def user_copies(users: DataFrame) -> DataFrame:
    """How many users rows list each user id (``user_id, copies``)."""
    return (
        users.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("copies"))
    )


def enrich_transactions(lines: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Each line joined to every matching users row and to its product.

    Returns ``user_id, purchase_id, product_id, quantity, product_name, price,
    total_purchase_value``; one row per (line, matching users row) pair.
    """
    copies = user_copies(users)
    prices = (
        products.where(F.col("product_id").isNotNull()).select("product_id", "product_name", "price")
    )
    joined = (
        lines.select("user_id", "purchase_id", "product_id", "quantity")
        .join(prices, "product_id")
        .join(copies, "user_id")
    )
    # A user listed n times yields the line n times.
    repeated = joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select(
        "user_id",
        "purchase_id",
        "product_id",
        "quantity",
        "product_name",
        "price",
        line_value().alias("total_purchase_value"),
    )


def summed_values(lines: DataFrame, users: DataFrame, products: DataFrame, *groups: str | Column) -> DataFrame:
    """Spend per user and ``groups``: ``user_id, <groups>, value``.

    ``groups`` are columns of the lines or products.  The value is null when
    all values of the group are.
    """
    known = products.where(F.col("product_id").isNotNull()).select("product_id", "product_name", "price")
    sums = lines.join(known, "product_id").groupBy("user_id", *groups).agg(F.sum(line_value()).alias("value"))
    names = [c for c in sums.columns if c != "value"]
    return sums.join(user_copies(users), "user_id").select(*names, (F.col("value") * F.col("copies")).alias("value"))


def _or_zero(sums: DataFrame) -> DataFrame:
    """The sums as ``total_purchase_value``, 0 where every value was null."""
    names = [c for c in sums.columns if c != "value"]
    return sums.select(*names, F.coalesce("value", F.lit(0).cast("bigint")).alias("total_purchase_value"))


def spend_by_user(lines: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Total purchase value per user (``user_id, total_purchase_value``)."""
    return _or_zero(summed_values(lines, users, products))


def spend_by_user_product(lines: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Total purchase value per user and exact product name.

    Products sharing a name are merged; lines whose product has no name are
    dropped.  Returns ``user_id, product_name, total_purchase_value``.
    """
    named = products.where(F.col("product_name").isNotNull())
    return _or_zero(summed_values(lines, users, named, "product_name"))


def platinum_customers(
    lines: DataFrame, users: DataFrame, products: DataFrame, threshold: int = 10000
) -> DataFrame:
    """Users whose total spend reaches ``threshold`` (inclusive)."""
    return at_least(spend_by_user(lines, users, products), "total_purchase_value", threshold)


def product_big_spenders(
    lines: DataFrame, users: DataFrame, products: DataFrame, threshold: int = 5000
) -> DataFrame:
    """(user, product name) pairs whose spend reaches ``threshold``, over all users."""
    return at_least(spend_by_user_product(lines, users, products), "total_purchase_value", threshold)


def spend_by_product(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, units and revenue per known product (``product_id, lines, units, revenue``)."""
    prices = products.where(F.col("product_id").isNotNull()).select("product_id", "price")
    return (
        lines.select("product_id", "quantity")
        .join(prices, "product_id")
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            sum_or_zero("quantity").alias("units"),
            sum_or_zero(line_value()).alias("revenue"),
        )
    )


def spend_by_product_name(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Products, lines and revenue per exact product name."""
    per_product = spend_by_product(lines, products)
    names = (
        products.where(F.col("product_name").isNotNull()).select("product_id", "product_name")
    )
    return (
        per_product.join(names, "product_id")
        .groupBy("product_name")
        .agg(
            F.count(F.lit(1)).alias("products"),
            F.sum("lines").alias("lines"),
            F.sum("revenue").alias("revenue"),
        )
    )


def spend_by_user_day(lines: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Spend per user and UTC purchase day: ``user_id, day, total_purchase_value``.

    Valued as :func:`spend_by_user` (each users row of the user counts the
    line once); lines without a purchase time are left out.  The daily
    series shows how a customer approaches the platinum threshold.
    """
    dated = lines.where(F.col("purchased_at").isNotNull())
    return _or_zero(summed_values(dated, users, products, utc_day("purchased_at").alias("day")))
