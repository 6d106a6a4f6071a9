"""Prices over time, from the catalogue pages fetched again and again.

The catalogue itself keeps only current prices.  Its fetched pages tell since when a
product has had each price, and so what a line cost on the day it was bought.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions import line_value
from basketry.operators.asof import as_of_join
from basketry.operators.spend import user_copies
from basketry.sources.payloads import extract_records


def price_history(payloads: DataFrame) -> DataFrame:
    """``product_id, price, valid_from, valid_to``, a row per unbroken run of one price.

    ``valid_to`` is when the next price was first seen, null for the current one.  Of
    several prices fetched at one time, the last of the page with the largest id counts.
    """
    seen = (
        extract_records(payloads, "products", ("payload_id", "fetched_at", "place"))
        .where("product_id is not null and price is not null and fetched_at is not null")
        .groupBy("product_id", "fetched_at")
        .agg(F.max_by("price", F.struct("payload_id", "place")).alias("price"))
    )
    by_time = Window.partitionBy("product_id").orderBy("fetched_at")
    changes = seen.withColumn("before", F.lag("price").over(by_time)).where("not price <=> before")
    return changes.select(
        "product_id",
        "price",
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(by_time).alias("valid_to"),
    )


def spend_at_past_prices(lines: DataFrame, users: DataFrame, products: DataFrame, history: DataFrame) -> DataFrame:
    """Spend per user at the prices of the purchase time and at current ones.

    ``user_id, past_value, current_value``.  A line bought at a time that ``history`` does
    not cover is valued at the current price.  The periods of a product leave no gaps.
    """
    prices = products.where(F.col("product_id").isNotNull()).select("product_id", "price")
    valued = lines.join(prices, "product_id").select("product_id", "purchased_at", "user_id", "quantity", "price")
    dated = as_of_join(
        valued, history.withColumnRenamed("price", "past_price"), "product_id", "purchased_at", "valid_from", ["past_price"]
    )
    sums = dated.groupBy("user_id").agg(
        F.sum(line_value(price=F.coalesce("past_price", "price"))).alias("past"), F.sum(line_value()).alias("current")
    )
    total = lambda name: F.coalesce(F.col(name) * F.col("copies"), F.lit(0)).cast("bigint").alias(f"{name}_value")
    return sums.join(user_copies(users), "user_id").select("user_id", total("past"), total("current"))
