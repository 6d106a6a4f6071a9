"""Data-quality reports on the snapshots and lines.

They find the rows that silently change the analytics: repeated user ids
multiply spend, shared product names merge per-product spend, identical
lines each count, and unvaluable lines drop out of the spend jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.sinks.folders import replace_folder


LINE_COLUMNS = ["purchase_id", "user_id", "product_id", "quantity", "purchased_at", "received_at"]


def distinct_users(users: DataFrame) -> DataFrame:
    """Users rows without exact repeats (all four columns, null equal to null)."""
    return users.select("user_id", "name", "address", "email").distinct()


def user_id_conflicts(users: DataFrame) -> DataFrame:
    """User ids listed more than once, with how many different rows they have."""
    rows = users.groupBy("user_id", "name", "address", "email").agg(F.count(F.lit(1)).alias("n"))
    return (
        rows.groupBy("user_id")
        .agg(F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("row_count") > 1)
    )


def product_name_collisions(products: DataFrame) -> DataFrame:
    """Product names held by two or more products rows, with their ids."""
    named = products.where(F.col("product_name").isNotNull())
    counts = named.groupBy("product_name").agg(F.count(F.lit(1)).alias("product_count"))
    shared = counts.where(F.col("product_count") >= 2)
    return (
        named.join(shared.select("product_name"), "product_name", "left_semi")
        .groupBy("product_name")
        .agg(
            F.count(F.lit(1)).alias("product_count"),
            F.sort_array(F.collect_list("product_id")).alias("product_ids"),
        )
    )


def duplicate_lines_report(lines: DataFrame) -> DataFrame:
    """Groups of identical lines (all six columns) with two or more copies."""
    return (
        lines.groupBy(*LINE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def classify_lines(lines: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Every line with ``reason``: the first failed check, or null if valuable."""
    known_users = (
        users.where(F.col("user_id").isNotNull()).select("user_id").distinct().withColumn("_user_known", F.lit(True))
    )
    known_products = (
        products.where(F.col("product_id").isNotNull()).select("product_id").withColumn("_product_known", F.lit(True))
    )
    checked = lines.join(known_users, "user_id", "left").join(known_products, "product_id", "left")
    reason = (
        F.when(F.col("user_id").isNull(), "null_user")
        .when(F.col("purchase_id").isNull(), "null_purchase")
        .when(F.col("product_id").isNull(), "null_product")
        .when(F.col("quantity").isNull(), "null_quantity")
        .when(F.col("_user_known").isNull(), "unknown_user")
        .when(F.col("_product_known").isNull(), "unknown_product")
    )
    return checked.select(*LINE_COLUMNS, reason.alias("reason"))


def split_lines(lines: DataFrame, users: DataFrame, products: DataFrame, quarantine_path: str, clean_path: str) -> None:
    """Write the lines that the spend jobs can value, and the others with their reason."""
    spark = lines.sparkSession
    checked = classify_lines(lines, users, products).persist()
    bad = checked.where(F.col("reason").isNotNull())
    clean = checked.where(F.col("reason").isNull()).select(*LINE_COLUMNS)
    replace_folder(spark, quarantine_path, bad.write.parquet)
    replace_folder(spark, clean_path, clean.write.parquet)
    checked.unpersist()
