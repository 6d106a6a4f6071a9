"""Warehouse jobs: compare, validate, load and merge platinum customers.

The batch of the day is computed from the lines at current prices; the
warehouse table is a catalog table whose name the caller passes.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry import tables
from basketry.operators import spend
from basketry.plans.analytics import VALUED_LINES_SQL
from basketry.session import run_folder
from basketry.sinks import warehouse
from basketry.sinks.csv import write_csv


def platinum_batch(
    lines: DataFrame, users: DataFrame, products: DataFrame, load_date=None, threshold: int = 10000
) -> DataFrame:
    """Today's platinum customers in the warehouse layout (value as a double, stamped)."""
    today = spend.platinum_customers(lines, users, products, threshold)
    return warehouse.stamp_load_date(
        today.select("user_id", F.col("total_purchase_value").cast("double").alias("total_purchase_value")),
        load_date,
    )


def _batch(spark: SparkSession, folder: str, load_date) -> DataFrame:
    return platinum_batch(
        tables.purchase_lines(spark, folder), tables.users(spark, folder), tables.products(spark, folder), load_date
    )


def validate_platinum_load(spark: SparkSession, folder: str, load_date: dt.date | str | None = None) -> DataFrame:
    """Today's platinum batch checked against the loaded table, each row with its first violation."""
    return warehouse.validate_load(
        _batch(spark, folder, load_date),
        tables.platinum_customers(spark, folder),
        warehouse.PLATINUM_KEY,
        warehouse.PLATINUM_COLUMNS,
    )


VALIDATE_PLATINUM_LOAD_SQL = f"""
WITH {VALUED_LINES_SQL},
b AS (SELECT user_id, CAST(COALESCE(SUM(v), 0) AS DOUBLE) AS total_purchase_value, CURRENT_DATE AS timestamp
      FROM valued GROUP BY user_id HAVING COALESCE(SUM(v), 0) >= 10000)
SELECT b.*, CASE
    WHEN b.user_id IS NULL OR b.total_purchase_value IS NULL OR b.timestamp IS NULL THEN 'null'
    WHEN (SELECT COUNT(*) FROM b b2 WHERE b2.user_id = b.user_id) > 1 THEN 'repeated_key'
    WHEN EXISTS (SELECT 1 FROM platinum_customers p WHERE p.user_id = b.user_id) THEN 'existing_key'
  END AS violation
FROM b
"""


def platinum_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Who is a new, kept or lapsed platinum customer compared with the loaded table."""
    today = spend.platinum_customers(
        tables.purchase_lines(spark, folder), tables.users(spark, folder), tables.products(spark, folder)
    ).select("user_id", F.col("total_purchase_value").alias("current_value"))
    loaded = tables.platinum_customers(spark, folder).select(
        "user_id", F.col("total_purchase_value").alias("loaded_value")
    )
    both = today.join(loaded, "user_id", "full_outer")
    status = (
        F.when(F.col("loaded_value").isNull(), "new")
        .when(F.col("current_value").isNull(), "lapsed")
        .otherwise("kept")
    )
    return both.select("user_id", status.alias("status"), "loaded_value", "current_value")


PLATINUM_STATUS_CHANGES_SQL = f"""
WITH {VALUED_LINES_SQL},
t AS (SELECT user_id, CAST(COALESCE(SUM(v), 0) AS BIGINT) AS current_value
      FROM valued GROUP BY user_id HAVING COALESCE(SUM(v), 0) >= 10000)
SELECT COALESCE(t.user_id, p.user_id) AS user_id,
       CASE WHEN p.user_id IS NULL THEN 'new' WHEN t.user_id IS NULL THEN 'lapsed' ELSE 'kept' END AS status,
       p.total_purchase_value AS loaded_value, t.current_value
FROM t FULL OUTER JOIN platinum_customers p ON t.user_id = p.user_id
"""


def load_platinum_customers(
    spark: SparkSession, folder: str, table: str, load_date=None, refused_path: str | None = None
) -> DataFrame:
    """Append today's new platinum customers to ``table``.

    Writes every refused row with its reason to ``refused_path`` (by default a
    new folder) and returns those rows.
    """
    refused = warehouse.append_validated(
        spark, _batch(spark, folder, load_date), table, warehouse.PLATINUM_KEY, warehouse.PLATINUM_COLUMNS
    )
    write_csv(refused, refused_path or run_folder(spark, "refused-platinum-customers"))
    return refused


def merge_platinum_customers(spark: SparkSession, folder: str, table: str, load_date=None) -> DataFrame:
    """Upsert today's platinum customers into ``table``; returns the merged table."""
    return warehouse.merge_into(
        spark, _batch(spark, folder, load_date), table, warehouse.PLATINUM_KEY, warehouse.PLATINUM_COLUMNS
    )


def big_spenders_batch(lines, users, products, load_date=None, threshold: int = 5000) -> DataFrame:
    pairs = spend.product_big_spenders(lines, users, products, threshold)
    return warehouse.stamp_load_date(
        pairs.select("user_id", "product_name", F.col("total_purchase_value").cast("double").alias("total_purchase_value")),
        load_date,
    )


def load_product_big_spenders(
    spark: SparkSession, folder: str, table: str | None = None, load_date=None, refused_path: str | None = None
) -> DataFrame:
    """Load per-product big spenders into their own table keyed on (user, product name).

    Names longer than 200 characters are refused; refused rows are written with
    their reason to ``refused_path`` (by default a new folder).  Without
    ``table`` a new table is created.  Returns the table after the load.
    """
    if table is None:
        table = f"product_big_spenders_{uuid.uuid4().hex[:12]}"
        warehouse.create_platinum_table(spark, table, run_folder(spark, "product-big-spenders"), per_product=True)
    else:
        warehouse.create_platinum_table(spark, table, per_product=True)
    batch = big_spenders_batch(
        tables.purchase_lines(spark, folder), tables.users(spark, folder), tables.products(spark, folder), load_date
    )
    refused = warehouse.append_validated(
        spark, batch, table, warehouse.BIG_SPENDERS_KEY, warehouse.BIG_SPENDERS_COLUMNS, {"product_name": 200}
    )
    write_csv(refused, refused_path or run_folder(spark, "refused-big-spenders"))
    return spark.table(table)


LOAD_PRODUCT_BIG_SPENDERS_SQL = f"""
WITH {VALUED_LINES_SQL}
SELECT user_id, product_name, CAST(COALESCE(SUM(v), 0) AS DOUBLE) AS total_purchase_value, CURRENT_DATE AS timestamp
FROM valued WHERE product_name IS NOT NULL AND length(product_name) <= 200
GROUP BY user_id, product_name HAVING COALESCE(SUM(v), 0) >= 5000
"""
