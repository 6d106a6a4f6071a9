"""Reading the shop's tables from a folder of Parquet files.

Each table is one Parquet dataset named after it (``<folder>/<name>.parquet``).
Only the declared columns are selected, so the scan's ReadSchema stays as
narrow as the query lets Catalyst prune it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry import schemas

_SCHEMAS = {
    "users": schemas.USERS,
    "products": schemas.PRODUCTS,
    "purchase_lines": schemas.PURCHASE_LINES,
    "api_payloads": schemas.API_PAYLOADS,
    "lake_files": schemas.LAKE_FILES,
    "platinum_customers": schemas.PLATINUM_CUSTOMERS,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared column types."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    schema = _SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def users(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "users")


def products(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "products")


def purchase_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "purchase_lines")


def api_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "api_payloads")


def lake_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "lake_files")


def platinum_customers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "platinum_customers")
