"""Declared schemas of the input tables and of the warehouse tables.

Reading with a declared schema skips type inference and makes a column land
where its name says, whatever order a file lists columns in.
"""

from pyspark.sql import types as T

USERS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("email", T.StringType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("product_description", T.StringType()),
        T.StructField("price", T.LongType()),
    ]
)

# Transaction records as the source API and the lake CSV files carry them.
TRANSACTIONS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("purchase_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.LongType()),
    ]
)

# Purchase lines as the platform stores them, with event and arrival time.
PURCHASE_LINES = T.StructType(
    [
        T.StructField("purchase_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("purchased_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

API_PAYLOADS = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

LAKE_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("content", T.StringType()),
    ]
)

PLATINUM_CUSTOMERS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("total_purchase_value", T.DoubleType()),
        T.StructField("timestamp", T.DateType()),
    ]
)

PRODUCT_BIG_SPENDERS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("total_purchase_value", T.DoubleType()),
        T.StructField("timestamp", T.DateType()),
    ]
)

# The record schema of each source endpoint, keyed by endpoint and dataset name.
DATASETS = {"users": USERS, "products": PRODUCTS, "transactions": TRANSACTIONS}
