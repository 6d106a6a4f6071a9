"""Read-only analytics jobs over a folder of shop tables.

Each job takes the session and the folder holding the Parquet tables and
returns a lazy DataFrame.  Where the result can be stated in SQL, the
module keeps that statement beside the job (``*_SQL``); the tests run it on
DuckDB over the same files and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry import tables
from basketry.operators import matrices, quality, ranking, spend, summaries
from basketry.session import run_folder

# Valued lines in SQL: every line joined to each users row of its user and
# to its product; value = quantity x price.
VALUED_LINES_SQL = """
valued AS (
    SELECT l.user_id, l.purchase_id, l.product_id, l.quantity, p.product_name, p.price,
           l.quantity * p.price AS v
    FROM purchase_lines l
    JOIN users u ON l.user_id = u.user_id
    JOIN products p ON l.product_id = p.product_id
)"""


def _spend_inputs(spark: SparkSession, folder: str):
    return tables.purchase_lines(spark, folder), tables.users(spark, folder), tables.products(spark, folder)


# --- spend -----------------------------------------------------------------


def enriched_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase lines joined to their users rows and product, with their value."""
    return spend.enrich_transactions(*_spend_inputs(spark, folder))


ENRICHED_LINES_SQL = f"""
WITH {VALUED_LINES_SQL}
SELECT user_id, purchase_id, product_id, quantity, product_name, price, v AS total_purchase_value
FROM valued
"""


def spend_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Total purchase value per user at current prices."""
    return spend.spend_by_user(*_spend_inputs(spark, folder))


SPEND_BY_USER_SQL = f"""
WITH {VALUED_LINES_SQL}
SELECT user_id, CAST(COALESCE(SUM(v), 0) AS BIGINT) AS total_purchase_value
FROM valued GROUP BY user_id
"""


def spend_by_user_product(spark: SparkSession, folder: str) -> DataFrame:
    """Total purchase value per user and exact product name."""
    return spend.spend_by_user_product(*_spend_inputs(spark, folder))


SPEND_BY_USER_PRODUCT_SQL = f"""
WITH {VALUED_LINES_SQL}
SELECT user_id, product_name, CAST(COALESCE(SUM(v), 0) AS BIGINT) AS total_purchase_value
FROM valued WHERE product_name IS NOT NULL GROUP BY user_id, product_name
"""


def spend_by_user_day(spark: SparkSession, folder: str) -> DataFrame:
    """Spend per user and UTC purchase day at current prices."""
    return spend.spend_by_user_day(*_spend_inputs(spark, folder))


SPEND_BY_USER_DAY_SQL = """
SELECT l.user_id, CAST(timezone('UTC', l.purchased_at) AS DATE) AS day,
       CAST(COALESCE(SUM(l.quantity * p.price), 0) AS BIGINT) AS total_purchase_value
FROM purchase_lines l
JOIN users u ON l.user_id = u.user_id
JOIN products p ON l.product_id = p.product_id
WHERE l.purchased_at IS NOT NULL
GROUP BY 1, 2
"""


def platinum_customers(spark: SparkSession, folder: str, threshold: int = 10000) -> DataFrame:
    """Users whose spend at current prices reaches the platinum threshold."""
    return spend.platinum_customers(*_spend_inputs(spark, folder), threshold=threshold)


PLATINUM_CUSTOMERS_SQL = f"""
WITH {VALUED_LINES_SQL}
SELECT user_id, CAST(COALESCE(SUM(v), 0) AS BIGINT) AS total_purchase_value
FROM valued GROUP BY user_id HAVING COALESCE(SUM(v), 0) >= 10000
"""


def product_big_spenders(spark: SparkSession, folder: str, threshold: int = 5000) -> DataFrame:
    """(user, product name) pairs whose spend reaches the per-product threshold."""
    return spend.product_big_spenders(*_spend_inputs(spark, folder), threshold=threshold)


PRODUCT_BIG_SPENDERS_SQL = f"""
WITH {VALUED_LINES_SQL}
SELECT user_id, product_name, CAST(COALESCE(SUM(v), 0) AS BIGINT) AS total_purchase_value
FROM valued WHERE product_name IS NOT NULL GROUP BY user_id, product_name
HAVING COALESCE(SUM(v), 0) >= 5000
"""


def spend_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, units and revenue per product at current prices."""
    return spend.spend_by_product(tables.purchase_lines(spark, folder), tables.products(spark, folder))


SPEND_BY_PRODUCT_SQL = """
SELECT l.product_id, COUNT(*) AS lines,
       CAST(COALESCE(SUM(l.quantity), 0) AS BIGINT) AS units,
       CAST(COALESCE(SUM(l.quantity * p.price), 0) AS BIGINT) AS revenue
FROM purchase_lines l JOIN products p ON l.product_id = p.product_id
GROUP BY l.product_id
"""


def spend_by_product_name(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per product name, merging products that share a name."""
    return spend.spend_by_product_name(tables.purchase_lines(spark, folder), tables.products(spark, folder))


SPEND_BY_PRODUCT_NAME_SQL = """
SELECT p.product_name, COUNT(DISTINCT l.product_id) AS products, COUNT(*) AS lines,
       CAST(COALESCE(SUM(l.quantity * p.price), 0) AS BIGINT) AS revenue
FROM purchase_lines l JOIN products p ON l.product_id = p.product_id
WHERE p.product_name IS NOT NULL
GROUP BY p.product_name
"""


def top_spenders(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The k highest-spending users, ties sharing a rank."""
    return ranking.top_k(spend.spend_by_user(*_spend_inputs(spark, folder)), "total_purchase_value", k)


TOP_SPENDERS_SQL = f"""
WITH {VALUED_LINES_SQL},
s AS (SELECT user_id, CAST(COALESCE(SUM(v), 0) AS BIGINT) AS total_purchase_value FROM valued GROUP BY user_id),
r AS (SELECT *, CAST(RANK() OVER (ORDER BY total_purchase_value DESC) AS BIGINT) AS rank FROM s)
SELECT * FROM r WHERE rank <= 100
"""


def top_spenders_per_product(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """For each product name, the k users who spent most on it."""
    per_pair = spend.spend_by_user_product(*_spend_inputs(spark, folder))
    return ranking.top_k(per_pair, "total_purchase_value", k, groups=["product_name"]).select(
        "product_name", "user_id", "total_purchase_value", "rank"
    )


TOP_SPENDERS_PER_PRODUCT_SQL = f"""
WITH {VALUED_LINES_SQL},
s AS (SELECT product_name, user_id, CAST(COALESCE(SUM(v), 0) AS BIGINT) AS total_purchase_value
      FROM valued WHERE product_name IS NOT NULL GROUP BY product_name, user_id),
r AS (SELECT *, CAST(RANK() OVER (PARTITION BY product_name ORDER BY total_purchase_value DESC) AS BIGINT) AS rank FROM s)
SELECT * FROM r WHERE rank <= 3
"""


# --- matrices --------------------------------------------------------------


def basket_matrix_long(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase-by-product line counts, one row per non-empty cell."""
    return matrices.basket_line_counts(tables.purchase_lines(spark, folder))


BASKET_MATRIX_LONG_SQL = """
SELECT purchase_id, product_id, COUNT(quantity) AS line_count
FROM purchase_lines WHERE purchase_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY purchase_id, product_id
"""


def basket_mean_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Mean quantity per purchase and product, in long form."""
    return matrices.basket_mean_quantity(tables.purchase_lines(spark, folder))


BASKET_MEAN_QUANTITY_SQL = """
SELECT purchase_id, product_id, AVG(quantity) AS mean_quantity
FROM purchase_lines WHERE purchase_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY purchase_id, product_id
"""


def user_product_matrix_long(spark: SparkSession, folder: str) -> DataFrame:
    """User-by-product summed quantities, one row per non-empty cell."""
    return matrices.user_product_quantities(tables.purchase_lines(spark, folder))


USER_PRODUCT_MATRIX_LONG_SQL = """
SELECT user_id, product_id, CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS quantity
FROM purchase_lines WHERE user_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY user_id, product_id
"""


def pivot_domain(spark: SparkSession, folder: str) -> DataFrame:
    """The ordered product columns of the wide matrices."""
    return matrices.pivot_domain(tables.purchase_lines(spark, folder))


PIVOT_DOMAIN_SQL = """
SELECT product_id, CAST(ROW_NUMBER() OVER (ORDER BY product_id) AS BIGINT) AS position,
       CAST(product_id AS VARCHAR) || '_product_id' AS column_name
FROM (SELECT DISTINCT product_id FROM purchase_lines
      WHERE purchase_id IS NOT NULL AND product_id IS NOT NULL)
"""


def basket_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Wide purchase-by-product matrix of line counts, keyed by purchase_id."""
    return matrices.basket_matrix(tables.purchase_lines(spark, folder))


def user_product_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Wide user-by-product matrix of summed quantities, keyed by user_id."""
    return matrices.user_product_matrix(tables.purchase_lines(spark, folder))


def basket_matrix_export(spark: SparkSession, folder: str) -> DataFrame:
    """The basket matrix in the original export layout: rows by purchase, no key column."""
    cells = matrices.basket_line_counts(tables.purchase_lines(spark, folder))
    return matrices.ordered_values(cells, "purchase_id", "line_count")


# --- profiles --------------------------------------------------------------


def user_purchase_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user activity profile from the purchase lines."""
    return summaries.user_purchase_summary(tables.purchase_lines(spark, folder))


USER_PURCHASE_SUMMARY_SQL = """
SELECT user_id, COUNT(*) AS lines, COUNT(DISTINCT purchase_id) AS purchases,
       COUNT(DISTINCT product_id) AS products, CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS units,
       MIN(purchased_at) AS first_purchase_at, MAX(purchased_at) AS last_purchase_at
FROM purchase_lines WHERE user_id IS NOT NULL GROUP BY user_id
"""


def purchase_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-purchase basket profile."""
    return summaries.purchase_summary(tables.purchase_lines(spark, folder), tables.products(spark, folder))


PURCHASE_SUMMARY_SQL = """
SELECT l.purchase_id, COUNT(*) AS lines, COUNT(DISTINCT l.user_id) AS users,
       COUNT(DISTINCT l.product_id) AS products, CAST(COALESCE(SUM(l.quantity), 0) AS BIGINT) AS units,
       CAST(COALESCE(SUM(l.quantity * p.price), 0) AS BIGINT) AS value, MIN(l.purchased_at) AS purchased_at
FROM purchase_lines l LEFT JOIN products p ON l.product_id = p.product_id
WHERE l.purchase_id IS NOT NULL GROUP BY l.purchase_id
"""


def shared_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases whose lines belong to more than one user."""
    return summaries.shared_purchases(tables.purchase_lines(spark, folder))


SHARED_PURCHASES_SQL = """
SELECT purchase_id, COUNT(*) AS user_count, LIST(user_id ORDER BY user_id) AS user_ids
FROM (SELECT DISTINCT purchase_id, user_id FROM purchase_lines
      WHERE purchase_id IS NOT NULL AND user_id IS NOT NULL)
GROUP BY purchase_id HAVING COUNT(*) >= 2
"""


def basket_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """How many purchases contain one, two, three or more distinct products."""
    return summaries.basket_size_distribution(tables.purchase_lines(spark, folder))


BASKET_SIZE_DISTRIBUTION_SQL = """
SELECT basket_size, COUNT(*) AS purchases
FROM (SELECT purchase_id, COUNT(DISTINCT product_id) AS basket_size FROM purchase_lines
      WHERE purchase_id IS NOT NULL GROUP BY purchase_id)
GROUP BY basket_size
"""


def popular_products(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The products found in the most purchases, ties sharing a rank."""
    counts = summaries.product_purchase_counts(tables.purchase_lines(spark, folder))
    return ranking.top_k(counts, "purchases", k)


POPULAR_PRODUCTS_SQL = """
WITH c AS (SELECT product_id, COUNT(DISTINCT purchase_id) AS purchases FROM purchase_lines
           WHERE purchase_id IS NOT NULL AND product_id IS NOT NULL GROUP BY product_id),
r AS (SELECT *, CAST(RANK() OVER (ORDER BY purchases DESC) AS BIGINT) AS rank FROM c)
SELECT * FROM r WHERE rank <= 20
"""


def repeat_buyers_per_product(spark: SparkSession, folder: str) -> DataFrame:
    """Per product, its buyers and how many bought it in two or more purchases."""
    return summaries.repeat_buyers_per_product(tables.purchase_lines(spark, folder))


REPEAT_BUYERS_PER_PRODUCT_SQL = """
SELECT product_id, COUNT(*) AS buyers, COUNT(*) FILTER (WHERE n >= 2) AS repeat_buyers
FROM (SELECT product_id, user_id, COUNT(DISTINCT purchase_id) AS n FROM purchase_lines
      WHERE user_id IS NOT NULL AND purchase_id IS NOT NULL AND product_id IS NOT NULL
      GROUP BY product_id, user_id)
GROUP BY product_id
"""


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, units and revenue per calendar day of purchase."""
    return summaries.daily_revenue(tables.purchase_lines(spark, folder), tables.products(spark, folder))


DAILY_REVENUE_SQL = """
SELECT CAST(timezone('UTC', l.purchased_at) AS DATE) AS day, COUNT(*) AS lines,
       CAST(COALESCE(SUM(l.quantity), 0) AS BIGINT) AS units,
       CAST(COALESCE(SUM(l.quantity * p.price), 0) AS BIGINT) AS revenue
FROM purchase_lines l LEFT JOIN products p ON l.product_id = p.product_id
WHERE l.purchased_at IS NOT NULL GROUP BY 1
"""


def late_arrivals(spark: SparkSession, folder: str, threshold_hours: int = 24) -> DataFrame:
    """Purchase lines that reached the platform long after the purchase."""
    return summaries.late_arrivals(tables.purchase_lines(spark, folder), threshold_hours * 3600)


LATE_ARRIVALS_SQL = """
SELECT purchase_id, user_id, product_id, quantity, purchased_at, received_at,
       CAST(FLOOR((epoch_us(received_at) - epoch_us(purchased_at)) / 1000000.0) AS BIGINT) AS delay_seconds
FROM purchase_lines
WHERE purchased_at IS NOT NULL AND epoch_us(received_at) - epoch_us(purchased_at) > 86400000000
"""


# --- data quality ----------------------------------------------------------


def distinct_users(spark: SparkSession, folder: str) -> DataFrame:
    """The users snapshot without exact repeats."""
    return quality.distinct_users(tables.users(spark, folder))


DISTINCT_USERS_SQL = "SELECT DISTINCT user_id, name, address, email FROM users"


def user_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """User ids that the users snapshot lists more than once."""
    return quality.user_id_conflicts(tables.users(spark, folder))


USER_ID_CONFLICTS_SQL = """
SELECT user_id, SUM(n)::BIGINT AS row_count, COUNT(*) AS distinct_rows
FROM (SELECT user_id, name, address, email, COUNT(*) AS n FROM users GROUP BY ALL)
GROUP BY user_id HAVING SUM(n) > 1
"""


def product_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Product names shared by several product ids."""
    return quality.product_name_collisions(tables.products(spark, folder))


PRODUCT_NAME_COLLISIONS_SQL = """
SELECT product_name, COUNT(*) AS product_count, LIST(product_id ORDER BY product_id) AS product_ids
FROM products WHERE product_name IS NOT NULL GROUP BY product_name HAVING COUNT(*) >= 2
"""


def duplicate_lines_report(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase lines that occur more than once with identical values."""
    return quality.duplicate_lines_report(tables.purchase_lines(spark, folder))


DUPLICATE_LINES_REPORT_SQL = """
SELECT purchase_id, user_id, product_id, quantity, purchased_at, received_at, COUNT(*) AS copies
FROM purchase_lines GROUP BY ALL HAVING COUNT(*) >= 2
"""


def quarantine_bad_lines(spark: SparkSession, folder: str, lake_root: str | None = None) -> DataFrame:
    """Purchase lines the spend jobs cannot value, with the reason.

    Writes them to ``quarantine`` and all other lines to ``clean`` below
    ``lake_root`` (by default a new folder).
    """
    root = lake_root or run_folder(spark, "checked-lines")
    quality.split_lines(*_spend_inputs(spark, folder), f"{root}/quarantine", f"{root}/clean")
    return spark.read.parquet(f"{root}/quarantine")


QUARANTINE_BAD_LINES_SQL = """
SELECT l.*, CASE
    WHEN l.user_id IS NULL THEN 'null_user'
    WHEN l.purchase_id IS NULL THEN 'null_purchase'
    WHEN l.product_id IS NULL THEN 'null_product'
    WHEN l.quantity IS NULL THEN 'null_quantity'
    WHEN NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = l.user_id) THEN 'unknown_user'
    WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.product_id) THEN 'unknown_product'
  END AS reason
FROM (SELECT purchase_id, user_id, product_id, quantity, purchased_at, received_at FROM purchase_lines) l
WHERE reason IS NOT NULL
"""
