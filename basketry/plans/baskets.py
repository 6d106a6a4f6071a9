"""Basket-analysis, recommendation and sketch jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry import tables
from basketry.operators import baskets, graph, recommend, similarity, sketches, spend


def product_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often each pair of products is bought in the same purchase."""
    return baskets.product_pair_counts(tables.purchase_lines(spark, folder))


PRODUCT_PAIR_COUNTS_SQL = """
WITH b AS (SELECT DISTINCT purchase_id, product_id FROM purchase_lines
           WHERE purchase_id IS NOT NULL AND product_id IS NOT NULL)
SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS purchases
FROM b x JOIN b y ON x.purchase_id = y.purchase_id AND x.product_id < y.product_id
GROUP BY 1, 2
"""


def frequent_itemsets(spark: SparkSession, folder: str, min_support: float = 0.001) -> DataFrame:
    """Product sets bought together in at least ``min_support`` of the purchases."""
    return baskets.frequent_itemsets(tables.purchase_lines(spark, folder), min_support)


def association_rules(
    spark: SparkSession, folder: str, min_support: float = 0.001, min_confidence: float = 0.1
) -> DataFrame:
    """Rules 'buyers of these products also buy that one', with confidence and lift."""
    return baskets.association_rules(tables.purchase_lines(spark, folder), min_support, min_confidence)


def co_purchase_clusters(spark: SparkSession, folder: str, min_pair: int = 2) -> DataFrame:
    """Products grouped into clusters connected by repeated co-purchase."""
    links = baskets.co_purchase_links(tables.purchase_lines(spark, folder), min_pair)
    components = graph.connected_components(links, "product_a", "product_b")
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return components.join(sizes, "component").select(
        F.col("vertex").alias("product_id"), F.col("component").alias("cluster_id"), "cluster_size"
    )


def item_similarity(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """For each product, the k products most similar by who bought how much."""
    return similarity.item_similarity(tables.purchase_lines(spark, folder), k)


ITEM_SIMILARITY_SQL = """
WITH c AS (SELECT user_id, product_id, CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS q FROM purchase_lines
           WHERE user_id IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2),
n AS (SELECT product_id, SUM(q * q) AS n2 FROM c GROUP BY 1),
d AS (SELECT x.product_id AS a, y.product_id AS b, SUM(x.q * y.q) AS dot
      FROM c x JOIN c y ON x.user_id = y.user_id AND x.product_id <> y.product_id GROUP BY 1, 2),
s AS (SELECT d.a AS product_id, d.b AS neighbour_id,
             CAST(d.dot AS DOUBLE) / SQRT(CAST(na.n2 AS DOUBLE) * CAST(nb.n2 AS DOUBLE)) AS similarity,
             CAST(d.dot AS DOUBLE) * CAST(d.dot AS DOUBLE) / CAST(nb.n2 AS DOUBLE) AS closeness
      FROM d JOIN n na ON d.a = na.product_id JOIN n nb ON d.b = nb.product_id
      WHERE na.n2 > 0 AND nb.n2 > 0 AND d.dot > 0),
r AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY closeness DESC, neighbour_id) AS BIGINT) AS rank FROM s)
SELECT product_id, neighbour_id, similarity, rank FROM r WHERE rank <= 10
"""


def popularity_recommendations(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Each user's most widely bought products that the user has not bought yet."""
    return recommend.popularity_recommendations(tables.purchase_lines(spark, folder), k)


POPULARITY_RECOMMENDATIONS_SQL = """
WITH l AS (SELECT DISTINCT user_id, product_id FROM purchase_lines WHERE user_id IS NOT NULL AND product_id IS NOT NULL),
p AS (SELECT product_id, COUNT(*) AS pop FROM l GROUP BY 1),
u AS (SELECT DISTINCT user_id FROM l),
c AS (SELECT u.user_id, p.product_id, p.pop FROM u, p
      WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.user_id = u.user_id AND l.product_id = p.product_id)),
r AS (SELECT user_id, product_id,
             CAST(ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY pop DESC, product_id) AS BIGINT) AS rank FROM c)
SELECT * FROM r WHERE rank <= 5
"""


def als_recommendations(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Top products per user from an ALS model on the user-by-product quantities."""
    return recommend.als_recommendations(tables.purchase_lines(spark, folder), k)


def approx_distinct_buyers_per_product(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct buyers per product from mergeable HLL sketches."""
    return sketches.approx_distinct_buyers(tables.purchase_lines(spark, folder))


def approx_spend_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles 0.5, 0.9 and 0.99 of total spend per user."""
    per_user = spend.spend_by_user(tables.purchase_lines(spark, folder), tables.users(spark, folder), tables.products(spark, folder))
    out = sketches.approx_quantiles(per_user, "total_purchase_value")
    return out.select("q", F.col("total_purchase_value").cast("bigint").alias("spend"))


def approx_top_products(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Heavy-hitter products by line count, from one bounded-memory pass."""
    return sketches.heavy_hitters(tables.purchase_lines(spark, folder), "product_id", share)
