"""Basket analysis: product pairs, frequent product sets, rules and clusters.

A basket is the set of distinct products of one purchase; quantities and
repeated lines play no part.  Frequent sets and rules use Spark MLlib's
parallel FP-growth, which shards the baskets by item so that no single
task mines the whole database.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.skew import PAIR_CHUNK, item_pairs


def basket_items(lines: DataFrame) -> DataFrame:
    """Distinct (purchase_id, product_id) of lines with both set."""
    return (
        lines.where(F.col("purchase_id").isNotNull() & F.col("product_id").isNotNull())
        .select("purchase_id", "product_id")
        .distinct()
    )


def basket_count(lines: DataFrame) -> DataFrame:
    """N: the number of distinct non-null purchase ids, as a one-row frame."""
    return lines.where(F.col("purchase_id").isNotNull()).agg(F.countDistinct("purchase_id").alias("n"))


def product_pair_counts(lines: DataFrame, chunk: int = PAIR_CHUNK) -> DataFrame:
    """Baskets containing each unordered pair of distinct products.

    ``product_a < product_b, purchases``; every pair counts, however rare.
    """
    pairs = item_pairs(basket_items(lines), "purchase_id", "product_id", chunk=chunk)
    return pairs.groupBy(F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b")).agg(
        F.count(F.lit(1)).alias("purchases")
    )


def baskets(lines: DataFrame) -> DataFrame:
    """One row per non-null purchase id with its product set (possibly empty)."""
    return (
        lines.where(F.col("purchase_id").isNotNull())
        .groupBy("purchase_id")
        .agg(F.array_sort(F.collect_set("product_id")).alias("items"))
    )


def _fp_model(lines: DataFrame, min_support: float, min_confidence: float = 0.1):
    fp = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence)
    return fp.fit(baskets(lines))


def frequent_itemsets(lines: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Product sets in at least ``min_support`` of all baskets: ``items, freq``."""
    model = _fp_model(lines, min_support)
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("bigint"))


def association_rules(lines: DataFrame, min_support: float = 0.001, min_confidence: float = 0.1) -> DataFrame:
    """Rules A -> c from the frequent sets, with confidence, lift and support."""
    model = _fp_model(lines, min_support, min_confidence)
    rules = model.associationRules
    return rules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent").getItem(0).alias("consequent"),
        "confidence",
        "lift",
        "support",
    )


def co_purchase_links(lines: DataFrame, min_pair: int = 2) -> DataFrame:
    """Product pairs bought together in at least ``min_pair`` baskets."""
    return product_pair_counts(lines).where(F.col("purchases") >= min_pair).select("product_a", "product_b")
