"""Products related through chains of shared buyers.

A walker starts at a product and moves along purchases, from product to buyer to product, and now
and then returns to the start.  The share of its steps that it spends at a product says how related
that is, also where nobody bought both.

The shares solve a linear system that is never built: each round sends the values of the products
along their purchases and back.  Two such steps can't turn values negative in any direction, so
all eigenvalues are known to lie between 0 and 1, and Chebyshev's iteration leaves less than a
third of the error after each round, where plainly repeating the walk would leave 72 %.
"""

from __future__ import annotations

import math
import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.session import staged

RETURNS = 0.15
TOLERANCE = 1e-12


def purchase_links(lines: DataFrame) -> DataFrame:
    """``user_id, product_id`` once for each product that a user bought, with the number of links of both."""
    links = staged(lines.where("user_id is not null and product_id is not null").select("user_id", "product_id").distinct(), "links")
    buyers = links.groupBy("product_id").agg(F.count("*").alias("buyers"))
    bought = links.groupBy("user_id").agg(F.count("*").alias("bought"))
    return staged(links.join(buyers, "product_id").join(bought, "user_id"), "weighted-links")


def _walked(links: DataFrame, values: DataFrame) -> DataFrame:
    """``product_id, moved``: where the ``step`` of each product goes by way of its buyers."""
    held = links.join(values.select("product_id", "step"), "product_id").groupBy("user_id").agg(F.sum(F.col("step") / F.col("buyers")).alias("held"))
    return links.join(held, "user_id").groupBy("product_id").agg(F.sum(F.col("held") / F.col("bought")).alias("moved"))


def related_products(lines: DataFrame, start: int | None = None, returns: float = RETURNS, tolerance: float = TOLERANCE) -> DataFrame:
    """``product_id, score`` of each product that chains of shared buyers connect with ``start``.

    Without ``start``, the product with most buyers is taken, of equals the one with the smallest id.  A product too far
    away for its score to be told from 0 has the smallest positive number.  Each round is written to the shared folder.
    """
    spark, links = lines.sparkSession, purchase_links(lines)
    if start is None:
        first = links.orderBy(F.desc("buyers"), "product_id").select("product_id").first()
        start = first and first[0]
    stays = (1 - returns) ** 2
    middle, reach = 1 - stays / 2, stays / 2
    shrinks = reach / (middle + math.sqrt(middle**2 - reach**2))  # what a round leaves of the error
    rounds = math.ceil(math.log(tolerance) / math.log(shrinks))
    now = spark.createDataFrame([(start, 0.0, returns, returns / middle)], "product_id long, score double, rest double, step double")
    weight, done, known, before = reach / middle, 0, 1, 0
    # Rounds go on while they reach further products.
    while done < rounds or known > before:
        following = 1 / (2 * middle / reach - weight)
        old = lambda name: F.coalesce(name, F.lit(0.0))
        rest = old("rest") - old("step") + stays * old("moved")
        moved = now.join(_walked(links, now), "product_id", "full").select("product_id", (old("score") + old("step")).alias("score"), rest.alias("rest"), old("step").alias("step"))
        step = following * weight * F.col("step") + 2 * following / reach * F.col("rest")
        now = staged(moved.withColumn("step", step), "walk")
        weight, done, known, before = following, done + 1, now.count(), known
    return now.where(F.col("product_id") != start).select("product_id", F.greatest("score", F.lit(sys.float_info.min)).alias("score"))
