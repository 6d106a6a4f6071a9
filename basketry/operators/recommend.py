"""Recommendations: a popularity baseline and a matrix-factorisation model.

The popularity baseline recommends, to each user, the most widely bought
products the user has not bought.  It is computed without pairing users
with products: products get a position in the global popularity order, and
for each user the unbought positions are read off the gaps between the
positions the user did buy, so each user emits at most k rows.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.matrices import user_product_quantities
from basketry.operators.ranking import positions
from basketry.operators.similarity import item_similarity
from basketry.session import staged


def popularity_order(lines: DataFrame) -> DataFrame:
    """``product_id, position``: products by distinct buyers desc, then id."""
    buyers = (
        lines.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.countDistinct("user_id").alias("popularity"))
    )
    return positions(buyers, F.col("popularity").desc(), F.col("product_id").asc()).select("product_id", "position")


def popularity_recommendations(lines: DataFrame, k: int = 5) -> DataFrame:
    """Each user's first k unbought products in popularity order: ``user_id, product_id, rank``."""
    order = staged(popularity_order(lines), "popularity")
    bought = (
        lines.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
        .select("user_id", "product_id")
        .distinct()
        .join(order, "product_id")
    )
    w = Window.partitionBy("user_id").orderBy("position")
    # Gap r lies after the r-th bought position x_r and before x_(r+1); the
    # unbought products in it are ranks (x_r - r + 1) .. (x_(r+1) - r - 1).
    marks = bought.select(
        "user_id",
        F.col("position").alias("x"),
        F.row_number().over(w).cast("bigint").alias("r"),
        F.lead("position").over(w).alias("next_x"),
    )
    firsts = marks.where(F.col("r") == 1).select("user_id", F.lit(0).cast("bigint").alias("x"), F.lit(0).cast("bigint").alias("r"), F.col("x").alias("next_x"))
    all_gaps = marks.unionByName(firsts)
    n_products = order.count()
    end = F.coalesce(F.col("next_x"), F.lit(n_products + 1))
    first_rank = F.col("x") - F.col("r") + 1
    last_rank = F.least(end - F.col("r") - 1, F.lit(k))
    spans = all_gaps.where(first_rank <= last_rank).select(
        "user_id", F.explode(F.sequence(first_rank, last_rank)).alias("rank"), "r"
    )
    picks = spans.select("user_id", "rank", (F.col("rank") + F.col("r")).alias("position"))
    return picks.join(order, "position").select("user_id", "product_id", F.col("rank").cast("bigint"))


def als_recommendations(lines: DataFrame, k: int = 10, rank: int = 10, max_iter: int = 10, reg: float = 0.1, seed: int = 7) -> DataFrame:
    """Top-k products per user from implicit-feedback ALS on summed quantities.

    ``user_id, product_id, score, rank``.  Quantities below zero count as no
    preference.  ALS takes 32-bit ids, so users and products are numbered first.
    """
    cells = staged(user_product_quantities(lines), "ratings")
    users = staged(positions(cells.select("user_id").distinct(), F.col("user_id")), "users")
    items = staged(positions(cells.select("product_id").distinct(), F.col("product_id")), "items")
    ratings = (
        cells.join(users.withColumnRenamed("position", "user"), "user_id")
        .join(items.withColumnRenamed("position", "item"), "product_id")
        .select("user", "item", F.greatest(F.col("quantity"), F.lit(0)).cast("float").alias("rating"))
    )
    als = ALS(
        userCol="user", itemCol="item", ratingCol="rating", implicitPrefs=True, rank=rank, maxIter=max_iter,
        regParam=reg, seed=seed, coldStartStrategy="drop", nonnegative=True,
    )
    model = als.fit(ratings)
    recs = model.recommendForAllUsers(k)
    exploded = recs.select("user", F.posexplode("recommendations").alias("pos", "rec"))
    return (
        exploded.join(users, exploded["user"] == users["position"])
        .join(items, F.col("rec.item") == items["position"])
        .select(
            "user_id",
            "product_id",
            F.col("rec.rating").cast("double").alias("score"),
            (F.col("pos") + 1).cast("bigint").alias("rank"),
        )
    )


def similar_product_recommendations(lines: DataFrame, users: DataFrame, k: int = 10, neighbours: int = 50) -> DataFrame:
    """Top-k unbought products of each of ``users``: ``user_id, product_id, rank``.

    A product scores the sum of its similarities to the products that the user
    bought, each weighted by the logarithm of the quantity.
    """
    cells = user_product_quantities(lines).join(users.select("user_id").distinct(), "user_id", "left_semi")
    bought = cells.select("user_id", "product_id")
    weighted = cells.where("quantity > 0").select("user_id", "product_id", F.log1p("quantity").alias("weight"))
    scores = (
        weighted.join(staged(item_similarity(lines, neighbours), "similar-products"), "product_id")
        .groupBy("user_id", F.col("neighbour_id").alias("product_id"))
        .agg(F.sum(F.col("weight") * F.col("similarity")).alias("score"))
        .join(bought, ["user_id", "product_id"], "left_anti")
    )
    best = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("product_id").asc())
    ranked = scores.withColumn("rank", F.row_number().over(best).cast("bigint"))
    return ranked.where(F.col("rank") <= k).select("user_id", "product_id", "rank")


def evaluate_recommenders(lines: DataFrame, cutoff: str = "2026-11-01T00:00:00Z", k: int = 10) -> DataFrame:
    """How many of the products that a user first bought from ``cutoff`` on were foreseen.

    ``user_id, new_products, popularity_hits, model_hits``, one row per user who bought
    before the cutoff and something new afterwards.  Both recommenders see only the lines
    before it: the popularity baseline, and the one by similar products.
    """
    dated = lines.where("user_id is not null and product_id is not null and purchased_at is not null")
    starts = F.lit(cutoff).cast("timestamp")
    before = dated.where(F.col("purchased_at") < starts)
    known = before.select("user_id", "product_id").distinct()
    later = dated.where(F.col("purchased_at") >= starts).select("user_id", "product_id").distinct()
    new = staged(
        later.join(known, ["user_id", "product_id"], "left_anti").join(known, "user_id", "left_semi"), "new-products"
    )
    popular = popularity_recommendations(before, k).select("user_id", "product_id", F.lit(1).alias("popular"))
    similar = similar_product_recommendations(before, new, k).select("user_id", "product_id", F.lit(1).alias("similar"))
    return (
        new.join(popular, ["user_id", "product_id"], "left")
        .join(similar, ["user_id", "product_id"], "left")
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("new_products"),
            F.count("popular").alias("popularity_hits"),
            F.count("similar").alias("model_hits"),
        )
    )


def recommender_quality(evaluated: DataFrame, k: int = 10) -> DataFrame:
    """``recommender, users, precision, recall`` of both recommenders over all evaluated users."""
    named = F.array(
        F.struct(F.lit("popularity").alias("recommender"), F.col("popularity_hits").alias("hits")),
        F.struct(F.lit("similar_products").alias("recommender"), F.col("model_hits").alias("hits")),
    )
    return (
        evaluated.select("new_products", F.inline(named))
        .groupBy("recommender")
        .agg(
            F.count(F.lit(1)).alias("users"),
            (F.sum("hits") / (F.count(F.lit(1)) * k)).alias("precision"),
            (F.sum("hits") / F.sum("new_products")).alias("recall"),
        )
    )
