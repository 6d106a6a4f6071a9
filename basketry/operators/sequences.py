"""Products that many customers buy one after another, over separate purchases.

Sequences grow by one product at a time.  For each frequent sequence and each user who follows it, only
the earliest purchase that completes it is kept: whatever can follow the sequence follows that
purchase.  What each user buys later extends the sequence, and extensions with too few users are dropped
together with everything that would begin with them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.session import staged


def purchase_sequences(lines: DataFrame, min_support: float = 0.05) -> DataFrame:
    """``sequence, users``: every sequence that at least the share ``min_support`` of all users follow.

    A user's purchases are ordered by their first line, then by id.  Other purchases may lie between, and
    a product may come again.
    """
    dated = lines.where("user_id is not null and purchase_id is not null and product_id is not null and purchased_at is not null")
    bought = dated.groupBy("user_id", "purchase_id", "product_id").agg(F.min("purchased_at").alias("first_at"))
    began = bought.groupBy("user_id", "purchase_id").agg(F.min("first_at").alias("began"))
    items = staged(
        bought.join(began, ["user_id", "purchase_id"]).select("user_id", "product_id", F.struct("began", "purchase_id").alias("at")), "purchases"
    )
    least = min_support * items.select("user_id").distinct().count()
    popular = items.groupBy("product_id").agg(F.countDistinct("user_id").alias("users")).where(F.col("users") >= least)
    items = staged(items.join(popular.select("product_id"), "product_id"), "popular-purchases")
    followed = items.groupBy(F.array("product_id").alias("sequence"), "user_id").agg(F.min("at").alias("done"))
    found = []
    while True:
        followed = staged(followed, "followed-sequences")
        frequent = staged(followed.groupBy("sequence").agg(F.count("*").alias("users")).where(F.col("users") >= least), "sequences")
        found.append(frequent)
        if frequent.isEmpty():
            return reduce(DataFrame.unionByName, found)
        followed = (
            followed.join(frequent.select("sequence"), "sequence")
            .join(items, "user_id")
            .where(F.col("at") > F.col("done"))
            .groupBy(F.concat("sequence", F.array("product_id")).alias("sequence"), "user_id")
            .agg(F.min("at").alias("done"))
        )
