"""Approximate aggregates with bounded memory per task.

* distinct buyers per product: an HLL sketch per product, merged across
  partitions (``hll_sketch_agg``); small sets are counted exactly by the
  sketch's list mode;
* spend quantiles: Spark's ``percentile_approx`` (Greenwald-Khanna summaries)
  with a rank error of at most ``1 / accuracy`` of the users;
* heavy-hitter products: a Misra-Gries summary per partition, built in one
  pass over Arrow batches, merged by summing per product.  Each summary
  holds at most ``counters`` products, so a task's memory does not grow
  with the data, and the merged counts are exact to within L / (counters + 1).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HLL sketch size: 2^14 registers, about 0.8% relative standard error.
HLL_LG_K = 14


def approx_distinct_buyers(lines: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct buyers per product: ``product_id, buyers``."""
    keyed = lines.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
    return keyed.groupBy("product_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("bigint").alias("buyers")
    )


def approx_quantiles(values: DataFrame, column: str, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """``q, <column>``: approximate quantiles of ``column``, one row per q."""
    qs = list(quantiles)
    summary = values.agg(F.percentile_approx(column, qs, accuracy).alias("_values"))
    return summary.select(
        F.posexplode("_values").alias("_i", column)
    ).select(F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("_i") + 1).alias("q"), F.col(column))


def _misra_gries(batches, column: str, counters: int):
    """One Misra-Gries summary over a partition's batches.

    Yields one row per kept item (``item, count``) and one marker row with a
    null item carrying the partition's total decrement (``slack``) and its
    number of non-null values (``seen``).
    """
    summary: dict = {}
    slack = 0
    seen = 0
    for batch in batches:
        values = batch[column].dropna()
        if values.empty:
            continue
        seen += len(values)
        for item, n in values.value_counts().items():
            summary[item] = summary.get(item, 0) + int(n)
        if len(summary) > counters:
            counts = np.fromiter(summary.values(), dtype=np.int64)
            cut = int(np.partition(counts, len(counts) - counters - 1)[len(counts) - counters - 1])
            slack += cut
            summary = {k: v - cut for k, v in summary.items() if v > cut}
    items = list(summary)
    yield pd.DataFrame(
        {
            "item": pd.array(items + [None], dtype="Int64"),
            "count": pd.array([summary[i] for i in items] + [0], dtype="int64"),
            "slack": pd.array([0] * len(items) + [slack], dtype="int64"),
            "seen": pd.array([0] * len(items) + [seen], dtype="int64"),
        }
    )


def heavy_hitters(lines: DataFrame, column: str = "product_id", share: float = 0.01, error: float = 0.001) -> DataFrame:
    """Items whose line count may reach ``share`` of all lines: ``<column>, lines``.

    Every item with count >= share x L is returned; none with count below
    (share - error) x L is; ``lines`` is never below the true count and at
    most error x L above it.  L counts lines with a non-null ``column``.
    The lines are read once; the per-partition summaries are persisted.
    """
    counters = int(np.ceil(1.0 / error))
    summaries = (
        lines.select(F.col(column).cast("bigint").alias(column))
        .mapInPandas(lambda it: _misra_gries(it, column, counters), "item bigint, count bigint, slack bigint, seen bigint")
        .persist()
    )
    bounds = summaries.where(F.col("item").isNull()).agg(
        F.coalesce(F.sum("slack"), F.lit(0)).alias("slack"), F.coalesce(F.sum("seen"), F.lit(0)).alias("seen")
    ).first()
    merged = summaries.where(F.col("item").isNotNull()).groupBy("item").agg(F.sum("count").alias("kept"))
    estimate = (F.col("kept") + F.lit(bounds["slack"])).cast("bigint")
    return merged.select(F.col("item").alias(column), estimate.alias("lines")).where(
        F.col("lines") >= F.lit(share * bounds["seen"])
    )
