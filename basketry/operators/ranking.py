"""Top-k with shared ranks, and positions in a global order.

rank = 1 + the number of competitors with a strictly greater value, so ties
share a rank and every row tied at the cut is kept.  Spark plans a filter
on ``rank() <= k`` with a partial WindowGroupLimit before the shuffle, so
each map task forwards at most k rows (plus ties) per group: a hot group
never reaches the final window whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.session import staged


def top_k(df: DataFrame, value: str, k: int, groups: Sequence[str] = (), tie_break: Sequence[str] = ()) -> DataFrame:
    """Rows whose shared descending rank on ``value`` within ``groups`` is at most ``k``.

    Adds a ``rank`` column (bigint).
    """
    window = Window.orderBy(F.col(value).desc())
    if groups:
        window = Window.partitionBy(*groups).orderBy(F.col(value).desc())
    ranked = df.withColumn("rank", F.rank().over(window).cast("bigint"))
    return ranked.where(F.col("rank") <= k)


def positions(df: DataFrame, *order: Column) -> DataFrame:
    """``df`` with ``position``, 1 for the first row in the given order.

    Rows are sorted in ranges and numbered within their range; the sizes of
    the ranges before it then shift each range.  No task sees all rows.
    """
    # The upper bits of an increasing id number the partition, the lower 33 the row in it.
    row = F.monotonically_increasing_id()
    ranges = staged(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_row", row), "ordered")
    ranges = ranges.select(
        *df.columns, F.shiftright("_row", 33).alias("_range"), F.col("_row").bitwiseAND((1 << 33) - 1).alias("_row")
    )
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    starts = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    return ranges.join(starts, "_range").select(*df.columns, (F.col("_start") + F.col("_row") + 1).alias("position"))
