"""A ledger of purchase lines without those that are delivered again.

Two rows are deliveries of one line when all columns but ``received_at`` are equal, null equal to null.
A delivery is dropped if the line was kept at most ``delay`` before it, and kept otherwise.  Identical
rows that arrive together are kept or dropped together, since a customer may buy the same thing twice.

Kept rows go to ``<sink>/ledger``, dropped ones to ``<sink>/dropped``.  From batch to batch only the lines kept within
the last ``delay`` are carried on.  Lines must arrive in the order of ``received_at``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from basketry import schemas
from basketry.session import staged
from basketry.streaming import changelog

LINE = T.StructType([field for field in schemas.PURCHASE_LINES if field.name != "received_at"])
KEPT = T.StructType([T.StructField("line", LINE), T.StructField("kept_at", T.LongType())])
HOUR = 3_600_000_000  # microseconds


def _kept_again(arrivals: DataFrame, delay: int) -> DataFrame:
    """``line, kept_at``: when lines that came several times are kept.

    ``arrivals`` has ``line, at, kept_at``, the last being when the line was kept before, or null.  Each
    step finds every line's next kept delivery, so the steps are as many as the delays in the batch.
    """
    found, waiting = [arrivals.select("line", "kept_at").limit(0)], arrivals
    while True:
        free = F.col("kept_at").isNull() | (F.col("at") > F.col("kept_at") + delay)
        waiting = staged(waiting.where(free), "waiting-deliveries")
        following = staged(waiting.groupBy("line").agg(F.min("at").alias("kept_at")), "kept-deliveries")
        if following.isEmpty():
            return reduce(DataFrame.unionByName, found)
        found.append(following)
        waiting = waiting.select("line", "at").join(following, "line")


def start_line_ledger(lines: DataFrame, sink: str, checkpoint: str, delay_hours: int = 48, **kw) -> StreamingQuery:
    """Keep the ledger current as lines arrive."""
    spark, delay = lines.sparkSession, delay_hours * HOUR

    def per_batch(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        before = changelog.read_batch(spark, f"{sink}/recent", KEPT, batch_id - 1)
        rows = batch.withColumn("line", F.struct(*LINE.names)).withColumn("at", F.unix_micros("received_at"))
        by_line = rows.groupBy("line").agg(F.min("at").alias("first"), F.max("at").alias("last"))
        several = F.col("kept_at").isNotNull() | (F.col("first") < F.col("last"))
        repeated = staged(by_line.join(before, "line", "left").where(several).select("line", "kept_at"), "repeated-lines")
        arrivals = staged(rows.where("at is not null").select("line", "at").join(repeated, "line"), "repeated-deliveries")
        kept_again = before.unionByName(_kept_again(arrivals, delay)).withColumnRenamed("kept_at", "at")
        dropped = staged(arrivals.select("line", "at").join(kept_again, ["line", "at"], "left_anti"), "dropped-deliveries")
        kept = rows.join(dropped, ["line", "at"], "left_anti")
        clock = rows.agg(F.max("at")).first()[0]
        # Compared as a timestamp, which lets the scan skip what arrived longer ago.
        still_recent = F.col("received_at") >= F.timestamp_micros(F.lit(None if clock is None else clock - delay))
        recent = before if clock is None else before.where(F.col("kept_at") >= clock - delay)
        return {
            "ledger": kept.select(*schemas.PURCHASE_LINES.names),
            "dropped": dropped.select("line.*", F.timestamp_micros("at").alias("received_at")),
            "recent": recent.unionByName(kept.where(still_recent).select("line", F.col("at").alias("kept_at")))
            .groupBy("line")
            .agg(F.max("kept_at").alias("kept_at")),
        }

    return changelog.start(lines, sink, checkpoint, "append", with_state=per_batch, **kw)


def line_ledger_result(spark: SparkSession, sink: str) -> DataFrame:
    """The kept lines, with all their columns."""
    return changelog.read_all(spark, f"{sink}/ledger", schemas.PURCHASE_LINES)


def dropped_deliveries(spark: SparkSession, sink: str) -> DataFrame:
    """The deliveries that were not kept."""
    return changelog.read_all(spark, f"{sink}/dropped", schemas.PURCHASE_LINES)
