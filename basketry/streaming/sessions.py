"""Shopping sessions of each customer, kept as purchase lines arrive.

Lines of a user belong to one session while no more than ``gap`` lies between one and the next.
Time is cut into cells as long as the gap: all lines of a user within a cell are in one session,
so a batch is first added up per user and cell.  A reseller with a tenth of all lines thus has
48 rows a day at most, and sessions are put together from cells.

A line that arrives more than ``lateness`` after its purchase is late.  It belongs to no session and
is written to ``<sink>/late``.  A session is closed, and written to ``<sink>/closed`` for good, once no line
that is on time can still change it.  Only the cells of open sessions are carried on to the next batch.
Lines must arrive in the order of ``received_at``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from basketry import schemas
from basketry.functions import sum_or_zero
from basketry.streaming import changelog

CELLS = T.StructType([T.StructField(name, T.LongType()) for name in ("user_id", "cell", "first_at", "last_at", "lines", "units")])
PURCHASES = T.StructType([T.StructField(name, T.LongType()) for name in ("user_id", "cell", "purchase_id")])
CLOCK = T.StructType([T.StructField("arrived_until", T.LongType())])
SESSIONS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("session_start", T.TimestampType()),
        T.StructField("session_end", T.TimestampType()),
        T.StructField("lines", T.LongType()),
        T.StructField("purchases", T.LongType()),
        T.StructField("units", T.LongType()),
    ]
)
MINUTE = 60_000_000  # microseconds


def _added_up(rows: DataFrame, *key: str) -> DataFrame:
    """First and last time, lines and units for each value of ``key``."""
    return rows.groupBy(*key).agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), F.sum("lines").alias("lines"), F.sum("units").alias("units")
    )


def _in_sessions(cells: DataFrame, gap: int) -> DataFrame:
    """``cells`` with the start and end of the session they are part of."""
    by_time = Window.partitionBy("user_id").orderBy("cell")
    begins = F.coalesce(F.col("first_at") - F.lag("last_at").over(by_time) > gap, F.lit(True))
    started = cells.withColumn("begins", begins).withColumn(
        "session_start", F.max(F.when(F.col("begins"), F.col("first_at"))).over(by_time)
    )
    return started.drop("begins").withColumn("session_end", F.max("last_at").over(Window.partitionBy("user_id", "session_start")))


def _sessions(cells: DataFrame, purchases: DataFrame) -> DataFrame:
    """One row for each session of ``cells``."""
    session = ["user_id", "session_start"]
    bought = (
        purchases.join(cells.select("user_id", "cell", "session_start"), ["user_id", "cell"])
        .select(*session, "purchase_id")
        .distinct()
        .groupBy(*session)
        .agg(F.count("*").alias("purchases"))
    )
    sums = cells.groupBy(*session).agg(F.max("session_end").alias("session_end"), F.sum("lines").alias("lines"), sum_or_zero("units").alias("units"))
    return sums.join(bought, session, "left").select(
        "user_id",
        F.timestamp_micros("session_start").alias("session_start"),
        F.timestamp_micros("session_end").alias("session_end"),
        "lines",
        F.coalesce("purchases", F.lit(0).cast("bigint")).alias("purchases"),
        "units",
    )


def start_shopping_sessions(
    lines: DataFrame, sink: str, checkpoint: str, lateness_minutes: int = 24 * 60, gap_minutes: int = 30, **kw
) -> StreamingQuery:
    """Group each user's lines into sessions as they arrive; see :func:`shopping_sessions_result`."""
    spark, lateness, gap = lines.sparkSession, lateness_minutes * MINUTE, gap_minutes * MINUTE
    bought, arrived = F.unix_micros("purchased_at"), F.unix_micros("received_at")

    shared: list[DataFrame] = []

    def held(df: DataFrame) -> DataFrame:
        """``df``, computed once for all that a batch writes; on disk, since a batch may be large."""
        shared.append(df.persist(StorageLevel.DISK_ONLY))
        return df

    def release() -> None:
        while shared:
            shared.pop().unpersist()

    def per_batch(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        before = lambda name, schema: changelog.read_batch(spark, f"{sink}/{name}", schema, batch_id - 1)
        dated = batch.where("user_id is not null and purchased_at is not null")
        late = F.coalesce(arrived - bought > lateness, F.lit(False))
        arrivals = dated.where(~late).select(
            "user_id",
            F.floor(bought / gap).alias("cell"),
            "purchase_id",
            bought.alias("first_at"),
            bought.alias("last_at"),
            F.lit(1).alias("lines"),
            F.col("quantity").alias("units"),
        )
        carried_on = before("open_cells", CELLS).unionByName(before("open_purchases", PURCHASES), allowMissingColumns=True)
        visits = held(_added_up(arrivals.unionByName(carried_on), "user_id", "cell", "purchase_id"))
        cells = held(_in_sessions(_added_up(visits, "user_id", "cell"), gap))
        purchases = visits.where("purchase_id is not null").select(*PURCHASES.names)
        clock = batch.select(arrived.alias("arrived_until")).unionByName(before("clock", CLOCK))
        until = clock.agg(F.max("arrived_until")).first()[0]
        closed = F.lit(False) if until is None else F.col("session_end") + gap < until - lateness
        still_open = cells.where(~closed)
        return {
            "late": dated.where(late),
            "closed": _sessions(cells.where(closed), purchases),
            "open_cells": still_open.select(*CELLS.names),
            "open_purchases": purchases.join(still_open.select("user_id", "cell"), ["user_id", "cell"], "left_semi"),
            "clock": spark.createDataFrame([(until,)], CLOCK),
        }

    return changelog.start(lines, sink, checkpoint, "append", with_state=per_batch, release=release, **kw)


def shopping_sessions_result(spark: SparkSession, sink: str, gap_minutes: int = 30) -> DataFrame:
    """``user_id, session_start, session_end, lines, purchases, units``: closed sessions, and open ones as they stand."""
    newest = changelog.newest_batch(spark, f"{sink}/clock")
    cells = changelog.read_batch(spark, f"{sink}/open_cells", CELLS, newest)
    purchases = changelog.read_batch(spark, f"{sink}/open_purchases", PURCHASES, newest)
    closed = changelog.read_all(spark, f"{sink}/closed", SESSIONS, with_batch=True)
    # A batch that was stopped while writing has closed sessions that still count as open.
    closed = closed.where(F.col(changelog.BATCH_COLUMN) <= newest).select(*SESSIONS.names)
    return closed.unionByName(_sessions(_in_sessions(cells, gap_minutes * MINUTE), purchases))


def late_lines(spark: SparkSession, sink: str) -> DataFrame:
    """The lines that arrived too late for a session."""
    return changelog.read_all(spark, f"{sink}/late", schemas.PURCHASE_LINES)
