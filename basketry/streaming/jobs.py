"""Streaming jobs over purchase lines and API pages.

Purchase lines arrive as Parquet files in a landing folder, in arrival
(``received_at``) order; users and products are static snapshots joined to
the stream.  Every job writes through :mod:`basketry.streaming.changelog`,
so it can be stopped and restarted at any point without losing or
double-counting a line.

* running sums (spend per user, basket cells, user-product cells) are written as
  each batch's own sums, which add up, so they need no state store;
* platinum alerts go on from the spend that earlier batches wrote in the same way;
* hourly counts and the late-cutoff daily revenue are written as per-batch
  partial aggregates, which add up exactly, with distinct purchases per hour
  kept as distinct (hour, purchase) pairs;
* page ingest lands the records of each usable page once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from basketry import schemas
from basketry.functions import line_value, sum_or_zero, utc_day, utc_day_end_micros, utc_hour
from basketry.operators.matrices import basket_line_counts, user_product_quantities
from basketry.operators.ranking import top_k
from basketry.operators.spend import spend_by_user, summed_values
from basketry.sources import payloads as pages
from basketry.streaming import changelog


def line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Purchase lines landing as Parquet files in ``source``."""
    reader = spark.readStream.schema(schemas.PURCHASE_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def payload_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Fetched API pages landing as Parquet files in ``source``."""
    reader = spark.readStream.schema(schemas.API_PAYLOADS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


# --- running aggregates ----------------------------------------------------

SPEND_SCHEMA = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("total_purchase_value", T.LongType())])
BASKET_SCHEMA = T.StructType(
    [T.StructField("purchase_id", T.LongType()), T.StructField("product_id", T.LongType()), T.StructField("line_count", T.LongType())]
)
USER_PRODUCT_SCHEMA = T.StructType(
    [T.StructField("user_id", T.LongType()), T.StructField("product_id", T.LongType()), T.StructField("quantity", T.LongType())]
)


#: Batches after which the sums so far are folded into one table.
FOLDED_EVERY = 50


def _start_sums(
    lines: DataFrame,
    summed: Callable[[DataFrame], DataFrame],
    schema: T.StructType,
    sink: str,
    checkpoint: str,
    folded_every: int = FOLDED_EVERY,
    **kw,
) -> StreamingQuery:
    """Write each batch's own sums; they add up to those of all lines, so no state is kept."""
    spark = lines.sparkSession

    def fold(batch_id: int) -> dict[str, DataFrame]:
        if (batch_id + 1) % folded_every == 0:
            changelog.fold(spark, sink, schema, batch_id)
        return {}

    return changelog.start(lines, sink, checkpoint, "append", transform=summed, after=fold, **kw)


def start_spend_by_user(lines: DataFrame, users: DataFrame, products: DataFrame, sink: str, checkpoint: str, **kw) -> StreamingQuery:
    """Keep total purchase value per user current as lines arrive."""
    return _start_sums(lines, lambda batch: spend_by_user(batch, users, products), SPEND_SCHEMA, sink, checkpoint, **kw)


def spend_by_user_result(spark: SparkSession, sink: str) -> DataFrame:
    return changelog.read_summed(spark, sink, SPEND_SCHEMA)


TOP_SCHEMA = T.StructType([*SPEND_SCHEMA.fields, T.StructField("rank", T.LongType())])


def start_top_spenders(
    lines: DataFrame, users: DataFrame, products: DataFrame, sink: str, checkpoint: str, k: int = 100, **kw
) -> StreamingQuery:
    """Keep the ``k`` highest-spending users and their ranks current as lines arrive.

    Each batch adds its spend per user to ``<sink>/spend`` and then writes the whole
    list anew to ``<sink>/top``, so that users who drop out are gone from it.
    """
    spark = lines.sparkSession

    def summed(batch: DataFrame) -> dict[str, DataFrame]:
        return {"spend": spend_by_user(batch, users, products)}

    def ranked(batch_id: int) -> dict[str, DataFrame]:
        if (batch_id + 1) % FOLDED_EVERY == 0:
            changelog.fold(spark, f"{sink}/spend", SPEND_SCHEMA, batch_id)
        return {"top": top_k(changelog.read_summed(spark, f"{sink}/spend", SPEND_SCHEMA), "total_purchase_value", k)}

    return changelog.start(lines, sink, checkpoint, "append", transform=summed, after=ranked, **kw)


def top_spenders_result(spark: SparkSession, sink: str) -> DataFrame:
    """The list as the newest batch wrote it."""
    lists = changelog.read_all(spark, f"{sink}/top", TOP_SCHEMA, with_batch=True)
    newest = lists.agg(F.max(changelog.BATCH_COLUMN).alias(changelog.BATCH_COLUMN))
    return lists.join(newest, changelog.BATCH_COLUMN).select(*TOP_SCHEMA.names)


def start_basket_matrix_long(lines: DataFrame, sink: str, checkpoint: str, **kw) -> StreamingQuery:
    """Keep purchase-by-product line counts current as lines arrive."""
    return _start_sums(lines, basket_line_counts, BASKET_SCHEMA, sink, checkpoint, **kw)


def basket_matrix_long_result(spark: SparkSession, sink: str) -> DataFrame:
    return changelog.read_summed(spark, sink, BASKET_SCHEMA)


def start_user_product_matrix_long(lines: DataFrame, sink: str, checkpoint: str, **kw) -> StreamingQuery:
    """Keep user-by-product summed quantities current as lines arrive."""
    return _start_sums(lines, user_product_quantities, USER_PRODUCT_SCHEMA, sink, checkpoint, **kw)


def user_product_matrix_long_result(spark: SparkSession, sink: str) -> DataFrame:
    return changelog.read_summed(spark, sink, USER_PRODUCT_SCHEMA)


# --- platinum alerts -------------------------------------------------------

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("crossed_at", T.TimestampType()),
        T.StructField("value_at_crossing", T.LongType()),
    ]
)
#: What a batch adds to each user's spend, and where that first reached the threshold.
CROSSINGS = T.StructType([*SPEND_SCHEMA.fields, *ALERT_SCHEMA.fields[1:]])


def start_platinum_alerts(
    lines: DataFrame, users: DataFrame, products: DataFrame, sink: str, checkpoint: str, threshold: int = 10000, **kw
) -> StreamingQuery:
    """Emit one alert per user when the running purchase value first reaches ``threshold``.

    Lines arrive in received_at order; within a batch a user's values are
    summed per arrival instant, so ``crossed_at`` is the first instant at
    which the running total reaches the threshold.  Each batch adds its spend per
    user to ``<sink>/spend``, from which the next ones go on, and writes its new alerts to ``<sink>/alerts``.
    """
    spark = lines.sparkSession

    def crossings(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        if batch_id and batch_id % FOLDED_EVERY == 0:
            changelog.fold(spark, f"{sink}/spend", SPEND_SCHEMA, batch_id - 1)
        # What a user spent in earlier batches comes before all arrivals, as a row without a time.
        earlier = changelog.read_summed(spark, f"{sink}/spend", SPEND_SCHEMA, before=batch_id).select(
            "user_id", F.lit(None).cast("timestamp").alias("received_at"), F.col("total_purchase_value").alias("value")
        )
        arrivals = summed_values(batch, users, products, "received_at").withColumn("value", F.coalesce("value", F.lit(0)))
        so_far = Window.partitionBy("user_id").orderBy(F.col("received_at").asc_nulls_first())
        arrived = F.col("received_at").isNotNull()
        reached = F.when(arrived & (F.col("running") >= threshold), F.struct("received_at", "running"))
        per_user = (
            arrivals.unionByName(earlier)
            .withColumn("running", F.sum("value").over(so_far))
            .groupBy("user_id")
            .agg(F.sum(F.when(arrived, F.col("value"))).alias("total_purchase_value"), F.min(reached).alias("first"))
            .where(F.col("total_purchase_value").isNotNull())
        )
        return {
            "spend": per_user.select(
                "user_id",
                "total_purchase_value",
                F.col("first.received_at").alias("crossed_at"),
                F.col("first.running").alias("value_at_crossing"),
            )
        }

    def alerts(batch_id: int) -> dict[str, DataFrame]:
        """Users who reached the threshold in this batch, but for those with an alert from an earlier one."""
        known = changelog.read_all(spark, f"{sink}/alerts", ALERT_SCHEMA, with_batch=True)
        known = known.where(F.col(changelog.BATCH_COLUMN) < batch_id).select("user_id")
        crossed = changelog.read_batch(spark, f"{sink}/spend", CROSSINGS, batch_id).where(F.col("crossed_at").isNotNull())
        return {"alerts": crossed.select(*ALERT_SCHEMA.names).join(known, "user_id", "left_anti")}

    return changelog.start(lines, sink, checkpoint, "append", with_state=crossings, after=alerts, **kw)


def platinum_alerts_result(spark: SparkSession, sink: str) -> DataFrame:
    return changelog.read_all(spark, f"{sink}/alerts", ALERT_SCHEMA)


# --- per-batch partial aggregates ------------------------------------------

HOURLY_PARTS = T.StructType(
    [T.StructField("window_start", T.TimestampType()), T.StructField("lines", T.LongType()), T.StructField("units", T.LongType())]
)
HOURLY_PAIRS = T.StructType([T.StructField("window_start", T.TimestampType()), T.StructField("purchase_id", T.LongType())])


def start_hourly_line_counts(lines: DataFrame, sink: str, checkpoint: str, **kw) -> StreamingQuery:
    """Lines, units and distinct purchases per UTC hour of purchase time.

    No window is ever dropped for lateness: each batch adds its partial
    counts, and distinct purchases are kept as (hour, purchase) pairs.
    """

    def per_batch(batch: DataFrame):
        dated = batch.where(F.col("purchased_at").isNotNull()).withColumn(
            "window_start", utc_hour("purchased_at")
        )
        parts = dated.groupBy("window_start").agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"))
        pairs = dated.where(F.col("purchase_id").isNotNull()).select("window_start", "purchase_id").distinct()
        return {"parts": parts, "pairs": pairs}

    return changelog.start(lines, sink, checkpoint, "append", transform=per_batch, **kw)


def hourly_line_counts_result(spark: SparkSession, sink: str) -> DataFrame:
    parts = changelog.read_all(spark, f"{sink}/parts", HOURLY_PARTS).groupBy("window_start").agg(
        F.sum("lines").alias("lines"), sum_or_zero("units").alias("units")
    )
    pairs = (
        changelog.read_all(spark, f"{sink}/pairs", HOURLY_PAIRS)
        .distinct()
        .groupBy("window_start")
        .agg(F.count(F.lit(1)).alias("purchases"))
    )
    return parts.join(pairs, "window_start", "left").select(
        "window_start", "lines", "units", F.coalesce(F.col("purchases"), F.lit(0).cast("bigint")).alias("purchases")
    )


REVENUE_PARTS = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("lines", T.LongType()),
        T.StructField("units", T.LongType()),
        T.StructField("revenue", T.LongType()),
        T.StructField("late_lines", T.LongType()),
    ]
)


def start_daily_revenue_late_cutoff(
    lines: DataFrame, products: DataFrame, sink: str, checkpoint: str, lateness_hours: int = 24, **kw
) -> StreamingQuery:
    """Daily revenue closed ``lateness_hours`` after each UTC day ends.

    A line is on time when it arrives before its purchase day's end plus the
    lateness; later lines are counted in ``late_lines`` only.  The rule
    depends on the line's own two times, so a day's on-time figures are
    final once the arrival clock passes its cutoff, and replaying a batch
    never changes them.  The batch that closes a day writes it to the final
    table, ``<sink>/closed``.
    """
    prices = products.where(F.col("product_id").isNotNull()).select("product_id", "price")

    def per_batch(batch: DataFrame):
        dated = batch.where(F.col("purchased_at").isNotNull()).join(prices, "product_id", "left")
        day = utc_day("purchased_at")
        cutoff = utc_day_end_micros("purchased_at") + F.lit(lateness_hours * 3600 * 1_000_000)
        on_time = F.unix_micros(F.col("received_at")) < cutoff
        parts = dated.groupBy(day.alias("day")).agg(
            F.count(F.when(on_time, True)).alias("lines"),
            F.sum(F.when(on_time, F.col("quantity"))).alias("units"),
            F.sum(F.when(on_time, line_value())).alias("revenue"),
            F.count(F.when(~on_time, True)).alias("late_lines"),
        )
        clock = batch.agg(F.max("received_at").alias("arrived_until"))
        return {"parts": parts, "clock": clock}

    def closing(batch_id: int):
        return {"closed": _days_closed_by(lines.sparkSession, sink, batch_id, lateness_hours)}

    return changelog.start(lines, sink, checkpoint, "append", transform=per_batch, after=closing, **kw)


def _days_closed_by(spark: SparkSession, sink: str, batch_id: int, lateness_hours: int) -> DataFrame:
    """The days that were open, or had no line, before the batch and are closed after it."""
    arrived = F.col("arrived_until")
    clock = changelog.read_all(spark, f"{sink}/clock", CLOCK_SCHEMA, with_batch=True)
    before, now = clock.agg(
        F.max(F.when(F.col("batch") < batch_id, F.unix_micros(arrived))),
        F.max(F.when(F.col("batch") <= batch_id, F.unix_micros(arrived))),
    ).first()
    parts = changelog.read_all(spark, f"{sink}/parts", REVENUE_PARTS, with_batch=True).where(F.col("batch") <= batch_id)
    cutoff = _cutoff_micros("day", lateness_hours)
    seen = F.col("first_batch") < batch_id
    days = _revenue_by_day(parts, F.min("batch").alias("first_batch"))
    return days.where((cutoff <= F.lit(now)) & ~(seen & F.coalesce(cutoff <= F.lit(before), F.lit(False)))).drop("first_batch")


def _cutoff_micros(day: str, lateness_hours: int) -> F.Column:
    return (F.unix_date(F.col(day)).cast("bigint") + 1) * F.lit(86_400_000_000) + F.lit(lateness_hours * 3_600_000_000)


def _revenue_by_day(parts: DataFrame, *more: F.Column) -> DataFrame:
    return parts.groupBy("day").agg(
        F.sum("lines").alias("lines"),
        sum_or_zero("units").alias("units"),
        sum_or_zero("revenue").alias("revenue"),
        F.sum("late_lines").alias("late_lines"),
        *more,
    )


CLOCK_SCHEMA = T.StructType([T.StructField("arrived_until", T.TimestampType())])


def daily_revenue_late_cutoff_result(spark: SparkSession, sink: str) -> DataFrame:
    """``day, lines, units, revenue, late_lines`` over every batch so far."""
    return _revenue_by_day(changelog.read_all(spark, f"{sink}/parts", REVENUE_PARTS))


def daily_revenue_closed_days(spark: SparkSession, sink: str) -> DataFrame:
    """The final table: each closed day once, as it stood when it was closed.

    Only ``late_lines`` can still grow afterwards; the running result has them.
    """
    return changelog.read_all(spark, f"{sink}/closed", REVENUE_PARTS)


# --- page ingest -----------------------------------------------------------

INGEST_SCHEMA = T.StructType([T.StructField("payload_id", T.LongType())] + list(schemas.TRANSACTIONS.fields))
QUARANTINE_SCHEMA = T.StructType(
    [T.StructField("payload_id", T.LongType()), T.StructField("endpoint", T.StringType()), T.StructField("reason", T.StringType())]
)


def start_ingest_payloads(payload_source: DataFrame, sink: str, checkpoint: str, dataset: str = "transactions", **kw) -> StreamingQuery:
    """Land the records of each usable page of ``dataset`` exactly once.

    Unusable pages go to ``<sink>/quarantine`` with their reason.
    """

    def per_batch(batch: DataFrame):
        of_dataset = batch.where(F.col("endpoint") == dataset)
        return {
            "records": pages.extract_records(of_dataset, dataset),
            "quarantine": pages.payload_quarantine(of_dataset),
        }

    return changelog.start(payload_source, sink, checkpoint, "append", transform=per_batch, **kw)


def ingest_payloads_result(spark: SparkSession, sink: str) -> DataFrame:
    return changelog.read_all(spark, f"{sink}/records", INGEST_SCHEMA)
