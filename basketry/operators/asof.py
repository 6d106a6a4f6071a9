"""As-of join: each row with what was valid for its key at its time.

Rows and events of all keys are sorted together by key and time, and the last event is carried
forward to the rows after it.  The sort cuts the data into ranges of equal size, also within
one key, so a best-seller with a third of all rows fills many ranges.  Each range carries its
events forward by itself; what a key had at the end of earlier ranges is handed over afterwards,
one row for each key and range.  No row is multiplied by the events of its key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.session import staged


def as_of_join(rows: DataFrame, events: DataFrame, key: str, time: str, event_time: str, values: Sequence[str]) -> DataFrame:
    """``rows`` with the ``values`` of the latest event of their ``key`` at or before their ``time``.

    The values are null for rows without such an event, and for a null key or time.  Of several
    events at one time the one with the greatest values counts.
    """
    row, found = F.struct(*rows.columns), F.struct(*values)
    kinds = rows.select(row.alias("row")).schema["row"].dataType, events.select(found.alias("found")).schema["found"].dataType
    known = events.where(F.col(key).isNotNull() & F.col(event_time).isNotNull()).select(
        F.col(key).alias("of"), F.col(event_time).alias("at"), F.lit(None).cast(kinds[0]).alias("row"), found.alias("found")
    )
    asked = rows.select(F.col(key).alias("of"), F.col(time).alias("at"), row.alias("row"), F.lit(None).cast(kinds[1]).alias("found"))
    ranges = staged(known.unionByName(asked).repartitionByRange("of", "at").withColumn("range", F.spark_partition_id()), "ranges")
    so_far = Window.partitionBy("range", "of").orderBy("at", F.isnotnull("row"), "found").rowsBetween(Window.unboundedPreceding, 0)
    carried = ranges.withColumn("found", F.last("found", ignorenulls=True).over(so_far)).where("row is not null")
    before = Window.partitionBy("of").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (
        ranges.groupBy("range", "of")
        .agg(F.max(F.when(F.isnotnull("found"), F.struct("at", "found"))).alias("end"))
        .withColumn("end", F.last("end", ignorenulls=True).over(before))
        .where("end is not null")
        .select("range", "of", F.col("end.found").alias("handed_over"))
    )
    return (
        carried.join(earlier, ["range", "of"], "left")
        .withColumn("found", F.coalesce("found", "handed_over"))
        .select("row.*", "found.*")
    )
