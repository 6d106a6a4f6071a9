"""Exactly-once result tables for streaming jobs.

Each micro-batch's output is written with ``foreachBatch`` into its own
folder ``batch=<id>`` of the result table, replacing that folder if the batch
is replayed after a failure.  Together with the query's checkpoint this
makes every batch land exactly once, however often the job is stopped and
restarted.  Readers get the current result from the folders:

* ``read_summed`` -- partial sums of each batch, added up per key.  ``fold`` writes
  the sums up to a batch once, so that readers add only the batches after it;
* ``read_all`` -- all rows, for append-only outputs such as alerts or landed records.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

BATCH_COLUMN = "batch"


def batch_folder(sink: str, batch_id: int) -> str:
    return f"{sink.rstrip('/')}/{BATCH_COLUMN}={batch_id:012d}"


def write_batch(df: DataFrame, sink: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing a replayed batch."""
    df.write.mode("overwrite").parquet(batch_folder(sink, batch_id))


def start(
    stream: DataFrame,
    sink: str,
    checkpoint: str,
    output_mode: str = "update",
    transform: Callable[[DataFrame], dict[str, DataFrame] | DataFrame] | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
    name: str | None = None,
    after: Callable[[int], dict[str, DataFrame]] | None = None,
    with_state: Callable[[DataFrame, int], dict[str, DataFrame]] | None = None,
    release: Callable[[], None] | None = None,
) -> StreamingQuery:
    """Run ``stream`` into the result table ``sink``.

    ``transform`` may turn each micro-batch into one frame, or into several
    named frames written to ``<sink>/<name>``.  ``after`` gets the batch's number
    once that is written, and may return further frames to write.  ``with_state`` is used in place
    of ``transform`` by jobs that carry state from batch to batch: it gets the batch's number too, reads
    what the batch before wrote with ``read_batch`` and returns the new state among its frames.  ``release`` is called
    at the end of each batch, also of one that failed, to unpersist what several of its frames are made from.
    With ``available_now`` the query processes what has arrived and stops; otherwise it runs every
    ``interval``.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        out = with_state(batch, batch_id) if with_state else transform(batch) if transform else batch
        if isinstance(out, dict):
            for part, frame in out.items():
                write_batch(frame, f"{sink}/{part}", batch_id)
        else:
            write_batch(out, sink, batch_id)
        for part, frame in (after(batch_id) if after else {}).items():
            write_batch(frame, f"{sink}/{part}", batch_id)

    def each(batch: DataFrame, batch_id: int) -> None:
        try:
            write(batch, batch_id)
        finally:
            if release:
                release()

    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(each)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def read_all(spark: SparkSession, sink: str, schema: T.StructType, with_batch: bool = False) -> DataFrame:
    """Every row the stream has written so far, with the batch column only on request."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType())])
    try:
        df = spark.read.schema(full).parquet(sink)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], full if with_batch else schema)
        raise
    return df if with_batch else df.drop(BATCH_COLUMN)


def read_batch(spark: SparkSession, sink: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """What one batch wrote; no rows before the first batch."""
    return spark.read.schema(schema).parquet(batch_folder(sink, batch_id)) if batch_id >= 0 else spark.createDataFrame([], schema)


def newest_batch(spark: SparkSession, sink: str) -> int:
    """The last batch that is written whole, or -1."""
    return _newest(spark, f"{sink.rstrip('/')}/{BATCH_COLUMN}=*/_SUCCESS")


def _newest(spark: SparkSession, pattern: str) -> int:
    """The greatest number in the names of the folders that hold a file of this pattern, or -1."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
    return max((int(f.getPath().getParent().getName().split("=")[1]) for f in found or []), default=-1)


def _folded(sink: str, batch_id: int) -> str:
    # Readers of the sink skip names that begin with an underscore.
    return f"{sink.rstrip('/')}/_folded/upto={batch_id:012d}"


def _folded_upto(spark: SparkSession, sink: str) -> int:
    """The last batch whose sums are folded, or -1."""
    return _newest(spark, f"{sink.rstrip('/')}/_folded/upto=*/_SUCCESS")


def read_summed(spark: SparkSession, sink: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The last column of ``schema`` added up for each value of the others, over all batches or those before one.

    No sums may be folded that reach as far as the batch ``before``.
    """
    *key, value = schema.names
    upto = _folded_upto(spark, sink)
    rows = read_all(spark, sink, schema, with_batch=True).where(F.col(BATCH_COLUMN) > upto)
    rows = (rows if before is None else rows.where(F.col(BATCH_COLUMN) < before)).drop(BATCH_COLUMN)
    if upto >= 0:
        rows = rows.unionByName(spark.read.schema(schema).parquet(_folded(sink, upto)))
    return rows.groupBy(*key).agg(F.sum(value).alias(value))


def fold(spark: SparkSession, sink: str, schema: T.StructType, batch_id: int) -> None:
    """Write the sums up to ``batch_id``, the newest batch, unless an earlier attempt did."""
    if _folded_upto(spark, sink) < batch_id:
        read_summed(spark, sink, schema).write.mode("overwrite").parquet(_folded(sink, batch_id))
