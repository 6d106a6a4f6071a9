"""Archiving landed CSV files into one typed table per dataset.

A damaged file doesn't stop the others: it goes to the quarantine with what is wrong.
Each run writes its rows to folders of its own and lists its files last.  Only listed
files count, so a run that stops early leaves nothing behind that a reader sees, and
none is archived twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry import schemas, tables
from basketry.functions import whole_number
from basketry.session import run_folder, staged
from basketry.sources.records import cell, file_records, header, typed, well_quoted

LISTED = "file_id bigint, dataset string, fault string, records bigint, run string"


def _is_integer(text: Column) -> Column:
    """Whether an integer column may hold ``text``: nothing, or a whole number of up to 64 bits."""
    return (F.coalesce(text, F.lit("")) == "") | (text.rlike(r"\A-?[0-9]+(\.0)?\z") & whole_number(text).isNotNull())


def _each_dataset(condition: Callable[[T.StructType], Column]) -> Column:
    """The condition that the schema of a row's ``dataset`` gives, null for an unknown dataset."""
    return F.coalesce(*[F.when(F.col("dataset") == name, condition(schema)) for name, schema in schemas.DATASETS.items()])


def _all(conditions: Iterable[Column]) -> Column:
    return reduce(Column.__and__, conditions)


def judged_files(files: DataFrame) -> DataFrame:
    """``file_id, dataset, fault, records`` for each file: what is wrong with it, or else its number of records.

    ``fault`` is the first that applies of: an unknown ``dataset``, a ``quote`` that is not closed or
    goes on after its end, a ``header`` without all columns once, a record of another ``width``, and an
    ``integer`` column with something else in it.
    """
    text = F.coalesce("content", F.lit(""))
    once = lambda schema: _all(F.size(F.filter("header", lambda name: name == f.name)) == 1 for f in schema.fields)
    fault = F.when(_each_dataset(lambda _: F.lit(True)).isNull(), "dataset").when(~well_quoted(text), "quote").when(~_each_dataset(once), "header")
    seen = files.withColumn("header", F.explode(F.array(header(text)))).select("file_id", "dataset", fault.alias("fault"))
    seen = staged(seen, "files-by-header")
    readable = files.select("file_id", "dataset", "content").join(seen.where("fault is null").select("file_id"), "file_id", "left_semi")
    whole = lambda schema: _all(_is_integer(cell(f.name)) for f in schema.fields if isinstance(f.dataType, T.LongType))
    fits = F.size("cells") == F.size("header")
    counted = file_records(readable).groupBy("file_id").agg(
        F.count("*").alias("records"), F.every(fits).alias("fits"), F.every(~fits | _each_dataset(whole)).alias("whole")
    )
    found = F.coalesce("fault", F.when(~F.col("fits"), "width").when(~F.col("whole"), "integer"))
    judged = seen.join(counted, "file_id", "left").select("file_id", "dataset", found.alias("fault"), "records")
    return judged.withColumn("records", F.when(F.isnull("fault"), F.coalesce("records", F.lit(0))))


def _listed(spark: SparkSession, target: str) -> DataFrame:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{target}/files")
    if folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return spark.read.schema(LISTED).parquet(f"{target}/files")
    return spark.createDataFrame([], LISTED)


def archive_files(files: DataFrame, target: str) -> DataFrame:
    """Archive the ``files`` that ``target`` doesn't list yet; returns its whole list.

    Read the archived rows with :func:`archived`.
    """
    spark, run = files.sparkSession, uuid.uuid4().hex
    new = files.join(_listed(spark, target).select("file_id"), "file_id", "left_anti")
    judged = staged(judged_files(new), "judged-files")
    sound = new.join(judged.where("fault is null").select("file_id"), "file_id", "left_semi")
    for dataset, schema in schemas.DATASETS.items():
        landed = file_records(sound.where(F.col("dataset") == dataset).select("file_id", "content"))
        typed(landed, schema, "file_id").write.parquet(f"{target}/{dataset}/run={run}")
    faults = judged.where("fault is not null").select("file_id", "fault")
    new.join(faults, "file_id").write.parquet(f"{target}/quarantine/run={run}")
    judged.withColumn("run", F.lit(run)).write.mode("append").parquet(f"{target}/files")
    return _listed(spark, target).drop("run")


def archived(spark: SparkSession, target: str, name: str) -> DataFrame:
    """The archived rows of a dataset, or the files in ``quarantine``."""
    runs = _listed(spark, target).select("run").distinct()
    return spark.read.parquet(f"{target}/{name}").join(runs, "run", "left_semi").drop("run")


def archive_landed_files(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Archive every landed file of the lake, damaged ones into the quarantine."""
    return archive_files(tables.lake_files(spark, folder), target or run_folder(spark, "archive"))
