"""Erasing customers on request, from the lake's landed files and from the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions import whole_number
from basketry.plans.archive import judged_files
from basketry.session import run_folder, staged
from basketry.sinks.warehouse import delete_keys
from basketry.sources.records import RECORD, cell, file_records, pieces


def erase_records(files: DataFrame, requested: DataFrame) -> DataFrame:
    """``file_id, content, erased, fault``: each landed file without the records of the ``requested`` users.

    All other characters stay as they were.  A damaged file can't be searched reliably: it has its ``fault``, and
    neither content nor a number of erased records.
    """
    judged = staged(judged_files(files), "judged-files")
    sound = files.select("file_id", "content").join(judged.where("fault is null").select("file_id"), "file_id", "left_semi")
    owned = file_records(sound).select("file_id", "place", whole_number(cell("user_id")).alias("user_id"))
    gone = owned.join(requested.select("user_id"), "user_id", "left_semi").groupBy("file_id").agg(F.collect_list("place").alias("gone"))
    gone = staged(gone, "erased-places")  # no more of them than lines in the file, whose text is one value too
    # explode() keeps the lines from being cut again for each of them.
    lines = files.select("file_id", "content").join(gone, "file_id").select("file_id", "gone", F.explode(F.array(pieces(F.col("content"), RECORD))).alias("lines"))
    kept = F.array_except(F.sequence(F.lit(0).cast("bigint"), F.size("lines").cast("bigint") - 1), "gone")
    text = F.array_join(F.transform(kept, lambda place: F.get("lines", place.cast("int"))), "")
    changed = lines.select("file_id", text.alias("rest"), F.size("gone").cast("bigint").alias("erased"))
    found = files.select("file_id", "content").join(judged.select("file_id", "fault"), "file_id").join(changed, "file_id", "left")
    is_sound = F.isnull("fault")
    return found.select(
        "file_id",
        F.when(is_sound, F.coalesce("rest", "content")).alias("content"),
        F.when(is_sound, F.coalesce("erased", F.lit(0))).alias("erased"),
        "fault",
    )


def erase_customers(spark: SparkSession, files: DataFrame, requested: DataFrame, table: str, target: str | None = None) -> DataFrame:
    """Erase the ``requested`` users from landed files and from the warehouse ``table``; returns ``file_id, content, erased``.

    The new files are written to ``target``/files, each of them whole, and damaged ones with their fault to
    ``target``/quarantine.  Nothing is overwritten, and a second run erases nothing more.
    """
    target = target or run_folder(spark, "erasure")
    requested = staged(requested.select("user_id").where("user_id is not null").distinct(), "erasure-requests")
    searched = staged(erase_records(files, requested), "searched-files")
    done = searched.where("fault is null").drop("fault")
    files.drop("content").join(done, "file_id").write.parquet(f"{target}/files")
    files.join(searched.where("fault is not null").select("file_id", "fault"), "file_id").write.parquet(f"{target}/quarantine")
    delete_keys(spark, requested, table)
    return searched.drop("fault")
