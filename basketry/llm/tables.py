"""Reading text tables, and telling their rows apart.

Ids may repeat or be null, so operators know a row by the file it stands in and its place
there.  However Spark splits the files, and whichever executors come and go, a row keeps
this name each time the table is read.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.session import staged

#: The type of a row's name: a hash of the file's path, and the place in the file.
ROW = "struct<file:bigint,place:bigint>"


def read_documents(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _row(documents: DataFrame) -> Column:
    file = documents.metadataColumn("_metadata")
    return F.struct(F.xxhash64(file["file_path"]).alias("file"), file["row_index"].alias("place"))


def from_files(documents: DataFrame) -> DataFrame:
    """``documents`` if they are read from Parquet files, perhaps filtered, else a copy in the shared folder.

    Stage the result of an ``explode`` yourself: its rows would share the name of the row they come from.
    """
    try:
        documents.select(_row(documents))
    except AnalysisException:
        return staged(documents, "documents")
    return documents


def numbered(documents: DataFrame, **columns: str) -> DataFrame:
    """``row``, which names each row of ``documents``, and the given columns under new names."""
    documents = from_files(documents)
    return documents.select(_row(documents).alias("row"), *[F.col(column).alias(name) for name, column in columns.items()])


def without_rows(documents: DataFrame, dropped: DataFrame) -> DataFrame:
    """``documents``, which come from files, without the rows named in column ``row`` of ``dropped``."""
    name = "_" * (1 + max(map(len, documents.columns)))  # longer than any column's
    named = documents.withColumn(name, _row(documents))
    return named.join(dropped.select(F.col("row").alias(name)), name, "left_anti").select(documents.columns)
