"""Reading landed CSV folders of the lake with Spark's own reader.

Folders written by :func:`basketry.sinks.csv.write_csv` are read with columns
bound by header name.  In the lake dialect, a header line comes first, commas
separate, fields in double quotes may hold commas, doubled quotes and line
breaks, an empty unquoted field is null, and the text ``NA`` stays text.
Integer columns also accept a whole number written as ``5.0``; any other
non-integer value fails the job rather than being dropped.  Files whose text
sits in a table are read by :mod:`basketry.sources.records`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.functions import whole_number

# Options of the lake CSV dialect shared by reader and writer.
DIALECT = {"header": "true", "quote": '"', "escape": '"', "nullValue": ""}


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, multiline: bool = True) -> DataFrame:
    """Read a lake CSV folder written in the lake dialect.

    With a ``schema``, columns bind by the header's names, not positions:
    the header is read first and the fields are read as text in header
    order, then typed.  Integer columns accept ``5.0``; any other
    non-integer text raises.  ``multiline=False`` lets Spark split large
    files when no field spans lines.
    """
    reader = spark.read.options(**DIALECT).option("multiLine", str(multiline).lower()).option("mode", "FAILFAST")
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    header = reader.csv(path).columns
    as_text = T.StructType([T.StructField(name, T.StringType()) for name in header])
    raw = reader.schema(as_text).option("enforceSchema", "false").csv(path)
    cols = []
    for f in schema.fields:
        if f.name not in header:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, T.LongType):
            text = F.col(f"`{f.name}`")
            parsed = whole_number(text)
            checked = F.when(
                text.isNotNull() & parsed.isNull(),
                F.raise_error(F.concat(F.lit(f"column {f.name}: not a whole number: "), text)),
            ).otherwise(parsed)
            cols.append(checked.cast("bigint").alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`").cast(f.dataType).alias(f.name))
    return raw.select(*cols)
