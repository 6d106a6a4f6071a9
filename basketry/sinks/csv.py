"""Writing lake CSV folders.

The writer keeps text exactly: fields with commas, quotes or line breaks are
quoted with quotes doubled, and leading and trailing spaces are kept.  An
empty string is written as an empty field, so it reads back as null, the
lake's only missing-value marker.  A write replaces the whole folder once all
of it is written (:mod:`basketry.sinks.folders`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.matrices import pivot_domain, wide_partitions
from basketry.session import staged
from basketry.sinks.folders import replace_folder

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# A wide matrix of more cells than this is compressed: nearly all of its text
# are zeros, which grow with keys x products and shrink to a thousandth.  Level
# four is the first that looks for long matches: it makes files a quarter of the
# size that faster levels do.
PLAIN_CELLS = 10_000_000


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as a CSV folder at ``path``, replacing the last snapshot.

    ``single_file`` coalesces to one part file, for small exports only.
    """
    out = df.coalesce(1) if single_file else df
    replace_folder(df.sparkSession, path, out.write.options(**WRITE_OPTIONS).csv)


def write_wide_csv(cells: DataFrame, path: str, key: str, value: str, plain_cells: int = PLAIN_CELLS) -> None:
    """Write long cells (``key``, ``product_id``, ``value``) as a wide CSV matrix, rows ascending by key.

    The layout is that of the pivoted matrix written with :func:`write_csv`: a
    header ``<key>,<id>_product_id,...`` and one line per key, 0 where a cell
    is missing.  No wide row is built: a line is put together from the key's own
    cells, each gap between two of them filled with zeros, so any number of
    products can be written.  Every part file starts with the header; without
    cells there is one file with just that.  A matrix of more than
    ``plain_cells`` cells is written as gzip files, which CSV readers open as they are.
    """
    spark = cells.sparkSession
    domain = staged(pivot_domain(cells, key), "columns")
    names = F.transform(F.array_sort(F.collect_list(F.struct("position", "column_name"))), lambda c: c["column_name"])
    header, width = domain.agg(F.concat_ws(",", F.lit(key), names), F.count(F.lit(1))).first()
    if not width:
        replace_folder(spark, path, spark.createDataFrame([(header,)], "value string").write.text)
        return

    filled = F.col("filled")

    def cell_text(cell, i):
        before = F.coalesce(F.get(filled, i - 1)["position"], F.lit(0))
        return F.concat(_zeros(cell["position"] - before - 1), F.lit(","), cell["value"].cast("string"))

    line = F.concat(
        F.col(key).cast("string"),
        F.array_join(F.transform(filled, cell_text), ""),
        _zeros(F.lit(width) - F.element_at(filled, -1)["position"]),
    )
    keys = cells.select(key).distinct().count()
    rows = (
        cells.join(domain, "product_id")
        .repartitionByRange(wide_partitions(spark, keys * width), F.col(key).asc())
        .groupBy(key)
        .agg(F.array_sort(F.collect_list(F.struct("position", F.col(value).alias("value")))).alias("filled"))
        .sortWithinPartitions(F.col(key).asc())
    )
    # The lower 33 bits of an increasing id count the rows of a partition.
    starts_file = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0
    lines = rows.select(F.when(starts_file, F.concat(F.lit(header + "\n"), line)).otherwise(line).alias("value"))
    packed = {"compression": "gzip", "zlib.compress.level": "FOUR"} if keys * width > plain_cells else {}
    replace_folder(spark, path, lines.write.options(**packed).text)


def _zeros(count: F.Column) -> F.Column:
    return F.repeat(F.lit(",0"), count.cast("int"))
