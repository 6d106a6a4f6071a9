"""Purchase-by-product and user-by-product matrices.

The long layout -- one row per non-empty cell -- is the one that scales: it
is a plain two-key aggregate with map-side partial aggregation.  The wide
layout, one column per product, is a pivot of the long cells.  The
column domain is the sorted set of products seen, collected to the driver
because a DataFrame's schema has to be known before the job runs.  CSV exports
(:mod:`basketry.sinks.csv`) write the wide layout without such a DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions import sum_or_zero
from basketry.operators.ranking import positions
from basketry.session import staged

# Dense cells a single task builds when the wide layout is produced.  Wide
# rows carry a large fixed cost per task (measured: 256 tasks took 15x as
# long as 8 for the same matrix), so tasks are made large; the pivot's
# aggregate spills to disk when a task's buffers outgrow its memory.
WIDE_CELLS_PER_TASK = 200_000_000

COLUMN_SUFFIX = "_product_id"


def basket_line_counts(lines: DataFrame) -> DataFrame:
    """Lines per (purchase, product) with a non-null quantity.

    ``purchase_id, product_id, line_count``; a cell whose lines all lack a
    quantity has line_count 0.  Lines with a null purchase or product are
    ignored; unknown users and products count.
    """
    return (
        lines.where(F.col("purchase_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("purchase_id", "product_id")
        .agg(F.count("quantity").alias("line_count"))
    )


def basket_mean_quantity(lines: DataFrame) -> DataFrame:
    """Mean non-null quantity per (purchase, product); null when all are null."""
    return (
        lines.where(F.col("purchase_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("purchase_id", "product_id")
        .agg(F.avg("quantity").alias("mean_quantity"))
    )


def user_product_quantities(lines: DataFrame) -> DataFrame:
    """Summed quantity per (user, product): ``user_id, product_id, quantity``.

    Nulls are skipped and an all-null cell is 0; zero and negative
    quantities are added as they are.
    """
    return (
        lines.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("user_id", "product_id")
        .agg(sum_or_zero("quantity").alias("quantity"))
    )


def pivot_domain(lines: DataFrame, key: str = "purchase_id", column: str = "product_id") -> DataFrame:
    """The ordered product columns of a wide matrix.

    ``product_id, position, column_name``: every product occurring on a line
    with a non-null ``key``, ranked in ascending numeric order.
    """
    ids = (
        lines.where(F.col(key).isNotNull() & F.col(column).isNotNull())
        .select(F.col(column).alias("product_id"))
        .distinct()
    )
    return positions(ids, F.col("product_id")).select(
        "product_id",
        "position",
        F.concat(F.col("product_id").cast("string"), F.lit(COLUMN_SUFFIX)).alias("column_name"),
    )


def collect_domain(cells: DataFrame, column: str = "product_id") -> list:
    """Sorted distinct non-null values of ``column`` in ``cells``."""
    values = cells.where(F.col(column).isNotNull()).select(column).distinct()
    return sorted(r[0] for r in values.collect())


def wide_partitions(spark: SparkSession, dense_cells: int) -> int:
    """Tasks for building wide rows of ``dense_cells`` cells in all, empty ones included.

    The narrow cells look small to adaptive execution, which would merge
    their partitions; the wide output is keys x width cells, so the count
    is sized from that and passed explicitly, which adaptive execution keeps.
    """
    return max(1, spark.sparkContext.defaultParallelism, -(-dense_cells // WIDE_CELLS_PER_TASK))


def widen(
    cells: DataFrame,
    key: str,
    value: str,
    domain: Sequence[int] | None = None,
    column: str = "product_id",
    suffix: str = COLUMN_SUFFIX,
    fill=0,
    ordered: bool = False,
) -> DataFrame:
    """Turn long cells ``(key, column, value)`` into one row per key and one
    column per domain value, named ``<id><suffix>``, missing cells ``fill``.

    With ``ordered`` the rows come out in ascending key order: the narrow
    cells are range-partitioned by key before the pivot, which the pivot's
    aggregate reuses, and the wide rows are only sorted within partitions,
    so they are never shuffled.

    Uses Spark's pivot with the domain given up front, which plans one
    aggregate whose buffer holds a slot per column; the cells are unique
    per (key, column), so each slot receives at most one value.  The cells are
    computed once and staged for the domain, the number of keys and the pivot.
    """
    cells = staged(cells.select(key, column, value), "matrix-cells")
    if domain is None:
        domain = collect_domain(cells, column)
    domain = list(domain)
    # Partition the narrow cells by key, so both phases of the pivot run in
    # place and the wide per-key buffers are never shuffled.
    parts = wide_partitions(cells.sparkSession, cells.select(key).distinct().count() * len(domain))
    if ordered:
        cells = cells.repartitionByRange(parts, F.col(key).asc_nulls_first())
    else:
        cells = cells.repartition(parts, F.col(key))
    wide = suffix_columns(fill_cells(pivot_sum(cells, key, column, value, domain), key, fill), key, suffix)
    return wide.sortWithinPartitions(F.col(key).asc_nulls_first()) if ordered else wide


def basket_matrix(lines: DataFrame, domain: Sequence[int] | None = None, layout: str = "wide") -> DataFrame:
    """Purchase-by-product matrix of line counts, keyed by purchase_id.

    ``layout="long"`` returns the non-empty cells instead of one column per product.
    """
    cells = basket_line_counts(lines)
    return cells if layout == "long" else widen(cells, "purchase_id", "line_count", domain)


def user_product_matrix(lines: DataFrame, domain: Sequence[int] | None = None, layout: str = "wide") -> DataFrame:
    """User-by-product matrix of summed quantities, keyed by user_id.

    ``layout="long"`` returns the non-empty cells instead of one column per product.
    """
    cells = user_product_quantities(lines)
    return cells if layout == "long" else widen(cells, "user_id", "quantity", domain)


def matrix_values(matrix: DataFrame, key: str) -> DataFrame:
    """The matrix as the original export wrote it: rows in key order, key dropped.

    Pass a matrix built with ``widen(..., ordered=True)`` to avoid shuffling
    the wide rows again.
    """
    return matrix.orderBy(F.col(key).asc()).drop(key)


def ordered_values(cells: DataFrame, key: str, value: str, domain: Sequence[int] | None = None) -> DataFrame:
    """Wide matrix rows in key order without the key, from long cells."""
    return widen(cells, key, value, domain, ordered=True).drop(key)


def fill_cells(matrix: DataFrame, key: str, value=0) -> DataFrame:
    """Replace null cells with ``value`` in every column except the key."""
    return matrix.na.fill(value, subset=[c for c in matrix.columns if c != key])


def suffix_columns(matrix: DataFrame, key: str, suffix: str = COLUMN_SUFFIX) -> DataFrame:
    """Rename every value column ``c`` to ``c<suffix>``; the key keeps its name."""
    return matrix.toDF(*[c if c == key else f"{c}{suffix}" for c in matrix.columns])


def pivot_sum(df: DataFrame, key: str, column: str, value: str, domain: Sequence | None = None) -> DataFrame:
    """Long to wide with a sum per cell; null where a cell has no rows."""
    kept = df.where(F.col(key).isNotNull() & F.col(column).isNotNull())
    return kept.groupBy(key).pivot(column, collect_domain(kept, column) if domain is None else list(domain)).agg(F.sum(value))


def pivot_mean(df: DataFrame, key: str, column: str, value: str, domain: Sequence | None = None) -> DataFrame:
    """Long to wide with a mean per cell; null where a cell has no rows."""
    kept = df.where(F.col(key).isNotNull() & F.col(column).isNotNull())
    return kept.groupBy(key).pivot(column, collect_domain(kept, column) if domain is None else list(domain)).agg(F.avg(value))


def located_cells(cells: DataFrame, key: str = "purchase_id", column: str = "product_id") -> DataFrame:
    """Long cells with ``matrix_row`` and ``matrix_column``, their 1-based place in the wide matrix."""
    rows = positions(cells.select(key).distinct(), F.col(key)).withColumnRenamed("position", "matrix_row")
    columns = positions(cells.select(column).distinct(), F.col(column)).withColumnRenamed("position", "matrix_column")
    return cells.join(rows, key).join(columns, column).select("matrix_row", "matrix_column", *cells.columns)
