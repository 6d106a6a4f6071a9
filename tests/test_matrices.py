"""Wide matrices against the long cells, and the export layout's order."""

import os

import pytest

from basketry import schemas
from basketry.operators import matrices
from basketry.plans import analytics
from tests.compare import duck, rows_of


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_wide_basket_matrix_equals_long_cells(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    wide = analytics.basket_matrix(spark, folder)
    cols, cells = duck(folder, analytics.BASKET_MATRIX_LONG_SQL)
    domain = sorted({c[1] for c in cells})
    assert wide.columns == ["purchase_id"] + [f"{d}_product_id" for d in domain]
    want = {}
    for pid, prod, n in cells:
        want.setdefault(pid, {})[prod] = n
    got = rows_of(wide)
    assert len(got) == len(want)
    for row in got:
        expected = tuple(want[row[0]].get(d, 0) for d in domain)
        assert row[1:] == expected


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_wide_user_matrix_equals_long_cells(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    wide = analytics.user_product_matrix(spark, folder)
    _, cells = duck(folder, analytics.USER_PRODUCT_MATRIX_LONG_SQL)
    domain = sorted({c[1] for c in cells})
    want = {}
    for uid, prod, q in cells:
        want.setdefault(uid, {})[prod] = q
    got = rows_of(wide)
    assert len(got) == len(want)
    for row in got:
        assert row[1:] == tuple(want[row[0]].get(d, 0) for d in domain)


def test_export_layout_orders_rows_and_drops_key(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    export = analytics.basket_matrix_export(spark, folder)
    wide = analytics.basket_matrix(spark, folder)
    assert export.columns == wide.columns[1:]
    ordered = [tuple(r[1:]) for r in sorted(rows_of(wide), key=lambda r: r[0])]
    assert [tuple(r) for r in rows_of(export)] == ordered


def test_fixture_matrices(spark):
    # Made-up lines covering duplicates, null keys, unknown ids and a null quantity.
    rows = [
        (100, 1, 1, 3), (100, 1, 1, 3), (101, 1, 2, 8), (101, 2, 1, 4), (102, 2, 3, 4), (102, 2, 10, 4999),
        (103, 3, 99, 2), (103, 9, 2, 30), (104, 5, 2, None), (105, None, 1, 1), (None, 3, 2, 2), (106, 3, None, 7),
    ]
    lines = spark.createDataFrame(rows, "purchase_id long, user_id long, product_id long, quantity long")
    basket = matrices.basket_matrix(lines)
    assert basket.columns == ["purchase_id", "1_product_id", "2_product_id", "3_product_id", "10_product_id", "99_product_id"]
    assert sorted(rows_of(basket)) == [
        (100, 2, 0, 0, 0, 0), (101, 1, 1, 0, 0, 0), (102, 0, 0, 1, 1, 0),
        (103, 0, 1, 0, 0, 1), (104, 0, 0, 0, 0, 0), (105, 1, 0, 0, 0, 0),
    ]
    users = matrices.user_product_matrix(lines)
    assert sorted(rows_of(users)) == [
        (1, 6, 8, 0, 0, 0), (2, 4, 0, 4, 4999, 0), (3, 0, 2, 0, 0, 2), (5, 0, 0, 0, 0, 0), (9, 0, 30, 0, 0, 0),
    ]


def test_wide_export_takes_any_number_of_products(spark, tmp_path):
    from basketry.sinks.csv import write_wide_csv

    cells = spark.range(25_000).selectExpr("id % 2 AS purchase_id", "id AS product_id", "id + 1 AS line_count")
    write_wide_csv(cells, str(tmp_path / "wide"), "purchase_id", "line_count")
    header, *lines = [r[0].split(",") for r in spark.read.text(str(tmp_path / "wide")).coalesce(1).collect() if r[0]]
    assert header == ["purchase_id"] + [f"{i}_product_id" for i in range(25_000)]
    rows = {r[0]: r[1:] for r in lines if r != header}
    assert rows == {str(k): [str(i + 1) if i % 2 == k else "0" for i in range(25_000)] for k in (0, 1)}


def test_large_wide_export_takes_little_disk(spark, tmp_path):
    from basketry.sinks.csv import write_wide_csv

    cells = spark.range(3_000).selectExpr("id AS purchase_id", "id AS product_id", "id + 1 AS line_count")
    sizes = {}
    for name, limit in (("plain", 9_000_000), ("packed", 8_999_999)):
        write_wide_csv(cells, str(tmp_path / name), "purchase_id", "line_count", plain_cells=limit)
        sizes[name] = sum(f.stat().st_size for f in (tmp_path / name).glob("part-*"))
    assert sizes["packed"] * 20 < sizes["plain"]
    text = {name: sorted(rows_of(spark.read.text(str(tmp_path / name)))) for name in sizes}
    assert text["packed"] == text["plain"]


def test_wide_export_without_cells_has_a_header(spark, tmp_path):
    from basketry.sinks.csv import write_wide_csv

    cells = spark.createDataFrame([], "purchase_id long, product_id long, line_count long")
    write_wide_csv(cells, str(tmp_path / "wide"), "purchase_id", "line_count")
    assert rows_of(spark.read.text(str(tmp_path / "wide"))) == [("purchase_id",)]


def test_pivot_helpers(spark):
    df = spark.createDataFrame(
        [(1, 10, 2), (1, 10, 4), (1, 11, 1), (2, 11, None), (None, 10, 5), (3, None, 5)], "k long, c long, v long"
    )
    mean = matrices.pivot_mean(df, "k", "c", "v", [10, 11])
    assert sorted(rows_of(mean)) == [(1, 3.0, 1.0), (2, None, None)]
    total = matrices.pivot_sum(df, "k", "c", "v", [10, 11])
    filled = matrices.fill_cells(total, "k")
    assert sorted(rows_of(filled)) == [(1, 6, 1), (2, 0, 0)]
    assert matrices.suffix_columns(filled, "k").columns == ["k", "10_product_id", "11_product_id"]


def test_wide_csv_export_reads_back_as_the_pivot(spark, data_dir, tmp_path):
    from pyspark.sql import types as T

    from basketry import tables
    from basketry.sinks.csv import write_csv, write_wide_csv

    lines = tables.purchase_lines(spark, os.path.join(data_dir, "odd"))
    cells = matrices.user_product_quantities(lines)
    domain = matrices.collect_domain(cells)
    target = str(tmp_path / "wide")
    write_wide_csv(cells, target, "user_id", "quantity")
    wide = matrices.widen(cells, "user_id", "quantity", domain)
    schema = T.StructType([T.StructField(c, T.LongType()) for c in wide.columns])
    back = spark.read.options(header="true", enforceSchema="false").schema(schema).csv(target)
    assert back.columns == wide.columns
    assert sorted(rows_of(back)) == sorted(rows_of(wide))
    reference = str(tmp_path / "pivot")
    write_csv(matrices.widen(cells, "user_id", "quantity", domain, ordered=True), reference, single_file=True)
    import glob

    def text(folder):
        parts = sorted(glob.glob(os.path.join(folder, "part-*")))
        body = []
        for p in parts:
            with open(p, encoding="utf-8") as f:
                got = f.read().splitlines()
            if got:
                body.append(got[0])
                body += got[1:]
        return body

    mine = text(target)
    theirs = text(reference)
    assert mine[0] == theirs[0]
    assert [line for line in mine if line != mine[0]] == theirs[1:]


def test_long_layout_option(spark):
    lines = spark.createDataFrame([(1, 5, 10, 2), (1, 5, 10, 3)], "purchase_id long, user_id long, product_id long, quantity long")
    assert rows_of(matrices.basket_matrix(lines, layout="long")) == [(1, 10, 2)]
    assert rows_of(matrices.user_product_matrix(lines, layout="long")) == [(5, 10, 5)]
    assert rows_of(matrices.user_product_matrix(lines, domain=[10, 11])) == [(5, 5, 0)]


def test_zeros_of_a_wide_export_take_little_space(spark, tmp_path):
    from basketry.sinks.csv import write_wide_csv

    keys, products = 20_000, 2_000
    cells = spark.range(keys).selectExpr("id AS user_id", f"id * 7 % {products} AS product_id", "1L AS quantity")
    write_wide_csv(cells, str(tmp_path / "wide"), "user_id", "quantity")
    written = sum(part.stat().st_size for part in (tmp_path / "wide").glob("part-*"))
    assert written < 2 * keys * products / 150
