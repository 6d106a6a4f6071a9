"""Archiving landed files; the damaged ones here are made up for the tests."""

import os

import pytest

from basketry import tables
from basketry.plans import archive
from basketry.session import run_folder

HEADER = "user_id,product_id,purchase_id,quantity\n"


FILES = [
    ("orders", "", ("dataset", None)),
    (None, "", ("dataset", None)),
    ("transactions", "", ("header", None)),
    ("transactions", HEADER, (None, 0)),
    ("transactions", HEADER + "1,2,3,4\n\n-1,2.0,,\n", (None, 2)),
    ("transactions", HEADER + '1,2,3,"4', ("quote", None)),
    ("transactions", HEADER + '1,2\n"3"x,2,3,4\n', ("quote", None)),
    ("transactions", "user_id,product_id,purchase_id\n1\n", ("header", None)),
    ("transactions", HEADER.replace("\n", ",quantity\n") + "1,2,3,4,5\n", ("header", None)),
    ("transactions", HEADER + "x,2,3,4\n1,2,3\n", ("width", None)),
    ("transactions", HEADER + "1,2,3,4.5\n", ("integer", None)),
    ("transactions", HEADER + f"{2**63},2,3,4\n", ("integer", None)),
]


def test_faults(spark):
    rows = [(n, dataset, text) for n, (dataset, text, _) in enumerate(FILES)]
    judged = archive.judged_files(spark.createDataFrame(rows, "file_id long, dataset string, content string")).collect()
    assert {r.file_id: (r.fault, r.records) for r in judged} == {n: expected for n, (_, _, expected) in enumerate(FILES)}


def test_empty_fields_are_null_and_damaged_files_set_aside(spark):
    rows = [(1, "transactions", HEADER + '1,"",3.0,\n'), (2, "transactions", HEADER + "x,2,3,4\n")]
    target = run_folder(spark, "archive")
    archive.archive_files(spark.createDataFrame(rows, "file_id long, dataset string, content string"), target)
    kept = archive.archived(spark, target, "transactions").select("file_id", "user_id", "product_id", "purchase_id", "quantity")
    assert list(map(tuple, kept.collect())) == [(1, 1, None, 3, None)]
    assert [(r.file_id, r.fault) for r in archive.archived(spark, target, "quarantine").collect()] == [(2, "integer")]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_each_file_is_archived_once(spark, data_dir, scale):
    files = tables.lake_files(spark, os.path.join(data_dir, scale))
    target = run_folder(spark, "archive")
    archive.archive_files(files.where("file_id % 2 = 0"), target)
    listed = archive.archive_files(files, target).collect()
    assert sorted(r.file_id for r in listed) == sorted(r.file_id for r in files.select("file_id").collect())
    for dataset in ("users", "products", "transactions"):
        assert archive.archived(spark, target, dataset).count() == sum(r.records or 0 for r in listed if r.dataset == dataset)
    assert archive.archived(spark, target, "quarantine").count() == sum(r.fault is not None for r in listed)
