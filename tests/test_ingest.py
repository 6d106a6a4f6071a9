"""Ingest jobs: payload parsing, quarantine, lake files and the CSV dialect."""

import csv
import io
import json
import os

import duckdb
import pytest

from basketry import schemas
from basketry.sinks.csv import write_csv
from basketry.sources import lake
from tests.compare import rows_of


def _payload_rows(spark, bodies, endpoint="transactions", status=200):
    rows = [(i, endpoint, f"u{i}", None, status, "application/json", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.API_PAYLOADS)


def test_failed_write_keeps_the_last_snapshot(spark, tmp_path):
    target = str(tmp_path / "users")
    write_csv(spark.range(3), target)
    # The third of four tasks fails after the others have written their rows.
    failing = spark.range(0, 8, 1, 4).selectExpr("id", "IF(id = 5, raise_error('stopped'), id) AS n")
    with pytest.raises(Exception, match="stopped"):
        write_csv(failing, target)
    assert sorted(rows_of(lake.read_csv(spark, target))) == [(0,), (1,), (2,)]
    write_csv(spark.range(5), target)
    assert lake.read_csv(spark, target).count() == 5
    assert [p.name for p in tmp_path.iterdir() if "-new-" in p.name] == []


def test_csv_round_trip_keeps_text(spark, tmp_path):
    # Made-up users rows with line breaks, quotes, padding, NA and Unicode.
    rows = [
        (1, "Ada", "1 Elm St\nNorthtown, AA 10001", "u1@example.com"),
        (2, 'Bo "B" Lee', "2 Oak St", "u2@example.com"),
        (3, "NA", "  padded  ", "u3@example.com"),
        (4, "", None, None),
        (4, "", None, None),
        (5, "Zoë", "a,b\r\nc", "x"),
    ]
    users = spark.createDataFrame(rows, schemas.USERS)
    target = str(tmp_path / "users")
    write_csv(users, target)
    write_csv(users, target)
    back = rows_of(lake.read_csv(spark, target, schemas.USERS))
    expected = [tuple(None if v == "" else v for v in r) for r in rows]
    assert sorted(back, key=str) == sorted(expected, key=str)


def test_read_csv_binds_by_header(spark, tmp_path):
    target = str(tmp_path / "tx")
    os.makedirs(target)
    with open(os.path.join(target, "part-0.csv"), "w") as f:
        f.write("quantity,product_id,user_id,purchase_id\n5.0,10,1,100\n,11,2,101\n")
    got = sorted(rows_of(lake.read_csv(spark, target, schemas.TRANSACTIONS)), key=str)
    assert got == sorted([(1, 100, 10, 5), (2, 101, 11, None)], key=str)
