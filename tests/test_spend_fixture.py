"""Spend jobs on a hand-built fixture with thresholds hit exactly, shared
names, unknown ids, repeated users and nulls."""

import pytest

from basketry import schemas
from basketry.operators import spend
from tests.compare import rows_of


@pytest.fixture(scope="module")
def fixture(spark):
    # Made-up users, products and lines; user 4 is listed twice.
    users = spark.createDataFrame(
        [(1, "Ada", "1 Elm St\nNorthtown", "u1@example.com"), (2, 'Bo "B" Lee', "2 Oak St", "u2@example.com"),
         (3, "NA", "3 Ash St", "u3@example.com"), (4, "Di", "4 Fir St", "u4@example.com"),
         (4, "Di", "4 Fir St", "u4@example.com"), (5, "Zoë", None, "u5@example.com")],
        schemas.USERS,
    )
    products = spark.createDataFrame(
        [(1, "lamp", "floor lamp", 1000), (2, "desk", "oak desk", 500), (3, "lamp", "same name", 250),
         (10, "pen", "cheap", 1), (11, "rug", "never bought", 700), (12, None, "no name", 100)],
        schemas.PRODUCTS,
    )
    lines = spark.createDataFrame(
        [(100, 1, 1, 3), (100, 1, 1, 3), (101, 1, 2, 8), (101, 2, 1, 4), (102, 2, 3, 4), (102, 2, 10, 4999),
         (103, 3, 99, 2), (103, 9, 2, 30), (104, 5, 2, None), (105, None, 1, 1), (None, 3, 2, 2), (106, 3, None, 7),
         (107, 4, 12, 60)],
        "purchase_id long, user_id long, product_id long, quantity long",
    )
    return lines, users, products


def test_spend_by_user(fixture):
    assert sorted(rows_of(spend.spend_by_user(*fixture))) == [(1, 10000), (2, 9999), (3, 1000), (4, 12000), (5, 0)]


def test_platinum_threshold_inclusive(fixture):
    assert sorted(rows_of(spend.platinum_customers(*fixture))) == [(1, 10000), (4, 12000)]
    assert sorted(rows_of(spend.platinum_customers(*fixture, threshold=10001))) == [(4, 12000)]


def test_big_spenders_merge_names(fixture):
    assert sorted(rows_of(spend.product_big_spenders(*fixture))) == [(1, "lamp", 6000), (2, "lamp", 5000)]


def test_enriched_lines_repeat_per_users_row(fixture):
    rows = rows_of(spend.enrich_transactions(*fixture))
    assert len(rows) == 10
    assert sum(1 for r in rows if r[0] == 4) == 2
