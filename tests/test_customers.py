"""Customer segments, purchase sequences, past prices and recommender evaluation."""

import datetime as dt
import json
import os
from collections import defaultdict

import pytest

from basketry import schemas, tables
from basketry.operators import prices, recommend
from basketry.session import run_folder
from basketry.streaming import jobs


def day(n: int) -> dt.datetime:
    return dt.datetime(2026, 1, n, tzinfo=dt.timezone.utc)


def catalogue_page(number: int, fetched: dt.datetime, *items) -> tuple:
    body = json.dumps([{"product_id": p, "product_name": "made up", "price": price} for p, price in items])
    values = {"payload_id": number, "endpoint": "products", "url": "u", "status_code": 200, "fetched_at": fetched, "body": body}
    return tuple(values.get(name) for name in schemas.API_PAYLOADS.names)


@pytest.fixture(scope="module")
def history(spark):
    pages = [
        catalogue_page(5, day(9), (1, 10), (2, None)),
        catalogue_page(1, day(1), (1, 10), (2, 7), (None, 3)),
        catalogue_page(2, day(3), (1, 10)),  # the same price again
        catalogue_page(3, day(5), (1, 99)),
        catalogue_page(4, day(5), (1, 11), (1, 12)),  # the last of the later page counts
    ]
    return prices.price_history(spark.createDataFrame(pages, schemas.API_PAYLOADS))


def test_price_periods(history):
    found = history.selectExpr("product_id", "price", "day(valid_from)", "day(valid_to)").collect()
    assert sorted(map(tuple, found)) == [(1, 10, 1, 5), (1, 10, 9, None), (1, 12, 5, 9), (2, 7, 1, None)]


def test_lines_are_valued_at_the_price_of_their_day(spark, history):
    lines = spark.createDataFrame(
        [
            (1, 1, 1, 2, day(4)),  # 2 x 10
            (1, 1, 1, 1, day(5)),  # 12: a period begins with its first moment
            (1, 1, 2, 1, None),  # no time, so the current price
            (2, 2, 3, 5, day(4)),  # a product without history
            (2, 3, 1, None, day(4)),
            (9, 4, 1, 1, day(4)),  # unknown user
        ],
        "user_id long, purchase_id long, product_id long, quantity long, purchased_at timestamp",
    )
    users = spark.createDataFrame([(1,), (1,), (2,)], "user_id long")
    products = spark.createDataFrame([(1, 100), (2, 50), (3, 1)], "product_id long, price long")
    found = prices.spend_at_past_prices(lines, users, products, history)
    assert sorted(map(tuple, found.collect())) == [(1, 2 * (20 + 12 + 50), 2 * (300 + 50)), (2, 5, 5)]


def test_recommenders_are_judged_by_later_purchases(spark, small):
    cutoff = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc).timestamp()
    lines = tables.purchase_lines(spark, small).where("user_id is not null and product_id is not null and purchased_at is not null")
    known, later = defaultdict(set), defaultdict(set)
    for user, product, at in lines.selectExpr("user_id", "product_id", "unix_micros(purchased_at) / 1e6").collect():
        (known if at < cutoff else later)[user].add(product)
    buyers = defaultdict(int)
    for bought in known.values():
        for product in bought:
            buyers[product] += 1
    order = sorted(buyers, key=lambda p: (-buyers[p], p))
    expected = {}
    for user in known.keys() & later.keys():
        new = later[user] - known[user]
        if new:
            expected[user] = (len(new), len(new & set([p for p in order if p not in known[user]][:10])))
    found = recommend.evaluate_recommenders(tables.purchase_lines(spark, small)).collect()
    assert expected and {r.user_id: (r.new_products, r.popularity_hits) for r in found} == expected
    assert all(0 <= r.model_hits <= min(10, r.new_products) for r in found)


def test_top_spenders_who_drop_out_leave_the_list(spark):
    users = spark.createDataFrame([(1,), (2,), (3,)], "user_id long")
    products = spark.createDataFrame([(1, "made up", 10)], "product_id long, product_name string, price long")
    source, sink, checkpoint = (run_folder(spark, name) for name in ("top-source", "top-sink", "top-checkpoint"))
    tops = []
    for arrived in ([(1, 5), (2, 3), (3, 1)], [(1, -4), (3, 2)]):
        values = [{"user_id": u, "product_id": 1, "purchase_id": 1, "quantity": q} for u, q in arrived]
        rows = [tuple(v.get(name) for name in schemas.PURCHASE_LINES.names) for v in values]
        spark.createDataFrame(rows, schemas.PURCHASE_LINES).write.mode("append").parquet(source)
        jobs.start_top_spenders(jobs.line_stream(spark, source), users, products, sink, checkpoint, k=2).awaitTermination()
        tops.append(sorted(map(tuple, jobs.top_spenders_result(spark, sink).collect())))
    assert tops == [[(1, 50, 1), (2, 30, 2)], [(2, 30, 1), (3, 30, 1)]]
