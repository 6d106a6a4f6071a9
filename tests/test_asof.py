"""As-of join against a search by hand, with a key that fills several ranges."""

import random

import pytest

from basketry.operators.asof import as_of_join


def expected(rows, events):
    def found(key, time):
        held = [e[1:] for e in events if e[0] == key and None not in (key, time, e[1]) and e[1] <= time]
        return max(held)[1:] if held else (None, None)

    return sorted([(*r, *found(r[0], r[1])) for r in rows], key=str)


@pytest.mark.parametrize("ranges", [1, 7, 40])
def test_latest_event_of_each_row(spark, ranges):
    draw = random.Random(ranges)
    key = lambda: draw.choice([1, 1, 1, 1, 2, 3, None])
    time = lambda: draw.choice([None, *range(60)])
    rows = [(key(), time(), n) for n in range(800)] + [(1, 5, 0)] * 3
    events = [(key(), time(), draw.choice("abc"), draw.randrange(3)) for _ in range(60)] + [(1, 7, "d", 0)] * 2
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined = as_of_join(
            spark.createDataFrame(rows, "k long, t int, n int"), spark.createDataFrame(events, "k long, since int, name string, x int"), "k", "t", "since", ["name", "x"]
        )
        assert joined.columns == ["k", "t", "n", "name", "x"]
        assert sorted(map(tuple, joined.collect()), key=str) == expected(rows, events)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_no_events_and_no_rows(spark):
    rows = spark.createDataFrame([(1, 2)], "k long, t int")
    events = spark.createDataFrame([(1, 1, "a")], "k long, since int, name string")
    assert [tuple(r) for r in as_of_join(rows, events.limit(0), "k", "t", "since", ["name"]).collect()] == [(1, 2, None)]
    assert as_of_join(rows.limit(0), events, "k", "t", "since", ["name"]).count() == 0
