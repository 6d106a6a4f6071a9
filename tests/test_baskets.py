"""Basket analysis, recommendations and sketches against SQL or brute force."""

import itertools
import math
import os
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from basketry import schemas
from basketry.operators import baskets, recommend, sketches
from basketry.operators.graph import connected_components
from basketry.plans import baskets as jobs
from tests.compare import assert_matches, duck, rows_of


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.product_pair_counts, jobs.PRODUCT_PAIR_COUNTS_SQL),
        (jobs.item_similarity, jobs.ITEM_SIMILARITY_SQL),
        (jobs.popularity_recommendations, jobs.POPULARITY_RECOMMENDATIONS_SQL),
    ],
    ids=["pairs", "similarity", "popularity"],
)
def test_matches_sql(spark, data_dir, job, sql, scale):
    folder = os.path.join(data_dir, scale)
    assert_matches(job(spark, folder), folder, sql)


def _baskets(folder):
    rows = duck(folder, "SELECT purchase_id, product_id FROM purchase_lines WHERE purchase_id IS NOT NULL")[1]
    sets = defaultdict(set)
    for pid, prod in rows:
        sets[pid]
        if prod is not None:
            sets[pid].add(prod)
    return list(sets.values())


def _apriori(basket_sets, min_count):
    """Level-wise brute force: count every k-subset of every basket whose
    (k-1)-subsets are all frequent."""
    frequent = {}
    kept = {frozenset([i]): n for i, n in Counter(i for b in basket_sets for i in b).items() if n >= min_count}
    size = 1
    while kept:
        frequent.update(kept)
        size += 1
        counts = Counter()
        for b in basket_sets:
            items = sorted(i for i in b if frozenset([i]) in frequent)
            for combo in itertools.combinations(items, size):
                cand = frozenset(combo)
                if all(frozenset(sub) in kept for sub in itertools.combinations(combo, size - 1)):
                    counts[cand] += 1
        kept = {c: n for c, n in counts.items() if n >= min_count}
    return frequent


def test_itemsets_and_rules_match_apriori(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    sets = _baskets(folder)
    n = len(sets)
    min_count = math.ceil(0.001 * n)
    frequent = _apriori(sets, min_count)
    got = {tuple(r[0]): r[1] for r in rows_of(jobs.frequent_itemsets(spark, folder))}
    assert got == {tuple(sorted(k)): v for k, v in frequent.items()}
    want_rules = {}
    for s, cnt in frequent.items():
        if len(s) < 2:
            continue
        for c in s:
            a = s - {c}
            conf = cnt / frequent[a]
            if conf >= 0.1:
                want_rules[(tuple(sorted(a)), c)] = (
                    round(conf, 6),
                    round(conf * n / frequent[frozenset([c])], 6),
                    round(cnt / n, 6),
                )
    got_rules = {(r[0], r[1]): (r[2], r[3], r[4]) for r in rows_of(jobs.association_rules(spark, folder))}
    assert got_rules == want_rules


def test_clusters_match_union_find(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    pairs = duck(folder, jobs.PRODUCT_PAIR_COUNTS_SQL)[1]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b, n in pairs:
        if n >= 2:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for v in list(parent):
        members[find(v)].append(v)
    want = {v: (min(ms), len(ms)) for ms in members.values() for v in ms}
    got = {r[0]: (r[1], r[2]) for r in rows_of(jobs.co_purchase_clusters(spark, folder))}
    assert got == want and len(got) > 0


def test_approx_distinct_buyers_bounds(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    exact = dict(
        duck(folder, "SELECT product_id, COUNT(DISTINCT user_id) FROM purchase_lines WHERE user_id IS NOT NULL AND product_id IS NOT NULL GROUP BY 1")[1]
    )
    got = dict(rows_of(jobs.approx_distinct_buyers_per_product(spark, folder)))
    assert set(got) == set(exact)
    for p, n in exact.items():
        if n <= 10:
            assert got[p] == n
        else:
            assert abs(got[p] - n) <= 0.05 * n


def test_approx_quantiles_rank_bounds(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    from basketry.plans.analytics import SPEND_BY_USER_SQL

    spends = sorted(r[1] for r in duck(folder, SPEND_BY_USER_SQL)[1])
    n = len(spends)
    got = dict(rows_of(jobs.approx_spend_quantiles(spark, folder)))
    assert set(got) == {0.5, 0.9, 0.99}
    for q, v in got.items():
        ranks = [i + 1 for i, s in enumerate(spends) if s == v]
        assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_heavy_hitters_bounds(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    counts = dict(duck(folder, "SELECT product_id, COUNT(*) FROM purchase_lines WHERE product_id IS NOT NULL GROUP BY 1")[1])
    total = sum(counts.values())
    got = dict(rows_of(jobs.approx_top_products(spark, folder)))
    for p, c in counts.items():
        if c >= 0.01 * total:
            assert p in got
    for p, est in got.items():
        assert counts[p] >= 0.01 * total - 0.001 * total
        assert counts[p] <= est <= counts[p] + 0.001 * total


def test_heavy_hitters_with_pruning(spark):
    """Small error budget and many distinct items force the summary to prune."""
    rows = [(i % 50,) for i in range(4000)] + [(1000 + i,) for i in range(3000)] + [(7,)] * 3000
    df = spark.createDataFrame(rows, "product_id long").repartition(3)
    got = dict(rows_of(sketches.heavy_hitters(df, "product_id", share=0.05, error=0.01)))
    true = Counter(r[0] for r in rows)
    total = len(rows)
    assert 7 in got and true[7] <= got[7] <= true[7] + 0.01 * total
    for p, est in got.items():
        assert true[p] >= 0.04 * total


def test_als_ranks_held_out_in_group_products(spark):
    # Made-up purchases: two groups of users buy from two disjoint product groups.
    rows = []
    for u in range(40):
        group = u % 2
        for p in range(10):
            if (p + u) % 5 != 0:
                rows.append((u + 1, 100 + group * 10 + p, 3))
    lines = spark.createDataFrame(rows, "user_id long, product_id long, quantity long")
    recs = rows_of(recommend.als_recommendations(lines, k=2, max_iter=15))
    hits = sum(1 for u, p, _, _ in recs if (p - 100) // 10 == (u - 1) % 2)
    assert len(recs) == 80
    assert hits / len(recs) >= 0.9


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(300)]
    star = [(1000 + i, 999) for i in range(200)] + [(5000, 1010), (7, 7), (None, 3)]
    found = {r["vertex"]: r["component"] for r in connected_components(spark.createDataFrame(chain + star, "src long, dst long")).collect()}
    assert found == {**{i: 0 for i in range(301)}, **{i: 999 for i in range(999, 1200)}, 5000: 999}


def test_similarity_ships_baskets_not_pairs(spark):
    """The values stay the same, however many products make a basket large."""
    from basketry.operators.similarity import item_similarity

    # Made-up lines: user 0 bought all products, the others four each.
    lines = [(0, p, 1 + p % 3) for p in range(300)] + [(u, (u * 7 + n * n) % 300, n) for u in range(1, 200) for n in range(1, 5)]
    lines = spark.createDataFrame(lines, "user_id long, product_id long, quantity long")
    found = {size: sorted(rows_of(item_similarity(lines, k=5, large_basket=size))) for size in (1, 256, 1000)}
    assert found[1] == found[256] == found[1000]
    assert len(found[256]) == 300 * 5


def test_similarity_ships_equal_amounts_side_by_side(spark, monkeypatch):
    """Small baskets, pieces of large ones and norms all reach their tasks in the order of their amounts."""
    from basketry.operators import similarity

    def checking(width, k):
        def check(batches):
            for batch in batches:
                for amounts in batch.column("amounts").to_pylist():
                    if amounts != sorted(amounts):
                        raise ValueError(f"not in order: {amounts}")
            yield from ()

        return check

    monkeypatch.setattr(similarity, "_nearest_products", checking)
    lines = [(u, p, 1 + (u + p * p) % 5) for u in range(20) for p in range(3 + u)]
    lines = spark.createDataFrame(lines, "user_id long, product_id long, quantity long")
    assert similarity.item_similarity(lines, large_basket=12).count() == 0


def test_similarity_of_odd_lines(spark):
    """Nulls, sums of zero and below, and a repeated line."""
    from basketry.operators.similarity import item_similarity

    lines = [(1, 1, 2), (1, 2, 1), (1, 2, 1), (1, 3, None), (1, 4, -1), (2, 4, 3), (2, 2, 1), (None, 1, 5), (2, None, 5), (3, 5, 1), (3, 6, 1), (3, 6, -1)]
    lines = spark.createDataFrame(lines, "user_id long, product_id long, quantity long")
    found = [(p, n, round(s, 6), rank) for p, n, s, rank in sorted(rows_of(item_similarity(lines)))]
    assert found == [(1, 2, 0.894427, 1), (2, 1, 0.894427, 1), (2, 4, 0.141421, 2), (4, 2, 0.141421, 1)]


def test_equal_cosines_rank_by_id(spark):
    """Neighbours in the order of exact fractions, ties by id."""
    from fractions import Fraction

    from basketry.operators.similarity import item_similarity

    vectors = {p: [(p * f + s) % 5 * m for f, s in ((1, 1), (3, 0), (2, 4))] for p in range(12) for m in [1 + p % 4]}
    lines = [(u, p, q) for p, v in vectors.items() for u, q in enumerate(v)]
    got = {}
    for p, n, _, rank in rows_of(item_similarity(spark.createDataFrame(lines, "user_id long, product_id long, quantity long"), k=12)):
        got.setdefault(p, {})[rank] = n

    def dot(a, b):
        return sum(x * y for x, y in zip(vectors[a], vectors[b]))

    for p in vectors:
        order = [(-Fraction(dot(p, n) ** 2, dot(n, n)), n) for n in vectors if n != p and dot(p, n) > 0]
        assert [n for _, n in sorted(order)] == [got[p][r] for r in sorted(got[p])]
    assert len({(p, Fraction(dot(p, n) ** 2, dot(n, n))) for p in vectors for n in vectors if n != p}) < 12 * 11
