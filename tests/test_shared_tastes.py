"""Similar customers and purchase sequences against all pairs and all sequences, counted by hand."""

import datetime as dt
import random
from collections import defaultdict
from itertools import combinations

import pytest

from basketry import schemas, tables
from basketry.operators import sequences

T0 = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)


def similar_pairs(lines, least):
    bought = defaultdict(set)
    for r in lines:
        if r[1] is not None and r[2] is not None:
            bought[r[1]].add(r[2])
    share = lambda a, b: len(bought[a] & bought[b]) / len(bought[a] | bought[b])
    return {(a, b): share(a, b) for a, b in combinations(sorted(bought), 2) if share(a, b) >= least}


def followers(lines, least):
    """All frequent sequences, by trying every product after every frequent sequence."""
    first, products = {}, defaultdict(set)
    for purchase, user, product, _, bought, _ in lines:
        if None not in (purchase, user, product, bought):
            first[user, purchase] = min(bought, first.get((user, purchase), bought))
            products[user, purchase].add(product)
    paths = defaultdict(list)
    for user, purchase in sorted(first, key=lambda k: (first[k], k[1])):
        paths[user].append(products[user, purchase])

    def follows(path, sequence):
        at = 0
        for basket in path:
            at += at < len(sequence) and sequence[at] in basket
        return at == len(sequence)

    found, waiting = {}, [()]
    while waiting:
        for product in range(9):
            longer = (*waiting[0], product)
            users = sum(follows(path, longer) for path in paths.values())
            if users >= least * len(paths):
                found[longer] = users
                waiting.append(longer)
        waiting.pop(0)
    return found


@pytest.mark.parametrize("least", [0.2, 0.5])
def test_all_frequent_sequences(spark, least):
    draw = random.Random(8)
    line = lambda: (draw.choice([None, *range(12)]), draw.choice([None, *range(15)]), draw.choice([None, 0, 0, 1, 1, 2, 3, 8]), 1, draw.choice([None, *[T0 + dt.timedelta(hours=h) for h in range(9)]]), T0)
    lines = [line() for _ in range(400)]
    found = sequences.purchase_sequences(spark.createDataFrame(lines, schemas.PURCHASE_LINES), least).collect()
    assert {tuple(r["sequence"]): r["users"] for r in found} == followers(lines, least) and len(found) > 3
