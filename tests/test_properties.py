"""Property checks of the spend jobs against a Python brute force."""

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from basketry import schemas
from basketry.operators import spend
from tests.compare import rows_of

ids = st.one_of(st.none(), st.integers(1, 4))
line = st.tuples(ids, ids, ids, st.one_of(st.none(), st.integers(-3, 50)))


def brute_force(lines, users, products):
    copies = defaultdict(int)
    for u in users:
        copies[u[0]] += 1
    price = {p[0]: p[3] for p in products}
    totals = {}
    for purchase, user, product, qty in lines:
        if user is None or product is None or user not in copies or product not in price:
            continue
        value = None if qty is None or price[product] is None else qty * price[product]
        for _ in range(copies[user]):
            current = totals.get(user, 0)
            totals[user] = current + (value or 0)
    return totals


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(line, max_size=25),
    st.lists(st.integers(1, 4), min_size=1, max_size=6),
    st.lists(st.tuples(st.integers(1, 4), st.one_of(st.none(), st.integers(1, 900))), max_size=4, unique_by=lambda t: t[0]),
    st.integers(0, 2000),
)
def test_spend_and_threshold_properties(spark, lines, user_ids, priced, threshold):
    users = spark.createDataFrame([(u, None, None, None) for u in user_ids], schemas.USERS)
    products = spark.createDataFrame([(p, "n", None, price) for p, price in priced], schemas.PRODUCTS)
    frame = spark.createDataFrame(lines, "purchase_id long, user_id long, product_id long, quantity long")
    want = brute_force(lines, [(u,) for u in user_ids], [(p, None, None, price) for p, price in priced])
    got = dict(rows_of(spend.spend_by_user(frame.repartition(3), users, products)))
    assert got == want
    above = dict(rows_of(spend.platinum_customers(frame, users, products, threshold)))
    higher = dict(rows_of(spend.platinum_customers(frame, users, products, threshold + 100)))
    assert above == {u: v for u, v in want.items() if v >= threshold}
    assert set(higher) <= set(above)
