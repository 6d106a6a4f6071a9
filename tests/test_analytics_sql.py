"""Each analytics job agrees with its SQL statement on real table folders."""

import pytest

from basketry.plans import analytics
from tests.compare import assert_matches

CASES = [
    (analytics.enriched_lines, analytics.ENRICHED_LINES_SQL),
    (analytics.spend_by_user, analytics.SPEND_BY_USER_SQL),
    (analytics.spend_by_user_product, analytics.SPEND_BY_USER_PRODUCT_SQL),
    (analytics.spend_by_user_day, analytics.SPEND_BY_USER_DAY_SQL),
    (analytics.platinum_customers, analytics.PLATINUM_CUSTOMERS_SQL),
    (analytics.product_big_spenders, analytics.PRODUCT_BIG_SPENDERS_SQL),
    (analytics.spend_by_product, analytics.SPEND_BY_PRODUCT_SQL),
    (analytics.spend_by_product_name, analytics.SPEND_BY_PRODUCT_NAME_SQL),
    (analytics.top_spenders, analytics.TOP_SPENDERS_SQL),
    (analytics.top_spenders_per_product, analytics.TOP_SPENDERS_PER_PRODUCT_SQL),
    (analytics.basket_matrix_long, analytics.BASKET_MATRIX_LONG_SQL),
    (analytics.basket_mean_quantity, analytics.BASKET_MEAN_QUANTITY_SQL),
    (analytics.user_product_matrix_long, analytics.USER_PRODUCT_MATRIX_LONG_SQL),
    (analytics.pivot_domain, analytics.PIVOT_DOMAIN_SQL),
    (analytics.user_purchase_summary, analytics.USER_PURCHASE_SUMMARY_SQL),
    (analytics.purchase_summary, analytics.PURCHASE_SUMMARY_SQL),
    (analytics.shared_purchases, analytics.SHARED_PURCHASES_SQL),
    (analytics.basket_size_distribution, analytics.BASKET_SIZE_DISTRIBUTION_SQL),
    (analytics.popular_products, analytics.POPULAR_PRODUCTS_SQL),
    (analytics.repeat_buyers_per_product, analytics.REPEAT_BUYERS_PER_PRODUCT_SQL),
    (analytics.daily_revenue, analytics.DAILY_REVENUE_SQL),
    (analytics.late_arrivals, analytics.LATE_ARRIVALS_SQL),
    (analytics.distinct_users, analytics.DISTINCT_USERS_SQL),
    (analytics.user_id_conflicts, analytics.USER_ID_CONFLICTS_SQL),
    (analytics.product_name_collisions, analytics.PRODUCT_NAME_COLLISIONS_SQL),
    (analytics.duplicate_lines_report, analytics.DUPLICATE_LINES_REPORT_SQL),
    (analytics.quarantine_bad_lines, analytics.QUARANTINE_BAD_LINES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_sql(spark, data_dir, job, sql, scale):
    import os

    assert_matches(job(spark, os.path.join(data_dir, scale)), os.path.join(data_dir, scale), sql)
