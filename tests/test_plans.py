"""Physical plans: no Python in the relational jobs, no cartesian products,
narrow scans, and the skew-related shapes the jobs rely on."""

import pytest

from basketry import tables
from basketry.operators import matrices, ranking
from basketry.plans import analytics, baskets, warehouse
from tests.compare import rows_of

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")
CARTESIAN = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        analytics.platinum_customers,
        analytics.product_big_spenders,
        analytics.basket_matrix_long,
        analytics.user_product_matrix_long,
        analytics.basket_matrix,
        analytics.user_product_matrix,
        analytics.top_spenders,
        analytics.enriched_lines,
        baskets.product_pair_counts,
        baskets.item_similarity,
        baskets.popularity_recommendations,
    ],
    ids=lambda f: f.__name__,
)
def test_no_python_and_no_cartesian(spark, small, job):
    plan = plan_of(job(spark, small))
    for node in PYTHON_NODES + CARTESIAN:
        assert node not in plan, node


def test_line_scan_reads_only_needed_columns(spark, small):
    df = analytics.platinum_customers(spark, small)
    df.collect()
    plan = plan_of(df)
    scans = [line for line in plan.splitlines() if "purchase_lines" in line and "ReadSchema" in line]
    assert scans
    for scan in scans:
        schema = scan.split("ReadSchema:")[1]
        assert "purchased_at" not in schema and "received_at" not in schema and "purchase_id" not in schema


def test_top_k_limits_before_the_shuffle(spark, small):
    df = ranking.top_k(analytics.spend_by_user(spark, small), "total_purchase_value", 10)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text


def test_ordered_wide_rows_are_not_shuffled(spark, small):
    cells = matrices.basket_line_counts(analytics.tables.purchase_lines(spark, small))
    text = plan_of(matrices.widen(cells, "purchase_id", "line_count", [1, 2, 3], ordered=True))
    top = text.split("pivotfirst")[0]
    assert "Exchange" not in top


def test_quarantine_and_clean_lines_are_written(spark, small, tmp_path):
    bad = analytics.quarantine_bad_lines(spark, small, str(tmp_path))
    assert sorted(rows_of(bad), key=str) == sorted(rows_of(spark.read.parquet(str(tmp_path / "quarantine"))), key=str)
    clean = spark.read.parquet(str(tmp_path / "clean"))
    lines = tables.purchase_lines(spark, small)
    everything = bad.drop("reason").unionByName(clean)
    assert bad.count() > 0 and clean.count() > 0
    assert everything.exceptAll(lines).count() == lines.exceptAll(everything).count() == 0


def test_loads_write_what_they_refuse(spark, small, tmp_path):
    target = str(tmp_path / "refused")
    loaded = warehouse.load_product_big_spenders(spark, small, load_date="2024-01-01", refused_path=target)
    batch = warehouse.big_spenders_batch(
        tables.purchase_lines(spark, small), tables.users(spark, small), tables.products(spark, small), "2024-01-01"
    )
    refused = spark.read.options(header="true", multiLine="true", escape='"').csv(target)
    too_long = batch.where("length(product_name) > 200").count()
    assert refused.where("violation = 'too_long'").count() == refused.count() == too_long
    assert loaded.count() + too_long == batch.count()
