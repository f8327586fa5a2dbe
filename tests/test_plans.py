"""Physical plans: no Python evaluation, no cartesian products, filters pushed into scans."""

import pytest

from cartwise import jobs
from cartwise.plans.products import category_monthly_revenue, category_performance, return_rate_by_category


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(jobs.ANALYSES))
def test_no_python_and_no_cartesian(sf001, name):
    plan = plan_of(jobs.ANALYSES[name](sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_status_filter_reaches_the_scan(sf001):
    plan = plan_of(jobs.ANALYSES["sales_kpis"](sf001))
    assert "PushedFilters" in plan and "order_status" in plan.split("PushedFilters")[1][:300]


def test_scan_reads_only_needed_columns(sf001):
    plan = plan_of(jobs.ANALYSES["order_status_breakdown"](sf001))
    schemas = [s.split("]")[0] for s in plan.split("ReadSchema: ")[1:]]
    assert schemas and all("user_id" not in s and "order_date" not in s for s in schemas)


def test_fact_windows_are_partitioned(sf001):
    for name in ["purchase_gaps", "new_vs_returning_monthly", "yoy_growth", "peak_months"]:
        plan = plan_of(jobs.ANALYSES[name](sf001))
        for part in plan.split("Window [")[1:]:
            spec = part.split("\n")[0]
            assert "windowspecdefinition(" in spec
            assert not spec.split("windowspecdefinition(")[1].startswith(("specifiedwindowframe", "order_date", "_idx ASC")), name


@pytest.mark.parametrize("name, scans", [("order_status_breakdown", 1), ("gender_distribution", 1), ("time_to_first_purchase", 2)])
def test_shares_of_few_groups_read_each_table_once(sf001, name, scans):
    assert plan_of(jobs.ANALYSES[name](sf001)).count("ReadSchema: ") == scans


def test_the_summary_reads_the_orders_three_times(sf001):
    """For buyers, for totals and for categories."""
    schemas = [s.split("\n")[0] for s in plan_of(jobs.ANALYSES["executive_summary"](sf001)).split("ReadSchema: ")[1:]]
    assert sum("order_status" in s for s in schemas) == 3


def test_returns_per_category_hold_no_table_of_orders(sf001):
    keys = [a.split("functions=")[0] for a in plan_of(jobs.ANALYSES["return_rate_by_category"](sf001)).split("HashAggregate(keys=")[1:]]
    assert keys and not any("order_id" in k for k in keys)


def test_an_order_counts_once_in_each_category_it_touches(spark):
    items = spark.createDataFrame([(1, 10), (1, 10), (1, 11), (1, 12), (1, 13), (2, 12), (2, 13), (3, 10), (4, 99)], "order_id long, product_id long")
    products = spark.createDataFrame([(10, "a"), (11, "a"), (12, None), (13, None)], "product_id long, category string")
    orders = spark.createDataFrame([(1, "returned"), (2, "cancelled"), (3, None), (4, "returned")], "order_id long, order_status string")
    got = {tuple(r) for r in return_rate_by_category(items, products, orders).collect()}
    assert got == {("a", 2, 1, 0, 50.0, 50.0), (None, 2, 1, 1, 50.0, 100.0)}


def test_analyses_of_a_report_share_their_common_steps(sf001):
    steps = jobs.shared_steps(sf001)
    for step in steps:
        step.persist()
    try:
        for name in [
            "category_performance", "return_rate_by_category", "category_monthly_revenue", "executive_summary",
            "rating_band_sales", "rating_band_sales_contiguous", "rating_sales_correlation", "top_products_per_category",
            "revenue_by_geography", "top_cities_revenue_share", "city_revenue_concentration", "top_cities_by_revenue",
            "bottom_cities_by_revenue", "time_to_first_purchase", "time_to_first_purchase_split", "signup_cohorts", "best_cohorts",
        ]:
            assert "InMemoryTableScan" in plan_of(jobs.ANALYSES[name](sf001)), name
    finally:
        for step in steps:
            step.unpersist()


def test_categories_with_repeated_orders(spark):
    """A repeated order is one sale of the category; monthly sums follow the rows of the orders."""
    items = spark.sql("SELECT * FROM VALUES (1L, 10L, 2, 5.00BD), (1L, 11L, 1, 3.00BD), (2L, 10L, 1, 4.00BD), (3L, 10L, 9, 9.00BD) t(order_id, product_id, quantity, item_total)")
    products = spark.sql("SELECT * FROM VALUES (10L, 'a', 4.0BD), (11L, 'a', 2.0BD) t(product_id, category, rating)")
    orders = spark.sql("""
        SELECT order_id, order_status, CAST(day AS timestamp_ntz) AS order_date FROM VALUES
        (1L, 'shipped', '2024-01-05'), (1L, 'completed', '2024-01-06'), (1L, 'returned', '2024-02-01'),
        (2L, 'shipped', NULL), (3L, 'returned', '2024-01-01') t(order_id, order_status, day)""")
    assert [tuple(r) for r in category_performance(items, products, orders).collect()] == [("a", 2, 4, 12.0, 4.0, 3.33, 6.0)]
    assert [(r.year, r.month, float(r.revenue), r.units, r.orders) for r in category_monthly_revenue(items, products, orders).collect()] == [(2024, 1, 16.0, 6, 1)]
    assert [tuple(r)[:4] for r in return_rate_by_category(items, products, orders).collect()] == [("a", 5, 2, 0)]
