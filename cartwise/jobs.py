"""Entry points: one function per analysis or job, taking (spark, path).

``path`` is a folder holding the five shop extracts as ``<table>.parquet``.
Analyses return a lazy DataFrame. Jobs that write tables or run streams put
their output below the session's output root (``spark.cartwise.output.dir``,
else ``spark.sql.warehouse.dir``) and their checkpoints below
``spark.sql.streaming.checkpointLocation``, or beside it, in folders keyed by the source path; they return the
written result read back as a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cartwise.plans import (
    accounting,
    approx,
    baskets,
    campaigns,
    customers,
    dashboard,
    first_orders,
    forecasts,
    fulfilment,
    integrity,
    maintenance,
    models,
    products,
    publishing,
    quality,
    retention,
    sales,
    spellings,
)
from cartwise.sources.loaders import ShopTables, load_shop_tables, table_path
from cartwise.sources.locations import job_checkpoint, job_dir
from cartwise import streaming

Analysis = Callable[[ShopTables], DataFrame]

# Analyses over the four shop tables (users, products, orders, order lines)
# whose results are fully determined by their definition, by name.
ANALYSES: dict[str, Analysis] = {
    "user_count": lambda t: quality.user_count(t.users),
    "order_date_range": lambda t: quality.order_date_range(t.orders),
    "order_span_days": lambda t: quality.order_span_days(t.orders),
    "catalog_overview": lambda t: quality.catalog_overview(t.products),
    "user_missing_values": lambda t: quality.user_missing_values(t.users),
    "duplicate_emails": lambda t: quality.duplicate_emails(t.users),
    "duplicate_emails_normalized": lambda t: quality.duplicate_emails_normalized(t.users),
    "duplicate_orders": lambda t: quality.duplicate_orders(t.orders),
    "order_amount_distribution": lambda t: quality.order_amount_distribution(t.orders),
    "order_outliers": lambda t: quality.order_outliers(t.orders),
    "outlier_summary": lambda t: quality.outlier_summary(t.orders),
    "outlier_revenue_share": lambda t: quality.outlier_revenue_share(t.orders),
    "gender_distribution": lambda t: customers.gender_distribution(t.users),
    "top_cities_by_customers": lambda t: customers.top_cities_by_customers(t.users),
    "top_cities_revenue_share": lambda t: customers.top_cities_revenue_share(t.users, t.orders),
    "revenue_by_geography": lambda t: customers.revenue_by_geography(t.users, t.orders),
    "city_revenue_concentration": lambda t: customers.city_revenue_concentration(t.users, t.orders),
    "customer_segments": lambda t: customers.customer_segments(t.users, t.orders),
    "time_to_first_purchase": lambda t: customers.time_to_first_purchase(t.users, t.orders),
    "time_to_first_purchase_split": lambda t: customers.time_to_first_purchase_split(t.users, t.orders),
    "conversion_funnel": lambda t: customers.conversion_funnel(t.users, t.orders),
    "gender_revenue": lambda t: customers.gender_revenue(t.users, t.orders),
    "sales_kpis": lambda t: sales.sales_kpis(t.orders),
    "monthly_revenue": lambda t: sales.monthly_revenue(t.orders),
    "yoy_growth": lambda t: sales.yoy_growth(t.orders),
    "order_status_breakdown": lambda t: sales.order_status_breakdown(t.orders),
    "returned_orders": lambda t: sales.returned_orders(t.orders),
    "top_cities_by_revenue": lambda t: sales.top_cities_by_revenue(t.users, t.orders),
    "bottom_cities_by_revenue": lambda t: sales.bottom_cities_by_revenue(t.users, t.orders),
    "lost_order_rate": lambda t: sales.lost_order_rate(t.orders),
    "lost_order_rate_monthly": lambda t: sales.lost_order_rate_monthly(t.orders),
    "peak_months": lambda t: sales.peak_months(t.orders),
    "category_performance": lambda t: products.category_performance(t.items, t.products, t.orders),
    "rating_band_sales": lambda t: products.rating_band_sales(t.items, t.products, t.orders),
    "rating_band_sales_contiguous": lambda t: products.rating_band_sales_contiguous(
        t.items, t.products, t.orders
    ),
    "brand_revenue": lambda t: products.brand_revenue(t.items, t.products),
    "top_products": lambda t: products.top_products(t.items, t.products),
    "top_product_category_mix": lambda t: products.top_product_category_mix(t.items, t.products),
    "rating_sales_correlation": lambda t: products.rating_sales_correlation(
        t.items, t.products, t.orders
    ),
    "top_products_per_category": lambda t: products.top_products_per_category(
        t.items, t.products, t.orders
    ),
    "return_rate_by_category": lambda t: products.return_rate_by_category(
        t.items, t.products, t.orders
    ),
    "category_monthly_revenue": lambda t: products.category_monthly_revenue(
        t.items, t.products, t.orders
    ),
    "repeat_purchase_rate": lambda t: retention.repeat_purchase_rate(t.orders),
    "signup_cohorts": lambda t: retention.signup_cohorts(t.users, t.orders),
    "purchase_gaps": lambda t: retention.purchase_gaps(t.orders),
    "repeat_buyer_value": lambda t: retention.repeat_buyer_value(t.orders),
    "best_cohorts": lambda t: retention.best_cohorts(t.users, t.orders),
    "cohort_retention_matrix": lambda t: retention.cohort_retention_matrix(t.users, t.orders),
    "new_vs_returning_monthly": lambda t: retention.new_vs_returning_monthly(t.orders),
    "customer_profile": lambda t: retention.customer_profile(t.users, t.orders),
    "rfm_scores": lambda t: retention.rfm_scores(t.orders),
    "executive_summary": lambda t: retention.executive_summary(
        t.users, t.orders, t.items, t.products
    ),
}


def shared_steps(t: ShopTables) -> list[DataFrame]:
    """Steps that several analyses begin with, and whose results are small beside the orders."""
    return [
        products.category_orders(t.items, t.products, t.orders),
        products.fulfilled_sales(t.items, t.orders),
        customers.level_totals(t.users, t.orders, "city"),
        customers.users_by_days(t.users, t.orders),
        retention.signup_cohorts(t.users, t.orders),
    ]


# DuckDB reference queries of the analyses above, by name.
ANALYSIS_SQL: dict[str, str] = {
    name: getattr(module, f"{name.upper()}_SQL")
    for module in (quality, customers, sales, products, retention)
    for name in ANALYSES
    if hasattr(module, f"{name.upper()}_SQL")
}

# The five dashboard panels.
DASHBOARD_PANELS = [
    "conversion_funnel",
    "revenue_by_geography",
    "category_performance",
    "customer_segments",
    "yoy_growth",
]



def _row_counts_sql(label: str, names: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{n}' AS {label}, (SELECT count(*) FROM ({ANALYSIS_SQL[n]})) AS row_count"
        for n in names
    )


DASHBOARD_REFRESH_SQL = _row_counts_sql("panel", DASHBOARD_PANELS)
ANALYSIS_REPORT_RUN_SQL = _row_counts_sql("analysis", list(ANALYSES))


def _tables(spark: SparkSession, path: str) -> ShopTables:
    return load_shop_tables(spark, path)


def _named(t: ShopTables) -> dict[str, DataFrame]:
    return {
        "shop_users": t.users,
        "shop_products": t.products,
        "shop_orders": t.orders,
        "shop_order_items": t.items,
        "order_status_changes": t.changes,
    }


def _analysis(name: str) -> Callable[[SparkSession, str], DataFrame]:
    def run(spark: SparkSession, path: str) -> DataFrame:
        return ANALYSES[name](_tables(spark, path))

    run.__name__ = run.__qualname__ = name
    run.__doc__ = f"The analysis {name} over the shop tables below path."
    return run


user_count = _analysis("user_count")
order_date_range = _analysis("order_date_range")
order_span_days = _analysis("order_span_days")
catalog_overview = _analysis("catalog_overview")
user_missing_values = _analysis("user_missing_values")
duplicate_emails = _analysis("duplicate_emails")
duplicate_emails_normalized = _analysis("duplicate_emails_normalized")
duplicate_orders = _analysis("duplicate_orders")
order_amount_distribution = _analysis("order_amount_distribution")
order_outliers = _analysis("order_outliers")
outlier_summary = _analysis("outlier_summary")
outlier_revenue_share = _analysis("outlier_revenue_share")
gender_distribution = _analysis("gender_distribution")
top_cities_by_customers = _analysis("top_cities_by_customers")
top_cities_revenue_share = _analysis("top_cities_revenue_share")
revenue_by_geography = _analysis("revenue_by_geography")
city_revenue_concentration = _analysis("city_revenue_concentration")
customer_segments = _analysis("customer_segments")
time_to_first_purchase = _analysis("time_to_first_purchase")
time_to_first_purchase_split = _analysis("time_to_first_purchase_split")
conversion_funnel = _analysis("conversion_funnel")
gender_revenue = _analysis("gender_revenue")
sales_kpis = _analysis("sales_kpis")
monthly_revenue = _analysis("monthly_revenue")
yoy_growth = _analysis("yoy_growth")
order_status_breakdown = _analysis("order_status_breakdown")
returned_orders = _analysis("returned_orders")
top_cities_by_revenue = _analysis("top_cities_by_revenue")
bottom_cities_by_revenue = _analysis("bottom_cities_by_revenue")
lost_order_rate = _analysis("lost_order_rate")
lost_order_rate_monthly = _analysis("lost_order_rate_monthly")
peak_months = _analysis("peak_months")
category_performance = _analysis("category_performance")
rating_band_sales = _analysis("rating_band_sales")
rating_band_sales_contiguous = _analysis("rating_band_sales_contiguous")
brand_revenue = _analysis("brand_revenue")
top_products = _analysis("top_products")
top_product_category_mix = _analysis("top_product_category_mix")
rating_sales_correlation = _analysis("rating_sales_correlation")
top_products_per_category = _analysis("top_products_per_category")
return_rate_by_category = _analysis("return_rate_by_category")
category_monthly_revenue = _analysis("category_monthly_revenue")
repeat_purchase_rate = _analysis("repeat_purchase_rate")
signup_cohorts = _analysis("signup_cohorts")
purchase_gaps = _analysis("purchase_gaps")
repeat_buyer_value = _analysis("repeat_buyer_value")
best_cohorts = _analysis("best_cohorts")
cohort_retention_matrix = _analysis("cohort_retention_matrix")
new_vs_returning_monthly = _analysis("new_vs_returning_monthly")
customer_profile = _analysis("customer_profile")
rfm_scores = _analysis("rfm_scores")
executive_summary = _analysis("executive_summary")


def city_conversion(spark: SparkSession, path: str) -> DataFrame:
    """customers.city_conversion over the shop tables below path."""
    t = _tables(spark, path)
    return customers.city_conversion(t.users, t.orders)


def cohort_revenue_matrix(spark: SparkSession, path: str) -> DataFrame:
    """retention.cohort_revenue_matrix over the shop tables below path."""
    t = _tables(spark, path)
    return retention.cohort_revenue_matrix(t.users, t.orders)


def order_line_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    """integrity.order_line_reconciliation over the shop tables below path."""
    t = _tables(spark, path)
    return integrity.order_line_reconciliation(t.orders, t.items)


def referential_integrity_report(spark: SparkSession, path: str) -> DataFrame:
    """integrity.referential_integrity_report over the five shop tables below path."""
    return integrity.referential_integrity_report(_named(_tables(spark, path)))


def feed_lateness_report(spark: SparkSession, path: str) -> DataFrame:
    """integrity.feed_lateness_report over the status change feed below path."""
    return integrity.feed_lateness_report(_tables(spark, path).changes)


def status_transition_counts(spark: SparkSession, path: str) -> DataFrame:
    """fulfilment.status_transition_counts over the status change feed below path."""
    return fulfilment.status_transition_counts(_tables(spark, path).changes)


def order_fulfillment_times(spark: SparkSession, path: str) -> DataFrame:
    """fulfilment.order_fulfillment_times over the status change feed below path."""
    return fulfilment.order_fulfillment_times(_tables(spark, path).changes)


def basket_size_monthly(spark: SparkSession, path: str) -> DataFrame:
    """fulfilment.basket_size_monthly over the order lines and orders below path."""
    t = _tables(spark, path)
    return fulfilment.basket_size_monthly(t.items, t.orders)


def daily_order_backlog(spark: SparkSession, path: str) -> DataFrame:
    """fulfilment.daily_order_backlog over the status change feed below path."""
    return fulfilment.daily_order_backlog(_tables(spark, path).changes)


def frequently_bought_together(spark: SparkSession, path: str) -> DataFrame:
    """baskets.frequently_bought_together over the order lines, orders and products below path."""
    t = _tables(spark, path)
    return baskets.frequently_bought_together(t.items, t.orders, t.products)


def product_recommendations(spark: SparkSession, path: str) -> DataFrame:
    """baskets.product_recommendations over the shop tables below path."""
    t = _tables(spark, path)
    return baskets.product_recommendations(t.users, t.orders, t.items, t.products)


def sales_cube(spark: SparkSession, path: str) -> DataFrame:
    """dashboard.sales_cube over the users and orders below path."""
    t = _tables(spark, path)
    return dashboard.sales_cube(t.users, t.orders)


def campaign_audience(spark: SparkSession, path: str) -> DataFrame:
    """campaigns.campaign_audience over the users and orders below path."""
    t = _tables(spark, path)
    return campaigns.campaign_audience(t.users, t.orders)


def customer_value_forecast(spark: SparkSession, path: str) -> DataFrame:
    """forecasts.customer_value_forecast over the users and orders below path."""
    t = _tables(spark, path)
    return forecasts.customer_value_forecast(t.users, t.orders)


def product_demand_forecast(spark: SparkSession, path: str) -> DataFrame:
    """forecasts.product_demand_forecast over the products, orders and order lines below path."""
    t = _tables(spark, path)
    return forecasts.product_demand_forecast(t.products, t.orders, t.items)


def month_close_restatement(spark: SparkSession, path: str) -> DataFrame:
    """accounting.month_close_restatement over the orders and the status change feed below path."""
    t = _tables(spark, path)
    return accounting.month_close_restatement(t.orders, t.changes)


def allocated_product_revenue(spark: SparkSession, path: str) -> DataFrame:
    """accounting.allocated_product_revenue over the orders and order lines below path."""
    t = _tables(spark, path)
    return accounting.allocated_product_revenue(t.orders, t.items)


def repeat_purchase_drivers(spark: SparkSession, path: str) -> DataFrame:
    """first_orders.repeat_purchase_drivers over the orders, order lines and products below path."""
    t = _tables(spark, path)
    return first_orders.repeat_purchase_drivers(t.orders, t.items, t.products)


def anonymous_customer_table(spark: SparkSession, path: str) -> DataFrame:
    """Write the anonymous customer table for the users and orders below path, and read it back."""
    t = _tables(spark, path)
    target = f"{job_dir(spark, 'anonymous_customer_table', path)}/customers"
    maintenance.write_table(publishing.anonymous_customer_table(t.users, t.orders), target)
    return spark.read.parquet(target)


def sales_fact_table(spark: SparkSession, path: str) -> DataFrame:
    """Write the wide table of all order lines below path, by month, and read it back."""
    t = _tables(spark, path)
    facts = dashboard.sales_facts(t.items, t.orders, t.users, t.products)
    return dashboard.write_sales_facts(facts, f"{job_dir(spark, 'sales_fact_table', path)}/sales")


def standardize_text_values(spark: SparkSession, path: str) -> DataFrame:
    """Write the tables below path with one spelling per value, and return the spellings that changed."""
    return spellings.write_standard_tables(
        spark, _named(_tables(spark, path)), job_dir(spark, "standardize_text_values", path)
    )


def data_quality_report(spark: SparkSession, path: str) -> DataFrame:
    """Profile every column of the five shop tables and write it as a table."""
    report = integrity.data_quality_report(_named(_tables(spark, path)))
    target = job_dir(spark, "data_quality_report", path)
    maintenance.write_table(report, f"{target}/profile")
    return spark.read.parquet(f"{target}/profile")


def approx_monthly_buyers(spark: SparkSession, path: str) -> DataFrame:
    """approx.approx_monthly_buyers over the orders below path."""
    return approx.approx_monthly_buyers(_tables(spark, path).orders)


def order_amount_percentiles_approx(spark: SparkSession, path: str) -> DataFrame:
    """approx.order_amount_percentiles_approx over the orders below path."""
    return approx.order_amount_percentiles_approx(_tables(spark, path).orders)


def approx_top_cities_by_orders(spark: SparkSession, path: str) -> DataFrame:
    """approx.approx_top_cities_by_orders over the users and orders below path."""
    t = _tables(spark, path)
    return approx.approx_top_cities_by_orders(t.users, t.orders)


def revenue_trend_forecast(spark: SparkSession, path: str) -> DataFrame:
    """models.revenue_trend_forecast over the orders below path."""
    return models.revenue_trend_forecast(_tables(spark, path).orders)


def churn_risk_model(spark: SparkSession, path: str) -> DataFrame:
    """Train, save and apply the churn model for the users and orders below path."""
    t = _tables(spark, path)
    target = job_dir(spark, "churn_risk_model", path)
    scores = models.churn_risk_model(t.users, t.orders, model_path=target)
    maintenance.write_table(scores, f"{target}/scores")
    return spark.read.parquet(f"{target}/scores")


def rfm_cluster_segments(spark: SparkSession, path: str) -> DataFrame:
    """Cluster the buyers below path and write the segments as a table."""
    segments = models.rfm_cluster_segments(_tables(spark, path).orders)
    target = job_dir(spark, "rfm_cluster_segments", path)
    maintenance.write_table(segments, f"{target}/segments")
    return spark.read.parquet(f"{target}/segments")


def ingest_raw_tables(spark: SparkSession, path: str) -> DataFrame:
    """Check, clean and write the five extracts below path."""
    return maintenance.ingest_raw_tables(spark, path, job_dir(spark, "ingest_raw_tables", path))


def order_status_upsert(spark: SparkSession, path: str) -> DataFrame:
    """Apply the status feed below path to its order table and write the result."""
    t = _tables(spark, path)
    target = job_dir(spark, "order_status_upsert", path)
    maintenance.write_table(maintenance.order_status_upsert(t.orders, t.changes), f"{target}/orders")
    return spark.read.parquet(f"{target}/orders")


def double_submission_cleanup(spark: SparkSession, path: str) -> DataFrame:
    """Collapse double submissions of the orders below path and write both tables."""
    target = job_dir(spark, "double_submission_cleanup", path)
    return maintenance.write_double_submission_cleanup(_tables(spark, path).orders, target)


def dashboard_refresh(spark: SparkSession, path: str) -> DataFrame:
    """Rewrite the five dashboard panel tables for the shop tables below path."""
    return maintenance.write_results(
        spark,
        _tables(spark, path),
        ANALYSES,
        DASHBOARD_PANELS,
        job_dir(spark, "dashboard_refresh", path),
        "panel",
    )


def analysis_report_run(spark: SparkSession, path: str, names: list[str] | None = None) -> DataFrame:
    """Write every chosen analysis (default: all of them) as its own table."""
    t = _tables(spark, path)
    return maintenance.write_results(
        spark,
        t,
        ANALYSES,
        list(names or ANALYSES),
        job_dir(spark, "analysis_report_run", path),
        "analysis",
        shared_steps(t),
    )


def streaming_order_status(spark: SparkSession, path: str) -> DataFrame:
    """Stream the status feed below path into the order status table."""
    source = table_path(path, "order_status_changes")
    table = job_dir(spark, "streaming_order_status", path)
    streaming.run_order_status(
        spark, source, table, job_checkpoint(spark, "streaming_order_status", path)
    )
    return streaming.order_status_table(spark, table)


def streaming_daily_status_counts(spark: SparkSession, path: str) -> DataFrame:
    """Stream the status feed below path into per-day status counts."""
    source = table_path(path, "order_status_changes")
    table = job_dir(spark, "streaming_daily_status_counts", path)
    streaming.run_daily_status_counts(
        spark, source, table, job_checkpoint(spark, "streaming_daily_status_counts", path)
    )
    return streaming.daily_status_counts_table(spark, table)


def streaming_monthly_revenue(spark: SparkSession, path: str) -> DataFrame:
    """Stream the orders below path into the fulfilled monthly revenue table."""
    source = table_path(path, "shop_orders")
    table = job_dir(spark, "streaming_monthly_revenue", path)
    streaming.run_monthly_revenue(
        spark, source, table, job_checkpoint(spark, "streaming_monthly_revenue", path)
    )
    return streaming.monthly_revenue_table(spark, table)


def streaming_order_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Stream the orders below path into the order alert table."""
    source = table_path(path, "shop_orders")
    table = job_dir(spark, "streaming_order_alerts", path)
    streaming.run_order_alerts(
        spark, source, table, job_checkpoint(spark, "streaming_order_alerts", path)
    )
    return streaming.order_alerts_table(spark, table)


def streaming_order_sessions(spark: SparkSession, path: str) -> DataFrame:
    """Stream the status feed below path into the table of sessions per order."""
    source = table_path(path, "order_status_changes")
    table = job_dir(spark, "streaming_order_sessions", path)
    streaming.run_order_sessions(
        spark, source, table, job_checkpoint(spark, "streaming_order_sessions", path)
    )
    return streaming.order_sessions_table(spark, table)
