"""Sales: headline figures, monthly trends, statuses and city revenue rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.numeric import exact_sum, pct_r, ratio_r, round_r
from cartwise.functions.scopes import fulfilled, status_is
from cartwise.operators.ranking import top_per_group
from cartwise.operators.rollup import group_metrics, month_parts, period_growth
from cartwise.operators.shares import key_order, top_n, with_share_of_few
from cartwise.plans import _sql
from cartwise.plans.customers import level_totals


def sales_kpis(orders: DataFrame) -> DataFrame:
    """Fulfilled orders, buyers, revenue, average order value and revenue per buyer.

    Order ids are unique, so the number of distinct orders is a plain count and
    only the buyers need a distinct aggregate.
    """
    return group_metrics(orders.where(fulfilled()), [], "total_amount", "user_id").select(
        F.col("rows").alias("total_orders"),
        F.col("keys").alias("unique_customers"),
        round_r("total", 0).alias("total_revenue"),
        F.col("mean").alias("avg_order_value"),
        ratio_r("total", "keys", 0).alias("revenue_per_customer"),
    )


def _fulfilled_months(orders: DataFrame) -> DataFrame:
    return orders.where(fulfilled() & F.col("order_date").isNotNull())


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Fulfilled orders, rounded revenue and average order value per calendar month."""
    month = [*month_parts("order_date"), F.date_format("order_date", "MMMM").alias("month_name")]
    return group_metrics(_fulfilled_months(orders), month, "total_amount").select(
        "year",
        "month",
        "month_name",
        F.col("rows").alias("order_count"),
        round_r("total", 0).alias("monthly_revenue"),
        F.col("mean").alias("avg_order_value"),
    ).orderBy("year", "month")


def yoy_growth(orders: DataFrame) -> DataFrame:
    """Fulfilled monthly revenue against the same month of the latest earlier year present."""
    monthly = (
        _fulfilled_months(orders)
        .groupBy(*month_parts("order_date"))
        .agg(exact_sum("total_amount").alias("current_revenue"))
    )
    grown = period_growth(monthly, "current_revenue", "previous_year_revenue")
    return grown.select(
        "year",
        "month",
        "current_revenue",
        "previous_year_revenue",
        pct_r(
            F.col("current_revenue") - F.col("previous_year_revenue"),
            F.col("previous_year_revenue"),
        ).alias("yoy_growth_pct"),
    ).orderBy("year", "month")


def order_status_breakdown(orders: DataFrame) -> DataFrame:
    """Orders, share of orders and rounded value per exact status value, NULL included."""
    per_status = group_metrics(orders, ["order_status"], "total_amount")
    return with_share_of_few(per_status, "rows", "pct_of_total").select(
        "order_status",
        F.col("rows").alias("order_count"),
        "pct_of_total",
        round_r("total", 0).alias("total_value"),
    ).orderBy(F.desc("order_count"), F.col("order_status").asc_nulls_first())


def returned_orders(orders: DataFrame) -> DataFrame:
    """Number and rounded value of returned orders; no row when there are none."""
    return group_metrics(orders.where(status_is("returned")), ["order_status"], "total_amount").select(
        "order_status", F.col("rows").alias("num_orders"), round_r("total", 0).alias("total_value")
    )


def _city_measures(cities: DataFrame, buyers: str, orders: str) -> DataFrame:
    """City measures from customers.level_totals(), with the given columns as buyers and orders."""
    return cities.select(
        F.col("_level").alias("city"),
        F.col(buyers).alias("unique_customers"),
        F.col(orders).alias("total_orders"),
        F.round("_spend", 0).alias("_rounded"),
        round_r("_spend", 0).alias("total_revenue"),
        ratio_r(F.col("_spend"), F.col("_priced")).alias("avg_order_value"),
        ratio_r(F.col("_spend"), F.col(buyers)).alias("revenue_per_customer"),
    )


def top_cities_by_revenue(users: DataFrame, orders: DataFrame, n: int = 10) -> DataFrame:
    """The n cities with most rounded revenue, with buyers, orders and per-buyer value.

    Every user stays in its city; a city whose users never ordered has zero
    counts and NULL money and sorts last.
    """
    cities = _city_measures(level_totals(users, orders, "city"), "_buyers", "_orders")
    return top_n(
        cities,
        [F.desc_nulls_last("_rounded"), F.desc("unique_customers"), *key_order("city")],
        n,
    ).drop("_rounded")


def bottom_cities_by_revenue(users: DataFrame, orders: DataFrame, n: int = 10) -> DataFrame:
    """The n cities with least rounded revenue among cities with priced orders."""
    priced = level_totals(users, orders, "city").where(F.col("_priced") > 0)
    cities = _city_measures(priced, "_priced_buyers", "_priced")
    return top_n(cities, [F.asc_nulls_first("_rounded"), *key_order("city")], n).drop(
        "_rounded"
    )


def lost_order_rate(orders: DataFrame) -> DataFrame:
    """Returned and cancelled orders as shares of all orders, and their rounded value."""
    returned, cancelled = status_is("returned"), status_is("cancelled")
    c = orders.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(returned).alias("_ret"),
        F.count_if(cancelled).alias("_can"),
        F.sum(F.when(returned | cancelled, F.col("total_amount"))).alias("_lost"),
    )
    return c.select(
        "total_orders",
        pct_r(F.col("_ret"), F.col("total_orders")).alias("return_rate_pct"),
        pct_r(F.col("_can"), F.col("total_orders")).alias("cancellation_rate_pct"),
        pct_r(F.col("_ret") + F.col("_can"), F.col("total_orders")).alias("lost_rate_pct"),
        round_r("_lost", 0).alias("lost_value"),
    )


def lost_order_rate_monthly(orders: DataFrame) -> DataFrame:
    """Per calendar month: orders, returned, cancelled and the lost share."""
    m = (
        orders.where(F.col("order_date").isNotNull())
        .groupBy(*month_parts("order_date"))
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.count_if(status_is("returned")).alias("returned"),
            F.count_if(status_is("cancelled")).alias("cancelled"),
        )
    )
    return m.withColumn(
        "lost_rate_pct", pct_r(F.col("returned") + F.col("cancelled"), F.col("total_orders"))
    ).orderBy("year", "month")


def peak_months(orders: DataFrame, n: int = 5) -> DataFrame:
    """The n best fulfilled revenue months of each year; the earlier month wins a tie."""
    monthly = monthly_revenue(orders).select("year", "month", "monthly_revenue")
    ranked = top_per_group(
        monthly,
        ["year"],
        [F.desc_nulls_last("monthly_revenue"), F.asc("month")],
        n,
        "revenue_rank",
    )
    return ranked.withColumn("revenue_rank", F.col("revenue_rank").cast("int")).orderBy(
        "year", "revenue_rank"
    )


SALES_KPIS_SQL = f"""
SELECT count(order_id) AS total_orders, count(DISTINCT user_id) AS unique_customers,
       {_sql.r('sum(total_amount)', 0)} AS total_revenue,
       {_sql.mean('total_amount')} AS avg_order_value,
       {_sql.rdiv('sum(total_amount)', 'count(DISTINCT user_id)', 0, 1, n_money=True)} AS revenue_per_customer
FROM shop_orders WHERE {_sql.FULFILLED}
"""

MONTHLY_REVENUE_SQL = f"""
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       monthname(order_date) AS month_name, count(order_id) AS order_count,
       {_sql.r('sum(total_amount)', 0)} AS monthly_revenue, {_sql.mean('total_amount')} AS avg_order_value
FROM shop_orders WHERE {_sql.FULFILLED} AND order_date IS NOT NULL
GROUP BY 1, 2, 3
"""

YOY_GROWTH_SQL = f"""
WITH m AS (
  SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
         CAST(sum(total_amount) AS DECIMAL(38,2)) AS current_revenue
  FROM shop_orders WHERE {_sql.FULFILLED} AND order_date IS NOT NULL GROUP BY 1, 2),
l AS (SELECT *, lag(current_revenue) OVER (PARTITION BY month ORDER BY year) AS previous_year_revenue FROM m)
SELECT year, month, current_revenue, previous_year_revenue,
       {_sql.pct('current_revenue - previous_year_revenue', 'previous_year_revenue', True, True)} AS yoy_growth_pct
FROM l
"""

ORDER_STATUS_BREAKDOWN_SQL = f"""
WITH g AS (SELECT order_status, count(*) AS order_count, {_sql.r('sum(total_amount)', 0)} AS total_value
           FROM shop_orders GROUP BY order_status),
t AS (SELECT sum(order_count) AS total FROM g)
SELECT order_status, order_count, {_sql.pct('order_count', 'total')} AS pct_of_total, total_value FROM g, t
"""

RETURNED_ORDERS_SQL = f"""
SELECT order_status, count(*) AS num_orders, {_sql.r('sum(total_amount)', 0)} AS total_value
FROM shop_orders WHERE order_status = 'returned' GROUP BY order_status
"""

_CITY_SELECT = f"""
SELECT city, count(DISTINCT o.user_id) AS unique_customers, count(o.user_id) AS total_orders,
       round(sum(o.total_amount), 0) AS rounded, {_sql.r('sum(o.total_amount)', 0)} AS total_revenue,
       {_sql.mean('o.total_amount')} AS avg_order_value,
       {_sql.rdiv('sum(o.total_amount)', 'count(DISTINCT o.user_id)', 2, 1, n_money=True)} AS revenue_per_customer
"""

TOP_CITIES_BY_REVENUE_SQL = f"""
WITH c AS ({_CITY_SELECT}
  FROM shop_users u LEFT JOIN (SELECT user_id, total_amount FROM shop_orders) o ON o.user_id = u.user_id
  GROUP BY city)
SELECT city, unique_customers, total_orders, total_revenue, avg_order_value, revenue_per_customer
FROM c ORDER BY rounded DESC NULLS LAST, unique_customers DESC, city ASC NULLS FIRST LIMIT 10
"""

BOTTOM_CITIES_BY_REVENUE_SQL = f"""
WITH c AS ({_CITY_SELECT}
  FROM shop_users u JOIN shop_orders o ON o.user_id = u.user_id
  WHERE o.total_amount IS NOT NULL GROUP BY city)
SELECT city, unique_customers, total_orders, total_revenue, avg_order_value, revenue_per_customer
FROM c ORDER BY rounded ASC NULLS FIRST, city ASC NULLS FIRST LIMIT 10
"""

LOST_ORDER_RATE_SQL = f"""
WITH c AS (
  SELECT count(*) AS total_orders, count(*) FILTER (WHERE order_status = 'returned') AS ret,
         count(*) FILTER (WHERE order_status = 'cancelled') AS can,
         sum(total_amount) FILTER (WHERE order_status IN ('returned', 'cancelled')) AS lost
  FROM shop_orders)
SELECT total_orders, {_sql.pct('ret', 'total_orders')} AS return_rate_pct,
       {_sql.pct('can', 'total_orders')} AS cancellation_rate_pct,
       {_sql.pct('ret + can', 'total_orders')} AS lost_rate_pct, {_sql.r('lost', 0)} AS lost_value
FROM c
"""

LOST_ORDER_RATE_MONTHLY_SQL = f"""
WITH m AS (
  SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
         count(*) AS total_orders, count(*) FILTER (WHERE order_status = 'returned') AS returned,
         count(*) FILTER (WHERE order_status = 'cancelled') AS cancelled
  FROM shop_orders WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT year, month, total_orders, returned, cancelled,
       {_sql.pct('returned + cancelled', 'total_orders')} AS lost_rate_pct FROM m
"""

PEAK_MONTHS_SQL = f"""
WITH m AS (
  SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
         {_sql.r('sum(total_amount)', 0)} AS monthly_revenue
  FROM shop_orders WHERE {_sql.FULFILLED} AND order_date IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY monthly_revenue DESC NULLS LAST, month)
                     AS INTEGER) AS revenue_rank FROM m)
SELECT * FROM r WHERE revenue_rank <= 5
"""
