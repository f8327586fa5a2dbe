"""Allocation to the cent, month closes, anonymous rows, demand and load options on rows made up for the tests."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cartwise import jobs
from cartwise.operators.rollup import group_metrics
from cartwise.plans import accounting, forecasts, products, publishing, retention, sales
from cartwise.sources import load_shop_tables
from cartwise.sources.schemas import ORDER_ITEMS_SCHEMA, ORDERS_SCHEMA, STATUS_CHANGES_SCHEMA
from fixture_tables import FixtureTables
from helpers import data_dir, duck


def orders_of(spark, amounts):
    rows = [(k, k, dt.datetime(2024, 1, 31, 12), "completed", None if a is None else Decimal(a)) for k, a in amounts.items()]
    return spark.createDataFrame(rows, ORDERS_SCHEMA)


def test_cents_left_over_go_to_the_greatest_fractions(spark):
    orders = orders_of(spark, {1: "10.00", 2: "-0.05", 3: "1.00", 4: None, 5: "7.77", 6: "0.02", 7: "9999999999999999.99"})
    lines = [(1, 1, "1.00"), (1, 2, "1.00"), (1, 3, "1.00"), (2, 1, "3.00"), (2, 2, "1.00"), (3, 1, "-4.00"), (3, 2, None), (4, 1, "1.00"),
             (5, 1, "2.00"), (5, 1, "2.00"), (5, 2, "-1.00"), (6, 9, "1.00"), (6, 8, "1.00"), (6, 7, "1.00"), (7, 1, "9999999999999999.99"), (7, 2, "0.01"), (8, 1, "1.00")]
    items = spark.createDataFrame([(o, p, 1, None if a is None else Decimal(a)) for o, p, a in lines], ORDER_ITEMS_SCHEMA)
    got = {(r.order_id, r.product_id): str(r.allocated_amount) for r in accounting.allocated_product_revenue(orders, items).collect()}
    assert got == {
        (1, 1): "3.34", (1, 2): "3.33", (1, 3): "3.33", (2, 1): "-0.04", (2, 2): "-0.01", (3, 1): "0.50", (3, 2): "0.50",
        (5, 1): "7.77", (5, 2): "0.00", (6, 7): "0.01", (6, 8): "0.01", (6, 9): "0.00", (7, 1): "9999999999999999.98", (7, 2): "0.01",
    }


def test_parts_add_up_to_every_total(sf001):
    parts = accounting.allocated_product_revenue(sf001.orders, sf001.items).groupBy("order_id").agg(F.sum("allocated_amount").alias("sum"))
    assert parts.join(sf001.orders, "order_id").where("sum <> total_amount").count() == 0


def test_hand_worked_month_close(spark):
    at = lambda month, day: dt.datetime(2024, month, day)
    events = [
        (1, 1, "shipped", at(1, 31), at(1, 31)), (1, 1, "shipped", at(1, 31), at(1, 31)), (2, 1, "returned", at(2, 3), at(2, 3)),
        (3, 2, "processing", at(1, 31), at(1, 31)), (4, 2, "completed", at(1, 31), at(2, 5)), (5, 3, "completed", at(2, 1), at(2, 1)),
    ]
    changes = spark.createDataFrame(events, STATUS_CHANGES_SCHEMA)
    got = accounting.month_close_restatement(orders_of(spark, {1: "10", 2: "200", 3: "3000", 4: "1"}), changes).collect()
    # Order 1 was sold and came back, order 2 was sold in time but reported late, order 3 was sold after the close.
    assert [tuple(map(str, r)) for r in got] == [("2024-01-01", "3", "10.00", "210.00", "3200.00", "200.00", "2990.00")]


@pytest.mark.parametrize("k", [2, 5, 40])
def test_nobody_can_be_singled_out(spark, sf001, k):
    shown = publishing.anonymous_customer_table(sf001.users, sf001.orders, k).cache()
    assert shown.groupBy(*publishing.TRAITS).count().where(F.col("count") < k).count() == 0
    assert 0 <= sf001.users.count() - shown.count() < k


def test_a_rest_too_small_to_hide_in_is_left_out(spark):
    users = spark.createDataFrame([(k, "A", "Male", None) for k in range(5)] + [(9, "B", None, None)], "user_id long, city string, gender string, signup_date date")
    orders = orders_of(spark, {0: "1"})
    got = publishing.anonymous_customer_table(users, orders).collect()
    assert sorted(map(tuple, got), key=repr) == [("A", "Male", None, "0 orders")] * 4 + [("A", "Male", None, "1 order (one_time)")]
    assert publishing.anonymous_customer_table(users.where("false"), orders).count() == 0


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_product_demand(spark, table):
    folder = os.path.join(data_dir(), table)
    rows = jobs.product_demand_forecast(spark, folder).collect()
    sold = duck(folder).sql("""
        WITH m AS (SELECT CAST(max(order_date) AS DATE) AS day FROM shop_orders),
        s AS (SELECT product_id, quantity, m.day - CAST(order_date AS DATE) AS ago FROM m, shop_order_items JOIN shop_orders USING (order_id)
              WHERE order_status IN ('completed', 'shipped') AND order_date IS NOT NULL)
        SELECT product_id, CAST(coalesce(sum(quantity) FILTER (WHERE ago < 30), 0) AS BIGINT),
               CAST(coalesce(sum(quantity) FILTER (WHERE ago BETWEEN 30 AND 59), 0) AS BIGINT)
        FROM shop_products LEFT JOIN s USING (product_id) GROUP BY product_id""").fetchall()
    actual, repeated = ({r[0]: r[k] for r in sold} for k in (1, 2))
    assert {r.product_id: r.actual_units for r in rows} == actual
    error = sum(abs(r.backtest_units - r.actual_units) for r in rows)
    assert error <= 0.9 * sum(abs(repeated[p] - actual[p]) for p in actual)
    for name in ("backtest_units", "forecast_units"):
        assert 2 / 3 < sum(r[name] for r in rows) / sum(actual.values()) < 3 / 2
        assert min(r[name] for r in rows) >= 0


def test_later_sales_change_no_backtest(sf001):
    last = sf001.orders.agg(F.max("order_date")).first()[0]
    later = F.coalesce(F.to_date("order_date") > F.lit(last.date() - dt.timedelta(days=30)), F.lit(False))
    without = sf001.orders.withColumn("order_status", F.when(later, "cancelled").otherwise(F.col("order_status")))
    units = lambda orders: {r.product_id: r.backtest_units for r in forecasts.product_demand_forecast(sf001.products, orders, sf001.items).collect()}
    assert units(without) == units(sf001.orders)


def test_group_metrics(spark):
    df = spark.createDataFrame([("a", 1, "1.00"), ("a", 1, "2.01"), ("a", None, None), (None, 2, None)], "g string, k int, x string").withColumn("x", F.col("x").cast("decimal(18,2)"))
    got = {r.g: (r["rows"], r["keys"], r.total and float(r.total), r["mean"]) for r in group_metrics(df, ["g"], "x", "k").collect()}
    assert got == {"a": (3, 1, 3.01, 1.51), None: (1, 1, None, None)}
    assert group_metrics(df.where("false"), [], "x").first()["rows"] == 0


def test_true_means_on_request(spark):
    t = FixtureTables(spark)
    cohorts = {str(r.cohort_month): r.avg_orders_per_user for r in retention.signup_cohorts(t.users, t.orders, integer_avg=False).collect()}
    assert cohorts["2024-01-01"] == 2.5 and cohorts["2024-02-01"] == 0.5
    bands = {r.rating_category: r.avg_units_per_product for r in products.rating_band_sales(t.items, t.products, t.orders, integer_avg=False).collect()}
    assert bands["Medium (3.0-3.9)"] == 1.5


def test_statuses_without_case(spark):
    folder = os.path.join(data_dir(), "sf0.01")
    caseless = load_shop_tables(spark, folder, ignore_case=True)
    want = duck(folder).sql("SELECT count(*) FROM shop_orders WHERE rtrim(lower(order_status), ' ') IN ('completed', 'shipped')").fetchall()[0][0]
    assert sales.sales_kpis(caseless.orders).first().total_orders == want
    assert sales.sales_kpis(load_shop_tables(spark, folder).orders).first().total_orders < want
    assert sales.order_status_breakdown(caseless.orders).count() == 6


def test_anonymous_table_is_written(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    users = load_shop_tables(spark, folder).users.count()
    assert jobs.anonymous_customer_table(spark, folder).columns == ["city", "gender", "signup_month", "customer_segment"]
    assert users - 5 < jobs.anonymous_customer_table(spark, folder).count() <= users
