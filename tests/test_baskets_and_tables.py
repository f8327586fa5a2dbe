"""Baskets, cube, backlog, campaigns, forecasts and written tables on rows made up for the tests."""

import datetime as dt
import os
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from cartwise import jobs
from cartwise.operators.skew import PARTS, frequent_keys, spread_join
from cartwise.plans import baskets, campaigns, dashboard, forecasts, fulfilment, products, spellings
from cartwise.sources import load_shop_tables
from fixture_tables import FixtureTables
from helpers import data_dir, duck, duck_rows, rows_of


def final_plan(df) -> str:
    """The plan as it ran, without the one that execution began with."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


@pytest.fixture
def shuffled(spark):
    """Joins that shuffle both sides, as they do on tables too large to send to every task."""
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_spread_join_is_a_plain_join(spark, how):
    rows = [(7 if k % 3 else k, k // 2, None if k % 50 == 0 else "x") for k in range(2000)] + [(None, k, "x") for k in range(300)]
    facts = spark.createDataFrame(rows, "key int, n int, text string")
    dim = spark.createDataFrame([(k, f"d{k}") for k in (*range(0, 2500, 2), 7, 7)] + [(None, "none")], "key int, d string")
    got = spread_join(facts, dim, "key", frequent_keys(facts, "key"), how)
    want = facts.join(dim, "key", how)
    assert got.columns == want.columns
    assert rows_of(got) == rows_of(want)


def test_equal_facts_meet_in_the_shuffle_of_the_join(spark, shuffled):
    facts = spark.range(3000).select(F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") % 40).alias("key"), (F.col("id") % 5).alias("n"))
    dim = spark.range(60).select(F.col("id").alias("key"), (F.col("id") * 2).alias("d"))
    got = spread_join(facts, dim, "key", frequent_keys(facts, "key"), "inner", distinct=True)
    assert rows_of(got) == rows_of(facts.distinct().join(dim, "key"))
    assert not re.search(r"hashpartitioning\(key#\d+L, n#", final_plan(got))


def test_a_frequent_key_is_dealt_over_many_tasks(spark, shuffled):
    facts = spark.range(20_000).select(F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(5).alias("key"), "id")
    dim = spark.range(20_000).select(F.col("id").alias("key"), F.lit(1).alias("one"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = spread_join(facts, dim, "key", frequent_keys(facts, "key"))
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(sizes) == 20_000 and max(sizes) < 8_000
    assert PARTS > 8


@pytest.mark.parametrize("name, sql", [
    ("category_performance", products.CATEGORY_PERFORMANCE_SQL),
    ("return_rate_by_category", products.RETURN_RATE_BY_CATEGORY_SQL),
    ("category_monthly_revenue", products.CATEGORY_MONTHLY_REVENUE_SQL),
])
def test_lines_of_a_bestseller_are_dealt_over_many_tasks(spark, shuffled, name, sql):
    folder = f"{data_dir()}/sf0.001"
    df = jobs.ANALYSES[name](load_shop_tables(spark, folder))
    assert rows_of(df) == duck_rows(duck(folder), sql)
    assert re.search(r"hashpartitioning\(product_id#\d+L, _part", final_plan(df))


def test_frequent_keys_hold_their_share(spark):
    df = spark.range(1000).select(F.when(F.col("id") < 300, 1).otherwise(F.col("id")).alias("a"), F.lit(None).cast("string").alias("b"))
    assert tuple(frequent_keys(df, "a", "b").first()) == ([1], [None])
    assert tuple(frequent_keys(df.where("false"), "a").first()) == ([],)


def test_pairs_of_baskets_larger_than_a_block(spark):
    sets = [list(range(1, 24)), [3, 9, 40], [5], list(range(20, 31)), [3, 9]]
    df = spark.createDataFrame([(k, s) for k, s in enumerate(sets)], "order_id int, products array<int>")
    want = Counter(p for s in sets for p in [*combinations(s, 2), *((x, x) for x in s)])
    for block in (1, 4, 10, 500):
        counts = baskets.pair_counts(df, block).collect()
        assert len(counts) == len(want)
        assert {(r.a, r.b): r.together for r in counts} == want


def test_hand_worked_companions(spark):
    t = FixtureTables(spark)
    # Baskets of fulfilled orders: {1, 2}, {2}, {3}, {4, 6}, {5}.
    got = baskets.frequently_bought_together(t.items, t.orders, t.products).orderBy("product_id")
    assert [tuple(r) for r in got.collect()] == [(1, 1, 2, 1, 2, 2.5), (2, 1, 1, 1, 1, 2.5), (4, 1, 6, 1, 1, 5.0), (6, 1, 4, 1, 1, 5.0)]
    assert baskets.product_recommendations(t.users, t.orders, t.items, t.products).count() == 0


def test_purchases_are_shuffled_once_to_meet_their_tips(sf001, shuffled):
    plan = final_plan(baskets.product_recommendations(sf001.users, sf001.orders, sf001.items, sf001.products))
    assert not re.search(r"hashpartitioning\(user_id#\d+L, product_id#", plan)


def test_products_outside_the_catalogue_are_neither_tips_nor_reasons(spark):
    lines = [(1, 10), (1, 11), (1, 99), (2, 99), (3, 10)]
    items = spark.createDataFrame(lines, "order_id long, product_id long")
    orders = spark.createDataFrame([(k, k, "shipped") for k in (1, 2, 3)], "order_id long, user_id long, order_status string")
    known = spark.createDataFrame([(10,), (11,)], "product_id long")
    users = orders.select("user_id")
    got = baskets.product_recommendations(users, orders, items, known).collect()
    assert [tuple(r) for r in got] == [(3, 1, 11, 1)]


def test_lines_meet_their_order_last(sf001, shuffled):
    """So that the lines of an order travel to their month together."""
    facts = dashboard.sales_facts(sf001.items, sf001.orders, sf001.users, sf001.products)
    joins = [line for line in final_plan(facts).split("\n") if "SortMergeJoin" in line]
    assert "order_id" in joins[0] and "product_id" in joins[1]


def test_nobody_is_recommended_what_they_bought(sf001):
    tips = baskets.product_recommendations(sf001.users, sf001.orders, sf001.items, sf001.products)
    bought = baskets.baskets(sf001.items, sf001.orders, sf001.products).select("user_id", F.explode("products").alias("product_id"))
    assert tips.join(bought, ["user_id", "product_id"]).count() == 0


def test_tables_are_read_once(sf001, shuffled):
    scans = lambda df: [line.split("FileScan")[1] for line in final_plan(df).split("\n") if "FileScan" in line]
    cube = scans(dashboard.sales_cube(sf001.users, sf001.orders))
    assert len(cube) == 2
    assert len(scans(fulfilment.daily_order_backlog(sf001.changes))) == 1
    together = scans(baskets.frequently_bought_together(sf001.items, sf001.orders, sf001.products))
    # The lines once more, for their frequent products alone.
    assert len(together) == 4


def test_cube_of_no_sales_is_empty(spark):
    t = FixtureTables(spark)
    assert dashboard.sales_cube(t.users, t.orders.where("false")).count() == 0
    total = dashboard.sales_cube(t.users, t.orders).where("not by_month and not by_city and not by_gender").first()
    # Orders 101 to 103 of user 1 and 106 of user 3; order 109 has no known user.
    assert (total.orders, total.buyers, float(total.revenue), total.avg_order_value, total.revenue_per_customer) == (4, 2, 651.5, 162.88, 325.75)


def test_hand_worked_backlog(spark):
    got = fulfilment.daily_order_backlog(FixtureTables(spark).changes)
    day = lambda d: dt.date(2024, 5, d)
    assert [tuple(r) for r in got.collect()] == [
        (day(1), "processing", 1),
        (day(2), "shipped", 1),
        (day(3), "cancelled", 1),
        (day(3), "shipped", 1),
        (day(4), "cancelled", 1),
        (day(4), "completed", 1),
        (day(4), "shipped", 1),
    ]


def test_accounts_of_one_person_add_up(spark):
    user = "user_id long, name string, email string, city string, gender string, signup_date date"
    users = spark.createDataFrame(
        [(k, "", e, None, None, None) for k, e in enumerate(["a@x.org", " A@X.org ", "b@x.org", "B@x.org", "c@x.org", None, "  ", "d@x.org", "e@x.org"])], user
    )
    order = "order_id long, user_id long, order_date timestamp_ntz, order_status string, total_amount decimal(18,2)"
    at = lambda day: dt.datetime(2024, 3, day, 23)
    orders = spark.createDataFrame(
        [(1, 0, at(1), "completed", None), (2, 1, at(2), "shipped", None), (3, 3, at(1), "completed", None), (4, 4, at(30), "shipped", None),
         (5, 7, None, "completed", None), (6, 8, at(31), "cancelled", None)], order
    )
    got = {tuple(r) for r in campaigns.campaign_audience(users, orders).collect()}
    # Two orders of a@x.org stand on two accounts, and the order of d@x.org has no date.
    assert got == {("b@x.org", "second_order_offer", None, 2, 30), ("c@x.org", "product_tips", None, 1, 1), ("e@x.org", "first_order_discount", 15, 1, None)}


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_value_forecast(spark, table):
    folder = os.path.join(data_dir(), table)
    t = load_shop_tables(spark, folder)
    rows = forecasts.customer_value_forecast(t.users, t.orders).collect()
    cutoff = "(SELECT CAST(max(order_date) AS DATE) - 90 FROM shop_orders)"
    want = duck(folder).sql(f"""
        SELECT user_id, coalesce(sum(total_amount) FILTER (WHERE order_date >= {cutoff}), 0) FROM shop_orders
        WHERE order_status IN ('completed', 'shipped') AND user_id IN (SELECT user_id FROM shop_users) AND order_date IS NOT NULL
        GROUP BY user_id HAVING min(order_date) < {cutoff}""").fetchall()
    assert sorted((r.user_id, r.actual_spend) for r in rows) == sorted(want)
    ranked = sorted(rows, key=lambda r: (-r.predicted_spend, r.user_id))
    total = sum(r.actual_spend for r in rows)
    assert sum(r.actual_spend for r in ranked[: len(rows) // 5]) >= total * 55 / 100
    assert total / 3 < sum(r.predicted_spend for r in rows) < total * 3
    assert min(r.predicted_spend for r in rows) >= 0


def test_later_orders_change_no_prediction(sf001):
    last = sf001.orders.agg(F.max("order_date")).first()[0]
    later = F.col("order_date") >= F.lit(last.date() - dt.timedelta(days=90))
    changed = sf001.orders.withColumn("total_amount", F.when(later, F.lit(1)).otherwise(F.col("total_amount")).cast("decimal(18,2)"))
    changed = changed.where(~later | (F.col("order_id") % 2 == 0) | (F.col("order_date") == F.lit(last)) | F.col("order_date").isNull())
    spend = lambda orders: {r.user_id: r.predicted_spend for r in forecasts.customer_value_forecast(sf001.users, orders).collect()}
    assert spend(changed) == spend(sf001.orders)


def test_a_short_history_predicts_nothing(spark):
    t = FixtureTables(spark)
    orders = t.orders.where("order_id in (101, 102, 106)").withColumn("order_date", F.col("order_date"))
    got = forecasts.customer_value_forecast(t.users, orders).collect()
    assert [(r.user_id, r.predicted_spend, float(r.actual_spend)) for r in got] == [(1, 0.0, 0.0)]


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_standard_spellings(spark, scratch, table):
    folder = os.path.join(data_dir(), table)
    given = jobs._named(load_shop_tables(spark, folder))
    target = os.path.join(scratch, "spellings", table)
    changed = spellings.write_standard_tables(spark, given, target)
    assert changed.columns == ["table_name", "column_name", "value", "standard_value", "rows_changed"]
    assert rows_of(changed) == duck_rows(duck(folder), spellings.STANDARDIZE_TEXT_VALUES_SQL)
    standard = {(r.table_name, r.column_name, r.value): r.standard_value for r in changed.collect()}
    for name, cols in spellings.TEXT_COLUMNS.items():
        written = spark.read.parquet(f"{target}/{name}.parquet")
        assert written.columns == given[name].columns
        want = Counter(tuple(standard.get((name, c, r[c]), r[c]) if c in cols else r[c] for c in r.asDict()) for r in given[name].collect())
        assert Counter(map(tuple, written.collect())) == want
        assert spellings.changed_spellings(written, cols).count() == 0


def test_spelling_ties_and_what_counts_as_equal(spark):
    df = spark.createDataFrame([("b ",), ("B",), ("É",), ("é",), ("é",), ("e",), (" b",), ("a  b",), ("a b",), (None,), ("",), ("  ",)], "t string")
    got = {(r.value, r.standard_value, r.rows_changed) for r in spellings.changed_spellings(df, ["t"]).collect()}
    assert got == {("b ", "B", 1), ("É", "é", 1), ("  ", "", 1)}


def test_sales_fact_table_is_replaced(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    first = jobs.sales_fact_table(spark, folder)
    want = duck_rows(duck(folder), dashboard.SALES_FACT_TABLE_SQL)
    assert rows_of(first) == want
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        assert rows_of(jobs.sales_fact_table(spark, folder)) == want
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    month = dt.date(2024, 3, 1)
    assert "PartitionFilters: [isnotnull(order_month" in final_plan(jobs.sales_fact_table(spark, folder).where(F.col("order_month") == month))
