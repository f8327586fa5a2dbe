"""Customers: demographics, city rankings, segments and conversion timing.

Orders are aggregated per user before they meet the user table, so a user
with a large share of all orders (a shared guest checkout account) is
combined map-side and every join sees one row per user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.bands import (
    BEFORE_SIGNUP,
    DAYS_TO_FIRST_ORDER_BANDS,
    NO_PURCHASE,
    SEGMENT_BANDS,
    band,
)
from cartwise.functions.numeric import exact_sum, mean_r, pct_r, ratio_r, round_r
from cartwise.functions.scopes import fulfilled
from cartwise.operators.rollup import entity_rollup
from cartwise.operators.shares import key_order, top_n, with_share, with_share_of_few
from cartwise.plans import _sql


def gender_distribution(users: DataFrame) -> DataFrame:
    """Users and their share per exact gender value, among users with a gender."""
    counts = (
        users.where(F.col("gender").isNotNull())
        .groupBy("gender")
        .agg(F.count(F.lit(1)).alias("customer_count"))
    )
    return with_share_of_few(counts, "customer_count", "percentage").orderBy(
        F.desc("customer_count"), F.asc("gender")
    )


def top_cities_by_customers(users: DataFrame, n: int = 10) -> DataFrame:
    """The n cities with most users; the share is of all users with a city."""
    counts = (
        users.where(F.col("city").isNotNull())
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("customer_count"))
    )
    shared = with_share(counts, "customer_count", "percentage")
    return top_n(shared, [F.desc("customer_count"), *key_order("city")], n)


def _user_revenue(orders: DataFrame) -> DataFrame:
    """Per user id: orders, orders with an amount, and exact summed amount."""
    return orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_orders"),
        F.count("total_amount").alias("_priced"),
        F.sum("total_amount").alias("_spend"),
    )


def level_totals(users: DataFrame, orders: DataFrame, level: str) -> DataFrame:
    """Buyers, orders and revenue per value of a user column, with those of priced orders; buyers is 0 without orders."""
    per_user = users.select("user_id", F.col(level).alias("_level")).join(
        _user_revenue(orders), "user_id", "left"
    )
    return per_user.groupBy("_level").agg(
        F.count_if(F.col("_orders") > 0).alias("_buyers"),
        F.coalesce(F.sum("_orders"), F.lit(0)).cast("bigint").alias("_orders"),
        F.count_if(F.col("_priced") > 0).alias("_priced_buyers"),
        F.coalesce(F.sum("_priced"), F.lit(0)).alias("_priced"),
        F.sum("_spend").alias("_spend"),
    )


def _level_revenue(users: DataFrame, orders: DataFrame, level: str) -> DataFrame:
    """Exact and rounded revenue of matched orders per value of a user column."""
    return level_totals(users, orders, level).where(F.col("_buyers") > 0).select(
        "_level", F.col("_spend").cast("decimal(38,2)").alias("_exact")
    ).withColumn("_rounded", F.round("_exact", 0))


def revenue_by_geography(users: DataFrame, orders: DataFrame, level: str = "city") -> DataFrame:
    """Rounded revenue and its share per value of a user geography column.

    The share is of the rounded revenues summed over all groups, all order
    statuses counted.
    """
    rev = _level_revenue(users, orders, level)
    return with_share(rev, "_rounded", "pct").select(
        F.col("_level").alias("geography"),
        F.col("_rounded").cast("double").alias("total_revenue"),
        "pct",
    ).orderBy(F.desc_nulls_last("total_revenue"), F.col("geography").asc_nulls_first())


def _top_city_revenue(users: DataFrame, orders: DataFrame, n: int) -> tuple[DataFrame, DataFrame]:
    rev = with_share(_level_revenue(users, orders, "city"), "_rounded", "pct")
    top = top_n(rev, [F.desc_nulls_last("_rounded"), F.col("_level").asc_nulls_first()], n)
    return rev, top


def top_cities_revenue_share(users: DataFrame, orders: DataFrame, n: int = 10) -> DataFrame:
    """The n cities with most rounded revenue and their share of all rounded revenue."""
    _, top = _top_city_revenue(users, orders, n)
    return top.select(
        F.col("_level").alias("city"),
        F.col("_rounded").cast("double").alias("total_revenue"),
        "pct",
    )


def city_revenue_concentration(users: DataFrame, orders: DataFrame, n: int = 10) -> DataFrame:
    """Combined share of the n top revenue cities, from exact revenue."""
    rev, top = _top_city_revenue(users, orders, n)
    total = rev.agg(exact_sum("_exact").alias("total_revenue"))
    top_sum = top.agg(exact_sum("_exact").alias("top_revenue"))
    return top_sum.crossJoin(total).select(
        "top_revenue",
        "total_revenue",
        pct_r(F.col("top_revenue"), F.col("total_revenue")).alias("top_share_pct"),
    )


def customer_segments(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Every user banded by fulfilled orders, with lifetime value per band."""
    per_user = entity_rollup(
        users.select("user_id"),
        orders.where(fulfilled()).select("user_id", "total_amount"),
        "user_id",
        {"k": F.count(F.lit(1)), "spend": F.sum("total_amount")},
        counts=["k"],
    )
    banded = per_user.withColumn("customer_segment", band(F.col("k"), SEGMENT_BANDS))
    return (
        banded.groupBy("customer_segment")
        .agg(
            F.count(F.lit(1)).alias("num_customers"),
            mean_r("spend").alias("avg_lifetime_value"),
            round_r(F.sum("spend"), 2).alias("total_revenue"),
        )
        .orderBy(F.desc_nulls_last("total_revenue"), F.asc("customer_segment"))
    )


def users_by_days(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Number n of users for each number d of days from signup to their first order; NULL without one."""
    first = entity_rollup(
        users.select("user_id", "signup_date"),
        orders.select("user_id", "order_date"),
        "user_id",
        {"first": F.min("order_date")},
    )
    return first.groupBy(F.datediff(F.to_date("first"), F.col("signup_date")).alias("d")).agg(F.count(F.lit(1)).alias("n"))


def time_to_first_purchase(
    users: DataFrame, orders: DataFrame, split_pre_signup: bool = False
) -> DataFrame:
    """Users banded by days from signup to their first order of any status.

    An order placed before signup gives a negative day count, which falls into
    'No purchase yet' unless split_pre_signup gives it its own band.
    """
    days = users_by_days(users, orders)
    bands = list(DAYS_TO_FIRST_ORDER_BANDS)
    if split_pre_signup:
        bands.append((BEFORE_SIGNUP, lambda c: c < 0))
    banded = days.withColumn("conversion_timeframe", band(F.col("d"), bands, NO_PURCHASE))
    counts = banded.groupBy("conversion_timeframe").agg(F.sum("n").alias("num_users"))
    return with_share_of_few(counts, "num_users", "percentage").orderBy(
        F.desc("num_users"), F.asc("conversion_timeframe")
    )


def time_to_first_purchase_split(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Days to first order with orders before signup in a 'Before signup' band."""
    return time_to_first_purchase(users, orders, split_pre_signup=True)


def conversion_funnel(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Signed up, purchased (a fulfilled order) and purchased again, as three rows."""
    per_user = entity_rollup(
        users.select("user_id").where(F.col("user_id").isNotNull()).distinct(),
        orders.where(fulfilled()).select("user_id"),
        "user_id",
        {"k": F.count(F.lit(1))},
        counts=["k"],
    )
    stages = per_user.agg(
        F.count(F.lit(1)).alias("s1"),
        F.count_if(F.col("k") >= 1).alias("s2"),
        F.count_if(F.col("k") >= 2).alias("s3"),
    )
    rows = stages.select(
        F.expr(
            "stack(3, 1, 'Signed up', s1, CAST(NULL AS BIGINT), s1,"
            " 2, 'Purchased', s2, s1, s1,"
            " 3, 'Repeat purchase', s3, s2, s1) AS (stage_no, stage, num_users, prev, base)"
        )
    )
    return rows.select(
        F.col("stage_no").cast("int"),
        "stage",
        "num_users",
        pct_r(F.col("num_users"), F.col("base")).alias("pct_of_signups"),
        pct_r(F.col("num_users"), F.col("prev")).alias("pct_of_previous"),
    ).orderBy("stage_no")


def gender_revenue(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Fulfilled buyers, orders and revenue per gender, with each gender's revenue share."""
    per_user = users.select("user_id", "gender").join(
        _user_revenue(orders.where(fulfilled())), "user_id", "inner"
    )
    per_gender = per_user.groupBy("gender").agg(
        F.count_distinct("user_id").alias("buyers"),
        F.sum("_orders").alias("orders"),
        F.sum("_priced").alias("_priced"),
        F.sum("_spend").alias("_revenue"),
    )
    return with_share(per_gender, "_revenue", "revenue_share").select(
        "gender",
        "buyers",
        F.col("orders").cast("bigint").alias("orders"),
        round_r("_revenue", 2).alias("revenue"),
        ratio_r(F.col("_revenue"), F.col("_priced")).alias("avg_order_value"),
        "revenue_share",
    ).orderBy(F.desc_nulls_last("revenue"), F.col("gender").asc_nulls_first())


def city_conversion(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Signups, fulfilled buyers, conversion and fulfilled revenue per city.

    Every city is reported (no top-ten cut), users without a city form their
    own row. Orders are reduced to one row per user before the join, so a
    very active account adds one row, and the grouping by city combines
    map-side, so a city holding a large share of users stays cheap.
    """
    per_user = entity_rollup(
        users.select("user_id", "city"),
        orders.where(fulfilled()).select("user_id", "total_amount"),
        "user_id",
        {"_k": F.count(F.lit(1)), "_spend": F.sum("total_amount")},
        counts=["_k"],
    )
    g = per_user.groupBy("city").agg(
        F.count(F.lit(1)).alias("signups"),
        F.count_if(F.col("_k") > 0).alias("buyers"),
        F.sum("_k").alias("_orders"),
        F.sum("_spend").alias("_revenue"),
    )
    return g.select(
        "city",
        "signups",
        "buyers",
        pct_r("buyers", "signups").alias("conversion_pct"),
        F.col("_orders").cast("bigint").alias("fulfilled_orders"),
        round_r("_revenue", 2).alias("revenue"),
        ratio_r(F.col("_revenue"), F.col("signups")).alias("revenue_per_signup"),
        ratio_r(F.col("_revenue"), F.col("buyers")).alias("revenue_per_buyer"),
    ).orderBy(F.desc("signups"), *key_order("city"))


GENDER_DISTRIBUTION_SQL = f"""
WITH g AS (SELECT gender, count(*) AS customer_count FROM shop_users
           WHERE gender IS NOT NULL GROUP BY gender),
t AS (SELECT sum(customer_count) AS total FROM g)
SELECT gender, customer_count, {_sql.pct('customer_count', 'total')} AS percentage FROM g, t
"""

TOP_CITIES_BY_CUSTOMERS_SQL = f"""
WITH g AS (SELECT city, count(*) AS customer_count FROM shop_users
           WHERE city IS NOT NULL GROUP BY city),
t AS (SELECT sum(customer_count) AS total FROM g)
SELECT city, customer_count, {_sql.pct('customer_count', 'total')} AS percentage FROM g, t
ORDER BY customer_count DESC, city ASC NULLS FIRST LIMIT 10
"""

_CITY_REVENUE = """
WITH c AS (
  SELECT u.{level} AS geo, round(sum(o.total_amount), 0) AS rounded, sum(o.total_amount) AS exact
  FROM shop_orders o JOIN shop_users u ON o.user_id = u.user_id GROUP BY u.{level}),
t AS (SELECT sum(rounded) AS total, sum(exact) AS total_exact FROM c)
"""

REVENUE_BY_GEOGRAPHY_SQL = _CITY_REVENUE.format(level="city") + f"""
SELECT geo AS geography, CAST(rounded AS DOUBLE) AS total_revenue,
       {_sql.pct('rounded', 'total', True, True)} AS pct FROM c, t
"""

TOP_CITIES_REVENUE_SHARE_SQL = _CITY_REVENUE.format(level="city") + f"""
SELECT geo AS city, CAST(rounded AS DOUBLE) AS total_revenue,
       {_sql.pct('rounded', 'total', True, True)} AS pct FROM c, t
ORDER BY rounded DESC NULLS LAST, geo ASC NULLS FIRST LIMIT 10
"""

CITY_REVENUE_CONCENTRATION_SQL = _CITY_REVENUE.format(level="city") + f""",
top AS (SELECT exact FROM c ORDER BY rounded DESC NULLS LAST, geo ASC NULLS FIRST LIMIT 10),
s AS (SELECT CAST(sum(exact) AS DECIMAL(38,2)) AS top_revenue FROM top)
SELECT top_revenue, CAST(total_exact AS DECIMAL(38,2)) AS total_revenue,
       {_sql.pct('top_revenue', 'total_exact', True, True)} AS top_share_pct FROM s, t
"""

CUSTOMER_SEGMENTS_SQL = f"""
WITH per_user AS (
  SELECT u.user_id, count(o.order_id) AS k, sum(o.total_amount) AS spend
  FROM shop_users u LEFT JOIN shop_orders o ON o.user_id = u.user_id AND o.{_sql.FULFILLED}
  GROUP BY u.user_id),
b AS (
  SELECT CASE WHEN k = 0 THEN '0 orders' WHEN k = 1 THEN '1 order (one_time)'
              WHEN k BETWEEN 2 AND 5 THEN '2-5 orders' WHEN k BETWEEN 6 AND 10 THEN '6-10 orders'
              ELSE '11+ orders (VIP)' END AS customer_segment, spend
  FROM per_user)
SELECT customer_segment, count(*) AS num_customers,
       {_sql.mean('spend')} AS avg_lifetime_value,
       {_sql.r('sum(spend)', 2)} AS total_revenue
FROM b GROUP BY customer_segment
"""

_FIRST_ORDER = """
WITH f AS (
  SELECT u.user_id, date_diff('day', u.signup_date, CAST(min(o.order_date) AS DATE)) AS d
  FROM shop_users u LEFT JOIN shop_orders o ON o.user_id = u.user_id
  GROUP BY u.user_id, u.signup_date),
b AS (
  SELECT CASE WHEN d = 0 THEN 'Same day' WHEN d BETWEEN 1 AND 7 THEN '1-7 days'
              WHEN d BETWEEN 8 AND 30 THEN '8-30 days' WHEN d BETWEEN 31 AND 90 THEN '31-90 days'
              WHEN d > 90 THEN '90+ days' {extra} ELSE 'No purchase yet' END AS conversion_timeframe
  FROM f),
g AS (SELECT conversion_timeframe, count(*) AS num_users FROM b GROUP BY 1),
t AS (SELECT sum(num_users) AS total FROM g)
"""

TIME_TO_FIRST_PURCHASE_SQL = _FIRST_ORDER.format(extra="") + f"""
SELECT conversion_timeframe, num_users, {_sql.pct('num_users', 'total')} AS percentage FROM g, t
"""

TIME_TO_FIRST_PURCHASE_SPLIT_SQL = _FIRST_ORDER.format(
    extra="WHEN d < 0 THEN 'Before signup'"
) + f"""
SELECT conversion_timeframe, num_users, {_sql.pct('num_users', 'total')} AS percentage FROM g, t
"""

CONVERSION_FUNNEL_SQL = f"""
WITH u AS (SELECT DISTINCT user_id FROM shop_users WHERE user_id IS NOT NULL),
k AS (
  SELECT u.user_id, count(o.order_id) AS k FROM u
  LEFT JOIN shop_orders o ON o.user_id = u.user_id AND o.{_sql.FULFILLED} GROUP BY u.user_id),
s AS (SELECT count(*) AS s1, count(*) FILTER (WHERE k >= 1) AS s2,
             count(*) FILTER (WHERE k >= 2) AS s3 FROM k),
r AS (
  SELECT 1 AS stage_no, 'Signed up' AS stage, s1 AS num_users, NULL AS prev, s1 AS base FROM s
  UNION ALL SELECT 2, 'Purchased', s2, s1, s1 FROM s
  UNION ALL SELECT 3, 'Repeat purchase', s3, s2, s1 FROM s)
SELECT CAST(stage_no AS INTEGER) AS stage_no, stage, CAST(num_users AS BIGINT) AS num_users,
       {_sql.pct('num_users', 'base')} AS pct_of_signups,
       {_sql.pct('num_users', 'prev')} AS pct_of_previous
FROM r
"""

GENDER_REVENUE_SQL = f"""
WITH g AS (
  SELECT u.gender, count(DISTINCT u.user_id) AS buyers, count(*) AS orders,
         count(o.total_amount) AS priced, sum(o.total_amount) AS revenue
  FROM shop_orders o JOIN shop_users u ON o.user_id = u.user_id
  WHERE o.{_sql.FULFILLED} GROUP BY u.gender),
t AS (SELECT sum(revenue) AS total FROM g)
SELECT gender, buyers, orders, {_sql.r('revenue', 2)} AS revenue,
       {_sql.rdiv('revenue', 'priced', 2, 1, n_money=True)} AS avg_order_value,
       {_sql.pct('revenue', 'total', True, True)} AS revenue_share
FROM g, t
"""

CITY_CONVERSION_SQL = f"""
WITH k AS (
  SELECT u.user_id, u.city, count(o.order_id) AS k, sum(o.total_amount) AS spend
  FROM shop_users u LEFT JOIN shop_orders o ON o.user_id = u.user_id AND o.{_sql.FULFILLED}
  GROUP BY u.user_id, u.city),
g AS (SELECT city, count(*) AS signups, count(*) FILTER (WHERE k > 0) AS buyers,
             sum(k) AS fulfilled_orders, sum(spend) AS revenue FROM k GROUP BY city)
SELECT city, signups, buyers, {_sql.pct('buyers', 'signups')} AS conversion_pct,
       CAST(fulfilled_orders AS BIGINT) AS fulfilled_orders, {_sql.r('revenue', 2)} AS revenue,
       {_sql.rdiv('revenue', 'signups', 2, 1, n_money=True)} AS revenue_per_signup,
       {_sql.rdiv('revenue', 'buyers', 2, 1, n_money=True)} AS revenue_per_buyer
FROM g
"""
