"""Data quality of the user and order tables.

Counts, date coverage, catalogue size, missing values, duplicate emails and
orders, the distribution of order amounts and its outliers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.numeric import exact_sum, pct_r, round_r
from cartwise.functions.scopes import active, fulfilled
from cartwise.operators.profile import duplicate_groups, null_profile, table_overview
from cartwise.operators.stats import distribution
from cartwise.plans import _sql

USER_COLUMNS = ["user_id", "name", "email", "city", "gender", "signup_date"]
# Percentage columns of the missing-value report put email before name.
USER_PCT_ORDER = ["user_id", "email", "name", "city", "gender", "signup_date"]


def user_count(users: DataFrame) -> DataFrame:
    """Number of distinct non-NULL user ids."""
    return table_overview(users, distinct={"total_users": "user_id"})


def order_date_range(orders: DataFrame) -> DataFrame:
    """All orders, with the first and last order time."""
    return table_overview(
        orders, row_count="total_orders", ranges={"order_date": ("earliest_date", "latest_date")}
    )


def order_span_days(orders: DataFrame) -> DataFrame:
    """Calendar days from the first to the last order date, without adding 1."""
    return orders.agg(
        F.datediff(F.to_date(F.max("order_date")), F.to_date(F.min("order_date"))).alias(
            "days_of_data"
        )
    )


def catalog_overview(products: DataFrame) -> DataFrame:
    """Products, distinct categories and distinct brands."""
    return table_overview(
        products,
        row_count="total_products",
        distinct={"total_categories": "category", "total_brands": "brand"},
    )


def user_missing_values(users: DataFrame) -> DataFrame:
    """NULL count and percentage per user column, in one wide row."""
    return null_profile(users, USER_COLUMNS, pct_order=USER_PCT_ORDER)


def duplicate_emails(users: DataFrame) -> DataFrame:
    """Exact email values on more than one user row, most frequent first."""
    return duplicate_groups(
        users.select("email"), ["email"], "occurrences", drop_null_keys=True
    ).orderBy(F.desc("occurrences"), F.asc("email"))


def normalized_email(col: str = "email"):
    """Email without surrounding white space, lower-cased."""
    return F.lower(F.regexp_replace(F.col(col), r"(?U)^\s+|\s+$", ""))


def duplicate_emails_normalized(users: DataFrame) -> DataFrame:
    """Emails shared by several users once case and surrounding spaces are ignored."""
    exact = users.where(F.col("email").isNotNull()).groupBy("email").agg(F.count(F.lit(1)).alias("_n"))
    norm = exact.select(normalized_email().alias("email_normalized"), "_n").where(
        F.col("email_normalized").isNotNull() & (F.col("email_normalized") != "")
    )
    return (
        norm.groupBy("email_normalized")
        .agg(
            F.sum("_n").alias("occurrences"),
            F.count(F.lit(1)).alias("variants"),
        )
        .where(F.col("occurrences") > 1)
        .orderBy(F.desc("occurrences"), F.asc("email_normalized"))
    )


def duplicate_orders(orders: DataFrame) -> DataFrame:
    """(user, time, amount) triples on more than one order row; NULLs group together."""
    return duplicate_groups(
        orders.select("user_id", "order_date", "total_amount"),
        ["user_id", "order_date", "total_amount"],
        "duplicate_orders",
    )


def order_amount_distribution(orders: DataFrame) -> DataFrame:
    """Extremes, mean, median and 95th percentile of active order amounts."""
    return distribution(
        orders.where(active()).select("total_amount"),
        "total_amount",
        (0.5, 0.95),
        names=["median_order", "p95_order"],
        prefix="_order",
    ).select(
        F.col("min_order"), F.col("max_order"), F.col("avg_order"), "median_order", "p95_order"
    )


def _amount_stats(scoped: DataFrame) -> DataFrame:
    """One row: exact mean (as double) and sample deviation of total_amount."""
    x = F.col("total_amount")
    return scoped.agg(
        F.try_divide(F.sum(x).cast("decimal(20,2)"), F.count(x).cast("decimal(20,0)"))
        .cast("double")
        .alias("_mean"),
        F.stddev_samp(x.cast("double")).alias("_sd"),
    )


def order_outliers(orders: DataFrame, k: float = 3.0) -> DataFrame:
    """Active orders above mean + k sample deviations, or negative, with z-scores.

    The statistics are one aggregated row broadcast to the scan, so the orders
    are read twice but never shuffled; only the outliers are sorted.
    """
    scoped = orders.where(active()).select(
        "order_id", "user_id", "total_amount", "order_date"
    )
    x = F.col("total_amount")
    limit = F.col("_mean") + F.lit(k) * F.col("_sd")
    return (
        scoped.crossJoin(F.broadcast(_amount_stats(scoped)))
        .where((x.cast("double") > limit) | (x < 0))
        .select(
            "order_id",
            "user_id",
            "total_amount",
            "order_date",
            F.round(
                F.try_divide(x.cast("double") - F.col("_mean"), F.col("_sd")), 2
            ).alias("std_deviations_from_mean"),
        )
        .orderBy(F.desc("total_amount"), F.asc("order_id"))
    )


def outlier_summary(orders: DataFrame, k: float = 3.0) -> DataFrame:
    """Number of outlier orders and the range of their z-scores."""
    return order_outliers(orders, k).agg(
        F.count(F.lit(1)).alias("outlier_orders"),
        F.min("std_deviations_from_mean").alias("min_z"),
        F.max("std_deviations_from_mean").alias("max_z"),
    )


def outlier_revenue_share(orders: DataFrame, k: float = 3.0) -> DataFrame:
    """Share of fulfilled revenue from orders above the fulfilled mean + k deviations."""
    scoped = orders.where(fulfilled()).select("total_amount")
    x = F.col("total_amount")
    limit = F.col("_mean") + F.lit(k) * F.col("_sd")
    sums = scoped.crossJoin(F.broadcast(_amount_stats(scoped))).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.coalesce(exact_sum(F.when(x.cast("double") > limit, x)), F.lit(0))
        .cast("decimal(38,2)")
        .alias("outlier_revenue"),
        exact_sum(x).alias("total_revenue"),
    )
    return sums.where(F.col("_rows") > 0).select(
        "outlier_revenue",
        "total_revenue",
        pct_r(F.col("outlier_revenue"), F.col("total_revenue")).alias("pct_of_revenue"),
    )


# DuckDB reference queries over the shop tables, one per analysis above.
USER_COUNT_SQL = "SELECT count(DISTINCT user_id) AS total_users FROM shop_users"

ORDER_DATE_RANGE_SQL = """
SELECT count(*) AS total_orders, min(order_date) AS earliest_date, max(order_date) AS latest_date
FROM shop_orders
"""

ORDER_SPAN_DAYS_SQL = """
SELECT CAST(date_diff('day', CAST(min(order_date) AS DATE), CAST(max(order_date) AS DATE)) AS INTEGER)
       AS days_of_data
FROM shop_orders
"""

CATALOG_OVERVIEW_SQL = """
SELECT count(*) AS total_products, count(DISTINCT category) AS total_categories,
       count(DISTINCT brand) AS total_brands
FROM shop_products
"""

USER_MISSING_VALUES_SQL = f"""
WITH c AS (
  SELECT count(*) AS total_records,
         count(*) - count(user_id) AS missing_user_id,
         count(*) - count(name) AS missing_name,
         count(*) - count(email) AS missing_email,
         count(*) - count(city) AS missing_city,
         count(*) - count(gender) AS missing_gender,
         count(*) - count(signup_date) AS missing_signup_date
  FROM shop_users)
SELECT total_records, missing_user_id, missing_name, missing_email, missing_city,
       missing_gender, missing_signup_date,
       {_sql.pct('missing_user_id', 'total_records')} AS pct_missing_user_id,
       {_sql.pct('missing_email', 'total_records')} AS pct_missing_email,
       {_sql.pct('missing_name', 'total_records')} AS pct_missing_name,
       {_sql.pct('missing_city', 'total_records')} AS pct_missing_city,
       {_sql.pct('missing_gender', 'total_records')} AS pct_missing_gender,
       {_sql.pct('missing_signup_date', 'total_records')} AS pct_missing_signup_date
FROM c
"""

DUPLICATE_EMAILS_SQL = """
SELECT email, count(*) AS occurrences FROM shop_users
WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
"""

DUPLICATE_EMAILS_NORMALIZED_SQL = r"""
WITH n AS (
  SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_normalized, email
  FROM shop_users WHERE email IS NOT NULL)
SELECT email_normalized, count(*) AS occurrences, count(DISTINCT email) AS variants
FROM n WHERE email_normalized <> ''
GROUP BY email_normalized HAVING count(*) > 1
"""

DUPLICATE_ORDERS_SQL = """
SELECT user_id, order_date, total_amount, count(*) AS duplicate_orders
FROM shop_orders GROUP BY user_id, order_date, total_amount HAVING count(*) > 1
"""

ORDER_AMOUNT_DISTRIBUTION_SQL = f"""
SELECT CAST(min(total_amount) AS DOUBLE) AS min_order, CAST(max(total_amount) AS DOUBLE) AS max_order,
       CAST(sum(total_amount) AS DOUBLE) / count(total_amount) AS avg_order,
       quantile_cont(CAST(total_amount AS DOUBLE), 0.5) AS median_order,
       quantile_cont(CAST(total_amount AS DOUBLE), 0.95) AS p95_order
FROM shop_orders WHERE {_sql.ACTIVE}
HAVING count(*) > 0
"""

_OUTLIER_BASE = f"""
WITH a AS (SELECT * FROM shop_orders WHERE {_sql.ACTIVE}),
s AS (SELECT CAST(sum(total_amount) AS DOUBLE) / count(total_amount) AS m,
             stddev_samp(CAST(total_amount AS DOUBLE)) AS sd FROM a),
o AS (
  SELECT order_id, user_id, total_amount, order_date,
         round((CAST(total_amount AS DOUBLE) - m) / NULLIF(sd, 0), 2) AS std_deviations_from_mean
  FROM a, s
  WHERE CAST(total_amount AS DOUBLE) > m + 3 * sd OR total_amount < 0)
"""

ORDER_OUTLIERS_SQL = _OUTLIER_BASE + "SELECT * FROM o"

OUTLIER_SUMMARY_SQL = _OUTLIER_BASE + """
SELECT count(*) AS outlier_orders, min(std_deviations_from_mean) AS min_z,
       max(std_deviations_from_mean) AS max_z FROM o
"""

OUTLIER_REVENUE_SHARE_SQL = f"""
WITH f AS (SELECT total_amount FROM shop_orders WHERE {_sql.FULFILLED}),
s AS (SELECT CAST(sum(total_amount) AS DOUBLE) / count(total_amount) AS m,
             stddev_samp(CAST(total_amount AS DOUBLE)) AS sd FROM f),
t AS (
  SELECT count(*) AS n,
         CAST(coalesce(sum(CASE WHEN CAST(total_amount AS DOUBLE) > m + 3 * sd THEN total_amount END), 0)
              AS DECIMAL(38,2)) AS outlier_revenue,
         CAST(sum(total_amount) AS DECIMAL(38,2)) AS total_revenue
  FROM f, s)
SELECT outlier_revenue, total_revenue,
       {_sql.pct('outlier_revenue', 'total_revenue', True, True)} AS pct_of_revenue
FROM t WHERE n > 0
"""
