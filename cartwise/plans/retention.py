"""Retention: repeat purchases, signup cohorts, purchase gaps, RFM scores.

Per-user work is done on per-user or per-(user, day/month) aggregates, never
on a window over a user's whole order history, so one very active account
stays a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.bands import GAP_BANDS, SEGMENT_BANDS, band
from cartwise.functions.numeric import count_mean, exact_sum, mean_r, pct_r, ratio_r, round_r
from cartwise.functions.scopes import fulfilled, status_is
from cartwise.operators.ranking import range_splits, value_rank_counts
from cartwise.operators.rollup import day_gaps, entity_rollup
from cartwise.operators.shares import key_order, top_n
from cartwise.plans import _sql
from cartwise.plans.products import category_performance


def _buyers(orders: DataFrame) -> DataFrame:
    """Fulfilled orders per user id (NULL is one buyer) with exact spend."""
    return (
        orders.where(fulfilled())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("k"), F.sum("total_amount").alias("spend"))
    )


def repeat_purchase_rate(orders: DataFrame) -> DataFrame:
    """Buyers with one fulfilled order, buyers with more, and the repeat share."""
    c = _buyers(orders).agg(
        F.count_if(F.col("k") == 1).alias("one_time_customers"),
        F.count_if(F.col("k") > 1).alias("repeat_customers"),
        F.count(F.lit(1)).alias("_buyers"),
    )
    return c.select(
        "one_time_customers",
        "repeat_customers",
        pct_r(F.col("repeat_customers"), F.col("_buyers")).alias("repeat_purchase_rate_pct"),
    )


def signup_cohorts(users: DataFrame, orders: DataFrame, integer_avg: bool = True) -> DataFrame:
    """Per signup month: users, users who ordered, conversion, orders per user, value.

    Orders per user is an integer mean over all users of the cohort, or with integer_avg=False
    the mean rounded to two places; lifetime value is the mean spend over users with priced orders.
    """
    per_user = entity_rollup(
        users.select("user_id", F.trunc("signup_date", "month").alias("cohort_month")),
        orders.select("user_id", "order_date", "total_amount"),
        "user_id",
        {"k": F.count(F.lit(1)), "first": F.min("order_date"), "spend": F.sum("total_amount")},
        counts=["k"],
    )
    g = per_user.groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("cohort_size"),
        F.count("first").alias("customers_who_purchased"),
        F.sum("k").alias("_k"),
        mean_r("spend").alias("avg_lifetime_value"),
    )
    return g.select(
        "cohort_month",
        "cohort_size",
        "customers_who_purchased",
        pct_r(F.col("customers_who_purchased"), F.col("cohort_size")).alias("conversion_rate_pct"),
        count_mean(F.col("_k"), F.col("cohort_size"), integer_avg).alias("avg_orders_per_user"),
        "avg_lifetime_value",
    ).orderBy(F.col("cohort_month").asc_nulls_first())


def best_cohorts(users: DataFrame, orders: DataFrame, n: int = 5) -> DataFrame:
    """The n best converting cohorts, with the conversion range over all cohorts."""
    cohorts = signup_cohorts(users, orders).select("cohort_month", "conversion_rate_pct")
    span = cohorts.agg(
        F.min("conversion_rate_pct").alias("min_rate_pct"),
        F.max("conversion_rate_pct").alias("max_rate_pct"),
    )
    best = top_n(
        cohorts, [F.desc_nulls_last("conversion_rate_pct"), *key_order("cohort_month")], n
    )
    return best.crossJoin(F.broadcast(span)).orderBy(
        F.desc_nulls_last("conversion_rate_pct"), *key_order("cohort_month")
    )


def purchase_gaps(orders: DataFrame) -> DataFrame:
    """Fulfilled orders banded by days since the same user's previous fulfilled order."""
    days = day_gaps(orders.where(fulfilled()).select("user_id", "order_date"), "user_id", "order_date")
    first_of_day = band(F.col("gap"), GAP_BANDS)
    parts = days.select(
        F.explode(
            F.array(
                F.struct(
                    F.when(F.col("day").isNull(), F.lit("First_purchase"))
                    .otherwise(first_of_day)
                    .alias("purchase_frequency"),
                    F.when(F.col("day").isNull(), F.col("n")).otherwise(F.lit(1)).alias("c"),
                ),
                F.struct(
                    F.lit("0-30 days").alias("purchase_frequency"),
                    F.when(F.col("day").isNull(), F.lit(0)).otherwise(F.col("n") - 1).alias("c"),
                ),
            )
        ).alias("p")
    ).select("p.*")
    return (
        parts.groupBy("purchase_frequency")
        .agg(F.sum("c").cast("bigint").alias("order_count"))
        .where(F.col("order_count") > 0)
        .orderBy(F.desc("order_count"), F.asc("purchase_frequency"))
    )


def repeat_buyer_value(orders: DataFrame) -> DataFrame:
    """Fulfilled spend of one-time and repeat buyers and the repeat buyers' value multiple.

    Means are never rounded before they are compared: the multiple is one quotient of
    the exact sums and counts of both groups.
    """
    typed = _buyers(orders).withColumn(
        "buyer_type", F.when(F.col("k") == 1, "one_time").otherwise("repeat")
    )
    g = typed.groupBy("buyer_type").agg(
        F.count(F.lit(1)).alias("num_customers"),
        F.sum("spend").alias("_s"),
        F.count("spend").alias("_c"),
    )
    base = g.where(F.col("buyer_type") == "one_time").select(
        F.col("_s").alias("_s1"), F.col("_c").alias("_c1")
    )
    money = lambda c: F.col(c).cast("decimal(20,2)")
    count = lambda c: F.col(c).cast("decimal(11,0)")
    return (
        g.join(F.broadcast(base), how="left")
        .select(
            "buyer_type",
            "num_customers",
            round_r("_s", 2).alias("total_revenue"),
            F.round(F.try_divide(money("_s"), count("_c")), 2).cast("double").alias("avg_lifetime_value"),
            F.round(F.try_divide(money("_s") * count("_c1"), money("_s1") * count("_c")), 2)
            .cast("double")
            .alias("value_multiple"),
        )
        .orderBy("buyer_type")
    )


def _month_index(ts: str):
    return F.year(ts) * 12 + F.month(ts)


def cohort_retention_matrix(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Share of each signup cohort buying in each month after signup.

    Orders are reduced to distinct (user, month) pairs first, so the join to
    users carries at most one row per user and month.
    """
    cohorts = users.where(F.col("signup_date").isNotNull()).select(
        "user_id",
        F.trunc("signup_date", "month").alias("cohort_month"),
        (F.year("signup_date") * 12 + F.month("signup_date")).alias("_signup_idx"),
    )
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        orders.where(fulfilled() & F.col("order_date").isNotNull())
        .select("user_id", _month_index("order_date").alias("_order_idx"))
        .distinct()
    )
    m = (
        active.join(cohorts, "user_id", "inner")
        .withColumn("months_since_signup", (F.col("_order_idx") - F.col("_signup_idx")).cast("int"))
        .where(F.col("months_since_signup") >= 0)
        .groupBy("cohort_month", "months_since_signup")
        .agg(F.count(F.lit(1)).alias("active_buyers"))
    )
    return (
        m.join(sizes, "cohort_month", "inner")
        .select(
            "cohort_month",
            "months_since_signup",
            "cohort_size",
            "active_buyers",
            pct_r(F.col("active_buyers"), F.col("cohort_size")).alias("retention_pct"),
        )
        .orderBy("cohort_month", "months_since_signup")
    )


def cohort_revenue_matrix(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Fulfilled revenue per signup cohort and month since signup.

    The money counterpart of the retention matrix: buyers, orders and revenue
    of each cohort in each month after signup, with the running revenue and
    the running revenue per cohort user. Orders are combined to one row per
    user and month before the join; the running sum is a window per cohort,
    which holds one row per month of history, never a user's orders.
    """
    cohorts = users.where(F.col("signup_date").isNotNull()).select(
        "user_id",
        F.trunc("signup_date", "month").alias("cohort_month"),
        _month_index("signup_date").alias("_signup_idx"),
    )
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    per_user_month = (
        orders.where(fulfilled() & F.col("order_date").isNotNull())
        .groupBy("user_id", _month_index("order_date").alias("_order_idx"))
        .agg(F.count(F.lit(1)).alias("_orders"), F.sum("total_amount").alias("_spend"))
    )
    m = (
        per_user_month.join(cohorts, "user_id", "inner")
        .withColumn("months_since_signup", (F.col("_order_idx") - F.col("_signup_idx")).cast("int"))
        .where(F.col("months_since_signup") >= 0)
        .groupBy("cohort_month", "months_since_signup")
        .agg(
            F.count(F.lit(1)).alias("active_buyers"),
            F.sum("_orders").alias("_orders"),
            F.sum("_spend").alias("_revenue"),
        )
    )
    running = Window.partitionBy("cohort_month").orderBy("months_since_signup").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        m.join(sizes, "cohort_month", "inner")
        .withColumn("_cum", F.sum("_revenue").over(running))
        .select(
            "cohort_month",
            "months_since_signup",
            "cohort_size",
            "active_buyers",
            F.col("_orders").cast("bigint").alias("orders"),
            round_r("_revenue", 2).alias("revenue"),
            round_r("_cum", 2).alias("cumulative_revenue"),
            ratio_r(F.col("_cum"), F.col("cohort_size")).alias("cumulative_revenue_per_user"),
        )
        .orderBy("cohort_month", "months_since_signup")
    )


def new_vs_returning_monthly(orders: DataFrame) -> DataFrame:
    """Monthly fulfilled buyers split into first-time and returning buyers."""
    per_user_month = (
        orders.where(fulfilled() & F.col("user_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("user_id", F.year("order_date").alias("year"), F.month("order_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("_orders"), F.sum("total_amount").alias("_rev"))
        .withColumn("_idx", F.col("year") * 12 + F.col("month"))
    )
    first = per_user_month.withColumn(
        "_first", F.min("_idx").over(Window.partitionBy("user_id"))
    )
    g = first.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("_idx") == F.col("_first")).alias("new_buyers"),
        F.sum("_orders").alias("orders"),
        exact_sum("_rev").alias("revenue"),
    )
    return g.select(
        "year",
        "month",
        "buyers",
        "new_buyers",
        (F.col("buyers") - F.col("new_buyers")).alias("returning_buyers"),
        F.col("orders").cast("bigint"),
        "revenue",
    ).orderBy("year", "month")


def customer_profile(users: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per user: order history, fulfilled spend, segment and conversion timing."""
    f = fulfilled()
    per_user = entity_rollup(
        users.select("user_id", "signup_date"),
        orders.select("user_id", "order_date", "order_status", "total_amount"),
        "user_id",
        {
            "orders": F.count(F.lit(1)),
            "fulfilled_orders": F.count_if(f),
            "fulfilled_spend": exact_sum(F.when(f, F.col("total_amount"))),
            "first_order_at": F.min("order_date"),
            "last_fulfilled_at": F.max(F.when(f, F.col("order_date"))),
        },
        counts=["orders", "fulfilled_orders"],
    )
    return per_user.select(
        "user_id",
        "signup_date",
        F.trunc("signup_date", "month").alias("cohort_month"),
        F.col("orders").cast("bigint"),
        F.col("fulfilled_orders").cast("bigint"),
        "fulfilled_spend",
        "first_order_at",
        "last_fulfilled_at",
        F.datediff(F.to_date("first_order_at"), F.col("signup_date")).alias("days_to_first_order"),
        band(F.col("fulfilled_orders"), SEGMENT_BANDS).alias("customer_segment"),
    )


def rfm_base(orders: DataFrame) -> DataFrame:
    """Per buyer: days since the last fulfilled order, fulfilled orders and spend."""
    as_of = orders.agg(F.to_date(F.max("order_date")).alias("_as_of"))
    buyers = (
        orders.where(fulfilled() & F.col("user_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("user_id")
        .agg(
            F.to_date(F.max("order_date")).alias("_last"),
            F.count(F.lit(1)).alias("frequency"),
            F.coalesce(exact_sum("total_amount"), F.lit(0).cast("decimal(38,2)")).alias("monetary"),
        )
    )
    return buyers.crossJoin(F.broadcast(as_of)).select(
        "user_id",
        F.datediff("_as_of", "_last").alias("recency_days"),
        "frequency",
        "monetary",
    )


def rfm_scores(orders: DataFrame) -> DataFrame:
    """Recency, frequency and monetary scores from 1 to 5 per buyer.

    A score is 1 + floor(5 * share of buyers strictly worse on that measure),
    so equal values get equal scores. It rises at four values of the measure at most.
    These are found from counts per distinct value, and one row of them scores all buyers.
    """
    base = rfm_base(orders)
    n = base.agg(F.count(F.lit(1)).alias("_n"))
    measures = {"recency_days": "n_greater", "frequency": "n_smaller", "monetary": "n_smaller"}
    splits = range_splits(base, list(measures))
    limits = None
    for col, worse in measures.items():
        first = F.max if worse == "n_greater" else F.min
        reached = lambda k: F.when(F.col(worse) * 5 >= F.col("_n") * k, F.col(col))
        row = value_rank_counts(base, col, splits=splits[col]).crossJoin(F.broadcast(n)).agg(
            *[first(reached(k)).alias(f"_{col}_{k}") for k in range(1, 5)]
        )
        limits = row if limits is None else limits.crossJoin(F.broadcast(row))

    def score(col: str):
        total = F.lit(1)
        for k in range(1, 5):
            limit = F.col(f"_{col}_{k}")
            passed = F.col(col) <= limit if measures[col] == "n_greater" else F.col(col) >= limit
            total = total + F.when(passed, 1).otherwise(0)
        return total.cast("int")

    scored = base.crossJoin(F.broadcast(limits)).select(
        "user_id",
        "recency_days",
        "frequency",
        "monetary",
        score("recency_days").alias("r_score"),
        score("frequency").alias("f_score"),
        score("monetary").alias("m_score"),
    )
    return scored.withColumn(
        "rfm_segment",
        F.concat(
            F.col("r_score").cast("string"),
            F.col("f_score").cast("string"),
            F.col("m_score").cast("string"),
        ),
    )


def executive_summary(
    users: DataFrame, orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """One row of headline findings across the themes."""
    per_user = entity_rollup(
        users.select("user_id").where(F.col("user_id").isNotNull()).distinct(),
        orders.where(fulfilled()).select("user_id"),
        "user_id",
        {"k": F.count(F.lit(1))},
        counts=["k"],
    ).agg(
        F.count(F.lit(1)).alias("total_users"),
        F.count_if(F.col("k") >= 1).alias("buyers"),
        F.count_if(F.col("k") >= 2).alias("repeat_buyers"),
    )
    # One pass over the orders gives both their revenue and how many were lost.
    totals = orders.agg(
        exact_sum(F.when(fulfilled(), F.col("total_amount"))).alias("fulfilled_revenue"),
        pct_r(F.count_if(status_is("returned") | status_is("cancelled")), F.count(F.lit(1))).alias("lost_rate_pct"),
    )
    top = top_n(
        category_performance(items, products, orders),
        [F.desc_nulls_last("total_revenue"), *key_order("category")],
        1,
    ).select(F.col("category").alias("top_category"))
    return per_user.crossJoin(totals.join(top, how="left")).select(
        "total_users",
        "buyers",
        pct_r(F.col("total_users") - F.col("buyers"), F.col("total_users")).alias(
            "never_purchased_pct"
        ),
        "repeat_buyers",
        pct_r(F.col("repeat_buyers"), F.col("buyers")).alias("repeat_rate_pct"),
        "fulfilled_revenue",
        "lost_rate_pct",
        "top_category",
    )


REPEAT_PURCHASE_RATE_SQL = f"""
WITH b AS (SELECT user_id, count(*) AS k FROM shop_orders WHERE {_sql.FULFILLED} GROUP BY user_id),
c AS (SELECT count(*) FILTER (WHERE k = 1) AS one_time_customers,
             count(*) FILTER (WHERE k > 1) AS repeat_customers, count(*) AS buyers FROM b)
SELECT one_time_customers, repeat_customers,
       {_sql.pct('repeat_customers', 'buyers')} AS repeat_purchase_rate_pct FROM c
"""

_COHORTS = f"""
per_user AS (
  SELECT u.user_id, CAST(date_trunc('month', u.signup_date) AS DATE) AS cohort_month,
         count(o.order_id) AS k, min(o.order_date) AS first, sum(o.total_amount) AS spend
  FROM shop_users u LEFT JOIN shop_orders o ON o.user_id = u.user_id
  GROUP BY u.user_id, u.signup_date),
cohorts AS (
  SELECT cohort_month, count(*) AS cohort_size, count(first) AS customers_who_purchased,
         {_sql.pct('count(first)', 'count(*)')} AS conversion_rate_pct,
         CAST(sum(k) // count(*) AS BIGINT) AS avg_orders_per_user,
         {_sql.mean('spend')} AS avg_lifetime_value
  FROM per_user GROUP BY cohort_month)
"""

SIGNUP_COHORTS_SQL = f"WITH {_COHORTS} SELECT * FROM cohorts"

BEST_COHORTS_SQL = f"""
WITH {_COHORTS},
s AS (SELECT min(conversion_rate_pct) AS min_rate_pct, max(conversion_rate_pct) AS max_rate_pct FROM cohorts)
SELECT cohort_month, conversion_rate_pct, min_rate_pct, max_rate_pct FROM (
  SELECT cohort_month, conversion_rate_pct FROM cohorts
  ORDER BY conversion_rate_pct DESC NULLS LAST, cohort_month ASC NULLS FIRST LIMIT 5), s
"""

PURCHASE_GAPS_SQL = f"""
WITH f AS (SELECT user_id, order_date FROM shop_orders WHERE {_sql.FULFILLED}),
g AS (
  SELECT date_diff('day', CAST(lag(order_date) OVER (PARTITION BY user_id ORDER BY order_date NULLS FIRST) AS DATE),
                   CAST(order_date AS DATE)) AS gap
  FROM f)
SELECT CASE WHEN gap IS NULL THEN 'First_purchase' WHEN gap <= 30 THEN '0-30 days'
            WHEN gap <= 60 THEN '31-60 days' WHEN gap <= 90 THEN '61-90 days' ELSE '90+ days' END
       AS purchase_frequency, count(*) AS order_count
FROM g GROUP BY 1
"""

REPEAT_BUYER_VALUE_SQL = f"""
WITH b AS (SELECT user_id, count(*) AS k, sum(total_amount) AS spend FROM shop_orders
           WHERE {_sql.FULFILLED} GROUP BY user_id),
g AS (SELECT CASE WHEN k = 1 THEN 'one_time' ELSE 'repeat' END AS buyer_type, count(*) AS num_customers,
             sum(spend) AS s, count(spend) AS c FROM b GROUP BY 1),
base AS (SELECT s AS s1, c AS c1 FROM g WHERE buyer_type = 'one_time')
SELECT buyer_type, num_customers, {_sql.r('s', 2)} AS total_revenue,
       {_sql.rdiv('s', 'c', 2, 1, n_money=True)} AS avg_lifetime_value,
       {_sql.rdiv('s * c1', 'c * s1', 2, 1, n_money=True, d_money=True)} AS value_multiple
FROM g LEFT JOIN base ON true
"""

COHORT_RETENTION_MATRIX_SQL = f"""
WITH c AS (SELECT user_id, CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month,
                  year(signup_date) * 12 + month(signup_date) AS si
           FROM shop_users WHERE signup_date IS NOT NULL),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1),
a AS (SELECT DISTINCT o.user_id, c.cohort_month,
             CAST(year(o.order_date) * 12 + month(o.order_date) - c.si AS INTEGER) AS months_since_signup
      FROM shop_orders o JOIN c ON c.user_id = o.user_id
      WHERE o.{_sql.FULFILLED} AND o.order_date IS NOT NULL),
m AS (SELECT cohort_month, months_since_signup, count(*) AS active_buyers FROM a
      WHERE months_since_signup >= 0 GROUP BY 1, 2)
SELECT m.cohort_month, months_since_signup, cohort_size, active_buyers,
       {_sql.pct('active_buyers', 'cohort_size')} AS retention_pct
FROM m JOIN s ON s.cohort_month = m.cohort_month
"""

COHORT_REVENUE_MATRIX_SQL = f"""
WITH c AS (SELECT user_id, CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month,
                  year(signup_date) * 12 + month(signup_date) AS si
           FROM shop_users WHERE signup_date IS NOT NULL),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1),
a AS (SELECT o.user_id, o.total_amount, c.cohort_month,
             CAST(year(o.order_date) * 12 + month(o.order_date) - c.si AS INTEGER) AS months_since_signup
      FROM shop_orders o JOIN c ON c.user_id = o.user_id
      WHERE o.{_sql.FULFILLED} AND o.order_date IS NOT NULL),
m AS (SELECT cohort_month, months_since_signup, count(DISTINCT user_id) AS active_buyers,
             count(*) AS orders, sum(total_amount) AS revenue
      FROM a WHERE months_since_signup >= 0 GROUP BY 1, 2),
w AS (SELECT *, sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since_signup
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum FROM m)
SELECT w.cohort_month, months_since_signup, cohort_size, active_buyers, orders,
       {_sql.r('revenue', 2)} AS revenue, {_sql.r('cum', 2)} AS cumulative_revenue,
       {_sql.rdiv('cum', 'cohort_size', 2, 1, n_money=True)} AS cumulative_revenue_per_user
FROM w JOIN s ON s.cohort_month = w.cohort_month
"""

NEW_VS_RETURNING_MONTHLY_SQL = f"""
WITH f AS (SELECT user_id, year(order_date) * 12 + month(order_date) AS idx,
                  CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
                  total_amount
           FROM shop_orders WHERE {_sql.FULFILLED} AND user_id IS NOT NULL AND order_date IS NOT NULL),
fm AS (SELECT user_id, min(idx) AS first FROM f GROUP BY user_id)
SELECT year, month, count(DISTINCT f.user_id) AS buyers,
       count(DISTINCT CASE WHEN idx = first THEN f.user_id END) AS new_buyers,
       count(DISTINCT f.user_id) - count(DISTINCT CASE WHEN idx = first THEN f.user_id END) AS returning_buyers,
       count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue
FROM f JOIN fm ON fm.user_id = f.user_id GROUP BY year, month
"""

CUSTOMER_PROFILE_SQL = f"""
WITH p AS (
  SELECT u.user_id, u.signup_date, CAST(date_trunc('month', u.signup_date) AS DATE) AS cohort_month,
         count(o.order_id) AS orders,
         count(o.order_id) FILTER (WHERE o.{_sql.FULFILLED}) AS fulfilled_orders,
         CAST(sum(o.total_amount) FILTER (WHERE o.{_sql.FULFILLED}) AS DECIMAL(38,2)) AS fulfilled_spend,
         min(o.order_date) AS first_order_at,
         max(o.order_date) FILTER (WHERE o.{_sql.FULFILLED}) AS last_fulfilled_at
  FROM shop_users u LEFT JOIN shop_orders o ON o.user_id = u.user_id
  GROUP BY u.user_id, u.signup_date)
SELECT user_id, signup_date, cohort_month, orders, fulfilled_orders, fulfilled_spend, first_order_at,
       last_fulfilled_at,
       CAST(date_diff('day', signup_date, CAST(first_order_at AS DATE)) AS INTEGER) AS days_to_first_order,
       CASE WHEN fulfilled_orders = 0 THEN '0 orders' WHEN fulfilled_orders = 1 THEN '1 order (one_time)'
            WHEN fulfilled_orders BETWEEN 2 AND 5 THEN '2-5 orders'
            WHEN fulfilled_orders BETWEEN 6 AND 10 THEN '6-10 orders' ELSE '11+ orders (VIP)' END
       AS customer_segment
FROM p
"""

RFM_SCORES_SQL = f"""
WITH a AS (SELECT CAST(max(order_date) AS DATE) AS as_of FROM shop_orders),
b AS (SELECT user_id, CAST(max(order_date) AS DATE) AS last, count(*) AS frequency,
             CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2)) AS monetary
      FROM shop_orders WHERE {_sql.FULFILLED} AND user_id IS NOT NULL AND order_date IS NOT NULL
      GROUP BY user_id),
r AS (SELECT user_id, CAST(date_diff('day', last, as_of) AS INTEGER) AS recency_days, frequency, monetary
      FROM b, a),
s AS (SELECT *, count(*) OVER () AS n,
             rank() OVER (ORDER BY recency_days DESC) - 1 AS gr,
             rank() OVER (ORDER BY frequency) - 1 AS sf,
             rank() OVER (ORDER BY monetary) - 1 AS sm FROM r),
t AS (SELECT user_id, recency_days, frequency, monetary,
             CAST(1 + (5 * gr) // n AS INTEGER) AS r_score, CAST(1 + (5 * sf) // n AS INTEGER) AS f_score,
             CAST(1 + (5 * sm) // n AS INTEGER) AS m_score FROM s)
SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_segment FROM t
"""

EXECUTIVE_SUMMARY_SQL = f"""
WITH u AS (SELECT DISTINCT user_id FROM shop_users WHERE user_id IS NOT NULL),
k AS (SELECT u.user_id, count(o.order_id) AS k FROM u
      LEFT JOIN shop_orders o ON o.user_id = u.user_id AND o.{_sql.FULFILLED} GROUP BY u.user_id),
s AS (SELECT count(*) AS total_users, count(*) FILTER (WHERE k >= 1) AS buyers,
             count(*) FILTER (WHERE k >= 2) AS repeat_buyers FROM k),
r AS (SELECT CAST(sum(total_amount) AS DECIMAL(38,2)) AS fulfilled_revenue FROM shop_orders WHERE {_sql.FULFILLED}),
l AS (SELECT {_sql.pct("count(*) FILTER (WHERE order_status IN ('returned', 'cancelled'))", 'count(*)')}
             AS lost_rate_pct FROM shop_orders),
c AS (SELECT p.category, round(sum(i.item_total), 0) AS rev
      FROM shop_order_items i JOIN shop_products p ON p.product_id = i.product_id
      WHERE i.order_id IN (SELECT order_id FROM shop_orders WHERE {_sql.FULFILLED})
      GROUP BY p.category ORDER BY rev DESC NULLS LAST, p.category ASC NULLS FIRST LIMIT 1)
SELECT total_users, buyers, {_sql.pct('total_users - buyers', 'total_users')} AS never_purchased_pct,
       repeat_buyers, {_sql.pct('repeat_buyers', 'buyers')} AS repeat_rate_pct, fulfilled_revenue,
       lost_rate_pct, (SELECT category FROM c) AS top_category
FROM s, r, l
"""
