"""A customer table without names, in which nobody can be singled out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.bands import SEGMENT_BANDS, band
from cartwise.functions.scopes import fulfilled
from cartwise.operators.rollup import entity_rollup
from cartwise.operators.skew import frequent_keys, spread_join

TRAITS = ["city", "gender", "signup_month"]


def traits_kept(cells: DataFrame, k: int = 5) -> DataFrame:
    """How many of TRAITS each combination may show: all three, two, the city, none, or -1 for no row at all.

    cells holds each combination once, with its users as n. A combination of fewer than k users joins others that
    share the shorter list of traits, until k of them are together. NULL is a value like any other.
    """
    left = cells.withColumn("kept", F.when(F.col("n") >= k, len(TRAITS)))
    for traits in range(len(TRAITS) - 1, 0, -1):
        alike = Window.partitionBy(F.col("kept").isNull(), *TRAITS[:traits])
        enough = F.col("kept").isNull() & (F.sum("n").over(alike) >= k)
        left = left.withColumn("kept", F.when(enough, traits).otherwise(F.col("kept")))
    rest = left.where(F.col("kept").isNull()).agg(F.when(F.sum("n") >= k, 0).otherwise(-1).alias("_rest"))
    return left.crossJoin(F.broadcast(rest)).withColumn("kept", F.coalesce("kept", "_rest")).drop("_rest")


def anonymous_customer_table(users: DataFrame, orders: DataFrame, k: int = 5) -> DataFrame:
    """One row per user with city, gender, signup month and segment; each combination shown is on k rows at least.

    What to hide is decided on one row per combination, which users then look up.
    """
    sold = orders.where(fulfilled())
    counted = entity_rollup(users, sold, "user_id", {"_orders": F.count(F.lit(1))}, counts=["_orders"])
    people = counted.select(
        "city", "gender", F.trunc("signup_date", "month").alias("signup_month"), band(F.col("_orders"), SEGMENT_BANDS).alias("customer_segment")
    ).withColumn("_cell", F.to_json(F.struct(*TRAITS)))
    cells = people.groupBy("_cell", *TRAITS).agg(F.count(F.lit(1)).alias("n"))
    kept = traits_kept(cells, k).where(F.col("kept") >= 0).select("_cell", "kept")
    shown = spread_join(people, kept, "_cell", frequent_keys(people, "_cell"), "inner")
    return shown.select(*[F.when(F.col("kept") > i, F.col(t)).alias(t) for i, t in enumerate(TRAITS)], "customer_segment")


ANONYMOUS_CUSTOMER_TABLE_SQL = """
WITH o AS (SELECT user_id, count(*) AS n FROM shop_orders WHERE order_status IN ('completed', 'shipped') GROUP BY user_id),
u AS (SELECT city, gender, CAST(date_trunc('month', signup_date) AS DATE) AS signup_month,
             CASE WHEN n IS NULL THEN '0 orders' WHEN n = 1 THEN '1 order (one_time)' WHEN n <= 5 THEN '2-5 orders'
                  WHEN n <= 10 THEN '6-10 orders' ELSE '11+ orders (VIP)' END AS customer_segment
      FROM shop_users LEFT JOIN o USING (user_id)),
a AS (SELECT *, count(*) OVER (PARTITION BY city, gender, signup_month) >= 5 AS a FROM u),
b AS (SELECT *, count(*) OVER (PARTITION BY a, city, gender) >= 5 AS b FROM a),
c AS (SELECT *, count(*) OVER (PARTITION BY a OR b, city) >= 5 AS c FROM b),
d AS (SELECT *, count(*) OVER (PARTITION BY a OR b OR c) >= 5 AS d FROM c)
SELECT CASE WHEN a OR b OR c THEN city END AS city, CASE WHEN a OR b THEN gender END AS gender,
       CASE WHEN a THEN signup_month END AS signup_month, customer_segment
FROM d WHERE a OR b OR c OR d
"""
