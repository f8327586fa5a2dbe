"""Sketch-based variants of the order analyses for very large order tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.scopes import active, fulfilled
from cartwise.operators.shares import key_order, top_n

PERCENTILES = (0.5, 0.9, 0.95, 0.99)


def approx_monthly_buyers(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct fulfilled buyers per calendar month, estimated with HyperLogLog++.

    rsd is the relative standard deviation of each estimate; the sketch has a
    fixed size per month whatever the number of buyers. Order counts are exact.
    """
    return (
        orders.where(fulfilled() & F.col("user_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"))
        .agg(
            F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_buyers"),
            F.count(F.lit(1)).alias("exact_orders"),
        )
        .orderBy("year", "month")
    )


def order_amount_percentiles_approx(
    orders: DataFrame, percentiles=PERCENTILES, accuracy: int = 10000
) -> DataFrame:
    """Percentiles of active order amounts from a bounded-size quantile sketch.

    Each value is an observed amount whose rank is within n / accuracy of the
    requested position. No rows when there is no priced active order.
    """
    x = F.col("total_amount")
    s = orders.where(active() & x.isNotNull()).agg(
        F.percentile_approx(x, list(percentiles), accuracy).alias("_v"),
        F.count(F.lit(1)).alias("exact_count"),
    )
    return (
        s.where(F.col("exact_count") > 0)
        .select(
            F.posexplode(F.arrays_zip(F.array(*[F.lit(float(p)) for p in percentiles]).alias("p"), F.col("_v").alias("v"))),
            "exact_count",
        )
        .select(
            F.col("col.p").alias("p"),
            F.col("col.v").cast("decimal(18,2)").alias("approx_value"),
            "exact_count",
        )
    )


def approx_top_cities_by_orders(
    users: DataFrame, orders: DataFrame, k: int = 20, min_share: float = 0.005
) -> DataFrame:
    """Heavy-hitter cities by matched orders.

    Orders are counted per user and then per city in one pass of hash
    aggregation with map-side combining; the city key space is small, so the
    counts are exact and therefore within any error bound. Cities below
    min_share of all matched orders are left out, and at most k are returned.
    """
    per_user = orders.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    per_city = (
        users.select("user_id", "city")
        .join(per_user, "user_id", "inner")
        .groupBy("city")
        .agg(F.sum("_n").alias("_c"))
    )
    total = per_city.agg(F.sum("_c").alias("_total"))
    heavy = per_city.crossJoin(F.broadcast(total)).where(
        F.col("_c") >= F.lit(min_share) * F.col("_total")
    )
    return top_n(heavy, [F.desc("_c"), *key_order("city")], k).select(
        "city", F.col("_c").cast("double").alias("approx_orders")
    )
