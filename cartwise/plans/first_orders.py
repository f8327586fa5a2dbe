"""What the first order says about whether a buyer comes back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.numeric import pct_r
from cartwise.functions.scopes import fulfilled
from cartwise.operators.skew import frequent_keys, spread_join
from cartwise.plans import _sql
from cartwise.plans.quality import order_amount_distribution


def first_orders(orders: DataFrame, days: int = 90) -> DataFrame:
    """The first dated order of each user, and whether a fulfilled one followed 1 to `days` days later.

    Users whose first order is too recent to tell are left out. Orders are summed per user and day before they are
    compared, so that an account with a large share of all orders is a row a day.
    """
    as_of = orders.agg(F.to_date(F.max("order_date")).alias("_as_of"))
    daily = (
        orders.where(F.col("user_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("user_id", F.to_date("order_date").alias("_day"))
        .agg(
            F.min(F.struct("order_date", "order_id", "order_status", "total_amount")).alias("_first"),
            F.coalesce(F.bool_or(fulfilled()), F.lit(False)).alias("_sold"),
        )
    )
    after = F.datediff("_day", F.min("_day").over(Window.partitionBy("user_id")))
    per_user = daily.withColumn("_after", after).groupBy("user_id").agg(
        F.min("_first").alias("_first"), F.bool_or(F.col("_sold") & F.col("_after").between(1, days)).alias("came_back")
    )
    return (
        per_user.crossJoin(F.broadcast(as_of))
        .where(F.datediff("_as_of", F.to_date("_first.order_date")) >= days)
        .select("user_id", "_first.order_id", "_first.order_status", "_first.total_amount", "came_back")
    )


def repeat_purchase_drivers(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """First-time buyers and how many came back, by outcome (experience), price and products (selection) of the first order.

    A buyer counts once in each category that the first order touched.
    """
    first = first_orders(orders)
    median = order_amount_distribution(orders).agg(F.max("median_order").alias("_median"))
    above = F.coalesce(F.col("total_amount").cast("double") > F.col("_median"), F.lit(False))
    price = F.when(F.col("total_amount").isNotNull(), F.when(above, "above median").otherwise("up to median"))
    lines = items.select("order_id", "product_id").join(first.select("order_id", "user_id", "came_back"), "order_id")
    touched = spread_join(
        lines, products.select("product_id", "category"), "product_id", frequent_keys(items, "product_id"), "inner"
    ).select("user_id", F.col("category").alias("value"), "came_back").distinct()
    sides = first.crossJoin(F.broadcast(median)).select(
        "came_back",
        F.explode(F.array(
            F.struct(F.lit("experience").alias("driver"), F.col("order_status").alias("value")),
            F.struct(F.lit("pricing").alias("driver"), price.alias("value")),
        )).alias("s"),
    ).select("s.*", "came_back")
    every = sides.unionByName(touched.select(F.lit("selection").alias("driver"), "value", "came_back"))
    return every.groupBy("driver", "value").agg(
        F.count(F.lit(1)).alias("buyers"), F.count_if("came_back").alias("came_back")
    ).withColumn("came_back_pct", pct_r("came_back", "buyers")).orderBy("driver", F.asc_nulls_first("value"))


REPEAT_PURCHASE_DRIVERS_SQL = f"""
WITH f AS (SELECT user_id, min(CAST(order_date AS DATE)) AS day, arg_min(order_id, (order_date, order_id)) AS order_id
           FROM shop_orders WHERE user_id IS NOT NULL AND order_date IS NOT NULL GROUP BY user_id
           HAVING day <= (SELECT CAST(max(order_date) AS DATE) - 90 FROM shop_orders)),
b AS (SELECT f.*, o.order_status, o.total_amount,
             EXISTS (SELECT 1 FROM shop_orders r WHERE r.user_id = f.user_id AND r.order_status IN ('completed', 'shipped')
                     AND CAST(r.order_date AS DATE) BETWEEN f.day + 1 AND f.day + 90) AS back
      FROM f JOIN shop_orders o ON o.order_id = f.order_id),
m AS (SELECT quantile_cont(CAST(total_amount AS DOUBLE), 0.5) AS median FROM shop_orders WHERE {_sql.ACTIVE}),
d AS (SELECT 'experience' AS driver, order_status AS value, back FROM b
      UNION ALL SELECT 'pricing', CASE WHEN total_amount > median THEN 'above median'
                                       WHEN total_amount IS NOT NULL THEN 'up to median' END, back FROM b, m
      UNION ALL SELECT 'selection', category, back FROM (
        SELECT DISTINCT b.user_id, p.category, b.back FROM b JOIN shop_order_items i ON i.order_id = b.order_id
        JOIN shop_products p ON p.product_id = i.product_id))
SELECT driver, value, count(*) AS buyers, count(*) FILTER (WHERE back) AS came_back,
       {_sql.pct('count(*) FILTER (WHERE back)', 'count(*)')} AS came_back_pct
FROM d GROUP BY driver, value
"""
