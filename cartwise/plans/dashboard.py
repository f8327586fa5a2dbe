"""Tables behind the sales dashboard: the cube of all subtotals and the wide table of order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.numeric import exact_sum, ratio_r
from cartwise.functions.scopes import fulfilled
from cartwise.operators.skew import frequent_keys, spread_join
from cartwise.plans import _sql


def sales_cube(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Fulfilled orders, buyers and revenue for each combination of month, city and gender, with all subtotals.

    Orders are first summed per user and month. City and gender hang on the user, so a user is one
    row of every group that names a month; in the other groups only the row of the user's first month
    counts as a buyer. Distinct buyers are thus plain sums, and all eight groupings come from
    one read of the orders.
    """
    monthly = (
        orders.where(fulfilled())
        .groupBy("user_id", F.trunc(F.to_date("order_date"), "month").alias("order_month"))
        .agg(
            F.count(F.lit(1)).alias("_orders"),
            F.count("total_amount").alias("_priced"),
            F.sum("total_amount").alias("_revenue"),
        )
    )
    placed = monthly.join(users.select("user_id", "city", "gender"), "user_id")
    month = F.row_number().over(Window.partitionBy("user_id").orderBy("order_month"))
    grouped = placed.withColumn("_first", (month == 1).cast("int")).cube("order_month", "city", "gender").agg(
        (F.grouping("order_month") == 0).alias("by_month"),
        (F.grouping("city") == 0).alias("by_city"),
        (F.grouping("gender") == 0).alias("by_gender"),
        F.sum("_orders").alias("orders"),
        F.count(F.lit(1)).alias("_rows"),
        F.sum("_first").alias("_users"),
        F.sum("_priced").alias("_priced"),
        exact_sum("_revenue").alias("revenue"),
    )
    # Spark gives a grand total even of no rows.
    return grouped.where(F.col("_rows") > 0).withColumn(
        "buyers", F.when(F.col("by_month"), F.col("_rows")).otherwise(F.col("_users"))
    ).select(
        "by_month",
        "by_city",
        "by_gender",
        "order_month",
        "city",
        "gender",
        "orders",
        "buyers",
        "revenue",
        ratio_r("revenue", "_priced").alias("avg_order_value"),
        ratio_r("revenue", "buyers").alias("revenue_per_customer"),
    )


def sales_facts(items: DataFrame, orders: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Every order line with its order, buyer and product; what is missing or unknown leaves NULLs.

    Buyers join the orders, not the lines, and the guest account and promoted products are dealt over many tasks.
    Lines meet their product first and their order last. So the lines of a product lie together when they leave for their
    orders, and those of an order when they leave for their month, and what they repeat takes little room on the way.
    """
    bought = spread_join(
        orders.select("order_id", "user_id", "order_date", "order_status"),
        users.select("user_id", "city", "gender", "signup_date"),
        "user_id",
        frequent_keys(orders, "user_id"),
    )
    frequent = frequent_keys(items, "order_id", "product_id")
    lines = spread_join(items, products, "product_id", frequent)
    lines = spread_join(lines, bought, "order_id", frequent)
    return lines.select(
        "order_id",
        "order_date",
        F.trunc(F.to_date("order_date"), "month").alias("order_month"),
        "order_status",
        F.coalesce(fulfilled(), F.lit(False)).alias("is_fulfilled"),
        "user_id",
        "city",
        "gender",
        "signup_date",
        "product_id",
        "product_name",
        "category",
        "brand",
        "rating",
        "quantity",
        "item_total",
    )


def write_sales_facts(facts: DataFrame, path: str) -> DataFrame:
    """Write the lines in one folder a month, in place of what the table held, and read them back.

    Lines of a month meet in few tasks, of even size, so that a month has few files.
    """
    spark = facts.sparkSession
    facts.hint("rebalance", F.col("order_month")).write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy("order_month").parquet(path)
    return spark.read.schema(facts.schema).parquet(path).select(facts.columns)


SALES_CUBE_SQL = f"""
WITH o AS (SELECT o.user_id, o.total_amount, CAST(date_trunc('month', o.order_date) AS DATE) AS order_month, u.city, u.gender
           FROM shop_orders o JOIN shop_users u ON u.user_id = o.user_id WHERE {_sql.FULFILLED}),
g AS (SELECT grouping(order_month) = 0 AS by_month, grouping(city) = 0 AS by_city, grouping(gender) = 0 AS by_gender,
             order_month, city, gender, count(*) AS orders, count(DISTINCT user_id) AS buyers,
             CAST(sum(total_amount) AS DECIMAL(38, 2)) AS revenue, count(total_amount) AS priced
      FROM o GROUP BY CUBE (order_month, city, gender))
SELECT by_month, by_city, by_gender, order_month, city, gender, orders, buyers, revenue,
       {_sql.rdiv('revenue', 'priced', n_money=True)} AS avg_order_value,
       {_sql.rdiv('revenue', 'buyers', n_money=True)} AS revenue_per_customer
FROM g WHERE orders > 0
"""

SALES_FACT_TABLE_SQL = f"""
SELECT i.order_id, o.order_date, CAST(date_trunc('month', o.order_date) AS DATE) AS order_month, o.order_status,
       coalesce({_sql.FULFILLED}, false) AS is_fulfilled, o.user_id, u.city, u.gender, u.signup_date,
       i.product_id, p.product_name, p.category, p.brand, p.rating, i.quantity, i.item_total
FROM shop_order_items i LEFT JOIN shop_orders o ON o.order_id = i.order_id
LEFT JOIN shop_users u ON u.user_id = o.user_id LEFT JOIN shop_products p ON p.product_id = i.product_id
"""
