"""Revenue that adds up: restated months, and order totals split over products to the cent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.scopes import FULFILLED_STATUSES

_WHOLE = "decimal(38,0)"


def month_close_restatement(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Fulfilled revenue per order month as reported at month end, as it stood then, and as it stands now.

    The three differ in which events of the feed had arrived or happened when the month closed. One pass over
    the events finds the latest of each set for an order; copies of an event change no latest one.
    """
    month = F.trunc(F.to_date("order_date"), "month")
    dated = orders.where(F.col("order_date").isNotNull()).select(
        "order_id", "total_amount", month.alias("order_month"), F.add_months(month, 1).cast("timestamp_ntz").alias("_close")
    )
    event = F.struct("changed_at", "change_id", "new_status")
    latest = lambda known: F.max(F.when(known, event))["new_status"]
    per_order = changes.join(dated, "order_id").groupBy("order_id", "order_month", "total_amount").agg(
        latest(F.col("received_at") < F.col("_close")).alias("_reported"),
        latest(F.col("changed_at") < F.col("_close")).alias("_at_close"),
        latest(F.lit(True)).alias("_now"),
    )

    def revenue(status: str) -> Column:
        sold = F.when(F.col(status).isin(*FULFILLED_STATUSES), F.col("total_amount"))
        return F.coalesce(F.sum(sold), F.lit(0)).cast("decimal(38,2)")

    monthly = per_order.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("orders"),
        revenue("_reported").alias("revenue_reported"),
        revenue("_at_close").alias("revenue_at_close"),
        revenue("_now").alias("revenue_now"),
    )
    return monthly.select(
        "*",
        (F.col("revenue_at_close") - F.col("revenue_reported")).cast("decimal(38,2)").alias("late_event_effect"),
        (F.col("revenue_now") - F.col("revenue_at_close")).cast("decimal(38,2)").alias("later_change_effect"),
    ).orderBy("order_month")


def allocated_product_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Each order's stored total split over its products in proportion to their lines, in whole cents.

    Parts are cut down to cents first; the cents left over go one each to the greatest cut-off fractions. All of it
    is whole-number arithmetic, so the parts add up to the total exactly. Products without positive lines get
    nothing, unless that holds for all of an order: then they share evenly.
    """
    cents = lambda amount: (F.abs(amount) * 100).cast(_WHOLE)
    lines = items.groupBy("order_id", "product_id").agg(
        F.coalesce(F.sum("item_total"), F.lit(0)).cast("decimal(38,2)").alias("lines_total")
    )
    order = Window.partitionBy("order_id")
    weighed = (
        lines.join(orders.where(F.col("total_amount").isNotNull()).select("order_id", "total_amount"), "order_id")
        .withColumn("_own", F.when(F.col("lines_total") > 0, cents(F.col("lines_total"))).otherwise(F.lit(0).cast(_WHOLE)))
        .withColumn("_weight", F.when(F.sum("_own").over(order) > 0, F.col("_own")).otherwise(F.lit(1).cast(_WHOLE)))
        .withColumn("_weights", F.sum("_weight").over(order).cast(_WHOLE))
        .withColumn("_share", (cents(F.col("total_amount")).cast("decimal(19,0)") * F.col("_weight").cast("decimal(18,0)")).cast(_WHOLE))
        .withColumn("_fraction", F.col("_share") % F.col("_weights"))
        .withColumn("_cents", F.expr("_share div _weights"))
    )
    left = cents(F.col("total_amount")).cast("bigint") - F.sum("_cents").over(order)
    place = F.row_number().over(order.orderBy(F.desc("_fraction"), F.asc("product_id")))
    return (
        weighed.withColumn("_left", left)
        .withColumn("_cents", F.col("_cents") + F.when(place <= F.col("_left"), 1).otherwise(0))
        .select(
            "order_id",
            "product_id",
            "lines_total",
            (F.col("_cents").cast("decimal(18,0)") * F.when(F.col("total_amount") < 0, -1).otherwise(1) / 100).cast("decimal(18,2)").alias("allocated_amount"),
        )
    )


_FULFILLED = "IN ('completed', 'shipped')"

MONTH_CLOSE_RESTATEMENT_SQL = f"""
WITH o AS (SELECT order_id, total_amount, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
                  date_trunc('month', order_date) + INTERVAL 1 MONTH AS close FROM shop_orders WHERE order_date IS NOT NULL),
s AS (SELECT o.order_id, any_value(order_month) AS order_month, any_value(total_amount) AS amount,
             arg_max(new_status, (changed_at, change_id)) FILTER (WHERE received_at < close) AS reported,
             arg_max(new_status, (changed_at, change_id)) FILTER (WHERE changed_at < close) AS at_close,
             arg_max(new_status, (changed_at, change_id)) AS now
      FROM o JOIN order_status_changes e ON e.order_id = o.order_id GROUP BY o.order_id),
m AS (SELECT order_month, count(*) AS orders,
             CAST(coalesce(sum(amount) FILTER (WHERE reported {_FULFILLED}), 0) AS DECIMAL(38, 2)) AS revenue_reported,
             CAST(coalesce(sum(amount) FILTER (WHERE at_close {_FULFILLED}), 0) AS DECIMAL(38, 2)) AS revenue_at_close,
             CAST(coalesce(sum(amount) FILTER (WHERE now {_FULFILLED}), 0) AS DECIMAL(38, 2)) AS revenue_now
      FROM s GROUP BY order_month)
SELECT *, revenue_at_close - revenue_reported AS late_event_effect, revenue_now - revenue_at_close AS later_change_effect FROM m
"""

ALLOCATED_PRODUCT_REVENUE_SQL = """
WITH l AS (SELECT i.order_id, i.product_id, any_value(o.total_amount) AS total,
                  CAST(coalesce(sum(i.item_total), 0) AS DECIMAL(38, 2)) AS lines_total
           FROM shop_order_items i JOIN shop_orders o ON o.order_id = i.order_id
           WHERE o.total_amount IS NOT NULL GROUP BY ALL),
w AS (SELECT *, CAST(greatest(lines_total, 0) * 100 AS HUGEINT) AS own, CAST(abs(total) * 100 AS HUGEINT) AS cents,
             sum(own) OVER (PARTITION BY order_id) AS owns FROM l),
v AS (SELECT *, CASE WHEN owns = 0 THEN 1 ELSE own END AS weight,
             CAST(CASE WHEN owns = 0 THEN count(*) OVER (PARTITION BY order_id) ELSE owns END AS HUGEINT) AS weights FROM w),
p AS (SELECT *, cents * weight // weights AS part, cents * weight % weights AS fraction FROM v),
r AS (SELECT *, cents - sum(part) OVER (PARTITION BY order_id) AS rest,
             row_number() OVER (PARTITION BY order_id ORDER BY fraction DESC, product_id) AS place FROM p)
SELECT order_id, product_id, lines_total,
       CAST(sign(total) * (part + CASE WHEN place <= rest THEN 1 ELSE 0 END) AS DECIMAL(18, 2)) / 100 AS allocated_amount
FROM r
"""
