"""Fulfilment from the status change feed and basket sizes from the order lines.

The feed is reduced to one row per change id first (redeliveries are copies),
and every per-order step is keyed by order id, whose event history is a
handful of rows, so no step gathers a large group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.numeric import mean_r, ratio_r
from cartwise.functions.scopes import fulfilled

START = "(start)"


def status_transition_counts(changes: DataFrame, normalize: bool = True) -> DataFrame:
    """Consecutive status transitions per order, counted over the whole feed.

    Events of an order are ordered by changed_at, then change_id; the first
    event of an order is a transition from '(start)'. With normalize, statuses
    are compared without case and surrounding spaces, so 'SHIPPED' and
    'shipped' are one status.
    """
    s = F.lower(F.trim("new_status")) if normalize else F.col("new_status")
    events = changes.dropDuplicates(["change_id"]).select("order_id", "change_id", "changed_at", s.alias("status"))
    w = Window.partitionBy("order_id").orderBy("changed_at", "change_id")
    steps = events.select(
        "order_id",
        F.coalesce(F.lag("status").over(w), F.lit(START)).alias("from_status"),
        F.col("status").alias("to_status"),
    )
    return (
        steps.groupBy("from_status", "to_status")
        .agg(
            F.count(F.lit(1)).alias("transitions"),
            F.count_distinct("order_id").alias("orders"),
        )
        .orderBy(F.desc("transitions"), "from_status", "to_status")
    )


def order_fulfillment_times(changes: DataFrame) -> DataFrame:
    """Hours from processing to shipped and from shipped to completed, per month.

    Per order, each step is timed from the first event of that status
    (statuses compared without case or surrounding spaces). Orders are grouped
    by the calendar month of their first 'processing' event; an order counts
    in a step's measures only if it has both of that step's events, in order.
    """
    s = F.lower(F.trim("new_status"))
    per_order = changes.groupBy("order_id").agg(
        F.min(F.when(s == "processing", F.col("changed_at"))).alias("_p"),
        F.min(F.when(s == "shipped", F.col("changed_at"))).alias("_s"),
        F.min(F.when(s == "completed", F.col("changed_at"))).alias("_c"),
    )
    hours_us = 3600 * 1_000_000.0
    to_ship = F.timestamp_diff("MICROSECOND", F.col("_p"), F.col("_s")) / F.lit(hours_us)
    to_complete = F.timestamp_diff("MICROSECOND", F.col("_s"), F.col("_c")) / F.lit(hours_us)
    timed = per_order.where(F.col("_p").isNotNull()).select(
        F.year("_p").alias("year"),
        F.month("_p").alias("month"),
        F.when(to_ship >= 0, to_ship).alias("_ship_h"),
        F.when(to_complete >= 0, to_complete).alias("_complete_h"),
    )
    return (
        timed.groupBy("year", "month")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count("_ship_h").alias("shipped_orders"),
            F.avg("_ship_h").alias("avg_hours_to_ship"),
            F.max("_ship_h").alias("max_hours_to_ship"),
            F.count("_complete_h").alias("completed_orders"),
            F.avg("_complete_h").alias("avg_hours_to_complete"),
            F.max("_complete_h").alias("max_hours_to_complete"),
        )
        .orderBy("year", "month")
    )


def basket_size_monthly(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines, units and distinct products per fulfilled order, averaged per month.

    Lines are counted per order before the join, so both join sides hold one
    row per order id; orders without lines count as empty baskets in every average.
    """
    baskets = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum("quantity").alias("_units"),
        F.count_distinct("product_id").alias("_products"),
    )
    dated = orders.where(fulfilled() & F.col("order_date").isNotNull()).select(
        "order_id", F.year("order_date").alias("year"), F.month("order_date").alias("month")
    )
    j = dated.join(baskets, "order_id", "left").select(
        "year",
        "month",
        F.coalesce("_lines", F.lit(0)).alias("_lines"),
        F.coalesce("_units", F.lit(0)).alias("_units"),
        F.coalesce("_products", F.lit(0)).alias("_products"),
    )
    g = j.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("_lines").alias("lines"),
        F.sum("_units").alias("units"),
        F.sum("_products").alias("_products"),
    )
    return g.select(
        "year",
        "month",
        "orders",
        "lines",
        "units",
        ratio_r(F.col("lines"), F.col("orders")).alias("avg_lines_per_order"),
        ratio_r(F.col("units"), F.col("orders")).alias("avg_units_per_order"),
        ratio_r(F.col("_products"), F.col("orders")).alias("avg_products_per_order"),
    ).orderBy("year", "month")


def daily_order_backlog(changes: DataFrame) -> DataFrame:
    """Orders in each status at the end of every day with events.

    An order is counted only where it changes: it enters the status of its last event of a day and
    leaves the one before. Running sums over these steps give the standing of each day, so no row per
    order and day is made. A redelivered event is its order's latest as often as the first copy was, and
    changes nothing.
    """
    last = changes.groupBy("order_id", F.to_date("changed_at").alias("day")).agg(
        F.max(F.struct("changed_at", "change_id", "new_status"))["new_status"].alias("status")
    )
    before = F.lag("status").over(Window.partitionBy("order_id").orderBy("day"))
    steps = F.array(
        F.struct(F.col("status").alias("status"), F.lit(1).alias("step")),
        F.struct(F.col("_before").alias("status"), F.lit(-1).alias("step")),
    )
    moves = last.withColumn("_before", before).select("day", F.explode(steps).alias("s")).select("day", "s.*")
    per_day = moves.where(F.col("status").isNotNull()).groupBy("day", "status").agg(F.sum("step").alias("step"))
    own = Window.partitionBy("status").orderBy("day")
    standing = per_day.select(
        "status",
        "day",
        F.sum("step").over(own).alias("orders"),
        # Each standing lasts until the status moves again, the last one until the last day of all.
        F.coalesce(F.date_sub(F.lead("day").over(own), 1), F.max("day").over(Window.partitionBy(F.lit(0)))).alias("_until"),
    ).where(F.col("orders") > 0)
    days = per_day.select("day").distinct()
    return (
        standing.select(F.explode(F.sequence("day", "_until")).alias("day"), "status", "orders")
        .join(days, "day", "left_semi")
        .orderBy("day", "status")
    )


STATUS_TRANSITION_COUNTS_SQL = """
WITH e AS (SELECT DISTINCT ON (change_id) order_id, change_id, changed_at, lower(trim(new_status)) AS status
           FROM order_status_changes),
s AS (SELECT order_id, coalesce(lag(status) OVER (PARTITION BY order_id ORDER BY changed_at, change_id), '(start)')
             AS from_status, status AS to_status FROM e)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS orders
FROM s GROUP BY 1, 2
"""

ORDER_FULFILLMENT_TIMES_SQL = """
WITH p AS (
  SELECT order_id,
         min(changed_at) FILTER (WHERE lower(trim(new_status)) = 'processing') AS p,
         min(changed_at) FILTER (WHERE lower(trim(new_status)) = 'shipped') AS s,
         min(changed_at) FILTER (WHERE lower(trim(new_status)) = 'completed') AS c
  FROM order_status_changes GROUP BY order_id),
t AS (
  SELECT CAST(year(p) AS INTEGER) AS year, CAST(month(p) AS INTEGER) AS month,
         CASE WHEN s >= p THEN date_diff('microsecond', p, s) / 3600000000.0 END AS sh,
         CASE WHEN c >= s THEN date_diff('microsecond', s, c) / 3600000000.0 END AS ch
  FROM p WHERE p IS NOT NULL)
SELECT year, month, count(*) AS orders, count(sh) AS shipped_orders, avg(sh) AS avg_hours_to_ship,
       max(sh) AS max_hours_to_ship, count(ch) AS completed_orders, avg(ch) AS avg_hours_to_complete,
       max(ch) AS max_hours_to_complete
FROM t GROUP BY 1, 2
"""

BASKET_SIZE_MONTHLY_SQL = """
WITH b AS (SELECT order_id, count(*) AS lines, sum(quantity) AS units, count(DISTINCT product_id) AS products
           FROM shop_order_items GROUP BY order_id),
j AS (SELECT CAST(year(o.order_date) AS INTEGER) AS year, CAST(month(o.order_date) AS INTEGER) AS month,
             coalesce(b.lines, 0) AS lines, coalesce(b.units, 0) AS units, coalesce(b.products, 0) AS products
      FROM shop_orders o LEFT JOIN b ON b.order_id = o.order_id
      WHERE o.order_status IN ('completed', 'shipped') AND o.order_date IS NOT NULL)
SELECT year, month, count(*) AS orders, CAST(sum(lines) AS BIGINT) AS lines, CAST(sum(units) AS BIGINT) AS units,
       CAST((2 * sum(lines) * 100 + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS avg_lines_per_order,
       CAST(sign(sum(units)) * ((2 * abs(sum(units)) * 100 + count(*)) // (2 * count(*))) AS DOUBLE) / 100 AS avg_units_per_order,
       CAST((2 * sum(products) * 100 + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS avg_products_per_order
FROM j GROUP BY 1, 2
"""

DAILY_ORDER_BACKLOG_SQL = """
WITH d AS (SELECT DISTINCT CAST(changed_at AS DATE) AS day FROM order_status_changes),
s AS (SELECT d.day, e.order_id, arg_max(e.new_status, (e.changed_at, e.change_id)) AS status
      FROM d JOIN order_status_changes e ON CAST(e.changed_at AS DATE) <= d.day GROUP BY ALL)
SELECT day, status, count(*) AS orders FROM s GROUP BY ALL
"""
