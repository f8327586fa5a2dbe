"""Streaming jobs over the order table: monthly revenue and order alerts.

A re-delivered order id counts once: the streams deduplicate on order_id with
state kept in the checkpoint.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from cartwise.functions.scopes import fulfilled
from cartwise.sources.schemas import ORDERS_SCHEMA
from cartwise.streaming.source import read_stream, run_until_caught_up

MONTHLY_SCHEMA = StructType(
    [
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
        StructField("order_count", LongType()),
        StructField("revenue", DecimalType(38, 2)),
    ]
)


def monthly_revenue_updates(orders: DataFrame) -> DataFrame:
    """Streaming fulfilled order count and exact revenue per calendar month."""
    return (
        orders.dropDuplicates(["order_id"])
        .where(fulfilled() & F.col("order_date").isNotNull())
        .groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"))
        .agg(
            F.count("order_id").alias("order_count"),
            F.sum("total_amount").cast("decimal(38,2)").alias("revenue"),
        )
    )


def run_monthly_revenue(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Process all available order files into the month table and stop.

    The month table has one row per calendar month, so each micro-batch
    rewrites it whole from the streaming state (complete mode); a replayed
    batch writes the same table.
    """
    updates = monthly_revenue_updates(
        read_stream(spark, source, ORDERS_SCHEMA, max_files_per_trigger)
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(f"{table}/months")

    q = (
        updates.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(q)
    return q


def monthly_revenue_table(spark: SparkSession, table: str) -> DataFrame:
    """Current fulfilled order count and revenue per month."""
    return spark.read.schema(MONTHLY_SCHEMA).parquet(f"{table}/months")


def order_alerts(orders: DataFrame, threshold: Decimal = Decimal("5000.00")) -> DataFrame:
    """Streaming alerts for negative amounts and amounts above the threshold."""
    x = F.col("total_amount")
    reason = F.when(x < 0, "negative").when(x > F.lit(threshold), "above_threshold")
    return (
        orders.where(reason.isNotNull())
        .dropDuplicates(["order_id"])
        .select("order_id", "user_id", "order_date", "total_amount", reason.alias("reason"))
    )


def run_order_alerts(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    threshold: Decimal = Decimal("5000.00"),
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append alerts for all available order files to the alert table and stop.

    The Parquet file sink commits each batch in its own log, so a restart
    neither loses nor repeats alerts; deduplication state keeps a re-delivered
    order from alerting twice.
    """
    alerts = order_alerts(read_stream(spark, source, ORDERS_SCHEMA, max_files_per_trigger), threshold)
    q = (
        alerts.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{table}/alerts")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(q)
    return q


ALERT_SCHEMA = StructType(
    [
        *[f for f in ORDERS_SCHEMA.fields if f.name != "order_status"],
        StructField("reason", StringType()),
    ]
)


def order_alerts_table(spark: SparkSession, table: str) -> DataFrame:
    """All alerts committed so far."""
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{table}/alerts").select(
        "order_id", "user_id", "order_date", "total_amount", "reason"
    )


# DuckDB reference queries for the final tables once the whole order table has arrived.
STREAMING_MONTHLY_REVENUE_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       count(order_id) AS order_count, CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue
FROM shop_orders
WHERE order_status IN ('completed', 'shipped') AND order_date IS NOT NULL
GROUP BY 1, 2
"""

STREAMING_ORDER_ALERTS_SQL = """
SELECT order_id, user_id, order_date, total_amount,
       CASE WHEN total_amount < 0 THEN 'negative' ELSE 'above_threshold' END AS reason
FROM shop_orders WHERE total_amount < 0 OR total_amount > 5000.00
"""
