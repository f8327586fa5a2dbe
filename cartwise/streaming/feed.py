"""Streaming jobs over the order status change feed.

Redelivered events carry the change_id of an earlier event; the streams drop
them with a keyed deduplication whose state lives in the checkpoint, so a
copy is recognised across micro-batches and restarts. Late events (arriving
days after they happened) are never dropped: results are keyed by event time
and updated when such an event arrives.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from cartwise.operators.upsert import latest_per_key
from cartwise.sources.schemas import STATUS_CHANGES_SCHEMA
from cartwise.streaming.source import read_stream, run_until_caught_up

STATUS_UPDATE_SCHEMA = StructType(
    [
        StructField("order_id", LongType()),
        StructField("current_status", StringType()),
        StructField("last_changed_at", TimestampNTZType()),
        StructField("last_change_id", LongType()),
        StructField("first_changed_at", TimestampNTZType()),
        StructField("events", LongType()),
        StructField("batch_id", LongType()),
    ]
)


def order_status_updates(events: DataFrame) -> DataFrame:
    """Streaming per-order aggregate of the deduplicated feed (update mode)."""
    latest = F.max(F.struct("changed_at", "change_id", "new_status"))
    return (
        events.dropDuplicates(["change_id"])
        .groupBy("order_id")
        .agg(
            latest.alias("_latest"),
            F.min("changed_at").alias("first_changed_at"),
            F.count(F.lit(1)).alias("events"),
        )
        .select(
            "order_id",
            F.col("_latest.new_status").alias("current_status"),
            F.col("_latest.changed_at").alias("last_changed_at"),
            F.col("_latest.change_id").alias("last_change_id"),
            "first_changed_at",
            "events",
        )
    )


def run_order_status(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Process all available feed files into the order status table and stop.

    Each micro-batch appends the changed orders' new aggregates under
    ``table/updates/batch_id=<n>``; a replayed batch overwrites its own folder,
    so the table is exactly-once. The current status of an order is its row
    from the latest batch (merge on read).
    """
    updates = order_status_updates(
        read_stream(spark, source, STATUS_CHANGES_SCHEMA, max_files_per_trigger)
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/updates/batch_id={batch_id}")

    q = (
        updates.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(q)
    return q


def order_status_table(spark: SparkSession, table: str) -> DataFrame:
    """Current status per order: the newest update row of each order."""
    log = spark.read.schema(STATUS_UPDATE_SCHEMA).parquet(f"{table}/updates")
    latest = latest_per_key(
        log,
        "order_id",
        ["batch_id"],
        ["current_status", "last_changed_at", "first_changed_at", "events"],
    )
    return latest.select(
        "order_id", "current_status", "last_changed_at", "first_changed_at", "events"
    )


EVENT_LOG_SCHEMA = StructType(
    [
        StructField("change_id", LongType()),
        StructField("order_id", LongType()),
        StructField("new_status", StringType()),
        StructField("change_day", DateType()),
        StructField("batch_id", LongType()),
    ]
)

DAILY_COUNTS_SCHEMA = StructType(
    [
        StructField("new_status", StringType()),
        StructField("changes", LongType()),
        StructField("orders", LongType()),
        StructField("change_day", DateType()),
    ]
)


def daily_counts(events: DataFrame) -> DataFrame:
    """Distinct changes and orders per (event day, status) of an event log."""
    return events.groupBy("change_day", "new_status").agg(
        F.count_distinct("change_id").alias("changes"),
        F.count_distinct("order_id").alias("orders"),
    )


def run_daily_status_counts(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Process all available feed files into per-day status counts and stop.

    Each micro-batch appends its deduplicated events to an event log
    partitioned by event day, then recounts only the days it touched (the
    semi join on the partition column lets Spark prune the other days) and
    overwrites those day partitions of the counts table. A late event
    therefore updates its own day, and replaying a batch rewrites the same
    partitions.
    """
    events = read_stream(spark, source, STATUS_CHANGES_SCHEMA, max_files_per_trigger)
    deduped = events.dropDuplicates(["change_id"]).select(
        "change_id", "order_id", "new_status", F.to_date("changed_at").alias("change_day")
    )
    log_path, counts_path = f"{table}/events", f"{table}/counts"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            days = batch.select("change_day").distinct()
            if days.isEmpty():
                return
            (
                batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
                .repartition("change_day")
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("change_day", "batch_id")
                .parquet(log_path)
            )
            log = spark.read.schema(EVENT_LOG_SCHEMA).parquet(log_path)
            touched = log.join(F.broadcast(days), "change_day", "left_semi")
            (
                daily_counts(touched)
                .select("new_status", "changes", "orders", "change_day")
                .repartition("change_day")
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("change_day")
                .parquet(counts_path)
            )
        finally:
            batch.unpersist()

    q = (
        deduped.writeStream.outputMode("append")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(q)
    return q


def daily_status_counts_table(spark: SparkSession, table: str) -> DataFrame:
    """Current per-day status counts."""
    return spark.read.schema(DAILY_COUNTS_SCHEMA).parquet(f"{table}/counts").select(
        "change_day", "new_status", "changes", "orders"
    )


# DuckDB reference queries for the final tables once the whole feed has arrived.
STREAMING_ORDER_STATUS_SQL = """
SELECT order_id, arg_max(new_status, (changed_at, change_id)) AS current_status,
       max(changed_at) AS last_changed_at, min(changed_at) AS first_changed_at,
       count(DISTINCT change_id) AS events
FROM order_status_changes GROUP BY order_id
"""

STREAMING_DAILY_STATUS_COUNTS_SQL = """
SELECT CAST(changed_at AS DATE) AS change_day, new_status, count(DISTINCT change_id) AS changes,
       count(DISTINCT order_id) AS orders
FROM order_status_changes GROUP BY 1, 2
"""
