"""Sessions of activity per order, from the status change feed read as a stream.

A session is a run of an order's events without a pause longer than the gap. Each micro-batch joins its
events to those of sessions that were still open. Once the feed has moved on so far that no
event it may still bring can touch a session, the session is written for good and its events are dropped. So what
the stream keeps is bounded by the allowed lateness, however long it runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from cartwise.sources.schemas import STATUS_CHANGES_SCHEMA
from cartwise.streaming.source import read_stream, run_until_caught_up

SESSIONS_SCHEMA = StructType(
    [
        StructField("order_id", LongType()),
        StructField("session_start", TimestampNTZType()),
        StructField("session_end", TimestampNTZType()),
        StructField("changes", LongType()),
        StructField("first_status", StringType()),
        StructField("last_status", StringType()),
    ]
)
OPEN_SCHEMA = StructType([*STATUS_CHANGES_SCHEMA.fields, StructField("after_batch", LongType())])

GAP_HOURS = 24
LATE_DAYS = 14


def _hours(n: int) -> Column:
    return F.make_dt_interval(hours=F.lit(n))


def with_sessions(events: DataFrame, gap_hours: int = GAP_HOURS) -> DataFrame:
    """Events without redelivered copies, with the number and the last time of their order's session.

    Copies are equal, so they stand next to each other among the events of their order and need no shuffle of their own.
    """
    by_time = Window.partitionBy("order_id").orderBy("changed_at", "change_id")
    once = events.withColumn("_copy_of", F.lag("change_id").over(by_time)).where(
        F.col("_copy_of").isNull() | (F.col("_copy_of") != F.col("change_id"))
    )
    before = F.lag("changed_at").over(by_time)
    pause = F.when(F.col("changed_at") > before + _hours(gap_hours), 1).otherwise(0)
    numbered = once.drop("_copy_of").withColumn("_pause", pause).withColumn("session", F.sum("_pause").over(by_time))
    last = F.max("changed_at").over(Window.partitionBy("order_id", "session"))
    return numbered.drop("_pause").withColumn("session_end", last)


def summed(events: DataFrame) -> DataFrame:
    """One row per session of with_sessions()."""
    place = F.struct("changed_at", "change_id")
    return events.groupBy("order_id", "session").agg(
        F.min("changed_at").alias("session_start"),
        F.max("changed_at").alias("session_end"),
        F.count(F.lit(1)).alias("changes"),
        F.min_by("new_status", place).alias("first_status"),
        F.max_by("new_status", place).alias("last_status"),
    ).drop("session")


def run_order_sessions(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    gap_hours: int = GAP_HOURS,
    late_days: int = LATE_DAYS,
) -> StreamingQuery:
    """Process all available feed files, in the order in which events were received, and stop.

    Events received more than late_days after they happened are left out. Batch n reads the open events that
    batch n - 1 left and writes its own beside them, in place of those of batch n - 2. A batch that is
    run again after a failure so finds what it found before.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        columns = STATUS_CHANGES_SCHEMA.fieldNames()
        timely = batch.where(F.col("received_at") <= F.col("changed_at") + _hours(24 * late_days)).select(columns)
        if batch_id:
            left = spark.read.schema(OPEN_SCHEMA).parquet(f"{table}/open/{(batch_id - 1) % 2}")
            # One row without an order holds the latest time of receipt so far.
            seen = left.where("order_id is null").select(F.col("received_at").alias("_seen"))
            # What lies before all open sessions can only be a copy of an event that was counted.
            timely = timely.crossJoin(F.broadcast(seen)).where(
                F.col("_seen").isNull() | (F.col("changed_at") >= F.col("_seen") - _hours(24 * late_days))
            ).select(columns)
            received = batch.select("received_at").unionByName(seen.withColumnRenamed("_seen", "received_at"))
            timely = timely.unionByName(left.where("order_id is not null").select(columns))
        else:
            received = batch.select("received_at")
        now = received.agg(F.max("received_at").alias("_now"))
        done = F.col("session_end") + _hours(gap_hours) < F.col("_now") - _hours(24 * late_days)
        events = with_sessions(timely, gap_hours).crossJoin(F.broadcast(now)).withColumn("_done", F.coalesce(done, F.lit(False)))
        summed(events.where("_done")).write.mode("overwrite").parquet(f"{table}/closed/batch_id={batch_id}")
        mark = now.select(*[F.lit(None).cast(f.dataType).alias(f.name) if f.name != "received_at" else F.col("_now").alias(f.name) for f in STATUS_CHANGES_SCHEMA])
        events.where("not _done").select(columns).unionByName(mark).withColumn(
            "after_batch", F.lit(batch_id).cast("bigint")
        ).write.mode("overwrite").parquet(f"{table}/open/{batch_id % 2}")

    q = (
        read_stream(spark, source, STATUS_CHANGES_SCHEMA, max_files_per_trigger)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(q)
    return q


def order_sessions_table(spark: SparkSession, table: str, gap_hours: int = GAP_HOURS) -> DataFrame:
    """All sessions so far: those that are closed, and those still open after the last batch."""
    closed = spark.read.schema(SESSIONS_SCHEMA).parquet(f"{table}/closed").select(SESSIONS_SCHEMA.fieldNames())
    left = spark.read.schema(OPEN_SCHEMA).option("recursiveFileLookup", True).parquet(f"{table}/open")
    last = left.agg(F.max("after_batch").alias("after_batch"))
    still = left.where("order_id is not null").join(F.broadcast(last), "after_batch").drop("after_batch")
    return closed.unionByName(summed(with_sessions(still, gap_hours)))


STREAMING_ORDER_SESSIONS_SQL = f"""
WITH e AS (SELECT DISTINCT order_id, change_id, changed_at, new_status FROM order_status_changes
           WHERE received_at <= changed_at + INTERVAL {LATE_DAYS} DAYS),
g AS (SELECT *, CASE WHEN changed_at > lag(changed_at) OVER w + INTERVAL {GAP_HOURS} HOURS THEN 1 ELSE 0 END AS pause
      FROM e WINDOW w AS (PARTITION BY order_id ORDER BY changed_at, change_id)),
s AS (SELECT *, sum(pause) OVER (PARTITION BY order_id ORDER BY changed_at, change_id) AS session FROM g)
SELECT order_id, min(changed_at) AS session_start, max(changed_at) AS session_end, count(*) AS changes,
       arg_min(new_status, (changed_at, change_id)) AS first_status,
       arg_max(new_status, (changed_at, change_id)) AS last_status
FROM s GROUP BY order_id, session
"""
