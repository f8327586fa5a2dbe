"""Streaming jobs: results after several micro-batches and restarts equal the batch definitions."""

import datetime as dt
import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from cartwise import streaming
from cartwise.streaming import feed, orders, sessions

from cartwise.sources.schemas import STATUS_CHANGES_SCHEMA
from helpers import data_dir, duck, duck_rows, rows_of


def split_into_arrivals(src: str, parts: int, folder: str, extra=None):
    """Write a table as `parts` files in row (arrival) order, with increasing file times."""
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        chunk = table.slice(i * step, step)
        if extra is not None and i == parts - 1:
            import pyarrow as pa

            chunk = pa.concat_tables([chunk, extra])
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def arrive(paths, inbox, upto):
    for p in paths[:upto]:
        target = os.path.join(inbox, os.path.basename(p))
        if not os.path.exists(target):
            shutil.copy2(p, target)


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _feed_files(work, parts=6):
    staged = os.path.join(work, "staged")
    inbox = os.path.join(work, "inbox")
    os.makedirs(staged)
    os.makedirs(inbox)
    src = os.path.join(data_dir(), "sf0.01", "order_status_changes.parquet")
    return split_into_arrivals(src, parts, staged), inbox


def test_order_status_survives_restarts(spark, work):
    paths, inbox = _feed_files(work)
    table, cp = os.path.join(work, "status"), os.path.join(work, "cp")
    for upto in (2, 3, 6, 6):
        arrive(paths, inbox, upto)
        streaming.run_order_status(spark, inbox, table, cp, max_files_per_trigger=1)
    con = duck(os.path.join(data_dir(), "sf0.01"))
    got = streaming.order_status_table(spark, table)
    assert rows_of(got) == duck_rows(con, feed.STREAMING_ORDER_STATUS_SQL)


def test_daily_status_counts_survive_restarts(spark, work):
    paths, inbox = _feed_files(work, parts=4)
    table, cp = os.path.join(work, "daily"), os.path.join(work, "cp")
    for upto in (1, 3, 4, 4):
        arrive(paths, inbox, upto)
        streaming.run_daily_status_counts(spark, inbox, table, cp, max_files_per_trigger=1)
    con = duck(os.path.join(data_dir(), "sf0.01"))
    got = streaming.daily_status_counts_table(spark, table)
    assert rows_of(got) == duck_rows(con, feed.STREAMING_DAILY_STATUS_COUNTS_SQL)


def _order_files(work, parts=5):
    staged = os.path.join(work, "staged")
    inbox = os.path.join(work, "inbox")
    os.makedirs(staged)
    os.makedirs(inbox)
    src = os.path.join(data_dir(), "sf0.01", "shop_orders.parquet")
    again = pq.read_table(src).slice(0, 500)
    return split_into_arrivals(src, parts, staged, extra=again), inbox


def test_monthly_revenue_counts_redelivered_orders_once(spark, work):
    paths, inbox = _order_files(work)
    table, cp = os.path.join(work, "months"), os.path.join(work, "cp")
    for upto in (2, 5, 5):
        arrive(paths, inbox, upto)
        streaming.run_monthly_revenue(spark, inbox, table, cp, max_files_per_trigger=1)
    con = duck(os.path.join(data_dir(), "sf0.01"))
    got = streaming.monthly_revenue_table(spark, table)
    assert rows_of(got) == duck_rows(con, orders.STREAMING_MONTHLY_REVENUE_SQL)


def test_order_alerts_never_repeat(spark, work):
    paths, inbox = _order_files(work)
    table, cp = os.path.join(work, "alerts"), os.path.join(work, "cp")
    for upto in (1, 4, 5, 5):
        arrive(paths, inbox, upto)
        streaming.run_order_alerts(spark, inbox, table, cp, max_files_per_trigger=1)
    con = duck(os.path.join(data_dir(), "sf0.01"))
    got = streaming.order_alerts_table(spark, table)
    assert rows_of(got) == duck_rows(con, orders.STREAMING_ORDER_ALERTS_SQL)


@pytest.mark.parametrize("files", [1, 2, 7])
def test_order_sessions_are_the_same_in_any_batches(spark, work, files):
    paths, inbox = _feed_files(work, parts=7)
    table, cp = os.path.join(work, "sessions"), os.path.join(work, "cp")
    for upto in (3, 7, 7):
        arrive(paths, inbox, upto)
        streaming.run_order_sessions(spark, inbox, table, cp, max_files_per_trigger=files)
    con = duck(os.path.join(data_dir(), "sf0.01"))
    got = streaming.order_sessions_table(spark, table)
    assert got.columns == con.sql(sessions.STREAMING_ORDER_SESSIONS_SQL).columns
    assert rows_of(got) == duck_rows(con, sessions.STREAMING_ORDER_SESSIONS_SQL)
    # Only events of the last weeks are still held.
    held = spark.read.option("recursiveFileLookup", True).parquet(f"{table}/open").where("after_batch > 0 and order_id is not null")
    assert files == 7 or held.count() < 0.2 * con.sql("SELECT count(*) FROM order_status_changes").fetchall()[0][0]


def test_late_events_join_sessions_and_copies_of_closed_ones_are_dropped(spark, work):
    day = lambda d, h=0: dt.datetime(2024, 5, 1) + dt.timedelta(days=d, hours=h)
    batches = [
        [(1, 5, "processing", day(0), day(0)), (2, 5, "completed", day(2), day(2)), (3, 6, "processing", day(0), day(0)), (4, 6, "shipped", day(1), day(2))],
        # Fills the pause of order 5; the other event comes too late to count.
        [(5, 5, "shipped", day(1), day(13)), (6, 6, "lost", day(0, 5), day(14, 6))],
        [(7, 7, "processing", day(40), day(40))],
        [(3, 6, "processing", day(0), day(0)), (8, 7, "shipped", day(41, 1), day(41, 1))],
        [],
    ]
    inbox, table, cp = (os.path.join(work, d) for d in ("inbox", "table", "cp"))
    seen = []
    for k, rows in enumerate(batches):
        spark.createDataFrame(rows, STATUS_CHANGES_SCHEMA).coalesce(1).write.mode("append").parquet(inbox)
        streaming.run_order_sessions(spark, inbox, table, cp)
        seen.append(sorted(map(tuple, streaming.order_sessions_table(spark, table).collect())))
    first = (6, day(0), day(1), 2, "processing", "shipped")
    assert seen[0] == [(5, day(0), day(0), 1, "processing", "processing"), (5, day(2), day(2), 1, "completed", "completed"), first]
    joined = (5, day(0), day(2), 3, "processing", "completed")
    assert seen[1] == [joined, first]
    assert seen[2] == [joined, first, (7, day(40), day(40), 1, "processing", "processing")]
    assert seen[3] == seen[4] == [*seen[2], (7, day(41, 1), day(41, 1), 1, "shipped", "shipped")]
