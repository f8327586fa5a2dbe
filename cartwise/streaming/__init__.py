"""Structured Streaming jobs over the order table and the status change feed.

Each job reads its source as a file stream, keeps exactly-once progress in a
checkpoint and writes its result table so that replaying a micro-batch after a
failure rewrites the same files. Reader functions return the current result
as a batch DataFrame.
"""

from cartwise.streaming.feed import (
    daily_status_counts_table,
    order_status_table,
    run_daily_status_counts,
    run_order_status,
)
from cartwise.streaming.orders import (
    monthly_revenue_table,
    order_alerts_table,
    run_monthly_revenue,
    run_order_alerts,
)
from cartwise.streaming.sessions import order_sessions_table, run_order_sessions
from cartwise.streaming.source import read_stream

__all__ = [
    "daily_status_counts_table",
    "order_status_table",
    "run_daily_status_counts",
    "run_order_status",
    "monthly_revenue_table",
    "order_alerts_table",
    "order_sessions_table",
    "run_monthly_revenue",
    "run_order_alerts",
    "run_order_sessions",
    "read_stream",
]
