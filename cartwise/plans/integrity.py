"""Cross-table checks: reference integrity, order/line reconciliation, column profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.numeric import exact_sum
from cartwise.operators.profile import column_profile
from cartwise.plans import _sql
from cartwise.sources.schemas import SHOP_SCHEMAS


def order_line_reconciliation(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Each order's stored total against the exact sum of its order lines.

    Lines are summed per order before a full outer join, so both sides carry
    one row per order id.
    """
    lines = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        exact_sum("item_total").alias("lines_total"),
    )
    stored = orders.select("order_id", "total_amount", F.lit(True).alias("_has_order"))
    j = stored.join(lines, "order_id", "full_outer")
    diff = (F.col("lines_total") - F.col("total_amount")).cast("decimal(38,2)")
    return j.select(
        "order_id",
        "total_amount",
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
        "lines_total",
        diff.alias("difference"),
        F.when(F.col("_has_order").isNull(), "no_order")
        .when(F.col("line_count").isNull(), "no_lines")
        .when(diff == 0, "match")
        .otherwise("mismatch")
        .alias("status"),
    )


# Foreign keys between the shop tables: (child table, column, parent table, column).
REFERENCES = [
    ("shop_orders", "user_id", "shop_users", "user_id"),
    ("shop_order_items", "order_id", "shop_orders", "order_id"),
    ("shop_order_items", "product_id", "shop_products", "product_id"),
    ("order_status_changes", "order_id", "shop_orders", "order_id"),
]


def dangling_references(
    child: DataFrame, child_col: str, parent: DataFrame, parent_col: str, child_name: str, parent_name: str
) -> DataFrame:
    """One row counting child rows whose reference has no parent row.

    Child values are counted per distinct value first, so a value repeated on
    a large share of the rows (a hot product) is one row in the anti join.
    """
    per_value = child.groupBy(F.col(child_col).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    parents = parent.select(F.col(parent_col).alias("_v")).where(F.col("_v").isNotNull())
    dangling = per_value.where(F.col("_v").isNotNull()).join(parents, "_v", "left_anti")
    totals = per_value.agg(
        F.coalesce(F.sum(F.when(F.col("_v").isNotNull(), F.col("_n"))), F.lit(0)).alias("rows_checked"),
        F.coalesce(F.sum(F.when(F.col("_v").isNull(), F.col("_n"))), F.lit(0)).alias("null_refs"),
    )
    bad = dangling.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("dangling_rows"),
        F.count(F.lit(1)).alias("dangling_keys"),
    )
    return totals.crossJoin(bad).select(
        F.lit(f"{child_name}.{child_col}").alias("child"),
        F.lit(f"{parent_name}.{parent_col}").alias("parent"),
        F.col("rows_checked").cast("bigint"),
        F.col("null_refs").cast("bigint"),
        F.col("dangling_rows").cast("bigint"),
        F.col("dangling_keys").cast("bigint"),
    )


def referential_integrity_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Dangling references of orders, order lines and status events; tables by name."""
    parts = [
        dangling_references(tables[c], cc, tables[p], pc, c, p) for c, cc, p, pc in REFERENCES
    ]
    return reduce(DataFrame.unionByName, parts)


def data_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Missing, distinct and repeated values of every column of every table given."""
    return reduce(
        DataFrame.unionByName, [column_profile(df, name) for name, df in tables.items()]
    )


def feed_lateness_report(changes: DataFrame, late_hours: int = 24) -> DataFrame:
    """Per arrival day: feed rows, redeliveries, late first arrivals and the worst delay.

    The first arrival of a change id is its row with the least received_at;
    every other row of that id is a redelivery on its own arrival day. Rows
    are counted per day and first arrivals per change id, so no step gathers
    a day's rows in one task.
    """
    day = F.to_date("received_at")
    per_day = changes.groupBy(day.alias("arrival_day")).agg(F.count(F.lit(1)).alias("rows"))
    first = changes.groupBy("change_id").agg(
        F.min(F.struct("received_at", "changed_at")).alias("_f")
    )
    delay_us = F.timestamp_diff("MICROSECOND", F.col("_f.changed_at"), F.col("_f.received_at"))
    firsts = first.groupBy(F.to_date("_f.received_at").alias("arrival_day")).agg(
        F.count(F.lit(1)).alias("_firsts"),
        F.count_if(delay_us > F.lit(late_hours * 3600 * 1_000_000)).alias("late_events"),
        F.max(delay_us / F.lit(3600 * 1_000_000.0)).alias("max_delay_hours"),
    )
    return (
        per_day.join(firsts, "arrival_day", "left")
        .select(
            "arrival_day",
            "rows",
            (F.col("rows") - F.coalesce("_firsts", F.lit(0))).alias("redelivered"),
            F.coalesce("late_events", F.lit(0)).cast("bigint").alias("late_events"),
            "max_delay_hours",
        )
        .orderBy("arrival_day")
    )


FEED_LATENESS_REPORT_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY change_id ORDER BY received_at) AS rn
           FROM order_status_changes),
d AS (SELECT CAST(received_at AS DATE) AS arrival_day, rn,
             date_diff('microsecond', changed_at, received_at) AS us FROM r)
SELECT arrival_day, count(*) AS rows, count(*) FILTER (WHERE rn > 1) AS redelivered,
       count(*) FILTER (WHERE rn = 1 AND us > 86400000000) AS late_events,
       max(us / 3600000000.0) FILTER (WHERE rn = 1) AS max_delay_hours
FROM d GROUP BY arrival_day
"""

ORDER_LINE_RECONCILIATION_SQL = """
WITH l AS (SELECT order_id, count(*) AS line_count, CAST(sum(item_total) AS DECIMAL(38,2)) AS lines_total
           FROM shop_order_items GROUP BY order_id),
j AS (SELECT coalesce(o.order_id, l.order_id) AS order_id, o.total_amount, o.order_id IS NOT NULL AS has_order,
             l.line_count, l.lines_total
      FROM shop_orders o FULL OUTER JOIN l ON l.order_id = o.order_id)
SELECT order_id, total_amount, coalesce(line_count, 0) AS line_count, lines_total,
       CAST(lines_total - total_amount AS DECIMAL(38,2)) AS difference,
       CASE WHEN NOT has_order THEN 'no_order' WHEN line_count IS NULL THEN 'no_lines'
            WHEN lines_total - total_amount = 0 THEN 'match' ELSE 'mismatch' END AS status
FROM j
"""

_REF = """
SELECT '{c}.{cc}' AS child, '{p}.{pc}' AS parent,
       count({cc}) AS rows_checked, count(*) - count({cc}) AS null_refs,
       count(*) FILTER (WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL))
         AS dangling_rows,
       count(DISTINCT {cc}) FILTER (WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL))
         AS dangling_keys
FROM {c}
"""

REFERENTIAL_INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join(
    _REF.format(c=c, cc=cc, p=p, pc=pc) for c, cc, p, pc in REFERENCES
)


def _profile_sql(table: str, col: str) -> str:
    return f"""
SELECT '{table}' AS table_name, '{col}' AS column_name, count(*) AS total_records,
       count(*) - count({col}) AS missing,
       {_sql.pct(f'count(*) - count({col})', 'count(*)')} AS pct_missing,
       count(DISTINCT {col}) AS distinct_values,
       (SELECT count(*) FROM (SELECT {col} FROM {table} WHERE {col} IS NOT NULL
                              GROUP BY {col} HAVING count(*) > 1)) AS repeated_values
FROM {table}"""


DATA_QUALITY_REPORT_SQL = "\nUNION ALL".join(
    _profile_sql(t, f.name) for t, s in SHOP_SCHEMAS.items() for f in s.fields
)
