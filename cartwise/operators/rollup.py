"""Per-entity rollups, grouped metrics, period growth and event gaps."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.numeric import exact_sum, mean_r


def entity_rollup(
    entities: DataFrame,
    facts: DataFrame,
    key: str,
    aggs: Mapping[str, Column],
    counts: Sequence[str] = (),
) -> DataFrame:
    """Attach per-key aggregates of facts to every entity row.

    Facts are aggregated by key before the join, so a key holding a large
    share of the facts (a guest checkout account, say) is combined map-side
    and the join sees one row per key. Entities without facts keep NULL
    aggregates, except the names in counts, which become 0. The key must be
    unique in entities for this to equal a join followed by a grouping.
    """
    per_key = facts.groupBy(key).agg(*[c.alias(n) for n, c in aggs.items()])
    joined = entities.join(per_key, key, "left")
    for c in counts:
        joined = joined.withColumn(c, F.coalesce(F.col(c), F.lit(0)))
    return joined


def group_metrics(
    df: DataFrame, by: Sequence[Column | str], amount: str, distinct_key: str | None = None
) -> DataFrame:
    """Rows, exact total and rounded mean of an amount for each group; without by, of the whole table in one row.

    total and mean leave NULL amounts out and are NULL when there is no other. With distinct_key, keys counts
    its distinct non-NULL values.
    """
    keys = [F.count_distinct(distinct_key).alias("keys")] if distinct_key else []
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"), *keys, exact_sum(amount).alias("total"), mean_r(amount).alias("mean")
    )


def month_parts(ts: str) -> list[Column]:
    """Calendar year and month of a timestamp column."""
    return [F.year(ts).alias("year"), F.month(ts).alias("month")]


def period_growth(
    monthly: DataFrame,
    value: str,
    previous: str = "previous_value",
    year: str = "year",
    month: str = "month",
) -> DataFrame:
    """Attach the value of the same month in the latest earlier year present.

    The window is partitioned by month of year, so it holds at most one row
    per year and never gathers the table in one task.
    """
    w = Window.partitionBy(month).orderBy(year)
    return monthly.withColumn(previous, F.lag(value).over(w))


def day_gaps(df: DataFrame, key: str, ts: str) -> DataFrame:
    """Gaps in calendar days between consecutive events of the same key.

    Returns one row per (key, day) with the events of that day (n) and the gap
    from the key's previous event day (NULL on its first day). Only the first
    event of a day has that gap; the other n - 1 events of the day follow an
    event of the same date and have a gap of 0. Events with a NULL time come
    first and have no gap; they are returned with a NULL day.

    Counting per (key, day) before the window bounds the window's partitions
    by the number of distinct days of a key, so one very active key does not
    put its whole event history in a single sorted task.
    """
    per_day = df.groupBy(key, F.to_date(ts).alias("day")).agg(
        F.count(F.lit(1)).alias("n")
    )
    dated = per_day.where(F.col("day").isNotNull())
    w = Window.partitionBy(key).orderBy("day")
    gaps = dated.withColumn("gap", F.datediff("day", F.lag("day").over(w)))
    undated = per_day.where(F.col("day").isNull()).withColumn(
        "gap", F.lit(None).cast("int")
    )
    return gaps.unionByName(undated)
