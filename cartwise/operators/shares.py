"""Shares of a total and top-n cuts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.numeric import pct_r


def with_share(
    df: DataFrame,
    measure: str,
    out: str,
    places: int = 2,
    total_of: DataFrame | None = None,
) -> DataFrame:
    """Add 100 * measure / total of measure, rounded half away from zero.

    The total is a one-row aggregate joined by broadcast, so the grouped rows
    are not moved to one partition as a global window would do. total_of
    takes the total from another frame, for shares computed before a cut.
    """
    base = df if total_of is None else total_of
    total = base.agg(F.sum(measure).alias("_share_total"))
    return (
        df.crossJoin(F.broadcast(total))
        .withColumn(out, pct_r(F.col(measure), F.col("_share_total"), places))
        .drop("_share_total")
    )


def with_share_of_few(df: DataFrame, measure: str, out: str, places: int = 2) -> DataFrame:
    """with_share() for a frame of few rows, such as one per status or band.

    The rows are totalled where they meet, so what they were counted from is read once.
    """
    total = F.sum(measure).over(Window.partitionBy(F.lit(0)))
    return df.withColumn(out, pct_r(F.col(measure), total, places))


def top_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first n rows in the given order, planned as one top-k operator."""
    return df.orderBy(*order).limit(n)


def key_order(*cols: str) -> list[Column]:
    """Ascending tie-breakers on group keys, NULLs first."""
    return [F.col(c).asc_nulls_first() for c in cols]
