"""Table profiles: overviews, NULL counts, duplicate groups, column statistics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.functions.numeric import pct_r


def table_overview(
    df: DataFrame,
    row_count: str | None = None,
    distinct: Mapping[str, str] | None = None,
    ranges: Mapping[str, tuple[str, str]] | None = None,
) -> DataFrame:
    """One row: row count, exact distinct counts and min/max of chosen columns.

    distinct maps an output name to a column; ranges maps a column to the
    output names of its least and greatest value. All measures come from one
    global aggregate, so the table is scanned once.
    """
    aggs: list[Column] = []
    if row_count:
        aggs.append(F.count(F.lit(1)).alias(row_count))
    for out, col in (distinct or {}).items():
        aggs.append(F.count_distinct(F.col(col)).alias(out))
    for col, (lo, hi) in (ranges or {}).items():
        aggs += [F.min(col).alias(lo), F.max(col).alias(hi)]
    return df.agg(*aggs)


def null_profile(
    df: DataFrame,
    cols: Sequence[str],
    total: str = "total_records",
    count_prefix: str = "missing_",
    pct_prefix: str = "pct_missing_",
    pct_order: Sequence[str] | None = None,
) -> DataFrame:
    """NULL count and rounded percentage per column, in one wide row.

    An empty or blank string is a value, not a missing one. pct_order sets the
    order of the percentage columns (defaults to cols).
    """
    counts = df.agg(
        F.count(F.lit(1)).alias(total),
        *[F.count_if(F.col(c).isNull()).alias(count_prefix + c) for c in cols],
    )
    return counts.select(
        total,
        *[count_prefix + c for c in cols],
        *[
            pct_r(F.col(count_prefix + c), F.col(total)).alias(pct_prefix + c)
            for c in (pct_order or cols)
        ],
    )


def duplicate_groups(
    df: DataFrame,
    keys: Sequence[str],
    count_col: str = "occurrences",
    drop_null_keys: bool = False,
) -> DataFrame:
    """Key values carried by more than one row, with their number of rows.

    NULLs group together unless drop_null_keys is set, which drops rows with a
    NULL in any key first.
    """
    if drop_null_keys:
        for k in keys:
            df = df.where(F.col(k).isNotNull())
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_col))
        .where(F.col(count_col) > 1)
    )


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: rows, NULLs, their share, distinct and repeated values.

    Values are compared exactly through their string form, which is one-to-one
    for the string, integer, decimal, date and timestamp columns of the shop
    tables. The table is unpivoted to (column, value) and aggregated once, so
    map-side partial aggregation collapses repeated values before the shuffle
    instead of running one distinct count per column.
    """
    cols = df.columns
    total = df.agg(F.count(F.lit(1)).alias("total_records"))
    long = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                    for c in cols
                ]
            )
        ).alias("cv")
    ).select("cv.column_name", "cv.value")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    per_column = per_value.groupBy("column_name").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("missing"),
        F.count_if(F.col("value").isNotNull()).alias("distinct_values"),
        F.count_if(F.col("value").isNotNull() & (F.col("n") > 1)).alias("repeated_values"),
    )
    names = df.sparkSession.createDataFrame(
        [(i, c) for i, c in enumerate(cols)], "column_pos int, column_name string"
    )
    return (
        names.join(per_column, "column_name", "left")
        .crossJoin(F.broadcast(total))
        .select(
            F.lit(table_name).alias("table_name"),
            "column_name",
            "total_records",
            F.coalesce("missing", F.lit(0)).cast("bigint").alias("missing"),
            pct_r(F.coalesce("missing", F.lit(0)), F.col("total_records")).alias("pct_missing"),
            F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
            F.coalesce("repeated_values", F.lit(0)).cast("bigint").alias("repeated_values"),
            "column_pos",
        )
        .orderBy("column_pos")
        .drop("column_pos")
    )
