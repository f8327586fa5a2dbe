"""Rankings: per-group top lists and counts of smaller and greater values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked 1, 2, ... within each group by order (distinct ranks), rank <= n."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def range_splits(df: DataFrame, cols: Sequence[str], buckets: int = 256) -> dict[str, list[float]]:
    """Bucketizer splits for several columns at approximate row quantiles, in one pass.

    Each range between two cuts holds at most about 1/buckets of the rows, so
    it also holds at most that many distinct values; a value holding more rows
    becomes a range of its own. One sketch pass serves all columns.
    """
    probs = [i / buckets for i in range(1, buckets)]
    doubles = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    cuts = doubles.approxQuantile(list(cols), probs, 1.0 / (4 * buckets))
    return {c: [float("-inf"), *sorted({*q} or {0.0}), float("inf")] for c, q in zip(cols, cuts)}


def value_rank_counts(
    df: DataFrame, col: str, buckets: int = 256, splits: Sequence[float] | None = None
) -> DataFrame:
    """For each distinct value of col: rows with a strictly smaller and greater value.

    Rows are first counted per distinct value, so ties collapse map-side. The
    distinct values are then cut into at most `buckets` ranges at approximate
    quantiles, as QuantileDiscretizer does (one sketch pass when the function
    is called; the cut list is bounded by `buckets`). Running sums run inside
    each range in parallel, and a running sum over the per-range totals (one
    row per range) gives each range its offset. Equal values always share a
    range, so the counts are exact, and no task holds more than one range.
    Pass splits from range_splits to share one sketch pass between columns.
    """
    per_value = (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_x", F.col(col).cast("double"))
    )
    if splits is None:
        probs = [i / buckets for i in range(1, buckets)]
        cuts = per_value.approxQuantile("_x", probs, 1.0 / (4 * buckets))
        splits = [float("-inf"), *sorted({*cuts} or {0.0}), float("inf")]
    ranged = Bucketizer(splits=list(splits), inputCol="_x", outputCol="_b").transform(per_value)
    totals = ranged.groupBy("_b").agg(F.sum("_n").alias("_bn"))
    offsets = totals.select(
        "_b",
        F.coalesce(
            F.sum("_bn").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_before"),
        F.sum("_bn").over(Window.partitionBy()).alias("_all"),
    )
    inside = Window.partitionBy("_b").orderBy(F.col(col).asc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    within = ranged.withColumn("_prior", F.coalesce(F.sum("_n").over(inside), F.lit(0)))
    return within.join(F.broadcast(offsets), "_b").select(
        col,
        (F.col("_before") + F.col("_prior")).alias("n_smaller"),
        (F.col("_all") - F.col("_before") - F.col("_prior") - F.col("_n")).alias("n_greater"),
    )
