"""Distribution statistics and z-scores of a numeric column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distribution(
    df: DataFrame,
    col: str,
    percentiles: Sequence[float] = (0.5, 0.95),
    names: Sequence[str] | None = None,
    prefix: str = "",
    exact: bool = True,
    accuracy: int = 10000,
) -> DataFrame:
    """Min, max, mean and percentiles of the non-NULL values, in one row.

    Exact percentiles interpolate linearly at position p * (n - 1); their
    aggregation buffer holds one counter per distinct value, so it suits
    bounded domains such as prices in cents. exact=False uses
    percentile_approx, whose buffer is bounded by accuracy and whose result
    is an observed value. No row is returned for an input without rows.
    """
    x = F.col(col).cast("double")
    names = list(names or [f"p{int(round(p * 100))}" for p in percentiles])
    if exact:
        pcts = F.percentile(x, list(percentiles))
    else:
        pcts = F.percentile_approx(x, list(percentiles), accuracy)
    stats = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min(x).alias(f"min{prefix}"),
        F.max(x).alias(f"max{prefix}"),
        F.avg(x).alias(f"avg{prefix}"),
        pcts.alias("_p"),
    )
    return stats.where(F.col("_rows") > 0).select(
        f"min{prefix}",
        f"max{prefix}",
        f"avg{prefix}",
        *[F.col("_p")[i].alias(n) for i, n in enumerate(names)],
    )


def moments(df: DataFrame, col: str) -> DataFrame:
    """One row with the exact mean and sample standard deviation of col."""
    x = F.col(col)
    return df.agg(
        F.avg(x.cast("double")).alias("_mean"),
        F.stddev_samp(x.cast("double")).alias("_sd"),
        F.avg(x).alias("_mean_exact"),
    )


def with_moments(df: DataFrame, stats_source: DataFrame, col: str) -> DataFrame:
    """Attach col's mean and sample deviation over stats_source to every row.

    The statistics are a one-row aggregate, so broadcasting them is bounded
    whatever the data size and the fact rows are not shuffled.
    """
    return df.crossJoin(F.broadcast(moments(stats_source, col)))


def zscore(col: str) -> Column:
    """(x - mean) / sample deviation after with_moments; NULL when the deviation is 0."""
    return F.try_divide(F.col(col).cast("double") - F.col("_mean"), F.col("_sd"))
