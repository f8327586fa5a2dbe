"""Latest-row-per-key merges, used to apply change feeds to a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, key: str, order: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """The values of the row with the greatest order tuple for each key.

    Computed as a max over a struct, which is associative: it aggregates
    map-side, tolerates repeated rows and gives the same answer however often
    an input row is delivered.
    """
    packed = F.struct(*[F.col(c) for c in order], *[F.col(v) for v in values])
    latest = df.groupBy(key).agg(F.max(packed).alias("_latest"))
    return latest.select(key, *[F.col("_latest")[c].alias(c) for c in (*order, *values)])
