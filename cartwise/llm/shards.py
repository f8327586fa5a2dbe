"""Shards of neighbouring rows, cut from a Hilbert curve through their metadata.

Each of several columns is cut into 2 ** bits ranges of about equally many rows. The ranges of
a row are a cell of a cube, and the place of that cell on the Hilbert curve is the row's
sort key: rows close on the curve are close in every column. The sorted rows are
cut into shards whose numbers of rows differ by one at most. A shard then
spans a small range of every column, and a filter on any of them skips most shards by
their minimum and maximum.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cartwise.llm.batches import checkpoint

BITS = 5
#: Rows sorted by one task.
ROWS = 200_000


def curve_index(cell: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the Hilbert curve of each row of coordinates, which are below 2 ** bits.

    From the highest bit down, the part of the cube that a row lies in is mirrored or turned
    so that the curve enters it as it entered the whole; the Gray code of the turned
    coordinates, read across the dimensions, is then the place.
    """
    x = cell.T.astype(np.int64).copy()
    for level in range(bits - 1, 0, -1):
        bit, low = 1 << level, (1 << level) - 1
        for k in range(len(x)):
            mirrored = (x[k] & bit) > 0
            swap = np.where(mirrored, 0, (x[0] ^ x[k]) & low)
            x[0] ^= np.where(mirrored, low, swap)
            x[k] ^= swap
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= turn
    place = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for row in x:
            place = place << 1 | (row >> level & 1)
    return place


def _cuts_of_strings(df: DataFrame, column: str, ranges: int) -> list[str]:
    """The strings at which each of the later ranges of equally many rows begins.

    Equal values are counted first, so a frequent one is a single row where values are sorted.
    """
    values = df.where(F.col(f"`{column}`").isNotNull()).groupBy(F.col(f"`{column}`").alias("value")).agg(F.count(F.lit(1)).alias("n"))
    values = checkpoint(values.repartitionByRange("value").withColumn("part", F.spark_partition_id()))
    sizes = dict(values.groupBy("part").agg(F.sum("n")).collect())
    total, before = sum(sizes.values()), 0
    starts = [0] * (max(sizes, default=0) + 1)
    for part in sorted(sizes):
        starts[part], before = before, before + sizes[part]
    upto = F.get(F.lit(starts), "part") + F.sum("n").over(Window.partitionBy("part").orderBy("value"))
    passed = values.withColumn("upto", upto).selectExpr("value", f"upto * {ranges} div {max(total, 1)} as last", f"(upto - n) * {ranges} div {max(total, 1)} as first")
    return [r["value"] for r in passed.where("last > first").orderBy("value").collect() for _ in range(r["first"], min(r["last"], ranges - 1))]


def curve_places(df: DataFrame, dimensions: list[str], bits: int = BITS) -> DataFrame:
    """df with `curve_place`, the place of its dimensions on the curve. Nulls lie before all values.

    Columns are strings, which count in full, or anything that can be cast to a number.
    """
    ranges = 1 << bits
    strings = {d for d in dimensions if isinstance(df.schema[d].dataType, StringType)}
    value = {d: F.col(f"`{d}`") if d in strings else F.col(f"`{d}`").cast("double") for d in dimensions}
    cuts = {d: _cuts_of_strings(df, d, ranges) for d in strings}
    if numbers := [d for d in dimensions if d not in strings]:
        shares = [k / ranges for k in range(1, ranges)]
        cuts |= zip(numbers, df.agg(*(F.percentile_approx(value[d], shares, 10_000).alias(str(k)) for k, d in enumerate(numbers))).first(), strict=True)

    def cell(d: str) -> Column:
        # A value that fills several ranges lies in the last, so that few values spread over the whole cube.
        passed = F.size(F.filter(F.lit(cuts[d]), lambda c: c <= value[d])) if cuts[d] else F.lit(0)
        return F.when(value[d].isNull(), 0).otherwise(passed)

    @F.pandas_udf("long")
    def place(*cells: pd.Series) -> pd.Series:
        return pd.Series(curve_index(np.array(cells).T, bits))

    return df.withColumn("curve_place", place(*map(cell, dimensions)))


#: Columns that are there only while rows are placed.
TIE, AT, RANK = "tie of the row", "place of the row", "rank of the row"


def cut(df: DataFrame, shards: int, order: list[str]) -> DataFrame:
    """df with `shard` (0 to shards - 1) and `slot` (from 0 on, without gaps), in the order of the named columns.

    Sizes of shards differ by one row at most. Rows equal in all of `order` lie in any order; they
    may be as many as they like, for ranges are cut between them too.
    """
    total = df.count()
    tied = df.withColumn(TIE, F.monotonically_increasing_id())
    parts = max(1, min(total, max(-(-total // ROWS), shards)))
    # The sorted rows are kept, so that both passes below see the same order.
    placed = checkpoint(tied.repartitionByRange(parts, *order, TIE).sortWithinPartitions(*order, TIE).drop(TIE).withColumn(AT, F.monotonically_increasing_id()))
    part = F.shiftright(AT, 33).cast("int")
    sizes = sorted(placed.groupBy(part.alias("part")).count().collect())
    starts = dict(zip((r["part"] for r in sizes), np.cumsum([0, *(r["count"] for r in sizes)]).tolist(), strict=False))
    start = F.lit([starts.get(k, 0) for k in range(max(starts, default=0) + 1)])
    rank = F.get(start, part) + F.col(AT).bitwiseAND(F.lit((1 << 33) - 1))
    out = placed.withColumn(RANK, rank.cast("long")).drop(AT)
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return out.withColumn("shard", F.expr(f"cast(`{RANK}` * {shards} div {max(total, 1)} as int)")).withColumn("slot", (F.col(RANK) - first).cast("long")).drop(RANK)
