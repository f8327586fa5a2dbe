"""Joins in which a few frequent keys hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key is frequent if it holds more than this share of the rows; so there are 50 at most.
FREQUENT_SHARE = 0.02
# Tasks over which the rows of each frequent key are dealt.
PARTS = 32


def frequent_keys(df: DataFrame, *cols: str) -> DataFrame:
    """One row with the frequent values of each column, as arrays named like the columns.

    A sketch finds them in one pass; it can name a value just below the share, which costs a
    few rows more in spread_join() and changes no result.
    """
    top = [F.expr(f"approx_top_k(`{c}`, {int(1 / FREQUENT_SHARE)})").alias(c) for c in cols]
    counted = df.agg(F.count(F.lit(1)).alias("_rows"), *top)
    often = lambda e: e["count"] > F.col("_rows") * FREQUENT_SHARE
    return counted.select(*[F.transform(F.filter(c, often), lambda e: e["item"]).alias(c) for c in cols])


def _is_frequent(key: str) -> Column:
    return F.coalesce(F.array_contains("_frequent", F.col(key)), F.lit(False))


def spread_join(
    facts: DataFrame, dim: DataFrame, key: str, frequent: DataFrame, how: str = "left", distinct: bool = False
) -> DataFrame:
    """facts joined with dim on key, with the rows of frequent keys dealt over many tasks.

    frequent comes from frequent_keys() over facts or the table behind it. Rows of dim with a frequent
    key are repeated for each part, and a fact looks for its own part alone, so the
    result is that of a plain join. Facts without a key match nothing and are dealt out too. how is any
    join that keeps no row of dim by itself: inner, left, left_semi or left_anti. With distinct, equal facts are
    one; they meet in the shuffle of the join, which saves one of their own.
    """
    hot = F.broadcast(frequent.select(F.col(key).alias("_frequent")))
    own = F.pmod(F.xxhash64(*[F.col(c) for c in facts.columns]), F.lit(PARTS)).cast("int")
    dealt = facts.crossJoin(hot).withColumn(
        "_part", F.when(F.col(key).isNull() | _is_frequent(key), own).otherwise(0)
    )
    dealt = dealt.drop("_frequent")
    if distinct:
        dealt = dealt.repartition(key, "_part").distinct()
    every = F.when(_is_frequent(key), F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(F.array(F.lit(0)))
    repeated = dim.crossJoin(hot).withColumn("_part", F.explode(every)).drop("_frequent")
    return dealt.join(repeated, [key, "_part"], how).drop("_part")
