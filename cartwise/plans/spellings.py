"""One spelling for values that differ only in case or trailing spaces.

A database with a case-insensitive collation takes such values as equal. Here they are compared
exactly, so the tables are corrected once instead: each value gets the spelling that most rows use.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwise.operators.skew import frequent_keys, spread_join

# Columns whose values are compared without case and trailing spaces.
TEXT_COLUMNS = {
    "shop_users": ["email", "city", "gender"],
    "shop_orders": ["order_status"],
    "shop_products": ["product_name", "category", "brand"],
    "order_status_changes": ["new_status"],
}


def changed_spellings(df: DataFrame, cols: list[str]) -> DataFrame:
    """column_name, value, standard_value and rows_changed for each value that is not the standard one.

    The standard value is the variant on most rows, of equally frequent ones the first in code point order.
    All columns are counted in one pass; only distinct values are compared with each other.
    """
    cells = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])).alias("c"))
    counts = cells.select("c.*").where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("rows_changed")
    )
    variants = Window.partitionBy("column_name", F.lower(F.rtrim("value"))).orderBy(F.desc("rows_changed"), F.asc("value"))
    standard = counts.withColumn("standard_value", F.first("value").over(variants))
    return standard.where(F.col("value") != F.col("standard_value")).select(
        "column_name", "value", "standard_value", "rows_changed"
    )


def with_standard_values(df: DataFrame, cols: list[str], changed: DataFrame) -> DataFrame:
    """df with every value that changed_spellings() lists replaced; all else, rows and NULLs included, stays."""
    frequent = frequent_keys(df, *cols)
    out = df
    for c in cols:
        own = changed.where(F.col("column_name") == c).select(F.col("value").alias(c), F.col("standard_value").alias("_standard"))
        out = spread_join(out, own, c, frequent).withColumn(c, F.coalesce("_standard", c)).drop("_standard")
    return out.select(df.columns)


def write_standard_tables(spark: SparkSession, tables: Mapping[str, DataFrame], target: str) -> DataFrame:
    """Write each table of TEXT_COLUMNS with standard values to target, and return what was changed.

    The list of changes is written first; the tables are corrected by what it says.
    """
    parts = [changed_spellings(tables[name], cols).select(F.lit(name).alias("table_name"), "*") for name, cols in TEXT_COLUMNS.items()]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    found.write.mode("overwrite").parquet(f"{target}/changes")
    changed = spark.read.parquet(f"{target}/changes")
    for name, cols in TEXT_COLUMNS.items():
        own = changed.where(F.col("table_name") == name)
        with_standard_values(tables[name], cols, own).write.mode("overwrite").parquet(f"{target}/{name}.parquet")
    return changed


STANDARDIZE_TEXT_VALUES_SQL = "\nUNION ALL\n".join(
    f"""SELECT * FROM (
  SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value,
         first_value({c}) OVER (PARTITION BY lower(rtrim({c}, ' ')) ORDER BY count(*) DESC, {c}) AS standard_value,
         count(*) AS rows_changed
  FROM {t} WHERE {c} IS NOT NULL GROUP BY {c}) WHERE value <> standard_value"""
    for t, cols in TEXT_COLUMNS.items()
    for c in cols
)
