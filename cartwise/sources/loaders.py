"""Loaders for the shop extracts.

A table is read with its declared schema after the stored schema has been
checked against it, so a renamed column or a changed type fails at load time
instead of producing wrong numbers later. Reads stay lazy: column pruning and
filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartwise.sources.schemas import SHOP_SCHEMAS


class SchemaMismatch(ValueError):
    """The stored table does not carry a declared column with its declared type."""


def check_schema(found: StructType, declared: StructType, table: str) -> None:
    """Fail unless every declared column is present with exactly its declared type."""
    stored = {f.name.lower(): f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        got = stored.get(field.name.lower())
        if got is None:
            problems.append(f"missing column {field.name}")
        elif got != field.dataType:
            problems.append(
                f"column {field.name} is {got.simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))


def table_path(base: str, table: str, fmt: str = "parquet") -> str:
    """Location of one extract below a base folder."""
    return os.path.join(base, f"{table}.{fmt}") if fmt != "catalog" else table


# Columns that ignore_case compares without case and trailing spaces; names and addresses stay as they are.
CASELESS_COLUMNS = {"city", "gender", "order_status", "new_status", "category", "brand"}


def read_table(
    spark: SparkSession, base: str, table: str, fmt: str = "parquet", ignore_case: bool = False
) -> DataFrame:
    """The declared columns of one extract, whose stored schema is checked at every read.

    fmt is "parquet" (one file or folder per table below base), "csv" (with a
    header row, which must name the declared columns in order) or "catalog" (a table
    registered in the session catalog, with base as an optional database name).

    With ignore_case, CASELESS_COLUMNS compare, group and join as in a case-insensitive
    database, so 'SHIPPED ' is shipped. Filters on them then no longer reach the Parquet scan.
    """
    declared = SHOP_SCHEMAS[table]
    if ignore_case:
        exact = read_table(spark, base, table, fmt)
        return exact.select(
            *[F.collate(c, "UTF8_LCASE_RTRIM").alias(c) if c in CASELESS_COLUMNS else c for c in exact.columns]
        )
    if fmt == "csv":
        return (
            spark.read.schema(declared)
            .option("header", True)
            .option("enforceSchema", False)
            .option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(table_path(base, table, "csv"))
        )
    if fmt == "parquet":
        stored = spark.read.parquet(table_path(base, table))
    elif fmt == "catalog":
        stored = spark.table(f"{base}.{table}" if base else table)
    else:
        raise ValueError(f"unknown format {fmt}")
    check_schema(stored.schema, declared, table)
    return stored.select([f.name for f in declared.fields])


class ShopTables:
    """The five shop extracts below one folder, each read on first use."""

    def __init__(self, spark: SparkSession, base: str, fmt: str = "parquet", ignore_case: bool = False):
        self.spark = spark
        self.base = base
        self.fmt = fmt
        self.ignore_case = ignore_case
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base, name, self.fmt, self.ignore_case)
        return self._cache[name]

    @property
    def users(self) -> DataFrame:
        return self.table("shop_users")

    @property
    def products(self) -> DataFrame:
        return self.table("shop_products")

    @property
    def orders(self) -> DataFrame:
        return self.table("shop_orders")

    @property
    def items(self) -> DataFrame:
        return self.table("shop_order_items")

    @property
    def changes(self) -> DataFrame:
        return self.table("order_status_changes")


def load_shop_tables(
    spark: SparkSession, base: str, fmt: str = "parquet", ignore_case: bool = False
) -> ShopTables:
    """Tables found below base; each is read and checked when first used. See read_table() for the options."""
    return ShopTables(spark, base, fmt, ignore_case)
