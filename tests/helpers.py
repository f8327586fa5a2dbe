"""Helpers to compare Spark results with DuckDB reference queries."""

import decimal
import os

import duckdb

TABLES = ["shop_users", "shop_products", "shop_orders", "shop_order_items", "order_status_changes"]


def data_dir() -> str:
    """The folder that holds the tables at all sizes."""
    return os.environ["TEST_DATA_DIR"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(folder, t)}.parquet'")
    return con


def norm(v, places=6):
    if isinstance(v, float):
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def rows_of(df):
    return sorted(repr(tuple(norm(x) for x in r)) for r in df.collect())


def duck_rows(con, sql):
    return sorted(repr(tuple(norm(x) for x in r)) for r in con.sql(sql).fetchall())


def spark_types(df):
    return [f.dataType.simpleString() for f in df.schema.fields]
