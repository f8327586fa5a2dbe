"""Loaders reject wrong schemas; writing jobs are repeatable and keep their laws."""

import os

import pytest

from cartwise import jobs
from cartwise.sources import SchemaMismatch, check_schema, read_table
from cartwise.sources.locations import source_key
from cartwise.sources.schemas import ORDERS_SCHEMA
from helpers import data_dir


def test_schema_check_names_the_problem(spark):
    bad = ORDERS_SCHEMA.fromJson(ORDERS_SCHEMA.jsonValue())
    bad.fields[4].dataType = __import__("pyspark.sql.types", fromlist=["DoubleType"]).DoubleType()
    with pytest.raises(SchemaMismatch, match="total_amount"):
        check_schema(bad, ORDERS_SCHEMA, "shop_orders")


def test_missing_column_fails_the_load(spark, scratch):
    path = os.path.join(scratch, "broken")
    spark.read.parquet(os.path.join(data_dir(), "sf0.001", "shop_orders.parquet")).drop(
        "total_amount"
    ).write.mode("overwrite").parquet(os.path.join(path, "shop_orders.parquet"))
    with pytest.raises(SchemaMismatch, match="missing column total_amount"):
        read_table(spark, path, "shop_orders")


def test_csv_loader_round_trip(spark, scratch):
    path = os.path.join(scratch, "csv")
    src = read_table(spark, os.path.join(data_dir(), "sf0.001"), "shop_orders")
    (
        src.write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(os.path.join(path, "shop_orders.csv"))
    )
    back = read_table(spark, path, "shop_orders", fmt="csv")
    assert back.schema == src.schema
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, src.collect()), key=repr)


def test_ingest_is_repeatable_and_counts_add_up(spark):
    folder = os.path.join(data_dir(), "odd")
    first = {r.table_name: tuple(r) for r in jobs.ingest_raw_tables(spark, folder).collect()}
    again = {r.table_name: tuple(r) for r in jobs.ingest_raw_tables(spark, folder).collect()}
    assert first == again
    for name, read, dropped, quarantined, written in first.values():
        assert written == read - dropped - quarantined >= 0
    assert first["shop_orders"][2:4] == (0, 0)


def test_a_table_that_lost_a_column_fails_when_read_again(spark, scratch):
    folder = os.path.join(scratch, "rewritten")
    orders = spark.read.parquet(os.path.join(data_dir(), "sf0.001", "shop_orders.parquet")).limit(5)
    orders.write.parquet(os.path.join(folder, "shop_orders.parquet"))
    assert read_table(spark, folder, "shop_orders").count() == 5
    orders.drop("total_amount").write.mode("overwrite").parquet(os.path.join(folder, "shop_orders.parquet"))
    with pytest.raises(SchemaMismatch, match="total_amount"):
        read_table(spark, folder, "shop_orders")


def test_a_uri_has_one_key_in_every_working_directory(monkeypatch, scratch):
    here = source_key("s3a://bucket/shop/")
    monkeypatch.chdir(scratch)
    assert source_key("s3a://bucket/shop") == here


def test_dashboard_refresh_replaces_panels(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    first = {r.panel: r.row_count for r in jobs.dashboard_refresh(spark, folder).collect()}
    again = {r.panel: r.row_count for r in jobs.dashboard_refresh(spark, folder).collect()}
    assert first == again and set(first) == set(jobs.DASHBOARD_PANELS)
    t = jobs.load_shop_tables(spark, folder)
    assert all(first[p] == jobs.ANALYSES[p](t).count() for p in first)
