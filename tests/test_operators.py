"""Table-generic operators against brute-force versions on small made-up rows."""

import datetime as dt
import random
from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F

from cartwise.functions.bands import GAP_BANDS, band
from cartwise.functions.numeric import int_div, pct_r, ratio_r
from cartwise.operators import (
    day_gaps,
    duplicate_groups,
    latest_per_key,
    null_profile,
    period_growth,
    range_splits,
    top_per_group,
    value_rank_counts,
    with_moments,
    with_share,
    zscore,
)
from cartwise.plans import fulfilment, retention
from cartwise.sources.schemas import ORDER_ITEMS_SCHEMA, ORDERS_SCHEMA


def test_ratio_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [(Decimal("1.005"), 1), (Decimal("-1.005"), 1), (Decimal("2.5"), 1), (Decimal("1"), 0), (Decimal("1"), 3)],
        "n decimal(18,3), d bigint",
    )
    got = [r[0] for r in df.select(ratio_r(F.col("n"), F.col("d"))).collect()]
    assert got == [1.01, -1.01, 2.5, None, 0.33]
    got0 = [r[0] for r in df.select(ratio_r(F.col("n"), F.col("d"), 0)).collect()]
    assert got0 == [1.0, -1.0, 3.0, None, 0.0]


def test_pct_of_counts(spark):
    df = spark.createDataFrame([(1, 3), (2, 3), (1, 8), (0, 0)], "n bigint, d bigint")
    assert [r[0] for r in df.select(pct_r(F.col("n"), F.col("d"))).collect()] == [33.33, 66.67, 12.5, None]


def test_int_div_truncates_toward_zero(spark):
    df = spark.createDataFrame([(5, 2), (-5, 2), (1, 0), (None, 2)], "n bigint, d bigint")
    assert [r[0] for r in df.select(int_div(F.col("n"), F.col("d"))).collect()] == [2, -2, None, None]


def test_day_gaps_equal_window_over_every_event(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(400):
        user = rnd.choice([None, 1, 2, 3, 1000, 1000, 1000])
        ts = None if rnd.random() < 0.05 else dt.datetime(2024, 1, 1) + dt.timedelta(
            minutes=rnd.randrange(0, 60 * 24 * 200)
        )
        rows.append((user, ts))
    df = spark.createDataFrame(rows, "user_id bigint, order_date timestamp_ntz")
    days = day_gaps(df, "user_id", "order_date")
    fast = (
        days.select(
            F.explode(
                F.array(
                    F.struct(band(F.col("gap"), GAP_BANDS).alias("b"),
                             F.when(F.col("day").isNull(), F.col("n")).otherwise(1).alias("c")),
                    F.struct(F.lit("0-30 days").alias("b"),
                             F.when(F.col("day").isNull(), 0).otherwise(F.col("n") - 1).alias("c")),
                )
            ).alias("p")
        )
        .groupBy("p.b")
        .agg(F.sum("p.c").alias("c"))
        .where("c > 0")
    )
    pdf = pd.DataFrame(rows, columns=["user_id", "order_date"])
    pdf["key"] = pdf["user_id"].fillna(-1)
    pdf = pdf.sort_values(["key", "order_date"], na_position="first", kind="stable")
    prev = pdf.groupby("key")["order_date"].shift(1)
    gap = (pdf["order_date"].dt.normalize() - prev.dt.normalize()).dt.days

    def label(g):
        if pd.isna(g):
            return "First_purchase"
        if g <= 30:
            return "0-30 days"
        if g <= 60:
            return "31-60 days"
        if g <= 90:
            return "61-90 days"
        return "90+ days"

    want = gap.map(label).value_counts().to_dict()
    assert {r["b"]: r["c"] for r in fast.collect()} == want


def test_value_rank_counts_match_brute_force(spark):
    rnd = random.Random(5)
    vals = [rnd.choice([None, 1, 2, 2, 3, 5, 5, 5, 8]) for _ in range(200)]
    df = spark.createDataFrame([(v,) for v in vals], "v int")
    got = {r["v"]: (r["n_smaller"], r["n_greater"]) for r in value_rank_counts(df.where("v IS NOT NULL"), "v").collect()}
    present = [v for v in vals if v is not None]
    for v in set(present):
        assert got[v] == (sum(x < v for x in present), sum(x > v for x in present))
    ranged = {r["v"]: (r["n_smaller"], r["n_greater"]) for r in value_rank_counts(df, "v", buckets=3).collect()}
    assert ranged == got


def test_value_rank_counts_on_many_distinct_values(spark):
    rnd = random.Random(9)
    vals = [Decimal(rnd.randrange(-500, 100000)) / 100 for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in vals], "v decimal(18,2)")
    got = {r["v"]: (r["n_smaller"], r["n_greater"]) for r in value_rank_counts(df, "v", buckets=16).collect()}
    ordered = sorted(vals)
    import bisect

    for v in set(vals):
        assert got[v] == (bisect.bisect_left(ordered, v), len(ordered) - bisect.bisect_right(ordered, v))


def test_latest_per_key_ignores_redelivery_and_arrival_order(spark):
    rows = [
        (1, 10, dt.datetime(2024, 1, 2), "shipped"),
        (1, 9, dt.datetime(2024, 1, 2), "processing"),
        (1, 11, dt.datetime(2024, 1, 1), "cancelled"),
        (1, 10, dt.datetime(2024, 1, 2), "shipped"),
        (2, 5, dt.datetime(2024, 1, 3), "completed"),
    ]
    df = spark.createDataFrame(rows, "order_id bigint, change_id bigint, changed_at timestamp_ntz, new_status string")
    got = latest_per_key(df, "order_id", ["changed_at", "change_id"], ["new_status"])
    assert sorted((r.order_id, r.new_status) for r in got.collect()) == [(1, "shipped"), (2, "completed")]
    doubled = latest_per_key(df.unionByName(df), "order_id", ["changed_at", "change_id"], ["new_status"])
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, doubled.collect()))


def test_duplicate_groups_and_null_keys(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), (None,), ("b",)], "k string")
    assert sorted(map(tuple, duplicate_groups(df, ["k"]).collect()), key=str) == [("a", 2), (None, 2)]
    assert [tuple(r) for r in duplicate_groups(df, ["k"], drop_null_keys=True).collect()] == [("a", 2)]


def test_null_profile_on_empty_table(spark):
    df = spark.createDataFrame([], "a string, b int")
    (r,) = null_profile(df, ["a", "b"]).collect()
    assert tuple(r) == (0, 0, 0, None, None)


def test_with_share_and_top_per_group(spark):
    df = spark.createDataFrame([("x", 1, 5), ("x", 2, 7), ("x", 3, 7), ("y", 4, 1)], "g string, id int, v int")
    shares = {r.id: r.s for r in with_share(df, "v", "s").collect()}
    assert shares == {1: 25.0, 2: 35.0, 3: 35.0, 4: 5.0}
    top = top_per_group(df, ["g"], [F.desc("v"), F.asc("id")], 1, "r")
    assert sorted((r.g, r.id) for r in top.collect()) == [("x", 2), ("y", 4)]


def test_period_growth_skips_missing_years(spark):
    df = spark.createDataFrame([(2022, 1, 10), (2024, 1, 30), (2024, 2, 5)], "year int, month int, v int")
    got = {(r.year, r.month): r.p for r in period_growth(df, "v", "p").collect()}
    assert got == {(2022, 1): None, (2024, 1): 10, (2024, 2): None}


def test_value_rank_counts_with_shared_splits(spark):
    rnd = random.Random(13)
    # One value holds most rows, as a one-order buyer majority would.
    rows = [(rnd.choice([1] * 8 + [2, 3, 7]), Decimal(rnd.randrange(0, 5000)) / 100) for _ in range(1500)]
    rows.append((None, None))
    df = spark.createDataFrame(rows, "k int, amount decimal(18,2)")
    splits = range_splits(df, ["k", "amount"], buckets=8)
    for col, pos in (("k", 0), ("amount", 1)):
        present = sorted(r[pos] for r in rows if r[pos] is not None)
        shared = value_rank_counts(df, col, splits=splits[col]).collect()
        got = {r[col]: (r["n_smaller"], r["n_greater"]) for r in shared}
        assert set(got) == set(present)
        for v in set(present):
            assert got[v] == (sum(x < v for x in present), sum(x > v for x in present))


def _orders(spark, rows):
    """Orders (user_id, order_date, total_amount) that were completed."""
    return spark.createDataFrame(
        [(k, u, dt.datetime.fromisoformat(d), "completed", Decimal(a)) for k, (u, d, a) in enumerate(rows)],
        ORDERS_SCHEMA,
    )


def test_value_multiple_compares_unrounded_means(spark):
    one_time = [(1, "2024-01-01", "66.67"), (2, "2024-01-01", "66.67"), (3, "2024-01-01", "66.66")]
    repeat = [(4, "2024-01-01", "33.00"), (4, "2024-01-02", "34.00")]
    got = {r.buyer_type: r.value_multiple for r in retention.repeat_buyer_value(_orders(spark, one_time + repeat)).collect()}
    assert got == {"one_time": 1.0, "repeat": 1.01}  # 67 / (200 / 3) = 1.005


def test_rfm_scores_by_hand(spark):
    rows = [(1, "2024-01-01", "10.00"), (2, "2024-01-02", "10.00"), (3, "2024-01-03", "20.00"), (4, "2024-01-04", "30.00"), (5, "2024-01-05", "40.00")]
    got = {r.user_id: r.rfm_segment for r in retention.rfm_scores(_orders(spark, rows)).collect()}
    assert got == {1: "111", 2: "211", 3: "313", 4: "414", 5: "515"}
    assert retention.rfm_scores(_orders(spark, [])).count() == 0


def test_baskets_share_one_denominator(spark):
    orders = _orders(spark, [(1, "2024-01-01", "1.00"), (2, "2024-01-01", "1.00")])
    items = spark.createDataFrame([(0, 7, 3, Decimal("1.00"))], ORDER_ITEMS_SCHEMA)
    r = fulfilment.basket_size_monthly(items, orders).first()
    assert (r.avg_lines_per_order, r.avg_units_per_order, r.avg_products_per_order) == (0.5, 1.5, 0.5)


def test_zscores_use_the_sample_deviation(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (None,)], "x double")
    got = [r.z for r in with_moments(df, df, "x").withColumn("z", zscore("x")).orderBy("x").collect()]
    assert got == [None, -1.0, 0.0, 1.0]
