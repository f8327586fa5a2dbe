"""Models and sketch-based variants: held-out quality, brute-force checks and error bounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwise.plans import approx


def test_approx_buyers_within_five_percent(sf001):
    exact = {
        (r.y, r.m): r.n
        for r in sf001.orders.where(
            F.col("order_status").isin("completed", "shipped")
            & F.col("user_id").isNotNull()
            & F.col("order_date").isNotNull()
        )
        .groupBy(F.year("order_date").alias("y"), F.month("order_date").alias("m"))
        .agg(F.count_distinct("user_id").alias("n"))
        .collect()
    }
    got = {(r.year, r.month): r.approx_buyers for r in approx.approx_monthly_buyers(sf001.orders).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_percentiles_rank_bound(sf001):
    vals = sorted(
        float(r[0])
        for r in sf001.orders.where(
            F.col("order_status").isNotNull()
            & ~F.col("order_status").isin("cancelled", "returned")
            & F.col("total_amount").isNotNull()
        )
        .select("total_amount")
        .collect()
    )
    n = len(vals)
    for r in approx.order_amount_percentiles_approx(sf001.orders).collect():
        v = float(r.approx_value)
        assert v in vals and r.exact_count == n
        lo, hi = vals.index(v), n - 1 - vals[::-1].index(v)
        assert min(abs(lo - r.p * n), abs(hi - r.p * n)) <= 0.01 * n or lo <= r.p * n <= hi


def test_heavy_hitter_cities_bounds(sf001):
    matched = sf001.orders.join(sf001.users.select("user_id", "city"), "user_id")
    exact = {r.city: r.c for r in matched.groupBy("city").agg(F.count(F.lit(1)).alias("c")).collect()}
    total = sum(exact.values())
    got = {r.city: r.approx_orders for r in approx.approx_top_cities_by_orders(sf001.users, sf001.orders).collect()}
    assert len(got) <= 20
    assert all(abs(got[c] - exact[c]) <= 0.001 * total for c in got)
    assert all(exact[c] >= 0.005 * total for c in got)
    heavy = [c for c, v in exact.items() if v >= 0.01 * total]
    if len(heavy) <= 20:
        assert set(heavy) <= set(got)
