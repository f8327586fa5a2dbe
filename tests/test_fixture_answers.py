"""Analyses on the hand-sized shop against answers worked out by hand.

These pin the traps of the definitions: exact status matching, rounding of
ties, integer means, band gaps, NULL groups and the order of rows.
"""

import datetime as dt

import pytest

from cartwise.plans import customers, products, quality, retention, sales

from fixture_tables import FixtureTables

D = dt.date
T = dt.datetime


@pytest.fixture(scope="module")
def shop(spark):
    return FixtureTables(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_quality(shop):
    assert rows(quality.user_count(shop.users)) == [(6,)]
    assert rows(quality.order_date_range(shop.orders)) == [
        (9, T(2024, 1, 10, 23, 59), T(2026, 1, 5, 12, 0))
    ]
    assert rows(quality.order_span_days(shop.orders)) == [(726,)]
    assert rows(quality.catalog_overview(shop.products)) == [(6, 2, 2)]
    assert rows(quality.user_missing_values(shop.users)) == [
        (6, 0, 1, 2, 1, 1, 1, 0.0, 33.33, 16.67, 16.67, 16.67, 16.67)
    ]
    assert rows(quality.duplicate_emails(shop.users)) == [("a@example.com", 2)]
    assert rows(quality.duplicate_orders(shop.orders)) == [
        (2, T(2024, 1, 27, 9, 0), pytest.approx(80), 2)
    ]


def test_amount_distribution_drops_null_status(shop):
    (r,) = rows(quality.order_amount_distribution(shop.orders))
    assert r[0] == -10.0 and r[1] == 301.0
    assert r[2] == pytest.approx(116.9166667)
    assert r[3] == 80.0 and r[4] == pytest.approx(275.75)


def test_outliers_keep_negatives(shop):
    assert rows(quality.order_outliers(shop.orders)) == [
        (107, 5, pytest.approx(-10), T(2024, 2, 20, 10, 0), -1.11)
    ]
    (s,) = rows(quality.outlier_revenue_share(shop.orders))
    assert (float(s[0]), float(s[1]), s[2]) == (0.0, 711.5, 0.0)
    assert rows(quality.outlier_summary(shop.orders)) == [(1, -1.11, -1.11)]


def test_customers(shop):
    assert rows(customers.gender_distribution(shop.users)) == [
        ("Female", 3, 60.0), ("Male", 1, 20.0), ("Other", 1, 20.0)
    ]
    assert rows(customers.top_cities_by_customers(shop.users)) == [
        ("Alpha", 2, 40.0), ("Beta", 2, 40.0), ("Gamma", 1, 20.0)
    ]
    assert rows(customers.top_cities_revenue_share(shop.users, shop.orders)) == [
        ("Alpha", 612.0, 72.68), ("Beta", 240.0, 28.5), (None, -10.0, -1.19)
    ]
    assert rows(customers.customer_segments(shop.users, shop.orders)) == [
        ("2-5 orders", 1, 451.5, 451.5),
        ("1 order (one_time)", 1, 200.0, 200.0),
        ("0 orders", 4, None, None),
    ]
    assert rows(customers.time_to_first_purchase(shop.users, shop.orders)) == [
        ("No purchase yet", 3, 50.0),
        ("1-7 days", 1, 16.67),
        ("31-90 days", 1, 16.67),
        ("Same day", 1, 16.67),
    ]


def test_sales(shop):
    assert rows(sales.sales_kpis(shop.orders)) == [(5, 3, 712.0, 142.3, 237.0)]
    assert rows(sales.monthly_revenue(shop.orders)) == [
        (2024, 1, "January", 2, 151.0, 75.25),
        (2024, 5, "May", 2, 260.0, 130.0),
        (2026, 1, "January", 1, 301.0, 301.0),
    ]
    yoy = [(y, m, float(c), p and float(p), g) for y, m, c, p, g in rows(sales.yoy_growth(shop.orders))]
    assert yoy == [
        (2024, 1, 150.5, None, None),
        (2024, 5, 260.0, None, None),
        (2026, 1, 301.0, 150.5, 100.0),
    ]
    assert rows(sales.order_status_breakdown(shop.orders)) == [
        ("completed", 3, 33.33, 601.0),
        ("shipped", 2, 22.22, 111.0),
        (None, 1, 11.11, 40.0),
        ("cancelled", 1, 11.11, 80.0),
        ("processing", 1, 11.11, -10.0),
        ("returned", 1, 11.11, 80.0),
    ]
    assert rows(sales.returned_orders(shop.orders)) == [("returned", 1, 80.0)]
    top = [
        ("Alpha", 2, 5, 612.0, 122.3, 305.75),
        ("Beta", 2, 2, 240.0, 120.0, 120.0),
        (None, 1, 1, -10.0, -10.0, -10.0),
        ("Gamma", 0, 0, None, None, None),
    ]
    assert rows(sales.top_cities_by_revenue(shop.users, shop.orders)) == top
    assert rows(sales.bottom_cities_by_revenue(shop.users, shop.orders)) == [top[2], top[1], top[0]]


def test_products(shop):
    assert rows(products.category_performance(shop.items, shop.products, shop.orders)) == [
        ("Tech", 2, 4, 451.0, 225.5, 4.18, 225.5),
        ("Home", 4, 6, 261.0, 52.1, 3.82, 65.13),
    ]
    assert rows(products.rating_band_sales(shop.items, shop.products, shop.orders)) == [
        (None, 2, 2, 1, 351.0),
        ("Good (4.0 - 4.4)", 1, 3, 3, 150.0),
        ("Medium (3.0-3.9)", 1, 3, 1, 111.0),
        ("Excellent (4.5+)", 1, 1, 1, 60.0),
        ("Low (<3.0)", 1, 1, 1, 40.0),
    ]
    assert rows(products.brand_revenue(shop.items, shop.products)) == [
        ("Acme", 481.0, 120.25, 3.99),
        ("Bolt", 261.0, 86.83, 4.07),
        (None, 50.0, 50.0, None),
    ]
    assert rows(products.top_products(shop.items, shop.products)) == [
        ("Phone", 301.0, 301.0, 3.95, "Tech"),
        ("Lamp", 151.0, 50.17, 3.6, "Home"),
        ("Cable", 150.0, 150.0, 4.4, "Tech"),
        ("Desk", 140.0, 70.0, 4.5, "Home"),
        ("Mug", 50.0, 50.0, None, "Home"),
    ]


def test_retention(shop):
    assert rows(retention.repeat_purchase_rate(shop.orders)) == [(2, 1, 33.33)]
    assert rows(retention.signup_cohorts(shop.users, shop.orders)) == [
        (None, 1, 1, 100.0, 1, 40.0),
        (D(2024, 1, 1), 2, 2, 100.0, 2, 305.75),
        (D(2024, 2, 1), 2, 1, 50.0, 0, 200.0),
        (D(2024, 3, 1), 1, 1, 100.0, 1, -10.0),
    ]
    assert rows(retention.purchase_gaps(shop.orders)) == [
        ("First_purchase", 3), ("0-30 days", 1), ("90+ days", 1)
    ]


def test_split_band_law(shop):
    plain = dict((r[0], r[1]) for r in rows(customers.time_to_first_purchase(shop.users, shop.orders)))
    split = dict(
        (r[0], r[1]) for r in rows(customers.time_to_first_purchase_split(shop.users, shop.orders))
    )
    assert split.get("Before signup", 0) + split.get("No purchase yet", 0) == plain["No purchase yet"]


def test_contiguous_bands_leave_only_unrated(shop):
    got = rows(products.rating_band_sales_contiguous(shop.items, shop.products, shop.orders))
    labels = {r[0] for r in got}
    assert None in labels
    null_row = [r for r in got if r[0] is None][0]
    assert null_row[1] == 1
