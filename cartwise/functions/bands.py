"""Banding of a numeric column into labelled ranges.

A band set is an ordered list of (label, condition) pairs; the first condition
that holds wins and rows matching none get the default. Labels are output values,
so their spelling and spacing are part of the contract.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

Band = tuple[str, Callable[[Column], Column]]


def band(value: Column, bands: Sequence[Band], default: str | None = None) -> Column:
    """Label of the first band whose condition holds for value, else default."""
    expr = None
    for label, cond in bands:
        expr = F.when(cond(value), label) if expr is None else expr.when(cond(value), label)
    return expr.otherwise(F.lit(default).cast("string"))


def _d(x: str) -> Column:
    return F.lit(Decimal(x))


# Customer segments by number of fulfilled orders.
SEGMENT_BANDS: list[Band] = [
    ("0 orders", lambda c: c == 0),
    ("1 order (one_time)", lambda c: c == 1),
    ("2-5 orders", lambda c: c.between(2, 5)),
    ("6-10 orders", lambda c: c.between(6, 10)),
    ("11+ orders (VIP)", lambda c: c.isNotNull()),
]

# Days from signup to the first order; NULL or negative falls to the default.
DAYS_TO_FIRST_ORDER_BANDS: list[Band] = [
    ("Same day", lambda c: c == 0),
    ("1-7 days", lambda c: c.between(1, 7)),
    ("8-30 days", lambda c: c.between(8, 30)),
    ("31-90 days", lambda c: c.between(31, 90)),
    ("90+ days", lambda c: c > 90),
]
NO_PURCHASE = "No purchase yet"
BEFORE_SIGNUP = "Before signup"

# Product rating bands with the gaps between 3.9 and 4.0 and 4.4 and 4.5 left open.
RATING_BANDS: list[Band] = [
    ("Low (<3.0)", lambda c: c < _d("3.0")),
    ("Medium (3.0-3.9)", lambda c: c.between(_d("3.0"), _d("3.9"))),
    ("Good (4.0 - 4.4)", lambda c: c.between(_d("4.0"), _d("4.4"))),
    ("Excellent (4.5+)", lambda c: c >= _d("4.5")),
]

# The same labels with closed bands, so only unrated products fall outside.
RATING_BANDS_CONTIGUOUS: list[Band] = [
    ("Low (<3.0)", lambda c: c < _d("3.0")),
    ("Medium (3.0-3.9)", lambda c: (c >= _d("3.0")) & (c < _d("4.0"))),
    ("Good (4.0 - 4.4)", lambda c: (c >= _d("4.0")) & (c < _d("4.5"))),
    ("Excellent (4.5+)", lambda c: c >= _d("4.5")),
]

# Days since the same user's previous order; NULL is a first purchase.
GAP_BANDS: list[Band] = [
    ("First_purchase", lambda c: c.isNull()),
    ("0-30 days", lambda c: c <= 30),
    ("31-60 days", lambda c: c.between(31, 60)),
    ("61-90 days", lambda c: c.between(61, 90)),
    ("90+ days", lambda c: c > 90),
]
