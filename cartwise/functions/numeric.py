"""Exact money arithmetic and rounding.

Money stays decimal until the last step, so sums do not depend on how rows are
partitioned. Means and ratios are computed as decimal quotients with at least 14
fractional digits and then rounded half away from zero, which is what
``F.round`` does on decimals. Reported figures are cast to double only after
rounding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUM = "decimal(20,2)"


def exact_sum(col) -> Column:
    """Sum of a money column as decimal(38,2); NULL when there are no values."""
    return F.sum(col).cast("decimal(38,2)")


def round_r(col, places: int = 2) -> Column:
    """Round a decimal half away from zero and report it as a double."""
    return F.round(col, places).cast("double")


def ratio_r(num, den, places: int = 2, scale: int = 1) -> Column:
    """scale * num / den rounded half away from zero; NULL when den is 0 or NULL."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    n = n.cast(_NUM)
    if scale != 1:
        n = n * F.lit(scale).cast("decimal(3,0)")
    return F.round(F.try_divide(n, d.cast(_NUM)), places).cast("double")


def pct_r(num, den, places: int = 2) -> Column:
    """100 * num / den rounded half away from zero to two places."""
    return ratio_r(num, den, places, scale=100)


def mean_r(col, places: int = 2) -> Column:
    """Mean of the non-NULL values, rounded half away from zero."""
    c = F.col(col) if isinstance(col, str) else col
    return ratio_r(F.sum(c), F.count(c), places)


def int_div(num, den) -> Column:
    """Integer quotient truncated toward zero, as an integer mean is; NULL on 0."""
    n = (F.col(num) if isinstance(num, str) else num).cast("bigint")
    d = (F.col(den) if isinstance(den, str) else den).cast("bigint")
    whole = (n - n % d).cast("decimal(38,0)") / d.cast("decimal(38,0)")
    return F.when(d != 0, whole.cast("bigint"))


def count_mean(num, den, integer_avg: bool = True) -> Column:
    """Mean of counts: truncated as a mean of integers is, or rounded to two places."""
    return int_div(num, den) if integer_avg else ratio_r(num, den)
