"""Status scopes: which orders count as revenue, as active, as lost.

Statuses compare exactly by default: 'Completed' or 'SHIPPED ' are not
fulfilled. Pass normalize=True to ignore case and surrounding spaces.

The predicates are plain comparisons so that filters on a stored status column
reach the Parquet scan; a NULL status gives NULL, which a filter, a
conditional count or a CASE treats as not matching.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order statuses that count as a sale.
FULFILLED_STATUSES = ("completed", "shipped")
# Order statuses that are not active.
ACTIVE_EXCLUDED = ("cancelled", "returned")


def _status(col: str, normalize: bool) -> Column:
    c = F.col(col)
    return F.lower(F.trim(c)) if normalize else c


def fulfilled(col: str = "order_status", normalize: bool = False) -> Column:
    """Completed or shipped; NULL is not fulfilled."""
    return _status(col, normalize).isin(*FULFILLED_STATUSES)


def active(col: str = "order_status", normalize: bool = False) -> Column:
    """Neither cancelled nor returned, and not NULL."""
    s = _status(col, normalize)
    return s.isNotNull() & ~s.isin(*ACTIVE_EXCLUDED)


def status_is(value: str, col: str = "order_status", normalize: bool = False) -> Column:
    """Exactly the given status; NULL never matches."""
    return _status(col, normalize) == F.lit(value)
