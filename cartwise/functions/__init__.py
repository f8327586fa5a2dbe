"""Column-level helpers shared by the analyses."""

from cartwise.functions.numeric import (
    exact_sum,
    count_mean,
    int_div,
    mean_r,
    pct_r,
    ratio_r,
    round_r,
)
from cartwise.functions.scopes import (
    ACTIVE_EXCLUDED,
    FULFILLED_STATUSES,
    active,
    fulfilled,
    status_is,
)
from cartwise.functions.bands import (
    DAYS_TO_FIRST_ORDER_BANDS,
    GAP_BANDS,
    RATING_BANDS,
    RATING_BANDS_CONTIGUOUS,
    SEGMENT_BANDS,
    band,
)

__all__ = [
    "exact_sum",
    "count_mean",
    "int_div",
    "mean_r",
    "pct_r",
    "ratio_r",
    "round_r",
    "ACTIVE_EXCLUDED",
    "FULFILLED_STATUSES",
    "active",
    "fulfilled",
    "status_is",
    "DAYS_TO_FIRST_ORDER_BANDS",
    "GAP_BANDS",
    "RATING_BANDS",
    "RATING_BANDS_CONTIGUOUS",
    "SEGMENT_BANDS",
    "band",
]
