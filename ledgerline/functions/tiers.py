"""Price tier classification."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tier labels and the inclusive Mid-Range bounds used by the shop.
BUDGET, MID_RANGE, PREMIUM = "Budget", "Mid-Range", "Premium"
LOW_BOUND, HIGH_BOUND = 1000, 3000


def price_tier(c: Column | str, low: float = LOW_BOUND, high: float = HIGH_BOUND) -> Column:
    """Budget below ``low``; Mid-Range from ``low`` to ``high`` inclusive;
    anything else, a NULL price included, Premium."""
    c = F.col(c) if isinstance(c, str) else c
    return (
        F.when(c < F.lit(low), F.lit(BUDGET))
        .when((c >= F.lit(low)) & (c <= F.lit(high)), F.lit(MID_RANGE))
        .otherwise(F.lit(PREMIUM))
    )
