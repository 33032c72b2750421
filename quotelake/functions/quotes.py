"""Quote measures derived per row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotelake.functions.coerce import nan_to_null


def intraday_range(high: Column, low: Column) -> Column:
    """High minus low; NULL when either or the result is NULL or NaN. Never filled, rounded or sign-checked."""
    return nan_to_null(high - low)


def price_change(price: Column, baseline_price: Column, fill: float | None = 0.0) -> Column:
    """Price minus the baseline price; `fill` when either side is missing or the result is no number."""
    change = nan_to_null(price - baseline_price)
    return change if fill is None else F.coalesce(change, F.lit(float(fill)))
