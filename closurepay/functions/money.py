"""Money rules as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def capped_amount(measure: Column, rate: Column | float, cap: Column | float,
                  unknown_pays_cap: Column | bool = True) -> Column:
    """Daily amount ``least(measure * rate, cap)``.

    ``least`` skips NULL and ranks NaN above every number, so an unknown area
    (NULL or NaN) is paid the cap; with ``unknown_pays_cap`` false it is unpaid
    (NULL). Zero pays 0 and a negative area a negative amount.
    """
    rate = rate if isinstance(rate, Column) else F.lit(float(rate))
    cap = cap if isinstance(cap, Column) else F.lit(float(cap))
    flag = unknown_pays_cap if isinstance(unknown_pays_cap, Column) else F.lit(bool(unknown_pays_cap))
    amount = F.least(measure * rate, cap)
    unknown = measure.isNull() | F.isnan(measure)
    return F.when(unknown & ~flag, F.lit(None).cast("double")).otherwise(amount)


def guarded_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` when the denominator is above 0, else NULL.

    Spark orders NaN above every number, so a NaN denominator divides (to NaN).
    """
    return F.when(denominator > 0, numerator / denominator)
