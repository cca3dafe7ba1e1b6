"""Approximate summaries that merge map-side and keep bounded memory per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Theta sketches stay exact until they hold 2**LG_NOMINAL_ENTRIES distinct
# values; beyond that the relative standard error is about 2**-7 (0.8%).
LG_NOMINAL_ENTRIES = 14

# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_per_group(df: DataFrame, group: str, value: str, out: str) -> DataFrame:
    """Distinct non-NULL ``value`` count per group from a theta sketch.

    Repeats never inflate a sketch; groups below the nominal size are exact.
    """
    sketch = F.theta_sketch_agg(F.col(value), LG_NOMINAL_ENTRIES)
    return df.groupBy(group).agg(F.theta_sketch_estimate(sketch).cast("double").alias(out))


def approx_quantiles(df: DataFrame, value: str, quantiles: list[float],
                     value_out: str, quantile_out: str = "Quantile") -> DataFrame:
    """One row per requested quantile with an approximate value of ``value``."""
    qs = F.percentile_approx(F.col(value), quantiles, QUANTILE_ACCURACY)
    return df.agg(qs.alias("_q")).select(F.posexplode("_q").alias("_i", value_out)).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in quantiles]), F.col("_i") + 1).alias(quantile_out),
        F.col(value_out).cast("long").alias(value_out))


def top_counts(df: DataFrame, key: str, k: int, out: str) -> DataFrame:
    """The ``k`` most frequent keys with their counts.

    Per-key counts combine map-side, so a key holding a third of the rows
    costs no more than any other; the top-k is then taken per partition and
    merged (``TakeOrderedAndProject``), never sorting the whole key space.
    """
    counts = df.groupBy(key).agg(F.count("*").alias(out))
    return counts.orderBy(F.col(out).desc(), F.col(key).asc()).limit(k)
