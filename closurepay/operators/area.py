"""Estimated floor area for businesses whose recorded area is unknown.

An unknown (NULL or NaN) area is paid the daily cap under the standard rules.
The estimate is the median known area of comparable businesses, from the most
specific peer group with enough members:

1. same street and same usage,
2. same usage,
3. all businesses.

Medians are approximate percentiles per group (mergeable summaries, combined
map-side), so a usage shared by a third of the register costs the same as any
other group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_PEERS = 5
ACCURACY = 10_000


def known_area(df: DataFrame | None = None):
    a = F.col("Area")
    return a.isNotNull() & ~F.isnan(a) & (a > 0)


def _medians(known: DataFrame, keys: list[str], suffix: str) -> DataFrame:
    grouped = known.groupBy(*keys) if keys else known.groupBy()
    return grouped.agg(
        F.percentile_approx("Area", 0.5, ACCURACY).alias(f"median_{suffix}"),
        F.count("*").alias(f"peers_{suffix}"))


def estimate_areas(known: DataFrame, targets: DataFrame) -> DataFrame:
    """Estimated area for each row of ``targets`` from the ``known`` rows
    (both with BusinessId, StreetName, Usage; ``known`` also with Area)."""
    known = known.filter(known_area(known))
    by_street = _medians(known, ["StreetName", "Usage"], "street")
    by_usage = _medians(known, ["Usage"], "usage")
    # The register-wide fallback is one number, fetched as a scalar.
    overall = _medians(known, [], "all").first()
    t = targets.select("BusinessId", "StreetName", "Usage") \
        .join(by_street, ["StreetName", "Usage"], "left") \
        .join(by_usage, ["Usage"], "left") \
        .withColumns({"median_all": F.lit(overall["median_all"]).cast("double"),
                      "peers_all": F.lit(overall["peers_all"]).cast("long")})
    street_ok = F.col("peers_street") >= MIN_PEERS
    usage_ok = F.col("peers_usage") >= MIN_PEERS
    estimate = F.when(street_ok, F.col("median_street")).when(usage_ok, F.col("median_usage")) \
        .otherwise(F.col("median_all"))
    basis = F.when(street_ok, F.lit("street_usage")).when(usage_ok, F.lit("usage")).otherwise(F.lit("all"))
    peers = F.when(street_ok, F.col("peers_street")).when(usage_ok, F.col("peers_usage")) \
        .otherwise(F.col("peers_all"))
    return t.select("BusinessId", "StreetName", "Usage", estimate.cast("double").alias("EstimatedArea"),
                    basis.alias("Basis"), peers.cast("long").alias("Peers"))


def estimate_missing_area(clean_businesses: DataFrame) -> DataFrame:
    """Estimates for every current business whose area is NULL or NaN."""
    a = F.col("Area")
    missing = clean_businesses.filter(a.isNull() | F.isnan(a))
    return estimate_areas(clean_businesses, missing)
