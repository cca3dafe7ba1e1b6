"""Forecast of next year's closed days per street, for budgeting.

Closed days are first measured per street and calendar year with the same
interval union as compensation (one policy row per year, paired with the
closures by a range join on the period). The forecast is an exponentially
weighted mean over the observed years, with a year in which the street was not
closed counting as 0 days:

    forecast = sum_y w_y * days_y / sum_y w_y,    w_y = decay ** (last_year - y)

Years without a row add nothing to the numerator, so no street x year grid is
built. The result is clipped to the length of the forecast year.
"""

from __future__ import annotations

import calendar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closurepay.operators import compensation as comp

DEFAULT_DECAY = 0.5


def yearly_policies(spark: SparkSession, first_year: int, last_year: int) -> DataFrame:
    """One standard policy row per calendar year, ``policy_id`` = the year."""
    years = spark.range(first_year, last_year + 1).select(F.col("id").alias("policy_id"))
    return years.select(
        "policy_id",
        F.make_date(F.col("policy_id").cast("int"), F.lit(1), F.lit(1)).alias("period_start"),
        F.make_date(F.col("policy_id").cast("int"), F.lit(12), F.lit(31)).alias("period_end"),
        F.lit(100.0).alias("daily_rate"), F.lit(10000.0).alias("daily_cap"),
        F.lit(False).alias("include_last_day"), F.lit("cap").alias("null_area"),
        F.lit("pay").alias("inverted"), F.lit("one").alias("repeated_ids"))


def closed_days_by_year(clean: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """(Year, StreetName, ClosedDays) for each year a street was closed."""
    policies = yearly_policies(clean.sparkSession, first_year, last_year)
    days = comp.street_closed_days(clean, policies)
    return days.select(F.col("policy_id").cast("int").alias("Year"), "StreetName", "ClosedDays")


def forecast_from_history(history: DataFrame, first_year: int, last_year: int,
                          decay: float = DEFAULT_DECAY) -> DataFrame:
    """Forecast for ``last_year + 1`` from (Year, StreetName, ClosedDays) rows
    of ``first_year..last_year``."""
    target = last_year + 1
    norm = sum(decay ** (last_year - y) for y in range(first_year, last_year + 1))
    length = 366 if calendar.isleap(target) else 365
    weight = F.pow(F.lit(decay), F.lit(last_year) - F.col("Year"))
    per_street = history.filter(F.col("Year").between(first_year, last_year)).groupBy("StreetName").agg(
        F.sum(weight * F.col("ClosedDays")).alias("_num"),
        F.count("*").alias("YearsClosed"),
        F.max(F.when(F.col("Year") == last_year, F.col("ClosedDays"))).alias("LastYearDays"))
    return per_street.select(
        "StreetName",
        F.lit(target).alias("ForecastYear"),
        F.least(F.col("_num") / F.lit(norm), F.lit(float(length))).alias("ForecastClosedDays"),
        F.col("YearsClosed").cast("long"),
        F.coalesce(F.col("LastYearDays"), F.lit(0)).cast("long").alias("LastYearDays"))


def year_span(clean: DataFrame) -> tuple[int, int]:
    """First and last calendar year of closure starts (a one-row aggregate)."""
    row = clean.agg(F.min(F.year("ClosureStartTimestamp")).alias("a"),
                    F.max(F.year("ClosureStartTimestamp")).alias("b")).first()
    return int(row["a"]), int(row["b"])


def forecast_closed_days(clean: DataFrame, decay: float = DEFAULT_DECAY) -> DataFrame:
    first, last = year_span(clean)
    return forecast_from_history(closed_days_by_year(clean, first, last), first, last, decay)
