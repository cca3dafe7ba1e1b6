"""Compensation: closed street days matched to the businesses on the street.

A business's daily amount does not depend on the day and it has one street, so
its total is the street's closed days times that amount. The business side is
joined to one row per closed street (or per street day, for daily rows); Spark's
adaptive execution broadcasts that side when it turns out small and otherwise
splits skewed street partitions, so a street holding a tenth of all businesses
does not become one giant task.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closurepay.functions.money import capped_amount, guarded_ratio
from closurepay.operators import intervals

POLICY_KEY = intervals.POLICY_KEY

BUSINESS_COLUMNS = [
    "BusinessId", "StreetName", "Area", "CompensatedDays", "TotalCompensation",
    "CostPerArea", "AverageDailyCompensation",
]
STREET_COLUMNS = [
    "StreetName", "AffectedBusinesses", "TotalBusinessArea", "CompensatedBusinessDays",
    "TotalCompensation", "CostPerArea", "AverageCompensationPerBusiness",
]
DAILY_COLUMNS = ["BusinessId", "StreetName", "Area", "ClosureDate", "DailyCompensation"]


@dataclass(frozen=True)
class Policy:
    """A payment policy: the days paid and the rules applied.

    ``include_last_day``: a closure starting at any time on the last day counts
    (otherwise only a start at midnight of that day does). ``null_area``: 'cap'
    pays an unknown area the cap, 'null' leaves it unpaid. ``inverted``: 'pay'
    counts closures ending before they start, 'drop' ignores them.
    ``repeated_ids``: 'one' keeps one date range per permit id and street,
    'keep_all' counts every row.
    """

    policy_id: int = 1
    period_start: dt.date = dt.date(2023, 1, 1)
    period_end: dt.date = dt.date(2023, 12, 31)
    daily_rate: float = 100.0
    daily_cap: float = 10000.0
    include_last_day: bool = False
    null_area: str = "cap"
    inverted: str = "pay"
    repeated_ids: str = "one"

    def with_changes(self, **changes) -> "Policy":
        return Policy(**{**asdict(self), **changes})


STANDARD_2023 = Policy()

POLICY_SCHEMA = T.StructType([
    T.StructField("policy_id", T.LongType()),
    T.StructField("period_start", T.DateType()),
    T.StructField("period_end", T.DateType()),
    T.StructField("daily_rate", T.DoubleType()),
    T.StructField("daily_cap", T.DoubleType()),
    T.StructField("include_last_day", T.BooleanType()),
    T.StructField("null_area", T.StringType()),
    T.StructField("inverted", T.StringType()),
    T.StructField("repeated_ids", T.StringType()),
])


def _policy_table(policies: DataFrame) -> DataFrame:
    return policies.select(*[F.col(f.name).cast(f.dataType) for f in POLICY_SCHEMA.fields])


def _ranges(clean_closures: DataFrame, policy: Policy | DataFrame) -> DataFrame:
    if isinstance(policy, Policy):
        return intervals.street_ranges(clean_closures, asdict(policy))
    return intervals.street_ranges(clean_closures, _policy_table(policy))


def _amount_columns(policy: Policy | DataFrame):
    """Policy columns needed for money, as literals or as table columns."""
    if isinstance(policy, Policy):
        return F.lit(policy.daily_rate), F.lit(policy.daily_cap), F.lit(policy.null_area != "null")
    return F.col("daily_rate"), F.col("daily_cap"), F.col("null_area") != F.lit("null")


def _attach_money(businesses_on_streets: DataFrame, policy: Policy | DataFrame) -> DataFrame:
    df = businesses_on_streets
    if not isinstance(policy, Policy):
        # One row per policy; adaptive execution broadcasts it when it is small.
        money = _policy_table(policy).select(POLICY_KEY, "daily_rate", "daily_cap", "null_area")
        df = df.join(money, POLICY_KEY, "inner")
    rate, cap, pays_cap = _amount_columns(policy)
    return df.withColumn("DailyCompensation", capped_amount(F.col("Area"), rate, cap, pays_cap))


def street_closed_days(clean_closures: DataFrame, policy: Policy | DataFrame = STANDARD_2023) -> DataFrame:
    """(policy_id, StreetName, ClosedDays, FirstDay, LastDay) per affected street."""
    return intervals.street_coverage(_ranges(clean_closures, policy))


def street_closure_days(clean_closures: DataFrame, policy: Policy | DataFrame = STANDARD_2023) -> DataFrame:
    """(policy_id, StreetName, ClosureDate, ClosureCount) per closed street day."""
    return intervals.street_day_counts(_ranges(clean_closures, policy))


def business_compensation(clean_businesses: DataFrame, clean_closures: DataFrame,
                          policy: Policy | DataFrame = STANDARD_2023,
                          carry: list[str] | None = None) -> DataFrame:
    """One row per policy and affected business: days, total and two ratios.

    ``carry`` names extra business columns (such as ``Usage``) kept on each row.
    """
    carry = carry or []
    coverage = street_closed_days(clean_closures, policy).select(POLICY_KEY, "StreetName", "ClosedDays")
    firms = clean_businesses.select("BusinessId", "StreetName", "Area", *carry)
    return owed_for_days(firms.join(coverage, "StreetName", "inner"), policy, carry)


def owed_for_days(matched: DataFrame, policy: Policy | DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Amounts of businesses (BusinessId, StreetName, Area) that have the closed days of their street."""
    priced = _attach_money(matched, policy)
    total = F.col("ClosedDays") * F.col("DailyCompensation")
    return priced.select(
        POLICY_KEY, "BusinessId", "StreetName", "Area",
        F.col("ClosedDays").alias("CompensatedDays"),
        total.alias("TotalCompensation"),
        guarded_ratio(total, F.col("Area")).alias("CostPerArea"),
        guarded_ratio(total, F.col("ClosedDays")).alias("AverageDailyCompensation"),
        *(carry or []),
    )


def daily_business_compensation(clean_businesses: DataFrame, clean_closures: DataFrame,
                                policy: Policy | DataFrame = STANDARD_2023) -> DataFrame:
    """One row per policy, business and affected day, with its daily amount."""
    days = street_closure_days(clean_closures, policy).select(POLICY_KEY, "StreetName", "ClosureDate")
    firms = clean_businesses.select("BusinessId", "StreetName", "Area")
    priced = _attach_money(firms.join(days, "StreetName", "inner"), policy)
    return priced.select(POLICY_KEY, *DAILY_COLUMNS)


def street_compensation(business_totals: DataFrame) -> DataFrame:
    """Roll business rows, one for each policy and business, up to one row per policy and street."""
    grouped = business_totals.groupBy(POLICY_KEY, "StreetName").agg(
        F.count("BusinessId").alias("AffectedBusinesses"),
        F.sum("Area").alias("TotalBusinessArea"),
        F.sum("CompensatedDays").cast("long").alias("CompensatedBusinessDays"),
        F.sum("TotalCompensation").alias("TotalCompensation"),
    )
    return _with_street_ratios(grouped)


def street_totals(clean_businesses: DataFrame, clean_closures: DataFrame,
                  policy: Policy | DataFrame = STANDARD_2023) -> DataFrame:
    """The same rows, with a street's businesses summed before they meet its closed
    days: for one policy a busy street reaches the join as one row, for a policy
    table as one row for each floor area found there."""
    firms = clean_businesses.filter(F.col("StreetName").isNotNull())
    counts = [F.count("BusinessId").alias("_ids"), F.count("*").alias("_rows")]
    if isinstance(policy, Policy):
        rate, cap, pays_cap = _amount_columns(policy)
        amount = capped_amount(F.col("Area"), rate, cap, pays_cap)
        per_street = firms.groupBy("StreetName").agg(*counts, F.sum("Area").alias("_area"), F.sum(amount).alias("_daily"))
        met = per_street.join(street_closed_days(clean_closures, policy), "StreetName")
    else:
        per_area = firms.groupBy("StreetName", "Area").agg(*counts)
        priced = _attach_money(per_area.join(street_closed_days(clean_closures, policy), "StreetName"), policy)
        rows = F.col("_rows")
        met = priced.groupBy(POLICY_KEY, "StreetName", "ClosedDays").agg(
            F.sum("_ids").alias("_ids"), F.sum(rows * F.col("Area")).alias("_area"),
            F.sum(rows * F.col("DailyCompensation")).alias("_daily"), F.sum(rows).alias("_rows"))
    return _with_street_ratios(met.select(
        POLICY_KEY, "StreetName", F.col("_ids").alias("AffectedBusinesses"), F.col("_area").alias("TotalBusinessArea"),
        (F.col("_rows") * F.col("ClosedDays")).cast("long").alias("CompensatedBusinessDays"),
        (F.col("_daily") * F.col("ClosedDays")).alias("TotalCompensation")))


def _with_street_ratios(grouped: DataFrame) -> DataFrame:
    return grouped.select(
        POLICY_KEY, "StreetName", "AffectedBusinesses", "TotalBusinessArea",
        "CompensatedBusinessDays", "TotalCompensation",
        guarded_ratio(F.col("TotalCompensation"), F.col("TotalBusinessArea")).alias("CostPerArea"),
        guarded_ratio(F.col("TotalCompensation"), F.col("AffectedBusinesses"))
        .alias("AverageCompensationPerBusiness"),
    )


def business_daily_rates(clean_businesses: DataFrame, policy: Policy = STANDARD_2023) -> DataFrame:
    """Capped daily amount for every current business, affected or not."""
    rate, cap, pays_cap = _amount_columns(policy)
    amount = capped_amount(F.col("Area"), rate, cap, pays_cap)
    return clean_businesses.select(
        "BusinessId", "StreetName", "Area", amount.alias("DailyCompensation"),
        (amount == cap).alias("AtCap"))
