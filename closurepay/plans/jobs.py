"""Named jobs over a folder of landed tables.

Every job takes a session and the folder holding ``closure_records.parquet``
(the raw closure export), ``business_pages.parquet`` (register responses) and
``compensation_policies.parquet``, and returns a DataFrame. Nothing is
collected; the caller decides whether to show, store or count the result.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closurepay.operators import businesses as biz
from closurepay.operators import closures as clo
from closurepay.operators import compensation as comp
from closurepay.operators import reports
from closurepay.operators.compensation import (
    BUSINESS_COLUMNS,
    DAILY_COLUMNS,
    POLICY_KEY,
    STANDARD_2023,
    STREET_COLUMNS,
    Policy,
)
from closurepay.functions.money import capped_amount
from closurepay.operators import area, claims, forecast, graph, intervals, settlement, sketches
from closurepay.operators.ordering import global_rank
from closurepay.sources.tables import read_parquet


# ---------------------------------------------------------------- inputs

def raw_closures(spark: SparkSession, base: str) -> DataFrame:
    return read_parquet(spark, f"{base}/closure_records.parquet")


def register_pages(spark: SparkSession, base: str) -> DataFrame:
    return read_parquet(spark, f"{base}/business_pages.parquet")


def payment_policies(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{base}/compensation_policies.parquet")


def _clean_closures(spark: SparkSession, base: str) -> DataFrame:
    return clo.clean_closures(raw_closures(spark, base))


def _clean_businesses(spark: SparkSession, base: str) -> DataFrame:
    return biz.clean_businesses(register_pages(spark, base))


def _paid_businesses(spark: SparkSession, base: str) -> DataFrame:
    """Id, street and area of every current business, all that most sums need."""
    return biz.clean_businesses(register_pages(spark, base), paid_only=True)


def _business_totals(spark: SparkSession, base: str, policy: Policy | DataFrame = STANDARD_2023,
                     carry: list[str] | None = None) -> DataFrame:
    firms = _clean_businesses(spark, base) if carry else _paid_businesses(spark, base)
    return comp.business_compensation(firms, _clean_closures(spark, base), policy, carry)


def _street_totals(spark: SparkSession, base: str, policy: Policy | DataFrame = STANDARD_2023) -> DataFrame:
    return comp.street_totals(_paid_businesses(spark, base), _clean_closures(spark, base), policy)


# ---------------------------------------------------------------- cleaning

def clean_closures(spark: SparkSession, base: str) -> DataFrame:
    """Typed, trimmed closures with both streets known."""
    return _clean_closures(spark, base).select(*clo.CLEAN_COLUMNS)


def report_inverted_closures(spark: SparkSession, base: str) -> DataFrame:
    """Clean closures whose end lies before their start."""
    return clo.inverted_closures(_clean_closures(spark, base)).select(*clo.CLEAN_COLUMNS)


def clean_businesses(spark: SparkSession, base: str) -> DataFrame:
    """One current record per business."""
    return _clean_businesses(spark, base).select(*biz.CLEAN_COLUMNS)


def flatten_business_features(spark: SparkSession, base: str) -> DataFrame:
    """One flat row per register record, values unchanged."""
    return biz.flatten_features(register_pages(spark, base), keep=["page_id"])


def incomplete_closures(spark: SparkSession, base: str) -> DataFrame:
    """Raw closure rows dropped for a missing street code or name."""
    return clo.incomplete_closures(raw_closures(spark, base))


def quarantine_unparseable_closures(spark: SparkSession, base: str) -> DataFrame:
    """Raw closure values that are present but do not convert."""
    return clo.unparseable_closure_values(raw_closures(spark, base))


def late_closure_records(spark: SparkSession, base: str) -> DataFrame:
    """Closure records that landed after the closure ended."""
    return clo.late_closure_records(raw_closures(spark, base))


def empty_business_records(spark: SparkSession, base: str) -> DataFrame:
    """Register records with nothing beyond identifiers."""
    return biz.empty_business_records(register_pages(spark, base))


def superseded_business_versions(spark: SparkSession, base: str) -> DataFrame:
    """Register records that lost to a newer record of the same business."""
    return biz.superseded_business_versions(register_pages(spark, base))


def business_street_changes(spark: SparkSession, base: str) -> DataFrame:
    """Businesses whose records name more than one street."""
    return biz.business_street_changes(register_pages(spark, base))


def repeated_register_records(spark: SparkSession, base: str) -> DataFrame:
    """Register records returned more than once across pages."""
    return biz.repeated_register_records(register_pages(spark, base))


def failed_register_pages(spark: SparkSession, base: str) -> DataFrame:
    """Register responses that failed."""
    return biz.failed_register_pages(register_pages(spark, base))


def register_completeness_check(spark: SparkSession, base: str) -> DataFrame:
    """Whether the fetched register is complete."""
    return biz.register_completeness(register_pages(spark, base))


def duplicate_closure_records(spark: SparkSession, base: str) -> DataFrame:
    """Raw closure lines delivered more than once."""
    return reports.duplicate_closure_records(raw_closures(spark, base))


def raw_closure_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per-column profile of the raw closure export."""
    return reports.raw_closure_profile(raw_closures(spark, base))


def raw_row_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows in the raw closures, the good register documents and the clean
    business table."""
    raw = raw_closures(spark, base).agg(F.count("*").alias("row_count")) \
        .select(F.lit("raw_closures").alias("table_name"), "row_count")
    docs = register_pages(spark, base).filter(F.col("features").isNotNull()) \
        .agg(F.count("*").alias("row_count")) \
        .select(F.lit("raw_business_documents").alias("table_name"), "row_count")
    clean = _clean_businesses(spark, base).agg(F.count("*").alias("row_count")) \
        .select(F.lit("clean_businesses").alias("table_name"), "row_count")
    return raw.unionByName(docs).unionByName(clean)


def closure_duration_by_type(spark: SparkSession, base: str) -> DataFrame:
    """Closure length in hours per closure type."""
    return reports.closure_duration_by_type(_clean_closures(spark, base))


def closure_permit_summary(spark: SparkSession, base: str) -> DataFrame:
    """Rows, streets and time span of each closure permit id."""
    return reports.closure_permit_summary(_clean_closures(spark, base))


def street_code_name_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Street codes appearing with more than one name."""
    return reports.street_code_name_conflicts(_clean_closures(spark, base))


def street_name_variants(spark: SparkSession, base: str) -> DataFrame:
    """Street names differing only in outer white space or case."""
    return reports.street_name_variants(_clean_closures(spark, base), _clean_businesses(spark, base))


def conflicting_closure_ids(spark: SparkSession, base: str) -> DataFrame:
    """Permit ids naming one street with several 2023 date ranges."""
    ranges = intervals.clamped_ranges(
        intervals.policy_closures(_clean_closures(spark, base), asdict(STANDARD_2023)))
    grouped = ranges.groupBy("StreetClosureId", "StreetName").agg(
        F.countDistinct(F.struct("first", "second")).alias("Ranges"),
        F.min(F.struct("first", "second")).alias("kept"))
    return grouped.filter(F.col("Ranges") > 1).select(
        "StreetClosureId", "StreetName", "Ranges",
        F.col("kept.first").alias("KeptFirst"), F.col("kept.second").alias("KeptSecond"))


# ---------------------------------------------------------------- closed days

def street_closure_days(spark: SparkSession, base: str) -> DataFrame:
    """Every closed street and 2023 date, with the number of closures covering it."""
    return comp.street_closure_days(_clean_closures(spark, base)).drop(POLICY_KEY)


def street_closed_day_counts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct closed 2023 days per street, with the first and last."""
    return comp.street_closed_days(_clean_closures(spark, base)).drop(POLICY_KEY)


def daily_closed_street_counts(spark: SparkSession, base: str) -> DataFrame:
    """Streets closed on each day of 2023."""
    days = comp.street_closure_days(_clean_closures(spark, base))
    return days.groupBy("ClosureDate").agg(
        F.count("*").alias("ClosedStreets"), F.sum("ClosureCount").cast("long").alias("Closures"))


def monthly_street_closed_days(spark: SparkSession, base: str) -> DataFrame:
    """Closed days per street and calendar month of 2023."""
    days = comp.street_closure_days(_clean_closures(spark, base))
    return days.groupBy("StreetName", F.trunc("ClosureDate", "month").alias("Month")) \
        .agg(F.count("*").alias("ClosedDays"))


def closed_streets_without_businesses(spark: SparkSession, base: str) -> DataFrame:
    """Streets closed in 2023 where no current business is registered."""
    closed = comp.street_closed_days(_clean_closures(spark, base)).select("StreetName", "ClosedDays")
    names = _paid_businesses(spark, base).select("StreetName").filter(F.col("StreetName").isNotNull()).distinct()
    return closed.join(names, "StreetName", "left_anti")


# ---------------------------------------------------------------- compensation

def daily_business_compensation(spark: SparkSession, base: str) -> DataFrame:
    """One row per business and affected day in 2023."""
    return comp.daily_business_compensation(
        _paid_businesses(spark, base), _clean_closures(spark, base)).select(*DAILY_COLUMNS)


def business_compensation(spark: SparkSession, base: str) -> DataFrame:
    """What each business is owed for 2023."""
    return _business_totals(spark, base).select(*BUSINESS_COLUMNS)


def street_compensation(spark: SparkSession, base: str) -> DataFrame:
    """2023 compensation rolled up per street."""
    return _street_totals(spark, base).select(*STREET_COLUMNS)


def business_daily_rates(spark: SparkSession, base: str) -> DataFrame:
    """Capped daily rate of every current business."""
    return comp.business_daily_rates(_paid_businesses(spark, base))


def _variant(spark: SparkSession, base: str, **changes) -> DataFrame:
    return _business_totals(spark, base, STANDARD_2023.with_changes(**changes)).select(*BUSINESS_COLUMNS)


def compensation_include_last_day(spark: SparkSession, base: str) -> DataFrame:
    """2023 compensation where a closure starting any time on 31 December counts."""
    return _variant(spark, base, include_last_day=True)


def compensation_unpaid_null_area(spark: SparkSession, base: str) -> DataFrame:
    """2023 compensation where a business of unknown area is unpaid."""
    return _variant(spark, base, null_area="null")


def compensation_drop_inverted(spark: SparkSession, base: str) -> DataFrame:
    """2023 compensation ignoring closures that end before they start."""
    return _variant(spark, base, inverted="drop")


def compensation_keep_repeated_ids(spark: SparkSession, base: str) -> DataFrame:
    """2023 compensation counting every closure row, repeated permit ids too."""
    return _variant(spark, base, repeated_ids="keep_all")


def compensation_by_policy(spark: SparkSession, base: str) -> DataFrame:
    """Business compensation once per payment policy."""
    return _business_totals(spark, base, payment_policies(spark, base)) \
        .select(POLICY_KEY, *BUSINESS_COLUMNS)


def street_compensation_by_policy(spark: SparkSession, base: str) -> DataFrame:
    """Street compensation once per payment policy."""
    return _street_totals(spark, base, payment_policies(spark, base)).select(POLICY_KEY, *STREET_COLUMNS)


def street_compensation_change(spark: SparkSession, base: str) -> DataFrame:
    """Each street's compensation for 2022 (policy 3) against 2023 (policy 1)."""
    policies = payment_policies(spark, base).filter(F.col(POLICY_KEY).isin(1, 3))
    streets = _street_totals(spark, base, policies)
    pivoted = streets.groupBy("StreetName").agg(
        F.max(F.when(F.col(POLICY_KEY) == 3, F.col("TotalCompensation"))).alias("Total2022"),
        F.max(F.when(F.col(POLICY_KEY) == 1, F.col("TotalCompensation"))).alias("Total2023"))
    change = F.coalesce(F.col("Total2023"), F.lit(0.0)) - F.coalesce(F.col("Total2022"), F.lit(0.0))
    return pivoted.select("StreetName", "Total2022", "Total2023", change.alias("Change"))


def ranked_business_compensation(spark: SparkSession, base: str) -> DataFrame:
    """Business compensation in review order with a rank."""
    order = [F.col("TotalCompensation").desc_nulls_last(), F.col("BusinessId").asc_nulls_last()]
    return global_rank(business_compensation(spark, base), order)


def ranked_street_compensation(spark: SparkSession, base: str) -> DataFrame:
    """Street compensation in review order with a rank."""
    order = [F.col("TotalCompensation").desc_nulls_last(), F.col("StreetName").asc()]
    return global_rank(street_compensation(spark, base), order)


def reconcile_gold_totals(spark: SparkSession, base: str) -> DataFrame:
    """One row checking that business and street compensation, which sum in another order, agree."""
    totals = _business_totals(spark, base)
    streets = _street_totals(spark, base)
    b = totals.agg(F.count("*").alias("rows"), F.sum("TotalCompensation").alias("total"),
                   F.sum("CompensatedDays").cast("long").alias("days")).withColumn("kind", F.lit("b"))
    s = streets.agg(F.count("*").alias("rows"), F.sum("TotalCompensation").alias("total"),
                    F.sum("CompensatedBusinessDays").cast("long").alias("days")).withColumn("kind", F.lit("s"))

    def pick(kind: str, col: str):
        return F.max(F.when(F.col("kind") == kind, F.col(col)))

    row = b.unionByName(s).agg(
        pick("b", "rows").alias("BusinessRows"), pick("s", "rows").alias("StreetRows"),
        pick("b", "total").alias("BusinessTotal"), pick("s", "total").alias("StreetTotal"),
        pick("b", "days").alias("BusinessDays"), pick("s", "days").alias("StreetDays"))
    bt, st = F.coalesce(F.col("BusinessTotal"), F.lit(0.0)), F.coalesce(F.col("StreetTotal"), F.lit(0.0))
    close = F.abs(bt - st) <= F.lit(1e-9) * F.greatest(F.abs(bt), F.abs(st))
    same_days = F.coalesce(F.col("BusinessDays"), F.lit(0)) == F.coalesce(F.col("StreetDays"), F.lit(0))
    return row.withColumn("Consistent", same_days & close)


def _with_business_columns(spark: SparkSession, base: str, cols: list[str]) -> DataFrame:
    return _business_totals(spark, base, carry=cols)


def compensation_by_usage(spark: SparkSession, base: str) -> DataFrame:
    """2023 compensation per usage category."""
    totals = _with_business_columns(spark, base, ["Usage"])
    return totals.groupBy("Usage").agg(
        F.count("*").alias("Businesses"),
        F.sum("CompensatedDays").cast("long").alias("Days"),
        F.sum("TotalCompensation").alias("Total"))


def compensation_by_owner(spark: SparkSession, base: str) -> DataFrame:
    """2023 compensation per main owner."""
    totals = _with_business_columns(spark, base, ["MainOwnerId", "MainOwnerName"]) \
        .filter(F.col("MainOwnerId").isNotNull() & (F.col("MainOwnerId") != ""))
    return totals.groupBy("MainOwnerId").agg(
        F.count("*").alias("Businesses"),
        F.sum("CompensatedDays").cast("long").alias("Days"),
        F.sum("TotalCompensation").alias("Total"),
        F.array_sort(F.collect_set("MainOwnerName")).alias("Names"))


def unmatched_businesses(spark: SparkSession, base: str) -> DataFrame:
    """Current businesses with no 2023 compensation, and the likely reason."""
    firms = _paid_businesses(spark, base)
    closed = comp.street_closed_days(_clean_closures(spark, base)).select("StreetName")
    unpaid = firms.join(closed, "StreetName", "left_anti")
    forms = closed.select(reports.normal_street_name(F.col("StreetName")).alias("_form")).distinct() \
        .withColumn("_hit", F.lit(True))
    tagged = unpaid.withColumn("_form", reports.normal_street_name(F.col("StreetName"))) \
        .join(forms, "_form", "left")
    reason = F.when(F.col("StreetName").isNull() | (F.col("StreetName") == ""), F.lit("no_street")) \
        .when(F.col("_hit"), F.lit("spelling")).otherwise(F.lit("not_closed"))
    return tagged.select("BusinessId", "StreetName", reason.alias("Reason"))


# ------------------------------------------------- per-street expansions

def _street_firm_totals(firms: DataFrame) -> DataFrame:
    """Per street: businesses and their summed daily amount (every business on
    a street is affected on each of the street's closed days)."""
    priced = comp.business_daily_rates(firms)
    return priced.filter(F.col("StreetName").isNotNull()).groupBy("StreetName").agg(
        F.count("*").alias("firms"), F.sum("DailyCompensation").alias("day_amount"))


def daily_payout_calendar(spark: SparkSession, base: str) -> DataFrame:
    """Total compensation owed on each day of 2023."""
    days = comp.street_closure_days(_clean_closures(spark, base)).select("StreetName", "ClosureDate")
    per_street = _street_firm_totals(_paid_businesses(spark, base))
    return days.join(per_street, "StreetName", "inner").groupBy("ClosureDate").agg(
        F.sum("firms").cast("long").alias("AffectedBusinesses"), F.sum("day_amount").alias("Amount"))


def cumulative_street_compensation(spark: SparkSession, base: str) -> DataFrame:
    """Running 2023 compensation per street, day by day."""
    days = comp.street_closure_days(_clean_closures(spark, base)).select("StreetName", "ClosureDate")
    per_street = _street_firm_totals(_paid_businesses(spark, base))
    daily = days.join(per_street, "StreetName", "inner").select(
        "StreetName", "ClosureDate", F.col("day_amount").alias("DayAmount"))
    return reports.cumulative_by_date(daily, "StreetName", "ClosureDate", "DayAmount", "CumulativeAmount")


def monthly_business_compensation(spark: SparkSession, base: str) -> DataFrame:
    """Each business's 2023 compensation split by calendar month."""
    days = comp.street_closure_days(_clean_closures(spark, base))
    months = days.groupBy("StreetName", F.trunc("ClosureDate", "month").alias("Month")) \
        .agg(F.count("*").alias("Days"))
    priced = comp.business_daily_rates(_paid_businesses(spark, base))
    return priced.join(months, "StreetName", "inner").select(
        "BusinessId", "Month", "Days", (F.col("Days") * F.col("DailyCompensation")).alias("Amount"))


def overlapping_closure_days(spark: SparkSession, base: str) -> DataFrame:
    """Per business, days covered by several closures at once and what paying
    each closure separately would add."""
    days = comp.street_closure_days(_clean_closures(spark, base))
    per_street = days.filter(F.col("ClosureCount") >= 2).groupBy("StreetName").agg(
        F.count("*").alias("OverlapDays"),
        F.sum(F.col("ClosureCount") - 1).cast("long").alias("ExtraClosureDays"))
    priced = comp.business_daily_rates(_paid_businesses(spark, base))
    return priced.join(per_street, "StreetName", "inner").select(
        "BusinessId", "OverlapDays", "ExtraClosureDays",
        (F.col("ExtraClosureDays") * F.col("DailyCompensation")).alias("AmountAvoided"))


def paid_before_establishment(spark: SparkSession, base: str) -> DataFrame:
    """Businesses paid for 2023 days before their establishment date.

    Joined against each street's closed day segments (a few hundred at most per
    street), not against one row per closed day.
    """
    ranges = intervals.street_ranges(_clean_closures(spark, base), asdict(STANDARD_2023))
    segments = intervals.closed_segments(ranges).select("StreetName", "day", "next_day")
    firms = _clean_businesses(spark, base).filter(F.col("EstablishmentDate").isNotNull()).select(
        "BusinessId", "StreetName", "EstablishmentDate",
        capped_amount(F.col("Area"), STANDARD_2023.daily_rate, STANDARD_2023.daily_cap)
        .alias("daily"))
    before = firms.join(segments, "StreetName", "inner") \
        .filter(F.col("day") < F.col("EstablishmentDate")) \
        .withColumn("n", F.datediff(F.least("next_day", "EstablishmentDate"), F.col("day")))
    per_firm = before.groupBy("BusinessId", "EstablishmentDate", "daily").agg(
        F.sum("n").cast("long").alias("DaysBefore"))
    return per_firm.select(
        "BusinessId", "EstablishmentDate", "DaysBefore",
        (F.col("DaysBefore") * F.col("daily")).alias("AmountBefore"))


# ---------------------------------------------------------------- estimates

def approx_affected_businesses(spark: SparkSession, base: str) -> DataFrame:
    """Distinct affected businesses per street from mergeable sketches, made before a street meets its closures."""
    businesses = sketches.approx_distinct_per_group(
        _paid_businesses(spark, base), "StreetName", "BusinessId", "ApproxBusinesses")
    return businesses.join(comp.street_closed_days(_clean_closures(spark, base)).select("StreetName"), "StreetName", "left_semi")


def approx_compensated_days_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Median and upper quantiles of compensated days per affected business."""
    return sketches.approx_quantiles(_business_totals(spark, base), "CompensatedDays",
                                     [0.5, 0.9, 0.99], "Days")


def approx_top_closed_streets(spark: SparkSession, base: str) -> DataFrame:
    """The 20 streets most often named by clean closures, all years."""
    mentions = _clean_closures(spark, base).select(
        F.explode(F.array_distinct(F.array("FromStreetName", "ToStreetName"))).alias("StreetName"))
    return sketches.top_counts(mentions, "StreetName", 20, "ApproxCount")


def connected_closed_streets(spark: SparkSession, base: str) -> DataFrame:
    """Street networks linked by 2023 closures that span two streets."""
    clean = _clean_closures(spark, base)
    counted = _dated_rows(intervals.policy_closures(clean, asdict(STANDARD_2023)))
    vertices = counted.select(F.explode(F.array("FromStreetName", "ToStreetName")).alias("v"))
    edges = _linking_rows(counted).select(F.col("FromStreetName").alias("src"), F.col("ToStreetName").alias("dst"))
    labels = graph.connected_components(vertices, edges)
    sizes = labels.groupBy("c").agg(F.count("*").alias("ComponentSize"))
    return labels.join(sizes, "c").select(
        F.col("v").alias("StreetName"), F.col("c").alias("Component"), "ComponentSize")


def _dated_rows(paired: DataFrame) -> DataFrame:
    """Counting closures with their (first, second) dates within the period, in the order recorded."""
    first = F.to_date(F.greatest(F.col("ClosureStartTimestamp"), F.col("_period_start_ts")))
    second = F.to_date(F.least(F.col("ClosureEndTimestamp"), F.col("_period_end_ts")))
    return paired.select("StreetClosureId", "FromStreetName", "ToStreetName", F.struct(
        first.alias("first"), second.alias("second")).alias("dates"))


def _linking_rows(counted: DataFrame) -> DataFrame:
    """Closures between two streets whose own dates are the ones kept for their
    permit at one of the two streets at least."""
    kept = counted.select("StreetClosureId", F.explode(F.array("FromStreetName", "ToStreetName")).alias("street"), "dates") \
        .groupBy("StreetClosureId", "street").agg(F.min("dates").alias("kept"))
    rows = counted.filter(F.col("FromStreetName") != F.col("ToStreetName")).distinct()

    def keeps(end: str) -> DataFrame:
        own, other = rows.alias("r"), kept.alias("k")
        return own.join(other, F.col("r.StreetClosureId").eqNullSafe(F.col("k.StreetClosureId"))
                        & (F.col(f"r.{end}") == F.col("k.street")) & (F.col("r.dates") == F.col("k.kept")), "left_semi")

    return keeps("FromStreetName").unionByName(keeps("ToStreetName"))


def estimate_missing_area(spark: SparkSession, base: str) -> DataFrame:
    """Estimated floor area for current businesses of unknown area."""
    return area.estimate_missing_area(_clean_businesses(spark, base))


def forecast_closure_days(spark: SparkSession, base: str) -> DataFrame:
    """Next year's closed days per street from past closure history, with the
    compensation budget they imply for the businesses registered there today
    (forecast days times the street's summed daily amounts, standard rates)."""
    days = forecast.forecast_closed_days(_clean_closures(spark, base))
    per_street = _street_firm_totals(_paid_businesses(spark, base))
    return days.join(per_street, "StreetName", "left").select(
        "StreetName", "ForecastYear", "ForecastClosedDays", "YearsClosed", "LastYearDays",
        F.coalesce(F.col("firms"), F.lit(0)).cast("long").alias("Businesses"),
        (F.col("ForecastClosedDays") * F.coalesce(F.col("day_amount"), F.lit(0.0))).alias("ForecastCompensation"))


def compensation_with_estimated_area(spark: SparkSession, base: str) -> DataFrame:
    """2023 compensation where a business of unknown area is paid on its
    estimated area instead of the cap. ``Area`` stays as recorded; the estimate
    used is in ``PaidArea``."""
    firms = _clean_businesses(spark, base)
    estimates = area.estimate_missing_area(firms).select(
        F.col("BusinessId").alias("_id"), "EstimatedArea")
    a = F.col("Area")
    paid = F.when(a.isNull() | F.isnan(a), F.col("EstimatedArea")).otherwise(a)
    priced = firms.join(estimates, F.col("BusinessId").eqNullSafe(F.col("_id")), "left") \
        .select("BusinessId", "StreetName", "Area", paid.alias("PaidArea"))
    coverage = comp.street_closed_days(_clean_closures(spark, base)).select("StreetName", "ClosedDays")
    total = F.col("ClosedDays") * capped_amount(F.col("PaidArea"), STANDARD_2023.daily_rate, STANDARD_2023.daily_cap)
    return priced.join(coverage, "StreetName").select(
        "BusinessId", "StreetName", "Area", "PaidArea", F.col("ClosedDays").alias("CompensatedDays"),
        total.alias("TotalCompensation"))


def policy_cost_summary(spark: SparkSession, base: str) -> DataFrame:
    """One row per payment policy: affected businesses and streets, paid days
    and total cost, to compare policies side by side."""
    totals = _business_totals(spark, base, payment_policies(spark, base))
    return totals.groupBy(POLICY_KEY).agg(
        F.count("*").alias("Businesses"),
        F.countDistinct("StreetName").alias("Streets"),
        F.sum("CompensatedDays").cast("long").alias("Days"),
        F.sum("TotalCompensation").alias("Total"))


def closure_quarantine_summary(spark: SparkSession, base: str) -> DataFrame:
    """Unconvertible closure values counted per landed file and field, with
    one example value, to spot a broken export early."""
    bad = clo.unparseable_closure_values(raw_closures(spark, base))
    return bad.groupBy("source_file", "field").agg(
        F.count("*").alias("BadValues"), F.min("raw_value").alias("Example"))


def street_closure_hotspots(spark: SparkSession, base: str, share: float = 0.5) -> DataFrame:
    """Streets closed on at least ``share`` of the days of 2023, with how many
    current businesses are affected there and what they are owed."""
    policy = STANDARD_2023
    period_days = (policy.period_end - policy.period_start).days + 1
    closed = comp.street_closed_days(_clean_closures(spark, base), policy).drop(POLICY_KEY) \
        .filter(F.col("ClosedDays") >= F.lit(share * period_days))
    streets = _street_totals(spark, base, policy).select("StreetName", "AffectedBusinesses", "TotalCompensation")
    return closed.join(streets, "StreetName", "left").select(
        "StreetName", "ClosedDays", (F.col("ClosedDays") / F.lit(float(period_days))).alias("ShareOfYear"),
        "FirstDay", "LastDay",
        F.coalesce(F.col("AffectedBusinesses"), F.lit(0)).cast("long").alias("AffectedBusinesses"),
        F.coalesce(F.col("TotalCompensation"), F.lit(0.0)).alias("TotalCompensation"))


# ---------------------------------------------------------------- claims

def business_register_history(spark: SparkSession, base: str) -> DataFrame:
    """Every dated state of each business in the register, with its period of validity."""
    return claims.register_history(biz.data_records(register_pages(spark, base)))


def compensation_by_register_history(spark: SparkSession, base: str) -> DataFrame:
    """2023 compensation by the street and area the register gave each business on each closed day."""
    return claims.compensation_by_history(business_register_history(spark, base), _clean_closures(spark, base))


def compensation_by_permit(spark: SparkSession, base: str) -> DataFrame:
    """2023 compensation charged to the closure permits that caused it."""
    return claims.cost_by_permit(_clean_closures(spark, base), _paid_businesses(spark, base))


def compensation_corrections(spark: SparkSession, base: str) -> DataFrame:
    """What to pay or recover because closure records of 2023 landed after the year was settled."""
    closures = clo.clean_closures(raw_closures(spark, base), keep=["ingested_at"])
    return claims.corrections(closures, _paid_businesses(spark, base), dt.datetime(2024, 1, 1))


def compensation_missed_by_spelling(spark: SparkSession, base: str) -> DataFrame:
    """2023 compensation lost because register and closures spell a street differently."""
    return claims.missed_by_spelling(_clean_closures(spark, base), _paid_businesses(spark, base))


def unpaid_corner_businesses(spark: SparkSession, base: str) -> DataFrame:
    """Businesses without 2023 compensation within 50 metres of one that has it."""
    return claims.unpaid_near_paid(_clean_closures(spark, base), _clean_businesses(spark, base))


# ---------------------------------------------------------------- settlement

def compensation_statements(spark: SparkSession, base: str) -> DataFrame:
    """Each compensated business's closed periods of 2023, with the amount owed and the number of permits behind it."""
    return settlement.statements(settlement.permits_by_period(_clean_closures(spark, base)), _paid_businesses(spark, base))


def compensation_development(spark: SparkSession, base: str) -> DataFrame:
    """How the amount owed for each month of 2023 grew as closure records landed."""
    raw = raw_closures(spark, base)
    return settlement.development(clo.clean_closures(raw, keep=["ingested_at"]), _paid_businesses(spark, base), raw.select("ingested_at"))


def closure_shift_savings(spark: SparkSession, base: str) -> DataFrame:
    """Permits that would have cost less in 2023 if moved by up to 30 days."""
    return settlement.shift_savings(_clean_closures(spark, base), _paid_businesses(spark, base))
