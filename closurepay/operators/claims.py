"""Claims on the year's compensation: who caused the cost, and who was paid wrongly.

All of these start from one row per street (closed runs, days or daily cost), so
no closure is expanded into days and no business meets more than one row per
street.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closurepay.functions.money import capped_amount
from closurepay.operators import compensation as comp
from closurepay.operators import intervals
from closurepay.operators.businesses import CLEAN_COLUMNS
from closurepay.operators.reports import normal_street_name

POLICY_KEY = intervals.POLICY_KEY
# Cells are a little wider than the search distance, and a power of two so that dividing is exact.
NEIGHBOUR_METRES = 50.0
CELL_METRES = 64.0


def _daily_amount(area: Column) -> Column:
    return capped_amount(area, comp.STANDARD_2023.daily_rate, comp.STANDARD_2023.daily_cap)


def register_history(records: DataFrame) -> DataFrame:
    """Every dated state of each business with the period it was valid.

    One row per business and import time; an unknown time counts as the earliest.
    Of several records with the same time the highest ``ObjectId`` counts.
    """
    key = F.struct("ObjectId", F.struct(*CLEAN_COLUMNS).alias("rec"))
    states = records.groupBy("BusinessId", "ImportDate").agg(F.max(key).alias("best"))
    later = Window.partitionBy("BusinessId").orderBy(F.col("ImportDate").asc_nulls_first())
    others = [c for c in CLEAN_COLUMNS if c not in ("BusinessId", "ImportDate")]
    return states.select("BusinessId", F.col("ImportDate").alias("ValidFrom"), F.lead("ImportDate").over(later).alias("ValidTo"),
                         *[F.col(f"best.rec.{c}").alias(c) for c in others])


def compensation_by_history(history: DataFrame, clean_closures: DataFrame) -> DataFrame:
    """Each business's closed days and pay on every street the register gave it in the year.

    A state holds from the day it was imported (the first one from the start) to the
    day before the next. A business's states on a street, at most one a day, are
    gathered before they meet the street's closed runs.
    """
    policy = comp.STANDARD_2023
    start, after = F.lit(policy.period_start), F.lit(policy.period_end + dt.timedelta(days=1))
    order = Window.partitionBy("BusinessId").orderBy(F.col("ValidFrom").asc_nulls_first())
    begins = F.when(F.row_number().over(order) > 1, F.greatest(start, F.to_date("ValidFrom"))).otherwise(start)
    states = history.select(
        "BusinessId", "StreetName", begins.alias("begins"),
        F.least(after, F.to_date("ValidTo")).alias("ends"), _daily_amount(F.col("Area")).alias("amount"))
    periods = states.filter(F.col("StreetName").isNotNull() & (F.col("begins") < F.col("ends"))) \
        .groupBy("BusinessId", "StreetName").agg(F.sort_array(F.collect_list(F.struct("begins", "ends", "amount"))).alias("periods"))
    runs = intervals.closed_segments(intervals.street_ranges(clean_closures, asdict(policy))) \
        .groupBy("StreetName").agg(F.collect_list(F.struct("day", "next_day")).alias("runs"))

    def closed_days(period: Column) -> Column:
        return F.aggregate("runs", F.lit(0).cast("long"), lambda days, run: days + F.greatest(F.lit(0), F.datediff(
            F.least(period["ends"], run["next_day"]), F.greatest(period["begins"], run["day"]))))

    paid = F.transform("periods", lambda p: F.struct(closed_days(p).alias("days"), p["amount"].alias("amount")))
    return periods.join(runs, "StreetName").select("BusinessId", "StreetName", paid.alias("paid")).select(
        "BusinessId", "StreetName",
        F.aggregate("paid", F.lit(0).cast("long"), lambda total, p: total + p["days"]).alias("CompensatedDays"),
        F.aggregate("paid", F.lit(0.0), lambda total, p: total + p["days"] * p["amount"]).alias("TotalCompensation"),
    ).filter(F.col("CompensatedDays") > 0)


def cost_by_permit(clean_closures: DataFrame, clean_businesses: DataFrame) -> DataFrame:
    """The year's compensation charged to the closure permits that caused it.

    Permits that close a street on the same day share that day's cost equally.
    Running totals of a street's shares are kept where a closure begins or ends,
    so a permit's part is the difference between two of them.
    """
    ranges = intervals.street_ranges(clean_closures, asdict(comp.STANDARD_2023))
    ends = ranges.select("StreetClosureId", "StreetName", F.explode(F.array(
        F.struct(F.col("lo").alias("day"), F.lit(1).alias("opens")),
        F.struct(F.date_add("hi", 1).alias("day"), F.lit(-1).alias("opens")))).alias("e")).select(
            "StreetClosureId", "StreetName", "e.*")
    by_day = Window.partitionBy("StreetName").orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    runs = ends.groupBy("StreetName", "day").agg(F.sum("opens").alias("change")).select(
        "StreetName", "day", F.sum("change").over(so_far).alias("permits"),
        F.coalesce(F.datediff(F.lead("day").over(by_day), "day"), F.lit(0)).alias("days"))
    totals = runs.select(
        "StreetName", "day",
        F.coalesce(F.sum(F.when(F.col("permits") > 0, F.col("days") / F.col("permits"))).over(earlier), F.lit(0.0)).alias("shared"),
        F.coalesce(F.sum(F.when(F.col("permits") == 1, F.col("days"))).over(earlier), F.lit(0)).alias("alone"))
    cost = comp.business_daily_rates(clean_businesses).filter(F.col("StreetName").isNotNull()) \
        .groupBy("StreetName").agg(F.sum("DailyCompensation").alias("cost"))
    closes = -F.col("opens")
    per_street = ends.join(totals.join(cost, "StreetName"), ["StreetName", "day"]) \
        .groupBy("StreetClosureId", "StreetName").agg(
            F.sum(closes * F.unix_date("day")).alias("days"), F.sum(closes * F.col("shared")).alias("shared"),
            F.sum(closes * F.col("alone")).alias("alone"), F.max("cost").alias("cost"))
    return per_street.groupBy("StreetClosureId").agg(
        F.count("*").alias("Streets"), F.sum("days").alias("StreetDays"),
        F.sum(F.col("shared") * F.col("cost")).alias("SharedCost"), F.sum(F.col("alone") * F.col("cost")).alias("SoleCost"))


def corrections(closures: DataFrame, clean_businesses: DataFrame, settled_before: dt.datetime) -> DataFrame:
    """Businesses whose pay changed through closure records landed after settlement.

    ``closures`` are clean closures with ``ingested_at``. Closed days are counted
    once for the records of the settlement and once for all, in one pass; only
    streets where they differ are matched to businesses.
    """
    settled, current = F.lit(0).cast("long"), F.lit(1).cast("long")
    landed = closures.schema["ingested_at"].dataType
    in_time = F.col("ingested_at") < F.lit(settled_before.isoformat(" ")).cast(landed)
    views = F.when(in_time, F.array(settled, current)).otherwise(F.array(current))
    rule = {k: v for k, v in asdict(comp.STANDARD_2023).items() if k != POLICY_KEY}
    paired = intervals.policy_closures(closures.withColumn(POLICY_KEY, F.explode(views)), rule, keep=[POLICY_KEY])
    days = intervals.street_coverage(intervals.counted_ranges(intervals.clamped_ranges(paired)))

    def of(view: Column) -> Column:
        return F.coalesce(F.max(F.when(F.col(POLICY_KEY) == view, F.col("ClosedDays"))), F.lit(0).cast("long"))

    changed = days.groupBy("StreetName").agg(of(settled).alias("SettledDays"), of(current).alias("CurrentDays")) \
        .filter(F.col("SettledDays") != F.col("CurrentDays"))
    amount = _daily_amount(F.col("Area"))
    before, now = F.col("SettledDays") * amount, F.col("CurrentDays") * amount
    # No days mean no row and so nothing to pay, whatever the amount.
    before, now = (F.when(F.col(d) > 0, x).otherwise(0.0) for d, x in (("SettledDays", before), ("CurrentDays", now)))
    return clean_businesses.select("BusinessId", "StreetName", "Area").join(changed, "StreetName").select(
        "BusinessId", "StreetName", "SettledDays", "CurrentDays", before.alias("SettledAmount"), now.alias("CurrentAmount"),
        (now - before).alias("Correction"))


def missed_by_spelling(clean_closures: DataFrame, clean_businesses: DataFrame) -> DataFrame:
    """Businesses that lose pay because closures spell their street with other letter case or outer white space."""
    ranges = intervals.street_ranges(clean_closures, asdict(comp.STANDARD_2023))
    paid = intervals.street_coverage(ranges).select("StreetName", F.col("ClosedDays").alias("paid"))
    owed = intervals.street_coverage(ranges.withColumn("StreetName", normal_street_name(F.col("StreetName")))) \
        .select(F.col("StreetName").alias("form"), F.col("ClosedDays").alias("OwedDays"))
    firms = clean_businesses.select("BusinessId", "StreetName", "Area").withColumn("form", normal_street_name(F.col("StreetName")))
    paid_days = F.coalesce(F.col("paid"), F.lit(0).cast("long"))
    return firms.filter(F.col("form") != "").join(owed, "form").join(paid, "StreetName", "left") \
        .filter(F.col("OwedDays") > paid_days).select(
            "BusinessId", "StreetName", paid_days.alias("PaidDays"), "OwedDays",
            ((F.col("OwedDays") - paid_days) * _daily_amount(F.col("Area"))).alias("MissedAmount"))


def unpaid_near_paid(clean_closures: DataFrame, clean_businesses: DataFrame, metres: float = NEIGHBOUR_METRES) -> DataFrame:
    """Unpaid businesses with a paid one within ``metres`` (at most ``CELL_METRES``), such as corner shops.

    Businesses at the same position are counted first, so a crowded address is one
    row. Positions meet those of the nine cells around them only.
    """
    if metres > CELL_METRES:
        raise ValueError(f"metres must be at most {CELL_METRES}")
    closed = comp.street_closed_days(clean_closures).select("StreetName", F.lit(True).alias("paid"))
    x, y = F.col("x"), F.col("y")
    firms = clean_businesses.select("BusinessId", "StreetName", F.col("XCoordinate").alias("x"), F.col("YCoordinate").alias("y")) \
        .filter(~F.isnan("x") & ~F.isnan("y") & x.isNotNull() & y.isNotNull()).join(closed, "StreetName", "left")
    unpaid = F.col("paid").isNull()
    places = firms.groupBy("x", "y").agg(F.count("paid").alias("paid"), F.count_if(unpaid).alias("unpaid"))

    def cell(position: Column) -> Column:
        # Positions beyond any map share the outermost cells.
        return F.floor(F.greatest(F.least(position / CELL_METRES, F.lit(1e15)), F.lit(-1e15)))

    around = F.array(*(F.lit(i).cast("long") for i in (-1, 0, 1)))
    targets = places.filter("paid > 0").select(x.alias("px"), y.alias("py"), "paid", cell(x).alias("cx"), cell(y).alias("cy"))
    seekers = places.filter("unpaid > 0").select("x", "y", F.explode(F.transform(around, lambda i: i + cell(x))).alias("cx")) \
        .select("x", "y", "cx", F.explode(F.transform(around, lambda i: i + cell(y))).alias("cy"))
    across, along = x - F.col("px"), y - F.col("py")
    near = seekers.join(targets, ["cx", "cy"]).withColumn("metres", F.sqrt(across * across + along * along)) \
        .filter(F.col("metres") <= metres).groupBy("x", "y").agg(
            F.sum("paid").alias("PaidNeighbours"), F.min("metres").alias("NearestMetres"))
    return firms.filter(unpaid).join(near, ["x", "y"]).select("BusinessId", "StreetName", "PaidNeighbours", "NearestMetres")
