"""Settling a year's compensation: statements to businesses, money to reserve for
late records, and closures that would have cost less on other days.

A street has at most one event row for each day of the year, so its runs of closed
days are found on a few hundred rows, however many closures or businesses it has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import asdict
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closurepay.operators import compensation as comp
from closurepay.operators import intervals

# A permit can be moved by so many days at most; costs closer than a cent are equal.
LONGEST_SHIFT = 30
CENT = 0.01
# Streets whose days are counted together, which bounds the memory of a task.
STREETS_AT_ONCE = 100


def _ranges(clean_closures: DataFrame) -> DataFrame:
    return intervals.street_ranges(clean_closures, asdict(comp.STANDARD_2023))


def _street_rates(clean_businesses: DataFrame) -> DataFrame:
    """(StreetName, firms, rate): businesses of each street and what a closed day costs there."""
    return comp.business_daily_rates(clean_businesses).filter(F.col("StreetName").isNotNull()) \
        .groupBy("StreetName").agg(F.count("*").alias("firms"), F.sum("DailyCompensation").alias("rate"))


def permits_by_period(clean_closures: DataFrame) -> DataFrame:
    """(StreetName, FirstDay, LastDay, StreetClosureId): the permits behind each unbroken closed period of a street.

    Closures that overlap or follow each other without a free day form one period.
    A permit has one date range on a street, so it belongs to one period there.
    """
    ranges = _ranges(clean_closures).select("StreetName", "StreetClosureId", "lo", "hi")
    in_order = Window.partitionBy("StreetName").orderBy("lo")
    reached = F.max("hi").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = ranges.groupBy("StreetName", "lo").agg(F.max("hi").alias("hi")) \
        .withColumn("opens", reached.isNull() | (F.col("lo") > F.date_add(reached, 1)))
    placed = starts.withColumn("FirstDay", F.max(F.when(F.col("opens"), F.col("lo"))).over(in_order))
    whole = Window.partitionBy("StreetName", "FirstDay")
    periods = placed.select("StreetName", "lo", "FirstDay", F.max("hi").over(whole).alias("LastDay"))
    return ranges.drop("hi").join(periods, ["StreetName", "lo"]).select("StreetName", "FirstDay", "LastDay", "StreetClosureId")


def statements(permits: DataFrame, clean_businesses: DataFrame) -> DataFrame:
    """One row per business and closed period of its street: the days, the amount owed and the number of permits.

    ``permits`` are the rows of :func:`permits_by_period`.
    """
    periods = permits.groupBy("StreetName", "FirstDay", "LastDay").agg(F.count("*").alias("Permits"))
    days = (F.datediff("LastDay", "FirstDay") + 1).cast("long")
    return comp.business_daily_rates(clean_businesses).join(periods, "StreetName").select(
        "BusinessId", "StreetName", "FirstDay", "LastDay", days.alias("Days"),
        (days * F.col("DailyCompensation")).alias("Amount"), "Permits")


def development(closures: DataFrame, clean_businesses: DataFrame, landings: DataFrame) -> DataFrame:
    """The amount known to be owed for each month of the year, by each month in which closure records landed.

    ``closures`` are clean closures with ``ingested_at``; ``landings`` holds the
    ``ingested_at`` of all raw records. Records without it are never known.
    A later record can displace the date range of its permit and street, so a range
    is added in the month that brought it and taken away in the one that displaced
    it. Later months follow from running sums over a street's changes, so no row is repeated for them.
    """
    key = intervals.POLICY_KEY
    rule = {k: v for k, v in asdict(comp.STANDARD_2023).items() if k != key}
    landed = closures.filter(F.col("ingested_at").isNotNull()).withColumn(key, F.trunc("ingested_at", "month"))
    ranges = intervals.clamped_ranges(intervals.policy_closures(landed, rule, keep=[key]))
    permit = ["StreetClosureId", "StreetName"]
    monthly = ranges.groupBy(*permit, key).agg(F.min(intervals.pack_pair(F.col("first"), F.col("second"))).alias("pair"))
    earlier = Window.partitionBy(*permit).orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    changes = monthly.withColumn("old", F.min("pair").over(earlier)).filter(F.col("old").isNull() | (F.col("pair") < F.col("old")))

    def ends(packed: Column, sign: int) -> list[Column]:
        first, second = intervals.unpack_pair(packed)
        return [F.struct(F.least(first, second).alias("day"), F.lit(sign).alias("delta")),
                F.struct(F.date_add(F.greatest(first, second), 1).alias("day"), F.lit(-sign).alias("delta"))]

    # A range that displaced none has no old one, so its days are null.
    events = changes.select("StreetName", key, F.explode(F.array(*ends(F.col("pair"), 1), *ends(F.col("old"), -1))).alias("e")) \
        .filter(F.col("e.day").isNotNull()).groupBy("StreetName", key, F.col("e.day").alias("day")).agg(F.sum("e.delta").alias("delta"))
    months = landings.agg(F.sort_array(F.collect_set(F.trunc("ingested_at", "month")))).scalar()
    start, end = comp.STANDARD_2023.period_start, comp.STANDARD_2023.period_end
    streets = events.groupBy("StreetName").agg(F.collect_list(F.struct(
        (F.array_position(months, F.col(key)) - 1).cast("int").alias("known"), F.datediff("day", F.lit(start)).alias("day"),
        F.col("delta").cast("int").alias("delta"))).alias("changes"))
    firsts = [start, *(date(start.year + m // 12, m % 12 + 1, 1) for m in range(start.month, (end.year - start.year) * 12 + end.month))]
    rows = streets.join(_street_rates(clean_businesses), "StreetName").select("changes", "firms", "rate", F.size(months).alias("months"))
    sums = rows.mapInArrow(_known_sums([(first - start).days for first in firsts], (end - start).days + 1),
                           "known int, month int, days long, amount double")
    return sums.groupBy("known", "month").agg(F.sum("days").alias("BusinessDays"), F.sum("amount").alias("Amount")).select(
        F.get(months, F.col("known")).alias("KnownBy"),
        F.trunc(F.get(F.array(*map(F.lit, firsts)), F.col("month")), "month").alias("Month"), "BusinessDays", "Amount")


def _known_sums(firsts: list[int], days: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For ``mapInArrow``: business days and amounts of all streets of a task, by landing month and month of the period.

    A street's ``changes`` say how many ranges more are open from a day on, known from a landing month on. Months
    of the period begin on the days ``firsts``, counted from its start.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = None
        for part in (whole.slice(i, STREETS_AT_ONCE) for whole in batches for i in range(0, whole.num_rows, STREETS_AT_ONCE)):
            changes = part.column("changes")
            street = np.repeat(np.arange(part.num_rows), pc.list_value_length(changes).to_numpy(zero_copy_only=False))
            known, day, delta = (np.asarray(column) for column in changes.flatten().flatten())
            ranges = np.zeros((part.num_rows, part.column("months")[0].as_py(), days + 1), np.int32)
            ranges[street, known, day] = delta
            for axis in (1, 2):
                np.cumsum(ranges, axis=axis, out=ranges)
            closed = np.add.reduceat(ranges[:, :, :days] > 0, firsts, axis=2, dtype=np.int64)
            sums = [np.tensordot(np.asarray(part.column(c)), closed, 1) for c in ("firms", "rate")]
            totals = sums if totals is None else [a + b for a, b in zip(totals, sums, strict=True)]
        if totals is not None:
            known, month = np.nonzero(totals[0])
            yield pa.RecordBatch.from_arrays([pa.array(known, pa.int32()), pa.array(month, pa.int32()), *(
                pa.array(total[known, month]) for total in totals)], ["known", "month", "days", "amount"])

    return run


def _running_days(ranges: DataFrame) -> DataFrame:
    """(StreetName, begin, closed, alone): for each day from ``begin``, how many days before it the street
    was closed, and how many of these by one permit alone."""
    so_far = Window.partitionBy("StreetName").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    length = F.coalesce(F.datediff("next_day", "day"), F.lit(0))
    runs = intervals.street_runs(ranges).select("StreetName", "day", length.alias("length"), *(
        F.when(test, 1).otherwise(0).alias(name) for name, test in (("closed", F.col("open") > 0), ("alone", F.col("open") == 1))))
    days = runs.select("StreetName", "day", "length", "closed", "alone", *(
        F.coalesce(F.sum(F.col(c) * F.col("length")).over(so_far), F.lit(0)).alias(f"{c}_before") for c in ("closed", "alone"))) \
        .withColumn("i", F.explode(F.sequence(F.lit(0), F.greatest(F.col("length") - 1, F.lit(0))))).select(
            "StreetName", F.struct(F.date_add("day", F.col("i")).alias("day"), *(
                (F.col(f"{c}_before") + F.col("i") * F.col(c)).cast("int").alias(c) for c in ("closed", "alone"))).alias("at"))
    gathered = days.groupBy("StreetName").agg(F.sort_array(F.collect_list("at")).alias("at"))
    return gathered.select("StreetName", F.col("at.day")[0].alias("begin"), F.col("at.closed").alias("closed"), F.col("at.alone").alias("alone"))


def shift_savings(clean_closures: DataFrame, clean_businesses: DataFrame, longest: int = LONGEST_SHIFT) -> DataFrame:
    """Permits that would have cost less if all their days were moved by the same number of days, at most ``longest``.

    A permit's cost is that of the days that no other permit closes. Each street keeps
    its running numbers of closed days for every day of the year, so the cost of a
    shift follows from a few look-ups. Permits with a day at either end of the year
    stay where they are, because the rest of them may lie outside it.
    """
    policy = comp.STANDARD_2023
    ranges = _ranges(clean_closures)
    streets = _running_days(ranges).join(_street_rates(clean_businesses), "StreetName")
    # In order of preference among equal costs.
    shifts = [0, *(sign * k for k in range(1, longest + 1) for sign in (-1, 1))]
    lo, hi = F.col("lo"), F.col("hi")

    def before(counts: str, day: Column) -> Column:
        return F.get(counts, F.greatest(F.lit(0), F.least(F.datediff(day, "begin"), F.size(counts) - 1)))

    def cost(shift: Column) -> Column:
        first, after = F.date_add(lo, shift), F.date_add(hi, shift + 1)
        free = F.datediff(after, first) - before("closed", after) + before("closed", first)
        stays_from, stays_to = F.greatest(lo, first), F.least(F.date_add(hi, 1), after)
        own = F.when(stays_from < stays_to, before("alone", stays_to) - before("alone", stays_from)).otherwise(0)
        return F.coalesce((free + own) * F.col("rate"), F.lit(0.0))

    start, end = F.lit(policy.period_start), F.lit(policy.period_end)

    def possible(shift: Column) -> Column:
        return (shift == 0) | ((lo > start) & (hi < end) & (F.date_add(lo, shift) >= start) & (F.date_add(hi, shift) <= end))

    # One row for each range, and then for each permit, holds the costs of all shifts. A shift that
    # one range rules out is ruled out for its permit.
    tried = F.array(*map(F.lit, shifts))
    costs = ranges.filter(F.col("StreetClosureId").isNotNull()).join(streets, "StreetName", "left").select(
        "StreetClosureId", "lo", "hi", F.transform(tried, lambda shift: F.when(possible(shift), cost(shift))).alias("costs"))
    totals = costs.groupBy("StreetClosureId").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"), *(
        F.sum(F.get("costs", F.lit(i))).alias(f"cost{i}") for i in range(len(shifts))))
    options = totals.select("StreetClosureId", F.col("cost0").alias("CostNow"), F.filter(
        F.zip_with(tried, F.array(*(f"cost{i}" for i in range(len(shifts)))), lambda shift, total: F.struct(shift.alias("shift"), total.alias("cost"))),
        lambda o: possible(o["shift"])).alias("options")).withColumn("lowest", F.array_min("options.cost"))
    best = options.filter(F.col("CostNow") >= F.col("lowest") + CENT).select(
        "StreetClosureId", "CostNow", F.filter("options", lambda o: o["cost"] < F.col("lowest") + CENT)[0].alias("best"))
    return best.select("StreetClosureId", F.col("best.shift").alias("ShiftDays"), "CostNow", F.col("best.cost").alias("CostMoved"),
                       (F.col("CostNow") - F.col("best.cost")).alias("Saving"))
