"""Closure intervals to closed days per street.

The counting rules turn each clean closure into a date range per named street.
Closed days per street are then the size of the union of those ranges, computed
without ever expanding a closure into one row per day:

1. Each range ``[lo, hi]`` becomes two events: ``+1`` on ``lo`` and ``-1`` on
   the day after ``hi``.
2. Events are summed per (policy, street, day). Ranges are clipped to the
   period, so a street has at most ``period length + 1`` distinct event days;
   the sum is combined map-side, so even a street named by a third of all rows
   reaches the shuffle as at most a few hundred rows per task.
3. A window per (policy, street) ordered by day, over those few hundred rows,
   gives the running number of open ranges; a day segment is closed where that
   number is positive.

Intermediate size is proportional to closures plus streets x period days, never
to closures x duration.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POLICY_KEY = "policy_id"


def counting_rule(include_last_day: Column, inverted: Column) -> Column:
    """Whether a clean closure counts for its policy row.

    Needs ``ClosureStartTimestamp``/``ClosureEndTimestamp`` and the policy
    columns ``_period_start_ts`` and ``_period_end_ts`` (midnight at the start
    of the first and last day).
    """
    start, end = F.col("ClosureStartTimestamp"), F.col("ClosureEndTimestamp")
    last_day_ok = F.when(include_last_day, start < F.col("_period_end_ts") + F.expr("INTERVAL 1 DAY")) \
        .otherwise(start <= F.col("_period_end_ts"))
    not_dropped = F.when(inverted == F.lit("drop"), ~(end < start)).otherwise(F.lit(True))
    return start.isNotNull() & (end >= F.col("_period_start_ts")) & last_day_ok & not_dropped


def _with_policy_bounds(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "_period_start_ts": F.col("period_start").cast("timestamp_ntz"),
        "_period_end_ts": F.col("period_end").cast("timestamp_ntz"),
    })


def _month(moment: Column) -> Column:
    """Number of a calendar month."""
    return F.year(moment) * 12 + F.month(moment)


def _overlaps() -> Column:
    """Closure and period overlap, loosely: the exact counting rule (last-day
    option, dropped inversions) is applied after pairing."""
    start, end = F.col("ClosureStartTimestamp"), F.col("ClosureEndTimestamp")
    return (end >= F.col("period_start").cast("timestamp_ntz")) & \
        (start < F.date_add(F.col("period_end"), 1).cast("timestamp_ntz"))


def _pair_by_month(closures: DataFrame, policies: DataFrame) -> DataFrame:
    """Closures with the policies whose periods they overlap, as an equi-join on calendar months.

    Both sides are repeated for every month they touch, closures only within the
    months of any policy, so a mistyped year costs nothing. A pair that overlaps meets
    in each common month and is kept in the first one, so it appears once.
    """
    months = policies.withColumn("_opens", _month(F.col("period_start"))).withColumn(
        "_month", F.explode(F.sequence("_opens", _month(F.col("period_end")))))
    first_of_all, last_of_all = months.agg(F.min("_month")).scalar(), months.agg(F.max("_month")).scalar()
    start, end = F.col("ClosureStartTimestamp"), F.col("ClosureEndTimestamp")
    touched = closures.withColumns({
        "_from": F.greatest(_month(F.least(start, end)), first_of_all),
        "_to": F.least(_month(F.greatest(start, end)), last_of_all)}).filter(start.isNotNull() & (F.col("_from") <= F.col("_to")))
    met = touched.withColumn("_month", F.explode(F.sequence("_from", "_to"))).join(months, "_month")
    return met.filter((F.col("_month") == F.greatest("_from", "_opens")) & _overlaps()).drop("_month", "_from", "_to", "_opens")


def policy_closures(clean: DataFrame, policy: dict | DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Clean closures paired with every policy they count for. ``keep`` names
    extra closure columns to carry.

    A single policy (a dict of its values) becomes literal columns, so the rule
    is a plain predicate over the scan. A policy table of any size is joined on the
    calendar months of its periods.
    """
    cols = ["StreetClosureId", "FromStreetName", "ToStreetName",
            "ClosureStartTimestamp", "ClosureEndTimestamp"]
    closures = clean.select(*cols, *(keep or []))
    if isinstance(policy, dict):
        paired = closures.withColumns({k: F.lit(v) for k, v in policy.items()})
    else:
        paired = _pair_by_month(closures, policy)
    paired = _with_policy_bounds(paired)
    return paired.filter(counting_rule(F.col("include_last_day"), F.col("inverted")))


def clamped_ranges(paired: DataFrame) -> DataFrame:
    """(policy, permit, street, first, second): the bounds as dates clipped to
    the period, one row per street named (once when both ends are the same)."""
    first = F.to_date(F.greatest(F.col("ClosureStartTimestamp"), F.col("_period_start_ts")))
    second = F.to_date(F.least(F.col("ClosureEndTimestamp"), F.col("_period_end_ts")))
    streets = F.array_distinct(F.array(F.col("FromStreetName"), F.col("ToStreetName")))
    return paired.select(
        POLICY_KEY, "StreetClosureId", "repeated_ids",
        F.explode(streets).alias("StreetName"),
        first.alias("first"), second.alias("second"))


_HALF = 1 << 31


def pack_pair(first: Column, second: Column) -> Column:
    """Two dates as one long that sorts like the pair (first, second).

    ``min`` of a long runs as a hash aggregate; ``min`` of a struct needs a
    sort-based one, which at scale sorts every partition.
    """
    return F.shiftleft(F.unix_date(first).cast("long"), 32) + (F.unix_date(second).cast("long") + _HALF)


def unpack_pair(packed: Column) -> tuple[Column, Column]:
    first = F.date_from_unix_date(F.shiftright(packed, 32).cast("int"))
    second = F.date_from_unix_date((packed.bitwiseAND(F.lit(0xFFFFFFFF)) - _HALF).cast("int"))
    return first, second


def smallest_pair(ranges: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the smallest (first, second) pair; NULL key values group together."""
    reduced = ranges.groupBy(*keys).agg(F.min(pack_pair(F.col("first"), F.col("second"))).alias("_p"))
    first, second = unpack_pair(F.col("_p"))
    return reduced.select(*keys, first.alias("first"), second.alias("second"))


def counted_ranges(ranges: DataFrame) -> DataFrame:
    """(policy, permit, street, lo, hi, times): the date ranges that count.

    Where the policy keeps one range per permit and street, the smallest (first,
    second) pair wins (NULL permit ids are one id). Under ``keep_all`` every row
    counts: equal ranges are one row here, and ``times`` says how many they were.
    Both rules are one aggregation, so the closures are read once.
    """
    pair = pack_pair(F.col("first"), F.col("second"))
    own = F.when(F.col("repeated_ids") == F.lit("keep_all"), pair)
    reduced = ranges.groupBy(POLICY_KEY, "StreetClosureId", "StreetName", own.alias("_own")).agg(
        F.min(pair).alias("_p"), F.count("*").alias("_rows"))
    first, second = unpack_pair(F.col("_p"))
    return reduced.select(
        POLICY_KEY, "StreetClosureId", "StreetName",
        F.least(first, second).alias("lo"), F.greatest(first, second).alias("hi"),
        F.when(F.col("_own").isNotNull(), F.col("_rows")).otherwise(1).alias("times"))


def street_ranges(clean: DataFrame, policy: dict | DataFrame) -> DataFrame:
    """Counted (policy, permit, street, lo, hi, times) ranges for the given policies."""
    return counted_ranges(clamped_ranges(policy_closures(clean, policy)))


def street_runs(ranges: DataFrame) -> DataFrame:
    """Per (policy, street): event days with the number of ranges open from that
    day until the next event day (exclusive). Ranges without ``times`` count once."""
    times = F.col("times") if "times" in ranges.columns else F.lit(1)
    return open_runs(ranges.select(
        POLICY_KEY, "StreetName",
        F.explode(F.array(
            F.struct(F.col("lo").alias("day"), times.alias("delta")),
            F.struct(F.date_add("hi", 1).alias("day"), (-times).alias("delta")),
        )).alias("e")).select(POLICY_KEY, "StreetName", "e.*"))


def open_runs(events: DataFrame) -> DataFrame:
    """The same from events: ``delta`` ranges more are open from ``day`` on."""
    per_day = events.groupBy(POLICY_KEY, "StreetName", "day") \
        .agg(F.sum("delta").alias("delta")) \
        .filter(F.col("delta") != 0)
    w = Window.partitionBy(POLICY_KEY, "StreetName").orderBy("day")
    return per_day.select(
        POLICY_KEY, "StreetName", "day",
        F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("open"),
        F.lead("day").over(w).alias("next_day"))


def closed_segments(ranges: DataFrame) -> DataFrame:
    """(policy, StreetName, day, next_day, open): maximal day runs [day,
    next_day) on which ``open`` ranges cover the street, open > 0 only."""
    return street_runs(ranges).filter(F.col("open") > 0)


def street_coverage(ranges: DataFrame) -> DataFrame:
    """(policy, StreetName, ClosedDays, FirstDay, LastDay): distinct closed days
    of each street's ranges, overlapping or nested ranges counted once."""
    seg = street_runs(ranges)
    closed = F.col("open") > 0
    return seg.groupBy(POLICY_KEY, "StreetName").agg(
        F.sum(F.when(closed, F.datediff("next_day", "day"))).cast("long").alias("ClosedDays"),
        F.min(F.when(closed, F.col("day"))).alias("FirstDay"),
        F.max(F.when(closed, F.date_sub("next_day", 1))).alias("LastDay"),
    )


def street_day_counts(ranges: DataFrame) -> DataFrame:
    """(policy, StreetName, ClosureDate, ClosureCount): one row per closed street
    day with the number of counted ranges covering it. Only the output itself is
    expanded to days."""
    seg = street_runs(ranges).filter(F.col("open") > 0)
    return seg.select(
        POLICY_KEY, "StreetName",
        F.explode(F.sequence("day", F.date_sub("next_day", 1))).alias("ClosureDate"),
        F.col("open").cast("long").alias("ClosureCount"))
