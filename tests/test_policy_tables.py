"""Payment policies kept as a table: every closure meets each policy it counts for, in one pass."""

from __future__ import annotations

import datetime as dt
import os
import random

from closurepay.operators import compensation as comp
from closurepay.operators import intervals
from closurepay.plans import jobs
from conftest import data_root
from test_plans import plan_text

CLOSURES = "StreetClosureId int, FromStreetName string, ToStreetName string, " \
           "ClosureStartTimestamp timestamp_ntz, ClosureEndTimestamp timestamp_ntz"


def made_up_closures(rng: random.Random, count: int) -> list[tuple]:
    """Closures of a few hours to two years; some end before they start or in a mistyped year."""
    rows = [(1, "a", "b", None, dt.datetime(2023, 1, 1)), (2, "a", "b", dt.datetime(2022, 12, 31), dt.datetime(9999, 1, 1)),
            (None, "a", "a", dt.datetime(1, 1, 1), dt.datetime(2023, 6, 1))]
    for _ in range(count):
        start = dt.datetime(2021, 1, 1) + dt.timedelta(hours=rng.randrange(24 * 1500))
        rows.append((rng.choice([None, *range(9)]), rng.choice("abc"), rng.choice("abc"), start,
                     start + dt.timedelta(hours=rng.choice([-900, -30, 0, 5, 48, 2000, 17000]))))
    return rows


def made_up_policies(rng: random.Random, count: int) -> list[tuple]:
    rows = []
    for i in range(count):
        start = dt.date(2021, 1, 1) + dt.timedelta(days=rng.randrange(1400))
        rows.append((i, start, start + dt.timedelta(days=rng.choice([0, 6, 30, 364, 800])), 100.0, 9000.0, rng.random() < 0.5, "cap",
                     rng.choice(["pay", "drop"]), rng.choice(["one", "keep_all"])))
    return rows


def counts(closure: tuple, policy: tuple) -> bool:
    _, _, _, start, end = closure
    _, first, last, _, _, with_last_day, _, inverted, _ = policy
    if start is None or (inverted == "drop" and end < start):
        return False
    last = dt.datetime.combine(last, dt.time())
    in_time = start < last + dt.timedelta(days=1) if with_last_day else start <= last
    return in_time and end >= dt.datetime.combine(first, dt.time())


def test_pairs_equal_all_pairs(spark):
    rng = random.Random(11)
    closures, policies = made_up_closures(rng, 150), made_up_policies(rng, 40)
    clean, table = spark.createDataFrame(closures, CLOSURES), spark.createDataFrame(policies, comp.POLICY_SCHEMA)
    found = intervals.policy_closures(clean, table).select("policy_id", *clean.columns).collect()
    expected = [(p[0], *c) for c in closures for p in policies if counts(c, p)]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))
    assert intervals.policy_closures(clean, table.limit(0)).count() == 0
    assert intervals.policy_closures(clean.limit(0), table).count() == 0


def test_kept_repeats_weigh_each_street_day(spark):
    day = dt.datetime(2023, 5, 1)
    clean = spark.createDataFrame([(1, "a", "a", day, day)] * 3 + [(1, "a", "a", day + dt.timedelta(days=1), day)], CLOSURES)
    policies = [(i, dt.date(2023, 1, 1), dt.date(2023, 12, 31), 100.0, 9000.0, False, "cap", "pay", rule)
                for i, rule in enumerate(["one", "keep_all"])]
    days = comp.street_closure_days(clean, spark.createDataFrame(policies, comp.POLICY_SCHEMA)).collect()
    # The last row ends a day before it starts and so covers both days.
    assert sorted((r.policy_id, r.ClosureDate.day, r.ClosureCount) for r in days) == [(0, 1, 1), (1, 1, 4), (1, 2, 1)]


def test_one_scan_and_no_nested_loop(spark):
    base = os.path.join(data_root(), "sf0.001")
    for job in (jobs.compensation_by_policy, jobs.street_compensation_by_policy, jobs.policy_cost_summary,
                jobs.forecast_closure_days):
        plan = plan_text(job(spark, base))
        assert "NestedLoop" not in plan and "Cartesian" not in plan, job.__name__
        assert sum("FileScan" in line and "closure_records" in line for line in plan.split("\n")) == 1, job.__name__


def test_businesses_are_summed_before_they_meet_closures(spark):
    base = os.path.join(data_root(), "sf0.001")
    for job in (jobs.street_compensation_by_policy, jobs.street_closure_hotspots, jobs.street_compensation):
        plan = plan_text(job(spark, base)).split("\n")
        sums = [i for i, line in enumerate(plan) if "partial_count(BusinessId" in line or "partial_count(best" in line]
        joins = [i for i, line in enumerate(plan) if "Join" in line and "StreetName" in line]
        assert sums and joins and max(sums) > min(joins), job.__name__
