"""Laws the compensation jobs must obey, checked on generated and real rows."""

from __future__ import annotations

import datetime as dt
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closurepay.operators import businesses as biz
from closurepay.operators import closures as clo
from closurepay.operators import compensation as comp
from closurepay.operators import intervals
from closurepay.plans import jobs
from conftest import data_root

RANGES = T.StructType([
    T.StructField("policy_id", T.LongType()), T.StructField("StreetClosureId", T.IntegerType()),
    T.StructField("StreetName", T.StringType()), T.StructField("lo", T.DateType()),
    T.StructField("hi", T.DateType()),
])
BASE_DAY = dt.date(2023, 1, 1)


def _ranges_strategy():
    one = st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 364), st.integers(0, 40))
    return st.lists(one, min_size=1, max_size=25)


@settings(max_examples=12, deadline=None)
@given(_ranges_strategy())
def test_interval_union_equals_day_expansion(spark, rows):
    data = [(1, i, s, BASE_DAY + dt.timedelta(days=a), BASE_DAY + dt.timedelta(days=min(a + n, 364)))
            for i, (s, a, n) in enumerate(rows)]
    df = spark.createDataFrame(data, RANGES)
    days: dict[str, dict[dt.date, int]] = {}
    for _, _, s, lo, hi in data:
        d = lo
        while d <= hi:
            days.setdefault(s, {}).setdefault(d, 0)
            days[s][d] += 1
            d += dt.timedelta(days=1)
    coverage = {r["StreetName"]: (r["ClosedDays"], r["FirstDay"], r["LastDay"])
                for r in intervals.street_coverage(df).collect()}
    assert coverage == {s: (len(v), min(v), max(v)) for s, v in days.items()}
    per_day = {(r["StreetName"], r["ClosureDate"]): r["ClosureCount"]
               for r in intervals.street_day_counts(df).collect()}
    assert per_day == {(s, d): n for s, v in days.items() for d, n in v.items()}


def _totals(df):
    return sorted((r["BusinessId"] or -1, r["CompensatedDays"], r["TotalCompensation"]) for r in df.collect())


def test_repeating_and_reordering_rows_changes_nothing(spark):
    base = os.path.join(data_root(), "sf0.001")
    raw = jobs.raw_closures(spark, base)
    pages = jobs.register_pages(spark, base)
    once = comp.business_compensation(biz.clean_businesses(pages), clo.clean_closures(raw))
    twice_raw = raw.unionByName(raw).orderBy(F.rand(7)).repartition(5)
    twice_pages = pages.unionByName(pages).repartition(3)
    twice = comp.business_compensation(biz.clean_businesses(twice_pages), clo.clean_closures(twice_raw))
    assert _totals(once) == _totals(twice)


def test_splitting_a_closure_under_new_ids_changes_nothing(spark):
    from test_fixture import raw_closures, register_pages, run
    whole = run(spark)
    pieces = [("31", "901", "10", "Alder", "20", "Birch", "01/03/2023 7:00", "02/03/2023 8:00",
               "1", "works", "1", "day", "no"),
              ("32", "902", "10", "Alder", "20", "Birch", "02/03/2023 9:00", "03/03/2023 18:00",
               "1", "works", "1", "day", "no")]
    split = raw_closures(spark, extra_rows=pieces).filter(F.col("ID") != "1")
    assert _totals(run(spark, closures=split, pages=register_pages(spark))) == _totals(whole)


def test_days_bounded_and_totals_reconcile(spark):
    base = os.path.join(data_root(), "sf0.01")
    business = jobs.business_compensation(spark, base)
    assert business.agg(F.max("CompensatedDays")).first()[0] <= 365
    row = jobs.reconcile_gold_totals(spark, base).first()
    assert row["Consistent"] and row["BusinessDays"] == row["StreetDays"]


def test_result_does_not_depend_on_partitioning(spark):
    base = os.path.join(data_root(), "sf0.001")
    before = _totals(jobs.business_compensation(spark, base))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = _totals(jobs.business_compensation(spark, base))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after
