"""The physical plans keep to built-in, distributed operators."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from closurepay.plans import jobs
from conftest import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("name", [
    "business_compensation", "street_compensation", "daily_business_compensation",
    "street_closure_days", "clean_businesses", "compensation_by_policy", "monthly_business_compensation",
])
def test_no_python_or_cartesian_nodes(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, os.path.join(data_root(), "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan


def test_flagship_never_expands_days(spark):
    plan = plan_text(jobs.business_compensation(spark, os.path.join(data_root(), "sf0.001")))
    assert "sequence(" not in plan


def test_flagship_reads_only_needed_columns(spark):
    df = jobs.business_compensation(spark, os.path.join(data_root(), "sf0.001"))
    plan = plan_text(df)
    scans = [line for line in plan.split("\n") if "closure_records" in line and "ReadSchema" in line]
    assert scans, plan
    for line in scans:
        read_schema = line.split("ReadSchema:")[1]
        for unused in ("shaot", "t_sug", "k_sgira", "sw_laila", "source_file", "ingested_at"):
            assert unused not in read_schema


def test_flagship_shuffles_paid_columns_only(spark):
    """The newest record of a business is found on its keys, street and area."""
    plan = plan_text(jobs.business_compensation(spark, os.path.join(data_root(), "sf0.001")))
    (kept,) = {line.split("partial_max(")[1].split("AS best")[0] for line in plan.split("\n") if "partial_max(" in line}
    assert "StreetName" in kept and "Area" in kept
    assert not any(c in kept for c in ("MainOwner", "Usage", "HouseNumber", "Coordinate", "Geometry"))


def test_ranking_sorts_once(spark):
    from pyspark.sql import functions as F

    from closurepay.operators.ordering import global_rank

    rows = spark.range(5000).select((F.col("id") * 7919 % 601).alias("v"), "id").repartition(7)
    ranked = global_rank(rows, [F.col("v").desc(), F.col("id").asc()])
    assert "Sort" not in plan_text(ranked) and "Exchange" not in plan_text(ranked)
    found = ranked.collect()
    assert [r.Rank for r in found] == list(range(1, 5001))
    assert [(r.v, r.id) for r in found] == sorted(((i * 7919 % 601, i) for i in range(5000)), key=lambda x: (-x[0], x[1]))
    assert global_rank(rows.limit(0), [F.col("v")]).count() == 0


def test_hot_keys_are_combined_before_the_shuffle(spark):
    base = os.path.join(data_root(), "sf0.001")
    assert "partial_max" in plan_text(jobs.clean_businesses(spark, base))
    flagship = plan_text(jobs.business_compensation(spark, base))
    assert "partial_min" in flagship and "partial_sum" in flagship


def test_a_street_with_a_third_of_all_rows_stays_small_per_day(spark):
    """Made-up closures: a third of them name one street. The per-day event
    sums that feed the per-street window stay within the period length."""
    from pyspark.sql import functions as F

    from closurepay.operators import intervals
    n = 30_000
    ranges = spark.range(n).select(
        F.lit(1).cast("long").alias("policy_id"),
        F.col("id").cast("int").alias("StreetClosureId"),
        F.when(F.col("id") % 3 == 0, F.lit("hot street")).otherwise(
            F.concat(F.lit("street "), (F.col("id") % 997).cast("string"))).alias("StreetName"),
        F.date_add(F.lit("2023-01-01").cast("date"), (F.col("id") % 360).cast("int")).alias("lo"),
    ).withColumn("hi", F.date_add("lo", 3))
    per_street = intervals.street_runs(ranges).groupBy("StreetName").count()
    assert per_street.agg(F.max("count")).first()[0] <= 366
    hot = intervals.street_coverage(ranges).filter(F.col("StreetName") == "hot street").first()
    # Starts every third day from 1 January to day 357, each four days long.
    assert hot["ClosedDays"] == 361
