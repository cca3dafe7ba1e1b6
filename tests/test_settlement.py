"""Statements, the growth of what is owed, and moved closures."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from closurepay.plans import jobs
from closurepay.plans import plain_sql as ref
from compare import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_development_equals_one_calculation_for_each_month(spark, table_set):
    from conftest import data_root
    base = os.path.join(data_root(), table_set)
    months = duckdb_rows(base, "SELECT DISTINCT CAST(date_trunc('month', ingested_at) AS DATE) AS m FROM closure_records "
                               "WHERE ingested_at IS NOT NULL ORDER BY m")[1]
    assert_same_rows(jobs.compensation_development(spark, base), base,
                     ref.compensation_development_sql([m.isoformat() for m, in months]), 4)


def test_statements_add_up_to_the_compensation(spark, sf0001):
    stated = jobs.compensation_statements(spark, sf0001).groupBy("BusinessId").agg(
        F.sum("Days").alias("days"), F.sum("Amount").alias("amount"))
    owed = jobs.business_compensation(spark, sf0001).select("BusinessId", "CompensatedDays", "TotalCompensation")
    assert {(r[0], r[1], round(r[2], 4)) for r in stated.collect()} == {(r[0], r[1], round(r[2], 4)) for r in owed.collect()}


def test_shifts_do_not_multiply_the_rows(spark, sf0001):
    plan = jobs.closure_shift_savings(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "posexplode" not in plan


def test_development_repeats_no_row_for_later_months(spark):
    """Changes are exploded by street and by event only; landing months without news add no rows."""
    from conftest import data_root
    plan = jobs.compensation_development(spark, os.path.join(data_root(), "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    exploded = [line for line in plan.splitlines() if "Generate explode(" in line]
    assert exploded and not any("filter(" in line or "sequence(" in line for line in exploded)
