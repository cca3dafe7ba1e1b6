"""Values that look almost right must not convert."""

from __future__ import annotations

from pyspark.sql import functions as F

from closurepay.functions import parsing
from closurepay.operators.compensation import street_compensation, street_totals, business_compensation
from closurepay.plans import jobs
from closurepay.sources.files import read_raw_csv


def test_line_breaks_and_leap_seconds_give_null(spark):
    # Deliberately malformed values, made up for this test.
    row = spark.createDataFrame([("12\n", "12\r\n", "01/03/2023 7:45\n", "01/03/2023 10:00:60", 1_700_000_000_000_000_000)],
                                "a string, b string, c string, d string, e long").select(
        parsing.strict_int("a"), parsing.strict_int("b"), parsing.closure_timestamp("c"), parsing.import_timestamp("d"),
        parsing.epoch_millis_to_date("e"), parsing.epoch_millis_to_date("e", "Asia/Jerusalem")).first()
    assert list(row) == [None] * 6


def test_bad_values_are_reported(spark):
    row = spark.createDataFrame([("12\n", "01/03/2023 7:45\n")], "a string, b string").select(
        parsing.is_bad_int("a"), parsing.is_bad_closure_timestamp("b")).first()
    assert list(row) == [True, True]


def test_landed_file_keeps_its_name(spark, tmp_path):
    name = "closures סגירות 1+2.csv"
    (tmp_path / name).write_text("ID\n7\n", encoding="utf-8")
    assert [r.source_file for r in read_raw_csv(spark, str(tmp_path)).select("source_file").collect()] == [name]


def test_street_totals_equal_the_sum_of_businesses(spark, odd):
    closures, firms = jobs._clean_closures(spark, odd), jobs._clean_businesses(spark, odd)
    direct = street_compensation(business_compensation(firms, closures))
    early = street_totals(firms, closures)
    both = direct.alias("a").join(early.alias("b"), "StreetName", "full")
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) | (F.abs(F.col(f"a.{c}") - F.col(f"b.{c}")) < 1e-6 * F.abs(F.col(f"a.{c}")))
            for c in ("AffectedBusinesses", "TotalBusinessArea", "CompensatedBusinessDays", "TotalCompensation")]
    assert both.count() > 0
    for condition in same:
        assert both.filter(~F.coalesce(condition, F.lit(False))).count() == 0
