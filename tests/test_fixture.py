"""A small hand-built case with every edge rule, and its expected results.

All rows are made up for the test. Closures: rows 1 and 2 overlap on one day
and row 2 needs trimming and ends at midnight; rows 3 and 4 are clipped to the
year; row 5 starts during 31 December after midnight; row 6 has no end; row 7
ends before it starts; rows 8 and 11 miss a street; row 9 is outside the year;
row 10 has no start. Businesses: 1 moved street, 2 ties on date and exceeds the
cap, 3 has an undated version, 4 has no area, 5 has zero area, 7 is on a street
never closed, 8 is empty, 9 differs in letter case, and two records have no
business id.
"""

from __future__ import annotations

import csv
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closurepay.operators import businesses as biz
from closurepay.operators import closures as clo
from closurepay.operators import compensation as comp
from closurepay.operators.closures import EXPORT_COLUMNS
from closurepay.sources.files import REGISTER_DOCUMENT_SCHEMA

CLOSURES_CSV = """ID,id_rechov,me_k_rechov,me_shem_rechov,ad_k_rechov,ad_shem_rechov,tr_from,tr_to,k_sug,t_sug,k_sgira,shaot,sw_laila
1,101,10,Alder,20,Birch,01/03/2023 7:00,03/03/2023 18:00,1,works,1,day,no
2,102,10," Alder ",10,Alder,03/03/2023 22:00,05/03/2023 0:00,1,works,2,night,yes
3,103,30,Cedar,30,Cedar,30/12/2022 8:00,02/01/2023 8:00,1,works,1,day,no
4,104,30,Cedar,30,Cedar,30/12/2023 8:00,04/01/2024 8:00,1,works,1,day,no
5,105,20,Birch,20,Birch,31/12/2023 8:00,31/12/2023 17:00,2,event,1,day,no
6,106,40,Dogwood,40,Dogwood,10/06/2023 9:30,,2,event,1,"  ",no
7,107,50,Elm,50,Elm,12/07/2023 8:00,10/07/2023 8:00,1,works,1,day,no
8,108,0,0,20,Birch,01/08/2023 8:00,02/08/2023 8:00,1,works,1,day,no
9,109,10,Alder,20,Birch,01/05/2022 8:00,02/05/2022 8:00,1,works,1,day,no
10,110,10,Alder,10,Alder,,05/09/2023 8:00,1,works,1,day,no
11,111,60,"  ",10,Alder,01/10/2023 8:00,01/10/2023 9:00,1,works,1,day,no
"""

# OBJECTID, id_esek, date_import, shem_rechov, shetach
BUSINESSES = [
    (1, 1, "01/01/2024 10:00:00", "Birch", 20.0),
    (2, 1, "02/01/2024 10:00:00", " Alder ", 50.0),
    (3, 2, "02/01/2024 10:00:00", "Alder", 90.0),
    (4, 2, "02/01/2024 10:00:00", "Alder", 250.0),
    (5, 3, "02/01/2024 10:00:00", "Birch", 100.0),
    (6, 3, None, "Birch", 1.0),
    (7, 4, "02/01/2024 10:00:00", "Cedar", None),
    (8, 5, "02/01/2024 10:00:00", "Dogwood", 0.0),
    (9, 6, "02/01/2024 10:00:00", "Elm", 12.5),
    (10, 7, "02/01/2024 10:00:00", "Fir", 30.0),
    (11, 8, None, None, None),
    (12, None, "02/01/2024 10:00:00", "Birch", 10.0),
    (13, None, "02/01/2024 10:00:00", "Birch", 40.0),
    (14, 9, "02/01/2024 10:00:00", "alder", 30.0),
]

EXPECTED_BUSINESSES = {
    1: ("Alder", 50.0, 5, 25000.0, 500.0, 5000.0),
    2: ("Alder", 250.0, 5, 50000.0, 200.0, 10000.0),
    3: ("Birch", 100.0, 3, 30000.0, 300.0, 10000.0),
    4: ("Cedar", None, 4, 40000.0, None, 10000.0),
    5: ("Dogwood", 0.0, 1, 0.0, None, 0.0),
    6: ("Elm", 12.5, 3, 3750.0, 300.0, 1250.0),
    None: ("Birch", 40.0, 3, 12000.0, 300.0, 4000.0),
}

EXPECTED_STREETS = {
    "Alder": (2, 300.0, 10, 75000.0, 250.0, 37500.0),
    "Birch": (1, 140.0, 6, 42000.0, 300.0, 42000.0),
    "Cedar": (1, None, 4, 40000.0, None, 40000.0),
    "Dogwood": (1, 0.0, 1, 0.0, None, 0.0),
    "Elm": (1, 12.5, 3, 3750.0, 300.0, 3750.0),
}

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in EXPORT_COLUMNS])


def raw_closures(spark, extra_rows=(), replace=None):
    rows = list(csv.reader(io.StringIO(CLOSURES_CSV)))[1:]
    rows = [[v if v != "" else None for v in r] for r in rows]
    if replace:
        for (i, col), value in replace.items():
            rows[i][EXPORT_COLUMNS.index(col)] = value
    return spark.createDataFrame(rows + [list(r) for r in extra_rows], RAW_SCHEMA)


def register_pages(spark, records=BUSINESSES, hakama=None):
    features = []
    for i, (oid, bid, imported, street, area) in enumerate(records):
        attributes = {"OBJECTID": oid, "date_import": imported, "id_esek": bid, "shem_rechov": street,
                      "shetach": area, "tr_hakama": (hakama or {}).get(i)}
        features.append({"attributes": attributes, "geometry": None})
    schema = T.StructType([T.StructField("page_id", T.LongType())] + REGISTER_DOCUMENT_SCHEMA.fields)
    return spark.createDataFrame([(1, features, False, None)], schema)


def business_rows(df):
    return {r["BusinessId"]: (r["StreetName"], r["Area"], r["CompensatedDays"], r["TotalCompensation"],
                              r["CostPerArea"], r["AverageDailyCompensation"]) for r in df.collect()}


def run(spark, policy=comp.STANDARD_2023, closures=None, pages=None):
    clean = clo.clean_closures(closures if closures is not None else raw_closures(spark))
    firms = biz.clean_businesses(pages if pages is not None else register_pages(spark))
    return comp.business_compensation(firms, clean, policy)


def total(df):
    return df.agg(F.sum("TotalCompensation")).first()[0]


def test_stage_counts(spark):
    raw = raw_closures(spark)
    clean = clo.clean_closures(raw)
    assert raw.count() == 11
    assert clean.count() == 9
    assert clo.inverted_closures(clean).count() == 1
    pages = register_pages(spark)
    assert biz.flatten_features(pages).count() == 14
    assert biz.data_records(pages).count() == 13
    assert biz.clean_businesses(pages).count() == 9


def test_business_compensation(spark):
    assert business_rows(run(spark)) == EXPECTED_BUSINESSES


def test_street_compensation(spark):
    streets = comp.street_compensation(run(spark)).collect()
    got = {r["StreetName"]: tuple(r[c] for c in comp.STREET_COLUMNS[1:]) for r in streets}
    assert got == EXPECTED_STREETS
    assert sum(v[3] for v in got.values()) == 160750.0


def test_include_last_day(spark):
    result = run(spark, comp.STANDARD_2023.with_changes(include_last_day=True))
    assert business_rows(result)[3][2] == 4
    assert total(result) == 174750.0


def test_unknown_area_unpaid(spark):
    rows = business_rows(run(spark, comp.STANDARD_2023.with_changes(null_area="null")))
    assert rows[4][2] == 4 and rows[4][3] is None
    assert sum(v[3] for v in rows.values() if v[3] is not None) == 120750.0


def test_drop_inverted(spark):
    result = run(spark, comp.STANDARD_2023.with_changes(inverted="drop"))
    assert 6 not in business_rows(result)
    assert total(result) == 157000.0


def test_repeated_permit_id(spark):
    extra = [("12", "101", "20", "Birch", "20", "Birch", "01/11/2023 8:00", "02/11/2023 8:00",
              "1", "works", "1", "day", "no")]
    closures = raw_closures(spark, extra_rows=extra)
    assert total(run(spark, closures=closures)) == 160750.0
    keep_all = run(spark, comp.STANDARD_2023.with_changes(repeated_ids="keep_all"), closures=closures)
    assert business_rows(keep_all)[3][2] == 5
    assert total(keep_all) == 188750.0


def test_negative_area(spark):
    records = [r if r[0] != 9 else (9, 6, "02/01/2024 10:00:00", "Elm", -5.0) for r in BUSINESSES]
    rows = business_rows(run(spark, pages=register_pages(spark, records)))
    assert rows[6][3] == -1500.0 and rows[6][4] is None


def test_impossible_end_date_gives_one_day(spark):
    closures = raw_closures(spark, replace={(0, "tr_to"): "31/02/2023 7:05"})
    clean = clo.clean_closures(closures).filter(F.col("ObjectId") == 1).first()
    assert clean["ClosureEndTimestamp"] == clean["ClosureStartTimestamp"] == dt.datetime(2023, 3, 1, 7, 0)


def test_establishment_dates(spark):
    pages = register_pages(spark, BUSINESSES[:3], hakama={0: 0, 1: -86400000, 2: 1577829600000})
    dates = {r["ObjectId"]: r["EstablishmentDate"] for r in biz.data_records(pages).collect()}
    assert dates == {1: None, 2: dt.date(1969, 12, 31), 3: dt.date(2019, 12, 31)}


def test_empty_register(spark):
    schema = T.StructType([T.StructField("page_id", T.LongType())] + REGISTER_DOCUMENT_SCHEMA.fields)
    pages = spark.createDataFrame([(1, [], False, None)], schema)
    assert biz.clean_businesses(pages).count() == 0
    assert run(spark, pages=pages).count() == 0


@pytest.mark.parametrize("name", ["Alder", "שדרות הדקל"])
def test_names_survive(spark, name):
    records = [(1, 1, "02/01/2024 10:00:00", name, 10.0)]
    extra = [("20", "201", "70", name, "70", name, "05/05/2023 8:00", "06/05/2023 8:00",
              "1", "works", "1", "day", "no")]
    rows = business_rows(run(spark, closures=raw_closures(spark, extra_rows=extra),
                             pages=register_pages(spark, records)))
    assert rows[1][0] == name


def test_establishment_date_in_another_zone(spark):
    pages = register_pages(spark, BUSINESSES[:3], hakama={0: 0, 1: -86400000, 2: 1577829600000})
    dates = {r["ObjectId"]: r["EstablishmentDate"]
             for r in biz.data_records(pages, zone="Asia/Jerusalem").collect()}
    assert dates == {1: None, 2: dt.date(1969, 12, 31), 3: dt.date(2020, 1, 1)}


def test_fail_on_unconvertible_values(spark):
    closures = raw_closures(spark, replace={(0, "tr_to"): "31/02/2023 7:05"})
    assert clo.clean_closures(closures, on_error="null").count() == 9
    with pytest.raises(Exception, match="does not convert"):
        clo.clean_closures(closures, on_error="fail").count()
    # Sentinel codes and blanks are not errors.
    assert clo.clean_closures(raw_closures(spark), on_error="fail").count() == 9
