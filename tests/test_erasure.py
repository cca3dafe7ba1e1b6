"""Owners who ask for it disappear from every stored register table."""

from __future__ import annotations

import uuid

from closurepay.operators import businesses as biz
from closurepay.operators import claims
from closurepay.plans import daily_run, erasure
from closurepay.session import new_run_dir
from closurepay.sources.tables import PLACES, TableLayout, overwrite_table

PAGES = ("page_id long, features array<struct<attributes: struct<OBJECTID: long, date_import: string, id_esek: long, "
         "ms_bayit: string, ms_mezahe_machzik_rashi: string, shem_machzik_rashi: string, shem_rechov: string, shetach: double, "
         "shimush: string, sw_taun_rishui: long, tr_hakama: long, x_coord: double, y_coord: double>, geometry: struct<x: double, y: double>>>")


def record(number, business, owner, name, street="Main", year=2022):
    return ((number, f"01/01/{year} 00:00:00", business, None, owner, name, street, 10.0, None, None, None, None, None), None)


def test_erased_owner_leaves_no_trace_and_nothing_else_changes(spark):
    # People, ids and streets are made up for the test.
    pages = [(1, [record(1, 7, " 500 ", "Ann"), record(2, 7, None, "Ann ", year=2023), record(3, 8, "", "Ann")]),
             (1, [record(4, 9, "501", "Bo"), record(5, 10, "500", None), record(6, 10, None, None, year=2023)]),
             (None, [record(7, None, "500", "Cy"), record(8, None, None, "Cy", "Side", 2023)]), (3, None)]
    tag = uuid.uuid4().hex[:8]
    layout = TableLayout(raw=f"raw_{tag}", clean=f"clean_{tag}", compensation=f"paid_{tag}", location=new_run_dir(spark, "tables"))
    documents = spark.createDataFrame(pages, PAGES)
    overwrite_table(documents, layout.raw_business_documents, layout)
    daily_run.write_clean_businesses(spark, layout)
    overwrite_table(claims.register_history(biz.data_records(documents)), layout.business_history, layout)
    tables = (layout.raw_business_documents, layout.clean_businesses, layout.business_history)
    before = {t: spark.table(t).count() for t in tables}
    requests = spark.createDataFrame([("500",), ("500",), (None,), ("",)], "MainOwnerId string")

    def owners():
        return {r.ObjectId: (r.MainOwnerId, r.MainOwnerName) for r in biz.typed_records(spark.table(tables[0])).collect()}

    expected = {1: (None, None), 2: (None, None), 3: ("", "Ann"), 4: ("501", "Bo"), 5: (None, None), 6: (None, None),
                7: (None, None), 8: (None, "Cy")}
    for _ in range(2):
        erasure.erase_owners(spark, layout, requests)
        assert owners() == expected
        assert {r.BusinessId: r.MainOwnerName for r in spark.table(layout.clean_businesses).collect()} == {
            7: None, 8: "Ann", 9: "Bo", 10: None, None: "Cy"}
        assert {t: spark.table(t).count() for t in tables} == before
    for table in tables:
        assert sorted(spark.table(f"{table}_{place}").count() for place in PLACES) == [0, before[table]]
        for place in PLACES:
            assert not any("500" in str(r) for r in spark.table(f"{table}_{place}").collect())
