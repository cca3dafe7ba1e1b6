"""Landed files of which some arrived damaged: sound records are stored, the others reported."""

from __future__ import annotations

import gzip
import json
import uuid

from closurepay.operators.closures import EXPORT_COLUMNS
from closurepay.plans import daily_run
from closurepay.session import new_run_dir
from closurepay.sources.files import read_raw_csv
from closurepay.sources.tables import TableLayout


def test_sound_records_are_stored_and_damaged_ones_reported(spark, tmp_path):
    closures, register = tmp_path / "closures", tmp_path / "register"
    closures.mkdir()
    register.mkdir()
    # Deliberately damaged lines, made up for the test.
    head, rest = ",".join(EXPORT_COLUMNS), ",1,5,Main,6,Side,01/05/2023 8:00,,1,t"
    (closures / "closures 1.csv").write_text("\n".join([
        head, f'1{rest},1,"two\nlines, ""quoted""",no', f"2{rest},1,x", f'3{rest},1,"a, b",no,more,', f",{rest[1:]},1,,", "5", ""]))
    (closures / "closures_2.csv").write_text(f"{head}\n6{rest},,,\n")
    page = json.dumps({"features": [{"attributes": {"OBJECTID": i, "id_esek": i}} for i in range(3)], "exceededTransferLimit": False})
    for name, text in {"page_9.json": page, "page_10.json": page.replace("false", "true"), "cut.json": page[:70],
                       "error.json": '{"error": {"code": 500, "message": "busy"}}'}.items():
        (register / name).write_text(text)
    tag = uuid.uuid4().hex[:8]
    layout = TableLayout(raw=f"raw_{tag}", location=new_run_dir(spark, "tables"))

    def rows(name: str, *columns: str) -> list[tuple]:
        return sorted(map(tuple, spark.table(name).select(*columns).collect()), key=repr)

    for _ in range(2):
        assert daily_run.ingest_closure_files(spark, str(closures), layout) == 3
        assert daily_run.ingest_business_register(spark, str(register), layout) == 2
    assert rows(layout.raw_closures, "ID", "shaot", "source_file") == [
        ("1", 'two\nlines, "quoted"', "closures 1.csv"), ("6", None, "closures_2.csv"), (None, None, "closures 1.csv")]
    assert rows(layout.damaged_closure_lines, "ID", "Problem", "Fields", "source_file") == [
        ("2", "too_few_fields", 12, "closures 1.csv"), ("3", "too_many_fields", 15, "closures 1.csv"),
        ("5", "too_few_fields", 1, "closures 1.csv")]
    assert rows(layout.damaged_responses, "source_file", "Problem") == [("cut.json", "broken_response")]
    assert rows(f"{layout.raw}.failed_register_responses", "source_file", "error_code") == [("error.json", 500)]
    complete = spark.table(daily_run.register_completeness_table(layout)).first()
    # The last page is number 10, not 9, and says that there is more.
    assert complete.LastPageHasMore and complete.FailedPages == 2
    (closures / "closures 1.csv").write_text(f"{head}\n7{rest},,,\n")
    assert daily_run.ingest_closure_files(spark, str(closures), layout) == 2
    assert rows(layout.damaged_closure_lines, "ID") == []


def test_compressed_files_keep_the_names_they_landed_with(spark, tmp_path):
    # Made up for the test.
    (tmp_path / "closures_1.csv.gz").write_bytes(gzip.compress(f"{','.join(EXPORT_COLUMNS)}\n7{',a' * (len(EXPORT_COLUMNS) - 1)}\n".encode()))
    row = read_raw_csv(spark, str(tmp_path)).first()
    assert row[EXPORT_COLUMNS[0]] == "7" and row.source_file == "closures_1.csv"
