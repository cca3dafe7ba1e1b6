"""Tables kept current batch by batch equal a full rebuild, and a batch leaves other buckets alone."""

from __future__ import annotations

import os
import random
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closurepay.operators import businesses as biz
from closurepay.operators import closures as clo
from closurepay.operators import compensation as comp
from closurepay.plans import incremental, jobs
from closurepay.sources.bucketed import BucketedTable
from closurepay.sources.files import RAW_CLOSURE_STREAM_SCHEMA
from closurepay.streaming import closures as streams
from conftest import data_root

RANGES = "StreetClosureId int, StreetName string, first date, second date"


def files_of(table: BucketedTable) -> dict[str, set[tuple]]:
    """Name, time and size of each bucket's files."""
    found = {}
    for entry in os.scandir(table.path):
        if entry.name.startswith("_bucket="):
            found[entry.name] = {(f.name, f.stat().st_mtime_ns, f.stat().st_size) for f in os.scandir(entry.path)}
    return found


def same(a: DataFrame, b: DataFrame) -> bool:
    return a.exceptAll(b.select(a.columns)).count() == 0 and b.select(a.columns).exceptAll(a).count() == 0


def test_a_batch_rewrites_its_own_buckets_only(spark, tmp_path):
    schema = spark.createDataFrame([], "k int, v string").schema
    table = BucketedTable(spark, str(tmp_path / "t"), schema, ["k"], buckets=16)
    assert table.read().count() == 0
    table.merge(spark.range(200).select(F.col("id").cast("int").alias("k"), F.lit("old").alias("v")), DataFrame.distinct)
    before = files_of(table)
    news = spark.createDataFrame([(7, "new"), (None, "no key")], schema)
    touched = {f"_bucket={b}" for b in table.buckets_of(news)}
    for _ in range(2):
        table.merge(news, lambda rows: rows.groupBy("k").agg(F.min("v").alias("v")))
    after = files_of(table)
    assert {b for b in after if after[b] != before.get(b)} == touched and len(before) == 16
    assert {r.k: r.v for r in table.read().collect()} == {i: "new" if i == 7 else "old" for i in range(200)} | {None: "no key"}
    # A bucket may lose all its rows.
    everything = table.read().select("k").filter("k IS NOT NULL")
    table.replace(everything, spark.createDataFrame([(3, "last")], schema))
    assert sorted(map(repr, map(tuple, table.read().collect()))) == ["(3, 'last')", "(None, 'no key')"]


@pytest.mark.parametrize(("repeated_ids", "days"), [("one", 3), ("keep_all", 7)])
def test_ranges_of_a_repeated_permit(spark, tmp_path, repeated_ids, days):
    state = incremental.StreetCompensation(spark, str(tmp_path), replace(comp.STANDARD_2023, repeated_ids=repeated_ids), buckets=4)
    for first, last in [(1, 3), (10, 13)]:
        state.add_ranges(spark.createDataFrame([(1, "Main", date(2023, 5, first), date(2023, 5, last))], RANGES))
    assert [r.ClosedDays for r in state.closed.read().collect()] == [days]


def test_a_batch_is_applied_after_it_failed_halfway(spark, tmp_path, monkeypatch):
    firms = spark.createDataFrame([(1, "Main", 10.0), (2, "Side", 20.0)], "BusinessId long, StreetName string, Area double")
    state = incremental.StreetCompensation(spark, str(tmp_path), businesses=firms, buckets=4)
    batch = spark.createDataFrame([(1, "Main", date(2023, 5, 1), date(2023, 5, 3))], RANGES)
    with monkeypatch.context() as broken:
        broken.setattr(state.business, "replace", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            state.add_ranges(batch)
    state.add_ranges(batch)
    assert [(r.BusinessId, r.TotalCompensation) for r in state.business.read().collect()] == [(1, 3000.0)]
    assert [(r.StreetName, r.TotalCompensation) for r in state.street.read().collect()] == [("Main", 3000.0)]
    before = files_of(state.business)
    state.add_ranges(batch)
    assert files_of(state.business) == before


def test_shuffled_batches_equal_a_rebuild(spark, tmp_path):
    base = os.path.join(data_root(), "sf0.001")
    raw = jobs.raw_closures(spark, base)
    state = incremental.StreetCompensation(spark, str(tmp_path), businesses=biz.clean_businesses(jobs.register_pages(spark, base)), buckets=8)
    parts = [0, 1, 2, 1]
    random.Random(2).shuffle(parts)
    for part in parts:
        state.add(raw.filter(F.pmod(F.xxhash64("ID"), F.lit(3)) == part))
    assert same(state.business.read(), jobs.business_compensation(spark, base))
    assert same(state.closed.read(), jobs.street_closed_day_counts(spark, base))
    street = {r.StreetName: r for r in jobs.street_compensation(spark, base).collect()}
    found = state.street.read().collect()
    assert len(found) == len(street)
    for row in found:
        assert row.TotalCompensation == pytest.approx(street[row.StreetName].TotalCompensation)
        assert row.AffectedBusinesses == street[row.StreetName].AffectedBusinesses


def test_stream_with_late_rows_and_a_restart_equals_the_batch_job(spark, tmp_path, monkeypatch):
    base = os.path.join(data_root(), "sf0.001")
    raw = jobs.raw_closures(spark, base).select(*[F.col(f.name).cast(f.dataType) for f in RAW_CLOSURE_STREAM_SCHEMA.fields])
    landing = str(tmp_path / "landing")
    state = incremental.StreetCompensation(spark, str(tmp_path / "state"), buckets=8)
    sizes, add = [], state.add_ranges

    def counted(batch: DataFrame) -> None:
        sizes.append(batch.count())
        add(batch)

    monkeypatch.setattr(state, "add_ranges", counted)

    def drain() -> None:
        query = streams.start_closed_days(spark, landing, state, str(tmp_path / "checkpoint"))
        query.awaitTermination()

    late = F.col("ingested_at") < F.lit("2022-06-01").cast("timestamp_ntz")
    raw.filter(~late).coalesce(1).write.mode("append").parquet(landing)
    drain()
    raw.filter(late).coalesce(1).write.mode("append").parquet(landing)
    drain()
    one = raw.filter(F.col("tr_from").like("%/2023%") & F.col("id_rechov").rlike(r"^\d+$")).join(
        clo.clean_closures(raw, keep=["ID"]).select("ID"), "ID", "left_semi").limit(1)
    one.coalesce(1).write.mode("append").parquet(landing)
    drain()
    assert same(state.closed.read(), jobs.street_closed_day_counts(spark, base))
    # Only the ranges of the one row that landed last leave the third batch.
    assert sizes[-1] <= 2 < sizes[0]


def test_each_batch_goes_through_the_state_once(spark, tmp_path):
    row = {"ID": "1", "id_rechov": "1", "me_k_rechov": "5", "me_shem_rechov": "Main", "ad_k_rechov": "6", "ad_shem_rechov": "Side",
           "tr_from": "01/05/2023 8:00"}
    landed = spark.createDataFrame([tuple(row.get(c) for c in RAW_CLOSURE_STREAM_SCHEMA.fieldNames())], RAW_CLOSURE_STREAM_SCHEMA)
    landed.write.parquet(str(tmp_path / "landing"))
    state = incremental.StreetCompensation(spark, str(tmp_path / "state"), buckets=4)
    query = streams.start_closed_days(spark, str(tmp_path / "landing"), state, str(tmp_path / "checkpoint"))
    query.awaitTermination()
    assert {r.StreetName: r.ClosedDays for r in state.closed.read().collect()} == {"Main": 1, "Side": 1}
    assert sum(p["stateOperators"][0]["numRowsUpdated"] for p in query.recentProgress if p["stateOperators"]) == 2


def test_upserts_keep_the_latest_file(spark, tmp_path):
    def row(number: str, street: str, file: str) -> tuple:
        return (number, "1", "5", street, "6", "Side", "01/05/2023 8:00", None, "1", "t", "1", None, None, file)

    schema = ", ".join(f"{c} string" for c in [*clo.EXPORT_COLUMNS, "source_file"])
    first = spark.createDataFrame([row("1", "Main", "closures_1"), row("2", "Main", "closures_1")], schema)
    second = spark.createDataFrame([row("2", "New", "closures_2"), row("3", "New", "closures_2")], schema)
    records = incremental.ClosureRecords(spark, str(tmp_path), buckets=4)
    for batch in (first, second, first, second):
        records.upsert(batch)
    assert {r.ObjectId: r.FromStreetName for r in records.table.read().collect()} == {1: "Main", 2: "New", 3: "New"}
    assert sorted(r[0] for r in records.files.read().collect()) == ["closures_1", "closures_2"]
