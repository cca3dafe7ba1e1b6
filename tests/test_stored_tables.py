"""Tables are replaced without a moment in which readers find them missing or half written."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from closurepay.operators import compensation as comp
from closurepay.plans import jobs, stored
from closurepay.session import new_run_dir
from closurepay.sources.tables import TableLayout, overwrite_table, publication
from conftest import data_root


@pytest.fixture
def layout(spark):
    tag = uuid.uuid4().hex[:8]
    return TableLayout(raw=f"raw_{tag}", clean=f"clean_{tag}", compensation=f"paid_{tag}", location=new_run_dir(spark, "tables"))


def failing(df):
    return df.withColumn("id", F.when(F.col("id") == df.count() - 1, F.raise_error(F.lit("made-up failure"))).otherwise(F.col("id")))


def rows(spark, name):
    return sorted(map(tuple, spark.table(name).collect()))


def test_failed_write_leaves_the_old_table(spark, layout):
    name = f"{layout.raw}.numbers"
    assert overwrite_table(spark.range(5), name, layout) == 5
    with pytest.raises(Exception, match="made-up failure"):
        overwrite_table(failing(spark.range(1000)), name, layout)
    assert rows(spark, name) == [(i,) for i in range(5)]
    assert overwrite_table(spark.range(0), name, layout) == 0
    assert rows(spark, name) == []


def test_columns_change_with_the_rows(spark, layout):
    name = f"{layout.raw}.numbers"
    overwrite_table(spark.range(2), name, layout)
    overwrite_table(spark.table(name).select(F.lit("x").alias("text"), (F.col("id") * 2.5).alias("id")), name, layout)
    assert spark.table(name).dtypes == [("text", "string"), ("id", "double")]
    assert rows(spark, name) == [("x", 0.0), ("x", 2.5)]
    overwrite_table(spark.table(name).select("id"), name, layout)
    assert spark.table(name).columns == ["id"]


def test_tables_of_a_run_switch_together(spark, layout):
    one, two = f"{layout.compensation}.one", f"{layout.compensation}.two"

    def publish(size: int, second=None) -> None:
        with publication(spark, layout.current_run, layout) as run:
            assert run.write(one, spark.range(size)) == size
            if size > 3:
                # Readers still see the run before, although one table is complete.
                assert len(rows(spark, one)) == len(rows(spark, two)) == 3
            run.write(two, spark.range(size) if second is None else second)
            assert run.read(one).count() == size

    publish(3)
    with pytest.raises(Exception, match="made-up failure"):
        publish(100, failing(spark.range(100)))
    assert len(rows(spark, one)) == len(rows(spark, two)) == 3
    assert spark.table(f"{one}_runs").count() == 3
    publish(7)
    assert len(rows(spark, one)) == len(rows(spark, two)) == 7
    with pytest.raises(ValueError, match="columns"), publication(spark, layout.current_run, layout) as run:
        run.write(one, spark.range(1).withColumnRenamed("id", "other"))
    assert len(rows(spark, one)) == 7


def test_jobs_store_what_they_return(spark):
    base = os.path.join(data_root(), "sf0.001")
    layout = stored.session_layout(spark)
    for name, table in (("business_compensation", layout.business_compensation), ("street_compensation", layout.street_compensation),
                        ("clean_closures", layout.clean_closures), ("quarantine_unparseable_closures", layout.quarantine)):
        direct = sorted(map(repr, getattr(jobs, name)(spark, base).collect()))
        for _ in range(2):
            getattr(stored, name)(spark, base)
            found = spark.table(table).select(getattr(jobs, name)(spark, base).columns).collect()
            if "compensation" in name:
                assert len(found) == len(direct)
            else:
                assert sorted(map(repr, found)) == direct
    totals = [spark.table(t).agg(F.sum("TotalCompensation")).first()[0] for t in (layout.business_compensation, layout.street_compensation)]
    assert totals[0] == pytest.approx(totals[1])
    assert spark.table(layout.inverted_closures).count() == jobs.report_inverted_closures(spark, base).count()
    assert spark.table(layout.business_compensation).columns == comp.BUSINESS_COLUMNS
