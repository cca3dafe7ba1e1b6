"""The core jobs as they run in production: each replaces its tables and returns the stored rows.

The tables of a session lie in one folder below its shared folder. The same rules
as plain DataFrames, without storage, are in :mod:`closurepay.plans.jobs`.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from closurepay.operators import closures as clo
from closurepay.operators import settlement
from closurepay.plans import daily_run, jobs
from closurepay.session import new_run_dir
from closurepay.sources.tables import TableLayout, overwrite_table, publication


@lru_cache(maxsize=8)
def _layout_of(spark: SparkSession, application: str) -> TableLayout:
    return TableLayout(location=new_run_dir(spark, "tables"))


def session_layout(spark: SparkSession) -> TableLayout:
    """Where the jobs of this session keep their tables."""
    return _layout_of(spark, spark.sparkContext.applicationId)


def clean_closures(spark: SparkSession, base: str) -> DataFrame:
    """Replace the clean closures, with the report of inverted ones and the quarantine beside them."""
    layout = session_layout(spark)
    daily_run.write_clean_closures(spark, layout, jobs.raw_closures(spark, base))
    return spark.table(layout.clean_closures)


def clean_businesses(spark: SparkSession, base: str) -> DataFrame:
    """Replace the clean businesses: one current record each."""
    layout = session_layout(spark)
    daily_run.write_clean_businesses(spark, layout, jobs.register_pages(spark, base))
    return spark.table(layout.clean_businesses)


def quarantine_unparseable_closures(spark: SparkSession, base: str) -> DataFrame:
    """Replace the quarantine of closure values that do not convert."""
    layout = session_layout(spark)
    overwrite_table(clo.unparseable_closure_values(jobs.raw_closures(spark, base)), layout.quarantine, layout)
    return spark.table(layout.quarantine)


def register_completeness_check(spark: SparkSession, base: str) -> DataFrame:
    """Publish whether the fetched register is complete; compensation runs read this and warn."""
    layout = session_layout(spark)
    daily_run.publish_register_completeness(spark, jobs.register_pages(spark, base), layout)
    return spark.table(daily_run.register_completeness_table(layout))


def _publish_compensation(spark: SparkSession, base: str) -> TableLayout:
    layout = session_layout(spark)
    daily_run.publish_register_completeness(spark, jobs.register_pages(spark, base), layout)
    clean_closures(spark, base)
    clean_businesses(spark, base)
    daily_run.write_compensation(spark, layout)
    return layout


def business_compensation(spark: SparkSession, base: str) -> DataFrame:
    """Publish both compensation tables for 2023; returns what each business is owed."""
    return spark.table(_publish_compensation(spark, base).business_compensation)


def street_compensation(spark: SparkSession, base: str) -> DataFrame:
    """Publish both compensation tables for 2023; returns the sums per street."""
    return spark.table(_publish_compensation(spark, base).street_compensation)


def compensation_statements(spark: SparkSession, base: str) -> DataFrame:
    """Publish the statements of 2023 with the permits behind each closed period; returns the statements."""
    layout = session_layout(spark)
    clean_closures(spark, base)
    clean_businesses(spark, base)
    with publication(spark, layout.current_statements, layout) as run:
        run.write(layout.statement_permits, settlement.permits_by_period(spark.table(layout.clean_closures)))
        run.write(layout.statements, settlement.statements(
            run.read(layout.statement_permits), spark.table(layout.clean_businesses)))
    return spark.table(layout.statements)
