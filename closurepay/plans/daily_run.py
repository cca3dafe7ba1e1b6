"""The scheduled daily run: landed files to raw, clean and compensation tables.

Steps run in dependency order and each fully replaces its table:

1. ``raw_closures`` – closure export CSV files, every column as text; lines that
   arrived damaged are reported beside it.
2. ``raw_business_documents`` – register responses that carry records; failed and
   damaged responses and the register's completeness are published beside them, and
   an incomplete register flags the compensation step with a warning.
3. ``clean_closures`` – from (1) only; the inverted-closure report and the
   quarantine of unconvertible values beside it.
4. ``clean_businesses`` – from (2) only, schema replaced with the rows.
5. ``compensation`` – the business table from the stored clean tables and the
   street table from its rows; both become visible at the same moment.

Restarts. After each step's table is written, a row is appended to a small run
log: the step, a fingerprint of everything it was built from, and its row
count, taken while the table is written. A step is current when its latest log row carries the expected
fingerprint and the stored table still has the logged row count; a table
written by a stopped run (no log row), built from older inputs (another
fingerprint) or partly written (another count) is not. ``run(resume=True)``
keeps the leading current steps and rewrites every step from the first stale
one on; ``run(resume=False)`` rewrites all.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import warnings
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closurepay.operators import businesses as biz
from closurepay.operators import closures as clo
from closurepay.operators import compensation as comp
from closurepay.sources.files import (DAMAGED, damaged_lines, damaged_responses, landed_file_name, read_json_documents,
                                      read_raw_csv)
from closurepay.sources.tables import TableLayout, ensure_namespace, overwrite_table, publication, table_exists

STEPS = (
    "raw_closures", "raw_business_documents", "clean_closures", "clean_businesses", "compensation",
)

# Bumped whenever a step's rules change, so stored tables are rebuilt.
RULES_VERSION = "1"

LOG_SCHEMA = T.StructType([
    T.StructField("step", T.StringType()),
    T.StructField("fingerprint", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("finished_at", T.TimestampNTZType()),
])


class IncompleteRegisterWarning(UserWarning):
    """The register had failed responses or reported more records than sent."""


@dataclass(frozen=True)
class RunInputs:
    """Folders of landed files: closure export CSVs and register JSON responses."""

    closure_files: str
    register_files: str


def _digest(*parts: str) -> str:
    return hashlib.sha256("\x1f".join(parts).encode()).hexdigest()[:32]


def listing_fingerprint(spark: SparkSession, path: str) -> str:
    """Fingerprint of a landing folder from file paths, sizes and modification
    times.

    The listing runs as a Spark job over file metadata only (the binary-file
    source reads no content unless asked) and folds entries into an
    order-independent hash, so folders with millions of files need no
    per-file round trip through the driver.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path) \
        .select("path", "length", "modificationTime")
    entry = F.xxhash64(F.col("path"), F.col("length"), F.col("modificationTime"))
    row = files.agg(F.count("*").alias("n"), F.coalesce(F.bit_xor(entry), F.lit(0)).alias("x"),
                    F.coalesce(F.sum("length"), F.lit(0)).alias("bytes")).first()
    return _digest(path, str(row["n"]), str(row["x"]), str(row["bytes"]))


def _table_for(layout: TableLayout, step: str) -> str:
    return {
        "raw_closures": layout.raw_closures,
        "raw_business_documents": layout.raw_business_documents,
        "clean_closures": layout.clean_closures,
        "clean_businesses": layout.clean_businesses,
        "compensation": layout.business_compensation,
    }[step]


def _run_log(layout: TableLayout) -> str:
    return f"{layout.compensation}.run_log"


def _fingerprints(spark: SparkSession, inputs: RunInputs, policy: comp.Policy) -> dict[str, str]:
    raw_c = _digest("raw_closures", RULES_VERSION, listing_fingerprint(spark, inputs.closure_files))
    raw_b = _digest("raw_business_documents", RULES_VERSION, listing_fingerprint(spark, inputs.register_files))
    clean_c = _digest("clean_closures", RULES_VERSION, raw_c)
    clean_b = _digest("clean_businesses", RULES_VERSION, raw_b)
    pol = json.dumps(asdict(policy), default=str, sort_keys=True)
    paid = _digest("compensation", RULES_VERSION, clean_c, clean_b, pol)
    return dict(zip(STEPS, (raw_c, raw_b, clean_c, clean_b, paid), strict=True))


def _latest_log(spark: SparkSession, layout: TableLayout) -> dict[str, tuple[str, int]]:
    name = _run_log(layout)
    if not table_exists(spark, name):
        return {}
    latest = spark.table(name).groupBy("step").agg(
        F.max(F.struct("finished_at", "fingerprint", "row_count")).alias("last"))
    # The log holds a handful of rows per run; only its latest row per step is read.
    return {r["step"]: (r["last"]["fingerprint"], r["last"]["row_count"]) for r in latest.collect()}


def _record(spark: SparkSession, layout: TableLayout, step: str, fingerprint: str, rows: int) -> None:
    ensure_namespace(spark, layout.compensation, layout)
    entry = spark.createDataFrame(
        [(step, fingerprint, int(rows), dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))], LOG_SCHEMA)
    entry.write.format(layout.fmt).mode("append").saveAsTable(_run_log(layout))


def _is_current(spark: SparkSession, layout: TableLayout, step: str, fingerprint: str,
                log: dict[str, tuple[str, int]]) -> bool:
    logged = log.get(step)
    if logged is None or logged[0] != fingerprint:
        return False
    table = _table_for(layout, step)
    if not table_exists(spark, table):
        return False
    spark.catalog.refreshTable(table)
    return spark.table(table).count() == logged[1]


# ---------------------------------------------------------------- the steps

def ingest_closure_files(spark: SparkSession, path: str, layout: TableLayout) -> int:
    """Store every sound closure line unchanged, as text; returns the row count.

    Lines with too few or too many fields go to a report with their file's name. They
    are counted while the others are written, so files without any are read once.
    """
    lines, seen = read_raw_csv(spark, path, with_damaged=True), Observation()
    sound = lines.observe(seen, F.count(DAMAGED).alias("damaged")).filter(F.col(DAMAGED).isNull()).drop(DAMAGED)
    rows = overwrite_table(sound, layout.raw_closures, layout)
    report = damaged_lines(lines if seen.get["damaged"] else spark.createDataFrame([], lines.schema))
    overwrite_table(report, layout.damaged_closure_lines, layout)
    return rows


def ingest_business_register(spark: SparkSession, path: str, layout: TableLayout) -> int:
    """Store the register responses that carry records; failed responses (NULL
    features or an error body) and damaged ones (cut off) go to report
    tables, and the completeness verdict, which counts both as failed, is published
    beside them. Returns the stored count."""
    docs = read_json_documents(spark, path, with_damaged=True).withColumn("source_file", landed_file_name())
    overwrite_table(damaged_responses(docs), layout.damaged_responses, layout)
    failed = docs.filter((F.col("features").isNull() | F.col("error").isNotNull()) & F.col(DAMAGED).isNull()).select(
        "source_file", F.col("error.code").alias("error_code"),
        F.col("error.message").alias("error_message"))
    overwrite_table(failed, f"{layout.raw}.failed_register_responses", layout)
    publish_register_completeness(spark, docs.drop(DAMAGED), layout)
    return overwrite_table(docs.filter(F.col("features").isNotNull()).drop(DAMAGED), layout.raw_business_documents, layout)


def register_completeness_table(layout: TableLayout) -> str:
    return f"{layout.raw}.register_completeness"


def publish_register_completeness(spark: SparkSession, docs: DataFrame, layout: TableLayout) -> bool:
    """Store the one-row completeness check of the fetched register and return
    whether it is complete. Landed file names number the pages: the last page is
    the one with the highest last number in its name."""
    number = F.regexp_extract("source_file", r"(\d+)\D*$", 1).try_cast("decimal(38,0)")
    pages = docs if "page_id" in docs.columns else docs.withColumn("page_id", F.struct(number.alias("number"), "source_file"))
    overwrite_table(biz.register_completeness(pages), register_completeness_table(layout), layout)
    return bool(spark.table(register_completeness_table(layout)).first()["Complete"])


def register_is_complete(spark: SparkSession, layout: TableLayout) -> bool:
    name = register_completeness_table(layout)
    return table_exists(spark, name) and bool(spark.table(name).first()["Complete"])


def write_clean_closures(spark: SparkSession, layout: TableLayout, raw: DataFrame | None = None) -> int:
    """Clean closures from the raw table (or ``raw``), with the inverted-closure
    report and the quarantine of values that do not convert."""
    raw = spark.table(layout.raw_closures) if raw is None else raw
    rows = overwrite_table(clo.clean_closures(raw).select(*clo.CLEAN_COLUMNS), layout.clean_closures, layout)
    overwrite_table(clo.inverted_closures(spark.table(layout.clean_closures)), layout.inverted_closures, layout)
    overwrite_table(clo.unparseable_closure_values(raw), layout.quarantine, layout)
    return rows


def write_clean_businesses(spark: SparkSession, layout: TableLayout, documents: DataFrame | None = None) -> int:
    """Clean businesses from the raw documents (or ``documents``)."""
    documents = spark.table(layout.raw_business_documents) if documents is None else documents
    return overwrite_table(biz.clean_businesses(documents).select(*biz.CLEAN_COLUMNS), layout.clean_businesses, layout)


def write_compensation(spark: SparkSession, layout: TableLayout, policy: comp.Policy = comp.STANDARD_2023,
                       firms: DataFrame | None = None, closures: DataFrame | None = None) -> int:
    """Publish business and street compensation from the stored clean tables (or
    those given); returns the number of business rows. When the register was
    incomplete the tables are still written, and a warning flags the run."""
    if not register_is_complete(spark, layout):
        warnings.warn("the fetched business register is incomplete; compensation may miss businesses",
                      IncompleteRegisterWarning, stacklevel=2)
    totals = comp.business_compensation(spark.table(layout.clean_businesses) if firms is None else firms,
                                        spark.table(layout.clean_closures) if closures is None else closures, policy)
    with publication(spark, layout.current_run, layout) as run:
        rows = run.write(layout.business_compensation, totals.select(*comp.BUSINESS_COLUMNS))
        stored = run.read(layout.business_compensation).withColumn(comp.POLICY_KEY, F.lit(policy.policy_id))
        run.write(layout.street_compensation, comp.street_compensation(stored).select(*comp.STREET_COLUMNS))
    return rows


def _execute(spark: SparkSession, step: str, inputs: RunInputs, layout: TableLayout,
             policy: comp.Policy) -> int:
    if step == "raw_closures":
        return ingest_closure_files(spark, inputs.closure_files, layout)
    if step == "raw_business_documents":
        return ingest_business_register(spark, inputs.register_files, layout)
    if step == "clean_closures":
        return write_clean_closures(spark, layout)
    if step == "clean_businesses":
        return write_clean_businesses(spark, layout)
    return write_compensation(spark, layout, policy)


def stale_steps(spark: SparkSession, inputs: RunInputs, layout: TableLayout,
                policy: comp.Policy = comp.STANDARD_2023) -> list[str]:
    """Steps a resumed run would rewrite: the first stale step and all after it."""
    prints = _fingerprints(spark, inputs, policy)
    log = _latest_log(spark, layout)
    for i, step in enumerate(STEPS):
        if not _is_current(spark, layout, step, prints[step], log):
            return list(STEPS[i:])
    return []


def run(spark: SparkSession, inputs: RunInputs, layout: TableLayout,
        policy: comp.Policy = comp.STANDARD_2023, resume: bool = False) -> DataFrame:
    """Run the daily job and return the stored business compensation table.

    Any failing step raises at once, leaving later tables untouched.
    """
    prints = _fingerprints(spark, inputs, policy)
    todo = stale_steps(spark, inputs, layout, policy) if resume else list(STEPS)
    for step in todo:
        rows = _execute(spark, step, inputs, layout, policy)
        _record(spark, layout, step, prints[step], rows)
    return spark.table(layout.business_compensation)


def export_gold_csv(spark: SparkSession, layout: TableLayout, dest: str) -> DataFrame:
    """Deliver both compensation tables as CSV with a header; returns the
    business export read back with its column types."""
    from closurepay.sources.files import export_csv, read_csv_export

    business = spark.table(layout.business_compensation)
    export_csv(business, f"{dest}/business_compensation")
    export_csv(spark.table(layout.street_compensation), f"{dest}/street_compensation")
    return read_csv_export(spark, f"{dest}/business_compensation", business.schema)
