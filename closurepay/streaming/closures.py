"""Structured Streaming over landed closure rows.

The source is a folder that receives closure row files (all 15 raw columns,
declared schema, never inferred). Each job keeps its progress in a checkpoint
folder, so a stopped query restarts from the last committed batch:

* :func:`start_ingest` appends rows unchanged through the Parquet file sink,
  whose metadata log makes a batch visible only once it is complete: a batch
  interrupted mid-write is redone, never doubled.
* :func:`start_clean` cleans each batch and writes it, with its inverted-closure
  report, into folders named by batch id, replaced whole on a replay.
* :func:`start_closed_days` keeps the date range of each permit and street in the
  query's state store and, after each batch, recomputes closed days and
  compensation for the streets whose ranges it changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from closurepay.operators import closures as clo
from closurepay.plans.incremental import StreetCompensation, date_ranges
from closurepay.sources.files import RAW_CLOSURE_STREAM_SCHEMA


def closure_stream(spark: SparkSession, landing: str, fmt: str = "parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of newly landed closure files, with the declared all-text schema
    (plus the landing metadata)."""
    reader = spark.readStream.schema(RAW_CLOSURE_STREAM_SCHEMA).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).option("multiLine", True).option("escape", '"')
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")


def start_ingest(spark: SparkSession, landing: str, table_path: str, checkpoint: str,
                 max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Append landed rows unchanged to the raw closure table (exactly once)."""
    rows = closure_stream(spark, landing, max_files_per_trigger=max_files_per_trigger)
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint) \
        .option("path", table_path).outputMode("append")
    return _trigger(writer, available_now).start()


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """The raw table as committed by the file sink (its log, not a folder listing)."""
    return spark.read.schema(RAW_CLOSURE_STREAM_SCHEMA).parquet(table_path)


def start_clean(spark: SparkSession, landing: str, clean_path: str, report_path: str,
                checkpoint: str, max_files_per_trigger: int | None = None,
                available_now: bool = True) -> StreamingQuery:
    """Clean each batch of landed rows into the clean closure table, reporting
    inverted closures as they arrive. Late rows are cleaned like any other."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        clean = clo.clean_closures(batch).select(*clo.CLEAN_COLUMNS).persist()
        clean.write.mode("overwrite").parquet(f"{clean_path}/batch_id={batch_id}")
        clo.inverted_closures(clean).write.mode("overwrite").parquet(f"{report_path}/batch_id={batch_id}")
        clean.unpersist()

    rows = closure_stream(spark, landing, max_files_per_trigger=max_files_per_trigger)
    writer = rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def read_batches(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(path).select(*columns)


def start_closed_days(spark: SparkSession, landing: str, state: StreetCompensation, checkpoint: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep ``state`` current with the rows that land.

    The query's own state holds the date range of every permit and street, in Spark's
    state store. Only ranges that a batch touches leave it, and only their streets are
    recomputed. A batch that is repeated after a stop changes nothing.
    """
    ranges = date_ranges(closure_stream(spark, landing, max_files_per_trigger=max_files_per_trigger), state.policy)
    writer = ranges.writeStream.outputMode("update").foreachBatch(lambda batch, _: state.add_ranges(batch)) \
        .option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()
