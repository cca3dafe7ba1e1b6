"""Landed files: the closure export (CSV), register responses (JSON) and the CSV
delivery of the compensation tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closurepay.operators.closures import EXPORT_COLUMNS

# The closure export as landed: 13 text columns plus the landing file name.
RAW_CLOSURE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in EXPORT_COLUMNS]
    + [T.StructField("source_file", T.StringType())]
)

# Full raw closure row, as appended by the ingest stream.
RAW_CLOSURE_STREAM_SCHEMA = T.StructType(
    RAW_CLOSURE_SCHEMA.fields + [T.StructField("ingested_at", T.TimestampNTZType())]
)

_ATTRIBUTES = T.StructType([
    T.StructField("OBJECTID", T.LongType()),
    T.StructField("date_import", T.StringType()),
    T.StructField("id_esek", T.LongType()),
    T.StructField("ms_bayit", T.StringType()),
    T.StructField("ms_mezahe_machzik_rashi", T.StringType()),
    T.StructField("shem_machzik_rashi", T.StringType()),
    T.StructField("shem_rechov", T.StringType()),
    T.StructField("shetach", T.DoubleType()),
    T.StructField("shimush", T.StringType()),
    T.StructField("sw_taun_rishui", T.LongType()),
    T.StructField("tr_hakama", T.LongType()),
    T.StructField("x_coord", T.DoubleType()),
    T.StructField("y_coord", T.DoubleType()),
])

# A register response document. Declared rather than inferred: inference drifts
# (an all-NULL field becomes a string, one "NaN" turns a number into text).
REGISTER_DOCUMENT_SCHEMA = T.StructType([
    T.StructField("features", T.ArrayType(T.StructType([
        T.StructField("attributes", _ATTRIBUTES),
        T.StructField("geometry", T.StructType([
            T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])),
    ]))),
    T.StructField("exceededTransferLimit", T.BooleanType()),
    T.StructField("error", T.StructType([
        T.StructField("code", T.LongType()), T.StructField("message", T.StringType())])),
])


def landed_file_name() -> Column:
    """Name of the file that a row was read from, as it was landed (Spark reports it percent-encoded).

    Files may be stored compressed: an ending ``.gz`` doesn't belong to the name.
    """
    encoded = F.regexp_replace(F.element_at(F.split(F.input_file_name(), "/"), -1), r"\.gz$", "")
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


# Holds the text of what could not be read as a whole record.
DAMAGED = "_damaged"


def read_raw_csv(spark: SparkSession, path: str, with_source_file: bool = True, with_damaged: bool = False) -> DataFrame:
    """Read landed closure export files: header row, every column as text.

    Quoted fields may hold commas, line breaks and doubled quotes (read as one
    quote); an empty field is NULL. Values are not trimmed. Each landed file is
    named ``source_file``. Lines with too few or too many fields are padded or cut,
    unless ``with_damaged`` asks for the column ``DAMAGED``: it holds the text of such a
    line, so that they can be told apart, and is NULL for sound ones.
    """
    reader = (spark.read.option("header", True).option("inferSchema", False)
              .option("multiLine", True).option("escape", '"')
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("encoding", "UTF-8"))
    schema = T.StructType([T.StructField(c, T.StringType()) for c in EXPORT_COLUMNS])
    if with_damaged:
        # All fields of a line have to be read to tell how many there are.
        reader = reader.option("columnNameOfCorruptRecord", DAMAGED).option("columnPruning", False)
        schema = schema.add(DAMAGED, T.StringType())
    df = reader.schema(schema).csv(path)
    if with_source_file:
        df = df.withColumn("source_file", landed_file_name())
    return df


def damaged_lines(lines: DataFrame) -> DataFrame:
    """Report of the damaged ones among ``lines``: (source_file, Problem, ID, Fields), one row for each."""
    unquoted = F.regexp_replace(DAMAGED, r'"[^"]*"', "")
    fields = F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","), F.lit(""))) + 1
    problem = F.when(fields < len(EXPORT_COLUMNS), "too_few_fields").otherwise("too_many_fields")
    return lines.filter(F.col(DAMAGED).isNotNull()).select("source_file", problem.alias("Problem"), "ID", fields.alias("Fields"))


def read_json_documents(spark: SparkSession, path: str,
                        schema: T.StructType | None = REGISTER_DOCUMENT_SCHEMA, with_damaged: bool = False) -> DataFrame:
    """Read register responses: one multi-line JSON document per file, one row
    per document. A folder of page files is read in parallel, one task per file.
    ``with_damaged`` adds the column ``DAMAGED`` with the text of a document that breaks off;
    its other columns are NULL."""
    reader = spark.read.option("multiLine", True)
    if schema is not None:
        if with_damaged:
            reader, schema = reader.option("columnNameOfCorruptRecord", DAMAGED), T.StructType([*schema.fields, T.StructField(DAMAGED, T.StringType())])
        reader = reader.schema(schema)
    return reader.json(path)


def damaged_responses(documents: DataFrame) -> DataFrame:
    """Report of the responses that break off, in the columns of :func:`damaged_lines`. Spark skips files without a byte."""
    return documents.filter(F.col(DAMAGED).isNotNull() & F.col("features").isNull()).select(
        "source_file", F.lit("broken_response").alias("Problem"), F.lit(None).cast("string").alias("ID"),
        F.lit(None).cast("int").alias("Fields"))


def export_csv(df: DataFrame, path: str) -> None:
    """Write a table as CSV with a header, UTF-8, NULL as an empty field, text
    quoted when it holds a comma, quote or line break. Replaces earlier output."""
    (df.write.mode("overwrite").option("header", True).option("encoding", "UTF-8")
     .option("escape", '"').option("nullValue", "").option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV export back with its column types."""
    return (spark.read.schema(schema).option("header", True).option("escape", '"')
            .option("multiLine", True).option("nullValue", "").option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))
