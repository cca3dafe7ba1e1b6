"""Validation, profiling and review reports over the raw and clean tables.

All are single-pass aggregates (combined map-side before their shuffle) or
joins against per-street summaries, so none needs a whole group in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closurepay.functions.parsing import trim_spaces
from closurepay.operators.closures import EXPORT_COLUMNS

# Leading and trailing Unicode white space (tab, no-break space and the rest).
_OUTER_WHITE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"


def normal_street_name(c: Column) -> Column:
    """Name with outer Unicode white space removed, lower-cased."""
    return F.lower(F.regexp_replace(c, _OUTER_WHITE_SPACE, ""))


def duplicate_closure_records(raw: DataFrame) -> DataFrame:
    """Raw lines delivered more than once: copies, files and first landing."""
    grouped = raw.groupBy(*EXPORT_COLUMNS).agg(
        F.count("*").alias("copies"),
        F.countDistinct("source_file").alias("files"),
        F.min("ingested_at").alias("first_ingested_at"))
    return grouped.filter(F.col("copies") > 1)


def raw_closure_profile(raw: DataFrame) -> DataFrame:
    """Per export column: rows, NULLs, blanks, exact distinct values and the
    longest value in characters. The table is unpivoted into (column, value)
    pairs so one aggregate covers all columns."""
    pairs = raw.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in EXPORT_COLUMNS
    ])).alias("p")).select("p.column_name", "p.value")
    return pairs.groupBy("column_name").agg(
        F.count("*").alias("rows"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_count"),
        F.count(F.when(trim_spaces("value") == "", 1)).alias("blank_count"),
        F.countDistinct("value").alias("distinct_count"),
        F.max(F.length("value")).cast("int").alias("max_length"))


def closure_duration_by_type(clean: DataFrame) -> DataFrame:
    """Closure length in hours per closure type (NULL type its own group)."""
    start, end = F.col("ClosureStartTimestamp"), F.col("ClosureEndTimestamp")
    hours = F.timestamp_diff("SECOND", start, end) / F.lit(3600.0)
    valid = clean.filter(start.isNotNull() & end.isNotNull() & (end >= start))
    return valid.groupBy("ClosureTypeId").agg(
        F.count("*").alias("Closures"),
        F.sum(hours).alias("TotalHours"),
        F.avg(hours).alias("AvgHours"),
        F.max(hours).alias("MaxHours"))


def closure_permit_summary(clean: DataFrame) -> DataFrame:
    """Per permit id: rows, streets named, earliest start and latest end."""
    return clean.filter(F.col("StreetClosureId").isNotNull()).groupBy("StreetClosureId").agg(
        F.count("*").alias("Rows"),
        F.array_sort(F.array_union(F.collect_set("FromStreetName"), F.collect_set("ToStreetName")))
        .alias("Streets"),
        F.min("ClosureStartTimestamp").alias("FirstStart"),
        F.max("ClosureEndTimestamp").alias("LastEnd"))


def street_code_name_conflicts(clean: DataFrame) -> DataFrame:
    """Street codes used with more than one name at either closure end."""
    ends = clean.select(F.explode(F.array(
        F.struct(F.col("FromStreetCode").alias("code"), F.col("FromStreetName").alias("name")),
        F.struct(F.col("ToStreetCode").alias("code"), F.col("ToStreetName").alias("name")),
    )).alias("e")).select("e.code", "e.name").filter(F.col("code").isNotNull() & F.col("name").isNotNull())
    grouped = ends.groupBy("code").agg(
        F.array_sort(F.collect_set("name")).alias("names"), F.count("*").alias("uses"))
    return grouped.filter(F.size("names") > 1).select(
        F.col("code").alias("StreetCode"), "names", "uses")


def street_name_variants(clean: DataFrame, businesses: DataFrame) -> DataFrame:
    """Names that differ only in outer white space or letter case, across
    closure ends and businesses."""
    ends = clean.select(F.explode(F.array("FromStreetName", "ToStreetName")).alias("name")) \
        .filter(F.col("name").isNotNull()).select("name", F.lit(1).alias("c"), F.lit(0).alias("b"))
    firms = businesses.filter(F.col("StreetName").isNotNull()) \
        .select(F.col("StreetName").alias("name"), F.lit(0).alias("c"), F.lit(1).alias("b"))
    per_name = ends.unionByName(firms).groupBy("name").agg(
        F.sum("c").alias("c"), F.sum("b").alias("b"))
    grouped = per_name.withColumn("normalized_name", normal_street_name(F.col("name"))) \
        .filter(F.col("normalized_name") != "") \
        .groupBy("normalized_name").agg(
            F.count("*").alias("variants"),
            F.array_sort(F.collect_list("name")).alias("forms"),
            F.sum("c").cast("long").alias("closure_uses"),
            F.sum("b").cast("long").alias("business_uses"))
    return grouped.filter(F.col("variants") >= 2)


def cumulative_by_date(df: DataFrame, key: str, date: str, amount: str, out: str) -> DataFrame:
    """Running sum of ``amount`` per ``key`` ordered by ``date``."""
    w = Window.partitionBy(key).orderBy(date).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.sum(amount).over(w))
