"""Erasing owners' personal data from the stored register tables.

An owner's records carry a requested id number, or none but the business and owner's
name of a record that does. Their id number and name become null; rows, amounts
and all other values stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closurepay.functions.parsing import trim_spaces
from closurepay.operators import businesses as biz
from closurepay.sources.tables import TableLayout, empty_unused_place, overwrite_table

_NAMED = ["BusinessId", "MainOwnerName"]


def _no_id(owner: Column) -> Column:
    return owner.isNull() | (owner == "")


def _marks(ids: DataFrame, named: DataFrame) -> DataFrame:
    """What the records to erase carry: an id number, or none but a business and name. The other part is null."""
    by_id = ids.select(F.col("MainOwnerId").alias("_id"), F.lit(None).cast("long").alias("_business"), F.lit(None).cast("string").alias("_name"))
    return by_id.unionByName(named.select(F.lit(None).cast("string").alias("_id"), F.col("BusinessId").alias("_business"), F.col("MainOwnerName").alias("_name")))


def _is_marked() -> Column:
    """Join of a record with its mark. It is one equality of all three parts, so each record moves once."""
    without = _no_id(F.col("MainOwnerId"))
    return F.when(~without, F.col("MainOwnerId")).eqNullSafe(F.col("_id")) & F.when(without, F.col("BusinessId")).eqNullSafe(
        F.col("_business")) & F.when(without, F.col("MainOwnerName")).eqNullSafe(F.col("_name"))


def _erased_rows(table: DataFrame, marks: DataFrame) -> DataFrame:
    """A flat register table without the owners' id numbers and names."""
    kept = {c: F.when(F.col("_marked").isNull(), F.col(c)) for c in ("MainOwnerId", "MainOwnerName")}
    return table.join(marks.withColumn("_marked", F.lit(True)), _is_marked(), "left").withColumns(kept).select(table.columns)


def _erased_documents(documents: DataFrame, marks: DataFrame) -> DataFrame:
    """Raw register responses without them. A response without such a record stays as it is."""
    found = biz.typed_records(documents, keep=["page_id"]).join(marks, _is_marked(), "left_semi")
    # What to erase in a response: at most one entry for each of its records.
    owner = F.struct("BusinessId", "MainOwnerId", "MainOwnerName")
    per_page = found.groupBy(F.col("page_id").alias("_page")).agg(F.collect_set(owner).alias("_owners"))

    def erased(record: Column) -> Column:
        values = record["attributes"]
        names = ("ms_mezahe_machzik_rashi", "shem_machzik_rashi")
        own = F.exists("_owners", lambda o: o["BusinessId"].eqNullSafe(values["id_esek"]) & o["MainOwnerId"].eqNullSafe(
            trim_spaces(values[names[0]])) & o["MainOwnerName"].eqNullSafe(trim_spaces(values[names[1]])))
        empty = values
        for name in names:
            empty = empty.withField(name, F.lit(None).cast("string"))
        return F.when(own, record.withField("attributes", empty)).otherwise(record)

    joined = documents.join(per_page, F.col("page_id").eqNullSafe(F.col("_page")), "left")
    features = F.when(F.col("_owners").isNull(), F.col("features")).otherwise(F.transform("features", erased))
    return joined.withColumn("features", features).select(documents.columns)


def erase_owners(spark: SparkSession, layout: TableLayout, requests: DataFrame) -> None:
    """Erase the owners whose ``MainOwnerId`` is in ``requests`` from the raw documents, the clean
    businesses and the register history.

    The raw documents come last: they say which records belong to a request, so an
    interrupted run can be repeated. A second run changes nothing. Storage keeps the
    rows before the last write too, so these are removed after each table's write.
    ``requests`` must not be read from these tables, which change on the way.
    Reports of damaged responses hold text that can't be matched to owners and aren't searched.
    """
    ids = requests.select(F.trim("MainOwnerId").alias("MainOwnerId")).filter(~_no_id(F.col("MainOwnerId"))).distinct()
    named = biz.typed_records(spark.table(layout.raw_business_documents)).join(ids, "MainOwnerId", "left_semi") \
        .select(_NAMED).dropna().distinct()
    marks = _marks(ids, named)
    for table, erase in ((layout.clean_businesses, _erased_rows), (layout.business_history, _erased_rows),
                         (layout.raw_business_documents, _erased_documents)):
        overwrite_table(erase(spark.table(table), marks), table, layout)
        empty_unused_place(spark, table, layout)
