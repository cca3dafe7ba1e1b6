"""Merging new batches into stored tables instead of rebuilding them.

Every merge reduces the rows of a key in a way that does not depend on their order
and gives the same result when a batch is applied twice. Tables are
:class:`~closurepay.sources.bucketed.BucketedTable`, so a batch reads and rewrites
only the buckets of its own keys.
"""

from __future__ import annotations

from dataclasses import asdict

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closurepay.operators import businesses as biz
from closurepay.operators import closures as clo
from closurepay.operators import compensation as comp
from closurepay.operators import intervals
from closurepay.sources.bucketed import BUCKETS, BucketedTable


# ---------------------------------------------------------------- clean closures

class ClosureRecords:
    """Clean closures keyed by ``ObjectId``; a later landed file replaces an earlier one's version of a record."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        empty = clo.clean_closures(spark.createDataFrame([], ", ".join(f"{c} string" for c in [*clo.EXPORT_COLUMNS, "source_file"])),
                                   keep=["source_file"])
        self.table = BucketedTable(spark, f"{root}/clean_closures", empty.schema, ["ObjectId"], buckets)
        self.files = BucketedTable(spark, f"{root}/applied_files", empty.select("source_file").schema, ["source_file"], buckets=1)

    def upsert(self, raw: DataFrame) -> None:
        """Apply the rows of landed files that were not applied before. Names sort in landing order (``closures_YYYYMMDD``)."""
        batch = raw.join(self.files.read(), "source_file", "left_anti")
        names = batch.select("source_file").distinct().persist()
        try:
            names.count()
            self.table.merge(clo.clean_closures(batch, keep=["source_file"]), self._latest)
            self.files.merge(names, DataFrame.distinct)
        finally:
            names.unpersist()

    @staticmethod
    def _latest(rows: DataFrame) -> DataFrame:
        best = rows.groupBy("ObjectId").agg(F.max(F.struct("source_file", *clo.CLEAN_COLUMNS)).alias("b"))
        return best.select("b.*")


# ---------------------------------------------------------------- clean businesses

class BusinessRecords:
    """Current business records keyed by ``BusinessId`` (NULL ids are one key)."""

    def __init__(self, spark: SparkSession, root: str, pages_schema: T.StructType, buckets: int = BUCKETS):
        empty = biz.clean_businesses(spark.createDataFrame([], pages_schema))
        self.table = BucketedTable(spark, f"{root}/clean_businesses", empty.schema, ["BusinessId"], buckets)

    def upsert(self, pages: DataFrame) -> None:
        """Merge a batch of register pages: a record replaces the stored one when it
        wins the cleaning order, is added when its id is new, and is ignored otherwise."""
        self.table.merge(biz.data_records(pages), biz.latest_per_business)


# ---------------------------------------------------------------- compensation

_RANGES = T.StructType([T.StructField("StreetClosureId", T.IntegerType()), T.StructField("StreetName", T.StringType()),
                        T.StructField("first", T.DateType()), T.StructField("second", T.DateType())])
_CLOSED = T.StructType([T.StructField("StreetName", T.StringType()), T.StructField("ClosedDays", T.LongType()),
                        T.StructField("FirstDay", T.DateType()), T.StructField("LastDay", T.DateType())])


def date_ranges(raw: DataFrame, policy: comp.Policy) -> DataFrame:
    """(StreetClosureId, StreetName, first, second) of the raw rows that count, one for each range that the policy keeps.

    Works on streams too, where only ranges that the new rows touch come out.
    """
    ranges = intervals.clamped_ranges(intervals.policy_closures(clo.clean_closures(raw), asdict(policy)))
    return _kept(ranges.select(*_RANGES.fieldNames()), policy)


def _kept(ranges: DataFrame, policy: comp.Policy) -> DataFrame:
    if policy.repeated_ids == "keep_all":
        return ranges.distinct()
    return intervals.smallest_pair(ranges, ["StreetClosureId", "StreetName"])


def _merged(stored: DataFrame, incoming: DataFrame, policy: comp.Policy) -> DataFrame:
    """The ranges that the policy keeps of both, ``changed`` where the stored ones alone would not give that range."""
    pair = intervals.pack_pair(F.col("first"), F.col("second"))
    own = [pair.alias("_own")] if policy.repeated_ids == "keep_all" else []
    rows = stored.withColumn("_stored", F.lit(True)).unionByName(incoming.withColumn("_stored", F.lit(False)))
    best = rows.groupBy("StreetClosureId", "StreetName", *own).agg(
        F.min(pair).alias("_kept"), F.min(F.when(F.col("_stored"), pair)).alias("_before"))
    first, second = intervals.unpack_pair(F.col("_kept"))
    return best.select("StreetClosureId", "StreetName", first.alias("first"), second.alias("second"),
                       (~F.col("_kept").eqNullSafe(F.col("_before"))).alias("changed"))


class StreetCompensation:
    """Closed days and compensation kept current, street by street.

    All tables lie in buckets by street. A batch of date ranges reads and rewrites
    the buckets of its streets only, so its cost follows the batch, not the tables. A new
    range can displace an earlier one of its permit, so days may also fall.
    """

    def __init__(self, spark: SparkSession, root: str, policy: comp.Policy = comp.STANDARD_2023,
                 businesses: DataFrame | None = None, buckets: int = BUCKETS):
        self.policy = policy

        def table(name: str, schema: T.StructType) -> BucketedTable:
            return BucketedTable(spark, f"{root}/{name}", schema, ["StreetName"], buckets)

        self.ranges, self.closed = table("date_ranges", _RANGES), table("closed_days", _CLOSED)
        self.firms = None
        if businesses is not None:
            firms = businesses.select("BusinessId", "StreetName", "Area")
            owed = self._owed(firms, spark.createDataFrame([], _CLOSED))
            self.firms = table("businesses", firms.schema)
            self.business = table("business_compensation", owed.schema)
            self.street = table("street_compensation", self._per_street(owed).schema)
            self.firms.merge(firms, DataFrame.distinct)

    def _owed(self, firms: DataFrame, closed: DataFrame) -> DataFrame:
        return comp.owed_for_days(firms.join(closed.withColumn(comp.POLICY_KEY, F.lit(self.policy.policy_id)), "StreetName"),
                                  self.policy).select(*comp.BUSINESS_COLUMNS)

    def _per_street(self, owed: DataFrame) -> DataFrame:
        return comp.street_compensation(owed.withColumn(comp.POLICY_KEY, F.lit(self.policy.policy_id))).select(*comp.STREET_COLUMNS)

    def add(self, raw: DataFrame) -> None:
        """Take in newly landed raw closure rows."""
        self.add_ranges(date_ranges(raw, self.policy))

    def add_ranges(self, ranges: DataFrame) -> None:
        """Take in new date ranges; those that are stored already change nothing.

        Ranges are stored last: after a failure in between, the same batch is still
        seen as new and recomputes its streets.
        """
        ranges = ranges.persist()
        try:
            stored = self.ranges.read(self.ranges.buckets_of(ranges))
            # Stored, not persisted: Spark does not find a persisted result of a stream's state
            # again in a plan that uses it twice, and would go through the state once more for each use.
            merged = _merged(stored, ranges, self.policy).localCheckpoint(storageLevel=StorageLevel.DISK_ONLY)
        finally:
            ranges.unpersist()
        streets = merged.filter("changed").select("StreetName").distinct().localCheckpoint(storageLevel=StorageLevel.DISK_ONLY)
        buckets = self.ranges.buckets_of(streets)
        if buckets:
            self._recompute(merged, streets, buckets)
            self.ranges.replace_buckets(buckets, merged)

    def _recompute(self, ranges: DataFrame, streets: DataFrame, buckets: list[int]) -> None:
        held = ranges.join(streets, "StreetName", "left_semi").select(
            F.lit(self.policy.policy_id).alias(intervals.POLICY_KEY), "StreetName",
            F.least("first", "second").alias("lo"), F.greatest("first", "second").alias("hi"))
        self.closed.replace(streets, intervals.street_coverage(held))
        if self.firms is None:
            return
        firms, closed = (t.read(buckets).join(streets, "StreetName", "left_semi") for t in (self.firms, self.closed))
        self.business.replace(streets, self._owed(firms, closed))
        self.street.replace(streets, self._per_street(self.business.read(buckets).join(streets, "StreetName", "left_semi")))
