"""Tables that change in place: rows lie in buckets by the hash of their key, and a
batch rewrites only the buckets that its keys fall into.

Buckets are partitions of a Parquet table, replaced by Spark's dynamic partition
overwrite once all new files are complete. If the program dies during that last
step some buckets may be missing or old; applying a batch again must therefore give
the same table, as it does for every merge in this library.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKETS = 64


class BucketedTable:
    """A table at ``path`` whose buckets follow the columns ``keys``; created empty if missing.

    More buckets make small batches cheaper and full reads dearer; their number is
    fixed when the table is created.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: list[str], buckets: int = BUCKETS):
        self.spark, self.path, self.keys, self.buckets = spark, path, keys, buckets
        self.columns = schema.fieldNames()
        self._schema = T.StructType([*schema.fields, T.StructField("_row", T.BooleanType()), T.StructField("_bucket", T.IntegerType())])
        spark.createDataFrame([], self._schema).write.mode("ignore").partitionBy("_bucket").parquet(path)

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_bucket", F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int"))

    def buckets_of(self, keys: DataFrame) -> list[int]:
        """The buckets that the rows of ``keys`` fall into."""
        return sorted(r[0] for r in self._with_bucket(keys).select("_bucket").distinct().collect())

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """All rows, or those of some buckets."""
        rows = self.spark.read.schema(self._schema).parquet(self.path)
        if buckets is not None:
            rows = rows.filter(F.col("_bucket").isin(buckets))
        return rows.filter("_row").select(*self.columns)

    def _rewrite(self, buckets: list[int], rows: DataFrame) -> None:
        # A bucket without rows is only replaced because of the mark that each one holds.
        marks = self.spark.createDataFrame([(b,) for b in buckets], "_bucket int").withColumn("_row", F.lit(False))
        full = self._with_bucket(rows.select(*self.columns)).withColumn("_row", F.lit(True)).unionByName(marks, allowMissingColumns=True)
        full.hint("rebalance", "_bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("_bucket").parquet(self.path)

    def merge(self, incoming: DataFrame, combine: Callable[[DataFrame], DataFrame]) -> None:
        """Put ``combine`` of the stored and the incoming rows in place of the stored ones.

        ``combine`` works on rows of equal key and must not depend on their order.
        """
        incoming = incoming.select(*self.columns).persist()
        try:
            buckets = self.buckets_of(incoming)
            if buckets:
                self._rewrite(buckets, combine(self.read(buckets).unionByName(incoming)))
        finally:
            incoming.unpersist()

    def replace(self, keys: DataFrame, rows: DataFrame) -> None:
        """Put ``rows`` in place of all stored rows with one of ``keys`` (not null)."""
        buckets = self.buckets_of(keys)
        if buckets:
            self._rewrite(buckets, self.read(buckets).join(keys, self.keys, "left_anti").unionByName(rows.select(*self.columns)))

    def replace_buckets(self, buckets: list[int], rows: DataFrame) -> None:
        """Put those of ``rows`` that fall into ``buckets`` in place of all that is stored there."""
        self._rewrite(buckets, self._with_bucket(rows).filter(F.col("_bucket").isin(buckets)))
