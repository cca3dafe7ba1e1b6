"""Review ordering with an exact, distributed 1-based rank.

``row_number()`` over an unpartitioned window moves every row into one task. Here
rows are sorted once over all partitions and stored in that order (a checkpoint). A
row's rank is its position in its partition plus the rows of all earlier
partitions, so only one count for each partition passes through the driver.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closurepay.session import shared_dir

# monotonically_increasing_id() puts the partition index in the upper 31 bits.
_PARTITION_SHIFT = 33


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "Rank") -> DataFrame:
    """``df`` in the given order with a gapless 1-based rank column."""
    shared_dir(df.sparkSession)  # checkpoint() needs the shared folder set
    part = F.spark_partition_id()
    stored = df.orderBy(*order).checkpoint(eager=True)
    sizes = {r["part"]: r["count"] for r in stored.groupBy(part.alias("part")).count().collect()}
    earlier = list(accumulate((sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0))
    position = F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), _PARTITION_SHIFT)
    return stored.withColumn(rank_col, F.get(F.lit(earlier).cast("array<long>"), part) + position + 1)
