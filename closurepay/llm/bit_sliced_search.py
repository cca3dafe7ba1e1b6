"""Exact nearest vectors by inner product, through a bit-sliced index.

Components are quantised to integers. The index keeps, for a block of vectors,
one bitmap for each binary digit of each component (its slices), down to a cut
below which digits are left out. A query adds the slices of all components,
weighted by its own, with bitmap arithmetic: the sums of all vectors of the
block arise together, again as slices. The best sums are found from the most
significant slice downward. Vectors whose left-out digits could still bring
them among the best are the boundary, and their inner products are computed
exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closurepay.llm.storage import stored

SCALE = 256
INDEX_BLOCK = 8192
QUERY_BLOCK = 256
# Digits below this one are not in the index.
LOW_DIGITS = 2

ALL = np.uint64(2**64 - 1)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, id_column: str = "vec_id",
                    vector_column: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score) of the ``k`` best vectors for each query.

    The score is the inner product of floor(256 * x) of the components; ties go to
    the smaller id. A row never matches its own id. Vectors that are null, empty or
    hold null or non-finite components take no part; vectors of different lengths
    are not compared. Equal rows of one id count once. Other columns are ignored.
    """
    index = stored(_blocks(vectors, id_column, vector_column, INDEX_BLOCK).groupBy("length", "block")
                   .applyInArrow(_build_index, "length int, ids binary, numbers binary"), "bit-sliced-index")
    asked = stored(_blocks(queries, id_column, vector_column, QUERY_BLOCK).groupBy("length", "block")
                   .applyInArrow(_build_index, "length int, ids binary, numbers binary")
                   .withColumnsRenamed({"ids": "query_ids", "numbers": "query_numbers"}), "queries")
    found = index.join(asked, "length").repartition(F.xxhash64("ids", "query_ids")).mapInArrow(
        _search(k), "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_column), "score")


def _blocks(vectors: DataFrame, id_column: str, vector_column: str, size: int) -> DataFrame:
    sound = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.filter(F.col(id_column).isNotNull() & (F.size(vector_column) > 0) & sound).select(
        F.col(id_column).cast("long").alias("id"), F.size(vector_column).alias("length"),
        F.transform(vector_column, lambda x: F.floor(x.cast("double") * SCALE)).alias("numbers")).distinct()
    blocks = rows.groupBy("length").agg(F.ceil(F.count("*") / size).alias("blocks"))
    return rows.join(F.broadcast(blocks), "length").withColumn("block", F.pmod(F.xxhash64("id"), "blocks")).drop("blocks")


def _build_index(block: pa.Table) -> pa.Table:
    """One row with the ids of the block and their components, in ascending order of id."""
    block = block.sort_by("id")
    numbers = block.column("numbers").combine_chunks().flatten().to_numpy()
    return pa.table({"length": block.column("length")[:1].cast(pa.int32()),
                     "ids": pa.array([block.column("id").to_numpy().tobytes()], pa.binary()),
                     "numbers": pa.array([numbers.astype(np.int64).tobytes()], pa.binary())})


def slices_of(numbers: np.ndarray) -> list[list[np.ndarray]]:
    """Bitmaps of the digits of each component above its minimum, the lowest kept digit first."""
    out = []
    for column in numbers.T:
        above = (column - column.min()) >> LOW_DIGITS
        padded = np.zeros(-(-len(above) // 64) * 64, np.int64)
        padded[:len(above)] = above
        out.append([np.packbits((padded >> digit & 1).astype(bool), bitorder="little").view(np.uint64)
                    for digit in range(int(above.max()).bit_length())])
    return out


def add(total: list[np.ndarray], more: list[np.ndarray]) -> None:
    """Add the numbers with the slices ``more`` to those with the slices ``total``, in place."""
    carry = None
    for digit in range(max(len(total), len(more) + 1)):
        if digit >= len(more) and (carry is None or not carry.any()):
            return
        if digit == len(total):
            total.append(np.zeros_like(total[0]) if total else np.zeros_like(more[0]))
        old = total[digit]
        if digit < len(more):
            both = old ^ more[digit]
            kept = old & more[digit]
            if carry is None:
                total[digit], carry = both, kept
            else:
                total[digit], carry = both ^ carry, kept | (both & carry)
        else:
            total[digit], carry = old ^ carry, old & carry
    if carry is not None and carry.any():
        total.append(carry)


def weighted_sums(slices: list[list[np.ndarray]], weights: np.ndarray) -> list[np.ndarray]:
    """Slices of each query's sum of |weight| times the component, complemented where the weight is negative."""
    size, negative = np.abs(weights), np.where(weights < 0, ALL, np.uint64(0))
    total = [np.zeros((len(weights), len(next(s[0] for s in slices if s))), np.uint64)]
    for digit in range(int(size.max(initial=0)).bit_length() - 1, -1, -1):
        total.insert(0, np.zeros_like(total[0]))
        for component, held in enumerate(slices):
            mask = np.where(size[:, component] >> digit & 1, ALL, np.uint64(0))
            if held and mask.any():
                add(total, [(s ^ negative[:, component, None]) & mask[:, None] for s in held])
    return total


def boundary(total: list[np.ndarray], rows: np.ndarray, k: int, slack: np.ndarray) -> np.ndarray:
    """Bitmaps of the rows whose sum is at most ``slack`` below the ``k``-th largest."""
    sure, open_ = np.zeros_like(total[0]), np.broadcast_to(rows, total[0].shape)
    least = np.zeros(len(slack), np.int64)
    for digit in range(len(total) - 1, -1, -1):
        high = open_ & total[digit]
        enough = np.bitwise_count(sure | high).sum(axis=1, dtype=np.int64) >= k
        least += enough.astype(np.int64) << digit
        sure = np.where(enough[:, None], sure, sure | high)
        open_ = np.where(enough[:, None], high, open_ & ~total[digit])
    least = np.maximum(least - slack, 0)
    above, equal = np.zeros_like(total[0]), np.broadcast_to(rows, total[0].shape)
    for digit in range(len(total) - 1, -1, -1):
        one = (least >> digit & 1).astype(bool)[:, None]
        above = np.where(one, above, above | (equal & total[digit]))
        equal = equal & np.where(one, total[digit], ~total[digit])
    return above | equal


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, query_ids = (np.frombuffer(row[c], np.int64) for c in ("ids", "query_ids"))
                yield search_block(ids, np.frombuffer(row["numbers"], np.int64).reshape(len(ids), -1),
                                   query_ids, np.frombuffer(row["query_numbers"], np.int64).reshape(len(query_ids), -1), k)
    return search


def search_block(ids: np.ndarray, numbers: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pa.RecordBatch:
    """The ``k`` best rows of a block for each query, (query_id, id, score)."""
    slices = slices_of(numbers)
    rows = np.packbits(np.arange(-(-len(ids) // 64) * 64) < len(ids), bitorder="little").view(np.uint64)
    if any(slices):
        # Left-out digits change a sum by less than the sum of the weights.
        maybe = boundary(weighted_sums(slices, queries), rows, k + 1, np.abs(queries).sum(axis=1))
    else:
        maybe = np.broadcast_to(rows, (len(queries), len(rows)))
    found: list[list[np.ndarray]] = [[], [], []]
    for query_id, query, bitmap in zip(query_ids, queries, maybe, strict=True):
        at = np.flatnonzero(np.unpackbits(np.ascontiguousarray(bitmap).view(np.uint8), bitorder="little"))
        at = at[ids[at] != query_id]
        scores = numbers[at] @ query
        best = np.lexsort((ids[at], -scores))[:k]
        for column, values in zip(found, (np.full(len(best), query_id), ids[at[best]], scores[best]), strict=True):
            column.append(values)
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in found], ["query_id", "id", "score"])
