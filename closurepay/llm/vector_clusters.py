"""Clustering of vectors around centroids, with exact whole-number arithmetic.

Vectors are encoded once, without loss: neighbouring dimensions form blocks, and
each block of a section of vectors becomes a dictionary of its different
subvectors and one code for each vector. A round computes the distance from
every subvector to every centroid once; a vector's distance is the sum of these
partial distances, looked up by its codes. The sums for the next centroids come
from counting codes. Only centroids pass through the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closurepay.llm.storage import stored

SCALE = 256
# Two neighbouring blocks become one if its subvectors then still occur so often on average.
LEAST_REPEATS = 4

Block = tuple[np.ndarray, np.ndarray]


@dataclass
class Clusters:
    """``vectors`` has (id, cluster, distance); ``centroids`` the final centroid of each cluster."""

    vectors: DataFrame
    centroids: list[list[int]]


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, dimensions: int = 64, seed: int = 2,
                    id_column: str = "vec_id", vector_column: str = "embedding") -> Clusters:
    """Assign each vector to the nearest of ``clusters`` centroids after ``rounds`` rounds.

    Components count as floor(256 * x) and distances are squared; ties go to the
    smaller cluster. The first centroids are the vectors whose ids, after the seed,
    have the smallest sha256; a later centroid is the floor of its vectors' mean, and
    stays if it has none. Vectors that are null, have another length, hold null or
    non-finite components, or are so large that a squared distance may not fit in a
    long are left out. Rows that repeat each count. With fewer vectors than clusters,
    every vector starts one; without vectors there is none. Other columns are ignored.
    """
    largest = math.isqrt((2**63 - 1) // dimensions) // 2
    rows = vectors.filter((F.size(vector_column) == dimensions) & F.forall(
        vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))).select(
        F.col(id_column).alias("id"), F.transform(vector_column, lambda x: F.floor(x.cast("double") * SCALE)).alias("numbers")) \
        .filter(F.forall("numbers", lambda x: x.between(-largest, largest)))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))).cast("binary"), 256)
    centroids = np.array([r.numbers for r in rows.orderBy(order, "numbers").limit(clusters).collect()],
                         np.int64).reshape(-1, dimensions)
    kind = rows.schema["id"].dataType.simpleString()
    # Written plainly, so that the size of a file tells how much memory its rows take.
    encoded = stored(rows.mapInArrow(_encode, f"ids array<{kind}>, blocks array<struct<subvectors: binary, codes: binary>>"),
                     "subvector-codes", compression="none", **{"parquet.enable.dictionary": "false"})
    for _ in range(rounds if len(centroids) else 0):
        centroids = _next_centroids(encoded, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, blocks in _sections(batches):
            cluster, distance = nearest(blocks, centroids)
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                             ["id", "cluster", "distance"])

    assigned = stored(encoded.mapInArrow(assign, f"id {kind}, cluster int, distance long"), "clusters")
    return Clusters(assigned.withColumnRenamed("id", id_column), centroids.tolist())


def encode_blocks(numbers: np.ndarray) -> list[Block]:
    """(different subvectors, code of each row) of blocks that together hold all columns of ``numbers``."""
    blocks = []
    for column in numbers.T:
        values, codes = np.unique(column, return_inverse=True)
        blocks.append((values[:, None], codes))
    while True:
        wider: list[Block] = []
        for at in range(0, len(blocks), 2):
            pair = blocks[at:at + 2]
            if len(pair) == 2:
                (left, left_codes), (right, right_codes) = pair
                both, codes = np.unique(left_codes * len(right) + right_codes, return_inverse=True)
                if len(both) * LEAST_REPEATS <= len(numbers):
                    pair = [(np.hstack((left[both // len(right)], right[both % len(right)])), codes)]
            wider += pair
        if len(wider) == len(blocks):
            return blocks
        blocks = wider


def nearest(blocks: list[Block], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each row, and its squared distance."""
    total, first = np.zeros((len(blocks[0][1]), len(centroids)), np.int64), 0
    for subvectors, codes in blocks:
        partial = np.zeros((len(subvectors), len(centroids)), np.int64)
        for column in subvectors.T:
            partial += (column[:, None] - centroids[:, first]) ** 2
            first += 1
        total += partial[codes]
    cluster = total.argmin(axis=1)
    return cluster, total[np.arange(len(total)), cluster]


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        numbers = batch.column("numbers").flatten().to_numpy().reshape(batch.num_rows, -1)
        blocks = [{"subvectors": subvectors.astype(np.int64).tobytes(),
                   "codes": codes.astype(np.uint16 if len(subvectors) <= 1 << 16 else np.uint32).tobytes()}
                  for subvectors, codes in encode_blocks(numbers)]
        ids = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column("id"))
        held = pa.array([blocks], pa.list_(pa.struct([("subvectors", pa.binary()), ("codes", pa.binary())])))
        yield pa.RecordBatch.from_arrays([ids, held], ["ids", "blocks"])


def _sections(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[Block]]]:
    """The ids and blocks of each encoded section."""
    for batch in batches:
        for ids, blocks in zip(batch.column("ids"), batch.column("blocks"), strict=True):
            read = []
            for block in blocks.as_py():
                codes = np.frombuffer(block["codes"], np.uint16 if len(block["codes"]) == 2 * len(ids) else np.uint32)
                width = _width(block, codes)
                read.append((np.frombuffer(block["subvectors"], np.int64).reshape(-1, width), codes))
            yield ids.values, read


def _width(block: dict, codes: np.ndarray) -> int:
    """Dimensions of a block; every subvector of its dictionary occurs, so the largest code tells their number."""
    return len(block["subvectors"]) // (8 * (int(codes.max()) + 1))


def _next_centroids(encoded: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floor of the mean of the vectors nearest to each centroid."""
    count, dimensions = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, totals = np.zeros(count, np.int64), np.zeros((count, dimensions), np.int64)
        for _, blocks in _sections(batches):
            cluster, _ = nearest(blocks, centroids)
            sizes += np.bincount(cluster, minlength=count)
            first = 0
            for subvectors, codes in blocks:
                held, width = len(subvectors), subvectors.shape[1]
                times = np.bincount(cluster * held + codes, minlength=count * held).reshape(count, held)
                totals[:, first:first + width] += times @ subvectors
                first += width
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(np.arange(count), dimensions)), pa.array(np.tile(np.arange(dimensions), count)),
            pa.array(np.repeat(sizes, dimensions)), pa.array(totals.ravel())], ["cluster", "dimension", "size", "total"])

    found = encoded.mapInArrow(sums, "cluster long, dimension long, size long, total long").groupBy("cluster", "dimension").agg(
        F.sum("size").alias("size"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    moved = centroids.copy()
    # One row for each component of each centroid.
    for row in found.filter("size > 0").collect():
        moved[row.cluster, row.dimension] = int(row.total) // row.size
    return moved
