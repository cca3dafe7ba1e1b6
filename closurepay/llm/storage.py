"""Intermediate tables of multi-step operators."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from closurepay.session import new_run_dir


def stored(df: DataFrame, label: str, compression: str = "zstd", **options: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back. ``options`` are those of the Parquet writer.

    Later steps read the files, so nothing is computed twice and a lost
    executor costs no more than its running tasks.
    """
    path = f"{new_run_dir(df.sparkSession, label)}/rows"
    df.write.options(compression=compression, **options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def freeing_memory(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``work`` for ``mapInArrow``, which at its end gives memory that is no longer needed back to the system.

    Spark keeps Python processes for later tasks. Without this they also keep the most
    memory that any earlier task took, beside that of the task at hand.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim is not None:
            trim(0)

    return run
