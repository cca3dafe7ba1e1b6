"""Connected components of links between documents.

Links are contracted in tasks of a fixed number of links: each task joins what
its links connect and leaves one link for each document. Once they fit one such
task, that one finishes; a set of links that contraction hardly shrinks is
finished by label propagation over the whole cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closurepay.llm.storage import stored
from closurepay.operators.graph import connected_components

TASK_LINKS = 1_000_000


def components_of_links(links: DataFrame, task_links: int = TASK_LINKS) -> DataFrame:
    """(v, c): every document with a link, and the smallest one that links lead to from it."""
    links = stored(links.select("src", "dst"), "links")
    size = links.count()
    while size > task_links:
        links = stored(links.repartition(-(-size // task_links)).mapInArrow(_contract, "src long, dst long"), "links")
        before, size = size, links.count()
        if size > 0.8 * before:
            ends = links.select(F.explode(F.array("src", "dst")).alias("v"))
            return connected_components(ends, links)
    return links.repartition(1).mapInArrow(_contract, "src long, dst long").withColumnsRenamed({"src": "v", "dst": "c"})


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A link from each document to the smallest one that the task's links connect it with."""
    gathered = [(b.column("src").to_numpy(), b.column("dst").to_numpy()) for b in batches if b.num_rows]
    if gathered:
        ends = np.concatenate([np.stack(pair, axis=1) for pair in gathered])
        documents, at = np.unique(ends, return_inverse=True)
        labels = smallest_reachable(len(documents), *at.reshape(-1, 2).T)
        yield pa.RecordBatch.from_arrays([pa.array(documents), pa.array(documents[labels])], ["src", "dst"])


def smallest_reachable(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest of the numbers below ``size`` that links lead to from each of them."""
    labels = np.arange(size)
    while True:
        least = np.minimum(labels[left], labels[right])
        before = labels.copy()
        # The labels themselves move too, so that whole trees join at once.
        for ends in (left, right, before[left], before[right]):
            np.minimum.at(labels, ends, least)
        labels = labels[labels]
        if (labels == before).all():
            return labels
