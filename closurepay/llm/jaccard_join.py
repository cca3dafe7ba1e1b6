"""Near-duplicate documents by exact Jaccard similarity of word shingles.

Two documents link when the Jaccard similarity of their sets of distinct word
shingles reaches a threshold. For any total order of all shingles, two linked
sets have their smallest common shingles among the first few of each set (the
prefix). The join uses several orders and keeps what passes all of them:

1. Documents with equal sets form a class; only one of each goes on.
2. Under a first order, a set stays only if enough of its prefix occurs in
   other sets. Most documents of a corpus end here. Those left are asked again
   with a longer prefix, which drops documents that merely share a passage.
3. Each further order splits the groups that the orders before it left: within a
   group, sets that share a prefix shingle are connected, directly or through
   others. Linked sets are connected under every order and so stay together.
4. Candidates are verified by counting common shingles, in tiles of bounded
   size, and each tile returns the links that connect its documents. In groups
   beyond one tile, only documents around a common neighbour are compared.

Shingles are compared by 64-bit hashes. Frequent shingles come last in the
further orders, so that widespread passages do not connect documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closurepay.llm.components import components_of_links
from closurepay.llm.storage import freeing_memory, stored
from closurepay.llm.text_arrays import mix, windows, words_of

# Prefix shingles that a task gathers before it looks for repeats among them.
CHUNK_SHINGLES = 2_000_000
# Shingles that are put last by frequency. Any choice gives the same links.
FREQUENT_SHINGLES = 1 << 16
TILE_DOCUMENTS = 1000


def near_duplicate_components(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                              width: int = 5, percent: int = 80, orders: int = 4) -> DataFrame:
    """(id, n_shingles, component_id) of every document.

    ``component_id`` is the smallest id reachable by links, the document's own
    included. A-Z are lower-cased; a text of fewer than ``width`` words has one
    shingle of all its words. Null and blank texts have no shingle and no link.
    Rows with a null id are left out. Repeated rows are each returned; an id
    with several texts links by any of them. Other columns are ignored.
    """
    rows = docs.filter(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("id"),
                                                            F.col(text_column).alias("text"))
    sets = stored(rows.mapInArrow(_keys_of(width), "id long, n_shingles long, key long, key2 long"), "shingle-sets")
    classes = sets.filter("n_shingles > 0").groupBy("key", "key2").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"))
    enough = F.col("times") >= F.floor(F.col("n_shingles") / 20) + 1
    kept = classes.join(_shared_shingles(rows, _text_sets(width), percent, lambda n: n // 20 + 1), "key").filter(enough).select("id")
    some = stored(rows.join(kept, "id", "left_semi").mapInArrow(
        _sets_of(width), "id long, n_shingles long, key long, shingles binary"), "first-candidates")
    # Of a linked set, at least ``percent`` occurs in another; two fifths of that are asked for.
    enough = F.col("times") >= F.floor(F.col("n_shingles") * percent / 250) + 1
    shared = _shared_shingles(some, _stored_sets, percent, lambda n: n * percent // 250 + 1)
    candidates = stored(some.join(shared, "key").filter(enough).select("id", "n_shingles", "shingles"), "candidate-sets")
    links = _links(candidates, percent, orders)
    components = components_of_links(links).select(F.col("v").alias("id"), F.col("c").alias("linked"))
    named = classes.join(components, "id", "left").select(
        "key", "key2", F.coalesce("linked", "id").alias("component_id"))
    return sets.join(named, ["key", "key2"], "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def _prefix_length(sizes: np.ndarray, percent: int, shared: np.ndarray | int) -> np.ndarray:
    """Shingles of a set among which ``shared`` of those common with a linked set must be."""
    return np.minimum(sizes, sizes - (percent * sizes + 99) // 100 + shared)


def _distinct_sets(batch: pa.RecordBatch, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row of the batch, sorted distinct shingles) of each text that has any."""
    for words in words_of(batch.column("text")):
        shingles, offsets = windows(words.hashes(lower=True), words.offsets, width)
        for i in np.flatnonzero(np.diff(offsets)):
            ordered = np.sort(shingles[offsets[i]:offsets[i + 1]])
            distinct = np.ones(len(ordered), bool)
            distinct[1:] = ordered[1:] != ordered[:-1]
            yield words.first + int(i), ordered[distinct]


def _set_keys(shingles: np.ndarray) -> tuple[np.uint64, np.uint64]:
    return mix(shingles).sum(dtype=np.uint64), mix(~shingles).sum(dtype=np.uint64)


def _keys_of(width: int):
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros((3, batch.num_rows), np.uint64)
            for row, shingles in _distinct_sets(batch, width):
                out[:, row] = (len(shingles), *_set_keys(shingles))
            yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(x.view(np.int64)) for x in out)],
                                             ["id", "n_shingles", "key", "key2"])
    return keys


def _sets_of(width: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_distinct_sets(batch, width))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array([row for row, _ in found], pa.int64())),
                 pa.array([len(x) for _, x in found], pa.int64()),
                 pa.array(np.array([_set_keys(x)[0] for _, x in found], np.uint64).view(np.int64)),
                 pa.array([x.tobytes() for _, x in found], pa.binary())], ["id", "n_shingles", "key", "shingles"])
    return sets


def _text_sets(width: int) -> Callable[[pa.RecordBatch], Iterator[np.ndarray]]:
    return lambda batch: (distinct for _, distinct in _distinct_sets(batch, width))


def _stored_sets(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    return (np.frombuffer(blob.as_buffer(), np.uint64) for blob in batch.column("shingles"))


def _shared_shingles(rows: DataFrame, sets_in: Callable[[pa.RecordBatch], Iterator[np.ndarray]], percent: int,
                     least: Callable[[int], int]) -> DataFrame:
    """(key, times): how many shingles of each set's prefix, under the order of the hashes, occur in other sets.

    Prefixes are so long that a linked set finds ``least`` of its size there, at least.
    """

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, keys, gathered = [], [], 0
        for batch in batches:
            for distinct in sets_in(batch):
                prefix = distinct[:int(_prefix_length(len(distinct), percent, least(len(distinct))))]
                shingles.append(prefix)
                keys.append(np.full(len(prefix), _set_keys(distinct)[0]))
                gathered += len(prefix)
                if gathered >= CHUNK_SHINGLES:
                    yield _combine(np.concatenate(shingles), np.concatenate(keys))
                    shingles, keys, gathered = [], [], 0
        if gathered:
            yield _combine(np.concatenate(shingles), np.concatenate(keys))

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        slot, key, times = (table.column(c).to_numpy() for c in ("slot", "key", "times"))
        single = times <= 0
        repeated, members = _groups(slot[single], key[single], times[single] < 0)
        # One row for each shared shingle; Spark adds them up before it shuffles.
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate((key[~single], members[repeated]))), pa.array(
            np.concatenate((times[~single], np.ones(repeated.sum(), np.int64))))], ["key", "times"])

    return rows.mapInArrow(freeing_memory(prefixes), "slot long, key long, times long").repartition("slot") \
        .mapInArrow(freeing_memory(shared), "key long, times long").groupBy("key").agg(F.sum("times").alias("times"))


def _groups(shingles: np.ndarray, keys: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of (shingle, key) rows in shingle order: whether another key has the shingle; and the keys.

    A ``known`` row says that several keys elsewhere have its shingle; it has no key itself.
    """
    order = np.lexsort((keys, shingles))
    shingles, keys, known = shingles[order], keys[order], known[order]
    if not len(shingles):
        return np.zeros(0, bool), keys
    first = np.flatnonzero(np.concatenate(([True], shingles[1:] != shingles[:-1])))
    sizes = np.diff(np.append(first, len(shingles)))
    several = (keys[first] != keys[first + sizes - 1]) | np.logical_or.reduceat(known, first)
    return np.repeat(several, sizes) & ~known, keys


def _combine(shingles: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
    """What a task tells about its prefixes: at most one row for a shingle, however many sets hold it.

    A shingle that one set holds gives (shingle, key, 0). One that several hold gives
    (shingle, 0, -1), and each of these sets gets a row (key, key, number of such shingles).
    """
    order = np.lexsort((keys, shingles))
    shingles, keys = shingles[order].view(np.int64), keys[order].view(np.int64)
    fresh = np.ones(len(shingles), bool)
    fresh[1:] = (shingles[1:] != shingles[:-1]) | (keys[1:] != keys[:-1])
    shingles, keys = shingles[fresh], keys[fresh]
    first = np.flatnonzero(np.concatenate(([True], shingles[1:] != shingles[:-1])))
    sizes = np.diff(np.append(first, len(shingles)))
    alone, several = first[sizes == 1], first[sizes > 1]
    holders, times = np.unique(keys[np.repeat(sizes > 1, sizes)], return_counts=True)
    none = np.zeros(len(several), np.int64)
    return pa.RecordBatch.from_arrays([
        pa.array(np.concatenate((shingles[alone], shingles[several], holders))),
        pa.array(np.concatenate((keys[alone], none, holders))),
        pa.array(np.concatenate((np.zeros(len(alone), np.int64), none - 1, times)))], ["slot", "key", "times"])


def _links(sets: DataFrame, percent: int, orders: int) -> DataFrame:
    """(src, dst) links that connect what all links between ``sets`` connect."""
    frequent = _frequent_shingles(sets)
    groups = sets.select("id").distinct().withColumn("group", F.lit(0).cast("long"))
    for order in range(1, orders):
        # Files of ids are far smaller than their rows in memory, so these joins are never left to a broadcast.
        prefixes = sets.mapInArrow(_ordered_prefixes(order, frequent, percent), "shingle long, id long").join(groups.hint("merge"), "id")
        first = prefixes.groupBy("shingle", "group").agg(F.min("id").alias("dst"), F.max("id").alias("last")).filter("dst < last")
        edges = stored(prefixes.join(first, ["shingle", "group"]).filter("id != dst").select(
            F.col("id").alias("src"), "dst").distinct(), "candidate-links")
        groups = stored(components_of_links(edges).select(F.col("v").alias("id"), F.col("c").alias("group")), "candidate-groups")
    tiled = _compared_together(groups, edges) if orders > 1 else _in_tiles(groups)
    pairs = sets.join(tiled.hint("merge"), "id").withColumn("other", F.explode(F.expr("sequence(0L, tiles - 1)"))).withColumn(
        "pair", F.xxhash64("group", F.least("tile", "other"), F.greatest("tile", "other")))
    return (pairs.select("pair", "id", "n_shingles", "shingles").repartition("pair").sortWithinPartitions("pair")
            .mapInArrow(freeing_memory(_verify(percent)), "src long, dst long"))


def _in_tiles(groups: DataFrame) -> DataFrame:
    """(id, group) rows with the number of tiles of their group, and their own tile."""
    sizes = groups.groupBy("group").count().select("group", F.ceil(F.col("count") / TILE_DOCUMENTS).alias("tiles"))
    return groups.join(sizes, "group").withColumn("tile", F.pmod(F.xxhash64("id"), "tiles"))


def _compared_together(groups: DataFrame, edges: DataFrame) -> DataFrame:
    """Tiles in which all documents meet that share a prefix shingle.

    A group of one tile is compared as a whole. A larger one may be a long chain whose
    ends have nothing in common, so there only the documents meet that ``edges`` link to
    the same one: those that share a shingle are all linked to the smallest of them.
    """
    tiled = _in_tiles(groups)
    large = tiled.filter("tiles > 1").select(F.col("id").alias("dst"))
    around = edges.join(large, "dst")
    stars = around.select(F.col("src").alias("id"), F.col("dst").alias("group")).unionByName(
        around.select(F.col("dst").alias("id"), F.col("dst").alias("group")).distinct())
    # Groups are named by their smallest document too, so stars get names of their own.
    return tiled.filter("tiles = 1").unionByName(_in_tiles(stars.withColumn("group", -1 - F.col("group"))))


def _frequent_shingles(sets: DataFrame) -> np.ndarray:
    """Hashes of the most frequent shingles, rarest first: ``FREQUENT_SHINGLES`` at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = np.frombuffer(b"".join(batch.column("shingles").to_pylist()), np.int64)
            shingles, counts = np.unique(held, return_counts=True)
            often = counts > max(3, batch.num_rows // 500)
            yield pa.RecordBatch.from_arrays([pa.array(shingles[often]), pa.array(counts[often])], ["shingle", "times"])

    top = sets.mapInArrow(count, "shingle long, times long").groupBy("shingle").agg(F.sum("times").alias("times")) \
        .orderBy(F.desc("times"), "shingle").limit(FREQUENT_SHINGLES)
    return np.array([r.shingle for r in top.collect()][::-1], np.int64).view(np.uint64)


def _ordered_prefixes(order: int, frequent: np.ndarray, percent: int):
    by_hash = np.argsort(frequent)
    known = frequent[by_hash]

    def ranks(shingles: np.ndarray) -> np.ndarray:
        out = mix(shingles + np.uint64(order)) >> np.uint64(1)
        if len(known):
            at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
            late = known[at] == shingles
            out[late] = np.uint64(2**63) + by_hash[at[late]].astype(np.uint64)
        return out

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for blob in batch.column("shingles").to_pylist():
                shingles = np.frombuffer(blob, np.uint64)
                length = int(_prefix_length(len(shingles), percent, 1))
                found.append(shingles[np.argsort(ranks(shingles), kind="stable")[:length]])
            ids = np.repeat(batch.column("id").to_numpy(), [len(x) for x in found])
            shingles = np.concatenate(found) if found else np.zeros(0, np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(shingles.view(np.int64)), pa.array(ids)], ["shingle", "id"])
    return prefixes


def _verify(percent: int):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, ids, sets = None, [], []
        for batch in batches:
            for key, doc, blob in zip(*(batch.column(c).to_pylist() for c in ("pair", "id", "shingles")), strict=True):
                if key != pair and ids:
                    yield _connect(np.array(ids), sets, percent)
                    ids, sets = [], []
                pair = key
                ids.append(doc)
                sets.append(np.frombuffer(blob, np.uint64))
        if ids:
            yield _connect(np.array(ids), sets, percent)
    return verify


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Matrix of the number of values that each two sets share."""
    n = len(sets)
    owners = np.repeat(np.arange(n), [len(x) for x in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    first = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))
    sizes = np.diff(np.append(first, len(values)))
    counts = np.zeros(n * n, np.int64)
    for size in np.unique(sizes[(sizes > 1) & (sizes < 32)]):
        starts = first[sizes == size]
        step = max(1, 2_000_000 // size**2)
        for i in range(0, len(starts), step):
            held = owners[starts[i:i + step, None] + np.arange(size)]
            counts += np.bincount((held[:, :, None] * n + held[:, None, :]).ravel(), minlength=n * n)
    counts = counts.reshape(n, n)
    wide = np.flatnonzero(sizes >= 32)
    for i in range(0, len(wide), 1024):
        part = wide[i:i + 1024]
        held = np.zeros((n, len(part)), np.float32)
        for column, value in enumerate(part):
            held[owners[first[value]:first[value] + sizes[value]], column] = 1
        counts += (held @ held.T).astype(np.int64)
    return counts


def _connect(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> pa.RecordBatch:
    """A link from each document to the smallest id that its links lead to."""
    sizes = np.array([len(x) for x in sets])
    common = common_counts(sets)
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(linked, True)
    labels = ids
    while True:
        smaller = np.array([labels[row].min() for row in linked])
        if (smaller == labels).all():
            break
        labels = smaller
    moved = labels != ids
    return pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(labels[moved])], ["src", "dst"])
