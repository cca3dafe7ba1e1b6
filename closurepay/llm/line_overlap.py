"""Removal of passages that a document shares with an earlier one.

Documents are compared line by line. Lines that occur in several documents are
found by hash; a run of them long enough to be a passage makes the document a
candidate, paired with the earliest holder of each of its lines. Each pair is
aligned with patience diff: lines that are unique on both sides anchor the
alignment, which then grows over equal neighbours. Aligned blocks of at least
``min_words`` words are deleted from the later document (the larger id).

A document is paired with one holder for each shared line, never with all of
them, so pairs grow with the input however often a line occurs.

Alignment settles most copies cheaply but sees neither passages inside longer
lines nor those in another order or split over several holders. So every run of
``min_words`` words that is left is then looked up by its hash: if an earlier
document holds it, its words are deleted too. To compare few runs, each is first
reduced to the least hash of the shorter runs in it. Equal runs have equal least
hashes, neighbouring runs mostly share one, and only runs whose least hash occurs
in several documents are looked up.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closurepay.llm.storage import stored
from closurepay.llm.text_arrays import Words, mix, windows, words_of

MIN_WORDS = 50

_LINES = "id long, lines array<long>, words array<int>, places array<int>"


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                             min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without the words of runs of ``min_words`` or more that an earlier document holds.

    Added columns: ``lines_removed`` (lines that lost all their words, and are gone),
    ``words_removed`` (both long) and ``overlaps`` (the earlier documents that hold
    the deleted passages, ascending). Columns of these names in ``docs`` are replaced.
    Runs go on over line ends; white space is not compared, and blank lines stay. Null
    texts stay null. Rows with a null id are returned unchanged; rows that repeat an
    id are treated as one document and each loses the passages found in any.
    """
    texts = docs.filter(F.col(id_column).isNotNull() & F.col(text_column).isNotNull()) \
        .select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    removed = _removals(stored(texts.mapInArrow(_line_hashes, _LINES), "lines"), min_words)
    runs = _held_runs(texts.join(removed.select("id", "removed"), "id", "left"), min_words)
    found = stored(removed.join(runs, "id", "full").select(
        F.col("id").alias("overlap_id"), "removed", "runs", F.array_sort(F.array_union(
            *(F.coalesce(c, F.array().cast("array<long>")) for c in ("aligned", "holders")))).alias("overlaps")), "passages")
    kept = docs.drop("removed", "runs", "lines_removed", "words_removed", "overlaps")
    joined = kept.join(found, kept[id_column] == found["overlap_id"], "left")
    # Only texts that lose something are sent to Python.
    left = _without_passages(min_words)(F.when(F.col("overlap_id").isNotNull(), F.col(text_column)), "removed", "runs")
    return joined.withColumn("left", left).withColumns({
        text_column: F.coalesce("left.text", text_column),
        "lines_removed": F.coalesce("left.lines", F.lit(0).cast("long")),
        "words_removed": F.coalesce("left.words", F.lit(0).cast("long")),
        "overlaps": F.coalesce("overlaps", F.array().cast("array<long>"))}).drop("left", "removed", "runs", "overlap_id")


def _runs(words: Words, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and first word of every run of ``min_words`` words."""
    sizes = np.maximum(words.counts() - min_words + 1, 0)
    text = np.repeat(np.arange(len(sizes)), sizes)
    return text, np.arange(len(text)) + np.repeat(words.offsets[:-1] - np.cumsum(sizes) + sizes, sizes)


def _hashes_at(words: Words, text: np.ndarray, start: np.ndarray, width: int, span: int = 1) -> np.ndarray:
    """The least hash of the ``span`` consecutive runs of ``width`` words from each start."""
    least, offsets = windows(words.hashes(), words.offsets, width)
    at, reach = offsets[text] + start - words.offsets[text], 1
    while 2 * reach <= span:
        least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
    return np.minimum(least[at], least[at + span - reach]).view(np.int64)


def _least_hashes(words: Words, text: np.ndarray, start: np.ndarray, min_words: int) -> np.ndarray:
    width = (min_words + 1) // 2
    return _hashes_at(words, text, start, width, min_words - width + 1)


def _lines_of(words: Words) -> np.ndarray:
    """The number of each word's line within its text."""
    breaks = np.flatnonzero(words.data == 10)
    return np.searchsorted(breaks, words.starts) - np.repeat(np.searchsorted(breaks, words.text_offsets[:-1]), words.counts())


def _reach(words: Words, blocks: list[list[list[int]] | None]) -> np.ndarray:
    """For each word, the furthest end of its text's blocks (first and last line) that begin up to it."""
    reach, lines = np.zeros(len(words.starts), np.int64), _lines_of(words)
    for i, spans in enumerate(blocks):
        if spans:
            a, b = words.offsets[i], words.offsets[i + 1]
            edges = np.array(spans)
            begins, ends = np.searchsorted(lines[a:b], edges[:, 0]), np.searchsorted(lines[a:b], edges[:, 1], "right")
            inside = begins < b - a
            np.maximum.at(reach, a + begins[inside], a + ends[inside])
    return np.maximum.accumulate(reach)


def _open_runs(batch: pa.RecordBatch, min_words: int) -> Iterator[tuple[Words, np.ndarray, np.ndarray]]:
    """Runs of a batch of texts that are not inside one aligned block, which an earlier document holds."""
    blocks = batch.column("removed").to_pylist()
    for words in words_of(batch.column("text")):
        text, start = _runs(words, min_words)
        is_open = _reach(words, blocks[words.first:words.first + len(words.offsets) - 1])[start] < start + min_words
        yield words, text[is_open], start[is_open]


def _held_runs(texts: DataFrame, min_words: int) -> DataFrame:
    """(id, runs, holders): hashes of the runs that earlier documents hold, and the earliest holders."""
    def least(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, text, start in _open_runs(batch, min_words):
                values = _least_hashes(words, text, start, min_words)
                new = np.ones(len(values), bool)
                new[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(text[new] + words.first)), pa.array(values[new])], ["id", "hash"])

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted, offsets = batch.column("hashes").flatten().to_numpy(), np.cumsum([0, *map(len, batch.column("hashes"))])
            for words, text, start in _open_runs(batch, min_words):
                values, bounds = _least_hashes(words, text, start, min_words), np.searchsorted(text, np.arange(len(words.offsets)))
                chosen = np.concatenate([np.zeros(0, bool), *(
                    np.isin(values[a:b], wanted[offsets[i]:offsets[i + 1]])
                    for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True), words.first))])
                text, start = text[chosen], start[chosen]
                yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(text + words.first)),
                                                  pa.array(_hashes_at(words, text, start, min_words))], ["id", "hash"])

    def shared(hashes: DataFrame) -> DataFrame:
        """Rows whose hash several documents have, with the first of these."""
        holders = hashes.groupBy("hash").agg(F.min("id").alias("holder"), F.max("id").alias("last")).filter("holder < last")
        # Stored, so that the join can split the rows of a very common hash among tasks.
        return hashes.join(stored(holders.drop("last"), "holders"), "hash")

    candidates = shared(stored(texts.mapInArrow(least, "id long, hash long"), "least-hashes")) \
        .groupBy("id").agg(F.collect_set("hash").alias("hashes"))
    runs = stored(texts.join(stored(candidates, "candidates"), "id").mapInArrow(whole, "id long, hash long"), "runs")
    return shared(runs).filter("holder < id").groupBy("id").agg(
        F.collect_set("hash").alias("runs"), F.collect_set("holder").alias("holders"))


def _without_passages(min_words: int):
    """Texts without their aligned blocks and held runs, and how many lines and words went."""
    @F.arrow_udf("text string, lines long, words long")
    def without(texts: pa.Array, removed: pa.Array, runs: pa.Array) -> pa.Array:
        out: list[dict | None] = [None] * len(texts)
        removed, affected = removed.to_pylist(), texts.is_valid().to_pylist()
        for words in words_of(texts):
            text, start = _runs(words, min_words)
            hashes, bounds = _hashes_at(words, text, start, min_words), np.searchsorted(text, np.arange(len(words.offsets)))
            gone = _reach(words, removed[words.first:words.first + len(words.offsets) - 1]) > np.arange(len(words.starts))
            lines = _lines_of(words)
            for i in range(len(words.offsets) - 1):
                row = words.first + i
                if not affected[row]:
                    continue
                if runs[row].is_valid:
                    span = slice(bounds[i], bounds[i + 1])
                    begins = start[span][np.isin(hashes[span], runs[row].values.to_numpy())]
                    edges = np.zeros(len(gone) + 1, np.int64)
                    np.add.at(edges, begins, 1)
                    np.add.at(edges, begins + min_words, -1)
                    gone |= np.cumsum(edges[:-1]) > 0
                a, b = words.offsets[i], words.offsets[i + 1]
                base, end = words.text_offsets[i], words.text_offsets[i + 1]
                left, whole = _cut(words.data[base:end].tobytes(), words.starts[a:b] - base, words.ends[a:b] - base, lines[a:b], gone[a:b])
                out[row] = {"text": left.decode(), "lines": whole, "words": int(gone[a:b].sum())}
        return pa.array(out, pa.struct([("text", pa.string()), ("lines", pa.int64()), ("words", pa.int64())]))
    return without


def _cut(text: bytes, starts: np.ndarray, ends: np.ndarray, lines: np.ndarray, gone: np.ndarray) -> tuple[bytes, int]:
    """``text`` without the words that are gone, and how many lines went whole.

    Words go with the white space after them, or before them at the end of a line.
    """
    whole = np.setdiff1d(lines[gone], lines[~gone])
    edges = np.flatnonzero(np.diff(np.concatenate(([0], (gone & ~np.isin(lines, whole)).view(np.int8), [0]))))
    cuts = []
    for a, b in edges.reshape(-1, 2).tolist():
        # A passage over several lines is cut from each.
        for first, last in _same_line(lines, a, b):
            if last < len(lines) and lines[last] == lines[first]:
                cuts.append((starts[first], starts[last]))
            else:
                cuts.append((ends[first - 1], ends[last - 1]))
    parts, at = [], 0
    for a, b in cuts:
        parts.append(text[at:a])
        at = b
    dropped = set(whole.tolist())
    rest = b"".join([*parts, text[at:]]).split(b"\n")
    return b"\n".join(x for i, x in enumerate(rest) if i not in dropped), len(dropped)


def _same_line(lines: np.ndarray, a: int, b: int) -> list[tuple[int, int]]:
    """The words ``a`` to ``b`` in spans of one line each."""
    edges = [a, *(np.flatnonzero(np.diff(lines[a:b])) + a + 1).tolist(), b]
    return list(zip(edges[:-1], edges[1:], strict=True))


def _line_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each text with a word: hash, words and place of every line that has a word."""
    for batch in batches:
        for words in words_of(batch.column("text")):
            breaks = np.flatnonzero(words.data == 10)
            line = np.searchsorted(breaks, words.starts)
            text = np.repeat(np.arange(len(words.offsets) - 1), words.counts())
            if not len(line):
                continue
            first = np.flatnonzero(np.concatenate(([True], (line[1:] != line[:-1]) | (text[1:] != text[:-1]))))
            counts = np.diff(np.append(first, len(line)))
            within = np.arange(len(line)) - np.repeat(first, counts)
            hashes = mix(np.add.reduceat(mix(words.hashes() + within.astype(np.uint64)), first)).view(np.int64)
            places = line[first] - np.searchsorted(breaks, words.text_offsets[:-1])[text[first]]
            held, sizes = np.unique(text[first], return_counts=True)
            offsets = pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(held + words.first)),
                 *(pa.ListArray.from_arrays(offsets, pa.array(x, kind)) for x, kind in
                   ((hashes, pa.int64()), (counts, pa.int32()), (places, pa.int32())))],
                ["id", "lines", "words", "places"])


def _removals(lines: DataFrame, min_words: int) -> DataFrame:
    """(id, removed, aligned) of each document that loses lines: blocks as first and last line, and their holders."""
    each = lines.select("id", F.posexplode(F.arrays_zip("lines", "words"))).select(
        "id", "pos", F.col("col.lines").alias("line"), F.col("col.words").alias("words"))
    holders = each.groupBy("line").agg(F.min("id").alias("holder"), F.max("id").alias("last")).filter("holder < last")
    # Consecutive shared lines have equal differences of place and rank within a document.
    shared = each.join(holders.drop("last"), "line").groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("pos", "words", "holder"))).alias("shared"))
    pairs = shared.mapInArrow(_earlier_holders(min_words), "id long, earlier long")
    later = lines.select("id", F.struct("lines", "words", "places").alias("own"))
    earlier = lines.select(F.col("id").alias("earlier"), F.col("lines").alias("held"))
    blocks = pairs.join(later, "id").join(earlier, "earlier").select("id", "earlier", "own.*", "held") \
        .mapInArrow(_shared_blocks(min_words), "id long, earlier long, first int, last int")
    return stored(blocks.groupBy("id").agg(F.collect_set(F.array("first", "last")).alias("removed"),
                                           F.collect_set("earlier").alias("aligned")), "removed-lines")


def _earlier_holders(min_words: int):
    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, earlier = [], []
            for doc, shared in zip(batch.column("id").to_pylist(), batch.column("shared").to_pylist(), strict=True):
                run, words, found = [], 0, set()
                for i, line in enumerate(shared):
                    run.append(line["holder"])
                    words += line["words"]
                    if i + 1 == len(shared) or shared[i + 1]["pos"] > line["pos"] + 1:
                        if words >= min_words:
                            found.update(run)
                        run, words = [], 0
                found.discard(doc)
                ids += [doc] * len(found)
                earlier += sorted(found)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(earlier, pa.int64())], ["id", "earlier"])
    return holders


def _shared_blocks(min_words: int):
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                for start, _, length in aligned_blocks(row["lines"], row["held"]):
                    if sum(row["words"][start:start + length]) >= min_words:
                        out.append((row["id"], row["earlier"], row["places"][start], row["places"][start + length - 1]))
            columns = list(zip(*out, strict=True)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32()), strict=True)],
                ["id", "earlier", "first", "last"])
    return blocks


def aligned_blocks(a: list, b: list) -> list[tuple[int, int, int]]:
    """Blocks (start in ``a``, start in ``b``, length) of equal items, aligned by patience diff."""
    matches, spans = [], [(0, len(a), 0, len(b))]
    while spans:
        a_from, a_to, b_from, b_to = spans.pop()
        while a_from < a_to and b_from < b_to and a[a_from] == b[b_from]:
            matches.append((a_from, b_from))
            a_from, b_from = a_from + 1, b_from + 1
        while a_from < a_to and b_from < b_to and a[a_to - 1] == b[b_to - 1]:
            a_to, b_to = a_to - 1, b_to - 1
            matches.append((a_to, b_to))
        if a_from == a_to or b_from == b_to:
            continue
        anchors = _anchors(a, b, a_from, a_to, b_from, b_to)
        for (i, j), (next_i, next_j) in zip([(a_from - 1, b_from - 1), *anchors], [*anchors, (a_to, b_to)], strict=True):
            if anchors and i + 1 < next_i and j + 1 < next_j:
                spans.append((i + 1, next_i, j + 1, next_j))
        matches += anchors
    blocks: list[tuple[int, int, int]] = []
    for i, j in sorted(matches):
        if blocks and i == blocks[-1][0] + blocks[-1][2] and j == blocks[-1][1] + blocks[-1][2]:
            blocks[-1] = (*blocks[-1][:2], blocks[-1][2] + 1)
        else:
            blocks.append((i, j, 1))
    return blocks


def _anchors(a: list, b: list, a_from: int, a_to: int, b_from: int, b_to: int) -> list[tuple[int, int]]:
    """The longest ascending series of pairs of items that occur equally often, first with first.

    Items that are unique on both sides are taken alone if there are any.
    """
    in_a, in_b = Counter(a[a_from:a_to]), Counter(b[b_from:b_to])
    unique = {x for x, n in in_a.items() if n == 1 and in_b.get(x) == 1}
    usable = unique or in_a.keys() & in_b.keys()
    at: dict = {}
    for j in range(b_to - 1, b_from - 1, -1):
        if b[j] in usable:
            at[b[j]] = j
    pairs, seen = [], set()
    for i in range(a_from, a_to):
        if a[i] in at and a[i] not in seen:
            seen.add(a[i])
            pairs.append((i, at[a[i]]))
    ends: list[int] = []
    tails: list[int] = []
    before: list[int] = []
    for k, (_, j) in enumerate(pairs):
        place = bisect_left(ends, j)
        before.append(tails[place - 1] if place else -1)
        ends[place:place + 1] = [j]
        tails[place:place + 1] = [k]
    series, k = [], tails[-1] if tails else -1
    while k >= 0:
        series.append(pairs[k])
        k = before[k]
    return series[::-1]
