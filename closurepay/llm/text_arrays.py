"""Words of a batch of texts as numpy arrays.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return. Hashing and locating words works on the
UTF-8 bytes of the whole batch at once, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Bytes handled at once; a longer text is a slice of its own.
SLICE_BYTES = 1 << 19

_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(int(_STEP), -1, 2**64))
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _byte_values(lower: bool) -> np.ndarray:
    values = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
    if lower:
        values[65:91] = values[97:123]
    return values


_EXACT, _LOWER = _byte_values(False), _byte_values(True)


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    def of(base: np.uint64) -> np.ndarray:
        steps = np.full(length, base, np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)

    return of(_STEP), of(_STEP_INVERSE)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass
class Words:
    """Words of consecutive texts ``first`` .. ``first + len(offsets) - 2``.

    Word ``w`` covers ``data[starts[w]:ends[w]]``; text ``i`` has the words
    ``offsets[i]`` to ``offsets[i + 1]``.
    """

    first: int
    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    _sums: np.ndarray | None = None
    _lower: bool | None = None

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self, lower: bool = False, longest: int | None = None, last: int | None = None) -> np.ndarray:
        """64-bit hash of each word, of its first ``longest`` bytes, or of its ``last`` bytes."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        powers, inverse = _powers(max(SLICE_BYTES, 1 << (len(self.data) - 1).bit_length()) + 1)
        if self._sums is None or self._lower != lower:
            sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum((_LOWER if lower else _EXACT)[self.data] * powers[: len(self.data)], out=sums[1:])
            self._sums, self._lower = sums, lower
        starts, ends = self.starts, self.ends
        if longest is not None:
            ends = np.minimum(ends, starts + longest)
        if last is not None:
            starts = np.maximum(starts, ends - last)
        return mix((self._sums[ends] - self._sums[starts]) * inverse[starts])

    def distinct(self) -> tuple[Words, np.ndarray]:
        """One word of each spelling, as if of a single text, and the place of every word among them."""
        first, each = _spellings(self.hashes())
        return Words(self.first, self.data, self.text_offsets, self.starts[first], self.ends[first],
                     np.array([0, len(first)])), each

    def text(self, word: int) -> str:
        return self.data[self.starts[word]:self.ends[word]].tobytes().decode("utf-8")


def string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and offsets of a string column; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), offsets


def text_slices(batch: pa.RecordBatch, column: str, slice_bytes: int) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in parts of about so many bytes of text, one row at least."""
    _, offsets = string_buffers(batch.column(column))
    first = 0
    while first < batch.num_rows:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + slice_bytes, "right")) - 1)
        yield batch.slice(first, end - first)
        first = end


def words_of(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[Words]:
    """The words of a string column, in slices of whole texts."""
    data, offsets = string_buffers(texts)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + slice_bytes, "right")) - 1)
        yield _locate(first, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first])
        first = end


def _locate(first: int, data: np.ndarray, text_offsets: np.ndarray) -> Words:
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[text_offsets] = True
    before = np.ones(len(data), bool)
    before[1:] = ~inside[:-1]
    after = np.ones(len(data), bool)
    after[:-1] = ~inside[1:]
    starts = np.flatnonzero(inside & (before | edge[:-1]))
    ends = np.flatnonzero(inside & (after | edge[1:])) + 1
    return Words(first, data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets))


def windows(values: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``width`` consecutive values within a text, and each text's offsets into them.

    A text with fewer values, but at least one, has a single window of all of them.
    """
    counts = np.diff(offsets)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    new_offsets = np.concatenate(([0], np.cumsum(sizes)))
    padded = np.concatenate((values, np.zeros(width, np.uint64)))
    total = np.zeros(len(values), np.uint64)
    for i in range(width):
        total = total * _STEP + padded[i:i + len(values)]
    position = np.arange(new_offsets[-1]) + np.repeat(offsets[:-1] - new_offsets[:-1], sizes)
    out = total[position]
    short = np.flatnonzero((counts > 0) & (counts < width))
    whole = counts[short].astype(np.uint64)
    for i in range(width - 1):
        more = counts[short] > i
        whole = np.where(more, whole * _STEP ^ padded[np.where(more, offsets[short] + i, 0)], whole)
    out[new_offsets[short]] = whole
    return mix(out), new_offsets


def _spellings(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of one of each different value, and the number of every value among these."""
    order = np.argsort(hashes)
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[order[1:]] != hashes[order[:-1]]
    each = np.empty(len(hashes), np.int64)
    each[order] = np.cumsum(new) - 1
    return order[new], each


def distinct_parts(texts: pa.Array, cut: str) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Different parts of the texts of a batch, the number of each text's parts' spellings, and its offsets.

    ``cut`` says where parts begin: ``"words"`` leaves out the white space between
    words, ``"before white space"`` keeps it in front of the word that follows, and
    ``"at spaces"`` begins a part at every single space.
    """
    data, offsets = string_buffers(texts)
    hashes, starts, ends, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], []
    for words in words_of(texts):
        if cut != "words":
            inside = np.zeros(len(words.data) + 1, bool)
            if cut == "at spaces":
                inside[:-1] = words.data == 32
            else:
                inside[:-1] = _SPACE[words.data]
                inside[1:-1] &= ~inside[:-2].copy()
            inside[words.text_offsets] = True
            edges = np.flatnonzero(inside)
            words = Words(words.first, words.data, words.text_offsets, edges[:-1], edges[1:],
                          np.searchsorted(edges[:-1], words.text_offsets))
        base = offsets[words.first]
        hashes.append(words.hashes())
        starts.append(words.starts + base)
        ends.append(words.ends + base)
        counts.append(words.counts())
    first, each = _spellings(np.concatenate(hashes))
    held = data.tobytes() if len(first) else b""
    spellings = [held[a:b] for a, b in zip(np.concatenate(starts)[first].tolist(), np.concatenate(ends)[first].tolist(),
                                           strict=True)]
    return spellings, each, np.concatenate(([0], np.cumsum(np.concatenate(counts)))) if counts else np.zeros(1, np.int64)
