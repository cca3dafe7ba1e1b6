"""Byte-pair encoding of many words at once through an index of pair occurrences.

All different words of a batch lie in one array of symbols. The index maps each
mergeable pair to all its positions there. The pair of lowest rank is taken from
the index and merged at all its positions together; the pairs that arise or
vanish around them update the index, until no pair is left. A merge is thus
looked up once for all words instead of once for each.
"""

from __future__ import annotations

import hashlib
import heapq
import json
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closurepay.llm.text_arrays import distinct_parts

# The usual split of a text before byte-level encoding.
PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (chr(256 + i) for i in range(256))
    return [chr(b) if b in shown else next(others) for b in range(256)]


class PairMerges:
    """The merges of a byte-level tokenizer file."""

    def __init__(self, tokenizer: str):
        content = json.loads(tokenizer)
        model = content["model"]
        self.vocabulary: dict[str, int] = model["vocab"]
        self.suffix = model.get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        characters = byte_characters()
        self.first_ids = np.array([self.vocabulary[c] for c in characters])
        self.last_ids = np.array([self.vocabulary[c + self.suffix] for c in characters])
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        left, right, self.merged = (np.array([self.vocabulary[x] for x in column]) for column in (
            [a for a, _ in pairs], [b for _, b in pairs], [a + b for a, b in pairs]))
        codes = left << 20 | right
        self.order = np.argsort(codes, kind="stable")
        self.codes, self.left, self.right = codes[self.order], left, right

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, -1 if it doesn't merge."""
        codes = left << 20 | right
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return np.where(self.codes[at] == codes, self.order[at], -1)

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and each word's offsets into them. Words must not be empty."""
        data = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum([len(w) for w in words], dtype=np.int64)
        symbols = self.first_ids[data]
        if not len(ends):
            return symbols, np.zeros(1, np.int64)
        symbols[ends - 1] = self.last_ids[data[ends - 1]]
        after = np.arange(1, len(data) + 1)
        after[ends - 1] = -1
        before = np.arange(-1, len(data) - 1)
        before[np.concatenate(([0], ends[:-1]))] = -1
        index: dict[int, list[np.ndarray]] = defaultdict(list)
        active: list[int] = []

        def add(positions: np.ndarray) -> None:
            ranks = self.ranks(symbols[positions], symbols[after[positions]])
            positions, ranks = positions[ranks >= 0], ranks[ranks >= 0]
            if not len(ranks):
                return
            order = np.argsort(ranks, kind="stable")
            positions, ranks = positions[order], ranks[order]
            cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
            for a, b, rank in zip(cuts[:-1], cuts[1:], ranks[cuts[:-1]].tolist(), strict=True):
                if rank not in index:
                    heapq.heappush(active, rank)
                index[rank].append(positions[a:b])

        add(np.flatnonzero(after >= 0))
        while active:
            rank = heapq.heappop(active)
            held = index.pop(rank)
            at = held[0] if len(held) == 1 else np.unique(np.concatenate(held))
            left, right = self.left[rank], self.right[rank]
            follower = after[at]
            at = at[(symbols[at] == left) & (follower >= 0) & (symbols[follower] == right)]
            if left == right and len(at) > 1:
                # In a run of equal symbols every second pair merges, from the left.
                run = np.concatenate(([0], np.cumsum(after[at[:-1]] != at[1:])))
                at = at[(np.arange(len(at)) - np.searchsorted(run, run)) % 2 == 0]
            if not len(at):
                continue
            follower = after[at]
            symbols[at], symbols[follower] = self.merged[rank], -1
            beyond = after[follower]
            after[at] = beyond
            before[beyond[beyond >= 0]] = at[beyond >= 0]
            previous = before[at]
            add(np.concatenate((previous[previous >= 0], at[beyond >= 0])))
        kept = symbols >= 0
        return symbols[kept], np.concatenate(([0], np.cumsum(kept)[ends - 1]))


@lru_cache(maxsize=2)
def merges_of(tokenizer: str) -> PairMerges:
    return PairMerges(tokenizer)


def encode_parts(merges: PairMerges, parts: list[str]) -> list[list[int]]:
    """Ids of each text; special tokens are recognised, as the tokenizer does by default."""
    special = regex.compile("(" + "|".join(map(regex.escape, merges.special)) + ")") if merges.special else None
    numbers: dict[str, int] = {}
    pieces: list[list[int]] = []
    for part in parts:
        found = []
        for span in special.split(part) if special and any(t in part for t in merges.special) else (part,):
            if span in merges.special:
                found.append(-merges.special[span] - 1)
            else:
                found += [numbers.setdefault(x, len(numbers)) for x in PATTERN.findall(span)]
        pieces.append(found)
    ids, offsets = merges.encode([x.encode() for x in numbers])
    ids, offsets = ids.tolist(), offsets.tolist()
    return [[i for x in found for i in (ids[offsets[x]:offsets[x + 1]] if x >= 0 else (-x - 1,))] for found in pieces]


def encode_and_decode(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text",
                      with_ids: bool = False) -> DataFrame:
    """(id, n_tokens, ids_sha256, decoded_sha256) of each row, with ``ids`` and ``decoded`` if asked for.

    ``tokenizer`` is the content of a byte-level tokenizer file. Null texts count as
    empty. The digests are of the ids in decimal, joined by commas, and of the text
    decoded from the ids. Rows that repeat are each returned; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = merges_of(tokenizer)
        value = {c: b for b, c in enumerate(byte_characters())}
        spelled = {i: bytes(value[c] for c in t) for t, i in merges.vocabulary.items() if t not in merges.special}
        spelled |= {i: t.encode() for t, i in merges.special.items()}
        for batch in batches:
            parts, each, offsets = distinct_parts(batch.column("text"), "before white space")
            encoded = encode_parts(merges, [p.decode() for p in parts])
            written = [",".join(map(str, ids)) for ids in encoded]
            decoded = [b"".join(map(spelled.__getitem__, ids)) for ids in encoded]
            totals = np.concatenate(([0], np.cumsum(np.array([len(x) for x in encoded], np.int64)[each])))
            out: list[list] = [[], [], [], []]
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                here = each[a:b].tolist()
                text = b"".join(map(decoded.__getitem__, here))
                out[0].append(hashlib.sha256(",".join(map(written.__getitem__, here)).encode()).hexdigest())
                out[1].append(hashlib.sha256(text).hexdigest())
                if with_ids:
                    out[2].append([i for part in here for i in encoded[part]])
                    out[3].append(text.decode(errors="replace"))
            columns = [batch.column("id"), pa.array(totals[offsets[1:]] - totals[offsets[:-1]]), *map(pa.array, out[:2])]
            if with_ids:
                columns += [pa.array(out[2], pa.list_(pa.int32())), pa.array(out[3], pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names)

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    names = ["id", "n_tokens", "ids_sha256", "decoded_sha256", *(["ids", "decoded"] if with_ids else [])]
    kinds = [rows.schema["id"].dataType.simpleString(), "long", "string", "string", "array<int>", "string"]
    return rows.mapInArrow(run, ", ".join(f"{n} {k}" for n, k in zip(names, kinds, strict=False))) \
        .withColumnRenamed("id", id_column)
