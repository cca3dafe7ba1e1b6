"""Alignment of the tokens that two tokenizers make of the same text.

Tokens of the two sides that share bytes belong together. Every token points to
the token farthest to the right that it overlaps; doubling these pointers for all
tokens of a chunk at once leads each of them to the last token of its group. Both
sides end there together, which links the ids of the two last tokens.

How often two ids are linked is counted over the whole corpus. Counts are summed
per chunk first and come back to the documents chunk by chunk, so no task holds
more than its own chunk's pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closurepay.llm.pair_index_bpe import PATTERN, byte_characters, merges_of
from closurepay.llm.storage import stored

SPACE_MARK = "▁"
# Bytes of text aligned at once; a longer text is a chunk of its own.
CHUNK_BYTES = 1 << 20


class TokenPair:
    """A byte-level tokenizer (the first) and a piece tokenizer with byte fallback (the second)."""

    def __init__(self, byte_tokenizer: str, piece_model: bytes):
        import sentencepiece
        import tiktoken

        merges = merges_of(byte_tokenizer)
        if not (np.diff(merges.merged) > 0).all():
            raise ValueError("the ids of the byte-level tokenizer must follow the order of its merges")
        value = {c: b for b, c in enumerate(byte_characters())}
        ranks = {bytes(value[c] for c in token): i for token, i in merges.vocabulary.items() if token not in merges.special}
        self.first = tiktoken.Encoding("byte-level", pat_str=PATTERN.pattern, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.first_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.first_bytes[i] = token
        model = self.second
        self.second_bytes = [bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace(SPACE_MARK, " ").encode()
                             for i, piece in enumerate(map(model.id_to_piece, range(model.get_piece_size())))]
        self.first_sizes, self.second_sizes = (np.array([len(t) for t in side], np.int64)
                                               for side in (self.first_bytes, self.second_bytes))
        # Every id as it is written within a group, and at the end of its side of a group.
        self.written = [b"%d%s" % (i, mark) for side, last in ((self.first_bytes, b"|"), (self.second_bytes, b";"))
                        for mark in (b",", last) for i in range(len(side))]

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both sides; none if either side does not give back the text after a space."""
        if text:
            whole = (" " + text).encode()
            first = self.first.encode_to_numpy(" " + text).astype(np.int64)
            second = np.array(self.second.encode(text), np.int64)
            if (b"".join(map(self.first_bytes.__getitem__, first.tolist())) == whole
                    and b"".join(map(self.second_bytes.__getitem__, second.tolist())) == whole):
                return first, second
        return np.zeros(0, np.int64), np.zeros(0, np.int64)


@lru_cache(maxsize=2)
def token_pair(byte_tokenizer: str, piece_model: bytes) -> TokenPair:
    return TokenPair(byte_tokenizer, piece_model)


def last_of_group(first_ends: np.ndarray, second_ends: np.ndarray) -> np.ndarray:
    """For each token of the first side, then of the second, the place of the last second token of its group.

    Both arrays hold the rising byte offsets where tokens end, up to the same last offset.
    """
    count = len(first_ends)
    over_first = np.searchsorted(second_ends, first_ends) + count
    over_second = np.searchsorted(first_ends, second_ends)
    itself = np.arange(len(second_ends)) + count
    points = np.concatenate((over_first, np.where(first_ends[over_second] == second_ends, itself, over_second)
                             if count else itself))
    while True:
        further = points[points]
        if np.array_equal(further, points):
            return points
        points = further


def _align(pair: TokenPair, texts: list[str | None]) -> tuple[list[list], np.ndarray, np.ndarray]:
    """([n_first, n_second, n_groups, digest] of each text, links of all texts, the texts' offsets into them)."""
    encoded = [pair.encode(text) for text in texts]
    first, second = (np.concatenate([np.zeros(0, np.int64), *side]) for side in zip(*encoded, strict=True))
    firsts, seconds = (np.concatenate(([0], np.cumsum([len(ids) for ids in side]))) for side in zip(*encoded, strict=True))
    del encoded
    first_ends, second_ends = np.cumsum(pair.first_sizes[first]), np.cumsum(pair.second_sizes[second])
    last = last_of_group(first_ends, second_ends) - len(first)
    # The last tokens of each group on both sides; they end together.
    second_last = np.flatnonzero(last[len(first):] == np.arange(len(second)))
    first_last = np.searchsorted(first_ends, second_ends[second_last])
    group = np.searchsorted(second_last, last)
    # Where each token comes when groups are written one after another, the first side before the second.
    place = np.arange(len(last)) - np.where(np.arange(len(last)) < len(first), 0, len(first))
    place[:len(first)] += np.concatenate(([0], second_last + 1))[group[:len(first)]]
    place[len(first):] += (first_last + 1)[group[len(first):]]
    spelling = np.empty(len(last), np.int64)
    first[first_last] += len(pair.first_bytes)
    second[second_last] += len(pair.second_bytes)
    spelling[place[:len(first)]] = first
    spelling[place[len(first):]] = second + 2 * len(pair.first_bytes)
    links = (first[first_last] - len(pair.first_bytes)) << 32 | (second[second_last] - len(pair.second_bytes))
    offsets = np.searchsorted(second_last, seconds)
    digests = [hashlib.sha256(b"".join(map(pair.written.__getitem__, spelling[a:b].tolist()))[:-1]).hexdigest() if b > a else ""
               for a, b in zip((firsts + seconds)[:-1].tolist(), (firsts + seconds)[1:].tolist(), strict=True)]
    return [np.diff(firsts), np.diff(seconds), np.diff(offsets), digests], links, offsets


def align_tokens(docs: DataFrame, byte_tokenizer: str, piece_model: bytes, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """(id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) of each row of ``docs``.

    ``byte_tokenizer`` (side a) and ``piece_model`` (side b) are the contents of the
    tokenizers' files. ``n_best`` counts the links that no other partner of their b id
    has more of in the corpus; ``count_sum`` adds up how often the corpus has each link.
    The digest is of the groups' ids in decimal: ``a1,a2|b1;a3|b2,b3``. Special tokens
    within texts are plain text. Texts that are null or empty, or that a tokenizer
    changes, have zeros and an empty digest. Rows that repeat each count; other columns
    are ignored.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, number = token_pair(byte_tokenizer, piece_model), 0
        for batch in batches:
            sizes = np.cumsum(np.array(batch.column("size"), np.int64))
            first = 0
            while first < batch.num_rows:
                limit = (sizes[first - 1] if first else 0) + CHUNK_BYTES
                end = max(first + 1, int(np.searchsorted(sizes, limit, "right")))
                rows = batch.slice(first, end - first)
                (n_a, n_b, n_groups, digests), links, offsets = _align(pair, rows.column("text").to_pylist())
                pairs, codes, times = np.unique(links, return_inverse=True, return_counts=True)
                codes = codes.astype(np.uint16 if len(pairs) <= 1 << 16 else np.uint32)
                # The chunk's first row also carries the different links of the chunk.
                held = pa.array([[{"a": p >> 32, "b": p & 0xFFFFFFFF, "times": t} for p, t in zip(
                    pairs.tolist(), times.tolist(), strict=True)], *[None] * (end - first - 1)], pair_type)
                chunk = TaskContext.get().partitionId() << 32 | number
                yield pa.RecordBatch.from_arrays([
                    rows.column("id"), pa.array(np.full(end - first, chunk)), pa.array(n_a), pa.array(n_b), pa.array(n_groups),
                    pa.array(digests), pa.array([codes[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)],
                                                pa.binary()), held], names)
                first, number = end, number + 1

    pair_type = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("times", pa.int64())]))
    names = ["id", "chunk", "n_a", "n_b", "n_groups", "groups_sha256", "links", "pairs"]
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                       F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long").alias("size"))
    kind = rows.schema["id"].dataType.simpleString()
    aligned = stored(rows.mapInArrow(align, f"id {kind}, chunk long, n_a long, n_b long, n_groups long, groups_sha256 string, "
                                            "links binary, pairs array<struct<a: int, b: int, times: long>>"), "token-links")
    pairs = aligned.filter("pairs IS NOT NULL").select("chunk", F.posexplode("pairs").alias("code", "pair")).select(
        "chunk", "code", "pair.*")
    # An id has no more partners than the other tokenizer has ids.
    counts = pairs.groupBy("a", "b").agg(F.sum("times").alias("count")).withColumn(
        "best", F.col("count") == F.max("count").over(Window.partitionBy("b")))
    known = pairs.select("chunk", "code", "a", "b").join(counts, ["a", "b"]).select(
        F.col("chunk").alias("of_chunk"), "code", "count", "best")
    return aligned.drop("pairs").groupBy("chunk").cogroup(known.groupBy("of_chunk")).applyInArrow(
        _add_counts, f"id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
                     "groups_sha256 string").withColumnRenamed("id", id_column)


def _add_counts(rows: pa.Table, known: pa.Table) -> pa.Table:
    """The rows of one chunk with the corpus-wide counts of their links."""
    order = np.argsort(known.column("code").to_numpy())
    count = known.column("count").to_numpy()[order]
    best = known.column("best").to_numpy()[order].astype(np.int64)
    kind = np.uint16 if len(order) <= 1 << 16 else np.uint32
    links = [np.frombuffer(codes, kind) for codes in rows.column("links").to_pylist()]
    return pa.table({
        **{name: rows.column(name) for name in ("id", "n_a", "n_b", "n_groups")},
        "n_links": pa.array([len(codes) for codes in links], pa.int64()),
        "n_best": pa.array([int(best[codes].sum()) for codes in links], pa.int64()),
        "count_sum": pa.array([int(count[codes].sum()) for codes in links], pa.int64()),
        "groups_sha256": rows.column("groups_sha256")})
