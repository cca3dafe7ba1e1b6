"""Packing of tokenised documents into sequences that all have the corpus's mixture of sources.

Every source is a queue of tokens. Queues are served by deficit round-robin,
one round for each sequence: a queue earns credit for its share of the sequence,
spends whole tokens, and carries what is left over (its deficit) to the next
round. The credit that a queue has spent after any round follows from its share
alone, so each task knows where its documents' tokens go without hearing of
other tasks, and deficits carry across them. Sequences are full except the last.

Shares are those of the sources in the whole corpus, the only mixture that holds
up to the last sequence when every token is packed once. Sources too small for
a share of their own in each sequence are served from one common queue. Its
documents are ordered by how much of their own source lies before them, so each
small source is spread evenly over all sequences.
"""

from __future__ import annotations

import os
import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closurepay.llm.pair_index_bpe import PairMerges
from closurepay.llm.storage import freeing_memory, stored
from closurepay.llm.text_arrays import text_slices

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
# A source has a queue of its own from so many tokens in each sequence.
LEAST_TOKENS = 16
# Text encoded at once; a longer text is a chunk of its own.
CHUNK_BYTES = 1 << 22
# Text split into words in one pass, which bounds the memory of a task; a longer text is a pass of its own.
PASS_BYTES = 1 << 19
# The common queue is ordered in sections of about so many tokens, but at most so many sections.
SECTION_TOKENS = 1_000_000
MOST_SECTIONS = 10_000
# Documents cut into pieces at once, which bounds the memory of a task.
DOCUMENTS_AT_ONCE = 1000

# What a character is to the tokenizer. Words of characters up to ſ are split here; the tokenizers library encodes
# all others, and those with characters that it may drop or change otherwise than to lower case.
SPACE, LETTER, DIGIT, SIGN, OTHER = range(5)
LAST_PLAIN = ord("ſ")


def _kind(character: str) -> int:
    if character in " \t\n\v\f\r":
        return SPACE
    if not character.isprintable() or len(character.lower()) > 1:
        return OTHER
    return {"L": LETTER, "N": DIGIT}.get(unicodedata.category(character)[0], SIGN)


KINDS = np.array([*map(_kind, map(chr, range(LAST_PLAIN + 1))), OTHER], np.uint8)
LOWER = np.array([ord(chr(i).lower()[0]) for i in range(LAST_PLAIN + 1)] + [0], np.uint32)


class WordTokenizer:
    """A lower-casing tokenizer whose merges tell the end of a word, as in files of the tokenizers library.

    A line break, which no word holds, stands for a word's end. It merges with the last byte before
    anything else, so that plain byte-pair encoding gives the same tokens.
    """

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import tiktoken
        from tokenizers import Tokenizer

        merges = PairMerges(tokenizer)
        if len(np.unique(merges.merged)) < len(merges.merged):
            raise ValueError("each token of the tokenizer must have one merge only")
        spelled = {i: bytes([b]) for b, i in enumerate(merges.first_ids.tolist())} | {
            i: bytes([b]) + b"\n" for b, i in enumerate(merges.last_ids.tolist())}
        for left, right, merged in zip(merges.left.tolist(), merges.right.tolist(), merges.merged.tolist(), strict=True):
            spelled[merged] = spelled[left] + spelled[right]
        self.ids = np.array(list(spelled), np.uint32)
        self.ends_word = np.array([len(t) > 1 and t.endswith(b"\n") for t in spelled.values()])
        self.encoding = tiktoken.Encoding("words", pat_str=r"[^\n]+\n", special_tokens={},
                                          mergeable_ranks={t: rank for rank, t in enumerate(spelled.values())})
        self.special = list(merges.special)
        self.library = Tokenizer.from_str(tokenizer)
        self.library.no_padding()
        self.library.no_truncation()

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each text's followed by ``END_OF_DOCUMENT``, and the number of each text's ids."""
        joined = "".join(t + "\n" for t in texts)
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        plain = np.minimum(codes, LAST_PLAIN + 1)
        kinds, codes = KINDS[plain], LOWER[plain]
        for token in self.special:
            at = joined.find(token)
            while at >= 0:
                kinds[at] = OTHER
                at = joined.find(token, at + 1)
        # Words that hold any other character leave the plain text.
        gaps = np.flatnonzero(kinds == SPACE)
        after = np.unique(np.searchsorted(gaps, np.flatnonzero(kinds == OTHER)))
        begins, stops = np.where(after > 0, gaps[after - 1] + 1, 0), gaps[after]
        for a, b in zip(begins.tolist(), stops.tolist(), strict=True):
            kinds[a:b] = SPACE
        first = kinds != SPACE
        first[1:] &= (kinds[1:] != kinds[:-1]) | (kinds[1:] == DIGIT)
        self._join_short_forms(codes, kinds, first)
        at = np.flatnonzero(kinds != SPACE)
        parts = np.cumsum(first[at])
        marked = np.full(len(at) + (parts[-1] if len(at) else 0), 10, np.uint32)
        marked[np.arange(len(at)) + parts - 1] = codes[at]
        ranks = self.encoding.encode_to_numpy(marked.tobytes().decode("utf-32-le"))
        # Where the ids of other words and the ends of texts belong among those of the plain words.
        offsets = np.concatenate(([0], np.flatnonzero(self.ends_word[ranks]) + 1))
        words = [joined[a:b] for a, b in zip(begins.tolist(), stops.tolist(), strict=True)]
        different = list(dict.fromkeys(words))
        found = dict(zip(different, (e.ids for e in self.library.encode_batch(different, add_special_tokens=False)), strict=True))
        more = [*map(found.__getitem__, words), *([END_OF_DOCUMENT] for _ in texts)]
        sizes, places = np.array([len(x) for x in more], np.int64), np.concatenate((begins, ends))
        order = np.argsort(places, kind="stable")
        before = offsets[np.concatenate(([0], parts))[np.searchsorted(at, places[order])]]
        ids = np.insert(self.ids[ranks], np.repeat(before, sizes[order]), [i for k in order.tolist() for i in more[k]])
        return ids, np.diff((before + np.cumsum(sizes[order]))[order >= len(words)], prepend=0)

    @staticmethod
    def _join_short_forms(codes: np.ndarray, kinds: np.ndarray, first: np.ndarray) -> None:
        """Make parts of their own of 's, 't, 'm, 'd, 're, 've and 'll where a part begins with the apostrophe."""
        at = np.flatnonzero(first & (codes == ord("'")))
        next_one, next_two = (np.where(kinds[np.minimum(at + n, len(codes) - 1)] == LETTER, codes[np.minimum(at + n, len(codes) - 1)], 0)
                              for n in (1, 2))
        one = at[np.isin(next_one, [ord(c) for c in "stmd"])]
        two = at[np.isin(next_one << 8 | next_two, [ord(a) << 8 | ord(b) for a, b in ("re", "ve", "ll")])]
        first[one + 1] = first[two + 1] = False
        for end in (one + 2, two + 3):
            first[end] = kinds[end] != SPACE


@lru_cache(maxsize=1)
def word_tokenizer(tokenizer: str) -> WordTokenizer:
    return WordTokenizer(tokenizer)


def tokenize(docs: DataFrame, tokenizer: str, id_column: str, text_column: str, source_column: str) -> DataFrame:
    """(id, source, chunk, start, n_tokens, ids) of each document, stored.

    ``chunk`` numbers groups of documents of about ``CHUNK_BYTES``; ``start`` counts the tokens that the
    document's source has before it in the chunk.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer)
        for number, batch in enumerate(part for whole in batches for part in text_slices(whole, "text", CHUNK_BYTES)):
            encoded = [words.encode(part.column("text").fill_null("").to_pylist()) for part in text_slices(batch, "text", PASS_BYTES)]
            ids, lengths = (np.concatenate(column) for column in zip(*encoded, strict=True))
            ends = np.concatenate(([0], np.cumsum(4 * lengths)))
            blobs = pa.Array.from_buffers(pa.large_binary(), batch.num_rows, [None, pa.py_buffer(ends), pa.py_buffer(ids.astype("<u4"))])
            _, source = np.unique(np.array(batch.column("source").fill_null("").to_pylist(), object), return_inverse=True)
            order = np.argsort(source, kind="stable")
            before = np.cumsum(lengths[order]) - lengths[order]
            first = np.searchsorted(source[order], source[order])
            starts = np.empty(batch.num_rows, np.int64)
            starts[order] = before - before[first]
            chunk = TaskContext.get().partitionId() << 32 | number
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("source").fill_null(""), pa.array(np.full(batch.num_rows, chunk)),
                 pa.array(starts), pa.array(lengths), blobs.cast(pa.binary())],
                ["id", "source", "chunk", "start", "n_tokens", "ids"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                       F.col(source_column).cast("string").alias("source"))
    kind = rows.schema["id"].dataType.simpleString()
    return stored(rows.mapInArrow(freeing_memory(run), f"id {kind}, source string, chunk long, start long, n_tokens long, ids binary"),
                  "tokens")


def pack_by_mixture(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text",
                    source_column: str = "source", sequence_tokens: int = SEQUENCE_TOKENS,
                    with_ids: bool = True) -> DataFrame:
    """Pieces of documents with their places in sequences of ``sequence_tokens`` tokens.

    Returns (id, start, length, ids_crc32, doc_tokens, sequence_id, offset, source)
    and, if asked for, the piece's ``ids`` as little-endian 32-bit numbers. A
    document ends with the token ``END_OF_DOCUMENT``, so null and empty texts have one
    token. Null and empty sources count as one. Rows that repeat are each packed;
    other columns are ignored.
    """
    tokens = tokenize(docs, tokenizer, id_column, text_column, source_column)
    chunks = stored(tokens.groupBy("source", "chunk").agg(F.sum("n_tokens").alias("size")), "token-counts")
    total = chunks.agg(F.sum("size")).first()[0] or 0
    # At most sequence_tokens / LEAST_TOKENS sources have such a share.
    large = chunks.groupBy("source").agg(F.sum("size").alias("size")).filter(
        F.col("size") * sequence_tokens >= LEAST_TOKENS * total).orderBy(F.desc("size"), "source").collect() if total else []
    queues = [r.source for r in large]
    sizes = [r.size for r in large]
    rest = total - sum(sizes)
    if rest and (not sizes or rest * sequence_tokens >= LEAST_TOKENS * total):
        sizes.append(rest)
    elif rest:
        # Too little for a queue: what is left joins the largest.
        sizes[0] += rest
    common = len(sizes) - 1 if len(sizes) > len(queues) else 0
    own = F.create_map(*(F.lit(x) for pair in zip(queues, range(len(queues)), strict=True) for x in pair)) if queues else None
    queue = F.coalesce(F.try_element_at(own, "source"), F.lit(common)) if queues else F.lit(common)
    earlier = Window.partitionBy("source").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    placed = chunks.withColumns({
        "queue": queue, "base": F.coalesce(F.sum("size").over(earlier), F.lit(0).cast("long")),
        "source_size": F.sum("size").over(Window.partitionBy("source"))}).drop("size")
    rows = tokens.join(placed, ["source", "chunk"]).withColumn("position", F.col("base") + F.col("start"))
    sections = [0]
    if rest:
        rows, sections = _spread(rows, common, sizes[common])
    else:
        rows = rows.withColumn("section", F.lit(0))
    bounds = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64))).tolist()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(i, DOCUMENTS_AT_ONCE) for whole in batches for i in range(0, whole.num_rows, DOCUMENTS_AT_ONCE)):
            columns: list[list] = [[] for _ in range(7)]
            picked, blobs = [], []
            for row, (at, section, size, number, ids) in enumerate(zip(*(
                    batch.column(c).to_pylist() for c in ("position", "section", "n_tokens", "queue", "ids")), strict=True)):
                for start, length, sequence, offset in pieces(sections[section] + at, size, bounds[number], bounds[number + 1], total, sequence_tokens):
                    piece = ids[4 * start:4 * (start + length)]
                    picked.append(row)
                    for column, value in zip(columns, (start, length, zlib.crc32(piece), size, sequence, offset), strict=False):
                        column.append(value)
                    if with_ids:
                        blobs.append(piece)
            at = pa.array(picked, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(at), *(pa.array(c, pa.int64()) for c in columns[:6]), batch.column("source").take(at),
                 *([pa.array(blobs, pa.binary())] if with_ids else [])], names)

    names = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "source", *(["ids"] if with_ids else [])]
    kind = tokens.schema["id"].dataType.simpleString()
    schema = f"id {kind}, {', '.join(f'{n} long' for n in names[1:7])}, source string" + ", ids binary" * with_ids
    return rows.select("id", "source", "position", "section", "n_tokens", "queue", "ids").mapInArrow(freeing_memory(cut), schema) \
        .withColumnRenamed("id", id_column)


def _spread(rows: DataFrame, common: int, size: int) -> tuple[DataFrame, list[int]]:
    """``rows`` with those of the common queue in an order that spreads each source evenly, and the sections' first tokens.

    ``position`` then counts from the start of the row's ``section``; all other queues are in section 0, which starts at 0.
    """
    count = min(MOST_SECTIONS, size // SECTION_TOKENS + 1)
    # A point within the document, at a fraction that depends on the source: sources of one document are spread too.
    fraction = F.pmod(F.xxhash64("source"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    mixed = rows.filter(F.col("queue") == common).withColumn(
        "place", (F.col("position") + fraction * F.col("n_tokens")) / F.col("source_size")).withColumn(
        "section", F.least(F.floor(F.col("place") * count), F.lit(count - 1)).cast("int"))
    held = {r.section: r.size for r in mixed.groupBy("section").agg(F.sum("n_tokens").alias("size")).collect()}
    before = Window.partitionBy("section").orderBy("place", "source", "chunk", "start").rowsBetween(Window.unboundedPreceding, -1)
    mixed = mixed.withColumn("position", F.coalesce(F.sum("n_tokens").over(before), F.lit(0).cast("long"))).drop("place")
    others = rows.filter(F.col("queue") != common).withColumn("section", F.lit(0))
    return others.unionByName(mixed), np.cumsum([0, *(held.get(i, 0) for i in range(count - 1))]).tolist()


def pieces(position: int, size: int, low: int, high: int, total: int, width: int) -> Iterator[tuple[int, int, int, int]]:
    """(start, length, sequence, offset) of a document's pieces.

    The document has the tokens ``position`` to ``position + size`` of a queue that
    owns the part ``low`` to ``high`` of all ``total`` tokens.
    """
    def before(sequence: int) -> tuple[int, int]:
        """Tokens of lower queues, and of this one, in all earlier sequences."""
        packed = min(sequence * width, total)
        lower = packed * low // total
        return lower, packed * high // total - lower

    sequence = max(0, position * total // ((high - low) * width) - 1)
    while before(sequence + 1)[1] <= position:
        sequence += 1
    while before(sequence)[1] > position:
        sequence -= 1
    start, (lower, served) = 0, before(sequence)
    while start < size:
        next_lower, next_served = before(sequence + 1)
        length = min(size - start, next_served - position - start)
        if length > 0:
            yield start, length, sequence, next_lower - lower + position + start - served
            start += length
        sequence, lower, served = sequence + 1, next_lower, next_served
