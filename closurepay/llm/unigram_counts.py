"""Token counts of a unigram tokenizer, without building the tokens.

The most likely segmentation of a text is found by dynamic programming over its
characters. An Aho-Corasick automaton lists all vocabulary pieces that end at
each character; the best score and the number of pieces behind it are carried
along, and nothing else. Equal scores go to the longer last piece, as in the
tokenizers library. A piece never reaches over a space, so every different word
of a batch is segmented once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closurepay.llm.text_arrays import distinct_parts

SPACE_MARK = "▁"
# A character without a piece scores so much less than the rarest piece.
UNKNOWN_PENALTY = 10.0


def ranked_vocabulary(model_file: str) -> list[tuple[str, float]]:
    """Pieces of a sentencepiece model, scored by Zipf's law from their order of frequency."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = [i for i in range(model.get_piece_size())
           if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    return [(model.id_to_piece(i), -math.log(rank + 2)) for rank, i in enumerate(ids)]


class PieceCounter:
    """Counts the pieces of the best segmentation; unknown characters in a row count as one."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        self.pieces = ahocorasick.Automaton()
        self.single = {piece for piece, _ in vocabulary if len(piece) == 1}
        for piece, score in vocabulary:
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.unknown = min((score for _, score in vocabulary), default=0.0) - UNKNOWN_PENALTY

    def count(self, text: str) -> int:
        size = len(text)
        best, counts = [0.0, *[-math.inf] * size], [0] * (size + 1)
        # Matches come by their end, the longest first.
        if self.single.issuperset(text):
            for last, (length, score) in self.pieces.iter(text) if size else ():
                start = last + 1 - length
                score += best[start]
                if score > best[last + 1]:
                    best[last + 1], counts[last + 1] = score, counts[start] + 1
            return counts[size]
        unknown, ending = [False] * (size + 1), [[] for _ in text]
        for last, (length, score) in self.pieces.iter(text) if self.pieces else ():
            ending[last].append((last + 1 - length, score))
        for last, matches in enumerate(ending):
            for start, score in matches:
                if best[start] + score > best[last + 1]:
                    best[last + 1], counts[last + 1] = best[start] + score, counts[start] + 1
            if text[last] not in self.single and best[last] + self.unknown > best[last + 1]:
                best[last + 1], unknown[last + 1] = best[last] + self.unknown, True
                counts[last + 1] = counts[last] + (not unknown[last])
        return counts[size]


def count_tokens(docs: DataFrame, vocabulary: list[tuple[str, float]], id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """(id, n_tokens) of each row of ``docs``.

    Spaces become the mark ``\\u2581``, which also precedes the first word. Null and
    empty texts have no token. Rows that repeat are each returned; other columns are ignored.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(vocabulary)
        for batch in batches:
            parts, each, offsets = distinct_parts(batch.column("text"), "at spaces")
            counts = np.array([counter.count(SPACE_MARK + p.decode().removeprefix(" ")) for p in parts], np.int64)
            totals = np.concatenate(([0], np.cumsum(counts[each])))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(totals[offsets[1:]] - totals[offsets[:-1]])],
                                             ["id", "n_tokens"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(count, f"id {rows.schema['id'].dataType.simpleString()}, n_tokens long") \
        .withColumnRenamed("id", id_column)
