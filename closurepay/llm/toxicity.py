"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Unlabelled text is mostly clean but not all of it, so it can't stand for the
negative class as it is. The classifier minimises the non-negative risk for
positive-unlabelled learning: with class prior p, the loss of unlabelled texts
as negatives, less p times that of the positives as negatives, estimates the
loss on clean texts; where a batch's estimate falls below zero, the step goes
against it, which keeps the model from learning single texts by heart.

A text is the set of its words and word beginnings. All that the positives hold
more often than chance explains have a weight, however few texts hold them, so
toxic words of a language with few texts count too; the risk settles how much.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closurepay.llm.text_arrays import Words, words_of

POSITIVE_TEXTS = 1500
UNLABELLED_TEXTS = 4500
BEGINNINGS = (4, 5, 6)
# A feature has a weight if toxic texts hold it more often than chance explains, at this level.
CHANCE = 1e-3


@dataclass
class ToxicityModel:
    """Sorted feature numbers, their weights, and the score of a text with none of them."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def _features(words: Words) -> np.ndarray:
    """Feature numbers of each word: the lower-cased word and its beginnings."""
    hashes = [words.hashes(lower=True), *(words.hashes(True, longest=n) + np.uint64(n) for n in BEGINNINGS)]
    return np.stack([(h * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.uint32) for h in hashes], 1)


def _sets(texts: pa.Array) -> list[np.ndarray]:
    sets = []
    for words in words_of(texts):
        features = _features(words)
        sets += [np.unique(features[a:b]) for a, b in zip(words.offsets[:-1], words.offsets[1:], strict=True)]
    return sets


def _chance(toxic: np.ndarray, others: np.ndarray, n_toxic: int, n_others: int) -> np.ndarray:
    """Bound on the chance that so many of a feature's texts are toxic ones if it says nothing (Chernoff)."""
    share, expected = toxic / (toxic + others), n_toxic / (n_toxic + n_others)
    rest = np.where(share < 1, (1 - share) * np.log(np.maximum(1 - share, 1e-300) / (1 - expected)), 0)
    return np.where(share > expected, np.exp(-(toxic + others) * (share * np.log(share / expected) + rest)), 1.0)


def train(positive: list[str], unlabelled: list[str], prior: float, epochs: int = 40, rate: float = 0.05,
          seed: int = 11) -> ToxicityModel:
    """Fit a logistic model by mini-batches with the non-negative risk."""
    prior = min(max(prior, 1e-3), 0.9)
    base = float(np.log(prior / (1 - prior)))
    if not positive or not unlabelled:
        return ToxicityModel(np.zeros(0, np.uint32), np.zeros(0), min(base, -0.1))
    sets = _sets(pa.array(positive, pa.string())) + _sets(pa.array(unlabelled, pa.string()))
    n = len(positive)
    found, times = np.unique(np.concatenate(sets[:n]), return_counts=True)
    often = times >= 3
    found, times = found[often], times[often]
    others, counts = np.unique(np.concatenate(sets[n:]), return_counts=True)
    place = np.minimum(np.searchsorted(others, found), max(len(others) - 1, 0))
    in_others = np.where(others[place] == found, counts[place], 0) if len(others) else np.zeros(len(found), np.int64)
    telling = _chance(times, in_others, n, len(unlabelled)) < CHANCE
    features, in_toxic, in_all = found[telling], times[telling] / n, in_others[telling] / len(unlabelled)
    # What the unlabelled texts hold beyond the toxic ones among them is held by clean texts.
    clean = np.maximum(in_all - prior * in_toxic, 0) / (1 - prior)
    rows = np.concatenate([np.full(len(x), i) for i, x in enumerate(sets)])
    values = np.concatenate(sets)
    at = np.searchsorted(features, values)
    known = (at < len(features)) & (features[np.minimum(at, max(len(features) - 1, 0))] == values) if len(features) \
        else np.zeros(len(values), bool)
    rows, columns = rows[known], at[known]
    starts = np.searchsorted(rows, np.arange(len(sets) + 1))
    # Start from each feature's own evidence, less where others come with it in toxic texts: they partly say the same.
    toxic, together = columns[:starts[n]], np.diff(starts[:n + 1])[rows[:starts[n]]]
    company = np.bincount(toxic, together, len(features)) / np.maximum(np.bincount(toxic, minlength=len(features)), 1)
    weights, bias = np.log((in_toxic + 1 / n) / (clean + 1 / len(unlabelled))) / np.sqrt(np.maximum(company, 1)), base
    steps, bias_step = np.full(len(features), 1e-8), 1e-8
    random = np.random.default_rng(seed)
    batches = max(1, len(sets) // 500)
    for _ in range(epochs):
        parts = zip(np.array_split(random.permutation(n), batches),
                    np.array_split(n + random.permutation(len(unlabelled)), batches), strict=True)
        for p, u in parts:
            if not len(p) or not len(u):
                continue
            chosen = np.concatenate((p, u))
            sizes = starts[chosen + 1] - starts[chosen]
            owner = np.repeat(np.arange(len(chosen)), sizes)
            column = columns[np.arange(sizes.sum()) + np.repeat(starts[chosen] - np.cumsum(sizes) + sizes, sizes)]
            score = 1 / (1 + np.exp(-np.clip(bias + np.bincount(owner, weights[column], len(chosen)), -30, 30)))
            is_p = np.arange(len(chosen)) < len(p)
            share = np.where(is_p, 1 / len(p), 1 / len(u))
            as_negative = -np.log1p(-np.minimum(score, 1 - 1e-12)) * share
            slope = score * share * np.where(is_p, -prior, 1)
            if as_negative[~is_p].sum() - prior * as_negative[is_p].sum() < 0:
                slope = -slope
            else:
                slope = slope - np.where(is_p, prior * (1 - score) * share, 0)
            gradient = np.bincount(column, slope[owner], len(weights)) + 1e-5 * weights
            steps += gradient**2
            bias_step += slope.sum() ** 2
            weights -= rate * gradient / np.sqrt(steps)
            bias -= rate * slope.sum() / np.sqrt(bias_step)
    return ToxicityModel(features, weights, bias)


def fit(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
        label_column: str = "toxic", positives: int = POSITIVE_TEXTS, unlabelled: int = UNLABELLED_TEXTS) -> ToxicityModel:
    """Train on samples of at most ``positives`` confirmed toxic texts and ``unlabelled`` texts of any kind.

    The samples are drawn by a hash of the id from the rows given. The class prior is
    the share of toxic texts among the labelled ones. Null texts and labels are left out.
    """
    known = labels.filter(F.col(id_column).isNotNull() & F.col(label_column).isNotNull()).groupBy(
        F.col(id_column).alias("id")).agg(F.max(label_column).alias("toxic"))
    ids = docs.filter(F.col(text_column).isNotNull()).select(F.col(id_column).alias("id")).join(known, "id", "left")
    share = ids.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0

    def sample(rows: DataFrame, size: int) -> list[str]:
        chosen = rows.select("id").orderBy(F.xxhash64("id"), "id").limit(size)
        texts = docs.join(F.broadcast(chosen), docs[id_column] == chosen["id"]).select(text_column)
        return sorted(r[0] for r in texts.collect() if r[0] is not None)

    confirmed = F.coalesce(F.col("toxic") == 1, F.lit(False))
    return train(sample(ids.filter(confirmed), positives), sample(ids, unlabelled), share)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """(id, score, predicted) of each row of ``docs``.

    ``score`` (0 to 1) is higher for texts more likely toxic; ``predicted`` is 1 from
    0.5. Null and empty texts get the score of a text without evidence. Rows that
    repeat are each returned; other columns are ignored.
    """
    bias, features, values = model.bias, model.features, model.weights

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A small table finds nearly all words without a feature.
        table = np.zeros(1 << 20, bool)
        table[features >> np.uint32(12)] = True
        for batch in batches:
            logits = np.full(batch.num_rows, bias)
            for words in words_of(batch.column("text")):
                found = _features(words)
                hits = np.flatnonzero(table[found >> np.uint32(12)].any(axis=1))
                owner = words.first + np.searchsorted(words.offsets, hits, "right") - 1
                pairs = np.stack((np.repeat(owner, found.shape[1]), found[hits].ravel()), axis=1)
                pairs = np.unique(pairs[np.isin(pairs[:, 1], features)], axis=0)
                np.add.at(logits, pairs[:, 0], values[np.searchsorted(features, pairs[:, 1])])
            scores = 1 / (1 + np.exp(-np.clip(logits, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores), pa.array(
                (scores >= 0.5).astype(np.int32))], ["id", "score", "predicted"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(score, f"id {kind}, score double, predicted int") \
        .withColumnRenamed("id", id_column)
