"""Language identification with a linear-chain conditional random field.

The model labels every word of a text with a language. A word's own evidence
comes from hashed features: the word itself (lexicon), its first and last bytes
(affixes) and all its byte trigrams. Learned transitions say how readily one
language follows another, so a foreign word in a sentence is told from a switch
of language. Forward-backward gives each word's probabilities; a document's
language is the one with the largest mean probability over its words.

Training documents carry one language each. Spans of different documents are
joined into code-switched sequences, from which the transitions are learned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closurepay.llm.text_arrays import Words, mix, words_of

UNDETERMINED = "und"
FEATURE_BITS = 16
TRAINING_DOCUMENTS = 600
# Texts are labelled together up to about so many words, which bounds the memory of a task.
WORDS_AT_ONCE = 100_000


@dataclass
class LanguageModel:
    """``weights``: a row for each hashed feature; ``transitions``: log weights from row to column."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def word_features(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lexicon and affix features of each word (a column each), trigrams, and each word's first trigram."""
    def feature(values: np.ndarray, kind: int) -> np.ndarray:
        return ((values + np.uint64(kind)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)

    whole = np.stack([feature(words.hashes(lower=True), 0), *(feature(words.hashes(True, longest=n), n) for n in (2, 3)),
                      *(feature(words.hashes(True, last=n), 10 + n) for n in (2, 3))], axis=1)
    data = np.concatenate((words.data, np.zeros(2, np.uint8))).astype(np.uint64)
    lengths = np.maximum(words.ends - words.starts - 2, 1)
    first = np.concatenate(([0], np.cumsum(lengths)))
    at = np.arange(first[-1]) + np.repeat(words.starts - first[:-1], lengths)
    grams = data[at] | data[at + 1] << np.uint64(8) | data[at + 2] << np.uint64(16)
    return whole, feature(grams, 100), first[:-1]


def emissions(words: Words, weights: np.ndarray) -> np.ndarray:
    """Score of each word for each language (a row each): its features' weights summed."""
    if not len(words.starts):
        return np.zeros((weights.shape[1], 0), np.float32)
    whole, grams, first = word_features(words)
    scores = np.add.reduceat(weights[grams], first, axis=0)
    for column in whole.T:
        scores += weights[column]
    return scores.T


def forward_backward(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray,
                     moves: np.ndarray | None = None) -> np.ndarray:
    """Probability of each label (a row each) for each item of consecutive sequences of the given lengths.

    ``moves``, if given, gets the expected number of steps from each label to each other added.
    """
    order = np.argsort(-lengths, kind="stable")
    offsets = np.concatenate(([0], np.cumsum(lengths)))[:-1][order]
    active = np.searchsorted(-lengths[order], -np.arange(int(lengths.max(initial=0))), "left")
    # Items by place in their sequence, so that all sequences take a step at once.
    steps = np.concatenate(([0], np.cumsum(active)))
    place = np.repeat(np.arange(len(active)), active)
    items = offsets[np.arange(len(place)) - steps[place]] + place
    local = np.exp(scores - scores.max(axis=0, initial=-np.inf)).astype(np.float64)[:, items] + 1e-30
    move = np.exp(transitions - transitions.max()).astype(np.float64)
    ahead, back = local.copy(), np.ones_like(local)
    for t, n in enumerate(active):
        here = ahead[:, steps[t]:steps[t] + n]
        if t:
            here *= move.T @ ahead[:, steps[t - 1]:steps[t - 1] + n]
        here /= here.sum(axis=0)
    for t in range(len(active) - 2, -1, -1):
        n = active[t + 1]
        arriving = back[:, steps[t + 1]:steps[t + 1] + n] * local[:, steps[t + 1]:steps[t + 1] + n]
        if moves is not None:
            pairs = ahead[:, None, steps[t]:steps[t] + n] * move[:, :, None] * arriving
            moves += (pairs / pairs.sum(axis=(0, 1))).sum(axis=2)
        value = move @ arriving
        back[:, steps[t]:steps[t] + n] = value / value.sum(axis=0)
    ahead *= back
    out = np.empty_like(ahead)
    out[:, items] = ahead / ahead.sum(axis=0)
    return out


def train(labelled: list[tuple[str, str]], epochs: int = 5, rate: float = 0.3, seed: int = 7) -> LanguageModel:
    """Fit a model to (text, language) pairs by gradient ascent on the likelihood of code-switched sequences."""
    labelled = sorted((t, lang) for t, lang in labelled if t and t.strip() and lang)
    languages = sorted({lang for _, lang in labelled})
    k = len(languages)
    model = LanguageModel(languages, np.zeros((1 << FEATURE_BITS, max(k, 1)), np.float32), np.zeros((max(k, 1),) * 2))
    if k < 2:
        return model
    random = np.random.default_rng(seed)
    split = [text.split() for text, _ in labelled]
    step_w, step_t = np.full_like(model.weights, 1e-6), np.full_like(model.transitions, 1e-6)
    for _ in range(epochs):
        texts, labels = _mixed_sequences(split, [languages.index(lang) for _, lang in labelled], random)
        for i in range(0, len(texts), 100):
            for words in words_of(pa.array(texts[i:i + 100]), 1 << 40):
                truth = np.concatenate(labels[i:i + 100])
                whole, grams, first = word_features(words)
                scores = emissions(words, model.weights)
                expected = np.zeros((k, k))
                found = forward_backward(scores, words.counts(), model.transitions, expected).T
                moves = -expected
                error = -found
                error[np.arange(len(truth)), truth] += 1
                _ascend(model.weights, step_w, np.concatenate((whole.ravel(), grams)), np.concatenate((
                    np.repeat(error, whole.shape[1], axis=0), np.repeat(error, np.diff(np.append(first, len(grams))), axis=0))),
                    rate, len(truth))
                inner = np.ones(len(truth), bool)
                inner[words.offsets[:-1]] = False
                after = np.flatnonzero(inner)
                np.add.at(moves, (truth[after - 1], truth[after]), 1)
                gradient = moves / len(truth)
                step_t += gradient**2
                model.transitions += rate * gradient / np.sqrt(step_t)
    return model


def _mixed_sequences(split: list[list[str]], labels: list[int], random) -> tuple[list[str], list[np.ndarray]]:
    """Sequences of spans of 5 to 60 words, cut from all documents and joined in random order."""
    spans = []
    for words, label in zip(split, labels, strict=True):
        at = 0
        while at < len(words):
            size = int(random.integers(5, 61))
            spans.append((words[at:at + size], label))
            at += size
    order = random.permutation(len(spans))
    texts, truth = [], []
    for i in range(0, len(order), 4):
        part = [spans[j] for j in order[i:i + 4]]
        texts.append(" ".join(w for words, _ in part for w in words))
        truth.append(np.concatenate([np.full(len(words), label) for words, label in part]))
    return texts, truth


def _ascend(weights: np.ndarray, steps: np.ndarray, features: np.ndarray, errors: np.ndarray, rate: float, size: int) -> None:
    touched, place = np.unique(features, return_inverse=True)
    gradient = np.stack([np.bincount(place, errors[:, c], len(touched)) for c in range(errors.shape[1])], axis=1) / size
    steps[touched] += gradient**2
    weights[touched] += rate * gradient / np.sqrt(steps[touched])


def fit(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang",
        documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Train on about ``documents`` rows, as many of each language where there are enough.

    The sample is drawn by a hash of the id. Rows without text or language are left out.
    """
    rows = labelled.filter(F.col(text_column).isNotNull() & F.col(language_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(language_column).alias("lang"))
    each = -(-documents // max(1, rows.select("lang").distinct().count()))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = rows.select("id", "lang").withColumn("place", F.row_number().over(order)).filter(F.col("place") <= each)
    sample = rows.join(F.broadcast(chosen.select("id").distinct()), "id")
    return train([(r.text, r.lang) for r in sample.select("text", "lang").collect()])


def identify_languages(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """(id, lang_pred, score, shares) of each row of ``docs``.

    ``shares`` maps each language to the mean probability of the text's words;
    ``lang_pred`` has the largest share, ``score``, with ties to the name that sorts
    first. Texts that are null or have no letter are ``und`` with score 0. Rows
    that repeat are each returned; other columns are ignored.
    """
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _predict(batch, model)

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(identify, f"id {kind}, lang_pred string, score double, shares map<string,double>") \
        .withColumnRenamed("id", id_column)


def in_a_language(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is in a language, that is not ``und``; all columns stay as they are."""
    # Only the texts go to Python and only verdicts come back, which takes half the memory of passing whole rows through.
    @F.arrow_udf("boolean")
    def known(texts: pa.Array) -> pa.Array:
        found = _predict(pa.RecordBatch.from_arrays([texts, texts], ["id", "text"]), model)
        return pc.not_equal(found.column("lang_pred"), UNDETERMINED)

    return docs.filter(known(text_column))


def _mean_probabilities(scores: np.ndarray, counts: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Each text's mean probability of every language (a column each); zeros for a text without words."""
    sums = np.zeros((len(scores), scores.shape[1] + 1))
    if scores.shape[1]:
        np.cumsum(forward_backward(scores, counts, transitions), axis=1, out=sums[:, 1:])
    ends = np.cumsum(counts)
    return ((sums[:, ends] - sums[:, ends - counts]) / np.maximum(counts, 1)).T


def _predict(batch: pa.RecordBatch, model: LanguageModel) -> pa.RecordBatch:
    texts, n, k = batch.column("text"), batch.num_rows, len(model.languages)
    scores, counts, done = [], np.zeros(n, np.int64), 0
    lettered, shares = np.zeros(n, bool), np.zeros((n, max(k, 1)))
    for words in words_of(texts):
        span = slice(words.first, words.first + len(words.offsets) - 1)
        distinct, each = words.distinct()
        scores.append(emissions(distinct, model.weights)[:, each])
        counts[span] = words.counts()
        letters = np.concatenate(([0], np.cumsum((words.data | 32) - np.uint8(97) < 26)))
        lettered[span] = np.diff(letters[words.text_offsets]) > 0
        if span.stop == n or counts[done:span.stop].sum() >= WORDS_AT_ONCE:
            shares[done:span.stop] = _mean_probabilities(np.concatenate(scores, axis=1), counts[done:span.stop], model.transitions)
            scores, done = [], span.stop
    for i in np.flatnonzero(~lettered & (counts > 0)):
        lettered[i] = any(c.isalpha() for c in texts[int(i)].as_py())
    lettered &= k > 0
    shares = np.clip(shares, 0, 1)
    best = shares.argmax(axis=1)
    names = np.array([*model.languages, UNDETERMINED], object)[np.where(lettered, best, k)]
    score = np.where(lettered, shares[np.arange(n), best], 0.0)
    known = pa.MapArray.from_arrays(np.arange(n + 1, dtype=np.int32) * k, pa.array(model.languages * n, pa.string()),
                                    pa.array(shares[:, :k].ravel()))
    return pa.RecordBatch.from_arrays([batch.column("id"), pa.array(names, pa.string()), pa.array(score), known],
                                      ["id", "lang_pred", "score", "shares"])
