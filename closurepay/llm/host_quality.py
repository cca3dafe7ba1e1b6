"""Quality rules for documents and for the hosts that publish them.

Each document is measured and held against fixed rules. Failures are then
summed per host; a beta distribution fitted to all hosts' failure rates serves
as prior, which pulls the rate of a host with few documents towards the
average. A host whose shrunk rate is too high loses all its documents.

Everything here is built-in DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closurepay.llm.storage import stored

SPACES = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
# A host is rejected if more than half of its documents would fail.
MAX_HOST_RATE = 0.5
# Keys over which the documents of each host are dealt when they meet the rejected hosts.
HOST_PARTS = 64

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def judge_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", host_column: str = "source",
                    max_host_rate: float = MAX_HOST_RATE) -> DataFrame:
    """(id, measures, base_failed, kept, host_rate) of each row of ``docs``.

    A null text has no words and so fails. Documents without a host are judged
    by their own measures alone, and their ``host_rate`` is null. Rows that
    repeat are judged, and counted for their host, each on its own. Other
    columns are ignored.
    """
    measured = stored(docs.select(F.col(id_column).alias("id"), F.col(host_column).alias("host"),
                                  *text_measures(F.col(text_column))).withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))), "document-measures")
    rates = host_rates(measured.filter("host IS NOT NULL"), "host", "base_failed")
    judged = measured.join(rates.select("host", "host_rate"), "host", "left")
    return judged.select(F.col("id").alias(id_column), *MEASURES, "base_failed",
                         (~F.col("base_failed") & (F.coalesce("host_rate", F.lit(0.0)) <= max_host_rate)).alias("kept"),
                         "host_rate")


def keep_good_documents(docs: DataFrame, text_column: str = "text", host_column: str = "source",
                        max_host_rate: float = MAX_HOST_RATE) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_documents` keeps, each judged by its own text; columns stay as they are.

    Texts are measured twice, for their hosts and for themselves, so that no text is shuffled.
    """
    measures = F.struct(*text_measures(F.col(text_column)))
    n_words, repeated = F.col("_measures.n_words"), F.col("_measures.n_repeat_words")
    failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
    judged = docs.withColumn("_measures", measures).withColumn("_failed", failed)
    counted = stored(judged.filter(F.col(host_column).isNotNull()).groupBy(F.col(host_column).alias("host"), "_failed").agg(
        F.count("*").alias("documents")), "host-counts")
    bad = host_rates(counted, "host", "_failed", F.col("documents")).filter(F.col("host_rate") > max_host_rate)
    # The documents of a host are dealt over several keys, so that a large host is not one task.
    parts = F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1)))
    good = judged.filter(~F.col("_failed")).withColumn("_part", (F.monotonically_increasing_id() % HOST_PARTS).cast("int"))
    rejected = bad.select(F.col("host").alias("_host"), parts.alias("_host_part"))
    return good.join(rejected, (F.col(host_column) == F.col("_host")) & (F.col("_part") == F.col("_host_part")), "left_anti") \
        .select(docs.columns)


def host_rates(documents: DataFrame, host: str, failed: str, times: Column | int = 1) -> DataFrame:
    """(host, documents, failures, host_rate): failure rates shrunk by a beta prior.

    The prior has the mean and variance of the hosts' own rates (method of
    moments), less the variance that comes from counting few documents. If the
    hosts do not differ beyond that, each gets the rate of all documents.
    """
    times = F.lit(times).cast("long")
    hosts = documents.groupBy(host).agg(F.sum(times).alias("documents"),
                                        F.sum(times * F.col(failed).cast("long")).alias("failures"))
    rate = F.col("failures") / F.col("documents")
    overall = hosts.agg(F.sum("failures").alias("all_failures"), F.sum("documents").alias("all_documents"),
                        F.coalesce(F.var_pop(rate), F.lit(0.0)).alias("spread"),
                        F.avg(1 / F.col("documents")).alias("scarcity"))
    mean = F.col("all_failures") / F.col("all_documents")
    noise = mean * (1 - mean)
    spread = F.col("spread") - noise * F.col("scarcity")
    # Mean and strength of the prior; no strength means that all hosts share one rate.
    prior = overall.select(mean.alias("mean"), F.when(spread > 0, F.greatest(noise / spread - 1, F.lit(0.0))).alias("strength"))
    return hosts.join(F.broadcast(prior)).withColumn("host_rate", F.when(
        F.col("strength").isNull(), F.col("mean")).otherwise(
        (F.col("failures") + F.col("mean") * F.col("strength")) / (F.col("documents") + F.col("strength")))) \
        .drop("mean", "strength")


def text_measures(text: Column) -> list[Column]:
    """The columns ``MEASURES`` of a text; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, SPACES), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(NOT_SPACE)))
    return [
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        _let(F.transform(words, lambda w: F.xxhash64(w)), repeated_words).cast("long").alias("n_repeat_words"),
    ]


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, even where ``use`` reads it for every element."""
    return F.element_at(F.transform(F.array(value), use), 1)


def repeated_words(words: Column) -> Column:
    """Number of words inside windows of ``WINDOW`` words that occur twice or more."""

    def covered(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twins = _let(ordered, lambda o: F.filter(o, lambda x, i: (
            (F.get(o, i - 1)["h"] == x["h"]) | (F.get(o, i + 1)["h"] == x["h"]))))
        starts = F.array_sort(F.transform(twins, lambda x: x["i"]))
        # Each start adds the words up to the next start, but no more than a window.
        return F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")), lambda a, i: F.struct(
            (a["n"] + F.least(i - a["last"], F.lit(WINDOW))).alias("n"), i.alias("last")), lambda a: a["n"])

    hashes = F.transform(F.slice(words, 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0))), lambda h, i: F.xxhash64(
        h, *(F.get(words, i + k) for k in range(1, WINDOW))))
    return _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))
