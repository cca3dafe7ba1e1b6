"""Corpus operators against brute force, round trips and held-out accuracy.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from closurepay.llm import (bit_sliced_search, host_quality, jaccard_join, language_crf, line_overlap, packing,
                            pair_index_bpe, perspectives, queries, toxicity, unigram_counts)
from closurepay.llm.components import components_of_links

WORDS = [a + b for a in ("ka", "lo", "mi", "tu", "re", "so") for b in ("n", "ra", "st", "lek", "dom", "vi")]
ODD_TEXTS = [None, "", "  ", "a", "  a  b ", "x\n\ny\t", "it's  <|endoftext|> x<|endoftext|>", "aaaaaaa aaaa",
             "日本語 été 😀😀", "a \n", "\n a", "１２ 12345 ΑΣ", "long " * 3000]
SCHEMA = "doc_id long, text string, lang string, source string, removed string"


def sentence(rng: random.Random, size: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(size))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    texts = [*ODD_TEXTS, *(sentence(rng, rng.randint(1, 120)) for _ in range(60))]
    for text in texts[-12:]:
        words = text.split()
        words[len(words) // 2] = "changed"
        texts += [text, " ".join(words).upper(), " ".join([*words, "more"])]
    rows = [(i, t, "xx", None if i % 7 == 0 else f"host{i % 3}", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5]], SCHEMA).repartition(3)


def texts_of(docs) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}


def test_near_duplicates_equal_brute_force(docs):
    sets = {}
    for i, text in texts_of(docs).items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    found = jaccard_join.near_duplicate_components(docs).collect()
    assert len(found) == docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}


def test_one_row_stays_of_a_repeated_document(spark):
    rows = [(1, "b c"), (1, "b c"), (1, "a c"), (2, "d e")]
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect())) == [(1, "a c"), (2, "d e")]


def test_components_need_several_tasks(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(40) if i % 10 != 9], "src long, dst long")
    found = {r.v: r.c for r in components_of_links(links, task_links=7).collect()}
    assert found == {i: i - i % 10 for i in range(40)}


def test_measures_equal_brute_force(docs):
    found = {r.doc_id: r for r in host_quality.judge_documents(docs).collect()}
    for i, text in texts_of(docs).items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        times = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(8)}
        lines = [x for x in text.split("\n") if x.strip(" \t\n\v\f\r")]
        assert [found[i][m] for m in host_quality.MEASURES] == [
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)]
        assert found[i].base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_bad_host_loses_its_documents_and_small_host_does_not(spark):
    good, bad = " ".join(WORDS), "short"
    rows = [(i, good if i % 10 == 0 else bad, "bad") for i in range(200)] + [(1000 + i, good, f"fine{i % 5}") for i in range(500)]
    rows += [(2000, bad, "tiny"), (2001, good, None)]
    kept = {r.doc_id for r in host_quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
            .filter("kept").collect()}
    assert kept == {1000 + i for i in range(500)} | {2001}


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = np.round(rng.normal(0, 0.2, (300, 8)), 2)
    vectors[100:140] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (903, [float("inf")] * 8), (904, [0.5]), (905, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = bit_sliced_search.nearest_vectors(table, table.filter("vec_id % 20 = 0")).collect()
    whole = np.floor(vectors * 256).astype(int)
    expected = []
    for q in range(0, 300, 20):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        expected += [(q, k + 1, i, scores[i]) for k, i in enumerate(best)]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_passages_leave_the_later_document_only(spark):
    rng = random.Random(8)
    passage = "\n".join(sentence(rng, 30) for _ in range(3))
    own = [sentence(rng, 30) for _ in range(6)]
    rows = [(1, f"{own[0]}\n{passage}\n{own[1]}"), (2, f"{own[2]}\n{passage}\n{own[3]}"), (3, f"{own[4]}\n{own[0]}"), (4, None), (5, "")]
    found = {r.doc_id: r for r in line_overlap.remove_repeated_passages(
        spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS overlaps")).collect()}
    assert [found[i].text for i in range(1, 6)] == [rows[0][1], f"{own[2]}\n{own[3]}", rows[2][1], None, ""]
    assert (found[2].lines_removed, found[2].words_removed, found[2].overlaps) == (3, 90, [1])


def words_left(spark, texts: list[str], min_words: int = 50) -> list[list[str]]:
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = line_overlap.remove_repeated_passages(rows, min_words=min_words).orderBy("doc_id").collect()
    for text, row in zip(texts, found, strict=True):
        assert len(row.text.split()) + row.words_removed == len(text.split())
    return [r.text.split() for r in found]


def test_passages_inside_lines_are_removed(spark):
    rng = random.Random(9)
    passage = sentence(rng, 60)
    texts = [f"one {passage} two\nthree", f"four five {passage} six\n\nseven", f"eight\n{passage[:len(passage) // 2]} nine"]
    found = line_overlap.remove_repeated_passages(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.text for r in found] == [texts[0], "four five six\n\nseven", texts[2]]
    assert (found[1].lines_removed, found[1].words_removed, found[1].overlaps) == (0, 60, [0])


def test_removed_words_equal_brute_force(spark):
    rng = random.Random(10)
    parts = [sentence(rng, rng.randint(2, 9)) for _ in range(12)]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", "\n", "\n\n"]) for _ in range(rng.randint(1, 9))) for _ in range(60)]
    earlier, expected = set(), []
    for text in texts:
        words = text.split()
        runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        gone = {i + j for i, run in enumerate(runs) if run in earlier for j in range(8)}
        expected.append([w for i, w in enumerate(words) if i not in gone])
        earlier.update(runs)
    assert words_left(spark, texts, 8) == expected


def test_passages_in_another_order_or_repeated_are_removed(spark):
    rng = random.Random(12)
    a, b = ("\n".join(sentence(rng, 30) for _ in range(2)) for _ in range(2))
    assert words_left(spark, [f"{a}\nx\n{b}", f"{b}\ny\n{a}", f"{a}\nz\n{a}"])[1:] == [["y"], ["z"]]


def test_passage_of_lines_that_occur_apart_before_is_removed(spark):
    rng = random.Random(13)
    a, b = sentence(rng, 30), sentence(rng, 30)
    assert words_left(spark, [a, b, f"{a}\n{b}", f"{a}\n{b}"]) == [a.split(), b.split(), (a + " " + b).split(), []]


def test_aligned_blocks():
    assert line_overlap.aligned_blocks(list("xabcyq"), list("abczq")) == [(1, 0, 3), (5, 4, 1)]
    assert line_overlap.aligned_blocks([], [1]) == []


def test_pair_index_equals_the_library(docs):
    from tokenizers import Tokenizer

    content = queries.tokenizer_file("byte_bpe_50k.json")
    found = {r.doc_id: r for r in pair_index_bpe.encode_and_decode(docs, content, with_ids=True).collect()}
    library = Tokenizer.from_str(content)
    for i, text in texts_of(docs).items():
        ids = library.encode(text, add_special_tokens=False).ids
        assert found[i].ids == ids and found[i].n_tokens == len(ids)
        assert found[i].decoded == library.decode(ids, skip_special_tokens=False) == text


def test_unigram_counts_equal_the_library(docs):
    from tokenizers import Tokenizer, models, pre_tokenizers

    vocabulary = unigram_counts.ranked_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    library = Tokenizer(models.Unigram([*vocabulary, ("<unk>", -1.0)], len(vocabulary)))
    library.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=True)
    found = {r.doc_id: r.n_tokens for r in unigram_counts.count_tokens(docs, vocabulary).collect()}
    assert found == {i: len(library.encode(t, add_special_tokens=False).ids) for i, t in texts_of(docs).items()}


def test_packing_places_every_token_once(docs):
    from tokenizers import Tokenizer

    content = queries.tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_str(content)
    rows = packing.pack_by_mixture(docs.dropDuplicates(["doc_id"]), content, sequence_tokens=128).toPandas()
    joined = rows.sort_values(["doc_id", "start"]).groupby("doc_id").ids.agg(b"".join)
    for i, text in texts_of(docs).items():
        assert np.frombuffer(joined[i], "<u4").tolist() == [*library.encode(text, add_special_tokens=False).ids, 1]
    ordered = rows.sort_values(["sequence_id", "offset"])
    at = ordered.sequence_id * 128 + ordered.offset
    assert (at.to_numpy() == np.cumsum(ordered.length) - ordered.length).all()
    # Rows without a source are too few for a queue and so join the largest.
    ordered["source"] = ordered.source.replace("", "host0")
    shares = ordered.pivot_table("length", "sequence_id", "source", "sum", fill_value=0).iloc[:-1]
    assert (shares.max() - shares.min()).max() <= 2


@pytest.mark.parametrize("hot", [0, 3000])
def test_packing_spreads_small_sources(spark, monkeypatch, hot):
    monkeypatch.setattr(packing, "SECTION_TOKENS", 5000)
    rng = random.Random(14)
    rows = [(i, sentence(rng, 20), f"small{i // 10:03}") for i in range(2000)]
    rows += [(10_000 + i, sentence(rng, 20), "hot") for i in range(hot)]
    packed = packing.pack_by_mixture(spark.createDataFrame(rows, "doc_id long, text string, source string"),
                                     queries.tokenizer_file("word_bpe_49k.json"), with_ids=False).toPandas()
    ordered = packed.sort_values(["sequence_id", "offset"])
    at = ordered.sequence_id * 2048 + ordered.offset
    assert (at.to_numpy() == np.cumsum(ordered.length) - ordered.length).all()
    small = packed[packed.source != "hot"]
    early = small[small.sequence_id < packed.sequence_id.max() / 2].groupby("source").length.sum()
    shares = early / small.groupby("source").length.sum()
    assert len(shares) == 200 and shares.between(0.3, 0.7).all()


def test_dialogue_from_each_side(spark):
    rows = [(1, 0, "system", "rules"), (1, 1, "ann", "hi"), (1, 2, "bob", None), (1, 2, "bob", None), (2, None, None, "who"), (None, 1, "x", "y")]
    found = {(r.conv_id, r.participant): r for r in perspectives.rotate_perspectives(
        spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert found.keys() == {(1, "ann"), (1, "bob"), (2, "unknown")}
    ann = found[1, "ann"]
    assert ann.text == "<|system|>\nrules\n<|assistant|>\nhi\n<|user:bob|>\n\n"
    assert [ann.text[a:b] for a, b in ann["mask"]] == ["hi\n"]


def test_languages_and_toxicity_on_held_out_texts(spark):
    rng = random.Random(1)
    endings = {"aa": ("ung", "heit", "en"), "bb": ("tion", "eux", "ais")}

    def text(lang: str) -> str:
        return " ".join(rng.choice("bdfgklmn") + rng.choice("aeiou") + rng.choice(endings[lang]) for _ in range(40))

    model = language_crf.train([(text(lang), lang) for lang in endings for _ in range(40)])
    rows = [(i, text("aa" if i % 2 else "bb")) for i in range(60)] + [(100, None), (101, "123 ..."), (102, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in language_crf.identify_languages(table, model).collect()}
    assert found == {i: "aa" if i % 2 else "bb" for i in range(60)} | {100: "und", 101: "und", 102: "und"}

    def toxic(lang: str) -> str:
        return f"{text(lang)} blorgface {text(lang)} Blorgface"

    learned = toxicity.train([toxic("aa") for _ in range(60)], [text("aa") for _ in range(540)] + [toxic("aa") for _ in range(60)], 0.1)
    rows = [(i, toxic("aa") if i < 20 else text("aa")) for i in range(60)] + [(100, None), (101, "")]
    scored = {r.doc_id: r.predicted for r in toxicity.score_toxicity(
        spark.createDataFrame(rows, "doc_id long, text string"), learned).collect()}
    assert scored == {i: int(i < 20) for i in [*range(60), 100, 101]}


def test_toxic_words_of_a_small_language_count(spark):
    rng = random.Random(15)

    def texts(n: int, toxic: str = "") -> list[str]:
        return [f"{sentence(rng, 30)} {toxic} {sentence(rng, 30)}" for _ in range(n)]

    # Two made-up insults; 8 of 300 toxic texts hold the second.
    learned = toxicity.train(texts(292, "blorgface") + texts(8, "zumpfnik"),
                             texts(2430) + texts(263, "blorgface") + texts(7, "zumpfnik"), 0.1)
    rows = list(enumerate([*texts(5, "zumpfnik"), *texts(5, "blorgface"), *texts(20)]))
    scored = toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), learned).collect()
    assert {r.doc_id: r.predicted for r in scored} == {i: int(i < 10) for i in range(30)}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    vocabulary = [("a", -1.0)]
    assert language_crf.fit(none).languages == []
    results = [
        jaccard_join.near_duplicate_components(none), host_quality.judge_documents(none),
        line_overlap.remove_repeated_passages(none), unigram_counts.count_tokens(none, vocabulary),
        packing.pack_by_mixture(none, queries.tokenizer_file("word_bpe_49k.json")),
        language_crf.identify_languages(none, language_crf.fit(none)),
        toxicity.score_toxicity(none, toxicity.train([], [], 0.1)),
        bit_sliced_search.nearest_vectors(*[spark.createDataFrame([], "vec_id long, embedding array<float>")] * 2),
        perspectives.rotate_perspectives(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))]
    assert [df.count() for df in results] == [0] * len(results)
