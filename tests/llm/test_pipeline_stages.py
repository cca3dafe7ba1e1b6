"""Filtering stages judge every row by its own text. All texts are made up for the tests."""

from __future__ import annotations

import random
import tracemalloc

import corpus_pipeline
from closurepay.llm import host_quality, jaccard_join, packing, queries
from test_corpus_operators import SCHEMA, sentence


def test_bad_rows_go_even_if_a_good_row_has_their_id(spark):
    rng = random.Random(6)
    good = [sentence(rng, 40) for _ in range(6)]
    rows = [(1, good[0], None, "a", ""), (1, "12345 ...", None, "a", ""), (1, "too short", None, "a", ""), (None, good[1], None, None, ""),
            (2, None, None, "a", ""), *((10 + i, t, None, "a", "") for i, t in enumerate(good[2:]))]
    docs = spark.createDataFrame(rows, SCHEMA)
    docs = docs.withColumn("lang", docs.source.substr(1, 1))
    spoken = corpus_pipeline.keep_identified_languages(spark, docs, "")
    assert spoken.columns == docs.columns
    assert sorted(r.text for r in spoken.collect()) == sorted([*good, "too short"])
    kept = corpus_pipeline.keep_good_documents(spark, spoken, "")
    assert kept.columns == docs.columns and sorted(r.text for r in kept.collect()) == sorted(good)


def test_kept_documents_are_those_judged_good(spark):
    rng = random.Random(7)
    rows = [(i, sentence(rng, 40 if rng.random() > (0.9 if i % 3 == 0 else 0.2) else 5), "", [None, "a", "b", "c"][i % 4 if i % 3 else 1], "")
            for i in range(300)]
    docs = spark.createDataFrame(rows, SCHEMA)
    judged = {r.doc_id for r in host_quality.judge_documents(docs).filter("kept").collect()}
    assert {r.doc_id for r in host_quality.keep_good_documents(docs).collect()} == judged
    assert 0 < len(judged) < 200


def test_large_candidate_groups_keep_every_link(spark, monkeypatch):
    """Copies with changed words in a chain, among documents that only share a passage."""
    monkeypatch.setattr(jaccard_join, "TILE_DOCUMENTS", 7)
    rng = random.Random(9)
    passage, words, rows = sentence(rng, 60), sentence(rng, 300).split(), []
    for i in range(40):
        rows.append((i, " ".join(words)))
        words[(i * 7) % 300] = f"new{i}"
    rows += [(100 + i, f"{sentence(rng, 120)} {passage}") for i in range(60)]
    sets = {i: {tuple(t.split()[k:k + 5]) for k in range(len(t.split()) - 4)} for i, t in rows}
    group = {i: i for i in sets}
    for _ in range(40):
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = jaccard_join.near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == group
    assert len(set(group.values())) > 60


def test_chunks_of_any_size_hold_every_token(spark, monkeypatch):
    rng = random.Random(10)
    docs = spark.createDataFrame([(i, sentence(rng, rng.randint(0, 90)), "x", f"s{i % 3}", "") for i in range(80)], SCHEMA)
    content = queries.tokenizer_file("word_bpe_49k.json")
    sizes = []
    for chunk_bytes in (1, 1 << 22):
        monkeypatch.setattr(packing, "CHUNK_BYTES", chunk_bytes)
        rows = packing.pack_by_mixture(docs, content, sequence_tokens=256).toPandas().sort_values(["sequence_id", "offset"])
        assert (rows.sequence_id * 256 + rows.offset == rows.length.cumsum() - rows.length).all()
        sizes.append(rows.groupby("doc_id").ids.apply(lambda x: sum(map(len, x))).to_dict())
    assert sizes[0] == sizes[1]


def test_long_chain_is_compared_along_its_links_only(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE_DOCUMENTS", 10)
    edges = spark.createDataFrame([(i + 1, i) for i in range(299)], "src long, dst long")
    groups = spark.createDataFrame([(i, 0) for i in range(300)], "id long, group long")
    rows = jaccard_join._compared_together(groups, edges).collect()
    assert sum(r.tiles for r in rows) <= 2 * 300
    together = {}
    for r in rows:
        together.setdefault(r.group, set()).add(r.id)
    assert all(any({i, i + 1} <= ids for ids in together.values()) for i in range(299))


def test_groups_beyond_one_tile_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE_DOCUMENTS", 4)
    words, rows = sentence(random.Random(12), 300).split(), []
    for i in range(40):
        rows.append((i, " ".join(words)))
        words[(i * 7) % 300] = f"new{i}"
    found = jaccard_join.near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {0}


def test_language_stage_passes_only_texts_to_python(spark):
    docs = spark.createDataFrame([(i, f"{'der Hund' if i % 2 else 'the dog'} {i}", "de" if i % 2 else "en", "a", "x" * 50) for i in range(20)],
                                 "doc_id long, text string, lang string, source string, other string")
    kept = corpus_pipeline.keep_identified_languages(spark, docs, "")
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" in plan and "MapInArrow" not in plan
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, docs.collect()))


def test_pieces_do_not_depend_on_how_many_documents_are_cut_at_once(spark, monkeypatch):
    rng = random.Random(13)
    docs = spark.createDataFrame([(i, sentence(rng, rng.randint(0, 90)), "x", f"s{i % 3}", "") for i in range(50)], SCHEMA)
    content, found = queries.tokenizer_file("word_bpe_49k.json"), []
    for at_once in (3, 1000):
        monkeypatch.setattr(packing, "DOCUMENTS_AT_ONCE", at_once)
        found.append(sorted(map(str, packing.pack_by_mixture(docs, content, sequence_tokens=64).collect())))
    assert found[0] == found[1]


def test_tokenizing_takes_little_memory_beside_the_text():
    rng = random.Random(14)
    letters = "abcdefghijklmnopqrstuvwxyz"
    texts = [" ".join("".join(rng.choices(letters, k=7)) for _ in range(600)) for _ in range(100)]
    words = packing.word_tokenizer(queries.tokenizer_file("word_bpe_49k.json"))
    tracemalloc.start()
    words.encode(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 80 * sum(map(len, texts))


def test_word_ids_are_those_of_the_tokenizers_library():
    """The texts are random characters that are hard to split, made up for the test."""
    rng = random.Random(15)
    pieces = [*"abcstmdrevlSTMD'''  \n\t019.,!<|>\"-_/&éÉßİŉſªº²½¼­ \x85\x00\x1c\x7f“”…́ǅΣς中", "'re", "'LL", "<|endoftext|>", "tion", "the "]
    texts = ["", *("".join(rng.choices(pieces, k=rng.randint(0, 40))) for _ in range(5000)), ""]
    words = packing.word_tokenizer(queries.tokenizer_file("word_bpe_49k.json"))
    ids, sizes = words.encode(texts)
    ends = sizes.cumsum()
    assert [ids[end - size:end].tolist() for size, end in zip(sizes, ends, strict=True)] == [
        [*e.ids, packing.END_OF_DOCUMENT] for e in words.library.encode_batch(texts, add_special_tokens=False)]
