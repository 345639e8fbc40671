"""Near-duplicate groups of documents and vectors against brute force, and the pipeline."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from tessera.llm import shingle_join, vector_dedup
from tessera.llm.components import components


def smallest_reachable(ids, links):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_a_long_path(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, 99), (100, 99), (7, 7)]
    found = {r["id"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(41)} | {99: 99, 100: 99}


def test_document_groups(spark):
    rng, texts = random.Random(5), [None, "", "one", "One", "two words", "\t"]
    for _ in range(12):
        words = [f"w{rng.randint(0, 5000)}" for _ in range(rng.choice([30, 120, 300]))]
        for edits in (0, 0, 1, 1, 2, 3, 5):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = f"new{rng.randint(0, 9999)}"
            texts.append(" ".join(copy))
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[k:k + 3]) for k in range(len(words) - 2)} or ({tuple(words)} if words else set())
    sets = [shingles(t) for t in texts]
    links = [(a, b) for a, b in combinations(range(len(sets)), 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b])]
    want = smallest_reachable(range(len(sets)), links)
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, bands string")
    found = shingle_join.near_duplicates(docs, size=3, percent=90).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {k: (len(s), want[k]) for k, s in enumerate(sets)}
    assert shingle_join.near_duplicates(docs.where("false")).count() == 0


def test_large_families_of_near_copies(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "PART", 12)  # many parts in a block
    rng, texts = random.Random(15), []
    for edits in (1, 6, 9):  # the last ones are near the limit, so many pairs fail
        words = [f"w{rng.randint(0, 5000)}" for _ in range(150)]
        for _ in range(60):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = f"new{rng.randint(0, 9999)}"
            texts.append(" ".join(copy))
    sets = [{tuple(t.split()[k:k + 5]) for k in range(146)} for t in texts]
    links = [(a, b) for a, b in combinations(range(len(sets)), 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = smallest_reachable(range(len(sets)), links)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"]: r["component_id"] for r in shingle_join.near_duplicates(docs).collect()} == want


def test_code_pieces_grow_with_the_table():
    small, large, huge = (vector_dedup.layout_for(n) for n in (1000, 10**6, 10**9))
    assert (small.width, small.pieces) == (16, 4)
    for layout, n in ((large, 10**6), (huge, 10**9)):
        assert n <= 2 ** layout.width and layout.bits <= 64 * layout.words


@pytest.mark.parametrize("narrowest", [16, 21])
def test_vector_groups(spark, monkeypatch, narrowest):
    monkeypatch.setattr(vector_dedup, "NARROWEST", narrowest)  # 21 bits as in a table of two million
    rng, rows = np.random.default_rng(6), []
    for _ in range(25):
        centre = rng.normal(size=32)
        rows += [(centre + rng.normal(size=32) * spread).tolist() for spread in (0, 0, 0.05, 0.1, 0.2)]
    vectors = np.array(rows)
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    links = [(a, b) for a, b in combinations(range(len(rows)), 2) if unit[a] @ unit[b] >= 0.95]
    rows += [None, [0.0] * 32, [float("nan")] * 32, [1.0]]
    found = {r["vec_id"]: r for r in vector_dedup.near_duplicates(
        spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")).collect()}
    assert len(found) == len(rows) and all(found[k]["n_links"] == 0 and found[k]["kept"] for k in range(125, 129))
    assert 0.9 * 2 * len(links) <= sum(r["n_links"] for r in found.values()) <= 2 * len(links)


def test_vectors_of_every_length_are_grouped(spark):
    rng = np.random.default_rng(7)
    long, short = rng.normal(size=(6, 32)).tolist(), rng.normal(size=(3, 16)).tolist()
    rows = long + [long[0]] + short + [short[0], (np.array(short[1]) * 2 + 1e-3).tolist()]
    found = vector_dedup.near_duplicates(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")).collect()
    links = {r["vec_id"]: r["component_id"] for r in found if r["n_links"] == 1}
    assert len(found) == 12 and links == {0: 0, 6: 0, 7: 7, 10: 7, 8: 8, 11: 8}


def test_pipeline_keeps_one_copy_and_masks(spark, tmp_path):
    import corpus_pipeline

    rng = random.Random(8)
    text = " ".join(rng.choice(["river", "stone", "cloud", "meadow"]) + str(rng.randint(0, 999)) for _ in range(80))
    rows = [(0, text, "en", "a", 1), (1, text, "en", "b", 1), (2, "mail x@example.org please", "en", "b", 1), (3, "# * " * 60, "en", "a", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert found and found <= {0, 2}


def test_pipeline_masks_before_it_encodes(spark, tmp_path):
    import corpus_pipeline
    from tessera.llm import bpe

    # invented person and credential; the names of the other columns are those that stages use themselves
    names = ["n_words", "failed", "_row", "_times", "row", "row_key", "_spans", "ids", "spans", "d", "f"]
    schema = "doc_id long, text string, source string, " + ", ".join(f"{n} int" for n in names)
    rows = [(4, "mail x@example.org or use token=abcdef12 now", "a", *range(len(names)))]
    docs = spark.createDataFrame(rows, schema)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == ["doc_id", "text", "source", *names]
    assert [tuple(r) for r in docs.collect()] == [(4, "mail <email> or use <secret> now", "a", *range(len(names)))]
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "documents.parquet"))
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    row = bpe.decode_documents(encoded, corpus_pipeline.word_tokenizer()).first()
    assert row["doc_id"] == 4 and row["n_tokens"] == len(row["ids"]) // 4 and "email" in row["decoded"] and "example" not in row["decoded"]


def test_pipeline_of_an_empty_table(spark, tmp_path):
    import corpus_pipeline

    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_pipeline_stages_with_repeated_and_missing_ids(spark):
    import corpus_pipeline

    rng = random.Random(9)
    one, two, three = (" ".join(f"w{rng.randint(0, 9999)}" for _ in range(60)) for _ in range(3))
    schema = "doc_id long, text string, source string"
    rows = [(7, one, "a"), (5, one, "a"), (5, one, "a"), (None, one, "a"), (None, two, "a"), (None, two, "a"), (5, three, "a")]
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, schema), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(5, one, "a"), (None, two, "a"), (5, three, "a")], key=str)
    # one source fills its budget with exactly one pass
    mixed = corpus_pipeline.mix_sources(spark, spark.createDataFrame(kept, schema), "").collect()
    assert sorted(map(tuple, mixed), key=str) == sorted(map(tuple, kept), key=str)
def test_large_families_of_near_copies(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "PART", 12)  # many parts in a block
    rng, texts = random.Random(15), []
    for edits in (1, 6, 9):  # the last ones are near the limit, so many pairs fail
        words = [f"w{rng.randint(0, 5000)}" for _ in range(150)]
        for _ in range(60):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = f"new{rng.randint(0, 9999)}"
            texts.append(" ".join(copy))
    sets = [{tuple(t.split()[k:k + 5]) for k in range(146)} for t in texts]
    links = [(a, b) for a, b in combinations(range(len(sets)), 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = smallest_reachable(range(len(sets)), links)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"]: r["component_id"] for r in shingle_join.near_duplicates(docs).collect()} == want
    # a family that its centre joins leaves nothing to pair
    close = shingle_join.profiles(docs.where("doc_id < 60"), 5)
    blocks = shingle_join.shared_blocks(close)
    joined = components(shingle_join.decided(docs, shingle_join.centre_pairs(blocks), 5, 80))
    assert joined.count() == 60 and shingle_join.possible_pairs(close, blocks, joined, 80).count() == 0


