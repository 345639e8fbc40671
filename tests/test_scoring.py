"""Scores of requests against documents, made in blocks of documents."""

from __future__ import annotations

import itertools

import numpy as np

from tessera.operators import scoring, search
from tessera.sources.documents import parse_documents


def tables(spark):
    """Random weights of 40 documents and 30 requests; many scores tie and some weights are 0."""
    rng = np.random.default_rng(5)
    docs = {f"d{i}": {int(p): float(rng.integers(0, 3)) for p in rng.choice(12, 4, replace=False)} for i in range(40)}
    asked = {i: {int(p): float(rng.integers(1, 3)) for p in rng.choice(14, rng.integers(1, 6), replace=False)} for i in range(30)}
    rows = lambda x: [(k, p, w) for k, v in x.items() for p, w in v.items()]
    return docs, asked, spark.createDataFrame(rows(docs), "doc_id string, pos int, weight double"), spark.createDataFrame(
        rows(asked), "query_id long, pos int, weight double")


def exact(docs, asked):
    return {(q, d): sum(w * docs[d][p] for p, w in terms.items() if p in docs[d])
            for (q, terms), d in itertools.product(asked.items(), docs) if terms.keys() & docs[d].keys()}


def small_steps(monkeypatch):
    monkeypatch.setattr(scoring, "DOCUMENTS_PER_PRODUCT", 7)
    monkeypatch.setattr(scoring, "REQUEST_ROWS_PER_PRODUCT", 5)
    monkeypatch.setattr(scoring, "REQUEST_ROWS_PER_BROADCAST", 40)


def test_every_pair_with_a_shared_position_is_scored_without_a_shuffle_of_pairs(spark, monkeypatch):
    small_steps(monkeypatch)
    docs, asked, weights, qw = tables(spark)
    scored = search.score_documents(qw, weights)
    rows = scored.collect()
    assert len(rows) == len({r[:2] for r in rows}) and {(r.query_id, r.doc_id): r.score for r in rows} == exact(docs, asked)
    assert "hashpartitioning(query_id" not in scored._jdf.queryExecution().executedPlan().toString()


def test_best_documents_keep_ties_in_order_of_their_ids(spark, monkeypatch):
    small_steps(monkeypatch)
    docs, asked, weights, qw = tables(spark)
    scores = exact(docs, asked)
    limits = spark.createDataFrame([(q, 1 + q % 6) for q in asked], "query_id long, k int")
    found = scoring.best_documents(qw, scoring.document_vectors(weights).coalesce(1), limits, 9).collect()
    for q in asked:
        best = sorted((-s, d) for (other, d), s in scores.items() if other == q and s > 0)[:1 + q % 6]
        assert sorted((-r.score, r.doc_id) for r in found if r.query_id == q) == best


def test_terms_are_counted_in_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(search, "TEXT_BYTES_PER_TASK", 1000)
    lines = spark.createDataFrame([(f'<doc id="{i % 50}" url="u" title="t">{"word " * 20}</doc>',) for i in range(100)], "value string").coalesce(1)
    parts = search.in_text_parts(parse_documents(lines, keep=()))
    assert parts.rdd.getNumPartitions() == 11
    assert {(r.doc_id, r.n) for r in search.doc_term_counts(search.tokenize_documents(parts)).collect()} == {(str(i), 40) for i in range(50)}


def test_topics_are_predicted_without_copying_documents_for_every_block(spark):
    weights = spark.createDataFrame([("1", 0, 1.0), ("2", 0, 2.0), ("3", 0, 1.0), ("3", 1, 1.0), ("4", 1, 3.0)], "doc_id string, pos int, weight double")
    labels = spark.createDataFrame([(2, "art"), (4, "law")], "page_id long, category string")
    found = search.knn_category_classify(weights, labels, k=1)
    assert dict(found.collect()) == {"1": "art", "2": "law", "3": "law", "4": "art"}
    assert "CoGroups" not in found._jdf.queryExecution().executedPlan().toString()


def test_weights_are_made_in_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(search, "COUNTS_PER_TASK", 20)
    counts = spark.createDataFrame([(f"d{i}", f"t{i % 7}{j}", 1) for i in range(50) for j in range(4)], "doc_id string, term string, n long")
    index = search.index_from_counts(counts, spark.createDataFrame([(50,)], "n_docs long"))
    assert index.weights.rdd.getNumPartitions() == 11 and index.weights.count() == 200


def test_a_search_by_block_lists_no_pairs_of_requests_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(search, "DOCUMENTS_PER_BLOCK", 3)
    docs, asked, weights, qw = tables(spark)
    requests = spark.createDataFrame([(q, 1 + q % 6) for q in asked], "query_id long, k int")
    index = search.TfIdfIndex(None, None, None, weights)
    written = []
    monkeypatch.setattr(search, "materialize", lambda df, name: written.append(name) or df.localCheckpoint())
    found = search.nearest_documents_by_block(requests, qw, index).collect()
    scores = exact(docs, asked)
    for q in asked:
        best = sorted((-scores.get((q, d), 0.0), d) for d in docs)[:1 + q % 6]
        assert sorted((-r.score, r.doc_id) for r in found if r.query_id == q) == best
    assert set(written) == {"request-weights", "index-vectors"}
