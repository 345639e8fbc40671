"""Documents stored as one row of term counts each."""

from __future__ import annotations

from tessera.operators import search
from tessera.session import temporary_tables
from tessera.sources.documents import parse_documents


def lines(spark):
    """Made-up lines: an id on two lines, a Kelvin sign between letters, a text without terms, and a line that is no document."""
    texts = [("1", "Red red blue"), ("2", "blueKgreen RED"), ("1", "green, red"), ("3", "12 34")]
    return spark.createDataFrame([(f'<doc id="{i}" url="u" title="t">{text}</doc>',) for i, text in texts] + [("no document",)], "value string")


def test_an_index_stores_one_row_of_counts_for_every_document(spark):
    raw = lines(spark)
    index = search.build_index(raw, parse_documents(raw, keep=()))
    pos = dict(index.vocabulary.select("term", "pos").collect())
    idf = {r.pos: r.idf for r in index.idf.collect()}
    shares = {"1": {"red": 3 / 5, "blue": 1 / 5, "green": 1 / 5}, "2": {"red": 1 / 3, "blue": 1 / 3, "green": 1 / 3}}
    wanted = {(d, pos[t]): share * idf[pos[t]] for d, terms in shares.items() for t, share in terms.items()}
    assert {(r.doc_id, r.pos): r.weight for r in index.weights.collect()} == wanted
    vectors = index.vectors.collect()
    assert len(vectors) == 2 and {(r.doc_id, p): w for r in vectors for p, w in zip(r.pos, r.weight)} == wanted
    plan = index.vectors._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan  # weights are made where the counts are read


def test_the_scored_documents_of_a_search_are_shuffled_once(spark):
    raw = lines(spark)
    index = search.build_index(raw, parse_documents(raw, keep=()))
    requests = spark.createDataFrame([(7, 2, "blue green"), (8, 1, "red")], "query_id long, k int, text string")
    nearest = search.nearest_documents(requests, search.query_weights(requests, index.vocabulary, index.idf), index)
    assert "hashpartitioning(query_id#" in (plan := nearest._jdf.queryExecution().executedPlan().toString())
    assert not [x for x in plan.splitlines() if "Exchange hashpartitioning(query_id" in x and ", doc_id" in x]
    assert {(r.query_id, r["rank"]): r.doc_id for r in nearest.collect()} == {(7, 1): "2", (7, 2): "1", (8, 1): "1"}


def test_topics_are_predicted_without_storing_the_weights_of_documents_again(spark):
    rows = [("1", [0], [1.0]), ("2", [0], [2.0]), ("3", [0, 1], [1.0, 1.0]), ("4", [1], [3.0])]
    vectors = spark.createDataFrame(rows, "doc_id string, pos array<int>, weight array<double>")
    labels = spark.createDataFrame([(2, "art"), (4, "law")], "page_id long, category string")
    with temporary_tables(spark) as written:
        assert dict(search.knn_category_classify(vectors, labels, k=1).collect()) == {"1": "art", "2": "law", "3": "law", "4": "art"}
        assert not [path for path in written if "-vectors-" in path]
