"""Word pairs, groups of pages and block-bounded search against plain versions."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from conftest import data_dir
from tessera.operators import page_groups, search
from tessera.plans import catalog
from tessera.tables import load


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_word_pairs(spark, scale):
    lines = {(r.file_name, r.line_no): r.value for r in load(spark, data_dir(scale), "book_lines").collect()}
    n = Counter()
    for value in lines.values():
        words = [w for w in value.split(" ") if w]
        n.update(zip(words, words[1:]))
    a, b, total = Counter(), Counter(), sum(n.values())
    for (first, second), times in n.items():
        a[first] += times
        b[second] += times
    found = {(r["first"], r["second"]): r for r in catalog.word_pairs(spark, data_dir(scale)).collect()}
    assert found.keys() == n.keys()
    for (first, second), times in n.items():
        x, y = a[first], b[second]
        cells = [(times, x * y), (x - times, x * (total - y)), (y - times, (total - x) * y), (total - x - y + times, (total - x) * (total - y))]
        want = 2 * sum(o * math.log(o * total / e) for o, e in cells if o)
        row = found[first, second]
        assert row["n"] == times and abs(row["score"] - (-want if times * total < x * y else want)) < 1e-3


def test_pages_are_grouped_by_content(spark, tables_dir):
    weights = catalog.tf_idf_weights(spark, tables_dir).cache()
    place = {d: k for k, d in enumerate(sorted({r.doc_id for r in weights.select("doc_id").distinct().collect()}))}
    vectors = np.zeros((len(place), 20_000))
    for r in weights.collect():
        vectors[place[r.doc_id], r.pos] = r.weight
    vectors = page_groups.unit(vectors)
    rows = catalog.page_groups(spark, tables_dir).collect()
    assert {r.doc_id for r in rows} == set(place) and len(rows) == len(place) and {r.group_no for r in rows} <= set(range(8))
    group = np.zeros(len(place), dtype=int)
    for r in rows:
        group[place[r.doc_id]] = r.group_no
    near = vectors @ page_groups.unit(np.array([vectors[group == g].sum(axis=0) for g in range(8)])).T
    assert all(abs(near[place[r.doc_id], r.group_no] - r.similarity) < 1e-6 for r in rows)
    assert (near.max(axis=1) <= near[np.arange(len(group)), group] + 1e-9).mean() >= 0.99


def test_pages_without_weight(spark):
    rows = spark.createDataFrame([("a", 0, 0.0), ("b", 1, 1.0), ("c", 1, 2.0)], "doc_id string, pos int, weight double")
    found = {r.doc_id: r for r in page_groups.page_groups(rows).collect()}
    assert found["a"].similarity == 0 and found["b"].group_no == found["c"].group_no and math.isclose(found["b"].similarity, 1)
    assert page_groups.page_groups(rows.limit(0)).count() == 0


def test_search_skips_blocks_that_cannot_reach_the_limit(spark, tables_dir):
    index = catalog._index(spark, tables_dir).materialize()
    requests = load(spark, tables_dir, "search_queries")
    qw = search.query_weights(requests, index.vocabulary, index.idf).cache()
    listed = defaultdict(dict)
    for name in ("nearest_documents", "nearest_documents_by_block"):
        for r in getattr(search, name)(requests, qw, index).collect():
            listed[name][r.query_id, r.rank] = (r.doc_id, round(r.score, 8))
    exact = listed["nearest_documents"]
    assert exact and listed["nearest_documents_by_block"] == exact
    best = spark.createDataFrame([(q, s - 1e-8) for (q, rank), (_, s) in exact.items() if rank == 1], "query_id long, limit double")
    bounds = search.block_bounds(qw, search.in_blocks(index.weights)).join(best.select("query_id"), "query_id").cache()
    assert search.open_blocks(bounds, best).count() < 0.8 * bounds.count()
