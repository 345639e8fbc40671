"""Properties of the operators that have no single fixed answer, checked against
brute-force versions, exact counts or held-out labels."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.functions.numbers import strict_double
from tessera.operators import regression as reg
from tessera.operators import search, trips, words
from tessera.operators.sampling import sample_repeats, sample_rows
from tessera.plans import catalog
from tessera.tables import load

DECIMAL = re.compile(r"[ \t\r\n]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t\r\n]*")


def python_number(text):
    match = DECIMAL.fullmatch(text)
    if not match:
        return None
    value = float(match.group(1))
    return None if math.isinf(value) else value


def test_strict_double_matches_its_definition(spark):
    rng = random.Random(7)
    alphabet = list("0123456789+-.eE \t\r\nxpdfinaINF_,") + ["\x0b", "١"]
    cases = ["", "1.", ".5", "+.5", "1e400", "nan", "inf", "0x1p3", "1d", " 12.50\r", "1 2", "."]
    cases += ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 7))) for _ in range(5000)]
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    got = {r.t: r.v for r in df.select("t", strict_double(F.col("t")).alias("v")).collect()}
    assert all(got[c] == python_number(c) for c in cases)


def _points(spark, n):
    # invented points with repeated rows: every third row appears twice
    rows = [(f"f{i % 7}", i, float(i % 13), float(i % 5)) for i in range(n)]
    rows += rows[::3]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, x double, y double")


def test_sample_has_exact_size_and_is_contained(spark):
    points = _points(spark, 300)
    total = Counter(map(tuple, points.collect()))
    for n in (1, 50, 399, 1000):
        drawn = sample_rows(points, n, seed=3).collect()
        assert len(drawn) == min(n, sum(total.values()))
        assert not Counter(map(tuple, drawn)) - total


def test_sample_does_not_depend_on_partitioning(spark):
    points = _points(spark, 300)
    a = sorted(map(tuple, sample_rows(points, 40, seed=9).collect()))
    b = sorted(map(tuple, sample_rows(points.repartition(7), 40, seed=9).collect()))
    c = sorted(map(tuple, sample_rows(points, 40, seed=10).collect()))
    assert a == b and a != c


def test_sample_is_roughly_uniform(spark):
    rows = spark.range(200).select(F.col("id").alias("x"))
    hits = Counter()
    for seed in range(40):
        hits.update(r.x for r in sample_rows(rows, 20, seed).collect())
    # each row is drawn with probability 0.1 per seed, 4 times on average over 40 seeds
    assert len(hits) > 150 and max(hits.values()) < 16


def test_repeated_samples_are_independent(spark):
    samples = sample_repeats(_points(spark, 500), 30, seed=1, repeats=5)
    sizes = Counter(r.rep for r in samples.collect())
    assert sizes == {1: 30, 2: 30, 3: 30, 4: 30, 5: 30}


def test_full_batch_descent_equals_stepping_the_residuals(spark):
    rng = np.random.default_rng(0)
    x = rng.uniform(0.5, 10, 400)
    y = 2.5 * x + 4 + rng.normal(0, 1, 400)
    points = spark.createDataFrame(list(zip(x.tolist(), y.tolist())), "x double, y double")
    result = reg.gradient_descent(points, max_iterations=60, pool_size=None, batch_size=None)
    m, b = 2.0, 2.0
    for _ in range(60):
        r = y - (m * x + b)
        m, b = m - 0.001 * (-2 / len(x) * np.sum(x * r)), b - 0.001 * (-2 / len(x) * np.sum(r))
    assert result.iterations == 60 and math.isclose(result.slope, m, rel_tol=1e-9)
    assert math.isclose(result.intercept, b, rel_tol=1e-9)
    assert len(result.trace) == 6


def test_mini_batch_descent_equals_stepping_its_batches(spark):
    rng = np.random.default_rng(1)
    x = rng.uniform(0.5, 10, 3000)
    y = 2.5 * x + 4 + rng.normal(0, 1, 3000)
    points = spark.createDataFrame(list(zip(x.tolist(), y.tolist())), "x double, y double")
    pool_size, batch, steps, seed = 2000, 100, 8, 5
    result = reg.gradient_descent(points, max_iterations=steps, pool_size=pool_size,
                                  batch_size=batch, seed=seed, precision=0.0)
    pool = {r._idx: (r.x, r.y) for r in sample_rows(points, pool_size, seed, 0, index=True).collect()}
    draws = reg._draws_per_step(len(pool), batch)
    chosen = reg.batch_indices(spark, len(pool), batch, draws, seed, 1, steps + 1).collect()
    by_step = {}
    for r in chosen:
        by_step.setdefault(r.step, []).append(r.idx)
    m, b = 2.0, 2.0
    for t in range(1, steps + 1):
        assert len(set(by_step[t])) == batch
        bx = np.array([pool[i][0] for i in by_step[t]])
        by = np.array([pool[i][1] for i in by_step[t]])
        r = by - (m * bx + b)
        m, b = m - 0.001 * (-2 / batch * np.sum(bx * r)), b - 0.001 * (-2 / batch * np.sum(r))
    assert math.isclose(result.slope, m, rel_tol=1e-9)
    assert math.isclose(result.intercept, b, rel_tol=1e-9)


def test_approx_top_words_bounds(spark, tables_dir):
    lines = load(spark, tables_dir, "book_lines")
    exact = {r.word: r.n for r in words.word_count(lines).collect()}
    total = sum(exact.values())
    approx = {r.word: r.n_est for r in words.approx_top_words(lines).collect()}
    assert all(w in approx for w, n in exact.items() if n > 0.001 * total)
    assert all(abs(n - exact[w]) <= 0.0005 * total for w, n in approx.items())


def test_approx_distinct_drivers_bounds(spark, tables_dir):
    exact = {r.medallion: r.n_drivers
             for r in catalog.distinct_drivers_all_medallions(spark, tables_dir).collect()}
    approx = {r.medallion: r.n_drivers_est
              for r in catalog.approx_drivers_per_medallion(spark, tables_dir).collect()}
    assert set(exact) == set(approx)
    errors = [abs(approx[m] - n) / n for m, n in exact.items()]
    assert max(errors) <= 0.15 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approx_nearest_documents_recall(spark, tables_dir):
    exact = catalog.nearest_documents(spark, tables_dir).collect()
    approx = catalog.approx_nearest_documents(spark, tables_dir).collect()
    kth = {}
    for r in exact:
        kth[r.query_id] = min(kth.get(r.query_id, float("inf")), round(r.score, 9))
    scores = {(r.query_id, r.doc_id): r.score for r in
              catalog.score_documents(spark, tables_dir).collect()}
    hits = 0
    for r in approx:
        true = scores.get((r.query_id, r.doc_id), 0.0)
        assert math.isclose(r.score, true, rel_tol=1e-9, abs_tol=1e-12)
        hits += round(true, 9) >= kth.get(r.query_id, float("inf"))
    assert hits >= 0.9 * len(exact)


def test_category_classification_accuracy(spark, tables_dir):
    predicted = {r.doc_id: r.category
                 for r in catalog.knn_category_classify(spark, tables_dir).collect()}
    labels = {}
    for r in search.category_labels(load(spark, tables_dir, "page_categories")).collect():
        labels.setdefault(str(r.page_id), set()).add(r.category)
    single = {d: next(iter(c)) for d, c in labels.items() if len(c) == 1 and d in predicted}
    assert single
    assert sum(predicted[d] == c for d, c in single.items()) >= 0.9 * len(single)


def test_similar_documents_match_dense_products(spark, tables_dir):
    weights = catalog.tf_idf_weights(spark, tables_dir).collect()
    docs = sorted({r.doc_id for r in weights})
    index = {d: i for i, d in enumerate(docs)}
    dense = np.zeros((len(docs), 20000))
    for r in weights:
        dense[index[r.doc_id], r.pos] = r.weight
    products = dense @ dense.T
    similar = catalog.similar_documents(spark, tables_dir).collect()
    for r in similar[:500]:
        assert math.isclose(r.score, products[index[r.doc_id], index[r.other_doc_id]],
                            rel_tol=1e-9, abs_tol=1e-12)
    assert len(similar) == len(docs) * min(10, len(docs) - 1)


def test_exported_vectors_round_trip(spark, tables_dir):
    weights = {(r.doc_id, r.pos): r.weight for r in catalog.tf_idf_weights(spark, tables_dir).collect()}
    size = catalog.build_vocabulary(spark, tables_dir).count()
    for r in catalog.export_document_vectors(spark, tables_dir).collect():
        assert len(r.weights) == size
        nonzero = {(r.doc_id, i): w for i, w in enumerate(r.weights) if w != 0.0}
        assert nonzero == {k: v for k, v in weights.items() if k[0] == r.doc_id and v != 0.0}


def test_index_invariants(spark, tables_dir):
    tf = catalog.term_frequency(spark, tables_dir)
    sums = tf.groupBy("doc_id").agg(F.sum("tf").alias("s")).collect()
    assert all(math.isclose(r.s, 1.0) for r in sums)
    n = catalog.corpus_size(spark, tables_dir).first().n_docs
    bounds = catalog.document_frequency(spark, tables_dir).agg(F.min("df"), F.max("df")).first()
    assert 1 <= bounds[0] and bounds[1] <= n


def test_results_survive_repartitioning(spark, tables_dir):
    lines = load(spark, tables_dir, "book_lines")
    a = sorted(map(tuple, words.word_count(lines).collect()))
    b = sorted(map(tuple, words.word_count(lines.repartition(13)).collect()))
    assert a == b
    trip_lines = load(spark, tables_dir, "trip_lines")
    from tessera.sources.trips import parse_trips
    r1 = trips.trip_rankings(trips.clean_trips(parse_trips(trip_lines))).collect()
    r2 = trips.trip_rankings(trips.clean_trips(parse_trips(trip_lines.repartition(11)))).collect()
    key = lambda r: (r.ranking, r.rank)
    assert [(r.ranking, r.rank, r.key) for r in sorted(r1, key=key)] == \
        [(r.ranking, r.rank, r.key) for r in sorted(r2, key=key)]
