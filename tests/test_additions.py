"""Per-group fits and counts, descent limits and unbounded fare bands on hand-made rows."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from tessera.operators import regression, sampling, search, words
from tessera.plans import trip_jobs
from tessera.session import scratch_path


def trips(spark, rows):
    return spark.createDataFrame(
        [("f", k, *row) for k, row in enumerate(rows)],
        "file_name string, line_no long, payment_type string, trip_distance double, fare_amount double")


def test_payment_types_ignore_quotes(spark):
    rows = [("CRD", 1.0, 10.0), ('"CRD"', 2.0, 12.0), ("CSH", 1.0, 8.0)]
    found = {r["payment_type"]: r for r in regression.fit_line_by_payment_type(trips(spark, rows)).collect()}
    assert found["CRD"]["n"] == 2 and math.isclose(found["CRD"]["slope"], 2.0)
    assert found["CSH"]["slope"] is None


def test_band_without_upper_bound(spark):
    bands = spark.createDataFrame([(1, "all", 0.0, float("inf"))], "band_id int, band_name string, low_fare double, high_fare double")
    assert regression.fare_band_points(trips(spark, [("a", 1.0, 1e9), ("a", 0.0, 5.0)]), bands).count() == 1


def test_descent_without_steps_stays_at_its_start(spark):
    points = spark.createDataFrame([(1.0, 2.0), (2.0, 3.0)], "x double, y double")
    found = regression.gradient_descent(points, 2.0, 2.0, max_iterations=0)
    assert (found.iterations, found.slope, found.intercept) == (0, 2.0, 2.0)


def test_gap_to_the_closed_form(spark):
    trace = spark.createDataFrame([(10, 4.0, 1.0)], "iteration int, slope double, intercept double")
    fit = spark.createDataFrame([(1.0, 5.0)], "slope double, intercept double")
    assert tuple(regression.descent_gap(trace, fit).first()) == (10, 3.0, 4.0, 5.0)


def test_words_per_file(spark):
    lines = spark.createDataFrame([("a", "x  x"), ("b", "x"), ("b", "")], "file_name string, value string")
    found = {tuple(r) for r in words.word_count_by_volume(lines).collect()}
    assert found == {("a", "x", 2), ("a", "", 1), ("b", "x", 1), ("b", "", 1)}


def test_frequent_words_are_all_found(spark):
    lines = spark.createDataFrame([("f", "often " * 20 + f"w{k}") for k in range(300)], "file_name string, value string")
    found = {r["word"]: r["n_est"] for r in words.approx_top_words(lines, 0.1, 0.01).collect()}
    assert set(found) == {"often"} and abs(found["often"] - 6000) <= 63


def test_delivery_with_only_a_header(spark):
    header = ",".join(["medallion"] + [f"f{k}" for k in range(16)])
    lines = spark.createDataFrame([("a.csv", 1, header, None)],
                                  "file_name string, line_no long, value string, ingest_ts timestamp")
    base = scratch_path(spark, "header-only")
    for _ in range(2):
        found = trip_jobs.ingest_trip_lines(lines, f"{base}/trips", f"{base}/rejects")
        assert found.count() == 0 and dict(found.dtypes)["pickup_date"] == "date"


def test_sample_of_a_row_with_billions_of_copies(spark):
    counted = spark.createDataFrame([(1, 10**12), (2, 5), (3, 10**12)], "x int, _copies long")
    found = sampling.drawn(counted, ["x"], 2000, 1, 0).groupBy("x").count().collect()
    assert {r["x"] for r in found} == {1, 3} and all(850 < r["count"] < 1150 for r in found)


def test_every_copy_is_equally_likely(spark):
    # one row stands for 30 of 60 occurrences; of 10 draws, 5 should be copies of it
    counted = spark.createDataFrame([(0, 30), *((k, 1) for k in range(1, 31))], "x int, _copies long").cache()
    hits = [sampling.drawn(counted, ["x"], 10, seed, 0).where("x = 0").count() for seed in range(60)]
    assert abs(sum(hits) / 60 - 5) < 0.75 and len(set(hits)) > 3
    assert sampling.drawn(counted, ["x"], 100, 1, 0).groupBy("x").count().where("x = 0").first()["count"] == 30


def test_dense_vectors_fill_gaps(spark):
    weights = spark.createDataFrame([("a", 3, 0.5), ("a", 1, 2.0), ("b", 0, 1.0)], "doc_id string, pos int, weight double")
    vocab = spark.createDataFrame([(k, str(k)) for k in range(5)], "pos int, term string")
    found = dict(search.export_document_vectors(weights, vocab).collect())
    assert found == {"a": [0.0, 2.0, 0.0, 0.5, 0.0], "b": [1.0, 0.0, 0.0, 0.0, 0.0]}


def test_fit_quality_of_level_fares_and_single_distances(spark):
    def quality(rows):
        return tuple(regression.fit_quality(spark.createDataFrame(rows, "x double, y double")).first())
    assert quality([(1.0, 5.0), (2.0, 5.0)]) == (2, 0.0, None)
    assert quality([(1.0, 5.0), (1.0, 6.0)]) == (2, None, None)


def test_fit_quality_of_points_on_a_line(spark):
    rng = random.Random(1)
    for _ in range(40):  # about one line in four gives a share above 1 before it is bounded
        a, b = rng.uniform(-9, 9), rng.uniform(-9, 9)
        rows = [(x, a * x + b) for x in (rng.uniform(0, 50) for _ in range(5))]
        _, rmse, r_squared = regression.fit_quality(spark.createDataFrame(rows, "x double, y double")).first()
        assert 0 <= rmse < 1e-5 and 1 - 1e-9 < r_squared <= 1
