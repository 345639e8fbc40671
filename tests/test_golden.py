"""Hand-computed cases on small invented inputs, one per rule the operators follow."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tessera.operators import regression as reg
from tessera.operators import search, trips, words
from tessera.plans.search_jobs import answer_requests
from tessera.sources.documents import parse_documents
from tessera.sources.trips import parse_trips, trip_line_rejects

# Invented lines for the tests: spaces, empty tokens, a tab and punctuation.
TEXT = ["a b a", "A  b ", "", " ", "b,\tc"]

# Invented trip lines: row 5 has no surcharge, row 6 a short drop-off time, row 7 a bad
# distance, row 8 only 16 fields; row 9 sits on the fare bound, row 10 has zero duration
# and sits on the distance bound.
TRIPS = [
    "cab1,drv1,2013-01-01 08:00:00,2013-01-01 08:10:00,600,2,0,0,0,0,CSH,10,0.5,0.5,1,0,12",
    "cab1,drv2,2013-01-01 08:30:00,2013-01-01 08:50:00,1200,4,0,0,0,0,CRD,14,1,0.5,2.5,0,18",
    "cab1,drv1,2013-01-01 20:00:00,2013-01-01 20:05:00,300,1,0,0,0,0,CRD,8,1,0.5,2.5,0,12",
    "cab2,drv3,2013-01-01 20:10:00,2013-01-01 20:40:00,1800,9,0,0,0,0,CRD,24,0.5,0.5,2,0,27",
    "cab2,drv4,2013-01-01 09:00:00,2013-01-01 09:15:00,900,3,0,0,0,0,CSH,12,0,0.5,1.5,0,14",
    "cab3,drv5,2013-01-01 09:00:00,2013-01-01 9:10:00,600,5,0,0,0,0,CSH,16,0.5,0.5,1,0,18",
    "cab3,drv6,2013-01-01 10:00:00,2013-01-01 10:10:00,600,abc,0,0,0,0,CSH,10,0.5,0.5,1,0,12",
    "cab3,drv7,2013-01-01 11:00:00,2013-01-01 11:10:00,600,2,0,0,0,0,CSH,10,0.5,0.5,1,0",
    "cab2,drv3,2013-01-01 03:00:00,2013-01-01 03:10:00,600,0.5,0,0,0,0,CRD,5,0.5,0.5,3,0,9",
    "cab4,drv8,2013-01-01 12:00:00,2013-01-01 12:00:00,0,100,0,0,0,0,CSH,50,0.5,0.5,0,0,51",
]

# Invented tagged document lines and one stray line.
DOCS = [
    '<doc id="1" url="u1" title="t">Cat cat dog.</doc>',
    '<doc id="2" url="u2" title="t">Dog; bird!</doc>',
    '<doc id="3" url="u3" title="t">cat fish fish fish</doc>',
    '<doc id="4" url="u4" title="t">1234</doc>',
    "stray line",
]


def lines(spark, values, name="f"):
    return spark.createDataFrame([(name, i + 1, v) for i, v in enumerate(values)],
                                 "file_name string, line_no bigint, value string")


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_word_count_keeps_every_empty_token(spark):
    counts = as_dict(words.word_count(lines(spark, TEXT)), "word", "n")
    assert counts == {"a": 2, "b": 2, "A": 1, "b,\tc": 1, "": 5}


def test_word_count_trimmed_drops_trailing_empty_tokens(spark):
    counts = as_dict(words.word_count(lines(spark, TEXT), keep_trailing_empty=False), "word", "n")
    assert counts == {"a": 2, "b": 2, "A": 1, "b,\tc": 1, "": 2}
    leading = as_dict(words.word_count(lines(spark, ["  a"]), False), "word", "n")
    assert leading == {"": 2, "a": 1}


def test_split_words_numbers_tokens(spark):
    rows = words.split_words(lines(spark, ["x  y"])).orderBy("token_no").collect()
    assert [(r.token_no, r.word) for r in rows] == [(1, "x"), (2, ""), (3, "y")]


def test_parse_trips_keeps_seventeen_fields(spark):
    parsed = parse_trips(lines(spark, TRIPS)).orderBy("line_no").collect()
    assert [r.line_no for r in parsed] == [1, 2, 3, 4, 5, 6, 7, 9, 10]
    assert parsed[6].trip_distance is None
    rejects = trip_line_rejects(lines(spark, TRIPS)).collect()
    assert [(r.line_no, r.n_fields) for r in rejects] == [(8, 16)]


def test_clean_trips_and_rankings(spark):
    clean = trips.clean_trips(parse_trips(lines(spark, TRIPS)))
    assert sorted(r.line_no for r in clean.collect()) == [1, 2, 3, 4, 9]
    drivers = trips.drivers_per_medallion(clean).collect()
    assert [(r.rank, r.medallion, r.n_drivers) for r in drivers] == [(1, "cab1", 2), (2, "cab2", 1)]
    earnings = trips.earnings_per_minute(clean).collect()
    assert [(r.driver_id, round(r.per_minute, 6)) for r in earnings] == \
        [("drv1", 1.6), ("drv2", 0.9), ("drv3", 0.9)]
    hours = trips.surcharge_per_mile(clean).collect()
    assert [(r.hour, round(r.per_mile, 6)) for r in hours] == [("03", 1.0), ("08", 0.25), ("20", 0.15)]


def test_combined_rankings_equal_single_rankings(spark):
    clean = trips.clean_trips(parse_trips(lines(spark, TRIPS)))
    report = trips.trip_rankings(clean).collect()
    by = {(r.ranking, r.rank): (r.key, round(r.value, 6)) for r in report}
    assert by[("drivers_per_medallion", 1)] == ("cab1", 2.0)
    assert by[("earnings_per_minute", 3)] == ("drv3", 0.9)
    assert by[("surcharge_per_mile", 1)] == ("03", 1.0)
    assert len(report) == 8


def test_zero_denominator_ranks_last(spark):
    # invented: two trips of one driver whose durations cancel out
    rows = ["m,d1,2024-01-01 08:00:00,2024-01-01 08:10:00,600,1,0,0,0,0,C,10,1,0,0,0,10",
            "m,d1,2024-01-01 09:00:00,2024-01-01 09:10:00,-600,1,0,0,0,0,C,10,1,0,0,0,10",
            "m,d2,2024-01-01 09:00:00,2024-01-01 09:10:00,60,1,0,0,0,0,C,10,1,0,0,0,1"]
    top = trips.earnings_per_minute(trips.clean_trips(parse_trips(lines(spark, rows)))).collect()
    assert [(r.driver_id, r.per_minute) for r in top] == [("d2", 1.0), ("d1", None)]


def test_regression_points_and_fits(spark):
    parsed = parse_trips(lines(spark, TRIPS))
    points = reg.regression_points(parsed)
    assert sorted(r.line_no for r in points.collect()) == [1, 2, 3, 4, 5, 6]
    fit = reg.fit_line(points).first()
    assert fit.n == 6 and math.isclose(fit.slope, 2) and math.isclose(fit.intercept, 6)
    grad = reg.gradient(points, 2.0, 2.0).first()
    assert math.isclose(grad.d_slope, -32) and math.isclose(grad.d_intercept, -8)
    one = reg.gradient_descent(points, max_iterations=1, pool_size=None, batch_size=None)
    assert math.isclose(one.slope, 2.032) and math.isclose(one.intercept, 2.008)
    assert one.iterations == 1 and not one.converged


def test_fit_line_is_null_for_constant_distance(spark):
    points = spark.createDataFrame([(3.0, 1.0), (3.0, 2.0)], "x double, y double")
    fit = reg.fit_line(points).first()
    assert fit.n == 2 and fit.slope is None and fit.intercept is None
    empty = reg.fit_line(points.where("x > 10")).first()
    assert empty.n == 0 and empty.slope is None


def test_fare_band_points(spark):
    bands = spark.createDataFrame([(1, "band", 20.0, 60.0)],
                                  "band_id int, band_name string, low_fare double, high_fare double")
    points = reg.fare_band_points(parse_trips(lines(spark, TRIPS)), bands)
    assert sorted(r.line_no for r in points.collect()) == [4, 10]


def test_document_parsing_and_index(spark):
    raw = lines(spark, DOCS)
    docs = parse_documents(raw)
    assert sorted(r.doc_id for r in docs.collect()) == ["1", "2", "3", "4"]
    index = search.build_index(raw, docs, size=3)
    vocab = {r.term: r.pos for r in index.vocabulary.collect()}
    assert vocab == {"cat": 0, "fish": 1, "dog": 2}
    assert index.n_docs.first().n_docs == 5
    idf = {r.pos: r.idf for r in index.idf.collect()}
    assert math.isclose(idf[0], math.log(5 / 2)) and math.isclose(idf[1], math.log(5))
    weights = {(r.doc_id, r.term): r.weight for r in index.weights.collect()}
    assert math.isclose(weights[("1", "cat")], 2 / 3 * math.log(2.5))
    assert math.isclose(weights[("3", "fish")], 3 / 4 * math.log(5))
    assert "4" not in {d for d, _ in weights}


def test_search_ranks_zero_scores_and_votes(spark):
    raw = lines(spark, DOCS)
    index = search.build_index(raw, parse_documents(raw), size=3)
    requests = spark.createDataFrame([(1, 3, "Cat, unicorn"), (2, 2, "unicorn"), (3, 0, "cat")],
                                     "query_id bigint, k int, text string")
    qw = search.query_weights(requests, index.vocabulary, index.idf)
    near = search.nearest_documents(requests, qw, index).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.rank, r.doc_id, round(r.score, 6)) for r in near] == [
        (1, 1, "1", 0.559726), (1, 2, "3", 0.209897), (1, 3, "2", 0.0)]
    votes = answer_requests(index, requests).collect()
    assert [(r.query_id, r.doc_id, r.votes) for r in votes] == [(1, "1", 1)]


def test_parse_documents_markers(spark):
    # invented: single-quoted attributes, closing id marker first, a short body
    raw = lines(spark, ["<doc id='5' url='x'>text</doc>", '" url=<doc id="7">abcdefgh',
                        '<doc id="8" url="u">ab'])
    rows = parse_documents(raw).orderBy("line_no").collect()
    assert [(r.doc_id, r.text) for r in rows] == [("", "ab"), ("8", "")]


def test_tokenizer_treats_non_ascii_as_separators(spark):
    docs = spark.createDataFrame([("1", "meéchi KelvinKX Straße")], "doc_id string, text string")
    terms = [r.term for r in search.tokenize_documents(docs).collect()]
    assert terms == ["me", "chi", "kelvin", "x", "stra", "e"]
