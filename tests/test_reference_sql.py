"""Every query with a reference SQL statement returns the same rows as DuckDB does.

Queries run on Spark over the sample tables; the same statement runs on DuckDB over the
same Parquet files.  Floats are compared after rounding to 6 decimals.
"""

from __future__ import annotations

import pytest

from tessera.operators import regression, search, trips, words
from tessera.plans import catalog, fit_jobs, search_jobs, trip_jobs
from tessera.sources import documents, trips as trip_source

CASES = {
    "parse_trips": trip_source.PARSE_TRIPS_SQL,
    "trip_line_rejects": trip_source.TRIP_LINE_REJECTS_SQL,
    "clean_trips": trips.CLEAN_TRIPS_SQL,
    "medallion_driver_pairs": trips.MEDALLION_DRIVER_PAIRS_SQL,
    "distinct_drivers_all_medallions": trips.DISTINCT_DRIVERS_ALL_MEDALLIONS_SQL,
    "drivers_per_medallion": trips.DRIVERS_PER_MEDALLION_SQL,
    "driver_earnings_all": trips.DRIVER_EARNINGS_ALL_SQL,
    "earnings_per_minute": trips.EARNINGS_PER_MINUTE_SQL,
    "surcharge_per_mile": trips.SURCHARGE_PER_MILE_SQL,
    "trip_rankings_report": trips.TRIP_RANKINGS_REPORT_SQL,
    "regression_points": regression.REGRESSION_POINTS_SQL,
    "fare_band_points": regression.FARE_BAND_POINTS_SQL,
    "fit_line": regression.FIT_LINE_SQL,
    "fit_line_by_fare_band": regression.FIT_LINE_BY_FARE_BAND_SQL,
    "fit_line_by_pickup_hour": regression.FIT_LINE_BY_PICKUP_HOUR_SQL,
    "predict_fares": regression.PREDICT_FARES_SQL,
    "fit_quality": regression.FIT_QUALITY_SQL,
    "fare_gradient": regression.FARE_GRADIENT_SQL,
    "gradient_descent_full_batch": regression.GRADIENT_DESCENT_FULL_BATCH_SQL,
    "descent_trace": regression.DESCENT_TRACE_SQL,
    "split_words": words.SPLIT_WORDS_SQL,
    "word_count": words.WORD_COUNT_SQL,
    "word_count_trimmed": words.WORD_COUNT_TRIMMED_SQL,
    "top_words": words.TOP_WORDS_SQL,
    "word_count_report": words.WORD_COUNT_REPORT_SQL,
    "word_count_saved": words.WORD_COUNT_SAVED_SQL,
    "parse_documents": documents.PARSE_DOCUMENTS_SQL,
    "tokenize_documents": search.TOKENIZE_DOCUMENTS_SQL,
    "term_counts": search.TERM_COUNTS_SQL,
    "corpus_size": search.CORPUS_SIZE_SQL,
    "build_vocabulary": search.BUILD_VOCABULARY_SQL,
    "encode_tokens": search.ENCODE_TOKENS_SQL,
    "term_frequency": search.TERM_FREQUENCY_SQL,
    "document_frequency": search.DOCUMENT_FREQUENCY_SQL,
    "inverse_document_frequency": search.INVERSE_DOCUMENT_FREQUENCY_SQL,
    "tf_idf_weights": search.TF_IDF_WEIGHTS_SQL,
    "query_weights": search.QUERY_WEIGHTS_SQL,
    "score_documents": search.SCORE_DOCUMENTS_SQL,
    "nearest_documents": search.NEAREST_DOCUMENTS_SQL,
    "knn_vote": search.KNN_VOTE_SQL,
    "knn_category_vote": search.KNN_CATEGORY_VOTE_SQL,
    "wiki_knn_search": search.KNN_VOTE_SQL,
    "top_terms_per_document": search.TOP_TERMS_PER_DOCUMENT_SQL,
    "topic_terms": search.TOPIC_TERMS_SQL,
    "similar_documents": search.SIMILAR_DOCUMENTS_SQL,
    "ingest_trip_lines": trip_jobs.INGEST_TRIP_LINES_SQL,
    "upsert_trips": trip_jobs.UPSERT_TRIPS_SQL,
    "trip_line_quality_report": trip_jobs.TRIP_LINE_QUALITY_REPORT_SQL,
    "ingest_wiki_lines": search_jobs.INGEST_WIKI_LINES_SQL,
    "upsert_documents": search_jobs.UPSERT_DOCUMENTS_SQL,
    "fit_line_saved": fit_jobs.FIT_LINE_SAVED_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(name, spark, duck, tables_dir):
    from compare import assert_same_rows
    actual = getattr(catalog, name)(spark, tables_dir).toPandas()
    expected = duck.execute(CASES[name]).df()
    assert_same_rows(actual, expected)
