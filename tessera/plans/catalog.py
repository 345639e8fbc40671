"""Entry points over a directory of input tables.

Every function takes a session and a directory holding the input tables as
``<name>.parquet`` (``trip_lines``, ``wiki_lines``, ``book_lines``, ``search_queries``,
``page_categories``, ``fare_bands``) and returns the result as a DataFrame.  Jobs that
write folders put them under a fresh path in the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import regression as reg
from tessera.operators import monthly_fares, search, trip_times, trips, words
from tessera.operators import page_groups as unlabelled
from tessera.operators.similarity import most_similar
from tessera.plans import fit_jobs, search_jobs, trip_jobs, word_jobs
from tessera.session import materialize, scratch_path
from tessera.sources import documents as doc_source
from tessera.sources import trips as trip_source
from tessera.tables import load

SEED = 42


# --- trips ------------------------------------------------------------------------------

def _trip_lines(spark: SparkSession, tables: str) -> DataFrame:
    return load(spark, tables, "trip_lines")


def _parsed(spark, tables):
    return trip_source.parse_trips(_trip_lines(spark, tables))


def _clean(spark, tables):
    return trips.clean_trips(_parsed(spark, tables))


def parse_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Typed trip records of every 17-field trip line."""
    return _parsed(spark, tables)


def clean_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Parsed trips the rankings may use."""
    return _clean(spark, tables)


def trip_line_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Trip lines without 17 fields, with their field count."""
    return trip_source.trip_line_rejects(_trip_lines(spark, tables))


def drivers_per_medallion(spark: SparkSession, tables: str) -> DataFrame:
    """Top 10 medallions by distinct drivers."""
    return trips.drivers_per_medallion(_clean(spark, tables))


def earnings_per_minute(spark: SparkSession, tables: str) -> DataFrame:
    """Top 10 drivers by money earned per minute."""
    return trips.earnings_per_minute(_clean(spark, tables))


def surcharge_per_mile(spark: SparkSession, tables: str) -> DataFrame:
    """Top 10 pickup hours by surcharge per mile."""
    return trips.surcharge_per_mile(_clean(spark, tables))


def distinct_drivers_all_medallions(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct drivers and trips of every medallion."""
    return trips.distinct_drivers_all_medallions(_clean(spark, tables))


def driver_earnings_all(spark: SparkSession, tables: str) -> DataFrame:
    """Earnings per minute of every driver, with the sums behind it."""
    return trips.driver_earnings_all(_clean(spark, tables))


def approx_drivers_per_medallion(spark: SparkSession, tables: str) -> DataFrame:
    """Sketch-based distinct drivers per medallion."""
    return trips.approx_drivers_per_medallion(_clean(spark, tables))


def medallion_driver_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct medallion and driver pairs with their trip counts."""
    return trips.medallion_driver_pairs(_clean(spark, tables))


def trip_line_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per delivered file: header, malformed, parsed, clean and fit-ready line counts."""
    return trip_jobs.trip_line_quality_report(_trip_lines(spark, tables))


def trip_rankings_report(spark: SparkSession, tables: str) -> DataFrame:
    """The three saved rankings, as one table."""
    return trip_jobs.trip_rankings_report(_trip_lines(spark, tables),
                                          scratch_path(spark, "trip-rankings"))


def ingest_trip_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Load the trip files into a fresh typed table (and quarantine) and return the table."""
    base = scratch_path(spark, "trip-table")
    return trip_jobs.ingest_trip_lines(_trip_lines(spark, tables), f"{base}/trips",
                                       f"{base}/rejects")


def upsert_trips(spark: SparkSession, tables: str) -> DataFrame:
    """One current row per trip after merging the deliveries into a fresh table one by one."""
    rows = materialize(trip_jobs.typed_trip_rows(_trip_lines(spark, tables)), "trip-rows")
    return trip_jobs.upsert_trips(rows, scratch_path(spark, "current-trips")).drop("pickup_date")


def driver_shifts(spark: SparkSession, tables: str) -> DataFrame:
    """Every driver's shifts with the money earned per hour on duty."""
    return trip_times.driver_shifts(trip_jobs.current_trips(_trip_lines(spark, tables), ["dropoff_datetime", "total_amount"]))


def trip_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Trips that overlap another one of the same taxi or driver."""
    trips = trip_jobs.current_trips(_trip_lines(spark, tables), ["dropoff_datetime"])
    numbered = materialize(trips.withColumn("trip_no", F.monotonically_increasing_id()), "numbered-trips")
    return trip_times.trip_conflicts(numbered).select(
        *trip_jobs.TRIP_KEY, "dropoff_datetime", "file_name", "line_no", "n_same_taxi", "n_same_driver")


def next_fare_by_area(spark: SparkSession, tables: str) -> DataFrame:
    """Waiting time and earnings after a drop-off in each city area."""
    return trip_times.next_fare_by_area(trip_jobs.current_trips(
        _trip_lines(spark, tables), ["dropoff_datetime", "dropoff_longitude", "dropoff_latitude", "total_amount"]))


def busiest_routes(spark: SparkSession, tables: str) -> DataFrame:
    """The ten busiest routes between city areas for each hour of the day."""
    places = [f"{end}_{axis}" for end in ("pickup", "dropoff") for axis in ("longitude", "latitude")]
    return trip_times.busiest_routes(trip_jobs.current_trips(_trip_lines(spark, tables), ["trip_time_in_secs", *places]))


def fare_line_backtest(spark: SparkSession, tables: str) -> DataFrame:
    """Error of the fare line in each month when fitted on all earlier ones."""
    return monthly_fares.fare_line_backtest(trip_jobs.current_trips(_trip_lines(spark, tables), ["trip_distance", "fare_amount"]))


def meter_tariff(spark: SparkSession, tables: str) -> DataFrame:
    """Start price and prices per mile and minute behind each month's fares."""
    return monthly_fares.meter_tariff(trip_jobs.current_trips(
        _trip_lines(spark, tables), ["trip_distance", "fare_amount", "trip_time_in_secs"]))


# --- line fitting -----------------------------------------------------------------------

def _points(spark, tables):
    return reg.regression_points(_parsed(spark, tables))


def regression_points(spark: SparkSession, tables: str) -> DataFrame:
    """Distance and fare pairs inside the fitting ranges."""
    return _points(spark, tables)


def fare_band_points(spark: SparkSession, tables: str) -> DataFrame:
    """Distance and fare pairs of every fare band."""
    return reg.fare_band_points(_parsed(spark, tables), load(spark, tables, "fare_bands"))


def fit_line(spark: SparkSession, tables: str) -> DataFrame:
    """Closed-form line over all regression points."""
    return reg.fit_line(_points(spark, tables))


def fit_line_by_fare_band(spark: SparkSession, tables: str) -> DataFrame:
    """Closed-form line of every fare band."""
    bands = load(spark, tables, "fare_bands")
    return reg.fit_line_by_fare_band(reg.fare_band_points(_parsed(spark, tables), bands), bands)


def fit_line_by_pickup_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Closed-form line of every pickup-hour key."""
    return reg.fit_line_by_pickup_hour(_parsed(spark, tables))


def fit_line_by_payment_type(spark: SparkSession, tables: str) -> DataFrame:
    """Closed-form line of every payment type."""
    return reg.fit_line_by_payment_type(_parsed(spark, tables))


def descent_gap(spark: SparkSession, tables: str) -> DataFrame:
    """How far the full-batch descent is from the closed-form line after every tenth step."""
    return reg.descent_gap(descent_trace(spark, tables), fit_line(spark, tables))


def predict_fares(spark: SparkSession, tables: str) -> DataFrame:
    """Fitted fare and residual of every regression point."""
    points = _points(spark, tables)
    return reg.predict(points, reg.fit_line(points))


def fit_quality(spark: SparkSession, tables: str) -> DataFrame:
    """RMSE and R squared of the closed-form line."""
    points = _points(spark, tables)
    return reg.fit_quality(points)


def fare_gradient(spark: SparkSession, tables: str) -> DataFrame:
    """Gradient of the mean squared error at slope 2, intercept 2."""
    return reg.gradient(_points(spark, tables), 2.0, 2.0)


def sample_points(spark: SparkSession, tables: str) -> DataFrame:
    """A seeded uniform sample of 1,000 regression points."""
    from tessera.operators.sampling import sample_rows
    return sample_rows(_points(spark, tables), 1000, SEED)


def fit_line_on_samples(spark: SparkSession, tables: str) -> DataFrame:
    """Closed-form lines on five independent samples of 1,000 points."""
    return reg.fit_line_on_samples(_points(spark, tables), 5, 1000, SEED)


def gradient_descent(spark: SparkSession, tables: str) -> DataFrame:
    """Mini-batch descent: pool 100,000, batches of 1,000, rate 0.001, from (2, 2)."""
    return reg.descent_frame(spark, reg.gradient_descent(_points(spark, tables), seed=SEED))


def gradient_descent_full_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Full-batch descent from (2, 2) at rate 0.001."""
    result = reg.gradient_descent(_points(spark, tables), pool_size=None, batch_size=None)
    return reg.descent_frame(spark, result)


def descent_trace(spark: SparkSession, tables: str) -> DataFrame:
    """Full-batch descent state after every tenth step."""
    result = reg.gradient_descent(_points(spark, tables), pool_size=None, batch_size=None)
    return reg.trace_frame(spark, result)


def fit_line_saved(spark: SparkSession, tables: str) -> DataFrame:
    """Save the closed-form line as two text lines and return them."""
    return fit_jobs.fit_line_saved(_points(spark, tables), scratch_path(spark, "fare-line"))


def fare_line_fit_job(spark: SparkSession, tables: str) -> DataFrame:
    """Sample fits and a mini-batch descent; the descent's line is saved."""
    return fit_jobs.fare_line_fit_job(_points(spark, tables), scratch_path(spark, "fare-fit"),
                                      seed=SEED)


# --- words ------------------------------------------------------------------------------

def _book_lines(spark, tables):
    return load(spark, tables, "book_lines")


def split_words(spark: SparkSession, tables: str) -> DataFrame:
    """Every space-separated token with its position in the line."""
    return words.split_words(_book_lines(spark, tables))


def word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Occurrences of every space-separated token."""
    return words.word_count(_book_lines(spark, tables))


def word_count_trimmed(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts with trailing empty tokens of each line dropped."""
    return words.word_count(_book_lines(spark, tables), keep_trailing_empty=False)


def top_words(spark: SparkSession, tables: str) -> DataFrame:
    """The ten most frequent tokens."""
    return words.top_words(words.word_count(_book_lines(spark, tables)))


def word_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """How strongly every two neighbouring words belong together."""
    return words.word_pairs(_book_lines(spark, tables))


def word_count_by_volume(spark: SparkSession, tables: str) -> DataFrame:
    """Occurrences of every token in each book file."""
    return words.word_count_by_volume(_book_lines(spark, tables))


def approx_top_words(spark: SparkSession, tables: str) -> DataFrame:
    """Frequent tokens with estimated counts from bounded summaries."""
    return words.approx_top_words(_book_lines(spark, tables))


def word_count_report(spark: SparkSession, tables: str) -> DataFrame:
    """``word: count`` report lines."""
    return word_jobs.word_count_report(_book_lines(spark, tables))


def word_count_saved(spark: SparkSession, tables: str) -> DataFrame:
    """Saved ``(word,count)`` lines of the trimmed count."""
    return word_jobs.word_count_saved(_book_lines(spark, tables), scratch_path(spark, "words"))


# --- search -----------------------------------------------------------------------------

def _wiki_lines(spark, tables):
    return load(spark, tables, "wiki_lines")


def _wiki_count_source(spark, tables):
    return load(spark, tables, "wiki_lines")


def _docs(spark, tables):
    return doc_source.parse_documents(_wiki_lines(spark, tables))


def _tokens(spark, tables):
    return search.tokenize_documents(_docs(spark, tables))


def _vocab(spark, tables):
    return search.build_vocabulary(search.term_counts(_tokens(spark, tables)))


def _tf(spark, tables):
    return search.term_frequency(search.encode_tokens(_tokens(spark, tables),
                                                      _vocab(spark, tables)))


def _index(spark, tables) -> search.TfIdfIndex:
    return search.build_index(_wiki_count_source(spark, tables), _docs(spark, tables))


def _requests(spark, tables):
    return load(spark, tables, "search_queries")


def _labels(spark, tables):
    return search.category_labels(load(spark, tables, "page_categories"))


def parse_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Document id and body of every document line."""
    return _docs(spark, tables)


def tokenize_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Lower-case ASCII terms of every parsed document."""
    return _tokens(spark, tables)


def term_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Occurrences of every term over the corpus."""
    return search.term_counts(_tokens(spark, tables))


def corpus_size(spark: SparkSession, tables: str) -> DataFrame:
    """N: all raw document lines."""
    return search.corpus_size(_wiki_count_source(spark, tables))


def build_vocabulary(spark: SparkSession, tables: str) -> DataFrame:
    """The 20,000 most frequent terms with positions."""
    return _vocab(spark, tables)


def encode_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Vocabulary positions of in-vocabulary term occurrences."""
    return search.encode_tokens(_tokens(spark, tables), _vocab(spark, tables))


def term_frequency(spark: SparkSession, tables: str) -> DataFrame:
    """Term frequency of every (document, position)."""
    return _tf(spark, tables)


def document_frequency(spark: SparkSession, tables: str) -> DataFrame:
    """Documents containing each position."""
    return search.document_frequency(_tf(spark, tables))


def inverse_document_frequency(spark: SparkSession, tables: str) -> DataFrame:
    """Unsmoothed IDF of each position."""
    return _index(spark, tables).idf


def tf_idf_weights(spark: SparkSession, tables: str) -> DataFrame:
    """TF-IDF weight of every term in every indexed document."""
    return _index(spark, tables).weights


def query_weights(spark: SparkSession, tables: str) -> DataFrame:
    """TF-IDF weights of every search request."""
    index = _index(spark, tables)
    return search.query_weights(_requests(spark, tables), index.vocabulary, index.idf)


def score_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Dot products of requests with documents sharing a term."""
    index = _index(spark, tables)
    qw = search.query_weights(_requests(spark, tables), index.vocabulary, index.idf)
    return search.score_documents(qw, index.vectors)


def _nearest(spark, tables):
    index = _index(spark, tables).materialize()
    requests = _requests(spark, tables)
    qw = search.query_weights(requests, index.vocabulary, index.idf)
    return search.nearest_documents(requests, qw, index)


def nearest_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The k nearest documents of every answerable request."""
    return _nearest(spark, tables)


def knn_vote(spark: SparkSession, tables: str) -> DataFrame:
    """The winning document of every answered request."""
    return search.knn_vote(_nearest(spark, tables))


def knn_category_vote(spark: SparkSession, tables: str) -> DataFrame:
    """Majority topic among every request's nearest labelled documents."""
    return search.knn_category_vote(_nearest(spark, tables), _labels(spark, tables))


def knn_category_classify(spark: SparkSession, tables: str) -> DataFrame:
    """Topic of every indexed page from its ten most similar labelled pages."""
    return search.knn_category_classify(_index(spark, tables).vectors, _labels(spark, tables))


def export_document_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Dense TF-IDF vector of every indexed document."""
    index = _index(spark, tables)
    return search.export_document_vectors(index.vectors, index.vocabulary)


def top_terms_per_document(spark: SparkSession, tables: str) -> DataFrame:
    """The ten highest-weighted terms of every document."""
    return search.top_terms_per_document(_index(spark, tables).weights)


def page_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Eight groups of pages with similar content, found without labels."""
    return unlabelled.page_groups(_index(spark, tables).vectors)


def topic_terms(spark: SparkSession, tables: str) -> DataFrame:
    """The ten terms that best mark each topic label."""
    return search.topic_terms(materialize(_index(spark, tables).weights, "index-weights"), _labels(spark, tables))


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The ten most similar other documents of every document."""
    return most_similar(_index(spark, tables).vectors, None, 10)


def approx_nearest_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The k nearest documents of every request, scoring only blocks that can hold them."""
    index = _index(spark, tables).materialize()
    requests = _requests(spark, tables)
    qw = search.query_weights(requests, index.vocabulary, index.idf)
    return search.nearest_documents_by_block(requests, qw, index)


def wiki_knn_search(spark: SparkSession, tables: str) -> DataFrame:
    """Whole search job: index, answer every request, save the answers."""
    return search_jobs.wiki_knn_search(_wiki_count_source(spark, tables), _requests(spark, tables),
                                       scratch_path(spark, "search"))


def ingest_wiki_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Load the document files into a fresh documents table (and quarantine)."""
    base = scratch_path(spark, "documents")
    return search_jobs.ingest_wiki_lines(_wiki_lines(spark, tables), f"{base}/documents",
                                         f"{base}/rejects")


def upsert_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Latest revision of every document after merging the dumps into a fresh table one by one."""
    docs = doc_source.parse_documents(_wiki_lines(spark, tables),
                                      keep=("file_name", "line_no", "ingest_ts"))
    return search_jobs.upsert_documents(materialize(docs, "document-rows"), scratch_path(spark, "latest-documents"))
