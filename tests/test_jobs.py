"""Jobs that write folders and tables: sinks, re-runs and merges."""

from __future__ import annotations

import glob
import os
import tempfile
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tessera.operators import regression as reg
from tessera.operators import search
from tessera.plans import fit_jobs, search_jobs, trip_jobs, word_jobs
from tessera.sources.documents import parse_documents
from tessera.sources.sinks import write_lines
from tessera.sources.trips import parse_trips
from tessera.tables import load


def fresh_dir():
    return tempfile.mkdtemp(prefix="tessera-job-")


def read_folder(path):
    out = []
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        # lines end with "\n" only; a token may itself contain "\r"
        with open(part, encoding="utf-8", newline="") as handle:
            text = handle.read()
        out += text.split("\n")[:-1] if text else []
    return out


def test_write_lines_refuses_existing_folder(spark):
    target = os.path.join(fresh_dir(), "out")
    df = spark.createDataFrame([("a",)], "value string")
    write_lines(df, target)
    with pytest.raises(Exception):
        write_lines(df, target)


def test_fit_line_saved_writes_slope_then_intercept(spark, tables_dir):
    target = os.path.join(fresh_dir(), "model")
    points = reg.regression_points(parse_trips(load(spark, tables_dir, "trip_lines")))
    saved = fit_jobs.fit_line_saved(points, target).orderBy("line_no").collect()
    fit = reg.fit_line(points).first()
    assert [r.value for r in saved] == [fit.slope, fit.intercept]
    assert [float(v) for v in read_folder(target)] == [fit.slope, fit.intercept]


def test_trip_rankings_report_writes_ordered_files(spark, tables_dir):
    target = os.path.join(fresh_dir(), "rankings")
    report = trip_jobs.trip_rankings_report(load(spark, tables_dir, "trip_lines"), target)
    for name in ("drivers_per_medallion", "earnings_per_minute", "surcharge_per_mile"):
        parts = glob.glob(os.path.join(target, name, "part-*"))
        assert len(parts) == 1
        written = read_folder(os.path.join(target, name))
        rows = report.where(F.col("ranking") == name).orderBy("rank").collect()
        assert [line.split(",")[0][1:] for line in written] == [r.key for r in rows]


def test_word_count_saved_lines(spark, tables_dir):
    target = os.path.join(fresh_dir(), "words")
    saved = word_jobs.word_count_saved(load(spark, tables_dir, "book_lines"), target)
    assert sorted(read_folder(target)) == sorted(r.line for r in saved.collect())


def test_ingest_is_idempotent(spark, tables_dir):
    base = fresh_dir()
    lines = load(spark, tables_dir, "trip_lines")
    first = trip_jobs.ingest_trip_lines(lines, f"{base}/t", f"{base}/r").count()
    again = trip_jobs.ingest_trip_lines(lines, f"{base}/t", f"{base}/r")
    assert again.count() == first
    assert again.select("file_name", "line_no").distinct().count() == first
    rejects = spark.read.parquet(f"{base}/r")
    assert rejects.count() == rejects.select("file_name", "line_no").distinct().count()
    docs = search_jobs.ingest_wiki_lines(load(spark, tables_dir, "wiki_lines"), f"{base}/d", f"{base}/q")
    n = docs.count()
    assert search_jobs.ingest_wiki_lines(load(spark, tables_dir, "wiki_lines"), f"{base}/d",
                                         f"{base}/q").count() == n


def test_deliveries_merge_into_the_stored_table(spark, tables_dir):
    rows = trip_jobs.typed_trip_rows(load(spark, tables_dir, "trip_lines")).cache()
    times = sorted(r.ingest_ts for r in rows.select("ingest_ts").distinct().collect())
    cut, path = times[len(times) // 2], os.path.join(fresh_dir(), "trips")
    late = rows.where(F.col("ingest_ts") > cut)
    assert trip_jobs.upsert_trips(rows.where(F.col("ingest_ts") <= cut), path).count() > 0
    second = sorted(map(tuple, trip_jobs.upsert_trips(late, path).collect()), key=str)
    again = sorted(map(tuple, trip_jobs.upsert_trips(late, path).collect()), key=str)
    newest = {}
    for r in sorted(rows.collect(), key=lambda r: (r.ingest_ts, r.file_name, r.line_no)):
        newest[r.medallion, r.driver_id, r.pickup_datetime] = tuple(r)
    assert second == again == sorted(newest.values(), key=str)


def test_a_delivery_rewrites_only_its_own_days(spark):
    def trips(*rows):
        return spark.createDataFrame([("f", k, "m", "d", day and f"{day} 08:00:00", datetime(2024, 2, k), day and date.fromisoformat(day)) for k, day in rows],
                                     "file_name string, line_no long, medallion string, driver_id string, pickup_datetime string, ingest_ts timestamp_ntz, pickup_date date")

    def files():
        return {os.path.relpath(f, path) for f in glob.glob(f"{path}/*/*.parquet")}

    path = os.path.join(fresh_dir(), "trips")
    trip_jobs.upsert_trips(trips((1, "2024-01-01"), (2, "2024-01-02"), (3, None)), path)
    before = files()
    table = trip_jobs.upsert_trips(trips((4, "2024-01-02"), (5, "2024-01-03"), (6, None)), path)
    assert sorted((r.line_no, str(r.pickup_date)) for r in table.collect()) == [(1, "2024-01-01"), (4, "2024-01-02"), (5, "2024-01-03"), (6, "None")]
    assert {f.split("/")[0] for f in before & files()} == {"pickup_date=2024-01-01"}


def test_document_revisions_merge_into_the_stored_table(spark):
    rows = spark.createDataFrame([("a", "old", "f", 1, datetime(2024, 1, 1)), ("a", "new", "f", 2, datetime(2024, 5, 1)), ("b", "only", "f", 3, datetime(2024, 1, 1)),
                                  ("", "", "f", 4, datetime(2024, 5, 1))], "doc_id string, text string, file_name string, line_no long, ingest_ts timestamp_ntz")
    path = os.path.join(fresh_dir(), "documents")
    for _ in range(2):
        found = search_jobs.upsert_documents(rows, path)
        assert {r.doc_id: r.text for r in found.collect()} == {"a": "new", "b": "only", "": ""} and found.count() == 3
    assert search_jobs.upsert_documents(rows.limit(0), path).count() == 3
    assert search_jobs.upsert_documents(rows.limit(0), path + "-none").count() == 0


def test_a_delivery_is_compared_with_rows_of_its_own_files_only(spark, monkeypatch):
    trip = ",".join(["m", "d", "2024-01-01 08:00:00", "2024-01-01 08:10:00", "600", *["1"] * 5, "cash", *["1"] * 6])
    rows = lambda name, n: spark.createDataFrame([(name, i, trip, None) for i in range(n)],
                                                 "file_name string, line_no long, value string, ingest_ts timestamp")
    compared, new_rows = [], trip_jobs.new_rows
    monkeypatch.setattr(trip_jobs, "new_rows", lambda fresh, existing, key: compared.append(existing and existing.count()) or new_rows(fresh, existing, key))
    base = fresh_dir()
    found = [trip_jobs.ingest_trip_lines(rows(name, n), f"{base}/t", f"{base}/r").count() for name, n in (("a.csv", 5), ("b.csv", 3), ("b.csv", 4))]
    assert found == [5, 8, 9] and compared[::2] == [None, 0, 3]


def test_requests_are_answered_by_blocks_of_documents(spark, monkeypatch):
    lines = spark.createDataFrame([(f'<doc id="{i}" url="u" title="t">{"red " * (i % 7)}word{i} blue</doc>',) for i in range(40)], "value string")
    requests = spark.createDataFrame([(1, 1, "word"), (2, 3, "red"), (3, 1, "")], "query_id long, k int, text string")
    index = search.build_index(lines, parse_documents(lines, keep=()))
    sizes, in_blocks = [], search.in_blocks
    monkeypatch.setattr(search, "in_blocks", lambda weights, size: sizes.append(size) or in_blocks(weights, size))
    answers = {r.query_id: (r.doc_id, r.votes) for r in search_jobs.answer_requests(index, requests).collect()}
    assert answers == {1: ("0", 1), 2: ("13", 1)} and sizes == [search.DOCUMENTS_PER_BLOCK]
