"""Loading text files: line ends, numbers across the parts of a file, and the jobs that follow."""

from __future__ import annotations

import random
import re

import pytest

from tessera.operators.words import word_count
from tessera.plans.trip_jobs import ingest_trip_lines
from tessera.session import scratch_path
from tessera.sources.documents import parse_documents
from tessera.sources.lines import load_lines
from tessera.streaming import jobs


@pytest.fixture
def small_parts(spark):
    """Files are read in parts of a few hundred bytes."""
    names = {"spark.sql.files.maxPartitionBytes": "300", "spark.sql.files.openCostInBytes": "0"}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_lines_are_numbered_across_the_parts_of_a_file(spark, tmp_path, small_parts):
    rng, want = random.Random(1), {}
    parts = ["", " ", "a, b", "x" * 90, "\t\x0b\x0c\x1c", "é日本 \x85", '"q"', "﻿"]
    for name in ("a.txt", "sub folder/b+c%20.csv", "sub folder/d", "empty"):
        text = "".join(rng.choice(parts) + rng.choice(["\n", "\r", "\r\n"]) for _ in range(0 if name == "empty" else 400))
        text = "first" + text + rng.choice(["", "last"]) if text else text
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
        lines = re.split("\r\n|\r|\n", text)
        for k, value in enumerate(lines[:-1] if lines[-1] == "" else lines, 1):
            want[name, k] = value
    loaded = load_lines(spark, str(tmp_path))
    assert loaded.dtypes == [("file_name", "string"), ("line_no", "bigint"), ("ingest_ts", "timestamp_ntz"), ("value", "string")]
    rows = loaded.collect()
    assert len(rows) == len(want) and {(r["file_name"], r["line_no"]): r["value"] for r in rows} == want
    assert len({r["ingest_ts"] for r in rows}) == 1 and rows[0]["ingest_ts"]
    assert load_lines(spark, "file:" + str(tmp_path) + "/").where("file_name = 'a.txt'").count() == sum(f == "a.txt" for f, _ in want)


def trip_line(driver, pickup):
    return ",".join(["m1", driver, pickup, "2024-01-01 09:00:00", "600", "2.5", *["0"] * 4, "CSH", "10", "1", "0", "0", "0", "11"])


def test_jobs_take_loaded_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "trips.csv").write_text(",".join(["medallion"] * 17) + "\n" + trip_line("d1", "2024-01-01 08:00:00") + "\n\nbad\n")
    (tmp_path / "in" / "docs").write_text('<doc id="7" url="u" title="t">Some text</doc>\n')
    lines = load_lines(spark, str(tmp_path / "in"))
    base = scratch_path(spark, "loaded")
    trips = ingest_trip_lines(lines.where("file_name = 'trips.csv'"), f"{base}/trips", f"{base}/rejects").collect()
    assert [(r["line_no"], r["driver_id"]) for r in trips] == [(2, "d1")]
    assert [tuple(r) for r in parse_documents(lines).collect()] == [("docs", 1, "7", "Some text")]
    assert {r["word"]: r["n"] for r in word_count(lines).collect()}[""] == 1


def test_trip_files_are_loaded_as_they_land(spark, tmp_path):
    landing, base = tmp_path / "landing", scratch_path(spark, "landed")
    landing.mkdir()

    def run():
        files = jobs.read_text_stream(spark, str(landing))
        jobs.stream_trip_files(files, f"{base}/trips", f"{base}/rejects", f"{base}/checkpoint", available_now=True).awaitTermination()
        return sorted((r["line_no"], r["driver_id"]) for r in spark.read.parquet(f"{base}/trips").collect())

    (landing / "1.csv").write_text("bad\n" + trip_line("d1", "2024-01-01 08:00:00") + "\n")
    assert run() == [(2, "d1")]
    (landing / "2.csv").write_text(trip_line("d2", "2024-01-02 08:00:00") + "\n")
    assert run() == run() == [(1, "d2"), (2, "d1")]
