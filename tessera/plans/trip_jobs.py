"""Trip jobs: loading deliveries into a typed table, merging versions, rankings, quality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import tuple_line
from tessera.operators.regression import is_regression_point
from tessera.operators.trips import clean_trips, is_clean_trip, trip_rankings
from tessera.plans.storage import latest_versions, merge_deliveries, new_rows, of_delivered_files, read_parquet_if_exists
from tessera.session import materialize
from tessera.sources.sinks import write_lines
from tessera.sources.trips import (
    PARSE_TRIPS_SQL,
    PARSE_TRIPS_WITH_INGEST_SQL,
    PICKUP_DATE_SQL,
    HEADER_FIRST_FIELD,
    N_TRIP_FIELDS,
    TRIP_FIELD_NAMES,
    field_count,
    is_header,
    parse_trips,
    pickup_date,
    trip_line_rejects,
    typed_fields,
)

LINE_KEY = ["file_name", "line_no"]
TRIP_KEY = ["medallion", "driver_id", "pickup_datetime"]
VERSION_ORDER = ["ingest_ts", "file_name", "line_no"]
TRIP_TABLE_COLUMNS = LINE_KEY + TRIP_FIELD_NAMES + ["ingest_ts", "pickup_date"]


def typed_trip_rows(lines: DataFrame) -> DataFrame:
    """Accepted delivery lines (17 fields, not a header) as typed rows with ``ingest_ts`` and
    ``pickup_date``, one row per (file_name, line_no)."""
    rows = parse_trips(lines.where(~is_header(F.col("value"))),
                       keep=("file_name", "line_no", "ingest_ts"))
    rows = rows.withColumn("pickup_date", pickup_date(F.col("pickup_datetime")))
    return rows.dropDuplicates(LINE_KEY).select(*TRIP_TABLE_COLUMNS)


def ingest_trip_lines(lines: DataFrame, table_path: str, rejects_path: str) -> DataFrame:
    """Append new accepted lines to the trip table and malformed lines to the quarantine.

    The trip table is partitioned by ``pickup_date``.  Lines whose (file_name, line_no) is
    already in a table are skipped, so loading the same files again adds nothing.
    """
    spark = lines.sparkSession
    fresh = typed_trip_rows(lines)
    schema = fresh.schema  # declared, as a table without rows or dates cannot tell its types
    fresh = new_rows(fresh, of_delivered_files(read_parquet_if_exists(spark, table_path, schema), lines), LINE_KEY)
    # Range partitioning by date (then line) gives each task a contiguous slice of dates, so
    # a task writes few files, and one very large date is still split over several tasks.
    # Sorting inside each task keeps each file's file_name range narrow, so the re-run check
    # above can skip row groups by their statistics.
    fresh = (fresh.repartitionByRange("pickup_date", "file_name", "line_no")
             .sortWithinPartitions("pickup_date", "file_name", "line_no"))
    fresh.write.mode("append").partitionBy("pickup_date").parquet(table_path)

    rejects = trip_line_rejects(lines)
    rejects = new_rows(rejects, of_delivered_files(read_parquet_if_exists(spark, rejects_path), lines), LINE_KEY)
    rejects.write.mode("append").parquet(rejects_path)
    return spark.read.schema(schema).parquet(table_path).select(*TRIP_TABLE_COLUMNS)


def current_trips(lines: DataFrame, columns: list[str]) -> DataFrame:
    """The latest version of every trip in raw delivery lines, with its key and ``columns``.

    Only these columns are shuffled.  Lines that were loaded twice change nothing.
    """
    rows = parse_trips(lines.where(~is_header(F.col("value"))), keep=("file_name", "line_no", "ingest_ts"))
    wanted = TRIP_KEY + VERSION_ORDER + [c for c in columns if c not in TRIP_KEY + VERSION_ORDER]
    return latest_versions(rows.select(*wanted), TRIP_KEY, VERSION_ORDER)


def upsert_trips(rows: DataFrame, table_path: str) -> DataFrame:
    """Merge typed trip rows into the stored table of current trips, in the order they arrived.

    The version with the greatest (ingest_ts, file_name, line_no) wins.  The table is stored by
    pickup date, so a delivery rewrites only its own days.
    """
    return merge_deliveries(table_path, rows, "pickup_date", TRIP_KEY, VERSION_ORDER)


def trip_rankings_report(lines: DataFrame, out_dir: str, n: int = 10) -> DataFrame:
    """Raw trip lines to the three top-``n`` rankings, each saved as one ordered text file.

    Folders ``<out_dir>/<ranking>`` hold ``(key,value)`` lines in rank order; writing fails
    if a folder exists.  Returns the rankings table (written once and read back).
    """
    rankings = materialize(trip_rankings(clean_trips(parse_trips(lines)), n), "rankings")
    for name in ("drivers_per_medallion", "earnings_per_minute", "surcharge_per_mile"):
        part = rankings.where(F.col("ranking") == name)
        value = (F.col("value").cast("bigint").cast("string") if name == "drivers_per_medallion"
                 else F.col("value").cast("string"))
        write_lines(part, f"{out_dir.rstrip('/')}/{name}",
                    tuple_line(F.col("key"), F.coalesce(value, F.lit("null"))),
                    order_by=["rank"], single_file=True)
    return rankings


def trip_line_quality_report(lines: DataFrame) -> DataFrame:
    """Per delivered file: lines, headers, malformed lines, parsed, clean and fit-ready rows.

    One scan and one aggregation keyed by file, with every line's field count and numbers
    validated; ``n_lines = n_header + n_bad_fields + n_parsed``.
    """
    fields = F.split(F.col("value"), ",", -1)
    rows = lines.select("file_name", F.size(fields).alias("_n"),
                        F.get(fields, 0).alias("_first"), *typed_fields(fields))
    seventeen = F.col("_n") == N_TRIP_FIELDS
    header = seventeen & (F.col("_first") == HEADER_FIRST_FIELD)

    def count_if(condition):
        return F.sum(F.when(condition, 1).otherwise(0)).cast("bigint")

    return rows.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        count_if(header).alias("n_header"),
        count_if(~seventeen).alias("n_bad_fields"),
        count_if(seventeen & ~header).alias("n_parsed"),
        count_if(seventeen & is_clean_trip()).alias("n_clean"),
        count_if(seventeen & is_regression_point()).alias("n_points"))


_TRIP_FIELDS_SQL = ", ".join(TRIP_FIELD_NAMES)

# Reference SQL (DuckDB): one typed row per accepted (file_name, line_no).
INGEST_TRIP_LINES_SQL = f"""
SELECT DISTINCT file_name, line_no, {_TRIP_FIELDS_SQL}, ingest_ts, {PICKUP_DATE_SQL} AS pickup_date
FROM ({PARSE_TRIPS_WITH_INGEST_SQL}) p
WHERE medallion <> 'medallion'
"""

# Reference SQL (DuckDB): the latest version of every trip.
UPSERT_TRIPS_SQL = f"""
SELECT file_name, line_no, {_TRIP_FIELDS_SQL}, ingest_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY medallion, driver_id, pickup_datetime
                               ORDER BY ingest_ts DESC, file_name DESC, line_no DESC) AS r
  FROM ({INGEST_TRIP_LINES_SQL}) i) v
WHERE r = 1
"""

# Reference SQL (DuckDB): per-file line quality counts.
TRIP_LINE_QUALITY_REPORT_SQL = f"""
WITH l AS (
  SELECT file_name, count(*) AS n_lines,
         count(*) FILTER (WHERE len(string_split(value, ',')) = 17
                          AND string_split(value, ',')[1] = 'medallion') AS n_header,
         count(*) FILTER (WHERE len(string_split(value, ',')) <> 17) AS n_bad_fields
  FROM trip_lines GROUP BY file_name),
p AS (
  SELECT file_name, count(*) FILTER (WHERE medallion <> 'medallion') AS n_parsed,
         count(*) FILTER (WHERE length(dropoff_datetime) = 19 AND trip_time_in_secs <> 0
                          AND trip_distance <> 0 AND surcharge <> 0 AND total_amount <> 0) AS n_clean,
         count(*) FILTER (WHERE trip_distance > 0 AND trip_distance < 100
                          AND fare_amount > 5 AND fare_amount < 100) AS n_points
  FROM ({PARSE_TRIPS_SQL}) t GROUP BY file_name)
SELECT l.file_name, l.n_lines, l.n_header, l.n_bad_fields, coalesce(p.n_parsed, 0) AS n_parsed,
       coalesce(p.n_clean, 0) AS n_clean, coalesce(p.n_points, 0) AS n_points
FROM l LEFT JOIN p USING (file_name)
"""


__all__ = ["typed_trip_rows", "ingest_trip_lines", "current_trips", "upsert_trips",
           "trip_rankings_report", "trip_line_quality_report", "field_count"]
