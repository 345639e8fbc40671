"""Raw taxi trip lines to typed trip records.

A trip line is 17 comma-separated fields without quoting.  Fields are addressed by
position, so a line with any other number of fields cannot be parsed and is quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.numbers import DECIMAL_PATTERN, strict_double

# The 17-field trip layout, in file order, with each field's type.
TRIP_COLUMNS = [
    ("medallion", "string"),
    ("driver_id", "string"),
    ("pickup_datetime", "string"),
    ("dropoff_datetime", "string"),
    ("trip_time_in_secs", "double"),
    ("trip_distance", "double"),
    ("pickup_longitude", "double"),
    ("pickup_latitude", "double"),
    ("dropoff_longitude", "double"),
    ("dropoff_latitude", "double"),
    ("payment_type", "string"),
    ("fare_amount", "double"),
    ("surcharge", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("total_amount", "double"),
]
TRIP_FIELD_NAMES = [name for name, _ in TRIP_COLUMNS]
N_TRIP_FIELDS = len(TRIP_COLUMNS)
HEADER_FIRST_FIELD = "medallion"


def _fields(value: Column) -> Column:
    return F.split(value, ",", -1)


def field_count(value: Column) -> Column:
    """Number of comma-separated fields, empty ones included (an empty line has one)."""
    return F.size(_fields(value))


def is_header(value: Column) -> Column:
    """A 17-field line whose first field is exactly ``medallion``."""
    fields = _fields(value)
    return (F.size(fields) == N_TRIP_FIELDS) & (F.get(fields, 0) == HEADER_FIRST_FIELD)


def parse_trips(lines: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Typed trip records from raw lines of exactly 17 fields.

    Text fields stay exactly as written; numeric fields go through ``strict_double``.
    Header lines have 17 fields and pass with NULL numbers.  ``keep`` names the line
    columns carried through (for example ``file_name``, ``line_no``, ``ingest_ts``).
    """
    split = lines.select(*keep, _fields(F.col("value")).alias("_fields"))
    split = split.where(F.size("_fields") == N_TRIP_FIELDS)
    # The typed record comes out of a one-row generator: filters on parsed fields then stay
    # above the parse instead of being pushed below it, where every predicate would inline
    # (and re-run) the parsing expression of the fields it reads.
    record = F.inline(F.array(F.struct(*typed_fields(F.col("_fields")))))
    return split.select(*keep, record)


def typed_fields(fields: Column) -> list[Column]:
    """The 17 trip columns read by position from a split line (NULL past its end)."""
    typed = []
    for i, (name, kind) in enumerate(TRIP_COLUMNS):
        field = F.get(fields, i)
        typed.append((strict_double(field) if kind == "double" else field).alias(name))
    return typed


def pickup_date(pickup: Column) -> Column:
    """Date of a pickup datetime written exactly as ``yyyy-MM-dd HH:mm:ss``, else NULL."""
    well_formed = pickup.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
    valid = F.try_to_timestamp(pickup, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()
    return F.when(well_formed & valid, F.to_date(F.substring(pickup, 1, 10), "yyyy-MM-dd"))


def trip_line_rejects(lines: DataFrame) -> DataFrame:
    """Lines that cannot be parsed: field count other than 17, one row per (file_name, line_no)."""
    counted = lines.select("file_name", "line_no", field_count(F.col("value")).alias("n_fields"),
                           "value")
    return (counted.where(F.col("n_fields") != N_TRIP_FIELDS)
            .dropDuplicates(["file_name", "line_no"]))


def _sql_number(field: str) -> str:
    number = f"TRY_CAST(regexp_extract({field}, '{DECIMAL_PATTERN}', 1) AS DOUBLE)"
    return f"CASE WHEN isfinite({number}) THEN {number} END"


def _sql_parse(extra: str = "") -> str:
    columns = []
    for i, (name, kind) in enumerate(TRIP_COLUMNS, start=1):
        field = f"f[{i}]"
        columns.append(f"{_sql_number(field) if kind == 'double' else field} AS {name}")
    body = ",\n       ".join(columns)
    carried = f", {extra}" if extra else ""
    return (f"SELECT file_name, line_no,\n       {body}{carried}\n"
            f"FROM (SELECT file_name, line_no{carried}, string_split(value, ',') AS f "
            "FROM trip_lines) s\nWHERE len(f) = 17")


# Reference SQL (DuckDB): typed trip records from trip_lines.
PARSE_TRIPS_SQL = _sql_parse()

# Reference SQL (DuckDB): typed trip records carrying their load time.
PARSE_TRIPS_WITH_INGEST_SQL = _sql_parse("ingest_ts")

# DuckDB form of ``pickup_date``.
PICKUP_DATE_SQL = (
    "CASE WHEN regexp_full_match(pickup_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')"
    " AND try_strptime(pickup_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL"
    " THEN CAST(substring(pickup_datetime, 1, 10) AS DATE) END")

# Reference SQL (DuckDB): lines that do not have 17 fields.
TRIP_LINE_REJECTS_SQL = """
SELECT DISTINCT file_name, line_no, CAST(len(string_split(value, ',')) AS INTEGER) AS n_fields, value
FROM trip_lines
WHERE len(string_split(value, ',')) <> 17
"""
