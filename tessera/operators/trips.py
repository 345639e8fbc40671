"""Trip cleaning and the driver, medallion and pickup-hour rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import hour_key
from tessera.operators.ranking import top_n, top_n_per_group
from tessera.sources.trips import PARSE_TRIPS_SQL

RATE_DECIMALS = 6


def _nonzero(name: str):
    # NULL compares as NULL and drops the row, so one comparison also rejects missing values
    return F.col(name) != 0


def is_clean_trip():
    """Rows the rankings may use: a full 19-character drop-off datetime and non-zero
    duration, distance, surcharge and total (negative values pass)."""
    return ((F.length("dropoff_datetime") == 19) & _nonzero("trip_time_in_secs")
            & _nonzero("trip_distance") & _nonzero("surcharge") & _nonzero("total_amount"))


def clean_trips(trips: DataFrame) -> DataFrame:
    """Parsed trips that pass ``is_clean_trip``; repeated rows stay repeated."""
    return trips.where(is_clean_trip())


def medallion_driver_pairs(clean: DataFrame) -> DataFrame:
    """Distinct (medallion, driver_id) pairs with their number of trips."""
    return clean.groupBy("medallion", "driver_id").agg(F.count(F.lit(1)).alias("n_trips"))


def distinct_drivers_all_medallions(clean: DataFrame) -> DataFrame:
    """Exact distinct drivers and trip count of every medallion.

    Counted from the (medallion, driver) pairs: the first shuffle is keyed by the pair,
    so a medallion holding a large share of all trips is spread over many tasks, and the
    second shuffle carries one pre-aggregated row per pair.
    """
    return (medallion_driver_pairs(clean)
            .groupBy("medallion")
            .agg(F.count(F.lit(1)).alias("n_drivers"), F.sum("n_trips").alias("n_trips")))


def drivers_per_medallion(clean: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` medallions by number of distinct drivers, ties by medallion."""
    counts = distinct_drivers_all_medallions(clean).select("medallion", "n_drivers")
    return top_n(counts, "n_drivers", ["medallion"], n)


def approx_drivers_per_medallion(clean: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct drivers per medallion with HyperLogLog++ sketches.

    Each task keeps one small sketch per medallion; memory no longer grows with the number
    of distinct drivers.  ``relative_sd`` is the sketch's target relative standard error.
    """
    return clean.groupBy("medallion").agg(
        F.approx_count_distinct("driver_id", relative_sd).cast("bigint").alias("n_drivers_est"))


def driver_earnings_all(clean: DataFrame) -> DataFrame:
    """Per driver: trips, total money, minutes driven and money per minute (ratio of sums)."""
    sums = clean.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.sum("total_amount").alias("total"),
        (F.sum("trip_time_in_secs") / 60).alias("minutes"))
    return sums.withColumn("per_minute", F.try_divide("total", "minutes"))


def earnings_per_minute(clean: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` drivers by money per minute; rates equal to 6 decimals tie, then by driver."""
    rates = driver_earnings_all(clean).select("driver_id", "per_minute")
    return top_n(rates, "per_minute", ["driver_id"], n, decimals=RATE_DECIMALS)


def surcharge_by_hour(clean: DataFrame) -> DataFrame:
    """Per pickup-hour key: surcharge sum, distance sum and surcharge per mile."""
    sums = (clean.groupBy(hour_key(F.col("pickup_datetime")).alias("hour"))
            .agg(F.sum("surcharge").alias("surcharge"), F.sum("trip_distance").alias("distance")))
    return sums.withColumn("per_mile", F.try_divide("surcharge", "distance"))


def surcharge_per_mile(clean: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` pickup-hour keys by surcharge per mile (a ratio of sums)."""
    rates = surcharge_by_hour(clean).select("hour", "per_mile")
    return top_n(rates, "per_mile", ["hour"], n, decimals=RATE_DECIMALS)


RANKING_COLUMNS = ["ranking", "rank", "key", "value"]


def ranking_contributions(clean: DataFrame) -> DataFrame:
    """Each clean trip as three rows ``(g, k1, k2, num, den)``, one per ranking grouping:
    the (medallion, driver) pair, the driver (total, seconds) and the pickup hour
    (surcharge, distance).  Summing these by ``(g, k1, k2)`` feeds all three rankings."""
    return clean.select(
        F.explode(F.array(
            F.struct(F.lit("pair").alias("g"), F.col("medallion").alias("k1"),
                     F.col("driver_id").alias("k2"), F.lit(0.0).alias("num"),
                     F.lit(0.0).alias("den")),
            F.struct(F.lit("driver").alias("g"), F.col("driver_id").alias("k1"),
                     F.lit("").alias("k2"), F.col("total_amount").alias("num"),
                     F.col("trip_time_in_secs").alias("den")),
            F.struct(F.lit("hour").alias("g"), hour_key(F.col("pickup_datetime")).alias("k1"),
                     F.lit("").alias("k2"), F.col("surcharge").alias("num"),
                     F.col("trip_distance").alias("den")),
        )).alias("r")).select("r.*")


def sum_contributions(contributions: DataFrame) -> DataFrame:
    """Sums of ``num`` and ``den`` per ``(g, k1, k2)``."""
    return contributions.groupBy("g", "k1", "k2").agg(F.sum("num").alias("num"),
                                                      F.sum("den").alias("den"))


def rankings_from_sums(sums: DataFrame, n: int = 10) -> DataFrame:
    """The three top-``n`` rankings ``(ranking, rank, key, value)`` from summed contributions."""
    by_key = sums.groupBy("g", F.col("k1").alias("key")).agg(
        F.count(F.lit(1)).cast("double").alias("pairs"), F.sum("num").alias("num"),
        F.sum("den").alias("den"))
    g, num, den = F.col("g"), F.col("num"), F.col("den")
    # seconds are summed first and converted to minutes afterwards, as in the single ranking
    value = (F.when(g == "pair", F.col("pairs")).when(g == "driver", F.try_divide(num, den / 60))
             .otherwise(F.try_divide(num, den)))
    name = (F.when(g == "pair", "drivers_per_medallion").when(g == "driver", "earnings_per_minute")
            .otherwise("surcharge_per_mile"))
    rated = by_key.select(name.alias("ranking"), "key", value.alias("value"))
    return top_n_per_group(rated, ["ranking"], "value", ["key"], n,
                           decimals=RATE_DECIMALS).select(*RANKING_COLUMNS)


def trip_rankings(clean: DataFrame, n: int = 10) -> DataFrame:
    """The three rankings as one table ``(ranking, rank, key, value)``.

    All three come from a single scan: each clean trip is expanded into one row per
    grouping and aggregated by one shuffle with partial aggregation, instead of parsing the
    raw lines three times.
    """
    return rankings_from_sums(sum_contributions(ranking_contributions(clean)), n)


# Reference SQL (DuckDB): trips kept by the cleaning rules.
CLEAN_TRIPS_SQL = f"""
SELECT * FROM ({PARSE_TRIPS_SQL}) p
WHERE length(dropoff_datetime) = 19
  AND trip_time_in_secs <> 0 AND trip_distance <> 0 AND surcharge <> 0 AND total_amount <> 0
"""

# Reference SQL (DuckDB): distinct (medallion, driver) pairs with trip counts.
MEDALLION_DRIVER_PAIRS_SQL = f"""
SELECT medallion, driver_id, count(*) AS n_trips
FROM ({CLEAN_TRIPS_SQL}) c GROUP BY medallion, driver_id
"""

# Reference SQL (DuckDB): distinct drivers and trips of every medallion.
DISTINCT_DRIVERS_ALL_MEDALLIONS_SQL = f"""
SELECT medallion, count(DISTINCT driver_id) AS n_drivers, count(*) AS n_trips
FROM ({CLEAN_TRIPS_SQL}) c GROUP BY medallion
"""

# Reference SQL (DuckDB): top 10 medallions by distinct drivers.
DRIVERS_PER_MEDALLION_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_drivers DESC, medallion) AS INTEGER) AS rank,
       medallion, n_drivers
FROM (SELECT medallion, count(DISTINCT driver_id) AS n_drivers
      FROM ({CLEAN_TRIPS_SQL}) c GROUP BY medallion) t
ORDER BY rank LIMIT 10
"""

_DRIVER_SUMS_SQL = f"""
SELECT driver_id, count(*) AS n_trips, sum(total_amount) AS total,
       sum(trip_time_in_secs) / 60 AS minutes,
       CASE WHEN sum(trip_time_in_secs) / 60 <> 0
            THEN sum(total_amount) / (sum(trip_time_in_secs) / 60) END AS per_minute
FROM ({CLEAN_TRIPS_SQL}) c GROUP BY driver_id
"""

# Reference SQL (DuckDB): earnings per minute of every driver.
DRIVER_EARNINGS_ALL_SQL = _DRIVER_SUMS_SQL

# Reference SQL (DuckDB): top 10 drivers by earnings per minute.
EARNINGS_PER_MINUTE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY round(per_minute, 6) DESC NULLS LAST, driver_id)
            AS INTEGER) AS rank, driver_id, per_minute
FROM ({_DRIVER_SUMS_SQL}) d
ORDER BY rank LIMIT 10
"""

_HOUR_SQL = "right(substring(pickup_datetime, 1, greatest(length(pickup_datetime) - 6, 0)), 2)"

# Reference SQL (DuckDB): top 10 pickup hours by surcharge per mile.
SURCHARGE_PER_MILE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY round(per_mile, 6) DESC NULLS LAST, hour) AS INTEGER)
       AS rank, hour, per_mile
FROM (SELECT {_HOUR_SQL} AS hour,
             CASE WHEN sum(trip_distance) <> 0 THEN sum(surcharge) / sum(trip_distance) END
             AS per_mile
      FROM ({CLEAN_TRIPS_SQL}) c GROUP BY 1) h
ORDER BY rank LIMIT 10
"""

# Reference SQL (DuckDB): the three rankings as one table.
TRIP_RANKINGS_REPORT_SQL = f"""
SELECT 'drivers_per_medallion' AS ranking, rank, medallion AS key, CAST(n_drivers AS DOUBLE) AS value
FROM ({DRIVERS_PER_MEDALLION_SQL}) a
UNION ALL
SELECT 'earnings_per_minute', rank, driver_id, per_minute FROM ({EARNINGS_PER_MINUTE_SQL}) b
UNION ALL
SELECT 'surcharge_per_mile', rank, hour, per_mile FROM ({SURCHARGE_PER_MILE_SQL}) c
"""
