"""What happens between trips: shifts, trips that overlap, and the next fare after a drop-off.

All operators take current trips (one row per trip).  One driver or taxi may hold a large share of
them, so every driver's and taxi's trips are first worked on day by day; what a day passes on to
others is one row or a few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import exact_datetime
from tessera.operators.ranking import top_n_per_group

LONGEST_BREAK = 6 * 3600
DAY = 24 * 3600


def timed(trips: DataFrame) -> DataFrame:
    """Trips whose datetimes are valid and in order, with ``start`` and ``end``."""
    times = trips.withColumns({"start": exact_datetime(F.col("pickup_datetime")), "end": exact_datetime(F.col("dropoff_datetime"))})
    return times.where(F.col("end") >= F.col("start"))


def seconds(time: Column) -> Column:
    """Seconds of a time without zone since 1970."""
    return F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), time)


def joined_stretches(stretches: DataFrame, key: list[str], longest_break: int) -> DataFrame:
    """Join stretches (start, end, n_trips, total) of a key that are at most ``longest_break``
    seconds apart, measured from the latest end so far."""
    by_start = Window.partitionBy(*key).orderBy("start")
    latest = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opens = latest.isNull() | (F.timestamp_diff("SECOND", latest, F.col("start")) > longest_break)
    numbered = stretches.withColumn("_opens", opens.cast("int")).withColumn("_no", F.sum("_opens").over(by_start))
    return numbered.groupBy(*key, "_no").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("n_trips").alias("n_trips"), F.sum("total").alias("total")).drop("_no")


def driver_shifts(trips: DataFrame, longest_break: int = LONGEST_BREAK) -> DataFrame:
    """Each driver's shifts and the money earned per hour on duty.

    A trip opens a shift when its pickup is more than ``longest_break`` seconds after every
    drop-off of the driver's earlier trips.  Trips may overlap.
    """
    rows = timed(trips).select("driver_id", "start", "end", F.lit(1).cast("long").alias("n_trips"), F.col("total_amount").alias("total"),
                               F.to_date("start").alias("day"))
    by_day = joined_stretches(rows, ["driver_id", "day"], longest_break).drop("day")
    shifts = joined_stretches(by_day, ["driver_id"], longest_break)
    hours = F.timestamp_diff("SECOND", F.col("start"), F.col("end")) / 3600
    return shifts.select("driver_id", F.col("start").alias("shift_start"), F.col("end").alias("shift_end"), "n_trips", "total",
                         F.try_divide("total", hours).alias("per_hour"))


def trip_conflicts(trips: DataFrame) -> DataFrame:
    """Trips during which the same taxi or driver was on another trip, with the number of those.

    ``trips`` needs a column ``trip_no`` that tells its rows apart.  The trips that overlap one are
    those that began before its end, less those that ended by its start and the trip itself, so
    counting starts and ends in the order of time is enough and no pairs are formed.
    """
    valid = timed(trips).where(F.col("end") > F.col("start"))
    begin, end = seconds(F.col("start")), seconds(F.col("end"))
    # of a start and an end in the same second, the end comes first
    points = valid.select("trip_no", F.explode(F.array(
        F.struct(F.lit("taxi").alias("by"), F.col("medallion").alias("key")),
        F.struct(F.lit("driver").alias("by"), F.col("driver_id").alias("key")))).alias("k"), begin.alias("begin"), end.alias("end")).select(
        "trip_no", "k.*", F.explode(F.array(
            F.struct((F.col("begin") * 2 + 1).alias("at"), F.lit(1).alias("starts"), F.lit(0).alias("ends")),
            F.struct((F.col("end") * 2).alias("at"), F.lit(0).alias("starts"), F.lit(1).alias("ends")))).alias("p")).select(
        "trip_no", "by", "key", "p.*", F.floor(F.col("p.at") / (2 * DAY)).alias("day"))
    own_day = Window.partitionBy("by", "key", "day").orderBy("at")
    counted = points.withColumns({"started": F.sum("starts").over(own_day), "ended": F.sum("ends").over(own_day)})
    days = points.groupBy("by", "key", "day").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
    before = Window.partitionBy("by", "key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("by", "key", "day", F.coalesce(F.sum("starts").over(before), F.lit(0)).alias("started_before"),
                       F.coalesce(F.sum("ends").over(before), F.lit(0)).alias("ended_before"))
    part = F.when(F.col("ends") == 1, F.col("started") + F.col("started_before")).otherwise(-F.col("ended") - F.col("ended_before"))
    others = lambda by: (F.sum(F.when(F.col("by") == by, part)) - 1).alias(f"n_same_{by}")
    found = counted.join(days, ["by", "key", "day"]).groupBy("trip_no").agg(others("taxi"), others("driver"))
    return trips.join(found.where("n_same_taxi > 0 or n_same_driver > 0"), "trip_no").drop("trip_no")


def area(longitude: str, latitude: str) -> Column:
    """Hundredths of a degree, rounded down, as (lon, lat); NULL for missing or impossible places."""
    lon, lat = F.col(longitude), F.col(latitude)
    # a double times 100 can fall just below a whole number, its decimal form cannot
    hundredths = lambda degrees: F.floor(degrees.cast("decimal(30,17)") * 100).cast("int")
    possible = (lon != 0) & (lat != 0) & (F.abs(lon) <= 180) & (F.abs(lat) <= 90)
    return F.when(possible, F.struct(hundredths(lon).alias("lon"), hundredths(lat).alias("lat")))


def next_fare_by_area(trips: DataFrame, longest_break: int = LONGEST_BREAK) -> DataFrame:
    """Per drop-off area: how long drivers wait for their next trip and what they then earn per hour.

    The next trip is the driver's first pickup after the drop-off, in any taxi; it counts within
    ``longest_break`` seconds, which may be a day at most.
    """
    rows = timed(trips).select("driver_id", "medallion", "total_amount", seconds(F.col("start")).alias("begin"), seconds(F.col("end")).alias("end"),
                               area("dropoff_longitude", "dropoff_latitude").alias("area"))
    ride = F.struct(F.col("begin"), F.col("medallion"), F.col("end"), F.col("total_amount").alias("total"))
    nothing = F.lit(None).cast("struct<begin:bigint,medallion:string,end:bigint,total:double>")
    # a drop-off stands after all pickups of its second
    points = rows.select("driver_id", F.explode(F.array(
        F.struct((F.col("begin") * 2).alias("at"), ride.alias("ride"), F.lit(None).cast("struct<lon:int,lat:int>").alias("area")),
        F.struct((F.col("end") * 2 + 1).alias("at"), nothing.alias("ride"), F.col("area")))).alias("p")).select("driver_id", "p.*").where(
        "ride is not null or area is not null").withColumn("day", F.floor(F.col("at") / (2 * DAY)))
    backwards = Window.partitionBy("driver_id", "day").orderBy(F.desc("at"), F.desc("ride.medallion"))
    following = F.last("ride", ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, 0))
    first = points.groupBy("driver_id", (F.col("day") - 1).alias("day")).agg(F.min("ride").alias("tomorrow"))
    dropoffs = points.withColumn("next", following).where("area is not null").join(first, ["driver_id", "day"], "left").select(
        "area", F.floor(F.col("at") / 2).alias("end"), F.coalesce("next", "tomorrow").alias("next"))
    wait = F.col("next.begin") - F.col("end")
    counts = wait <= longest_break
    return dropoffs.groupBy("area").agg(
        F.count(F.lit(1)).alias("n_dropoffs"), F.count(F.when(counts, 1)).alias("n_next"),
        F.median(F.when(counts, wait / 60)).alias("median_wait"),
        F.try_divide(F.sum(F.when(counts, F.col("next.total"))), F.sum(F.when(counts, F.col("next.end") - F.col("end"))) / 3600).alias("per_hour")).select(
        F.col("area.lon").alias("area_lon"), F.col("area.lat").alias("area_lat"), "n_dropoffs", "n_next", "median_wait", "per_hour")


def busiest_routes(trips: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` routes between areas with most trips for each hour of the day, with their median
    travel time.

    Routes are counted and ranked first, so medians are only taken for the few that are kept.
    """
    start = exact_datetime(F.col("pickup_datetime"))
    rows = trips.select(F.when(start.isNotNull(), F.substring("pickup_datetime", 12, 2)).alias("hour"), "trip_time_in_secs",
                        area("pickup_longitude", "pickup_latitude").alias("a"), area("dropoff_longitude", "dropoff_latitude").alias("b")).where(
        "hour is not null and a is not null and b is not null").select(
        "hour", F.col("a.lon").alias("from_lon"), F.col("a.lat").alias("from_lat"), F.col("b.lon").alias("to_lon"), F.col("b.lat").alias("to_lat"),
        (F.col("trip_time_in_secs") / 60).alias("minutes"))
    route = ["from_lon", "from_lat", "to_lon", "to_lat"]
    counts = rows.groupBy("hour", *route).agg(F.count(F.lit(1)).alias("n_trips"))
    best = top_n_per_group(counts, ["hour"], "n_trips", route, n)
    # at most n rows for each of 24 hours
    times = rows.join(F.broadcast(best.select("hour", *route)), ["hour", *route], "left_semi").groupBy("hour", *route).agg(
        F.median("minutes").alias("median_minutes"))
    return best.join(times, ["hour", *route]).select("hour", "rank", *route, "n_trips", "median_minutes")
