"""Fitting a line of fare against distance: closed form, per group, on samples, by descent."""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import hour_key
from tessera.operators.sampling import sample_repeats, sample_rows
from tessera.session import materialize
from tessera.sources.trips import PARSE_TRIPS_SQL

DISTANCE_RANGE = (0.0, 100.0)
FARE_RANGE = (5.0, 100.0)


def is_regression_point(distance=DISTANCE_RANGE, fare=FARE_RANGE):
    """Distance and fare both present and strictly inside their ranges."""
    x, y = F.col("trip_distance"), F.col("fare_amount")
    # comparisons with NULL are NULL, so missing values fail the range tests
    return (x > distance[0]) & (x < distance[1]) & (y > fare[0]) & (y < fare[1])


def regression_points(trips: DataFrame, distance=DISTANCE_RANGE, fare=FARE_RANGE) -> DataFrame:
    """``(file_name, line_no, x, y)`` = distance and fare of parsed trips inside both ranges."""
    return trips.where(is_regression_point(distance, fare)).select(
        "file_name", "line_no", F.col("trip_distance").alias("x"), F.col("fare_amount").alias("y"))


def fare_band_points(trips: DataFrame, bands: DataFrame) -> DataFrame:
    """Points of every fare band: non-zero distance (no upper bound), fare strictly inside
    the band.  A trip in several overlapping bands appears once per band; a band may be
    unbounded above or below.
    """
    x, y = F.col("trip_distance"), F.col("fare_amount")
    points = trips.where((x != 0) & (y != 0)).select(
        "file_name", "line_no", x.alias("x"), y.alias("y"))
    inside = (F.col("low_fare") < F.col("y")) & (F.col("y") < F.col("high_fare"))
    return points.join(bands.select("band_id", "low_fare", "high_fare"), inside).select(
        F.col("band_id").cast("int"), "file_name", "line_no", "x", "y")


def fit_line(points: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Least-squares line of ``y`` on ``x``: ``n``, ``slope``, ``intercept`` per group.

    Slope and intercept are the closed form ``(n Sxy - Sx Sy) / D`` and
    ``(Sxx Sy - Sx Sxy) / D`` with ``D = n Sxx - Sx^2``, computed by Spark's one-pass
    covariance aggregates (partial aggregation in every task); NULL when ``D = 0`` or ``n = 0``.
    """
    return points.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"))


def fit_line_by_fare_band(band_points: DataFrame, bands: DataFrame) -> DataFrame:
    """One fit per fare band, bands without points included (``n`` = 0, NULL line)."""
    fits = fit_line(band_points, ("band_id",))
    return (bands.select(F.col("band_id").cast("int"), "band_name").join(fits, "band_id", "left")
            .select("band_id", "band_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                    "slope", "intercept"))


def fit_line_by_pickup_hour(trips: DataFrame) -> DataFrame:
    """One fit per pickup-hour key over the regression points."""
    points = trips.where(is_regression_point()).select(
        hour_key(F.col("pickup_datetime")).alias("hour"),
        F.col("trip_distance").alias("x"), F.col("fare_amount").alias("y"))
    return fit_line(points, ("hour",))


def fit_line_by_payment_type(trips: DataFrame) -> DataFrame:
    """One fit per payment type over the regression points; quoted and plain codes count as one."""
    points = trips.where(is_regression_point()).select(
        F.replace("payment_type", F.lit('"'), F.lit("")).alias("payment_type"),
        F.col("trip_distance").alias("x"), F.col("fare_amount").alias("y"))
    return fit_line(points, ("payment_type",))


def descent_gap(trace: DataFrame, fit: DataFrame) -> DataFrame:
    """Distance of every traced step of a descent from the one-row closed-form ``fit``."""
    slope = F.abs(F.col("slope") - fit.select("slope").scalar())
    intercept = F.abs(F.col("intercept") - fit.select("intercept").scalar())
    return trace.select("iteration", slope.alias("slope_gap"), intercept.alias("intercept_gap"),
                        F.sqrt(slope * slope + intercept * intercept).alias("gap"))


def predict(points: DataFrame, fit: DataFrame) -> DataFrame:
    """Add ``y_hat = slope * x + intercept`` and ``residual = y - y_hat`` from a one-row fit."""
    line = fit.select(F.struct("slope", "intercept").alias("line")).scalar()  # one scan for both
    y_hat = line["slope"] * F.col("x") + line["intercept"]
    return points.withColumn("y_hat", y_hat).withColumn("residual", F.col("y") - F.col("y_hat"))


def fit_quality(points: DataFrame) -> DataFrame:
    """``n``, root mean squared residual and share of variance explained (R squared) of the
    closed-form line, in one scan.

    Both are NULL when all distances are equal, as there is no line then; R squared is also NULL
    when all fares are equal.
    """
    r2 = F.regr_r2("y", "x")
    sums = points.agg(F.count(F.lit(1)).alias("n"), F.regr_syy("y", "x").alias("syy"),
                      F.when(r2 > 1, 1.0).otherwise(r2).alias("r2"))  # rounding can pass 1
    return sums.select("n", F.sqrt(F.try_divide(F.col("syy") * (1 - F.col("r2")), F.col("n"))).alias("rmse"),
                       F.when(F.col("syy") != 0, F.col("r2")).alias("r_squared"))


def gradient(points: DataFrame, slope: float, intercept: float) -> DataFrame:
    """Gradient of the mean squared error at (slope, intercept): ``n, d_slope, d_intercept``."""
    r = F.col("y") - (F.lit(slope) * F.col("x") + F.lit(intercept))
    return points.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("x") * r).alias("sxr"),
                      F.sum(r).alias("sr")).select(
        "n", F.try_divide(F.lit(-2.0) * F.col("sxr"), F.col("n")).alias("d_slope"),
        F.try_divide(F.lit(-2.0) * F.col("sr"), F.col("n")).alias("d_intercept"))


def fit_line_on_samples(points: DataFrame, repeats: int = 5, n: int = 1000, seed: int = 42) -> DataFrame:
    """The closed-form fit on each of ``repeats`` independent samples of ``n`` points."""
    samples = sample_repeats(points.select("x", "y"), n, seed, repeats)
    return fit_line(samples, ("rep",)).withColumn("rep", F.col("rep").cast("int"))


# ----------------------------------------------------------------------------------------
# Gradient descent.  A step needs only five sums over its batch (n, Sx, Sy, Sxy, Sxx):
#   sum(x * r) = Sxy - slope * Sxx - intercept * Sx,   sum(r) = Sy - slope * Sx - intercept * n
# so Spark computes the sums of many steps' batches in one job and the driver folds the
# two-number update over them.

SUMS = ("n", "sx", "sy", "sxy", "sxx")


def _sums(df: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    x, y = F.col("x"), F.col("y")
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.sum(x).alias("sx"), F.sum(y).alias("sy"),
        F.sum(x * y).alias("sxy"), F.sum(x * x).alias("sxx"))


@dataclass
class Descent:
    """Outcome of a descent: steps taken, final line, whether the precision stop fired,
    and the state after every ``every``-th step."""

    iterations: int
    slope: float
    intercept: float
    converged: bool
    trace: list = field(default_factory=list)


class _Stepper:
    def __init__(self, slope, intercept, learning_rate, max_iterations, precision, every):
        self.slope, self.intercept = float(slope), float(intercept)
        self.rate, self.max_iterations, self.precision = learning_rate, max_iterations, precision
        self.every, self.iterations, self.converged = every, 0, False
        self.done = max_iterations <= 0
        self.trace = []

    def step(self, n, sx, sy, sxy, sxx):
        m, b = self.slope, self.intercept
        if not n:
            d_m = d_b = float("nan")
        else:
            d_m = -2.0 * (sxy - m * sxx - b * sx) / n
            d_b = -2.0 * (sy - m * sx - b * n) / n
        self.slope, self.intercept = m - self.rate * d_m, b - self.rate * d_b
        change = abs(self.slope - m)
        self.iterations += 1
        if self.every and self.iterations % self.every == 0:
            self.trace.append((self.iterations, self.slope, self.intercept, change))
        if math.isnan(change):
            self.done = True
        elif change <= self.precision:
            self.done, self.converged = True, True
        elif self.iterations >= self.max_iterations:
            self.done = True

    def result(self):
        return Descent(self.iterations, self.slope, self.intercept, self.converged, self.trace)


def _draws_per_step(pool: int, batch: int) -> int:
    """Uniform draws with replacement after which ``batch`` distinct values are expected with
    a wide margin (a batch that still comes up short is redrawn with more draws)."""
    expected = -pool * math.log1p(-batch / pool)
    return int(math.ceil(expected * 1.1)) + 64


def gradient_descent(points: DataFrame, slope: float = 2.0, intercept: float = 2.0,
                     learning_rate: float = 0.001, max_iterations: int = 10000,
                     precision: float = 1e-6, pool_size: int | None = 100000,
                     batch_size: int | None = 1000, seed: int = 42, every: int = 10,
                     block_steps: int = 2000) -> Descent:
    """Descend the mean squared error of the line from (slope, intercept).

    Every step moves both coefficients against the gradient of its batch at a fixed rate,
    from the same residuals, and the loop stops after the first step whose absolute slope
    change is at most ``precision`` (``converged``), after ``max_iterations`` steps, or on a
    NaN change.  With ``pool_size``/``batch_size`` set, a pool is sampled once and each step
    uses a fresh uniform batch of the pool drawn without replacement (the divisor is the
    actual batch size); with ``None`` every step uses all points, which needs a single scan.

    Mini-batches are drawn on Spark: for a block of steps, each step makes seeded uniform
    draws of pool indices, keeps the first ``batch_size`` distinct ones (a uniform subset),
    joins them to the broadcast pool (at most ``pool_size`` rows) and sums per step.  Only
    one row of five sums per step reaches the driver.
    """
    stepper = _Stepper(slope, intercept, learning_rate, max_iterations, precision, every)
    xy = points.select("x", "y")
    if pool_size is None or batch_size is None:
        row = _sums(xy).first()
        sums = tuple(row[c] for c in SUMS)
        while not stepper.done:
            stepper.step(*sums)
        return stepper.result()

    spark: SparkSession = points.sparkSession
    pool = materialize(sample_rows(xy, pool_size, seed, rep=0, index=True), "descent-pool")
    size = pool.count()
    if size <= batch_size:
        row = _sums(pool).first()
        sums = tuple(row[c] for c in SUMS)
        while not stepper.done:
            stepper.step(*sums)
        return stepper.result()

    draws = _draws_per_step(size, batch_size)
    pool_xy = F.broadcast(pool.select(F.col("_idx").alias("idx"), "x", "y"))
    first = 1
    while not stepper.done:
        last = min(first + block_steps, max_iterations + 1)
        per_step = draws
        while True:
            block = _batch_sums(spark, pool_xy, size, batch_size, per_step, seed, first, last)
            if all(r["n"] == batch_size for r in block):
                break
            per_step *= 2
        for r in block:
            stepper.step(*(r[c] for c in SUMS))
            if stepper.done:
                break
        first = last
    return stepper.result()


def batch_indices(spark: SparkSession, pool: int, batch: int, draws: int, seed: int,
                  first: int, last: int) -> DataFrame:
    """``(step, idx)``: the pool indices of the batches of steps ``first`` to ``last - 1``.

    Step ``t`` makes ``draws`` seeded uniform draws ``j = 0, 1, ...`` from ``[0, pool)`` and
    keeps the first ``batch`` distinct values, which is a uniform subset drawn without
    replacement.  One group per step holds only its ``draws`` candidates.
    """
    ids = spark.range(first * draws, last * draws)
    step = F.floor(F.col("id") / draws).cast("long")
    j = F.pmod(F.col("id"), F.lit(draws))
    picks = ids.select(step.alias("step"), j.alias("j"),
                       F.pmod(F.xxhash64(F.lit(seed), step, j), F.lit(pool)).alias("idx"))
    return (picks.groupBy("step")
            .agg(F.array_sort(F.collect_list(F.struct("j", "idx"))).alias("d"))
            .select("step", F.explode(F.slice(F.array_distinct(
                F.transform("d", lambda s: s["idx"])), 1, batch)).alias("idx")))


def _batch_sums(spark, pool_xy, pool: int, batch: int, draws: int, seed: int,
                first: int, last: int) -> list:
    chosen = batch_indices(spark, pool, batch, draws, seed, first, last)
    sums = _sums(chosen.join(pool_xy, "idx"), ("step",))
    return sorted(sums.collect(), key=lambda r: r["step"])


def descent_frame(spark: SparkSession, result: Descent) -> DataFrame:
    """The final state of a descent as a one-row table."""
    return spark.createDataFrame(
        [(result.iterations, result.slope, result.intercept, result.converged)],
        "iterations int, slope double, intercept double, converged boolean")


def trace_frame(spark: SparkSession, result: Descent) -> DataFrame:
    """The recorded states of a descent, one row per recorded step."""
    return spark.createDataFrame(result.trace,
                                 "iteration int, slope double, intercept double, step double")


_POINTS_SQL = f"""
SELECT file_name, line_no, trip_distance AS x, fare_amount AS y FROM ({PARSE_TRIPS_SQL}) p
WHERE trip_distance IS NOT NULL AND fare_amount IS NOT NULL
  AND trip_distance > 0 AND trip_distance < 100 AND fare_amount > 5 AND fare_amount < 100
"""

# Reference SQL (DuckDB): distance and fare pairs inside the fitting ranges.
REGRESSION_POINTS_SQL = _POINTS_SQL


def _fit_sql(source: str, group: str = "") -> str:
    keys = f"{group}, " if group else ""
    group_by = f"GROUP BY {group}" if group else ""
    return f"""
SELECT {keys}count(*) AS n,
       CASE WHEN count(*) * sum(x * x) - sum(x) * sum(x) <> 0 AND var_pop(x) > 0
            THEN (count(*) * sum(x * y) - sum(x) * sum(y)) / (count(*) * sum(x * x) - sum(x) * sum(x))
       END AS slope,
       CASE WHEN count(*) * sum(x * x) - sum(x) * sum(x) <> 0 AND var_pop(x) > 0
            THEN (sum(x * x) * sum(y) - sum(x) * sum(x * y)) / (count(*) * sum(x * x) - sum(x) * sum(x))
       END AS intercept
FROM ({source}) s {group_by}
"""


# Reference SQL (DuckDB): closed-form line over all regression points.
FIT_LINE_SQL = _fit_sql(_POINTS_SQL)

_BAND_POINTS_SQL = f"""
SELECT CAST(b.band_id AS INTEGER) AS band_id, p.file_name, p.line_no, p.trip_distance AS x,
       p.fare_amount AS y
FROM ({PARSE_TRIPS_SQL}) p JOIN fare_bands b
  ON p.fare_amount > b.low_fare AND p.fare_amount < b.high_fare
WHERE p.trip_distance IS NOT NULL AND p.trip_distance <> 0 AND p.fare_amount IS NOT NULL
  AND p.fare_amount <> 0
"""

# Reference SQL (DuckDB): points of every fare band.
FARE_BAND_POINTS_SQL = _BAND_POINTS_SQL

# Reference SQL (DuckDB): one line per fare band.
FIT_LINE_BY_FARE_BAND_SQL = f"""
SELECT CAST(b.band_id AS INTEGER) AS band_id, b.band_name, coalesce(f.n, 0) AS n, f.slope, f.intercept
FROM fare_bands b LEFT JOIN ({_fit_sql(_BAND_POINTS_SQL, "band_id")}) f USING (band_id)
"""

_HOUR_POINTS_SQL = f"""
SELECT right(substring(pickup_datetime, 1, greatest(length(pickup_datetime) - 6, 0)), 2) AS hour,
       trip_distance AS x, fare_amount AS y
FROM ({PARSE_TRIPS_SQL}) p
WHERE trip_distance IS NOT NULL AND fare_amount IS NOT NULL
  AND trip_distance > 0 AND trip_distance < 100 AND fare_amount > 5 AND fare_amount < 100
"""

# Reference SQL (DuckDB): one line per pickup-hour key.
FIT_LINE_BY_PICKUP_HOUR_SQL = _fit_sql(_HOUR_POINTS_SQL, "hour")

# Reference SQL (DuckDB): fitted fare and residual of every point.
PREDICT_FARES_SQL = f"""
SELECT p.file_name, p.line_no, p.x, p.y, f.slope * p.x + f.intercept AS y_hat,
       p.y - (f.slope * p.x + f.intercept) AS residual
FROM ({_POINTS_SQL}) p CROSS JOIN ({FIT_LINE_SQL}) f
"""

# Reference SQL (DuckDB): error size and variance explained by the fitted line.
FIT_QUALITY_SQL = f"""
SELECT count(*) AS n,
       CASE WHEN max(f.slope) IS NOT NULL THEN sqrt(avg(power(p.y - (f.slope * p.x + f.intercept), 2))) END AS rmse,
       CASE WHEN max(f.slope) IS NOT NULL AND var_pop(p.y) > 0
            THEN 1 - sum(power(p.y - (f.slope * p.x + f.intercept), 2)) / (var_pop(p.y) * count(*)) END AS r_squared
FROM ({_POINTS_SQL}) p CROSS JOIN ({FIT_LINE_SQL}) f
"""

# Reference SQL (DuckDB): gradient of the mean squared error at slope 2, intercept 2.
FARE_GRADIENT_SQL = f"""
SELECT count(*) AS n,
       CASE WHEN count(*) > 0 THEN -2.0 / count(*) * sum(x * (y - (2 * x + 2))) END AS d_slope,
       CASE WHEN count(*) > 0 THEN -2.0 / count(*) * sum(y - (2 * x + 2)) END AS d_intercept
FROM ({_POINTS_SQL}) p
"""

_DESCENT_SQL = f"""
WITH RECURSIVE s AS MATERIALIZED (
  SELECT count(*) AS n, sum(x) AS sx, sum(y) AS sy, sum(x * y) AS sxy, sum(x * x) AS sxx
  FROM ({_POINTS_SQL}) p),
d(iteration, slope, intercept, step) AS (
  SELECT 0, 2.0::DOUBLE, 2.0::DOUBLE, 1.0::DOUBLE
  UNION ALL
  SELECT iteration + 1,
         slope - 0.001 * (-2.0 * (sxy - slope * sxx - intercept * sx) / n),
         intercept - 0.001 * (-2.0 * (sy - slope * sx - intercept * n) / n),
         abs(0.001 * (-2.0 * (sxy - slope * sxx - intercept * sx) / n))
  FROM d, s
  WHERE d.step > 1e-6 AND d.iteration < 10000)
"""

# Reference SQL (DuckDB): full-batch descent from (2, 2) at rate 0.001.
GRADIENT_DESCENT_FULL_BATCH_SQL = _DESCENT_SQL + """
SELECT CAST(iteration AS INTEGER) AS iterations, slope, intercept, step <= 1e-6 AS converged
FROM d ORDER BY iteration DESC LIMIT 1
"""

# Reference SQL (DuckDB): full-batch descent state after every tenth step.
DESCENT_TRACE_SQL = _DESCENT_SQL + """
SELECT CAST(iteration AS INTEGER) AS iteration, slope, intercept, step
FROM d WHERE iteration > 0 AND iteration % 10 = 0
"""
