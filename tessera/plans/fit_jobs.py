"""Line-fitting jobs that save the model as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.regression import (
    FIT_LINE_SQL,
    fit_line,
    fit_line_on_samples,
    gradient_descent,
)

MODEL_SCHEMA = "line_no int, value double"


def save_model(spark: SparkSession, slope, intercept, out_dir: str) -> DataFrame:
    """Write the line as two bare numbers, slope first, to a new folder (fails if it exists).

    Returns ``(line_no, value)`` rows: 1 holds the slope, 2 the intercept.
    """
    model = spark.createDataFrame([(1, slope), (2, intercept)], MODEL_SCHEMA)
    (model.repartition(1).sortWithinPartitions("line_no")
     .select(F.coalesce(F.col("value").cast("string"), F.lit("null")).alias("value"))
     .write.mode("errorifexists").text(out_dir))
    return model


def fit_line_saved(points: DataFrame, out_dir: str) -> DataFrame:
    """Closed-form line over all points, saved as slope and intercept lines."""
    row = fit_line(points).first()
    return save_model(points.sparkSession, row["slope"], row["intercept"], out_dir)


def fare_line_fit_job(points: DataFrame, out_dir: str, seed: int = 42,
                      max_iterations: int = 10000) -> DataFrame:
    """Closed-form fits on five samples of 1,000 points, then a mini-batch descent (pool of
    100,000, batches of 1,000, rate 0.001, start (2, 2)); the descent's line is saved.

    Returns the saved model rows, followed by one row per sample fit's slope and intercept
    (``line_no`` 10 * rep + 1 and + 2) for comparison.
    """
    spark = points.sparkSession
    samples = fit_line_on_samples(points, 5, 1000, seed).collect()
    result = gradient_descent(points, max_iterations=max_iterations, seed=seed)
    model = save_model(spark, result.slope, result.intercept, out_dir)
    rows = []
    for r in sorted(samples, key=lambda r: r["rep"]):
        rows += [(10 * r["rep"] + 1, r["slope"]), (10 * r["rep"] + 2, r["intercept"])]
    return model.unionByName(spark.createDataFrame(rows, MODEL_SCHEMA))


# Reference SQL (DuckDB): the saved lines of the closed-form fit, slope first.
FIT_LINE_SAVED_SQL = f"""
SELECT CAST(1 AS INTEGER) AS line_no, slope AS value FROM ({FIT_LINE_SQL}) f
UNION ALL
SELECT CAST(2 AS INTEGER) AS line_no, intercept AS value FROM ({FIT_LINE_SQL}) f
"""
