"""Top-k selection with deterministic tie-breaking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(metric: str, keys: list[str], decimals: int | None) -> list[Column]:
    value = F.col(metric)
    if decimals is not None:
        value = F.round(value, decimals)
    return [F.desc_nulls_last(value)] + [F.asc(k) for k in keys]


def top_n(df: DataFrame, metric: str, keys: list[str], n: int = 10,
          decimals: int | None = None) -> DataFrame:
    """The ``n`` rows with the largest ``metric``, with a 1-based ``rank`` column first.

    Ties (after rounding to ``decimals`` when given) are ordered by ``keys`` ascending in
    code-point order, and NULL metrics rank last.  Planned as a per-task top-k followed by a
    merge of at most ``n`` rows per task, so no global sort happens.
    """
    order = _order(metric, keys, decimals)
    top = df.orderBy(*order).limit(n)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank")
    return top.select(rank, *df.columns)


def top_n_per_group(df: DataFrame, group: list[str], metric: str, keys: list[str],
                    n: int | str = 10, decimals: int | None = None,
                    max_n: int | None = None) -> DataFrame:
    """The best ``n`` rows per ``group`` by ``metric`` descending, ties by ``keys``.

    ``n`` is a literal or the name of a per-row limit column; ``max_n`` is a literal upper
    bound of that column, which lets Spark cut every group to ``max_n`` rows inside each task
    before the shuffle, so a group with millions of candidates never meets in one task.
    """
    order = _order(metric, keys, decimals)
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order)).cast("int")
    ranked = df.withColumn("rank", rank)
    bound = n if isinstance(n, int) else max_n
    if bound is not None:
        ranked = ranked.where(F.col("rank") <= bound)
    if isinstance(n, str):
        ranked = ranked.where(F.col("rank") <= F.col(n))
    return ranked
