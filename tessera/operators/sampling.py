"""Seeded, exact-size sampling without replacement that does not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.folds import collect_fold


def smallest_keys(columns: list[str], copies: Column, n: int, seed: int, rep: int) -> Column:
    """The smallest draw keys, ``n`` at most, of all copies of a row, ascending.

    Every occurrence has an exponential key of its own.  The smallest of c such keys is one
    exponential divided by c, the step to the next one another divided by c - 1, and so on, so
    the copies that cannot win need no keys and a row costs ``n`` steps at most.
    """
    def step(last: Column, k: Column) -> tuple[Column, Column]:
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(rep), *[F.col(c) for c in columns], k), 11)
        key = last - F.log((bits + 0.5) / float(1 << 53)) / (copies - k)
        return key, key

    places = F.sequence(F.lit(0).cast("long"), F.least(copies, F.lit(n)) - 1)
    return collect_fold(places, F.lit(0.0), "double", "double", step)


def drawn(counted: DataFrame, columns: list[str], n: int, seed: int, rep: int) -> DataFrame:
    """``min(n, rows)`` occurrences with their ``_key``, from distinct rows and their ``_copies``."""
    keyed = counted.select(*columns, F.explode(smallest_keys(columns, F.col("_copies"), max(n, 1), seed, rep)).alias("_key"))
    return keyed.orderBy("_key", *columns).limit(n)


def sample_rows(df: DataFrame, n: int, seed: int, rep: int = 0, index: bool = False) -> DataFrame:
    """Exactly ``min(n, rows)`` occurrences of ``df``, uniformly without replacement.

    Identical rows are counted first, then the ``n`` smallest seeded keys win: a per-task
    top-``n`` and a merge of at most ``n`` rows per task.  ``index=True`` adds ``_idx`` =
    0..n-1 in key order (a numbering over the bounded sample only).
    """
    columns = df.columns
    chosen = drawn(df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies")), columns, n, seed, rep)
    if index:
        return chosen.select(*columns, (F.row_number().over(Window.orderBy("_key", *columns)) - 1).alias("_idx"))
    return chosen.select(*columns)


def sample_repeats(df: DataFrame, n: int, seed: int, repeats: int) -> DataFrame:
    """``repeats`` independent samples of ``n`` occurrences each, tagged ``rep`` = 1..repeats.

    The counts of identical rows are shared by all draws (Spark reuses their shuffle), and each
    draw is its own bounded top-``n``.
    """
    columns = df.columns
    counted, out = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies")), None
    for rep in range(1, repeats + 1):
        draw = drawn(counted, columns, n, seed, rep).select(F.lit(rep).alias("rep"), *columns)
        out = draw if out is None else out.unionByName(draw)
    return out
