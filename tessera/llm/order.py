"""Numbering rows in a global order without bringing them together in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import materialize


def numbered(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Add ``name``, each row's place from 0 in the order of ``keys`` over all rows, nulls first.

    Also adds ``part``, the stretch of the order that the row was stored in.  Rows are sorted in
    ranges and the sizes of the earlier ranges are added up.  Rows equal in all keys follow in
    any order and may lie in different ranges, so that one frequent key does not fill a task.
    """
    ordered = rows.withColumn("_row", F.monotonically_increasing_id()).repartitionByRange(*keys, "_row").sortWithinPartitions(
        *keys, "_row").drop("_row").withColumn("_at", F.monotonically_increasing_id())
    stored = materialize(ordered, "ordered-rows").withColumn("part", F.shiftright("_at", 33).cast("int"))
    parts = stored.groupBy("part").agg(F.count("*").alias("_n"))
    # one row for each task that wrote
    before = parts.select("part", (F.sum("_n").over(Window.orderBy("part")) - F.col("_n")).alias("_before"))
    return stored.join(F.broadcast(before), "part").withColumn(
        name, F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)) + F.col("_before")).drop("_at", "_before")
