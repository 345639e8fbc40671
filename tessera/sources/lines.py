"""Text files as a table of numbered lines."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import materialize


def with_places(text: DataFrame) -> DataFrame:
    """The lines of a text source (``spark.read.text`` or its stream) with the file and the part
    of the file that each came from: ``path``, ``block`` and ``value``."""
    return text.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"), "value")


def number_lines(lines: DataFrame, file_name: Column | None = None) -> DataFrame:
    """``file_name, line_no, ingest_ts, value`` from the rows of ``with_places``.

    Spark cuts large files into blocks that different tasks read, so a task cannot know how many
    lines come before its own.  The lines are stored once with a running number of their task;
    then each block's lines are counted, the counts of a file's earlier blocks added up, and every
    line placed by both.  ``file_name`` may be built from ``path`` and any other column of ``lines``.
    """
    name = F.col("path") if file_name is None else file_name
    # the clock is read once per query, so all lines of a load have the same time
    loaded = F.current_timestamp().cast("timestamp_ntz")
    stored = materialize(lines.select("path", "block", name.alias("file_name"), loaded.alias("ingest_ts"), "value",
                                      F.monotonically_increasing_id().alias("_at")), "text-lines")
    blocks = stored.groupBy("path", "block").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("path").orderBy("block")) - F.col("_n")
    return stored.join(blocks.withColumn("_before", before), ["path", "block"]).select(
        "file_name", (F.col("_at") - F.col("_first") + F.col("_before") + 1).alias("line_no"), "ingest_ts", "value")


def load_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every physical line of the text files below ``folder``, blank ones included.

    Returns the table that the trip, document and word jobs start from: ``file_name`` (the path
    below the folder), ``line_no`` from 1, ``ingest_ts`` and ``value``.  A line ends at a line feed,
    a carriage return or both, which are not part of it.  A byte order mark at the start of a file
    is dropped; all else stays as it is.
    """
    below = re.sub("^[A-Za-z][A-Za-z0-9+.-]*:/*", "/", folder).rstrip("/") + "/"
    # paths come percent-encoded; a plus sign is one
    path = F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B")))
    name = F.substring(path, F.instr(path, below) + len(below), F.length(path))
    return number_lines(with_places(spark.read.option("recursiveFileLookup", "true").text(folder)), name)
