"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize


def components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from every linked id, from links (a, b); rows (id, component).

    Every round hangs the neighbours of an id on the smallest one among them, first those above
    it, then those below.  The number of links never grows, and the rounds needed grow with the logarithm
    of the longest path.  Each round is a stored table, so lost executors cost one round at most.
    """
    links = materialize(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        sums = links.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("x")).first()
        if (sums["n"], sums["x"]) == state or not sums["n"]:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionAll(
                links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        state = sums["n"], sums["x"]
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        upper = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = upper.groupBy("a").agg(F.min("b").alias("low"))
        lower = upper.join(lowest, "a")
        links = materialize(lower.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")).unionAll(
            lowest.select("a", F.col("low").alias("b"))).distinct(), "links")
