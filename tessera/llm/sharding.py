"""Shards of near equal size by fixed virtual slots.

Every record is hashed into one of a few thousand slots, which never change.  A stored map says
which shard holds a slot.  When sizes drift or the number of shards changes, a new version of the
map is written that moves as few slots as it takes to even out the bytes; records are looked up
through the version they were written with.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.order import numbered
from tessera.session import materialize

SLOTS = 4096
MAP_SCHEMA = "version int, virtual_slot int, shard int"


def virtual_slot(doc_id: Column, text: Column) -> Column:
    """Slot of a record; rows that share an id, or have none, are still spread by their text."""
    return F.pmod(F.xxhash64(doc_id, text), F.lit(SLOTS)).cast("int")


def rebalanced(shard_of: list[int], sizes: list[int], shards: int) -> list[int]:
    """Move slots between shards until their sizes are near equal.

    Slots of shards that no longer exist move first.  A shard above the average then gives up its
    largest slots that do not bring it below, and one more small one; what was given up goes to
    the emptiest shard, large slots first.
    """
    held: list[list[int]] = [[] for _ in range(shards)]
    moving = []
    for slot in sorted(range(len(sizes)), key=lambda s: (-sizes[s], s)):
        (held[shard_of[slot]] if shard_of[slot] < shards else moving).append(slot)
    loads = [sum(sizes[s] for s in slots) for slots in held]
    average = sum(sizes) / shards
    for shard, slots in enumerate(held):
        for slot in slots:
            if 0 < sizes[slot] <= loads[shard] - average:
                moving.append(slot)
                loads[shard] -= sizes[slot]
        left = [s for s in reversed(slots) if sizes[s] > 0 and s not in set(moving)] if loads[shard] > average else []
        if len(left) > 1:
            moving.append(left[0])
            loads[shard] -= sizes[left[0]]
    after, emptiest = list(shard_of), [(load, shard) for shard, load in enumerate(loads)]
    heapq.heapify(emptiest)
    for slot in sorted(moving, key=lambda s: (-sizes[s], s)):
        load, shard = heapq.heappop(emptiest)
        after[slot] = shard
        heapq.heappush(emptiest, (load + sizes[slot], shard))
    return after


def read_map(spark: SparkSession, path: str, version: int | None = None) -> tuple[int, list[int]]:
    """A version of the stored map, the latest by default: its number and each slot's shard."""
    stored = spark.read.schema(MAP_SCHEMA).parquet(path)
    if version is None:
        version = stored.agg(F.max("version")).first()[0]
    rows = stored.where(F.col("version") == version).orderBy("virtual_slot").collect()  # SLOTS rows
    return version, [row["shard"] for row in rows]


def write_map(spark: SparkSession, path: str, version: int, shard_of: list[int]) -> None:
    """Add a version to the stored map; earlier ones stay readable."""
    rows = [(version, slot, shard) for slot, shard in enumerate(shard_of)]
    spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def measured(docs: DataFrame) -> DataFrame:
    """doc_id, size (UTF-8 bytes of the text and one more), text_crc32 and virtual_slot of every row."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return materialize(docs.select(
        "doc_id", (F.octet_length(text) + F.lit(1).cast("long")).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        virtual_slot(F.col("doc_id"), F.col("text")).alias("virtual_slot")), "shard-sizes")


def slot_sizes(rows: DataFrame) -> list[tuple[int, int]]:
    """Bytes and records of each slot from rows (virtual_slot, size)."""
    found = {r["virtual_slot"]: (r["size"], r["n"]) for r in rows.groupBy("virtual_slot").agg(
        F.sum("size").alias("size"), F.count("*").alias("n")).collect()}  # SLOTS rows at most
    return [found.get(slot, (0, 0)) for slot in range(SLOTS)]


def rebalance(spark: SparkSession, path: str, rows: DataFrame, shards: int) -> list[int]:
    """Fit the stored map to the sizes of ``rows`` and write it as the next version.

    Without a stored version yet, slots are first dealt to the shards in turn (version 0).
    """
    from tessera.plans.storage import read_parquet_if_exists

    if read_parquet_if_exists(spark, path) is None:
        write_map(spark, path, 0, [slot % shards for slot in range(SLOTS)])
    version, shard_of = read_map(spark, path)
    after = rebalanced(shard_of, [size for size, _ in slot_sizes(rows)], shards)
    write_map(spark, path, version + 1, after)
    return after


def assign(rows: DataFrame, shard_of: list[int]) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's place in its shard from 0 without gaps.

    ``rows`` come from ``measured``.  Rows are numbered in the order of their virtual slots, so the
    places in a shard follow from the counts of the slots before.  Null and empty texts have size
    1, repeated rows a place each.
    """
    first, within, places = 0, [0] * (max(shard_of) + 1), []
    for slot, (_, n) in enumerate(slot_sizes(rows)):
        places.append((slot, shard_of[slot], within[shard_of[slot]] - first))
        first += n
        within[shard_of[slot]] += n
    shifts = rows.sparkSession.createDataFrame(places, "virtual_slot int, shard int, shift long")  # SLOTS rows
    return numbered(rows, ["virtual_slot", "doc_id"], "position").join(F.broadcast(shifts), "virtual_slot").withColumn(
        "slot", F.col("position") + F.col("shift")).drop("part", "position", "shift")


def write_shards(docs: DataFrame, shard_of: list[int], path: str) -> None:
    """Write whole documents into one folder per shard, ``<path>/shard=<n>``."""
    shifts = docs.sparkSession.createDataFrame(list(enumerate(shard_of)), "_slot int, shard int")
    docs.drop("shard").withColumn("_slot", virtual_slot(F.col("doc_id"), F.col("text"))).join(
        F.broadcast(shifts), "_slot").repartition("_slot").drop("_slot").write.partitionBy("shard").parquet(path)
