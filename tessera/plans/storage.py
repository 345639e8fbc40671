"""Small helpers for the tables the jobs write."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_parquet_if_exists(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    reader = spark.read.schema(schema) if schema else spark.read
    try:
        df = reader.parquet(path)
        df.schema  # resolve now so that a missing path is reported here
        return df
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error) or "Path does not exist" in str(error) \
                or "UNABLE_TO_INFER_SCHEMA" in str(error):
            return None
        raise


def new_rows(fresh: DataFrame, existing: DataFrame | None, key: list[str]) -> DataFrame:
    """Rows of ``fresh`` whose ``key`` is not yet in ``existing``."""
    return fresh if existing is None else fresh.join(existing.select(*key), key, "left_anti")


def of_delivered_files(existing: DataFrame | None, lines: DataFrame) -> DataFrame | None:
    """Rows of ``existing`` from files that ``lines`` holds lines of.

    Only these can have been loaded before.  A delivery has few file names, so every task gets them
    all, and the rows of earlier deliveries are dropped where they are read.
    """
    if existing is None:
        return None
    return existing.join(F.broadcast(lines.select("file_name").distinct()), "file_name", "left_semi")


def latest_versions(rows: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """One row per ``key``: the one with the greatest ``order`` tuple.

    An aggregate (``max_by`` over a struct), so each task pre-reduces its rows per key
    before the shuffle and a key with many versions never gathers them all in one place.
    Applying the same rows again changes nothing.
    """
    others = [c for c in rows.columns if c not in key]
    best = F.max_by(F.struct(*others), F.struct(*order)).alias("_best")
    return rows.groupBy(*key).agg(best).select(*key, "_best.*").select(*rows.columns)


def merge_into_table(table_path: str, delivery: DataFrame, partition: str, key: list[str], order: list[str]) -> DataFrame:
    """Merge a delivery into the stored table, the greatest ``order`` tuple of each ``key`` winning.

    The table is stored by ``partition``, which must follow from the key.  Only the partitions that
    the delivery touches are read and written again; the others stay as they are.  Spark swaps
    their folders once all tasks are done, so failed tasks leave the old rows in place.  Merging a
    delivery a second time changes nothing.  Returns the merged table.
    """
    spark = delivery.sparkSession
    touched = [row[0] for row in delivery.select(partition).distinct().collect()]  # names of partitions
    current = read_parquet_if_exists(spark, table_path, delivery.schema)
    if current is not None:
        known = [value for value in touched if value is not None]
        hit = F.col(partition).isin(known) | F.col(partition).isNull() if None in touched else F.col(partition).isin(known)
        delivery = current.where(hit).select(*delivery.columns).unionByName(delivery)
    merged = latest_versions(delivery, key, order)
    # ranges of the key keep a large partition spread over several tasks, each writing few files
    (merged.repartitionByRange(partition, *key).sortWithinPartitions(partition).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(table_path))
    return spark.read.schema(merged.schema).parquet(table_path).select(*merged.columns)


def merge_deliveries(table_path: str, rows: DataFrame, partition: str, key: list[str], order: list[str]) -> DataFrame:
    """Merge rows into the stored table one quarter of their ``ingest_ts`` after the other."""
    quarter = F.year("ingest_ts") * 4 + F.quarter("ingest_ts")
    table = read_parquet_if_exists(rows.sparkSession, table_path, rows.schema)
    for start in [row[0] for row in rows.select(quarter.alias("q")).distinct().orderBy("q").collect()]:
        delivery = rows.where(quarter.eqNullSafe(F.lit(start)))
        table = merge_into_table(table_path, delivery, partition, key, order)
    return rows.limit(0) if table is None else table
