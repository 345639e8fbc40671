"""Session helpers: building a session and finding shared scratch storage."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "tessera",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory).  Only a local
    session without one gets a fresh folder of its own; a cluster must name shared storage.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    root = tempfile.mkdtemp(prefix="tessera-checkpoints-")
    sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing path under the checkpoint root, unique to this call."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/tessera/{name}-{uuid.uuid4().hex}"


_written: list[list[str]] = []


@contextmanager
def temporary_tables(spark: SparkSession):
    """Delete the tables that ``materialize`` writes inside the block when it ends.

    The block gets the list of their paths; those that it takes out of the list are kept.
    """
    paths: list[str] = []
    _written.append(paths)
    try:
        yield paths
    finally:
        _written.remove(paths)
        delete_tables(spark, paths)


def delete_tables(spark: SparkSession, paths: list[str]) -> None:
    """Delete tables that this session wrote with ``materialize``."""
    for path in paths:
        target = spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def materialize(df, name: str):
    """Write ``df`` once as a Parquet table under the checkpoint root and read it back.

    This cuts the lineage of an intermediate that is used more than once.  Unlike
    ``Dataset.checkpoint`` the input is computed a single time, and the table read back
    gives adaptive execution exact sizes.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    if _written:
        _written[-1].append(path)
    return df.sparkSession.read.parquet(path)
