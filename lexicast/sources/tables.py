"""Dataset layout and shared work folder.

A dataset folder holds one Parquet table per name (``<folder>/<name>.parquet``).
Job outputs that must be written (model files, staged builds, stream state) go
under the cluster's shared checkpoint folder, read from the session setting
``spark.checkpoint.dir``; only a local session without that setting gets a
fresh private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, dataset_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{dataset_dir.rstrip('/')}/{name}.parquet")


def is_folder(spark: SparkSession, path: str) -> bool:
    """True for a folder on any file system that Spark reads."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isDirectory()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (set on the session if missing)."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="lexicast-")
    sc.setCheckpointDir(local)
    return local


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder path under the shared folder."""
    return f"{shared_dir(spark)}/lexicast/{label}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, label: str) -> DataFrame:
    """The same rows, read back from a new folder under the shared one.

    For results that several later steps read: their plans start from files, so they stay
    small, and a lost executor costs no work before this point.
    """
    folder = fresh_dir(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def local_path(path: str) -> str | None:
    """The local file system path of ``path``, or None for other file systems."""
    if path.startswith("file:"):
        return "/" + path[len("file:"):].lstrip("/")
    if "://" in path:
        return None
    return os.path.abspath(path)


def spread(df: DataFrame, pieces: int = 1) -> DataFrame:
    """Give a scan at least one partition per core before heavy per-row work.

    A few large unsplittable files (one row group each) would otherwise put
    all tokenizing on a few tasks; a scan that already has enough partitions
    is left as it is, so no shuffle is added on a large input.  Where a task's memory
    grows to many times its rows, ``pieces`` deals every partition out into so many.
    """
    parts = df.rdd.getNumPartitions()
    wanted = max(df.sparkSession.sparkContext.defaultParallelism, parts * pieces)
    return df.repartition(wanted) if parts < wanted else df
