"""Append-only folders of committed outputs, for restartable jobs.

Spark's file writers create ``_SUCCESS`` only after a job commits, so an output
folder is complete exactly when that marker exists.  A unit of work (a build
stage, a stream batch, a shard) is written to a fresh attempt folder
``<root>/<unit>/attempt-<id>``; the unit is done when one of its attempts holds
``_SUCCESS``.  Readers only ever open committed attempts, so a run that stopped
mid-write is never read, and nothing has to be deleted to retry.  File system
checks go through Hadoop's FileSystem API, so the same code works on local
disk, HDFS or object stores.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def committed_attempt(spark: SparkSession, root: str, unit: str) -> str | None:
    """Path of the first committed attempt of ``unit``, or None."""
    base = f"{root}/{unit}"
    for name in list_names(spark, base):
        if name.startswith("attempt-") and exists(spark, f"{base}/{name}/_SUCCESS"):
            return f"{base}/{name}"
    return None


def committed_units(spark: SparkSession, root: str) -> dict[str, str]:
    """Every unit under ``root`` that has a committed attempt, with that attempt's path."""
    out = {}
    for unit in list_names(spark, root):
        path = committed_attempt(spark, root, unit)
        if path is not None:
            out[unit] = path
    return out


def new_attempt(root: str, unit: str) -> str:
    return f"{root}/{unit}/attempt-{uuid.uuid4().hex[:12]}"


def write_once(spark: SparkSession, root: str, unit: str, df: DataFrame) -> str:
    """Write ``df`` as the unit's output unless a committed attempt exists; return the committed path."""
    done = committed_attempt(spark, root, unit)
    if done is not None:
        return done
    path = new_attempt(root, unit)
    df.write.mode("errorifexists").parquet(path)
    return path
