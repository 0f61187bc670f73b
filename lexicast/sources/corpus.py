"""Corpus readers: Hadoop SequenceFiles and folders of plain-text files.

``read_sequencefile_corpus`` uses Spark's Hadoop input path for
``(LongWritable, Text)`` SequenceFiles; records cross into Python once, so a
large corpus is best converted to Parquet once and read from there.

``read_text_corpus`` keeps Spark's parallel, splittable text scan and
recovers each line's byte offset without reading any file whole: within one
input split the offset is the split's first-line offset plus the bytes of the
preceding lines of that split; the first-line offset of a split is the total
size of the lines of the earlier splits of the same file (every byte belongs to
exactly one line, each line ending in LF).  Only a one-row-per-split summary
is aggregated across splits.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexicast.sources.tables import local_path


#: Bytes of SequenceFiles that one task reads at most, also where the file system's blocks are larger.
SPLIT_BYTES = 32 << 20


def read_sequencefile_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """``record_id, text`` from every SequenceFile of ``folder`` (key and value unchanged)."""
    place = spark._jvm.org.apache.hadoop.fs.Path(folder)
    size = place.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(place).getLength()
    rdd = spark.sparkContext.sequenceFile(folder, "org.apache.hadoop.io.LongWritable", "org.apache.hadoop.io.Text",
                                          minSplits=max(2, -(-size // SPLIT_BYTES)))
    return spark.createDataFrame(rdd, "record_id bigint, text string")


_SCHEME = "^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?"


def relative_to(file_path: Column, folder: str) -> Column:
    """The part of a file URI below ``folder`` (decoded; scheme and authority dropped from both)."""
    base = re.sub(_SCHEME, "", local_path(folder) or folder).rstrip("/")
    plain = F.url_decode(F.replace(F.regexp_replace(file_path, _SCHEME, ""), F.lit("+"), F.lit("%2B")))
    return F.substring(plain, len(base) + 2, 1 << 30)


def read_text_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name, offset, line`` for every line of every file under ``folder``.

    Lines end at LF only; tabs, no-break spaces, trailing spaces and empty lines
    are kept.  ``file_name`` is relative to ``folder``.
    """
    raw = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
           .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("split"),
                   F.col("value").alias("line"), F.monotonically_increasing_id().alias("seq")))
    sized = raw.withColumn("bytes", F.octet_length("line") + F.lit(1))
    in_split = Window.partitionBy("path", "split").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    within = sized.withColumn("before", F.coalesce(F.sum("bytes").over(in_split), F.lit(0)))
    splits = sized.groupBy("path", "split").agg(F.sum("bytes").alias("split_bytes"))
    earlier = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("path", "split", F.coalesce(F.sum("split_bytes").over(earlier), F.lit(0)).alias("start"))
    rows = within.join(starts, ["path", "split"], "inner")
    return rows.select(relative_to(F.col("path"), folder).alias("file_name"),
                       (F.col("start") + F.col("before")).cast("bigint").alias("offset"), "line")
