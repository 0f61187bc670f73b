"""Restartable builds: the prediction table as saved stages, and shard-by-shard count upserts.

Staged build.  Counts, numerators, denominators, scores and the ordered model
are each written as a committed unit of one run folder.  A restart reuses
every stage that has a committed output and recomputes the rest, reading the
earlier stages back from storage (which also cuts the lineage, so a lost
executor never forces a recomputation from the raw corpus).

Shard upserts.  The cumulative count table is a sequence of committed
versions.  A version holds the full table plus one marker row per shard it
includes, written in one job, so "table updated" and "shard recorded" commit
together: a shard is applied exactly once however often it is delivered or
the job restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicast.operators import features as feat
from lexicast.operators.ngrams import KEY, corpus_counts, merge_counts
from lexicast.operators.ranking import rank_contexts
from lexicast.profiles import TextProfile
from lexicast.sources import committed
from lexicast.sources.committed import write_once

STAGES = ("counts", "numerators", "denominators", "scores", "model")


class StageLimit(Exception):
    """Raised when a build is asked to stop after a given stage."""


def staged_prediction_build(spark: SparkSession, records: DataFrame, text_col: str, profile: TextProfile,
                            run_dir: str, stop_after: str | None = None) -> DataFrame:
    """Run (or resume) the build under ``run_dir``; return the final model read from storage."""

    def stage(name: str, make) -> DataFrame:
        path = committed.committed_attempt(spark, run_dir, name)
        if path is None:
            path = write_once(spark, run_dir, name, make())
        if stop_after == name:
            raise StageLimit(name)
        return spark.read.parquet(path)

    counts = stage("counts", lambda: corpus_counts(records, text_col, profile))
    nums = stage("numerators", lambda: feat.trigram_numerators(counts))
    dens = stage("denominators", lambda: feat.trigram_denominators(counts))
    scores = stage("scores", lambda: feat.score_features(
        feat.merge_features(nums.unionByName(dens, allowMissingColumns=True))).select("w1", "w2", "w3", "p"))
    model = stage("model", lambda: rank_contexts(scores).orderBy(
        F.col("w1"), F.col("w2"), F.col("p").desc_nulls_last(), F.col("w3")))
    return model.select("w1", "w2", "w3", "p", "rank")


def shard_counts(count_rows: DataFrame) -> DataFrame:
    """Per-shard summed counts: ``shard, n, w1, w2, w3, cnt`` from typed count-line rows."""
    shard = F.regexp_replace(F.col("path"), "/part-[^/]*$", "")
    return count_rows.withColumn("shard", shard).groupBy("shard", *KEY).agg(F.sum("cnt").cast("bigint").alias("cnt"))


def _version_name(i: int) -> str:
    return f"v{i:08d}"


def current_table(spark: SparkSession, table_dir: str) -> tuple[int, DataFrame | None]:
    """Latest committed version number and its rows (kind, shard, n, w1, w2, w3, cnt)."""
    done = committed.committed_units(spark, table_dir)
    if not done:
        return 0, None
    latest = max(done)
    return int(latest[1:]), spark.read.parquet(done[latest])


def upsert_shards(spark: SparkSession, table_dir: str, shards: DataFrame) -> DataFrame:
    """Apply every shard not yet applied, in ascending shard name order; return the count table.

    ``shards`` has ``shard, n, w1, w2, w3, cnt``.  Pending shards are merged
    into one new version; its marker rows record them.
    """
    version, table = current_table(spark, table_dir)
    applied = set()
    if table is not None:
        applied = {r[0] for r in table.where(F.col("kind") == "shard").select("shard").collect()}
    names = sorted(r[0] for r in shards.select("shard").distinct().collect())
    pending = [s for s in names if s not in applied]
    if pending:
        incoming = shards.where(F.col("shard").isin(pending)).select(*KEY, "cnt")
        parts = [incoming]
        if table is not None:
            parts.insert(0, table.where(F.col("kind") == "count").select(*KEY, "cnt"))
        merged = merge_counts(*parts).select(F.lit("count").alias("kind"), F.lit(None).cast("string").alias("shard"),
                                             *KEY, "cnt")
        markers = spark.createDataFrame([("shard", s) for s in sorted(applied | set(pending))], "kind string, shard string")
        markers = markers.select("kind", "shard", *[F.lit(None).cast(t).alias(c) for c, t in
                                                    (("n", "int"), ("w1", "string"), ("w2", "string"),
                                                     ("w3", "string"), ("cnt", "bigint"))])
        write_once(spark, table_dir, _version_name(version + 1), merged.unionByName(markers))
        version, table = current_table(spark, table_dir)
    if table is None:
        return spark.createDataFrame([], "n int, w1 string, w2 string, w3 string, cnt bigint")
    return table.where(F.col("kind") == "count").select(*KEY, "cnt")
