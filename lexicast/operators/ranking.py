"""Rank rows within groups without ever putting a whole group in one task.

A ``row_number()`` window sends every row of a group to a single task, so one
very frequent two-word context would make one straggler holding a large share
of the table.  ``rank_within_groups`` first finds the groups that alone hold
at least an average task's share of the rows (there are at most as many as
there are partitions, so the list is small and is checked on the driver).
Ordinary groups are ranked with a plain window.  Oversized groups are ranked
by ``rank_large_groups``, which:

1. range-partitions on (group keys, order keys).  Range boundaries are sampled
   over the full sort key, so a large group is cut across several partitions;
2. numbers each group's rows inside its range partition with a window
   partitioned by (partition id, group keys): a window group is at most one
   range partition, however large the whole group is;
3. summarizes each partition by its first key and the length of its last run:
   one row per partition, a size bounded by the partition count;
4. derives, for each partition, how many rows of its first group lie in earlier
   partitions (a window over the tiny summary), and adds that offset to the
   rows of that group through a broadcast join.

Because the data is globally sorted, any earlier partition whose last key
equals a partition's first key belongs to the same contiguous run, so the
offset is just the sum of those partitions' last-run lengths.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexicast.operators.features import reusable

_PART = "__part"
_RUN = "__run"


def rank_within_groups(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                       rank_col: str = "rank", num_partitions: int | None = None,
                       group_sizes: DataFrame | None = None, total_rows: int | None = None) -> DataFrame:
    """Add ``rank_col``: the 1-based position of each row within its ``keys`` group by ``order``.

    Fully equal rows get consecutive ranks in an unspecified order.
    ``group_sizes`` (``keys`` plus ``size``) and ``total_rows`` may be given
    when a cheaper source knows them; otherwise they are counted from ``df``.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if group_sizes is not None:
        sizes = group_sizes
        total = total_rows if total_rows is not None else (sizes.agg(F.sum("size")).first()[0] or 0)
    else:
        sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("size"))
        total = df.count()
    # Groups holding at least 1/parts of all rows: at most ``parts`` of them.
    large = sizes.where(F.col("size") * F.lit(parts) >= F.lit(total)).select(*keys).limit(parts + 1).collect()
    window = Window.partitionBy(*keys).orderBy(*order)
    if not large or total == 0:
        return df.withColumn(rank_col, F.row_number().over(window))
    big = F.broadcast(spark.createDataFrame([tuple(r) for r in large], sizes.select(*keys).schema))
    df = reusable(df)  # read by both branches
    small_part = df.join(big, list(keys), "left_anti").withColumn(rank_col, F.row_number().over(window))
    big_part = rank_large_groups(df.join(big, list(keys), "left_semi"), keys, order, rank_col, parts)
    return small_part.unionByName(big_part.select(*small_part.columns))


def rank_large_groups(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                      rank_col: str = "rank", num_partitions: int | None = None) -> DataFrame:
    """Rank by range partitioning, so one group is spread over many tasks (see module notes)."""
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_key = [F.col(k).asc() for k in keys] + list(order)
    ordered = df.repartitionByRange(parts, *sort_key).withColumn(_PART, F.spark_partition_id())
    local_window = Window.partitionBy(_PART, *keys).orderBy(*order)
    # Read by the summary and by the final projection: keep it once.
    local = reusable(ordered.withColumn(_RUN, F.row_number().over(local_window).cast("bigint")))

    key_struct = F.struct(*[F.col(k) for k in keys])
    summary = local.groupBy(_PART).agg(
        F.min(key_struct).alias("first"),
        F.max(F.struct(*[F.col(k) for k in keys], F.col(_RUN))).alias("last"))
    # One "first" row and one "last" row per partition, keyed by the group key.
    firsts = summary.select(F.col(_PART), F.col("first").alias("key"), F.lit(0).alias("is_last"),
                            F.lit(0).cast("bigint").alias("run"))
    lasts = summary.select(F.col(_PART), F.struct(*[F.col("last")[k].alias(k) for k in keys]).alias("key"),
                           F.lit(1).alias("is_last"), F.col("last")[_RUN].alias("run"))
    w = Window.partitionBy("key").orderBy(_PART, "is_last").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (firsts.unionByName(lasts)
               .withColumn("offset", F.coalesce(F.sum("run").over(w), F.lit(0)))
               .where(F.col("is_last") == 0)
               .select(F.col(_PART), F.col("key").alias("__first"), F.col("offset").alias("__offset")))

    joined = local.join(F.broadcast(offsets), _PART, "left")
    in_first = joined["__first"] == key_struct
    rank = F.col(_RUN) + F.when(in_first, F.col("__offset")).otherwise(F.lit(0))
    return joined.withColumn(rank_col, rank.cast("int")).drop(_PART, _RUN, "__first", "__offset")


def score_order(score: str = "p", tie: str = "w3") -> list[Column]:
    """Best score first (NULL last), ties broken by ascending bytes of ``tie``."""
    return [F.col(score).desc_nulls_last(), F.col(tie).asc()]


def rank_contexts(model: DataFrame, rank_col: str = "rank", context_sizes: DataFrame | None = None,
                  total_rows: int | None = None) -> DataFrame:
    """Rank every trigram within its (w1, w2) context by score, then w3."""
    return rank_within_groups(model, ["w1", "w2"], score_order(), rank_col, group_sizes=context_sizes,
                              total_rows=total_rows)


def top_per_group(df: DataFrame, keys: Sequence[str], score: str, tie: str) -> DataFrame:
    """The single best row per group (highest score, then smallest ``tie``).

    Computed as a ``min`` over (-score, tie) structs, so partial aggregation
    reduces a hot group map-side instead of gathering it in one task.
    """
    best = F.min(F.struct((-F.col(score)).alias("neg"), F.col(tie).alias("tie")))
    out = df.where(F.col(score).isNotNull()).groupBy(*keys).agg(best.alias("__best"))
    return out.select(*keys, F.col("__best.tie").alias(tie), (-F.col("__best.neg")).alias(score))


def best_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group by ``order``, with their rank.

    For a small ``k`` Spark keeps only the first k rows of a group in every partition
    before it shuffles, so a large group never meets in one task and is not ranked in full.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window)).where(F.col(rank_col) <= k)
