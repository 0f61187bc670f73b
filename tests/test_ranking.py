"""Ranking is exact even when one group spans many partitions."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from lexicast.operators.ranking import rank_large_groups, rank_within_groups, score_order, top_per_group


def skewed(spark, n=20000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # A third of all rows share one context; scores have many ties.
        ctx = ("hot", "ctx") if rnd.random() < 0.34 else (f"a{rnd.randint(0, 300)}", f"b{rnd.randint(0, 3)}")
        rows.append((ctx[0], ctx[1], f"w{i:06d}", float(rnd.randint(0, 50)) / 50))
    return spark.createDataFrame(rows, "w1 string, w2 string, w3 string, p float")


def test_rank_equals_window_on_skewed_groups(spark):
    df = skewed(spark)
    got = rank_within_groups(df, ["w1", "w2"], score_order(), num_partitions=16)
    w = Window.partitionBy("w1", "w2").orderBy(F.col("p").desc(), F.col("w3"))
    expected = df.withColumn("rank", F.row_number().over(w))
    diff = got.exceptAll(expected.select(*got.columns)).count() + expected.select(*got.columns).exceptAll(got).count()
    assert diff == 0
    assert got.where((F.col("w1") == "hot")).agg(F.max("rank")).first()[0] == df.where("w1 = 'hot'").count()


def test_rank_independent_of_partition_count(spark):
    df = skewed(spark, n=3000, seed=3)
    a = rank_within_groups(df, ["w1", "w2"], score_order(), num_partitions=3)
    b = rank_within_groups(df, ["w1", "w2"], score_order(), num_partitions=37)
    assert a.exceptAll(b).count() == 0


def test_top_per_group_matches_rank_one(spark):
    df = skewed(spark, n=5000, seed=11)
    top = top_per_group(df, ["w1", "w2"], "p", "w3")
    ranked = rank_within_groups(df, ["w1", "w2"], score_order()).where("rank = 1").select("w1", "w2", "w3", "p")
    assert top.select("w1", "w2", "w3", "p").exceptAll(ranked).count() == 0
    assert top.count() == ranked.count()


def test_range_path_alone_matches_window(spark):
    df = skewed(spark, n=6000, seed=5)
    got = rank_large_groups(df, ["w1", "w2"], score_order(), num_partitions=13)
    w = Window.partitionBy("w1", "w2").orderBy(F.col("p").desc(), F.col("w3"))
    expected = df.withColumn("rank", F.row_number().over(w)).select(*got.columns)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
