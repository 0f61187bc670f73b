"""Hot keys take the salted join path and give exactly the plain-join features."""

import random

from pyspark.sql import functions as F

from lexicast.plans import corpus_jobs
from lexicast.operators import features as feat
from lexicast.operators.ngrams import corpus_counts
from lexicast.profiles import TextProfile


def skewed_corpus(spark, n=3000, seed=2):
    rnd = random.Random(seed)
    lines = []
    for _ in range(n):
        # Made-up text where "a" is most tokens and "a b" a very frequent context.
        words = ["a" if rnd.random() < 0.6 else rnd.choice("bcdefgh") for _ in range(rnd.randint(1, 8))]
        lines.append(" ".join(words))
    return spark.createDataFrame([(t,) for t in lines], "text string")


def plain_features(counts):
    uni = counts.where("n = 1").select(F.col("w1").alias("u"), F.col("cnt").alias("uc"))
    bi = counts.where("n = 2").select(F.col("w1").alias("x"), F.col("w2").alias("y"), F.col("cnt").alias("bc"))
    total = counts.where("n = 0").first()["cnt"]
    t = counts.where("n = 3").select("w1", "w2", "w3", F.col("cnt").alias("n3"))
    t = t.join(uni, t.w3 == uni.u).select(*t.columns, F.col("uc").alias("n1"))
    t = t.join(bi, (t.w2 == bi.x) & (t.w3 == bi.y)).select(*t.columns, F.col("bc").alias("n2"))
    t = t.join(uni, t.w2 == uni.u).select(*t.columns, F.col("uc").alias("c1"))
    t = t.join(bi, (t.w1 == bi.x) & (t.w2 == bi.y)).select(*t.columns, F.col("bc").alias("c2"))
    return t.select("w1", "w2", "w3", "n1", "n2", "n3", F.lit(total).cast("bigint").alias("c0"), "c1", "c2")


def test_salted_lookups_equal_plain_joins(spark):
    counts = corpus_counts(skewed_corpus(spark), "text", TextProfile("[a-z]")).persist()
    total = feat.read_total(counts)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    hot = counts.where((F.col("n") >= 1) & (F.col("cnt") * parts > total)).count()
    assert hot > 0  # the salted path is taken
    got = feat.trigram_features(counts)
    expected = plain_features(counts)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_salted_join_with_several_lookup_rows_per_key(spark):
    big = spark.createDataFrame([(i, "hot" if i % 10 < 8 else f"k{i % 7}") for i in range(4000)], "id long, key string")
    lookup = spark.createDataFrame(
        [(k, r, w) for k, w in [("hot", 3200), ("k0", 100), ("k3", 100)] for r in (1, 2, 3)],
        "lk string, r int, weight long")
    got = feat.salted_join(big, lookup, [("key", "lk")], "weight", 4000)
    expected = big.join(lookup, big.key == lookup.lk).select("id", "key", "r", "weight")
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_salted_left_join_keeps_unmatched_rows(spark):
    big = spark.createDataFrame([(i, "hot" if i % 10 < 8 else f"k{i % 7}") for i in range(4000)], "id long, key string")
    lookup = spark.createDataFrame([("hot", 3200), ("k0", 100)], "lk string, weight long")
    got = feat.salted_join(big, lookup, [("key", "lk")], "weight", 4000, how="left")
    expected = big.join(lookup, big.key == lookup.lk, "left").select("id", "key", "weight")
    assert got.count() == 4000
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_broadcast_lookups_equal_plain_joins(spark):
    counts = corpus_counts(skewed_corpus(spark, seed=4), "text", TextProfile("[a-z]")).persist()
    got = feat.trigram_features(counts)
    expected = plain_features(counts)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_text_is_counted_in_pieces_of_its_partitions(spark):
    from lexicast.operators.ngrams import COUNTED_PIECES
    from lexicast.plans.text_jobs import document_records

    documents = spark.createDataFrame([("a b\nc",), (None,)] * 20, "text string").repartition(16)
    records = document_records(documents)
    assert records.rdd.getNumPartitions() == 16 * COUNTED_PIECES
    assert sorted(r.text for r in records.collect() if r.text is not None) == ["a b"] * 20 + ["c"] * 20


def test_distinct_texts_are_found_in_small_parts_of_the_table(spark):
    records = spark.range(4000, numPartitions=20).selectExpr("id AS record_id", "CAST(id % 1000 AS STRING) AS text")
    found = corpus_jobs.dedup_records(records)
    assert "RoundRobinPartitioning(160)" in found._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.record_id, r.text) for r in found.collect()) == [(i, str(i)) for i in range(1000)]
