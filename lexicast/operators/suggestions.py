"""Next words for contexts that a model does not continue, and how much typing suggestions save.

Unseen contexts.  With no trigram to go by, every word of the vocabulary is a candidate
for the word after w2.  Its score has a part from the pair (w2, w3) and a part from the
word's own count.  Words that never follow w2 therefore rank by their count alone, the
same way after every w2.  Two lists are merged: the best words seen after w2, and the
most frequent words never seen after it.  The second list is read from one ranking of
the vocabulary: the places that the followers of w2 leave free are found by counting
followers in bands of places, so a band without a free place is never opened, and no
context is ever paired with the vocabulary.

Typing.  A word is offered as soon as fewer than a few better words share the letters
typed so far.  The best words of every (context, first letters) form a prefix index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexicast.functions.scoring import interpolation_weight
from lexicast.operators.features import counted_tokens, read_total, salted_join
from lexicast.operators.ngrams import bigram_counts, trigram_counts, unigram_counts
from lexicast.operators.ranking import best_rows, rank_within_groups, score_order
from lexicast.sources.tables import written

#: Places of the vocabulary ranking in a band.
BAND = 256


def pair_score(n1: Column, n2: Column, c0: int, c1: Column) -> Column:
    """The stored score of a trigram that never occurred: only its pair and its word speak for it."""
    k2, half = interpolation_weight(n2), F.lit(0.5)
    pair = F.when(n2 > 0, half * k2 * n2.cast("double") / c1.cast("double")).otherwise(0.0)
    return (pair + half * (F.lit(1.0) - k2) * n1.cast("double") / F.lit(float(c0))).cast("float")


def common_words(counts: DataFrame, c0: int) -> DataFrame:
    """(w3, n1, p, place): the vocabulary ranked by the score of a word that never followed w2."""
    words = unigram_counts(counts).select(F.lit(0).alias("all"), F.col("w1").alias("w3"), F.col("cnt").alias("n1"))
    scored = words.withColumn("p", pair_score(F.col("n1"), F.lit(0), c0, F.lit(1)))
    return rank_within_groups(scored, ["all"], score_order(), "place").drop("all")


def free_places(followers: DataFrame, k: int) -> DataFrame:
    """(w2, place): the first ``k`` places that the followers of each w2 leave free.

    ``followers`` has distinct (w2, place), places counted from 1.  Only bands that hold a
    free place are opened: at most ``k`` of them for a word.
    """
    size = max(BAND, k)
    band = F.floor((F.col("place") - 1) / size).cast("int")
    placed = followers.select("w2", "place", band.alias("band"))
    order = Window.partitionBy("w2").orderBy("band")
    bands = (placed.groupBy("w2", "band").agg(F.count("*").alias("held"))
             .withColumn("number", F.row_number().over(order) - 1)
             .withColumn("free", F.col("band") * size - F.sum("held").over(order) + F.col("held")))
    bands = written(bands, "bands")
    # The first band without any follower is free as a whole, so the search ends there.
    unused = bands.groupBy("w2").agg(F.count_if(F.col("band") == F.col("number")).alias("band"))
    some = bands.where((F.col("band") == F.col("number")) & (F.col("free") < k) & (F.col("held") < size))
    opened = placed.join(some.select("w2", "band"), ["w2", "band"]).groupBy("w2", "band").agg(F.collect_list("place").alias("held"))
    first = F.col("band") * size + 1
    places = opened.unionByName(unused.select("w2", F.col("band").cast("int").alias("band"), F.array().cast("array<int>").alias("held")))
    listed = places.select("w2", F.explode(F.slice(F.array_except(F.sequence(first, first + size - 1), "held"), 1, k)).alias("place"))
    return best_rows(listed, ["w2"], [F.col("place")], k).select("w2", "place")


def fallback_suggestions(counts: DataFrame, words: DataFrame, k: int) -> tuple[DataFrame, list]:
    """The ``k`` best words after each of the distinct ``words`` (w2), and after any word without followers.

    The first result has one row per word that has followers: w2 and ``best``, an array of
    (w3, p) by rank.  The second is the same array for all other words.
    """
    c0 = read_total(counts)
    total = counted_tokens(counts, c0)
    common = written(common_words(counts, c0), "common-words")
    general = [(r.w3, r.p) for r in common.where(F.col("place") <= k).orderBy("place").collect()]
    asked = words.where("w2 IS NOT NULL").join(unigram_counts(counts).toDF("w2", "c1"), "w2")
    pairs = bigram_counts(counts).toDF("w2", "w3", "n2")
    pairs = salted_join(pairs, asked.withColumnRenamed("w2", "asked"), [("w2", "asked")], "c1", total)
    followers = written(salted_join(pairs, common.drop("p").withColumnRenamed("w3", "word"), [("w3", "word")], "n1", total), "followers")
    seen = followers.select("w2", "w3", pair_score(F.col("n1"), F.col("n2"), c0, F.col("c1")).alias("p"))
    free = written(free_places(followers, k), "free-places")
    # Most words leave the same first places free: each place weighs the number of words that ask for it.
    wanted = free.groupBy("place").agg(F.count("*").alias("asking")).join(common, "place")
    unseen = salted_join(free, wanted.withColumnRenamed("place", "at"), [("place", "at")], "asking", free.count())
    both = best_rows(seen, ["w2"], score_order(), k).drop("rank").unionByName(unseen.select("w2", "w3", "p"))
    best = best_rows(both, ["w2"], score_order(), k).groupBy("w2").agg(F.array_sort(F.collect_list(F.struct("rank", "w3", "p"))).alias("best"))
    return best.select("w2", F.transform("best", lambda b: F.struct(b["w3"].alias("w3"), b["p"].alias("p"))).alias("best")), general


def unseen_contexts(contexts: DataFrame, counts: DataFrame) -> DataFrame:
    """The rows of ``contexts`` whose (w1, w2) starts no trigram; a null word makes a row unseen."""
    asked = contexts.groupBy("w1", "w2").agg(F.count("*").alias("asked"))
    known = trigram_counts(counts).select(F.col("w1").alias("k1"), F.col("w2").alias("k2")).distinct()
    seen = known.join(asked, (F.col("k1") == F.col("w1")) & (F.col("k2") == F.col("w2"))).select("k1", "k2", "asked")
    return (salted_join(contexts, seen, [("w1", "k1"), ("w2", "k2")], "asked", contexts.count(), "left")
            .where("asked IS NULL").drop("asked"))


def suggest_for_unseen(contexts: DataFrame, counts: DataFrame, k: int = 5) -> DataFrame:
    """Add w3, p and rank: the ``k`` best next words of every row whose context starts no trigram.

    Rows with a known context give none; repeated rows each get theirs.
    """
    counts = written(counts, "counts")
    unseen = written(unseen_contexts(contexts, counts), "unseen-contexts")
    asked = unseen.groupBy("w2").agg(F.count("*").alias("asking"))
    best, general = fallback_suggestions(counts, asked.select("w2"), k)
    lookup = written(best.join(asked, "w2").withColumnRenamed("w2", "word"), "suggestions")
    found = salted_join(unseen, lookup, [("w2", "word")], "asking", unseen.count(), "left")
    others = F.array(*[F.struct(F.lit(w).alias("w3"), F.lit(p).cast("float").alias("p")) for w, p in general])
    ranked = found.select(*contexts.columns, F.posexplode(F.coalesce("best", others) if general else F.col("best")).alias("at", "word"))
    return ranked.select(*contexts.columns, "word.w3", "word.p", (F.col("at") + 1).alias("rank"))


def letters_to_type(model: DataFrame, contexts: DataFrame, shown: int = 3) -> DataFrame:
    """(w1, w2, w3, typed): letters needed before a next word is among the ``shown`` best that fit them.

    ``model`` is a ranked next-word table, ``contexts`` the distinct (w1, w2) of interest.
    Words that are shown before the first letter are left out: their rank tells.
    """
    sizes = model.groupBy("w1", "w2").agg(F.max("rank").alias("size")).where(F.col("size") > shown)
    wide = sizes.join(contexts, ["w1", "w2"]).select(F.col("w1").alias("c1"), F.col("w2").alias("c2"), "size")
    rows = salted_join(model.select("w1", "w2", "w3", "rank"), wide, [("w1", "c1"), ("w2", "c2")], "size", model.count())
    typed = rows.select("w1", "w2", "w3", "rank", F.explode(F.sequence(F.lit(1), F.char_length("w3"))).alias("typed"))
    index = best_rows(typed.withColumn("start", F.substring("w3", F.lit(1), F.col("typed"))), ["w1", "w2", "start"],
                      [F.col("rank")], shown, "place")
    return index.where(F.col("rank") > shown).groupBy("w1", "w2", "w3").agg(F.min("typed").alias("typed"))


def typing_savings(model: DataFrame, test: DataFrame, shown: int = 3) -> DataFrame:
    """One row on how many letters of the next words in ``test`` (w1, w2, w3, occ) have to be typed."""
    model, test = written(model, "model"), written(test, "test-trigrams")
    ranks = model.select("w1", "w2", "w3", "rank")
    typed = letters_to_type(model, test.select("w1", "w2").distinct(), shown)
    found = test.join(ranks, ["w1", "w2", "w3"], "left").join(typed, ["w1", "w2", "w3"], "left")
    size = F.char_length("w3")
    needed = F.when(F.col("rank") <= shown, 0).otherwise(F.coalesce("typed", size))
    sums = found.agg(*[F.coalesce(F.sum(F.col("occ") * c), F.lit(0)).cast("bigint").alias(name)
                       for name, c in (("test_trigrams", F.lit(1)), ("letters", size), ("typed", needed))])
    return sums.withColumn("saved_share", F.try_divide((F.col("letters") - F.col("typed")).cast("double"), F.col("letters")))
