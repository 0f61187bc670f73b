"""Kneser-Ney scores of trigrams, and a smaller model that keeps only the trigrams that matter.

A lower-order score judges a word by the number of different contexts that it ends, not
by how often it occurs: a word that is frequent in one phrase only gets no credit
elsewhere.  Each trigram gives up a fixed discount, estimated from the numbers of
trigrams seen once and twice, and the lower order hands the freed share out.

All lookups are salted joins whose weights are exact: the number of rows that will ask
for a key is one of the counts that the model needs anyway.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicast.operators.features import salted_join
from lexicast.operators.ranking import rank_contexts
from lexicast.sources.tables import written


def discount(counts: DataFrame, column: str) -> float:
    """n1 / (n1 + 2 n2) of the numbers of rows that count one and two; 0 if none counts one."""
    once, twice = counts.agg(F.count_if(F.col(column) == 1), F.count_if(F.col(column) == 2)).first()
    return once / (once + 2 * twice) if once else 0.0


def continuation_scores(trigrams: DataFrame) -> DataFrame:
    """(w2, w3, a, q): per pair, the distinct trigrams that it ends and the lower-order score of w3 after w2."""
    pairs = written(trigrams.groupBy("w2", "w3").agg(F.count("*").alias("a")), "ended-pairs")
    number, less = pairs.count(), discount(pairs, "a")
    last = pairs.groupBy(F.col("w3").alias("z")).agg(F.count("*").alias("u"))
    middle = pairs.groupBy(F.col("w2").alias("y")).agg(F.sum("a").alias("ended"), F.count("*").alias("t"))
    joined = salted_join(salted_join(pairs, last, [("w3", "z")], "u", number), middle, [("w2", "y")], "t", number)
    freed = F.lit(less) * F.col("t") * F.col("u") / F.lit(float(max(number, 1)))
    return joined.select("w2", "w3", "a", ((F.col("a") - F.lit(less) + freed) / F.col("ended")).alias("q"))


def kneser_ney_scores(trigrams: DataFrame, lower: DataFrame) -> tuple[DataFrame, float]:
    """(w1, w2, w3, p, q, c, t) in double, and the discount of trigrams.

    ``trigrams`` has distinct (w1, w2, w3) and ``cnt``; ``lower`` comes from
    ``continuation_scores``.  c and t are the occurrences and distinct next words of (w1, w2).
    """
    rows, less = trigrams.count(), discount(trigrams, "cnt")
    contexts = trigrams.groupBy(F.col("w1").alias("x"), F.col("w2").alias("y")).agg(F.sum("cnt").alias("c"), F.count("*").alias("t"))
    ended = lower.withColumnsRenamed({"w2": "l2", "w3": "l3"})
    joined = salted_join(salted_join(trigrams, ended, [("w2", "l2"), ("w3", "l3")], "a", rows),
                         contexts, [("w1", "x"), ("w2", "y")], "t", rows)
    p = (F.col("cnt") - F.lit(less) + F.lit(less) * F.col("t") * F.col("q")) / F.col("c")
    return joined.select("w1", "w2", "w3", p.alias("p"), "q", "c", "t"), less


def kneser_ney_model(trigrams: DataFrame) -> DataFrame:
    """Next-word table w1, w2, w3, p (float) and rank by Kneser-Ney scores."""
    trigrams = written(trigrams, "trigrams")
    scored, _ = kneser_ney_scores(trigrams, written(continuation_scores(trigrams), "continuations"))
    model = written(scored.select("w1", "w2", "w3", F.col("p").cast("float").alias("p")), "kneser-ney")
    return rank_contexts(model).select("w1", "w2", "w3", "p", "rank")


def pruned_model(trigrams: DataFrame, limit: float) -> tuple[DataFrame, DataFrame]:
    """The trigrams worth keeping with their context's back-off weight, and the lower-order scores.

    A trigram goes if its loss alone would cost the model's log-likelihood less than
    ``limit``.  Words without a trigram then score ``backoff`` times their lower-order score q.
    """
    trigrams = written(trigrams, "trigrams")
    lower = written(continuation_scores(trigrams), "continuations")
    scored, less = kneser_ney_scores(trigrams, lower)
    scored, rows = written(scored, "kneser-ney"), trigrams.count()

    def back(table: DataFrame, contexts: DataFrame) -> DataFrame:
        """Add the columns of a context to its trigrams."""
        return salted_join(table, contexts.withColumnsRenamed({"w1": "x", "w2": "y"}), [("w1", "x"), ("w2", "y")], "size", rows)

    p, q, g, rest = (F.col(name) for name in ("p", "q", "g", "rest"))
    free = scored.groupBy("w1", "w2").agg(F.count("*").alias("size"), (1 - F.sum("q")).alias("rest"))
    weighed = back(scored.withColumn("g", F.lit(less) * F.col("t") / F.col("c")), free).drop("size")
    changed = (g * rest + p) / (rest + q)
    cost = F.col("c") * (p * F.log(p / (changed * q)) + F.when(g * rest == 0, 0.0).otherwise(g * rest * F.log(g / changed)))
    judged = written(weighed.withColumn("goes", cost < limit), "judged-trigrams")
    lost = [F.coalesce(F.sum(F.when(F.col("goes"), F.col(name))), F.lit(0.0)) for name in ("p", "q")]
    contexts = judged.groupBy("w1", "w2").agg(
        F.count("*").alias("size"), F.when(F.max("goes"), (F.max(g * rest) + lost[0]) / (F.max("rest") + lost[1]))
        .otherwise(F.max("g")).alias("backoff"))
    kept = back(judged.where(~F.col("goes")).select("w1", "w2", "w3", p.cast("float").alias("p")), contexts)
    return kept.select("w1", "w2", "w3", "p", "backoff"), lower.select("w2", "w3", "q")
