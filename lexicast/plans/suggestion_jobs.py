"""Jobs that answer lookups the corpus model doesn't hold, and that measure what suggestions are worth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicast.operators import suggestions
from lexicast.operators.features import salted_join
from lexicast.operators.misspellings import near_contexts
from lexicast.operators.ngrams import trigram_counts
from lexicast.plans import corpus_jobs, prediction, text_jobs
from lexicast.sources.tables import read_table, written


def unseen_context_suggestions(spark: SparkSession, dataset_dir: str, k: int = 5) -> DataFrame:
    """The k best next words for supplied contexts that the corpus never continues."""
    contexts = read_table(spark, dataset_dir, "lookup_contexts").select("context_id", "w1", "w2")
    return suggestions.suggest_for_unseen(contexts, corpus_jobs.counts(spark, dataset_dir), k)


def keystroke_savings(spark: SparkSession, dataset_dir: str, shown: int = 3) -> DataFrame:
    """How many letters of held-out text the model saves a typist who sees its best words."""
    return suggestions.typing_savings(corpus_jobs.ranked_model(spark, dataset_dir), text_jobs.test_trigrams(spark, dataset_dir), shown)


def misspelled_context_lookup(spark: SparkSession, dataset_dir: str, k: int = 5) -> DataFrame:
    """The k best next words of the known context nearest to each supplied one that the corpus lacks."""
    counts = written(corpus_jobs.counts(spark, dataset_dir), "counts")
    contexts = read_table(spark, dataset_dir, "lookup_contexts").select("context_id", "w1", "w2").dropna(subset=["w1", "w2"])
    unseen = written(suggestions.unseen_contexts(contexts, counts), "unseen-contexts")
    asked = unseen.groupBy("w1", "w2").agg(F.count("*").alias("asked"))
    starts = written(trigram_counts(counts).groupBy("w1", "w2").agg(F.sum("cnt").alias("started")), "known-contexts")
    near = near_contexts(asked.select("w1", "w2"), starts).join(asked, ["w1", "w2"]).withColumnsRenamed({"w1": "g1", "w2": "g2"})
    found = salted_join(unseen, written(near, "near-contexts"), [("w1", "g1"), ("w2", "g2")], "asked", unseen.count())
    renamed = found.select("context_id", F.col("w1").alias("given_w1"), F.col("w2").alias("given_w2"),
                           F.col("near_w1").alias("w1"), F.col("near_w2").alias("w2"), "edits")
    best = written(prediction.top_k(prediction.model_from_counts(counts), k), "best-words")
    return text_jobs.next_words(written(renamed, "corrected"), best).select(
        "context_id", F.col("given_w1").alias("w1"), F.col("given_w2").alias("w2"), F.col("w1").alias("near_w1"),
        F.col("w2").alias("near_w2"), "edits", "w3", "p", "rank")
