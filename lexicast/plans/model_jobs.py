"""Jobs that build other next-word models from the same corpus counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexicast.operators import smoothing
from lexicast.operators import word_classes as classing
from lexicast.operators.ngrams import bigram_counts, trigram_counts, unigram_counts
from lexicast.plans import corpus_jobs
from lexicast.sources.tables import fresh_dir, written


def kneser_ney_prediction_table(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Ranked next-word table that trusts words seen in many contexts over words frequent in one."""
    return smoothing.kneser_ney_model(trigram_counts(corpus_jobs.counts(spark, dataset_dir)))


def pruned_prediction_table(spark: SparkSession, dataset_dir: str, limit: float = 10.0, output: str | None = None) -> DataFrame:
    """The next-word table without the trigrams that hardly change it, with back-off weights.

    The lower-order scores that dropped trigrams fall back on are saved in ``output``,
    which must not exist, or in a new shared folder.
    """
    kept, lower = smoothing.pruned_model(trigram_counts(corpus_jobs.counts(spark, dataset_dir)), limit)
    lower.write.mode("errorifexists").parquet(output or fresh_dir(spark, "lower-order-scores"))
    return kept


def word_classes(spark: SparkSession, dataset_dir: str, classes: int = 100) -> DataFrame:
    """The corpus vocabulary in classes of words that occur next to similar words."""
    counts = written(corpus_jobs.counts(spark, dataset_dir), "counts")
    return classing.word_classes(unigram_counts(counts).withColumnRenamed("w1", "word"), bigram_counts(counts), classes)
