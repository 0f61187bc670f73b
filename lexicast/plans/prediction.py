"""Corpus to ranked next-word table.

    records --tokenize--> kept tokens --one aggregate--> mixed-order counts
            --two lookups--> six features --arithmetic--> p --range sort--> rank

Every stage is a DataFrame transformation.  The counts are kept and read before the
rest is planned: their total and their hot keys shape the lookups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicast.functions.text import split_records
from lexicast.operators.features import reusable, score_features, trigram_features
from lexicast.operators.ngrams import COUNTED_PIECES, corpus_counts
from lexicast.operators.ranking import rank_contexts
from lexicast.operators.running_text import ranked_trigrams
from lexicast.profiles import TextProfile
from lexicast.sources.tables import spread

MODEL_COLUMNS = ["w1", "w2", "w3", "p", "rank"]


def scored_trigrams(counts: DataFrame) -> DataFrame:
    """Every trigram of a count table whose lookups exist, with its six features and p."""
    return score_features(trigram_features(reusable(counts)))


def model_from_counts(counts: DataFrame) -> DataFrame:
    """Ranked next-word table ``w1, w2, w3, p, rank`` from a mixed-order count table.

    Context sizes for the ranking come from the (persisted) trigram counts, an
    upper bound of the scored rows per context, without re-running the joins.
    """
    counts = reusable(counts)
    scored = scored_trigrams(counts).select("w1", "w2", "w3", "p")
    trigrams = counts.where(F.col("n") == 3)
    sizes = trigrams.groupBy("w1", "w2").agg(F.count(F.lit(1)).alias("size"))
    return rank_contexts(scored, context_sizes=sizes, total_rows=trigrams.count()).select(*MODEL_COLUMNS)


def build_prediction_table(records: DataFrame, text_col: str, profile: TextProfile,
                           weight_col: str | None = None) -> DataFrame:
    """Ranked next-word table of a corpus: one row per observed trigram."""
    return model_from_counts(corpus_counts(records, text_col, profile, weight_col))


def text_prediction_table(texts: DataFrame, profile: TextProfile) -> DataFrame:
    """Ranked next-word table of the lines (CRLF, CR or LF) of running text in a column ``text``."""
    ranked = ranked_trigrams(texts, profile)
    if ranked is not None:
        return ranked
    lines = spread(texts, COUNTED_PIECES).select(F.explode(split_records(F.col("text"))).alias("text"))
    return build_prediction_table(lines, "text", profile)


def top_k(model: DataFrame, k: int) -> DataFrame:
    """The k best next words of every context (rows with rank <= k)."""
    return model.where(F.col("rank") <= k)


def context_score_sums(model: DataFrame) -> DataFrame:
    """Per context: number of candidates, sum of float scores (in double) and best score."""
    return (model.groupBy("w1", "w2")
            .agg(F.count(F.lit(1)).alias("candidates"),
                 F.sum(F.col("p").cast("double")).alias("p_sum"),
                 F.max("p").alias("p_max")))
