"""Jobs over the years of the corpus records: when n-grams were in vogue, how words changed, how old texts are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicast.operators import history
from lexicast.operators.ngrams import ngram_occurrences, with_tokens
from lexicast.plans.corpus_jobs import corpus, dated_records, decade
from lexicast.plans.text_jobs import text_profile
from lexicast.sources.tables import read_table, spread, written


def ngram_bursts(spark: SparkSession, dataset_dir: str, charge: float = 5.0) -> DataFrame:
    """The runs of years in which words and phrases were in vogue."""
    records, profile = corpus(spark, dataset_dir)
    occ = ngram_occurrences(with_tokens(dated_records(records), "ngram", profile), weight_col="match_count", keep=("year",))
    yearly = occ.groupBy(*history.GRAM, "year").agg(F.sum("w").alias("cnt"))
    return history.bursts(written(yearly, "yearly-counts"), charge)


def dated_tokens(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """(decade, match_count, tokens) of the corpus records."""
    records, profile = corpus(spark, dataset_dir)
    return with_tokens(dated_records(records).select(decade(), "ngram", "match_count"), "ngram", profile).drop("ngram")


def meaning_change_by_decade(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """How similar the company of each word is to that of the decade before."""
    return history.company_change(history.company(dated_tokens(spark, dataset_dir)))


def date_text_files(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """The decade in which each plain-text file was probably written."""
    used = (dated_tokens(spark, dataset_dir).select("decade", "match_count", F.explode("tokens").alias("word"))
            .groupBy("decade", "word").agg(F.sum("match_count").alias("n")))
    lines = read_table(spark, dataset_dir, "text_lines").select("file_name", "line")
    tokens = with_tokens(spread(lines), "line", text_profile(spark, dataset_dir)).select("file_name", F.explode("tokens").alias("word"))
    words = written(tokens.groupBy("file_name", "word").agg(F.count("*").alias("f")), "file-words")
    return history.date_texts(used, words, lines.select("file_name").distinct())
