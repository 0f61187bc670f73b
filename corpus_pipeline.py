"""From raw documents to training tokens: the stages of the corpus pipeline.

Each stage takes the documents that its predecessor kept, written as Parquet, and
returns what it keeps.  A run that is given a folder resumes after the last stage
that it finished there.

Null and empty texts fail the quality rules.  Repeated rows, and rows that share an id
or have none, are documents like others: one of each group of near duplicates stays.
Columns other than ``text`` and ``n_chars`` pass through up to the last stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicast.llm import byte_bpe, decontamination, jaccard_join, line_quality, surrogates
from lexicast.sources.committed import committed_attempt, write_once
from lexicast.sources.tables import fresh_dir, read_table, written

#: Rows of one file that get their own number.
FILE_ROWS = 1 << 40


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    field = line_quality.train_field(docs, read_table(spark, sf_dir, "labels"))
    judged = line_quality.with_quality(docs.select(F.struct("*").alias("document"), "text"), field, "quality")
    return judged.where("quality.kept").select("document.*")


def numbered(docs: DataFrame) -> DataFrame:
    """(row, document, text): every row of a table read from Parquet files, with a number that no other row has.

    The number tells the file and the place in it, so it is the same each time the files are read.
    """
    place = docs.metadataColumn("_metadata")
    files = sorted(r.file for r in docs.select(place["file_path"].alias("file")).distinct().collect())
    known = written(docs.sparkSession.createDataFrame(list(enumerate(files)), "number long, file string"), "files")
    told = docs.select(F.struct("*").alias("document"), "text", place["file_path"].alias("file"), place["row_index"].alias("at"))
    return told.join(known, "file").select((F.col("number") * FILE_ROWS + F.col("at")).alias("row"), "document", "text")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first row of each group of near duplicates."""
    rows = numbered(docs)
    groups = jaccard_join.similar_groups(rows.select(F.col("row").alias("doc_id"), "text"))
    # Written, so that Spark knows how few they are and shuffles no text to drop them.
    copies = written(groups.where("doc_id <> component_id").select(F.col("doc_id").alias("row")), "copies")
    return rows.join(copies, "row", "left_anti").select("document.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark items, re-parameterised ones included."""
    return decontamination.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by surrogates; lengths, if there are any, are counted anew.

    The session names the secret key, see ``surrogates.secret_key``; without one, each run draws its own.
    """
    replaced = surrogates.with_surrogates(docs, surrogates.secret_key(spark))
    if "n_chars" not in docs.columns:
        return replaced
    return replaced.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the remaining texts as token ids."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
    return byte_bpe.with_token_ids(docs, ranks).select("doc_id", "lang", "source", "token_ids")


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", replace_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to the documents of a dataset folder; returns the tokens.

    ``folder`` holds what the stages keep, by default a new one.  Stages that an earlier run
    over the same documents finished in it are not run again.
    """
    docs, folder = read_table(spark, sf_dir, "documents"), folder or fresh_dir(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        done = committed_attempt(spark, folder, str(number)) or write_once(spark, folder, str(number), stage(spark, docs, sf_dir))
        docs = spark.read.parquet(done)
    return docs
