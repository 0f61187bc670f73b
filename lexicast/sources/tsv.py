"""Tab-separated text formats: count, feature and model files.

Readers take a DataFrame of ``(path, line)`` -- produced by ``read_lines`` from
a folder of part files, or already held in a table -- and return typed rows,
so the same parsing serves files on any Hadoop file system and tables of saved
lines.  Writers emit plain ``key<TAB>value`` lines (no quoting, no header) with
the text data source in its default error-if-exists mode, so an existing
output folder is never overwritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicast.functions import parsing
from lexicast.operators.ngrams import KEY


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file under ``folder`` as ``(path, line)``; lines end at LF only."""
    df = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder))
    return df.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))


def _typed(lines: DataFrame, fields: dict[str, Column], cols: list[str], keep_path: bool) -> DataFrame:
    lead = ["path"] if keep_path else []
    parsed = lines.select(*lead, *[fields[c].alias(c) for c in ["ok"] + cols])
    return parsed.where(F.col("ok")).select(*lead, *cols)


def counts_from_lines(lines: DataFrame, keep_path: bool = True) -> DataFrame:
    """Well-formed ``ngram<TAB>count`` lines as ``[path,] n, w1, w2, w3, cnt`` (total: n = 0)."""
    return _typed(lines, parsing.count_line_fields(F.col("line")), KEY + ["cnt"], keep_path)


def features_from_lines(lines: DataFrame, keep_path: bool = True) -> DataFrame:
    """Usable six-number feature lines as ``[path, side,] w1, w2, w3, n1..c2``."""
    fields = parsing.feature_line_fields(F.col("line"))
    if keep_path:
        parent = F.try_element_at(F.split(F.col("path"), "/"), F.lit(-2))
        fields["side"] = F.when(parent.isin("numerators", "denominators"), parent)
        cols = ["side", "w1", "w2", "w3", "n1", "n2", "n3", "c0", "c1", "c2"]
    else:
        cols = ["w1", "w2", "w3", "n1", "n2", "n3", "c0", "c1", "c2"]
    return _typed(lines, fields, cols, keep_path)


def model_from_lines(lines: DataFrame, keep_path: bool = True, allow_nan: bool = True) -> DataFrame:
    """Score lines with a three-word key as ``[path,] w1, w2, w3, p`` (bad score: NULL)."""
    return _typed(lines, parsing.model_line_fields(F.col("line"), allow_nan), ["w1", "w2", "w3", "p"], keep_path)


def read_counts_tsv(spark: SparkSession, folder: str) -> DataFrame:
    return counts_from_lines(read_lines(spark, folder))


def read_features_tsv(spark: SparkSession, *folders: str) -> DataFrame:
    lines = read_lines(spark, folders[0])
    for f in folders[1:]:
        lines = lines.unionByName(read_lines(spark, f))
    return features_from_lines(lines)


def read_model_tsv(spark: SparkSession, folder: str) -> DataFrame:
    return model_from_lines(read_lines(spark, folder))


def count_lines(counts: DataFrame) -> DataFrame:
    """Counts as ``ngram<TAB>count`` text; the total has an empty ngram."""
    key = F.concat_ws(" ", "w1", "w2", "w3")
    return counts.select(F.concat_ws("\t", key, F.col("cnt").cast("string")).alias("value"))


def numerator_lines(numerators: DataFrame) -> DataFrame:
    """``w1 w2 w3<TAB>n1 n2 n3 0 0 0`` lines."""
    nums = F.concat_ws(" ", "n1", "n2", "n3", F.lit("0"), F.lit("0"), F.lit("0"))
    return numerators.select(F.concat_ws("\t", F.concat_ws(" ", "w1", "w2", "w3"), nums).alias("value"))


def denominator_lines(denominators: DataFrame) -> DataFrame:
    """``w1 w2 w3<TAB>0 0 0 c0 c1 c2`` lines."""
    nums = F.concat_ws(" ", F.lit("0"), F.lit("0"), F.lit("0"), "c0", "c1", "c2")
    return denominators.select(F.concat_ws("\t", F.concat_ws(" ", "w1", "w2", "w3"), nums).alias("value"))


def model_lines(model: DataFrame) -> DataFrame:
    """``w1 w2 w3<TAB>p`` lines, p printed like Java's ``Float.toString``; a null p is empty after its tab."""
    score = F.coalesce(F.col("p").cast("string"), F.lit(""))
    return model.select(F.concat_ws("\t", F.concat_ws(" ", "w1", "w2", "w3"), score).alias("value"))


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a one-column ``value`` DataFrame as plain text; fails if ``path`` exists."""
    lines.write.mode("errorifexists").text(path)


def write_ordered_model(model: DataFrame, path: str) -> None:
    """Write ``w1 w2 w3<TAB>p`` lines ordered by w1, w2, p descending, w3.

    A global sort range-partitions the rows, so part files read in name order
    are in order end to end.
    """
    ordered = model.orderBy(F.col("w1").asc(), F.col("w2").asc(), F.col("p").desc_nulls_last(), F.col("w3").asc())
    write_lines(model_lines(ordered), path)
