"""Jobs over saved text outputs: count files, feature files and model files.

The dataset holds the saved lines as tables ``count_lines``, ``feature_lines``
and ``model_lines`` of ``(path, line)``; ``sources.tsv.read_lines`` gives the
same shape for a folder of part files, so every job here also runs on files.
Malformed lines are ignored (or reported, for the validation jobs).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicast.functions import parsing
from lexicast.operators import features as feat
from lexicast.operators.features import reusable, salted_join
from lexicast.operators import ngrams
from lexicast.operators.ranking import rank_within_groups, score_order, top_per_group
from lexicast.plans import corpus_jobs, prediction
from lexicast.plans.staged import shard_counts, upsert_shards
from lexicast.plans.text_jobs import best_next_words
from lexicast.sources import tsv
from lexicast.sources.tables import fresh_dir, read_table, spread

# ---------------------------------------------------------------- count files


def count_rows(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Well-formed count lines as ``path, n, w1, w2, w3, cnt`` (repeats kept)."""
    return tsv.counts_from_lines(spread(read_table(spark, dataset_dir, "count_lines")))


def merged_counts(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Counts summed per key over all shards and files (total under n = 0)."""
    return ngrams.merge_counts(count_rows(spark, dataset_dir))


def read_counts_tsv(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Typed rows of every well-formed count line, total as order 0."""
    return count_rows(spark, dataset_dir)


def select_ngram_order(spark: SparkSession, dataset_dir: str, order: int = 3) -> DataFrame:
    """Rows of saved count lines with exactly ``order`` words (repeats kept)."""
    rows = ngrams.select_order(count_rows(spark, dataset_dir), order)
    words = ["w1", "w2", "w3"][:order]
    return rows.select("path", *words, "cnt")


def merge_shard_counts(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """One row per distinct key over all shards with the summed count."""
    return merged_counts(spark, dataset_dir)


def index_by_last_word(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return ngrams.index_by_last_word(merged_counts(spark, dataset_dir))


def index_by_middle_word(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return ngrams.index_by_middle_word(merged_counts(spark, dataset_dir))


def count_file_numerators(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """n1, n2, n3 of every trigram whose w3 and (w2 w3) counts exist; written as numerator lines."""
    nums = feat.reusable(feat.trigram_numerators(merged_counts(spark, dataset_dir)))
    tsv.write_lines(tsv.numerator_lines(nums), fresh_dir(spark, "numerators"))
    return nums


def count_file_denominators(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """c0, c1, c2 of every trigram whose w2 and (w1 w2) counts exist; written as denominator lines."""
    dens = feat.reusable(feat.trigram_denominators(merged_counts(spark, dataset_dir)))
    tsv.write_lines(tsv.denominator_lines(dens), fresh_dir(spark, "denominators"))
    return dens


def model_from_count_files(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Ranked next-word table rebuilt from saved counts; written as ordered model lines."""
    model = feat.reusable(prediction.model_from_counts(merged_counts(spark, dataset_dir)))
    tsv.write_ordered_model(model, fresh_dir(spark, "model"))
    return model


def shard_of(path) -> Column:
    """The shard of a part file: its path without the last ``/part-...`` element."""
    return F.regexp_replace(path, "/part-[^/]*$", "")


def count_shard_total_check(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Per shard: lines, malformed lines, stored total, unigram sum and whether they agree."""
    lines = read_table(spark, dataset_dir, "count_lines")
    f = parsing.count_line_fields(F.col("line"))
    tagged = lines.select(shard_of(F.col("path")).alias("shard"), f["ok"].alias("ok"), f["n"].alias("n"),
                          f["cnt"].alias("cnt"))
    per = tagged.groupBy("shard").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(~F.col("ok"), 1).otherwise(0)).alias("malformed"),
        F.sum(F.when(F.col("ok") & (F.col("n") == 0), F.col("cnt"))).alias("total"),
        F.sum(F.when(F.col("ok") & (F.col("n") == 1), F.col("cnt")).otherwise(0)).alias("unigram_sum"))
    consistent = F.coalesce(F.col("total") == F.col("unigram_sum"), F.lit(False))
    return per.select("shard", F.col("lines").cast("bigint"), F.col("malformed").cast("bigint"),
                      F.col("total").cast("bigint"), F.col("unigram_sum").cast("bigint"),
                      consistent.alias("consistent"))


def count_table_gaps(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Trigram keys lacking a w2, w3, (w1 w2) or (w2 w3) count, flag per missing key.

    Each flag is a left lookup; a word or pair count bounds how many trigram
    keys contain it, so frequent keys are salted (see ``salted_join``).
    """
    merged = feat.reusable(merged_counts(spark, dataset_dir))
    tri = ngrams.select_order(merged, 3).select("w1", "w2", "w3")
    uni = ngrams.select_order(merged, 1).select(F.col("w1").alias("u"), F.col("cnt").alias("uc"))
    bi = ngrams.select_order(merged, 2).select(F.col("w1").alias("b1"), F.col("w2").alias("b2"), F.col("cnt").alias("bc"))
    uni_total = uni.agg(F.coalesce(F.sum("uc"), F.lit(0))).first()[0]
    bi_total = bi.agg(F.coalesce(F.sum("bc"), F.lit(0))).first()[0]
    has_total = merged.where(F.col("n") == 0).limit(1).count() > 0

    def flag(df: DataFrame, lookup: DataFrame, on, weight: str, total: int, name: str) -> DataFrame:
        j = salted_join(df, lookup, on, weight, total, how="left")
        return j.select(*df.columns, F.col(weight).isNull().alias(name))

    t = flag(tri, uni, [("w2", "u")], "uc", uni_total, "missing_w2")
    t = flag(t, uni, [("w3", "u")], "uc", uni_total, "missing_w3")
    t = flag(t, bi, [("w1", "b1"), ("w2", "b2")], "bc", bi_total, "missing_w1w2")
    t = flag(t, bi, [("w2", "b1"), ("w3", "b2")], "bc", bi_total, "missing_w2w3")
    gaps = t.where(F.col("missing_w2") | F.col("missing_w3") | F.col("missing_w1w2") | F.col("missing_w2w3"))
    return gaps.withColumn("no_total", F.lit(not has_total))


# -------------------------------------------------------------- feature files


def feature_rows(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return tsv.features_from_lines(spread(read_table(spark, dataset_dir, "feature_lines")))


def read_features_tsv(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Typed rows of every usable feature line, with the side named by its folder."""
    return feature_rows(spark, dataset_dir)


def merge_feature_files(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """One six-count row per trigram: numerator and denominator lines summed."""
    return feat.merge_features(feature_rows(spark, dataset_dir))


def interpolation_weights(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """k2 and k3 of every trigram from its merged n2 and n3."""
    merged = merge_feature_files(spark, dataset_dir)
    return feat.add_interpolation_weights(merged).select("w1", "w2", "w3", "n2", "n3", "k2", "k3")


def feature_defect_report(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Trigrams whose merged features cannot give a sound score, with the first defect."""
    return feat.feature_defects(merge_feature_files(spark, dataset_dir))


def score_feature_files(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Merged features with the stored float score (NULL on a zero divisor); written as model lines."""
    scored = feat.reusable(feat.score_features(merge_feature_files(spark, dataset_dir)))
    tsv.write_lines(tsv.model_lines(scored), fresh_dir(spark, "scores"))
    return scored


# ---------------------------------------------------------------- model files


def read_model_tsv(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Typed rows of saved score lines with a three-word key (bad score: NULL)."""
    return tsv.model_from_lines(read_table(spark, dataset_dir, "model_lines"))


def arrange_model_files(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Saved score lines ranked within their context; written back in context/score order."""
    lines = spread(read_table(spark, dataset_dir, "model_lines"))
    rows = reusable(tsv.model_from_lines(lines, keep_path=False, allow_nan=False))
    ranked = rank_within_groups(rows, ["w1", "w2"], score_order())
    tsv.write_ordered_model(rows, fresh_dir(spark, "arranged"))
    return ranked.select("w1", "w2", "w3", "p", "rank")


def model_file_validation(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Saved score lines that cannot be trusted, with the first failing check."""
    lines = read_table(spark, dataset_dir, "model_lines")
    return validate_model_lines(lines)


def validate_model_lines(lines: DataFrame) -> DataFrame:
    return lines.select("path", "line", model_line_defect(F.col("line")).alias("reason")).where(F.col("reason").isNotNull())


def model_line_defect(line: Column) -> Column:
    """The first check that a saved score line fails, or null."""
    tabs = F.size(F.split(line, "\t")) - 1
    key = F.substring_index(line, "\t", 1)
    score = F.substring_index(line, "\t", -1)
    key_ok = key.rlike("\\A[^ \\t]+ [^ \\t]+ [^ \\t]+\\z")
    is_num = score.rlike(parsing.FLOAT_TEXT)
    special = score.rlike(parsing.INFINITY_TEXT) | score.rlike(parsing.NAN_TEXT)
    value = score.try_cast("double")
    return (F.when(tabs != 1, "no_tab")
            .when(~key_ok, "bad_key")
            .when(~(is_num | special), "bad_score")
            .when(special, "not_finite")
            .when((value < 0) | (value > 1), "out_of_range"))


def model_release_diff(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """What a release of the rebuilt model would change: each context's best next word before and after.

    Untrusted lines of the saved model are left out.
    """
    lines = read_table(spark, dataset_dir, "model_lines")
    saved = tsv.model_from_lines(lines.where(model_line_defect(F.col("line")).isNull()), keep_path=False)
    old = top_per_group(saved, ["w1", "w2"], "p", "w3").select("w1", "w2", F.col("w3").alias("old_w3"), F.col("p").alias("old_p"))
    new = best_next_words(spark, dataset_dir).select("w1", "w2", F.col("w3").alias("new_w3"), F.col("p").alias("new_p"))
    change = (F.when(F.col("old_w3").isNull(), "new").when(F.col("new_w3").isNull(), "gone")
              .when(F.col("old_w3") == F.col("new_w3"), "same").otherwise("changed"))
    return old.join(new, ["w1", "w2"], "full").select("w1", "w2", "old_w3", "old_p", "new_w3", "new_p", change.alias("change"))


def upsert_shard_counts(spark: SparkSession, dataset_dir: str, table_dir: str | None = None) -> DataFrame:
    """Cumulative count table after applying every count shard exactly once."""
    shards = shard_counts(count_rows(spark, dataset_dir))
    return upsert_shards(spark, table_dir or fresh_dir(spark, "count-table"), shards)


def write_tsv_round_trip(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Corpus counts written as ``ngram<TAB>count`` files into a fresh folder and read back."""
    path = fresh_dir(spark, "counts-tsv")
    tsv.write_lines(tsv.count_lines(corpus_jobs.counts(spark, dataset_dir)), path)
    return tsv.read_counts_tsv(spark, path).drop("path")
