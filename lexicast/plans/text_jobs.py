"""Jobs over plain-text corpora and held-out evaluation of the next-word table.

* ``documents``: multi-line prose; each line is a record, tokens are any
  Unicode letters, with a short case-sensitive stop list.
* ``text_lines``: one row per line of a plain-text file, Hebrew token rule.
* Held-out jobs build the table from the 3-gram corpus and score the trigram
  occurrences of ``text_lines`` against it.  Test occurrences are first
  aggregated per distinct trigram (partial aggregation collapses repeats
  map-side), so the joins against the model see one row per distinct trigram.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicast.functions.text import split_records, utc_day
from lexicast.operators import ngrams
from lexicast.operators.features import reusable, salted_join
from lexicast.operators.ngrams import COUNTED_PIECES, corpus_counts, ngram_occurrences, with_tokens
from lexicast.operators.ranking import top_per_group
from lexicast.plans import corpus_jobs, prediction
from lexicast.profiles import HEBREW_LETTERS, TextProfile, letters, profile_from_table
from lexicast.sources import tsv
from lexicast.sources.tables import fresh_dir, read_table, spread

# ------------------------------------------------------------------ documents


def document_records(documents: DataFrame) -> DataFrame:
    """One record per line of every document (CRLF, CR or LF)."""
    return spread(documents, COUNTED_PIECES).select(F.explode(split_records(F.col("text"))).alias("text"))


def documents_counts(spark: SparkSession, dataset_dir: str) -> DataFrame:
    docs = read_table(spark, dataset_dir, "documents").select("text")
    return corpus_counts(document_records(docs), "text", letters())


def documents_ngram_counts(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """1/2/3-gram counts and the kept-token total of the shared documents."""
    return documents_counts(spark, dataset_dir)


def documents_prediction_table(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Ranked next-word table of the shared documents."""
    return prediction.text_prediction_table(read_table(spark, dataset_dir, "documents").select("text"), letters())


# ----------------------------------------------------------------- text lines


def text_profile(spark: SparkSession, dataset_dir: str) -> TextProfile:
    return profile_from_table(HEBREW_LETTERS, read_table(spark, dataset_dir, "stop_words"))


def text_lines_prediction_table(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Ranked next-word table of a plain-text corpus (one record per line); written as model lines."""
    lines = spread(read_table(spark, dataset_dir, "text_lines"), COUNTED_PIECES).select("line")
    model = reusable(prediction.model_from_counts(corpus_counts(lines, "line", text_profile(spark, dataset_dir))))
    tsv.write_ordered_model(model, fresh_dir(spark, "text-model"))
    return model


def test_trigrams(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Distinct trigrams of the held-out lines with their occurrence counts."""
    lines = spread(read_table(spark, dataset_dir, "text_lines")).select("line")
    tok = with_tokens(lines, "line", text_profile(spark, dataset_dir))
    occ = ngram_occurrences(tok).where(F.col("n") == 3)
    return occ.groupBy("w1", "w2", "w3").agg(F.sum("w").alias("occ"))


def held_out_log_score(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Held-out trigram occurrences, how many the model scores, and their mean -ln p."""
    scored = prediction.scored_trigrams(corpus_jobs.counts(spark, dataset_dir)).select("w1", "w2", "w3", "p")
    test = test_trigrams(spark, dataset_dir)
    j = test.join(scored, ["w1", "w2", "w3"], "left")
    hit = F.col("p").isNotNull()
    agg = j.agg(F.sum("occ").alias("test_trigrams"),
                F.sum(F.when(hit, F.col("occ")).otherwise(0)).alias("scored"),
                F.sum(F.when(hit, F.col("occ") * -F.log(F.col("p").cast("double")))).alias("nll"))
    return agg.select(F.coalesce("test_trigrams", F.lit(0)).cast("bigint").alias("test_trigrams"),
                      F.coalesce("scored", F.lit(0)).cast("bigint").alias("scored"),
                      F.try_divide(F.col("nll"), F.col("scored").cast("double")).alias("mean_neg_log_p"))


def best_next_words(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Rank-1 next word of every context of the corpus model (hot contexts reduced map-side)."""
    scored = prediction.scored_trigrams(corpus_jobs.counts(spark, dataset_dir)).select("w1", "w2", "w3", "p")
    return top_per_group(scored, ["w1", "w2"], "p", "w3")


def held_out_top1_accuracy(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """How often the model's best next word is the actual next word in held-out text."""
    best = best_next_words(spark, dataset_dir).select("w1", "w2", F.col("w3").alias("top"))
    test = reusable(test_trigrams(spark, dataset_dir))
    # Both joins have one row per key on either side, so a frequent context cannot fill a task.
    contexts = test.groupBy("w1", "w2").agg(F.sum("occ").alias("occ")).join(best, ["w1", "w2"], "left")
    hits = test.select("w1", "w2", F.col("w3").alias("top"), F.col("occ").alias("hit"))
    agg = contexts.join(hits, ["w1", "w2", "top"], "left").agg(
        F.sum("occ").alias("test_trigrams"),
        F.sum(F.when(F.col("top").isNotNull(), F.col("occ")).otherwise(0)).alias("known"),
        F.sum(F.coalesce("hit", F.lit(0))).alias("hits"))
    known = F.coalesce("known", F.lit(0)).cast("bigint")
    return agg.select(F.coalesce("test_trigrams", F.lit(0)).cast("bigint").alias("test_trigrams"),
                      known.alias("known_contexts"),
                      F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"),
                      F.when(known > 0, F.col("hits").cast("double") / known.cast("double")).alias("accuracy"))


def line_end_suggestions(spark: SparkSession, dataset_dir: str, k: int = 3) -> DataFrame:
    """Up to k next-word suggestions for the last two kept words of every text line."""
    model = corpus_jobs.ranked_model(spark, dataset_dir)
    top = prediction.top_k(model, k)
    lines = spread(read_table(spark, dataset_dir, "text_lines")).select("file_name", "offset", "line")
    tok = with_tokens(lines, "line", text_profile(spark, dataset_dir))
    ctx = (tok.where(F.size("tokens") >= 2)
           .select("file_name", "offset", F.element_at("tokens", -2).alias("w1"), F.element_at("tokens", -1).alias("w2")))
    return next_words(ctx, top)


def next_words(contexts: DataFrame, ranked: DataFrame) -> DataFrame:
    """Join rows that hold a context (w1, w2) with its ranked next words; add w3, p and rank.

    Null and unknown contexts give no rows.  Many rows can ask for one context: each
    context weighs its exact number of rows, so a hot one is salted across partitions.
    """
    contexts = reusable(contexts)
    asked = contexts.groupBy("w1", "w2").agg(F.count(F.lit(1)).alias("asked"))
    lookup = (ranked.join(asked, ["w1", "w2"], "inner")
              .select(F.col("w1").alias("t1"), F.col("w2").alias("t2"), "w3", "p", "rank", "asked"))
    found = salted_join(contexts, lookup, [("w1", "t1"), ("w2", "t2")], "asked", contexts.count())
    return found.select(*contexts.columns, "w3", "p", "rank")


def top_k_for_given_contexts(spark: SparkSession, dataset_dir: str, k: int = 5) -> DataFrame:
    """The k most likely next words of every supplied two-word context."""
    contexts = read_table(spark, dataset_dir, "lookup_contexts").select("context_id", "w1", "w2")
    return next_words(contexts, prediction.top_k(corpus_jobs.ranked_model(spark, dataset_dir), k))


def context_perplexity_by_day(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """How well the corpus model predicts each day's text: a rising mean -ln p shows drift.

    Days without a trigram stay, with zero counts.
    """
    scored = prediction.scored_trigrams(corpus_jobs.counts(spark, dataset_dir)).select("w1", "w2", "w3", "p")
    lines = read_table(spark, dataset_dir, "text_lines").select(utc_day(F.col("modified_at")).alias("day"), "line")
    tok = with_tokens(spread(lines), "line", text_profile(spark, dataset_dir))
    test = (ngram_occurrences(tok, keep=("day",)).where(F.col("n") == 3)
            .groupBy("day", "w1", "w2", "w3").agg(F.sum("w").alias("occ")))
    hit = F.col("p").isNotNull()
    daily = (test.join(scored, ["w1", "w2", "w3"], "left").groupBy("day")
             .agg(F.sum("occ").alias("test_trigrams"), F.sum(F.when(hit, F.col("occ"))).alias("scored"),
                  F.sum(F.when(hit, F.col("occ") * -F.log(F.col("p").cast("double")))).alias("nll")))
    return (lines.select("day").distinct().join(daily, "day", "left")
            .select("day", F.coalesce("test_trigrams", F.lit(0)).cast("bigint").alias("test_trigrams"),
                    F.coalesce("scored", F.lit(0)).cast("bigint").alias("scored"),
                    (F.col("nll") / F.col("scored")).alias("mean_neg_log_p")))


def em_interpolation_weights(spark: SparkSession, dataset_dir: str, iterations: int = 30,
                             tolerance: float = 1e-9) -> DataFrame:
    """Fixed weights (l3, l2, l1) for trigram, bigram and unigram estimates, fitted by EM.

    P3 = N3/C2, P2 = N2/C1, P1 = N1/C0 come from the 3-gram corpus counts; the
    held-out trigram occurrences of ``text_lines`` are the data.  Each EM step
    is one distributed aggregation over the distinct held-out trigrams; only
    the three weights travel to the driver.  ``converged`` tells whether the weights
    settled within ``iterations`` steps.
    """
    counts = reusable(corpus_jobs.counts(spark, dataset_dir))
    c0 = int(ngrams.total_tokens(counts).first()[0])
    uni = ngrams.unigram_counts(counts)
    bi = ngrams.bigram_counts(counts)
    tri = ngrams.trigram_counts(counts)
    test = test_trigrams(spark, dataset_dir)
    t = (test.join(tri.withColumnRenamed("cnt", "n3"), ["w1", "w2", "w3"], "left")
         .join(bi.select(F.col("w1"), F.col("w2"), F.col("cnt").alias("c2")), ["w1", "w2"], "left")
         .join(bi.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("cnt").alias("n2")), ["w2", "w3"], "left")
         .join(uni.select(F.col("w1").alias("w2"), F.col("cnt").alias("c1")), ["w2"], "left")
         .join(uni.select(F.col("w1").alias("w3"), F.col("cnt").alias("n1")), ["w3"], "left"))

    def ratio(a: str, b: str) -> Column:
        return F.coalesce(F.try_divide(F.col(a).cast("double"), F.col(b).cast("double")), F.lit(0.0))

    probs = t.select("occ", ratio("n3", "c2").alias("p3"), ratio("n2", "c1").alias("p2"),
                     F.lit(0.0).alias("p1") if c0 == 0 else (F.coalesce(F.col("n1"), F.lit(0)) / F.lit(float(c0))).alias("p1"))
    probs = reusable(probs.where((F.col("p1") + F.col("p2") + F.col("p3")) > 0))
    lam = [1 / 3, 1 / 3, 1 / 3]
    done, ll, converged = 0, None, False
    for done in range(1, iterations + 1):
        mix = F.lit(lam[0]) * F.col("p3") + F.lit(lam[1]) * F.col("p2") + F.lit(lam[2]) * F.col("p1")
        row = probs.agg(
            F.sum(F.col("occ") * F.lit(lam[0]) * F.col("p3") / mix).alias("r3"),
            F.sum(F.col("occ") * F.lit(lam[1]) * F.col("p2") / mix).alias("r2"),
            F.sum(F.col("occ") * F.lit(lam[2]) * F.col("p1") / mix).alias("r1"),
            F.sum(F.col("occ") * F.log(mix)).alias("ll"),
            F.sum("occ").alias("n")).first()
        if not row["n"]:
            break
        new = [row["r3"] / row["n"], row["r2"] / row["n"], row["r1"] / row["n"]]
        ll = row["ll"] / row["n"]
        shift = max(abs(a - b) for a, b in zip(new, lam))
        lam = new
        converged = shift < tolerance
        if converged:
            break
    out = [(float(lam[0]), float(lam[1]), float(lam[2]), int(done), ll, converged)]
    return spark.createDataFrame(out, "lambda3 double, lambda2 double, lambda1 double, iterations int, "
                                      "mean_log_likelihood double, converged boolean")
