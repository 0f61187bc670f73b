"""Jobs over the 3-gram corpus table ``ngram_records`` with the Hebrew token rule.

Each job takes a SparkSession and a dataset folder and returns a DataFrame.
Tokens: split on space/tab/LF/CR/FF runs, strip U+0000-U+0020 from the ends,
keep tokens made only of Hebrew letters (U+05D0-U+05EA) that are not exactly a
stop word (``stop_words`` table).  Every record weighs 1 (the year and count
fields are tokens too, and fail the letter rule); null text gives no tokens.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicast.functions.parsing import corpus_record_fields, corpus_weight_fields
from lexicast.functions.text import full_match, raw_tokens
from lexicast.operators import ngrams
from lexicast.operators.ngrams import COUNTED_PIECES, corpus_counts, ngram_occurrences, with_tokens
from lexicast.operators.features import reusable, salted_join
from lexicast.operators.ranking import best_rows, top_per_group
from lexicast.plans import prediction
from lexicast.profiles import HEBREW_LETTERS, TextProfile, profile_from_table
from lexicast.plans.staged import staged_prediction_build
from lexicast.sources import tsv
from lexicast.sources.tables import fresh_dir, read_table, spread, written


def corpus(spark: SparkSession, dataset_dir: str) -> tuple[DataFrame, TextProfile]:
    """The corpus records and the Hebrew profile with the dataset's stop list."""
    records = spread(read_table(spark, dataset_dir, "ngram_records"))
    profile = profile_from_table(HEBREW_LETTERS, read_table(spark, dataset_dir, "stop_words"))
    return records, profile


def counts(spark: SparkSession, dataset_dir: str) -> DataFrame:
    records, profile = corpus(spark, dataset_dir)
    return corpus_counts(records, "text", profile)


def corpus_ngram_counts(spark: SparkSession, dataset_dir: str, output: str | None = None) -> DataFrame:
    """All 1/2/3-gram counts plus the n = 0 kept-token total, in one pass, also saved as lines.

    The lines go to ``output``, which must not exist, or to a new shared folder.
    """
    found = reusable(counts(spark, dataset_dir))
    tsv.write_lines(tsv.count_lines(found), output or fresh_dir(spark, "counts"))
    return found


def unigram_counts(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return ngrams.unigram_counts(counts(spark, dataset_dir))


def bigram_counts(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return ngrams.bigram_counts(counts(spark, dataset_dir))


def trigram_counts(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return ngrams.trigram_counts(counts(spark, dataset_dir))


def total_tokens(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Kept-token total, computed without the n-gram shuffle: a per-record size sum."""
    records, profile = corpus(spark, dataset_dir)
    tok = with_tokens(records.select("text"), "text", profile)
    return tok.agg(F.coalesce(F.sum(F.size("tokens")), F.lit(0)).cast("bigint").alias("c0"))


def ngram_order_summary(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return ngrams.order_summary(counts(spark, dataset_dir))


def extract_ngrams(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Every n-gram occurrence with its record and the position of its first kept word."""
    records, profile = corpus(spark, dataset_dir)
    tok = with_tokens(records.select("record_id", "text"), "text", profile)
    occ = ngram_occurrences(tok, keep=("record_id",), with_start=True)
    return occ.select("record_id", "n", F.col("start").cast("int").alias("start"), "w1", "w2", "w3")


def build_prediction_table(spark: SparkSession, dataset_dir: str, output: str | None = None) -> DataFrame:
    """Ranked next-word table of the corpus (w1, w2, w3, p, rank), also saved as ordered model lines.

    The lines go to ``output``, which must not exist, or to a new shared folder.
    """
    model = reusable(ranked_model(spark, dataset_dir))
    tsv.write_ordered_model(model, output or fresh_dir(spark, "model"))
    return model


def ranked_model(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return prediction.model_from_counts(counts(spark, dataset_dir))


def top_k_next_words(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """The three best next words of every context."""
    return prediction.top_k(ranked_model(spark, dataset_dir), 3)


def context_score_sums(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Per context: candidates, sum and max of the float scores (no ranking needed)."""
    scored = prediction.scored_trigrams(counts(spark, dataset_dir))
    return prediction.context_score_sums(scored)


def tokenize_records(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Every raw token of every record with its 1-based position, before filtering."""
    records = spread(read_table(spark, dataset_dir, "ngram_records"))
    return ngrams.token_positions(records, "text", keep=("record_id",))


def filter_script_tokens(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Tokens made wholly of Hebrew letters, with their position among all tokens."""
    return tokenize_records(spark, dataset_dir).where(full_match(F.col("token"), HEBREW_LETTERS))


def remove_stop_words(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Hebrew-letter tokens that are not stop words, with their original position."""
    profile = profile_from_table(HEBREW_LETTERS, read_table(spark, dataset_dir, "stop_words"))
    return without_stop_words(filter_script_tokens(spark, dataset_dir), "token", profile)


def without_stop_words(df: DataFrame, col: str, profile: TextProfile) -> DataFrame:
    if not profile.stop_words:
        return df
    return df.where(~F.col(col).isin(sorted(set(profile.stop_words))))


def token_filter_audit(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """How many tokens each filter removes and how many survive (tokens and distinct strings)."""
    records, profile = corpus(spark, dataset_dir)
    stops = read_table(spark, dataset_dir, "stop_words").select(F.col("word").alias("__stop"), F.lit(True).alias("__is_stop"))
    toks = ngrams.token_positions(records, "text")
    # Distinct per (token) first: partial aggregation keeps a hot token to one row per task.
    per_token = toks.groupBy("token").agg(F.count(F.lit(1)).alias("occ"))
    tagged = per_token.join(F.broadcast(stops), per_token["token"] == stops["__stop"], "left")
    outcome = (F.when(~full_match(F.col("token"), profile.token_class), "not_script")
               .when(F.col("__is_stop").isNotNull(), "stop_word").otherwise("kept"))
    agg = (tagged.groupBy(outcome.alias("outcome"))
           .agg(F.sum("occ").alias("tokens"), F.count(F.lit(1)).alias("distinct_tokens")))
    outcomes = spark.createDataFrame([("not_script",), ("stop_word",), ("kept",)], "outcome string")
    return (outcomes.join(F.broadcast(agg), "outcome", "left")
            .select("outcome", F.coalesce("tokens", F.lit(0)).cast("bigint").alias("tokens"),
                    F.coalesce("distinct_tokens", F.lit(0)).cast("bigint").alias("distinct_tokens")))


def stop_word_frequencies(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Occurrences of every stop-list entry as a raw token (0 when absent)."""
    records, _ = corpus(spark, dataset_dir)
    stops = read_table(spark, dataset_dir, "stop_words").select("word").where(F.col("word").isNotNull())
    toks = ngrams.token_positions(records, "text")
    counted = (toks.join(stops.select(F.col("word").alias("token")), "token", "left_semi")
               .groupBy("token").agg(F.count(F.lit(1)).alias("occurrences")))
    return (stops.join(counted, stops["word"] == counted["token"], "left")
            .select("word", F.coalesce("occurrences", F.lit(0)).cast("bigint").alias("occurrences")))


def rejected_token_frequencies(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Tokens the Hebrew-letter rule rejects: occurrences and number of records containing them."""
    records = spread(read_table(spark, dataset_dir, "ngram_records"))
    return rejected_tokens(records, "text", HEBREW_LETTERS)


def rejected_tokens(records: DataFrame, text_col: str, token_class: str) -> DataFrame:
    """Tokens outside ``token_class`` with their occurrences and the records (rows) that hold them.

    Each record's tokens are sorted, so a token that differs from the one before it is
    the record's first; one shuffle by token then gives both counts.
    """
    rejected = F.filter(raw_tokens(F.col(text_col)), lambda t: ~full_match(t, token_class))
    ordered = records.select(F.array_sort(rejected).alias("token"))
    before = F.concat(F.array(F.lit(None).cast("string")), F.col("token")).alias("before")
    pairs = ordered.select(F.inline_outer(F.arrays_zip("token", before))).where(F.col("token").isNotNull())
    return pairs.groupBy("token").agg(F.count(F.lit(1)).alias("occurrences"),
                                      F.count_if(~F.col("token").eqNullSafe(F.col("before"))).alias("records"))


def predecessor_words(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """For each word, its three most frequent predecessors (count desc, then bytes asc)."""
    pairs = ngrams.bigram_counts(counts(spark, dataset_dir)).select(F.col("w2").alias("w"), F.col("w1").alias("prev"), "cnt")
    return best_rows(pairs, ["w"], [F.col("cnt").desc(), F.col("prev").asc()], 3).select("w", "prev", "cnt", "rank")


def dedup_corpus_records(spark: SparkSession, dataset_dir: str, output: str | None = None) -> DataFrame:
    """One row per distinct non-null text, under the smallest record_id among its copies, saved as a table."""
    folder = output or fresh_dir(spark, "distinct-records")
    dedup_records(read_table(spark, dataset_dir, "ngram_records")).write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


def dedup_records(records: DataFrame) -> DataFrame:
    """The distinct texts; most are new to a task, so they fill its memory, and it is given a small part of the table."""
    return (spread(records, COUNTED_PIECES).where(F.col("text").isNotNull())
            .groupBy("text").agg(F.min("record_id").alias("record_id"))
            .select("record_id", "text"))


def weighted_counts(spark: SparkSession, dataset_dir: str) -> DataFrame:
    records, profile = corpus(spark, dataset_dir)
    fields = corpus_weight_fields(F.col("text"))
    parsed = records.select(fields["ok"].alias("ok"), fields["ngram"].alias("ngram"),
                            fields["match_count"].alias("match_count")).where(F.col("ok"))
    return corpus_counts(parsed, "ngram", profile, weight_col="match_count")


def weighted_ngram_counts(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """N-gram counts where each occurrence adds its record's match count."""
    return weighted_counts(spark, dataset_dir)


def weighted_prediction_table(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Ranked next-word table from match-count-weighted counts; n-grams that weigh nothing are left out."""
    return prediction.model_from_counts(weighted_counts(spark, dataset_dir).where((F.col("n") == 0) | (F.col("cnt") > 0)))


def dated_records(records: DataFrame) -> DataFrame:
    """(year, ngram, match_count) of the well-formed corpus records."""
    fields = corpus_weight_fields(F.col("text"))
    return records.where(fields["ok"]).select(F.get(F.split("text", "\t"), F.lit(1)).cast("int").alias("year"),
                                              fields["ngram"].alias("ngram"), fields["match_count"].alias("match_count"))


def decade(year: str = "year") -> Column:
    return (F.floor(F.col(year) / 10) * 10).cast("int").alias("decade")


def decade_collocations(spark: SparkSession, dataset_dir: str, best: int = 100) -> DataFrame:
    """Each decade's most strongly associated word pairs; occurrences weigh their record's match count."""
    records, profile = corpus(spark, dataset_dir)
    dated = dated_records(records).select(decade(), "ngram", "match_count")
    occ = ngram_occurrences(with_tokens(dated, "ngram", profile), weight_col="match_count", keep=("decade",))
    pairs = occ.where(F.col("n") == 2).groupBy("decade", "w1", "w2").agg(F.sum("w").alias("cnt"))
    return collocations(pairs, best)


def collocations(pairs: DataFrame, best: int) -> DataFrame:
    """The ``best`` pairs of each decade by log-likelihood ratio, among those more frequent than chance.

    ``pairs`` has one row per (decade, w1, w2) with its ``cnt``.  A word in many pairs is
    looked up by a salted join; only the totals of decades, at most a thousand, are broadcast.
    """
    pairs = reusable(pairs)
    rows, joined = pairs.count(), pairs
    for word, total in (("w1", "first"), ("w2", "second")):
        words = (pairs.groupBy(F.col("decade").alias("d"), F.col(word).alias("word"))
                 .agg(F.sum("cnt").alias(total), F.count(F.lit(1)).alias("pairs")))
        joined = salted_join(joined, words, [("decade", "d"), (word, "word")], "pairs", rows).drop("pairs")
    totals = pairs.groupBy("decade").agg(F.sum("cnt").alias("n"))
    cnt, first, second, n = (F.col(c).cast("decimal(18,0)") for c in ("cnt", "first", "second", "n"))
    known = joined.join(F.broadcast(totals), "decade").where(cnt * n > first * second)

    def cell(seen: str, row: str, column: str) -> Column:
        o, r, c, n = (F.expr(x).cast("double") for x in (seen, row, column, "n"))
        return F.when(o > 0, o * F.log(o * n / (r * c))).otherwise(0.0)

    ratio = 2 * (cell("cnt", "first", "second") + cell("first - cnt", "first", "n - second")
                 + cell("second - cnt", "n - first", "second") + cell("n - first - second + cnt", "n - first", "n - second"))
    scored = known.select("decade", "w1", "w2", "cnt", F.round(ratio, 3).alias("llr"))
    ranked = best_rows(scored, ["decade"], [F.col("llr").desc(), F.col("w1").asc(), F.col("w2").asc()], best)
    return ranked.select("decade", "w1", "w2", "cnt", "llr", "rank")


def approx_distinct_ngrams(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """HyperLogLog estimates of distinct n-grams per order; no n-gram shuffle at all."""
    records, profile = corpus(spark, dataset_dir)
    occ = ngram_occurrences(with_tokens(records.select("text"), "text", profile))
    est = occ.groupBy("n").agg(F.approx_count_distinct(F.struct("w1", "w2", "w3"), rsd=0.01).alias("est"))
    orders = spark.createDataFrame([(1,), (2,), (3,)], "n int")
    return (orders.join(F.broadcast(est), "n", "left")
            .select("n", F.coalesce("est", F.lit(0)).cast("double").alias("approx_distinct")))


def heavy_hitter_trigrams(spark: SparkSession, dataset_dir: str, share: float = 0.001) -> DataFrame:
    """Trigrams holding at least ``share`` of all trigram occurrences, with their counts."""
    records, profile = corpus(spark, dataset_dir)
    occ = ngram_occurrences(with_tokens(records.select("text"), "text", profile)).where(F.col("n") == 3)
    return frequent_trigrams(occ.select("w1", "w2", "w3"), share)


def frequent_trigrams(occurrences: DataFrame, share: float) -> DataFrame:
    """(w1, w2, w3, est_count) of the trigrams that make up at least ``share`` of the rows.

    A sketch of frequent items, merged from all tasks, names the candidates: at most
    ``2 / share``, and none too few, as its error is far below ``share``.  Only these are
    then counted exactly, so rare trigrams are never shuffled.
    """
    most = math.ceil(2 / share)
    found = occurrences.agg(F.count("*").alias("rows"), F.expr(f"approx_top_k(concat_ws(' ', w1, w2, w3), {most}, {8 * most})").alias("top"))
    found = written(found, "frequent-trigrams")
    rows = found.first()["rows"]
    words = F.split("item.item", " ")
    candidates = found.select(F.explode("top").alias("item")).select(*[F.get(words, F.lit(i)).alias(f"w{i + 1}") for i in range(3)])
    return (occurrences.join(F.broadcast(candidates), ["w1", "w2", "w3"]).groupBy("w1", "w2", "w3")
            .agg(F.count("*").cast("double").alias("est_count")).where(F.col("est_count") >= share * rows))


def context_fanout_quantiles(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of distinct next words per context."""
    tri = ngrams.trigram_counts(counts(spark, dataset_dir))
    fanout = tri.groupBy("w1", "w2").agg(F.count(F.lit(1)).alias("fanout"))
    qs = [0.5, 0.9, 0.99]
    est = fanout.agg(F.percentile_approx("fanout", qs, 10000).alias("v"))
    none = F.array(*[F.lit(None).cast("bigint") for _ in qs])  # an empty corpus has no contexts
    return (est.select(F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.coalesce("v", none).alias("fanout"))))
            .select(F.col("q").cast("double").alias("q"), F.col("fanout").cast("double").alias("fanout")))


def sampled_prediction_table(spark: SparkSession, dataset_dir: str, fraction: float = 0.1,
                             seed: int = 20090715) -> DataFrame:
    """Quick ranked next-word table from a seeded random tenth of the corpus records."""
    profile = profile_from_table(HEBREW_LETTERS, read_table(spark, dataset_dir, "stop_words"))
    sample = sampled_records(read_table(spark, dataset_dir, "ngram_records"), fraction, seed)
    return prediction.model_from_counts(corpus_counts(spread(sample), "text", profile))


def sampled_records(records: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Records chosen by a hash of their id: the same ones however the table is split."""
    return records.where(F.pmod(F.xxhash64("record_id", F.lit(seed)), F.lit(1_000_000)) < int(fraction * 1_000_000))


def greedy_continuations(spark: SparkSession, dataset_dir: str, steps: int = 5) -> DataFrame:
    """Extend every context with its best next word, up to ``steps`` words."""
    scored = prediction.scored_trigrams(counts(spark, dataset_dir)).select("w1", "w2", "w3", "p")
    return continuations(top_per_group(scored, ["w1", "w2"], "p", "w3"), steps)


def continuations(best: DataFrame, steps: int) -> DataFrame:
    """Follow each context's best-next-word chain for up to ``steps`` words.

    ``best`` has one row per context (w1, w2, w3).  Each step looks up the next
    word of every chain end.  Many chains can end in the same pair, so the
    lookup table carries each pair's exact fan-in (number of chains ending
    there) and the step is a salted join on it; a chain that finds no next
    word keeps its end and so stays stopped.  Each step's state is
    checkpointed, so the plan does not grow with the number of steps.
    """
    best = reusable(best)
    nxt = best.select(F.col("w1").alias("k1"), F.col("w2").alias("k2"), F.col("w3").alias("nx"))
    state = best.select("w1", "w2", F.col("w2").alias("a"), F.col("w3").alias("b"), F.array("w3").alias("words"))
    chains = best.count()
    for _ in range(steps - 1):
        fanin = state.groupBy("a", "b").agg(F.count(F.lit(1)).alias("fanin"))
        lookup = (fanin.join(nxt, (fanin["a"] == nxt["k1"]) & (fanin["b"] == nxt["k2"]), "left")
                  .select(F.col("a").alias("la"), F.col("b").alias("lb"), "nx", "fanin"))
        j = salted_join(state, lookup, [("a", "la"), ("b", "lb")], "fanin", chains)
        go = F.col("nx").isNotNull()
        state = j.select("w1", "w2",
                         F.when(go, F.col("b")).otherwise(F.col("a")).alias("a"),
                         F.when(go, F.col("nx")).otherwise(F.col("b")).alias("b"),
                         F.when(go, F.concat("words", F.array("nx"))).otherwise(F.col("words")).alias("words"))
        state = state.checkpoint()
    return state.select("w1", "w2", F.array_join("words", " ").alias("continuation"),
                        F.size("words").cast("int").alias("length"))


def validate_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split corpus records into typed valid rows and a quarantine of the rest (nulls included)."""
    f = corpus_record_fields(F.col("text"))
    tagged = records.select("record_id", "text", *[f[c].alias(c) for c in
                                                   ("ok", "ngram", "year", "match_count", "page_count", "volume_count")])
    valid = tagged.where(F.col("ok")).select("record_id", "ngram", "year", "match_count", "page_count", "volume_count")
    quarantine = tagged.where(~F.col("ok")).select("record_id", "text")
    return valid, quarantine


def corpus_record_validation(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Typed valid records, written to a table beside a quarantine table of the rest."""
    records = spread(read_table(spark, dataset_dir, "ngram_records"))
    valid, quarantine = validate_records(records)
    out = fresh_dir(spark, "validated")
    valid.write.mode("errorifexists").parquet(f"{out}/valid")
    quarantine.write.mode("errorifexists").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/valid")


def resume_prediction_build(spark: SparkSession, dataset_dir: str, run_dir: str | None = None) -> DataFrame:
    """The corpus-to-model build as saved stages under ``run_dir`` (resumed if it exists)."""
    records, profile = corpus(spark, dataset_dir)
    return staged_prediction_build(spark, records, "text", profile, run_dir or fresh_dir(spark, "staged-build"))
