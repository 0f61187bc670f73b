"""N-gram extraction and counting.

Counts live in one mixed-order table ``(n, w1, w2, w3, cnt)``: n is 1-3 for
n-grams (unused word columns NULL) and 0 for the single row holding the number
of kept tokens.  All orders and the total come out of one scan and one shuffle:
every kept token position emits up to three n-gram keys and each record one
total row, and a partial (map-side) aggregate collapses repeated keys before
the exchange, so a very frequent word or context never ships more than one row
per map task.

N-grams are formed after filtering (so they bridge dropped tokens) and never
cross records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexicast.functions.text import kept_tokens, raw_tokens
from lexicast.profiles import TextProfile

KEY = ["n", "w1", "w2", "w3"]

#: Tasks per partition of running text whose n-grams are counted: most of them are new, so they fill a task's memory.
COUNTED_PIECES = 8


def with_tokens(records: DataFrame, text_col: str, profile: TextProfile, out: str = "tokens") -> DataFrame:
    """Add the record's kept tokens as an array column ``out``, in one projection."""
    return records.withColumn(out, kept_tokens(F.col(text_col), profile.token_class, profile.stop_words))


def word_windows(tokens: Column) -> Column:
    """Array of (a, b, c) structs: each token with its next two (NULL past the end)."""
    k = F.size(tokens)
    return F.arrays_zip(
        tokens.alias("a"),
        F.slice(tokens, 2, F.greatest(k - 1, F.lit(0))).alias("b"),
        F.slice(tokens, 3, F.greatest(k - 2, F.lit(0))).alias("c"),
    )


def ngram_occurrences(records: DataFrame, tokens_col: str = "tokens", weight_col: str | None = None,
                      keep: tuple[str, ...] = (), with_start: bool = False, with_total: bool = False) -> DataFrame:
    """One row per n-gram occurrence: ``n, w1, w2, w3`` and ``w`` (the weight).

    ``keep`` carries record columns along; ``with_start`` adds the 1-based
    position of the first word; ``with_total`` adds one n = 0 row per record,
    weighted by its number of kept tokens, so that a following sum yields the
    kept-token total in the same aggregate.
    """
    weight = F.col(weight_col).cast("bigint") if weight_col else F.lit(1).cast("bigint")
    tokens = F.col(tokens_col)
    base = records.select(*keep, weight.alias("w"), F.size(tokens).cast("bigint").alias("__k"),
                          word_windows(tokens).alias("__win"))
    # The outer generators keep the optimizer from inferring a "non-empty" filter
    # that it would push below the scan, re-evaluating the tokenizer there; the
    # NULL row of an empty record is dropped by the ``a`` check below instead.
    if with_start:
        pos = base.select(*keep, "w", "__k", F.posexplode_outer("__win").alias("__i", "__s"))
        pos = pos.select(*keep, "w", "__k", (F.col("__i") + 1).alias("start"), "__s.*")
        extra = ["start"]
    else:
        pos = base.select(*keep, "w", "__k", F.inline_outer("__win"))
        extra = []
    a, b, c, w = F.col("a"), F.col("b"), F.col("c"), F.col("w")
    null = F.lit(None).cast("string")

    def gram(n: int, w1: Column, w2: Column, w3: Column, present: Column, weight: Column) -> Column:
        return F.struct(F.lit(n).alias("n"), w1.alias("w1"), w2.alias("w2"), w3.alias("w3"),
                        present.alias("__ok"), weight.alias("w"))

    grams = [
        gram(1, a, null, null, F.lit(True), w),
        gram(2, a, b, null, b.isNotNull(), w),
        gram(3, a, b, c, c.isNotNull(), w),
    ]
    if with_total:
        # The last position of a record (no next word) carries the record's token count.
        grams.insert(0, gram(0, null, null, null, b.isNull(), w * F.col("__k")))
    out = pos.where(a.isNotNull()).select(*keep, *extra, F.inline(F.array(*grams)))
    return out.where(F.col("__ok")).drop("__ok")


def summed_occurrences(occurrences: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Add up ``w`` as ``cnt`` per n-gram and the columns ``by``.

    The words of an n-gram are joined for the aggregate (no token holds a line feed):
    one string takes less memory, and less room in the shuffle, than three.
    """
    joined = F.concat_ws("\n", "w1", "w2", "w3").alias("__words")
    summed = occurrences.select(*by, "n", joined, "w").groupBy(*by, "n", "__words").agg(F.sum("w").alias("cnt"))
    n, words = F.col("n"), F.col("__words")
    first_two = F.substring_index(words, "\n", 2)
    return summed.select(*by, "n", F.when(n >= 1, F.substring_index(words, "\n", 1)).alias("w1"),
                         F.when(n >= 2, F.substring_index(first_two, "\n", -1)).alias("w2"),
                         F.when(n >= 3, F.substring_index(words, "\n", -1)).alias("w3"), "cnt")


def count_ngrams(records: DataFrame, tokens_col: str = "tokens", weight_col: str | None = None) -> DataFrame:
    """Mixed-order counts with the n = 0 total, from records with a token array.

    A zero-weight seed row guarantees the total row exists (0) for an empty corpus.
    """
    occ = ngram_occurrences(records, tokens_col, weight_col, with_total=True)
    spark = records.sparkSession
    seed = spark.createDataFrame([(0, None, None, None, 0)], "n int, w1 string, w2 string, w3 string, w bigint")
    return summed_occurrences(occ.unionByName(seed))


def corpus_counts(records: DataFrame, text_col: str, profile: TextProfile, weight_col: str | None = None) -> DataFrame:
    """Tokenize records and count all n-gram orders plus the total in one pass."""
    return count_ngrams(with_tokens(records, text_col, profile), "tokens", weight_col)


def select_order(counts: DataFrame, n: int) -> DataFrame:
    """Rows of one order from a mixed-order count table."""
    return counts.where(F.col("n") == n)


def unigram_counts(counts: DataFrame) -> DataFrame:
    return select_order(counts, 1).select("w1", "cnt")


def bigram_counts(counts: DataFrame) -> DataFrame:
    return select_order(counts, 2).select("w1", "w2", "cnt")


def trigram_counts(counts: DataFrame) -> DataFrame:
    return select_order(counts, 3).select("w1", "w2", "w3", "cnt")


def total_tokens(counts: DataFrame) -> DataFrame:
    """One-row table ``c0``: the kept-token total (0 when the table has no total row)."""
    return counts.where(F.col("n") == 0).agg(F.coalesce(F.sum("cnt"), F.lit(0)).cast("bigint").alias("c0"))


def order_summary(counts: DataFrame) -> DataFrame:
    """Distinct n-grams and occurrences per order 1-3 (zeros for an empty order)."""
    spark = counts.sparkSession
    orders = spark.createDataFrame([(1,), (2,), (3,)], "n int")
    per = (counts.where(F.col("n") >= 1)
           .groupBy("n").agg(F.count(F.lit(1)).alias("distinct"), F.sum("cnt").alias("occurrences")))
    return (orders.join(F.broadcast(per), "n", "left")
            .select("n", F.coalesce("distinct", F.lit(0)).cast("bigint").alias("distinct"),
                    F.coalesce("occurrences", F.lit(0)).cast("bigint").alias("occurrences")))


def merge_counts(*tables: DataFrame) -> DataFrame:
    """Add count tables key by key (partial aggregation before the shuffle)."""
    union = tables[0].select(*KEY, "cnt")
    for t in tables[1:]:
        union = union.unionByName(t.select(*KEY, "cnt"))
    return union.groupBy(*KEY).agg(F.sum("cnt").cast("bigint").alias("cnt"))


def index_by_last_word(counts: DataFrame) -> DataFrame:
    """Key each n-gram by its words in reverse order: what precedes each word."""
    c = counts.where(F.col("n") >= 1)
    last = F.coalesce("w3", "w2", "w1")
    return c.select(F.concat_ws(" ", "w3", "w2", "w1").alias("rkey"), last.alias("last_word"), "n", "cnt")


def index_by_middle_word(counts: DataFrame) -> DataFrame:
    """Key each n-gram with its first two words swapped: what surrounds each word."""
    c = counts.where(F.col("n") >= 1)
    return c.select(F.concat_ws(" ", "w2", "w1", "w3").alias("mkey"), "n", "cnt")


def token_positions(records: DataFrame, text_col: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per raw token: ``pos`` (1-based among the record's tokens) and ``token``."""
    exploded = records.select(*keep, F.posexplode(raw_tokens(F.col(text_col))).alias("__i", "token"))
    return exploded.select(*keep, (F.col("__i") + 1).cast("int").alias("pos"), "token")
