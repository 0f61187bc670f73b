"""Attach the six score features to every trigram.

Numerators: N1 = count(w3), N2 = count(w2 w3), N3 = count(w1 w2 w3).
Denominators: C0 = kept tokens, C1 = count(w2), C2 = count(w1 w2).

Plan shape.  A "pair" table joins every bigram (x, y) with the count of its
second word y.  That single table answers both lookups a trigram needs:
joined on (w2, w3) it gives N2 and N1, joined on (w1, w2) it gives C2 and C1.
So a trigram goes through two equi-joins instead of four, both against the
same pair table (whose shuffle the planner can reuse).  C0 is read once from
the count table (a one-row result) and inlined as a literal, so no join is
needed for it.

Skew.  One context or word can carry a large share of all trigrams.  A key
whose count is at least ``total / HOT_FRACTION`` is "hot"; there can be at most
``HOT_FRACTION`` such keys (their counts cannot add up to more than the total),
so the hot-key list has a proven size bound and is broadcast.  A hot key gets a
salt count proportional to its share of the total; its rows on the large side
are spread over that many salts (by a hash of the row, so retries route rows
the same way) and its single lookup row is copied once per salt.  The copies
add at most ``partitions + HOT_FRACTION`` rows, and each join stays one
shuffle join with a linear plan.  When no key is hot the join is a plain
shuffle join.
"""

from __future__ import annotations

from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexicast.functions.scoring import interpolation_weight, stored_score
from lexicast.operators.ngrams import bigram_counts, total_tokens, trigram_counts, unigram_counts

# At most this many keys of a lookup table can be hot.
HOT_FRACTION = 1 << 12

FEATURES = ["n1", "n2", "n3", "c0", "c1", "c2"]


_HELD: ContextVar[list | None] = ContextVar("lexicast_held_caches", default=None)


def reusable(df: DataFrame) -> DataFrame:
    """Keep a table that several branches read (memory, spilling to disk)."""
    if df.storageLevel == StorageLevel.NONE:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        held = _HELD.get()
        if held is not None:
            held.append(df)
    return df


@contextmanager
def held_caches():
    """Collect the tables persisted by ``reusable`` inside the block, for the caller to release."""
    held: list = []
    token = _HELD.set(held)
    try:
        yield held
    finally:
        _HELD.reset(token)


def read_total(counts: DataFrame) -> int:
    """C0 of a mixed-order count table (a single number read on the driver)."""
    return int(total_tokens(counts).first()[0])


def needs_salt(lookup: DataFrame, weight: str, total: int) -> bool:
    """True when some key's share of ``total`` calls for more than one salt."""
    parts = int(lookup.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return total > 0 and bool(lookup.where(F.col(weight) * F.lit(parts) > F.lit(total)).take(1))


def counted_tokens(counts: DataFrame, total: int) -> int:
    """Token occurrences to size salts by: the summed word counts, or ``total`` if larger.

    Saved counts may lack their total; the sum keeps the number of copies bounded.
    """
    summed = unigram_counts(counts).agg(F.sum("cnt")).first()[0]
    return max(total, int(summed or 0))


def salted_join(big: DataFrame, lookup: DataFrame, on: list[tuple[str, str]], weight: str, total: int,
                how: str = "inner", salt: bool | None = None) -> DataFrame:
    """Equi-join (inner or left) of ``big`` with a small-per-key ``lookup``, salting hot keys.

    ``weight`` is a lookup column that bounds how many ``big`` rows share the
    key (an n-gram count bounds the rows of the longer n-grams containing it),
    the same on every lookup row of a key; ``total`` bounds their sum.  Each
    ``big`` row meets the copies of exactly one salt, so a left join keeps its
    meaning.  ``salt`` may pass a known ``needs_salt`` answer to skip the check.
    """
    spark = big.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    lkeys = [r for _, r in on]
    salts = F.ceil(F.col(weight) * F.lit(parts) / F.lit(max(total, 1))).cast("int")
    hot_rows = (lookup.where(F.col(weight) * F.lit(HOT_FRACTION) >= F.lit(total))
                .select(*[F.col(k).alias("__h_" + k) for k in lkeys], F.greatest(salts, F.lit(1)).alias("__salts"))
                .dropDuplicates(["__h_" + k for k in lkeys]))

    def matches(pairs: list[tuple[str, str]]) -> Column:
        cond = None
        for a, b in pairs:
            term = F.col(a) == F.col(b)
            cond = term if cond is None else cond & term
        return cond

    if salt is None:
        salt = needs_salt(lookup, weight, total)
    if not salt:
        plain = big.join(lookup, matches(on), how)
        return plain.select(*big.columns, *[c for c in lookup.columns if c not in lkeys])
    hot = F.broadcast(hot_rows)
    row_hash = F.xxhash64(*[F.col(c) for c in big.columns])
    tagged = (big.join(hot, matches([(lc, "__h_" + rc) for lc, rc in on]), "left")
              .withColumn("__salt", F.when(F.col("__salts").isNull(), F.lit(0))
                          .otherwise(F.pmod(row_hash, F.col("__salts")).cast("int")))
              .select(*big.columns, "__salt"))
    copies = F.when(F.col("__salts").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("__salts") - 1))
    salted = (lookup.join(hot, matches([(k, "__h_" + k) for k in lkeys]), "left")
              .select(*lookup.columns, F.explode(copies).alias("__salt_r")))
    joined = tagged.join(salted, matches(on + [("__salt", "__salt_r")]), how)
    return joined.select(*big.columns, *[c for c in lookup.columns if c not in lkeys])


def pair_table(counts: DataFrame, total: int) -> DataFrame:
    """Every bigram (px, py) with its count ``pc`` and the count ``yc`` of py.

    Kept (memory, then disk): both trigram lookups and their hot-key checks read it.
    """
    bi = bigram_counts(counts).select(F.col("w1").alias("px"), F.col("w2").alias("py"), F.col("cnt").alias("pc"))
    uni = unigram_counts(counts).select(F.col("w1").alias("u"), F.col("cnt").alias("yc"))
    uni = reusable(uni)
    joined = salted_join(bi, uni, [("py", "u")], "yc", total)
    return reusable(joined.select("px", "py", "pc", "yc"))


def _renamed(pairs: DataFrame, prefix: str) -> DataFrame:
    return pairs.select(*[F.col(c).alias(prefix + c) for c in pairs.columns])


def attach_numerators(trigrams: DataFrame, pairs: DataFrame, total: int, salt: bool | None = None) -> DataFrame:
    """Add n1 = count(w3), n2 = count(w2 w3); drops trigrams whose lookup is missing."""
    p = _renamed(pairs, "n_")
    j = salted_join(trigrams, p, [("w2", "n_px"), ("w3", "n_py")], "n_pc", total, salt=salt)
    return j.withColumnRenamed("n_yc", "n1").withColumnRenamed("n_pc", "n2")


def attach_denominators(trigrams: DataFrame, pairs: DataFrame, c0: int, total: int, salt: bool | None = None) -> DataFrame:
    """Add c1 = count(w2), c2 = count(w1 w2) and c0; drops trigrams whose lookup is missing."""
    p = _renamed(pairs, "d_")
    j = salted_join(trigrams, p, [("w1", "d_px"), ("w2", "d_py")], "d_pc", total, salt=salt)
    return (j.withColumnRenamed("d_yc", "c1").withColumnRenamed("d_pc", "c2")
            .withColumn("c0", F.lit(c0).cast("bigint")))


def trigram_numerators(counts: DataFrame) -> DataFrame:
    """Each trigram with n1, n2, n3 (inner lookups: keys without counts are dropped)."""
    counts = reusable(counts)
    total = counted_tokens(counts, read_total(counts))
    tri = trigram_counts(counts).withColumnRenamed("cnt", "n3")
    j = attach_numerators(tri, pair_table(counts, total), total)
    return j.select("w1", "w2", "w3", "n1", "n2", "n3")


def trigram_denominators(counts: DataFrame) -> DataFrame:
    """Each trigram with c0, c1, c2 (inner lookups: keys without counts are dropped)."""
    counts = reusable(counts)
    c0 = read_total(counts)
    total = counted_tokens(counts, c0)
    tri = trigram_counts(counts).select("w1", "w2", "w3")
    j = attach_denominators(tri, pair_table(counts, total), c0, total)
    return j.select("w1", "w2", "w3", "c0", "c1", "c2")


def trigram_features(counts: DataFrame) -> DataFrame:
    """Each trigram whose word and pair lookups all exist, with all six features.

    ``counts`` is read several times (total, pairs, trigrams); pass a persisted
    or written table.
    """
    counts = reusable(counts)
    c0 = read_total(counts)
    total = counted_tokens(counts, c0)
    pairs = pair_table(counts, total)
    salt = needs_salt(bigram_counts(counts), "cnt", total)  # both lookups are keyed by a bigram
    tri = trigram_counts(counts).withColumnRenamed("cnt", "n3")
    j = attach_denominators(attach_numerators(tri, pairs, total, salt), pairs, c0, total, salt)
    return j.select("w1", "w2", "w3", *FEATURES)


def score_features(features: DataFrame) -> DataFrame:
    """Add the stored float score ``p`` to a six-feature table."""
    c = [F.col(x) for x in FEATURES]
    return features.withColumn("p", stored_score(*c))


def add_interpolation_weights(features: DataFrame) -> DataFrame:
    """Add k2 and k3 (natural log, double) from n2 and n3."""
    return (features.withColumn("k2", interpolation_weight(F.col("n2")))
            .withColumn("k3", interpolation_weight(F.col("n3"))))


def merge_features(feature_rows: DataFrame) -> DataFrame:
    """Sum the six counts per trigram over numerator and denominator rows.

    Rows from either side carry zeros for the other side's fields, so a plain
    keyed sum is a full outer merge with zero fill; partial aggregation keeps
    the shuffle at one row per trigram per map task.
    """
    return (feature_rows.groupBy("w1", "w2", "w3")
            .agg(*[F.sum(F.coalesce(F.col(c), F.lit(0))).cast("bigint").alias(c) for c in FEATURES]))


def feature_defects(merged: DataFrame) -> DataFrame:
    """Trigrams whose merged features cannot give a sound score, with the first defect."""
    n1, n2, n3, c0, c1, c2 = (F.col(c) for c in FEATURES)
    consistent = (n3 <= n2) & (n2 <= n1) & (n1 <= c0) & (n3 <= c2) & (c2 <= c1)
    defect = (F.when((c0 == 0) & (c1 == 0) & (c2 == 0), "no_denominator")
              .when((n1 == 0) & (n2 == 0) & (n3 == 0), "no_numerator")
              .when(c0 == 0, "zero_total")
              .when((c1 == 0) | (c2 == 0), "zero_divisor")
              .when(~consistent, "inconsistent"))
    out = merged.withColumn("defect", defect).where(F.col("defect").isNotNull())
    return out.select("w1", "w2", "w3", "defect", *FEATURES)
