"""Worked examples with known counts, features and scores."""

from pyspark.sql import functions as F

from lexicast import profiles
from lexicast.operators import features as feat
from lexicast.operators.ngrams import corpus_counts
from lexicast.plans.prediction import model_from_counts, scored_trigrams

GOLDEN = ["w1 w2 w3 w1 w2 w3", "w2 w2", "w1 w1 w3", "w1", "w3"]

# Made-up three-word records of Hebrew letters; some words and pairs repeat.
HEBREW_SAMPLE = ["בגדט זחטכ לסנפ", "בגדט זחטכ מנסק", "טטפז בגדט זחטכ", "קרצג קרצג דזטפ", "מפסג נצטד רקבז", "נצטד רקבז מפסג"]


def records(spark, lines):
    return spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "record_id long, text string")


def f32(x):
    import struct
    return struct.unpack("f", struct.pack("f", x))[0]


def test_golden_counts(spark):
    c = corpus_counts(records(spark, GOLDEN), "text", profiles.permissive())
    got = {(r.n, r.w1, r.w2, r.w3): r.cnt for r in c.collect()}
    assert got == {
        (0, None, None, None): 13,
        (1, "w1", None, None): 5, (1, "w2", None, None): 4, (1, "w3", None, None): 4,
        (2, "w1", "w1", None): 1, (2, "w1", "w2", None): 2, (2, "w1", "w3", None): 1,
        (2, "w2", "w2", None): 1, (2, "w2", "w3", None): 2, (2, "w3", "w1", None): 1,
        (3, "w1", "w1", "w3"): 1, (3, "w1", "w2", "w3"): 2, (3, "w2", "w3", "w1"): 1, (3, "w3", "w1", "w2"): 1,
    }


def test_golden_features_and_scores(spark):
    c = corpus_counts(records(spark, GOLDEN), "text", profiles.permissive())
    rows = {(r.w1, r.w2, r.w3): tuple(r)[3:] for r in scored_trigrams(c).collect()}
    assert rows[("w1", "w1", "w3")] == (4, 1, 1, 13, 5, 1, f32(0.71779764))
    assert rows[("w1", "w2", "w3")] == (4, 2, 2, 13, 4, 2, f32(0.8186083))
    assert rows[("w2", "w3", "w1")] == (5, 1, 1, 13, 4, 2, f32(0.42573166))
    assert rows[("w3", "w1", "w2")] == (4, 2, 1, 13, 5, 1, f32(0.7661509))


def test_hebrew_sample(spark):
    from collections import Counter
    from math import log

    split = [tuple(line.split(" ")) for line in HEBREW_SAMPLE]
    words, pairs = Counter(w for r in split for w in r), Counter(p for r in split for p in (r[:2], r[1:]))
    c = corpus_counts(records(spark, HEBREW_SAMPLE), "text", profiles.hebrew())
    assert c.where("n = 0").first().cnt == 18 and c.where("n = 1").count() == len(words)
    scores = {(r.w1, r.w2, r.w3): r.p for r in model_from_counts(c).collect()}
    assert len(scores) == len(split)
    for w1, w2, w3 in split:
        k2, k3 = ((log(n + 1) + 1) / (log(n + 1) + 2) for n in (pairs[w2, w3], 1))
        expected = (k3 / pairs[w1, w2] + (1 - k3) * k2 * pairs[w2, w3] / words[w2] + (1 - k3) * (1 - k2) * words[w3] / 18)
        assert abs(scores[w1, w2, w3] - expected) < 1e-6


def test_ranking_within_context(spark):
    lines = ["a b c", "a b c", "a b d", "a b e", "x b d"]
    c = corpus_counts(records(spark, lines), "text", profiles.TextProfile("[a-z]"))
    got = [tuple(r) for r in model_from_counts(c).orderBy("w1", "w2", "rank").collect()]
    assert got == [("a", "b", "c", f32(0.43995374), 1), ("a", "b", "d", f32(0.27374172), 2),
                   ("a", "b", "e", f32(0.21305127), 3), ("x", "b", "d", f32(0.74525714), 1)]


def test_ties_break_by_next_word(spark):
    c = corpus_counts(records(spark, ["a b d", "a b c"]), "text", profiles.TextProfile("[a-z]"))
    got = [(r.w3, r.rank) for r in model_from_counts(c).orderBy("rank").collect()]
    assert got == [("c", 1), ("d", 2)]


def test_score_above_0999_sorts_first(spark):
    c = corpus_counts(records(spark, ["a " * 5000 + "b"]), "text", profiles.TextProfile("[a-z]"))
    got = [(r.w3, r.p, r.rank) for r in model_from_counts(c).orderBy("rank").collect()]
    assert got == [("a", f32(0.99979997), 1), ("b", f32(2.0001964e-4), 2)]


def test_two_token_corpus_gives_counts_but_no_model(spark):
    c = corpus_counts(records(spark, ["a b"]), "text", profiles.TextProfile("[a-z]"))
    assert c.where("n = 2").count() == 1
    assert model_from_counts(c).count() == 0


def test_merging_features(spark):
    from lexicast.sources.tsv import features_from_lines

    lines = spark.createDataFrame([
        ("f/numerators/part-r-00000", "w1 w2 w3\t4 2 2 0 0 0"),
        ("f/denominators/part-r-00000", "w1 w2 w3\t0 0 0 13 4 2"),
        ("f/denominators/part-r-00000", "x y z\t0 0 0 13 4 2"),
        ("f/numerators/part-r-00000", "q r s\t1 1 1 0 0 0"),
    ], "path string, line string")
    merged = feat.merge_features(features_from_lines(lines, keep_path=False))
    got = {(r.w1, r.w2, r.w3): r.p for r in feat.score_features(merged).collect()}
    assert got == {("w1", "w2", "w3"): f32(0.8186083), ("x", "y", "z"): 0.0, ("q", "r", "s"): None}


def test_missing_lower_counts_drop_the_trigram(spark):
    c = corpus_counts(records(spark, GOLDEN), "text", profiles.permissive())
    without = c.where(~((F.col("n") == 2) & (F.col("w1") == "w3") & (F.col("w2") == "w1")))
    got = sorted((r.w1, r.w2, r.w3) for r in scored_trigrams(without).collect())
    assert got == [("w1", "w1", "w3"), ("w1", "w2", "w3")]
