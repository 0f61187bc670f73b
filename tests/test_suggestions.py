"""Suggestions for contexts that the model lacks, against brute force over made-up corpora."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lexicast.operators import suggestions
from lexicast.operators.misspellings import ends_as_given, near_contexts, near_words
from lexicast.operators.ngrams import count_ngrams
from lexicast.operators.ranking import best_rows
from lexicast.plans import prediction


def one_edit(a, b):
    swaps = {a[:i] + a[i + 1] + a[i] + a[i + 2:] for i in range(len(a) - 1)}
    shorter, longer = sorted((a, b), key=len)
    return a != b and (b in swaps or len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1
                       or len(longer) == len(shorter) + 1 and any(longer[:i] + longer[i + 1:] == shorter for i in range(len(longer))))


def test_near_words_are_one_edit_apart(spark):
    rng = random.Random(4)
    words = {"".join(rng.choices("abא𐍈", k=rng.randrange(7))) for _ in range(250)} | {"x" * 400, "x" * 399, "x" * 399 + "y"}
    table = spark.createDataFrame([(w,) for w in words], "word string")
    got = {tuple(r) for r in near_words(table, table).collect()}
    assert got == {(a, b) for a in words for b in words if one_edit(a, b)}


def test_nearest_context_wins(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abc", k=rng.randrange(1, 5))) for _ in range(60)]
    known = {(rng.choice(words), rng.choice(words)): rng.randrange(1, 4) for _ in range(150)}
    asked = {(rng.choice(words), rng.choice(words)) for _ in range(200)} - known.keys()
    starts = spark.createDataFrame([(*c, n) for c, n in known.items()], "w1 string, w2 string, started long")
    got = {(r.w1, r.w2): (r.near_w1, r.near_w2, r.edits) for r in near_contexts(
        spark.createDataFrame(list(asked), "w1 string, w2 string"), starts).collect()}
    expected = {}
    for a, b in asked:
        near = [((a != x) + (b != y), -n, x, y) for (x, y), n in known.items()
                if (a == x or one_edit(a, x)) and (b == y or one_edit(b, y))]
        if near:
            edits, _, x, y = min(near)
            expected[a, b] = (x, y, edits)
    assert got == expected


def test_known_second_words_do_not_multiply(spark):
    """However many second words are near a supplied one, a known first word has one row for it: the best."""
    starts = spark.createDataFrame([("a", f"wor{c}", n) for n, c in enumerate("bcefgh")] + [("a", "word", 1)], "w1 string, w2 string, started long")
    near = near_words(spark.createDataFrame([("word",), ("worx",)], "word string"), starts.select(F.col("w2").alias("word")))
    got = {(r.w1, r.w2): tuple(r.end) for r in ends_as_given(starts, near).collect() if r.w2 in ("word", "worx")}
    assert got == {("a", "word"): (0, -1, "a", "word"), ("a", "worx"): (1, -5, "a", "worh")}
    assert ends_as_given(starts, near).count() == 8


@pytest.mark.parametrize("band", [2, 3, 256])
def test_free_places_are_the_first_gaps(spark, monkeypatch, band):
    monkeypatch.setattr(suggestions, "BAND", band)
    rng = random.Random(band)
    held = {f"w{i}": set(rng.sample(range(1, 40), rng.randrange(1, 39))) | set(range(1, i)) for i in range(1, 40)}
    table = spark.createDataFrame([(w, p) for w, ps in held.items() for p in ps], "w2 string, place int")
    got = {(r.w2, r.place) for r in suggestions.free_places(table, 5).collect()}
    assert got == {(w, p) for w, ps in held.items() for p in [p for p in range(1, 80) if p not in ps][:5]}


def test_every_unseen_row_gets_its_suggestions(spark):
    records = spark.createDataFrame([(t.split(),) for t in ["a b c", "a b d", "b c d", "c c c", "d"] * 2], "tokens array<string>")
    asked = [(1, "a", "b"), (2, "x", "b"), (3, None, "b"), (4, "a", None), (5, "a", "unknown"), (6, "d", "d"), (2, "x", "b")]
    got = suggestions.suggest_for_unseen(spark.createDataFrame(asked, "context_id long, w1 string, w2 string"), count_ngrams(records), 2).collect()
    assert Counter(r.context_id for r in got) == {2: 4, 3: 2, 4: 2, 5: 2, 6: 2}
    assert {(r.rank, r.w3) for r in got if r.context_id == 2} == {(1, "c"), (2, "d")}
    assert [r.w3 for r in sorted((r for r in got if r.context_id == 4), key=lambda r: r.rank)] == ["c", "b"]


def test_suggestions_from_an_empty_corpus(spark):
    empty = count_ngrams(spark.createDataFrame([], "tokens array<string>"))
    contexts = spark.createDataFrame([(1, "a", "b")], "context_id long, w1 string, w2 string")
    assert suggestions.suggest_for_unseen(contexts, empty).collect() == []
    saved = suggestions.typing_savings(prediction.model_from_counts(empty), spark.createDataFrame([], "w1 string, w2 string, w3 string, occ long"))
    assert tuple(saved.first()) == (0, 0, 0, None)


def test_typing_stops_when_a_word_is_shown(spark):
    words = ["aaa", "aab", "ab", "abc", "abd", "abde", "b"]
    model = spark.createDataFrame([("x", "y", w, 1.0 / r, r) for r, w in enumerate(words, 1)], "w1 string, w2 string, w3 string, p float, rank int")
    test = spark.createDataFrame([("x", "y", w, 2) for w in words] + [("x", "z", "abc", 1)], "w1 string, w2 string, w3 string, occ long")
    row = suggestions.typing_savings(model, test).first()
    # Shown at once: the first three. "abc" after "ab", "abd" after "ab", "abde" after "abd", "b" after "b"; "x z" is unknown.
    assert (row.test_trigrams, row.letters, row.typed) == (15, 2 * 19 + 3, 2 * (2 + 2 + 3 + 1) + 3)


def test_best_rows_limits_groups_before_the_shuffle(spark):
    rows = best_rows(spark.range(1000).withColumn("g", F.col("id") % 3), ["g"], [F.col("id").desc()], 2)
    assert sorted((r.g, r.rank, r.id) for r in rows.collect()) == [(0, 1, 999), (0, 2, 996), (1, 1, 997), (1, 2, 994), (2, 1, 998), (2, 2, 995)]
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "row_number(), 2, Partial" in plan and "row_number(), 2, Final" in plan
