"""Word classes: the gain of a move against a full recount, and near-optimal classes of made-up text."""

import random
from collections import Counter

import numpy as np

from lexicast.operators.word_classes import best_move, quality, word_classes


def matrix(pairs, of, classes):
    out = np.zeros((classes, classes))
    for (a, b), n in pairs.items():
        out[of[a], of[b]] += n
    return out


def vectors(pairs, of, word, classes):
    after, before = np.zeros(classes), np.zeros(classes)
    for (a, b), n in pairs.items():
        after[of[b]] += n * (a == word)
        before[of[a]] += n * (b == word)
    return after, before, float(pairs.get((word, word), 0))


def test_best_move_equals_a_recount(spark):
    rng = random.Random(1)
    pairs = {(a, b): n for a in range(12) for b in range(12) if (n := rng.randrange(4))}
    of = [rng.randrange(4) for _ in range(12)]
    between = matrix(pairs, of, 4)
    for word in range(12):
        best, rise = best_move(between, of[word], *vectors(pairs, of, word, 4))
        rises = [quality(matrix(pairs, of[:word] + [c] + of[word + 1:], 4)) - quality(between) for c in range(4)]
        assert abs(rise - max(rises)) < 1e-9 and abs(rises[best] - rise) < 1e-9


def test_classes_are_nearly_optimal(spark):
    rng = random.Random(6)
    # Made-up text in which three kinds of words take turns.
    text = [f"{'abc'[i % 3]}{min(rng.randrange(12), rng.randrange(12))}" for i in range(6000)]
    pairs, counts = Counter(zip(text, text[1:])), Counter(text)
    counts["alone"] = 1
    rows = word_classes(spark.createDataFrame(list(counts.items()), "word string, cnt long"),
                        spark.createDataFrame([(a, b, n) for (a, b), n in pairs.items()], "w1 string, w2 string, cnt long"), 5).collect()
    assert {r.word: r.cnt for r in rows} == counts and len(rows) == len(counts)
    of = {r.word: r.class_id for r in rows}
    assert set(of.values()) <= set(range(5))
    between = matrix(pairs, of, 5)
    rises = sum(best_move(between, of[w], *vectors(pairs, of, w, 5))[1] for w in counts if w != "alone")
    assert rises <= 0.01 * quality(between)


def test_empty_tables(spark):
    words, pairs = spark.createDataFrame([("a", 2)], "word string, cnt long"), spark.createDataFrame([], "w1 string, w2 string, cnt long")
    assert [(r.word, r.cnt) for r in word_classes(words, pairs, 3).collect()] == [("a", 2)]
    assert word_classes(words.where("false"), pairs, 3).collect() == []
