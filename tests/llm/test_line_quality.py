import itertools
import re

import numpy as np

from lexicast.llm import line_quality as lq


def brute_counts(text):
    """The base counts, straight from their definitions."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = text.split("\n")
    dups = sum(bool(re.search(r"[^\x20\x09-\x0D]", x)) and x in lines[:i] for i, x in enumerate(lines))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dups, len(inside),
            len(words) < 20 or 100 * len(inside) > 30 * len(words))


TEXTS = [None, "", "\n\n", "a", "é\x1cü\x85 b c", "one two " * 30, " ".join(map(str, range(40))),
         " ".join(map(str, range(30))) + "\n" + " ".join(map(str, range(12))), "# | x\n# | x\n \n \nlast line.",
         "a b c d e f g h i a b c d e f g h " + " ".join("xyz%d" % i for i in range(60))]


def test_base_counts_equal_their_definitions(spark):
    rows = [(i, t, "other") for i, t in enumerate(TEXTS)] + [(0, TEXTS[5], "repeated row")]
    df = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    got = lq.with_quality(df, lq.fit_field([])).collect()
    assert len(got) == len(rows)
    for row in got:
        assert tuple(row.quality)[:6] == brute_counts(row.text), row.text


def test_viterbi_finds_the_best_sequence():
    rng = np.random.default_rng(3)
    for _ in range(40):
        field = lq.LineField(tuple(rng.normal(size=128)), float(rng.normal()))
        lines = rng.integers(0, 128, size=6).tolist()

        def value(labels):
            return (sum(field.content[m] for m, y in zip(lines, labels) if y)
                    + field.change * sum(a != b for a, b in itertools.pairwise(labels)))
        best = max(map(value, itertools.product([False, True], repeat=6)))
        assert abs(value(field.decode(lines)) - best) < 1e-9


def test_expected_counts_equal_enumeration():
    score, change = np.array([[0.3], [-1.2], [0.8], [0.1]]), -0.7
    content, changes = lq._expected(score, change, np.ones((4, 1), int))
    weights = {y: np.exp(sum(s * v for s, v in zip(score[:, 0], y)) + change * sum(a != b for a, b in itertools.pairwise(y)))
               for y in itertools.product([0, 1], repeat=4)}
    total = sum(weights.values())
    for i in range(4):
        assert abs(content[i, 0] - sum(w for y, w in weights.items() if y[i]) / total) < 1e-9
    for i in range(3):
        assert abs(changes[i, 0] - sum(w for y, w in weights.items() if y[i] != y[i + 1]) / total) < 1e-9


def test_keeps_prose_and_drops_symbol_tables(spark, data_root):
    got = lq.document_quality(spark, f"{data_root}/sf0.01")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    rows = got.where("not base_failed").join(labels, "doc_id").select("kept", "quality").collect()
    assert sum(r.kept == bool(r.quality) for r in rows) >= 0.97 * len(rows)


def test_empty_tables(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert lq.with_quality(docs, lq.train_field(docs, labels)).collect() == []
