import random

import numpy as np

from lexicast.llm import repeated_passages as rp


def brute_passages(docs):
    """Word positions inside any 50-word window that occurs twice."""
    places = {}
    for i, text in docs:
        words = (text or "").lower().split()
        for k in range(len(words) - 49):
            places.setdefault(tuple(words[k:k + 50]), []).append((i, k))
    found = {}
    for hits in places.values():
        if len(hits) > 1:
            for i, k in hits:
                found.setdefault(i, set()).update(range(k, k + 50))
    return found


def test_passages_equal_brute_force(spark):
    rng = random.Random(4)
    vocabulary = ["w%d" % i for i in range(5000)]

    def prose(n):
        return rng.choices(vocabulary, k=n)
    shared = [prose(n) for n in (49, 50, 51, 80, 300)]
    docs = [prose(rng.randrange(200)) + (shared[k % 5] if k % 3 else []) + prose(rng.randrange(90)) for k in range(120)]
    docs += [prose(100) + shared[3] + prose(3) + shared[3], shared[1], shared[0], docs[5], docs[5], prose(30000)]
    texts = [" ".join(d) for d in docs] + [None, "", "a b"]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    got = rp.repeated_passages(spark.createDataFrame([*rows, (None, texts[3], "x")], "doc_id long, text string, words string")).collect()
    expected = brute_passages([r[:2] for r in rows])
    assert {r.doc_id for r in got} == set(expected)
    for row in got:
        words = {k for p in row.passages for k in range(p.first, p.end)}
        assert expected[row.doc_id] <= words and len(words - expected[row.doc_id]) <= 2
        assert row.repeated_words == len(words)
    assert rp.repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_passages_around_a_frequent_block(spark):
    rng = random.Random(7)

    def prose(n):
        return ["w%d" % rng.randrange(10 ** 6) for _ in range(n)]
    docs = []
    for size in (31, 38, 45, 49):
        for _ in range(12):
            notice, before, after = prose(size), prose(50 - size), prose(50 - size)
            # Two documents share the words before the notice, two those after it; many hold only the notice.
            docs += [prose(60) + before + notice + prose(60) for _ in range(2)]
            docs += [prose(60) + notice + after + prose(60) for _ in range(2)]
            docs += [prose(60) + notice + prose(60) for _ in range(60)]
    rows = [(i, " ".join(d)) for i, d in enumerate(docs)]
    got = rp.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: {k for p in r.passages for k in range(p.first, p.end)} for r in got} == brute_passages(rows)
    assert all(r.other_doc_id == r.doc_id ^ 1 for r in got)


def test_minimisers_cover_every_run():
    grams = np.random.default_rng(0).integers(0, 50, 500).astype(np.uint64)
    kept = set(rp.minimisers(grams, 7).tolist())
    assert kept == {i + k for i in range(494) for k in range(7) if grams[i + k] == grams[i:i + 7].min()}
