import random
import re

import pytest

from lexicast.llm import jaccard_join


def brute_groups(docs, words, percent):
    """Groups by comparing all pairs of sets."""
    sets = {}
    for i, text in docs:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + words]) for k in range(len(w) - words + 1)} or ({tuple(w)} if w else set())
    root = {i: i for i in sets}

    def find(x):
        return x if root[x] == x else find(root[x])
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), find(i)) for i in sets}


def noisy_corpus(seed):
    """Made-up texts: chains of edited copies, shared passages, exact copies and odd rows."""
    rng = random.Random(seed)
    vocabulary = ["w%d" % i for i in range(3000)]
    passage = rng.choices(vocabulary, k=40)
    texts = [None, "", " \n", "One", "one", "one two", "ONE two", "one two three", "É a b c", "é a b c"]
    for size in (12, 30, 60, 200, 460, 520, 560, 900):
        base = rng.choices(vocabulary, k=size)
        for _ in range(9):
            texts.append(" ".join(base))
            base = list(base)
            for _ in range(rng.randrange(0, max(2, size // 40))):
                base[rng.randrange(size)] = rng.choice(vocabulary)
            if rng.random() < 0.3:
                base = base + passage[:size // 20]
        texts.append(" ".join(base + passage))
    texts += [" ".join(rng.choices(vocabulary, k=20) + passage) for _ in range(20)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("words, percent, part", [(3, 90, 1 << 20), (5, 80, 1 << 20), (3, 90, 700)])
def test_groups_equal_brute_force(spark, monkeypatch, words, percent, part):
    monkeypatch.setattr(jaccard_join, "PART_SHINGLES", part)
    docs = noisy_corpus(words + part)
    df = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, component_id string")
    got = jaccard_join.similar_groups(df, words, percent).collect()
    assert len(got) == len(docs)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_groups(docs, words, percent)


def test_repeated_rows_and_missing_ids(spark):
    rows = [(7, "a b c d e"), (7, "a b c d e"), (3, "a b c d e"), (None, "a b c d e"), (None, "x"), (None, None)]
    got = jaccard_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 0), (0, 3), (3, 3), (7, 3), (7, 3)]
    assert jaccard_join.similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
