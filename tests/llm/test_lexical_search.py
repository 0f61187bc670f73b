import math
import random
import re
from collections import Counter

import pytest

from lexicast.llm import lexical_search as ls

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter("".join(c.lower() if c.isascii() else c for c in t) for t in TERM.findall(text or ""))


def expected(docs, items, k):
    """Every document scored for every item, in plain integers."""
    counted = [(i, c, c.total()) for i, c in ((i, terms(t)) for i, t in docs) if c]
    number, length = len(counted), sum(n for *_, n in counted)
    held = Counter(t for _, c, _ in counted for t in c)
    rows = []
    for item, text in items:
        scores = []
        for doc, c, n in counted:
            norm = 25 + 75 * n * number // length
            score = sum(q * math.floor(1000 * math.log((2 * number + 2) / (2 * held[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * norm)) for t, q in terms(text).items() if t in c)
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        rows += [(item, rank, doc, -less) for rank, (less, doc) in enumerate(sorted(scores)[:k], 1)]
    return rows


def made_up_texts(rng, number, longest):
    words = ["Ab", "ab", "cd1", "é", "É", "x2", "שלום", *(f"w{i}" for i in range(90))]
    return [" ,.\n"[rng.randrange(4)].join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=rng.randrange(longest)))
            for _ in range(number)]


@pytest.fixture(scope="module")
def collection():
    """Made-up texts with nulls, copies (ties), a long text and items of more than 64 terms."""
    rng = random.Random(8)
    texts = [None, "", "...", *made_up_texts(rng, 300, 40), "ab cd1 " * 30000]
    docs = list(enumerate(texts + texts[3:60])) + [(None, "ab cd1"), (7, "ab x2")]
    items = [(0, None), (1, ""), (2, "unknown"), (3, "ab"), (4, "ab AB ab cd1"), (5, " ".join(f"w{i}" for i in range(90)) + " ab"),
             *((10 + i, t) for i, t in enumerate(made_up_texts(rng, 20, 30)))]
    return docs, items


@pytest.mark.parametrize("block_terms, cells, masks, split", [(500_000, 1 << 22, 64, 1 << 20), (40, 2000, 2, 5)])
def test_ranks_equal_scores_of_all_documents(spark, monkeypatch, collection, block_terms, cells, masks, split):
    for name, value in [("BLOCK_TERMS", block_terms), ("CELLS", cells), ("MASKS", masks), ("SPLIT_BYTES", split)]:
        monkeypatch.setattr(ls, name, value)
    docs, items = collection
    got = ls.best_documents(spark.createDataFrame([(*d, 1, "clash") for d in docs], "doc_id long, text string, n int, terms string"),
                            spark.createDataFrame(items, "item_id long, text string"), 10)
    assert sorted(map(tuple, got.collect())) == sorted(expected(docs, items, 10))


def test_repeated_items_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two"), (2, "two three"), (3, "four")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "three"), ("a", "one"), (None, "four")], "item_id string, text string")
    assert {(r.item_id, r.doc_id) for r in ls.best_documents(docs, items).collect()} == {("a", 1), (None, 3)}
    assert ls.best_documents(docs.where("false"), items).collect() == []
    assert ls.best_documents(docs, items.where("false")).collect() == []
