import random

import pytest

from lexicast.llm import spelling_variants as sv


def one_edit(a, b):
    """Whether one insertion, deletion or replacement turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts, times):
    rows = set()
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= times * n else None
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n, len(near[w]), counts.get(form[w])))
    return rows


def made_up_words(rng, letters, sizes, number):
    """Random words over few letters, so that many are one or two edits apart, chains included."""
    words = {"".join(rng.choices(letters, k=rng.choice(sizes))) for _ in range(number)}
    return {w: rng.choice([2, 3, 20, 25, 300, 4000, 50000]) for w in words}


@pytest.mark.parametrize("letters, sizes, number", [("ab", [7, 8, 9], 300), ("abcé", [7, 8], 500), ("ab", [59, 60], 50), ("aא𐍈", [1, 2, 3, 4], 100)])
def test_forms_equal_a_comparison_of_all_pairs(spark, letters, sizes, number):
    counts = made_up_words(random.Random(len(letters) + number), letters, sizes, number)
    long = next(iter(counts)) * 200
    counts |= {long: 5, long[:700] + long[701:]: 50, long + "a": 500}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = sv.spelling_forms(words, 10).collect()
    assert len(got) == len(counts) and {tuple(r) for r in got} == expected(counts, 10)


def test_small_tiles_find_the_same_words(spark, monkeypatch):
    counts = made_up_words(random.Random(3), "abc", [7, 8], 200)
    monkeypatch.setattr(sv, "TILE_CHARS", 500)
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = {(r.word, r.near, r.near_n) for r in sv.near_words(words).collect()}
    assert got == {(a, b, counts[b]) for a in counts for b in counts if one_edit(a, b)}


def test_words_of_odd_texts(spark, monkeypatch):
    monkeypatch.setattr(sv, "COUNTED_WORDS", 3)
    texts = [None, "", "  ", "Another another ANOTHER1another", "ÉCOLIÈRE écolière ÉcoliÈre", "short words", "another" * 3000,
             "another" * 3000, "שלום_another-ąanother", "Another another ANOTHER1another"]
    docs = spark.createDataFrame([(t, "clash", 1) for t in texts], "text string, word string, n int")
    got = {r.word: r.n for r in sv.word_counts(docs).collect()}
    # Only A-Z are lower-cased, so accented capitals stay as they are.
    assert got == {"another": 10, "another" * 3000: 2, "ÉcoliÈre": 2}


def test_empty_table_and_bound_of_times(spark):
    assert sv.spelling_variants(spark.createDataFrame([], "text string")).collect() == []
    with pytest.raises(ValueError):
        sv.spelling_forms(spark.createDataFrame([], "word string, n long"), 1)
