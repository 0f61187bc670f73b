"""Tokenizer rules: separators, edge stripping, whole-token filtering, stop words."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lexicast.functions.text import drop_stop_words, full_match, kept_tokens, raw_tokens


def tokens(spark, texts, token_class="[a-z]", stop=("the",)):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    return [r[0] for r in df.select(kept_tokens(F.col("text"), token_class, stop)).collect()]


def test_edge_cases(spark):
    cases = {
        "a the b 42 c": ["a", "b", "c"],
        "a, b c": ["b", "c"],
        "\x01a\x01 b": ["a", "b"],
        "a\x0bb c": ["c"],
        "a\xa0b c": ["c"],
        "a\N{LINE SEPARATOR} b": ["b"],
        "A a": ["a"],
        "a a a": ["a", "a", "a"],
        "a b c\t1999\t7\t5\t3": ["a", "b", "c"],
        "the the": [],
        "": [],
    }
    got = tokens(spark, list(cases))
    assert got == list(cases.values())
    assert tokens(spark, [None]) == [[]]


# Made-up strings mixing separators, strippable control characters, letters and other symbols.
ALPHABET = st.sampled_from(list(" \t\n\r\f\x0b\x00\x01\x1f\xa0 ab,1אתְ-"))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(ALPHABET, max_size=12), min_size=1, max_size=20))
def test_fused_regex_equals_split_strip_filter(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    for token_class in ("[a-z]", "[\\u05D0-\\u05EA]", "\\p{L}", "[^ \\t\\n\\r\\f]"):
        fused = kept_tokens(F.col("text"), token_class, ["a"])
        slow = drop_stop_words(F.filter(raw_tokens(F.col("text")), lambda t: full_match(t, token_class)), ["a"])
        rows = df.select(fused.alias("f"), slow.alias("s")).collect()
        assert all(r.f == r.s for r in rows), (token_class, [(t, r.f, r.s) for t, r in zip(texts, rows) if r.f != r.s])


def test_raw_tokens_match_python_split(spark):
    import re

    texts = ["  a\t\tb \x01c\x01\r\nd\x0be ", "", "x\x00", "  y"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r[0] for r in df.select(raw_tokens(F.col("text"))).collect()]
    expected = [[p.strip("".join(chr(i) for i in range(33))) for p in re.split("[ \t\n\r\f]+", t)] for t in texts]
    assert got == [[p for p in e if p] for e in expected]
