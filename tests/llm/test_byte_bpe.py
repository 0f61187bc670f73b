import hashlib
import os
import random
from array import array

import pyarrow as pa
import pytest
import tiktoken

from lexicast.llm import byte_bpe


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))


def odd_texts():
    """Made-up texts: null, empty, runs, controls, emoji, random code points."""
    rng = random.Random(5)
    alphabet = [chr(c) for c in [*range(1, 0x250), 0x85, 0xA0, 0x1680, 0x2003, 0x3000, 0x5D0, 0x4E2D, 0x1F600, 0x301]]
    return [None, "", " ", "   ", "a  b\n\n c", "don't we'll I'D", "x" * 3000, " " * 1500 + "end", "ab" * 900, "\r\n\t",
            "it's 12345 €100 %%% the&&& naïve", *("".join(rng.choices(alphabet, k=rng.randrange(80))) for _ in range(300))]


def test_ids_and_bytes_equal_those_of_tiktoken(spark, ranks):
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    df = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(odd_texts())], "doc_id long, text string, ids string")
    rows = byte_bpe.with_decoded(byte_bpe.with_token_ids(df, ranks), ranks).collect()
    assert len(rows) == len(odd_texts())
    for row in rows:
        assert row.token_ids == known.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()
        assert row.ids == "kept"


def test_long_pieces_merge_like_short_ones(ranks):
    coder = byte_bpe.PieceCoder(ranks)
    pieces = {"thatthatthe" * 5, "ababab" * 20, "zzzzz" * 9, "été" * 15}
    coder.learn(pieces)
    for piece in pieces:
        assert coder.known[piece][0] == byte_bpe.merge_long(piece.encode(), ranks)


def test_empty_table(spark, ranks):
    assert byte_bpe.token_digests(spark.createDataFrame([], "doc_id long, text string"), ranks).collect() == []


def test_digests_of_texts_without_spaces(spark, ranks):
    """Made-up Chinese and mixed runs, in many texts and in one, against tiktoken."""
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(9)
    texts = ["".join(map(chr, rng.choices(range(0x4E00, 0x9FA5), k=1500))) for _ in range(800)]
    texts += ["".join(texts[:200]), "".join(rng.choices("的一是不了人我在有他", k=5000)), "".join(rng.choices("abcdefghi", k=9000)), None, ""]
    rows = byte_bpe.token_digests(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1), ranks).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = known.encode_ordinary(texts[row.doc_id] or "")
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((texts[row.doc_id] or "").encode()).hexdigest()


def test_ids_are_held_as_small_numbers(ranks):
    texts = [f"word{i} other" for i in range(300)] + [None, ""]
    coder = byte_bpe.PieceCoder(ranks)
    found = byte_bpe.ids_of(pa.array(texts), coder)
    assert found.value_lengths().to_pylist()[-2:] == [0, 0] and found.type == pa.list_(pa.int32())
    assert all(isinstance(ids, array) for ids, _, _ in coder.known.values())
    assert byte_bpe.ids_of(pa.array([], pa.string()), coder).to_pylist() == []
