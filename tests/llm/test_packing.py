import os
import random
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from lexicast.llm import packing
from lexicast.llm.packing import Limits


def check(examples, rows, limits):
    """Every token lies in one piece and sequences are gapless, unpadded and within all limits."""
    found, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        found[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for doc_id, (ids, _) in examples.items():
        pieces = sorted(found.pop(doc_id, []), key=lambda r: r.start)
        assert [i for r in pieces for i in r.token_ids] == list(ids or [])
        assert [r.start for r in pieces] == [sum(len(q.token_ids) for q in pieces[:i]) for i in range(len(pieces))]
        assert all(r.doc_tokens == len(ids) for r in pieces)
    assert not found
    for rows in sequences.values():
        rows.sort(key=lambda r: r.offset)
        size = sum(len(r.token_ids) for r in rows)
        assert [r.offset for r in rows] == [sum(len(q.token_ids) for q in rows[:i]) for i in range(len(rows))]
        assert size <= limits.tokens and size & (size - 1) == 0 and len(rows) <= limits.segments
        loss = 0
        for r in rows:
            mask = examples[r.doc_id][1]
            loss += len(r.token_ids) if mask is None else sum(mask[r.start:r.start + len(r.token_ids)])
        assert loss <= limits.loss_tokens
    return sequences


@pytest.mark.parametrize("limits, longest", [(Limits(64, 5, 64), 150), (Limits(64, 8, 20), 90), (Limits(32, 3, 7), 40), (Limits(64, 4, 64), 3)])
def test_limits_hold_at_once_and_no_token_is_lost(spark, monkeypatch, limits, longest):
    monkeypatch.setattr(packing, "WINDOW", 40)
    rng = random.Random(longest)
    examples = {}
    for i in range(700):
        size = rng.choice([0, 1, rng.randrange(longest), rng.randrange(longest)])
        # Made-up instruction data: a prompt without loss, then an answer that bears loss.
        prompt = rng.randrange(size + 1)
        examples[i] = (rng.choices(range(1000), k=size), None if i % 9 == 0 else [k >= prompt for k in range(size)])
    examples[700] = (None, None)
    table = spark.createDataFrame([(i, *e, "x") for i, e in examples.items()],
                                  "doc_id long, token_ids array<int>, bears_loss array<boolean>, offset string")
    rows = packing.packed(table.coalesce(2), limits).collect()
    sequences = check(examples, rows, limits)
    if limits.loss_tokens == limits.tokens and longest > 3:
        full = sum(sum(len(r.token_ids) for r in s) == limits.tokens for s in sequences.values())
        assert full >= 0.9 * len(sequences)


def test_token_ids_equal_those_of_the_tokenizer(spark, monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 50)
    monkeypatch.setattr(packing, "CHUNK_CHARS", 100)
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY_FILE)
    rng = random.Random(1)
    signs = [*"aAéÉ '’.,!0²½\t\n\x01\x1c\x85\xa0", "é", "̸", "Σ", "İ", "ſ", "中", "😀", "<|endoftext|>", "'s", " \x01 ", " "]
    texts = [None, "", "  ", "It's THE end.", "\x01", "a \x01 b", "word " * 20000, "x" * 5000,
             *("".join(rng.choices(signs, k=rng.randrange(30))) for _ in range(300))]
    with open(path, encoding="utf-8") as file:
        docs = packing.with_token_ids(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), file.read())
    known = Tokenizer.from_file(path)
    known.encode_special_tokens = True
    for row in docs.collect():
        assert row.token_ids == [*known.encode(row.text or "", add_special_tokens=False).ids, packing.END]
    digests = {r.doc_id: r for r in packing.with_digest(docs.select("doc_id", "token_ids")).collect()}
    for row in docs.collect():
        assert digests[row.doc_id].length == len(row.token_ids)
        assert digests[row.doc_id].ids_crc32 == crc32(np.array(row.token_ids, "<u4").tobytes())


def test_texts_are_encoded_and_packed_in_one_pass(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY_FILE)
    rng = random.Random(2)
    words = ["Straße,", "ÀÉÎ.", "naïve", "ß", "ÿ.", "a×b", "ª", "e\u0301", "Don't.", "END.,", ".", "x,", "Übung", "ŒUVRE", "word\x01",
             "a\u2028b", "a\u3000b", "a\u200ab", "a\x1fb", "a\x85b"]
    texts = [None, "", *("\n ".join(rng.choices(words, k=rng.randrange(40))) for _ in range(300))]
    with open(path, encoding="utf-8") as file:
        vocabulary = file.read()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(2)
    table = packing.packed(docs, Limits(64, 8, 64), vocabulary, as_bytes=True)
    # Tasks hold one Python process each, not one per step.
    plan = packing.with_digest(table)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1 and "ArrowEvalPython" not in plan
    found = defaultdict(bytes)
    for row in sorted(table.collect(), key=lambda r: r.start):
        assert len(found[row.doc_id]) == 4 * row.start
        found[row.doc_id] += row.token_ids
    known = Tokenizer.from_file(path)
    for doc_id, text in enumerate(texts):
        ids = [*known.encode(text or "", add_special_tokens=False).ids, packing.END]
        assert found[doc_id] == np.array(ids, "<u4").tobytes()
    for row in packing.with_digest(table).collect():
        ids = found[row.doc_id][4 * row.start:4 * (row.start + row.length)]
        assert row.ids_crc32 == crc32(ids)


def test_empty_table_and_wrong_limits(spark):
    assert packing.packed(spark.createDataFrame([], "doc_id long, token_ids array<int>")).collect() == []
    for wrong in [(100, 4, 4), (64, 0, 4), (64, 4, 0)]:
        with pytest.raises(ValueError):
            Limits(*wrong)
