"""Pack tokenised examples into training sequences under several limits at once.

A sequence has room for a number of tokens, of segments (pieces of examples) and of
tokens that bear loss.  Demand and room are vectors over these limits.  The example
whose demand has the largest dot product with the room that is left goes in next, so
pieces are preferred that use what the sequence still has plenty of.  When no example
fits whole, the best one is cut to fill the gap.

Sequences are padded to the full length, except where their length is a power of two.
A sequence that can't be filled is therefore shortened to a power of two, and what was
taken off goes into the next ones: no token is lost and none is padding.

Every task packs its own rows from a window of bounded size; nothing is shuffled.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer, pre_tokenizers

from lexicast.sources.tables import read_table

VOCABULARY_FILE = "word_bpe_49k.json"
#: The id that ends a document.
END = 2
#: Examples that wait for a place, and rows handed on at once.
WINDOW, ROWS = 1024, 2000
#: Rows of text that are encoded at once.
TEXT_ROWS = 500
#: Characters whose words are encoded together, and words remembered per worker process.
CHUNK_CHARS, REMEMBERED_WORDS = 2_000_000, 1_200_000
#: A control character, which is a token of its own when it stands alone.
MARK = "\x01"

#: Settings by which a plain word is one piece, and a sign after it another: its lower-case letters go to the merges as bytes.
LETTER_RUNS = {
    "normalizer": {"type": "Sequence", "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
    "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
         "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}}
#: Latin letters, which no normal form changes, and at most one sign.
PLAIN_WORD = re.compile("[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u00FF]+[.,]?")


def words_of(text: str) -> list[str]:
    """The parts of a text between white space."""
    # Python also splits at four control characters that are no white space.
    if any(sign in text for sign in "\x1c\x1d\x1e\x1f"):
        return re.findall(r"[^ \t\n\r\f\v]+", text)
    return text.split()


class WordCoder:
    """Token ids by a tokenizer that drops white space and never joins characters across it.

    Each distinct word is encoded once and remembered as little-endian 32-bit ids.  The
    memory only saves work: it is emptied when full and changes no result.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.known = Tokenizer.from_str(vocabulary), {}
        self.tokenizer.encode_special_tokens = True
        settings = json.loads(vocabulary)
        self.letter_runs = all(settings.get(name) == value for name, value in LETTER_RUNS.items())
        # The merges alone, for words whose pieces are known beforehand.
        self.merges = Tokenizer(self.tokenizer.model)
        self.merges.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.byte_signs = {c: as_bytes.pre_tokenize_str(c)[0][0] for c in [MARK, *map(chr, range(0xDF, 0x100))]}

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text; the new words of many texts are encoded together."""
        waiting, chars = [], 0
        for text in texts:
            waiting.append(words_of(text or ""))
            chars += len(text or "")
            if chars > CHUNK_CHARS:
                yield from self._encode_words(waiting)
                waiting, chars = [], 0
        yield from self._encode_words(waiting)

    def _encode_words(self, texts: list[list[str]]) -> list[bytes]:
        words = set().union(*texts)
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        self._learn(words.difference(self.known))
        return [b"".join(map(self.known.__getitem__, text)) for text in texts]

    def _learn(self, words: set[str]) -> None:
        """Encode words in groups, with a mark between them: that is faster than one by one."""
        plain = [w for w in words if PLAIN_WORD.fullmatch(w)] if self.letter_runs else []
        others = words.difference(plain)
        unmarked = [w for w in others if MARK not in w]
        self._learn_groups(self.merges, _groups(plain), self._pieces)
        self._learn_groups(self.tokenizer, _groups(unmarked) + [[w] for w in others if MARK in w], str)

    def _pieces(self, text: str) -> str:
        """Plain words as the tokenizer hands them to the merges, with spaces between the pieces."""
        text = text.replace(".", " .").replace(",", " ,").lower()
        # Far faster than translate(), as few of these letters occur.
        for letter, signs in self.byte_signs.items():
            text = text.replace(letter, signs)
        return text

    def _learn_groups(self, tokenizer: Tokenizer, groups: list[list[str]], prepared: Callable[[str], str]) -> None:
        mark = self.tokenizer.encode(MARK, add_special_tokens=False).ids[0]
        joined = tokenizer.encode_batch_fast([prepared(f" {MARK} ".join(g)) for g in groups], add_special_tokens=False)
        for group, found in zip(groups, joined):
            ids, start = np.array(found.ids, "<u4"), 0
            raw, ends = ids.tobytes(), [*np.flatnonzero(ids == mark).tolist(), len(ids)] if len(group) > 1 else [len(ids)]
            for word, end in zip(group, ends):
                self.known[word] = raw[4 * start:4 * end]
                start = end + 1


def _groups(words: list[str]) -> list[list[str]]:
    return [words[i:i + 200] for i in range(0, len(words), 200)]


@lru_cache(maxsize=1)
def word_coder(vocabulary: str) -> WordCoder:
    """One coder per worker process, however many queries it serves."""
    return WordCoder(vocabulary)


def ids_of(texts: pa.Array, vocabulary: str, end: int) -> pa.ListArray:
    """The ids of each text, and then ``end``."""
    tail = np.array([end], "<u4").tobytes()
    found = [ids + tail for ids in word_coder(vocabulary).encode(text.as_py() for text in texts)]
    ends = np.cumsum([0, *(len(f) // 4 for f in found)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))


def with_token_ids(documents: DataFrame, vocabulary: str, end: int = END) -> DataFrame:
    """Add ``token_ids``, the ids of ``text`` and then ``end``; null and empty texts have only ``end``.

    ``vocabulary`` is the content of a tokenizer's JSON file.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return ids_of(texts, shared.value, end)

    return documents.withColumn("token_ids", encode("text"))


@dataclass(frozen=True)
class Limits:
    """What a sequence can hold."""
    tokens: int = 4096
    segments: int = 64
    loss_tokens: int = 4096

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens) < 1 or self.tokens & (self.tokens - 1):
            raise ValueError("limits must be positive, and that of tokens a power of two")


@dataclass
class Piece:
    """The part of an example that has no place yet: its tokens from ``start`` on.

    ``loss`` counts the loss-bearing tokens before each position.
    """
    example: object
    ids: np.ndarray
    loss: np.ndarray
    start: int = 0

    @property
    def demand(self) -> tuple[int, int]:
        return len(self.ids) - self.start, int(self.loss[-1] - self.loss[self.start])

    def fitting(self, tokens: int, loss: int) -> int:
        """How many of its next tokens fit."""
        most = int(np.searchsorted(self.loss, self.loss[self.start] + loss, "right")) - 1 - self.start
        return min(tokens, most, len(self.ids) - self.start)


class Packer:
    """Fills sequences from a window of waiting pieces."""

    def __init__(self, limits: Limits):
        self.limits, self.waiting = limits, []
        self.demands = np.zeros((WINDOW + limits.segments, 2), np.int64)

    def wait(self, piece: Piece) -> None:
        self.demands[len(self.waiting)] = piece.demand
        self.waiting.append(piece)

    def _leave(self, i: int) -> Piece:
        """Take out a piece; the last one takes its place."""
        piece, last = self.waiting[i], self.waiting.pop()
        if i < len(self.waiting):
            self.waiting[i], self.demands[i] = last, self.demands[len(self.waiting)]
        return piece

    def fill(self) -> list[tuple[Piece, int, int]]:
        """The next sequence as (piece, start, stop), taken out of the window."""
        full = np.array([self.limits.tokens, self.limits.loss_tokens])
        room, taken = full.copy(), []
        while room[0] and self.waiting and len(taken) < self.limits.segments:
            demands = self.demands[:len(self.waiting)]
            # Every piece demands one segment, so that limit adds the same to all products.
            match = demands @ (room / full**2)
            whole = (demands <= room).all(1)
            if whole.any() and len(taken) < self.limits.segments - 1:
                match[~whole] = -1
            i = int(match.argmax())
            size = self.waiting[i].fitting(*room)
            if not size:
                break
            piece = self._leave(i)
            taken.append((piece, piece.start, piece.start + size))
            room -= (size, piece.loss[piece.start + size] - piece.loss[piece.start])
            piece.start += size
            if piece.start < len(piece.ids):
                self.wait(piece)
        return self._shorten(taken, int(full[0] - room[0]))

    def _shorten(self, taken: list[tuple[Piece, int, int]], size: int) -> list[tuple[Piece, int, int]]:
        """Cut a sequence back to a power of two; the rest waits again."""
        excess = size - (1 << size.bit_length() - 1)
        while excess:
            piece, start, stop = taken.pop()
            back = min(excess, stop - start)
            if piece.start < len(piece.ids):
                self._leave(next(i for i, p in enumerate(self.waiting) if p is piece))
            piece.start = stop - back
            self.wait(piece)
            excess -= back
            if start < stop - back:
                taken.append((piece, start, stop - back))
        return taken


def packed(examples: DataFrame, limits: Limits = Limits(), vocabulary: str | None = None, as_bytes: bool = False) -> DataFrame:
    """Pack examples into sequences: doc_id, start, token_ids, doc_tokens, sequence_id, offset.

    ``examples`` has ``doc_id``, ``token_ids`` (array of int) and, optionally, ``bears_loss``
    (array of boolean, one per token; without it, or where it is null, all tokens bear loss).
    Each row of the result is a piece of an example: its ids from ``start`` on, placed at
    ``offset`` of a sequence.  ``doc_tokens`` is the example's length.  Null and empty arrays
    give no rows; rows that share a doc_id are separate examples; other columns are left out.

    With a ``vocabulary``, ``examples`` has ``text`` instead, whose ids are those of ``with_token_ids``:
    one Python process per task then encodes and packs, and no array of a whole example leaves it.
    ``as_bytes`` gives ``token_ids`` as binary, little-endian 32-bit ids as training data is often stored.
    """
    with_loss = "bears_loss" in examples.columns
    shared = None if vocabulary is None else examples.sparkSession.sparkContext.broadcast(vocabulary)
    kind, id_type = examples.schema["doc_id"].dataType.simpleString(), to_arrow_type(examples.schema["doc_id"].dataType)
    columns = ["doc_id", "start", "token_ids", "doc_tokens", "sequence_id", "offset"]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The batches in small parts, with ids in place of texts."""
        for batch in batches:
            for start in range(0, batch.num_rows, TEXT_ROWS):
                part = batch.slice(start, TEXT_ROWS)
                yield part.set_column(1, "token_ids", ids_of(part.column(1), shared.value, END))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in batches if shared is None else encoded(batches):
            for i in range(batch.num_rows):
                ids = batch.column(1)[i].values
                if ids is None or not len(ids):
                    continue
                mask = batch.column(2)[i].values if with_loss else None
                bears = np.ones(len(ids), bool) if mask is None else np.array(mask.to_pylist(), bool)
                # Copied, so that a waiting piece doesn't keep its whole batch in memory.
                yield Piece(batch.column(0)[i].as_py(), np.array(ids), np.concatenate([[0], np.cumsum(bears)]))

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[Piece, int, int]]]:
        packer = Packer(limits)
        for piece in pieces(batches):
            packer.wait(piece)
            while len(packer.waiting) >= WINDOW:
                yield packer.fill()
        while packer.waiting:
            yield packer.fill()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, first = [], TaskContext.get().partitionId() << 40
        for number, sequence in enumerate(sequences(batches)):
            offset = 0
            for piece, start, stop in sequence:
                rows.append((piece.example, start, piece.ids[start:stop], len(piece.ids), first + number, offset))
                offset += stop - start
            if len(rows) >= ROWS:
                yield batch_of(rows)
                rows = []
        if rows:
            yield batch_of(rows)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        examples, starts, ids, sizes, numbers, offsets = zip(*rows)
        if as_bytes:
            tokens = pa.array([i.astype("<i4").tobytes() for i in ids], pa.binary())
        else:
            ends = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
            tokens = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids), pa.int32()))
        return pa.RecordBatch.from_arrays(
            [pa.array(examples, id_type), pa.array(starts, pa.int64()), tokens, *(pa.array(c, pa.int64()) for c in (sizes, numbers, offsets))], columns)

    needed = ["doc_id", "token_ids" if shared is None else "text", *(["bears_loss"] if with_loss else [])]
    return examples.select(*needed).mapInArrow(
        pack, f"doc_id {kind}, start long, token_ids {'binary' if as_bytes else 'array<int>'}, doc_tokens long, "
              "sequence_id long, offset long")


def with_digest(pieces: DataFrame) -> DataFrame:
    """Replace ``token_ids`` by their number ``length`` and the CRC-32 ``ids_crc32`` of little-endian 32-bit ids."""
    if pieces.schema["token_ids"].dataType.typeName() == "binary":
        length = (F.octet_length("token_ids") / 4).cast("long")
        return pieces.select("*", length.alias("length"), F.crc32("token_ids").alias("ids_crc32")).drop("token_ids")

    @F.arrow_udf("struct<length: long, ids_crc32: long>")
    def digest(arrays: pa.Array) -> pa.Array:
        ids, sizes = arrays.flatten().to_numpy().astype("<i4"), arrays.value_lengths().to_numpy()
        sums = [crc32(ids[end - size:end]) for end, size in zip(np.cumsum(sizes), sizes)]
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(sums, pa.int64())], ["length", "ids_crc32"])

    return pieces.withColumn("digest", digest("token_ids")).select("*", "digest.*").drop("token_ids", "digest")


def packed_documents(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences, with a digest of its ids."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        pieces = packed(read_table(spark, dataset_dir, "documents"), vocabulary=file.read(), as_bytes=True)
    return with_digest(pieces).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
