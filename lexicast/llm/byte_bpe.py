"""Byte-level BPE encoding and decoding with recursive DuckDB queries inside Spark tasks.

A text is cut into pieces by the tokenizer's split pattern.  The distinct pieces
of a task become rows (piece, position, token), one per byte.  A recursive query
joins neighbouring tokens with the table of merges and contracts the leftmost pair
of the lowest rank of every piece, until no pair can be merged.  An ordered
aggregation over the same rows gives each piece's ids and, for decoding, its bytes.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from array import array
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicast.sources.tables import read_table

#: The split pattern that belongs to the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

#: Text per recursive query, in characters, and pieces remembered per worker process.
CHUNK_CHARS = 1_000_000
REMEMBERED_PIECES = 500_000
#: Bytes of pieces in one recursive query, which bounds its memory whatever the script.
QUERY_BYTES = 1_000_000
#: The query takes a round per merge of a piece, so long pieces are cut where no token can cross.
#: What can't be cut (runs of one sign, mostly) goes to a heap if it is longer than this.
CUT_BYTES, LONG_PIECE = 48, 400

MERGE_PIECES = """
WITH RECURSIVE state(piece, pos, token) USING KEY (piece, pos) AS (
    SELECT piece, pos, token FROM bytes_of_pieces
  UNION ALL (
    WITH pairs AS (
      SELECT piece, pos, lead(pos) OVER w AS next_pos, token * 65536 + lead(token) OVER w AS pair
      FROM state WHERE token IS NOT NULL
      WINDOW w AS (PARTITION BY piece ORDER BY pos)),
    best AS (
      SELECT piece, min(merged * 4294967296 + pos) AS first, arg_min(next_pos, merged * 4294967296 + pos) AS gone
      FROM pairs JOIN merges USING (pair) GROUP BY piece)
    SELECT piece, pos, CASE pos WHEN first & 4294967295 THEN first >> 32 WHEN gone THEN NULL ELSE token END
    FROM state JOIN best USING (piece) WHERE token IS NOT NULL))
SELECT piece, list(token ORDER BY pos) FROM state WHERE token IS NOT NULL GROUP BY piece
"""
DECODE = """
SELECT piece, string_agg(hex, '' ORDER BY pos) FROM ids JOIN tokens USING (token) GROUP BY piece
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file (base64 and rank per line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PieceCoder:
    """Encodes and decodes pieces; holds the merge table and the pieces seen lately.

    A memory of pieces only saves work: it is emptied when full and changes no result.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.known = ranks, {}

    def __reduce__(self):
        return PieceCoder, (self.ranks,)

    @cached_property
    def database(self) -> duckdb.DuckDBPyConnection:
        ranks = self.ranks
        pairs = np.array([(ranks[left] << 16 | ranks[right], rank) for token, rank in ranks.items()
                          for cut in range(1, len(token))
                          if (left := token[:cut]) in ranks and (right := token[cut:]) in ranks], np.int64).reshape(-1, 2)
        found = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        merges = pa.table({"pair": pairs[:, 0], "merged": pairs[:, 1]})
        tokens = pa.table({"token": list(ranks.values()), "hex": [t.hex() for t in ranks]})
        found.register("given_merges", merges).execute("CREATE TABLE merges AS FROM given_merges")
        found.register("given_tokens", tokens).execute("CREATE TABLE tokens AS FROM given_tokens")
        return found

    def learn(self, pieces: set[str]) -> None:
        """Encode and decode the pieces that are not known yet."""
        new = sorted(pieces - self.known.keys())
        if not new:
            return
        if len(self.known) > REMEMBERED_PIECES:
            self.known.clear()
            new = sorted(pieces)
        raw = [p.encode() for p in new]
        parts = [[b] if b in self.ranks else self.cut(b) for b in raw]
        coded = {b: [self.ranks[b]] for b in raw if b in self.ranks}
        waiting, size = [], 0
        for part in sorted(set(chain.from_iterable(parts)) - coded.keys()):
            if len(part) > LONG_PIECE:
                coded[part] = merge_long(part, self.ranks)
                continue
            waiting.append(part)
            size += len(part)
            if size > QUERY_BYTES:
                coded.update(self._merge(waiting))
                waiting, size = [], 0
        if waiting:
            coded.update(self._merge(waiting))
        decoded = self._decode(coded)
        for piece, held in zip(new, parts):
            ids = coded[held[0]] if len(held) == 1 else [i for part in held for i in coded[part]]
            self.known[piece] = (array("i", ids), ",".join(map(str, ids)), b"".join([decoded[part] for part in held]))

    def cut(self, raw: bytes) -> list[bytes]:
        """Cut a long piece where no token can lie on both sides, so that its parts merge like the whole."""
        parts, start, at = [], 0, CUT_BYTES
        while at < len(raw) - CUT_BYTES:
            if self._joins(raw, at):
                at += 1
            else:
                parts.append(raw[start:at])
                start, at = at, at + CUT_BYTES
        return [*parts, raw[start:]]

    def _joins(self, raw: bytes, at: int) -> bool:
        """Whether a token that ends at ``at`` and one that starts there can merge."""
        right = [r for size in range(1, self.longest) if (r := raw[at:at + size]) in self.ranks]
        return any(left + r in self.ranks for size in range(1, self.longest)
                   if (left := raw[max(0, at - size):at]) in self.ranks for r in right)

    @cached_property
    def longest(self) -> int:
        return max(map(len, self.ranks), default=0)

    def _merge(self, parts: list[bytes]) -> dict[bytes, list[int]]:
        """The ids of short pieces, by the recursive query."""
        single = np.array([self.ranks[bytes([b])] for b in range(256)])
        flat = single[np.frombuffer(b"".join(parts), np.uint8)]
        self.database.register("bytes_of_pieces", _rows(list(range(len(parts))), list(map(len, parts)), flat))
        return {parts[i]: ids for i, ids in self.database.execute(MERGE_PIECES).fetchall()}

    def _decode(self, coded: dict[bytes, list[int]]) -> dict[bytes, bytes]:
        """The bytes that the ids stand for, in queries of bounded size."""
        found, keys, start, size = {}, list(coded), 0, 0
        for stop, key in enumerate(keys, 1):
            size += len(coded[key])
            if size > QUERY_BYTES or stop == len(keys):
                ids = [coded[k] for k in keys[start:stop]]
                self.database.register("ids", _rows(list(range(start, stop)), list(map(len, ids)), list(chain.from_iterable(ids))))
                found.update((keys[i], bytes.fromhex(text)) for i, text in self.database.execute(DECODE).fetchall())
                start, size = stop, 0
        return found

    def encode(self, texts: Sequence[str | None]) -> Iterator[list[tuple[array, str, bytes]]]:
        """Per text, its pieces as (ids, ids as text, decoded bytes); null texts are empty."""
        split = regex.compile(SPLIT)
        chunk, chars = [], 0
        for i, text in enumerate(texts):
            chunk.append(split.findall(text or ""))
            chars += len(text or "")
            if chars >= CHUNK_CHARS or i == len(texts) - 1:
                self.learn(set().union(*chunk))
                yield from ([self.known[p] for p in pieces] for pieces in chunk)
                chunk, chars = [], 0


def _rows(pieces: list[int], sizes: list[int], tokens) -> pa.Table:
    """(piece, pos, token) rows from the tokens of all pieces in a row."""
    sizes = np.array(sizes)
    starts = np.repeat(np.cumsum(sizes) - sizes, sizes)
    return pa.table({"piece": np.repeat(np.array(pieces, np.int64), sizes), "pos": np.arange(len(starts)) - starts,
                     "token": np.asarray(tokens, np.int64)})


def merge_long(raw: bytes, ranks: dict[bytes, int]) -> array:
    """The same contraction for one very long piece: a heap of pairs over linked positions."""
    end = len(raw)
    ends = list(range(1, end + 1)) + [end]
    before = list(range(-1, end))
    alive = [True] * end + [False]
    heap = []

    def offer(start: int) -> None:
        if start >= 0 and ends[start] < end:
            rank = ranks.get(raw[start:ends[ends[start]]])
            if rank is not None:
                heapq.heappush(heap, (rank, start, ends[ends[start]]))

    for start in range(end):
        offer(start)
    while heap:
        _, start, stop = heapq.heappop(heap)
        if alive[start] and ends[start] < end and ends[ends[start]] == stop:
            alive[ends[start]] = False
            ends[start], before[stop] = stop, start
            offer(start)
            offer(before[start])
    return array("i", [ranks[raw[i:ends[i]]] for i in range(end) if alive[i]])


def ids_of(texts: pa.Array, coder: PieceCoder) -> pa.ListArray:
    """The ids of each text, kept as 32-bit numbers throughout: a list of Python's numbers takes many times the memory."""
    found, ends = array("i"), [0]
    for pieces in coder.encode(texts.to_pylist()):
        for ids, _, _ in pieces:
            found.extend(ids)
        ends.append(len(found))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.array(found, np.int32)))


def with_token_ids(documents: DataFrame, ranks: dict[bytes, int], into: str = "token_ids") -> DataFrame:
    """Add the token ids of ``text`` as an array; null and empty texts give an empty array.

    Rows are encoded where they are, without a shuffle, and other columns pass
    through.  The ranks are sent to the workers once; a vocabulary has a fixed size.
    """
    coder = documents.sparkSession.sparkContext.broadcast(PieceCoder(ranks))

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return ids_of(texts, coder.value)

    return documents.withColumn(into, encode("text"))


def with_decoded(tokens: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """Add the bytes that an array of token ids stands for; a null array gives null."""
    coder = tokens.sparkSession.sparkContext.broadcast(PieceCoder(ranks))

    @F.arrow_udf("binary")
    def decode(arrays: pa.Array) -> pa.Array:
        out = [None if a is None else b"" for a in arrays.to_pylist()]
        filled = [(i, a) for i, a in enumerate(arrays.to_pylist()) if a]
        if filled:
            database = coder.value.database
            database.register("ids", _rows([i for i, _ in filled], [len(a) for _, a in filled], [t for _, a in filled for t in a]))
            for i, found in database.execute(DECODE).fetchall():
                out[i] = bytes.fromhex(found)
        return pa.array(out, pa.binary())

    return tokens.withColumn(into, decode(ids))


def token_digests(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Per document: number of tokens, SHA-256 of the ids joined by commas and of the decoded bytes.

    Only digests leave the task, so whole corpora can be compared between
    tokenizer versions without moving their tokens.
    """
    coder = documents.sparkSession.sparkContext.broadcast(PieceCoder(ranks))

    @F.arrow_udf("struct<n_tokens: long, ids_sha256: string, decoded_sha256: string>")
    def digest(texts: pa.Array) -> pa.Array:
        rows = [(sum(len(ids) for ids, _, _ in pieces),
                 hashlib.sha256(",".join([text for _, text, _ in pieces]).encode()).hexdigest(),
                 hashlib.sha256(b"".join([raw for _, _, raw in pieces])).hexdigest())
                for pieces in coder.value.encode(texts.to_pylist())]
        return pa.StructArray.from_arrays([pa.array(c) for c in zip(*rows)], ["n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select("doc_id", digest("text").alias("digest")).select("doc_id", "digest.*")


def document_tokens(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Token counts and digests of every document under the tokenizer in the folder TOKENIZER_DIR."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    return token_digests(read_table(spark, dataset_dir, "documents"), ranks)
