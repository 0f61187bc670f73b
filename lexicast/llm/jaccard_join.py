"""Groups of near-duplicate texts: a Jaccard join on prefix trees.

Two texts link when their sets of word shingles overlap enough.  Shingles have one
global order, rarest first.  In that order, two sets that link must share a shingle
among their first few (the prefix), and most texts have only unique shingles there, so
they leave the search before any set is compared.  The others meet in blocks, one for
each shared prefix shingle's first document.  A block stores its sets in a trie and
walks it with each set in turn: sets with a common beginning share the work, and a
subtree is left as soon as its remaining lengths cannot reach the threshold, or when
all of it already belongs to the set's group.

Exact copies are reduced to one set before, large blocks are cut into pairs of
bounded parts, and no step lists all pairs of a group.  Every link is checked exactly.
Long sets are searched by a hash-chosen share of their shingles, which may miss a link
with a chance below 1e-9; short ones miss none.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicast.llm.components import connected_components
from lexicast.llm.word_sets import shingle_set
from lexicast.sources.tables import fresh_dir, read_table

#: Shingles in one part of a block; a task holds two parts.
PART_SHINGLES = 1 << 20


class _Node:
    """A trie edge with its label, the sets that end here, the sizes below, and the group all of them are in, if one."""

    __slots__ = ("label", "children", "ends", "least", "most", "group")

    def __init__(self, label: np.ndarray, size: int, group: int):
        self.label, self.children, self.ends = label, {}, []
        self.least, self.most, self.group = size, size, group


class PrefixTree:
    """A path-compressed trie of sorted sets that links each new set to the groups already in it."""

    def __init__(self, percent: int):
        self.percent, self.top, self.parent, self.links = percent, {}, [], []

    def find(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def add(self, tokens: np.ndarray) -> None:
        """Link the set to every group that holds a set similar enough, then store it."""
        me = len(self.parent)
        self.parent.append(me)
        self._search(tokens, me)
        self._insert(tokens, me)

    def _search(self, tokens: np.ndarray, me: int) -> None:
        n, stack = len(tokens), [(node, 0, 0) for node in self.top.values()]
        while stack:
            node, shared, depth = stack.pop()
            if node.group is not None and self.find(node.group) == self.find(me):
                continue
            at = np.searchsorted(tokens, node.label)
            hits = tokens[np.minimum(at, n - 1)] == node.label
            shared, depth = shared + int(np.count_nonzero(hits)), depth + len(node.label)
            most = shared + min(node.most - depth, n - int(at[-1]) - int(hits[-1]))
            if 100 * most < self.percent * (n + node.least - most):
                continue
            if node.ends and 100 * shared >= self.percent * (n + depth - shared):
                for other in node.ends:
                    a, b = self.find(other), self.find(me)
                    if a != b:
                        self.parent[b] = a
                        self.links.append((other, me))
            stack += [(child, shared, depth) for child in node.children.values()]

    def _insert(self, tokens: np.ndarray, me: int) -> None:
        n, level, at = len(tokens), self.top, 0
        while at < n:
            node = level.get(int(tokens[at]))
            if node is None:
                node = level[int(tokens[at])] = _Node(tokens[at:], n, me)
                at = n
            else:
                width = min(len(node.label), n - at)
                differ = np.flatnonzero(node.label[:width] != tokens[at:at + width])
                same = int(differ[0]) if len(differ) else width
                if same < len(node.label):
                    lower = _Node(node.label[same:], node.least, node.group)
                    lower.most, lower.children, lower.ends = node.most, node.children, node.ends
                    node.label, node.children, node.ends = node.label[:same], {int(lower.label[0]): lower}, []
                node.least, node.most = min(node.least, n), max(node.most, n)
                if node.group is not None and self.find(node.group) != self.find(me):
                    node.group = None
                at += same
            level = node.children
        node.ends.append(me)


def search_levels(n: int, percent: int) -> list[tuple[int, int]]:
    """(level, prefix length) pairs by which a set of ``n`` shingles is searched.

    On level k, only shingles among the lowest 1 / 2^k of all hashes count, so long
    sets are searched by about as many shingles as short ones.  A set that may link
    to smaller ones of a lower level is searched there too: two sets that link always
    share a level.  A linked set lacks at most (100 - percent) % of the shingles; on
    level 0 the prefix is one longer than that.  On others the lacking ones are spread
    by hash, and the prefix leaves room for six standard deviations and six more.
    """
    few = 20 + 4 * (100 - percent)
    level, least = (max(0, (size // few).bit_length() - 1) for size in (n, -(-n * percent // 100)))
    lacking, out = n * (100 - percent) // 100, []
    for k in range(least, level + 1):
        mean = lacking / 2 ** k
        out.append((k, 1 + (min(lacking, int(mean + 6 * mean ** 0.5 + 6)) if k else lacking)))
    return out


def _sets(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """(doc_id, n, signature, ways): set size, digest, and the shingles to search by, per level.

    The lowest six bits of a token tell its level.  ``spare`` is the prefix length
    less the number of tokens.
    """
    def of(doc_id: int | None, text: str | None) -> dict:
        shingles = shingle_set(text, words)
        n, ways = len(shingles), []
        for level, prefix in search_levels(n, percent) if n else []:
            low = shingles[:np.searchsorted(shingles, np.uint64(2 ** 64 >> level))] if level else shingles
            ways.append({"spare": prefix - len(low), "tokens": (low & ~np.uint64(63) | np.uint64(level)).view(np.int64)})
        digest = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if n else None
        return {"doc_id": doc_id, "n": n, "signature": digest, "ways": ways}

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("signature", pa.binary()),
                          ("ways", pa.list_(pa.struct([("spare", pa.int32()), ("tokens", pa.list_(pa.int64()))])))])
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                ids, texts = (batch.column(c).slice(at, 500) for c in ("doc_id", "text"))
                yield pa.RecordBatch.from_pylist([of(i.as_py(), t.as_py()) for i, t in zip(ids, texts)], kind)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        measure, "doc_id long, n long, signature binary, ways array<struct<spare: int, tokens: array<long>>>")


def _blocks(sets: DataFrame, firsts: DataFrame) -> DataFrame:
    """(doc_id, blocks): for the first copy of each set that may have a partner, the blocks it must visit and their number of parts."""
    tokens = (sets.select("doc_id", "n", F.explode("ways").alias("way"))
              .select("doc_id", "n", "way.spare", F.explode("way.tokens").alias("token")))
    shared = tokens.groupBy("token").agg(F.count("*").alias("documents"), F.min("doc_id").alias("block")).where("documents > 1")
    ranked = (tokens.join(shared, "token").groupBy("doc_id", "n", "spare", F.col("token").bitwiseAND(63).alias("level"))
              .agg(F.array_sort(F.collect_list(F.struct("documents", "token", "block"))).alias("shared")))
    length = F.greatest(F.lit(0), F.col("spare") + F.size("shared"))
    visits = (ranked.select("doc_id", "n", F.explode(F.array_distinct(F.slice("shared", F.lit(1), length)["block"])).alias("block"))
              .join(firsts, "doc_id", "left_semi").distinct())
    visits = visits.checkpoint()
    parts = (visits.groupBy("block").agg(F.ceil(F.sum("n") / PART_SHINGLES).cast("int").alias("parts"), F.count("*").alias("sets"))
             .where("sets > 1").select("block", "parts"))
    return visits.join(parts, "block").groupBy("doc_id").agg(F.collect_list(F.struct("block", "parts")).alias("blocks"))


def _places() -> Column:
    """The pairs of block parts that a document visits: its own part of each block with every part."""
    def of(visit: Column) -> Column:
        own = F.pmod(F.xxhash64("doc_id"), visit["parts"]).cast("int")
        return F.transform(F.sequence(F.lit(0), visit["parts"] - 1), lambda other: F.struct(
            visit["block"].alias("block"), F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))

    return F.flatten(F.transform("blocks", of))


def _links(documents: DataFrame, blocks: DataFrame, words: int, percent: int) -> DataFrame:
    """Edges (a, b) that connect every group of linked sets, found block by block with prefix trees."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.schema([("block", pa.int64()), ("low", pa.int32()), ("high", pa.int32()), ("doc_id", pa.int64()), ("tokens", pa.binary())])
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                rows = []
                for row in batch.slice(at, 200).to_pylist():
                    tokens = shingle_set(row["text"], words).tobytes()
                    rows += [{**place, "doc_id": row["doc_id"], "tokens": tokens} for place in row["places"]]
                yield pa.RecordBatch.from_pylist(rows, kind)

    def join(block: pa.Table) -> pa.Table:
        tree, ids = PrefixTree(percent), block.column("doc_id").to_pylist()
        for tokens in block.column("tokens"):
            tree.add(np.frombuffer(tokens.as_buffer(), np.uint64))
        return pa.table({"a": pa.array([ids[i] for i, _ in tree.links], pa.int64()),
                         "b": pa.array([ids[j] for _, j in tree.links], pa.int64())})

    told = (documents.select(F.col("doc_id").cast("long"), "text").join(blocks, "doc_id")
            .select("doc_id", "text", _places().alias("places")))
    return (told.mapInArrow(send, "block long, low int, high int, doc_id long, tokens binary")
            .groupBy("block", "low", "high").applyInArrow(join, "a long, b long"))


def similar_groups(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``documents``.

    Texts link when 100 * shared shingles >= percent * all shingles of both; a group
    is everything reachable by links and is named by its smallest doc_id.  Texts of
    fewer than ``words`` words are one shingle; null texts and texts without words
    have none and stay alone.  Rows that share a doc_id count as copies.  A row
    without an id belongs to the group of its exact copies, or to none (null).
    """
    spark = documents.sparkSession
    folder = fresh_dir(spark, "shingles")
    _sets(documents, words, percent).write.parquet(folder)
    sets = spark.read.parquet(folder)
    copies = sets.where("signature is not null").groupBy("signature").agg(F.min("doc_id").alias("first"))
    # Written, so that Spark knows the size before it joins: while few texts have a candidate, no text is shuffled for it.
    visited = fresh_dir(spark, "blocks")
    _blocks(sets, copies.select(F.col("first").alias("doc_id"))).write.parquet(visited)
    groups = connected_components(_links(documents, spark.read.parquet(visited), words, percent))
    named = copies.join(groups, copies["first"] == groups["node"], "left").select(
        "signature", F.coalesce("component", "first").alias("component_id"))
    return (sets.select("doc_id", F.col("n").alias("n_shingles"), "signature").join(named, "signature", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def document_groups(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, nine tenths in common."""
    return similar_groups(read_table(spark, dataset_dir, "documents"), words=3, percent=90)
