"""Ranked lexical search of a set of queries over a whole corpus.

A query's score of a document sums, over the query's terms, the term's weight (rare
terms weigh more) times its saturated frequency in the document.  One pass over the
texts keeps the frequencies of query terms only, as a table much smaller than the
corpus.  A second pass ranks them: within a task, each query's documents are grouped by
the bit mask of query terms that they hold.  The best score that any document of a mask
could reach bounds the whole group, so masks are evaluated from the highest bound down,
until the bound falls below the worst of the best documents found so far.  Only these
best documents leave a task.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexicast.sources.tables import fresh_dir, read_table

#: Distinct terms of the queries that are searched in one pass; more queries take further passes.
BLOCK_TERMS = 500_000
#: Impacts (terms x documents) held at once, masks evaluated at once, bytes of text split at once.
CELLS, MASKS, SPLIT_BYTES = 1 << 22, 64, 1 << 20

#: ASCII letters and digits and all bytes beyond ASCII form terms, A-Z lower-cased; other bytes separate them.
_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def term_counts(text: str | None) -> Counter:
    """The terms of a text and their occurrences; null and empty texts have none."""
    raw, found, start = (text or "").encode().translate(_TERM_BYTES), Counter(), 0
    while start < len(raw):
        stop = raw.find(b" ", start + SPLIT_BYTES)
        stop = len(raw) if stop < 0 else stop
        found.update(raw[start:stop].split())
        start = stop
    return found


@dataclass
class Query:
    """A query's id, the numbers of its distinct terms and how often it repeats each."""
    item_id: object
    terms: np.ndarray
    repeats: np.ndarray


def query_blocks(items: DataFrame) -> Iterator[tuple[dict[bytes, int], list[Query]]]:
    """The queries in blocks of bounded size, each with the numbers of its terms."""
    numbers, block = {}, []
    for item in items.groupBy("item_id").agg(F.min("text").alias("text")).orderBy("item_id").toLocalIterator():
        counts = term_counts(item.text)
        terms = [numbers.setdefault(term, len(numbers)) for term in counts]
        block.append(Query(item.item_id, np.array(terms, np.int64), np.array(list(counts.values()), np.int64)))
        if len(numbers) >= BLOCK_TERMS:
            yield numbers, block
            numbers, block = {}, []
    if block:
        yield numbers, block


def term_frequencies(documents: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, terms, tfs): a document's number of terms, and its frequencies of the numbered ones."""
    known = documents.sparkSession.sparkContext.broadcast(numbers)

    @F.arrow_udf("struct<n: long, terms: array<int>, tfs: array<long>>")
    def count(texts: pa.Array) -> pa.Array:
        sizes, terms, tfs = [], [], []
        for text in texts:
            counts = term_counts(text.as_py())
            held = counts.keys() & known.value.keys()
            sizes.append(counts.total())
            terms.append([known.value[t] for t in held])
            tfs.append([counts[t] for t in held])
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                                           pa.array(tfs, pa.list_(pa.int64()))], ["n", "terms", "tfs"])

    return documents.select("doc_id", count("text").alias("found")).select("doc_id", "found.*")


def best_documents(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents of every item: item_id, rank, doc_id, score.

    Only scores above 0 count, and equal scores rank by ascending doc_id.  Null and empty
    texts match nothing.  Rows that share a doc_id are ranked as separate documents; rows
    without one count in the statistics but are never returned.  An item_id that occurs
    more than once is searched once, by its smallest text.
    """
    spark = documents.sparkSession
    kind = items.schema["item_id"].dataType.simpleString()
    found = spark.createDataFrame([], f"item_id {kind}, doc_id long, score long")
    for numbers, queries in query_blocks(items):
        found = found.unionByName(_block_best(documents, numbers, queries, kind, k))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def _block_best(documents: DataFrame, numbers: dict[bytes, int], queries: list[Query], kind: str, k: int) -> DataFrame:
    """The best documents of each query in each task."""
    spark = documents.sparkSession
    folder = fresh_dir(spark, "term-frequencies")
    term_frequencies(documents, numbers).where("n > 0").write.parquet(folder)
    table = spark.read.parquet(folder)
    count, length = table.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = dict(table.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * count + 2) / (2 * held.get(t, 0) + 1)))
                        for t in range(len(numbers))], np.int64)
    shared = spark.sparkContext.broadcast((weights, queries))
    # 25 parts of the norm are fixed and 75 grow with the document's length over the mean length.
    norm = F.expr(f"25 + (75 * CAST(n AS DECIMAL(18, 0)) * {count}BD) DIV {max(length, 1)}BD").cast("long")

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, queries = shared.value
        tops = [Top(k) for _ in queries]
        docs_at_once = max(1, CELLS // max((len(q.terms) for q in queries), default=1))
        for batch in batches:
            for start in range(0, batch.num_rows, docs_at_once):
                postings = Postings(batch.slice(start, docs_at_once))
                for query, top in zip(queries, tops):
                    postings.search(query.terms, query.repeats * weights[query.terms], top)
        ids = chain.from_iterable([q.item_id] * len(top.scores) for q, top in zip(queries, tops))
        yield pa.RecordBatch.from_arrays([pa.array(list(ids), item_type), pa.array(np.concatenate([t.docs for t in tops])),
                                          pa.array(np.concatenate([t.scores for t in tops]))], ["item_id", "doc_id", "score"])

    item_type = pa.int64() if kind == "bigint" else pa.int32() if kind == "int" else pa.string()
    rows = table.where("doc_id IS NOT NULL AND size(terms) > 0").select(F.col("doc_id").cast("long"), norm.alias("norm"), "terms", "tfs")
    return rows.mapInArrow(rank, f"item_id {kind}, doc_id long, score long")


class Top:
    """The best documents found so far."""

    def __init__(self, k: int):
        self.k, self.docs, self.scores = k, np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        docs, scores = np.concatenate([self.docs, docs[scores > 0]]), np.concatenate([self.scores, scores[scores > 0]])
        best = np.lexsort((docs, -scores))[:self.k]
        self.docs, self.scores = docs[best], scores[best]

    @property
    def least(self) -> int:
        """The smallest score that can still enter."""
        return self.scores[-1] if len(self.scores) == self.k else 1


class Postings:
    """The documents of a batch by term, with each term's impact on the score."""

    def __init__(self, batch: pa.RecordBatch):
        self.docs, norms, terms, tfs = (batch.column(i) for i in range(4))
        self.docs, norms = self.docs.to_numpy(), norms.to_numpy()
        row = np.repeat(np.arange(len(norms)), terms.value_lengths().to_numpy())
        terms, tfs = terms.flatten().to_numpy(), tfs.flatten().to_numpy()
        order = np.argsort(terms, kind="stable")
        self.terms, self.rows = terms[order], row[order]
        self.impacts = (10**9 * tfs // (1000 * tfs + 8 * norms[row]))[order]

    def search(self, terms: np.ndarray, weights: np.ndarray, top: Top) -> None:
        """Offer ``top`` all documents that may belong there."""
        impact = np.zeros((len(terms), len(self.docs)), np.int32)
        starts, stops = np.searchsorted(self.terms, terms), np.searchsorted(self.terms, terms, "right")
        for line, start, stop in zip(impact, starts, stops):
            line[self.rows[start:stop]] = self.impacts[start:stop]
        masks = np.packbits(impact > 0, axis=0)
        masks = np.ascontiguousarray(np.pad(masks, ((0, -len(masks) % 8), (0, 0))).T).view(np.uint64)
        if masks.shape[1] == 1:
            _, first, group = np.unique(masks[:, 0], return_index=True, return_inverse=True)
        else:
            _, first, group = np.unique(masks, axis=0, return_index=True, return_inverse=True)
        most = weights * impact.max(1, initial=0)
        bounds = most @ (impact[:, first] > 0)
        order = np.argsort(-bounds, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        docs = np.argsort(place[group.ravel()], kind="stable")
        ends = np.cumsum(np.bincount(group.ravel(), minlength=len(order))[order])
        done = 0
        for i in range(0, len(order), MASKS):
            if bounds[order[i]] < top.least:
                break
            chosen = docs[done:(done := ends[min(i + MASKS, len(order)) - 1])]
            top.add(self.docs[chosen], weights @ impact[:, chosen].astype(np.int64))


def benchmark_matches(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """The ten documents of the corpus that come closest to each benchmark item."""
    return best_documents(read_table(spark, dataset_dir, "documents"), read_table(spark, dataset_dir, "benchmark"))
