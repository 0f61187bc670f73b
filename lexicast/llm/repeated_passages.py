"""Repeated passages: a sparse index of all word positions, then exact windows at the edges.

An index of every word position is too large for a corpus.  This one keeps the suffixes
that start at minimisers, positions chosen by the text around them, so copies of a
passage keep the same ones.  Every window of LENGTH words that occurs twice has such a
suffix near its start in both places, and with it an equal head.  Where all the words
around the heads are equal too, everything around them is repeated.  Where they differ,
at the edges of a passage, every window of LENGTH words around the head is looked up by
itself, so a passage is found however many other places hold a part of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexicast.llm.word_sets import window_hashes, word_hashes
from lexicast.sources.tables import fresh_dir, read_table

#: Words a passage must have; words per minimiser; positions in which one is kept.
LENGTH, GRAM, SPAN = 50, 5, 20
#: Words on either side of a head that a window may reach, and words of a head.
REACH = SPAN - 1
HEAD = LENGTH - REACH

COLUMNS = "head long, around long, doc_id long, position int, from int, to int, other long"
NOTHING = (*(np.empty(0, np.uint64),) * 2, *(np.empty(0, np.int64),) * 3)


def _rolling(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """Best value of each run of ``width`` by doubling."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values, have = best(values[:-step], values[step:]), have + step
    return values


def minimisers(grams: np.ndarray, span: int = SPAN) -> np.ndarray:
    """Positions that hold the least hash of at least one run of ``span`` positions."""
    if len(grams) < span:
        return np.empty(0, np.int64)
    least = np.pad(_rolling(grams, span, np.minimum), span - 1)
    return np.flatnonzero(_rolling(least, span, np.maximum) == grams)


def _run_hashes(eight: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """The hash of the ``size`` words from each position on, made from those of eight words."""
    out = np.zeros(len(at), np.uint64)
    for k in range(0, size, 8):
        out = (out ^ eight[at + min(k, size - 8)]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def _suffixes(text: str | None, _: None = None) -> tuple[np.ndarray, ...]:
    """Head, hash of all words around it, position, and first and end word within reach, of the kept suffixes."""
    words = word_hashes(text)
    if len(words) < LENGTH:
        return NOTHING
    at = minimisers(window_hashes(words, GRAM))
    at = at[at + HEAD <= len(words)]
    eight = window_hashes(np.pad(words, REACH), 8)
    return (_run_hashes(eight, at + REACH, HEAD), _run_hashes(eight, at, HEAD + 2 * REACH), at,
            np.maximum(at - REACH, 0), np.minimum(at + HEAD + REACH, len(words)))


def _windows(text: str | None, edges: np.ndarray) -> tuple[np.ndarray, ...]:
    """The windows of LENGTH words whose minimiser is one of ``edges``, in the form of ``_suffixes``."""
    words = word_hashes(text)
    if len(words) < LENGTH:
        return NOTHING
    grams = window_hashes(words, GRAM)
    least = _rolling(grams, SPAN, np.minimum)[:len(words) - LENGTH + 1]
    edges = edges[edges < len(grams)]
    starts, chosen = (edges[:, None] - np.arange(SPAN)).ravel(), np.repeat(grams[edges], SPAN)
    inside = (starts >= 0) & (starts < len(least))
    starts, chosen = starts[inside], chosen[inside]
    starts = np.unique(starts[least[starts] == chosen])
    window = _run_hashes(window_hashes(words, 8), starts, LENGTH)
    return window, window, starts, starts, starts + LENGTH


def _places(documents: DataFrame, of) -> DataFrame:
    """The places (see COLUMNS) that ``of`` finds in each text, given its edges if there are any.

    Of equal places in one batch, all know a match already, and one is enough to meet
    those of other batches.  The others get a head of their own, so a passage found
    everywhere does not fill one task.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                edges = [np.array(e.as_py()) for e in batch.column("edges")] if "edges" in batch.schema.names else [None] * len(batch)
                found = [of(t.as_py(), e) for t, e in zip(batch.column("text"), edges)]
                ids = np.repeat(batch.column("doc_id").to_numpy(), [len(f[0]) for f in found])
                head, around, position, first, end = (np.concatenate(c) for c in zip(*found))
                order = np.lexsort((ids, around))
                head, around, position, first, end, ids = (c[order] for c in (head, around, position, first, end, ids))
                same = around[1:] == around[:-1]
                last, following = np.append(False, same), np.append(same, False)
                other = np.where(last & ~(following & (np.roll(ids, 1) == ids)), np.roll(ids, 1), np.roll(ids, -1))
                own = window_hashes(ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + position.astype(np.uint64), 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.where(last, own, head).view(np.int64)), pa.array(around.view(np.int64)), pa.array(ids),
                     *(pa.array(c.astype(np.int32)) for c in (position, first, end)), pa.array(other, mask=~(last | following))],
                    [c.split()[0] for c in COLUMNS.split(", ")])

    return documents.mapInArrow(find, COLUMNS)


def _met(places: DataFrame) -> DataFrame:
    """(doc_id, position, from, to, other, edge) of the places whose head occurs again.

    ``other`` is a document with the same words around the head, another one if
    possible, and null if there is none.  Among places with equal heads but different
    words around them, ``edge`` marks at least one of each kind.
    """
    sorted_heads = Window.partitionBy("head").orderBy("around", "doc_id")
    beside = places.select("*", *(f(c).over(sorted_heads).alias(f"{f.__name__}_{c}") for f in (F.lag, F.lead) for c in ("around", "doc_id")))
    equal = [F.when(F.col(f"{f}_around") == F.col("around"), F.col(f"{f}_doc_id")) for f in ("lag", "lead")] + [F.col("other")]
    edge = [F.coalesce(F.col(f"{f}_around") != F.col("around"), F.lit(False)) for f in ("lag", "lead")]
    return beside.select("doc_id", "position", "from", "to", F.coalesce(*(F.nullif(e, F.col("doc_id")) for e in equal), *equal).alias("other"),
                         (edge[0] | edge[1]).alias("edge")).where("edge or other is not null")


def _matches(documents: DataFrame) -> DataFrame:
    """(doc_id, from, to, other): word ranges that together are all windows of LENGTH words that occur again."""
    spark, folder = documents.sparkSession, fresh_dir(documents.sparkSession, "passages")
    documents = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    _met(_places(documents, _suffixes)).write.parquet(folder)
    met = spark.read.parquet(folder)
    edges = met.where("edge").groupBy("doc_id").agg(F.collect_set("position").alias("edges"))
    windows = _met(_places(documents.join(edges, "doc_id"), _windows))
    return met.unionByName(windows).where("other is not null").select("doc_id", "from", "to", "other")


def repeated_passages(documents: DataFrame) -> DataFrame:
    """(doc_id, passages, repeated_words, other_doc_id) of the documents with a repeated passage.

    ``passages`` are the word ranges (first, end) that occur again in some document,
    this one included, merged where they touch; ``other_doc_id`` is one document that
    holds such a passage.  Words are compared with A-Z lower-cased.  Null and short
    texts have no passages; rows without an id are left out.
    """
    @F.arrow_udf("array<struct<first: int, end: int>>")
    def merge(ranges: pa.Array) -> pa.Array:
        rows = []
        for places in ranges.to_pylist():
            merged = []
            for place in sorted((p["from"], p["to"]) for p in places):
                if merged and place[0] <= merged[-1]["end"]:
                    merged[-1]["end"] = max(merged[-1]["end"], place[1])
                else:
                    merged.append({"first": place[0], "end": place[1]})
            rows.append(merged)
        return pa.array(rows, pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())])))

    other = F.coalesce(F.min(F.when(F.col("other") != F.col("doc_id"), F.col("other"))), F.col("doc_id"))
    told = _matches(documents).groupBy("doc_id").agg(F.collect_list(F.struct("from", "to")).alias("places"), other.alias("other_doc_id"))
    told = told.select("doc_id", merge("places").alias("passages"), "other_doc_id")
    words = F.aggregate("passages", F.lit(0), lambda total, p: total + p["end"] - p["first"])
    return told.select("doc_id", "passages", words.alias("repeated_words"), "other_doc_id")


def document_passages(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Passages of at least fifty words that occur more than once in all documents."""
    return repeated_passages(read_table(spark, dataset_dir, "documents"))
