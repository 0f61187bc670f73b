"""Group words into classes that occur next to similar words.

The quality of a grouping is the mutual information between the classes of neighbouring
words.  In every round each word finds the class that it would fit best while all others
stay, from the counts of its neighbours' classes and the counts between classes, which
are a small matrix.  A random part of the words then moves at once; the part shrinks when
a round did harm, as words that depend on each other should not move together.  Rounds
end when all possible moves, each judged alone, would gain next to nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicast.operators.features import salted_join
from lexicast.sources.tables import written


def _f(x: np.ndarray) -> np.ndarray:
    """x ln x, 0 for nothing."""
    return x * np.log(np.maximum(x, 1.0))


def quality(between: np.ndarray) -> float:
    """Mutual information between the classes of first and second words, times the number of pairs."""
    return float(_f(between).sum() - _f(between.sum(0)).sum() - _f(between.sum(1)).sum() + _f(between.sum()))


def best_move(between: np.ndarray, own: int, after: np.ndarray, before: np.ndarray, twice: float) -> tuple[int, float]:
    """The best class of a word and how much moving there raises the quality (0 if it should stay).

    ``after`` and ``before`` count the classes of the words after and before it, ``twice``
    how often it follows itself.
    """
    rest = between.copy()
    rest[own] -= after
    rest[:, own] -= before
    rest[own, own] += twice
    after, before = after.copy(), before.copy()
    after[own] -= twice
    before[own] -= twice
    a, b, diagonal = np.flatnonzero(after), np.flatnonzero(before), rest.diagonal()
    gain = (_f(rest[:, a] + after[a]) - _f(rest[:, a])).sum(1) + (_f(rest[b] + before[b][:, None]) - _f(rest[b])).sum(0)
    gain += _f(diagonal + after + before + twice) + _f(diagonal) - _f(diagonal + after) - _f(diagonal + before)
    for margin, more in ((between.sum(1), after.sum() + twice), (between.sum(0), before.sum() + twice)):
        margin[own] -= more
        gain -= _f(margin + more) - _f(margin)
    best = int(gain.argmax())
    return best, max(0.0, float(gain[best] - gain[own]))


def word_classes(words: DataFrame, pairs: DataFrame, classes: int, tolerance: float = 0.007, rounds: int = 200) -> DataFrame:
    """(word, cnt, class_id): one of ``classes`` classes for every word.

    ``words`` has distinct (word, cnt), ``pairs`` distinct (w1, w2, cnt) of these words.
    Rounds end once all single moves together would raise the quality by at most the share
    ``tolerance``, or after ``rounds``.  Words without any pair get a class by their hash.
    """
    words, pairs = written(words, "classed-words"), written(pairs, "classed-pairs")
    rows, spark = pairs.count(), words.sparkSession
    held = pairs.select(F.explode(F.array("w1", "w2")).alias("word")).groupBy("word").agg(F.count("*").alias("pairs"))
    state = written(words.join(held, "word", "left").select(
        "word", F.coalesce("pairs", F.lit(0)).alias("pairs"), F.pmod(F.xxhash64("word"), F.lit(classes)).cast("int").alias("class_id")), "classes")
    part, before = 0.5, -1.0
    for number in range(rounds):
        known = state.where("pairs > 0")
        first, second = (known.select(F.col("word").alias("w"), F.col("class_id").alias(c), "pairs") for c in ("c1", "c2"))
        classed = written(salted_join(salted_join(pairs, first, [("w1", "w")], "pairs", 2 * rows).drop("pairs"),
                                      second, [("w2", "w")], "pairs", 2 * rows).drop("pairs"), "classed")
        between = np.zeros((classes, classes))
        for a, b, n in classed.groupBy("c1", "c2").agg(F.sum("cnt")).collect():
            between[a, b] = n
        now = quality(between)
        moves = written(_moves(classed, known, between), "moves")
        possible = moves.agg(F.coalesce(F.sum("rise"), F.lit(0.0))).first()[0]
        if possible <= tolerance * now:
            break
        part, before = (part / 2 if now < before else min(0.5, part * 1.2)), now
        chosen = moves.where((F.col("rise") > 0) & (F.pmod(F.xxhash64("word", F.lit(number)), F.lit(1000)) < max(1, int(1000 * part))))
        state = written(state.join(chosen.select("word", "best"), "word", "left")
                        .select("word", "pairs", F.coalesce("best", "class_id").alias("class_id")), "classes")
    return words.join(state.select("word", "class_id"), "word").select("word", "cnt", "class_id")


def _moves(classed: DataFrame, known: DataFrame, between: np.ndarray) -> DataFrame:
    """(word, best, rise): the best class of every word while all others stay."""
    classes = len(between)
    slot = F.when(F.col("w1") == F.col("w2"), F.lit(2 * classes))
    sides = F.array(F.struct(F.col("w1").alias("word"), F.col("c2").alias("slot")),
                    F.struct(F.col("w2").alias("word"), (F.col("c1") + classes).alias("slot")),
                    F.struct(F.when(slot.isNotNull(), F.col("w1")).alias("word"), slot.alias("slot")))
    counts = (classed.select("cnt", F.inline(sides)).where("word IS NOT NULL").groupBy("word", "slot").agg(F.sum("cnt").alias("n"))
              .groupBy("word").agg(F.collect_list("slot").alias("slots"), F.collect_list("n").alias("ns")))
    shared = classed.sparkSession.sparkContext.broadcast(between)

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for own, slots, ns in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))):
                vector = np.zeros(2 * classes + 1)
                vector[slots] = ns
                found.append(best_move(shared.value, own, vector[:classes], vector[classes:-1], vector[-1]))
            best, rise = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(best, pa.int32()), pa.array(rise, pa.float64())], ["word", "best", "rise"])

    return counts.join(known, "word").select("word", "class_id", "slots", "ns").mapInArrow(move, "word string, best int, rise double")
