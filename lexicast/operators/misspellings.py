"""Find the context that a misspelled one was meant to be.

An edit inserts, deletes or replaces one character or swaps two adjacent ones.  Words
within one edit of each other become equal once a character is left out of one or both,
so the hashes of all such shortened forms are an index: candidates come from a join by
hash, and each is then compared exactly.  Only the first words of the supplied contexts are
replaced by their candidates; the second words of the known contexts are replaced by what
they may have been misspelled as.  Both sides meet where they agree, so the candidates for
two words are never multiplied with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexicast.operators.features import salted_join
from lexicast.sources.tables import written


def _shortened(word: str) -> Column:
    """Hashes of a word as it is and without each of its characters."""
    cut = F.transform(F.sequence(F.lit(0), F.char_length(word)), lambda i: F.xxhash64(
        F.when(i == 0, F.col(word)).otherwise(F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.char_length(word))))))
    return F.array_distinct(cut)


def _one_edit(a: str, b: str) -> Column:
    """Whether two different words are one edit apart."""
    size, one, other = F.char_length(a), F.col(a), F.col(b)
    swapped = F.exists(F.sequence(F.lit(1), F.greatest(size - 1, F.lit(1))), lambda i: F.concat(
        F.substring(one, F.lit(1), i - 1), F.substring(one, i + 1, F.lit(1)), F.substring(one, i, F.lit(1)),
        F.substring(one, i + 2, size)) == other)
    return (F.levenshtein(one, other) <= 1) | ((size == F.char_length(b)) & swapped)


def near_words(asked: DataFrame, known: DataFrame) -> DataFrame:
    """(word, near): for each distinct ``word`` of ``asked``, the words of ``known`` that are one edit away."""
    left = asked.select("word", F.explode(_shortened("word")).alias("key"))
    right = known.select(F.col("word").alias("near"), F.explode(_shortened("word")).alias("key"))
    pairs = left.join(right, "key").where("word <> near").select("word", "near").distinct()
    return pairs.where(_one_edit("word", "near"))


def _exchanged(table: DataFrame, column: str, near: DataFrame, of: str, by: str) -> DataFrame:
    """Each row once per pair of ``near`` whose word ``of`` it holds in a column, with the word ``by`` there instead."""
    held = table.groupBy(F.col(column).alias(of)).agg(F.count("*").alias("held"))
    lookup = near.join(held, of).select(F.col(of).alias("given"), F.col(by).alias("__by"), "held")
    return salted_join(table, lookup, [(column, "given")], "held", table.count()).drop("held")


def ends_as_given(starts: DataFrame, near: DataFrame) -> DataFrame:
    """(w1, w2, end): per known first word and second word as supplied, the best known context.

    ``end`` holds its edits (0 or 1), its occurrences below zero and its words: the least one is the best.
    """
    def end(edits: int) -> Column:
        return F.struct(F.lit(edits).alias("edits"), (-F.col("started")).alias("less"), F.col("w1").alias("near_w1"),
                        F.col("w2").alias("near_w2")).alias("end")

    edited = _exchanged(starts.select("w1", "w2", "started"), "w2", near, "near", "word").select("w1", F.col("__by").alias("w2"), end(1))
    return starts.select("w1", "w2", end(0)).unionByName(edited).groupBy("w1", "w2").agg(F.min("end").alias("end"))


def near_contexts(contexts: DataFrame, starts: DataFrame) -> DataFrame:
    """(w1, w2, near_w1, near_w2, edits): the nearest known context of each distinct one that has any.

    ``contexts`` has distinct (w1, w2), none of them in ``starts``, which has the known
    contexts and how many trigram occurrences each has ``started``.  The fewest edits win,
    then the most occurrences, then the smaller words.
    """
    contexts = written(contexts, "asked-contexts")

    def words(table: DataFrame) -> DataFrame:
        return table.select(F.explode(F.array("w1", "w2")).alias("word")).distinct()

    near = written(near_words(words(contexts), words(starts)), "near-words")
    firsts = near.join(starts.select(F.col("w1").alias("near")).distinct(), "near", "left_semi")
    seconds = near.join(contexts.select(F.col("w2").alias("word")).distinct(), "word", "left_semi")
    candidates = contexts.select("w1", "w2", F.col("w1").alias("__by")).unionByName(_exchanged(contexts, "w1", firsts, "word", "near"))
    ends = ends_as_given(starts, seconds).withColumnsRenamed({"w1": "__by"})
    edits = F.col("end.edits") + (F.col("w1") != F.col("__by")).cast("int")
    best = F.min(F.struct(edits.alias("edits"), "end.less", "end.near_w1", "end.near_w2")).alias("best")
    found = candidates.join(ends, ["__by", "w2"]).groupBy("w1", "w2").agg(best)
    return found.select("w1", "w2", "best.near_w1", "best.near_w2", "best.edits")
