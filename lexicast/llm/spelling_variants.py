"""Group the spelling variants of a corpus vocabulary.

Two words are near if one inserted, deleted or replaced character turns one into the
other.  Such words agree everywhere but in one short segment of the longer word, so
words are gathered by what lies outside a segment and only compared there.  A task
holds such groups as padded matrices of code points and compares whole blocks of rows:
a common prefix and a common suffix that together reach the longer length minus one
mean a single edit.

Occurrences are counted in the tasks before the shuffle, so a word that fills a third
of the corpus ships one row per task.  A group holds distinct words that differ in a few
letters only, so neither frequent words nor copied texts make it larger.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicast.sources.tables import fresh_dir

#: Letters of a segment at least, and segments of a word at most.
SEGMENT, SEGMENTS = 3, 16
#: Characters in a tile of words, and in a block of rows that are compared at once.
TILE_CHARS, BLOCK_CHARS = 1 << 17, 1 << 22
#: Distinct words that a task counts before it hands them on.
COUNTED_WORDS = 400_000

#: Letters of the Latin-1 range with A-Z lower-cased; all other characters separate words.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))


def word_counts(documents: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """(word, n): words of ``text`` and their occurrences, for words long and frequent enough.

    Words are maximal runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z
    lower-cased.  Null and empty texts have none; repeated rows count again.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        for batch in batches:
            for text in batch.column(0):
                words = (text.as_py() or "").encode("latin-1", "replace").translate(_LETTERS).split()
                seen.update(w for w in words if len(w) >= min_length)
                if len(seen) > COUNTED_WORDS:
                    yield rows(seen)
                    seen.clear()
        yield rows(seen)

    def rows(seen: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in seen], pa.string()),
                                           pa.array(list(seen.values()), pa.int64())], ["word", "n"])

    counted = documents.select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): every ordered pair of words that are one edit apart.

    ``words`` has distinct words and their counts ``n``; nulls and empty words are ignored.
    """
    rows = words.count()
    size = F.char_length("word")
    longer = words.where(size > 0).select("word", "n", F.explode(F.array(size, size + 1)).alias("length"))
    step = F.greatest(F.lit(SEGMENT), F.ceil(F.col("length") / SEGMENTS).cast("int"))
    cut = longer.select("*", step.alias("step"), F.explode(F.sequence(F.lit(0), F.col("length") - 1, step)).alias("start"))
    stop = F.least(F.col("start") + F.col("step"), F.col("length"))
    rest = F.col("length") - stop
    outside = F.xxhash64("length", "start", F.substring("word", F.lit(1), F.col("start")),
                         F.when(rest > 0, F.substring("word", -rest, rest)))
    tiles = F.ceil(F.lit(rows) * F.col("length") / TILE_CHARS)
    return (cut.select("length", "start", stop.alias("stop"), outside.alias("outside"), "word", "n")
            .withColumn("tile", F.pmod("outside", tiles)).groupBy("length", "tile")
            .applyInArrow(_single_edits, "word string, near string, near_n long"))


def _single_edits(tile: pa.Table) -> pa.Table:
    """The near words of a tile, each pair found in the one segment that holds its edit."""
    tile = tile.sort_by("outside")
    length, words, n = tile["length"][0].as_py(), tile["word"].to_pylist(), tile["n"].to_numpy()
    group, start, stop = (tile[c].to_numpy() for c in ("outside", "start", "stop"))
    full = np.array([len(w) == length for w in words])
    ahead = np.array(words, f"U{length}").view(np.uint32).reshape(-1, length)
    back = np.array([w.rjust(length, "\0") for w in words], f"U{length}").view(np.uint32).reshape(-1, length)[:, ::-1]
    found, at_once = [np.empty((0, 2), np.int64)], max(1, BLOCK_CHARS // length)
    left, shift = np.arange(len(words)), 0
    while len(left):
        shift += 1
        left = left[left + shift < len(words)]
        left = left[group[left] == group[left + shift]]
        for i in range(0, len(left), at_once):
            a = left[i:i + at_once]
            b = a + shift
            prefix, suffix = (ahead[a] != ahead[b]).argmax(1), (back[a] != back[b]).argmax(1)
            near = (prefix + suffix >= length - 1) & (start[a] <= prefix) & (prefix < stop[a]) & (full[a] | full[b])
            found.append(np.stack([a[near], b[near]], 1))
    pairs = np.concatenate(found)
    one, other = np.concatenate([pairs, pairs[:, ::-1]]).T
    taken = tile["word"].combine_chunks()
    return pa.table({"word": taken.take(pa.array(one)), "near": taken.take(pa.array(other)), "near_n": n[other]})


def spelling_forms(words: DataFrame, times: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n): the likely intended form of every word.

    The form is the most frequent near word (ties: the smallest), if it occurs at
    least ``times`` (2 or more) as often as the word, else null.  The root follows forms
    to the last one; a word without a form is its own root.  ``words`` is read several
    times: pass a written table.
    """
    if times < 2:
        raise ValueError("a form must be at least twice as frequent")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    formed = F.when(-F.col("best.less") >= times * F.col("n"), F.col("best"))
    forms = _written(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        formed["near"].alias("form"), (-formed["less"]).alias("form_n")))
    links = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    most = forms.agg(F.max("n")).first()[0] or 1
    # Counts grow by ``times`` a step, which bounds the longest chain; every round doubles the steps taken.
    for _ in range(math.ceil(math.log2(max(1.0, math.log(most, times)))) + 1):
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = _written(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return forms.join(links, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"),
                                                    "n", "n_near", "form_n")


def _written(table: DataFrame) -> DataFrame:
    folder = fresh_dir(table.sparkSession, "spelling")
    table.write.parquet(folder)
    return table.sparkSession.read.parquet(folder)


def spelling_variants(documents: DataFrame, min_length: int = 7, min_count: int = 2, times: int = 10) -> DataFrame:
    """The spelling forms of all words of the documents' texts, see ``word_counts`` and ``spelling_forms``."""
    return spelling_forms(_written(word_counts(documents, min_length, min_count)), times)
