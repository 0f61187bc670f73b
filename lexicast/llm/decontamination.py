"""Benchmark decontamination: find questions that come back with other numbers and names.

Numbers, units and names become typed placeholders, so a re-parameterised question has
the same template as the original.  Windows of eight template words are hash-joined
with those of the benchmark.  A window of mostly placeholders says nothing about a text,
so it keeps its original words: tables of other numbers match nothing.  A place where
windows match counts only if its slots are consistent: one value of the benchmark always
stands for one value of the document.  Documents leak an item when such places cover
enough of it.  Items shorter than a window are looked up as whole sentences.

Everything is DataFrame expressions.  Window hashes alone tell which documents share a
window with the benchmark; slots are worked out for those only, and texts are not shuffled
as long as Spark can broadcast the ids of these documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicast.sources.tables import read_table, written

WINDOW = 8
#: A window needs so many ordinary words to be compared as a template.
ORDINARY = 4
#: An item of fewer words is a common phrase: only a text that says nothing else gives it away.
PHRASE = 4
MIN_COVERAGE = 0.5
MIN_AGREEMENT = 0.85

UNITS = ("mm|cm|km|m|mg|g|kg|t|ml|l|s|sec|seconds?|min|minutes?|h|hours?|days?|weeks?|months?|years?|meters?|metres?|miles?"
         "|feet|inches|liters?|litres?|grams?|kilograms?|pounds?|dollars?|euros?|cents?|percent|degrees?|%|€|\\$|°C|°F")


def _words(text: Column) -> Column:
    """The words of a text without punctuation, a number and its unit apart."""
    apart = F.when(text.rlike(r"\d"), F.regexp_replace(text, r"(?<=\d)(?=[\p{L}%€$°])|(?<=[€$])(?=\d)", " ")).otherwise(text)
    return F.array_remove(F.split(F.translate(apart, "\n\t\r.,;:!?()\"'", "   "), " "), "")


def _named(text: Column) -> Column:
    """The text in lower case with names replaced: capitalised words after a word that does not end a sentence."""
    return F.lower(F.regexp_replace(text, r" (?<=[\p{Ll}\p{N},] )\p{Lu}[\p{L}\p{M}]*", " <name>"))


def _typed(words: Column) -> Column:
    """The words with numbers, and units after a number, replaced."""
    number = r"^[+-]?\d[\d/-]*$"
    return F.transform(words, lambda w, i: F.when(w.rlike(number), "<number>").when(
        (i > 0) & w.rlike(rf"^(?:{UNITS})$") & F.get(words, i - 1).rlike(number), "<unit>").otherwise(w))


def _templates(table: DataFrame, key: str) -> DataFrame:
    """(key, template, words): template words and, for texts with placeholders, the original ones (else null)."""
    named = table.select(F.col(key), _words(_named(F.col("text"))).alias("named"), "text")
    typed = named.select(key, F.when(F.col("text").rlike(r"\d"), _typed(F.col("named"))).otherwise(F.col("named")).alias("template"), "text")
    return typed.select(key, "template", F.when(F.array_join("template", " ").contains("<"), _words(F.lower("text"))).alias("words"))


def _starts(words: str, size: int = WINDOW) -> Column:
    return F.when(F.size(words) >= size, F.sequence(F.lit(1), F.size(words) - size + 1))


def _window_hash(at: Column) -> Column:
    """The hash of a window's template, or of its original words where few words are ordinary."""
    template = F.slice("template", at, WINDOW)
    vague = F.size(F.filter(template, lambda w: w.startswith("<"))) > WINDOW - ORDINARY
    return F.xxhash64(F.when(F.col("words").isNotNull() & vague, F.slice("words", at, WINDOW)).otherwise(template))


def window_hashes(table: DataFrame, key: str) -> DataFrame:
    """(key, window): the hashes of all windows of a text.  Null texts and texts of fewer than eight words have none."""
    hashes = F.transform(_starts("template"), _window_hash)
    # The outer form keeps Spark from working out all windows once more to see whether there are any.
    return _templates(table, key).select(key, F.explode_outer(hashes).alias("window")).where("window is not null")


def template_windows(table: DataFrame, key: str) -> DataFrame:
    """(key, position, window, values): every window's hash and the original word behind each placeholder (else null)."""
    slots = F.zip_with("template", "words", lambda t, word: F.when(t.startswith("<"), word))
    told = _templates(table, key).withColumn("slots", F.when(F.col("words").isNotNull(), slots))
    places = F.transform(_starts("template"), lambda at: F.struct(_window_hash(at).alias("window"), F.slice("slots", at, WINDOW).alias("values")))
    return (told.select(key, F.posexplode_outer(places).alias("position", "place"))
            .select(key, "position", "place.window", "place.values").where("window is not null"))


def _sentences(text: Column) -> Column:
    """The sentences, lines and quotations of a text in lower case, without punctuation."""
    parts = F.split(F.lower(text), r"[.!?:;\n\r\"()]+")
    return F.array_remove(F.transform(parts, lambda part: F.array_join(_words(part), " ")), "")


def _short_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame | None:
    """(doc_id, item_id) of items of fewer than WINDOW words whose sentences a document holds word for word; None without such items.

    With other numbers and names, or within a longer sentence, so few words would be any common phrase.
    """
    n_words = F.size(_words(F.lower("text")))
    items = (benchmark.where(n_words.between(1, WINDOW - 1))
             .select("item_id", _sentences(F.col("text")).alias("sentences"), (n_words < PHRASE).alias("phrase")).where(F.size("sentences") > 0))
    sizes = sorted(r.n for r in items.select(F.size("sentences").alias("n")).distinct().collect())
    if not sizes:
        return None
    told = documents.select("doc_id", _sentences(F.col("text")).alias("sentences"))

    def windows(n: int) -> Column:
        found = F.transform(_starts("sentences", n), lambda at: F.struct(
            F.xxhash64(F.slice("sentences", at, n)).alias("window"), (F.size("sentences") == n).alias("whole")))
        return F.coalesce(found, F.array().cast("array<struct<window: bigint, whole: boolean>>"))

    found = told.select("doc_id", F.explode(F.array_distinct(F.concat(*map(windows, sizes)))).alias("place")).select("doc_id", "place.*")
    return (found.join(written(items.select("item_id", "phrase", F.xxhash64("sentences").alias("window")), "short-items"), "window")
            .where("whole or not phrase").select("doc_id", "item_id").distinct())


def leaked_items(documents: DataFrame, benchmark: DataFrame, coverage: float = MIN_COVERAGE) -> DataFrame:
    """(doc_id, item_id, coverage, agreement) of the items that a document gives away.

    ``coverage`` is the share of the item's windows found in consistent places,
    ``agreement`` the share of its placeholder values that map to one value.
    Items too short for a window count when their sentences occur in a row, unchanged,
    and those of fewer than four words only when they are the whole text.
    Repeated rows count once.  Rows without an id are never reported.
    """
    documents, benchmark = documents.dropna(subset=["doc_id"]), benchmark.dropna(subset=["item_id"])
    items = template_windows(benchmark, "item_id").select(
        "item_id", F.col("position").alias("item_position"), "window", F.col("values").alias("item_values"))
    sizes = items.groupBy("item_id").agg(F.countDistinct("item_position").alias("n_windows"))
    # Written, so that Spark knows the sizes and broadcasts what is small.
    items = written(items.join(sizes, "item_id"), "benchmark-windows")
    touched = written(window_hashes(documents, "doc_id").join(items.select("window").distinct(), "window", "left_semi")
                      .select("doc_id").distinct(), "touched-documents")
    found = template_windows(documents.select("doc_id", "text").join(touched, "doc_id", "left_semi"), "doc_id").join(items, "window")

    slots = F.filter(F.arrays_zip("item_values", "values"), lambda s: s["item_values"].isNotNull())
    place = ["doc_id", "item_id", "n_windows", "shift"]
    values = (found.select("doc_id", "item_id", "n_windows", "item_position", (F.col("position") - F.col("item_position")).alias("shift"),
                           F.explode_outer(slots).alias("slot"))
              .groupBy(*place, F.col("slot.item_values").alias("value"))
              .agg(F.collect_set("item_position").alias("positions"), (F.min("slot.values") == F.max("slot.values")).alias("same")))
    places = (values.groupBy(*place)
              .agg(F.array_distinct(F.flatten(F.collect_list("positions"))).alias("positions"),
                   F.coalesce(F.avg(F.when(F.col("value").isNotNull(), F.col("same").cast("int"))), F.lit(1.0)).alias("agreement"))
              .where(F.col("agreement") >= MIN_AGREEMENT))
    covered = F.size(F.array_distinct(F.flatten(F.collect_list("positions")))) / F.first("n_windows")
    leaks = (places.groupBy("doc_id", "item_id").agg(covered.alias("coverage"), F.min("agreement").alias("agreement"))
             .where(F.col("coverage") >= coverage))
    short = _short_leaks(documents, benchmark)
    return leaks if short is None else leaks.unionByName(short.select("*", F.lit(1.0).alias("coverage"), F.lit(1.0).alias("agreement")))


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that give no benchmark item away, with all their columns."""
    leaks = leaked_items(documents.select("doc_id", "text"), benchmark).select("doc_id").distinct()
    return documents.join(written(leaks, "leaks"), "doc_id", "left_anti").select(*(F.col(f"`{c}`") for c in documents.columns))


def benchmark_leaks(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Pairs of documents and the benchmark items they contain."""
    return leaked_items(read_table(spark, dataset_dir, "documents"), read_table(spark, dataset_dir, "benchmark"))
