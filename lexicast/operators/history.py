"""How words and phrases were used over time: bursts, changes of company, and the age of texts.

Years have four digits, so tables with a row per year or decade are bounded and are
broadcast; everything else is aggregated before a shuffle and joined with salts.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexicast.operators.features import salted_join
from lexicast.sources.tables import written

GRAM = ["n", "w1", "w2", "w3"]
_BURST = "struct<first_year: int, last_year: int, cnt: bigint, weight: double>"


def bursts(yearly: DataFrame, charge: float) -> DataFrame:
    """The runs of years in which an n-gram was used far more than over the whole time.

    ``yearly`` has distinct (n, w1, w2, w3, year) with ``cnt``.  A year counts for a burst
    as far as twice the usual rate explains its count better than the usual rate; the
    years between two uses count against it.  Each burst costs ``charge``.  The best
    choice of bursts comes from one pass over an n-gram's years that carries two states:
    the best result so far, and the best one that ends in an open burst.
    """
    by_year = Window.partitionBy("n").orderBy("year")
    totals = (yearly.groupBy("n", "year").agg(F.sum("cnt").alias("d")).where(F.col("d") > 0)
              .withColumn("until", F.sum("d").over(by_year)).withColumn("whole", F.sum("d").over(Window.partitionBy("n"))))
    used = yearly.where(F.col("cnt") > 0).join(F.broadcast(totals), ["n", "year"])
    grams = (used.groupBy(*GRAM).agg(F.sum("cnt").alias("total"), F.max("whole").alias("whole"),
                                     F.array_sort(F.collect_list(F.struct("year", "cnt", "d", "until"))).alias("years"))
             .withColumn("q", F.col("total") / F.col("whole")))
    # No burst can gain more than all uses together.
    rising = grams.where((F.col("q") < 0.5) & (F.col("total") * math.log(2) > charge))
    rising = rising.withColumn("absent", F.log((1 - 2 * F.col("q")) / (1 - F.col("q"))))

    def burst(first: Column, last: Column, cnt: Column, weight: Column) -> Column:
        return F.struct(first.alias("first_year"), last.alias("last_year"), cnt.alias("cnt"), weight.alias("weight"))

    def once(value: Column, use: Callable[[Column], Column]) -> Column:
        """``use(value)`` with the value worked out once, however often it is used."""
        return F.transform(F.array(value), use)[0]

    def step(state: Column, year: Column) -> Column:
        last = state["open"]

        def chosen(v: Column) -> Column:
            goes_on = v["extended"] >= v["started"]
            now = F.when(goes_on, burst(last["first_year"], year["year"], last["cnt"] + year["cnt"], last["weight"] + v["longer"])).otherwise(
                burst(year["year"], year["year"], year["cnt"], v["gain"]))
            before = F.when(goes_on, state["before"]).otherwise(state["bursts"])
            return F.struct(F.greatest(v["extended"], v["started"]).alias("inside"), now.alias("now"), before.alias("before"))

        def following(v: Column) -> Column:
            return F.struct(F.greatest(v["inside"], state["best"]).alias("best"),
                            F.when(v["inside"] > state["best"], F.concat(v["before"], F.array(v["now"]))).otherwise(state["bursts"]).alias("bursts"),
                            v["inside"].alias("inside"), v["now"].alias("open"), v["before"].alias("before"), year["until"].alias("until"))

        gain = year["cnt"] * math.log(2) + (year["d"] - year["cnt"]) * F.col("absent")
        gap = (year["until"] - year["d"] - state["until"]) * F.col("absent")
        gains = once(F.struct(gain.alias("gain"), gap.alias("gap")), lambda v: F.struct(
            v["gain"].alias("gain"), (v["gain"] + v["gap"]).alias("longer"), (state["inside"] + (v["gain"] + v["gap"])).alias("extended"),
            (state["best"] - charge + v["gain"]).alias("started")))
        return once(once(gains, chosen), following)

    none = F.array().cast(f"array<{_BURST}>")
    start = F.struct(F.lit(0.0).alias("best"), none.alias("bursts"), F.lit(float("-inf")).alias("inside"),
                     F.lit(None).cast(_BURST).alias("open"), none.alias("before"), F.lit(0).cast("bigint").alias("until"))
    found = F.aggregate("years", start, step, lambda state: state["bursts"])
    return rising.select(*GRAM, F.inline(found))


def company(records: DataFrame) -> DataFrame:
    """(decade, word, neighbour, m): how often two kept tokens share a record, by its match count.

    ``records`` has ``decade``, ``tokens`` and ``match_count``.  Records are short n-grams, so
    all ordered pairs of their positions are listed.
    """
    words = records.select("decade", "match_count", "tokens", F.posexplode("tokens").alias("i", "word"))
    pairs = words.select("decade", "match_count", "word", "i", F.posexplode("tokens").alias("j", "neighbour")).where("i <> j")
    return pairs.groupBy("decade", "word", "neighbour").agg(F.sum("match_count").alias("m")).where("m > 0")


def company_change(pairs: DataFrame, years: int = 10) -> DataFrame:
    """(word, decade, similarity) of a word's company in a decade and in the one ``years`` earlier.

    A word's profile weighs each neighbour by how much more often the two meet than by
    chance (positive pointwise mutual information).  The similarity is the cosine of two
    profiles, and null if one of them is empty.
    """
    pairs = written(pairs, "company")
    rows = pairs.count()
    words = written(pairs.groupBy("decade", "word").agg(F.sum("m").alias("own"), F.count("*").alias("pairs")), "company-words")
    totals = words.groupBy("decade").agg(F.sum("own").alias("total"))
    joined = pairs
    for column, name in (("word", "own"), ("neighbour", "others")):
        lookup = words.select(F.col("decade").alias("d"), F.col("word").alias("w"), F.col("own").alias(name), "pairs")
        joined = salted_join(joined, lookup, [("decade", "d"), (column, "w")], "pairs", rows).drop("pairs")
    m, own, others, total = (F.col(c).cast("double") for c in ("m", "own", "others", "total"))
    valued = joined.join(F.broadcast(totals), "decade").withColumn("v", F.log(m * total / (own * others)))
    profile = written(valued.where("v > 0").select("decade", "word", "neighbour", "v"), "company-profiles")
    sizes = profile.groupBy("decade", "word").agg(F.sqrt(F.sum(F.col("v") * F.col("v"))).alias("size"))
    known = words.select("decade", "word").join(sizes, ["decade", "word"], "left")

    def later(table: DataFrame, name: str) -> DataFrame:
        """The table as seen from the following decade."""
        return table.withColumn("decade", F.col("decade") + years).withColumnRenamed(name, "before")

    dots = (profile.join(later(profile, "v"), ["decade", "word", "neighbour"]).groupBy("decade", "word")
            .agg(F.sum(F.col("v") * F.col("before")).alias("dot")))
    both = known.join(later(known, "size"), ["decade", "word"]).join(dots, ["decade", "word"], "left")
    cosine = F.least(F.coalesce("dot", F.lit(0.0)) / (F.col("size") * F.col("before")), F.lit(1.0))
    return both.select("word", "decade", F.when(F.col("size").isNotNull() & F.col("before").isNotNull(), cosine).alias("similarity"))


def date_texts(used: DataFrame, words: DataFrame, texts: DataFrame) -> DataFrame:
    """(file_name, tokens, decade, score): the decade whose words fit each text best.

    ``used`` has distinct (decade, word) with their count ``n``, ``words`` has distinct
    (file_name, word) with their occurrences ``f``, and ``texts`` every file_name once.
    A decade's score is the mean log probability of the text's known words, with one
    added to each count; ties go to the earliest decade.  A word that a decade lacks adds
    nothing, so only words that it has are looked up.
    """
    used = written(used.where("n > 0"), "words-by-decade")
    spread = written(used.groupBy("word").agg(F.collect_list(F.struct("decade", F.log(F.col("n") + 1).alias("value"))).alias("decades")), "dated-words")
    vocabulary = spread.count()
    totals = used.groupBy("decade").agg(F.log(F.sum("n") + F.lit(vocabulary)).alias("size"))
    asked = words.groupBy("word").agg(F.count("*").alias("files"))
    lookup = spread.join(asked, "word").withColumnRenamed("word", "known")
    found = written(salted_join(words, lookup, [("word", "known")], "files", words.count()), "known-words")
    tokens = found.groupBy("file_name").agg(F.sum("f").alias("tokens"))
    values = (found.select("file_name", "f", F.inline("decades")).groupBy("file_name", "decade")
              .agg(F.sum(F.col("f") * F.col("value")).alias("value")))
    every = [F.struct(F.lit(d).alias("decade"), F.lit(size).alias("size")) for d, size in totals.collect()]
    scored = (tokens.select("file_name", "tokens", F.inline(F.array(*every).cast("array<struct<decade: int, size: double>>")))
              .join(values, ["file_name", "decade"], "left")
              .withColumn("score", F.round(F.coalesce("value", F.lit(0.0)) / F.col("tokens") - F.col("size"), 9)))
    best = scored.groupBy("file_name").agg(F.max("tokens").alias("tokens"), F.min(F.struct((-F.col("score")).alias("less"), "decade")).alias("best"))
    return texts.join(best, "file_name", "left").select(
        "file_name", F.coalesce("tokens", F.lit(0)).cast("bigint").alias("tokens"), "best.decade", (-F.col("best.less")).alias("score"))
