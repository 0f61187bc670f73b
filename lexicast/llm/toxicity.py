"""Toxicity: a weighted lexicon found by Aho-Corasick in folded text.

Folding lower-cases the text and maps look-alike letters and digit substitutions to
the letters they stand for, so ``1d10t`` and a Cyrillic ``о`` are seen through.  The
lexicon holds beginnings of words, and whole words of up to three letters, with the log
odds of their documents being toxic, learned from labelled rows; phrases that turn a term harmless are exceptions.  The
summed weight is normalised by text length and turned into a probability.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicast.llm.labelled import fold, labelled_sample
from lexicast.sources.tables import read_table

TRAIN_DOCUMENTS = 10000
#: Lengths of word beginnings; shorter terms are whole words.
SHORTEST, LONGEST = 4, 12
MIN_TOXIC_DOCUMENTS, MIN_SHARE = 5, 0.75

#: Cyrillic and Greek look-alikes, then digits and signs used for letters.
FOLD = str.maketrans("аеорсухіјѕԁɡհոαοερντυκ" + "013457@$", "aeopcyxijsdghnaoepvtuk" + "oieastas")


def fold_text(text: str | None) -> str:
    """Lower case with look-alikes and substitutions replaced, one character for one."""
    return (text or "").lower().translate(FOLD)


def beginnings_of(word: str) -> list[str]:
    """The terms that a word would match: its beginnings, or a short word as a whole."""
    return [word[:n] for n in range(min(SHORTEST, len(word)), min(len(word), LONGEST) + 1)]


@dataclass
class Lexicon:
    """Term weights, exception phrases, and the calibration from weight density to probability."""

    terms: dict[str, float]
    exceptions: tuple[str, ...] = ()
    intercept: float = -3.0
    slope: float = 4.0

    def __reduce__(self):
        return Lexicon, (self.terms, self.exceptions, self.intercept, self.slope)

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for phrase in self.exceptions:
            found.add_word(phrase, (len(phrase), None))
        for term, weight in self.terms.items():
            if term not in self.exceptions:
                found.add_word(term, (len(term), weight))
        if len(found):
            found.make_automaton()
        return found

    def density(self, text: str | None) -> float:
        """Log of the summed weights of term hits per square root of the words.

        A hit starts a word and lies in no exception phrase; the longest term counts
        for each start.
        """
        folded = fold_text(text)
        if not len(self.automaton):
            return 0.0
        hits, allowed = {}, []
        for end, (size, weight) in self.automaton.iter(folded):
            start = end - size + 1
            if start == 0 or not folded[start - 1].isalnum():
                if weight is None:
                    allowed.append((start, end))
                elif size >= SHORTEST or not folded[end + 1:end + 2].isalnum():
                    hits[start] = weight
        allowed.sort(reverse=True)
        total, harmless_until = 0.0, -1
        for start in sorted(hits):
            while allowed and allowed[-1][0] <= start:
                harmless_until = max(harmless_until, allowed.pop()[1])
            if start > harmless_until:
                total += hits[start]
        return math.log1p(10 * total / math.sqrt(max(1, len(folded.split())))) if total else 0.0

    def score(self, text: str | None) -> float:
        return 1 / (1 + math.exp(-self.intercept - self.slope * self.density(text)))


def learn_terms(sample: DataFrame) -> dict[str, float]:
    """Word beginnings whose documents are mostly toxic, with smoothed log odds.

    Of beginnings that occur in the same documents the longest stands for all
    (``trash``, not ``tras``); after that, one is left out when a shorter one
    qualifies.  Counting runs on Spark; only qualifying terms are gathered.
    """
    @F.arrow_udf("array<string>")
    def beginnings(texts: pa.Array) -> pa.Array:
        def of(text):
            lettered = (raw for raw in set((text or "").split()) if len(raw) >= SHORTEST or any(map(str.isalpha, raw)))
            words = {w for raw in lettered if (w := fold_text(raw).strip(".,;:!?\"'()*#%&|"))}
            return sorted({term for w in words for term in beginnings_of(w)})
        return pa.array([of(t.as_py()) for t in texts], pa.list_(pa.string()))

    toxic, all_documents = F.sum("label"), F.count("*")
    counted = (sample.select("label", F.explode(beginnings("text")).alias("term")).groupBy("term")
               .agg(toxic.alias("toxic"), all_documents.alias("documents"))
               .where((F.col("toxic") >= MIN_TOXIC_DOCUMENTS) & (F.col("toxic") >= MIN_SHARE * F.col("documents"))))
    counts = {r.term: (r.toxic, r.documents) for r in counted.collect()}
    longer = {t[:-1] for t in counts if len(t) > SHORTEST and counts.get(t[:-1]) == counts[t]}
    found = {t: math.log((n + 0.5) / (m - n + 0.5)) for t, (n, m) in counts.items() if t not in longer}
    return {t: w for t, w in found.items() if not any(t[:n] in found for n in range(SHORTEST, len(t)))}


def learn_exceptions(sample: DataFrame, terms: dict[str, float], least: int = 5) -> tuple[str, ...]:
    """Two-word phrases around a term that occur in at least ``least`` clean documents and hardly any toxic one."""
    @F.arrow_udf("array<string>")
    def phrases(texts: pa.Array) -> pa.Array:
        def of(text):
            words = fold_text(text).split()
            known = [any(term in terms for term in beginnings_of(w)) for w in words]
            return sorted({f"{words[i]} {words[i + 1]}" for i in range(len(words) - 1) if known[i] or known[i + 1]})
        return pa.array([of(t.as_py()) for t in texts], pa.list_(pa.string()))

    counted = (sample.select("label", F.explode(phrases("text")).alias("phrase")).groupBy("phrase")
               .agg(F.sum("label").alias("toxic"), F.count("*").alias("documents"))
               .where((F.col("documents") - F.col("toxic") >= least) & (10 * F.col("toxic") <= F.col("documents"))))
    return tuple(sorted(r.phrase for r in counted.collect()))


def calibrate(densities: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Intercept and slope of a lightly penalised logistic regression on one number (Newton's method)."""
    x, weights = np.column_stack([np.ones(len(densities)), densities]), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (labels - p) - 1e-2 * weights
        weights = weights + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), slope)
    return float(weights[0]), float(weights[1])


def with_density(documents: DataFrame, lexicon: Lexicon, into: str = "density") -> DataFrame:
    """Add the weight density of ``text``; null and empty texts have none (0)."""
    @F.arrow_udf("double")
    def measure(texts: pa.Array) -> pa.Array:
        return pa.array([lexicon.density(t.as_py()) for t in texts], pa.float64())

    return documents.withColumn(into, measure("text"))


def train_lexicon(sample: DataFrame) -> Lexicon:
    """Learn terms, exceptions and calibration from a bounded sample of (text, label)."""
    terms = learn_terms(sample)
    lexicon = Lexicon(terms, learn_exceptions(sample, terms))
    rows = with_density(sample, lexicon).select("density", "label").collect()
    if {r.label for r in rows} == {0, 1}:
        lexicon.intercept, lexicon.slope = calibrate(np.array([r.density for r in rows]), np.array([r.label for r in rows]))
    return lexicon


def score_toxicity(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """(doc_id, score, predicted) for every row; predicted is 1 from a score of 0.5 on."""
    total = F.lit(lexicon.intercept) + F.lit(lexicon.slope) * F.col("density")
    scored = with_density(documents.select("doc_id", "text"), lexicon).select("doc_id", (1 / (1 + F.exp(-total))).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity_scores(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Toxicity score of every document, learned outside the held-out fifth of the ids."""
    documents, labels = (read_table(spark, dataset_dir, name) for name in ("documents", "labels"))
    lexicon = train_lexicon(labelled_sample(documents, labels, "toxic", TRAIN_DOCUMENTS, fold("doc_id", 5) != 0))
    return score_toxicity(documents, lexicon).select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted")
