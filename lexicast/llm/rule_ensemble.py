"""Quality classifier: a sparse ensemble of conjunctive rules over text statistics.

A random forest on a bounded labelled sample proposes rules: every path from a root
to a node is a conjunction of thresholds.  A logistic regression with an L1 penalty
keeps few of them.  The surviving rules become plain Spark column expressions over
the statistics, so the model can be read, stored and run without any model library.
"""

from __future__ import annotations

import math
import operator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicast.llm.labelled import fold, labelled_sample
from lexicast.sources.tables import read_table

TRAIN_DOCUMENTS = 8000
TREES, DEPTH, PENALTY, SEED = 20, 3, 0.002, 17

#: Shares are of words (w) or bytes (b).
STATISTICS = ("log_words", "word_bytes", "symbols_b", "bars_w", "upper_b", "digits_b", "stops_w",
              "distinct_w", "doubled_w", "repeated_lines", "line_words")
UPPER, DIGITS, SYMBOLS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&<>!"


def statistics(text: str | None) -> tuple[float, ...]:
    """The statistics of one whole text, in the order of STATISTICS; a null text is an empty one."""
    raw = (text or "").encode()
    words, lines = raw.split(), [x for x in raw.split(b"\n") if x and not x.isspace()]
    n, size = max(1, len(words)), max(1, len(raw))
    return (math.log1p(len(words)), (len(raw) - len(words)) / n,
            *((len(raw) - len(raw.translate(None, signs))) / size for signs in (SYMBOLS,)),
            raw.count(b"|") / n,
            *((len(raw) - len(raw.translate(None, signs))) / size for signs in (UPPER, DIGITS)),
            (raw.count(b".") + raw.count(b"?")) / n, len(set(words)) / n, sum(map(operator.eq, words, words[1:])) / n,
            1 - len(set(lines)) / max(1, len(lines)), n / max(1, len(lines)))


def with_statistics(documents: DataFrame, into: str = "statistics") -> DataFrame:
    """Add the struct column ``into`` with one double per statistic; other columns pass through."""
    @F.arrow_udf("struct<" + ",".join(f"{name}: double" for name in STATISTICS) + ">")
    def measure(texts: pa.Array) -> pa.Array:
        columns = list(zip(*(statistics(t.as_py()) for t in texts))) or [()] * len(STATISTICS)
        return pa.StructArray.from_arrays([pa.array(c, pa.float64()) for c in columns], list(STATISTICS))

    return documents.withColumn(into, measure("text"))


@dataclass(frozen=True)
class Rule:
    """All conditions hold: (statistic, True for above or False for at most, threshold)."""

    conditions: tuple[tuple[str, bool, float], ...]
    weight: float = 0.0

    def column(self, prefix: str = "") -> Column:
        out = F.lit(True)
        for name, above, threshold in self.conditions:
            value = F.col(prefix + name)
            out = out & (value > threshold if above else value <= threshold)
        return out

    def __str__(self) -> str:
        return " and ".join(f"{n} {'>' if above else '<='} {t:.4g}" for n, above, t in self.conditions)


def tree_rules(forest) -> list[Rule]:
    """Every distinct root-to-node path of a fitted forest as a rule."""
    found = {}

    def walk(node, bounds: dict) -> None:
        if bounds:
            rule = Rule(tuple(sorted((n, above, t) for (n, above), t in bounds.items())))
            found[rule.conditions] = rule
        if node.getClass().getSimpleName() == "InternalNode":
            name, at = STATISTICS[node.split().featureIndex()], node.split().threshold()
            walk(node.leftChild(), bounds | {(name, False): min(at, bounds.get((name, False), at))})
            walk(node.rightChild(), bounds | {(name, True): max(at, bounds.get((name, True), at))})

    for tree in forest.trees:
        walk(tree._call_java("rootNode"), {})
    return list(found.values())


@dataclass(frozen=True)
class RuleModel:
    """Intercept and weighted rules; the score is the logistic function of their sum."""

    intercept: float
    rules: tuple[Rule, ...] = ()

    def score(self, prefix: str = "") -> Column:
        total = F.lit(self.intercept)
        for rule in self.rules:
            total = total + F.when(rule.column(prefix), rule.weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def fit_rules(sample: DataFrame) -> RuleModel:
    """Fit on labelled statistics (columns ``label`` and ``statistics``).

    The sample must be bounded: its statistics (not its texts) are gathered once.
    With no rows, or one class only, the model is its smoothed log odds without rules.
    """
    rows = sample.select("label", "statistics.*").collect()
    good = sum(r.label for r in rows)
    if good in (0, len(rows)):
        return RuleModel(math.log((good + 1) / (len(rows) - good + 1)))
    known = sample.sparkSession.createDataFrame(
        [(float(r.label), *r[1:]) for r in rows], "label double, " + ", ".join(f"{n} double" for n in STATISTICS))
    vectors = known.withColumn("features", array_to_vector(F.array(*STATISTICS)))
    rules = tree_rules(RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED).fit(vectors))
    held = known.select("label", array_to_vector(F.array(*(r.column().cast("double") for r in rules))).alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False, maxIter=60).fit(held)
    return RuleModel(lasso.intercept, tuple(Rule(r.conditions, float(w)) for r, w in zip(rules, lasso.coefficients) if w))


def score_quality(documents: DataFrame, model: RuleModel) -> DataFrame:
    """(doc_id, score, predicted) for every row; predicted is 1 from a score of 0.5 on."""
    scored = with_statistics(documents.select("doc_id", "text")).select("doc_id", model.score("statistics.").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality_scores(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Quality score of every document, learned outside the held-out third of the ids."""
    documents, labels = (read_table(spark, dataset_dir, name) for name in ("documents", "labels"))
    sample = labelled_sample(documents, labels, "quality", TRAIN_DOCUMENTS, fold("doc_id", 3) != 1)
    model = fit_rules(with_statistics(sample).select("label", "statistics"))
    return score_quality(documents, model).select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", "predicted")
