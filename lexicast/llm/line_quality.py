"""Quality rules: a linear-chain conditional random field over the lines of a text.

Each line with a word gets a few yes/no features (short, symbol-heavy, shouted,
repetitive, seen before, legal or site boilerplate, no sentence end).  The field
scores whole label sequences, so one odd line inside prose stays content and one
clean line inside a link table stays boilerplate.  Viterbi decoding finds the best
sequence, and the share of characters in content lines decides whether a document
is kept.  A few base rules reject texts that are too short or repeat themselves.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicast.llm.labelled import labelled_sample
from lexicast.sources.tables import read_table

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8
MIN_CONTENT_SHARE = 0.5
TRAIN_DOCUMENTS = 3000

SYMBOLS = b"#*$%&|<>"
#: Phrases of legal notices and site furniture.
NOTICE = re.compile(rb"rights reserved|licensed under|copyright|cookie|subscribe|terms of use|privacy policy", re.I)
SENTENCE_ENDS = (b".", b"!", b"?", b":", b'"', b"\xe3\x80\x82")
FEATURES = ("short", "symbols", "shouted", "repetitive", "seen before", "notice", "no sentence end")


def line_features(line: bytes, words: list[bytes], seen_before: bool) -> int:
    """The features of one line as bits, in the order of FEATURES."""
    return ((len(words) < 5)
            | (4 * (len(line) - len(line.translate(None, SYMBOLS))) > len(words)) << 1
            | (len(words) > 2 and line.isupper()) << 2
            | (len(words) >= 10 and 2 * len(set(words)) < len(words)) << 3
            | seen_before << 4
            | (NOTICE.search(line) is not None) << 5
            | (not line.rstrip().endswith(SENTENCE_ENDS)) << 6)


def split_lines(text: bytes) -> tuple[list[int], list[int], int]:
    """Features and lengths of the lines that hold a word, and how many repeat an earlier line."""
    features, lengths, seen, repeated = [], [], set(), 0
    for line in text.split(b"\n"):
        words = line.split()
        if words:
            again = line in seen
            seen.add(line)
            repeated += again
            features.append(line_features(line, words, again))
            lengths.append(len(line))
    return features, lengths, repeated


@dataclass(frozen=True)
class LineField:
    """Weights of the field: for content against boilerplate, and for label changes.

    ``content[m]`` is the score of the label content for a line with feature bits
    m; boilerplate scores 0.  ``change`` is the score of two neighbouring lines
    having different labels; equal labels score 0.
    """

    content: tuple[float, ...]
    change: float

    @classmethod
    def of(cls, bias: float, weights: np.ndarray, change: float) -> LineField:
        bits = np.arange(1 << len(FEATURES))[:, None] >> np.arange(len(FEATURES)) & 1
        return cls(tuple((bias + bits @ weights).tolist()), float(change))

    def decode(self, features: list[int]) -> list[bool]:
        """The best labels (True: content) by Viterbi; content wins ties."""
        content, boilerplate, steps = 0.0, 0.0, []
        for mask in features:
            stay, enter = content >= boilerplate + self.change, boilerplate >= content + self.change
            content, boilerplate = ((content if stay else boilerplate + self.change) + self.content[mask],
                                    boilerplate if enter else content + self.change)
            steps.append((stay, enter))
        label, labels = content >= boilerplate, []
        for stay, enter in reversed(steps):
            labels.append(label)
            label = stay if label else not enter
        return labels[::-1]


#: The weights used before any labelled text is seen, and the centre of the penalty when fitting.
PRIOR_BIAS, PRIOR_CHANGE = 2.0, -1.0
PRIOR_WEIGHTS = np.array([-0.5, -4.0, -2.0, -3.0, -1.0, -3.0, -0.5])


def fit_field(sequences: list[tuple[list[int], list[bool]]], steps: int = 120, piece: int = 64) -> LineField:
    """Maximum-likelihood weights from labelled line sequences, with a pull towards the prior.

    Long sequences are cut into pieces of ``piece`` lines, all of which are used.
    Without sequences the prior is returned.
    """
    pieces = [(f[i:i + piece], y[i:i + piece]) for f, y in sequences for i in range(0, len(f), piece)]
    if not pieces:
        return LineField.of(PRIOR_BIAS, PRIOR_WEIGHTS, PRIOR_CHANGE)
    size = max(len(f) for f, _ in pieces)
    mask, labels, present = (np.zeros((size, len(pieces)), int) for _ in range(3))
    for k, (f, y) in enumerate(pieces):
        mask[:len(f), k], labels[:len(f), k], present[:len(f), k] = f, y, 1
    bits = np.concatenate([np.ones((*mask.shape, 1)), mask[..., None] >> np.arange(len(FEATURES)) & 1], axis=2)
    bits *= present[..., None]
    both = present[1:] * present[:-1]
    observed = np.append(np.einsum("lpf,lp->f", bits, labels), ((labels[1:] != labels[:-1]) * both).sum())
    prior = np.array([PRIOR_BIAS, *PRIOR_WEIGHTS, PRIOR_CHANGE])
    weights, mean, square, total = prior.copy(), 0.0, 0.0, present.sum()
    for step in range(1, steps + 1):
        content, changes = _expected(bits @ weights[:-1], weights[-1], present)
        expected = np.append(np.einsum("lpf,lp->f", bits, content), (changes * both).sum())
        gradient = (observed - expected) / total - 1e-3 * (weights - prior)
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        weights = weights + 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return LineField.of(weights[0], weights[1:-1], weights[-1])


def _expected(score: np.ndarray, change: float, present: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of content per line and of a label change per neighbouring pair.

    With two labels, forward and backward messages are single numbers: how much
    the log weight of content exceeds that of boilerplate.
    """
    def passed_on(x):
        return np.logaddexp(change, x) - np.logaddexp(0.0, x + change)

    before, after = score.copy(), np.zeros_like(score)
    for i in range(1, len(score)):
        before[i] += passed_on(before[i - 1])
    for i in range(len(score) - 2, -1, -1):
        after[i] = np.where(present[i + 1] == 1, passed_on(score[i + 1] + after[i + 1]), 0.0)
    left, right = before[:-1], score[1:] + after[1:]
    differ = np.logaddexp(left, right) + change
    same = np.logaddexp(0.0, left + right)
    return 1 / (1 + np.exp(-before - after)), 1 / (1 + np.exp(same - differ))


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a window of 8 words found at least twice in the text.

    Windows are numbered exactly by doubling: ids of single words give ids of
    pairs, these of runs of four, these of runs of eight.
    """
    if len(words) <= window:
        return 0
    ids = pd.factorize(np.array(words, dtype=object))[0].astype(np.int64)
    width = 1
    while width < window:
        ids = pd.factorize(ids[:-width] * (int(ids.max()) + 1) + ids[width:])[0]
        width *= 2
    starts = np.flatnonzero(np.bincount(ids)[ids] > 1)
    edges = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + window, minlength=len(words) + 1)
    return int((np.cumsum(edges) > 0).sum())


VERDICT = pa.struct([("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()),
                     ("n_dup_lines", pa.int64()), ("n_repeat_words", pa.int64()), ("base_failed", pa.bool_()),
                     ("kept", pa.bool_()), ("content_share", pa.float64())])
VERDICT_DDL = ("struct<n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long,"
               " base_failed: boolean, kept: boolean, content_share: double>")


def judge_text(text: str | None, field: LineField) -> tuple:
    """The verdict on one text, in the order of VERDICT; a null text is an empty one."""
    raw = (text or "").encode()
    words = raw.split()
    separators = sum(map(raw.count, (b" ", b"\t", b"\n", b"\v", b"\f", b"\r")))
    features, lengths, dup_lines = split_lines(raw)
    repeats = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeats > MAX_REPEATED_PERCENT * len(words)
    content = sum(n for n, good in zip(lengths, field.decode(features)) if good)
    share = content / sum(lengths) if lengths else 0.0
    return (len(words), len(text or "") - separators, len(raw) - len(raw.translate(None, SYMBOLS)), dup_lines,
            repeats, failed, not failed and share >= MIN_CONTENT_SHARE, share)


def with_quality(documents: DataFrame, field: LineField, into: str = "quality") -> DataFrame:
    """Add the struct column ``into`` (see VERDICT) to documents with a ``text`` column.

    Every row is kept, whatever its text: null and empty texts have no words and
    fail the base rules.  Each row is judged alone, so nothing is shuffled and
    repeated rows get equal verdicts.  Other columns pass through.
    """
    @F.arrow_udf(VERDICT_DDL)
    def judge(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            columns = list(zip(*(judge_text(t.as_py(), field) for t in batch))) or [()] * len(VERDICT)
            yield pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, VERDICT)], fields=list(VERDICT))

    return documents.withColumn(into, judge("text"))


def train_field(documents: DataFrame, labels: DataFrame, rows: int = TRAIN_DOCUMENTS) -> LineField:
    """Fit the field on at most ``rows`` documents with a quality label.

    Lines of bad documents and notices inside good ones are taken as boilerplate,
    all other lines as content.  Only line features reach Spark's driver.
    """
    @F.arrow_udf("array<short>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([split_lines((t.as_py() or "").encode())[0] for t in texts], pa.list_(pa.int16()))

    sample = labelled_sample(documents, labels, "quality", rows).select("label", features("text").alias("lines"))
    notice = 1 << FEATURES.index("notice")
    return fit_field([(r.lines, [bool(r.label) and not m & notice for m in r.lines]) for r in sample.collect() if r.lines])


def document_quality(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Quality verdict of every document: word and repetition counts, base rules, kept or not."""
    documents = read_table(spark, dataset_dir, "documents")
    field = train_field(documents, read_table(spark, dataset_dir, "labels"))
    return with_quality(documents.select("doc_id", "text"), field).select("doc_id", "quality.*")
