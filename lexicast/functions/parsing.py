"""Column expressions that parse the saved text formats.

Formats (one record per line, fields separated by a single tab):

* counts:   ``ngram<TAB>count``; the ngram is 1-3 words joined by single spaces,
  or empty for the corpus token total;
* features: ``w1 w2 w3<TAB>n1 n2 n3 c0 c1 c2`` (numerator lines carry zeros in
  the last three fields, denominator lines in the first three);
* model:    ``w1 w2 w3<TAB>p`` with p printed as a float (``2.0E-4``, ``Infinity``);
* corpus:   ``ngram<TAB>year<TAB>match_count<TAB>page_count<TAB>volume_count``.

Each format has a strict pattern; lines that do not match are treated as
malformed rather than guessed at.  Numbers go through ``try_cast``, so an
out-of-range value is malformed too instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD = "[^ \\t]+"
_KEY_1_TO_3 = f"{_WORD}(?: {_WORD}){{0,2}}"
_KEY_3 = f"{_WORD} {_WORD} {_WORD}"
_INT = "-?[0-9]+"

COUNT_LINE = f"\\A((?:{_KEY_1_TO_3})?)\\t([0-9]+)\\z"
FEATURE_LINE = f"\\A({_KEY_3})\\t({_INT}(?: {_INT}){{5}})\\z"
MODEL_KEY_LINE = f"\\A({_KEY_3})\\t([^\\t]*)\\z"
FLOAT_TEXT = "\\A[+-]?(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?\\z"
INFINITY_TEXT = "\\A[+-]?Infinity\\z"
NAN_TEXT = "\\A[+-]?NaN\\z"
CORPUS_RECORD = (
    f"\\A({_KEY_1_TO_3})\\t([0-9]{{4}})\\t([0-9]+)\\t([0-9]+)\\t([0-9]+)\\z"
)
# Five tab-separated fields with numeric year and counts; the n-gram field is free text.
CORPUS_FIELDS = "\\A([^\\t]*)\\t([0-9]{4})\\t([0-9]+)\\t([0-9]+)\\t([0-9]+)\\z"


def words_of(key: Column) -> list[Column]:
    """w1, w2, w3 of a space-joined key, NULL where the key is shorter."""
    parts = F.split(key, " ")
    return [F.get(parts, i) for i in range(3)]


def parse_float(text: Column, allow_nan: bool) -> Column:
    """A printed float as FloatType; NULL unless it is decimal/exponent or Infinity (or NaN)."""
    ok = text.rlike(FLOAT_TEXT) | text.rlike(INFINITY_TEXT)
    if allow_nan:
        ok = ok | text.rlike(NAN_TEXT)
    return F.when(ok, text.try_cast("float"))


def count_line_fields(line: Column) -> dict[str, Column]:
    """Fields of a count line; ``ok`` is false for malformed lines."""
    key = F.regexp_extract(line, COUNT_LINE, 1)
    cnt = F.regexp_extract(line, COUNT_LINE, 2).try_cast("bigint")
    ok = line.rlike(COUNT_LINE) & cnt.isNotNull()
    n = F.when(key == "", F.lit(0)).otherwise(F.size(F.split(key, " ")))
    w1, w2, w3 = words_of(F.when(key != "", key))
    return {"ok": ok, "n": n.cast("int"), "w1": w1, "w2": w2, "w3": w3, "cnt": cnt}


def feature_line_fields(line: Column) -> dict[str, Column]:
    """Fields of a feature line; ``ok`` is false for unusable lines."""
    key = F.regexp_extract(line, FEATURE_LINE, 1)
    nums = F.split(F.regexp_extract(line, FEATURE_LINE, 2), " ")
    values = [F.get(nums, i).try_cast("bigint") for i in range(6)]
    ok = line.rlike(FEATURE_LINE)
    for v in values:
        ok = ok & v.isNotNull()
    w1, w2, w3 = words_of(key)
    out = {"ok": ok, "w1": w1, "w2": w2, "w3": w3}
    out.update(dict(zip(("n1", "n2", "n3", "c0", "c1", "c2"), values)))
    return out


def model_line_fields(line: Column, allow_nan: bool = True) -> dict[str, Column]:
    """Fields of a model line; ``ok`` is false when the key part is malformed."""
    key = F.regexp_extract(line, MODEL_KEY_LINE, 1)
    w1, w2, w3 = words_of(key)
    p = parse_float(F.regexp_extract(line, MODEL_KEY_LINE, 2), allow_nan)
    return {"ok": line.rlike(MODEL_KEY_LINE), "w1": w1, "w2": w2, "w3": w3, "p": p}


def corpus_record_fields(text: Column) -> dict[str, Column]:
    """Typed fields of a corpus record; ``ok`` is false for a malformed record."""
    def g(i: int) -> Column:
        return F.regexp_extract(text, CORPUS_RECORD, i)

    year = g(2).try_cast("int")
    match, page, volume = (g(i).try_cast("bigint") for i in (3, 4, 5))
    ok = (
        text.isNotNull()
        & text.rlike(CORPUS_RECORD)
        & match.isNotNull() & page.isNotNull() & volume.isNotNull()
        & (match >= page) & (page >= volume) & (volume >= 1)
    )
    return {"ok": F.coalesce(ok, F.lit(False)), "ngram": g(1), "year": year,
            "match_count": match, "page_count": page, "volume_count": volume}


def corpus_weight_fields(text: Column) -> dict[str, Column]:
    """The n-gram field and match count of a five-field record; ``ok`` false otherwise."""
    ngram = F.regexp_extract(text, CORPUS_FIELDS, 1)
    match = F.regexp_extract(text, CORPUS_FIELDS, 3).try_cast("bigint")
    ok = F.coalesce(text.rlike(CORPUS_FIELDS) & match.isNotNull(), F.lit(False))
    return {"ok": ok, "ngram": ngram, "match_count": match}
