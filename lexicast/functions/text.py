"""Column expressions that turn record text into tokens.

Tokenization rule shared by every job:

* a record splits on runs of the five separators space, tab, LF, CR and FF
  (vertical tab, no-break space and U+2028 do not split);
* each piece loses the characters U+0000-U+0020 at both ends and empty pieces
  are dropped;
* a kept token must match the profile's token class in full -- a token with a
  single foreign character is dropped whole, never cleaned -- and must not be
  exactly a stop word.

Everything here is a JVM-side expression (``split``/``regexp_*``/higher-order
array functions), so tokenization runs inside whole-stage code generation with
no Python in the hot path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five characters that separate tokens.
SEPARATORS = " \t\n\r\f"
SPLIT_PATTERN = "[ \\t\\n\\r\\f]+"
# Characters U+0000-U+0020 are stripped from both token ends; \A and \z anchor
# at the true ends (``$`` would also accept a final line terminator).
EDGE_STRIP_PATTERN = "\\A[\\x00-\\x20]+|[\\x00-\\x20]+\\z"
# Strippable characters that are not separators.
_EDGE = "[\\x00-\\x08\\x0b\\x0e-\\x1f]"
_NOT_SEP = "[^ \\t\\n\\r\\f]"



def empty_tokens() -> Column:
    return F.array().cast("array<string>")


def raw_tokens(text: Column) -> Column:
    """All tokens of a text in order, before any filtering; null text gives []."""
    pieces = F.split(text, SPLIT_PATTERN)
    stripped = F.transform(pieces, lambda t: F.regexp_replace(t, EDGE_STRIP_PATTERN, ""))
    return F.coalesce(F.filter(stripped, lambda t: t != ""), empty_tokens())


def full_match(token: Column, token_class: str) -> Column:
    """True when the whole token is made of characters of ``token_class``."""
    return token.rlike(f"\\A(?:{token_class})+\\z")


def kept_token_pattern(token_class: str) -> str:
    """One regex whose group 1 is each kept token of a text, in order.

    A match starts right after a separator (or at the start), skips leading
    strippable characters, takes a core made only of ``token_class`` that does
    not end in a strippable character, skips trailing strippable characters and
    must end right before a separator (or at the end).  This equals
    split + strip + full-match, fused into a single scan of the text.
    """
    return (
        f"(?<!{_NOT_SEP}){_EDGE}*+"
        f"((?:{token_class})+(?<!{_EDGE}))"
        f"{_EDGE}*+(?!{_NOT_SEP})"
    )


def script_tokens(text: Column, token_class: str) -> Column:
    """Tokens of ``text`` made wholly of ``token_class``, in order; null text gives []."""
    found = F.regexp_extract_all(text, F.lit(kept_token_pattern(token_class)), 1)
    return F.coalesce(found, empty_tokens())


def drop_stop_words(tokens: Column, stop_words: Sequence[str]) -> Column:
    """Remove exact stop-word matches, keeping order and repeats.

    The list is inlined as a literal set (the optimizer turns a long ``isin``
    into a hash-set lookup); callers bound its size before inlining it.
    """
    if not stop_words:
        return tokens
    words = sorted(set(stop_words))
    return F.filter(tokens, lambda t: ~t.isin(words))


def kept_tokens(text: Column, token_class: str, stop_words: Sequence[str] = ()) -> Column:
    """Tokens that pass the token class and the stop list, in order."""
    return drop_stop_words(script_tokens(text, token_class), stop_words)


def split_records(text: Column) -> Column:
    """Split a document into line records on CRLF, CR or LF."""
    return F.split(text, "\\r\\n|\\r|\\n")


def utc_day(moment: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86400).cast("int"))
