"""Text profiles: which tokens count as words and which words are ignored.

A profile pairs a token class (a regex character class that a kept token must
match in full) with a stop list of exact words to drop, which becomes part of the
query plan.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from importlib import resources

from pyspark.sql import DataFrame

# Hebrew letters alef to tav, final forms included (U+05D0-U+05EA).
HEBREW_LETTERS = "[\\u05D0-\\u05EA]"
# Any Unicode letter.
UNICODE_LETTERS = "\\p{L}"
# Any character that is not a separator (every non-empty token is kept).
ANY_TOKEN = "[^ \\t\\n\\r\\f]"

# Case-sensitive stop list of the letters-only profile used on mixed-language prose.
SHORT_STOP_LIST = ("the", "of", "and", "de", "la", "le", "der", "die", "und", "el", "que")


@dataclass(frozen=True)
class TextProfile:
    token_class: str
    stop_words: tuple[str, ...] = field(default=())


def hebrew_stop_words() -> tuple[str, ...]:
    """The 150-entry Hebrew stop list shipped with the package."""
    text = resources.files("lexicast.resources").joinpath("hebrew_stopwords.txt").read_text("utf-8")
    return tuple(w for w in text.split("\n") if w != "")


def hebrew(stop_words=None) -> TextProfile:
    """Hebrew letters only; the packaged stop list unless one is given."""
    return TextProfile(HEBREW_LETTERS, tuple(hebrew_stop_words() if stop_words is None else stop_words))


def letters(stop_words=SHORT_STOP_LIST) -> TextProfile:
    """Any Unicode letters, with the short multilingual stop list."""
    return TextProfile(UNICODE_LETTERS, tuple(stop_words))


def permissive() -> TextProfile:
    """Every non-empty token, no stop list."""
    return TextProfile(ANY_TOKEN, ())


def profile_from_table(token_class: str, stop_words: DataFrame, column: str = "word") -> TextProfile:
    """A profile whose stop list is a table.

    A stop list is a short, fixed list, so it becomes part of the query plan.
    """
    rows = stop_words.select(column).where(stop_words[column].isNotNull()).collect()
    return TextProfile(token_class, tuple(r[0] for r in rows))
