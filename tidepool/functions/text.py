"""Text expressions: whitespace tokenising, case-insensitive matching and the ou rewrite."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \s: space, tab, line feed, vertical tab, form feed and carriage return. A no-break
# space is not whitespace here, so it stays inside a token.
WHITESPACE_RUN = r"\s+"


def tokens(text: Column) -> Column:
    """Splits on every whitespace run, keeping empty tokens at the edges (limit -1)."""
    return F.split(text, WHITESPACE_RUN, -1)


def starts_with_ci(word: Column, prefix: str) -> Column:
    """Whether the full Unicode lower case of ``word`` starts with the lower-cased prefix."""
    return F.startswith(F.lower(word), F.lit(prefix.lower()))


def char_at_ci(word: Column, position: int, letter: str) -> Column:
    """Whether the character at 1-based ``position`` (in code points), lower-cased, is ``letter``.

    Words shorter than ``position`` never match.
    """
    return F.lower(F.substring(word, position, 1)) == F.lit(letter.lower())


def ends_with_any(word: Column, suffixes: tuple[str, ...]) -> Column:
    cond = F.lit(False)
    for suffix in suffixes:
        cond = cond | F.endswith(word, F.lit(suffix))
    return cond


def replace_ci(word: Column, needle: str, replacement: str) -> Column:
    """Replaces every non-overlapping occurrence of ``needle`` in any case, left to right."""
    return F.regexp_replace(word, F.lit("(?i)" + _quote(needle)), F.lit(replacement))


def rewrite_if_suffix(
    word: Column, suffixes: tuple[str, ...] = ("s", "S"), needle: str = "ou", replacement: str = "uou"
) -> Column:
    """In words ending with one of ``suffixes``, replaces ``needle`` (any case) by ``replacement``."""
    return F.when(ends_with_any(word, suffixes), replace_ci(word, needle, replacement)).otherwise(word)


def _quote(literal: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in literal)
