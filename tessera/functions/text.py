"""Title cleaning and tokenising as Column expressions (JVM-side, no Python UDFs)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Parenthesised groups removed from titles: any run of digits, braces or ')' inside
# parentheses, so '(1995)', '(12)' and '()' go while '(le film)' stays.
YEAR_GROUP = r"\([0-9{4})]*\)"
# Tokens left out of word counts.
STOP_TOKENS = ("", " ", "the", "and")
# White space at either end of a cleaned title (Unicode white space, tabs included).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_edges(c: Column) -> Column:
    """Remove white space of any kind, tabs included, from both ends."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def clean_title(c: Column, pattern: str = YEAR_GROUP) -> Column:
    """Delete every match of `pattern`, lower-case, then strip both ends.

    Lower-casing uses full Unicode case mapping ('İ' becomes 'i' plus a combining dot).
    Inner double spaces left by a removed group stay. NULL stays NULL.
    """
    return strip_edges(F.lower(F.regexp_replace(c, pattern, "")))


def split_tokens(c: Column, sep: str = " ") -> Column:
    """Array of the pieces between single separators, empty pieces kept."""
    return F.split(c, _literal_pattern(sep), -1)


def keep_token(token: Column, stop: Sequence[str] = STOP_TOKENS) -> Column:
    """True for tokens that count as words."""
    return ~token.isin(list(stop))


def shorten(c: Column, width: int = 20, keep: int = 17, marker: str = "...") -> Column:
    """Text longer than `width` code points as its first `keep` ones plus `marker`."""
    return F.when(F.length(c) > width, F.concat(F.substring(c, 1, keep), F.lit(marker))).otherwise(c)


def _literal_pattern(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\/" else ch for ch in sep)
