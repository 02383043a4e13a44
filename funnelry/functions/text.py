"""Text cleaning expressions shared by staging and the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark,
# en quad .. hair space, line separator, paragraph separator, narrow no-break
# space, medium mathematical space, ideographic space.
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def trim_spaces(col: Column) -> Column:
    """Remove U+0020 spaces at both ends; tabs and no-break spaces stay."""
    return F.trim(col)


def lower_trimmed(col: Column) -> Column:
    """Space-trim, then lowercase (Unicode)."""
    return F.lower(F.trim(col))


def strip_whitespace(col: Column) -> Column:
    """Remove leading and trailing whitespace of any kind (space, tab, NBSP...)."""
    return F.regexp_replace(col, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def blank_to_empty_stripped(col: Column) -> Column:
    """NULL becomes '', then whitespace of any kind is stripped at both ends."""
    return strip_whitespace(F.coalesce(col, F.lit("")))


def is_blank(col: Column) -> Column:
    """True for non-NULL text that is empty once whitespace is stripped."""
    return col.isNotNull() & (strip_whitespace(col) == F.lit(""))
