"""String expressions: white-space stripping, search text, composed text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by a full white-space strip: Unicode separators (spaces,
# no-break spaces, line and paragraph separators), the ASCII controls tab to
# carriage return, the information separators 0x1C-0x1F and next-line 0x85.
# The same class is valid in Java and RE2 regular expressions.
WHITESPACE_CLASS = r"[\p{Z}\t-\r\x{1C}-\x{1F}\x{85}]"
_OUTER_WHITESPACE = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"


def strip_whitespace(col: Column) -> Column:
    """Remove leading and trailing white space, tabs and no-break spaces included.

    ``trim`` only removes ASCII spaces, so a regular expression is used.
    """
    return F.regexp_replace(col, _OUTER_WHITESPACE, "")


def has_text(col: Column) -> Column:
    """Whether anything is left after a full white-space strip; looks no further than the first such character."""
    return col.rlike(WHITESPACE_CLASS.replace("[", "[^", 1))


def blank_to(col: Column, default: str) -> Column:
    """Null or empty-after-strip becomes ``default``; otherwise the stripped value."""
    stripped = strip_whitespace(col)
    return F.when(col.isNull() | (stripped == ""), F.lit(default)).otherwise(stripped)


def or_empty(col: Column) -> Column:
    return F.coalesce(col, F.lit(""))


def compose_text(title: Column, description: Column) -> Column:
    """Title twice with no separator, one space, then the description (null as '')."""
    t = or_empty(title)
    return F.concat(t, t, F.lit(" "), or_empty(description))


def title_and_description(title: Column, description: Column) -> Column:
    """Title, one space, description (null parts as ''): the rule-labelling text."""
    return F.concat(or_empty(title), F.lit(" "), or_empty(description))


def case_insensitive(pattern: str) -> str:
    """A Java regular expression matching ``pattern`` with Unicode case folding."""
    return "(?iu)" + pattern
