"""Publish-time parsing and UTC calendar arithmetic.

Feeds write publish times in several layouts. Each row is parsed on its own
(no per-column format guess): the layout is recognised by a regular
expression, rewritten to ISO 8601 with an explicit offset and cast with
``try_cast``, so impossible dates such as month 13 become null instead of
failing the job under ANSI mode. Offsets are applied, so every result is an
instant; values without an offset are taken as UTC whatever the session
time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted publish-time layouts.
ISO_WITH_OFFSET = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})$"
SPACE_SEPARATED_UTC = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
COMPACT_UTC = r"^\d{8}T\d{6}Z$"
# Fetch times may also carry a fraction of a second.
ISO_WITH_FRACTION = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"

MICROS_PER_DAY = 86_400_000_000


def parse_publish_time(col: Column) -> Column:
    """Parse a publish time written in one of the accepted layouts; else null."""
    iso = (
        F.when(col.rlike(ISO_WITH_OFFSET), col)
        .when(col.rlike(SPACE_SEPARATED_UTC), F.concat(F.regexp_replace(col, " ", "T"), F.lit("Z")))
        .when(
            col.rlike(COMPACT_UTC),
            F.regexp_replace(col, r"^(\d{4})(\d{2})(\d{2})T(\d{2})(\d{2})(\d{2})Z$", "$1-$2-$3T$4:$5:$6Z"),
        )
    )
    return iso.try_cast("timestamp")


def parse_fetch_time(col: Column) -> Column:
    """Parse a fetch time: the publish layouts, plus ISO times with a fraction."""
    return F.coalesce(
        parse_publish_time(col),
        F.when(col.rlike(ISO_WITH_FRACTION), col).try_cast("timestamp"),
    )


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def hours_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in hours, as a double; negative when reversed."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3_600_000_000.0)
