"""Display normalisation of article tables for the dashboards.

Three presets exist, matching the three dashboards that read the articles:

* ``standard``: every column gets a default for null, is stripped of outer
  white space, and an empty result gets the default again;
* ``focus``: defaults for null, but only category, feed and country are
  stripped (and refilled when empty);
* ``ml``: null title and description become '', null feed and country
  'Unknown', rows without a publish time are dropped.

After ``standard`` and ``focus`` the exact country spellings 'us' and
'usa' become 'United States'; other spellings such as 'US' stay.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import blank_to, compose_text
from ..schema import DISPLAY_COLUMNS

# Display default of each column.
DISPLAY_DEFAULTS = {
    "source_name": "Unknown",
    "domain": "Unknown",
    "category": "Unknown",
    "source_system": "Unknown",
    "country": "Unknown",
    "description": "No description",
    "language": "unknown",
    "social_image": "N/A",
    "title": "",
    "url": "",
}

# Country spellings that stand for the United States in display tables.
US_ALIASES = ("us", "usa")


def _us_alias(country):
    return F.when(country.isin(*US_ALIASES), F.lit("United States")).otherwise(country)


def normalize_standard(clean: DataFrame, columns: Sequence[str] = DISPLAY_COLUMNS) -> DataFrame:
    """Standard display preset of ``columns``; one row per input row, times unchanged."""
    out = {}
    for c, default in DISPLAY_DEFAULTS.items():
        if c in clean.columns:
            out[c] = blank_to(F.col(c), default)
    if "country" in out:
        out["country"] = _us_alias(out["country"])
    return clean.select(*[(out[c].alias(c) if c in out else F.col(c)) for c in columns if c in clean.columns])


def normalize_focus(clean: DataFrame) -> DataFrame:
    """Focus-dashboard preset: defaults filled, only category, feed and country stripped."""
    out = {}
    for c, default in DISPLAY_DEFAULTS.items():
        if c in ("title", "url") or c not in clean.columns:
            continue
        out[c] = F.coalesce(F.col(c), F.lit(default))
    for c in ("category", "source_system", "country"):
        if c in out:
            out[c] = blank_to(out[c], DISPLAY_DEFAULTS[c])
    if "country" in out:
        out["country"] = _us_alias(out["country"])
    return clean.select(*[(out[c].alias(c) if c in out else F.col(c)) for c in DISPLAY_COLUMNS if c in clean.columns])


def normalize_ml(clean: DataFrame) -> DataFrame:
    """Learning-dashboard preset, with the composed text added as ``text``."""
    rows = clean.where(F.col("published_at").isNotNull())
    return rows.select(
        "url",
        "published_at",
        F.coalesce("source_system", F.lit("Unknown")).alias("source_system"),
        F.coalesce("country", F.lit("Unknown")).alias("country"),
        F.coalesce("title", F.lit("")).alias("title"),
        F.coalesce("description", F.lit("")).alias("description"),
        "category",
    ).withColumn("text", compose_text(F.col("title"), F.col("description")))


def resolve_country_by_header(rows: DataFrame) -> DataFrame:
    """Display country of each landed row, chosen by the file's header.

    Files whose header lists topic_country use it, all others use country;
    the choice never depends on whether the value is null. The value is
    stripped and null or empty becomes 'Unknown'; the 'us'/'usa' mapping
    only applies to the country column.
    """
    used_topic = F.array_contains(F.split(F.col("header"), ","), F.lit("topic_country"))
    value = blank_to(F.when(used_topic, F.col("topic_country")).otherwise(F.col("country")), "Unknown")
    resolved = F.when(used_topic, value).otherwise(_us_alias(value))
    return rows.select("file_path", "line_no", resolved.alias("resolved_country"), used_topic.alias("used_topic"))


LISTING_COLUMNS = ("url", "published_at", "source_system", "source_name", "title", "category", "country", "domain")


def article_listing(display: DataFrame) -> DataFrame:
    """The explorer's article table: key display columns, values unchanged."""
    return display.select(*LISTING_COLUMNS)

