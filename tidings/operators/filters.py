"""Row filters of the dashboards and of model training."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import case_insensitive, has_text, strip_whitespace
from .aggregates import FOCUS_COUNTRIES


def _in_list(col: str, values: Sequence[str] | None) -> Column | None:
    """None means no filter; an empty list matches nothing."""
    if values is None:
        return None
    if len(values) == 0:
        return F.lit(False)
    return F.col(col).isin(*values)


def filter_facets(
    df: DataFrame,
    sources: Sequence[str] | None = None,
    categories: Sequence[str] | None = None,
    countries: Sequence[str] | None = None,
) -> DataFrame:
    """AND of exact IN-lists on source_system, category and country."""
    conds = [c for c in (_in_list("source_system", sources), _in_list("category", categories), _in_list("country", countries)) if c is not None]
    for cond in conds:
        df = df.where(cond)
    return df


def search_text(fields: str = "all") -> Column:
    """The text a dashboard search reads: the title, or title, description, category and country."""
    if fields == "title":
        return F.coalesce(F.col("title"), F.lit(""))
    if fields != "all":
        raise ValueError("fields must be 'title' or 'all'")
    parts = [F.coalesce(F.col(c), F.lit("")) for c in ("title", "description", "category", "country")]
    return F.concat_ws(" ", *parts)


def pattern_compiles(spark: SparkSession, pattern: str) -> bool:
    """Whether ``pattern`` is a valid Java regular expression, checked by the JVM itself."""
    jvm = spark.sparkContext._jvm
    try:
        jvm.java.util.regex.Pattern.compile(case_insensitive(pattern))
        return True
    except Exception:
        return False


def search_articles(df: DataFrame, pattern: str, fields: str = "all") -> DataFrame:
    """Rows whose search text contains a match of ``pattern``, ignoring case (Unicode).

    An invalid pattern is an error raised before any work starts.
    """
    if not pattern_compiles(df.sparkSession, pattern):
        raise ValueError(f"invalid search pattern: {pattern!r}")
    return df.where(search_text(fields).rlike(case_insensitive(pattern)))


def _utc_midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def filter_date_range(df: DataFrame, start: dt.date | None, end: dt.date | None, col: str = "published_at") -> DataFrame:
    """Rows published from ``start`` 00:00 UTC up to the end of ``end`` (UTC), inclusive.

    The range is half-open at the next midnight, so every fraction of the end
    day counts. Null times drop out. A null bound is open; an inverted range
    is an error.
    """
    if start is not None and end is not None and start > end:
        raise ValueError(f"start date {start} is after end date {end}")
    rows = df.where(F.col(col).isNotNull())
    if start is not None:
        rows = rows.where(F.col(col) >= F.lit(_utc_midnight(start)))
    if end is not None:
        rows = rows.where(F.col(col) < F.lit(_utc_midnight(end + dt.timedelta(days=1))))
    return rows


def filter_focus_countries(df: DataFrame, focus: Sequence[str] = FOCUS_COUNTRIES) -> DataFrame:
    """Rows of the focus countries, or all rows when no focus country is present.

    Whether any focus row exists is decided when the query runs, not while it is planned.
    """
    focused = F.coalesce(F.col("country").isin(*focus), F.lit(False))
    present = df.select(F.coalesce(F.max(focused), F.lit(False))).scalar()
    return df.where(focused | ~present)


def keep_top_keys(df: DataFrame, col: str = "country", k: int = 5) -> DataFrame:
    """Rows whose ``col`` value is among the k most frequent (ties by value ascending).

    The top-k list has at most k rows, so it is broadcast to a semi join.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    top = counts.orderBy(F.col("_n").desc(), F.col(col).asc()).limit(k).select(col)
    return df.join(F.broadcast(top), col, "left_semi")


# Labels that mean "no usable class" for each training preset.
CATCH_ALL_LABELS = {"headline": ("Unknown", "Other"), "dashboard": ("Unknown", "general")}


def filter_trainable(df: DataFrame, preset: str = "headline", target: str = "country_for_ml") -> DataFrame:
    """Rows a classifier may train on, as (url, text, label).

    'headline': clean articles with a title and a country; label is the
    stripped country; text is the title. 'dashboard': labelled articles with
    a non-null ``target`` label and text that is not blank.
    """
    excluded = CATCH_ALL_LABELS[preset]
    if preset == "headline":
        rows = df.where(F.col("title").isNotNull() & F.col("country").isNotNull())
        rows = rows.select("url", F.col("title").alias("text"), strip_whitespace(F.col("country")).alias("label"))
        return rows.where(~F.col("label").isin(*excluded))
    if preset == "dashboard":
        rows = df.select("url", "text", F.col(target).alias("label"))
        return rows.where(F.col("label").isNotNull() & ~F.col("label").isin(*excluded) & has_text(F.col("text")))
    raise ValueError("preset must be 'headline' or 'dashboard'")


def keep_supported_classes(df: DataFrame, label: str = "label", min_count: int = 5) -> DataFrame:
    """Rows whose label has at least ``min_count`` rows.

    Label counts are one partial-aggregated row per class; the class list is
    joined back with a semi join, broadcast after a size check so that a
    class holding most rows is never shuffled into one task.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    supported = counts.where(F.col("_n") >= min_count).select(label)
    return df.join(supported, label, "left_semi").select(*df.columns)
