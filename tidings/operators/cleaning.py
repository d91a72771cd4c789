"""Landing, merging and cleaning of article rows.

The chain is: landed rows -> ``scan_feed_files`` (feed tag, canonical
columns) -> ``merge_feeds`` (trimmed title and URL required, one row per URL
and feed) -> ``clean_articles`` (one row per URL, defaults, parsed times).
Ingest order, (file_path, line_no), decides which copy of a URL survives, so
both carry it along until the last step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.nulls import TEXT_SENTINELS, null_if_in
from ..functions.text import or_empty, strip_whitespace
from ..functions.times import parse_fetch_time, parse_publish_time
from ..schema import CANONICAL_COLUMNS, CLEAN_COLUMNS, OUTPUT_FILE_NAMES
from .dedup import keep_first

INGEST_ORDER = ("file_path", "line_no")


def file_base_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/\\]*)$", 1)


def feed_from_file_name(path: Column) -> Column:
    """Feed label from the lower-cased base name of a landed file."""
    name = F.lower(file_base_name(path))
    return (
        F.when(name.contains("gdelt"), F.lit("GDELT"))
        .when(name.contains("world"), F.lit("WorldNewsAPI"))
        .when(name.contains("news"), F.lit("NewsAPI"))
        .otherwise(F.lit("Unknown"))
    )


def tag_source_system(df: DataFrame, name: str | None = None, path_col: str = "file_path") -> DataFrame:
    """Set source_system to ``name``, or derive it from each row's file name."""
    value = F.lit(name) if name is not None else feed_from_file_name(F.col(path_col))
    return df.withColumn("source_system", value)


def union_feeds(dfs) -> DataFrame:
    """UNION ALL by column name; a column missing from one input is null there."""
    frames = list(dfs)
    if not frames:
        raise ValueError("no feed tables to combine")
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def in_header(header: Column, column: str) -> Column:
    return F.array_contains(F.split(header, ","), F.lit(column))


def scan_feed_files(rows: DataFrame) -> DataFrame:
    """Landed rows of feed files, tagged with their feed, in canonical columns.

    Rows of files named like earlier pipeline outputs are left out, the feed
    label is recomputed from the file name (the value written in the file is
    ignored) and a column the file's header does not list is null. Empty and
    header-only files contribute no rows. Repeated rows stay.
    """
    kept = rows.where(~file_base_name(F.col("file_path")).isin(*OUTPUT_FILE_NAMES))
    header = F.col("header")
    canonical = [
        F.when(in_header(header, c), F.col(c)).alias(c) for c in CANONICAL_COLUMNS if c != "source_system"
    ]
    return kept.select(
        "file_path",
        "line_no",
        *canonical,
        feed_from_file_name(F.col("file_path")).alias("source_system"),
    )


def merge_candidates(scanned: DataFrame) -> DataFrame:
    """Scanned rows whose title and URL are present after a full white-space strip.

    The stripped title and URL replace the originals.
    """
    title = strip_whitespace(or_empty(F.col("title")))
    url = strip_whitespace(or_empty(F.col("url")))
    return scanned.withColumn("title", title).withColumn("url", url).where((F.col("title") != "") & (F.col("url") != ""))


def merge_feeds(scanned: DataFrame) -> DataFrame:
    """The combined article table: first row per (url, source_system) in ingest order.

    Keeps file_path and line_no so later steps can still order by ingestion.
    """
    return keep_first(merge_candidates(scanned), ["url", "source_system"], INGEST_ORDER)


def _sentinels_to_null(df: DataFrame) -> DataFrame:
    for c in ("source_name", "title", "description", "category"):
        if c in df.columns:
            df = df.withColumn(c, null_if_in(F.col(c), TEXT_SENTINELS))
    return df


# How each cleaned column is derived from its landed value.
_CLEANED = {
    "source_name": lambda: F.coalesce("source_name", F.lit("Unknown")),
    "description": lambda: F.coalesce("description", F.lit("No description")),
    "published_at": lambda: parse_publish_time(F.col("published_at")),
    "fetched_at": lambda: parse_fetch_time(F.col("fetched_at")),
    "country": lambda: F.coalesce("country", F.lit("Unknown")),
    "social_image": lambda: F.coalesce("social_image", F.lit("N/A")),
}


def clean_firsts(first_per_url: DataFrame, columns) -> DataFrame:
    """The cleaning steps after deduplication, for rows that are already one per URL: ``columns``, among them published_at."""
    return _finish_clean(_sentinels_to_null(first_per_url), columns)


def _finish_clean(first_per_url: DataFrame, columns) -> DataFrame:
    kept = first_per_url.where(F.col("title").isNotNull() & F.col("url").isNotNull())
    others = [c for c in columns if c not in CLEAN_COLUMNS]
    filled = kept.select(
        *[(_CLEANED[c]() if c in _CLEANED else F.col(c)).alias(c) for c in CLEAN_COLUMNS if c in kept.columns], *others
    )
    return filled.where(F.col("published_at").isNotNull()).select(*columns)


def clean_articles(merged: DataFrame, columns=CLEAN_COLUMNS) -> DataFrame:
    """Cleaned articles: one row per URL with required fields, defaults and UTC times.

    Steps, in this order: sentinel values ('', 'nan', 'None') of source_name,
    title, description and category become null; the first row per URL in
    ingest order is kept; rows without title or URL are dropped; defaults are
    filled; publish and fetch times are parsed; rows without a publish time
    are dropped. Deduplication comes before the validity checks, so a URL
    whose first copy is bad disappears even if a later copy is good.

    ``merged`` may be the output of ``merge_feeds`` or of ``merge_candidates``:
    the first row per URL is the same either way, and starting from the
    candidates saves one shuffle.

    ``columns`` names the cleaned columns the caller needs (url always
    comes along). Only those, plus title and published_at which decide
    whether a row survives, travel through the deduplication shuffle; long
    descriptions stay behind when nobody reads them.
    """
    wanted = ["url", *[c for c in CLEAN_COLUMNS if c in set(columns) and c != "url"]]
    payload = set(wanted) | {"title", "published_at"}
    narrow = merged.select("url", *INGEST_ORDER, *[c for c in CLEAN_COLUMNS if c in payload and c != "url"])
    firsts = keep_first(_sentinels_to_null(narrow), ["url"], INGEST_ORDER)
    return _finish_clean(firsts, wanted)


def cleaning_audit(merge_input: DataFrame) -> DataFrame:
    """Rows entering cleaning and rows dropped at each cleaning step, in one pass.

    ``merge_input`` is the output of ``merge_candidates``. Per URL, one
    aggregate finds the first row and the number of feeds it came from (the
    rows the merge passes on); the audit then classifies each URL's first row
    by the first step that drops it.
    """
    marked = _sentinels_to_null(merge_input)
    order = F.struct(*[F.col(c) for c in INGEST_ORDER])
    per_url = marked.groupBy("url").agg(
        F.size(F.collect_set("source_system")).alias("pairs"),
        F.min_by(F.struct("title", "published_at"), order).alias("first"),
    )
    missing = F.col("first.title").isNull()
    bad_date = ~missing & parse_publish_time(F.col("first.published_at")).isNull()
    kept = ~missing & ~bad_date
    totals = per_url.agg(
        F.coalesce(F.sum("pairs"), F.lit(0)).cast("bigint").alias("rows_in"),
        F.count(F.lit(1)).alias("urls"),
        F.count_if(missing).alias("dropped_missing"),
        F.count_if(bad_date).alias("dropped_bad_date"),
        F.count_if(kept).alias("rows_out"),
    )
    return totals.select(
        "rows_in",
        (F.col("rows_in") - F.col("urls")).alias("dropped_duplicate"),
        "dropped_missing",
        "dropped_bad_date",
        "rows_out",
    )


def quality_report(scanned: DataFrame, columns: int = len(CANONICAL_COLUMNS)) -> DataFrame:
    """Data-quality measures of uncleaned rows; reports only, drops nothing.

    duplicate_urls counts rows beyond the first per URL value, null URLs
    forming one value; invalid_dates counts null or unparsable publish times;
    empty_titles counts null titles and titles blank after stripping.
    """
    url_values = F.count_distinct("url") + F.max(F.col("url").isNull().cast("int"))
    stats = scanned.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(url_values, F.lit(0)).alias("url_values"),
        F.count_if(parse_publish_time(F.col("published_at")).isNull()).alias("invalid_dates"),
        F.count_if(F.col("title").isNull() | (strip_whitespace(F.col("title")) == "")).alias("empty_titles"),
    )
    return stats.select(
        "rows",
        F.lit(columns).cast("bigint").alias("columns"),
        (F.col("rows") - F.col("url_values")).cast("bigint").alias("duplicate_urls"),
        "invalid_dates",
        "empty_titles",
    )


def dedup_rows(df: DataFrame) -> DataFrame:
    """Whole-row distinct; nulls compare equal. Used when rows carry no URL key."""
    return df.dropDuplicates()
