"""The article store: one update run over all sources, and reads that touch only the dates they ask for.

A store is a folder with snapshots of four tables: ``history`` (one row per URL, text as
received), ``articles`` (the clean rows, partitioned by publish date),
``quarantine`` (response bodies that could not be parsed) and ``report``
(rows per feed). Each run adds new snapshots; readers take the newest.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import parse_fetch_time, utc_date
from ..operators import aggregates, cleaning, revisions
from ..operators.dedup import keep_first
from ..operators.history import feed_priority
from ..schema import CANONICAL_COLUMNS, CLEAN_COLUMNS
from ..session import new_work_folder
from ..sources import responses, sinks, tables
from .feeds import selected_responses
from .landing import scanned_rows

FEEDS = ("newsapi", "worldnews")
PRIORITY = ("_new", "_feed", "_api", "_file", "_row")


def _as_text(time: Column, pattern: str) -> Column:
    """A time in UTC as the text that the parsers of landed times read back."""
    return F.date_format(F.to_utc_timestamp(time, F.current_timezone()), pattern)


def store_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every known copy of every article, with ``origin`` and the PRIORITY columns that decide which copy counts."""

    def ranked(rows: DataFrame, origin: str, *place: Column) -> DataFrame:
        return rows.select(*CANONICAL_COLUMNS, F.lit(origin).alias("origin"), *(column.alias(name) for column, name in zip(place, PRIORITY)))

    zero, nowhere = F.lit(0), F.lit("")
    history = ranked(tables.article_history(spark, tables_dir), "history", zero, zero, zero, nowhere, F.col("row_pos"))
    files = ranked(scanned_rows(spark, tables_dir), "files", F.lit(1), feed_priority(), zero, F.col("file_path"), F.col("line_no"))
    selected = selected_responses(spark, tables_dir)
    received = responses.newsapi_articles(selected).unionByName(responses.worldnews_articles(selected), allowMissingColumns=True)
    received = received.withColumns(
        {
            "published_at": _as_text(F.col("published_at"), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
            "fetched_at": _as_text(F.col("fetched_at"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"),
        }
    )
    api = ranked(received, "api", F.lit(1), feed_priority(), F.lit(1), nowhere, zero.cast("long"))
    return history.unionByName(files).unionByName(api)


def build_article_store_job(spark: SparkSession, tables_dir: str, store: str) -> DataFrame:
    """Add landed files and API responses to the history, clean it and store all tables under ``store``; returns the clean articles.

    A URL keeps the row it has in the history; a new one takes its values from
    the first copy by feed, files before responses. If that copy is unusable the
    URL is left out of the clean articles, whatever other copies hold.
    """
    candidates = store_candidates(spark, tables_dir)
    sinks.require_rows(candidates, "no history, no landed files and no responses to store")
    merged = keep_first(candidates, ["url"], PRIORITY).select(F.monotonically_increasing_id().alias("row_pos"), *CANONICAL_COLUMNS, "origin")
    history = spark.read.parquet(sinks.write_snapshot(merged, f"{store}/history"))
    sinks.write_snapshot(aggregates.value_counts(history, "source_system"), f"{store}/report", fmt="json")
    selected = selected_responses(spark, tables_dir)
    bad = [responses.quarantine(selected, feed) for feed in FEEDS]
    sinks.write_snapshot(bad[0].unionByName(bad[1]), f"{store}/quarantine")

    clean = cleaning.clean_firsts(history, [*CLEAN_COLUMNS, "origin"])
    dated = clean.withColumn("publish_date", utc_date(F.col("published_at")))
    # rows of a date go to few files, and a busy date is still written by several tasks
    sinks.write_snapshot(dated.hint("rebalance", "publish_date"), f"{store}/articles", partition_by=["publish_date"])
    return stored_articles(spark, store)


def stored_articles(spark: SparkSession, store: str, start_date: dt.date | None = None, end_date: dt.date | None = None) -> DataFrame:
    """The clean articles of a store, published within an inclusive range of UTC dates; other dates' files are not read."""
    rows = spark.read.parquet(sinks.latest_snapshot(spark, f"{store}/articles"))
    if start_date is not None:
        rows = rows.where(F.col("publish_date") >= F.lit(start_date))
    if end_date is not None:
        rows = rows.where(F.col("publish_date") <= F.lit(end_date))
    return rows.select(*CLEAN_COLUMNS, "origin")


def build_article_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean articles of all sources together, stored in a fresh folder."""
    return build_article_store_job(spark, tables_dir, new_work_folder(spark, "store"))


def headline_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each article's headline changed over all deliveries: files, history and API responses."""
    selected = selected_responses(spark, tables_dir)
    landed = [rows.select("url", "title", parse_fetch_time(F.col("fetched_at")).alias("fetched_at")) for rows in (scanned_rows(spark, tables_dir), tables.article_history(spark, tables_dir))]
    received = [responses.article_candidates(selected, feed).select("url", "title", "fetched_at") for feed in FEEDS]
    return revisions.headline_revisions(landed[0].unionByName(landed[1]).unionByName(received[0]).unionByName(received[1]))
