"""Idempotent accumulation of articles into the history table.

History rows win over feed rows, and among feed rows NewsAPI wins over
GDELT, World News and unknown feeds, each in ingest order. Rows are never
updated: a URL already in the history keeps its first history row. All null
URLs form one group, so at most one null-URL row exists.

The plan keeps one row per URL on each side with ``keep_first`` (both
outputs are hash-partitioned by url) and removes known URLs with an
anti join on url that reuses that partitioning, so the history is shuffled
once and never broadcast. The null-URL group, at most one row per side, is
handled apart, as a keep-first over at most two rows, because a null-safe
join key would defeat the reuse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import CANONICAL_COLUMNS, FEED_PRIORITY
from .dedup import keep_first

OUTPUT_COLUMNS = ("url",) + tuple(c for c in CANONICAL_COLUMNS if c != "url")


def feed_priority(col: str = "source_system"):
    expr = F.when(F.lit(False), F.lit(0))
    for i, feed in enumerate(FEED_PRIORITY):
        expr = expr.when(F.col(col) == feed, F.lit(i))
    return expr.otherwise(F.lit(len(FEED_PRIORITY)))


def history_firsts(history: DataFrame) -> DataFrame:
    """First stored row per URL of the history (by row_pos), canonical columns."""
    return keep_first(history.select("row_pos", *OUTPUT_COLUMNS), ["url"], ["row_pos"]).select(*OUTPUT_COLUMNS)


def feed_firsts(feed_rows: DataFrame) -> DataFrame:
    """First feed row per URL by feed priority, then ingest order."""
    ranked = feed_rows.select("file_path", "line_no", *OUTPUT_COLUMNS).withColumn("_prio", feed_priority())
    return keep_first(ranked, ["url"], ["_prio", "file_path", "line_no"]).select(*OUTPUT_COLUMNS)


def new_articles(known: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Feed rows whose URL value (null included) is not in ``known`` (one row per URL)."""
    firsts = feed_firsts(feed_rows)
    known_urls = known.select("url")
    fresh = firsts.where(F.col("url").isNotNull()).join(known_urls.where(F.col("url").isNotNull()), "url", "left_anti")
    # The null-URL group: a known null row (side 0) beats the feed's (side 1).
    feed_null = firsts.where(F.col("url").isNull()).withColumn("_side", F.lit(1))
    known_null = known_urls.where(F.col("url").isNull()).select(
        *[F.col(c) if c == "url" else F.lit(None).cast("string").alias(c) for c in OUTPUT_COLUMNS], F.lit(0).alias("_side")
    )
    winner = keep_first(feed_null.unionByName(known_null), ["url"], ["_side"])
    fresh_null = winner.where(F.col("_side") == 1).drop("_side")
    return fresh.unionByName(fresh_null)


def append_new_articles(history: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """The history (first row per URL) plus the feed rows of unseen URLs, flagged ``is_new``."""
    kept = history_firsts(history)
    fresh = new_articles(kept, feed_rows)
    return kept.withColumn("is_new", F.lit(False)).unionByName(fresh.withColumn("is_new", F.lit(True)))
