"""Sorted listings and top-k reports.

Top-k reports are planned as ``TakeOrderedAndProject`` (each task keeps its
own k best, then k rows are merged), and positions are numbered only over
those k rows. Unbounded listings number their rows with ``with_position``,
which never funnels the table into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import parse_publish_time
from .dedup import with_position


def ranked_top(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first k rows by ``order`` (a total order), numbered 1..k."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def top_values(df: DataFrame, col: str = "domain", k: int = 10) -> DataFrame:
    """(rank, value, articles): the k most frequent values, ties by value ascending."""
    counts = df.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("articles"))
    order = [F.col("articles").desc(), F.col("value").asc_nulls_last()]
    return ranked_top(counts, order, k).select("rank", "value", "articles")


def peak_days(daily: DataFrame, k: int = 5) -> DataFrame:
    """(rank, date, articles): the k busiest days, ties to the earlier date."""
    order = [F.col("articles").desc(), F.col("date").asc()]
    return ranked_top(daily, order, k).select("rank", "date", "articles")


def latest_articles(clean: DataFrame, limit: int = 10) -> DataFrame:
    """The newest ``limit`` articles with position 1..limit, all columns."""
    order = [F.col("published_at").desc_nulls_last(), F.col("url").asc()]
    return ranked_top(clean, order, limit, "position").select("position", *clean.columns)


def preview(scanned: DataFrame, n: int = 5) -> DataFrame:
    """The first n landed rows in ingest order."""
    order = [F.col("file_path").asc(), F.col("line_no").asc()]
    top = ranked_top(scanned, order, n, "position")
    return top.select("position", "file_path", "line_no", "title", "url", "published_at")


def newest_first(merged: DataFrame) -> DataFrame:
    """Every merged row numbered by parsed publish time, newest first, unparsable last."""
    rows = merged.select("url", "source_system", parse_publish_time(F.col("published_at")).alias("published_at"))
    order = [F.col("published_at").desc_nulls_last(), F.col("url").asc(), F.col("source_system").asc()]
    return with_position(rows, order).select("position", "url", "source_system", "published_at")


def articles_by_category(clean: DataFrame, category: str) -> DataFrame:
    """All articles of one exact category, numbered newest first (ties by URL)."""
    rows = clean.where(F.col("category") == F.lit(category)).select("url", "title", "published_at", "category", "source_system")
    order = [F.col("published_at").desc_nulls_last(), F.col("url").asc()]
    return with_position(rows, order).select("position", "url", "title", "published_at", "category", "source_system")
