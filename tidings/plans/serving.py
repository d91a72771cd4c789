"""Serving jobs: listings and inspections of the stored and landed tables.

Each public function takes ``(spark, tables_dir)`` plus optional parameters
and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import aggregates, cleaning, ordering
from .landing import cleaned_articles, merge_candidates, merged_rows, scanned_rows

DEFAULT_CATEGORY = "geopolitics"


def latest_articles(spark: SparkSession, tables_dir: str, limit: int = 10) -> DataFrame:
    """The newest stored articles, all columns, up to ``limit``.

    Their URLs are found from publish times alone; whole rows are then cleaned
    for those ``limit`` URLs only.
    """
    copies = merge_candidates(spark, tables_dir)
    newest = ordering.latest_articles(cleaned_articles(spark, tables_dir, ["published_at"]), limit).select("url")
    return ordering.latest_articles(cleaning.clean_articles(copies.join(F.broadcast(newest), "url", "left_semi")), limit)


def articles_by_category(spark: SparkSession, tables_dir: str, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """All stored articles of one category, newest first."""
    return ordering.articles_by_category(cleaned_articles(spark, tables_dir, ["title", "published_at", "category", "source_system"]), category)


def newest_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged articles numbered newest to oldest, unparsable times last."""
    return ordering.newest_first(merged_rows(spark, tables_dir, ["published_at"]))


def preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first n landed rows in ingest order."""
    return ordering.preview(scanned_rows(spark, tables_dir), n)


def inspect_column(spark: SparkSession, tables_dir: str, col: str = "country") -> DataFrame:
    """Head, first distinct and most frequent values of one raw column."""
    return aggregates.inspect_column(scanned_rows(spark, tables_dir), col)


def approx_top_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts linking at least about 1% of the landed rows, with their counts."""
    return aggregates.approx_top_hosts(scanned_rows(spark, tables_dir))
