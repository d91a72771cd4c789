"""Counting and trend jobs over the cleaned articles.

Each public function takes ``(spark, tables_dir)`` plus optional parameters
and returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ..operators import aggregates, filters, ordering, timeseries
from .explore import display_articles
from .landing import cleaned_articles


def daily_counts(spark: SparkSession, tables_dir: str, keys: Sequence[str] = ()) -> DataFrame:
    """Articles per observed UTC publish day (and key)."""
    return timeseries.daily_counts(cleaned_articles(spark, tables_dir, ["published_at", *keys]), keys)


def daily_counts_dense(spark: SparkSession, tables_dir: str, keys: Sequence[str] = ()) -> DataFrame:
    """Articles per day from first to last publish day, empty days as zero."""
    return timeseries.daily_counts_dense(cleaned_articles(spark, tables_dir, ["published_at", *keys]), keys)


def daily_moving_average(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Clean unique articles per day with the trailing n-row moving average."""
    series = timeseries.daily_counts(cleaned_articles(spark, tables_dir, ["published_at"]))
    return timeseries.moving_average(series, n).select("date", "articles", f"moving_avg_{n}")


def top_country_trends(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Daily counts of the k most frequent countries, zero-filled."""
    return timeseries.top_country_trends(cleaned_articles(spark, tables_dir, ["published_at", "country"]), k)


def peak_days(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k busiest publish days."""
    return ordering.peak_days(timeseries.daily_counts(cleaned_articles(spark, tables_dir, ["published_at"])), k)


def value_counts(spark: SparkSession, tables_dir: str, col: str = "country", dropna: bool = True) -> DataFrame:
    """Articles per exact value of one facet column."""
    return aggregates.value_counts(cleaned_articles(spark, tables_dir, [col]), col, dropna)


def category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored articles per category, the null category included."""
    return aggregates.category_counts(cleaned_articles(spark, tables_dir, ["category"]))


def date_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest publish time of the cleaned articles."""
    return aggregates.date_bounds(cleaned_articles(spark, tables_dir, ["published_at"]))


def keep_top_keys(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Articles whose country is among the k most frequent."""
    return filters.keep_top_keys(cleaned_articles(spark, tables_dir, ["country"]), "country", k).select("url", "country")


def late_arrivals_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per publish day, articles and those fetched more than 72 hours later."""
    return aggregates.late_arrivals_by_day(cleaned_articles(spark, tables_dir, ["published_at", "fetched_at"]))


def publish_lag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: rows, late share and approximate lag quantiles in hours."""
    return aggregates.publish_lag_profile(cleaned_articles(spark, tables_dir, ["source_system", "published_at", "fetched_at"]))


def approx_distinct_domains_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per publish day: articles and approximate distinct domains."""
    return aggregates.approx_distinct_domains_by_day(display_articles(spark, tables_dir, ["published_at", "domain"]))


def category_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly share of each rule topic among clean articles, with its week-on-week change."""
    from ..functions.rules import CATEGORY_RULES
    from .labelling import labelled_articles

    rows = labelled_articles(spark, tables_dir).select("published_at", "category")
    return timeseries.category_drift(rows, [*CATEGORY_RULES, "general"])
