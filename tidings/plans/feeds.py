"""Feed ingestion jobs over landed API responses.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame;
``ingest_feed_job`` also writes the per-feed snapshot and the quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import responses, sinks, tables

INGESTERS = {"newsapi": responses.newsapi_articles, "worldnews": responses.worldnews_articles}


def selected_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.select_feed_responses(tables.feed_responses(spark, tables_dir))


def select_feed_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetch run, the responses whose articles count."""
    return selected_responses(spark, tables_dir)


def ingest_newsapi_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NewsAPI articles of the selected responses, one row per URL."""
    return responses.newsapi_articles(selected_responses(spark, tables_dir))


def ingest_worldnews_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """World News articles of the selected responses, one row per URL."""
    return responses.worldnews_articles(selected_responses(spark, tables_dir))


def fetch_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetch run: responses, successes, path used and articles received."""
    return responses.fetch_run_summary(tables.feed_responses(spark, tables_dir)).drop("started_at")


def feed_health_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and day: runs, responses, successes, fallback and failed runs, articles."""
    return responses.feed_health_by_day(tables.feed_responses(spark, tables_dir))


def ingest_feed_job(spark: SparkSession, tables_dir: str, feed: str, snapshot_path: str, quarantine_path: str) -> DataFrame:
    """Write one feed's article snapshot (newest first) and its unparsable bodies.

    The selected responses are persisted so that parsing, quarantine and
    flattening read the landed table once.
    """
    selected = selected_responses(spark, tables_dir).persist()
    try:
        sinks.write_table(responses.quarantine(selected, feed), quarantine_path)
        articles = INGESTERS[feed](selected)
        newest = articles.orderBy(F.col("published_at").desc_nulls_last(), F.col("url"))
        sinks.write_table(newest, snapshot_path)
    finally:
        selected.unpersist()
    return spark.read.parquet(snapshot_path)
