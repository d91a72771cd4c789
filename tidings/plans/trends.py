"""Trend and tracing jobs: rising terms, countries named together, forecast replays, lost articles.

Each public function takes ``(spark, tables_dir)`` plus optional parameters
and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import forecast, tracing, trends
from ..session import new_work_folder
from ..sources import sinks, tables
from .feeds import ingest_newsapi_responses, ingest_worldnews_responses
from .labelling import labelled_articles
from .landing import cleaned_articles, scanned_rows


def trending_terms(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` headline terms that rose most each week."""
    return trends.trending_terms(cleaned_articles(spark, tables_dir, ["title", "published_at"]), k)


def country_co_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many articles of each week name two countries together."""
    return trends.country_co_mentions(cleaned_articles(spark, tables_dir, ["title", "description", "published_at"]))


def news_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates on which a country was in the news far more than in the week before, with the title terms that explain it."""
    return trends.news_spikes(cleaned_articles(spark, tables_dir, ["title", "description", "published_at"]))


def backtest_daily_forecast_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Replay the daily forecast of every category from past Sundays, beside what happened.

    Writes the ``replay`` and, as ``errors``, each category's mean absolute error
    with that of repeating the origin day's count.
    """
    sinks.write_table(forecast.backtest_daily(labelled_articles(spark, tables_dir)), f"{out_dir}/replay")
    replay = spark.read.parquet(f"{out_dir}/replay")
    sinks.write_table(forecast.backtest_errors(replay), f"{out_dir}/errors")
    return replay.select("category", "origin", "date", "actual", "predicted")


def backtest_daily_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The replayed forecasts of all categories; they and their errors go to a fresh folder."""
    return backtest_daily_forecast_job(spark, tables_dir, new_work_folder(spark, "backtest"))


def trace_api_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far every article received from the news APIs got: landed, combined, clean, and whether the history has it."""
    feeds = ingest_newsapi_responses(spark, tables_dir).unionByName(ingest_worldnews_responses(spark, tables_dir), allowMissingColumns=True)
    return tracing.trace_articles(feeds, scanned_rows(spark, tables_dir), tables.article_history(spark, tables_dir))
