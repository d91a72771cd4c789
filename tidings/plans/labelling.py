"""Labelling jobs: rule labels, composed text and the learning table.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import display, labelling
from ..sources import sinks
from .landing import cleaned_articles

# Cleaned columns the rule labels read, and those the learning table keeps.
TEXT = ("title", "description")
LEARNING = ("title", "description", "published_at", "source_system", "country", "category")


def label_first_match_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-match rule country of every cleaned article."""
    return labelling.label_first_match_country(cleaned_articles(spark, tables_dir, TEXT))


def label_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best-scoring rule topic of every cleaned article."""
    return labelling.label_category(cleaned_articles(spark, tables_dir, TEXT))


def compose_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text scoring and classifiers read: title twice, a space, the description."""
    return labelling.compose(cleaned_articles(spark, tables_dir, TEXT))


def label_country_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country with the most keyword hits in the composed text."""
    return labelling.label_country_scored(labelling.compose(cleaned_articles(spark, tables_dir, TEXT)))


def country_with_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inferred country, or the stored country when inference finds none."""
    return labelling.country_with_fallback(cleaned_articles(spark, tables_dir, [*TEXT, "country"]))


def labelled_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labelling.label_for_ml(display.normalize_ml(cleaned_articles(spark, tables_dir, LEARNING)))


def label_articles_for_ml(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The learning dashboard's labelled table: text, rule category and countries."""
    return labelled_articles(spark, tables_dir)


def label_articles_for_ml_job(spark: SparkSession, tables_dir: str, out_path: str, cleaned: DataFrame | None = None) -> DataFrame:
    """Write the labelled table once, for every dashboard panel to read.

    Stored cleaned articles with the ``LEARNING`` columns can be given as ``cleaned``.
    """
    labelled = labelled_articles(spark, tables_dir) if cleaned is None else labelling.label_for_ml(display.normalize_ml(cleaned))
    sinks.write_table(labelled, out_path)
    return spark.read.parquet(out_path)


def keyword_rule_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each keyword of the labelling rules hits, and how many labels hang on it."""
    return labelling.keyword_rule_audit(sinks.stored(cleaned_articles(spark, tables_dir, TEXT), "texts"))
