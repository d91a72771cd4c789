"""Jobs over the landed feed files: scan, merge, clean, audit and report.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame;
the ``*_job`` variants also write their tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import aggregates, cleaning
from ..functions.times import utc_date
from ..schema import CANONICAL_COLUMNS, CLEAN_COLUMNS
from ..sources import sinks, tables


def scanned_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.scan_feed_files(tables.landed_rows(spark, tables_dir))


def merge_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.merge_candidates(scanned_rows(spark, tables_dir))


def merged_rows(spark: SparkSession, tables_dir: str, columns=CANONICAL_COLUMNS) -> DataFrame:
    """Combined article rows, still carrying file_path and line_no.

    ``columns`` limits them to those a query reads, beside the title, url and
    source_system that decide which rows stay.
    """
    needed = [c for c in CANONICAL_COLUMNS if c in {"title", "url", "source_system", *columns}]
    return cleaning.merge_feeds(scanned_rows(spark, tables_dir).select(*cleaning.INGEST_ORDER, *needed))


def cleaned_articles(spark: SparkSession, tables_dir: str, columns=CLEAN_COLUMNS) -> DataFrame:
    """Cleaned articles (one row per URL), computed with a single shuffle.

    ``columns`` limits the cleaned columns to those a query reads.
    """
    return cleaning.clean_articles(merge_candidates(spark, tables_dir), columns)


def scan_feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed feed-file row, tagged with its feed and conformed to 12 columns.

    Without any row, also when all files are named like earlier outputs, this is an error.
    """
    scanned = scanned_rows(spark, tables_dir)
    sinks.require_rows(scanned, "no landed feed rows to scan")
    return scanned


def merge_feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The combined article table: one row per (url, source_system)."""
    return merged_rows(spark, tables_dir).select(*CANONICAL_COLUMNS)


def clean_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned article table: one row per URL."""
    return cleaned_articles(spark, tables_dir)


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in, rows dropped per cleaning step and rows out, as one row."""
    return cleaning.cleaning_audit(merge_candidates(spark, tables_dir))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of the uncleaned landed rows."""
    return cleaning.quality_report(scanned_rows(spark, tables_dir))


def history_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of the accumulated history as stored (14 text columns)."""
    return cleaning.quality_report(tables.article_history(spark, tables_dir), columns=14)


def source_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combined articles per feed plus a total row (source_system null)."""
    return aggregates.source_summary(merged_rows(spark, tables_dir, []))


def cross_feed_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of URLs per combination of feeds that carry them."""
    return aggregates.cross_feed_overlap(merged_rows(spark, tables_dir, []))


def title_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URLs that arrive with different (stripped) titles, with copy, title and feed counts.

    The cleaned table keeps the first copy of each URL; this report shows
    where that choice actually decides which headline is kept.
    """
    return aggregates.title_conflicts(merge_candidates(spark, tables_dir))


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null count per canonical column of the uncleaned landed rows."""
    return aggregates.null_profile(scanned_rows(spark, tables_dir), CANONICAL_COLUMNS)


def dedup_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows without whole-row repeats."""
    rows = tables.landed_rows(spark, tables_dir)
    return cleaning.dedup_rows(rows).select("file_path", "line_no", "title", "url")


def merge_feed_files_job(spark: SparkSession, tables_dir: str, out_path: str) -> DataFrame:
    """Write the combined table as the newest snapshot in ``out_path`` and report its counts.

    The stored table keeps file_path and line_no beside the canonical columns,
    so that cleaning can still tell which copy of a URL arrived first.
    """
    scanned = scanned_rows(spark, tables_dir)
    sinks.require_rows(scanned, "no landed feed rows to merge")
    merged = cleaning.merge_feeds(scanned).select("file_path", "line_no", *CANONICAL_COLUMNS)
    return aggregates.source_summary(spark.read.parquet(sinks.write_snapshot(merged, out_path)))


def clean_articles_job(spark: SparkSession, combined_path: str, out_path: str, audit_path: str) -> DataFrame:
    """Clean the newest combined table, write it partitioned by publish date, record the audit.

    Both outputs are snapshots that replace those of earlier runs.
    """
    combined = spark.read.parquet(sinks.latest_snapshot(spark, combined_path))
    candidates = cleaning.merge_candidates(combined)
    cleaned = cleaning.clean_articles(candidates)
    dated = cleaned.withColumn("publish_date", utc_date(F.col("published_at")))
    stored = sinks.write_snapshot(dated, out_path, partition_by=["publish_date"])
    sinks.write_snapshot(cleaning.cleaning_audit(candidates), audit_path, fmt="json")
    return spark.read.parquet(stored).drop("publish_date")
