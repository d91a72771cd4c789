"""The batch runner: the whole analysis chain in one Spark application.

Steps: scan and merge the landed feed files, write the combined table;
clean it and write the cleaned table partitioned by publish date with its
audit; report quality and per-feed counts of the uncleaned rows; compute the
daily series with its moving average and the country trends; ingest the API
responses; accumulate the history; train the headline classifier. Each
written table is read back by the next step, which also cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import aggregates, cleaning, history, timeseries
from ..session import new_work_folder
from ..sources import sinks, tables
from . import feeds, landing, learning


def run_analysis_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Run every step, writing its tables under ``out_dir``; return (step, table, rows)."""
    steps = []

    def record(step: str, name: str, df: DataFrame) -> DataFrame:
        path = f"{out_dir}/{name}"
        sinks.write_table(df, path)
        stored = spark.read.parquet(path)
        steps.append((step, name, stored.count()))
        return stored

    landing.merge_feed_files_job(spark, tables_dir, f"{out_dir}/combined")
    combined = spark.read.parquet(sinks.latest_snapshot(spark, f"{out_dir}/combined"))
    steps.append(("merge", "combined", combined.count()))
    cleaned = landing.clean_articles_job(spark, f"{out_dir}/combined", f"{out_dir}/cleaned", f"{out_dir}/cleaning_audit")
    steps.append(("clean", "cleaned", cleaned.count()))
    scanned = landing.scanned_rows(spark, tables_dir)
    record("validate", "quality_report", cleaning.quality_report(scanned))
    record("validate", "null_profile", aggregates.null_profile(scanned, cleaning.CANONICAL_COLUMNS))
    record("summarise", "source_summary", aggregates.source_summary(combined))
    record("summarise", "country_counts", aggregates.value_counts(cleaned, "country"))
    daily = timeseries.moving_average(timeseries.daily_counts(cleaned), 3)
    record("trends", "daily_moving_average", daily)
    record("trends", "top_country_trends", timeseries.top_country_trends(cleaned, 5))
    for feed in ("newsapi", "worldnews"):
        snapshot = feeds.ingest_feed_job(spark, tables_dir, feed, f"{out_dir}/{feed}_snapshot", f"{out_dir}/{feed}_quarantine")
        steps.append(("ingest", f"{feed}_snapshot", snapshot.count()))
    accumulated = history.append_new_articles(tables.article_history(spark, tables_dir), scanned)
    record("history", "history", accumulated)
    _, predictions = learning.train_headline_model(spark, tables_dir, f"{out_dir}/headline_model")
    steps.append(("train", "test_predictions", predictions.count()))
    return spark.createDataFrame(steps, "step string, output string, rows bigint").withColumn(
        "folder", F.lit(out_dir)
    )


def run_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole chain into a fresh folder of the checkpoint area."""
    return run_analysis_job(spark, tables_dir, new_work_folder(spark, "analysis"))
