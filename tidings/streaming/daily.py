"""Daily counts of clean unique articles, kept up to date as landed rows stream in.

Cleaning keeps the first copy of each URL (in ingest order) and then drops it
if its title or publish time is unusable, so a URL's fate is decided by the
first copy ever seen. The stream keeps, per URL, that first copy's outcome
(the UTC publish date, or null) in Spark's state store; a later copy of a known URL
changes nothing. Each batch also records how many new clean URLs it added
per date; the daily table is then rewritten for the dates that batch touched
only, as the sum of the recorded increments, so a replayed batch yields the
same counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.nulls import TEXT_SENTINELS, null_if_in
from ..functions.times import parse_publish_time, utc_date
from ..operators.cleaning import INGEST_ORDER, merge_candidates, scan_feed_files
from ..schema import LANDED_TEXT_COLUMNS
from ..session import new_work_folder
from ..sources import sinks
from ..sources.tables import with_csv_nulls
from .source import read_state, run_to_end, stream_table, with_first_seen, write_batch


def copy_outcomes(rows: DataFrame) -> DataFrame:
    """(url, file_path, line_no, date) of the rows that can be merged; ``date`` is null if cleaning would drop the copy."""
    title = null_if_in(F.col("title"), TEXT_SENTINELS)
    published = parse_publish_time(F.col("published_at"))
    return merge_candidates(scan_feed_files(rows)).select("url", *INGEST_ORDER, F.when(title.isNotNull(), utc_date(published)).alias("date"))


def daily_stream_job(spark: SparkSession, tables_dir: str, work_dir: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Run the daily-count stream with state in ``work_dir``; return the daily table."""
    increments_path = f"{work_dir}/increments"
    daily_path = f"{work_dir}/daily"

    def process(batch: DataFrame, batch_id: int) -> None:
        # Per-batch increments: one small row per (batch, date).
        added = batch.where("is_fresh").select("first.date").where("date is not null")
        write_batch(added.groupBy("date").agg(F.count(F.lit(1)).alias("n")), increments_path, batch_id)
        steps = read_state(spark, increments_path, "date date, n bigint").where(F.col("batch") <= batch_id)
        touched = steps.where(F.col("batch") == batch_id).select("date")
        counts = steps.join(touched, "date", "left_semi").groupBy("date").agg(F.sum("n").cast("bigint").alias("articles"))
        counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(daily_path)

    landed = with_csv_nulls(stream_table(spark, tables_dir, "article_rows", max_files_per_trigger), LANDED_TEXT_COLUMNS)
    run_to_end(with_first_seen(copy_outcomes(landed), "url", INGEST_ORDER), process, f"{work_dir}/checkpoint", "update")
    if not sinks.path_exists(spark, daily_path):
        return spark.createDataFrame([], "date date, articles bigint")
    return spark.read.schema("articles bigint, date date").parquet(daily_path).select("date", "articles")


def stream_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed rows and return the up-to-date daily counts."""
    return daily_stream_job(spark, tables_dir, new_work_folder(spark, "daily-stream"), None)
