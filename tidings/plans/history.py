"""History accumulation jobs.

``append_new_articles`` returns the accumulated table; ``append_new_articles_job``
appends only the new rows to a stored history table, so a rerun (or a restart
after a failure) adds nothing twice: new rows are always computed against the
history as it is stored at the start of the run, and the append is committed
as one job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.nulls import csv_value
from ..operators import history
from ..sources import sinks, tables
from .landing import scanned_rows


def append_new_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History plus the landed feed rows of unseen URLs, with ``is_new``."""
    stored = tables.article_history(spark, tables_dir)
    return history.append_new_articles(stored, scanned_rows(spark, tables_dir))


def append_new_articles_job(spark: SparkSession, tables_dir: str, history_path: str) -> DataFrame:
    """Append the new feed articles to the stored history table at ``history_path``.

    The stored table has row_pos plus the canonical text columns. New rows
    get positions after the current maximum, in feed-priority then ingest
    order. An empty or missing history table starts a new one; having
    neither history nor feed rows is an error.
    """
    feed_rows = scanned_rows(spark, tables_dir)
    if sinks.path_exists(spark, history_path):
        stored = spark.read.parquet(history_path)
        stored = stored.select("row_pos", *[csv_value(F.col(c)).alias(c) for c in history.OUTPUT_COLUMNS])
    else:
        stored = None
    if stored is None or stored.isEmpty():
        sinks.require_rows(feed_rows, "neither history nor feed rows to accumulate")
    if stored is None:
        stored = spark.createDataFrame([], "row_pos bigint, " + ", ".join(f"{c} string" for c in history.OUTPUT_COLUMNS))
    fresh = history.new_articles(history.history_firsts(stored), feed_rows)
    start = stored.agg(F.coalesce(F.max("row_pos"), F.lit(-1))).first()[0] + 1
    ordered = fresh.withColumn("_prio", history.feed_priority())
    from ..operators.dedup import with_position

    numbered = with_position(ordered, [F.col("_prio"), F.col("url").asc_nulls_last()], "row_pos")
    out = numbered.withColumn("row_pos", F.col("row_pos") + F.lit(start - 1)).select("row_pos", *history.OUTPUT_COLUMNS)
    sinks.write_table(out, history_path, mode="append")
    return spark.read.parquet(history_path)
