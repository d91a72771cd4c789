"""Continuous accumulation of landed feed rows into the article history.

Each micro-batch of landed rows is scanned like the batch job and its rows
with unseen URLs are appended; priority inside a batch is that of
``append_new_articles``. Rows of any age are accepted (no watermark).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import history
from ..operators.cleaning import scan_feed_files
from ..schema import HISTORY_TEXT_COLUMNS, LANDED_TEXT_COLUMNS
from ..session import new_work_folder
from ..sources.tables import read_table, with_csv_nulls
from .source import read_before, read_state, run_to_end, stream_table, with_first_seen, write_batch

_ADDED_SCHEMA = ", ".join(f"{c} string" for c in history.OUTPUT_COLUMNS) + ", is_new boolean"
_FRESH_SCHEMA = "url string, _feed int, _file string, _row bigint, _stored_in string"
ORDER = ("_feed", "_file", "_row")
VALUES = [c for c in history.OUTPUT_COLUMNS if c != "url"]
_VALUES_SCHEMA = "struct<" + ", ".join(f"{c}: string" for c in VALUES) + ">"
ALL_FILES = 2**31 - 1


def history_places(table: DataFrame) -> DataFrame:
    """History rows with their place in the order of priority, before all landed rows."""
    return placed(with_csv_nulls(table, HISTORY_TEXT_COLUMNS), F.lit(-1), F.lit(""), F.col("row_pos"))


def landed_places(table: DataFrame) -> DataFrame:
    """Scanned landed rows with their place in the order of priority."""
    return placed(scan_feed_files(with_csv_nulls(table, LANDED_TEXT_COLUMNS)), history.feed_priority(), F.col("file_path"), F.col("line_no"))


def placed(rows: DataFrame, *place: Column) -> DataFrame:
    stored_in = F.col("_metadata.file_path").alias("_stored_in")
    return rows.select("url", *(column.alias(name) for column, name in zip(place, ORDER)), stored_in, *VALUES)


def append_stream_job(spark: SparkSession, tables_dir: str, work_dir: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Run the accumulation stream over ``tables_dir`` with state in ``work_dir``.

    The history arrives whole with the first batch and comes before all landed
    rows, so its URLs are known from the start. The stream keeps URLs and places
    only; a batch's new articles are then read from its own files.
    ``work_dir/fresh`` holds the places of the rows each batch appended,
    ``work_dir/added`` the rows and ``work_dir/checkpoint`` the progress and the
    known URLs. Rerunning with the same ``work_dir`` resumes. Returns the
    accumulated table: history rows plus appended rows (is_new).
    """
    added_path, fresh_path = f"{work_dir}/added", f"{work_dir}/fresh"
    tables = {"article_history": history_places, "article_rows": landed_places}

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.where("is_fresh").select("url", *(F.col(f"first.{c}") for c in (*ORDER, "_stored_in"))), fresh_path, batch_id)
        fresh = read_state(spark, fresh_path, _FRESH_SCHEMA).where(F.col("batch") == batch_id)
        files = [row[0] for row in fresh.select("_stored_in").distinct().collect()]
        rows = fresh.select("url", *ORDER, F.lit(True).alias("wanted"), F.lit(None).cast(_VALUES_SCHEMA).alias("row"))
        for name, places in tables.items():
            stored = places(read_table(spark, tables_dir, name).where(F.col("_metadata.file_path").isin(files)))
            rows = rows.unionByName(stored.select("url", *ORDER, F.lit(False).alias("wanted"), F.struct(*VALUES).alias("row")))
        found = rows.groupBy("url", *ORDER).agg(F.max("wanted").alias("wanted"), F.min("row").alias("row")).where("wanted")
        write_batch(found.select("url", "row.*", (F.col("_feed") >= 0).alias("is_new")), added_path, batch_id)

    known = history_places(stream_table(spark, tables_dir, "article_history", ALL_FILES))
    landed = landed_places(stream_table(spark, tables_dir, "article_rows", max_files_per_trigger))
    rows = known.unionByName(landed).select("url", *ORDER, "_stored_in")
    run_to_end(with_first_seen(rows, "url", ORDER), process, f"{work_dir}/checkpoint", "update")
    return read_before(spark, added_path, 1 << 62, _ADDED_SCHEMA)


def stream_append_new_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed rows into a fresh history copy and return the accumulated table."""
    return append_stream_job(spark, tables_dir, new_work_folder(spark, "append-stream"), None)
