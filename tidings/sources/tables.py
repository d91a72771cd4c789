"""Readers for the stored tables of a tidings deployment.

A deployment keeps one Parquet table per name in a folder. Raw text tables
(landed CSV rows, the stored history) keep the cell text exactly as written,
so the readers here apply the CSV missing-value markers at read time and
nowhere else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.nulls import csv_value
from ..schema import HISTORY_TEXT_COLUMNS, LANDED_TEXT_COLUMNS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored table by name, as written."""
    return spark.read.parquet(table_path(tables_dir, name))


def with_csv_nulls(df: DataFrame, columns) -> DataFrame:
    """Replace CSV missing-value markers by null in ``columns`` (others unchanged)."""
    cols = set(columns)
    return df.select(*[csv_value(df[c]).alias(c) if c in cols else df[c] for c in df.columns])


def landed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the landed article files, markers read as null.

    Columns: file_path, line_no, header and the landed text columns.
    """
    return with_csv_nulls(read_table(spark, tables_dir, "article_rows"), LANDED_TEXT_COLUMNS)


def article_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The accumulated article history, markers read as null."""
    return with_csv_nulls(read_table(spark, tables_dir, "article_history"), HISTORY_TEXT_COLUMNS)


def feed_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_responses")


def prediction_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "prediction_log")


def saved_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "saved_searches")
