"""Writers for article tables and result files."""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from ..session import new_work_folder


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] | None = None,
    mode: str = "errorifexists",
) -> None:
    """Write ``df`` as a new table at ``path``; an existing path is an error.

    Jobs never delete what they did not create: a table that is replaced on
    each run is kept as snapshots (``write_snapshot``). ``mode="append"`` adds files to an existing table. CSV output
    gets a header line.
    """
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True).option("escape", '"')
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    For rows that several parts of a lazy result read: they are computed once,
    survive the loss of any executor and hold no executor memory afterwards.
    """
    path = new_work_folder(df.sparkSession, purpose)
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_snapshot(df: DataFrame, root: str, fmt: str = "parquet", partition_by: Sequence[str] | None = None) -> str:
    """Write ``df`` as the newest snapshot of the table in folder ``root``; returns the snapshot's path.

    It replaces the earlier snapshots for everyone who asks ``latest_snapshot``
    from then on. Jobs still reading an earlier one are not disturbed.
    """
    path = f"{root.rstrip('/')}/snapshot-{time.time_ns():020d}"
    write_table(df, path, fmt, partition_by)
    return path


#: CSV in which every value is quoted and quotes are doubled, so that line breaks,
#: backslashes and outer white space are plain text; times carry microseconds and their offset.
EXPORT_CSV = {
    "header": True,
    "quoteAll": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": "",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
#: A file with line breaks in its values is read by one task, so exports are cut into files of this many rows.
EXPORT_FILE_ROWS = 500_000


def write_export(df: DataFrame, root: str) -> str:
    """Write ``df`` as UTF-8 CSV files that replace the last export in ``root``; returns the new export's path.

    Every file starts with the header line; without rows there is one with
    nothing else. Text comes back exactly as it was, null text as empty text.
    """
    path = f"{root.rstrip('/')}/snapshot-{time.time_ns():020d}"
    df.write.options(**EXPORT_CSV, maxRecordsPerFile=EXPORT_FILE_ROWS).csv(path)
    return path


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of an export written by ``write_export`` from a table of this ``schema``."""
    rows = spark.read.schema(schema).options(**EXPORT_CSV, mode="FAILFAST").csv(path)
    return rows.fillna("", [field.name for field in schema if isinstance(field.dataType, StringType)])


def latest_snapshot(spark: SparkSession, root: str) -> str:
    """The path of the newest finished snapshot in ``root``; unfinished writes do not count."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/snapshot-*/_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
    if not found:
        raise FileNotFoundError(f"no finished snapshot in {root}")
    return max(status.getPath().getParent().toString() for status in found)


def require_rows(df: DataFrame, message: str) -> None:
    """Fail with ``message`` when ``df`` has no rows (reads at most one row)."""
    if df.isEmpty():
        raise ValueError(message)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is one file rather than a folder, on whatever file system it lies."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hadoop_path).isFile())


def write_results(tables: dict[str, DataFrame], out_dir: str) -> None:
    """Write named result tables under ``out_dir``: metrics as JSON, the rest as CSV that keeps texts as they are."""
    for name, df in tables.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        if name.endswith("metrics"):
            write_table(df.coalesce(1), path, fmt="json")
        else:
            df.coalesce(1).write.options(**EXPORT_CSV).csv(path)


def read_results(spark: SparkSession, out_dir: str, names: Sequence[str]) -> dict[str, DataFrame]:
    """Read result tables written by ``write_results`` back for display; values of CSV tables are text."""
    found = {}
    for name in names:
        path = f"{out_dir.rstrip('/')}/{name}"
        found[name] = spark.read.json(path) if name.endswith("metrics") else spark.read.options(**EXPORT_CSV).csv(path)
    return found
