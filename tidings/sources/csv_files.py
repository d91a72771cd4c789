"""Reader for folders of landed article CSV files.

Feeds land CSV files whose headers differ (some have author, some
topic_country, some no description). Spark reads a set of CSV files by
position, which would silently swap columns between such files, so each
file is read positionally and its own first line, the header, decides which
position holds which column. The result has the layout of the landed-rows
table: file_path, line_no (1-based data line), header and the landed text
columns as raw cell text. Quoted fields may span lines (``multiLine``); files
are then read whole, in order, so the position of a row inside its file is
its line number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import LANDED_TEXT_COLUMNS
from ..sources import sinks

# A null marker no cell contains, so empty cells stay '' and the CSV
# missing-value markers are applied later, in one place.
_NO_NULL = "\u0000<null>\u0000"


def widest_header(spark: SparkSession, root: str) -> int:
    """The most columns that the first line of any ``*.csv`` file under ``root`` can name (1 without files)."""
    lines = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").text(root)
    placed = lines.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("id"), "value"
    )
    firsts = placed.groupBy("file").agg(F.min_by("value", F.struct("block", "id")).alias("header"))
    return firsts.agg(F.max(F.size(F.split("header", ",")))).first()[0] or 1


def read_landed_csv(spark: SparkSession, root: str, require_rows: bool = True) -> DataFrame:
    """All data rows of the ``*.csv`` files under ``root`` (recursively), mapped by header.

    Zero-byte and header-only files contribute no rows. With
    ``require_rows`` an input without any data row is an error.
    """
    positions = [f"c{i}" for i in range(widest_header(spark, root))]
    raw = (
        spark.read.schema(", ".join(f"{c} string" for c in positions))
        .option("header", False)
        .option("multiLine", True)
        .option("escape", '"')
        .option("nullValue", _NO_NULL)
        .option("emptyValue", "")
        .option("mode", "PERMISSIVE")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.csv")
        .csv(root)
        .select(F.col("_metadata.file_path").alias("file_path"), F.monotonically_increasing_id().alias("_id"), *positions)
    )
    # parsed once; line numbers, headers and data are all found in the stored rows
    raw = sinks.stored(raw, "landed-csv")
    firsts = raw.groupBy("file_path").agg(F.min("_id").alias("_first"))
    numbered = raw.join(firsts, "file_path").withColumn("_line", F.col("_id") - F.col("_first"))
    headers = numbered.where(F.col("_line") == 0).select(
        "file_path", F.array(*[F.coalesce(F.trim(F.col(c)), F.lit("")) for c in positions]).alias("_names")
    )
    data = numbered.where(F.col("_line") > 0).join(headers, "file_path")
    cells = F.array(*[F.col(c) for c in positions])

    def by_name(name: str):
        pos = F.array_position(F.col("_names"), F.lit(name)).cast("int")
        return F.when(pos > 0, F.element_at(cells, pos))

    header_text = F.array_join(F.filter(F.col("_names"), lambda n: n != ""), ",")
    rows = data.select(
        "file_path",
        F.col("_line").alias("line_no"),
        header_text.alias("header"),
        *[by_name(c).alias(c) for c in LANDED_TEXT_COLUMNS],
    )
    if require_rows:
        sinks.require_rows(rows, f"no landed CSV rows under {root}")
    return rows


def read_articles_csv(spark: SparkSession, paths) -> DataFrame:
    """One article CSV file or folder: the first of ``paths`` that exists.

    Read with a header, every column as a string, quoted fields allowed to
    span lines; the CSV missing-value markers become null. An input where
    none of the candidates exists is an error.
    """
    from .tables import with_csv_nulls

    for path in [paths] if isinstance(paths, str) else list(paths):
        if sinks.path_exists(spark, path):
            raw = (
                spark.read.option("header", True)
                .option("multiLine", True)
                .option("escape", '"')
                .option("nullValue", _NO_NULL)
                .option("inferSchema", False)
                .csv(path)
            )
            return with_csv_nulls(raw, raw.columns)
    raise FileNotFoundError(f"none of the candidate article files exists: {paths}")
