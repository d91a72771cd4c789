"""Counts the tokens of each document in flat token files that have no index.

A token file is one long array of token ids in which an end-of-document id
closes each document. Files are read as blocks cut at any place. Every block is
searched for the separator in one vectorised pass; a prefix scan over the
blocks' few numbers then tells where the first document of each block began.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from .components import stored

SPAN_BLOCKS = 4096
#: Bytes of token files that one task reads, at most.
TASK_BYTES = 128 << 20


def open_file(path: str) -> pa.NativeFile:
    """Open a file, named as Spark names it, for reads at any place."""
    if path.startswith("file:"):
        return pa.OSFile("/" + path.removeprefix("file:").lstrip("/"))
    store, inner = fs.FileSystem.from_uri(quote(path, safe=":/@"))
    return store.open_input_file(inner)


def read_token_blocks(spark: SparkSession, path: str, width: int = 4, block_tokens: int = 1 << 20) -> DataFrame:
    """(file, block, start, tokens) of the flat token files under ``path``, whose ids take ``width`` bytes each.

    ``start`` is the block's first token within its file. Files may have any
    size: each task reads only the byte ranges of its own blocks, one at a time.
    In a store that pyarrow cannot open, Spark loads each file whole, which
    works up to 2 GB a file.
    """
    size = width * block_tokens
    files = spark.read.format("binaryFile").load(path).where("length > 0")
    count = F.expr(f"(length - 1) div {size} + 1")
    listed = files.select("path", "length")  # without the content, so no file is opened
    total, example = listed.agg(F.sum(count), F.min("path")).first()
    block = F.explode(F.sequence(F.lit(0).cast("long"), count - 1)).alias("block")
    if total and not _opens(example):
        return files.select(F.col("path").alias("file"), "content", block).select(
            "file", "block", (F.col("block") * block_tokens).alias("start"),
            F.substring("content", (F.col("block") * size + 1).cast("int"), F.lit(size)).alias("tokens"),
        )

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with open_file(row["file"]) as file:
                    file.seek(row["start"] * width)
                    tokens = file.read(size)
                yield pa.record_batch({**{name: [value] for name, value in row.items()}, "tokens": pa.array([tokens], pa.binary())})

    tasks = max(math.ceil((total or 0) * size / TASK_BYTES), min(total or 1, spark.sparkContext.defaultParallelism))
    ranges = listed.select(F.col("path").alias("file"), block).withColumn("start", F.col("block") * block_tokens)
    return ranges.repartition(tasks).mapInArrow(read, "file string, block long, start long, tokens binary")


def _opens(path: str) -> bool:
    try:
        open_file(path).close()
    except (pa.ArrowException, OSError, ValueError):
        return False
    return True


def document_token_counts(blocks: DataFrame, separator: int, width: int = 4) -> DataFrame:
    """(file, document, start, n_tokens) for every document of the token files in ``blocks``.

    ``blocks`` has file, block (0, 1, ... without gaps), start and tokens (little-endian
    unsigned ids of ``width`` bytes). ``document`` counts from 0 in each file;
    the separator is not counted. Tokens after a file's last separator are a
    document too; an empty document has 0 tokens. Null or empty blocks hold no
    tokens, other columns are ignored and an empty table gives no rows.
    """

    @F.arrow_udf("array<long>")
    def found(tokens: pa.Array) -> pa.Array:
        places = [np.flatnonzero(np.frombuffer(t or b"", f"<u{width}") == separator) for t in tokens.to_pylist()]
        return pa.array(places, pa.list_(pa.int64()))

    scanned = blocks.select(
        "file", "block", "start", (F.coalesce(F.length("tokens"), F.lit(0)) / width).cast("long").alias("size"), found("tokens").alias("places")
    ).withColumns(
        {
            "span": F.floor(F.col("block") / SPAN_BLOCKS),
            "ended": F.size("places").cast("long"),
            "open_from": F.col("start") + F.element_at(F.when(F.size("places") > 0, F.col("places")), -1) + 1,
        }
    )
    scanned = stored(scanned, "separators")  # a few numbers per block, so the files are read once
    # the scan runs within spans of blocks and over the spans, so no task has more than some thousand rows of a file
    spans = scanned.groupBy("file", "span").agg(F.sum("ended").alias("ended"), F.max("open_from").alias("open_from"), F.max(F.col("start") + F.col("size")).alias("stop"))
    earlier = Window.partitionBy("file").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("file")
    carried = spans.select(
        "file", "span", F.coalesce(F.sum("ended").over(earlier), F.lit(0)).alias("ended_before"),
        F.coalesce(F.max("open_from").over(earlier), F.lit(0)).alias("open_before"), F.max("stop").over(whole).alias("stop"),
    )
    inside = Window.partitionBy("file", "span").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    stitched = scanned.join(carried, ["file", "span"]).select(
        "file", "start", "places", "size", "stop",
        (F.col("ended_before") + F.coalesce(F.sum("ended").over(inside), F.lit(0))).alias("document"),
        F.greatest("open_before", F.coalesce(F.max("open_from").over(inside), F.lit(0))).alias("begin"),
    )
    ends = F.transform("places", lambda place: place + F.col("start"))
    last = (F.col("start") + F.col("size") == F.col("stop")) & (F.coalesce(F.element_at(F.when(F.size(ends) > 0, ends), -1) + 1, F.col("begin")) < F.col("stop"))
    ends = F.concat(ends, F.when(last & (F.col("size") > 0), F.array("stop")).otherwise(F.array().cast("array<bigint>")))
    begins = F.concat(F.array("begin"), F.transform(ends, lambda end: end + 1))
    documents = stitched.select("file", "document", F.posexplode(F.arrays_zip(ends.alias("end"), F.slice(begins, 1, F.size(ends)).alias("begin"))).alias("pos", "at"))
    return documents.select(
        "file", (F.col("document") + F.col("pos")).alias("document"), F.col("at.begin").alias("start"), (F.col("at.end") - F.col("at.begin")).alias("n_tokens")
    )
