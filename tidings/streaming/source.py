"""Streaming reads of stored tables and the micro-batch state folders.

The URLs that a stream has seen are keyed state in Spark's state store. What a
stream job puts out is kept as Parquet tables partitioned by micro-batch id under one work folder in the shared checkpoint area. A batch writes only
its own partition, with dynamic partition overwrite, and reads the state of
earlier batches only, so a batch replayed after a restart produces and
rewrites exactly the same rows: each landed row is applied once. The only
files ever replaced are a batch's own state partition in the job's own work
folder.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import sinks
from ..sources.tables import table_path

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


#: Files are taken together up to this size. Every batch asks each partition of the
#: state once, so small batches would cost files times partitions.
BATCH_BYTES = 1 << 30


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """A stored table read as a stream of its files, oldest first.

    A batch takes ``max_files_per_trigger`` files, or with None about ``BATCH_BYTES``.

    A table stored as a folder streams that folder; a table stored as a
    single file streams its parent folder filtered to that file name.
    """
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if max_files_per_trigger is None else ("maxFilesPerTrigger", max_files_per_trigger)
    reader = spark.readStream.schema(schema).option(*limit)
    if sinks.is_file(spark, path):
        return reader.option("pathGlobFilter", posixpath.basename(path)).parquet(posixpath.dirname(path))
    return reader.parquet(path)


def write_batch(df: DataFrame, state_path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``batch=batch_id``, replacing only it."""
    out = df.withColumn("batch", F.lit(batch_id).cast("bigint"))
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(state_path)


def read_state(spark: SparkSession, state_path: str, schema: str) -> DataFrame:
    """All state rows with their ``batch``; none when no batch has written any yet."""
    schema = f"{schema}, batch bigint"
    if not sinks.path_exists(spark, state_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(state_path)


def read_before(spark: SparkSession, state_path: str, batch_id: int, schema: str) -> DataFrame:
    """State rows written by batches before ``batch_id`` (empty when there are none)."""
    return read_state(spark, state_path, schema).where(F.col("batch") < batch_id).drop("batch")


def with_first_seen(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """A stream of ``key`` and ``first``, its first row ever seen, with ``is_fresh``: whether that was in the current batch.

    Of the rows of one batch, the first by ``order`` counts. The keys live in
    Spark's state store, which a batch asks only for its own keys, so its cost
    doesn't depend on how many were seen before. All rows of a batch carry the
    batch's time, also when it is replayed.
    """
    payload = [c for c in rows.columns if c not in (key, *order)]
    timed = rows.withColumn("_at", F.current_timestamp())
    seen = timed.groupBy(key).agg(F.min(F.struct("_at", *order, *payload)).alias("first"), F.max("_at").alias("_last"))
    return seen.select(key, "first", (F.col("first._at") == F.col("_last")).alias("is_fresh"))


def run_to_end(stream_df: DataFrame, process, checkpoint_path: str, mode: str = "append") -> None:
    """Process everything available now, batch by batch, then stop.

    A later run with the same checkpoint resumes after the last committed
    batch. Keyed state is kept in RocksDB, on disk rather than in memory.
    """
    conf = stream_df.sparkSession.conf
    before = conf.get(STATE_STORE, None)
    conf.set(STATE_STORE, ROCKSDB)
    try:
        writer = stream_df.writeStream.foreachBatch(process).outputMode(mode)
        query = writer.option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start()
    finally:
        conf.unset(STATE_STORE) if before is None else conf.set(STATE_STORE, before)
    query.awaitTermination()
