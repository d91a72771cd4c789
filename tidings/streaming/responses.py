"""Ingestion of landed API responses as they arrive.

A fetch run's responses may arrive over several batches, and whether a
fallback response counts depends on the run's primary response. Each batch
therefore lands its responses, re-selects the responses of every run it
touched from all responses of that run landed so far, and writes those runs'
candidate articles tagged with the batch id. The snapshot takes, per run,
the candidates of the last batch that landed a response of it (there may be
none, when an empty primary response replaced the fallbacks) and keeps the first candidate per
(source_system, url). Tables with a row per run are merged, never broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.dedup import keep_first
from ..session import new_work_folder
from ..sources import responses, sinks
from .source import read_state, run_to_end, stream_table, write_batch

OUTPUT = ("url", "source_system", "title", "published_at", "fetched_at", "country")
CANDIDATE_SCHEMA = (
    "url string, source_system string, title string, published_at timestamp, fetched_at timestamp, country string, "
    "run_id string, request_seq int, pos int"
)


def response_stream_job(spark: SparkSession, tables_dir: str, work_dir: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Run the response stream with state in ``work_dir``; return the combined snapshot."""
    landed_path = f"{work_dir}/landed"
    candidates_path = f"{work_dir}/candidates"
    quarantine_path = f"{work_dir}/quarantine"

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, landed_path, batch_id)
        runs = batch.select("run_id").distinct()
        so_far = spark.read.parquet(landed_path).where(F.col("batch") <= batch_id).drop("batch")
        touched = so_far.join(runs.hint("merge"), "run_id", "left_semi")
        selected = responses.select_feed_responses(touched).persist()
        found = [
            responses.article_candidates(selected, feed).select(*OUTPUT, "run_id", "request_seq", "pos")
            for feed in ("newsapi", "worldnews")
        ]
        write_batch(found[0].unionByName(found[1]), candidates_path, batch_id)
        bad = [responses.quarantine(selected, feed) for feed in ("newsapi", "worldnews")]
        arrived = batch.select("run_id", "request_seq").distinct()
        write_batch(bad[0].unionByName(bad[1]).join(arrived.hint("merge"), ["run_id", "request_seq"], "left_semi"), quarantine_path, batch_id)
        selected.unpersist()

    run_to_end(stream_table(spark, tables_dir, "feed_responses", max_files_per_trigger), process, f"{work_dir}/checkpoint")
    if not sinks.path_exists(spark, candidates_path):
        return spark.createDataFrame([], CANDIDATE_SCHEMA).select(*OUTPUT)
    stored = read_state(spark, candidates_path, CANDIDATE_SCHEMA)
    last = spark.read.parquet(landed_path).groupBy("run_id").agg(F.max("batch").cast("bigint").alias("batch"))
    firsts = keep_first(stored.join(last.hint("merge"), ["run_id", "batch"]).drop("batch"), ["source_system", "url"], ["fetched_at", "run_id", "request_seq", "pos"])
    return firsts.select(*OUTPUT)


def stream_ingest_feed_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed responses and return the per-feed article snapshot rows."""
    return response_stream_job(spark, tables_dir, new_work_folder(spark, "response-stream"), None)
