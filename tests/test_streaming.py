"""Stream jobs over several micro-batches equal the batch queries and survive restarts."""

from __future__ import annotations

import os
import random
import shutil

import pyarrow as pa
import pyarrow.parquet as pq

from tidings.plans import history as history_plans
from tidings.operators import timeseries
from tidings.plans.landing import cleaned_articles
from tidings.plans import feeds
from tidings.streaming import appender, daily, responses, source


def _split_table(src_dir: str, dst_dir: str, name: str, parts: int, order=(("file_path", "ascending"), ("line_no", "ascending"))) -> None:
    """Copy one table as a folder of ``parts`` files, in row order, plus the other tables as they are."""
    os.makedirs(dst_dir, exist_ok=True)
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet")).sort_by(list(order))
    folder = os.path.join(dst_dir, f"{name}.parquet")
    os.makedirs(folder)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
        # File streams list files by modification time, so keep them in order.
        os.utime(os.path.join(folder, f"part-{i:03d}.parquet"), (1_000_000 + i, 1_000_000 + i))
    for other in ("article_rows", "article_history", "feed_responses"):
        if other == name:
            continue
        shutil.copy(os.path.join(src_dir, f"{other}.parquet"), os.path.join(dst_dir, f"{other}.parquet"))


def test_daily_counts_stream_equals_batch_and_restarts(spark, data_root, scratch):
    tables = os.path.join(scratch, "tables")
    _split_table(os.path.join(data_root, "sf0.001"), tables, "article_rows", 4)
    work = os.path.join(scratch, "daily")
    streamed = {(r.date, r.articles) for r in daily.daily_stream_job(spark, tables, work).collect()}
    batch = {(r.date, r.articles) for r in timeseries.daily_counts(cleaned_articles(spark, tables)).collect()}
    assert streamed == batch
    again = {(r.date, r.articles) for r in daily.daily_stream_job(spark, tables, work).collect()}
    assert again == batch


def test_append_stream_adds_each_url_once_across_batches_and_restarts(spark, data_root, scratch):
    tables = os.path.join(scratch, "tables")
    _split_table(os.path.join(data_root, "sf0.001"), tables, "article_rows", 3)
    work = os.path.join(scratch, "append")
    first = appender.append_stream_job(spark, tables, work)
    urls = [r.url for r in first.collect()]
    assert len(urls) == len(set(urls))
    batch_urls = {r.url for r in history_plans.append_new_articles(spark, tables).collect()}
    assert set(urls) == batch_urls
    rerun = appender.append_stream_job(spark, tables, work)
    assert rerun.count() == first.count()


def test_response_stream_equals_batch_when_runs_span_batches(spark, data_root, scratch):
    tables = os.path.join(scratch, "tables")
    # Ordered by fetch time, so a run's responses may fall into different files.
    _split_table(os.path.join(data_root, "sf0.01"), tables, "feed_responses", 4, (("fetched_at", "ascending"), ("run_id", "ascending")))
    work = os.path.join(scratch, "responses")
    cols = ["url", "source_system", "title", "published_at", "fetched_at", "country"]
    streamed = sorted(tuple(r) for r in responses.response_stream_job(spark, tables, work).select(*cols).collect())
    batch = feeds.ingest_newsapi_responses(spark, tables).select(*cols).unionByName(
        feeds.ingest_worldnews_responses(spark, tables).select(*cols)
    )
    assert streamed == sorted(tuple(r) for r in batch.collect())
    again = sorted(tuple(r) for r in responses.response_stream_job(spark, tables, work).select(*cols).collect())
    assert again == streamed


def test_small_files_share_a_batch(spark, data_root, scratch, monkeypatch):
    tables = os.path.join(scratch, "tables")
    _split_table(os.path.join(data_root, "sf0.001"), tables, "article_rows", 4)
    sizes = []

    def run(name):
        rows = source.stream_table(spark, tables, "article_rows", None)
        source.run_to_end(rows, lambda batch, _: sizes.append(batch.count()), f"{scratch}/{name}")

    run("together")
    assert sizes == [spark.read.parquet(f"{tables}/article_rows.parquet").count()]
    monkeypatch.setattr(source, "BATCH_BYTES", 1)
    run("apart")
    assert len(sizes) == 5 and sum(sizes[1:]) == sizes[0]


def test_response_stream_broadcasts_no_table_of_runs(spark, data_root, scratch):
    tables = os.path.join(scratch, "tables")
    _split_table(os.path.join(data_root, "sf0.001"), tables, "feed_responses", 1, order=(("fetched_at", "ascending"),))
    snapshot = responses.response_stream_job(spark, tables, os.path.join(scratch, "responses"))
    plan = snapshot._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
