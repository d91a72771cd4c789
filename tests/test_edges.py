"""Inputs at the edges: wide files, null keys, unusual API fields, streams with nothing new."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tidings.operators.timeseries import daily_counts, daily_counts_dense
from tidings.sources.csv_files import read_landed_csv
from tidings.sources.responses import quarantine, worldnews_candidates
from tidings.streaming.daily import daily_stream_job
from tidings.streaming.responses import response_stream_job

from .builders import landed, row


def test_columns_of_very_wide_files_are_read(spark, scratch):
    names = [f"extra{i}" for i in range(38)] + ["title", "url"]
    with open(f"{scratch}/wide.csv", "w") as out:
        out.write(",".join(names) + "\n" + ",".join(["x"] * 38 + ["A headline", "http://a.example/1"]) + "\n")
    got = read_landed_csv(spark, scratch).select("title", "url").collect()
    assert [tuple(r) for r in got] == [("A headline", "http://a.example/1")]


def test_null_keys_keep_their_counts_in_dense_series(spark):
    days = [dt.datetime(2026, 4, d, 12) for d in (1, 1, 4)]
    rows = spark.createDataFrame([(None, days[0]), (None, days[2]), ("a", days[1])], "category string, published_at timestamp")
    dense = daily_counts_dense(rows, ["category"])
    assert dense.where("category is null").count() == 4
    assert dense.agg(F.sum("articles")).first() == daily_counts(rows, ["category"]).agg(F.sum("articles")).first()


RESPONSE = "run_id string, request_seq int, feed string, is_primary boolean, status int, fetched_at timestamp, body string"


def worldnews(url: str | None, **fields) -> str:
    """A response body made up for the test."""
    return json.dumps({"available": "many", "news": [{"id": "text-id", "title": "T", "url": url, **fields}] if url else []})


def test_bodies_with_other_field_types_keep_their_articles(spark):
    when = dt.datetime(2026, 4, 1)
    rows = [("r", 0, "worldnews", True, 200, when, worldnews("http://a.example/1")), ("s", 0, "worldnews", True, 200, when, '{"news": [')]
    selected = spark.createDataFrame(rows, RESPONSE)
    assert [r.url for r in worldnews_candidates(selected).collect()] == ["http://a.example/1"]
    assert [r.run_id for r in quarantine(selected, "worldnews").collect()] == ["s"]


def test_daily_stream_survives_a_batch_without_articles(spark, scratch):
    skipped = landed(spark, [row("landing/2026-04-12/combined_news.csv", 1, "http://a.example/1")])
    skipped.coalesce(1).write.parquet(f"{scratch}/article_rows.parquet")
    assert daily_stream_job(spark, scratch, f"{scratch}/work").count() == 0
    landed(spark, [row("landing/2026-04-13/gdelt.csv", 1, "http://a.example/2")]).coalesce(1).write.mode("append").parquet(f"{scratch}/article_rows.parquet")
    assert [r.articles for r in daily_stream_job(spark, scratch, f"{scratch}/work").collect()] == [1]


def test_an_empty_primary_response_replaces_earlier_fallbacks(spark, scratch):
    when, path = dt.datetime(2026, 4, 1), f"{scratch}/feed_responses.parquet"
    spark.createDataFrame([("r", 1, "worldnews", False, 200, when, worldnews("http://a.example/1"))], RESPONSE).coalesce(1).write.parquet(path)
    assert response_stream_job(spark, scratch, f"{scratch}/work").count() == 1
    spark.createDataFrame([("r", 0, "worldnews", True, 200, when, worldnews(None))], RESPONSE).coalesce(1).write.mode("append").parquet(path)
    assert response_stream_job(spark, scratch, f"{scratch}/work").count() == 0
