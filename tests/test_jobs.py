"""Jobs that write tables: idempotent history appends and new snapshots."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.builders import landed, row
from tidings.plans import explore, history, landing
from tidings.sources import sinks


def test_history_append_is_idempotent(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    path = os.path.join(scratch, "history")
    first = history.append_new_articles_job(spark, folder, path)
    n = first.count()
    urls = [r.url for r in first.select("url").collect()]
    assert len(urls) == len(set(urls))
    positions = [r.row_pos for r in first.select("row_pos").collect()]
    assert sorted(positions) == list(range(len(positions)))
    again = history.append_new_articles_job(spark, folder, path)
    assert again.count() == n


def test_history_append_starts_after_stored_positions(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    path = os.path.join(scratch, "history")
    stored = spark.read.parquet(os.path.join(folder, "article_history.parquet"))
    stored.write.parquet(path)
    top = stored.agg(F.max("row_pos")).first()[0]
    grown = history.append_new_articles_job(spark, folder, path)
    added = grown.where(F.col("row_pos") > top)
    assert added.count() == grown.count() - stored.count()
    assert added.count() == history.append_new_articles(spark, folder).where("is_new").count()


def test_a_second_merge_replaces_the_combined_table(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch, "combined")
    summary = {r.source_system: r.articles for r in landing.merge_feed_files_job(spark, folder, out).collect()}
    assert summary[None] == landing.merge_feed_files(spark, folder).count()
    first = sinks.latest_snapshot(spark, out)
    landing.merge_feed_files_job(spark, folder, out)
    assert sinks.latest_snapshot(spark, out) > first
    assert spark.read.parquet(first).count() == summary[None]  # whoever still reads it is not disturbed


def test_an_unfinished_snapshot_is_not_read(spark, scratch):
    with pytest.raises(FileNotFoundError):
        sinks.latest_snapshot(spark, scratch)
    done = sinks.write_snapshot(spark.range(3), scratch)
    os.makedirs(os.path.join(scratch, "snapshot-99999999999999999999"))
    assert spark.read.parquet(sinks.latest_snapshot(spark, scratch)).count() == 3
    assert sinks.latest_snapshot(spark, scratch).endswith(os.path.basename(done))


def test_export_holds_the_selected_articles(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    exported = explore.export_filtered_articles_job(spark, folder, scratch, sources=["GDELT"])
    shown = explore.display_articles(spark, folder).where("source_system = 'GDELT'")
    assert exported.drop("fetched_at").columns == shown.columns
    assert sorted(exported.drop("fetched_at").collect()) == sorted(shown.collect())


def test_results_keep_texts_with_line_breaks(spark, scratch):
    rows = [("two\nlines", " outer "), ('say "so", twice\\', "N/A")]
    tables = {"report": spark.createDataFrame(rows, "title string, note string"), "metrics": spark.createDataFrame([(0.5,)], "accuracy double")}
    sinks.write_results(tables, scratch)
    found = sinks.read_results(spark, scratch, ["report", "metrics"])
    assert sorted(map(tuple, found["report"].collect())) == sorted(rows) and found["metrics"].first().accuracy == 0.5


def test_scanning_only_earlier_outputs_is_an_error(spark, scratch):
    rows = [row("landing/2026-04-01/cleaned_news.csv", 1, "u1"), row("landing/old_combined.csv", 1, "u2")]
    landed(spark, rows).write.parquet(f"{scratch}/article_rows.parquet")
    with pytest.raises(ValueError):
        landing.scan_feed_files(spark, scratch)
