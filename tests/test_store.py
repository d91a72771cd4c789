"""The article store, its date ranges, and headline versions. Built rows are made up."""

from __future__ import annotations

import datetime as dt
import os
from itertools import groupby

import pytest

from tidings.functions.nulls import TEXT_SENTINELS
from tidings.operators import filters, revisions
from tidings.plans import feeds, landing, store
from tidings.schema import CLEAN_COLUMNS
from tidings.sources import sinks, tables

UTC = dt.timezone.utc
ORDER = ["NewsAPI", "GDELT", "WorldNewsAPI", "Unknown"]


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_the_first_copy_of_each_url_decides(spark, data_root, scratch, folder_name):
    folder = os.path.join(data_root, folder_name)
    found = {r.url: r for r in store.build_article_store_job(spark, folder, scratch).collect()}

    history = sorted(tables.article_history(spark, folder).collect(), key=lambda r: r.row_pos)
    files = [r for r in landing.scan_feed_files(spark, folder).collect()]
    api = [r for job in (feeds.ingest_newsapi_responses, feeds.ingest_worldnews_responses) for r in job(spark, folder).collect()]
    new = [((ORDER.index(r.source_system), 0, r.file_path, r.line_no), "files", r) for r in files] + [((ORDER.index(r.source_system), 1, "", 0), "api", r) for r in api]
    first = {}
    for origin, row in [("history", r) for r in history] + [(o, r) for _, o, r in sorted(new, key=lambda n: n[0])]:
        first.setdefault(row.url, (origin, row))
    usable = {url: kept for url, kept in first.items() if url is not None and kept[1].title is not None and kept[1].title not in TEXT_SENTINELS}
    assert found.keys() <= usable.keys() and all(found[url].origin == usable[url][0] and found[url].title == usable[url][1].title for url in found)
    received = {url: row for url, (origin, row) in usable.items() if origin == "api" and row.published_at is not None}
    assert received and all((found[url].published_at, found[url].fetched_at) == (row.published_at, row.fetched_at) for url, row in received.items())
    merged = spark.read.parquet(sinks.latest_snapshot(spark, f"{scratch}/history"))
    assert merged.count() == merged.select("url").distinct().count() == len(first)


def test_a_date_range_reads_only_its_own_files(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    every = store.build_article_store_job(spark, folder, scratch)
    april = dt.date(2026, 4, 1), dt.date(2026, 4, 30)
    pruned = store.stored_articles(spark, scratch, *april)
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(publish_date" in plan.replace("\n", "")
    assert sorted(r.url for r in pruned.collect()) == sorted(r.url for r in filters.filter_date_range(every, *april).collect())
    assert every.columns == [*CLEAN_COLUMNS, "origin"] and pruned.count() < every.count()


def test_a_second_run_with_the_merged_history_adds_nothing(spark, data_root, scratch, monkeypatch):
    folder = os.path.join(data_root, "sf0.001")
    once = store.build_article_store_job(spark, folder, f"{scratch}/a")
    merged = spark.read.parquet(sinks.latest_snapshot(spark, f"{scratch}/a/history"))
    monkeypatch.setattr(store.tables, "article_history", lambda *_: merged)
    again = store.build_article_store_job(spark, folder, f"{scratch}/b")
    assert sorted(map(str, again.drop("origin").collect())) == sorted(map(str, once.drop("origin").collect()))
    assert {r.origin for r in again.select("origin").distinct().collect()} == {"history"}


def test_every_run_of_equal_titles_is_a_version(spark):
    def at(hour):
        return dt.datetime(2026, 4, 1, hour, tzinfo=UTC)

    rows = [("u", "A", at(1)), (" u", "A ", at(2)), ("u", "B", at(3)), ("u", "A", at(4)), ("u", "A", at(4)), ("u", "b", at(4)), ("v", "X", at(9)), ("v", "X", at(5))]
    rows += [(None, "A", at(1)), ("u", None, at(5)), ("u", " ", at(5)), ("u", "C", None), ("", "C", at(1))]
    found = revisions.headline_revisions(spark.createDataFrame(rows, "url string, title string, fetched_at timestamp")).collect()
    usable = sorted({((u or "").strip(), t.strip(), w) for u, t, w in rows if (u or "").strip() and (t or "").strip() and w}, key=lambda r: (r[0], r[2], r[1]))
    wanted = []
    for url, deliveries in groupby(usable, key=lambda r: r[0]):
        for version, (title, run) in enumerate(groupby(deliveries, key=lambda r: r[1]), 1):
            times = [when.replace(tzinfo=None) for _, _, when in run]
            wanted.append((url, version, title, times[0], times[-1]))
    assert sorted(map(tuple, found)) == wanted and len(wanted) == 5
