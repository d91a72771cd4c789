"""Results do not depend on the session's time zone, ANSI mode, adaptivity or partitioning."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same, duckdb_over
from tidings.plans import explore, landing, learning, series, serving, sql, trends
from tidings.session import released_work
from tidings.sources.sinks import path_exists, stored

SETTINGS = {
    "spark.sql.session.timeZone": "America/New_York",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "200",
}

JOBS = {
    "clean_articles": landing.clean_articles,
    "country_co_mentions": trends.country_co_mentions,
    "export_filtered_articles": explore.export_filtered_articles,
    "daily_counts": series.daily_counts,
    "weekly_counts": explore.weekly_counts,
    "filter_date_range": explore.filter_date_range,
    "late_arrivals_by_day": series.late_arrivals_by_day,
    "newest_first": serving.newest_first,
}


@pytest.fixture()
def other_session(spark):
    before = {k: spark.conf.get(k, None) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    try:
        yield spark
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


@pytest.mark.parametrize("name", list(JOBS))
def test_same_answer_under_other_settings(other_session, data_root, name):
    folder = os.path.join(data_root, "sf0.001")
    assert_same(JOBS[name](other_session, folder), duckdb_over(folder), sql.statement(name))


def test_class_filter_without_adaptive_execution(other_session, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = learning.keep_supported_classes(other_session, folder)
    counts = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    assert counts and min(counts.values()) >= 5


def test_work_folders_are_removed_after_their_block(spark):
    with released_work(spark):
        kept = stored(spark.range(3), "outer")
        with released_work(spark):
            inner = stored(spark.range(5), "inner")
            assert inner.count() == 5
        assert kept.count() == 3 and not path_exists(spark, inner.inputFiles()[0])
        left = kept.inputFiles()[0]
    after = stored(spark.range(2), "after")
    assert not path_exists(spark, left) and after.count() == 2
