"""Rising terms, countries named together, forecast replays, traced articles and lossless exports. All rows are made up."""

from __future__ import annotations

import datetime as dt
import os
import random
import re
from collections import Counter
from fractions import Fraction

import pytest

from tidings.functions.stop_words import english_stop_words
from tidings.operators import forecast, tracing, trends
from tidings.plans import explore, feeds, landing, trends as trend_jobs
from tidings.sources import sinks, tables

UTC = dt.timezone.utc


def terms_of(title):
    words = [w for w in re.findall(r"\w{2,}", title.lower()) if w not in english_stop_words()]
    return {*words, *(f"{a} {b}" for a, b in zip(words, words[1:]))}


def trending_by_hand(articles, k):
    weeks, totals = {}, Counter()
    for day, title in articles:
        week = day + dt.timedelta(days=6 - day.weekday())
        totals[week] += 1
        weeks.setdefault(week, Counter()).update(terms_of(title))
    for week in sorted(weeks):
        before = week - dt.timedelta(days=7)
        if totals[before]:
            rises = [(Fraction(n, totals[week]) - Fraction(weeks[before][t], totals[before]), t, n, weeks[before][t]) for t, n in weeks[week].items()]
            best = sorted((r for r in rises if r[0] > 0), key=lambda r: (-r[0], r[1]))[:k]
            yield from ((week, rank, t, n, old, pytest.approx(float(rise))) for rank, (rise, t, n, old) in enumerate(best, 1))


def test_trending_terms_match_plain_python(spark):
    draw = random.Random(3)
    words = "Gaza the storm STORM border talks talks election über x vote".split()
    days = [dt.date(2026, 3, 2) + dt.timedelta(days=d) for d in (0, 6, 7, 8, 13, 14, 15, 35, 42, 43)]  # weeks without articles between
    articles = [(draw.choice(days), " ".join(draw.choices(words, k=draw.randint(0, 6)))) for _ in range(200)]
    rows = [(dt.datetime(d.year, d.month, d.day, 23, 59, tzinfo=UTC), title) for d, title in articles]
    found = trends.trending_terms(spark.createDataFrame(rows, "published_at timestamp, title string"), 7)
    assert sorted(map(tuple, found.collect())) == list(trending_by_hand(articles, 7))


def test_an_article_adds_one_to_each_pair_of_its_countries(spark):
    when = dt.datetime(2026, 4, 12, 8, tzinfo=UTC)
    rows = [(when, "IRAN iran and Gaza", "Palestine, Washington"), (when, None, "India"), (when, "China", "usa"), (when + dt.timedelta(days=1), "iran", "gaza")]
    found = trends.country_co_mentions(spark.createDataFrame(rows, "published_at timestamp, title string, description string"))
    pairs = [("China", "United States"), ("Iran", "Palestine"), ("Iran", "United States"), ("Palestine", "United States")]
    sunday = dt.date(2026, 4, 12)
    assert sorted(map(tuple, found.collect())) == [*((sunday, *pair, 1) for pair in pairs), (dt.date(2026, 4, 19), "Iran", "Palestine", 1)]


def test_later_articles_never_change_earlier_forecasts(spark):
    draw = random.Random(1)
    first = dt.datetime(2026, 3, 4, 12, tzinfo=UTC)
    rows = [(first + dt.timedelta(days=draw.randrange(30)), draw.choice("ab")) for _ in range(300)] + [(first, "c"), (first + dt.timedelta(days=29), "c")]
    later = [(first + dt.timedelta(days=28), "a")] * 40
    once, again = (
        {(r.category, r.origin, r.date): r for r in forecast.backtest_daily(spark.createDataFrame(part, "published_at timestamp, category string")).collect()}
        for part in (rows, rows + later)
    )
    origins = [dt.date(2026, 3, 15), dt.date(2026, 3, 22)]
    assert once.keys() == again.keys() == {(c, o, o + dt.timedelta(days=d)) for c in "abc" for o in origins for d in range(1, 6)}
    assert all(once[key].predicted == again[key].predicted for key in once)
    daily = Counter((category, when.date()) for when, category in rows)
    assert all((r.actual, r.last) == (daily[c, date], daily[c, origin]) for (c, origin, date), r in once.items())
    series = [daily["a", first.date() + dt.timedelta(days=d)] for d in range(12)]
    wanted = forecast.forecast_arima111(series, 5)
    assert [once["a", origins[0], origins[0] + dt.timedelta(days=d)].predicted for d in range(1, 6)] == pytest.approx(list(wanted))


def test_forecast_errors_stand_beside_the_naive_ones(spark):
    rows = spark.createDataFrame([("a", 4, 2.0, 1), ("a", 0, 1.0, 1), ("a", 9, None, 1)], "category string, actual long, predicted double, last long")
    assert [tuple(r) for r in forecast.backtest_errors(rows).collect()] == [("a", 2, 1.5, 2.0)]


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_traced_articles_agree_with_every_table(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    urls = [{r.url.strip() for r in job(spark, folder).select("url").collect() if r.url is not None} for job in (landing.clean_articles, landing.merge_feed_files, landing.scan_feed_files, tables.article_history)]
    received = [r for job in (feeds.ingest_newsapi_responses, feeds.ingest_worldnews_responses) for r in job(spark, folder).collect()]
    wanted = []
    for r in received:
        stage = next((name for name, known in zip(("clean", "combined", "landed"), urls) if r.url.strip() in known), "missing")
        wanted.append((r.source_system, r.url, r.fetched_at, stage, r.url.strip() in urls[3]))
    found = trend_jobs.trace_api_articles(spark, folder)
    assert sorted(map(tuple, found.collect())) == sorted(wanted) and wanted


def test_an_article_stops_where_its_first_copy_fails(spark):
    landed = [("a.csv", 1, " u1 ", "T", "junk"), ("a.csv", 2, "u1", "T", "2026-04-12 08:15:00"), ("a.csv", 3, "u2", " ", "x"), ("b.csv", 1, "u3", "T", "2026-04-12 08:15:00"), ("b.csv", 2, None, "T", "x")]
    scanned = spark.createDataFrame(landed, "file_path string, line_no long, url string, title string, published_at string")
    api = spark.createDataFrame([("N", u, None) for u in ("u1", "u2", "\tu3", "u4", None)], "source_system string, url string, fetched_at timestamp")
    history = spark.createDataFrame([("u4 ",), ("u4",), (None,)], "url string")
    found = {r.url: (r.stage, r.in_history) for r in tracing.trace_articles(api, scanned, history).collect()}
    assert found == {"u1": ("combined", False), "u2": ("landed", False), "\tu3": ("clean", False), "u4": ("missing", True), None: ("missing", False)}


def test_exports_keep_every_value(spark, scratch):
    texts = ["a,b", 'say "so"', '""', "back\\", '\\"', "two\nlines", "c\rr", "cr\r\nlf", " outer\t", "N/A", "None", "null", "", "\\N", "#x", "é 😀 ", "\0", "﻿x", "\n"]
    rows = [(text, None if i % 2 else dt.datetime(2026, 4, 1, 2, 3, 4, i, UTC), text) for i, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "title string, fetched_at timestamp, domain string")
    first = sinks.write_export(df, scratch)
    assert sorted(map(str, sinks.read_export(spark, first, df.schema).collect())) == sorted(map(str, df.collect()))
    second = sinks.write_export(df.limit(0), scratch)
    assert sinks.latest_snapshot(spark, scratch).endswith(second) and sinks.read_export(spark, second, df.schema).count() == 0
    lines = [row.value for row in spark.read.text(second).collect()]
    assert lines == ['"title","fetched_at","domain"']


def test_exported_articles_are_those_the_explorer_counts(spark, data_root):
    folder = os.path.join(data_root, "odd")
    for selection in ({}, {"sources": ["GDELT"], "pattern": "a"}, {"sources": []}):
        found = explore.export_filtered_articles(spark, folder, **selection)
        assert found.count() == explore.explore_overview_kpis(spark, folder, **selection).first().articles
