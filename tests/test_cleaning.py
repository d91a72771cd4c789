"""Landing, merge and cleaning edge cases, on rows the tests build."""

from __future__ import annotations

import datetime as dt

from tests.builders import TOPIC_HEADER, landed, row
from tidings.operators import cleaning, display
from tidings.sources.tables import with_csv_nulls
from tidings.schema import LANDED_TEXT_COLUMNS


def _scan(spark, rows):
    return cleaning.scan_feed_files(with_csv_nulls(landed(spark, rows), LANDED_TEXT_COLUMNS))


def test_feed_tag_comes_from_file_name(spark):
    rows = [
        row("landing/d/gdelt_world_news.csv", 1, "u1"),
        row("landing/d/World_feed.csv", 1, "u2"),
        row("landing/d/newsapi_top.csv", 1, "u3"),
        row("landing/d/partner_dump.csv", 1, "u4"),
        row("landing/d/combined_news.csv", 1, "u5"),
    ]
    got = {r.url: r.source_system for r in _scan(spark, rows).collect()}
    assert got == {"u1": "GDELT", "u2": "WorldNewsAPI", "u3": "NewsAPI", "u4": "Unknown"}


def test_null_tokens_and_missing_header_columns(spark):
    rows = [row("a/news.csv", 1, "u1", description="N/A", country="NA", header=TOPIC_HEADER)]
    r = _scan(spark, rows).collect()[0]
    # description is not in this file's header; the marker 'NA' reads as null.
    assert r.description is None and r.country is None


def test_one_url_in_two_feeds_survives_merge_twice_and_cleaning_once(spark):
    rows = [row("a/gdelt.csv", 1, "u1"), row("a/news.csv", 1, "u1")]
    scanned = _scan(spark, rows)
    assert cleaning.merge_feeds(scanned).count() == 2
    assert cleaning.clean_articles(cleaning.merge_candidates(scanned)).count() == 1


def test_bad_first_copy_removes_its_url(spark):
    rows = [row("a/news.csv", 1, "u1", published="junk"), row("a/news.csv", 2, "u1")]
    candidates = cleaning.merge_candidates(_scan(spark, rows))
    assert cleaning.clean_articles(candidates).count() == 0
    audit = cleaning.cleaning_audit(candidates).collect()[0]
    assert (audit.rows_in, audit.dropped_duplicate, audit.dropped_missing, audit.dropped_bad_date, audit.rows_out) == (1, 0, 0, 1, 0)


def test_whitespace_title_dropped_by_merge_and_counted_by_report(spark):
    rows = [row("a/news.csv", 1, "u1", title=" \t "), row("a/news.csv", 2, "u2", title="  Padded  ")]
    scanned = _scan(spark, rows)
    merged = cleaning.merge_feeds(scanned).collect()
    assert [r.title for r in merged] == ["Padded"]
    assert cleaning.quality_report(scanned).collect()[0].empty_titles == 1


def test_three_null_urls_are_two_duplicates(spark):
    rows = [row("a/news.csv", i, None) for i in (1, 2, 3)] + [row("a/news.csv", 4, "u4")]
    report = cleaning.quality_report(_scan(spark, rows)).collect()[0]
    assert (report.rows, report.duplicate_urls) == (4, 2)


def test_publish_time_layouts_and_offsets(spark):
    rows = [
        row("a/news.csv", 1, "u1", published="2026-04-12T13:15:00+05:00"),
        row("a/news.csv", 2, "u2", published="20260412T081500Z"),
        row("a/news.csv", 3, "u3", published="2026-04-12 08:15:00"),
        row("a/news.csv", 4, "u4", published="2026-13-45 99:00:00"),
    ]
    clean = cleaning.clean_articles(cleaning.merge_candidates(_scan(spark, rows)))
    got = {r.url: r.published_at for r in clean.collect()}
    assert got == {u: dt.datetime(2026, 4, 12, 8, 15) for u in ("u1", "u2", "u3")}


def test_only_exact_us_spellings_map_to_united_states(spark):
    rows = [row("a/news.csv", 1, "u1", country="us"), row("a/news.csv", 2, "u2", country="US"), row("a/news.csv", 3, "u3", country=" usa ")]
    clean = cleaning.clean_articles(cleaning.merge_candidates(_scan(spark, rows)))
    got = {r.url: r.country for r in display.normalize_standard(clean).collect()}
    assert got == {"u1": "United States", "u2": "US", "u3": "United States"}


def test_country_by_header_does_not_fall_back_per_row(spark):
    rows = [
        row("a/gdelt.csv", 1, "u1", country="us", topic_country=None, header=TOPIC_HEADER),
        row("a/news.csv", 1, "u2", country="usa"),
    ]
    resolved = display.resolve_country_by_header(with_csv_nulls(landed(spark, rows), LANDED_TEXT_COLUMNS))
    got = {r.line_no if r.file_path.endswith("gdelt.csv") else 0: (r.resolved_country, r.used_topic) for r in resolved.collect()}
    assert got == {1: ("Unknown", True), 0: ("United States", False)}
