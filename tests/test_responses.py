"""API-response selection, flattening and quarantine on responses the tests build."""

from __future__ import annotations

import datetime as dt
import json

from tidings.sources import responses

SCHEMA = "run_id string, request_seq int, feed string, is_primary boolean, status int, fetched_at timestamp, body string"


def _ts(minute):
    return dt.datetime(2026, 4, 1, 12, minute, tzinfo=dt.timezone.utc)


def _newsapi(*articles):
    return json.dumps({"status": "ok", "totalResults": len(articles), "articles": list(articles)})


def _article(url, title="Pakistan talks resume", source="Wire"):
    return {"source": None if source is None else {"id": None, "name": source}, "author": None, "title": title,
            "description": None, "url": url, "urlToImage": None, "publishedAt": "2026-04-01T10:00:00Z", "content": None}


def _frame(spark):
    # Made-up fetch runs: run A's primary succeeds; run B's primary fails and two fallbacks answer,
    # one of them with a truncated body.
    rows = [
        ("A", 0, "newsapi", True, 200, _ts(0), _newsapi(_article("u1"), _article("u2", source=None))),
        ("A", 0, "newsapi", True, 200, _ts(0), _newsapi(_article("u1"), _article("u2", source=None))),
        ("B", 0, "newsapi", True, 500, _ts(1), None),
        ("B", 1, "newsapi", False, 200, _ts(2), _newsapi(_article("u1", title="Later copy"), _article("u3"))),
        ("B", 2, "newsapi", False, 200, _ts(3), '{"status": "ok", "articles": [{"url": "u4"'),
        ("B", 3, "newsapi", False, 429, _ts(4), '{"status": "error"}'),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_selection_keeps_primary_or_successful_fallbacks(spark):
    kept = {(r.run_id, r.request_seq) for r in responses.select_feed_responses(_frame(spark)).collect()}
    assert kept == {("A", 0), ("B", 1), ("B", 2)}


def test_flattening_keeps_first_copy_per_url(spark):
    articles = {r.url: r for r in responses.newsapi_articles(responses.select_feed_responses(_frame(spark))).collect()}
    assert set(articles) == {"u1", "u2", "u3"}
    assert articles["u1"].title == "Pakistan talks resume" and articles["u1"].country == "Pakistan"
    assert articles["u2"].source_name is None and articles["u2"].author == ""
    assert articles["u3"].published_at == dt.datetime(2026, 4, 1, 10, 0)


def test_truncated_bodies_go_to_quarantine(spark):
    selected = responses.select_feed_responses(_frame(spark))
    bad = {(r.run_id, r.request_seq) for r in responses.quarantine(selected, "newsapi").collect()}
    assert bad == {("B", 2)}


def test_run_summary_counts_articles_of_selected_valid_bodies(spark):
    summary = {r.run_id: r for r in responses.fetch_run_summary(_frame(spark)).collect()}
    assert (summary["A"].responses, summary["A"].successful, summary["A"].used, summary["A"].articles) == (1, 1, "primary", 2)
    assert (summary["B"].responses, summary["B"].successful, summary["B"].used, summary["B"].articles) == (4, 2, "fallback", 2)


def test_an_odd_value_costs_only_its_own_field(spark):
    # Made-up bodies with values of unexpected types.
    odd = [{**_article("u1"), "source": "BBC"}, None, "text", 7, {**_article("u2"), "title": {"en": "India"}, "url": "u2"}, {**_article("u3"), "author": ["x"]}, _article("u4")]
    bodies = [_newsapi(*odd), '{"articles": "none today"}', '{"status": 5}', '{"articles": null, "news": 3}', '{"articles": [', "not json"]
    frame = spark.createDataFrame([("R", i, "newsapi", False, 200, _ts(i), body) for i, body in enumerate(bodies)], SCHEMA)
    selected = responses.select_feed_responses(frame)
    found = {r.url: r for r in responses.newsapi_articles(selected).collect()}
    assert sorted(found) == ["u1", "u2", "u3", "u4"]
    assert (found["u1"].source_name, found["u4"].source_name) == (None, "Wire")
    assert found["u2"].title == '{"en":"India"}' and found["u3"].title == found["u1"].title == "Pakistan talks resume"
    assert {r.request_seq for r in responses.quarantine(selected, "newsapi").collect()} == {4, 5}
    assert responses.fetch_run_summary(frame).first().articles == len(odd)
