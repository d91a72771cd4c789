"""Saved searches answered in batch agree with a row-by-row reading."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from tidings.operators import filters, search

ARTICLES = [
    # url, title, description, category, country, source_system, published (UTC)
    ("u1", "Election day", "Polls open", "geopolitics", "India", "NewsAPI", dt.datetime(2026, 4, 1, 10)),
    ("u2", "ÖZTEK unveils chip", "Tech", "technology", "Turkey", "GDELT", dt.datetime(2026, 4, 2, 23, 59)),
    ("u3", "Storm warning", "Flood risk", "weather", "Iran", "WorldNewsAPI", dt.datetime(2026, 4, 3, 0, 0)),
    ("u4", "Market rally", "Stocks up", "business", "United States", "NewsAPI", dt.datetime(2026, 4, 3, 12)),
]
SEARCHES = [
    (1, None, None, None, None, None, None),
    (2, ["NewsAPI"], None, None, "election|market", None, None),
    (3, None, ["weather", "weather"], ["Iran"], None, dt.date(2026, 4, 3), dt.date(2026, 4, 3)),
    (4, None, None, None, "öztek", dt.date(2026, 4, 2), None),
    (5, [], None, None, None, None, None),
    (6, None, None, None, "[", None, None),
    (7, None, None, None, None, dt.date(2026, 4, 5), dt.date(2026, 4, 1)),
    (8, ["GDELT", None], None, ["Turkey", "Iran"], "CHIP", None, dt.date(2026, 4, 2)),
]


def brute_force(searches, articles):
    out = {}
    for sid, sources, cats, countries, pattern, start, end in searches:
        if pattern is not None:
            try:
                rx = re.compile(pattern, re.IGNORECASE)
            except re.error:
                out[sid] = ("invalid_pattern", None)
                continue
        if start and end and start > end:
            out[sid] = ("inverted_range", None)
            continue
        n = 0
        for url, title, desc, cat, country, src, ts in articles:
            if sources is not None and src not in sources:
                continue
            if cats is not None and cat not in cats:
                continue
            if countries is not None and country not in countries:
                continue
            if pattern is not None and not rx.search(" ".join([title, desc, cat, country])):
                continue
            if start and ts.date() < start or end and ts.date() > end:
                continue
            n += 1
        out[sid] = ("ok", n)
    return out


@pytest.fixture()
def frames(spark):
    articles = spark.createDataFrame(
        [(u, t, d, c, k, s, ts.replace(tzinfo=dt.timezone.utc)) for u, t, d, c, k, s, ts in ARTICLES],
        "url string, title string, description string, category string, country string, source_system string, published_at timestamp",
    )
    searches = spark.createDataFrame(
        SEARCHES,
        "search_id bigint, sources array<string>, categories array<string>, countries array<string>, "
        "pattern string, start_date date, end_date date",
    )
    return articles, searches


def test_batch_answers_match_row_by_row(frames):
    articles, searches = frames
    got = {r.search_id: (r.status, r.articles) for r in search.saved_search_counts(articles, searches).collect()}
    assert got == brute_force(SEARCHES, ARTICLES)


def test_search_articles_rejects_invalid_pattern(frames):
    articles, _ = frames
    with pytest.raises(ValueError):
        filters.search_articles(articles, "(")


def test_date_range_includes_whole_end_day(frames):
    articles, _ = frames
    got = {r.url for r in filters.filter_date_range(articles, dt.date(2026, 4, 2), dt.date(2026, 4, 2)).collect()}
    assert got == {"u2"}
    with pytest.raises(ValueError):
        filters.filter_date_range(articles, dt.date(2026, 4, 3), dt.date(2026, 4, 2))


def test_batch_answers_match_naive_pairing_on_stored_tables(spark, data_root):
    """On the odd-row tables: every search paired with every display row, one regex per pair."""
    import os

    from pyspark.sql import functions as F

    from tidings.functions.times import utc_date
    from tidings.plans import explore
    from tidings.sources import tables

    folder = os.path.join(data_root, "odd")
    shown = explore.display_articles(spark, folder, explore.SELECTION_COLUMNS)
    searches = tables.saved_searches(spark, folder)
    got = {r.search_id: (r.status, r.articles) for r in search.saved_search_counts(shown, searches).collect()}

    patterns = [r.pattern for r in searches.select("pattern").distinct().collect() if r.pattern is not None]
    bad = [p for p in patterns if not filters.pattern_compiles(spark, p)]
    inverted = F.col("start_date").isNotNull() & F.col("end_date").isNotNull() & (F.col("start_date") > F.col("end_date"))
    valid = searches.where(~F.coalesce(F.col("pattern").isin(*bad), F.lit(False)) if bad else F.lit(True)).where(~inverted)
    text = F.concat_ws(" ", "title", "description", "category", "country")
    pairs = valid.crossJoin(shown.withColumn("d", utc_date(F.col("published_at"))))
    keep = (
        (F.col("sources").isNull() | F.array_contains("sources", F.col("source_system")))
        & (F.col("categories").isNull() | F.array_contains("categories", F.col("category")))
        & (F.col("countries").isNull() | F.array_contains("countries", F.col("country")))
        & (F.col("pattern").isNull() | F.regexp(text, F.concat(F.lit("(?iu)"), F.col("pattern"))))
        & (F.col("start_date").isNull() | (F.col("d") >= F.col("start_date")))
        & (F.col("end_date").isNull() | (F.col("d") <= F.col("end_date")))
    )
    naive = {r.search_id: r.n for r in pairs.groupBy("search_id").agg(F.count_if(F.coalesce(keep, F.lit(False))).alias("n")).collect()}
    for sid, (status, n) in got.items():
        if status == "ok":
            assert n == naive.get(sid, 0), sid
        else:
            assert n is None and sid not in naive
