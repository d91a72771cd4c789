"""Reading landed CSV files with differing headers, by name and in line order."""

from __future__ import annotations

import os

import pytest

from tidings.operators import cleaning
from tidings.schema import LANDED_TEXT_COLUMNS
from tidings.sources.csv_files import read_articles_csv, read_landed_csv
from tidings.sources.tables import with_csv_nulls


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_files_with_different_headers_map_by_name(spark, scratch):
    # Made-up rows: two feeds with different column orders, one quoted multi-line field.
    _write(
        os.path.join(scratch, "landing/d1/gdelt_geo.csv"),
        "title,url,published_at,country\n"
        "First,https://a.example/1,2026-04-01 10:00:00,Iran\n"
        '"Two\nlines",https://a.example/2,20260401T110000Z,NA\n',
    )
    _write(
        os.path.join(scratch, "landing/d1/newsapi_top.csv"),
        "url,country,title,description\nhttps://b.example/1,usa,Third,\n",
    )
    _write(os.path.join(scratch, "landing/d1/empty.csv"), "")
    _write(os.path.join(scratch, "landing/d2/header_only_world.csv"), "title,url\n")
    rows = read_landed_csv(spark, os.path.join(scratch, "landing"))
    got = {(os.path.basename(r.file_path), r.line_no): r for r in rows.collect()}
    assert set(got) == {("gdelt_geo.csv", 1), ("gdelt_geo.csv", 2), ("newsapi_top.csv", 1)}
    assert got[("gdelt_geo.csv", 2)].title == "Two\nlines"
    assert got[("gdelt_geo.csv", 1)].country == "Iran" and got[("gdelt_geo.csv", 1)].description is None
    third = got[("newsapi_top.csv", 1)]
    # An empty unquoted cell reads as null, which the missing-value markers would give anyway.
    assert (third.url, third.country, third.title, third.description) == ("https://b.example/1", "usa", "Third", None)
    assert third.header == "url,country,title,description"
    scanned = cleaning.scan_feed_files(with_csv_nulls(rows, LANDED_TEXT_COLUMNS))
    feeds = {r.url: (r.source_system, r.country) for r in scanned.collect()}
    assert feeds["https://a.example/2"] == ("GDELT", None)
    assert feeds["https://b.example/1"] == ("NewsAPI", "usa")


def test_no_rows_is_an_error(spark, scratch):
    _write(os.path.join(scratch, "only/header_only.csv"), "title,url\n")
    with pytest.raises(ValueError):
        read_landed_csv(spark, os.path.join(scratch, "only"))


def test_first_existing_candidate_is_read_with_markers_as_null(spark, scratch):
    # Made-up processed file.
    path = os.path.join(scratch, "processed/cleaned.csv")
    _write(path, 'title,url,country\n"Quoted, title",https://c.example/1,N/A\n')
    df = read_articles_csv(spark, [os.path.join(scratch, "missing.csv"), path])
    rows = df.collect()
    assert [(r.title, r.url, r.country) for r in rows] == [("Quoted, title", "https://c.example/1", None)]
    with pytest.raises(FileNotFoundError):
        read_articles_csv(spark, [os.path.join(scratch, "none.csv")])


def test_union_by_name_and_feed_tags(spark):
    a = spark.createDataFrame([("t1", "u1", "x/gdelt_a.csv")], "title string, url string, file_path string")
    b = spark.createDataFrame([("u2", "t2", "uk")], "url string, title string, country string")
    merged = cleaning.union_feeds([a, b])
    got = {r.url: (r.title, r.country) for r in merged.collect()}
    assert got == {"u1": ("t1", None), "u2": ("t2", "uk")}
    assert cleaning.tag_source_system(a).first().source_system == "GDELT"
    assert cleaning.tag_source_system(b, "WorldNewsAPI").first().source_system == "WorldNewsAPI"
