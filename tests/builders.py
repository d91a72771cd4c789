"""Small landed-row tables built by the tests (all values invented)."""

from __future__ import annotations

from tidings.schema import LANDED_TEXT_COLUMNS

FULL_HEADER = "source_name,author,title,description,url,published_at,fetched_at,country,category,domain,language,social_image,source_system"
TOPIC_HEADER = "source_name,title,url,published_at,fetched_at,country,topic_country,category,domain,language,social_image,source_system"
ROW_SCHEMA = "file_path string, line_no bigint, header string, " + ", ".join(f"{c} string" for c in LANDED_TEXT_COLUMNS)


def landed(spark, rows):
    """Landed rows from dicts; missing text columns are null, header defaults to the full one."""
    out = []
    for r in rows:
        out.append(
            (r["file_path"], r["line_no"], r.get("header", FULL_HEADER), *[r.get(c) for c in LANDED_TEXT_COLUMNS])
        )
    return spark.createDataFrame(out, ROW_SCHEMA)


def row(path, line, url, title="A headline", published="2026-04-12T08:15:00Z", **extra):
    base = {"file_path": path, "line_no": line, "url": url, "title": title, "published_at": published}
    base.update(extra)
    return base
