"""The explorer panels and the batch runner agree with the single queries."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tidings.plans import explore, landing, runner
from tidings.sources import sinks


def test_dashboard_panels_match_single_queries(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    selection = {"countries": ["Iran", "Israel", "United States"], "pattern": "war|election"}
    panels = {(r.panel, r.label, r.day): r.articles for r in explore.explore_dashboard(spark, folder, **selection).collect()}
    kpis = explore.explore_overview_kpis(spark, folder, **selection).first()
    for name in ("articles", "sources", "domains", "countries"):
        assert panels[("kpis", name, None)] == kpis[name]
    series_total = sum(v for (panel, _, _), v in panels.items() if panel == "series")
    assert series_total == kpis.articles
    country_total = sum(v for (panel, _, _), v in panels.items() if panel == "country_counts")
    assert country_total == kpis.articles
    assert panels[("listing", "rows", None)] == kpis.articles
    focus = {label: v for (panel, label, _), v in panels.items() if panel == "focus_summary"}
    assert set(focus) <= {"Iran", "Israel", "United States"}


def test_runner_reports_every_step(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    steps = {(r.step, r.output): r.rows for r in runner.run_analysis_job(spark, folder, os.path.join(scratch, "run")).collect()}
    assert {s for s, _ in steps} == {"merge", "clean", "validate", "summarise", "trends", "ingest", "history", "train"}
    assert steps[("merge", "combined")] == landing.merge_feed_files(spark, folder).count()
    assert steps[("clean", "cleaned")] == landing.clean_articles(spark, folder).count()
    audit = spark.read.json(sinks.latest_snapshot(spark, os.path.join(scratch, "run", "cleaning_audit"))).first()
    assert audit.rows_out == steps[("clean", "cleaned")]
    cleaned = spark.read.parquet(sinks.latest_snapshot(spark, os.path.join(scratch, "run", "cleaned")))
    assert cleaned.where(F.col("publish_date").isNull()).count() == 0
