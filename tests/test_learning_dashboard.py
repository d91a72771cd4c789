"""The learning dashboard's panels, listing and written tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tidings.plans import labelling, learning
from tidings.plans.labelling import labelled_articles
from tidings.plans.landing import cleaned_articles


def total(panels, panel, label=None):
    return sum(r.articles for r in panels if r.panel == panel and label in (None, r.label))


def test_panels_agree_with_each_other_and_the_listing(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    labelled = labelled_articles(spark, folder).persist()
    country = labelled.groupBy("country_for_ml").count().orderBy(F.desc("count"), "country_for_ml").first()
    for selection, expected in (({}, labelled.count()), ({"countries": [country.country_for_ml]}, country["count"]), ({"countries": []}, labelled.count())):
        panels = learning.learning_panels(learning.select_labelled(labelled, **selection)).collect()
        assert expected == total(panels, "kpi", "articles") == total(panels, "source") == total(panels, "category") == total(panels, "series")
        assert learning.labelled_article_listing(spark, folder, **selection).count() == expected
    assert learning.learning_panels(learning.select_labelled(labelled, sources=[])).count() == 0
    labelled.unpersist()


def test_job_cleans_the_articles_once(spark, data_root, scratch, monkeypatch):
    calls = []
    for module in (labelling, learning):
        monkeypatch.setattr(module, "cleaned_articles", lambda *args: calls.append(1) or cleaned_articles(*args))
    monkeypatch.setattr(learning, "dashboard_models", lambda *args: None)
    learning.learning_dashboard_job(spark, os.path.join(data_root, "sf0.001"), f"{scratch}/dashboard")
    assert len(calls) == 1


def test_job_writes_its_tables(spark, data_root, scratch):
    folder, out = os.path.join(data_root, "sf0.001"), os.path.join(scratch, "dashboard")
    panels = learning.learning_dashboard_job(spark, folder, out).collect()
    assert spark.read.parquet(f"{out}/listing").count() == total(panels, "kpi", "articles")
    assert spark.read.parquet(f"{out}/forecast").count() == 5
    assert spark.read.parquet(f"{out}/top_terms").count() > 0
