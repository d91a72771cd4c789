"""Dashboard training thresholds and hybrid rule-then-model labels."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tidings.functions.text import has_text, strip_whitespace
from tidings.operators import classifier
from tidings.plans import learning
from tidings.plans.labelling import labelled_articles

LABELLED = "url string, published_at timestamp, source_system string, text string, category string, inferred_country string, country_for_ml string"


def test_too_few_rows_give_no_model(spark):
    # Made-up labelled rows: 15 of one class and 4 of another, 19 in all.
    ts = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
    rows = [(f"a{i}", ts, "NewsAPI", f"alpha text {i}", "health", "India", "India") for i in range(15)]
    rows += [(f"b{i}", ts, "NewsAPI", f"beta text {i}", "sports", "Iran", "Iran") for i in range(4)]
    labelled = spark.createDataFrame(rows, LABELLED)
    status, *_ = learning.fit_dashboard_model(labelled, "country_for_ml")
    assert status == "no_model"


def test_training_reads_the_articles_once(spark, monkeypatch):
    # Made-up labelled rows of two classes.
    ts = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
    rows = [(f"u{i}", ts, "NewsAPI", f"text {i}", "health", "India", ("India", "Iran")[i % 2]) for i in range(40)]
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    def stop(*_, **__):
        raise InterruptedError

    monkeypatch.setattr(learning.classifier, "train_text_classifier", stop)
    with pytest.raises(InterruptedError):
        learning.fit_dashboard_model(spark.createDataFrame(rows, LABELLED).mapInArrow(counted, LABELLED), "country_for_ml")
    assert read.value == 40


def test_only_white_space_is_no_text(spark):
    texts = ["", " ", "\n", "\u00a0\t \r\n", "a", " a ", "\n.\n", None]
    rows = spark.createDataFrame([(text,) for text in texts], "text string")
    found = rows.select(has_text(F.col("text")).alias("found"), (strip_whitespace(F.col("text")) != "").alias("left")).collect()
    assert [r.found for r in found] == [r.left for r in found] == [False] * 4 + [True] * 3 + [None]


def test_hybrid_keeps_rule_countries_and_model_labels(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    trained = learning.dashboard_models(spark, folder, f"{scratch}/models")
    hybrid = learning.predict_hybrid(spark, folder, f"{scratch}/models")
    rules = labelled_articles(spark, folder).select("url", "inferred_country")
    joined = hybrid.join(rules, "url")
    assert joined.count() == rules.count() == hybrid.count()
    ruled = joined.where(F.col("inferred_country") != "Unknown")
    assert ruled.where(F.col("country") != F.col("inferred_country")).count() == 0
    if trained["category"][0] == "trained":
        model = classifier.TextClassifier.load(f"{scratch}/models/category/model")
        assert {r.category for r in hybrid.select("category").distinct().collect()} <= set(model.labels)


def test_articles_are_labelled_once_for_training_and_prediction(spark, data_root, monkeypatch):
    calls = []
    monkeypatch.setattr(learning, "labelled_articles", lambda *args: calls.append(1) or labelled_articles(*args))
    learning.predict_hybrid(spark, os.path.join(data_root, "sf0.001"))
    assert len(calls) == 1


def test_large_classes_are_cut_before_they_come_together(spark, scratch):
    # Made-up rows: one class of 400, one of 6 and one that is too small.
    rows = [(f"u{i}", "text", "big" if i < 400 else "small" if i < 406 else "rare") for i in range(410)]
    spark.createDataFrame(rows, "url string, text string, label string").write.parquet(f"{scratch}/rows")
    stored = spark.read.parquet(f"{scratch}/rows")
    for n, expected in ((200, {"big": 200, "small": 6}), (3, {"big": 3, "small": 3})):
        capped = learning.capped_classes(stored, n)
        assert {r.label: r["count"] for r in capped.groupBy("label").count().collect()} == expected
    plan = learning.capped_classes(stored, 200)._jdf.queryExecution().executedPlan().toString()
    scan_side = plan[: plan.index("FileScan")]
    assert "Partial" in scan_side[scan_side.rindex("Exchange") :]
