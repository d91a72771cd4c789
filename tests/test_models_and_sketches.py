"""Classifiers learn planted signal; approximate answers stay within their bounds."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tidings.operators import aggregates, classifier, sampling
from tidings.plans import explore, landing, learning


def test_classifier_beats_majority_on_planted_labels(spark):
    # Made-up headlines: each class has its own cue words among shared filler.
    rng = np.random.default_rng(3)
    cues = {"alpha": ["orbit", "rocket"], "beta": ["harvest", "wheat"], "gamma": ["striker", "goal"]}
    filler = ["today", "report", "update", "city", "people", "plan"]
    rows = []
    for i in range(300):
        label = ["alpha", "alpha", "beta", "gamma"][i % 4]
        words = list(rng.choice(filler, 4)) + [rng.choice(cues[label])]
        rows.append((f"u{i}", " ".join(words), label))
    df = spark.createDataFrame(rows, "url string, text string, label string")
    split = sampling.stratified_split(df, "label", 0.3, 42)
    model = classifier.train_text_classifier(split.where(F.col("split") == "train"), c=0.5, balanced=True)
    scored = model.predict(split.where(F.col("split") == "test"))
    assert classifier.accuracy(scored) > 0.9
    assert scored.where(F.col("prediction").isNull()).count() == 0


def test_vocabulary_keeps_every_term_and_breaks_ties_by_term(spark):
    # Made-up term lists; the text without terms does not count as a document.
    docs = spark.createDataFrame([(["d", "c", "b", "a"],), (["e", "e", "d"],), ([],)], "_terms array<string>")
    every = classifier.vocabulary(docs)
    assert list(every) == ["d", "e", "a", "b", "c"]
    assert np.isclose(every["d"], 1) and np.isclose(every["e"], np.log(3 / 2) + 1)
    assert list(classifier.vocabulary(docs, max_features=3)) == ["d", "e", "a"]
    assert list(classifier.vocabulary(docs, min_df=2)) == ["d"]
    assert list(classifier.vocabulary(docs, max_df=0.5)) == ["e", "a", "b", "c"]


def test_publish_lag_quantiles_within_rank_bound(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    clean = landing.cleaned_articles(spark, folder)
    lags = clean.where(F.col("fetched_at").isNotNull()).select(
        "source_system", ((F.unix_micros("fetched_at") - F.unix_micros("published_at")) / 3.6e9).alias("lag")
    ).toPandas()
    for r in aggregates.publish_lag_profile(clean).collect():
        values = np.sort(lags[lags.source_system == r.source_system].lag.to_numpy())
        n = len(values)
        assert r.rows == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = np.searchsorted(values, got, side="left")
            hi = np.searchsorted(values, got, side="right")
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_distinct_domains_within_five_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    shown = explore.display_articles(spark, folder)
    exact = {r.date: r.n for r in shown.groupBy(F.to_date("published_at").alias("date")).agg(F.count_distinct("domain").alias("n")).collect()}
    for r in aggregates.approx_distinct_domains_by_day(shown).collect():
        assert abs(r.domains - exact[r.date]) <= 0.05 * exact[r.date]


def test_top_hosts_report_heavy_hitters_only(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    scanned = landing.scanned_rows(spark, folder)
    hosts = scanned.select(aggregates.url_host(F.col("url")).alias("host")).where(F.col("host").isNotNull())
    exact = {r.host: r["count"] for r in hosts.groupBy("host").count().collect()}
    n = sum(exact.values())
    reported = {r.host: r.rows for r in aggregates.approx_top_hosts(scanned).collect()}
    for host, count in exact.items():
        if count >= 0.01 * n:
            assert host in reported
        if count < 0.005 * n:
            assert host not in reported
    for host, est in reported.items():
        assert abs(est - exact[host]) <= 0.001 * n


def test_saved_model_predicts_training_labels(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    model, _ = learning.train_headline_model(spark, folder, f"{scratch}/trained")
    predicted = learning.predict_labels(spark, folder, f"{scratch}/trained")
    labels = set(model.labels)
    assert {r.prediction for r in predicted.select("prediction").distinct().collect()} <= labels
    assert predicted.count() == landing.cleaned_articles(spark, folder).count()


def test_duckdb_is_available_for_oracles():
    assert duckdb.connect().execute("SELECT 1").fetchone()[0] == 1


def test_training_rows_are_spread_by_their_number(spark, monkeypatch):
    spread = []
    monkeypatch.setattr(classifier, "vocabulary", lambda rows, *_: spread.append(rows.rdd.getNumPartitions()))
    for count in (5, 95):
        train = spark.createDataFrame([(f"word {i}", str(i % 2)) for i in range(count)], "text string, label string")
        with pytest.raises(ValueError):  # there is no vocabulary to go on with
            classifier.train_text_classifier(train, partition_rows=10)
    assert spread == [1, 10]
