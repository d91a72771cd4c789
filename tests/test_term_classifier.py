"""The classifier with a table of terms learns planted signal, whatever the number of shares."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidings.operators import classifier, term_classifier


def headlines(spark, count):
    # Made-up headlines: each class has its own cue words among shared filler.
    rng = np.random.default_rng(3)
    cues = {"alpha": ["orbit", "rocket"], "beta": ["harvest", "wheat"], "gamma": ["striker", "goal"]}
    rows = []
    for i in range(count):
        label = ["alpha", "alpha", "beta", "gamma"][i % 4]
        rows.append((i, " ".join([*rng.choice(["today", "report", "update", "city", "plan"], 4), f"name{i}", rng.choice(cues[label])]), label))
    return spark.createDataFrame(rows, "n int, text string, label string")


@pytest.mark.parametrize("share_rows", [1000, 70])
def test_planted_labels_are_learned_without_a_vocabulary_on_the_driver(spark, scratch, monkeypatch, share_rows):
    monkeypatch.setattr(classifier, "vocabulary", None)
    rows = headlines(spark, 400)
    term_classifier.train_term_classifier(rows.where("n < 280"), max_df=0.95, c=0.5, balanced=True, share_rows=share_rows).save(f"{scratch}/model")
    model = term_classifier.TermClassifier.load(spark, f"{scratch}/model")
    assert model.labels == ["alpha", "beta", "gamma"]
    assert classifier.accuracy(model.predict(rows.where("n >= 280"))) > 0.95
    odd = spark.createDataFrame([(None,), ("",), ("wheat",), ("wheat",)], "text string")
    found = [r.prediction for r in model.predict(odd).orderBy(F.col("text").asc_nulls_first()).collect()]
    assert found[2:] == ["beta", "beta"] and len(found) == 4 and None not in found


def test_machine_meets_the_optimality_conditions():
    # Two classes, three terms: a separable set whose widest margin is known.
    weights = term_classifier.fit_share(
        np.array([0, 1]), np.array([1.0, 1.0]), np.array([0, 1, 2]), np.array([0, 1]), np.array([100.0, 100.0]), 2, passes=200, tolerance=1e-9
    )
    assert np.allclose(weights, [[1, -1], [-1, 1], [0, 0]], atol=1e-6)


def test_weights_are_not_broadcast(spark, scratch):
    rows = headlines(spark, 80)
    term_classifier.train_term_classifier(rows).save(f"{scratch}/model")
    plan = term_classifier.TermClassifier.load(spark, f"{scratch}/model").predict(rows)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
