"""Time series edge cases and the evaluation golden case."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidings.operators import evaluation, timeseries


def _ts(*parts):
    return dt.datetime(*parts, tzinfo=dt.timezone.utc)


def test_weeks_end_on_sunday_and_split_at_monday(spark):
    df = spark.createDataFrame([(_ts(2026, 4, 19, 23),), (_ts(2026, 4, 20, 0),)], "published_at timestamp")
    got = sorted((r.week_end, r.articles) for r in timeseries.weekly_counts(df).collect())
    assert got == [(dt.date(2026, 4, 19), 1), (dt.date(2026, 4, 26), 1)]


def test_weekly_counts_fill_empty_weeks(spark):
    df = spark.createDataFrame([(_ts(2026, 3, 2, 1),), (_ts(2026, 3, 20, 1),)], "published_at timestamp")
    got = sorted((r.week_end, r.articles) for r in timeseries.weekly_counts(df).collect())
    assert got == [(dt.date(2026, 3, 8), 1), (dt.date(2026, 3, 15), 0), (dt.date(2026, 3, 22), 1)]


def test_moving_average_spans_rows_not_days(spark):
    series = spark.createDataFrame(
        [(dt.date(2026, 4, 1), 2), (dt.date(2026, 4, 2), 4), (dt.date(2026, 4, 5), 6)], "date date, articles bigint"
    )
    got = [r.moving_avg_3 for r in timeseries.moving_average(series, 3).orderBy("date").collect()]
    assert got == [None, None, 4.0]


def test_dense_series_sum_to_sparse(spark):
    rows = [(_ts(2026, 4, d, 5),) for d in (1, 1, 4, 9)]
    df = spark.createDataFrame(rows, "published_at timestamp")
    dense = timeseries.daily_counts_dense(df).collect()
    assert len(dense) == 9 and sum(r.articles for r in dense) == 4


# Confusion counts of a saved 51-row evaluation: (actual, predicted, n).
GOLDEN = [
    ("China", "China", 3), ("China", "United States", 4), ("India", "India", 4), ("Iran", "Iran", 11),
    ("Iran", "United States", 2), ("Pakistan", "Pakistan", 2), ("Turkey", "Turkey", 1),
    ("Turkey", "United States", 1), ("United States", "Iran", 2), ("United States", "United States", 21),
]


@pytest.fixture()
def golden(spark):
    rows = [("run", f"title {a} {i}", a, p) for a, p, n in GOLDEN for i in range(n)]
    return spark.createDataFrame(rows, "run_id string, title string, actual_country string, predicted_country string")


def test_golden_classification_report(golden):
    report = {r.label: r for r in evaluation.classification_report(golden).collect()}
    assert report["accuracy"].precision == pytest.approx(42 / 51)
    assert report["accuracy"].support == pytest.approx(42 / 51)
    macro, weighted = report["macro avg"], report["weighted avg"]
    assert (round(macro.precision, 4), round(macro.recall, 4), round(macro.f1_score, 4)) == (0.9327, 0.7813, 0.8227)
    assert (round(weighted.precision, 4), round(weighted.recall, 4), round(weighted.f1_score, 4)) == (0.8480, 0.8235, 0.8132)
    assert round(report["China"].f1_score, 3) == 0.6 and report["United States"].support == 23


def test_confusion_matrix_has_full_grid_summing_to_rows(golden):
    cm = evaluation.confusion_matrix(golden)
    assert cm.count() == 36
    assert cm.agg(F.sum("n")).first()[0] == 51


def test_model_metrics_classes_sorted(golden):
    m = evaluation.model_metrics(golden).collect()[0]
    assert m.test_size == 51 and m.classes == sorted(m.classes) and len(m.classes) == 6
