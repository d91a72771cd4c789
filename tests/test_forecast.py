"""Forecast fitting recovers known coefficients; short series fall back to the mean."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tidings.operators import forecast


def _simulate(c, phi, theta, n, seed=7):
    rng = np.random.default_rng(seed)
    e = rng.normal(0, 1, n + 1)
    y = np.zeros(n + 1)
    y[0] = c / (1 - phi)
    for t in range(1, n + 1):
        y[t] = c + phi * y[t - 1] + theta * e[t - 1] + e[t]
    return y[1:]


def test_arma11_recovers_coefficients():
    y = _simulate(2.0, 0.6, 0.3, 3000)
    c, phi, theta, _ = forecast.fit_arma11(y)
    assert phi == pytest.approx(0.6, abs=0.05)
    assert theta == pytest.approx(0.3, abs=0.07)
    assert c / (1 - phi) == pytest.approx(5.0, abs=0.3)


def test_arima111_continues_a_trend():
    y = np.arange(30, dtype=float) * 2.0 + 10
    pred = forecast.forecast_arima111(y, 5)
    assert np.all(np.diff(pred) > 0) and pred[0] > y[-1]


def test_short_window_returns_mean_with_status(spark):
    ts = [dt.datetime(2026, 4, d, 9, tzinfo=dt.timezone.utc) for d in (21, 21, 22, 23, 23, 23, 24)]
    df = spark.createDataFrame([(t,) for t in ts], "published_at timestamp")
    rows = forecast.forecast_smoothed(df).orderBy("date").collect()
    assert [r.date for r in rows] == [dt.date(2026, 4, 25), dt.date(2026, 4, 26), dt.date(2026, 4, 27)]
    assert {r.status for r in rows} == {"short"}
    # Smoothed points: (2+1)/2, (1+3)/2, (3+1)/2.
    assert rows[0].predicted_articles == pytest.approx((1.5 + 2.0 + 2.0) / 3)


def test_six_days_give_no_daily_forecast(spark):
    ts = [dt.datetime(2026, 4, d, 9, tzinfo=dt.timezone.utc) for d in range(1, 7)]
    df = spark.createDataFrame([(t,) for t in ts], "published_at timestamp")
    assert forecast.forecast_daily(df).count() == 0
    ts7 = ts + [dt.datetime(2026, 4, 7, 9, tzinfo=dt.timezone.utc)]
    df7 = spark.createDataFrame([(t,) for t in ts7], "published_at timestamp")
    assert forecast.forecast_daily(df7).count() == 5
