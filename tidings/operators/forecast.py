"""Article-volume forecasts, one ARIMA model per series key.

Spark builds every series (filter, daily counts, calendar fill, smoothing)
and then fits one small model per key value with ``applyInPandas``: a series
is one row per day, so each group is tiny however many articles feed it.

Models are fitted by conditional least squares. For ARMA(1,1)
``y_t = c + phi * y_(t-1) + theta * e_(t-1) + e_t`` the residuals are linear
in ``c`` for fixed ``(phi, theta)``, so ``c`` has a closed form and only
``(phi, theta)`` are searched: a grid over the stationary, invertible
square, then a finer grid around the best point.
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import utc_date
from ..sources.sinks import stored
from .timeseries import daily_counts, daily_counts_dense

_GRID = np.linspace(-0.95, 0.95, 39)

# The per-series fits run in Python workers; shipping this module's functions
# by value means executors need numpy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _residuals(y: np.ndarray, phi: np.ndarray, theta: np.ndarray, with_constant: bool):
    """Residuals for every (phi, theta) pair at once; returns (sse, c, last residual)."""
    a_prev = np.zeros_like(phi)
    b_prev = np.zeros_like(phi)
    a_all, b_all = [], []
    for t in range(1, len(y)):
        a = y[t] - phi * y[t - 1] - theta * a_prev
        b = 1.0 - theta * b_prev
        a_all.append(a)
        b_all.append(b)
        a_prev, b_prev = a, b
    a_all = np.array(a_all)
    b_all = np.array(b_all)
    if with_constant:
        c = (a_all * b_all).sum(axis=0) / np.maximum((b_all * b_all).sum(axis=0), 1e-12)
    else:
        c = np.zeros_like(phi)
    e = a_all - c * b_all
    return (e * e).sum(axis=0), c, e[-1]


def fit_arma11(y: Sequence[float], with_constant: bool = True):
    """Conditional-least-squares ARMA(1,1): returns (c, phi, theta, last residual)."""
    y = np.asarray(y, dtype=float)
    phi, theta = np.meshgrid(_GRID, _GRID, indexing="ij")
    phi, theta = phi.ravel(), theta.ravel()
    sse, c, last = _residuals(y, phi, theta, with_constant)
    best = int(np.nanargmin(sse))
    step = _GRID[1] - _GRID[0]
    fine = np.linspace(-step, step, 21)
    p2, t2 = np.meshgrid(np.clip(phi[best] + fine, -0.99, 0.99), np.clip(theta[best] + fine, -0.99, 0.99), indexing="ij")
    p2, t2 = p2.ravel(), t2.ravel()
    sse2, c2, last2 = _residuals(y, p2, t2, with_constant)
    i = int(np.nanargmin(sse2))
    return float(c2[i]), float(p2[i]), float(t2[i]), float(last2[i])


def forecast_arma11(y: Sequence[float], steps: int, with_constant: bool = True) -> np.ndarray:
    c, phi, theta, last = fit_arma11(y, with_constant)
    out = []
    prev = float(np.asarray(y, dtype=float)[-1])
    for h in range(steps):
        nxt = c + phi * prev + (theta * last if h == 0 else 0.0)
        out.append(nxt)
        prev = nxt
    return np.array(out)


def forecast_arima111(y: Sequence[float], steps: int) -> np.ndarray:
    """ARIMA(1,1,1) without constant: ARMA(1,1) on the first differences, integrated back."""
    y = np.asarray(y, dtype=float)
    diffs = forecast_arma11(np.diff(y), steps, with_constant=False)
    return y[-1] + np.cumsum(diffs)


# Fewest smoothed points an ARMA(1,1) with a constant is fitted to: more
# residuals than its three coefficients.
MIN_ARMA_POINTS = 5


def _group_key(keys: Sequence[str]) -> list[str]:
    return list(keys) if keys else ["_series"]


def forecast_smoothed(
    clean: DataFrame,
    start: dt.date = dt.date(2026, 4, 21),
    end: dt.date = dt.date(2026, 4, 24),
    keys: Sequence[str] = (),
    horizon: int = 3,
) -> DataFrame:
    """Three-day forecasts from the two-day mean of each key's daily counts in [start, end].

    Negative forecasts are set to 0. A series too short for the model gets
    its mean as forecast and status 'short'; fitted series get 'ok'.
    """
    lo = dt.datetime(start.year, start.month, start.day, tzinfo=dt.timezone.utc)
    hi = dt.datetime(end.year, end.month, end.day, tzinfo=dt.timezone.utc) + dt.timedelta(days=1)
    window = clean.where((F.col("published_at") >= F.lit(lo)) & (F.col("published_at") < F.lit(hi)))
    gkeys = _group_key(keys)
    if not keys:
        window = window.withColumn("_series", F.lit(0))
    counts = window.groupBy(*gkeys, utc_date(F.col("published_at")).alias("date")).agg(F.count(F.lit(1)).alias("n"))
    series_keys = counts.select(*gkeys).distinct() if keys else clean.sparkSession.range(1).select(F.lit(0).alias("_series"))
    calendar = series_keys.select(*gkeys, F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date"))
    zeros = calendar.withColumn("n", F.lit(0).cast("bigint"))
    filled = zeros.unionByName(counts).groupBy(*gkeys, "date").agg(F.sum("n").cast("double").alias("n"))
    w = Window.partitionBy(*gkeys).orderBy("date")
    smoothed = filled.withColumn("smooth", F.avg("n").over(w.rowsBetween(-1, 0))).withColumn("_i", F.row_number().over(w))
    points = smoothed.where(F.col("_i") > 1).select(*gkeys, "date", "smooth")

    schema = ", ".join([*(f"{k} {dict(points.dtypes)[k]}" for k in gkeys), "date date", "predicted_articles double", "status string"])

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        y = pdf["smooth"].to_numpy(dtype=float)
        last = pd.Timestamp(pdf["date"].iloc[-1]).date()
        if len(y) >= MIN_ARMA_POINTS:
            pred, status = forecast_arma11(y, horizon), "ok"
            if not np.all(np.isfinite(pred)):
                pred, status = np.repeat(y.mean(), horizon), "short"
        else:
            pred, status = np.repeat(y.mean() if len(y) else 0.0, horizon), "short"
        out = pd.DataFrame({k: pdf[k].iloc[0] for k in gkeys}, index=range(horizon))
        out["date"] = [last + dt.timedelta(days=h + 1) for h in range(horizon)]
        out["predicted_articles"] = np.maximum(pred, 0.0)
        out["status"] = status
        return out

    result = points.groupBy(*gkeys).applyInPandas(fit, schema)
    return result.drop("_series") if not keys else result


def forecast_daily(rows: DataFrame, keys: Sequence[str] = (), horizon: int = 5, min_days: int = 7) -> DataFrame:
    """Five-day ARIMA(1,1,1) forecasts of each key's dense daily series, not clipped.

    Series shorter than ``min_days`` days, or whose fit fails, give no rows.
    """
    gkeys = _group_key(keys)
    if not keys:
        rows = rows.withColumn("_series", F.lit(0))
    dense = daily_counts_dense(rows, gkeys)
    schema = ", ".join([*(f"{k} {dict(dense.dtypes)[k]}" for k in gkeys), "date date", "predicted_articles double"])

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        empty = pd.DataFrame(columns=[*gkeys, "date", "predicted_articles"], dtype=object).astype({"predicted_articles": "float64"})
        if len(pdf) < min_days:
            return empty
        y = pdf["articles"].to_numpy(dtype=float)
        try:
            pred = forecast_arima111(y, horizon)
        except (FloatingPointError, ValueError, np.linalg.LinAlgError):
            return empty
        if not np.all(np.isfinite(pred)):
            return empty
        last = pd.Timestamp(pdf["date"].iloc[-1]).date()
        out = pd.DataFrame({k: pdf[k].iloc[0] for k in gkeys}, index=range(horizon))
        out["date"] = [last + dt.timedelta(days=h + 1) for h in range(horizon)]
        out["predicted_articles"] = pred
        return out

    result = dense.groupBy(*gkeys).applyInPandas(fit, schema)
    return result.drop("_series") if not keys else result



def backtest_daily(rows: DataFrame, key: str = "category", horizon: int = 5, min_days: int = 7) -> DataFrame:
    """(key, origin, date, actual, predicted, last): the daily forecast replayed from every past Sunday.

    All series run from the first to the last publish date of ``rows``, zeros
    included, so every key value has the same origins: the Sundays with
    ``min_days`` dates up to and including them and ``horizon`` dates after
    them. A model sees only the dates up to its origin. ``predicted`` is null
    when the fit fails; ``last`` is the origin day's own count. Each pair of
    key value and origin is fitted on its own, wherever a task is free.
    """
    counts = stored(daily_counts(rows, [key]), "daily")
    first, last = (counts.select(edge("date")).scalar() for edge in (F.min, F.max))
    by_day = F.map_from_entries(F.collect_list(F.struct("date", "articles")))
    series = counts.groupBy(key).agg(by_day.alias("_by_day")).withColumn("_days", F.sequence(first, last))
    dense = series.select(key, "_days", F.transform("_days", lambda day: F.coalesce(F.try_element_at("_by_day", day), F.lit(0))).alias("_counts"))

    place = F.posexplode("_days").alias("_place", "origin")
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    origins = dense.select("*", place).where(
        (F.dayofweek("origin") == 1) & (F.col("_place") >= min_days - 1) & (F.col("_place") + horizon < F.size("_days"))
    )

    @F.pandas_udf("array<double>")
    def replay(past: pd.Series) -> pd.Series:
        def predictions(y):
            try:
                found = forecast_arima111(y, horizon)
            except (FloatingPointError, ValueError, np.linalg.LinAlgError):
                return [None] * horizon
            return [float(x) if np.isfinite(x) else None for x in found]

        return past.map(predictions)

    known = F.slice("_counts", F.lit(1), F.col("_place") + 1)
    replayed = origins.repartition(parts, key, "origin").withColumn("_predicted", replay(known))
    ahead = replayed.select("*", F.posexplode("_predicted").alias("_step", "predicted"))
    return ahead.select(
        key,
        "origin",
        F.date_add("origin", F.col("_step") + 1).alias("date"),
        F.get("_counts", F.col("_place") + F.col("_step") + 1).alias("actual"),
        "predicted",
        F.get("_counts", F.col("_place")).alias("last"),
    )


def backtest_errors(backtest: DataFrame, key: str = "category") -> DataFrame:
    """(key, forecasts, error, naive_error): mean absolute errors of the model and of repeating the origin day's count.

    Both cover the dates for which the model gave a forecast.
    """
    fitted = backtest.where("predicted is not null")
    return fitted.groupBy(key).agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.avg(F.abs(F.col("actual") - F.col("predicted"))).alias("error"),
        F.avg(F.abs(F.col("actual") - F.col("last"))).alias("naive_error"),
    )
