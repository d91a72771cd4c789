"""Daily and weekly article series, moving averages and country trends.

Series are built from aggregated counts, never from raw rows, so windows and
calendar fills only ever see one row per key and day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import utc_date


def _dated(df: DataFrame, col: str = "published_at") -> DataFrame:
    return df.where(F.col(col).isNotNull()).withColumn("date", utc_date(F.col(col)))


def daily_counts(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Articles per key and observed UTC publish date; empty days have no row."""
    return _dated(df).groupBy(*keys, "date").agg(F.count(F.lit(1)).alias("articles"))


def _fill_calendar(counts: DataFrame, keys: Sequence[str], col: str, step_days: int) -> DataFrame:
    """Every step from each key's first to last ``col`` value, zeros where missing."""
    spans = counts.groupBy(*keys).agg(F.min(col).alias("_lo"), F.max(col).alias("_hi"))
    calendar = spans.select(
        *keys,
        F.explode(F.sequence("_lo", "_hi", F.expr(f"INTERVAL {step_days} DAYS"))).alias(col),
    )
    # zeros are added rather than joined, so that a null key keeps its counts
    both = calendar.withColumn("articles", F.lit(0).cast("bigint")).unionByName(counts)
    return both.groupBy(*keys, col).agg(F.sum("articles").alias("articles"))


def daily_counts_dense(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Articles per key and every day from its first to its last publish date."""
    return _fill_calendar(daily_counts(df, keys), keys, "date", 1)


def week_ending_sunday(date):
    """The Sunday closing the Monday-to-Sunday week that contains ``date``."""
    return F.next_day(F.date_sub(date, 1), "Sun")


def weekly_counts(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Articles per key and Monday-to-Sunday week (labelled by its Sunday), zero-filled."""
    weekly = (
        _dated(df)
        .withColumn("week_end", week_ending_sunday(F.col("date")))
        .groupBy(*keys, "week_end")
        .agg(F.count(F.lit(1)).alias("articles"))
    )
    return _fill_calendar(weekly, keys, "week_end", 7)


def moving_average(series: DataFrame, n: int = 3, keys: Sequence[str] = (), value: str = "articles", name: str | None = None) -> DataFrame:
    """Trailing mean of ``n`` rows (not calendar days); null until n rows exist."""
    name = name or f"moving_avg_{n}"
    w = Window.partitionBy(*keys).orderBy("date").rowsBetween(1 - n, 0)
    full = F.count(F.lit(1)).over(w) == n
    return series.withColumn(name, F.when(full, F.avg(F.col(value).cast("double")).over(w)))


def top_country_trends(clean: DataFrame, k: int = 5) -> DataFrame:
    """Daily counts of the k most frequent countries, zero-filled on their active days.

    Days are those on which any of the k countries has an article; each such
    day gets a row for each of the k countries. The k names are one small array,
    found when the query runs.
    """
    per_day = _dated(clean).groupBy("country", "date").agg(F.count(F.lit(1)).alias("articles"))
    totals = per_day.groupBy("country").agg(F.sum("articles").alias("_n"))
    best = totals.orderBy(F.col("_n").desc(), F.col("country").asc_nulls_last()).limit(k)
    top = best.select(F.collect_list("country")).scalar()
    kept = per_day.where(F.array_contains(top, F.col("country")))
    grid = kept.select("date").distinct().select("date", F.explode(top).alias("country"))
    filled = grid.join(kept, ["date", "country"], "left")
    return filled.select("date", "country", F.coalesce("articles", F.lit(0)).cast("bigint").alias("articles"))


def category_drift(labelled: DataFrame, categories) -> DataFrame:
    """Weekly share of each category and its change from the previous week.

    Weeks run Monday to Sunday (labelled by the Sunday) from the first to the
    last dated article, empty weeks included. ``categories`` is the fixed,
    small list of possible labels, so every (week, category) cell exists:
    articles is 0 where none fell, share is articles over the week's total
    (null for an empty week) and change is the share minus the previous
    week's share (null for the first week).
    """
    weekly = weekly_counts(labelled, ["category"])
    totals = weekly_counts(labelled).withColumnRenamed("articles", "_total")
    cells = totals.select("week_end", "_total", F.explode(F.array(*[F.lit(c) for c in categories])).alias("category"))
    counts = weekly.groupBy("week_end", "category").agg(F.sum("articles").alias("articles"))
    filled = cells.join(counts, ["week_end", "category"], "left").withColumn("articles", F.coalesce("articles", F.lit(0)).cast("bigint"))
    share = F.when(F.col("_total") > 0, F.col("articles") / F.col("_total"))
    by_week = Window.partitionBy("category").orderBy("week_end")
    return filled.withColumn("share", share).select(
        "week_end", "category", "articles", "share", (F.col("share") - F.lag("share").over(by_week)).alias("change")
    )
