"""Counts, profiles and summaries of article tables.

All of these are hash aggregates with a map-side partial step, so a value
that holds a large share of the rows costs one partial row per task.
Several statistics of one table are always computed in a single ``agg``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import strip_whitespace
from ..functions.times import hours_between, utc_date

# Countries the focus dashboard follows, as spelled in the display table.
FOCUS_COUNTRIES = ("Pakistan", "Iran", "Palestine", "Israel", "United States")


def value_counts(df: DataFrame, col: str = "country", dropna: bool = True) -> DataFrame:
    """Articles per exact value of ``col``; nulls form one row unless ``dropna``."""
    rows = df.where(F.col(col).isNotNull()) if dropna else df
    return rows.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("articles"))


def category_counts(df: DataFrame) -> DataFrame:
    """Articles per category, the null category included; unordered."""
    return df.groupBy("category").agg(F.count(F.lit(1)).alias("count"))


def source_summary(merged: DataFrame) -> DataFrame:
    """Articles per feed plus a grand-total row whose source_system is null."""
    return merged.rollup("source_system").agg(F.count(F.lit(1)).alias("articles"))


def cross_feed_overlap(merged: DataFrame) -> DataFrame:
    """URLs per combination of feeds ('GDELT+NewsAPI', ...), single feeds included."""
    per_url = merged.groupBy("url").agg(F.array_join(F.array_sort(F.collect_set("source_system")), "+").alias("feeds"))
    return per_url.groupBy("feeds").agg(F.count(F.lit(1)).alias("urls"))


def null_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Null count per column, computed in one pass and returned long."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return wide.unpivot([], list(columns), "column_name", "nulls")


def overview_kpis(df: DataFrame, sources: str = "source_system", domains: str = "domain", countries: str = "country") -> DataFrame:
    """Articles and exact distinct feeds, domains and countries; zeros when empty."""
    return df.agg(
        F.count(F.lit(1)).alias("articles"),
        F.count_distinct(sources).alias("sources"),
        F.count_distinct(domains).alias("domains"),
        F.count_distinct(countries).alias("countries"),
    )


def facet_values(df: DataFrame, facets: Sequence[str] = ("source_system", "category", "country")) -> DataFrame:
    """Distinct non-null values of each facet column, as (facet, value)."""
    long = df.select(*facets).unpivot([], list(facets), "facet", "value")
    return long.where(F.col("value").isNotNull()).distinct()


def date_bounds(df: DataFrame, col: str = "published_at") -> DataFrame:
    """Earliest and latest value of a parsed time column."""
    return df.agg(F.min(col).alias("earliest"), F.max(col).alias("latest"))


def focus_country_summary(df: DataFrame, focus: Sequence[str] = FOCUS_COUNTRIES) -> DataFrame:
    """Articles per focus country present; absent countries have no row."""
    return (
        df.where(F.col("country").isin(*focus))
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("articles"))
    )


def inspect_column(scanned: DataFrame, col: str = "country", head: int = 10, distinct: int = 20, top: int = 20) -> DataFrame:
    """Three views of one raw column, as (section, rank, value, n).

    'head': the first rows in ingest order; 'distinct': first distinct
    stripped values by first appearance; 'top': most frequent stripped values,
    null included, ties by value with null last.
    """
    ingest = [F.col("file_path"), F.col("line_no")]
    heads = scanned.select(*ingest, F.col(col).alias("value")).orderBy(*ingest).limit(head)
    heads = heads.select(
        F.lit("head").alias("section"),
        F.row_number().over(Window.orderBy(*ingest)).alias("rank"),
        "value",
        F.lit(None).cast("bigint").alias("n"),
    )
    stripped = scanned.select(*ingest, strip_whitespace(F.col(col)).alias("value"))
    firsts = (
        stripped.where(F.col("value").isNotNull())
        .groupBy("value")
        .agg(F.min(F.struct(*ingest)).alias("first"))
        .orderBy("first")
        .limit(distinct)
    )
    firsts = firsts.select(
        F.lit("distinct").alias("section"),
        F.row_number().over(Window.orderBy("first")).alias("rank"),
        "value",
        F.lit(None).cast("bigint").alias("n"),
    )
    counted = stripped.groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    order = [F.col("n").desc(), F.col("value").asc_nulls_last()]
    tops = counted.orderBy(*order).limit(top)
    tops = tops.select(F.lit("top").alias("section"), F.row_number().over(Window.orderBy(*order)).alias("rank"), "value", "n")
    return heads.unionByName(firsts).unionByName(tops)


def late_arrivals_by_day(clean: DataFrame, late_hours: float = 72.0) -> DataFrame:
    """Per UTC publish date: articles with a fetch time, and those fetched late."""
    rows = clean.where(F.col("fetched_at").isNotNull() & F.col("published_at").isNotNull())
    lag = hours_between(F.col("fetched_at"), F.col("published_at"))
    return rows.groupBy(utc_date(F.col("published_at")).alias("date")).agg(
        F.count(F.lit(1)).alias("articles"),
        F.count_if(lag > F.lit(late_hours)).alias("late"),
    )


def publish_lag_profile(clean: DataFrame, late_hours: float = 72.0, accuracy: int = 10_000) -> DataFrame:
    """Per feed: rows, exact late share and approximate p50/p90/p99 of the lag in hours.

    The quantiles come from mergeable quantile sketches (Greenwald-Khanna);
    ``accuracy`` 10,000 bounds the rank error at 0.01% of each feed's rows.
    """
    rows = clean.where(F.col("fetched_at").isNotNull() & F.col("published_at").isNotNull())
    lag = hours_between(F.col("fetched_at"), F.col("published_at"))
    quantiles = F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy)
    per_feed = rows.groupBy("source_system").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((lag > F.lit(late_hours)).cast("double")).alias("late_share"),
        quantiles.alias("q"),
    )
    return per_feed.select(
        "source_system",
        "rows",
        "late_share",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def approx_distinct_domains_by_day(display: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC publish date: exact articles and HyperLogLog++ distinct domains.

    With ``rsd`` 0.01 the relative standard error is 1%, so estimates stay
    well inside 5% of the exact count; small days are counted exactly by the
    sketch's sparse mode.
    """
    dated = display.where(F.col("published_at").isNotNull())
    return dated.groupBy(utc_date(F.col("published_at")).alias("date")).agg(
        F.count(F.lit(1)).alias("articles"),
        F.approx_count_distinct("domain", rsd).alias("domains"),
    )


def url_host(url: Column) -> Column:
    """Lower-cased host of a URL after stripping white space; null when it has none."""
    host = F.lower(F.try_parse_url(strip_whitespace(url), F.lit("HOST")))
    return F.when(host != "", host)


def approx_top_hosts(scanned: DataFrame, report_share: float = 0.0075) -> DataFrame:
    """Hosts linking at least ``report_share`` of the rows that have a host.

    Counts are exact partial-aggregated host counts, so every host at or above
    1% is reported, none below 0.5%, and the estimate equals the count.
    The row total N is a scalar subquery over the same counts.
    """
    hosts = scanned.select(url_host(F.col("url")).alias("host")).where(F.col("host").isNotNull())
    counts = hosts.groupBy("host").agg(F.count(F.lit(1)).alias("rows"))
    total = counts.select(F.coalesce(F.sum("rows"), F.lit(0))).scalar()
    return counts.where(F.col("rows") >= F.lit(report_share) * total)


def country_rule_agreement(pairs: DataFrame) -> DataFrame:
    """Articles per (given_country, rule_country) pair present."""
    return pairs.groupBy("given_country", "rule_country").agg(F.count(F.lit(1)).alias("articles"))


def title_conflicts(candidates: DataFrame) -> DataFrame:
    """URLs whose landed copies carry more than one title, as (url, copies, titles, feeds).

    Two aggregation levels: copies are first counted per (url, title, feed),
    which a map-side partial aggregate reduces however many copies a hot URL
    has; distinct titles and feeds are then counted over those few rows.
    """
    per_variant = candidates.groupBy("url", "title", "source_system").agg(F.count(F.lit(1)).alias("n"))
    per_url = per_variant.groupBy("url").agg(
        F.sum("n").alias("copies"),
        F.count_distinct("title").alias("titles"),
        F.count_distinct("source_system").alias("feeds"),
    )
    return per_url.where(F.col("titles") > 1)
