"""Versions of an article's headline over its deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import strip_whitespace


def headline_revisions(deliveries: DataFrame) -> DataFrame:
    """(url, version, title, first_seen, last_seen) from deliveries (url, title, fetched_at).

    Every unbroken run of equal titles of a URL is one version, in order of
    fetch time and, for equal times, title. Both texts lose outer white space;
    deliveries without url, title or time are left out. Repeated deliveries
    are merged before a URL's rows meet, so a URL that arrives again and again
    with one fetch brings one row.
    """
    stripped = deliveries.select(strip_whitespace(F.col("url")).alias("url"), strip_whitespace(F.col("title")).alias("title"), "fetched_at")
    usable = stripped.where("url <> '' and title <> '' and fetched_at is not null").distinct()
    in_order = Window.partitionBy("url").orderBy("fetched_at", "title")
    changed = F.coalesce(F.lag("title").over(in_order) != F.col("title"), F.lit(True))
    numbered = usable.withColumn("_changed", changed.cast("int")).withColumn("version", F.sum("_changed").over(in_order).cast("int"))
    return numbered.groupBy("url", "version").agg(
        F.first("title").alias("title"), F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen")
    )
