"""Follows articles of the news APIs through the other tables by their URL."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.nulls import null_if_in
from ..functions.text import or_empty, strip_whitespace
from ..functions.times import parse_publish_time
from .cleaning import INGEST_ORDER, TEXT_SENTINELS


def trace_articles(received: DataFrame, scanned: DataFrame, history: DataFrame) -> DataFrame:
    """``received`` (source_system, url, fetched_at) with ``stage`` and ``in_history``.

    ``stage`` is how far the article's URL got among the landed files: 'clean',
    'combined', 'landed' or 'missing'. URLs match after a full white-space strip
    on both sides; null matches nothing. A landed row reaches the combined table
    with a title and a URL, and the clean one if it is also the first such row of its URL
    in ingest order and has a usable title and publish time.

    All tables are tagged, united and grouped by URL in a single shuffle, in
    which a URL found in many rows is one row per map task.
    """
    key = strip_whitespace(F.col("url")).alias("_key")
    title = strip_whitespace(or_empty(F.col("title")))
    usable = null_if_in(title, TEXT_SENTINELS).isNotNull() & parse_publish_time(F.col("published_at")).isNotNull()
    candidate = F.when((title != "") & (F.col("_key") != ""), F.struct(*INGEST_ORDER, usable.alias("usable")))
    landed = scanned.where("url is not null").withColumn("_key", key).select("_key", F.lit(True).alias("_landed"), candidate.alias("_first"))
    stored = history.where("url is not null").select(key, F.lit(True).alias("_in_history"))
    api = received.select(key, F.struct("source_system", "url", "fetched_at").alias("_article"))
    rows = api.unionByName(landed, allowMissingColumns=True).unionByName(stored, allowMissingColumns=True)
    by_url = rows.groupBy("_key").agg(
        F.collect_list("_article").alias("_articles"),
        F.max("_landed").alias("_landed"),
        F.min("_first").alias("_first"),
        F.coalesce(F.max("_in_history"), F.lit(False)).alias("in_history"),
    )
    stage = (
        F.when(F.col("_first.usable"), "clean").when(F.col("_first").isNotNull(), "combined").when(F.col("_landed"), "landed").otherwise("missing")
    )
    return by_url.select(F.inline("_articles"), stage.alias("stage"), "in_history")
