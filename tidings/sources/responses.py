"""Landed HTTP responses of the news APIs, flattened into article rows.

A fetch run sends a primary request and, only when it fails, up to nine
fallback requests. ``select_feed_responses`` keeps the responses whose
articles count; ``newsapi_articles`` and ``worldnews_articles`` parse their
bodies with explicit schemas and flatten the article arrays with
``posexplode``, so the position inside a response is kept for ordering.
Bodies that are not valid JSON give no articles and can be routed to a
quarantine table instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ..functions.rules import FIRST_MATCH_COUNTRY_RULES, first_match_label
from ..functions.text import title_and_description
from ..functions.times import parse_publish_time
from ..operators.dedup import keep_first

# Every field is read as text, and every article apart from its neighbours, so a value of
# an unexpected type costs at most its own field.
NEWSAPI_ARTICLE = "source string, author string, title string, description string, url string, urlToImage string, publishedAt string"
WORLDNEWS_ARTICLE = "source string, title string, text string, url string, image string, publish_date string, language string, country string"
_PARSE = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}
ARRAY_OF = {"newsapi": "articles", "worldnews": "news"}
ARTICLE_SCHEMA = {"newsapi": NEWSAPI_ARTICLE, "worldnews": WORLDNEWS_ARTICLE}


def _article_texts(feed: str) -> Column:
    """The JSON text of every article element of a body; null for a body without the feed's array."""
    doc = F.from_json("body", f"{ARRAY_OF[feed]} array<string>, _corrupt string", _PARSE)
    return F.when(doc["_corrupt"].isNull(), doc[ARRAY_OF[feed]])


def distinct_responses(responses: DataFrame) -> DataFrame:
    """One row per (run_id, request_seq); landed copies are identical, so any copy serves.

    The rows are hash-partitioned by run_id once, which also serves every
    per-run step after this one (a run has at most ten responses).
    """
    return responses.repartition("run_id").dropDuplicates(["run_id", "request_seq"])


def _primary_ok() -> Column:
    run = Window.partitionBy("run_id")
    return F.max((F.col("is_primary") & (F.col("status") == 200)).cast("int")).over(run) == 1


def select_feed_responses(responses: DataFrame) -> DataFrame:
    """Per run: the primary response if it succeeded, else every successful fallback."""
    unique = distinct_responses(responses).withColumn("_primary_ok", _primary_ok())
    kept = unique.where(
        F.when(F.col("_primary_ok"), F.col("is_primary") & (F.col("status") == 200)).otherwise(
            ~F.col("is_primary") & (F.col("status") == 200)
        )
    )
    return kept.select("run_id", "request_seq", "feed", "fetched_at", "body")


def quarantine(selected: DataFrame, feed: str) -> DataFrame:
    """Selected responses of one feed whose body is not a valid JSON object, with run_id and request_seq."""
    invalid = F.from_json("body", "_any string, _corrupt string", _PARSE)["_corrupt"].isNotNull()
    return selected.where((F.col("feed") == feed) & invalid).select("run_id", "request_seq", "feed", "fetched_at", "body")


def _elements(selected: DataFrame, feed: str) -> DataFrame:
    """Every article element of one feed's responses as ``a``, with its position."""
    texts = selected.where(F.col("feed") == feed).select("run_id", "request_seq", "fetched_at", F.posexplode(_article_texts(feed)).alias("pos", "_text"))
    return texts.withColumn("a", F.from_json("_text", ARTICLE_SCHEMA[feed])).drop("_text")


def _first_per_url(candidates: DataFrame) -> DataFrame:
    rows = candidates.where(F.col("url").isNotNull())
    return keep_first(rows, ["url"], ["fetched_at", "run_id", "request_seq", "pos"])


def newsapi_candidates(selected: DataFrame) -> DataFrame:
    """Every NewsAPI article element as a canonical row, with run_id, request_seq and pos.

    Null author, title and description become ''; the country comes from the
    first-match country rules on title and description.
    """
    a = F.col("a")
    title = F.coalesce(a["title"], F.lit(""))
    description = F.coalesce(a["description"], F.lit(""))
    candidates = _elements(selected, "newsapi").select(
        "run_id",
        "request_seq",
        "pos",
        a["url"].alias("url"),
        F.get_json_object(a["source"], "$.name").alias("source_name"),
        F.coalesce(a["author"], F.lit("")).alias("author"),
        title.alias("title"),
        description.alias("description"),
        parse_publish_time(a["publishedAt"]).alias("published_at"),
        F.col("fetched_at"),
        first_match_label(F.lower(title_and_description(title, description)), FIRST_MATCH_COUNTRY_RULES, "Other").alias("country"),
        F.lit("broad_news").alias("category"),
        F.lit("Unknown").alias("domain"),
        F.lit("en").alias("language"),
        a["urlToImage"].alias("social_image"),
        F.lit("NewsAPI").alias("source_system"),
    )
    return candidates


def newsapi_articles(selected: DataFrame) -> DataFrame:
    """Canonical article rows of the NewsAPI responses, one per URL."""
    return _first_per_url(newsapi_candidates(selected)).drop("run_id", "request_seq", "pos")


def worldnews_candidates(selected: DataFrame) -> DataFrame:
    """Every World News article element as a canonical row, with run_id, request_seq and pos."""
    a = F.col("a")
    candidates = _elements(selected, "worldnews").select(
        "run_id",
        "request_seq",
        "pos",
        a["url"].alias("url"),
        a["source"].alias("source_name"),
        a["title"].alias("title"),
        a["text"].alias("description"),
        parse_publish_time(a["publish_date"]).alias("published_at"),
        F.col("fetched_at"),
        a["country"].alias("country"),
        F.lit("geopolitics").alias("category"),
        a["url"].alias("domain"),
        a["language"].alias("language"),
        a["image"].alias("social_image"),
        F.lit("WorldNewsAPI").alias("source_system"),
    )
    return candidates


def worldnews_articles(selected: DataFrame) -> DataFrame:
    """Canonical article rows of the World News responses, one per URL; nulls stay null."""
    return _first_per_url(worldnews_candidates(selected)).drop("run_id", "request_seq", "pos")


def article_candidates(selected: DataFrame, feed: str) -> DataFrame:
    """Article candidates of one feed's selected responses, before the per-URL choice."""
    found = {"newsapi": newsapi_candidates, "worldnews": worldnews_candidates}[feed](selected)
    return found.where(F.col("url").isNotNull())


def fetch_run_summary(responses: DataFrame) -> DataFrame:
    """Per run: feed, distinct and successful responses, path used and articles received."""
    unique = distinct_responses(responses).withColumn("_primary_ok", _primary_ok())
    ok = F.col("status") == 200
    chosen = F.when(F.col("_primary_ok"), F.col("is_primary") & ok).otherwise(~F.col("is_primary") & ok)
    texts = F.when(F.col("feed") == "newsapi", _article_texts("newsapi")).otherwise(_article_texts("worldnews"))
    elements = F.when(chosen & texts.isNotNull(), F.size(texts)).otherwise(F.lit(0))
    per_run = unique.groupBy("run_id").agg(
        F.first("feed").alias("feed"),
        F.min("fetched_at").alias("started_at"),
        F.count(F.lit(1)).alias("responses"),
        F.count_if(ok).alias("successful"),
        F.max(F.col("_primary_ok").cast("int")).alias("_p"),
        F.max((~F.col("is_primary") & ok).cast("int")).alias("_f"),
        F.sum(elements).cast("bigint").alias("articles"),
    )
    used = F.when(F.col("_p") == 1, "primary").when(F.col("_f") == 1, "fallback").otherwise("none")
    return per_run.select("run_id", "feed", "responses", "successful", used.alias("used"), "articles", "started_at")


def feed_health_by_day(responses: DataFrame) -> DataFrame:
    """Per feed and UTC day a run started: runs, responses, successes, fallback runs, articles.

    Built on the per-run summary (one aggregate per run), then rolled up by
    day: both steps are hash aggregates over small keys.
    """
    runs = fetch_run_summary(responses)
    day = F.date_from_unix_date(F.floor(F.unix_micros("started_at") / F.lit(86_400_000_000)).cast("int"))
    return runs.groupBy("feed", day.alias("date")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum("responses").cast("bigint").alias("responses"),
        F.sum("successful").cast("bigint").alias("successful"),
        F.count_if(F.col("used") == "fallback").alias("fallback_runs"),
        F.count_if(F.col("used") == "none").alias("failed_runs"),
        F.sum("articles").cast("bigint").alias("articles"),
    )
