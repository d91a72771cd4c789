"""Rule-based labelling of articles by country and topic.

All labels are column expressions (substring tests on lower-cased text),
so labelling a table is one projection with no Python in the plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.rules import (
    CATEGORY_RULES,
    FIRST_MATCH_COUNTRY_RULES,
    SCORED_COUNTRY_RULES,
    Rules,
    best_score_label,
    first_match_label,
)
from ..functions.text import compose_text, title_and_description


def first_match_country(title: Column, description: Column, rules: Rules = FIRST_MATCH_COUNTRY_RULES) -> Column:
    """First country in rule order whose keyword occurs in title + ' ' + description; else 'Other'."""
    return first_match_label(F.lower(title_and_description(title, description)), rules, "Other")


def rule_category(title: Column, description: Column, rules: Rules = CATEGORY_RULES) -> Column:
    """Topic with the most keywords present in title + ' ' + description; else 'general'."""
    return best_score_label(F.lower(title_and_description(title, description)), rules, "general")


def scored_country(text: Column, rules: Rules = SCORED_COUNTRY_RULES) -> Column:
    """Country with the most keywords present in ``text``; else 'Unknown'."""
    return best_score_label(F.lower(text), rules, "Unknown")


def country_for_ml(inferred: Column, stored: Column) -> Column:
    """The inferred country, or the stored one (null as 'Unknown') when inference found none."""
    return F.when(inferred != "Unknown", inferred).otherwise(F.coalesce(stored, F.lit("Unknown")))


def _lowered(df: DataFrame, text: Column, *keep: str) -> DataFrame:
    """``keep`` columns plus ``_lc``, the lower-cased text, computed once per row."""
    return df.select(*keep, F.lower(text).alias("_lc"))


def label_first_match_country(clean: DataFrame) -> DataFrame:
    rows = _lowered(clean, title_and_description(F.col("title"), F.col("description")), "url")
    return rows.select("url", first_match_label(F.col("_lc"), FIRST_MATCH_COUNTRY_RULES, "Other").alias("label"))


def label_category(clean: DataFrame) -> DataFrame:
    rows = _lowered(clean, title_and_description(F.col("title"), F.col("description")), "url")
    return rows.select("url", best_score_label(F.col("_lc"), CATEGORY_RULES, "general").alias("category"))


def compose(clean: DataFrame) -> DataFrame:
    return clean.select("url", compose_text(F.col("title"), F.col("description")).alias("text"))


def label_country_scored(composed: DataFrame) -> DataFrame:
    rows = _lowered(composed, F.col("text"), "url")
    return rows.select("url", best_score_label(F.col("_lc"), SCORED_COUNTRY_RULES, "Unknown").alias("inferred_country"))


def country_with_fallback(clean: DataFrame) -> DataFrame:
    """(url, inferred_country, country_for_ml) computed from the same rows, no join needed."""
    rows = _lowered(clean, compose_text(F.col("title"), F.col("description")), "url", "country")
    inferred = rows.select("url", "country", best_score_label(F.col("_lc"), SCORED_COUNTRY_RULES, "Unknown").alias("inferred_country"))
    return inferred.select(
        "url", "inferred_country", country_for_ml(F.col("inferred_country"), F.col("country")).alias("country_for_ml")
    )


def label_for_ml(ml_rows: DataFrame) -> DataFrame:
    """The learning dashboard's labelled table.

    ``ml_rows`` come from the ``ml`` display preset (text already composed);
    the category is replaced by the rule category, and the scored and
    fallback countries are added.
    """
    lowered = ml_rows.select(
        "url",
        "published_at",
        "source_system",
        "text",
        "country",
        F.lower(title_and_description(F.col("title"), F.col("description"))).alias("_lc_category"),
        F.lower(F.col("text")).alias("_lc_text"),
    )
    labelled = lowered.select(
        "url",
        "published_at",
        "source_system",
        "text",
        best_score_label(F.col("_lc_category"), CATEGORY_RULES, "general").alias("category"),
        best_score_label(F.col("_lc_text"), SCORED_COUNTRY_RULES, "Unknown").alias("inferred_country"),
        "country",
    )
    return labelled.select(
        "url",
        "published_at",
        "source_system",
        "text",
        "category",
        "inferred_country",
        country_for_ml(F.col("inferred_country"), F.col("country")).alias("country_for_ml"),
    )


def keyword_hits(texts: DataFrame, rules: Rules, first_match: bool) -> DataFrame:
    """(label, keyword, inside_only, decisive) for every keyword found in each lower-cased ``_lc``.

    ``inside_only``: a letter, digit or underscore touches every occurrence, as
    with 'ai' in 'said'. ``decisive``: the text would get another label without
    this keyword, so its label is the text's own and cannot spare a hit.
    """
    word = r"[\p{L}\p{N}_]"

    def listed(rank: int, label: str, keyword: str) -> Column:
        alone = rf"\Q{keyword}\E(?!{word})(?<!{word}\Q{keyword}\E)"  # the keyword first, as most places in a text fail there
        return F.struct(F.lit(rank).alias("rank"), F.lit(label).alias("label"), F.lit(keyword).alias("keyword"), F.lit(alone).alias("alone"))

    every = F.array(*(listed(rank, label, keyword) for rank, (label, keywords) in enumerate(rules.items()) for keyword in keywords))
    hits = F.transform(
        F.filter(every, lambda k: F.contains("_lc", k["keyword"])),
        lambda k: F.struct(k["rank"].alias("rank"), k["label"].alias("label"), k["keyword"].alias("keyword"), (~F.rlike("_lc", k["alone"])).alias("inside_only")),
    )
    found = texts.select(hits.alias("_hits"))

    def missing(rank: int) -> Column:  # fewest first, so more hits are less
        return (-F.size(F.filter("_hits", lambda h: h["rank"] == rank))).alias("score")

    order = (lambda rank: F.signum(missing(rank)).cast("int").alias("score")) if first_match else missing
    scored = found.select("_hits", F.array_sort(F.array(*(F.struct(order(rank), F.lit(rank).alias("rank"), missing(rank).alias("hits")) for rank in range(len(rules))))).alias("_labels"))
    best, second = F.col("_labels")[0], F.col("_labels")[1]
    if first_match:
        needed = best["hits"] == -1
    else:
        needed = (best["score"] == -1) | (F.struct(second["score"], second["rank"]) < F.struct((best["score"] + 1).alias("score"), best["rank"]))
    judged = scored.select("_hits", best["rank"].alias("_best"), needed.alias("_needed"))
    # texts without hits leave after the expansion: a test before it would look for every keyword twice
    return judged.select(F.inline_outer("_hits"), "_best", "_needed").where("keyword is not null").select("label", "keyword", "inside_only", ((F.col("rank") == F.col("_best")) & F.col("_needed")).alias("decisive"))


def keyword_rule_audit(clean: DataFrame) -> DataFrame:
    """(rule_set, label, keyword, articles, inside_only, decisive) for every keyword of the three rule sets.

    ``articles`` counts the articles with the keyword; the other two count those
    in which it only stands inside words, and those whose label hangs on it.
    """
    plain, composed = (text(F.col("title"), F.col("description")) for text in (title_and_description, compose_text))
    sets = [
        ("label_category", CATEGORY_RULES, plain, False),
        ("label_country_scored", SCORED_COUNTRY_RULES, composed, False),
        ("label_first_match_country", FIRST_MATCH_COUNTRY_RULES, plain, True),
    ]
    keywords = [(name, label, keyword) for name, rules, _, _ in sets for label, words in rules.items() for keyword in words]
    listed = clean.sparkSession.createDataFrame(keywords, "rule_set string, label string, keyword string")
    rows = listed.select("*", *(F.lit(0).cast("long").alias(name) for name in ("articles", "inside_only", "decisive")))
    for name, rules, text, first_match in sets:
        hits = keyword_hits(_lowered(clean, text), rules, first_match)
        counts = hits.groupBy(F.lit(name).alias("rule_set"), "label", "keyword").agg(
            F.count(F.lit(1)).alias("articles"), F.count_if("inside_only").alias("inside_only"), F.count_if("decisive").alias("decisive")
        )
        rows = rows.unionByName(counts)
    return rows.groupBy("rule_set", "label", "keyword").agg(*(F.sum(name).alias(name) for name in ("articles", "inside_only", "decisive")))
