"""Explorer jobs: display tables, facet filters, searches and their summaries.

Each public function takes ``(spark, tables_dir)`` plus optional parameters
and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import aggregates, display, filters, search, timeseries
from ..operators.labelling import first_match_country
from ..schema import CLEAN_COLUMNS, DISPLAY_COLUMNS
from ..session import new_work_folder
from ..sources import sinks, tables
from .landing import cleaned_articles

# Pattern used by the article search when none is given: the Gaza and
# Palestine stories the focus dashboard follows.
DEFAULT_SEARCH_PATTERN = "gaza|palestine"
# Date range used by the date filter when none is given: the last month of
# the collection window.
DEFAULT_RANGE = (dt.date(2026, 4, 1), dt.date(2026, 4, 30))


def display_articles(spark: SparkSession, tables_dir: str, columns=DISPLAY_COLUMNS) -> DataFrame:
    """Standard display rows, limited to ``columns`` (url always included)."""
    return display.normalize_standard(cleaned_articles(spark, tables_dir, columns))


def focus_articles(spark: SparkSession, tables_dir: str, columns=DISPLAY_COLUMNS) -> DataFrame:
    return display.normalize_focus(cleaned_articles(spark, tables_dir, columns))


# Columns a dashboard selection reads: facets, search text and publish time.
SELECTION_COLUMNS = ("source_system", "category", "country", "title", "description", "published_at")


def columns_read(selection: dict) -> list[str]:
    """The columns that one selection reads; titles and descriptions only when it has a pattern."""
    return [c for c in SELECTION_COLUMNS if selection.get("pattern") is not None or c not in ("title", "description")]


def normalize_for_display_standard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned articles with display defaults, stripped text and resolved country."""
    return display_articles(spark, tables_dir)


def normalize_for_display_focus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned articles normalised for the focus-country dashboard."""
    return focus_articles(spark, tables_dir)


def resolve_country_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display country of every landed row, chosen by its file's header."""
    return display.resolve_country_by_header(tables.landed_rows(spark, tables_dir))


def select_articles(
    rows: DataFrame,
    sources: Sequence[str] | None = None,
    categories: Sequence[str] | None = None,
    countries: Sequence[str] | None = None,
    pattern: str | None = None,
    start_date: dt.date | None = None,
    end_date: dt.date | None = None,
) -> DataFrame:
    """Apply one dashboard selection: facets, text pattern and date range."""
    rows = filters.filter_facets(rows, sources, categories, countries)
    if pattern is not None:
        rows = filters.search_articles(rows, pattern)
    if start_date is not None or end_date is not None:
        rows = filters.filter_date_range(rows, start_date, end_date)
    return rows


def explore_overview_kpis(spark: SparkSession, tables_dir: str, **selection) -> DataFrame:
    """Articles, feeds, domains and countries among the selected display articles."""
    return aggregates.overview_kpis(select_articles(display_articles(spark, tables_dir, [*columns_read(selection), "domain"]), **selection))


def saved_search_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status and matching-article count of every saved search, in one batch."""
    return search.saved_search_counts(display_articles(spark, tables_dir, SELECTION_COLUMNS), tables.saved_searches(spark, tables_dir))


def search_articles(spark: SparkSession, tables_dir: str, pattern: str = DEFAULT_SEARCH_PATTERN, fields: str = "all") -> DataFrame:
    """Display articles whose search text matches ``pattern`` (case-insensitive)."""
    return filters.search_articles(display_articles(spark, tables_dir, ["title", "description", "category", "country"]), pattern, fields).select("url", "title")


def filter_date_range(
    spark: SparkSession, tables_dir: str, start_date: dt.date = DEFAULT_RANGE[0], end_date: dt.date = DEFAULT_RANGE[1]
) -> DataFrame:
    """Cleaned articles published within an inclusive range of UTC dates."""
    return filters.filter_date_range(cleaned_articles(spark, tables_dir, ["published_at"]), start_date, end_date).select("url", "published_at")


def focus_country_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article counts of the focus countries present."""
    return aggregates.focus_country_summary(focus_articles(spark, tables_dir, ["country"]))


def filter_focus_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Focus-country articles, or all articles when none is present."""
    return filters.filter_focus_countries(focus_articles(spark, tables_dir, ["country"])).select("url", "country")


def facet_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selectable values of each dashboard facet."""
    return aggregates.facet_values(display_articles(spark, tables_dir, ["source_system", "category", "country"]))


def top_values(spark: SparkSession, tables_dir: str, col: str = "domain", k: int = 10) -> DataFrame:
    """The k most frequent values of a display column, ranked."""
    from ..operators.ordering import top_values as rank_values

    return rank_values(display_articles(spark, tables_dir, [col]), col, k)


def weekly_counts(spark: SparkSession, tables_dir: str, keys: Sequence[str] = ()) -> DataFrame:
    """Articles per Monday-to-Sunday week, labelled by its Sunday, zero-filled."""
    return timeseries.weekly_counts(display_articles(spark, tables_dir, ["published_at", *keys]), keys)


def article_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The explorer's article table."""
    return display.article_listing(display_articles(spark, tables_dir, display.LISTING_COLUMNS))


def export_filtered_articles_job(spark: SparkSession, tables_dir: str, out_root: str, **selection) -> DataFrame:
    """Write the selected articles as CSV files that replace the last export in ``out_root``; returns them as read back."""
    rows = select_articles(display.normalize_standard(cleaned_articles(spark, tables_dir), CLEAN_COLUMNS), **selection)
    return sinks.read_export(spark, sinks.write_export(rows, out_root), rows.schema)


def export_filtered_articles(spark: SparkSession, tables_dir: str, **selection) -> DataFrame:
    """The twelve columns of every selected article, exported to a fresh folder and read back."""
    return export_filtered_articles_job(spark, tables_dir, new_work_folder(spark, "export"), **selection)


def country_rule_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of (display country, first-match rule country) pairs.

    Both sides derive from the same cleaned rows, so the pair is computed in
    one projection instead of a join by URL.
    """
    shown = display_articles(spark, tables_dir, ["title", "description", "country"])
    labelled = shown.select(
        F.col("country").alias("given_country"),
        first_match_country(F.col("title"), F.col("description")).alias("rule_country"),
    )
    return aggregates.country_rule_agreement(labelled)


def explore(
    rows: DataFrame,
    selection: dict | None = None,
    series: str = "weekly",
    top_k: int = 10,
) -> dict[str, DataFrame]:
    """The explorer job: filter once, then every panel from the same rows.

    Returns the panels as named DataFrames: kpis, source_counts,
    category_counts, country_counts, series, top_domains, focus_summary and
    listing. The filtered rows are written once, and all panels read them.
    """
    from ..operators.ordering import top_values as rank_values

    chosen = sinks.stored(select_articles(rows, **(selection or {})), "explorer")
    return {
        "kpis": aggregates.overview_kpis(chosen),
        "source_counts": aggregates.value_counts(chosen, "source_system"),
        "category_counts": aggregates.value_counts(chosen, "category"),
        "country_counts": aggregates.value_counts(chosen, "country"),
        "series": timeseries.weekly_counts(chosen) if series == "weekly" else timeseries.daily_counts_dense(chosen),
        "top_domains": rank_values(chosen, "domain", top_k),
        "focus_summary": aggregates.focus_country_summary(chosen),
        "listing": display.article_listing(chosen),
    }


def explore_dashboard(spark: SparkSession, tables_dir: str, series: str = "weekly", **selection) -> DataFrame:
    """All explorer panels for one selection, as one long table.

    Columns: panel, label, day, articles. KPI names, facet values, domains
    and focus countries go in ``label``; series points in ``day``.
    """
    panels = explore(display_articles(spark, tables_dir, [*display.LISTING_COLUMNS, *columns_read(selection)]), selection, series)
    kpis = panels["kpis"].unpivot([], ["articles", "sources", "domains", "countries"], "label", "articles")
    parts = [kpis.select(F.lit("kpis").alias("panel"), "label", F.lit(None).cast("date").alias("day"), "articles")]
    for name in ("source_counts", "category_counts", "country_counts"):
        parts.append(panels[name].select(F.lit(name).alias("panel"), F.col("value").alias("label"), F.lit(None).cast("date").alias("day"), "articles"))
    day_col = "week_end" if series == "weekly" else "date"
    parts.append(panels["series"].select(F.lit("series").alias("panel"), F.lit(None).cast("string").alias("label"), F.col(day_col).alias("day"), "articles"))
    parts.append(panels["top_domains"].select(F.lit("top_domains").alias("panel"), F.col("value").alias("label"), F.lit(None).cast("date").alias("day"), "articles"))
    parts.append(panels["focus_summary"].select(F.lit("focus_summary").alias("panel"), F.col("country").alias("label"), F.lit(None).cast("date").alias("day"), "articles"))
    listed = panels["listing"].agg(F.count(F.lit(1)).alias("articles"))
    parts.append(listed.select(F.lit("listing").alias("panel"), F.lit("rows").alias("label"), F.lit(None).cast("date").alias("day"), "articles"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
