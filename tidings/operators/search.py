"""Batch answers to saved dashboard searches.

A saved search selects articles by three facet lists, an optional
case-insensitive pattern and an optional date range. Answering every search
by pairing it with every article would cost searches x articles; instead:

1. each distinct pattern is compiled once, as a literal ``rlike`` in one
   projection over the articles (patterns are processed in passes of at most
   ``PATTERNS_PER_PASS``), and every article emits one row per pattern it
   matches, plus one row for "no pattern";
2. those rows are counted per (pattern, feed, category, country, date) and
   rolled up with grouping sets, where a null facet means "any value";
3. each search is expanded to the facet cells it selects (a null list becomes
   the "any value" cell) and equi-joined to the counted cells; the date range
   is applied to the per-day counts carried in each cell.

The articles are read once per pass, the join is on exact keys, and nothing
larger than one pass of pattern strings reaches the driver.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import case_insensitive
from ..functions.times import utc_date
from .filters import pattern_compiles, search_text

PATTERNS_PER_PASS = 256
FACETS = ("source_system", "category", "country")
LIST_OF = {"source_system": "sources", "category": "categories", "country": "countries"}


def _pattern_passes(searches: DataFrame):
    """Distinct non-null patterns, streamed from the executors in passes."""
    distinct = searches.where(F.col("pattern").isNotNull()).select("pattern").distinct()
    rows = (r.pattern for r in distinct.toLocalIterator())
    while True:
        chunk = list(itertools.islice(rows, PATTERNS_PER_PASS))
        if not chunk:
            return
        yield chunk


def _matched_cells(display: DataFrame, patterns: list[str], first_id: int, with_no_pattern: bool) -> DataFrame:
    hits = [F.when(F.col("search_text").rlike(case_insensitive(p)), F.lit(first_id + i)) for i, p in enumerate(patterns)]
    if with_no_pattern:
        hits = [F.lit(-1), *hits]
    ids = F.filter(F.array(*hits), lambda x: x.isNotNull())
    return display.select(F.explode(ids).alias("pattern_id"), *FACETS, "date")


def saved_search_counts(display: DataFrame, searches: DataFrame) -> DataFrame:
    """(search_id, status, articles) for every saved search.

    status is 'invalid_pattern' when the pattern does not compile (Java
    syntax), else 'inverted_range' when start_date > end_date, else 'ok';
    articles is null unless the status is 'ok'.
    """
    spark = display.sparkSession
    dated = display.select(*FACETS, utc_date(F.col("published_at")).alias("date"), search_text("all").alias("search_text"))

    # Pattern ids: -1 stands for "no pattern" and rides along with the first
    # pass, so a batch with few patterns reads the articles once; invalid
    # patterns get no id.
    valid, invalid, matched = [], [], []
    for chunk in _pattern_passes(searches):
        good = [p for p in chunk if pattern_compiles(spark, p)]
        invalid.extend(p for p in chunk if p not in good)
        if good or not matched:
            matched.append(_matched_cells(dated, good, len(valid), with_no_pattern=not matched))
            valid.extend(good)
    if not matched:
        matched.append(_matched_cells(dated, [], 0, with_no_pattern=True))
    hits = matched[0]
    for extra in matched[1:]:
        hits = hits.unionByName(extra)

    per_day = hits.groupBy("pattern_id", *FACETS, "date").agg(F.count(F.lit(1)).alias("n"))
    sets = [["pattern_id", "date", *combo] for r in range(len(FACETS) + 1) for combo in itertools.combinations(FACETS, r)]
    cells = (
        per_day.groupingSets(sets, "pattern_id", "date", *FACETS)
        .agg(F.sum("n").alias("n"))
        .groupBy("pattern_id", *FACETS)
        .agg(F.collect_list(F.struct("date", "n")).alias("days"))
    )

    pattern_ids = spark.createDataFrame(
        [(p, i) for i, p in enumerate(valid)], "pattern string, pattern_id int"
    ) if valid else spark.createDataFrame([], "pattern string, pattern_id int")
    status = (
        F.when(F.col("pattern").isin(*invalid), F.lit("invalid_pattern"))
        if invalid
        else F.lit(None).cast("string")
    )
    inverted = F.col("start_date").isNotNull() & F.col("end_date").isNotNull() & (F.col("start_date") > F.col("end_date"))
    status = F.coalesce(status, F.when(inverted, F.lit("inverted_range")), F.lit("ok"))
    rated = searches.withColumn("status", status)

    ok = rated.where(F.col("status") == "ok").join(F.broadcast(pattern_ids), "pattern", "left")
    ok = ok.withColumn("pattern_id", F.coalesce(F.col("pattern_id"), F.lit(-1)))
    for facet in FACETS:
        # Null elements never match and repeated elements count once.
        values = F.array_distinct(F.array_compact(F.col(LIST_OF[facet])))
        # A null list selects the rolled-up "any value" cell (null facet).
        any_value = F.array(F.lit(None).cast("string"))
        ok = ok.withColumn(facet, F.explode(F.when(F.col(LIST_OF[facet]).isNull(), any_value).otherwise(values)))
    joined = ok.join(
        cells,
        [ok[k].eqNullSafe(cells[k]) for k in ("pattern_id", *FACETS)],
    ).select(ok["search_id"], ok["start_date"], ok["end_date"], cells["days"])
    in_range = F.filter(
        "days",
        lambda d: (F.col("start_date").isNull() | (d["date"] >= F.col("start_date")))
        & (F.col("end_date").isNull() | (d["date"] <= F.col("end_date"))),
    )
    partial = joined.select(
        "search_id",
        F.aggregate(in_range, F.lit(0).cast("bigint"), lambda acc, d: acc + d["n"]).alias("n"),
    )
    totals = partial.groupBy("search_id").agg(F.sum("n").alias("matched"))
    answered = rated.join(totals, "search_id", "left")
    return answered.select(
        "search_id",
        "status",
        F.when(F.col("status") == "ok", F.coalesce(F.col("matched"), F.lit(0)).cast("bigint")).alias("articles"),
    )
