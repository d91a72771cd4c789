"""What the news turns to: rising headline terms, countries named together, and days on which a country is in the news."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.rules import FIRST_MATCH_COUNTRY_RULES, Rules, matching_labels
from ..functions.text import title_and_description
from ..functions.times import utc_date
from ..sources.sinks import stored
from .terms import term_arrays
from .timeseries import week_ending_sunday


def trending_terms(clean: DataFrame, k: int = 10) -> DataFrame:
    """(week_end, rank, term, articles, previous, change): the ``k`` title terms that rose most each week.

    Terms are unigrams and bigrams without stop words, counted once an article.
    ``change`` is the term's share of the week's articles minus its share in the
    calendar week before; weeks without articles in the week before give no rows,
    and neither do terms that did not rise. Both shares have the same two totals
    within a week, so terms rank by whole numbers, free of rounding.
    """
    week = week_ending_sunday(utc_date(F.col("published_at")))
    titles = term_arrays(clean.select(week.alias("week_end"), "title"), text_col="title")
    # the null term of every article counts all articles of a week
    each = titles.select("week_end", F.explode(F.array_append(F.array_distinct("terms"), F.lit(None).cast("string"))).alias("term"))
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    now = F.struct("week_end", one.alias("articles"), none.alias("previous"))
    next_week = F.struct(F.date_add("week_end", 7).alias("week_end"), none.alias("articles"), one.alias("previous"))
    counted = each.select("term", F.inline(F.array(now, next_week))).groupBy("week_end", "term")
    counted = stored(counted.agg(F.sum("articles").alias("articles"), F.sum("previous").alias("previous")), "terms")

    totals = counted.where("term is null and articles > 0 and previous > 0")
    totals = totals.select("week_end", F.col("articles").alias("_all"), F.col("previous").alias("_all_before"))
    whole = "decimal(19,0)"
    rise = F.col("articles").cast(whole) * F.col("_all_before").cast(whole) - F.col("previous").cast(whole) * F.col("_all").cast(whole)
    rising = counted.where("term is not null").join(totals, "week_end").withColumn("_rise", rise).where("_rise > 0")
    rank = F.row_number().over(Window.partitionBy("week_end").orderBy(F.col("_rise").desc(), "term"))
    change = F.col("articles") / F.col("_all") - F.col("previous") / F.col("_all_before")
    return rising.withColumn("rank", rank).where(F.col("rank") <= k).select("week_end", "rank", "term", "articles", "previous", change.alias("change"))


def mentioned_countries(clean: DataFrame, *columns: str, rules: Rules = FIRST_MATCH_COUNTRY_RULES) -> DataFrame:
    """``columns`` of every article with ``countries``: those with a keyword in its title or description, alphabetically."""
    texts = clean.select(*columns, F.lower(title_and_description(F.col("title"), F.col("description"))).alias("_text"))
    return texts.select(*columns, matching_labels(F.col("_text"), rules).alias("countries"))


def country_co_mentions(clean: DataFrame, rules: Rules = FIRST_MATCH_COUNTRY_RULES) -> DataFrame:
    """(week_end, country_a, country_b, articles): articles of a week that mention both countries.

    An article mentions every country that has a keyword in its title or
    description. Pairs are formed within the article, alphabetically earlier
    name first, so an article with n countries adds one to n * (n - 1) / 2 pairs.
    """
    named = mentioned_countries(clean, "published_at", rules=rules).where(F.size("countries") > 1)
    later = F.slice("countries", F.col("_place") + 2, F.size("countries"))
    pairs = named.select("*", F.posexplode("countries").alias("_place", "country_a")).select("published_at", "country_a", F.explode(later).alias("country_b"))
    week = week_ending_sunday(utc_date(F.col("published_at")))
    return pairs.groupBy(week.alias("week_end"), "country_a", "country_b").agg(F.count(F.lit(1)).alias("articles"))


def news_spikes(clean: DataFrame, days: int = 7, k: int = 5, rules: Rules = FIRST_MATCH_COUNTRY_RULES) -> DataFrame:
    """(date, country, articles, usual, terms): dates on which a country has far more articles than usual.

    ``usual`` is the mean over the ``days`` dates before, zeros included. A date
    is a spike if it exceeds that by more than three population standard
    deviations; the first ``days`` dates of the table are none. ``terms`` are up
    to ``k`` title terms whose share of the country's articles rose most against
    those dates together. All comparisons are between whole numbers, and only
    titles around spikes are split into terms.
    """
    dated = clean.withColumn("date", utc_date(F.col("published_at")))
    named = stored(mentioned_countries(dated, "date", "title", rules=rules), "mentions")
    by_country = named.select("date", "title", F.explode("countries").alias("country"))

    # each date's count also goes to the dates after it, as part of what is usual there
    counts = by_country.groupBy("country", "date").agg(F.count(F.lit(1)).alias("n"))
    none = F.lit(0).cast("long")
    today = F.struct("date", F.col("n").alias("articles"), none.alias("total"), none.alias("squares"))
    ahead = [
        F.struct(F.date_add("date", day).alias("date"), none.alias("articles"), F.col("n").alias("total"), (F.col("n") * F.col("n")).alias("squares"))
        for day in range(1, days + 1)
    ]
    levels = counts.select("country", F.inline(F.array(today, *ahead))).groupBy("country", "date")
    levels = levels.agg(*(F.sum(name).cast("decimal(19,0)").alias(name) for name in ("articles", "total", "squares")))
    excess = days * F.col("articles") - F.col("total")
    far = (excess > 0) & (excess * excess > 9 * (days * F.col("squares") - F.col("total") * F.col("total")))
    settled = F.col("date") >= F.date_add(named.select(F.min("date")).scalar(), days)
    spikes = stored(levels.where(far & settled).select("country", "date", F.col("articles").cast("long"), (F.col("total").cast("long") / days).alias("usual")), "spikes")

    around = spikes.select("country", F.col("date").alias("_spike"), F.explode(F.sequence(F.date_sub("date", days), "date")).alias("date"))
    titles = term_arrays(by_country.join(around, ["country", "date"]), text_col="title")
    # the null term of every article counts all of them
    each = titles.select("country", "_spike", "date", F.explode(F.array_append(F.array_distinct("terms"), F.lit(None).cast("string"))).alias("term"))
    on_date = F.col("date") == F.col("_spike")
    shares = each.groupBy("country", "_spike", "term").agg(F.count_if(on_date).alias("_now"), F.count_if(~on_date).alias("_before"))
    spike = Window.partitionBy("country", "_spike")
    all_now, all_before = (F.max(F.when(F.col("term").isNull(), F.col(name))).over(spike) for name in ("_now", "_before"))
    whole = "decimal(19,0)"
    rise = F.col("_now").cast(whole) * F.greatest("_all_before", F.lit(1)).cast(whole) - F.col("_before").cast(whole) * F.col("_all_now").cast(whole)
    rising = shares.withColumns({"_all_now": all_now, "_all_before": all_before}).where("term is not null").withColumn("_rise", rise).where("_rise > 0")
    ranked = rising.withColumn("_rank", F.row_number().over(spike.orderBy(F.col("_rise").desc(), "term"))).where(F.col("_rank") <= k)
    best = ranked.groupBy("country", F.col("_spike").alias("date")).agg(F.sort_array(F.collect_list(F.struct("_rank", "term")))["term"].alias("terms"))
    found = spikes.join(best, ["country", "date"], "left")
    return found.select("date", "country", "articles", "usual", F.coalesce("terms", F.array().cast("array<string>")).alias("terms"))
