"""Keyword rule dictionaries and the column expressions that apply them.

A rule dictionary is an ordered mapping from label to keywords. Keywords are
tested as plain substrings of the lower-cased text, so short keywords also
hit inside longer words ('ai' in 'said', 'usa' in 'thousand'); that is the
intended behaviour of these rules. Every rule is made of built-in functions.
Scores loop over a list of keywords: a term for each of them would make one
method too long for the JVM to compile.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

Rules = Mapping[str, Sequence[str]]

# Country rules of the feed ingester, tried in this order; the first label
# with any keyword in the text wins.
FIRST_MATCH_COUNTRY_RULES: Rules = {
    "Pakistan": ["pakistan"],
    "India": ["india"],
    "China": ["china"],
    "Turkey": ["turkey"],
    "Iran": ["iran"],
    "Israel": ["israel"],
    "Palestine": ["gaza", "palestine"],
    "Ukraine": ["ukraine"],
    "Russia": ["russia"],
    "Syria": ["syria"],
    "United States": ["usa", "united states", "america", "washington"],
}

# Topic categories of the learning dashboard; the score of a category is the
# number of its keywords present, ties go to the earlier category.
CATEGORY_RULES: Rules = {
    "geopolitics": ["war", "election", "government", "china", "russia", "gaza", "ukraine", "minister", "border"],
    "technology": ["ai", "technology", "software", "data", "app", "cyber", "chip", "robot"],
    "weather": ["weather", "rain", "storm", "flood", "climate", "temperature", "forecast"],
    "business": ["market", "stock", "economy", "finance", "bank", "inflation", "business", "trade"],
    "health": ["health", "doctor", "covid", "vaccine", "disease", "hospital"],
    "sports": ["cricket", "football", "match", "team", "player", "tournament"],
    "entertainment": ["movie", "film", "music", "actor", "celebrity"],
}

# Country scoring rules of the learning dashboard, scored like the categories.
# Nested keywords both count ('pakistani' hits 'pakistan' and 'pakistani').
SCORED_COUNTRY_RULES: Rules = {
    "Pakistan": [
        "pakistan", "pakistani", "islamabad", "lahore", "karachi",
        "peshawar", "quetta", "punjab", "sindh", "kpk", "balochistan",
        "pti", "pml-n", "ppp", "imran khan", "shehbaz", "bilawal",
    ],
    "India": ["india", "indian", "delhi", "mumbai", "modi", "bjp"],
    "United States": ["united states", "america", "american", "washington", "trump", "biden"],
    "United Kingdom": ["united kingdom", "britain", "british", "london"],
    "China": ["china", "chinese", "beijing"],
    "Russia": ["russia", "russian", "moscow"],
    "Ukraine": ["ukraine", "ukrainian", "kyiv"],
    "Iran": ["iran", "iranian", "tehran"],
    "Israel": ["israel", "israeli", "tel aviv"],
    "Gaza": ["gaza", "hamas", "palestine", "palestinian"],
}


def _hits(text: Column, keyword: str) -> Column:
    return text.contains(F.lit(keyword))


def first_match_label(text: Column, rules: Rules, default: str) -> Column:
    """First label in rule order with any keyword in ``text``; else ``default``.

    ``text`` must already be lower-cased.
    """
    expr = None
    for label, keywords in rules.items():
        cond = None
        for kw in keywords:
            cond = _hits(text, kw) if cond is None else cond | _hits(text, kw)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def matching_labels(text: Column, rules: Rules) -> Column:
    """All labels with any keyword in ``text``, in alphabetical order.

    ``text`` must already be lower-cased.
    """
    found = [F.when(reduce(or_, (_hits(text, kw) for kw in rules[label])), F.lit(label)) for label in sorted(rules)]
    return F.array_compact(F.array(*found))


def keyword_score(text: Column, keywords: Sequence[str]) -> Column:
    """Number of distinct keywords occurring in ``text`` (each counted once)."""
    return F.size(F.filter(F.array(*map(F.lit, dict.fromkeys(keywords))), lambda keyword: F.contains(text, keyword)))


def best_score_label(text: Column, rules: Rules, default: str) -> Column:
    """Label with the highest keyword score, ties to the earlier label.

    An all-zero score gives ``default``. ``text`` must already be lower-cased
    (ideally a column computed once). Each label becomes a struct
    (-score, rule rank, label) and the smallest struct wins, so every score
    is evaluated once; a default struct at -0.5 wins only when all scores are 0.
    """
    entries = [
        F.struct(
            (-keyword_score(text, kws)).cast("double").alias("neg_score"),
            F.lit(rank).alias("rank"),
            F.lit(label).alias("label"),
        )
        for rank, (label, kws) in enumerate(rules.items())
    ]
    fallback = F.struct(F.lit(-0.5).alias("neg_score"), F.lit(len(entries)).alias("rank"), F.lit(default).alias("label"))
    return F.array_min(F.array(*entries, fallback))["label"]
