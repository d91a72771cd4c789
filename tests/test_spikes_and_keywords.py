"""News spikes and the keyword audit against plain Python. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter
from fractions import Fraction
from statistics import mean

from tests.test_trends import terms_of
from tidings.functions.rules import CATEGORY_RULES, FIRST_MATCH_COUNTRY_RULES, SCORED_COUNTRY_RULES
from tidings.operators import labelling, trends

UTC = dt.timezone.utc
ARTICLES = "published_at timestamp, title string, description string"


def spikes_by_hand(articles):
    named = [(d, t, {c for c, kws in FIRST_MATCH_COUNTRY_RULES.items() if any(k in f"{t} {s}".lower() for k in kws)}) for d, t, s in articles]
    first = min(d for d, _, _ in named)
    for country in FIRST_MATCH_COUNTRY_RULES:
        days = Counter(d for d, _, countries in named if country in countries)
        for day, n in days.items():
            week = [day - dt.timedelta(days=i) for i in range(1, 8)]
            before = [days[d] for d in week]
            variance = Fraction(sum(x * x for x in before), 7) - Fraction(sum(before), 7) ** 2
            excess = n - Fraction(sum(before), 7)
            if day < first + dt.timedelta(days=7) or excess <= 0 or excess**2 <= 9 * variance:
                continue
            now, old = ([terms_of(t) for d, t, countries in named if country in countries and d in dates] for dates in ([day], week))
            shares = {t: Fraction(sum(t in a for a in now), len(now)) - Fraction(sum(t in a for a in old), max(len(old), 1)) for a in now for t in a}
            yield day, country, n, mean(before), sorted((t for t in shares if shares[t] > 0), key=lambda t: (-shares[t], t))[:5]


def test_spikes_match_plain_python(spark):
    draw = random.Random(4)
    first = dt.date(2026, 3, 1)
    titles = ["Iran talks", "IRAN vote storm", "Gaza border", "China market talks", "calm day"]
    articles = [(first + dt.timedelta(days=draw.randrange(25)), draw.choice(titles), draw.choice(["", "india", None])) for _ in range(150)]
    articles += [(first + dt.timedelta(days=day), f"Iran {word} deal", None) for day, word in ((12, "peace"), (3, "early")) for _ in range(25)]
    articles.append((first + dt.timedelta(days=20), "Syria", None))
    rows = [(dt.datetime(d.year, d.month, d.day, 5, tzinfo=UTC), t, s) for d, t, s in articles]
    found = sorted(tuple(r) for r in trends.news_spikes(spark.createDataFrame(rows, ARTICLES)).collect())
    wanted = sorted(spikes_by_hand(articles))
    assert [r[:3] + r[4:] for r in found] == [r[:3] + r[4:] for r in wanted] and len(found) > 2
    assert all(abs(a[3] - b[3]) < 1e-12 for a, b in zip(found, wanted))
    assert trends.news_spikes(spark.createDataFrame([], ARTICLES)).count() == 0


def label_by_hand(text, rules, first_match):
    hits = {label: sum(kw in text for kw in kws) for label, kws in rules.items()}
    if not any(hits.values()):
        return None
    return next(label for label in rules if hits[label]) if first_match else max(rules, key=lambda label: hits[label])


def test_keyword_audit_matches_plain_python(spark):
    draw = random.Random(8)
    words = [kw for rules in (CATEGORY_RULES, SCORED_COUNTRY_RULES, FIRST_MATCH_COUNTRY_RULES) for kws in rules.values() for kw in kws] + ["said", "Rainy", "x", "usage"]
    texts = [(draw.choice([None, " ".join(draw.choices(words, k=2))]), draw.choice(["", " "]).join(draw.choices(words, k=draw.randint(0, 5))).upper()) for _ in range(150)]
    found = labelling.keyword_rule_audit(spark.createDataFrame([(None, *t) for t in texts], ARTICLES)).collect()
    assert len(found) == 116
    sets = {"label_category": CATEGORY_RULES, "label_country_scored": SCORED_COUNTRY_RULES, "label_first_match_country": FIRST_MATCH_COUNTRY_RULES}
    for row in found:
        rules, first_match = sets[row.rule_set], row.rule_set == "label_first_match_country"
        without = {label: [kw for kw in kws if (label, kw) != (row.label, row.keyword)] for label, kws in rules.items()}
        counts = [0, 0, 0]
        for title, description in texts:
            text = f"{(title or '') * (1 + (row.rule_set == 'label_country_scored'))} {description}".lower()
            if row.keyword in text:
                alone = re.search(rf"(?<!\w){re.escape(row.keyword)}(?!\w)", text)
                changes = label_by_hand(text, rules, first_match) != label_by_hand(text, without, first_match)
                counts = [counts[0] + 1, counts[1] + (not alone), counts[2] + changes]
        assert [row.articles, row.inside_only, row.decisive] == counts, row


def test_each_keyword_is_looked_for_once(spark):
    texts = spark.createDataFrame([("storm over gaza",)], "_lc string")
    plan = labelling.keyword_hits(texts, CATEGORY_RULES, False)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("contains(_lc") == 1
