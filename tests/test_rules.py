"""Rule labelling: substring semantics, rule order and tie-breaking."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidings.operators import labelling


def _label(spark, expr_fn, rows, schema="title string, description string"):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr_fn(F.col("title"), F.col("description"))).collect()]


def test_first_match_follows_rule_order(spark):
    got = _label(spark, labelling.first_match_country, [("India and Pakistan talks", None), ("Gaza ceasefire", ""), ("Nothing here", None)])
    assert got == ["Pakistan", "Palestine", "Other"]


def test_first_match_counts_substrings(spark):
    # 'usa' hides in 'thousand'; case does not matter.
    got = _label(spark, labelling.first_match_country, [("A thousand people", None), ("WASHINGTON budget", None)])
    assert got == ["United States", "United States"]


def test_category_tie_goes_to_earlier_rule(spark):
    # 'Ukraine' hits ukraine (geopolitics), ai (technology) and rain (weather).
    got = _label(spark, labelling.rule_category, [("Ukraine", None), ("", ""), ("Vaccine hospital doctor", "match")])
    assert got == ["geopolitics", "general", "health"]


def test_scored_country_counts_nested_keywords(spark):
    df = spark.createDataFrame([("Pakistani minister in India",), ("no keywords at all",), ("Gaza and Hamas",)], "text string")
    got = [r[0] for r in df.select(labelling.scored_country(F.col("text"))).collect()]
    assert got == ["Pakistan", "Unknown", "Gaza"]


def test_country_for_ml_falls_back_to_stored_country(spark):
    df = spark.createDataFrame([("Unknown", "Iran"), ("Unknown", None), ("India", "Iran")], "inferred string, stored string")
    got = [r[0] for r in df.select(labelling.country_for_ml(F.col("inferred"), F.col("stored"))).collect()]
    assert got == ["Iran", "Unknown", "India"]


def test_labelling_plan_has_no_python_udf(spark):
    df = spark.createDataFrame([("t", "d")], "title string, description string")
    plan = df.select(labelling.rule_category(F.col("title"), F.col("description"))).select("*")._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
