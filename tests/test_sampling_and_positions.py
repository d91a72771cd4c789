"""Laws of sampling, splitting and distributed row numbering."""

from __future__ import annotations

import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from tidings.operators import sampling
from tidings.operators.dedup import keep_first, with_position


def _labelled(spark):
    # One dominant class, a few medium ones and a tiny one.
    rows = [(f"u{i}", f"text {i}", "big") for i in range(700)]
    rows += [(f"m{i}", f"text {i}", f"mid{i % 3}") for i in range(90)]
    rows += [(f"s{i}", f"text {i}", "small") for i in range(5)]
    return spark.createDataFrame(rows, "url string, text string, label string").repartition(7)


def test_cap_per_class_keeps_min_of_cap_and_count(spark):
    df = _labelled(spark)
    capped = sampling.cap_per_class(df, "label", 200, 42)
    counts = {r.label: r["count"] for r in capped.groupBy("label").count().collect()}
    assert counts == {"big": 200, "mid0": 30, "mid1": 30, "mid2": 30, "small": 5}
    assert capped.join(df, "url", "left_anti").count() == 0
    again = sampling.cap_per_class(df, "label", 200, 42)
    assert sorted(r.url for r in capped.collect()) == sorted(r.url for r in again.collect())


def test_stratified_split_quotas_and_cover(spark):
    df = _labelled(spark)
    split = sampling.stratified_split(df, "label", 0.3, 42)
    assert split.count() == df.count()
    assert split.select("url").distinct().count() == df.count()
    tests = split.where(F.col("split") == "test")
    assert tests.count() == math.ceil(0.3 * df.count())
    per = {r.label: r["count"] for r in tests.groupBy("label").count().collect()}
    sizes = {r.label: r["count"] for r in df.groupBy("label").count().collect()}
    for label, n in sizes.items():
        assert abs(per.get(label, 0) - 0.3 * n) < 1


def test_with_position_matches_a_single_window(spark):
    df = spark.range(0, 500).select((F.col("id") * 7 % 113).alias("k"), F.col("id")).repartition(5)
    order = [F.col("k").desc(), F.col("id").asc()]
    got = {(r.k, r.id): r.position for r in with_position(df, order).collect()}
    want = {(r.k, r.id): r.p for r in df.select("k", "id", F.row_number().over(Window.orderBy(*order)).alias("p")).collect()}
    assert got == want


def test_keep_first_uses_order_and_groups_nulls(spark):
    df = spark.createDataFrame(
        [("a", 2, "late"), ("a", 1, "early"), (None, 5, "n5"), (None, 3, "n3")], "key string, pos int, v string"
    ).repartition(3)
    got = {r.key: r.v for r in keep_first(df, ["key"], ["pos"]).collect()}
    assert got == {"a": "early", None: "n3"}
