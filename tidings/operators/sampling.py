"""Seeded per-class sampling and stratified splits.

Randomness is a seeded hash of the row key, so the same seed and input
always give the same rows on any cluster layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .dedup import with_position


def seeded_order(seed: int, key: str = "url"):
    return F.xxhash64(F.lit(seed), F.col(key))


def cap_per_class(df: DataFrame, label: str = "label", n: int = 200, seed: int = 42, key: str = "url") -> DataFrame:
    """At most ``n`` pseudo-randomly chosen rows per label (all rows of smaller labels).

    A row-number filter with a small limit is planned as a window group
    limit: each map task keeps only its n best rows per label before the
    shuffle, so a label holding most rows never reaches one task whole.
    """
    order = Window.partitionBy(label).orderBy(seeded_order(seed, key), F.col(key))
    return df.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= n).drop("_r")


def test_quotas(df: DataFrame, label: str = "label", test: float = 0.3) -> DataFrame:
    """(label, rows, quota): test rows per label by largest remainder.

    Quotas sum to ceil(test * N) and each differs from test * rows by less
    than one. Only one row per label takes part (class counts are small).
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    exact = F.col("rows") * F.lit(test)
    base = counts.withColumn("_base", F.floor(exact).cast("bigint")).withColumn("_rem", exact - F.floor(exact))
    whole = Window.partitionBy()
    total = F.ceil(F.sum("rows").over(whole) * F.lit(test)).cast("bigint")
    extra = total - F.sum("_base").over(whole)
    by_rem = F.row_number().over(Window.orderBy(F.col("_rem").desc(), F.col(label).asc()))
    return base.withColumn("_extra", extra).withColumn("_rank", by_rem).select(
        label, "rows", (F.col("_base") + F.when(F.col("_rank") <= F.col("_extra"), 1).otherwise(0)).alias("quota")
    )


def stratified_split(df: DataFrame, label: str = "label", test: float = 0.3, seed: int = 42, key: str = "url") -> DataFrame:
    """``df`` plus ``split`` ('train' or 'test'), class-proportional, fixed by the seed.

    Each row's rank inside its label comes from one global range-partitioned
    numbering over (label, seeded hash), so a large label is spread over
    many tasks; the rank is the row's position minus the label's first
    position. Rows ranked within the label's quota go to test.
    """
    numbered = with_position(df.withColumn("_h", seeded_order(seed, key)), [F.col(label).asc(), F.col("_h").asc(), F.col(key).asc()], "_pos")
    # Quotas come from the materialised numbering, so the input is read once.
    quotas = test_quotas(numbered, label, test)
    starts = numbered.groupBy(label).agg(F.min("_pos").alias("_start"))
    bounds = starts.join(quotas, label)
    ranked = numbered.join(bounds, label)
    in_test = (F.col("_pos") - F.col("_start")) < F.col("quota")
    return ranked.withColumn("split", F.when(in_test, F.lit("test")).otherwise(F.lit("train"))).drop(
        "_h", "_pos", "_start", "rows", "quota"
    )
