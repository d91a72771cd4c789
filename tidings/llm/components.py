"""Connected components of links that no single machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..session import new_work_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared checkpoint folder and read it back.

    Cuts the lineage in a way that survives the loss of any executor.
    """
    spark = df.sparkSession
    path = new_work_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Alternates two steps until nothing changes: every node links its larger
    neighbours, then its smaller ones, to the smallest node it knows. Chains
    shorten by half or better each time. Minima are aggregated before the
    shuffle, so a node with very many links stays spread over tasks. Links with
    a null end are ignored; an empty table gives no rows.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = stored(edges.where("a <> b").distinct(), "links")
    seen = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        known = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.join(known, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = larger.where("a <> b").distinct()
        known = edges.groupBy("a").agg(F.min("b").alias("low"))
        smaller = edges.join(known, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(smaller.union(known).where("a <> b").distinct(), "links")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.col("b").cast("double"))).first()
        if state == seen:
            break
        seen = state
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
