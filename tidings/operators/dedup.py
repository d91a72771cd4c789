"""Deduplication and row numbering that stay distributed under key skew.

``keep_first`` picks one row per key as the minimum of a struct that leads
with the ordering columns. Unlike ``row_number()`` over a window, this is an
aggregate with a map-side partial step: a key that holds a third of all rows
(a null URL, a wire-service host) is reduced to one row per map task before
the shuffle, so no reducer ever receives the whole hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """One row per distinct ``keys`` value: the row that is first by ``order``.

    Null key values form one group of their own. ``order`` must be non-null;
    rows tied on it must be equal copies for the result to be deterministic.
    The output has the columns of ``df`` in their original order.
    """
    payload = [c for c in df.columns if c not in keys]
    packed = F.struct(
        *[_as_col(o).alias(f"_o{i}") for i, o in enumerate(order)],
        F.struct(*payload).alias("_row"),
    )
    firsts = df.groupBy(*keys).agg(F.min(packed).alias("_first"))
    return firsts.select(*[F.col(k) for k in keys], *[F.col(f"_first._row.{c}").alias(c) for c in payload]).select(
        *df.columns
    )


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number all rows 1..n in ``order`` (a total order) without a single-task window.

    The rows are range-partitioned and sorted, materialised once in the
    session's checkpoint folder, and each row's position is its offset inside
    its partition plus the sizes of all earlier partitions. Only one count per
    partition is brought together, so the work stays spread over the cluster
    however many rows there are.
    """
    spark = df.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    tagged = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_start"))
    from pyspark.sql import Window

    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", "_start", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    positioned = tagged.join(F.broadcast(offsets), "_pid").withColumn(
        name, F.col("_offset") + (F.col("_mid") - F.col("_start")) + F.lit(1)
    )
    return positioned.drop("_pid", "_mid", "_start", "_offset")
