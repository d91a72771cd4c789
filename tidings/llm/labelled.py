"""Labelled texts to fit a classifier on: all of them in shares, or a bounded, balanced sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

FOLDS = 5
SHARE_TEXTS = 4000


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept apart for evaluation: one in FOLDS, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, per_class: int, longest: int = 100_000) -> tuple[list[str], list[int], list[str]]:
    """Texts, labels (0 or 1) and languages of at most ``per_class`` documents of either class.

    Held-out documents, null ids, null labels, null texts and texts of over
    ``longest`` characters take no part, and an id that repeats gives one text.
    The rows are chosen by a hash of the id, so the choice is stable.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    known = known.select("doc_id", F.col(label).cast("int").alias("label")).distinct()
    picks = [known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for value in (0, 1)]
    texts = docs.select("doc_id", "text", "lang").where(F.char_length("text") <= longest)
    chosen = texts.join(F.broadcast(picks[0].union(picks[1])), "doc_id")
    one = chosen.groupBy("doc_id", "label").agg(F.min(F.struct("text", "lang")).alias("_first")).select("doc_id", "label", "_first.*")
    rows = one.orderBy(F.xxhash64("doc_id"), "doc_id", "label").toArrow()
    return rows.column("text").to_pylist(), rows.column("label").to_pylist(), rows.column("lang").to_pylist()


def shares_of_labelled_texts(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """(doc_id, label, text, lang) of all labelled documents, dealt at random into partitions of some thousand texts.

    Held-out documents, null ids, null labels and null texts take no part, and
    an id that repeats gives one text. There are at most as many partitions as
    the session shuffles into.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    known = known.select("doc_id", F.col(label).cast("int").alias("label"))
    parts = min(known.count() // SHARE_TEXTS + 1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    texts = docs.where(F.col("text").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "text", "lang")
    both = texts.repartition(parts, "doc_id").hint("merge").join(known.repartition(parts, "doc_id").distinct(), "doc_id")
    one = both.groupBy("doc_id", "label").agg(F.min(F.struct("text", "lang")).alias("_first"))
    return one.select("doc_id", "label", "_first.*").sortWithinPartitions(F.xxhash64("doc_id"), "label")
