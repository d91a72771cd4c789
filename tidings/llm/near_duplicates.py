"""Groups of near-duplicate texts: an exact Jaccard self-join on word shingles.

Two texts link when the Jaccard similarity of their shingle sets reaches a
threshold; a text's component is everything it reaches over links.

Copies of one set are joined first. Then every set is put under its few first
shingles in a global order: sets that are similar enough must share one of
those (the prefix filter), so no link is lost. Shingles that many texts share
come last in that order, which keeps passages quoted everywhere from bringing
unrelated texts together.

The sets under one shingle are searched with a signature tree, twice. The first
search knows only bitmaps, about a byte per shingle, and joins what may be
similar into clusters. The second has each cluster's shingles and finds the true
links. Groups too large for one task are dealt out as pairs of blocks. Links
form components, which are joined back to all texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..sources.tables import read_table
from .components import connected_components, stored
from .signature_tree import bitmaps, linking_pairs, similar_sets, tree
from .words import mixed, shingles, split_words, text_blocks

COMMON_SHINGLES = 1 << 17
COUNTED_AT_ONCE = 1 << 22
TILE_TOKENS = 1 << 19


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each block of texts: its first row, the texts' distinct shingle hashes (ascending) and how many each has."""
    for block in text_blocks(texts):
        hashes, rows = shingles(split_words(block), size)
        order = np.lexsort((hashes, rows))
        hashes, rows = hashes[order], rows[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
        yield block.first, hashes[new], np.bincount(rows[new], minlength=len(block.offsets) - 1)


def set_names(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit names of each set; equal sets have equal names, empty sets have 0."""
    names = np.zeros((2, len(counts)), np.int64)
    starts = (np.cumsum(counts) - counts)[counts > 0]
    for name, salt in zip(names, (0, 0x5851F42D4C957F2D)):
        if len(starts):
            name[counts > 0] = np.add.reduceat(mixed(hashes ^ np.uint64(salt)), starts).view(np.int64)
    return names[0], names[1]


def lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """An Arrow list array with ``counts[i]`` of the values in row i."""
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def packed(hashes: np.ndarray, counts: np.ndarray) -> pa.Array:
    """A bitmap per set, with about eight bits for each shingle and 512 at least."""
    widths = 1 << np.clip(np.ceil(np.log2(8 * np.maximum(counts, 1))), 9, 20).astype(np.int64)
    starts = np.cumsum(widths) - widths
    flags = np.zeros(widths.sum(), bool)
    flags[np.repeat(starts, counts) + (hashes & np.repeat(widths - 1, counts).astype(np.uint64)).astype(np.int64)] = True
    offsets = np.append(starts, len(flags)) // 8
    return pa.Array.from_buffers(
        pa.binary(), len(counts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.packbits(flags))]
    )


def common_shingles(docs: DataFrame, size: int, most: int = COMMON_SHINGLES) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` widest shared shingles and a weight that grows with how many texts hold them.

    Only shingles that repeat within some million neighbours are reported and
    summed, so little is shuffled. The list decides in which order shingles are
    tried, never which texts link.
    """

    def repeated(batches):
        held, count = [], 0
        for hashes in chain((h for batch in batches for _, h, _ in shingle_sets(batch.column(0), size)), [None]):
            if hashes is not None:
                held.append(hashes)
                count += len(hashes)
            if held and (hashes is None or count >= COUNTED_AT_ONCE):
                distinct, times = np.unique(np.concatenate(held), return_counts=True)
                yield pa.record_batch({"shingle": distinct[times > 1].view(np.int64), "n": times[times > 1]})
                held, count = [], 0

    counted = docs.select("text").mapInArrow(repeated, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    rows = counted.orderBy(F.desc("n"), "shingle").limit(most).toArrow()
    found = rows["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(found)
    return found[order], np.log2(rows["n"].to_numpy()[order]).astype(np.int8)


def described_sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per text: doc_id, n_shingles, a 128-bit name of its set, its bitmap, and the shingles it is put under."""
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, size))

    def describe(batches):
        shared, weights = common.value
        for batch in batches:
            ids = batch.column(0)
            for first, hashes, counts in shingle_sets(batch.column(1), size):
                rows = np.repeat(np.arange(len(counts)), counts)
                starts = np.cumsum(counts) - counts
                set_a, set_b = set_names(hashes, counts)
                weight = np.zeros(len(hashes), np.int8)
                if len(shared):
                    place = np.minimum(np.searchsorted(shared, hashes), len(shared) - 1)
                    weight = np.where(shared[place] == hashes, weights[place], 0)
                order = np.lexsort((hashes, weight, rows))
                prefix = counts - -(-percent * counts // 100) + 1
                early = np.arange(len(hashes)) - starts[rows] < prefix[rows]
                yield pa.record_batch(
                    {
                        "doc_id": ids.slice(first, len(counts)).cast(pa.int64()),
                        "n_shingles": counts.astype(np.int64),
                        "set_a": set_a,
                        "set_b": set_b,
                        "bits": packed(hashes, counts),
                        "keys": lists(hashes[order][early], np.minimum(prefix, counts)),
                    }
                )

    schema = "doc_id long, n_shingles long, set_a long, set_b long, bits binary, keys array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(describe, schema)


def size_class(percent: int) -> Column:
    """A number for each set size, such that sets similar enough differ by one at most."""
    return F.floor(F.log("n_shingles") / math.log(100.1 / percent)).cast("int")


def candidate_groups(sets: DataFrame, percent: int) -> DataFrame:
    """(key, class, set_a): sets of neighbouring size classes that share a shingle they are put under.

    Of several shingles with exactly the same sets, one stays.
    """

    def shared(rows: DataFrame, *by: str) -> DataFrame:
        return rows.groupBy(*by).agg(F.min("set_a").alias("x"), F.max("set_a").alias("y")).where("x <> y").select(*by)

    under = sets.select(F.explode("keys").alias("key"), "set_a", size_class(percent).cast("short").alias("class"))
    found = stored(under.join(shared(under, "key"), "key").distinct(), "groups")
    found = found.withColumn("class", F.explode(F.array("class", F.col("class") + 1)))
    groups = found.join(shared(found, "key", "class"), ["key", "class"])
    contents = groups.groupBy("key", "class").agg(
        F.count("*").alias("n"), F.sum(F.xxhash64("set_a") % (1 << 31)).alias("total"), F.bit_xor(F.xxhash64("set_a")).alias("mix")
    )
    first = contents.groupBy("class", "n", "total", "mix").agg(F.min("key").alias("key")).select("key", "class")
    return groups.join(first, ["key", "class"])


def tiles(groups: DataFrame, by: list[str], amount: str, most: int) -> DataFrame:
    """``groups`` with columns left and right: each group whole, or all pairs of its blocks where ``amount`` sums to over ``most``."""
    sizes = groups.groupBy(*by).agg(F.ceil(F.sum(amount) / most).cast("int").alias("blocks"))
    dealt = groups.join(sizes, by).withColumn("block", F.pmod(F.xxhash64("set_a", F.lit(1)), F.col("blocks")).cast("int"))
    others = F.sequence(F.when(F.col("blocks") > 1, 0).otherwise(1), F.greatest(F.col("blocks") - 1, F.lit(1)))
    pairs = dealt.withColumn("other", F.explode(others)).where("block <> other")
    return pairs.withColumns({"left": F.least("block", "other"), "right": F.greatest("block", "other")}).drop("blocks", "block", "other")


def possible_clusters(sets: DataFrame, percent: int, tile_tokens: int) -> DataFrame:
    """(node, component): sets joined by every pair that their bitmaps and sizes allow to be similar."""

    def may_link(table: pa.Table) -> pa.Table:
        ids, sizes = table.column("set_a").to_numpy(), table.column("n_shingles").to_numpy()
        rows = [np.frombuffer(bits, np.uint64) for bits in table.column("bits").to_pylist()]
        width = min(map(len, rows))
        # a longer bitmap folds onto a shorter one, because a token's bit is its hash modulo the width
        rows = [np.bitwise_or.reduce(row.reshape(-1, width)) for row in rows]
        order, levels = tree(np.stack(rows), sizes)
        a, b = order[np.array(linking_pairs(levels, percent), np.int64).reshape(-1, 2).T]
        return pa.table({"a": ids[a], "b": ids[b]})

    groups = candidate_groups(sets, percent)
    described = sets.select("set_a", "n_shingles", "bits").join(groups.select("set_a").distinct(), "set_a").dropDuplicates(["set_a"])
    tiled = tiles(groups.join(described, "set_a"), ["key", "class"], "n_shingles", 8 * tile_tokens)
    return connected_components(tiled.groupBy("key", "class", "left", "right").applyInArrow(may_link, "a long, b long"))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, tile_tokens: int = TILE_TOKENS) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    Words are runs of characters other than ASCII white space, A-Z read as a-z;
    a text with fewer than ``size`` words is one shingle. ``component_id`` is
    the smallest doc_id among all texts reachable over links of at least
    ``percent`` percent similarity. Null, empty or blank texts have no shingles
    and stay alone. A null doc_id keeps its row and never names a component
    unless no text of its set has an id. Repeated rows are copies of each other;
    other columns are ignored; an empty table gives no rows.
    """
    sets = stored(described_sets(docs, size, percent), "shingles")
    texts = sets.select("doc_id", "n_shingles", "set_a", "set_b")
    named = texts.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"))

    clusters = possible_clusters(sets, percent, tile_tokens).select(F.col("node").alias("set_a"), F.col("component").alias("cluster"))
    clusters = clusters.join(named, "set_a").where("first_id is not null")
    tiled = tiles(clusters, ["cluster"], "n_shingles", tile_tokens)
    wanted = clusters.select("set_a", F.col("first_id").alias("doc_id"))

    def hashed(batches):
        for batch in batches:
            for first, hashes, counts in shingle_sets(batch.column(2), size):
                part = pa.record_batch({"set_a": batch.column(0), "doc_id": batch.column(1)}).slice(first, len(counts))
                part = part.append_column("tokens", lists(hashes, counts))
                # a doc_id that repeats with another text brings that text along
                yield part.filter(pa.array(set_names(hashes, counts)[0] == part.column(0).to_numpy()))

    chosen = docs.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id").select("set_a", "doc_id", "text")
    tokens = chosen.mapInArrow(hashed, "set_a long, doc_id long, tokens array<long>")

    def link(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        column = table.column("tokens").combine_chunks()
        pairs = similar_sets(column.flatten().to_numpy().view(np.uint64), np.diff(column.offsets.to_numpy()), percent)
        a, b = np.array(pairs, np.int64).reshape(-1, 2).T
        return pa.table({"a": ids[a], "b": ids[b]})

    links = tiled.select("cluster", "left", "right", "set_a").join(tokens, "set_a").groupBy("cluster", "left", "right").applyInArrow(link, "a long, b long")
    components = connected_components(links)

    labelled = named.join(components, named.first_id == components.node, "left").select(
        "set_a", "set_b", F.coalesce("component", "first_id").alias("component")
    )
    return texts.join(labelled, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table (five-word shingles, 80 percent)."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
