"""Finds benchmark items inside documents by greedy string tiling.

Windows of a few words are hashed by Karp-Rabin and looked up among the
benchmark's windows. Hits on one diagonal form a match; the longest match is
marked first, then the longest that is left of the others, until none is long
enough. Because tiles may lie in any order, an item is found as well when its
sentences were rearranged or other text was put between them.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..sources.tables import read_table
from .words import PUNCTUATION, TextBlock, Words, split_words, text_blocks, windows

BLOCK_CHARS = 8 << 20
MATCHES_AT_ONCE = 1 << 20
LEAK_TYPE = "array<struct<item_id:bigint,n_matched:int,coverage:double,spans:array<struct<begin:int,end:int>>>>"
_ARROW_LEAKS = pa.list_(
    pa.struct(
        [
            ("item_id", pa.int64()),
            ("n_matched", pa.int32()),
            ("coverage", pa.float64()),
            ("spans", pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))),
        ]
    )
)


class Seeds(NamedTuple):
    """Windows of ``size`` words of the benchmark by hash, with item and word position of each, and the items' ids and lengths."""

    size: int
    hashes: np.ndarray
    items: np.ndarray
    places: np.ndarray
    ids: np.ndarray
    lengths: np.ndarray


def benchmark_seeds(items: pa.Table, min_words: int) -> list[Seeds]:
    """Seeds of ``min_words`` words, and for shorter items one seed of their whole length; only sizes that occur."""
    found: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}
    lengths = np.zeros(len(items), np.int64)
    for block in text_blocks(items.column("text").combine_chunks()):
        words = split_words(block, PUNCTUATION)
        counts = np.bincount(words.rows, minlength=len(block.offsets) - 1)
        lengths[block.first : block.first + len(counts)] = counts
        places = np.arange(len(words.rows)) - (np.cumsum(counts) - counts)[words.rows]
        sizes = np.minimum(counts, min_words)
        for size in np.unique(sizes[sizes > 0]).tolist():
            hashes, full = windows(words, size)
            full &= sizes[words.rows] == size
            found.setdefault(size, []).append((hashes[full], words.rows[full] + block.first, places[full]))
    seeds = []
    for size, parts in found.items():
        hashes, owners, places = (np.concatenate(part) for part in zip(*parts))
        order = np.argsort(hashes, kind="stable")
        seeds.append(Seeds(size, hashes[order], owners[order], places[order], items.column("item_id").to_numpy(), lengths))
    return seeds


def greedy_tiles(text_at: np.ndarray, item_at: np.ndarray, size: int) -> list[tuple[int, int, int]]:
    """Tiles (text position, item position, words) from the positions where windows of ``size`` words agree."""
    order = np.lexsort((text_at, text_at - item_at))
    text_at, item_at = text_at[order], item_at[order]
    breaks = np.ones(len(order), bool)
    breaks[1:] = (np.diff(text_at) != 1) | (np.diff(item_at) != 1)
    first = np.flatnonzero(breaks)
    lengths = np.diff(np.append(first, len(order))) + size - 1
    waiting = [(-int(n), int(t), int(i)) for n, t, i in zip(lengths, text_at[first], item_at[first])]
    heapq.heapify(waiting)
    start = int(text_at.min())
    taken = np.zeros(int(text_at.max()) - start + size, bool), np.zeros(int(item_at.max()) + size, bool)
    tiles = []
    while waiting:
        words, text, item = heapq.heappop(waiting)
        used = taken[0][text - start : text - start - words] | taken[1][item : item - words]
        if not used.any():
            taken[0][text - start : text - start - words] = taken[1][item : item - words] = True
            tiles.append((text, item, -words))
            continue
        edges = np.flatnonzero(np.diff(np.concatenate([[True], used, [True]]).astype(np.int8)))
        for begin, end in zip(edges[::2], edges[1::2]):  # the runs that are still free
            if end - begin >= size:
                heapq.heappush(waiting, (int(begin - end), text + int(begin), item + int(begin)))
    return tiles


def row_slices(rows: np.ndarray, counts: np.ndarray) -> Iterator[slice]:
    """Slices of hits with at most MATCHES_AT_ONCE matches together; the hits of a row stay together."""
    borders = np.append(np.flatnonzero(np.diff(rows, prepend=-1)), len(rows))
    matches = np.append(0, np.cumsum(counts))[borders]
    row = 0
    while row < len(borders) - 1:
        stop = max(row + 1, int(np.searchsorted(matches, matches[row] + MATCHES_AT_ONCE, side="right")) - 1)
        yield slice(borders[row], borders[stop])
        row = stop


def text_spans(block: TextBlock, words: Words, row: int, tiles: list[tuple[int, int, int]]) -> list[dict[str, int]]:
    """Where tiles lie in a text, in code points."""
    start = block.offsets[row]
    text = block.data[start : block.offsets[row + 1]]
    chars = np.append(0, np.cumsum((text & 0xC0) != 0x80))  # code points before each byte
    return [{"begin": int(chars[words.begins[t] - start]), "end": int(chars[words.ends[t + n - 1] - start])} for t, _, n in sorted(tiles)]


def text_leaks(texts: pa.Array, benchmark: list[Seeds], min_coverage: float) -> Iterator[list[dict]]:
    """For each text, the benchmark items of which tiles cover at least ``min_coverage``."""
    for block in text_blocks(texts):
        found: list[list[dict]] = [[] for _ in range(len(block.offsets) - 1)]
        words = split_words(block, PUNCTUATION)
        for seeds in benchmark:
            hashes, full = windows(words, seeds.size)
            low = np.searchsorted(seeds.hashes, hashes, side="left")
            hits = np.flatnonzero(full & (seeds.hashes[np.minimum(low, len(seeds.hashes) - 1)] == hashes))
            counts = np.searchsorted(seeds.hashes, hashes[hits], side="right") - low[hits]
            for part in row_slices(words.rows[hits], counts):
                at = np.repeat(hits[part], counts[part])
                seed = np.repeat(low[hits[part]] - (np.cumsum(counts[part]) - counts[part]), counts[part]) + np.arange(len(at))
                order = np.lexsort((seeds.places[seed], seeds.items[seed], words.rows[at]))
                at, seed = at[order], seed[order]
                items, places = seeds.items[seed], seeds.places[seed]
                pairs = np.flatnonzero(np.diff(words.rows[at], prepend=-1) | np.diff(items, prepend=-1))
                ends = np.append(pairs[1:], len(at))
                # tiles can't cover more of an item than its seeds do, so a phrase that many items share goes no further
                covers = np.minimum(np.diff(places, append=0), seeds.size)
                covers[ends - 1] = seeds.size
                hopeful = np.add.reduceat(covers, pairs) >= min_coverage * seeds.lengths[items[pairs]]
                for begin, end in zip(pairs[hopeful], ends[hopeful]):
                    tiles = greedy_tiles(at[begin:end], places[begin:end], seeds.size)
                    row, length = words.rows[at[begin]], int(seeds.lengths[items[begin]])
                    matched = sum(n for _, _, n in tiles)
                    if matched >= min_coverage * length:
                        spans = text_spans(block, words, row, tiles)
                        found[row].append({"item_id": int(seeds.ids[items[begin]]), "n_matched": matched, "coverage": matched / length, "spans": spans})
        yield from found


def leak_finder(items: pa.Table, spark: SparkSession, min_words: int, min_coverage: float) -> Callable[[Column], Column]:
    shared = spark.sparkContext.broadcast(benchmark_seeds(items, min_words))

    @F.arrow_udf(LEAK_TYPE)
    def leaks(texts: pa.Array) -> pa.Array:
        return pa.array(text_leaks(texts, shared.value, min_coverage), _ARROW_LEAKS)

    return leaks


def with_leaks(
    docs: DataFrame, benchmark: DataFrame, min_words: int = 5, min_coverage: float = 0.5, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """``docs`` with a column ``leaks``: the benchmark items that each text holds.

    An item counts when tiles of at least ``min_words`` words cover at least
    ``min_coverage`` of its words, and a shorter item when the text holds all its
    words in one run; words are runs of letters and digits, A-Z read as a-z. ``spans`` are the tiles' places in the text, in code points.

    The benchmark (item_id, text) is searched for in blocks of about
    ``block_chars`` characters, each sent to all executors, so a benchmark of any
    size fits and documents are never shuffled. Null and empty texts have no
    leaks. Items with a null id or text, or without words, are never found. Repeated items are reported once for each row. Other
    columns are kept; one named ``leaks`` is replaced.
    """
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")
    chars = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = math.ceil(chars / block_chars)
    found = [F.array().cast(LEAK_TYPE)]
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        if len(part):
            found.append(leak_finder(part, docs.sparkSession, min_words, min_coverage)("text"))
    return docs.withColumn("leaks", F.concat(*found))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, item_id, n_matched, coverage, spans) for every benchmark item found in a document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = with_leaks(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
