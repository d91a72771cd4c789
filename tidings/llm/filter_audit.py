"""Shows how text filters interact: what each removes first, again or alone, in every order.

One pass of a table-driven transducer reads the UTF-8 bytes of each text. A table
gives every byte its class; class and state say where words and characters begin.
The pass counts words, capitals, code points and symbols and puts each word's
span into a hash table, where a span counts as known only if its bytes agree.
"""

from __future__ import annotations

import math
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ..sources.tables import read_table
from .components import stored
from .words import TextBlock, mixed, powers, text_blocks

FILTERS = "ABCDE"
SPACE, CAPITAL, SYMBOL, INNER, OTHER = range(5)

_CLASS = np.full(256, OTHER, np.uint8)
_CLASS[[0x20, *range(0x09, 0x0E)]] = SPACE
_CLASS[ord("A") : ord("Z") + 1] = CAPITAL
_CLASS[list(b"#$%&*|")] = SYMBOL
_CLASS[0x80:0xC0] = INNER  # bytes that continue a character

#: What happens when a byte of a class (second index) follows one of another class (first index).
BEGINS, STOPS, IS_CAPITAL, IS_CHARACTER, IS_SYMBOL = 1, 2, 4, 8, 16
_EVENTS = np.zeros((5, 5), np.uint8)
_EVENTS[SPACE, 1:] |= BEGINS
_EVENTS[1:, SPACE] |= STOPS
_EVENTS[:, CAPITAL] |= IS_CAPITAL
_EVENTS[:, SYMBOL] |= IS_SYMBOL
_EVENTS[:, [SPACE, CAPITAL, SYMBOL, OTHER]] |= IS_CHARACTER

_LETTER = np.random.default_rng(13).integers(1, 1 << 63, 256, dtype=np.uint64)
_STEP = 0x9E3779B97F4A7C15

#: The same rows in DuckDB's SQL, over documents(doc_id, text, lang) and labels(doc_id, quality, toxic).
FILTER_AUDIT_SQL = r"""
WITH words AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS found
    FROM documents
), judged AS (
    SELECT part, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS bad,
           [len(found) < 200, 100 * len(list_distinct(found)) < 50 * len(found),
            100 * length(regexp_replace(body, '[^A-Z]', '', 'g')) > 3 * length(body),
            regexp_matches(body, '[#$%&*|]'), doc_id > min(doc_id) OVER (PARTITION BY body)] AS fails
    FROM words LEFT JOIN labels USING (doc_id)
), counted AS (
    SELECT part, fails, count(*) AS n, count(*) FILTER (good) AS good, count(*) FILTER (bad) AS bad FROM judged GROUP BY ALL
), letters AS (
    SELECT unnest(range(1, 6)) AS i
), orders AS (
    SELECT [a.i, b.i, c.i, d.i, e.i] AS o FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.i, b.i, c.i, d.i, e.i])) = 5
), steps AS (
    SELECT o, i AS step, o[i] AS own, o[:i - 1] AS earlier FROM orders, letters
), joined AS (
    SELECT *, fails[own] AS hit, len(list_filter(earlier, lambda f: fails[f])) > 0 AS gone,
           len(list_filter(fails, lambda f: f)) AS failing
    FROM counted, steps
)
SELECT part, array_to_string(list_transform(o, lambda f: substr('ABCDE', f::INT, 1)), '') AS filter_order, step::INT AS step,
       coalesce(sum(n) FILTER (NOT gone AND NOT hit), 0)::BIGINT AS kept, coalesce(sum(n) FILTER (NOT gone AND hit), 0)::BIGINT AS removed,
       coalesce(sum(n) FILTER (gone AND hit), 0)::BIGINT AS redundant, coalesce(sum(n) FILTER (hit AND failing = 1), 0)::BIGINT AS unique_fails,
       coalesce(sum(good) FILTER (NOT gone AND hit), 0)::BIGINT AS good_lost, coalesce(sum(bad) FILTER (NOT gone AND hit), 0)::BIGINT AS toxic_lost,
       coalesce(sum(n * 120 // greatest(failing, 1)) FILTER (hit), 0)::BIGINT AS shapley
FROM joined GROUP BY part, o, step
"""


def first_spellings(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Whether each word is the first of its spelling in its text.

    All words enter one open table together. The first to reach a free slot takes
    it. A later one with the same bytes is known; any other moves on by a slot.
    """
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTER[data] * powers(len(data), np.uint64(_STEP))[: len(data)], out=sums[1:])
    back = powers(len(data) + 1, np.uint64(pow(_STEP, -1, 1 << 64)))
    hashes = mixed((sums[ends] - sums[begins]) * back[begins] + mixed(rows.astype(np.uint64)))
    slots = 2 << len(begins).bit_length()
    table = np.full(slots, -1)
    place = (hashes & np.uint64(slots - 1)).astype(np.int64)
    first = np.zeros(len(begins), bool)
    waiting = np.arange(len(begins))
    while len(waiting):
        free = waiting[table[place[waiting]] < 0]
        table[place[free][::-1]] = free[::-1]
        holder = table[place[waiting]]
        first[waiting[holder == waiting]] = True
        waiting, holder = waiting[holder != waiting], holder[holder != waiting]
        known = (hashes[holder] == hashes[waiting]) & (rows[holder] == rows[waiting])
        known &= ends[holder] - begins[holder] == ends[waiting] - begins[waiting]
        known[known] = equal_words(data, begins[holder[known]], begins[waiting[known]], (ends - begins)[waiting[known]])
        waiting = waiting[~known]
        place[waiting] = (place[waiting] + 1) & (slots - 1)
    return first


def equal_words(data: np.ndarray, left: np.ndarray, right: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Whether the ``lengths[i]`` bytes from ``left[i]`` and from ``right[i]`` on are the same."""
    if not len(lengths):
        return np.zeros(0, bool)
    opens = np.cumsum(lengths) - lengths
    inside = np.arange(lengths.sum())
    same = data[inside + np.repeat(left - opens, lengths)] == data[inside + np.repeat(right - opens, lengths)]
    return np.logical_and.reduceat(same, opens)


def measured(block: TextBlock) -> np.ndarray:
    """Words, different words, capitals, code points and symbols of each text of a block, one row for each count."""
    texts = len(block.offsets) - 1
    if not len(block.data):
        return np.zeros((5, texts), np.int64)
    byte_class = _CLASS[block.data]
    state = np.append(np.uint8(SPACE), byte_class[:-1])
    filled = block.offsets[:-1] < block.offsets[1:]
    state[block.offsets[:-1][filled]] = SPACE
    events = _EVENTS[state, byte_class]
    begins = np.flatnonzero(events & BEGINS)
    rows = np.searchsorted(block.offsets, begins, side="right") - 1
    stops = np.append(np.flatnonzero(events & STOPS), len(events))
    ends = np.minimum(stops[np.searchsorted(stops, begins)], block.offsets[rows + 1])
    counts = np.zeros((5, texts), np.int64)
    counts[0] = np.bincount(rows, minlength=texts)
    counts[1] = np.bincount(rows[first_spellings(block.data, begins, ends, rows)], minlength=texts)
    for count, event in zip(counts[2:], (IS_CAPITAL, IS_CHARACTER, IS_SYMBOL)):
        count[filled] = np.add.reduceat((events & event) > 0, block.offsets[:-1][filled], dtype=np.int64)
    return counts


def text_counts(text: Column) -> Column:
    """A struct of what the filters count in a text. Null reads as empty."""
    names = ["words", "different_words", "capitals", "code_points", "symbols"]

    @F.arrow_udf(f"struct<{', '.join(f'{name}: long' for name in names)}>")
    def counts(texts: pa.Array) -> pa.Array:
        found = np.concatenate([np.zeros((5, 0), np.int64), *(measured(block) for block in text_blocks(texts))], axis=1)
        return pa.StructArray.from_arrays(list(map(pa.array, found)), names)

    return counts(text)


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, failed, good, bad, n): documents (doc_id, part, text) by language, failed filters and labels (doc_id, good, bad).

    ``failed`` has the letters of the filters.
    """
    counts = F.col("counts")
    tests = [
        counts["words"] < 200,
        100 * counts["different_words"] < 50 * counts["words"],
        100 * counts["capitals"] > 3 * counts["code_points"],
        counts["symbols"] > 0,
    ]
    failed = F.concat(*(F.when(test, name).otherwise("") for name, test in zip(FILTERS, tests)))
    content = F.coalesce("text", F.lit(""))
    names = F.xxhash64(content).alias("a"), F.xxhash64(F.lit(1), content).alias("b")
    judged = docs.select("doc_id", "part", *names, text_counts(F.col("text")).alias("counts")).select("doc_id", "part", "a", "b", failed.alias("failed"))
    rows = judged.join(labels, "doc_id", "left").fillna(0, ["good", "bad"])

    # of the documents with one text, only those with the smallest id are no copies
    same = ["a", "b", "part", "good", "bad", "failed"]
    by_id = rows.groupBy(*same, "doc_id").agg(F.count("*").alias("n"))
    smallest = F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n")))
    merged = by_id.groupBy(*same).agg(F.sum("n").alias("n"), F.sum(F.when(F.col("doc_id").isNull(), F.col("n"))).alias("unnamed"), smallest.alias("low"))
    leading = F.col("low.doc_id") == F.min("low.doc_id").over(Window.partitionBy("a", "b"))
    kept = F.coalesce("unnamed", F.lit(0)) + F.when(leading, F.col("low.n")).otherwise(0)
    split = merged.select(*same[2:], "n", kept.alias("kept")).groupBy(*same[2:]).agg(F.sum("kept").alias("kept"), (F.sum("n") - F.sum("kept")).alias("copies"))
    both = F.array(F.struct("failed", F.col("kept").alias("n")), F.struct(F.concat("failed", F.lit("E")).alias("failed"), F.col("copies").alias("n")))
    return split.select("part", "good", "bad", F.inline(both)).where("n > 0")


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """For each language, order of the filters and step in it: what that step's filter keeps and removes.

    ``docs`` has doc_id, text and lang; ``labels`` has doc_id, quality and toxic.
    A text fails A with under 200 words, B if under half of its words are
    different, C if over 3 percent of it is A-Z, D with any of #$%&*| and E if a
    document with a smaller doc_id has the same text. Of the filter at each step:

    - kept, removed: documents that reach the next step, or go here
    - redundant: documents that fail it, but went earlier
    - unique_fails: documents that fail no other filter
    - good_lost, toxic_lost: removed ones labelled good, or toxic
    - shapley: what it removes in all 120 orders together

    Null text and null lang read as empty. Documents without an id have no
    smaller one and are none; rows that repeat an id are no copies of each other.
    An empty table gives no rows.
    """
    known = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("bad"))
    counted = stored(failed_filters(docs.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("part")), known), "failures")

    orders = F.lit(["".join(order) for order in permutations(FILTERS)])
    each = counted.withColumn("filter_order", F.explode(orders)).select("*", F.posexplode(F.split("filter_order", "")).alias("earlier", "own"))
    failing = F.contains("failed", "own")
    gone = F.expr("translate(failed, left(filter_order, earlier), '') <> failed")

    def total(condition: Column, amount: Column = F.col("n")) -> Column:
        return F.sum(F.when(condition, amount).otherwise(0)).cast("long")

    return each.groupBy("part", "filter_order", (F.col("earlier") + 1).alias("step")).agg(
        total(~gone & ~failing).alias("kept"),
        total(~gone & failing).alias("removed"),
        total(gone & failing).alias("redundant"),
        total(F.col("failed") == F.col("own")).alias("unique_fails"),
        total(~gone & failing & (F.col("good") == 1)).alias("good_lost"),
        total(~gone & failing & (F.col("bad") == 1)).alias("toxic_lost"),
        # each of the filters that a document fails is the first of them in equally many orders
        total(failing, F.expr(f"n * {math.factorial(len(FILTERS))} div length(failed)")).alias("shapley"),
    )


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the five filters interact on the whole documents table."""
    return filter_interactions(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
