"""Removes passages that occur more than once, found with suffix arrays.

A window is ``size`` bytes of one text. Each window is put under the smallest
hash among the shorter strings it holds, its anchor, so equal windows always
meet; neighbouring windows share an anchor and travel as one piece. A piece that
occurs twice repeats whole. Where different pieces share an anchor, their
suffixes are sorted: equal windows then stand side by side. An anchor with very
many different pieces has its windows compared by hash instead, which spreads
them over all tasks; a task passes each different window on once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..sources.tables import read_table
from .components import stored
from .suffix_groups import suffix_array
from .words import mixed, powers, text_blocks

SORTED_PIECES = 64
SALTS = 16
SORTED_BYTES = 1 << 20
BLOCK_BYTES = 1 << 20
_PLACE = np.uint64(BLOCK_BYTES * 2 - 1)

_LETTER = np.random.default_rng(31).integers(1, 1 << 63, (2, 256), dtype=np.uint64)
_STEPS = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


class Hashes:
    """Hashes of any substring of ``data``, from one running sum."""

    def __init__(self, data: np.ndarray, kind: int):
        step = _STEPS[kind]
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_LETTER[kind][data] * powers(len(data), np.uint64(step))[: len(data)], out=self.sums[1:])
        self.back = powers(len(data) + 1, np.uint64(pow(step, -1, 1 << 64)))

    def of(self, begins, ends) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[begins]) * self.back[begins])


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours."""
    done = 1
    while 2 * done <= width:
        values, done = np.minimum(values[:-done], values[done:]), 2 * done
    return np.minimum(values[: len(values) - width + done], values[width - done :])


def pieces(data: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(begin, windows, anchor, piece) of the pieces of a block of texts, some megabytes at a time.

    ``begin`` is the place of a piece's first window in ``data``; ``anchor`` and
    ``piece`` are hashes of the anchor and of all the piece's bytes.
    """
    width = max(size // 3, 1)
    for low in range(0, len(data) - size + 1, BLOCK_BYTES):
        part = data[low : low + BLOCK_BYTES + size - 1]
        anchors, whole = Hashes(part, 0), Hashes(part, 1)
        grams = anchors.of(slice(0, len(part) - width + 1), slice(width, len(part) + 1))
        least = sliding_minimum(grams & ~_PLACE | np.arange(len(grams), dtype=np.uint64), size - width + 1)
        place = (least & _PLACE).astype(np.int64)
        # windows that reach into the next text are none
        ends = offsets[1:] - low
        ends = ends[(ends > 0) & (ends < len(place) + size - 1)]
        crossing = np.zeros(len(place) + 1, np.int32)
        np.add.at(crossing, np.maximum(ends - size + 1, 0), 1)
        np.add.at(crossing, np.minimum(ends, len(place)), -1)
        place[np.cumsum(crossing[:-1]) > 0] = -1
        change = place[1:] != place[:-1]
        inner = ends[ends < len(place)]
        change[inner[inner > 0] - 1] = True
        begins = np.flatnonzero(np.concatenate([[True], change]))
        counts = np.diff(np.append(begins, len(place)))
        begins, counts = begins[place[begins] >= 0], counts[place[begins] >= 0]
        yield begins + low, counts, grams[place[begins]], whole.of(begins, begins + counts + size - 1)


def text_pieces(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, text_hash, begin, windows, anchor, piece, copies) for the texts of ``size`` bytes or more.

    Pieces that repeat within some megabytes of text come once, with their
    number of copies; all places where they occur are rows without an anchor.
    """

    def cut(batches):
        for batch in batches:
            ids, names = (column.to_numpy() for column in batch.columns[:2])
            for block in text_blocks(batch.column(2), BLOCK_BYTES):
                for begins, windows, anchors, whole in pieces(block.data, block.offsets, size):
                    order = np.lexsort((whole, anchors))
                    new = np.ones(len(order), bool)
                    new[1:] = (anchors[order][1:] != anchors[order][:-1]) | (whole[order][1:] != whole[order][:-1])
                    firsts = np.flatnonzero(new)
                    copies = np.diff(np.append(firsts, len(order)))
                    twice, firsts = np.sort(order[np.repeat(copies > 1, copies)]), order[firsts]
                    # neighbouring pieces of one text become one row
                    rows = np.searchsorted(block.offsets, begins, side="right") - 1
                    apart = np.ones(len(twice), bool)
                    apart[1:] = (begins[twice][1:] != (begins + windows)[twice][:-1]) | (rows[twice][1:] != rows[twice][:-1])
                    opens = np.flatnonzero(apart)
                    lengths = np.add.reduceat(windows[twice], opens) if len(opens) else opens
                    chosen = np.concatenate([firsts, twice[opens]])
                    row = rows[chosen]
                    without = np.arange(len(chosen)) >= len(firsts)
                    yield pa.record_batch(
                        {
                            "doc_id": ids[block.first + row],
                            "text_hash": names[block.first + row],
                            "begin": begins[chosen] - block.offsets[row],
                            "windows": np.concatenate([windows[firsts], lengths]),
                            "anchor": pa.array(anchors[chosen].view(np.int64), mask=without),
                            "piece": whole[chosen].view(np.int64),
                            "copies": np.concatenate([copies, np.zeros(len(opens), np.int64)]),
                        }
                    )

    schema = "doc_id long, text_hash long, begin long, windows long, anchor long, piece long, copies long"
    return docs.where(F.octet_length("text") >= size).select(*identity(docs), "text").mapInArrow(cut, schema)


def identity(docs: DataFrame) -> list[Column]:
    """What tells texts apart. Repeated rows are told apart by nothing: they hold the same passages."""
    return [F.coalesce(docs.doc_id.cast("long"), F.lit(0)).alias("doc_id"), F.xxhash64(docs.text).alias("text_hash")]


def repeated_windows(data: np.ndarray, bounds: np.ndarray, groups: np.ndarray, size: int) -> np.ndarray:
    """For every byte of the pieces ``data[bounds[i]:bounds[i + 1]]``: whether the window from there on occurs again in its group.

    Pieces of a group stand together.
    """
    opening = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
    order = suffix_array(data, np.append(bounds[opening], len(data)))
    order = order[(order + size <= np.repeat(bounds[1:], np.diff(bounds))[order])]
    first, second = (Hashes(data, kind).of(order, order + size) for kind in (0, 1))
    same = (first[1:] == first[:-1]) & (second[1:] == second[:-1])
    repeated = np.zeros(len(data), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    return repeated


def whole_groups(batches: Iterable[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Rows ordered by ``anchor``, in batches with ``least`` bytes or more that keep the rows of an anchor together."""
    held = []
    for batch in batches:
        held.append(batch)
        if sum(part.nbytes for part in held) >= least:
            rows = pa.concat_batches(held)
            anchors = rows.column("anchor").to_numpy()
            cut = int(np.max(np.flatnonzero(anchors != anchors[-1]), initial=-1)) + 1
            if cut:
                yield rows.slice(0, cut)
            held = [rows.slice(cut)]
    if held:
        yield pa.concat_batches(held)


def counted_once(windows: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """One row for each different window, named by its hashes ``a`` and ``b``, with the sum of ``copies`` and one of its places."""
    order = np.lexsort((windows["b"], windows["a"]))
    if not len(order):
        return windows
    a, b = windows["a"][order], windows["b"][order]
    firsts = np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])))
    return {name: values[order[firsts]] for name, values in windows.items()} | {"copies": np.add.reduceat(windows["copies"][order], firsts)}


def single_windows(rows: DataFrame, size: int, sorted_pieces: int) -> DataFrame:
    """(doc_id, text_hash, begin) of the windows that occur once, among different pieces with a common anchor.

    ``rows`` (anchor, piece, copies, n, doc_id, text_hash, begin, bytes) has
    every piece once, and ``n`` as the number of pieces of its anchor.
    """

    def laid_out(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        column = rows.column("bytes")
        bounds = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
        return np.frombuffer(column.buffers()[2], np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]

    def places(rows: pa.RecordBatch, bounds: np.ndarray, at: np.ndarray) -> dict[str, np.ndarray]:
        row = np.searchsorted(bounds, at, side="right") - 1
        found = {name: rows.column(name).to_numpy()[row] for name in ("doc_id", "text_hash", "begin")}
        return found | {"begin": found["begin"] + at - bounds[row]}

    def by_suffixes(rows: pa.RecordBatch) -> dict[str, np.ndarray]:
        data, bounds = laid_out(rows)
        alone = ~repeated_windows(data, bounds, rows.column("anchor").to_numpy(), size)
        alone &= np.arange(len(data)) + size <= np.repeat(bounds[1:], np.diff(bounds))
        alone &= np.repeat(rows.column("copies").to_numpy() == 1, np.diff(bounds))
        return places(rows, bounds, np.flatnonzero(alone))

    def by_hashes(rows: pa.RecordBatch) -> dict[str, np.ndarray]:
        data, bounds = laid_out(rows)
        at = np.flatnonzero(np.arange(len(data)) + size <= np.repeat(bounds[1:], np.diff(bounds)))
        names = {name: Hashes(data, kind).of(at, at + size).view(np.int64) for kind, name in enumerate(("a", "b"))}
        copies = np.repeat(rows.column("copies").to_numpy(), np.diff(bounds))[at]
        return counted_once(names | {"copies": copies} | places(rows, bounds, at))

    schema = "doc_id long, text_hash long, begin long, a long, b long, copies long"
    columns = [part.split()[0] for part in schema.split(", ")]

    def compared(batches):
        for rows in whole_groups(batches, SORTED_BYTES):
            # rows are ordered by n
            few = int(np.searchsorted(rows.column("n").to_numpy(), sorted_pieces, side="right"))
            for part, compare in ((rows.slice(0, few), by_suffixes), (rows.slice(few), by_hashes)):
                if len(part):
                    found = compare(part)
                    count = len(found["begin"])
                    yield pa.record_batch([pa.array(found[name]) if name in found else pa.nulls(count, pa.int64()) for name in columns], columns)

    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # sorting takes far longer than these few bytes suggest
    # some pieces of a frequent anchor go together, so that the windows they share are counted before they are sent on
    share = F.xxhash64("anchor", F.pmod("piece", F.ceil(F.col("n") / max(sorted_pieces, SORTED_PIECES))))
    shares = rows.withColumn("anchor", F.when(F.col("n") > sorted_pieces, share).otherwise(F.col("anchor")))
    found = stored(shares.repartition(parts, "anchor").sortWithinPartitions("n", "anchor").mapInArrow(compared, schema), "windows")
    place = ("doc_id", "text_hash", "begin")
    once = found.where("a is not null").groupBy("a", "b").agg(F.sum("copies").alias("copies"), F.min(F.struct(*place)).alias("at"))
    return found.where("a is null").select(*place).union(once.where("copies = 1").select("at.*"))


def repeated_places(docs: DataFrame, size: int, sorted_pieces: int = SORTED_PIECES) -> DataFrame:
    """(doc_id, text_hash, pieces, single) for the texts that may hold repeated windows.

    The windows in ``pieces`` (begin, windows) occur again somewhere, but for
    those whose place is in ``single``.
    """
    cut = stored(text_pieces(docs, size), "pieces")
    shared = cut.where("anchor is not null").groupBy("anchor").agg(F.sum("copies").alias("n"), (F.min("piece") != F.max("piece")).alias("mixed"))
    shared = stored(shared.where("n > 1").select("anchor", "mixed"), "anchors")
    live = stored(cut.join(shared, "anchor"), "pieces")

    different = live.where("mixed").groupBy("anchor", "piece").agg(
        F.sum("copies").alias("copies"), F.min(F.struct("doc_id", "text_hash", "begin", "windows")).alias("at")
    )
    different = stored(different.select("anchor", "piece", "copies", "at.*"), "pieces")
    # an anchor with very many pieces is spread over several tasks
    salted = different.withColumn("salt", F.pmod("piece", F.lit(SALTS)))
    sizes = salted.groupBy("anchor").agg(F.count("*").alias("n")).withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    different = salted.join(sizes, ["anchor", "salt"])
    wanted = different.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("anchor", "piece", "copies", "n", "begin", "windows")).alias("wanted"))
    texts = docs.select(*identity(docs), F.col("text").cast("binary").alias("text")).join(wanted, ["doc_id", "text_hash"])
    content = F.transform(
        "wanted",
        lambda w: F.struct(
            *(w[name].alias(name) for name in ("anchor", "piece", "copies", "n", "begin")),
            F.substring("text", w["begin"].cast("int") + 1, (w["windows"] + size - 1).cast("int")).alias("bytes"),
        ),
    )
    single = single_windows(texts.select("doc_id", "text_hash", content.alias("wanted")).select("doc_id", "text_hash", F.inline("wanted")), size, sorted_pieces)

    piece = F.struct("begin", "windows")
    parts = cut.where("anchor is null").select("doc_id", "text_hash", piece.alias("piece"), F.lit(None).cast("long").alias("single"))
    parts = parts.union(live.select("doc_id", "text_hash", piece, F.lit(None))).union(single.select("doc_id", "text_hash", F.lit(None), "begin"))
    return parts.groupBy("doc_id", "text_hash").agg(F.collect_list("piece").alias("pieces"), F.collect_list("single").alias("single"))


def without_passages(texts: pa.Array, pieces: pa.Array, single: pa.Array, size: int) -> Iterator[pa.StructArray]:
    """The bytes that stay of each text, and the spans that go."""
    for block in text_blocks(texts, BLOCK_BYTES):
        rows = slice(block.first, block.first + len(block.offsets) - 1)
        part, places = pieces[rows], single[rows]
        shift = np.repeat(block.offsets[:-1], part.value_lengths().fill_null(0).to_numpy())
        begins, windows = (column.to_numpy() for column in part.flatten().flatten())
        change = np.zeros(len(block.data) + 1, np.int64)
        np.add.at(change, begins + shift, 1)
        np.add.at(change, begins + shift + windows, -1)
        repeated = np.cumsum(change[:-1]) > 0
        repeated[places.flatten().to_numpy() + np.repeat(block.offsets[:-1], places.value_lengths().fill_null(0).to_numpy())] = False
        seen = np.concatenate([[0], np.cumsum(repeated)])
        gone = seen[1:] > seen[np.maximum(np.arange(len(repeated)) + 1 - size, 0)]
        inner = block.offsets[1:-1]
        starts = gone & ~np.append(False, gone[:-1])[: len(gone)]
        stops = gone & ~np.append(gone[1:], False)[: len(gone)]
        borders = inner[(inner > 0) & (inner < len(gone))]
        starts[borders] = gone[borders]
        stops[borders - 1] = gone[borders - 1]
        spans = np.flatnonzero(starts), np.flatnonzero(stops) + 1
        span_rows = np.searchsorted(block.offsets, spans[0], side="right") - 1
        counts = np.concatenate([[0], np.cumsum(np.bincount(span_rows, minlength=len(block.offsets) - 1))])
        kept = np.concatenate([[0], np.cumsum(~gone)])[block.offsets]
        yield pa.StructArray.from_arrays(
            [
                pa.Array.from_buffers(pa.binary(), len(kept) - 1, [None, pa.py_buffer(kept.astype(np.int32)), pa.py_buffer(block.data[~gone])]),
                pa.ListArray.from_arrays(
                    counts.astype(np.int32),
                    pa.StructArray.from_arrays([pa.array(edge - block.offsets[span_rows]) for edge in spans], ["begin", "end"]),
                ),
            ],
            ["kept", "spans"],
        )


def drop_repeated_passages(docs: DataFrame, size: int = 200, sorted_pieces: int = SORTED_PIECES) -> DataFrame:
    """``docs`` (doc_id, text) with ``kept``, the UTF-8 bytes that stay of each text, and ``spans``, the (begin, end) that go.

    A byte goes if a run of ``size`` bytes around it also starts anywhere else,
    in the same text or another. What stays can begin or end within a character.
    Null texts read as empty; repeated rows repeat each other, so they lose all
    runs. Every row comes back, other columns too; those named kept or spans are
    replaced. An empty table gives no rows.
    """

    @F.arrow_udf("struct<kept: binary, spans: array<struct<begin: long, end: long>>>")
    def reduced(texts: pa.Array, pieces: pa.Array, single: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(without_passages(texts, pieces, single, size)))

    found = repeated_places(docs, size, sorted_pieces).select(
        F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash"), F.col("pieces").alias("_pieces"), F.col("single").alias("_single")
    )
    doc_id, text_hash = identity(docs)
    joined = docs.join(found, (doc_id == F.col("_doc_id")) & (text_hash == F.col("_text_hash")), "left")
    names = [docs[name] for name in docs.columns if name not in ("kept", "spans")]
    return joined.select(*names, reduced(docs.text, "_pieces", "_single").alias("_left")).select(*[n for n in docs.columns if n not in ("kept", "spans")], "_left.*")


def document_passage_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats in runs of 200 bytes, with the SHA-256 of the bytes that stay."""
    found = drop_repeated_passages(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["begin"])
    return found.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
