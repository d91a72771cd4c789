"""Judges text quality with a small convolutional network over raw bytes, in numpy.

Learned filters read four bytes at a time. Their strongest answers within a
chunk describe it, chunks overlap by half and cover the whole text, and a hidden
layer looks for what marks good or bad text in a chunk. The strongest finding
over all chunks gives one probability.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..sources.tables import read_table
from .labelled import held_out, labelled_texts
from .words import text_blocks

WIDTH = 4
HALF_CHUNK = 64
FILTERS = 16
HIDDEN = 12
SCORED_BYTES = 1 << 18


class Network(NamedTuple):
    """filters[j, byte] are the weights of a byte at place j of a filter's window."""

    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray


class Layout(NamedTuple):
    """Texts end to end, each followed by zero bytes; where half chunks begin and end; each chunk's first half and text.

    A text's last half chunk ends with the zero bytes, before any window that reaches into the next text.
    """

    data: np.ndarray
    halves: np.ndarray
    stops: np.ndarray
    chunks: np.ndarray
    paired: np.ndarray
    first_chunk: np.ndarray


def lay_out(texts: list[np.ndarray]) -> Layout:
    sizes = np.array([len(t) for t in texts])
    n_halves = np.maximum(-(-sizes // HALF_CHUNK), 1)
    padded = np.maximum(sizes, 1) + WIDTH
    starts = np.cumsum(padded) - padded
    data = np.zeros(padded.sum() + WIDTH, np.uint8)
    for start, text in zip(starts, texts):
        data[start : start + len(text)] = text
    first_half = np.cumsum(n_halves) - n_halves
    halves = np.repeat(starts - first_half * HALF_CHUNK, n_halves) + np.arange(n_halves.sum()) * HALF_CHUNK
    stops = np.append(halves[1:], 0)
    stops[first_half + n_halves - 1] = starts + np.maximum(sizes, 1) + 1
    n_chunks = np.maximum(n_halves - 1, 1)
    first_chunk = np.cumsum(n_chunks) - n_chunks
    chunks = np.repeat(first_half - first_chunk, n_chunks) + np.arange(n_chunks.sum())
    return Layout(data, halves, stops, chunks, np.repeat(n_halves > 1, n_chunks), first_chunk)


def answers(net: Network, data: np.ndarray) -> np.ndarray:
    """Every filter's answer at every byte."""
    count = len(data) - WIDTH + 1
    total = net.filters[0][data[:count]]
    for place in range(1, WIDTH):
        total += net.filters[place][data[place : place + count]]
    return total


def half_answers(net: Network, at: Layout) -> np.ndarray:
    """Every filter's strongest answer in each half chunk, by way of tables over byte pairs."""
    front, back = (
        np.ascontiguousarray((net.filters[j][:, None] + net.filters[j + 1]).reshape(1 << 16, FILTERS).T) for j in (0, 2)
    )
    pairs = at.data[:-1].astype(np.int64) << 8 | at.data[1:]
    opened, closed = (np.bincount(places, minlength=len(at.data)) for places in (at.halves, at.stops))
    between = np.cumsum(opened - closed)[: len(pairs) - 2] == 0
    strongest = np.empty((len(at.halves), FILTERS), np.float32)
    for unit in range(FILTERS):
        total = front[unit].take(pairs[:-2])
        total += back[unit].take(pairs[2:])
        total[between] = -np.inf
        strongest[:, unit] = np.maximum.reduceat(total, at.halves)
    return strongest


def product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The matrix product, summed in one order however many rows there are, so that a text's score never depends on its batch."""
    total = left[:, :1] * right[0]
    for place in range(1, len(right)):
        total += left[:, place : place + 1] * right[place]
    return total


def forward(net: Network, at: Layout) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Chunk features, hidden answers per chunk, their maxima per text, and the texts' log-odds."""
    halves = half_answers(net, at)
    features = np.maximum(halves[at.chunks], halves[np.where(at.paired, at.chunks + 1, at.chunks)])
    features = np.maximum(features + net.filter_bias, 0)
    hidden = np.maximum(product(features, net.hidden) + net.hidden_bias, 0)
    strongest = np.maximum.reduceat(hidden, at.first_chunk, axis=0)
    return features, hidden, strongest, product(strongest, net.out[:, None])[:, 0] + net.out_bias[0]


def gradients(net: Network, at: Layout, labels: np.ndarray, weights: np.ndarray) -> Network:
    """Of the weighted log loss. Maxima pass the gradient only to the chunk and byte they came from."""
    features, hidden, strongest, odds = forward(net, at)
    error = ((1 / (1 + np.exp(-odds)) - labels) * weights / len(labels)).astype(np.float32)
    grad = Network(*(np.zeros_like(part) for part in net))
    grad.out[:], grad.out_bias[:] = strongest.T @ error, error.sum()
    ends = np.append(at.first_chunk[1:], len(at.chunks))
    for text, (begin, end) in enumerate(zip(at.first_chunk, ends)):
        for unit in np.flatnonzero(strongest[text] > 0):
            chunk = begin + int(hidden[begin:end, unit].argmax())
            slope = error[text] * net.out[unit]
            grad.hidden[:, unit] += slope * features[chunk]
            grad.hidden_bias[unit] += slope
            start = at.halves[at.chunks[chunk]]
            stop = at.stops[at.chunks[chunk] + at.paired[chunk]]
            places = start + answers(net, at.data[start : stop + WIDTH - 1]).argmax(axis=0)
            back = np.where(features[chunk] > 0, slope * net.hidden[:, unit], 0)
            grad.filter_bias[:] += back
            for place in range(WIDTH):
                np.add.at(grad.filters[place], (at.data[places + place], np.arange(FILTERS)), back)
    return grad


def train(texts: list[str], labels: list[int], epochs: int = 12, batch: int = 16, rate: float = 0.01, seed: int = 7) -> Network:
    """Fit the network with Adam; both classes weigh the same. Without texts of both classes it answers their share."""
    random = np.random.default_rng(seed)
    net = Network(
        random.normal(0, 0.5, (WIDTH, 256, FILTERS)).astype(np.float32),
        np.zeros(FILTERS, np.float32),
        random.normal(0, 0.3, (FILTERS, HIDDEN)).astype(np.float32),
        np.full(HIDDEN, 0.1, np.float32),
        random.normal(0, 0.3, HIDDEN).astype(np.float32),
        np.zeros(1, np.float32),
    )
    truth = np.array(labels, np.float32)
    if len(set(labels)) < 2:
        net.out[:] = 0
        net.out_bias[:] = 0 if not labels else 6 * (2 * truth[0] - 1)
        return net
    weights = np.where(truth == 1, 0.5 / truth.mean(), 0.5 / (1 - truth.mean()))
    data = [np.frombuffer(t.encode(), np.uint8) for t in texts]
    mean, spread = ([np.zeros_like(part) for part in net] for _ in range(2))
    step = 0
    for epoch in range(epochs):
        order = random.permutation(len(data))
        for begin in range(0, len(order), batch):
            chosen = order[begin : begin + batch]
            grad = gradients(net, lay_out([data[i] for i in chosen]), truth[chosen], weights[chosen])
            step += 1
            now = rate * (1 - epoch / epochs) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for part, slope, m, v in zip(net, grad, mean, spread):
                m += 0.1 * (slope - m)
                v += 0.001 * (slope * slope - v)
                part -= (now * m / (np.sqrt(v) + 1e-8)).astype(np.float32)
    return net


def score(net: Network, texts: pa.Array) -> np.ndarray:
    """The probability of good quality for each text; null reads as empty."""
    odds = [np.zeros(0, np.float32)]
    for block in text_blocks(texts, SCORED_BYTES):
        parts = [block.data[a:b] for a, b in zip(block.offsets[:-1], block.offsets[1:])]
        odds.append(forward(net, lay_out(parts))[3])
    return 1 / (1 + np.exp(-np.concatenate(odds).astype(np.float64)))


def with_quality(docs: DataFrame, labels: DataFrame, per_class: int = 800) -> DataFrame:
    """``docs`` with a column ``quality``: the probability that a text is good.

    Learns from ``labels`` (doc_id, quality) on at most ``per_class`` documents
    of either class that are not held out; only their texts are inputs. Every
    text is read whole. Null and empty texts get the score of an empty text.
    Other columns are kept; one named ``quality`` is replaced.
    """
    texts, truth, _ = labelled_texts(docs, labels, "quality", per_class)
    net = docs.sparkSession.sparkContext.broadcast(train(texts, truth))

    @F.arrow_udf("double")
    def quality(batch: pa.Array) -> pa.Array:
        return pa.array(score(net.value, batch))

    return docs.withColumn("quality", quality("text"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; predicted is 1 from a score of 0.3 on."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    scored = with_quality(docs, read_table(spark, tables_dir, "labels"))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("quality").alias("score"), (F.col("quality") >= 0.3).cast("int").alias("predicted")
    )
