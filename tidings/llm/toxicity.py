"""Judges toxicity with a convolutional text classifier over hashed words, in numpy.

A word's embedding is the sum of those of its hash and of the hashes of its
first letters, so that inflected forms share what they have in common. Filters
of several widths slide over the words, and the strongest answer of each filter
in the whole text decides. Each language gets its own threshold. Tasks learn on
shares of the labelled texts, and the mean of what they learned counts.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..sources.tables import read_table
from .components import stored
from .labelled import held_out, shares_of_labelled_texts
from .words import PUNCTUATION, split_words, stems, text_blocks

STEMS = (5, 6, 7, 8)
WIDTHS = (1, 2, 3)
FILTERS = 4
SIZE = 8
SLOTS = 1 << 20
SCORED_BYTES = 1 << 20


class Classifier(NamedTuple):
    """slots finds a hash's row in ``known`` and ``embedding``; row 0 is for hashes never learned."""

    slots: np.ndarray
    known: np.ndarray
    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray


class Text(NamedTuple):
    """Embedding rows of each word's hashes, the text of each word, and where each text with words begins."""

    rows: np.ndarray
    texts: np.ndarray
    first: np.ndarray
    count: int


#: Filter k reads the words from its place on; each width has FILTERS filters, side by side in the last axis.
_REACH = np.repeat(WIDTHS, FILTERS)


def word_hashes(texts: pa.Array, block_bytes: int = SCORED_BYTES):
    """For each block of texts: hashes of every word and its stems, the words' texts, and the number of texts."""
    for block in text_blocks(texts, block_bytes):
        words = split_words(block, PUNCTUATION)
        yield np.column_stack([words.hashes, *stems(block, words, STEMS)]), words.rows, len(block.offsets) - 1


def look_up(model: Classifier, hashes: np.ndarray, texts: np.ndarray, count: int) -> Text:
    rows = model.slots[(hashes & np.uint64(SLOTS - 1)).astype(np.int64)]
    rows[model.known[rows] != hashes] = 0
    first = np.flatnonzero(np.diff(texts, prepend=-1))
    return Text(rows, texts, first, count)


def filter_answers(model: Classifier, text: Text) -> np.ndarray:
    """Every filter's answer at every word; words past the end of a text count as nothing."""
    words = model.embedding[text.rows].sum(axis=1)
    total = words @ model.filters[0]
    for ahead in range(1, max(WIDTHS)):
        part = words[ahead:] @ model.filters[ahead]
        total[: len(part)] += np.where((text.texts[ahead:] == text.texts[: len(part)])[:, None], part, 0)
    return total + model.bias


def log_odds(model: Classifier, text: Text, answers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text the strongest answer of each filter (0 at least) and the log-odds of being toxic."""
    strongest = np.zeros((text.count, len(_REACH)), np.float32)
    if len(text.first):
        found = np.maximum.reduceat(answers, text.first, axis=0)
        strongest[text.texts[text.first]] = np.maximum(found, 0)
    return strongest, strongest @ model.out + model.out_bias[0]


def vocabulary(learning: DataFrame, least: int = 3) -> np.ndarray:
    """Hashes of what at least ``least`` of the texts hold, at most one for each slot: the most frequent."""

    def counted(batches):
        for batch in batches:
            for hashes, texts, _ in word_hashes(batch.column("text")):
                hashes, texts = hashes.ravel(), np.repeat(texts, hashes.shape[1])
                order = np.argsort(hashes, kind="stable")
                hashes, texts = hashes[order], texts[order]
                new = np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)]
                once = new | np.append(True, texts[1:] != texts[:-1])[: len(hashes)]
                firsts = np.flatnonzero(new)
                counts = np.add.reduceat(once.astype(np.int64), firsts) if len(firsts) else firsts
                yield pa.record_batch({"hash": hashes[firsts].view(np.int64), "n": counts})

    counts = learning.select("text").mapInArrow(counted, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    slot = F.col("hash").bitwiseAND(F.lit(SLOTS - 1))
    kept = counts.groupBy(slot.alias("slot")).agg(F.max(F.struct("n", "hash")).alias("most")).select("most.hash").toArrow()
    return np.sort(kept.column("hash").to_numpy()).view(np.uint64)


def untrained(hashes: np.ndarray, seed: int = 7) -> Classifier:
    """A classifier with random embeddings for ``hashes``."""
    random = np.random.default_rng(seed)
    known = np.concatenate([np.zeros(1, np.uint64), hashes])
    slots = np.zeros(SLOTS, np.int32)
    slots[(hashes & np.uint64(SLOTS - 1)).astype(np.int64)] = np.arange(1, len(known))
    embedding = random.normal(0, 0.1, (len(known), SIZE)).astype(np.float32)
    embedding[0] = 0
    filters = random.normal(0, 0.5, (max(WIDTHS), SIZE, len(_REACH))).astype(np.float32)
    for ahead in range(max(WIDTHS)):
        filters[ahead][:, _REACH <= ahead] = 0
    return Classifier(
        slots, known, embedding, filters, np.zeros(len(_REACH), np.float32), np.full(len(_REACH), 0.5, np.float32), np.full(1, -1, np.float32)
    )


def step(model: Classifier, text: Text, labels: np.ndarray, weights: np.ndarray, memory: list[np.ndarray], rate: float) -> None:
    """One AdaGrad step on the weighted log loss; a maximum passes its gradient to the words it came from."""
    answers = filter_answers(model, text)
    strongest, odds = log_odds(model, text, answers)
    error = ((1 / (1 + np.exp(-odds)) - labels) * weights).astype(np.float32)
    filters = np.zeros_like(model.filters)
    bias = np.zeros_like(model.bias)
    changed, slopes = [np.zeros(0, np.int64)], [np.zeros((0, SIZE), np.float32)]
    if len(text.first):
        ends = np.append(text.first[1:], len(text.texts))
        rows = text.texts[text.first]
        highest = answers == np.repeat(np.maximum.reduceat(answers, text.first, axis=0), ends - text.first, axis=0)
        places = np.column_stack([at[np.searchsorted(at, text.first)] for at in map(np.flatnonzero, highest.T)])
        back = np.where(strongest[rows] > 0, error[rows, None] * model.out, 0)
        bias += back.sum(axis=0)
        for ahead in range(max(WIDTHS)):
            row, unit = np.nonzero((_REACH > ahead) & (places + ahead < ends[:, None]) & (back != 0))
            words, slope = text.rows[places[row, unit] + ahead], back[row, unit][:, None]
            np.add.at(filters[ahead].T, unit, model.embedding[words].sum(axis=1) * slope)
            changed.append(words.ravel())
            slopes.append(np.repeat(model.filters[ahead].T[unit] * slope, words.shape[1], axis=0))
    words, at = np.unique(np.concatenate(changed), return_inverse=True)
    embedding = np.zeros((len(words), SIZE), np.float32)
    np.add.at(embedding, at, np.concatenate(slopes))
    embedding[words == 0] = 0
    seen = memory[0][words] + embedding * embedding
    memory[0][words] = seen
    model.embedding[words] -= rate * embedding / (np.sqrt(seen) + 1e-6)
    for part, slope, seen in zip(model[3:], (filters, bias, strongest.T @ error, error.sum(keepdims=True)), memory[1:]):
        seen += slope * slope
        part -= rate * slope / (np.sqrt(seen) + 1e-6)


def practise(model: Classifier, text: Text, labels: np.ndarray, weights: np.ndarray, memory: list[np.ndarray], rate: float, passes: int, random, batch: int = 16) -> None:
    """Go ``passes`` times over the texts of a block, a few at a time in random order."""
    bounds = np.searchsorted(text.texts, np.arange(text.count + 1))
    for _ in range(passes):
        order = random.permutation(text.count)
        for begin in range(0, len(order), batch):
            chosen = order[begin : begin + batch]
            places = np.concatenate([np.arange(bounds[i], bounds[i + 1]) for i in chosen])
            rows = np.repeat(np.arange(len(chosen)), bounds[chosen + 1] - bounds[chosen])
            some = Text(text.rows[places], rows, np.flatnonzero(np.diff(rows, prepend=-1)), len(chosen))
            step(model, some, labels[chosen], weights[chosen], memory, rate)


def as_rows(model: Classifier) -> np.ndarray:
    """Everything that is learned, in rows of SIZE numbers: the embedding, then the rest."""
    rest = np.concatenate([part.ravel() for part in model[3:]])
    return np.concatenate([model.embedding, np.pad(rest, (0, -len(rest) % SIZE)).reshape(-1, SIZE)])


def from_rows(model: Classifier, rows: np.ndarray) -> Classifier:
    """``model`` with the numbers of ``as_rows``."""
    rest = rows[len(model.known) :].ravel()
    ends = np.cumsum([part.size for part in model[3:]])
    parts = [rest[end - part.size : end].reshape(part.shape).copy() for part, end in zip(model[3:], ends)]
    return Classifier(model.slots, model.known, rows[: len(model.known)].copy(), *parts)


def train(learning: DataFrame, rounds: int = 2, passes: int = 3, rate: float = 0.05, seed: int = 7) -> Classifier:
    """Fit the classifier on every row of ``learning`` (text, label); both classes weigh the same.

    In each round every task goes on from the same classifier with its share of
    the texts, and the next round starts from the mean of what they learned; an
    embedding's mean is over the tasks that changed it. Without texts of both
    classes the classifier answers their share.
    """
    sizes = {row.label: row["count"] for row in learning.groupBy("label").count().collect()}
    if len(sizes) < 2:
        model = untrained(np.zeros(0, np.uint64), seed)
        model.out[:] = 0
        model.out_bias[:] = 0 if not sizes else 6 * (2 * next(iter(sizes)) - 1)
        return model
    weight = np.array([sum(sizes.values()) / (2 * sizes[label]) for label in (0, 1)])
    model = untrained(vocabulary(learning), seed)
    names = [f"v{place}" for place in range(SIZE)]

    def learned_by_tasks(start: Broadcast, rate: float) -> DataFrame:
        def learn(batches):
            before = as_rows(start.value)
            model, random = from_rows(start.value, before), np.random.default_rng(seed)
            memory = [np.zeros_like(part) for part in model[2:]]
            for batch in batches:
                labels, done = batch.column("label").to_numpy(), 0
                for hashes, texts, count in word_hashes(batch.column("text")):
                    truth = labels[done : done + count]
                    practise(model, look_up(model, hashes, texts, count), truth, weight[truth], memory, rate, passes, random)
                    done += count
            after = as_rows(model)
            rows = np.flatnonzero((after != before).any(axis=1))
            yield pa.record_batch({"row": rows} | {name: after[rows, place] for place, name in enumerate(names)})

        return learning.select("text", "label").mapInArrow(learn, "row long, " + ", ".join(f"{name} float" for name in names))

    for turn in range(rounds):
        shared = learning.sparkSession.sparkContext.broadcast(model)
        means = learned_by_tasks(shared, rate / (turn + 1)).groupBy("row").agg(*(F.avg(name).cast("float").alias(name) for name in names)).toArrow()
        rows = as_rows(model)
        rows[means.column("row").to_numpy()] = np.column_stack([means.column(name).to_numpy() for name in names])
        model = from_rows(model, rows)
        shared.unpersist()
    return model


def score(model: Classifier, texts: pa.Array) -> np.ndarray:
    """The probability of toxicity for each text; null reads as empty."""
    odds = [np.zeros(0)]
    for block in word_hashes(texts):
        text = look_up(model, *block)
        odds.append(log_odds(model, text, filter_answers(model, text))[1])
    return 1 / (1 + np.exp(-np.concatenate(odds).astype(np.float64)))


def language_thresholds(scored: DataFrame, least: int = 20) -> dict[str, float]:
    """For each language the score, in steps of 0.001, from which on calling a text toxic gives the best F1.

    ``scored`` has lang, label and toxicity. A language with fewer than
    ``least`` toxic texts has no threshold of its own.
    """
    steps = scored.groupBy(F.coalesce("lang", F.lit("")).alias("lang"), (F.floor(F.col("toxicity") * 1000) / 1000).alias("least"))
    steps = steps.agg(F.sum("label").alias("toxic"), F.count("*").alias("n"))
    language = Window.partitionBy("lang")
    above = language.orderBy(F.desc("least"))
    f1 = 2 * F.sum("toxic").over(above) / (F.sum("n").over(above) + F.sum("toxic").over(language))
    best = steps.select("lang", "least", "toxic", f1.alias("f1")).groupBy("lang").agg(F.sum("toxic").alias("toxic"), F.max(F.struct("f1", "least")).alias("best"))
    return {row.lang: row.best.least for row in best.where(F.col("toxic") >= least).collect()}


def with_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``toxicity``, the probability that a text is toxic, and ``toxic``, the verdict for its language.

    Learns from ``labels`` (doc_id, toxic) on all labelled documents that are
    not held out. Only texts are inputs of the score; the language chooses the
    threshold (0.5 where too little was labelled). One in five of the labelled
    texts calibrates the thresholds and is not trained on. Every text is read
    whole; null and empty texts get the score of an empty text. Other columns
    are kept; those named like the new ones are replaced.
    """
    learning = stored(shares_of_labelled_texts(docs, labels, "toxic"), "labelled")
    calibrates = F.pmod(F.xxhash64(F.lit("calibration"), "doc_id"), F.lit(5)) == 0
    shared = docs.sparkSession.sparkContext.broadcast(train(learning.where(~calibrates)))

    @F.arrow_udf("double")
    def toxicity(batch: pa.Array) -> pa.Array:
        return pa.array(score(shared.value, batch))

    threshold = F.lit(0.5)
    for name, value in language_thresholds(learning.where(calibrates).select("lang", "label", toxicity("text").alias("toxicity"))).items():
        threshold = F.when(F.coalesce("lang", F.lit("")) == name, value).otherwise(threshold)
    return docs.withColumn("toxicity", toxicity("text")).withColumn("toxic", F.col("toxicity") >= threshold)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; predicted is 1 from a score of 0.5 on, flagged uses the language's threshold."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    scored = with_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), F.col("toxic").cast("int").alias("flagged"),
    )
