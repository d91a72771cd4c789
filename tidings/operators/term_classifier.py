"""A one-vs-rest linear SVM over TF-IDF terms whose vocabulary and weights stay tables.

For training texts with more terms than one machine holds. Features are those
of ``terms.tfidf_weights``. The rows are dealt at random into shares; a task
fits the machine on one share by dual coordinate descent, all classes at once,
and the mean of the shares' machines is the model. Rows that fit one share give
the machine of all rows. Terms are known by their 64-bit hash.

Tables with a row per term or text are merged, never broadcast: files of few
megabytes can hold weights that take the driver hundreds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.sinks import stored, write_table
from .terms import inverse_frequencies, ngram_terms, weighted_terms

# Training rows that one task fits the machine on.
SHARE_ROWS = 50_000


def fit_share(terms: np.ndarray, values: np.ndarray, starts: np.ndarray, labels: np.ndarray, costs: np.ndarray, classes: int,
              passes: int = 20, tolerance: float = 0.1, seed: int = 42) -> np.ndarray:
    """Weights (term, class) of hinge-loss machines; row i has the terms from ``starts[i]`` on and may cost ``costs[i]``.

    ``terms`` count from 0. The last row of the result is the intercept, a term that all texts have.
    """
    random = np.random.default_rng(seed)
    weights = np.zeros((terms.max(initial=-1) + 2, classes))
    signs = np.where(labels[:, None] == np.arange(classes), 1.0, -1.0)
    duals = np.zeros_like(signs)
    rows = []
    for begin, end in zip(starts[:-1], starts[1:]):
        found = np.append(values[begin:end], 1.0)
        rows.append((np.append(terms[begin:end], len(weights) - 1), found, found @ found))
    for _ in range(passes):
        largest = 0.0
        for i in random.permutation(len(rows)):
            places, found, square = rows[i]
            near = weights[places]
            slope = signs[i] * (found @ near) - 1
            moved = np.minimum(np.maximum(duals[i] - slope / square, 0), costs[i]) - duals[i]
            change = np.abs(moved).max()
            if change > 1e-9:
                duals[i] += moved
                weights[places] = near + found[:, None] * (moved * signs[i])
                largest = max(largest, change * square)
        if largest < tolerance:
            break
    return weights


@dataclass
class TermClassifier:
    """Class labels, the intercept of each, and a table (term, idf, weights) with one weight per label."""

    labels: list[str]
    intercepts: list[float]
    table: DataFrame

    def predict(self, rows: DataFrame, text: str = "text") -> DataFrame:
        """``rows`` plus ``prediction`` (a training label, never null)."""
        numbered = stored(rows.withColumn("_id", F.monotonically_increasing_id()), "texts")
        counted = ngram_terms(numbered.select(F.col("_id").alias("url"), F.col(text).alias("text")))
        found = counted.select("url", F.xxhash64("term").alias("term"), "tf").join(self.table.hint("merge"), "term")
        value = F.col("tf") * F.col("idf")
        sums = [F.sum(value * F.col("weights")[k]).alias(f"_{k}") for k in range(len(self.labels))]
        scored = found.groupBy(F.col("url").alias("_id")).agg(F.sqrt(F.sum(value * value)).alias("_norm"), *sums)
        # the smallest struct has the highest score, ties to the earlier label
        scores = [F.struct((-(F.col(f"_{k}") / F.col("_norm") + b)).alias("score"), F.lit(k).alias("rank")) for k, b in enumerate(self.intercepts)]
        labels = F.array(*map(F.lit, self.labels))
        best = scored.select("_id", F.get(labels, F.array_min(F.array(*scores))["rank"]).alias("prediction"))
        without_terms = self.labels[int(np.argmax(self.intercepts))]
        return numbered.join(best.hint("merge"), "_id", "left").drop("_id").fillna(without_terms, "prediction")

    def save(self, path: str) -> None:
        write_table(self.table, f"{path}/terms")
        classes = self.table.sparkSession.createDataFrame(list(zip(range(len(self.labels)), self.labels, self.intercepts)), "rank int, label string, intercept double")
        write_table(classes.coalesce(1), f"{path}/classes")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "TermClassifier":
        classes = spark.read.parquet(f"{path}/classes").orderBy("rank").collect()
        return TermClassifier([r.label for r in classes], [r.intercept for r in classes], spark.read.parquet(f"{path}/terms"))


def train_term_classifier(train: DataFrame, min_df: int = 1, max_df: float = 1.0, c: float = 1.0, balanced: bool = False, share_rows: int = SHARE_ROWS) -> TermClassifier:
    """Fit the classifier on every row of ``train`` (text, label).

    ``c`` is the soft-margin constant over all rows; ``balanced`` weighs a row by
    ``N / (K * rows of its class)``. Only labels and their counts reach the driver.
    """
    rows = stored(train.select(F.monotonically_increasing_id().alias("url"), "text", "label"), "training")
    counts = {r.label: r["count"] for r in rows.groupBy("label").count().orderBy("label").collect()}
    labels, total = list(counts), sum(counts.values())
    shares = max(1, math.ceil(total / share_rows))
    counted = stored(ngram_terms(rows).select("url", F.xxhash64("term").alias("term"), "tf"), "terms")
    idf = stored(inverse_frequencies(counted, min_df, max_df), "vocabulary")
    vectors = weighted_terms(counted, idf, large_vocab=True).groupBy("url").agg(F.collect_list("term").alias("terms"), F.collect_list("weight").alias("values"))
    # a share stands for all rows, so each of its rows may cost as much as the rows it stands for
    cost = {label: c * shares * (total / (len(labels) * n) if balanced else 1.0) for label, n in counts.items()}
    places = {label: k for k, label in enumerate(labels)}

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        share = pa.Table.from_batches(batches)
        if not share.num_rows:
            return
        texts = share.column("terms").combine_chunks()
        lengths = np.diff(texts.offsets.to_numpy())
        known, terms = np.unique(texts.flatten().to_numpy(), return_inverse=True)
        names = share.column("label").to_pylist()
        weights = fit_share(
            terms, share.column("values").combine_chunks().flatten().to_numpy(), np.append(0, np.cumsum(lengths)),
            np.array([places[name] for name in names]), np.array([cost[name] for name in names]), len(places),
        )
        for begin in range(0, len(weights), 10_000):
            part = weights[begin : begin + 10_000]
            keys = pa.array([*known[begin : begin + 10_000].tolist(), *([None] if begin + 10_000 >= len(weights) else [])], pa.int64())
            yield pa.record_batch([keys, pa.array(list(part), pa.list_(pa.float64()))], ["term", "weights"])

    dealt = rows.select("url", "label").join(vectors.hint("merge"), "url").select("label", "terms", "values", F.xxhash64(F.lit(42), "url").alias("_h"))
    fitted = dealt.repartition(shares, "_h").drop("_h").mapInArrow(fit, "term bigint, weights array<double>")
    means = [(F.sum(F.col("weights")[k]) / shares).alias(f"_{k}") for k in range(len(labels))]
    machine = stored(fitted.groupBy("term").agg(*means).select("term", F.array(*(f"_{k}" for k in range(len(labels)))).alias("weights")), "machine")
    intercept = machine.where("term is null").first()
    if intercept is None:
        raise ValueError("no term of the training texts is in the vocabulary")
    return TermClassifier(labels, list(intercept.weights), machine.join(idf.withColumnRenamed("_idf", "idf").hint("merge"), "term").select("term", "idf", "weights"))
