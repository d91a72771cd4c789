"""Text classifiers: TF-IDF features and one-vs-rest linear SVMs on Spark ML.

Features match ``terms.tfidf_weights``: unigrams and bigrams after stop-word
removal, document-frequency pruning, an optional vocabulary cap and the
smoothed weight ``tf * (ln((1 + N) / (1 + df)) + 1)``, L2-normalised.
N counts the documents with a term, and ties at the cap go to the term that
sorts first. An ``ElementwiseProduct`` turns raw counts into these weights. The
vocabulary is fitted on the training rows only and applied unchanged to test
and new rows.

The model is ``OneVsRest(LinearSVC)``: one binary hinge-loss SVM per class,
fitted in parallel. A soft-margin constant C maps to
``regParam = 1 / (C * N)``; balanced class weights are ``N / (K * n_class)``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LinearSVC, OneVsRest
from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    IndexToString,
    NGram,
    Normalizer,
    RegexTokenizer,
    SQLTransformer,
    StopWordsRemover,
    StringIndexer,
)
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.stop_words import english_stop_words
from .terms import TOKEN_PATTERN

# Labelled rows a model is fitted on: the vocabulary of so many rows fits the driver.
MOST_ROWS = 1_000_000
# Rows that one task of the solver reads in an iteration, so the tasks grow with the rows.
PARTITION_ROWS = 10_000


@dataclass
class TextClassifier:
    """A fitted feature pipeline and classifier, with its class labels."""

    model: PipelineModel
    labels: list[str]

    def predict(self, rows: DataFrame, text: str = "text") -> DataFrame:
        """``rows`` plus ``prediction`` (a training label, never null)."""
        scored = self.model.transform(rows.withColumnRenamed(text, "_text") if text != "_text" else rows)
        return scored.withColumnRenamed("_text", text).drop(*_work_columns())

    def save(self, path: str) -> None:
        self.model.save(path)

    @staticmethod
    def load(path: str) -> "TextClassifier":
        model = PipelineModel.load(path)
        labels = list(next(s for s in model.stages if isinstance(s, IndexToString)).getLabels())
        return TextClassifier(model, labels)


def _work_columns():
    return ["_tokens", "_kept", "_bigrams", "_terms", "_counts", "_weighted", "features", "rawPrediction", "_pred_idx"]


def _term_stages(stop_words: Sequence[str] | None):
    stop = list(english_stop_words() if stop_words is None else stop_words)
    return [
        RegexTokenizer(inputCol="_text", outputCol="_tokens", pattern=TOKEN_PATTERN, gaps=False, toLowercase=True, minTokenLength=2),
        StopWordsRemover(inputCol="_tokens", outputCol="_kept", stopWords=stop, caseSensitive=True),
        NGram(n=2, inputCol="_kept", outputCol="_bigrams"),
        SQLTransformer(statement="SELECT *, concat(_kept, _bigrams) AS _terms FROM __THIS__"),
    ]


def vocabulary(docs: DataFrame, min_df: float = 1, max_df: float = 1.0, max_features: int | None = None) -> dict[str, float]:
    """Inverse document frequency of every kept term in the ``_terms`` of ``docs``, most frequent terms first."""
    def flagged(terms, first):
        return F.transform(terms, lambda t: F.struct(t.alias("term"), F.lit(first).alias("first")))

    # every occurrence once, and once more per document
    seen = docs.select(F.inline(F.concat(flagged("_terms", 0), flagged(F.array_distinct("_terms"), 1))))
    stats = seen.groupBy("term").agg(F.sum("first").alias("df"), F.count_if(F.col("first") == 0).alias("total"))
    n = docs.where(F.size("_terms") > 0).count()
    kept = stats.where((F.col("df") >= min_df) & (F.col("df") <= max_df * n)).orderBy(F.col("total").desc(), F.col("term").asc())
    if max_features is not None:
        kept = kept.limit(max_features)
    return {r.term: math.log((1 + n) / (1 + r.df)) + 1 for r in kept.collect()}


def train_text_classifier(
    train: DataFrame,
    text: str = "text",
    label: str = "label",
    min_df: float = 1,
    max_df: float = 1.0,
    max_features: int | None = None,
    c: float = 1.0,
    balanced: bool = False,
    max_iter: int = 50,
    stop_words: Sequence[str] | None = None,
    max_rows: int = MOST_ROWS,
    partition_rows: int = PARTITION_ROWS,
) -> TextClassifier:
    """Fit TF-IDF features and a one-vs-rest linear SVM on ``train``.

    Beyond about ``max_rows`` rows, a random sample of that size is used.
    The solver runs one job per iteration, with a task for about every
    ``partition_rows`` rows.
    """
    found = train.count()
    share = min(1.0, max_rows / max(found, 1))
    rows = train.select(F.col(text).alias("_text"), F.col(label).alias("_label")).sample(share, 42)
    if balanced:
        counts = rows.groupBy("_label").agg(F.count(F.lit(1)).alias("_n"))
        totals = counts.agg(F.sum("_n").alias("n"), F.count(F.lit(1)).alias("k")).first()
        rows = rows.join(counts, "_label").withColumn("_weight", F.lit(float(totals.n)) / (F.lit(float(totals.k)) * F.col("_n")))
        n_rows = totals.n
    else:
        rows = rows.withColumn("_weight", F.lit(1.0))
        n_rows = rows.count()
    rows = rows.repartition(max(1, math.ceil(share * found / partition_rows))).persist()
    terms = _term_stages(stop_words)
    idf = vocabulary(PipelineModel(terms).transform(rows), min_df, max_df, max_features)
    if not idf:
        raise ValueError("no term of the training texts is in the vocabulary")
    indexer = StringIndexer(inputCol="_label", outputCol="_label_idx", stringOrderType="alphabetAsc").fit(rows)
    svm = LinearSVC(
        featuresCol="features",
        labelCol="_label_idx",
        weightCol="_weight",
        regParam=1.0 / (c * max(n_rows, 1)),
        standardization=False,
        maxIter=max_iter,
        tol=1e-4,
    )
    features = PipelineModel([
        *terms,
        CountVectorizerModel.from_vocabulary(list(idf), inputCol="_terms", outputCol="_counts"),
        ElementwiseProduct(inputCol="_counts", outputCol="_weighted", scalingVec=DenseVector(list(idf.values()))),
        Normalizer(inputCol="_weighted", outputCol="features", p=2.0),
    ])
    labels = list(indexer.labels)
    ovr = OneVsRest(classifier=svm, featuresCol="features", labelCol="_label_idx", weightCol="_weight",
                    predictionCol="_pred_idx", parallelism=max(1, min(len(labels), 8)))
    model_input = indexer.transform(features.transform(rows)).select("features", "_label_idx", "_weight").persist()
    fitted = ovr.fit(model_input)
    model_input.unpersist()
    to_label = IndexToString(inputCol="_pred_idx", outputCol="prediction", labels=labels)
    pipeline = PipelineModel(stages=[*features.stages, fitted, to_label])
    rows.unpersist()
    return TextClassifier(pipeline, labels)


def accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> float | None:
    """Share of rows whose prediction equals the label."""
    return scored.agg(F.avg((F.col(label) == F.col(prediction)).cast("double"))).first()[0]
