"""Evaluation jobs over the saved prediction log of model runs.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import evaluation
from ..sources import tables


def model_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, test size and classes of each saved model run."""
    return evaluation.model_metrics(tables.prediction_log(spark, tables_dir))


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of each run, with summary rows."""
    return evaluation.classification_report(tables.prediction_log(spark, tables_dir))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual-by-predicted counts of each run over its sorted labels."""
    return evaluation.confusion_matrix(tables.prediction_log(spark, tables_dir))
