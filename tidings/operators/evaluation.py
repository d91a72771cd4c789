"""Evaluation of classifier predictions, per model run.

Input rows are (run key, actual, predicted). Everything is derived from one
aggregate of (run, actual, predicted) counts, so the prediction rows are
shuffled once; the label grid of a run is built by exploding that run's own
sorted label list, whose length is the number of classes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _labels(actual: str, predicted: str):
    return F.array_sort(F.array_union(F.collect_set(actual), F.collect_set(predicted)))


def model_metrics(pred: DataFrame, run: str = "run_id", actual: str = "actual_country", predicted: str = "predicted_country") -> DataFrame:
    """Per run: accuracy, test size and the sorted labels seen."""
    return pred.groupBy(run).agg(
        F.avg((F.col(actual) == F.col(predicted)).cast("double")).alias("accuracy"),
        F.count(F.lit(1)).alias("test_size"),
        _labels(actual, predicted).alias("classes"),
    )


def pair_counts(pred: DataFrame, run: str = "run_id", actual: str = "actual_country", predicted: str = "predicted_country") -> DataFrame:
    return pred.groupBy(F.col(run).alias("run_id"), F.col(actual).alias("actual"), F.col(predicted).alias("predicted")).agg(
        F.count(F.lit(1)).alias("n")
    )


def confusion_matrix(pred: DataFrame, run: str = "run_id", actual: str = "actual_country", predicted: str = "predicted_country") -> DataFrame:
    """Actual-by-predicted counts over each run's sorted labels, zeros included."""
    counts = pair_counts(pred, run, actual, predicted)
    labels = counts.groupBy("run_id").agg(_labels("actual", "predicted").alias("labels"))
    grid = labels.select("run_id", F.explode("labels").alias("actual"), "labels").select(
        "run_id", "actual", F.explode("labels").alias("predicted")
    )
    filled = grid.join(counts, ["run_id", "actual", "predicted"], "left")
    return filled.select("run_id", "actual", "predicted", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def _ratio(num, den):
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def classification_report(pred: DataFrame, run: str = "run_id", actual: str = "actual_country", predicted: str = "predicted_country") -> DataFrame:
    """Per run and label: precision, recall, F1 and support; then accuracy, macro and weighted rows.

    Each ratio is 0 when its denominator is 0. The accuracy row repeats the
    accuracy in all four columns; the average rows carry the run's row count
    as support.
    """
    counts = pair_counts(pred, run, actual, predicted)
    roles = counts.select(
        "run_id",
        F.explode(
            F.array(
                F.struct(F.col("actual").alias("label"), F.col("n").alias("act"), F.lit(0).cast("bigint").alias("prd"),
                         F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(F.lit(0)).cast("bigint").alias("tp")),
                F.struct(F.col("predicted").alias("label"), F.lit(0).cast("bigint").alias("act"), F.col("n").alias("prd"),
                         F.lit(0).cast("bigint").alias("tp")),
            )
        ).alias("r"),
    ).select("run_id", "r.*")
    per_label = roles.groupBy("run_id", "label").agg(
        F.sum("act").alias("act"), F.sum("prd").alias("prd"), F.sum("tp").alias("tp")
    )
    p = _ratio(F.col("tp").cast("double"), F.col("prd"))
    r = _ratio(F.col("tp").cast("double"), F.col("act"))
    scored = per_label.select(
        "run_id",
        "label",
        p.alias("precision"),
        r.alias("recall"),
        "act",
        "tp",
    ).withColumn(
        "f1_score", _ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    ).withColumn("support", F.col("act").cast("double"))
    per_run = scored.groupBy("run_id").agg(
        F.sum("act").cast("double").alias("rows"),
        (F.sum("tp") / F.sum("act")).alias("accuracy"),
        F.avg("precision").alias("macro_p"),
        F.avg("recall").alias("macro_r"),
        F.avg("f1_score").alias("macro_f"),
        (F.sum(F.col("precision") * F.col("act")) / F.sum("act")).alias("weighted_p"),
        (F.sum(F.col("recall") * F.col("act")) / F.sum("act")).alias("weighted_r"),
        (F.sum(F.col("f1_score") * F.col("act")) / F.sum("act")).alias("weighted_f"),
    )
    summary = per_run.select(
        "run_id",
        F.explode(
            F.array(
                F.struct(F.lit("accuracy").alias("label"), F.col("accuracy").alias("precision"), F.col("accuracy").alias("recall"),
                         F.col("accuracy").alias("f1_score"), F.col("accuracy").alias("support")),
                F.struct(F.lit("macro avg").alias("label"), F.col("macro_p").alias("precision"), F.col("macro_r").alias("recall"),
                         F.col("macro_f").alias("f1_score"), F.col("rows").alias("support")),
                F.struct(F.lit("weighted avg").alias("label"), F.col("weighted_p").alias("precision"), F.col("weighted_r").alias("recall"),
                         F.col("weighted_f").alias("f1_score"), F.col("rows").alias("support")),
            )
        ).alias("s"),
    ).select("run_id", "s.*")
    return scored.select("run_id", "label", "precision", "recall", "f1_score", "support").unionByName(summary)
