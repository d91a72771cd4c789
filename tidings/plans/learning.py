"""Learning jobs: term features, sampling, classifiers, predictions and forecasts.

Each public function takes ``(spark, tables_dir)`` plus optional parameters
and returns a DataFrame. Training saves its models in a folder; predictions
load them from there, or train first when no folder is given.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import aggregates, classifier, evaluation, filters, forecast, sampling, term_classifier, terms, timeseries
from ..session import new_work_folder
from ..sources import sinks
from .labelling import LEARNING, label_articles_for_ml_job, labelled_articles
from .landing import cleaned_articles

# Headlines scored after each headline-classifier run as a quick sanity view.
SAMPLE_HEADLINES = (
    "Border talks resume between Islamabad and Kabul delegations",
    "Tehran weighs response to new shipping restrictions",
    "Beijing unveils stimulus for chip makers",
    "Washington lawmakers debate election security funding",
    "Ankara hosts regional energy summit",
)


def headline_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trainable headline rows (url, text, label) of classes with at least five rows."""
    return filters.keep_supported_classes(filters.filter_trainable(cleaned_articles(spark, tables_dir, ["title", "country"]), "headline"))


def filter_trainable(spark: SparkSession, tables_dir: str, preset: str = "headline", target: str = "country_for_ml") -> DataFrame:
    """Rows a classifier may train on, as (url, text, label)."""
    source = cleaned_articles(spark, tables_dir, ["title", "country"]) if preset == "headline" else labelled_articles(spark, tables_dir)
    return filters.filter_trainable(source, preset, target)


def keep_supported_classes(spark: SparkSession, tables_dir: str, min_count: int = 5) -> DataFrame:
    """Trainable headline rows whose class has at least ``min_count`` rows."""
    return filters.keep_supported_classes(filter_trainable(spark, tables_dir), "label", min_count)


def ngram_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unigram and bigram counts of each trainable headline."""
    return terms.ngram_terms(filter_trainable(spark, tables_dir))


def tfidf_weights(spark: SparkSession, tables_dir: str, min_df: int = 1, max_df: float = 1.0, max_features: int | None = None) -> DataFrame:
    """Smoothed, normalised TF-IDF weights of each trainable headline's terms.

    The term table feeds the document count, the vocabulary and the weights,
    so it is written once for the job.
    """
    return terms.tfidf_weights(sinks.stored(ngram_terms(spark, tables_dir), "terms"), min_df, max_df, max_features)


def top_terms_by_category(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten most characteristic terms of each rule category.

    The labelled documents feed the category sizes and the term extraction,
    so they are written once for the job.
    """
    # numbers stand for the URLs, which every term of a document would repeat
    number = F.monotonically_increasing_id().alias("url")
    docs = sinks.stored(labelled_articles(spark, tables_dir).select(number, "text", "category"), "labelled")
    return terms.top_terms_by_key(docs, "category", k)


def capped_classes(rows: DataFrame, n: int, seed: int = 42, min_count: int = 5) -> DataFrame:
    """At most n seeded-random rows of each class that has at least ``min_count``.

    The cap comes first: tasks then drop most rows of a large class before it is
    brought together, and what is left still shows whether a class is large enough.
    """
    capped = sampling.cap_per_class(rows, "label", max(n, min_count), seed)
    supported = filters.keep_supported_classes(capped, "label", min_count)
    return supported if n >= min_count else sampling.cap_per_class(supported, "label", n, seed)


def cap_per_class(spark: SparkSession, tables_dir: str, n: int = 200, seed: int = 42) -> DataFrame:
    """At most n seeded-random rows per class of the supported headline rows."""
    return capped_classes(filter_trainable(spark, tables_dir), n, seed)


def stratified_split(spark: SparkSession, tables_dir: str, test: float = 0.3, seed: int = 42) -> DataFrame:
    """Class-proportional train/test split of the supported headline rows."""
    return sampling.stratified_split(headline_rows(spark, tables_dir), "label", test, seed).select("url", "label", "split")


def train_headline_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None):
    """Fit the headline-to-country classifier and write its outputs.

    Returns (model, test predictions). Outputs under ``out_dir``: the saved
    model, test predictions, metrics, classification report and the sample
    headline predictions.
    """
    out_dir = out_dir or new_work_folder(spark, "headline")
    split = sinks.stored(sampling.stratified_split(headline_rows(spark, tables_dir), "label", 0.3, 42), "split")
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    term_classifier.train_term_classifier(train, min_df=1, max_df=0.95, c=0.5, balanced=True).save(f"{out_dir}/model")
    model = term_classifier.TermClassifier.load(spark, f"{out_dir}/model")
    scored = model.predict(test)
    predictions = scored.select(
        "url", F.col("text").alias("title"), F.col("label").alias("actual_country"), F.col("prediction").alias("predicted_country")
    )
    sinks.write_table(predictions, f"{out_dir}/test_predictions")
    stored = spark.read.parquet(f"{out_dir}/test_predictions")
    run = stored.withColumn("run_id", F.lit("headline"))
    metrics = evaluation.model_metrics(run).withColumn("train_size", F.lit(train.count()))
    sinks.write_results(
        {"prediction_metrics": metrics, "classification_report": evaluation.classification_report(run)},
        out_dir,
    )
    samples = spark.createDataFrame([(t,) for t in SAMPLE_HEADLINES], "text string")
    sinks.write_results({"sample_predictions": model.predict(samples).select("text", "prediction")}, out_dir)
    return model, stored


def train_headline_country_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the headline classifier; return its held-out predictions."""
    return train_headline_model(spark, tables_dir)[1]


def predict_labels(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Country predicted for every cleaned article title by the headline classifier saved in ``model_dir``."""
    if model_dir is None:
        model_dir = new_work_folder(spark, "headline")
        train_headline_model(spark, tables_dir, model_dir)
    model = term_classifier.TermClassifier.load(spark, f"{model_dir}/model")
    titles = cleaned_articles(spark, tables_dir, ["title"]).select("url", F.col("title").alias("text"))
    return model.predict(titles).select("url", "prediction")


DASHBOARD_TARGETS = ("country_for_ml", "category")


def fit_dashboard_model(labelled: DataFrame, target: str):
    """One dashboard classifier: (status, train_size, test_size, accuracy, model, test predictions).

    The articles are read once: the rows left by the cap are written, and still
    tell which classes are large enough and whether there are 20 rows.
    """
    capped = sinks.stored(sampling.cap_per_class(filters.filter_trainable(labelled, "dashboard", target), "label", 200, 42), "capped")
    rows = filters.keep_supported_classes(capped)
    stats = rows.agg(F.count("label").alias("n"), F.count_distinct("label").alias("k")).first()
    if stats.k < 2 or stats.n < 20:
        return "no_model", None, None, None, None, None
    split = sampling.stratified_split(rows, "label", 0.3, 42).persist()
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    model = classifier.train_text_classifier(train, min_df=2, max_df=0.9, max_features=5000, c=1.0)
    scored = model.predict(test).persist()
    acc = classifier.accuracy(scored)
    result = ("trained", train.count(), scored.count(), acc, model, scored)
    split.unpersist()
    return result


def dashboard_models(spark: SparkSession, tables_dir: str, out_dir: str | None = None, labelled: DataFrame | None = None):
    """Fit both dashboard classifiers; returns {target: (status, train_size, test_size, accuracy)}.

    The two targets are independent, so they are fitted from two driver
    threads at once; Spark schedules both sets of jobs on the same executors.
    A stored labelled table can be given as ``labelled``; else one is written,
    whose readers take only the columns they need, in tasks of bounded size.
    """
    out_dir = out_dir or new_work_folder(spark, "dashboard")
    labelled = sinks.stored(labelled_articles(spark, tables_dir), "labelled") if labelled is None else labelled

    def fit(target: str):
        status, n_train, n_test, acc, model, scored = fit_dashboard_model(labelled, target)
        if model is not None:
            model.save(f"{out_dir}/{target}/model")
            run = scored.select(F.lit(target).alias("run_id"), F.col("label").alias("actual_country"), F.col("prediction").alias("predicted_country"))
            sinks.write_table(evaluation.confusion_matrix(run), f"{out_dir}/{target}/confusion_matrix")
            scored.unpersist()
        return target, (status, n_train, n_test, acc)

    with ThreadPoolExecutor(max_workers=len(DASHBOARD_TARGETS)) as pool:
        return dict(pool.map(fit, DASHBOARD_TARGETS))


def train_text_classifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard training of the country and category classifiers, with accuracy."""
    results = dashboard_models(spark, tables_dir)
    rows = [(t, *results[t]) for t in DASHBOARD_TARGETS]
    return spark.createDataFrame(rows, "target string, status string, train_size bigint, test_size bigint, accuracy double")


def predict_hybrid(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Country by rule first then model; category by model first then rule.

    ``model_dir`` holds the dashboard classifiers of an earlier training; a
    target that had too few rows has none there.
    """
    labelled = labelled_articles(spark, tables_dir)
    if model_dir is None:
        labelled = sinks.stored(labelled, "labelled")
        model_dir = new_work_folder(spark, "dashboard")
        dashboard_models(spark, tables_dir, model_dir, labelled)
    country_model, category_model = (
        classifier.TextClassifier.load(path) if sinks.path_exists(spark, path) else None
        for path in (f"{model_dir}/{target}/model" for target in DASHBOARD_TARGETS)
    )
    rows = labelled.select("url", "text", "inferred_country", "category")
    if country_model is not None:
        rows = country_model.predict(rows).withColumnRenamed("prediction", "_country_model")
    else:
        rows = rows.withColumn("_country_model", F.lit(None).cast("string"))
    if category_model is not None:
        rows = category_model.predict(rows).withColumnRenamed("prediction", "_category_model")
    else:
        rows = rows.withColumn("_category_model", F.lit(None).cast("string"))
    country = F.when(F.col("inferred_country") != "Unknown", F.col("inferred_country")).otherwise(F.col("_country_model"))
    category = F.coalesce(F.col("_category_model"), F.col("category"))
    return rows.select("url", country.alias("country"), category.alias("category"))


def forecast_smoothed_volume(
    spark: SparkSession, tables_dir: str, start: dt.date = dt.date(2026, 4, 21), end: dt.date = dt.date(2026, 4, 24), keys=()
) -> DataFrame:
    """Three-day volume forecast from the smoothed daily series of a fixed window."""
    return forecast.forecast_smoothed(cleaned_articles(spark, tables_dir, ["published_at", *keys]), start, end, keys)


def forecast_smoothed_volume_job(spark: SparkSession, tables_dir: str, out_path: str) -> DataFrame:
    """Write the forecast table (date, predicted_articles)."""
    result = forecast_smoothed_volume(spark, tables_dir).select("date", "predicted_articles")
    sinks.write_table(result, out_path, fmt="csv")
    return result


def forecast_daily_volume(spark: SparkSession, tables_dir: str, keys=(), **selection) -> DataFrame:
    """Five-day forecast of the selected labelled articles' zero-filled daily series.

    The labelled table has exactly the cleaned rows (cleaning already drops
    rows without a publish time), so without a selection, and with keys the
    cleaned table carries unchanged, the series is counted from the cleaned
    publish dates alone instead of labelling every text first.
    """
    from .explore import select_articles

    if not selection and set(keys) <= {"source_system"}:
        rows = cleaned_articles(spark, tables_dir, ["published_at", *keys])
        rows = rows.fillna({"source_system": "Unknown"}) if keys else rows
    else:
        # a dashboard selects countries by the label its models learn
        rows = select_articles(labelled_articles(spark, tables_dir).withColumn("country", F.col("country_for_ml")), **selection)
    return forecast.forecast_daily(rows, keys)


def select_labelled(labelled: DataFrame, sources=None, categories=None, countries=None) -> DataFrame:
    """Labelled articles of the given feeds, rule categories and learning countries.

    None selects everything, and so does an empty list of countries; an empty
    list of sources or categories selects nothing.
    """
    for column, wanted in (("source_system", sources), ("category", categories), ("country_for_ml", countries or None)):
        if wanted is not None:
            labelled = labelled.where(F.col(column).isin(list(wanted)))
    return labelled


def labelled_listing(labelled: DataFrame, titles: DataFrame) -> DataFrame:
    """Publish time, feed, rule category and learning country of labelled articles, with their cleaned titles.

    Titles are merged, as a table with a row per article is too large to broadcast.
    """
    return labelled.select("url", "published_at", "source_system", "category", "country_for_ml").join(titles.select("url", "title").hint("merge"), "url")


def labelled_article_listing(spark: SparkSession, tables_dir: str, **selection) -> DataFrame:
    """The learning dashboard's article table for one selection."""
    return labelled_listing(select_labelled(labelled_articles(spark, tables_dir), **selection), cleaned_articles(spark, tables_dir, ["title"]))


def learning_panels(chosen: DataFrame) -> DataFrame:
    """(panel, label, day, articles): KPIs, articles per feed and per category, and per day with zeros; no rows without articles."""
    kpis = chosen.agg(
        F.count(F.lit(1)).alias("articles"),
        F.count_distinct("source_system").alias("sources"),
        F.count_distinct("country_for_ml").alias("countries"),
        F.count_distinct("category").alias("categories"),
    ).where("articles > 0")
    no_day = F.lit(None).cast("date").alias("day")
    panels = kpis.unpivot([], kpis.columns, "label", "articles").select(F.lit("kpi").alias("panel"), "label", no_day, "articles")
    for panel, column in (("source", "source_system"), ("category", "category")):
        counts = aggregates.value_counts(chosen, column)
        panels = panels.unionByName(counts.select(F.lit(panel).alias("panel"), F.col("value").alias("label"), no_day, "articles"))
    days = timeseries.daily_counts_dense(chosen)
    return panels.unionByName(days.select(F.lit("series").alias("panel"), F.lit("day").alias("label"), F.col("date").alias("day"), "articles"))


def learning_dashboard_job(spark: SparkSession, tables_dir: str, out_dir: str, **selection) -> DataFrame:
    """Clean and label all articles once and write every output of the learning dashboard under ``out_dir``.

    The selected articles give ``forecast``, ``top_terms``, ``listing`` and the
    panels returned; the classifiers learn from all of ``labelled``.
    """
    cleaned = sinks.stored(cleaned_articles(spark, tables_dir, LEARNING), "cleaned")
    labelled = label_articles_for_ml_job(spark, tables_dir, f"{out_dir}/labelled", cleaned)
    chosen = select_labelled(labelled, **selection)
    sinks.write_table(forecast.forecast_daily(chosen), f"{out_dir}/forecast")
    # numbers stand for the URLs, which every term of a document would repeat
    texts = chosen.select(F.monotonically_increasing_id().alias("url"), "text", "category")
    sinks.write_table(terms.top_terms_by_key(texts, "category"), f"{out_dir}/top_terms")
    sinks.write_table(labelled_listing(chosen, cleaned), f"{out_dir}/listing")
    dashboard_models(spark, tables_dir, f"{out_dir}/models", labelled)
    return learning_panels(chosen)


def learning_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The learning dashboard's panels over all articles; its tables and models go to a fresh folder."""
    return learning_dashboard_job(spark, tables_dir, new_work_folder(spark, "learning"))
