"""Term counts and TF-IDF weights on small hand-computed cases."""

from __future__ import annotations

from math import isclose, log, sqrt

from tidings.operators import terms

# Made-up texts.
TEXTS = [("u1", "a", "Storm storm the coast"), ("u2", "a", "coast wins"), ("u3", "b", "the"), ("u4", "b", None)]


def documents(spark):
    return spark.createDataFrame(TEXTS, "url string, category string, text string")


def test_bigrams_span_removed_stop_words(spark):
    found = {(r.url, r.term): r.tf for r in terms.ngram_terms(documents(spark)).collect()}
    assert found == {
        ("u1", "storm"): 2, ("u1", "coast"): 1, ("u1", "storm storm"): 1, ("u1", "storm coast"): 1,
        ("u2", "coast"): 1, ("u2", "wins"): 1, ("u2", "coast wins"): 1,
    }


def test_weights_are_smoothed_and_normalised(spark):
    weights = {(r.url, r.term): r.weight for r in terms.tfidf_weights(terms.ngram_terms(documents(spark))).collect()}
    rare = log(3 / 2) + 1
    assert isclose(weights["u2", "coast"], 1 / sqrt(1 + 2 * rare**2))
    assert isclose(weights["u1", "storm"], 2 * rare / sqrt(1 + 6 * rare**2))


def test_ties_at_the_cut_go_to_the_first_term(spark):
    counted = terms.ngram_terms(documents(spark))
    # coast and storm occur twice; of the terms that occur once, "coast wins" sorts first
    assert {r.term for r in terms.tfidf_weights(counted, max_features=3).collect()} == {"coast", "storm", "coast wins"}
    keyed = terms.tfidf_weights(terms.ngram_terms(documents(spark), keys=["category"]), max_features=3, keys=["category"])
    assert {r.term for r in keyed.collect()} == {"storm", "coast", "coast wins"}


def test_no_task_sorts_the_whole_vocabulary(spark):
    plan = terms.tfidf_weights(terms.ngram_terms(documents(spark)), max_features=3)._jdf.queryExecution().toString()
    assert "TakeOrderedAndProject" in plan


def test_top_terms_skip_small_categories(spark):
    top = terms.top_terms_by_key(documents(spark), "category", k=1, min_docs=2).collect()
    assert [(r.category, r.rank, r.term) for r in top] == [("a", 1, "storm")]


def test_tasks_grow_with_the_length_of_the_texts(spark, monkeypatch):
    monkeypatch.setattr(terms, "PARTITION_CHARACTERS", 10)
    texts = spark.createDataFrame([(str(i), "word " * 20) for i in range(10)], "url string, text string")
    assert terms.ngram_terms(texts).rdd.getNumPartitions() == 100
    assert terms.ngram_terms(texts.limit(0)).count() == 0


def test_tasks_grow_with_the_number_of_terms(spark, monkeypatch):
    monkeypatch.setattr(terms, "PARTITION_TERMS", 2)
    weights = terms.tfidf_weights(terms.ngram_terms(documents(spark)))
    assert weights.rdd.getNumPartitions() == 4  # of seven terms
    assert "BroadcastHashJoin" not in weights._jdf.queryExecution().executedPlan().toString()


def test_terms_are_extracted_once(spark):
    plan = terms.ngram_terms(documents(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1
