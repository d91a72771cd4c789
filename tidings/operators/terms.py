"""Term extraction and TF-IDF weights as long tables (key, url, term, value).

Tokens are maximal runs of two or more word characters (Unicode letters,
digits, underscore) of the lower-cased text. Stop words are removed before
bigrams are formed, so a bigram may span a removed word. Extraction uses
built-in regular-expression functions and Spark ML's stop-word and n-gram
transformers, all JVM-side.

TF-IDF follows the smoothed definition
``tf * (ln((1 + N) / (1 + df)) + 1)``, L2-normalised per document, where N
counts the documents with at least one term. Spark's ``IDF`` omits the
``+ 1``, so the weights are computed here from aggregates. An optional key
(such as a category) fits a separate vocabulary per key value in the same
job.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import NGram, StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.stop_words import english_stop_words
from ..sources.sinks import stored

TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"
# Text whose terms one task counts; the counts take some fifty times its length in memory.
PARTITION_CHARACTERS = 2_000_000
# Rows of a term table that one task weights.
PARTITION_TERMS = 200_000


def tokens(text_col: str = "text"):
    """Lower-cased word tokens of a text column, as an array."""
    return F.regexp_extract_all(F.lower(F.coalesce(F.col(text_col), F.lit(""))), F.lit(TOKEN_PATTERN), 0)


def term_arrays(docs: DataFrame, stop_words: Sequence[str] | None = None, text_col: str = "text") -> DataFrame:
    """``docs`` plus ``terms``: the unigrams then bigrams of each text."""
    stop = list(english_stop_words() if stop_words is None else stop_words)
    tokenised = docs.withColumn("_tokens", tokens(text_col))
    kept = StopWordsRemover(inputCol="_tokens", outputCol="_kept", stopWords=stop, caseSensitive=True).transform(tokenised)
    paired = NGram(n=2, inputCol="_kept", outputCol="_bigrams").transform(kept)
    return paired.withColumn("terms", F.concat("_kept", "_bigrams")).drop("_tokens", "_kept", "_bigrams")


def ngram_terms(docs: DataFrame, stop_words: Sequence[str] | None = None, keys: Sequence[str] = ()) -> DataFrame:
    """(keys..., url, term, tf): distinct terms of each document with their counts.

    Documents are hash-partitioned by url before tokenising, which multiplies
    the rows many times over. So the partition count follows the length of all
    texts (adaptive coalescing would size it by the text bytes alone): a task
    counts the terms of about ``PARTITION_CHARACTERS``, however many documents
    there are. The texts are written first, so that they are measured and read
    without being derived twice.
    """
    texts = stored(docs.select(*keys, "url", "text"), "documents")
    length = texts.agg(F.sum(F.char_length("text"))).first()[0] or 0
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(length / PARTITION_CHARACTERS))
    spread = texts.repartition(parts, "url")
    arrays = term_arrays(spread, stop_words)
    # a plain explode has Spark test for empty arrays before the rows are spread, which extracts all terms twice
    exploded = arrays.select(*keys, "url", F.explode_outer("terms").alias("term")).where("term is not null")
    return exploded.groupBy(*keys, "url", "term").agg(F.count(F.lit(1)).alias("tf"))


def inverse_frequencies(
    terms: DataFrame,
    min_df: int = 1,
    max_df: float = 1.0,
    max_features: int | None = None,
    keys: Sequence[str] = (),
) -> DataFrame:
    """(keys..., term, _idf): the smoothed inverse document frequency of every kept term.

    Per key value: N documents with a term; a term is kept when
    ``min_df <= df <= max_df * N``; with ``max_features`` only the terms of
    highest total tf (ties by term) are kept.
    """
    key_cols = list(keys)
    docs = terms.groupBy(*key_cols).agg(F.count_distinct("url").alias("_N")) if key_cols else None
    stats = terms.groupBy(*key_cols, "term").agg(F.count(F.lit(1)).alias("_df"), F.sum("tf").alias("_total"))
    if key_cols:
        stats = stats.join(docs, key_cols)
    else:
        # N as a scalar subquery: planned lazily, computed once, no driver loop.
        stats = stats.withColumn("_N", terms.select(F.count_distinct("url")).scalar())
    vocab = stats.where((F.col("_df") >= min_df) & (F.col("_df") <= F.lit(max_df) * F.col("_N")))
    by_total = [F.col("_total").desc(), F.col("term").asc()]
    if max_features is not None and not key_cols:
        vocab = vocab.orderBy(*by_total).limit(max_features)  # each task keeps its own best; no task sorts every term
    elif max_features is not None:
        rank = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*by_total))
        vocab = vocab.withColumn("_r", rank).where(F.col("_r") <= max_features).drop("_r")
    idf = F.log((F.lit(1.0) + F.col("_N")) / (F.lit(1.0) + F.col("_df"))) + F.lit(1.0)
    return vocab.select(*key_cols, "term", idf.alias("_idf"))


def weighted_terms(terms: DataFrame, vocab: DataFrame, keys: Sequence[str] = (), large_vocab: bool = False) -> DataFrame:
    """(keys..., url, term, weight): tf times the ``_idf`` of ``vocab``, normalised per document.

    ``terms`` is counted first, so it should be a written table. The tasks grow
    with that number, as each sorts its documents' terms in memory. A
    ``large_vocab`` is dealt to them by term and only its share is held: a term
    that most documents have passes through.
    """
    parts = max(1, math.ceil(terms.count() / PARTITION_TERMS))
    if large_vocab:
        terms = terms.repartition(parts, *keys, "term")
        vocab = vocab.repartition(parts, *keys, "term").hint("shuffle_hash")
    raw = terms.join(vocab, [*keys, "term"]).withColumn("_w", F.col("tf") * F.col("_idf")).repartition(parts, *keys, "url")
    norm = F.sqrt(F.sum(F.col("_w") * F.col("_w")).over(Window.partitionBy(*keys, "url")))
    return raw.select(*keys, "url", "term", (F.col("_w") / norm).alias("weight"))


def tfidf_weights(
    terms: DataFrame,
    min_df: int = 1,
    max_df: float = 1.0,
    max_features: int | None = None,
    keys: Sequence[str] = (),
) -> DataFrame:
    """(keys..., url, term, weight) over the vocabulary of ``inverse_frequencies``, normalised per document.

    A vocabulary cut to ``max_features`` is joined as adaptive execution chooses after measuring it.
    """
    vocab = inverse_frequencies(terms, min_df, max_df, max_features, keys)
    if keys or max_features is None:
        # written first, so that its size is known: a small vocabulary is broadcast and the terms stay where they are
        vocab = stored(vocab, "vocabulary")
    return weighted_terms(terms, vocab, keys, large_vocab=max_features is None)


def top_terms_by_key(
    docs: DataFrame,
    key: str = "category",
    k: int = 10,
    min_docs: int = 3,
    max_features: int = 1000,
    stop_words: Sequence[str] | None = None,
) -> DataFrame:
    """(key, rank, term, score): the k terms of highest mean TF-IDF weight per key value.

    TF-IDF is fitted within each key value (with ``max_features``); the mean
    divides by all of the key value's documents, so documents without the
    term count as zero. Key values with fewer than ``min_docs`` documents
    give no rows.
    """
    sizes = docs.groupBy(key).agg(F.count(F.lit(1)).alias("_docs")).where(F.col("_docs") >= min_docs)
    eligible = docs.join(sizes.select(key), key, "left_semi")
    # The term table feeds document counts, the vocabulary and the weights;
    # it is written once instead of being re-derived from the texts.
    counted = stored(ngram_terms(eligible, stop_words, [key]), "terms")
    weights = tfidf_weights(counted, max_features=max_features, keys=[key])
    sums = weights.groupBy(key, "term").agg(F.sum("weight").alias("_sum"))
    scored = sums.join(sizes, key).select(key, "term", (F.col("_sum") / F.col("_docs")).alias("score"))
    rank = F.row_number().over(Window.partitionBy(key).orderBy(F.col("score").desc(), F.col("term").asc()))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select(key, "rank", "term", "score")
