"""Every stage of the corpus pipeline on odd rows. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(seed, count=60):
    draw = random.Random(seed)
    return " ".join(f"word{draw.randrange(5000)}" for _ in range(count))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Labels, of which odd ids are good, and a benchmark of one item."""
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, i % 2, 0) for i in range(100, 300)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, sentence("benchmark", 20))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def kept(spark, stage, rows, folder):
    docs = spark.createDataFrame([(i, text, "en", "s", len(text or "")) for i, text in rows], DOCS)
    found = stage(spark, docs, folder)
    assert stage(spark, docs.limit(0), folder).count() == 0
    return docs, found, sorted(((r.doc_id, r.text) for r in found.collect()), key=str)


def test_rejected_documents_go(spark, tables):
    rows = [(i, sentence(i) if i % 2 else "$$ |||| " * 30) for i in range(100, 300)] + [(1, None), (2, ""), (101, sentence(101))]
    docs, found, left = kept(spark, corpus_pipeline.good_documents, rows, tables)
    ids = [i for i, _ in left if i >= 100]
    assert found.columns == docs.columns and sorted(ids) == sorted([*range(101, 300, 2), 101])


def test_repeated_lines_go_and_all_documents_stay(spark, tables):
    rows = [(1, "a line of some length\nown"), (2, "a line of some length"), (3, None), (4, ""), (1, "a line of some length\nown")]
    docs, found, left = kept(spark, corpus_pipeline.without_repeated_lines, rows, tables)
    assert found.columns == docs.columns
    assert left == sorted([(1, rows[0][1]), (1, rows[0][1]), (2, ""), (3, ""), (4, "")], key=str)


def test_one_document_of_each_group_stays(spark, tables):
    text = sentence(1)
    rows = [(5, text), (3, text + " end"), (9, text), (9, text), (1, None), (2, None), (4, sentence(2)), (None, "x")]
    docs, found, left = kept(spark, corpus_pipeline.one_of_each_group, rows, tables)
    assert found.columns == docs.columns and {i for i, _ in left} == {None, 1, 2, 3, 4}


def test_documents_with_a_benchmark_item_go(spark, tables):
    rows = [(1, "Before. " + sentence("benchmark", 20).upper()), (2, sentence(2)), (3, None), (2, sentence(2))]
    docs, found, left = kept(spark, corpus_pipeline.without_benchmarks, rows, tables)
    assert found.columns == docs.columns and [i for i, _ in left] == [2, 2, 3]


def test_documents_become_tokens(spark, tables):
    rows = [(1, "Some words"), (2, None), (2, None)]
    _, found, left = kept(spark, corpus_pipeline.as_tokens, rows, tables)
    assert sorted((r.doc_id, len(r.tokens) > 0) for r in found.collect()) == [(1, True), (2, False), (2, False)]
