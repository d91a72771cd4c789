"""Passage removal, filter audit and manifest against plain versions. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidings.llm import filter_audit, manifest, repeated_passages
from tidings.llm.repeated_passages import drop_repeated_passages
from tidings.llm.suffix_groups import suffix_array


def test_suffixes_of_many_texts_are_sorted():
    draw = random.Random(1)
    for _ in range(300):
        texts = [bytes(draw.choice(b"abc"[: draw.randint(1, 3)]) for _ in range(draw.choice([0, 2, 9, 40]))) for _ in range(4)]
        bounds = np.cumsum([0, *map(len, texts)])
        found = suffix_array(np.frombuffer(b"".join(texts), np.uint8), bounds)
        assert found.tolist() == [low + k for low, t in zip(bounds, texts) for k in sorted(range(len(t)), key=lambda k: t[k:])]


def spans_by_brute_force(texts, size):
    seen = {}
    for text in texts:
        for k in range(len(text) - size + 1):
            seen[text[k : k + size]] = seen.get(text[k : k + size], 0) + 1
    for text in texts:
        gone = [False] * (len(text) + 1)
        for k in range(len(text) - size + 1):
            if seen[text[k : k + size]] > 1:
                gone[k : k + size] = [True] * size
        edges = [k for k in range(len(text) + 1) if gone[k] != (k > 0 and gone[k - 1])]
        yield bytes(b for b, g in zip(text, gone) if not g), list(zip(edges[::2], edges[1::2]))


def test_pieces_hold_every_window_and_equal_windows_share_an_anchor(monkeypatch):
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", 64)
    draw = random.Random(5)
    texts = ["".join(draw.choice(["abcab", "a" * 9, "xyz"]) for _ in range(draw.randint(0, 40))).encode() for _ in range(20)]
    bounds, size = np.cumsum([0, *map(len, texts)]), 12
    data, anchors, windows = b"".join(texts), {}, []
    for begins, counts, anchor, _ in repeated_passages.pieces(np.frombuffer(data, np.uint8), bounds, size):
        for begin, count, name in zip(begins.tolist(), counts.tolist(), anchor.tolist()):
            windows += range(begin, begin + count)
            assert all(anchors.setdefault(data[k : k + size], name) == name for k in range(begin, begin + count))
    assert windows == [k for low, text in zip(bounds, texts) for k in range(low, low + len(text) - size + 1)]


@pytest.mark.parametrize("size, sorted_pieces", [(20, 64), (20, 2), (7, 3)])
def test_repeated_passages_match_brute_force(spark, size, sorted_pieces):
    draw = random.Random(size)
    shared = ["".join(draw.choice("abcdé ") for _ in range(draw.choice([10, 25, 60]))) for _ in range(8)]
    texts = ["".join(draw.choice([*shared, "xy" * draw.randint(1, 20), str(draw.random())]) for _ in range(draw.randint(0, 9))) for _ in range(70)]
    texts += [None, "", "a" * 50, texts[5], texts[5]]
    rows = [(None if i == 9 else i, text, "x", i) for i, text in enumerate(texts)] + [(3, texts[3], "x", len(texts))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string, row int").repartition(3)
    found = drop_repeated_passages(docs, size, sorted_pieces).orderBy("row").collect()
    wanted = spans_by_brute_force([(r[1] or "").encode() for r in rows], size)
    assert [(bytes(r.kept), [tuple(s) for s in r.spans]) for r in found] == list(wanted)
    assert drop_repeated_passages(docs.limit(0)).count() == 0


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree_by_brute_force(nodes):
    """The root, and for each node its siblings up to it."""
    below = [[i] for i in range(len(nodes))]
    siblings = [[] for _ in nodes]
    while len(nodes) > 1:
        for run in range(0, len(nodes), 8):
            for own in range(run, min(run + 8, len(nodes))):
                for leaf in below[own]:
                    siblings[leaf] += [*nodes[run:own], *nodes[own + 1 : run + 8]]
        below = [sum(below[i : i + 8], []) for i in range(0, len(nodes), 8)]
        nodes = [h(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], siblings


@pytest.mark.parametrize("height, languages", [(4, 3), (1, 11)])
def test_manifest_matches_brute_force(spark, height, languages):
    draw = random.Random(height)
    rows = [(i, draw.choice([None, "", "é", "A b"]), draw.choice([None, *"abcdefghij"[: languages - 1]]), i) for i in draw.sample(range(1000), 300)]
    rows.append((5000, "alone", "zz", 1))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, place int")
    found = manifest.merkle_manifest(docs, ["doc_id", "text"], received={"text": F.lower("text")}, height=height)

    def leaf(doc_id, text):
        return h(f"{len(str(doc_id))}:{doc_id}", "-" if text is None else f"{len(text.encode())}:{text}")

    groups = {}
    for row in sorted(rows):
        groups.setdefault("" if row[2] is None else "=" + row[2], []).append(row)
    trees = {name: tree_by_brute_force([leaf(*r[:2]) for r in group]) for name, group in sorted(groups.items())}
    root, above = tree_by_brute_force([subroot for subroot, _ in trees.values()])
    wanted = {}
    for (name, (subroot, siblings)), upper in zip(trees.items(), above):
        wanted |= {r[0]: (leaf(*r[:2]), subroot, root, "".join(own + upper), r[1] != "A b") for r, own in zip(groups[name], siblings)}
    rows = {r.doc_id: (r.leaf, r.subroot, r.root, "".join(r.proof).replace("*", ""), r.verified) for r in found.collect()}
    assert rows == wanted


def test_manifest_of_odd_tables(spark):
    docs = spark.createDataFrame([(None, "x", None), (1, "x", None), (1, "x", None), (1, None, "")], "doc_id long, text string, lang string")
    found = manifest.merkle_manifest(docs, ["doc_id", "text"]).collect()
    assert len(found) == 4 and all(r.verified for r in found) and len({r.root for r in found}) == 1
    assert manifest.merkle_manifest(docs.limit(0), ["text"]).count() == 0
    alone = manifest.merkle_manifest(docs.limit(1), ["text"]).first()
    assert alone.leaf == alone.subroot == alone.root == alone.folded_root and alone.proof == []


def test_filter_audit_matches_sql(spark):
    long = " ".join(f"w{i}" for i in range(250))
    texts = [None, "", long, long, long + " A|B", "WORD word " * 200, "É" * 30 + " " + long, long.upper(), "x", long, "\x0bx\x1cy $"]
    rows = [(i, text, [None, "", "en", "de"][i % 4], "y") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, good string")
    labels = [(i, i % 2, int(i % 3 == 0)) for i in range(9)]
    found = filter_audit.filter_interactions(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    base = duckdb.connect()
    base.register("documents", pa.table({"doc_id": [r[0] for r in rows], "text": texts, "lang": [r[2] for r in rows]}))
    base.register("labels", pa.table(dict(zip(("doc_id", "quality", "toxic"), map(list, zip(*labels))))))
    assert sorted(map(tuple, found.collect())) == sorted(base.execute(filter_audit.FILTER_AUDIT_SQL).fetchall())


def test_filter_audit_of_odd_tables(spark):
    docs = spark.createDataFrame([(None, "x", "en"), (None, "x", "en"), (2, "x", "en"), (2, "x", "en"), (3, "x", "en")], "doc_id long, text string, lang string")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    copies = filter_audit.filter_interactions(docs, none).where("filter_order = 'EABCD' and step = 1").first()
    assert (copies.kept, copies.removed) == (4, 1)
    assert filter_audit.filter_interactions(docs.limit(0), none).count() == 0


def test_equal_windows_are_passed_on_once():
    windows = {name: np.array(values) for name, values in {"a": [5, 2, 5, 5], "b": [1, 1, 1, 9], "copies": [1, 1, 2, 1], "begin": [0, 4, 8, 3]}.items()}
    found = repeated_passages.counted_once(windows)
    assert list(zip(found["a"], found["b"], found["copies"])) == [(2, 1, 1), (5, 1, 3), (5, 9, 1)]
    assert found["begin"][0] == 4 and found["begin"][2] == 3


def test_pieces_are_read_once_to_compare_their_windows(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    names = ["anchor", "piece", "copies", "n", "doc_id", "text_hash", "begin"]
    pieces = [(1, 1, 1, 2, 1, 0, 0, b"abcde"), (1, 2, 1, 2, 2, 0, 5, b"bcdef"), *((2, k, 1, 4, k, 0, 0, b"uvwx" + bytes([k])) for k in range(4))]
    rows = spark.createDataFrame(pieces, ", ".join(f"{name} long" for name in names) + ", bytes binary")
    found = repeated_passages.single_windows(rows.mapInArrow(counted, rows.schema), 4, 2).collect()
    assert sorted((r.doc_id, r.begin) for r in found) == [(0, 1), (1, 0), (1, 1), (2, 1), (2, 6), (3, 1)]
    assert read.value == len(pieces)
