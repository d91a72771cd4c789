"""Corpus operators against brute force, round trips and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidings.llm import decontamination, line_dedup, page_text, quality, url_filter
from tidings.llm.decontamination import with_leaks
from tidings.llm.near_duplicates import near_duplicates
from tidings.llm.neighbours import nearest_vectors
from tidings.llm.page_text import main_text, with_main_text
from tidings.llm.quality import with_quality
from tidings.llm.sentencepiece_codec import decode, encode, load_pieces, with_checked_tokens, with_decoded, with_tokens
from tidings.llm.token_counts import document_token_counts, read_token_blocks
from tidings.llm.labelled import held_out, shares_of_labelled_texts
from tidings.llm.toxicity import with_toxicity

DOCS = "doc_id long, text string, lang string, leaks string, quality string"


def docs(spark, rows):
    """Documents with extra columns whose names clash with those the operators add."""
    return spark.createDataFrame([(i, t, "en", "x", "y") for i, t in rows], DOCS)


def words(count, seed):
    draw = random.Random(seed)
    return [f"w{draw.randrange(10_000)}" for _ in range(count)]


def test_near_duplicates_match_brute_force(spark):
    rows, draw = [], random.Random(3)
    for group in range(12):
        base = words(draw.choice([3, 5, 60, 200]), group)
        for _ in range(6):
            text = [w if draw.random() > 0.015 else "new" for w in base]
            rows.append((len(rows), " ".join(text)))
    rows += [(900, None), (901, ""), (902, " \n"), (None, rows[0][1]), rows[3]]
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if (w := (t or "").split()) else set() for i, t in rows if i is not None}
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    # small tiles, so that groups are also dealt out as pairs of blocks
    found = near_duplicates(docs(spark, rows), tile_tokens=300).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == {i: (len(sets[i]), component[i]) for i in sets}
    assert near_duplicates(docs(spark, [])).count() == 0


def test_line_dedup_matches_sql(spark):
    rows = [(3, "A shared line here\nown three\n  a SHARED line here "), (1, "a shared line here\nx"), (2, "A shared line here"), (4, None), (5, "")]
    kept = line_dedup.drop_repeated_lines(docs(spark, rows)).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256)).collect()
    documents = pa.table({"doc_id": [r[0] for r in rows], "text": [r[1] for r in rows]})
    base = duckdb.connect()
    base.register("documents", documents)
    assert sorted(map(tuple, kept)) == sorted(base.execute(line_dedup.LINE_DEDUP_SQL).fetchall())
    odd = line_dedup.drop_repeated_lines(docs(spark, [(None, rows[0][1]), rows[0], rows[0]]))
    assert {r.n_dropped for r in odd.collect()} == {0}


def test_url_rules_match_sql(spark):
    urls = [None, "", "no scheme", "http://A.Example.net/en/x?u=://b", "http://example.net/de/", "https://xnet/", "http://a.net", "ftp://b.org/fr/1#x", "http://m.example.com/de/"]
    found = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), url_filter.SITE_RULES).drop("url")
    base = duckdb.connect()
    base.register("pages", pa.table({"page_id": list(range(len(urls))), "url": urls}))
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, base.execute(url_filter.URL_VERDICTS_SQL).fetchall()))


def test_url_rules_apply_to_paths_with_dots(spark):
    paths = ["/v1.2/", "/v1.3/", "/a.b/c", "/x.y*/z.html", "/docs/"]
    rules = [url_filter.UrlRule("block", "example.com", path) for path in paths]
    urls = ["http://example.com/v1.2/a", "http://example.com/v1.3/", "http://m.example.com/a.b/cd", "http://example.com/x.yy/z.html", "http://example.com/v1.4/"]
    found = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).orderBy("page_id").collect()
    assert [r.rule for r in found] == [*(f"example.com{path}" for path in paths[:4]), None]


def test_leaks_are_found_in_any_order(spark):
    item = words(30, 1)
    rows = [(1, "x y " + " ".join(item)), (2, " ".join([*item[15:], "and", *item[:15]]).upper()), (3, " ".join(item[:9])), (4, None), (5, "")]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (None, "a b c d e f"), (9, None)], "item_id long, text string")
    found = with_leaks(docs(spark, rows), benchmark).select("doc_id", F.explode("leaks").alias("l")).select("doc_id", "l.*").collect()
    assert sorted((r.doc_id, r.item_id, r.n_matched, len(r.spans)) for r in found) == [(1, 7, 30, 1), (2, 7, 30, 2)]
    assert rows[0][1][found[0].spans[0].begin : found[0].spans[0].end] == " ".join(item)
    assert with_leaks(docs(spark, rows), benchmark.limit(0)).where(F.size("leaks") > 0).count() == 0


def test_common_phrases_cost_no_tiling_and_lose_no_leak(monkeypatch):
    monkeypatch.setattr(decontamination, "MATCHES_AT_ONCE", 100)
    tiled = []
    greedy = decontamination.greedy_tiles
    monkeypatch.setattr(decontamination, "greedy_tiles", lambda *hits: tiled.append(1) or greedy(*hits))
    items = ["which of the following is " + " ".join(words(12, i)) for i in range(300)]
    seeds = decontamination.benchmark_seeds(pa.table({"item_id": range(300), "text": items}), 5)
    texts = [f"which of the following is number {i}" for i in range(20)] + [items[7], None, " ".join(items[8].split()[6:])]
    found = list(decontamination.text_leaks(pa.array(texts), seeds, 0.5))
    assert [[leak["item_id"] for leak in leaks] for leaks in found] == [[]] * 20 + [[7], [], [8]] and len(tiled) == 2


def test_short_benchmark_items_are_found_whole(spark):
    rows = [(1, "Quiz: who wrote  HAMLET? Who wrote Hamlet?"), (2, "Who wrote about Hamlet"), (3, "Hamlet"), (4, None), (5, "who wrote")]
    items = [(7, "Who wrote Hamlet?"), (8, "?!"), (9, " ".join(words(20, 1)))]
    for benchmark in (items, items[:2], items[1:2]):  # also blocks with short items only, and without any word
        leaks = with_leaks(docs(spark, rows), spark.createDataFrame(benchmark, "item_id long, text string"))
        found = leaks.select("doc_id", F.explode("leaks").alias("l")).select("doc_id", "l.*").collect()
        assert [(r.doc_id, r.item_id, r.n_matched, r.coverage) for r in found] == [(1, 7, 3, 1.0)] * (benchmark[0][0] == 7)
        assert all(rows[0][1][r.spans[0].begin : r.spans[0].end] == "who wrote  HAMLET" for r in found)


@pytest.mark.parametrize("label, judge", [("quality", with_quality), ("toxic", with_toxicity)])
def test_classifiers_learn_planted_labels(spark, label, judge):
    rows = [(i, " ".join(words(40, i)) + (" | zzz | qqq |" if i % 2 else "")) for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 2 == (label == "toxic"))) for i, _ in rows], f"doc_id long, {label} int")
    scored = judge(docs(spark, rows + [(None, None), (998, "")]), labels).select("doc_id", F.col("quality" if label == "quality" else "toxicity").alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in scored) and len(scored) == 202
    right = [(r.s >= 0.5) == (r.doc_id % 2 == (label == "toxic")) for r in scored if r.doc_id is not None and r.doc_id < 200]
    assert np.mean(right) > 0.9
    assert judge(docs(spark, rows[:3]), labels.limit(0)).count() == 3


def test_toxicity_learns_from_every_labelled_text(spark):
    # the texts are made up for the test; one mark of toxic texts is rare and stands in the last documents only
    rows = [(i, f"{' '.join(words(4, i))} {('plain', 'vile', 'foul')[i % 2 + (i % 2 and i > 9900)]}") for i in range(10000)]
    table = docs(spark, rows).repartition(4)
    labels = spark.createDataFrame([(i, i % 2) for i, _ in rows], "doc_id long, toxic int")
    shares = shares_of_labelled_texts(table, labels.union(labels), "toxic")
    assert shares.count() == labels.where(~held_out(F.col("doc_id"))).count() and shares.rdd.getNumPartitions() > 1
    scored = with_toxicity(table, labels).where(held_out(F.col("doc_id"))).select("doc_id", "toxicity").collect()
    assert np.mean([(r.toxicity >= 0.5) == r.doc_id % 2 for r in scored if r.doc_id > 9900]) > 0.9


def test_quality_scores_match_a_plain_convolution_whatever_stands_beside_a_text():
    draw = random.Random(2)
    texts = ["".join(draw.choice("abc dé|\n") for _ in range(draw.choice([0, 1, 3, 60, 64, 65, 127, 128, 129, 400]))) for _ in range(60)]
    net = quality.train(texts[:40], [i % 2 for i in range(40)], epochs=2)
    scores = quality.score(net, pa.array(texts))
    assert scores.tolist() == quality.score(net, pa.array(texts[::-1]))[::-1].tolist() == [quality.score(net, pa.array([t]))[0] for t in texts]
    half = quality.HALF_CHUNK
    for text, score in zip(texts, scores):
        data = [*(text.encode() or b"\0"), *[0] * quality.WIDTH]
        answers = np.array([sum(net.filters[j][data[k + j]] for j in range(quality.WIDTH)) for k in range(len(data) - quality.WIDTH + 1)])
        cuts = range(half, len(text.encode()), half)
        halves = [part.max(axis=0) for part in np.split(answers, cuts)]
        chunks = [np.maximum(a, b) for a, b in zip(halves, halves[1:])] or halves
        hidden = [np.maximum(np.maximum(c + net.filter_bias, 0) @ net.hidden + net.hidden_bias, 0) for c in chunks]
        assert score == pytest.approx(1 / (1 + np.exp(-(np.max(hidden, axis=0) @ net.out + net.out_bias[0]))), abs=1e-6)


def test_token_ids_are_the_library_s_own():
    sentencepiece = pytest.importorskip("sentencepiece")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    draw = random.Random(1)
    texts = ["", None, " ", "   x  ", "日本語 🎉🎉", "a" * 200, "b\0ü", *("".join(draw.choice(" ab  eithnrs\n\0🎉éß日") for _ in range(50)) for _ in range(300))]
    ids, counts = encode(pieces := load_pieces(path), pa.array(texts))
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == [library.encode(t or "") for t in texts]
    assert decode(pieces, ids, counts) == [t or "" for t in texts]


def test_models_of_another_kind_are_refused(scratch):
    model_format = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = model_format.ModelProto.FromString(file.read())
    model.trainer_spec.model_type = model_format.TrainerSpec.UNIGRAM
    with open(f"{scratch}/unigram.model", "wb") as file:
        file.write(model.SerializeToString())
    with pytest.raises(ValueError):
        load_pieces(f"{scratch}/unigram.model")


def test_tokens_are_checked_in_one_pass(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = docs(spark, [(1, None), (2, ""), (3, " a  b\0ü "), (4, "under▁score")]).withColumn("restored", F.lit("z"))
    found = with_checked_tokens(rows, path).orderBy("doc_id").collect()
    apart = with_decoded(with_tokens(rows, path), path).orderBy("doc_id").collect()
    assert [r.tokens for r in found] == [r.tokens for r in apart] and found[0].tokens == []
    assert [r.restored for r in found] == [r.decoded == (r.text or "") for r in apart] == [True, True, True, False]


def test_neighbours_reach_high_recall_and_rank_ties(spark):
    random_ = np.random.default_rng(2)
    vectors = random_.normal(size=(600, 16))
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (None, [1.0] * 16), (1, vectors[1].tolist())]
    found = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=5).collect()
    best = {}
    for q in range(0, 600, 20):
        products = vectors @ vectors[q]
        best[q] = sorted((i for i in range(600) if i != q), key=lambda i: (-round(products[i], 9), i))[:5]
    assert len(found) == 5 * len(best)
    assert np.mean([r.vec_id in best[r.query_id] for r in found]) >= 0.9
    assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == 100] == best[100]


def test_token_counts_across_blocks(spark):
    draw, end = random.Random(4), 9
    sizes = [draw.choice([0, 1, 3, 17]) for _ in range(60)]
    tokens = np.array([t for n in sizes for t in [*[1] * n, end]] + [1, 1], "<u4")
    blocks = [("f", b, b * 7, bytearray(tokens[b * 7 : b * 7 + 7].tobytes())) for b in range(-(-len(tokens) // 7))]
    found = document_token_counts(spark.createDataFrame(blocks, "file string, block long, start long, tokens binary"), end).orderBy("document").collect()
    assert [r.n_tokens for r in found] == [*sizes, 2] and [r.document for r in found] == list(range(61))


def test_main_text_leaves_everything_else_out(spark):
    page = (
        "<html><head><title>T</title><script>var a='</p>'</script></head><body><header>Site</header><nav><a>Menu</a></nav><article><h1>A &amp; B</h1>"
        "<p>One <b>two</b>\n three<br>four<p>Five<div class='ad box'>Buy</div><!-- c --></article><aside>S</aside><div id=comments>Hi</div><footer>F</footer>"
    )
    assert main_text(page) == "A & B\n\nOne two three four\n\nFive"
    rows = [(1, "http://a.example/1", page), (2, None, None), (3, "x", "<p"), (4, "http://a.example/2", "plain")]
    found = with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()
    assert [r.text for r in found][:2] == [main_text(page), ""] and found[3].text == "plain"


def site(spark, pages, host="http://site.example/"):
    """The main text of made-up pages of one host, by page number."""
    rows = [(i, host and f"{host}{i}", html) for i, html in enumerate(pages)]
    found = with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


def test_text_that_a_host_s_pages_share_is_left_out(spark):
    pages = [f"<body><div><p>Welcome to us<p>Own {i}<p>More {i}<p>Write to us</div>" for i in range(4)]
    assert site(spark, [*pages, None, "<p>Alone"]) == [*(f"Own {i}\n\nMore {i}" for i in range(4)), "", "Alone"]
    articles = [f"<article><h2>Summary</h2><p>Text {i}</p><h2>Sources</h2></article><p>Write to us</p>" for i in range(4)]
    assert site(spark, articles) == [f"Summary\n\nText {i}\n\nSources" for i in range(4)]
    near_copies = [f"<article><p>{'The same story. ' * 5}</p><p>Printed {i}</p></article>" for i in range(3)]
    assert all(text.startswith("The same story.") for text in site(spark, near_copies))


@pytest.mark.parametrize(
    "page",
    [
        "<html class=ads><body class='content-sidebar'>{}</body></html>",
        "<body><form id=aspnet><div class='no-sidebar'>{}</div><div class=sidebar>Side</div></form>",
        "<head><meta charset=utf-8><body><header>{}</header><nav>Menu</nav>",
    ],
)
def test_layout_classes_and_forms_keep_the_main_text(page):
    assert main_text(page.format("<article class='post tag-social'><p>The story</p><div class=ad>Buy</div></article>")) == "The story"
    assert main_text(page.format("<p>The whole story</p>")) == "The whole story"


@pytest.mark.parametrize(
    "page, text",
    [
        ("<ul><li class='social'>Share<li>Real one<li>Real two<ul><li>Inner</ul></ul>", "Real one\n\nReal two\n\nInner"),
        ("<table><tr><td class=ad>Buy<td>One<table><tr><td>In</table><tr><th>Two</table>", "One\n\nIn\n\nTwo"),
        ("<dl><dt class=promo>Buy<dd>Meaning<dt>Term</dl>", "Meaning\n\nTerm"),
    ],
)
def test_missing_end_tags_are_implied(page, text):
    assert main_text(page) == main_text(f"<article>{page}</article>") == text


def test_deeply_nested_pages_are_read_in_proportion(monkeypatch):
    opened = []
    monkeypatch.setattr(page_text, "digest", lambda text: opened.append(len(text)) or len(opened))
    for tag in ("li", "div", "b"):
        assert main_text(f"<{tag}>x" * 20_000).count("x") == 20_000
    assert max(opened) < 100


def test_copies_and_pages_without_a_host_keep_their_text(spark):
    copies = ["<div><p>Only text</p><p>and more</p></div>"] * 3
    assert site(spark, [*copies, "<div><p>Only text</p><p>but another end</p></div>"]) == ["Only text\n\nand more"] * 3 + ["Only text\n\nbut another end"]
    strangers = [f"<p>Shared line</p><p>Own {i}</p>" for i in range(4)]
    assert site(spark, strangers, host=None) == [f"Shared line\n\nOwn {i}" for i in range(4)]


def test_many_wrappers_of_one_host_become_one(spark, monkeypatch):
    monkeypatch.setattr(page_text, "GROUP", 3)
    rows = [(f"http://site.example/{i}", f"<p>Shared line</p><p>Own {i}</p>") for i in range(60)]
    found = page_text.host_templates(spark.createDataFrame(rows, "url string, html string").repartition(20)).collect()
    assert [(r.host, len(r.template)) for r in found] == [("site.example", 1)]


def test_token_files_over_2_gb_are_read_in_ranges(spark, scratch):
    size = (2 << 30) + 4000
    with open(f"{scratch}/large file", "wb") as out:  # a sparse file, so it takes hardly any disk
        out.truncate(size)
        for place in (40, size - 8):
            out.seek(place)
            out.write(np.array([9], "<u4").tobytes())
    with open(f"{scratch}/small", "wb") as out:
        out.write(np.array([1, 1, 9, 1], "<u4").tobytes())
    found = document_token_counts(read_token_blocks(spark, scratch), 9).orderBy("file", "document").collect()
    assert [r.n_tokens for r in found] == [10, size // 4 - 13, 1, 2, 1]
