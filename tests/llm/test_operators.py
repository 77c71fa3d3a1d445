"""The text operators against brute force, round trips and held-out labels, odd rows included.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablesync.llm import bpe, exact_dedup, mixing, near_duplicates, ngram_model, page_text, quality, toxicity, url_filters, vector_search
from tablesync.llm.components import connected_components
from tablesync.llm.queries import nearest_vectors, vocabulary_path

RANDOM = random.Random(4)
VOCABULARY = ["river", "stone", "lamp", "green", "walks", "under", "seven", "paper", "cloud", "engine", "quiet", "north"] + [f"word{i}" for i in range(300)]


def prose(n: int) -> str:
    return " ".join(RANDOM.choice(VOCABULARY) for _ in range(n))


LONG = prose(60_000)
ODD_TEXTS = [None, "", "  \n", "one", "Two words", "two WORDS", "x" * 200_000, LONG, LONG, "é" * 300, "<|endoftext|>ΑΣ İ 12's"]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts with extra columns, whose names clash with those that operators add."""
    rows = [(i, t, 7, "other") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens int, score string")


def test_tokens_equal_the_tokenizers_library_and_decode(odd):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(vocabulary_path())
    rows = bpe.decode(bpe.encode(odd, vocabulary_path()), vocabulary_path()).collect()
    assert len(rows) == len(ODD_TEXTS)
    for row in rows:
        ids = reference.encode(ODD_TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids and row.n_tokens == len(ids)
        assert row.text == reference.decode(ids, skip_special_tokens=False)
        assert row.score == "other"


def test_exact_groups_equal_brute_force(odd):
    groups = {}
    for i, t in enumerate(ODD_TEXTS):
        groups.setdefault((t or "").encode().lower(), []).append(i)
    wanted = sorted((i, max(g), len(g), i == max(g), hashlib.sha256(t).hexdigest()) for t, g in groups.items() for i in g)
    assert sorted(map(tuple, exact_dedup.duplicate_groups(odd, keep="largest").collect())) == wanted
    kept = exact_dedup.drop_duplicates(odd)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(min(g) for g in groups.values()) and kept.columns == odd.columns


def test_copies_go_by_row_and_not_by_identifier_alone(spark):
    rows = [(1, "Same É"), (2, "same É"), (2, "same É"), (1, "unique"), (None, "no id"), (None, "no id"), (None, "same É"), (3, None), (4, "")]
    kept = exact_dedup.drop_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), keep="largest")
    assert Counter(map(tuple, kept.collect())) == Counter([(2, "same É"), (1, "unique"), (None, "no id"), (4, "")])


def test_toxic_rows_without_identifier_go(spark, monkeypatch):
    import corpus_pipeline

    docs = spark.createDataFrame([(None, "bad"), (None, "fine"), (1, "bad"), (1, "good")], "doc_id long, text string")
    monkeypatch.setattr(corpus_pipeline, "read_table", lambda *_: None)
    monkeypatch.setattr(toxicity, "train", lambda *_: None)
    monkeypatch.setattr(toxicity, "score", lambda docs, _, key="doc_id": docs.select(key, (F.col("text") == "bad").cast("double").alias("score")))
    assert {tuple(r) for r in corpus_pipeline.remove_toxic(spark, docs, "").collect()} == {(None, "fine"), (1, "good")}


def test_trie_spills_subtrees_without_losing_texts():
    texts = [("shared start " + RANDOM.choice("abc") + str(RANDOM.randrange(400))).encode() for _ in range(3000)] + [b"", b"shared"]
    trie = exact_dedup.PatriciaTrie(min, most_bytes=200)
    for i, text in enumerate(texts):
        trie.insert(text, i)
    assert trie.on_disk
    found = {text: (best, count) for text, best, count in trie.items()}
    assert found == {t: (texts.index(t), n) for t, n in Counter(texts).items()}


def test_near_duplicates_equal_brute_force(spark):
    texts = [t for t in ODD_TEXTS if t is None or len(t) < 1000]
    for _ in range(12):
        words = prose(80).split()
        for changes in (0, 0, 1, 2, 4):
            some = list(words)
            for at in RANDOM.sample(range(len(some)), changes):
                some[at] = "changed"
            texts.append(" ".join(some))
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    linked = [[i != j and bool(a) and len(a & b) / len(a | b) >= 0.8 for j, b in enumerate(sets)] for i, a in enumerate(sets)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert [rows[i].n_links for i in range(len(texts))] == [sum(x) for x in linked]
    label = list(range(len(texts)))
    for _ in texts:
        label = [min([label[i], *(label[j] for j, x in enumerate(linked[i]) if x)]) for i in range(len(texts))]
    assert [rows[i].class_id for i in range(len(texts))] == label


@pytest.mark.parametrize("text", ["one", "two words", "now three words", "here are four words"])
def test_a_single_short_text_is_its_own_class(spark, text):
    docs = spark.createDataFrame([(5, text)], "doc_id long, text string").coalesce(1)
    assert [(r.class_id, r.n_links) for r in near_duplicates.near_duplicates(docs).collect()] == [(5, 0)]


def test_blocks_give_the_same_links(spark, monkeypatch):
    docs = spark.createDataFrame([(i, "a b c d e f g h i j k l m n o p q r s t u v w x y z " * 3 + str(i)) for i in range(30)], "doc_id long, text string")
    whole = sorted(near_duplicates.near_duplicates(docs).collect())
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 7)
    assert sorted(near_duplicates.near_duplicates(docs).collect()) == whole
    assert {r.class_id for r in whole} == {0} and {r.n_links for r in whole} == {29}


def test_near_duplicates_go_by_row(spark):
    """A reused identifier, a missing one and a row that is there twice lose no other text."""
    words = prose(90)
    near, alone, other, third = words + " more", prose(50), prose(60), prose(70)
    rows = [(3, words), (5, near), (5, alone), (None, other), (None, near), (8, third), (8, third), (9, None), (9, "")]
    docs = spark.createDataFrame([(i, t, k) for k, (i, t) in enumerate(rows)], "doc_id long, text string, _row int")
    left = near_duplicates.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    found = sorted((r._row for r in left.collect()))
    assert [k for k in found if k not in (5, 6)] == [0, 2, 3, 7, 8] and len(found) == 6
    assert near_duplicates.drop_near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}


def test_language_model_is_a_distribution_and_learns(spark, odd):
    docs = spark.createDataFrame([(i, "the cat sat on the mat . " * 3 + prose(20)) for i in range(40)], "doc_id long, text string")
    model = ngram_model.train(docs)
    words = sorted({w for r in docs.collect() for w in r.text.split()}) + ["neverseen"]
    scores = {r.doc_id: r for r in ngram_model.score(spark.createDataFrame(list(enumerate([*words, ""])), "doc_id long, text string"), model).collect()}
    # One-word texts: p(word | start) p(end | word); the end is nearly impossible after most words, so add up p(word | start).
    scorer = ngram_model.Scorer(model)
    from tablesync.llm.batches import hash_spans

    total = 10 ** scores[len(words)].score
    for word in words:
        data = np.frombuffer(word.encode(), np.uint8)
        hashes = np.append(hash_spans(data, np.array([0]), np.array([len(data)])), ngram_model.END)
        total += 10 ** scorer.scores(hashes, np.array([0, 2]))[2][0]
    assert math.isclose(total, 1, rel_tol=1e-9)
    known = ngram_model.score(docs, model).agg(F.sum("score"), F.sum("base_score")).first()
    assert known[0] > known[1]
    assert ngram_model.score(odd, model).count() == len(ODD_TEXTS)


def labelled(spark, make):
    rows = [(i, make(i % 2), i % 2) for i in range(400)]
    return spark.createDataFrame(rows, "doc_id long, text string, label int")


def held_out_accuracy(rows, scores) -> float:
    truth = {r.doc_id: r.label for r in rows.collect()}
    return np.mean([(r.score >= 0.5) == truth[r.doc_id] for r in scores.collect()])


def test_toxicity_learns_pairs_of_terms(spark, odd):
    def make(label):
        words = prose(15).split()
        pair = [("fool", "tribe")] if label else [("fool",), ("tribe",), ()]
        return " ".join([*words, *RANDOM.choice(pair)])

    rows = labelled(spark, make)
    model = toxicity.train(rows, rows.where("doc_id % 4 != 2"), "label")
    assert held_out_accuracy(rows.where("doc_id % 4 = 2"), toxicity.score(rows.where("doc_id % 4 = 2"), model)) > 0.9
    assert all(0 <= r.score <= 1 for r in toxicity.score(odd, model).collect())


def test_quality_finds_bad_passages(spark, odd):
    rows = labelled(spark, lambda label: prose(150) + (" " if label else " BUY!!! NOW$$$ " * 40) + prose(100))
    model = quality.train(rows, rows.where("doc_id % 5 != 0"), "label")
    assert held_out_accuracy(rows.where("doc_id % 5 = 0"), quality.score(rows.where("doc_id % 5 = 0"), model)) > 0.95
    assert all(0 <= r.score <= 1 for r in quality.score(odd, model).collect())


def test_mix_meets_its_targets(spark, odd):
    docs = spark.createDataFrame(
        [(i, " ".join(RANDOM.choice(("sea", "sun", "sand") if i % 4 else ("snow", "ice", "frost")) for _ in range(30)), "warm" if i % 4 else "cold") for i in range(400)],
        "doc_id long, text string, climate string",
    )
    for keep_all in (False, True):
        rates = mixing.mixing_rates(docs, docs, "climate", {"warm": 0.5, "cold": 0.5}, keep_all)
        cold, total, least = rates.select(F.sum(F.col("rate") * F.col("n_tokens") * F.col("domains.cold")), F.sum(F.expr("rate * n_tokens")), F.min("rate")).first()
        assert abs(cold / total - 0.5) < 0.01 and least >= (1 if keep_all else 0)
    mixed = mixing.mix(docs, rates)
    assert mixed.columns == docs.columns and mixed.select("doc_id").distinct().count() == 400
    assert abs(mixed.where("climate = 'cold'").count() - 300) < 30
    assert mixing.mixing_rates(odd, docs, "climate", {"warm": 1.0, "cold": 1.0}).count() == len(ODD_TEXTS)


def test_main_text(spark):
    page = "<html><body><nav>menu</nav><div class='{0}'><h1>T &amp; x</h1><p>Some <b>wo</b>rds<p>more.<br>end<div class='comments'>no</div></div><footer>f"
    rows = [(i, f"http://a.org/{i}", page.format(f"post{i}")) for i in range(3)]
    rows += [(3, None, None), (4, "x", ""), (5, "http://b.org", "plain 1 < 2 &lt; 3"), (6, "http://b.org", "<p class=\"open" + "x" * 100)]
    found = {r.page_id: r.text for r in page_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {0: "T & x Some words more. end", 1: "T & x Some words more. end", 2: "T & x Some words more. end", 3: "", 4: "", 5: "plain 1 < 2 < 3", 6: ""}


ARTICLE = "<h1>Title</h1><p>" + "The article has several sentences. " * 5 + "</p>"
ARTICLE_TEXT = "Title " + ("The article has several sentences. " * 5).strip()


@pytest.mark.parametrize(
    "page",
    [
        "<div class='site-content has-sidebar'>{}<div class='sidebar'>Older posts</div></div>",
        "<div class='elementor-widget elementor-widget-text'><div class='elementor-widget-container'>{}</div></div>",
        "<form id='aspnetForm'><div class='menu'>Home</div><div>{}</div></form>",
        "<div class='with-comments'><div>{}</div><div id='comments'>" + "<div class='comment'>A reader says something longer.</div>" * 20 + "</div></div>",
    ],
)
def test_frames_with_names_of_side_parts_keep_the_article(page):
    read = page_text.read_page(f"<html><body><nav>menu</nav>{page.format(ARTICLE)}<footer>f</footer></body></html>")
    assert read.text(read.best()) == ARTICLE_TEXT


def test_pages_of_a_rare_layout_keep_their_article(spark):
    common = f"<div class='text'>{ARTICLE}</div>"
    rare = f"<div class='text'>Read this.</div><div class='story'>{ARTICLE}</div>"
    rows = [(i, f"http://a.org/{i}", rare if i == 0 else common) for i in range(10)]
    found = page_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.text for r in found.collect()} == {ARTICLE_TEXT}


def test_sections_and_headings_named_after_their_topic_stay():
    parts = "<h2 id='related-work'>Related work</h2><p>Others did it.</p><section id='discussion'><h2>Discussion</h2><p>It works.</p></section>"
    links = "<section id='related'><a href='/1'>Another article</a></section><div class='share'>Share this</div>"
    read = page_text.read_page(f"<article>{ARTICLE}{parts}{links}</article>")
    assert read.text(read.best()) == ARTICLE_TEXT + " Related work Others did it. Discussion It works."


def test_url_rules_equal_brute_force(spark):
    rules = [(f"site{i}.com/", "block") for i in range(0, 60, 2)] + [("site2.com/ok", "allow"), ("com/", "allow"), ("site4.com/", "allow")]
    urls = [f"http://{s}site{i}.com{p}" for i in range(60) for s in ("", "WWW.", "not") for p in ("", "/", "/ok?x", "/o#ok")] + [None, "", "site2.com/", "a://b://c"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for row in url_filters.judge_urls(pages, spark.createDataFrame(rules, "rule string, verdict string")).collect():
        fits = [
            (len(r), r, v == "block", v)
            for r, v in rules
            if f".{row.host}".endswith("." + r.split("/")[0]) and row.path.startswith("/" + r.split("/", 1)[1])
        ]
        assert (row.rule, row.verdict) == (max(fits)[1::2] if fits else (None, "allow"))
    assert url_filters.judge_urls(pages, spark.createDataFrame([], "rule string, verdict string")).where("verdict = 'allow'").count() == len(urls)


def test_exact_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_VECTORS", 300)
    monkeypatch.setattr(vector_search, "LEAF_VECTORS", 16)
    values = np.random.default_rng(2).integers(-4, 5, (700, 6)).astype(float)
    values[~values.any(1)] = 1
    values[100:160] = values[100]
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    rows += [(900, None), (901, []), (902, [0.0] * 6), (903, [math.nan] * 6), (904, [None, 1.0, 1.0, 1.0, 1.0, 1.0]), (905, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in vector_search.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=10, factor=1.0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert sorted(found) == list(range(0, 700, 20))
    for q, ids in found.items():
        scores = values @ values[q]
        assert ids == [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:10]


def test_search_finds_all_neighbours_of_vectors_of_unequal_length(spark, tmp_path):
    random = np.random.default_rng(5)
    values = random.normal(size=(3000, 24)) * random.lognormal(0, 0.3, (3000, 1))
    for longest in (2, 1000, 1e7):
        values[7] *= longest * np.linalg.norm(values, axis=1).max() / np.linalg.norm(values[7])
        folder = tmp_path / str(longest)
        spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "vec_id long, embedding array<double>").write.parquet(f"{folder}/embeddings.parquet")
        found = {(r.query_id, r.vec_id) for r in nearest_vectors(spark, str(folder)).collect()}
        scores = values[::20] @ values.T
        scores[np.arange(150), np.arange(0, 3000, 20)] = -np.inf
        assert found == {(20 * q, i) for q, row in enumerate(np.argsort(-scores, axis=1)[:, :20]) for i in row.tolist()}


def test_empty_tables(spark, odd):
    none = odd.limit(0)
    assert bpe.encode(none, vocabulary_path()).count() == 0
    assert exact_dedup.duplicate_groups(none).count() == 0
    assert near_duplicates.near_duplicates(none).count() == 0
    assert [r.score for r in ngram_model.score(odd, ngram_model.train(none)).collect()] == [0.0] * len(ODD_TEXTS)
    labels = spark.createDataFrame([], "doc_id long, label int")
    assert toxicity.score(odd, toxicity.train(odd, labels, "label")).count() == len(ODD_TEXTS)
    assert {r.score for r in quality.score(odd, quality.train(odd, labels, "label")).collect()} == {0.5}
    assert mixing.mixing_rates(none, none.withColumn("d", F.lit("a")), "d", {"a": 1.0}).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert vector_search.nearest(vectors, vectors, 5, 1.0).count() == 0


def test_pipeline_keeps_clean_documents(spark, data_root):
    import corpus_pipeline

    folder = os.path.join(data_root, "sf0.001")
    encoded = corpus_pipeline.run(spark, folder)
    assert "text" not in encoded.columns and encoded.where("length(token_ids) != 4 * n_tokens").count() == 0
    assert encoded.count() > 100
