"""Ties among neighbours, broken or deeply nested pages, and the whole pipeline on odd rows. All rows are
made up for the tests."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest

import corpus_pipeline
from tablesync.llm import vector_search
from tablesync.llm.page_text import read_page


@pytest.mark.parametrize("scale", [1.0, 0.1])
def test_many_equal_scores_go_to_the_smallest_identifiers(spark, scale):
    """The first component decides; the others only make the vectors differ."""
    draw = np.random.default_rng(3)
    rows = [(int(i), [scale, *map(float, draw.normal(size=3))]) for i in draw.permutation(600)] + [(1000, [1.0, 0.0, 0.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest(vectors, vectors.where("vec_id = 1000"), 20, 1.0).orderBy("rank").collect()
    assert [r.vec_id for r in found] == list(range(20)) and {r.score for r in found} == {scale}


def text_of(html: str) -> str:
    page = read_page(html)
    return page.text(page.best())


@pytest.mark.parametrize(
    "html",
    [
        '<div><p class="a"">Hello world</p><p class="b">more words</p></div>',
        "<div><p><a href=x'>Hello</a> world</p><p>more words</p></div>",
        "<div><p title='a > b' data-x=\"'\">Hello world</p><p '>more words</p></div>",
        '<div><p class = "a" ">Hello world</p><p =>more words</p></div>',
    ],
)
def test_stray_quotes_lose_no_text(html):
    assert text_of(html) == "Hello world more words"


@pytest.mark.parametrize("tag", ["div", "b", "a", "ul"])
def test_deep_nesting_keeps_all_text_in_linear_time(tag):
    started = time.monotonic()
    words = [f"w{i}" for i in range(20_000)]
    html = f"<{tag}>" * len(words) + " ".join(words)
    assert text_of(f"<div>{html}").split() == words
    assert text_of(f"<div>{html}" + f"</{tag}>" * len(words) + "<p>end</p></div>").split()[: len(words)] == words
    assert time.monotonic() - started < 60


def test_pipeline_on_odd_rows_and_on_none(spark, tmp_path):
    draw = random.Random(2)
    words = [f"word{i}" for i in range(400)]
    texts = [" ".join(draw.choice(words) for _ in range(60)) for _ in range(30)]
    rows = [(i, t, "en", 1) for i, t in enumerate(texts)] + [(40, texts[0].upper(), "de", 2), (41, None, None, 3), (42, "", "en", 4), (0, texts[0], "en", 5), (3, texts[5] + " more", "fr", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, _digest long")
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(20)], "doc_id long, quality int, toxic int")
    for name, table in (("odd", docs), ("none", docs.limit(0))):
        table.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        labels.write.parquet(f"{tmp_path}/{name}/labels.parquet")
    found = corpus_pipeline.run(spark, f"{tmp_path}/odd")
    assert {r.doc_id for r in found.select("doc_id").distinct().collect()} >= set(range(1, 30)) - {3, 5}
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").collect() == []
