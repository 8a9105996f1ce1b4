"""Operators on embeddings and web pages.  All rows are made up for the tests."""

from __future__ import annotations

import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from posttone.llm.components import connected_components
from posttone.llm.lattice_dedup import near_duplicate_vectors, nearest_e8, neighbours
from posttone.llm.learned_search import search
from posttone.llm.page_text import BlockClassifier, blocks, content_side, extract, main_text, train

SCHEMA = "vec_id long, embedding array<float>, label int, vector string"


def _vectors() -> np.ndarray:
    random = np.random.default_rng(2)
    base = random.normal(size=(300, 16))
    near = np.repeat(base[:30], 4, axis=0) + random.normal(size=(120, 16)) * 0.1
    return np.concatenate([base, near, base[:3]]).astype(np.float32)


def _table(spark, vectors):
    rows = [(i, v.tolist(), i % 2, "clash") for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, []]
    rows += [(1000 + i, v, 0, None) for i, v in enumerate(odd)] + [(2000, vectors[0].tolist(), None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_lattice_points():
    points = np.random.default_rng(0).normal(size=(200, 8)) * 2
    near = nearest_e8(points)
    distance = ((points - near / 2) ** 2).sum(1)
    others = ((points[:, None] - (near[:, None] + neighbours()) / 2) ** 2).sum(2)
    assert len(neighbours()) == 240 and (distance[:, None] <= others + 1e-9).all() and distance.max() <= 1 + 1e-9


def test_near_duplicate_vectors_equal_brute_force(spark):
    vectors = _vectors()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    label = np.arange(len(unit)) % 2
    met = (unit @ unit.T >= 0.98) & (label[:, None] == label) & ~np.eye(len(unit), dtype=bool)
    group = np.arange(len(unit))
    for _ in range(20):
        group = np.minimum(group, np.where(met, group, len(group)).min(axis=1))
    rows = {r["vec_id"]: r for r in near_duplicate_vectors(_table(spark, vectors)).collect()}
    found = sum(rows[i]["n_links"] for i in range(len(unit)))
    assert met.sum() > 100 and 0.97 * met.sum() <= found <= met.sum()
    assert np.mean([rows[i]["component_id"] == group[i] for i in range(len(unit))]) > 0.97
    assert all(rows[i]["n_links"] == 0 and rows[i]["kept"] for i in (*range(1000, 1005), 2000))
    assert near_duplicate_vectors(_table(spark, vectors).limit(0)).count() == 0


def test_search_recall(spark):
    vectors = _vectors()
    rows = search(_table(spark, vectors), F.col("vec_id") % 20 == 0, neighbours=5).collect()
    score = vectors.astype(float) @ vectors.astype(float).T
    # The last row, without a label, is a vector like others here.
    right = 0
    asked = range(0, len(vectors), 20)
    for q in asked:
        best = {i for i in np.argsort(-score[q], kind="stable").tolist() if i != q}
        top = [i for i in np.argsort(-score[q], kind="stable").tolist() if i != q][:5]
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in rows if r["query_id"] == q)
        assert [r for r, _, _ in own] == [1, 2, 3, 4, 5] and best
        right += len({v for _, v, _ in own} & set(top))
    assert right >= 0.9 * 5 * len(asked)
    assert search(_table(spark, vectors).limit(0), F.lit(True)).count() == 0


def test_components(spark):
    links = [(i, i + 1) for i in range(20)] + [(50, 40), (40, 45), (7, 7), (None, 3)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(21)} | {40: 40, 45: 40, 50: 40}


def test_minimum_cut():
    assert content_side([2.0, -0.5, 2.0, -3.0], [(0, 1, 0.4), (1, 2, 0.4), (2, 3, 0.4)]) == [True, True, True, False]


def test_pages(spark):
    page = """<html><head><title>No</title></head><body><header><h1>Site</h1></header><nav><a href=x>Menu</a></nav>
    <div class="content"><h1>Title &amp; more</h1><p>First   line<br>with a <a href=y>link</a>.<p>Second 3 &lt; 4.</div>
    <aside><p>Read this next.</p></aside><div id="comments"><p>Great!</p></div><script>var a="</p>";</script>
    <form>Mail</form><footer>&copy; us</footer>"""
    assert main_text(page, BlockClassifier()) == "Title & more First line with a link. Second 3 < 4."
    rows = [(1, page, "u"), (2, None, None), (3, "", "u"), (4, "<p>" * 5000 + "<", "u"), (1, page, "u")]
    table = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = extract(table).collect()
    assert len(found) == 5 and [r["n_chars"] for r in found if r["page_id"] in (2, 3)] == [0, 0]
    assert extract(table.limit(0)).count() == 0


def test_article_in_a_wrapper_with_a_boilerplate_name():
    menu, words = "<nav><a href=x>Menu</a> <a href=y>More</a></nav>", "<p>First line, with words.</p><p>Second line.</p>"
    comments = "<ol class='comment-list'><li><article><p>Great!</p></article></li></ol>"
    taught = train([f"{menu}<article>{words}</article><footer>Us</footer>"])
    for name in ("site has-sidebar", "widget", "share-page", "social", "notice"):
        page = f"<body><div class='{name}'>{menu}<article>{words}</article>{comments}</div><footer>Us</footer>"
        assert main_text(page, BlockClassifier()) == "First line, with words. Second line."
        plain = f"<body>{menu}<div class='{name}'>{words}</div><footer>Us</footer>"
        assert main_text(plain, taught) == "First line, with words. Second line."
    assert main_text(f"<aside><article>{words}</article></aside>", BlockClassifier()) == ""
    assert main_text(f"<form><main>{words}</main></form>", BlockClassifier()) == "First line, with words. Second line."


def _taught():
    menu, words = "<nav><a href=x>Menu</a> <a href=y>More</a></nav>", "<p>First line, with words.</p><p>Second line.</p>"
    return train([f"{menu}<article>{words}</article><footer>Us</footer>"])


WORDS = "<p>First line, with words.</p><p>Second line.</p>"
READ = "First line, with words. Second line."


@pytest.mark.parametrize("name", ["advert", "notice", "sidebar", "promo", "newsletter", "related", "cookie-notice"])
def test_paragraphs_in_adverts_and_notices_go(name):
    advert = f"<div class='{name}'><p>Buy this, it is good.</p></div>"
    assert main_text(f"<body><article>{WORDS}{advert}</article></body>", _taught()) == READ
    assert main_text(f"<body>{advert}<article>{WORDS}</article>{advert}</body>", _taught()) == READ
    teaser = f"<div class='{name}'><article><p>Read that, too.</p></article></div>"
    assert main_text(f"<body><article>{WORDS}</article>{teaser}</body>", _taught()) == READ


@pytest.mark.parametrize(
    "before", ["<svg viewBox='0 0 1 1'/>", "<svg><path d='M0'/></svg>", "<button-group>", "<title-bar></title-bar>", "<iframe src=x>", "<button>Go</button>"]
)
def test_elements_before_the_article_leave_it_alone(before):
    assert main_text(f"<body>{before}<article>{WORDS}</article></body>", _taught()) == READ


@pytest.mark.parametrize("opened", ["<div>", "<b>", "<div></span>", "<button>", "<div class=menu>x", "<li><b>x"])
def test_deep_pages_take_little_time(opened):
    start = time.process_time()
    blocks(opened * 50_000 + "<p>End")
    assert time.process_time() - start < 5


def test_many_parts_and_a_small_sample_still_route(spark):
    """Every query gets its full number of neighbours, also from thin parts."""
    vectors = _vectors()
    table = _table(spark, vectors)
    rows = search(table, F.col("vec_id") % 20 == 0, neighbours=20, sample=10, parts=16).collect()
    asked = [*range(0, len(vectors), 20), 2000]
    assert Counter(r["query_id"] for r in rows) == {q: 20 for q in asked}


def test_ties_go_to_the_smaller_id(spark):
    rows = [(i, [1.0, 0.0]) for i in range(40)] + [(40, [2.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = search(table, F.col("vec_id") == 3, neighbours=4).orderBy("rank").collect()
    assert [r["vec_id"] for r in found] == [40, 0, 1, 2]
