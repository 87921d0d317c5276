"""Page, URL and embedding operators on small made-up rows."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridelens.llm.collisions import linked_vectors
from ridelens.llm.kmeans_tree import nearest_neighbours
from ridelens.llm.main_text import extract_text, main_text
from ridelens.llm.url_rules import judge_url

RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/")]


def test_main_text_leaves_out_the_frame():
    page = """<html><head><title>t</title><script>var a="</p><p>x";</script></head><body><header>Site name</header>
    <nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies on this site, please accept them all now.</div>
    <article><h1>A &amp; B</h1><p>First   paragraph, long enough to count as text<br>and going on.<p>Second&nbsp;one.</p></article>
    <div id="comments"><p>A reader's comment that is quite long as well, longer than the text.</p></div><footer>&copy; us</footer>"""
    assert main_text(page) == "A & B\n\nFirst paragraph, long enough to count as text and going on.\n\nSecond one."
    assert main_text(None) == main_text("") == main_text("<p></p>") == main_text("<script>x") == ""
    assert main_text("<p>Short.") == "Short."


def test_short_blocks_at_the_edges_belong_to_the_main_text():
    short, body = ["A heading", "By someone", "In spring"], "A paragraph that is long enough to make a surge on its own, as most are."
    blocks = [*short, body, *short]
    inner = "".join(f"<p>{b}</p>" for b in blocks)
    assert main_text(f"<p>Outside</p><article>{inner}</article><p>Outside</p>") == "\n\n".join(blocks)
    assert main_text(f"<p>Outside</p><nav>Menu</nav>{inner}<footer>Us</footer><p>Outside</p>") == "\n\n".join(blocks)
    assert main_text("".join(f"<p>{i}</p>" for i in range(9))) == "\n\n".join(map(str, range(9)))


def test_linked_lines_inside_an_article_are_kept():
    body = "A paragraph that is long enough to make a surge on its own, as most are."
    menu = '<ul class="menu"><li><a href="/">Home</a></li></ul>'
    article = f'<h1><a href="/a">A heading</a></h1><p>{body}</p>{menu}<p><a href="/r">See the full report</a></p><p>{body}</p><p><a href="/n">Next</a></p>'
    kept = "\n\n".join(["A heading", body, "See the full report", body, "Next"])
    assert main_text(f'<nav><a href="/">Home</a></nav><article>{article}</article><p><a href="/o">Other</a></p>') == kept
    assert main_text('<article><h1><a href="/a">Short</a></h1></article>') == "Short"


def test_pages_of_any_kind_give_text(spark):
    rows = [(1, None), (2, ""), (3, "<" * 20_000), (4, "<p>" + "long " * 100_000)]
    found = spark.createDataFrame(rows, "page_id long, html string").select("page_id", extract_text(F.col("html")).alias("t")).collect()
    assert [len(r.t) for r in found][::3] == [0, 499_999] and all(r.t is not None for r in found)


def test_longest_rule_wins(spark):
    urls = {"https://www.Example.com/en/x?y": "www.example.com/en/", "http://a.example.com/en/": "example.com/en/", "http://example.com/english": "com/",
            "http://example.com": None, "http://b.net/es/1#z": "net/es/", "http://b.net/esp/": None, "mailto:x": None, None: None}
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select("url", judge_url(F.col("url"), RULES).alias("v")).collect()
    assert {r.url: r.v.rule for r in rows} == urls
    assert {r.v.verdict for r in rows if r.v.rule is None} == {"allow"}


@pytest.fixture(scope="module")
def vectors(spark):
    """Random vectors, a dense group of near copies, exact copies, and unusable ones."""
    rng = np.random.default_rng(5)
    x = rng.standard_normal((900, 16))
    x[300:420] = x[300] + 0.05 * rng.standard_normal((120, 16))
    x[500:520] = x[500]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 16), (902, [math.nan] * 16), (903, [None] * 16), (904, [1.0])]
    random.Random(1).shuffle(rows)
    return x, spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def test_neighbours_reach_recall_and_order(vectors):
    x, table = vectors
    found = nearest_neighbours(table, F.col("id") % 20 == 0, k=10).collect()
    hits = 0
    for q in range(0, 900, 20):
        d = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        d[q] = np.inf
        mine = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, 11))
        assert mine == sorted(mine, key=lambda r: (r.score, r.vec_id))
        hits += len({r.vec_id for r in mine} & set(np.lexsort((np.arange(900), d))[:10].tolist()))
    assert hits >= 0.9 * 450 and {r.query_id for r in found} == set(range(0, 900, 20))


def test_neighbours_among_many_exact_copies(spark):
    x = np.random.default_rng(6).standard_normal((3000, 8))
    x[::3] = x[0]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, F.col("id") % 100 == 0, k=10).collect()
    assert len(found) == 300
    assert all(r.score == 0 and r.vec_id % 3 == 0 for r in found if r.query_id % 3 == 0)


def test_a_query_in_a_small_cluster_gets_all_its_neighbours(spark):
    rng = np.random.default_rng(7)
    x = 0.01 * rng.standard_normal((4000, 8))
    x[:, 0] += np.arange(4000) % 4 * 100
    x[:5, 1] += 10_000
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, (F.col("id") % 10 == 0) | (F.col("id") < 5), k=10, recall=0.5).collect()
    assert len(found) == 404 * 10


def test_links_match_all_pairs(vectors):
    x, table = vectors
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    found = {r.vec_id: r for r in linked_vectors(table).collect()}
    want = near.sum(axis=1) - 1
    got = np.array([found[i].n_links for i in range(900)])
    assert (got <= want).all() and got.sum() >= 0.98 * want.sum()
    assert found[419].component == 300 and not found[419].kept and found[519].component == 500
    assert all(found[i].n_links == 0 and found[i].component == i and found[i].kept for i in range(900, 905))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert nearest_neighbours(none, F.lit(True)).count() == 0
    assert linked_vectors(none).count() == 0
