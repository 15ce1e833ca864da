"""Main text of made-up pages, and the parts that lead to it."""

import html
import re

import numpy as np

from tillroll.llm.html_blocks import Paths, blocks_of, extract_pages, label, load_weights, main_texts
from tillroll.llm.train_html_blocks import accuracy, pages, prepare, slopes

PAGE = """<!doctype html><html><head><title>No</title><style>p{}</style><script>var a="</p><p>no";</script></head><body>
<header><a href=/>Home page</a></header><nav><ul><li><a href="/a">Menu one</a><li><a href="/b>c">Menu two</a></ul></nav>
<div class="cookie-banner">We use cookies.</div><!-- <p>no</p> --><article><h1>A  title
 &amp; more</h1><p>First <b>bold</b>para&shy;graph&nbsp;&#233;<br>goes on.<p>Second one, which was left open.
<div class="ad">Buy this now.</div><p>Third &lt;b&gt; one.</p></article><aside class=sidebar><p>Related story</p></aside>
<section id="comments"><div class="comment"><p>I am a reader and I say so.</p></div></section>
<form><p>Subscribe</p><input name=q><button>Go</button></form><footer>&copy; nobody</footer></body></html>"""


def test_article_is_kept_and_the_rest_is_not():
    want = "A title & more\nFirst boldpara\xadgraph é goes on.\nSecond one, which was left open.\nThird <b> one."
    assert main_texts([PAGE], load_weights(), Paths()) == [want]


def test_stored_weights_label_unseen_pages():
    assert accuracy(load_weights(), count=200, seed=12345) > 0.995


def test_labels_do_not_depend_on_the_other_pages():
    features, _, bounds = prepare(pages(20, 5))
    weights = load_weights()
    alone = [label(features[a:b], np.array([0, b - a]), weights) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    assert np.allclose(np.concatenate(alone), label(features, bounds, weights), atol=1e-5)


def test_gradient_matches_differences():
    r = np.random.default_rng(0)
    weights = {n: w.astype(np.float64) for n, w in load_weights().items()}
    features = weights["forward_in"].shape[0] - 1
    x, y = r.normal(size=(3, 2, features)), r.integers(0, 2, (3, 2)).astype(float)
    there = np.array([[1, 1], [1, 1], [1, 0.0]])
    got = slopes(x, y, there, weights)

    def loss():
        flat = np.concatenate([x[:3, 0], x[:2, 1]])
        p = label(flat, np.array([0, 3, 5]), weights)
        truth = np.concatenate([y[:3, 0], y[:2, 1]])
        return -np.mean(truth * np.log(p) + (1 - truth) * np.log(1 - p))

    for name in ("forward_in", "backward_again", "forward_out", "bias"):
        spot = tuple(r.integers(0, n) for n in weights[name].shape)
        old = weights[name][spot]
        weights[name][spot] = old + 1e-3
        up = loss()
        weights[name][spot] = old - 1e-3
        assert np.isclose((up - loss()) / 2e-3, got[name][spot], rtol=0.02, atol=1e-5)
        weights[name][spot] = old


def test_odd_markup_and_empty_table(spark):
    paths = Paths()
    assert blocks_of("", paths) == blocks_of("<div><p></p> </div>", paths) == blocks_of("<!-- open <p>x", paths) == []
    assert [b.text for b in blocks_of("a < b </x> <p>c</div></p>d<script>e", paths)] == ["a < b", "c", "d"]
    assert len(blocks_of("<div>" * 20_000 + "deep", paths)) == 1
    rows = [(1, "u", PAGE), (1, "u", PAGE), (2, None, None), (3, "", ""), (None, "x", "<article><p>" + "Long text. " * 50_000)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS text")
    got = {(r.page_id, r.url): r for r in extract_pages(frame).collect()}
    assert got[1, "u"].n_chars == len(got[1, "u"].text) > 50
    assert (got[2, None].text, got[3, ""].text, got[2, None].n_chars) == ("", "", 0)
    assert got[None, "x"].n_chars == 549_999
    assert extract_pages(frame).count() == 5 and extract_pages(frame.limit(0)).count() == 0


def test_many_elements_without_end_tags_change_nothing():
    options = "<form><select>" + "<option>A place to choose" * 300 + "</select></form>"
    table = "<table><tr><td>One<td>Two" * 2 + "<tr><td>Three" * 80 + "</table>"
    article = PAGE.index("<article>")
    for more in (options, f'<div class="ad">{table}</div>', "<dl>" + "<dt>Term<dd>Meaning" * 90 + "</dl>"):
        plain, odd = (blocks_of(page, Paths()) for page in (PAGE, PAGE[:article] + more + PAGE[article:]))
        known = {(b.text, b.linked) for b in plain}
        assert [b.text for b in odd if (b.text, b.linked) in known] == [b.text for b in plain]
    assert main_texts([PAGE[:article] + options + PAGE[article:]], load_weights(), Paths()) == main_texts([PAGE], load_weights(), Paths())


def test_given_pages_give_their_article(spark, data_root):
    """The paragraphs and headings of each page's article element, read plainly, without the parts set in it."""
    rows = spark.read.parquet(f"{data_root}/sf0.01/pages.parquet")
    got = {r.page_id: r.text for r in extract_pages(rows).collect()}
    checked = 0
    for row in rows.collect():
        found = re.search(r"<article[^>]*>(.*?)</article>", row.html or "", re.S)
        blocks = re.findall(r"<(?:p|h1|h2)>([^<>]*)</(?:p|h1|h2)>", found[1]) if found and "<div" not in found[1] else []
        for block in blocks:
            assert " ".join(html.unescape(block).split()) in got[row.page_id]
        checked += bool(blocks)
    assert checked > 20
