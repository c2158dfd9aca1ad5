"""Vector, web page and URL operators against plain computations, on rows made up for the tests."""

import time
from datetime import datetime

import numpy as np
import pytest

from latewing.llm import embedding_dedup, html_text, url_lists


def test_similar_vectors(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE_VALUES", 600)
    monkeypatch.setattr(embedding_dedup, "STRIP_ROWS", 16)
    monkeypatch.setattr(embedding_dedup, "STRIP_OTHERS", 24)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(25, 12))
    vectors = np.repeat(centres, 12, 0) + 0.22 * rng.normal(size=(300, 12))
    vectors[7] = vectors[3]
    vectors[9] = 2 * vectors[3]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(400, None), (401, []), (402, [0.0] * 12), (403, [float("nan")] * 12), (404, [float("inf")] + [1.0] * 11), (405, [None, 1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {r["vec_id"]: r for r in embedding_dedup.near_duplicate_vectors(table, 0.95).collect()}
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    linked = units @ units.T >= 0.95
    component = np.arange(300)
    while not (low := np.array([component[row].min() for row in linked]) == component).all():
        component = np.array([component[row].min() for row in linked])
    assert 300 < linked.sum() < 3600
    for i in range(300):
        assert (got[i]["n_links"], got[i]["component_id"]) == (linked[i].sum() - 1, component[i])
    for i, _ in odd:
        assert tuple(got[i]) == (i, 0, i, True)
    assert embedding_dedup.near_duplicate_vectors(table.limit(0)).count() == 0


PAGE = """<html><head><title>No</title><script>var a = "</p>";</script></head><body><header>Site</header>
<nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies.</div>
<article><h1>Caf&eacute;   news</h1><p>One <b>long</b> para&shy;graph<br>of text.</p><p>Yes.</p><aside>See also</aside></article>
<div id="comments"><p>First comment on this, quite long as well.</p></div><form>Name</form><footer>&copy; us</footer></body></html>"""


def test_main_text(spark):
    assert html_text.main_text(PAGE) == "Café news One long para­graph of text. Yes."
    links = "".join(f'<li><a href="{i}">Link {i}</a></li>' for i in range(12))
    prose = "".join(f"<p>{'Plain words of a story go on here. ' * 6}</p>" for _ in range(6))
    text = html_text.main_text(f"<body><div><ul>{links}</ul></div><div>{prose}<p>End.</p></div></body>")
    assert text.startswith("Plain words") and text.endswith("End.") and "Link" not in text
    pages = spark.createDataFrame([(1, None, "t"), (2, "", "t"), (3, "<p>a<p>b &amp; c", "t")], "page_id int, html string, text string")
    got = html_text.extract_text(pages).orderBy("page_id").collect()
    assert [tuple(r) for r in got] == [(1, "", 0), (2, "", 0), (3, "a b & c", 7)]


def test_ratios_decide_beside_articles():
    links = "".join(f'<li><a href="{i}">Link {i}</a></li>' for i in range(12))
    prose = "".join(f"<p>{'Plain words of a story go on here. ' * 6}</p>" for _ in range(6))
    story = html_text.main_text(f"<div>{prose}</div>")
    assert story.count("Plain") == 36
    assert html_text.main_text(f"<article><ul>{links}</ul></article><div>{prose}</div>") == story
    assert html_text.main_text(f"<div>{prose}</div><article class='comment'><p>I liked it.</p></article>") == story
    assert html_text.main_text(f"<div><ul>{links}</ul></div><article>{prose}<p>End.</p></article>") == story + " End."


def test_marker_words_are_evidence():
    prose = "".join(f"<p>{'Plain words of a story go on here. ' * 6}</p>" for _ in range(6))
    story = html_text.main_text(f"<div>{prose}</div>")
    sidebar = "<div class='sidebar'><p>Popular today</p><p>Weather</p></div>"
    assert html_text.main_text(f"<div class='has-sidebar'><article>{prose}</article>{sidebar}</div>") == story
    assert html_text.main_text(f"<div id='no-comments'>{prose}</div><div><a href='/'>Home</a></div>") == story
    assert story in html_text.main_text(f"<div class='sidebar-left'>{prose}</div><article><a href='/'>More</a></article>")
    comments = f"<div class='comments'>{prose.replace('story', 'reader') * 2}</div>"
    assert html_text.main_text(f"<article>{prose}</article>{comments}") == story
    assert html_text.main_text("<p>One <span class='search-hit'>word</span> stays.</p>") == "One word stays."


@pytest.mark.parametrize("length", [3, 30, 300])
def test_marked_blocks_stay_out_at_any_length(length):
    story = "".join(f"<p>{'Plain words of a story go on here. ' * 4}</p>" for _ in range(6))
    advert = f"<div class='advert'>{'Buy our fine things today. ' * length}</div>"
    assert html_text.main_text(f"<body><article>{story}</article>{advert}") == html_text.main_text(story)
    readers = f"<section class='comments'><article>{'What a good read. ' * length}</article></section>"
    assert html_text.main_text(f"<main>{story}</main>{readers}") == html_text.main_text(story)


def test_short_cells_stay_with_their_table():
    table = "<table><tr><th>Item<th>Price<tr><td>Whole sum of the bill<td>5,300<tr><td>x<td>7</table>"
    text = html_text.main_text(f"<article><p>{'Some long text to be read. ' * 9}</p>{table}<p>{'More text. ' * 30}</p></article>")
    assert "Item Price Whole sum of the bill 5,300 x 7 More" in text


def test_time_grows_with_the_page():
    def seconds(n):
        start = time.process_time()
        html_text.main_text("<div>" * n + "<i>" * n + "</b>" * n + "</p>" * n + "text")
        return time.process_time() - start

    assert seconds(20_000) < 60 * (seconds(2000) + 0.01)


def test_end_tags_may_be_left_out():
    text = html_text.main_text
    assert text("<html><head><title>No</title><meta charset=utf-8><body><p>All of the text.</body></html>") == "All of the text."
    assert text("<head><title>No</title>Text without a body tag") == "Text without a body tag"
    assert text('<div><p class="ad">Buy<p>Real text of a page.</div>') == "Real text of a page."
    assert text('<ul><li class="ad">Buy<li>First thing</ul>') == "First thing"
    assert text('<ul><li>First thing<ul><li class="ad">Buy</ul></ul>') == "First thing"
    assert text('<dl><dt class="ad">Buy<dd>What it means</dl>') == "What it means"
    assert text('<table><tr><td class="ad">Buy<tr><td>Next row</table>') == "Next row"


def test_lists_hold_at_the_time_of_the_capture(spark):
    day = lambda d: datetime(2024, 5, d)
    changes = [("Bad.example", "l", day(5), True), ("bad.example", "l", day(10), False), ("bad.example", "l", day(20), True),
               ("x.bad.example", "m", day(1), True), (None, "l", day(1), True), ("bad.example", "l", day(5), True)]
    changes = spark.createDataFrame(changes, "domain string, list_name string, changed_at timestamp, listed boolean")
    urls = ["http://bad.example/a", "https://u@www.BAD.example:8080", "http://x.bad.example", "http://notbad.example", None, "no url"]
    rows = [(url, day(d), "old") for url in urls for d in (4, 5, 10, 25)] + [(urls[0], None, "old")] + [(urls[0], day(5), "old")]
    got = url_lists.judge_captures(spark.createDataFrame(rows, "url string, fetched_at timestamp, lists string"), changes).collect()
    assert len(got) == len(rows)
    for r in got:
        want = []
        if r["fetched_at"] and r["host"] and (r["host"] == "bad.example" or r["host"].endswith(".bad.example")):
            want = ["l"] * (5 <= r["fetched_at"].day < 10 or r["fetched_at"].day >= 20) + ["m"] * (r["host"] == "x.bad.example")
        assert (r["lists"], r["blocked"]) == (want, bool(want)), r
