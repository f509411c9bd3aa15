"""Which parts of a web page count as its main text; all pages are made up for the test."""

from __future__ import annotations

from cobscope.llm import htmltext


def test_names_of_topics_remove_nothing():
    page = """<article class="post category-social"><h2 id="search-and-rescue">Rescue</h2><section id="related-work"><p>Others</section>
    <div class="form-and-function">Shapes</div><div class="comment-list">no</div><div class="cookie-notice">no</div></article>"""
    assert htmltext.main_text(page) == "Rescue\n\nOthers\n\nShapes"


def test_teasers_do_not_replace_the_main_text():
    teaser = "<article><h3>Elsewhere</h3></article>"
    story = "<p>" + "A long story. " * 20 + "</p>"
    want = ("A long story. " * 20).strip()
    assert htmltext.main_text(f"<main>{story}</main><div>{teaser}</div>") == want
    assert htmltext.main_text(f"<body><div>{story}</div><aside>{teaser}</aside><div class='related-posts'>{teaser}</div></body>") == want
    assert htmltext.main_text(f"<form class='left-sidebar'><article>{story}</article></form><div>Imprint</div>") == want


def test_site_boxes_go_and_copied_articles_stay(spark):
    box = "<div class='join-us'><p>Get our letter every week.</p></div>"
    copied = "<div><p>The same report.</p></div><div><p>Its second part, on every mirror.</p></div>"
    rows = [(i, "http://h.example/", f"<article><p>Story number {i} of the day.</p>{box}</article>") for i in range(6)]
    rows += [(i, "http://h.example/", f"<article>{copied}<p>{i}</p>{box}</article>") for i in range(10, 16)]
    found = {r["page_id"]: r["text"] for r in htmltext.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    want = {i: f"Story number {i} of the day." for i in range(6)}
    assert found == want | {i: f"The same report.\n\nIts second part, on every mirror.\n\n{i}" for i in range(10, 16)}
