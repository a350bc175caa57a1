"""Main text of web pages. All pages are made up for the tests."""

from __future__ import annotations

from tablesync.llm.main_text import main_text

PAGES = "page_id long, url string, html string, text string"


def extract(spark, pages) -> dict:
    rows = [(i, url, html, "clashing column") for i, (url, html) in enumerate(pages)]
    found = main_text(spark.createDataFrame(rows, PAGES)).collect()
    assert len(found) == len(pages) and all(r.n_chars == len(r.text) for r in found)
    return {r.page_id: r.text for r in found}


def test_articles_keep_all_their_text(spark):
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</article><p>no</p>";</script></head><body>
        <header><h1>Site</h1></header><nav><ul><li><a href="/a">Menu</a></ul></nav><div class="cookie-notice">We use cookies</div>
        <!-- <p>hidden</p> --><article class="post has-sidebar"><header><h1>Head &amp; tail &lt;b&gt; &#233; &am</h1></header>
        <p><b>First
           line.<br><p>Same.</p><p>Same.</p><div class="share">Share this</div><ul><li><a href="x">A link that stays</a></ul>
        <section id="comments"><p>Reader: nice</p></section>%s</article><aside>More</aside><form><p>Mail</p></form><footer>&copy;</footer>"""
    pages = [("http://a.example/%d" % i, page % f"<p>Number {i}.</p>") for i in range(5)]
    # Pages that are copies of each other, on a host of their own.
    pages += [("http://b.example/", page % "")] * 4
    want = "Head & tail <b> é &am\nFirst line.\nSame.\nSame.\nA link that stays"
    found = extract(spark, pages)
    assert found == {i: want + (f"\nNumber {i}." if i < 5 else "") for i in range(9)}


def test_repeated_text_is_template_on_sites_without_articles(spark):
    page = '<html><body><div class="x1"><a href="/">Home</a> <a href="/b">News</a></div><div class="x2"><p>Read our terms.</p><p>Call us today.</p></div><div id="t%d"><h2>Story %d</h2><p>Text %d.</div></body></html>'
    found = extract(spark, [("https://c.example:80/%d" % i, page % (i, i, i)) for i in range(6)])
    assert found == {i: f"Story {i}\nText {i}." for i in range(6)}
    # A single page shows no template.
    assert extract(spark, [("https://c.example/", page % (1, 1, 1))]) == {0: "Read our terms.\nCall us today.\nStory 1\nText 1."}


def test_odd_pages(spark):
    pages = [(None, None), ("x", ""), ("http://d.example", "just text,  unmarked"), (None, "<article>cut off <b"), ("http://d.example", "<p title='a>b'>quoted</p>1 < 2"),
             ("http://d.example", "<script>never closed <p>x"), ("http://d.example", "<article>" + "<p>long text</p>" * 20_000)]
    found = extract(spark, pages)
    assert found == {0: "", 1: "", 2: "just text, unmarked", 3: "cut off", 4: "quoted\n1 < 2", 5: "", 6: "\n".join(["long text"] * 20_000)}
    assert main_text(spark.createDataFrame([], PAGES)).collect() == []
