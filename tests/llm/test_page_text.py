"""Article text of small sites made for the test."""

from __future__ import annotations

import time

from verdictflow.llm.page_text import blocks, extract_main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var x = "<p>no</p>";</script></head><body>
<nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
<div id="story"><h1>Title {n} &amp; more</h1><p>First  <b>bold</b>
line<br>goes on {n}.<p>Second &lt;b&gt; &eacute;<aside>Aside</aside><form><p>Name</p></form>
<div class="comments"><p>Reader comment</p></div></div>
<div class="sidebar">Popular</div><footer>&copy; site</footer></body></html>"""


def test_articles(spark):
    rows = [(n, f"http://{'hot' if n % 2 else 'h%d' % n}.example/{n}", PAGE.format(n=n)) for n in range(20)]
    rows += [(50, "http://hot.example/x", None), (51, None, ""), (52, "no url", "plain &amp; simple"), (53, "http://hot.example/y", PAGE.format(n=53)[:420])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    for n in range(20):
        assert found[n] == f"Title {n} & more\nFirst bold line goes on {n}.\nSecond <b> é"
    assert (found[50], found[51], found[52]) == ("", "", "plain & simple")
    assert found[53].startswith("Title 53 & more")
    assert extract_main_text(pages.limit(0)).collect() == []


def test_headings_and_sections_beside_the_body(spark):
    body = '<div class="body"><p>{long}</p></div>'
    shapes = {
        "a": '<article><h1>Title {n}</h1><div class="share">Share</div><p>Lead {n}</p>' + body + '<section>End {n}</section></article>',
        "b": '<div class="post"><div class="breadcrumbs">Home {n}</div><h1>Title {n}</h1>' + body + "</div>",
        "c": '<div class="post"><h2>Title {n}</h2>' + body + "</div>",
    }
    rows = []
    for k, (host, shape) in enumerate(shapes.items()):
        page = f"<html><body><nav>Menu {{n}}</nav>{shape}<footer>Foot {{n}}</footer></body></html>"
        rows += [(100 * k + n, f"http://{host}.example/{n}", page.format(n=n, long=f"word{n} " * 200)) for n in range(8)]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for n in range(8):
        long = " ".join([f"word{n}"] * 200)
        assert found[n] == f"Title {n}\nLead {n}\n{long}\nEnd {n}"
        assert found[100 + n] == found[200 + n] == f"Title {n}\n{long}"


def test_the_template_decides_not_class_names(spark):
    # the site and its notices are made up for the test
    article = '<div class="entry-header"><h1>Title {n}</h1></div><p>{long}</p><div class="legal-disclaimer">No liability for anything.</div>'
    shapes = {
        "a": f'<body class="no-sidebar"><nav>Menu {{n}}</nav><div class="post">{article}</div><footer>Foot</footer></body>',
        "b": f'<body><form action="/"><div class="has-sidebar"><article>{article}</article></div><aside>Aside {{n}}</aside></form></body>',
    }
    rows = [(100 * k + n, f"http://{h}.example/{n}", p.format(n=n, long=f"word{n} " * 50)) for k, (h, p) in enumerate(shapes.items()) for n in range(8)]
    # one page alone has no template; all pages of a host may be copies
    rows += [(300, "http://one.example/", '<body class="no-sidebar"><p>Only page</p><div class="comments">Hi</div></body>')]
    rows += [(400 + n, "http://copies.example/", "<body><article><h1>Same</h1><p>Copied text</p></article></body>") for n in range(8)]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for n in range(8):
        assert found[n] == found[100 + n] == f"Title {n}\n" + " ".join([f"word{n}"] * 50)
        assert found[400 + n] == "Same\nCopied text"
    assert found[300] == "Only page"


def text_of(spark, page):
    return extract_main_text(spark.createDataFrame([(1, "http://one.example/", page)], "page_id long, url string, html string")).first().text


def test_stray_quotes_lose_no_text(spark):
    # deliberately broken markup
    assert text_of(spark, "<p title=it's>One</p><p>Two isn't</p><p class='x'>Three</p>") == "One\nTwo isn't\nThree"
    assert text_of(spark, '<p a"b>One</p><p title="a > b">Two "so</p><p title = \'>\'>Three</p>') == 'One\nTwo "so\nThree'


def test_misleading_names_on_small_hosts(spark):
    page = '<div class="ads-free"><p>One</p></div><div class="related-work">Two</div><div class="related-posts">x</div><div class="left sidebar-2">x</div>'
    assert text_of(spark, page + '<div id="site-footer">x</div>') == "One\nTwo"


def test_broken_pages_take_no_longer():
    start = time.process_time()
    for page in ("<a " * 350_000 + '"', "<div>" * 200_000 + "deep", "<div>" * 90_000 + "</section>" * 90_000 + "</div>" * 30_000,
                 "<nav>x" * 150_000, '<p title="' * 100_000, "<p title='" * 100_001, f'<div class="{"c" * 500_000}">' + "<div>x" * 50_000):
        found = blocks(page)
        assert sum(len(path) for path, *_ in found) < 400 * len(found) + 1_000
    assert [text for _, _, text, _ in blocks("<div>" * 200_000 + "deep") if text] == ["deep"]
    assert time.process_time() - start < 60
