"""Articles come out whole; furniture and a host's templates don't."""

import html
import math
import random
import re
import tracemalloc
from collections import Counter

from logweave.llm import web_pages
from tests.conftest import data_dir


def text_of(page):
    return web_pages.main_text(page, [])


def test_blocks_and_white_space():
    page = (
        "<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a>Menu</a></li></ul></nav>"
        '<div class="site-notice">Notice</div><article><h1>Tit<b>l</b>e &amp;amp;</h1><p><b>One\\n two<br>three<p>Fo<i>u</i>r&#33;'
        '<script>var t="</p><p>no";</script><!-- gone --><div class="ad">Buy</div><ul><li>five<li>six</ul>'
        '<span class="share-buttons"><span>Tweet</span> it</span><form>Mail</form></article>'
        '<section id="comments"><article>Nice!</article></section><aside>Side</aside><footer>&copy;</footer></body></html>'
    ).replace("\\n", "\n")
    assert text_of(page) == "Title &amp; One two three Four! five six"
    assert text_of("<div>plain <p>text</div><footer>f") == "plain text"
    assert text_of("just words < 3") == "just words < 3"
    assert text_of(None) == text_of("") == text_of("<article></article>") == ""


def test_a_layout_is_no_furniture():
    story = "<h1>Rivers</h1><p>All about rivers.</p><p class='market-share'>A third.</p>"
    around = '<div class="sidebar">More news</div><div id="comments"><article>First!</article><article class="comment">Long reply to all.</article></div>'
    for wrapper in ("layout has-sidebar", "header-fixed", "no-sidebar", "search", "sidebar-left share"):
        for text in (f"<article>{story}</article>", f"<main>{story}</main>"):
            assert text_of(f'<div class="{wrapper}">{text}{around}</div>') == "Rivers All about rivers. A third."
    long = "<p>" + "Rivers run on. " * 30 + "</p>"
    for wrapper in ('div class="layout has-sidebar"', 'div class="header-fixed"', 'form id="aspnetForm"'):
        assert text_of(f"<{wrapper}>{long}{around}</{wrapper.split()[0]}>") == ("Rivers run on. " * 30).strip()
    assert text_of("<aside><article>Read next</article></aside><article>The longer story</article>") == "The longer story"


def test_deep_pages_take_little_memory():
    page = "<div class='a'>" * 50_000 + "deep"
    tracemalloc.start()
    assert text_of(page) == "deep"
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40 << 20


def test_importance_equals_plain_entropies(spark):
    rng = random.Random(4)
    pages = [{(node, kind): rng.randint(0, 3 * node) for node in range(5) for kind in (True, False) if node < 4 or page == 0} for page in range(30)]
    rows = [("h", node, is_text, value) for page in pages for (node, is_text), value in page.items()]
    found = web_pages.importance(spark.createDataFrame(rows, "host string, node long, is_text boolean, value long")).collect()
    assert len(found) == 5
    for r in found:
        shown = {kind: Counter(page[r.node, kind] for page in pages if (r.node, kind) in page) for kind in (True, False)}
        m = sum(shown[False].values())
        if m == 1:
            assert r.importance == 1
            continue
        content = 1 - sum(-sum(1 / n * math.log(1 / n) for _ in range(n)) for n in shown[True].values()) / len(shown[True]) / math.log(m)
        presentation = -sum(n / m * math.log(n / m) for n in shown[False].values()) / math.log(m)
        weighed = 0.9 * content + 0.1 * presentation
        assert abs(r.importance - (1 - (m - 1) / (m + 0.5) * (1 - weighed))) < 1e-9


def test_templates_of_a_host_are_removed(spark):
    def page(i):
        return f'<div class="top">Welcome to our site</div><div class="body"><p>Story {i} is new</p><p>Told by {i * 7}</p></div><div class="x9">Call us</div>'

    rows = [(i, f"http://User@A.example.com:80/{i}", page(i)) for i in range(40)]
    rows += [(100, "http://b.example.com/", page(100)), (101, None, None), (102, "no url", ""), (102, "no url", "")]
    df = spark.createDataFrame(rows, "page_id int, url string, html string").selectExpr("*", "1 AS TEXT", "2 AS _host", "3 AS host", "4 AS row", "5 AS templates")
    assert web_pages.extract_text(df).columns == ["page_id", "url", "html", "_host", "host", "row", "templates", "text"]
    assert web_pages.extract_text(df).select("_host", "host", "row", "templates").distinct().collect() == [(2, 3, 4, 5)]
    found = [(r.page_id, r.text) for r in web_pages.extract_text(df).collect()]
    assert len(found) == len(rows)
    assert dict(found)[3] == "Story 3 is new Told by 21"
    assert dict(found)[100] == "Welcome to our site Story 100 is new Told by 700 Call us"
    assert dict(found)[101] == dict(found)[102] == ""
    assert web_pages.extract_text(df.limit(0)).count() == 0


def test_furniture_tells_its_template_to_pages_that_do_not_mark_it(spark):
    rows = [(i, "http://a.example.com/", f"<div{' id=footer' if i else ''}>Call us</div><p>Story {i} is new</p>") for i in range(40)]
    df = spark.createDataFrame(rows, "page_id int, url string, html string")
    assert {r.page_id: r.text for r in web_pages.extract_text(df).collect()} == {i: f"Story {i} is new" for i in range(40)}


def test_copies_of_an_article_are_no_template(spark):
    rows = [(i, "http://a.example.com/", f"<div><p>Copied story</p></div><p>{i if i % 3 else 'same'}</p>") for i in range(60)]
    df = spark.createDataFrame(rows, "page_id int, url string, html string")
    assert all(r.text.endswith(str(r.page_id) if r.page_id % 3 else "same") for r in web_pages.extract_text(df).collect())


def test_copied_pages_keep_their_whole_text(spark):
    def story(i):
        return f"<div><h1>Story {i}</h1><p>Told once, copied often, part {i}</p></div><footer>Visit %d</footer>"

    def marked(i):
        return f"<div>Top</div><article><h2>Summary</h2><p>{'Same news' if i % 2 else i}</p></article>"

    rows = [(f"http://one.example.com/{i}", story(1) % i, "Story 1 Told once, copied often, part 1") for i in range(5)]
    rows += [(f"http://few.example.com/{i}", story(i % 4) % i, f"Story {i % 4} Told once, copied often, part {i % 4}") for i in range(100)]
    rows += [(f"http://marked.example.com/{i}", marked(i), f"Summary {'Same news' if i % 2 else i}") for i in range(40)]
    df = spark.createDataFrame(rows, "url string, html string, expected string")
    assert [(r.url, r.text) for r in web_pages.extract_text(df).where("text != expected").collect()] == []


def test_pages_give_their_marked_article(spark):
    pages = {r.page_id: r.html for r in spark.read.parquet(data_dir("sf0.01") + "/pages.parquet").collect()}
    for row in web_pages.page_texts(spark, data_dir("sf0.01")).collect():
        article = re.search(r"<article>(.*?)</article>", pages[row.page_id], re.S)[1]
        plain = html.unescape(re.sub(r"<[a-z/][^>]*>", lambda m: "" if m[0].strip("</>") == "b" else " ", article))
        assert row.text == " ".join(plain.split()) and row.n_chars == len(row.text)
