"""Wrappers and main texts of small invented sites, and of broken markup."""

from __future__ import annotations

import re
import html as entities

from cnpjlake.llm import webpages as wp
from cnpjlake.llm.tables import read


def page(k, article="article"):
    body = "".join(f"<p>Paragraph {k} {i} &amp; more   <b>bold</b>text</p>" for i in range(k % 4 + 1))
    return (f"<!DOCTYPE html><html><head><title>t</title><style>p{{}}</style></head><body><div class='top-menu'>Menu</div>"
            f"<div class=page>{'<div class=note>Sale</div>' if k % 2 else ''}<{article} class='story s{k}'><h2>Title {k}</h2>{body}"
            f"<script>if (a</p>b) x()</script><div id='comments-3'>Nice one</div></{article}></div><footer>Bye</footer></body></html>")


def expected(k):
    return "\n".join([f"Title {k}"] + [f"Paragraph {k} {i} & more boldtext" for i in range(k % 4 + 1)])


def test_sites(spark):
    rows = [(k, f"https://A.example/{k}", page(k)) for k in range(40)] + [(100 + k, f"http://b.example?{k}", page(k, "div")) for k in range(40)]
    rows += [(200, "http://a.example", None), (201, None, "plain <i>te</i>xt &lt;b&gt;<p>and<p>more"), (202, "http://a.example", "<div>" * 3000 + "deep"),
             (203, "http://a.example", "<p"), (204, "x", "a < b"), (204, "x", "a < b")]
    got = [(r.page_id, r.text) for r in wp.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()]
    want = [(k, expected(k)) for k in range(40)] + [(100 + k, expected(k)) for k in range(40)]
    want += [(200, ""), (201, "plain text <b>\nand\nmore"), (202, "deep"), (203, "<p"), (204, "a < b"), (204, "a < b")]
    assert sorted(got) == sorted(want)


def test_alignment_forms_slots_options_and_groups():
    pages = ["<body><h1>A</h1><p>one</p></body>", "<body><h1>A</h1><ul><li>x</li><li>y</li></ul><p>two</p></body>"]
    whole = wp.align(*[wp.template(wp.parse(p)) for p in pages])
    assert wp.expression(whole) == "<html><body><h1>A</h1>(<ul>(<li>#text</li>)+</ul>)?<p>#text</p></body></html>"


def test_raw_pages(spark, mid_root):
    """Pages whose article is marked give exactly its lines."""
    pages = read(spark, mid_root, "pages")
    html = {r.page_id: r.html for r in pages.collect()}
    for r in wp.page_texts(pages).collect():
        article = re.search(r"<article>(.*?)</article>", html[r.page_id], re.S)[1]
        lines = re.split(r"</?(?:p|h1)>", re.sub(r"</?b>", "", article.replace("<br>", " ")))
        assert r.text == "\n".join(filter(None, (" ".join(entities.unescape(x).split()) for x in lines)))


def test_deep_elements_close_themselves():
    deep = "<div>" * 60 + "reply<div class=menu>Menu <div>more</div></div><p>next" + "</div>" * 60
    page = f"<body><article><p>first</p>{deep}<p>last</p></article></body>"
    article = wp.parse(page).content[0].content[0]
    assert article.tag == "article" and [" ".join(b.split()) for b in wp.blocks(article) if b.strip()] == ["first", "reply", "next", "last"]


def site_texts(pages):
    whole = wp.template(wp.parse(pages[0]))
    for other in pages[1:]:
        whole = wp.align(whole, wp.template(wp.parse(other)))
    return [wp.main_text(p, wp.parts_beside(whole)) for p in pages]


def test_only_repeated_text_beside_the_article_is_left_out():
    pages = [f"<body><div class=slogan>Best news<ul><li>a<li>b</ul></div><main><h1>Title {k}</h1><p>Lead {k}</p><div class=body>{f'<p>Long text {k}</p>' * 20}</div>"
             f"<div class=more>Short text {k}</div></main></body>" for k in range(3)]
    for k, text in enumerate(site_texts(pages)):
        assert text.split("\n") == [f"Title {k}", f"Lead {k}"] + [f"Long text {k}"] * 20 + [f"Short text {k}"]
    assert site_texts([pages[0]] * 2)[0].startswith("Best news\na\nb\nTitle 0")


def test_names_do_not_hide_what_holds_the_text():
    for outer in ("<body class=has-sidebar><div>", "<body><div id=page class=no-sidebar>", "<body><article class=social-post>"):
        pages = [f"{outer}<h1>Title {k}</h1>{f'<p>Long text {k}</p>' * 5}<div class=share-box>Share {k}</div>" for k in range(3)]
        for k, text in enumerate(site_texts(pages)):
            assert text.split("\n") == [f"Title {k}"] + [f"Long text {k}"] * 5


def test_headings_and_articles_stay_whatever_their_attributes_say():
    for article in ('<article data-title="The hidden lake"><h1>T</h1>', '<article><h1 class="page-header">T</h1>', '<article><h2 class="section-header">T</h2>',
                    "<article><header><nav><h2>Menu</h2></nav><div><h1>T</h1></div>By me</header>"):
        page = f"<body>{article}<p>text</p><p hidden>a</p><p style='color:red;display : none'>b</p><p data-x=hidden>c</p></article></body>"
        assert wp.main_text(page, []) == "T\ntext\nc"
