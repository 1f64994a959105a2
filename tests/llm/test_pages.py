import datetime as dt
import time

import pytest

from quarterline.llm import page_text, revisits

LONG = "A made-up sentence that is long enough to look like a paragraph of a real article, and then some. "


def test_article_without_what_surrounds_it(spark):
    html = f"""<html><head><title>No</title><style>p {{}}</style></head><body><nav><ul><li><a href=x>Menu</a></ul></nav>
<div class="cookie notice"><p>{LONG}</p></div><article><h1>A &amp; B</h1><p>{LONG}<b>bold\n text</b><p>Short.
<script>var t = "</p>";</script><ul><li>one<li>two</ul></article><div class="comments"><p>{LONG}</p></div>
<aside><p>{LONG}</p></aside><form><p>Name</p></form><footer>End"""
    pages = spark.createDataFrame([(1, "u", html, 0), (2, None, None, 0), (3, "u", "", 0), (4, "u", "<p", 0)],
                                  "page_id long, url string, html string, n_chars int")
    got = {r["page_id"]: r for r in page_text.extract_pages(pages, page_text.fit_page_model()).collect()}
    assert got[1]["text"] == f"A & B\n{LONG}bold text\nShort.\none\ntwo"
    assert got[1]["n_chars"] == len(got[1]["text"])
    assert got[2]["text"] == got[3]["text"] == "" and len(got) == 4


@pytest.mark.parametrize("section", ["<![foo[x]]>", "<![ x]>", "<![]>", "<![endif]-->", "<![CDATA[x]]>", "<![if !IE]>"])
def test_marked_sections_are_comments(section):
    model = page_text.fit_page_model()
    html = f"<body><article><p>{LONG}</p>{section}<p>{LONG}</p></article>"
    assert page_text.main_text(html, model) == f"{LONG.strip()}\n{LONG.strip()}"
    assert page_text.main_text(html + "<![ cut off", model) == page_text.main_text(html, model)


@pytest.mark.parametrize("start", ["<body>", "", "<body><div>", "<head><body>", "<bgsound src=x><body>"])
def test_head_without_its_end_tag(start):
    html = f"""<html><head><meta charset=x><title>The <body> tag</title><noscript><img src=x><p>No</p></noscript>
<script>var t = 1;</script> {start}<article><p>{LONG}</p></article>"""
    assert page_text.main_text(html, page_text.fit_page_model()) == LONG.strip()


@pytest.mark.parametrize("before", ["<head>" * 2_000, "<div>" * 8_000 + "</section>" * 100_000 + "</div>" * 8_000,
                                    "<a " * 100_000 + ">", "<ul>" + "<div>" * 8_000 + "</div>" * 8_000 + "</ul>"])
def test_broken_markup_before_the_article(before):
    started = time.monotonic()
    html = f"{before}<body><article><p>{LONG}</p><p>{LONG}</p></article>"
    assert page_text.main_text(html, page_text.fit_page_model()).endswith(f"{LONG.strip()}\n{LONG.strip()}")
    assert time.monotonic() - started < 20


@pytest.mark.parametrize("after", ["<!--" * 100_000, "<a " * 100_000, "<!-- cut <p>off</p>", "<!x" * 100_000])
def test_unfinished_markup_is_dropped(after):
    started = time.monotonic()
    html = f"<body><article><p>{LONG}</p><p>{LONG}</p>{after}"
    assert page_text.main_text(html, page_text.fit_page_model()) == f"{LONG.strip()}\n{LONG.strip()}"
    assert time.monotonic() - started < 20


def test_text_ends_an_open_head():
    page = page_text.read_page("<head><title>No</title> Yes <b>too</b>")
    assert ["".join(parts).split() for _, parts in page.texts] == [["Yes", "too"]]


def test_formulas_stay_in_their_sentence():
    formula = "<math><mrow><mi>x</mi><mo>=</mo><mfrac><mn>1</mn> <mn>2</mn></mfrac></mrow></math>"
    html = f"<body><article><p>{LONG}Here {formula} holds.</p></article>"
    assert page_text.main_text(html, page_text.fit_page_model()) == f"{LONG}Here x=1 2 holds."


def test_marginals_equal_full_enumeration():
    from itertools import product
    model = page_text.fit_page_model()
    nodes = page_text.read_page(f"<body><div class=post><p>{LONG}</p><p>x</p></div><footer>y</footer>").nodes
    total = [0.0] * len(nodes)
    whole = 0.0
    for states in product(page_text.STATES, repeat=len(nodes)):
        weight = 1.0
        for node, state in zip(nodes, states):
            for trait in page_text._traits(node):
                weight *= model.trait[trait][state] if trait in model.trait else 1.0
            if node.parent >= 0:
                weight *= model.step[states[node.parent]][state]
        whole += weight
        for k, state in enumerate(states):
            total[k] += weight * (state == page_text.ARTICLE)
    assert all(abs(a - b / whole) < 1e-9 for a, b in zip(model.marginals(nodes), total))


def test_revisits_take_the_latest_earlier_response(spark):
    def at(day, hour=0):
        return dt.datetime(2020, 1, day, hour)

    rows = [("r1", "response", "http://A.org:80/x", at(1), 200, {"ETag": "a", "Content-Type": "t"}, "old", 1),
            ("r2", "response", "http://a.org/x", at(3), 200, {"ETag": "b", "Date": "3"}, "new", 1),
            ("r3", "response", "http://a.org/x", at(4), 404, {}, "gone", 1),
            ("v1", "revisit", "http://a.org/x#top", at(2), 304, {"etag": "W/a", "content-type": "u", "Age": "9"}, None, 1),
            ("v2", "revisit", "http://a.org/x", at(3, 5), 304, {"ETag": "b", "date": "5"}, None, 1),
            ("v3", "revisit", "http://a.org/x", at(9), 304, {"ETag": "a"}, None, 1),
            ("v4", "revisit", "http://a.org/x", at(1), 304, None, None, 1),
            ("v5", "revisit", None, at(9), 304, {}, None, 1), ("v6", "revisit", "http://a.org/x", None, 304, {}, None, 1)]
    records = spark.createDataFrame(rows, "record_id string, record_type string, url string, fetched_at timestamp, "
                                          "status int, headers map<string,string>, body string, page int")
    got = {r["record_id"]: r for r in revisits.resolve_revisits(records).collect()}
    assert {k: (r["resolution"], r["refers_to"], r["body"]) for k, r in got.items()} == {
        "v1": ("resolved", "r1", "old"), "v2": ("resolved", "r2", "new"), "v3": ("changed", "r2", None),
        "v4": ("missing", None, None), "v5": ("missing", None, None), "v6": ("missing", None, None)}
    assert got["v1"]["headers"] == {"etag": "W/a", "content-type": "t", "age": "9"}
    assert got["v2"]["headers"] == {"etag": "b", "date": "5"}
    assert revisits.resolve_revisits(records.limit(0)).count() == 0
