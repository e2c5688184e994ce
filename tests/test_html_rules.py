"""Card splitting, field extraction and URL resolution on small hand-written markup."""

from __future__ import annotations

import os
import random
import re
import time
from html.parser import HTMLParser

import pyarrow as pa
import pytest

from presslake.functions import html as H
from presslake.functions.urls import resolve
from presslake.operators import cards as C
from presslake.operators.cards import cards_of_page
from presslake.operators.fields import extract_fields
from presslake.rules import load_rules
from presslake.sources.tables import read_table


@pytest.fixture(scope="module")
def rules(spark, sf0001):
    return load_rules(read_table(spark, sf0001, "publishers"))


def urls(markup, rule):
    return [u for u, _ in cards_of_page(markup, rule)[1]]


def test_reuters_links_are_resolved(rules):
    r = rules["Reuters"]
    card = '<li data-testid="FeedListItem"><a data-testid="TitleLink" href="{}">x</a></li>'
    assert urls(card.format("/world/a/"), r) == [r.site_root + "/world/a/"]
    assert urls(card.format("//cdn.example.com/x"), r) == ["https://cdn.example.com/x"]
    assert urls(card.format(""), r) == [r.site_root]
    assert urls('<li data-testid="FeedListItem"><a href="/x">x</a></li>', r) == []


def test_npr_cards_match_class_tokens_and_keep_links(rules):
    r = rules["NPR"]
    assert urls('<article class="item featured"><a href="/x">t</a></article>', r) == ["/x"]
    assert urls('<article class="item-info"><a href="/x">t</a></article>', r) == []
    assert urls('<article class="item"><a>no link</a><a href="/y">t</a></article>', r) == []


def test_wapo_takes_last_link_and_inner_html(rules):
    r = rules["The Washington Post"]
    markup = '<div data-feature-id="homepage/story"><a href="/a">A</a><a href="/b">B</a></div>'
    _, cards = cards_of_page(markup, r)
    assert [u for u, _ in cards] == ["/b"]
    assert not cards[0][1].startswith("<div")
    assert urls('<div data-feature-id="homepage/story"><a href="/a">A</a><a href="">B</a></div>', r) == []
    assert urls('<div data-feature-id="homepage/story">no link</div>', r) == []


def test_nested_cards_give_two_rows_and_positions_follow_document_order(rules):
    r = rules["NPR"]
    markup = ('<article class="item"><a href="/outer">o</a>'
              '<article class="item"><a href="/inner">i</a></article></article>')
    assert urls(markup, r) == ["/outer", "/inner"]


def test_lenient_reading():
    root = H.parse('<script>var x = "</p>";</script><p>one<p>two</b></p><br>three<!-- c -->')
    paragraphs = H.find_all(root, ("p", None, None))
    assert len(paragraphs) == 2
    assert H.text_of(paragraphs[0]) == "onetwothree"
    assert H.text_of(root) == "onetwothree"
    assert H.text_of(H.parse("Senate <b>passes</b> bill")) == "Senatepassesbill"
    assert H.text_of(H.parse("<h1>A &amp B &quot;C&quot;</h1>")) == 'A & B "C"'


def test_serialised_cards_parse_to_the_same_tree():
    markup = '<li a="1 &amp; 2"><b>x &lt; y</b><br><script>if (a < b) {}</script><!--c--></li>'
    el = H.find_first(H.parse(markup), ("li", None, None))
    again = H.find_first(H.parse(H.to_html(el)), ("li", None, None))
    assert H.to_html(again) == H.to_html(el)
    assert again.attrs == {"a": "1 & 2"}


@pytest.mark.parametrize("source, markup, expected", [
    ("Reuters", '<b data-testid="TitleHeading"> A &amp; B </b><i data-testid="Description">x  y</i>', ("A & B", "x  y", None)),
    ("Reuters", '<span data-testid="TitleHeading">T</span>', (None, None, "missing_teaser")),
    ("Reuters", "<li></li>", (None, None, "missing_title")),
    ("NPR", '<h2 class="title"><a>T</a></h2><p class="teaser">Plain</p>', ("T", "Plain", None)),
    ("NPR", '<h2 class="title"><a>T</a></h2><p class="teaser">Out <a>In</a></p>', ("T", "In", None)),
    ("NPR", '<h2 class="title">T</h2><h2 class="title"><a>U</a></h2><p class="teaser">x</p>', (None, None, "missing_title_link")),
    ("The Washington Post", '<h3 data-testid="card-title">Senate <b>passes</b> bill</h3><p>a</p><p>b</p>', ("Senatepassesbill", "a", None)),
    ("The Washington Post", '<h3 data-testid="card-title"></h3><p><!-- c --></p>', ("", "", None)),
    ("npr", "<p>x</p>", (None, None, "unsupported_source")),
    ("NPR", None, (None, None, "parse_error")),
])
def test_field_extraction(rules, source, markup, expected):
    assert extract_fields(markup, rules.get(source)) == expected


@pytest.mark.parametrize("ref, expected", [
    ("g", "http://a/b/c/g"), ("./g", "http://a/b/c/g"), ("g/", "http://a/b/c/g/"), ("/g", "http://a/g"),
    ("//g", "http://g"), ("?y", "http://a/b/c/d;p?y"), ("g?y", "http://a/b/c/g?y"), ("#s", "http://a/b/c/d;p?q#s"),
    ("", "http://a/b/c/d;p?q"), (".", "http://a/b/c/"), ("..", "http://a/b/"), ("../..", "http://a/"),
    ("../../../g", "http://a/g"), ("g;x=1/../y", "http://a/b/c/y"), ("g:h", "g:h"),
])
def test_resolution_follows_rfc3986_examples(ref, expected):
    assert resolve("http://a/b/c/d;p?q", ref) == expected


def test_relative_base_resolves_nothing():
    assert resolve("/relative/page", "/x") is None
    assert resolve("htps://broken.example.com/a/", "b") == "htps://broken.example.com/a/b"


def test_rules_come_from_the_publishers_table(rules):
    assert set(rules) == {"Reuters", "NPR", "The Washington Post"}
    assert os.path.basename(rules["NPR"].site_root)


def test_end_tags_without_an_open_element_cost_nothing():
    started = time.process_time()
    root = H.parse("<b>" * 20_000 + "x" + "</i>" * 20_000 + "</b>y")
    assert time.process_time() - started < 2 and H.text_of(root) == "xy"


def test_cards_of_many_pages_are_handed_on_in_small_pieces(rules, monkeypatch):
    monkeypatch.setattr(C, "MARKUP_AT_ONCE", 1000)
    page = "".join(f'<article class="item"><a href="/{i}">{"x" * 100}</a></article>' for i in range(3))
    pages = pa.RecordBatch.from_pydict({"page_seq": list(range(50)), "source": ["NPR"] * 50, "html": [page] * 50, "day": list("abcde" * 10)})
    pieces = list(C.split_batches([pages], rules, ["day"]))
    assert max(sum(map(len, p["raw_html"].to_pylist())) for p in pieces) < 1000 + len(page) * 2
    rows = [(r["page_seq"], r["card_pos"], r["article_url"], r["day"]) for p in pieces for r in p.to_pylist()]
    assert rows == [(n, i, f"/{i}", "abcde"[n % 5]) for n in range(50) for i in range(3)]


def _tree(node):
    if isinstance(node, str):
        return type(node).__name__, str(node)
    return node.tag, list(node.attrs.items()), [_tree(c) for c in node.children]


def test_plain_tags_need_no_tolerant_rules(monkeypatch):
    def tolerant(*_):
        raise AssertionError("read by the slower rules")

    monkeypatch.setattr(HTMLParser, "parse_starttag", tolerant)
    monkeypatch.setattr(HTMLParser, "parse_endtag", tolerant)
    card = H.parse('<li class="card" data-id="7"><a href="/x"><span>Storm &amp; flood</span></a><img src="a.png"></li>')
    assert H.text_of(H.find_first(card, ("span", None, None))) == "Storm & flood"


def test_plain_tags_give_the_same_tree_as_the_tolerant_rules(monkeypatch):
    # Made-up markup: plain tags among deliberately broken ones.
    pieces = [
        '<a href="/x" class="c d">', "<p>", "</p>", "</a>", '<a href="1" href="2">', '<i t=" b=" c="x>y">', '<b a="1&amp;2">', "<br>", "<br/>", "<BR />",
        '<div  id="two spaces">', "<div id=bare x>", "<div id='q'>", "</div >", "</DIV>", "</>", "</ p>", '<a b="open', "<h1\n>", "</h1 x>", "<my-tag>", "</my-tag>",
        "<script>", '<script src="s">', "</script>", "<style>", "</style>", "<!-- c -->", "<!doctype html>", "<![CDATA[x]]>", "<", ">", '"', "&", "&lt;", "&#x41", " text ", "\n",
    ]
    rng = random.Random(3)
    markup = ["".join(rng.choices(pieces, k=rng.randint(1, 12))) for _ in range(3000)]
    found = [_tree(H.parse(m)) for m in markup]
    never = re.compile("(?!)")
    monkeypatch.setattr(H, "_PLAIN_START", never)
    monkeypatch.setattr(H, "_PLAIN_END", never)
    assert found == [_tree(H.parse(m)) for m in markup]
