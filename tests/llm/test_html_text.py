import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bricktape.llm import queries
from bricktape.llm.html_text import extract_text, render

PAGES = {
    "inline white space": (
        "  a \n <b> b</b><i>c </i> d&nbsp;&amp;&#233; ",
        "a bc d &é",
    ),
    "blocks and paragraphs": (
        "<div>a</div><div>b</div><p>c</p><h2>d</h2>e",
        "a\nb\n\nc\n\nd\n\ne",
    ),
    "line breaks": ("a<br>b<br><br>c</br>d<br>", "a\nb\n\nc\nd"),
    "implied paragraph ends": ("<p hidden>a<p>b<b>c<div>d</div>", "bc\n\nd"),
    "a lone end of paragraph": ("a</p>b", "a\n\nb"),
    "head and scripts": (
        "<title>t</title><style>p{}</style><script>'</p>'</script>a<!--b-->",
        "a",
    ),
    "hidden elements": (
        "a<p hidden>b</p><i style='color:red; DISPLAY : none'>c</i><template><p>d</template>e",
        "ae",
    ),
    "visible within invisible": (
        "<div style='visibility:hidden'>a<b style='visibility:visible'>b</b><i>c</i></div>",
        "b",
    ),
    "folded details": (
        "<details><summary>a</summary>b<p>c</details><details open>d",
        "a\nd",
    ),
    "display overrides the tag": (
        "a<div style='display:inline'>b</div><b style=display:block>c",
        "ab\nc",
    ),
    "an inline end within a block": ("<b>a<div>b</b>c</div>d", "a\nbc\nd"),
    "self-closing only in svg": ("<svg><defs/><text>a</text></svg><i hidden/>b", "a"),
    "a self-closing title in svg": ("<svg><title/><text>a</text></svg><title/>b", "a"),
    "nested lists": (
        "<ol start=9><li>a<br>b<li>c<ul><li>d<li>e</ul><li value=20>f<li hidden>g<li>h</ol>i",
        "9. a\n   b\n10. c\n    * d\n    * e\n20. f\n21. h\n\ni",
    ),
    "definitions and quotes": (
        "<dl><dt>a<dd>b<dt>c</dl><blockquote>d",
        "a\n  b\nc\n\n  d",
    ),
    "preformatted": ("a<pre>\n  b  <i>c</i>\n\n d</pre>e", "a\n\n  b  c\n\n d\n\ne"),
    "aligned cells": (
        "<table><caption>t<thead><tr><th>name<th>n<tbody><tr><td>a<td>10<tr><td><td>2</table>",
        "t\nname  n\na     10\n      2",
    ),
    "spans": (
        "<table><td colspan=2>wide cell<td>c<tr><td rowspan=2>a<td>b<td>c<tr><td>d<td>e",
        "wide cell  c\na  b       c\n   d       e",
    ),
    "tall, wide and nested cells": (
        "<table><tr><td>日本<br>b<td><table><td>x<td>y</table><tr><td>c<td>z</table>",
        "日本  x  y\nb\nc     z",
    ),
    "stray content of a table": ("<table>a<tr><td>b</td><b>c</b></table>", "ac\nb"),
    "a page cut off in a tag": ("1 < 2 <a href='x", "1 < 2"),
}


@pytest.mark.parametrize(("html", "text"), PAGES.values(), ids=PAGES)
def test_layout(html, text):
    assert render(html) == text


STYLED_HTML = "<body class=home><div id=top>a <p class='x y'>b <i lang=de>c</i></div><i class=x>d</i>"
STYLESHEETS = {
    ".x{display:none}": "a",
    "P.x.y, #other { color: red; DISPLAY: None }": "ad",
    ".X, .x.z, #top.x, .away i {display:none}": "abcd",
    "#top i{display:none}": "abd",
    "#top > i{display:none}": "abcd",
    "body.home>i{display:none}": "abc",
    "body > * > p [lang='de']{display:none}": "abd",
    "div{visibility:hidden} [lang]{visibility:visible}": "cd",
    "p.x{display:block} .x{display:none}": "abc",
    ".x{display:none} .y{display:block}": "abc",
    "p{display:none !important} #top p{display:block}": "ad",
    "p:hover, div + i, i::after, [lang^=d] {display:none}": "abcd",
    "@media print{p{display:none}} @media (max-width:9px){div{display:none}} i{display:none}": "ab",
    "p, i{display:none} @media print, screen and (min-width: 40em){p{display:block}}": "ab",
    "@import 'x'; /* div{display:none} */ i{content:'}';display:none}": "ab",
    "body{display:none} }} p{": "abcd",
}


@pytest.mark.parametrize(("sheet", "letters"), STYLESHEETS.items())
def test_stylesheets_hide_elements_regardless_of_position(sheet, letters):
    for html in (
        f"<style>{sheet}</style>{STYLED_HTML}",
        f"{STYLED_HTML}<style>{sheet}</style>",
    ):
        assert "".join(render(html).split()) == letters


@pytest.mark.parametrize(
    "around",
    [
        "<style media=print>{}</style>",
        "<!-- <style>{}</style> -->",
        "<script>'<style>{}</style>'</script>",
        "<template><style>{}</style></template>",
        "<noscript><style>{}</style></noscript>",
    ],
)
def test_ignores_inactive_stylesheets(around):
    assert render(around.format("p{display:none}") + "<p>a") == "a"


def test_only_important_rules_override_inline_styles():
    sheet = "<style>#a{display:none} p.b{display:none!important}</style>"
    assert (
        render(f"{sheet}<p id=a style=display:block>a<p class=b style=display:block>b")
        == "a"
    )


def test_inline_list_items_are_space_separated():
    assert (
        render("<style>nav li{display:inline}</style><nav><ul><li>a<li>b</ul></nav>")
        == "a b"
    )


CSS_FRAGMENTS = st.sampled_from([*"{}[]>,;.#*@'\" p", "/*", "@media", "display:none"])


@given(st.lists(CSS_FRAGMENTS).map("".join))
def test_malformed_css_does_not_raise(sheet):
    assert render(f"<style>{sheet}</style>a<p>b").startswith("a")


VISIBLE_TAGS = (
    "a b br caption dd div dl dt h1 li ol p pre span table tbody td th tr ul".split()
)
MARKUP = st.sampled_from(
    [f"<{slash}{tag}>" for tag in VISIBLE_TAGS for slash in ("", "/")]
)


@settings(max_examples=500, deadline=None)
@given(st.lists(MARKUP | st.none(), max_size=40))
def test_tag_soup_does_not_drop_or_duplicate_text(parts):
    words = [f"w{n}" for n, part in enumerate(parts) if part is None]
    text = render("".join(part or f" w{n} " for n, part in enumerate(parts)))
    assert sorted(word for word in text.split() if word[0] == "w") == sorted(words)


@given(
    st.lists(st.sampled_from([*"<>![]-&#;/='? x9", "CDATA", "script", "9" * 5000])).map(
        "".join
    )
)
def test_malformed_html_does_not_raise(html):
    assert isinstance(render(html), str)


def test_handles_very_long_numeric_character_references():
    assert render(f"a&#{'9' * 5000};b&#{'0' * 5000}65;") == "a\ufffdbA"


@pytest.mark.parametrize(
    "opening",
    [
        "<div>",
        "<b>",
        "<ul><li>",
        "<table><td>",
        "<blockquote>",
        f"<b>{'<i>' * 9}<div></b>",
    ],
)
def test_deep_nesting_preserves_all_text(opening):
    assert render(f"{opening}word " * 3000).count("word") == 3000


def test_edge_case_pages_produce_one_row_per_input_row(spark):
    long_text = "b" * 10**6
    rows = [
        (1, None, "x"),
        (2, "", "x"),
        (3, "<p>a", "x"),
        (3, "<p>a", "x"),
        (None, long_text, ""),
    ]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    assert extract_text(pages).collect() == [
        (1, ""),
        (2, ""),
        (3, "a"),
        (3, "a"),
        (None, long_text),
    ]
    assert extract_text(pages.limit(0)).collect() == []


def test_extracts_text_and_strips_markup_from_sample_pages(spark, sample_dir):
    rows = queries.page_texts(spark, sample_dir).collect()
    assert len(rows) == queries.read_table(spark, sample_dir, "pages").count()
    assert all(
        row.n_chars == len(row.text) > 0 and "</" not in row.text for row in rows
    )
