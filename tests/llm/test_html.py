"""Tests for HTML text extraction against hand-written layouts and the standard library's HTML parser."""

import random
import re
from html.parser import HTMLParser

import pytest

from tailwatch.llm import html_text, jobs
from tailwatch.llm.html_tree import parse_html
from tests.builders import load, table, sorted_tuples
from tests.llm.corpus import with_clashing_columns

LAYOUT_CASES = {
    "<h1>Title</h1><p>one\n  two<p>three<div>four</div><div>five</div>": "Title\n\none two\n\nthree\n\nfour\nfive",
    "un<b>broken</b> <i> spaced </i> out": "unbroken spaced out",
    "a<br>b<br><br>c<br><p>d": "a\nb\n\nc\n\nd",
    "<p>a<pre>\n  x\n\n\ty</pre>b": "a\n\n  x\n\n\ty\n\nb",
    "1 < 2 &amp; 3&nbsp;&gt; &#50; &bogus; &#x1F642;": "1 < 2 & 3\xa0> 2 &bogus; 🙂",
    '<a title="a > b" href=x>link</a><!-- <p>no --><?pi?>!<b': "link!",
    "<head><title>t</title><style>p{}</style>shown<script>'</p>'</SCRIPT >.": "shown.",
    "<p hidden>no<p>yes<span style='color:red; DISPLAY: none'>no</span><template><td>no</template>": "yes",
    "<div style='visibility:hidden'>no <b style='visibility:visible'>yes</b></div>": "yes",
    "<details><summary>more</summary>no</details><details open>yes</details><dialog>no</dialog>": "more\nyes",
    "<div style='display:inline'>a</div><span style='display:block'>b</span>": "a\nb",
    "<ul><li>a<li>b<ol start=9><li>c<br>d<li>e<li value=1>f</ol><li>g</ul>h": (
        "- a\n- b\n  9. c\n     d\n  10. e\n  1. f\n- g\n\nh"
    ),
    "<ol reversed><li>a<li>b</ol>": "2. a\n1. b",
    "<dl><dt>term<dd>meaning<dt>next</dl><blockquote>said</blockquote>": "term\n  meaning\nnext\n\n  said",
    "<table><caption>Stock<tr><th>Item<th>No<tr><td>漢字漢<td>7<tr hidden><td>no<tr><td><td>12</table>": (
        "Stock\nItem   | No\n漢字漢 | 7\n       | 12"
    ),
    "<table><td rowspan=2>a<td colspan=2>wide cell<td>z<tr><td>b<td>c<br>d<td>y</table>": (
        "a | wide cell | z\n  | b | c     | y\n  |   | d"
    ),
    "<table>stray<tr><td>a<td><table><td>b<td>c</table></table>after": "stray\na | b | c\n\nafter",
    f"<table><td>menu<br>links<td>{'long ' * 20}</table>": "menu\nlinks\n"
    + " ".join(["long"] * 20),
    "<svg><title/><desc/><text>drawn</text></svg></div></p>end": "drawn\n\nend",
}

# Each case is (stylesheet, markup, expected visible text).
CSS_CASES = [
    (
        ".x, #y { color: red; display: none }",
        "<p class='a x'>no<p id=y>no<p class=X>yes",
        "yes",
    ),
    (
        "P.a.b{display:none}",
        "<p class='b a'>no<p class=a>1<div class='a b'>2</div>",
        "1\n\n2",
    ),
    ("nav b{display:none}", "<nav><i><b>no</b>1</i></nav><b>2</b>", "1\n2"),
    (
        ".a > i b{display:none}",
        "<p class=a><i><u><i><b>no</b></i></u></i><u><i><b>yes</b></i></u>",
        "yes",
    ),
    (
        "#a{display:block} .b{display:none} p{display:block}",
        "<p id=a class=b>yes<p class=b>no",
        "yes",
    ),
    (".a{display:none} .b{display:none; display:block}", "<p class='a b'>yes", "yes"),
    (
        "i{display:none} b{display:none!important}",
        "<i style=display:inline>yes</i><b style=display:inline>no",
        "yes",
    ),
    (
        "@media print{i{display:none}} @media print, screen{b{display:none}}",
        "<i>yes</i><b>no</b>",
        "yes",
    ),
    (
        "@media screen and (max-width:9px){@media all{i{display:none}}}",
        "<i>yes</i>",
        "yes",
    ),
    (
        "@import 'a}'; /* i{display:none} */ b{content:'}'; display:none",
        "<i>yes</i><b>no</b>",
        "yes",
    ),
    (
        "p::after, p:hover, p[lang], h1 + p, p:is(.a, p, .b){display:none}",
        "<p>yes",
        "yes",
    ),
    (
        "p{display:none} .tab:first-child{display:block} p:hover{display:block}",
        "<p class=tab>yes<p>no",
        "yes",
    ),
    ("html, body{display:none; visibility:hidden}", "<body>yes", "yes"),
    (
        "li{display:inline} .code{white-space:pre}",
        "<ul><li>a<li>b</ul><p class=code>c  d",
        "a b\n\nc  d",
    ),
    (
        "table .old, tr > .id{display:none}",
        "<table><tr class=old><td>no<tr><td class=id>no<td>a<td>b",
        "a | b",
    ),
]


def extract_visible_text(page: str) -> str:
    return html_text.visible_text(parse_html(page))


@pytest.mark.parametrize("page", LAYOUT_CASES)
def test_layout(page):
    assert extract_visible_text(page) == LAYOUT_CASES[page]


@pytest.mark.parametrize(("sheet", "markup", "seen"), CSS_CASES)
def test_stylesheets_control_visibility(sheet, markup, seen):
    assert extract_visible_text(f"<style>{sheet}</style>{markup}") == seen


def test_ignores_print_and_template_stylesheets():
    sheet = "p{display:none}</style>"
    assert (
        extract_visible_text(
            f"<style media=print>{sheet}<template><style>{sheet}</template><p>yes"
        )
        == "yes"
    )


@pytest.mark.parametrize(
    "piece",
    ["{", "}", "a{", "/*", "'", "a ", "a,", ":not(", "[", " ", ";", "@media all{"],
)
def test_pathological_stylesheet_does_not_overflow_or_hang(piece):
    assert (
        extract_visible_text(f"<style>{piece * 50_000}i{{display:none}}</style>yes")
        == "yes"
    )


def test_selector_matching_scales_to_many_rules_and_elements():
    sheet = "".join(f".c{n} p{{display:none}}" for n in range(20_000))
    assert (
        extract_visible_text(
            f"<style>{sheet}</style>{'<p>yes' * 20_000}<div class=c7><p>no"
        ).split()
        == ["yes"] * 20_000
    )


def test_malformed_html_does_not_drop_or_duplicate_visible_words():
    tags = "p div b a li ul ol table tr td th tbody caption colgroup form h1 pre br dd blockquote select option".split()
    rng = random.Random(0)
    for _ in range(1500):
        parts = [
            rng.choice(["<{}>", "<{}>", "</{}>", f" w{n} "]).format(rng.choice(tags))
            for n in range(40)
        ]
        assert sorted(
            re.findall(r"w\d+", extract_visible_text("".join(parts)))
        ) == sorted(re.findall(r"w\d+", "".join(parts)))


@pytest.mark.parametrize(
    "piece",
    [
        "<div>",
        "<ul><li>",
        "<table><td>",
        "<",
        "<a b='",
        "<!--",
        "<a =",
        "&#9",
        "9",
        "</x>",
    ],
)
def test_pathological_markup_does_not_overflow_or_hang(piece):
    assert extract_visible_text("first &#" + piece * 20_000 + "last").startswith(
        "first"
    )


def test_handles_null_empty_and_duplicate_pages(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "<title> A &amp; B </title>x"),
        (3, "<title> A &amp; B </title>x"),
        (None, "y"),
    ]
    pages_df = with_clashing_columns(table(spark, "page_id long, html string", rows))
    expected = [
        (1, None, ""),
        (2, None, ""),
        (3, "A & B", "x"),
        (3, "A & B", "x"),
        (None, None, "y"),
    ]
    assert sorted_tuples(html_text.extract_text(pages_df)) == expected
    assert sorted_tuples(html_text.extract_text(pages_df.limit(0))) == []


class _VisibleTextParser(HTMLParser):
    text, is_shown = "", True

    def handle_starttag(self, tag, attrs):
        self.is_shown = tag not in ("script", "style", "title")

    def handle_endtag(self, tag):
        self.is_shown = True

    def handle_data(self, data):
        self.text += data * self.is_shown


def test_job_extracts_all_visible_word_characters_in_order(spark, sample_dir):
    text_by_page_id = dict(
        sorted_tuples(jobs.page_texts(spark, sample_dir), "page_id", "text")
    )
    for page in load(sample_dir, "pages").itertuples():
        parser = _VisibleTextParser()
        parser.feed(page.html)
        parser.close()
        assert re.sub(r"\W", "", text_by_page_id.pop(page.page_id)) == re.sub(
            r"\W", "", parser.text
        )
    assert not text_by_page_id
