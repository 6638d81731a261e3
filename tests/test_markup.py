"""Tests for parsing tickers from HTML list pages. The pages are synthetic, and many are intentionally malformed."""

import time
from html.parser import HTMLParser

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barwright.functions.markup import extract_list_items
from tests.builders import make_list_html

ITEM_TEMPLATE = '<span class="font-semibold">{}</span>'


def build_page(body: str) -> str:
    return f'<table id="rankigns"><tbody>{body}</tbody></table>'


def row(cell: str) -> str:
    return f"<tr><td>{cell}</td></tr>"


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (make_list_html("A3", "", "A3"), ["A3", "", "A3"]),
        (make_list_html("&nbsp;A <b> B\u2003</b><span>&#51;</span>&amp; "), ["AB3&"]),
        (make_list_html("A<!-- </span> -->3", "A B"), ["A3", "A B"]),
        (
            build_page(
                row(ITEM_TEMPLATE.format("A3") + ITEM_TEMPLATE.format("B3"))
                + row("none")
            ),
            ["A3"],
        ),
        (
            build_page(
                row(
                    '<span class="font-semibold-x">N</span><span class="x\tfont-semibold">A3</span>'
                )
            ),
            ["A3"],
        ),
        (
            build_page(
                row(
                    '<span title="a > b class=font-semibold">N</span>'
                    + ITEM_TEMPLATE.format("A3")
                )
            ),
            ["A3"],
        ),
        (
            build_page(
                row(
                    '<span data-class="font-semibold">N</span><span class="Font-Semibold">N</span>'
                )
            ),
            [],
        ),
        (
            "<TABLE ID=rankigns><TBODY><TR><TD><SPAN CLASS='font-semibold'>a3</SPAN>",
            ["a3"],
        ),
        (
            build_page(
                f"<tr><td>{ITEM_TEMPLATE.format('A3')}<tr><td>{ITEM_TEMPLATE.format('B3')}"
            ),
            ["A3", "B3"],
        ),
        (
            build_page(
                row("<table><tr><td>x</td></tr></table>" + ITEM_TEMPLATE.format("A3"))
                + row(ITEM_TEMPLATE.format("B3"))
            ),
            ["A3", "B3"],
        ),
        (
            f'<table id="rankigns"><thead>{row(ITEM_TEMPLATE.format("N"))}</thead><tbody></tbody></table>',
            [],
        ),
        (
            f'<table id="rankigns">{row(ITEM_TEMPLATE.format("N"))}</table><table><tbody>{row(ITEM_TEMPLATE.format("N"))}',
            [],
        ),
        (
            f"<script>'{make_list_html('N')}'</script><!--{make_list_html('N')}-->{make_list_html('A3')}{make_list_html('N')}",
            ["A3"],
        ),
        (make_list_html("N").replace("rankigns", "rankings"), None),
        (make_list_html("A3", "CUT3").partition("T3")[0], ["A3", "CU"]),
        ("", None),
    ],
)
def test_extract_list_items(html, expected):
    assert extract_list_items(html) == expected


@pytest.mark.parametrize(
    "fragment", ["<a ", "<a b='", "<!--", "<script>", "<", "<span class=font-semibold>"]
)
def test_unclosed_markup_parses_in_linear_time(fragment):
    start = time.perf_counter()
    extract_list_items(build_page("<tr>") + fragment * 50_000)
    extract_list_items('<table id="rankigns"><tbody><tr>' + fragment * 50_000)
    extract_list_items(fragment * 50_000)
    assert time.perf_counter() - start < 5


class ReferenceCellParser(HTMLParser):
    """Reference parser for a single table cell, built on the standard library's HTMLParser."""

    def __init__(self, cell: str):
        super().__init__()
        self.text, self.depth = None, 0
        self.feed(cell)

    def handle_starttag(self, tag, attrs):
        is_first_match = (
            self.text is None
            and "font-semibold" in (dict(attrs).get("class") or "").split()
        )
        if tag == "span" and (self.depth or is_first_match):
            self.text, self.depth = self.text or "", self.depth + 1

    def handle_endtag(self, tag):
        self.depth -= tag == "span" and self.depth > 0

    def handle_data(self, data):
        if self.depth:
            self.text += data.strip()


TEXTS = st.sampled_from(
    [
        "A3",
        " ",
        "\n",
        "ç",
        "&nbsp;",
        "&lt;b&gt;",
        "&#x41;",
        "<br/>",
        f"<!--{ITEM_TEMPLATE}-->",
    ]
)
ATTRIBUTES = st.sampled_from(
    [
        "",
        " class=font-semibold",
        " CLASS = 'a font-semibold'",
        ' id="<tr>" class',
        " class=b",
    ]
)
CELLS = st.recursive(
    TEXTS,
    lambda children: st.builds(
        "<{0}{1}>{2}</{0}>".format,
        st.sampled_from(["span", "SPAN", "a"]),
        ATTRIBUTES,
        st.lists(children).map("".join),
    ),
    max_leaves=12,
)


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.lists(CELLS, max_size=4))
def test_matches_stdlib_html_parser(cells):
    texts = (ReferenceCellParser(cell).text for cell in cells)
    assert extract_list_items(build_page("".join(map(row, cells)))) == [
        text for text in texts if text is not None
    ]
