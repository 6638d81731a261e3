"""Tests for main-text extraction on synthetic and sample HTML pages."""

import html
import random
import re

import pytest

from barwright.llm.extraction import extract_main_text, detect_site_templates
from barwright.llm.queries import main_texts
from barwright.llm.tables import read_corpus_table
from tests.comparison import values
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    generate_prose,
    with_conflicting_columns,
)

SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    "just  text": "just text",
    "<p>a &amp;lt; b&nbsp;&#233;&#x4e2d; 1 < 2\n\t c </p>": "a &lt; b é中 1 < 2 c",
    "<p>un<b>bro</b>ken <i>and</i> <i>apart</i><p>next<br>line</p>tail": "unbroken and apart\nnext\nline\ntail",
    "<div>before<p>inner</p>after</div>": "before\ninner\nafter",
    "<ul><li>one<li>two</ul><table><tr><td>a<td>b<tr><td>c</table>": "one\ntwo\na\nb\nc",
    '<title>t</title><script>x="</p><p>no"</script><STYLE>p{}</STYLE><!-- <p>no --><P title="a>b">yes': "yes",
    "<header>top</header><nav>menu</nav><p>body</p><aside>side</aside><form>ask</form><footer>end</footer>": "body",
    "<p>out</p><article><header><h1>Title</h1></header><p><b>open<p>shut</article><p>out": "Title\nopen\nshut",
    '<article><p>in</p><div class="inline-ad">buy</div><div class="lead reading">on</div></article>': "in\non",
    '<main><p>story</p><section id="comments"><article>first!</article></section></main>': "story",
    '<form><div class="page sidebar-left"><main><p>story</p></main></div></form>': "story",
    '<div class="has-sidebar"><p>story</p><p hidden>no<p style="display: none">no<div role=banner>no': "story",
    '<div><a href="/">Home</a> | <a href=x>Us</a></div><p>See <a href=/y/>this</a> for more</p>': "See this for more",
    "<article><h1>Lead</h1><p>story<article>reply</article></article><article>teaser</article>": "Lead\nstory",
    "<div>offer</div><div><div><h1>Head</h1><p>by us</div><div><p>the long story</div></div><div>reply</div>": (
        "Head\nby us\nthe long story"
    ),
    '<nav>a long menu of many words</nav><article class="comments-open"><h1>A</h1><p>b</article>': "A\nb",
    '<pre>x = 1 <span class="comment"># why</span></pre>': "x = 1 # why",
    f"a&#{'9' * 5000};b": "a\N{REPLACEMENT CHARACTER}b",
    "<p>cut off<script>never closed": "cut off",
    '<p>cut off<a href="never closed': "cut off",
    "</div></p></b>stray": "stray",
    "<div>" * 20_000 + "deep" + "<!--" * 20_000: "deep",
    "<p>" + "long " * 200_000: ("long " * 200_000).strip(),
}


def make_pages_df(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def test_extracts_main_text_from_single_pages(spark):
    pages = make_pages_df(
        spark,
        [
            (page_id, None, page_html)
            for page_id, page_html in enumerate(SINGLE_PAGE_CASES)
        ],
    )
    assert values(extract_main_text(pages), "page_id", "text") == list(
        enumerate(SINGLE_PAGE_CASES.values())
    )


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 0])
def test_boilerplate_removal_is_scoped_to_host(spark, max_broadcast_bytes):
    rng, cases = random.Random(1), []
    slogan = "Fine goods since 1901"
    common_phrase = "As we often say"
    mirrored_text = generate_prose(rng, 3)
    for n in range(30):
        story, extra_lines = generate_prose(rng, 3), [common_phrase] * (n % 2)
        shop_html = f'<div class="c{n}"><b>{slogan}</b></div><div><p>{story}</p><p>Call us</p></div>'
        article_html = "".join(
            f"<p>{line}</p>" for line in (story, *extra_lines, "Thanks for reading")
        )
        cases += [(f"https://u@Shop.example:8{n}/{n}", shop_html, story)]
        cases += [
            (
                f"http://news.example/{n}",
                f"<article>{article_html}</article>",
                "\n".join([story, *extra_lines]),
            )
        ]
        cases += [
            (
                f"http://mirror.example/{n}",
                f"<nav>{n}</nav><p>{mirrored_text}</p>",
                mirrored_text,
            )
        ]
    cases += [
        (url, f"<div><b>{slogan}</b></div>", slogan)
        for url in ("http://other.example", "no url", None)
    ]
    pages = make_pages_df(
        spark,
        [
            (page_id, url, page_html)
            for page_id, (url, page_html, _) in enumerate(cases)
        ],
    )
    actual = values(
        extract_main_text(pages, max_broadcast_bytes=max_broadcast_bytes),
        "page_id",
        "text",
    )
    assert actual == [(page_id, text) for page_id, (_, _, text) in enumerate(cases)]


def test_template_contains_repeated_subtrees_regardless_of_markup(spark):
    rows = [
        (n, "http://a.example", f"<nav><p>Home</nav><p>Story {n}<footer>Ours</footer>")
        for n in range(3)
    ]
    (site,) = detect_site_templates(make_pages_df(spark, rows)).collect()
    assert (site.host, len(site.template)) == ("a.example", 3)
    assert detect_site_templates(make_pages_df(spark, rows[:2])).collect() == []


def test_removes_unmarked_ad_when_marked_on_other_pages(spark):
    ads = ['<div class="ad">Buy now</div>'] * 3 + ["<div>Buy now</div>"] + [""] * 26
    pages = make_pages_df(
        spark,
        [(n, "http://a.example", f"{ad}<p>Story {n}") for n, ad in enumerate(ads)],
    )
    assert values(extract_main_text(pages), "page_id", "text") == [
        (n, f"Story {n}") for n in range(30)
    ]


def test_handles_edge_case_rows(spark):
    pages = with_conflicting_columns(
        make_pages_df(spark, [(None, "http://a.example", "<p>x")] * 9),
        "text",
        "template",
    )
    extracted_df = extract_main_text(pages)
    assert values(extracted_df, "text", "template") == [("x", "template")] * 9
    assert_conflicting_columns_preserved(extracted_df)
    assert extract_main_text(make_pages_df(spark, [])).collect() == []


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, page_html in values(
        read_corpus_table(spark, sample_dir, "pages"), "page_id", "html"
    ):
        blocks = re.split(
            r"</?(?:h1|p|br)>",
            re.search("<article>(.*)</article>", page_html, re.DOTALL)[1],
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(block.replace("<b>", "")).split())
                    for block in blocks
                ),
            )
        )
        expected.append((page_id, text, len(text)))
    assert (
        values(main_texts(spark, sample_dir), "page_id", "text", "n_chars") == expected
    )
