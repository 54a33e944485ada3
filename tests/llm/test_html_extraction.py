"""Tests for HTML main-text extraction. All pages, including their adverts and reader comments, are synthetic."""

import html
import re
import time
import zlib

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airtally import cli
from airtally.llm import html_extraction, inputs, queries
from airtally.llm.html_extraction import extract_main_text, extract_page_text
from airtally.sources.inputs import small_table
from airtally.sources.tables import Table
from tests.llm.corpus import sorted_rows, make_prose, with_conflicting_columns
from tests.support import sample_dir

PAGE_SCHEMA = "page_id long, url string, html string"
ONE, TWO, THREE, REMARK = (make_prose(36, seed) for seed in range(4))
ARTICLE_HTML = f"<p>{ONE}</p><h2>Part two</h2><p>{TWO}<ul><li>milk<li>tea</ul><p>So.<blockquote>{THREE}</blockquote>"
EXPECTED_TEXT = "\n".join(["Title", ONE, "Part two", TWO, "milk", "tea", "So.", THREE])
LINKS = "".join(
    f'<li><a href="/{i}">Section {i}, with news.</a></li>' for i in range(30)
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><header><h1>Title</h1>
        </header><div>{ARTICLE_HTML}</div><aside>{REMARK}</aside></article></main><footer>{REMARK}</footer>""",
    "named": f"""<div id=cookieNotice>{REMARK}</div><div class="page with-sidebar"><div class=post>
        <h1>Title</h1>{ARTICLE_HTML}<div class=ad-slot>Buy now.</div></div>
        <div class=sidebar>{REMARK}</div></div>""",
    "nameless": f"""<div class=a><ul>{LINKS}</ul></div><div class=b><p>Welcome!</p></div>
        <div class=c><h1>Title</h1><div class=d>{ARTICLE_HTML}</div></div><div class=e>Made in 2020.</div>""",
    "table": f"""<table><tr><td class=l><ul>{LINKS}</ul><td><h1>Title</h1>{ARTICLE_HTML}
        <tr><td class=f>Contact us</table>""",
    "comments": f"""<article><h1>Title</h1>{ARTICLE_HTML}<section id=comments>
        {f"<article><p>{REMARK}</p></article>" * 20}</section></article><form><p>{REMARK}</p></form>""",
    "nameless comments": f"""<div class=a><p>This site stores cookies, as most do.</div>
        <div class=b><h1>Title</h1>{ARTICLE_HTML}</div><div class=c>{f"<div><p>{REMARK[:99]}</div>" * 6}</div>""",
    "divs as paragraphs": f"""<div class=a><h1>Title</h1><div>{ONE}</div><h2>Part two</h2><div>{TWO}</div>
        <ul><li>milk<li>tea</ul><div>So.</div><div>{THREE}</div></div><div class=b>Made in 2020.</div>""",
    "one form": f"<form><div><ul>{LINKS}</ul></div><div class=x><h1>Title</h1>{ARTICLE_HTML}</div></form>",
    "unseen": f"""<head><title>Site</title><style>p {{}}</style><body><script>"</p>{REMARK}"</script>
        <h1>Title</h1><!-- {REMARK} -->{ARTICLE_HTML}<p hidden>{REMARK}
        <div style="display: none">{REMARK}</div><button>Go</button>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_page_text(LAYOUTS[layout]) == EXPECTED_TEXT


PARAGRAPHS = [make_prose(36, seed) for seed in range(10, 20)]
BODY = f"<div class=body><p>{'<p>'.join(PARAGRAPHS)}</div>"
SECTIONS = f"<div class=lead><p>{ONE}</div>{BODY}<section><div class=end><p>So.</div></section>"
TEASER = f"<article><p>{REMARK}</article>"


@pytest.mark.parametrize(
    "page",
    [
        f"<main><h1>Title</h1>{SECTIONS}</main>",
        f"<main><div class=top>Title</div>{SECTIONS}</main>",
        f"<div class=post><h1>Title</h1>{SECTIONS}</div>",
        f"<div class=post><h2>Title</h2>{SECTIONS}</div>",
        f"<div class=post><div class=top><h1>Title</h1></div><div>{SECTIONS}</div></div>",
        f"<h1>Title</h1>{SECTIONS}",
    ],
    ids=[
        "main",
        "main without heading",
        "div",
        "lower heading",
        "wrapped title",
        "no container",
    ],
)
def test_keeps_short_sections_adjacent_to_long_section(page):
    full_page = f"<body><div class=a><p>Welcome!</div>{page}<div class=e>Made in 2020.</div></body>"
    assert extract_page_text(full_page).split("\n") == [
        "Title",
        ONE,
        *PARAGRAPHS,
        "So.",
    ]


@pytest.mark.parametrize(
    "page",
    [
        f"{TEASER}<div><h1>Title</h1>{BODY}</div>",
        f"<h1>Title</h1>{BODY}{TEASER}",
        f"<main>{TEASER}<h1>Title</h1>{BODY}</main>",
        f"<div><h1>Title</h1>{BODY}</div>{TEASER * 12}",
        f"<div><h1>Title</h1>{BODY}</div><article><h1>More</h1><p>{REMARK}</article>",
    ],
    ids=["before", "after", "in main", "many", "titled"],
)
def test_prefers_main_content_over_teasers(page):
    assert extract_page_text(page).split("\n") == ["Title", *PARAGRAPHS]


def test_prefers_short_titled_article_over_longer_sibling():
    assert (
        extract_page_text(
            f"<main><article><h1>Title</h1><p>{ONE}</article>{BODY}</main>"
        )
        == f"Title\n{ONE}"
    )


@pytest.mark.parametrize(
    "markup, text",
    [
        (
            "<p> a &amp;amp; b&#33;\n\t<b>c</b>d &lt;p&gt; &eacute;&bogus; </p>",
            "a &amp; b! cd <p> é&bogus;",
        ),
        ("<article><p><b>open<br><p>next</article>tail", "open\nnext"),
        ("<b><p>one</b> line</p></div></p>", "one line"),
        ("<p>see <a href=x>this</a> for more</p>", "see this for more"),
        ("<p>a <noscript><div>hidden</div></noscript>b</p>", "a b"),
        ("<![if x]><![odd[ y ]]>plain 1 < 2", "plain 1 < 2"),
        (f"<nav>{LINKS}</nav><div class=ad>{REMARK}</div><article></article>", ""),
        (
            "<div class=a><p>Same, size.</div><div class=b><p>Also, that.</div>",
            "Same, size.\nAlso, that.",
        ),
    ],
)
def test_handles_markup_edge_cases(markup, text):
    assert extract_page_text(markup) == text


TAGS = "p div a b li ul td tr nav form article h1 script svg br table".split()


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")),
                *"<>&#![-x \n",
            ]
        )
    )
)
def test_malformed_html_yields_whitespace_normalized_lines(parts):
    text = extract_page_text("".join(parts))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "u", None),
        (2, None, ""),
        (None, "u", "<p>🙂</p>"),
        (None, "u", "<p>🙂</p>"),
    ]
    rows += [(3, "u", "<div>" * 20_000 + "Deep."), (4, "u", f"<p>{ONE}" * 20_000)]
    expected_texts = ["", "", "🙂", "🙂", "Deep.", "\n".join([ONE] * 20_000)]
    result = extract_main_text(
        with_conflicting_columns(small_table(spark, rows, PAGE_SCHEMA))
    )
    assert sorted_rows(result) == sorted_rows(
        (*row[:2], text, len(text)) for row, text in zip(rows, expected_texts)
    )
    assert extract_main_text(small_table(spark, [], PAGE_SCHEMA)).isEmpty()


def reference_article_text(page):
    parts = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
    return "\n".join(
        filter(None, (" ".join(html.unescape(part).split()) for part in parts))
    )


def without_meaning(page):
    """Replace the page's semantic elements with divs and obfuscate its class and id attributes."""

    def obfuscate_attribute(match):
        letters = (
            "qxzjkvwyfb"[int(digit)] for digit in str(zlib.crc32(match[2].encode()))
        )
        return f"{match[1]}={''.join(letters)}"

    page = re.sub(
        r"(?<=[</])(article|aside|footer|header|main|nav|section)\b", "div", page
    )
    return re.sub(r'\b(class|id)=("[^"]*"|[\w-]+)', obfuscate_attribute, page)


def test_extracts_sample_pages_without_semantic_markup():
    for page in pq.read_table(f"{sample_dir('sf0.01')}/pages.parquet")[
        "html"
    ].to_pylist():
        assert (
            extract_page_text(without_meaning(page))
            == reference_article_text(page)
            != extract_page_text(page, threshold=0)
        )


SECTION_IDS = ["side-effects", "discussion", "related-work"]
NAMED_SECTIONS = "".join(
    f"<section id={name}><h2>{name}</h2><p>So.</section>" for name in SECTION_IDS
)
SOURCE_LINKS = (
    "<ul><li><a href=/a>First source</a><li><a href=/b>Second source</a></ul>"
)
UNLABELLED_BOILERPLATE = f"<div class=x>Buy two, get one free!</div><div class=y>{f'<div><p>{REMARK[:99]}</div>' * 4}</div>"
MISLEADING_LAYOUTS = {
    "class of an article": (
        f'<article class="post has-comments"><h2>Title</h2>{BODY}</article>',
        [],
    ),
    "class of a wrapper": (
        f'<div class="layout sidebar"><article><h2>Title</h2>{BODY}</article></div>',
        [],
    ),
    "title above": (
        f'<h1>Title</h1><article class="post tag-social">{BODY}</article>',
        [],
    ),
    "sections and sources": (
        f"<article><h1>Title</h1>{BODY}{NAMED_SECTIONS}{SOURCE_LINKS}</article>",
        [
            *(line for name in SECTION_IDS for line in (name, "So.")),
            "First source",
            "Second source",
        ],
    ),
    "unnamed, after": (
        f"<main><h1>Title</h1><p>{'<p>'.join(PARAGRAPHS)}{UNLABELLED_BOILERPLATE}</main>",
        [],
    ),
    "unnamed, beside": (
        f"<main><div class=w><h1>Title</h1>{BODY}</div>{UNLABELLED_BOILERPLATE}</main>",
        [],
    ),
}


@pytest.mark.parametrize("disguise", [str, without_meaning])
@pytest.mark.parametrize("layout", MISLEADING_LAYOUTS)
def test_extracts_article_despite_misleading_or_obfuscated_markup(layout, disguise):
    page, trailing_lines = MISLEADING_LAYOUTS[layout]
    full_page = (
        f"<body><nav><ul>{LINKS}</ul></nav>{page}<footer>Made in 2020.</footer></body>"
    )
    assert extract_page_text(disguise(full_page)).split("\n") == [
        "Title",
        *PARAGRAPHS,
        *trailing_lines,
    ]


def test_selects_content_by_text_and_punctuation_ratios(monkeypatch):
    keywords = f"<div class=k><p>{'<p>'.join(PARAGRAPHS).replace('.', '')}</div>"
    page = f"<div class=a><p>Hello!<p>Bye!</div>{keywords}{BODY}"
    labelled_page = f"<article><h1>Title</h1>{BODY}<div class=share>Share</div><div class=discussion>{ONE} {TWO}"
    assert extract_page_text(page).split("\n") == PARAGRAPHS
    assert extract_page_text(labelled_page).split("\n") == [
        "Title",
        *PARAGRAPHS,
        f"{ONE} {TWO}",
    ]
    monkeypatch.setattr(html_extraction, "fused_ratios", lambda blocks: 1)
    assert extract_page_text(page).split("\n") != PARAGRAPHS


def test_parses_misnested_tags_in_linear_time():
    start_time = time.process_time()
    assert (
        extract_page_text("<b>" * 20_000 + "<div>" * 20_000 + "</b>" * 20_000 + "Deep.")
        == "Deep."
    )
    assert time.process_time() - start_time < 10


def test_cli_extracts_article_text_from_sample_pages(spark, tmp_path):
    data_dir = sample_dir("sf0.01")
    expected = []
    for page in inputs.read_corpus(spark, data_dir, "pages").collect():
        expected.append((page.page_id, reference_article_text(page.html)))
    cli.main(
        ["html_main_text", "--data-dir", data_dir, "--save", str(tmp_path)], [queries]
    )
    assert sorted_rows(
        Table(spark, str(tmp_path)).read(), "page_id", "text"
    ) == sorted_rows(expected)
