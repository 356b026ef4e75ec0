import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import sort_rows, generate_prose, with_conflicting_columns
from wardlake.llm.main_text import (
    composite_density,
    extract_main_text,
    extract_page_text,
)

BLOCKS = [generate_prose(i, 4) for i in range(4)]
ARTICLE = "\n".join(["The title", *BLOCKS])
TITLE, (P0, P1, P2, P3) = "<h1>The title</h1>", (f"<p>{block}</p>" for block in BLOCKS)
BODY = P0 + P1 + P2 + P3
LINKS = (
    "<ul>" + "".join(f'<li><a href="/{i}">Section {i}</a>' for i in range(8)) + "</ul>"
)
COMMENT_PARAGRAPHS = "".join(
    f"<p>{generate_prose(('chatter', i), 5)}</p>" for i in range(9)
)
POSTS = "".join(
    f"<div><b>Reader {i}</b> wrote:{COMMENT_PARAGRAPHS}</div>" for i in range(3)
)

LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1><nav>{LINKS}</nav></header>
        <main><article><header>{TITLE}</header>{P0}{P1}<aside>{COMMENT_PARAGRAPHS}</aside>{P2}{P3}<footer>Filed</footer></article>
        <section id="comments"><article>{COMMENT_PARAGRAPHS}</article></section></main><footer>{COMMENT_PARAGRAPHS}</footer>""",
    "named divisions": f"""<div class="cookieNotice">{COMMENT_PARAGRAPHS}</div><div class="page has-sidebar">
        <div class="post">{TITLE}{P0}<div class="ad-slot">Buy</div>{P1}{P2}{P3}<form><p>Sign up</p></form></div>
        <div class=sidebar>{COMMENT_PARAGRAPHS}</div></div><div role="dialog">{COMMENT_PARAGRAPHS}</div><div hidden>{COMMENT_PARAGRAPHS}</div>""",
    "nameless divisions": f"""<div class="a">{LINKS}</div><div class="b">We use cookies.</div>
        <div class="c">{TITLE}{BODY}<div>{LINKS}</div></div><div class="d">All rights reserved.</div>""",
    "article in parts": f"""<div>{LINKS}</div><div>{TITLE}<div class="x">{P0}<img>{P1}</div>
        <div class="y">Try our <a href="/">offer</a> today</div><div class="x">{P2}<img>{P3}</div></div>""",
    "lead before a section": f"""<div>{LINKS}</div><div>{TITLE}{P0}<section>{P1}{P2}{P3}</section></div>
        <ol class="commentlist">{COMMENT_PARAGRAPHS}</ol>""",
    "layout table": f"<table><tr><td>{LINKS}<td>{TITLE}{'<br><br>'.join(BLOCKS)}<tr><td><a href=/>Home</a></table>",
    "form around the page": f"<form><div>{LINKS}</div><div>{TITLE}{BODY}</div></form>",
    "missing end tags": f"<nav>{LINKS}</nav><article>{TITLE}<P><b>{'<br><p>'.join(BLOCKS)}</i></article><footer>End",
    "teasers beside it": f"<div>{TITLE}{BODY}</div><article><a href=/1>Next</a> story</article>",
    "nameless thread": f"<div>{TITLE}{BODY}</div><div><h3>Your say</h3>{POSTS}</div>",
    "nameless posts beside it": f"<div><div>{TITLE}{BODY}</div>{POSTS}</div>",
    "counted comments in the article": f"<article>{TITLE}{BODY}<h2>9 Responses to “The title”</h2>{COMMENT_PARAGRAPHS}</article>",
    "headed thread in the article": f"<article>{TITLE}{BODY}<section><h2>Kommentare</h2>{POSTS}</section></article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_every_layout(layout):
    head = '<!DOCTYPE html><html><head><title>Tab</title><style>p{}</style><script>x="</p><p>no"</script></head>'
    assert (
        extract_page_text(
            f"{head}<body><!-- <p>note</p> -->{LAYOUTS[layout]}</body></html>"
        )
        == ARTICLE
    )


def test_decodes_entities_and_normalizes_whitespace_without_dropping_text():
    source = """<article><h2 id="comments">A&nbsp;&amp;\n\tB &lt;p&gt; &#x1F642;</h2><p title="a > b">un<i>broken</i>
        1 < 2 <a href="/">linked</a></p><p> </p><p><a href="/">Ok.</a></p><ul><li>one<li>two</ul>Loose</article>"""
    assert (
        extract_page_text(source)
        == "A & B <p> 🙂\nunbroken 1 < 2 linked\nOk.\none\ntwo\nLoose"
    )


def test_keeps_div_paragraphs_that_contain_links():
    paragraphs = [f"{block} <a href=/>more</a> <i>{block}</i>" for block in BLOCKS] + [
        "See <a href=/>it</a>."
    ]
    source = f"<div>{LINKS}</div><div>{''.join(f'<div>{text}</div>' for text in paragraphs)}</div>"
    assert extract_page_text(source).split("\n") == [
        *(f"{block} more {block}" for block in BLOCKS),
        "See it.",
    ]


@pytest.mark.parametrize(
    "source",
    [
        f"<div>{TITLE}{P0}<h2>Comments</h2>{P1}{P2}{P3}</div>",
        f"<div>{TITLE}<h4>3 comments</h4>{BODY}</div>",
        f"<div>{TITLE}{P0}<div><b>Step 1</b>{P1}</div><div><b>Step 2</b>{P2}</div>{P3}</div>",
        f"<div>{TITLE}{P0}</div><div><section><h2>One</h2>{P1}{P2}</section><section><h2>Two</h2>{P3}</section></div>",
        f"<div>{TITLE}{P0}</div><div>{P1}<ul><li><b>One</b>{P2}<li><b>Two</b>{P3}</ul>{P1}</div>",
    ],
    ids=[
        "section on comments",
        "count above the text",
        "steps",
        "headed sections",
        "list amid text",
    ],
)
def test_article_sections_are_not_misclassified_as_comments(source):
    assert set(BLOCKS) <= set(extract_page_text(source).split("\n"))


def test_links_reduce_composite_density():
    no_links, some_links, all_links = (
        composite_density(400, 8, n_link_chars, n_links, 0.1)
        for n_link_chars, n_links in ((0, 0), (80, 2), (400, 8))
    )
    assert no_links > some_links > all_links == 0


def test_handles_long_and_deeply_nested_html():
    assert extract_page_text("<div>" * 20_000 + P0 * 3_000) == "\n".join(
        [BLOCKS[0]] * 3_000
    )


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"' &#1;!-x",
                *"div p a href h1 article nav td script <li> </p>".split(),
            ]
        )
    )
)
@settings(deadline=None, database=None, max_examples=300)
def test_malformed_html_yields_trimmed_blocks(fragments):
    text = extract_page_text("".join(fragments))
    assert not text or all(
        block == " ".join(block.split()) != "" for block in text.split("\n")
    )


def test_returns_non_null_text_for_every_row(spark):
    page = (1, "https://example.org/", LAYOUTS["semantic tags"])
    expected_texts = [ARTICLE, ARTICLE, "", "", "", "é🙂"]
    rows = [
        page,
        page,
        (2, None, None),
        (None, "", ""),
        (3, "", f"<nav>{LINKS}</nav>{LINKS}"),
        (4, "", "é🙂"),
    ]
    pages_df = spark.createDataFrame(
        pa.table(dict(zip(("page_id", "url", "html"), zip(*rows))))
    )
    expected = [
        (page_id, url, text, len(text))
        for (page_id, url, _), text in zip(rows, expected_texts)
    ]
    assert sort_rows(
        extract_main_text(with_conflicting_columns(pages_df)).collect()
    ) == sort_rows(expected)
