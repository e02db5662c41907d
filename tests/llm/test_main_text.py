import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedloom.llm.main_text import extract_main_text, extract_main_blocks
from feedloom.llm.queries import page_articles
from tests.llm.corpus import pages, read_parquet_rows, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows

FIRST, SECOND, THIRD = (
    f"The {n} paragraph goes on, and on, and on, for long enough to count."
    for n in range(3)
)
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p><p>End.</p>"
UNTITLED_ARTICLE_HTML = ARTICLE_HTML.replace("h1", "h2")
ARTICLE_BLOCKS = ["Title", FIRST, SECOND, "End."]
NAV_LINKS_HTML = "".join(f"<li><a href=/{n}>Section {n}</a>" for n in range(6))
HTML_FUZZ_TOKENS = "<p> </p> <div> </div> <li> <a> </a> <b> </b> <td> <nav> <h1> <svg> </svg> <article> <![x <!-- &# 999 text , <"
BOILERPLATE_HTML = (
    "<p>Other words, many of them, with commas, more commas, and yet more, than the story has.</p>"
    * 8
)


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1>{BOILERPLATE_HTML}</header><nav>{NAV_LINKS_HTML}</nav><article>{ARTICLE_HTML}</article><footer>{BOILERPLATE_HTML}</footer>",
        f"<div id=header><h1>Site</h1></div><div class=post>{ARTICLE_HTML}</div><div id=comments><div class=content>{BOILERPLATE_HTML}",
        f"<div class=x1><ul>{NAV_LINKS_HTML}</ul></div><div class=x2><div>{ARTICLE_HTML}</div></div><div class=x3>Imprint, terms</div>",
        f"<table><tr><td><ul>{NAV_LINKS_HTML}</ul><td>{ARTICLE_HTML}<td><a href=/>Buy</a> this</table>",
        f"<form><div class=cookieNotice>We use cookies.</div><div class='page has-sidebar'>{ARTICLE_HTML}</div></form>",
        f"<main><article>{ARTICLE_HTML}<section class=comments><article>{BOILERPLATE_HTML}</article></section></article></main>",
        f"<article><header><h1>Title</h1></header><div><p>{FIRST}<p>{SECOND}</div><div><p>End.</div></article>",
        f"<div><h1>Title</h1><div class=a><div><p>{FIRST}<p>{SECOND}</div></div><div class=a><p>End.</div></div>",
        f"<div><h1>Site</h1></div><div><h1>Title</h1><div>{FIRST}</div><div>{SECOND}</div><div>End.</div></div>Bye",
        f"<DIV>Welcome, guest</DIV><DIV>Title<BR><BR>{FIRST}<BR><BR>{SECOND}<BR>End.</DIV><DIV>Bye, then</DIV>",
        f"<div class=layout-sidebar><article class='tag-social'>{UNTITLED_ARTICLE_HTML}</article><aside>{BOILERPLATE_HTML}",
        f"<div><div class=k1><a name=top>{ARTICLE_HTML}</div><div class=k2><h3>8 Comments</h3><div>{BOILERPLATE_HTML}</div></div></div>",
        f"<![[x]]><h1>Title</h1><p hidden>&#{'9' * 5000};<p>{FIRST}<noscript><p>No</p></noscript><p>{SECOND}<p>End.",
        f"<h1>Title</h1><p>{FIRST}<aside>{BOILERPLATE_HTML}</aside><p>{SECOND}<form>Join<input></form><ul>{NAV_LINKS_HTML}</ul><p>End.",
        f"<title>N</title><style>p</style><script>x='</p>'</script><!-- <p>no -->{ARTICLE_HTML}<p hidden>No<div class=ad>No",
        f"<div><h1>Title</h1><p><b>{FIRST}<br><p>{SECOND}</b><span class=ad>No</span></p></i></p>End.</div>",
        f"<article>{ARTICLE_HTML}<section><article>{BOILERPLATE_HTML}</article><article>{BOILERPLATE_HTML}</article></section></article>",
        f"<div class=post>{ARTICLE_HTML}</div><ol class=commentlist><li>{BOILERPLATE_HTML}</ol><div id=disqus_thread>{BOILERPLATE_HTML}</div>",
        f"<div>{ARTICLE_HTML}<div class=adslot>No</div><div class=cookiebar>No</div></div><div id=rightsidebar>{BOILERPLATE_HTML}",
        f"<div>{ARTICLE_HTML}<h3>3 Comments</h3><h4>Kim</h4>{BOILERPLATE_HTML}<div>{BOILERPLATE_HTML}</div></div>",
        f"<div>{ARTICLE_HTML}</div><div><h3>Kommentare (8)</h3>{BOILERPLATE_HTML}</div>",
        f"<div><div>{ARTICLE_HTML}</div><div>{f'<div class=k>{BOILERPLATE_HTML}<a href=#>Reply</a></div>' * 2}</div></div>",
        f"<div itemprop=articleBody>{ARTICLE_HTML}</div><div itemprop=comment>{BOILERPLATE_HTML}</div>",
        f"<div class=main-header><h1>Site</h1><p>Slogan</p></div><div class=content>{UNTITLED_ARTICLE_HTML}</div>",
        f"<article class='post comments-open'>{UNTITLED_ARTICLE_HTML}</article>",
        f"<div class=content-sidebar-wrap><div class=entry>{UNTITLED_ARTICLE_HTML}</div><div class=sidebar>{BOILERPLATE_HTML}</div></div>",
        f"<form><nav>{NAV_LINKS_HTML}</nav><article>{UNTITLED_ARTICLE_HTML}</article></form><div>Imprint</div>",
        f"<article>{UNTITLED_ARTICLE_HTML}</article><div class=sidebar-content><article>{BOILERPLATE_HTML}</article></div>",
        f"<article>{ARTICLE_HTML}<div><a href=/buy>Cheap things to buy</a></div></article>",
        f"<script src=a /><div title='a > b' data-x=\"<p>\">{ARTICLE_HTML}</div><textarea></div><p>No</textarea><p class='No",
    ],
)
def test_extracts_article_across_layouts(page):
    assert extract_main_blocks(page) == ARTICLE_BLOCKS


def test_preserves_all_article_content():
    page = f"""<div><p>{FIRST}</p><h2>A <a href=/>link</a></h2><ul><li>one<li>two</ul><pre>a\n  b</pre>
        <blockquote><p>{SECOND}<p>{THIRD}</blockquote><table><tr><td>1<td>2</table>
        <p>un<em>broken</em> &amp;amp; caf&eacute;&#x21;<br>1 < 2</p></div>"""
    expected = [
        FIRST,
        "A link",
        "one",
        "two",
        "a b",
        SECOND,
        THIRD,
        "1",
        "2",
        "unbroken &amp; café!",
        "1 < 2",
    ]
    assert extract_main_blocks(page) == expected


@pytest.mark.parametrize(
    "page",
    [
        "",
        " ",
        "<html><body></body></html>",
        f"<nav>{NAV_LINKS_HTML}</nav><footer>Bye</footer>",
    ],
)
def test_page_without_article_returns_no_blocks(page):
    assert extract_main_blocks(page) == []


def test_keeps_elements_with_boilerplate_classes_only_within_body_text():
    page = f"""<article><p>{FIRST} <span class=search-term>Found</span> <a class=related href=/>here</a>.</p>
        <span class=share>Share this</span><pre><span class=comment># code</span></pre></article>"""
    assert extract_main_blocks(page) == [f"{FIRST} Found here.", "# code"]


def test_extraction_resumes_after_related_posts_section():
    page = f"<div>{ARTICLE_HTML}<h2>Related posts</h2><p>Another story</p><h2>Next</h2><p>{THIRD}</p></div>"
    assert extract_main_blocks(page) == [*ARTICLE_BLOCKS, "Next", THIRD]


def test_prefers_short_titled_article_over_longer_teaser():
    teaser = f"<article><h2><a href=/>Other</a></h2><p>{FIRST}<p>{SECOND}</article>"
    assert extract_main_blocks(
        f"<article><h1>Title</h1><p>Short.</article><div>{teaser}</div>"
    ) == ["Title", "Short."]


@pytest.mark.parametrize(
    "opening", ["<a ", "<a b='", "<!--", "<![", "<?", "</", "<script>", "<b><div>"]
)
def test_parses_unclosed_markup_in_linear_time(opening):
    start_time = time.process_time()
    assert extract_main_blocks(f"<p>{FIRST}</p>" + opening * 50_000) == [FIRST]
    assert time.process_time() - start_time < 10


def test_decodes_numeric_character_references_of_any_length():
    assert extract_main_blocks(
        f"&#{'0' * 5000}65; &#{'9' * 5000}; &#x{'F' * 5000};"
    ) == ["A \ufffd \ufffd"]


def test_deep_nesting_does_not_hit_recursion_limit():
    assert extract_main_blocks("<div>" * 20_000 + FIRST) == [FIRST]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FUZZ_TOKENS.split())))
def test_malformed_html_yields_normalized_nonempty_blocks(tokens):
    assert all(
        block == " ".join(block.split()) != ""
        for block in extract_main_blocks("".join(tokens))
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, None),
        (None, "u", ""),
        (2, "u", ARTICLE_HTML),
        (2, "u", ARTICLE_HTML),
        (3, "u", "<p>word</p>" * 50_000),
    ]
    expected = [
        (1, ""),
        (None, ""),
        *[(2, "\n".join(ARTICLE_BLOCKS))] * 2,
        (3, "\n".join(["word"] * 50_000)),
    ]
    assert_same_rows(
        collect_rows(
            extract_main_text(with_conflicting_columns(pages(spark, rows))),
            "page_id",
            "text",
        ),
        expected,
    )


def test_sample_page_text_matches_article_elements(spark, sample_dir):
    def extract_article_text(page):
        return " ".join(
            html.unescape(
                re.sub("<[^>]*>", " ", re.search("(?s)<article>.*</article>", page)[0])
            ).split()
        )

    articles = [
        (page_id, url, extract_article_text(page))
        for page_id, url, page in read_parquet_rows(sample_dir, "pages")
    ]
    assert_same_rows(
        page_articles(spark, sample_dir), ((*row, len(row[2])) for row in articles)
    )
