"""All HTML pages in this module are synthetic test data."""

import html
import math
import re
from itertools import count, starmap

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallydesk.llm import jobs
from tallydesk.llm.html_text import Page, composite_density, with_main_text
from tests.llm.samples import (
    to_multiset,
    preserves_colliding_columns,
    prose,
    read_sample_rows,
    table,
    with_colliding_columns,
)

TITLE = prose(7, "title")
PARAGRAPH_TEXTS = [prose(n_words, n_words) for n_words in (60, 4, 90, 45, 70, 30)]
ARTICLE = "\n".join([TITLE, *PARAGRAPH_TEXTS])

H1, H2 = f"<h1>{TITLE}</h1>", f"<h2>{TITLE}</h2>"
P = [f"<p>{text}</p>" for text in PARAGRAPH_TEXTS]
BODY = "".join(P)
FIRST = "".join(P[:3])
SECOND = "".join(P[3:])
LINKS = (
    "<ul>"
    + "".join(f"<li><a href='/{i}'>{prose(3, i)}</a></li>" for i in range(8))
    + "</ul>"
)
NOTE = prose(25, "note")
COMMENTS = "".join(
    f"<div><a href='/u'>name</a><span>today</span><p>{prose(45, -i)}</p></div>"
    for i in range(1, 7)
)
LONG_COMMENTS = "".join(f"<p>{prose(150, -i)}</p>" for i in range(1, 9))

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{NOTE}</header><nav>{LINKS}</nav><main><article><header>{H1}</header>{BODY}
        <footer>{NOTE}</footer></article><aside>{LONG_COMMENTS}</aside></main><footer>{NOTE}</footer>""",
    "named divs": f"""<div id=header>{NOTE}</div><div class='page has-sidebar'><div class='post tag-social'>{H1}{FIRST}
        <div class=adSlot>{NOTE}</div>{SECOND}</div><div id=comments>{LONG_COMMENTS}</div></div>""",
    "nameless divs": f"""<div>{LINKS}</div><div>{NOTE}</div><div><div>{H1}{BODY}</div><div>{COMMENTS}</div></div>
        <div><h3>About</h3><p>{NOTE}</p>{LINKS}</div><p>{NOTE}</p>""",
    "table": f"<table><tr><td>{LINKS}<td>{H1}{BODY}<td>{NOTE}<tr><td>{NOTE}</table>",
    "headline apart": f"<div>{LINKS}</div><div><div>{H1}</div><div><div>{BODY}</div></div></div><div>{NOTE}</div>",
    "split by an advert": f"""{LINKS}<div class=x1>{H1}{FIRST}</div><div class=x2>{NOTE}</div>
        <div class=x1>{SECOND}</div>{LINKS}""",
    "sections": f"{LINKS}<div>{H1}<section>{FIRST}</section><section>{SECOND}</section></div><div>{NOTE}</div>",
    "sibling articles": f"""{LINKS}<article>{H1}{FIRST}</article><div><p>{NOTE}</p></div><article>{SECOND}</article>
        <article><h3><a href=/next>{NOTE}</a></h3><p>today</p></article>{LINKS}""",
    "wrapped articles": f"""{LINKS}<main><div><article>{H1}{FIRST}</article></div><div><article>{SECOND}</article></div>
        <article class=related><p>{NOTE}</p></article></main><article><p>{NOTE}</p></article>{LINKS}""",
    "line breaks": f"{LINKS}<div>{H1}{'<br><br>'.join(PARAGRAPH_TEXTS)}</div><div>{NOTE}</div>",
    "mostly a list": f"{LINKS}<div>{H1}{P[0]}<ol><li>{'<li>'.join(PARAGRAPH_TEXTS[1:])}</ol></div><div>{NOTE}</div>",
    "links inside": f"{LINKS}<div>{H1}{FIRST}{LINKS}{SECOND}<form><p>{NOTE}</p></form></div>",
    "comments inside": f"{LINKS}<article>{H1}{BODY}<h2>8 Comments</h2>{LONG_COMMENTS}</article>",
    "in a form": f"<form><div>{LINKS}</div><div>{H1}{BODY}</div></form>",
    "in a form, minor headline": f"<form><div>{LINKS}</div><div>{H2}{BODY}</div></form>",
    "suggestive body": f"{LINKS}<article>{H1}<div class='article-body share-enabled'>{BODY}</div></article>",
    "suggestive body after a lead": f"{LINKS}<div>{H1}{P[0]}<div class='story social-on'>{''.join(P[1:])}</div></div>",
    "only a suggestive name": f"{LINKS}<article>{H1}<div class=share-wrap>{BODY}</div></article>",
    "suggestive article": f"{LINKS}<article class='post comments-open'>{H2}{BODY}</article><div>{NOTE}</div>",
    "suggestive layout": f"""{LINKS}<div class='layout sidebar-right'><div>{H2}{BODY}</div>
        <div class=sidebar><p>{NOTE}</p></div><div class='box comments'>{LONG_COMMENTS * 9}</div></div>""",
    "comments as articles": f"{LINKS}<main><article>{H1}{BODY}</article>{COMMENTS.replace('div>', 'article>')}"
    f"<article><p>{NOTE}</p><p>{NOTE}</p></article><article><p>{prose(200)}</p></article></main>",
    "bare body": f"<title>Site</title><script>a = '</p><p>{NOTE}'</script>{H1}{BODY}<p hidden>{NOTE}<!-- <p>x",
    "unclosed": f"<NAV>{LINKS}</NAV><ARTICLE>{H1}<P><B>{'<br><P><B>'.join(PARAGRAPH_TEXTS)}</ARTICLE></div><footer>{NOTE}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text_from_each_layout(layout):
    assert Page(LAYOUTS[layout]).main_text() == ARTICLE


def test_prefers_short_article_over_longer_boilerplate():
    page = f"<div>{LINKS}</div><div>{NOTE}</div><div>{H1}{P[1]}</div><div>{NOTE}</div>"
    assert Page(page).main_text() == f"{TITLE}\n{PARAGRAPH_TEXTS[1]}"


def test_prefers_article_over_longer_unmarked_comment_thread():
    page = f"<div>{LINKS}</div><div>{H1}{FIRST}</div><div>{COMMENTS * 12}</div>"
    assert Page(page).main_text() == "\n".join([TITLE, *PARAGRAPH_TEXTS[:3]])


def test_decodes_entities_normalizes_whitespace_and_strips_inline_tags():
    page = "<p title='a>b'> 1 &lt; 2 &amp;amp; caf&eacute;\n\t&#x1F600; un<b>bro</b>ken <a href=x>link</a> < 3<p>next"
    assert Page(page).main_text() == "1 < 2 &amp; café 😀 unbroken link < 3\nnext"


def test_boilerplate_filter_keeps_inline_text_and_drops_standalone_notices():
    page = "<article><p>It fell to <span class=share-price>12 euros</span>.</p><p><span class=ad>Buy now</span></p>"
    assert Page(page).main_text() == "It fell to 12 euros."
    assert (
        Page(
            f"<div class=cookie-notice><p>{NOTE}</p></div><form><p>{NOTE}</p></form>{LINKS}"
        ).main_text()
        == ""
    )


DOM_TREES = st.recursive(
    st.tuples(st.sampled_from("pa"), st.integers(1, 300)),
    lambda trees: st.tuples(st.just("div"), st.lists(trees, min_size=1, max_size=4)),
)


@settings(deadline=None, database=None)
@given(st.lists(DOM_TREES, min_size=1, max_size=4))
def test_densities_and_selected_subtree_match_recursive_reference(forest):
    def render_html(tag, content):
        return f"<{tag}>{'x' * content if isinstance(content, int) else ''.join(starmap(render_html, content))}</{tag}>"

    def get_subtree_counts(tag, content):
        """Count the characters, tags, link characters and links below a node."""
        if isinstance(content, int):
            return np.array([content, 0, content * (tag == "a"), 0])
        return sum(
            get_subtree_counts(*child) + [0, 1, 0, child[0] == "a"] for child in content
        )

    def compute_density(tag, content):
        (chars, tags, link_chars, links), (total_chars, _, total_link_chars, _) = (
            get_subtree_counts(tag, content),
            get_subtree_counts("body", forest),
        )
        base = math.log(
            chars / max(chars - link_chars, 1) * link_chars
            + max(total_link_chars / total_chars, 0.05) * chars
            + math.e
        )
        return (
            chars
            / max(tags, 1)
            * math.log(chars / max(link_chars, 1) * max(tags, 1) / max(links, 1), base)
        )

    def walk(tag, content, container_id):
        """Return each node's child density sum and the ID of its nearest container, which may be itself."""
        node_id = next(node_ids)
        if isinstance(content, int):
            next(node_ids)
            return [(compute_density(tag, content), container_id), (0, container_id)]
        return sum(
            (walk(*child, node_id) for child in content),
            [(sum(starmap(compute_density, content)), node_id)],
        )

    node_ids = count()
    page = Page("".join(starmap(render_html, forest)))
    density_sums, container_ids = zip(*walk("body", forest, 0))
    assert page.density_sum == pytest.approx(density_sums)
    assert page._densest_container() in [
        node_id
        for score, node_id in zip(density_sums, container_ids)
        if score >= max(density_sums) - 1e-9
    ]


def test_density_selects_unmarked_article_and_breaks_ties_by_document_order(
    spark, tmp_path
):
    boilerplate = f"<div>{'<p>more</p>' * 40}</div>"
    tied_body = BODY.replace("a", "o")
    pages = [
        (1, "", f"{boilerplate}<div>{BODY}</div>{boilerplate}"),
        (2, "", f"<div>{H1}{BODY}</div><div>{H1}{tied_body}</div>"),
    ]
    table(spark, pages, "page_id bigint, url string, html string").write.parquet(
        str(tmp_path / "pages.parquet")
    )
    extracted_df = jobs.extract_main_text(spark, str(tmp_path))
    assert to_multiset(extracted_df.select("page_id", "text")) == to_multiset(
        [(1, "\n".join(PARAGRAPH_TEXTS)), (2, ARTICLE)]
    )


def test_composite_density_matches_published_formula():
    actual = composite_density(*np.array([[1000, 400], [50, 8], [200, 40], [20, 2]]))
    base = math.log(400 / 360 * 40 + 200 / 1000 * 400 + math.e)
    assert actual[1] == pytest.approx(400 / 8 * math.log(400 / 40 * 8 / 2, base))


@pytest.mark.parametrize(
    "opening",
    ["<div>", "<b>", "</i>", "<li><ul>", "<![x]>", "<h2>Comments</h2></div><div>"],
)
def test_fully_parses_deeply_nested_and_repetitive_markup(opening):
    assert (
        Page("<div>" + opening * 20_000 + "the very end").main_text() == "the very end"
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/='\" &#;a1",
                "<p>",
                "</p>",
                "<a>",
                "<td>",
                "<h1><main>",
                "<!--",
                "9" * 5000,
            ]
        )
    )
)
def test_malformed_html_does_not_raise(fragments):
    lines = Page("".join(fragments)).main_text().split("\n")
    assert all(line == " ".join(line.split()) for line in lines)


def test_preserves_rows_for_null_empty_and_duplicate_pages(spark):
    rows = [
        (1, None, "old"),
        (2, "", None),
        (3, f"<nav>{LINKS}</nav>", ""),
        (None, P[0], ""),
        (None, P[0], ""),
    ]
    actual = with_main_text(
        with_colliding_columns(
            table(spark, rows, "id bigint, html string, text string")
        )
    ).collect()
    assert to_multiset((row.id, row.text) for row in actual) == to_multiset(
        [(1, ""), (2, ""), (3, ""), *[(None, PARAGRAPH_TEXTS[0])] * 2]
    )
    assert preserves_colliding_columns(actual)


def test_job_extracts_article_element_from_each_sample_page(spark, sample_dir):
    expected = []
    for page_id, url, page in read_sample_rows(
        sample_dir, "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            "<[^>]*>", page[page.index("<article>") : page.index("</article>")]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert to_multiset(jobs.extract_main_text(spark, str(sample_dir))) == to_multiset(
        expected
    )
