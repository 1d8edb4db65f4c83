"""Tests for main-text extraction from HTML. All pages are synthetic."""

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerhound.llm.extraction import extract_main_text, infer_wrappers
from ledgerhound.llm.html_tokens import parse_page
from ledgerhound.llm.queries import page_texts, read_table
from ledgerhound.llm.wrappers import (
    ANY_ORDER,
    GROUP,
    Node,
    merge_into_wrapper,
    fold_repeats,
)
from tests.llm.corpus import documents, generate_text
from tests.support import assert_same_rows, data_folder

COLUMNS = "page_id long, url string, html string"

FRAGMENTS = ["<p>x", "<h2>x</h2>", "<div>", "</div>", "x", "<li>x</li>"]

SINGLE_PAGES = {
    None: "",
    "": "",
    "just  text < here": "just text < here",
    "<nav><a href=/>Home</a></nav><footer>Legal</footer>": "",
    "<P title='a>b'>one<br>t<b>w</b>o &amp;lt; &#x41;&nbsp;&eacute;<p>three</i></div>": "one two &lt; A é three",
    "<p>a<script>x='</p>'</script>b<!-- <p>c --><style>d</style></p><p hidden>e</p><script>f": "ab",
    "<div>" * 5000 + "deep <nav>menu</nav> end": "deep end",
    "<p>&#" + "9" * 5000 + ";" + "<p>word " * 20_000: "�" + " word" * 20_000,
    "<form><div class='with-sidebar'><h1>Title</h1><p>All of the text.</p></div></form>": "Title All of the text.",
    """<header><h1>Site</h1></header><div id="cookieNotice">We use cookies</div>
    <main><article><header><h1>Title</h1><p>By line</p></header><p>First <a href=x>link</a>.
    <span class=ad>Buy <span>it</span> now</span></p><ul><li>One<li>Two</ul><form><label>Mail</label></form>
    <table><tr><td>A<td>B</table><ul><li><a href=y>Related</a></ul></article>
    <section class="comments"><article><p>A reader writes far more than the article itself ever did.</p></article>
    </section></main><aside>Side</aside>""": "Title First link. One Two A B",
    """<article><h1>Towns</h1><table><tr><td><a href=x>Elko</a><td>12</table>
    <ul><li>Plain<li>See <a href=y>the whole map</a></ul><ol><li><a href=z>Next story</a></ol>
    </article>""": "Towns Elko 12 Plain See the whole map",
    "<div class='page has-sidebar'><h2>Title</h2><p>Text.</p><div class=sidebar>Side</div></div>": "Title Text.",
    "<article class='post category-social tag-cookies'><h2>Baking</h2><p>Text.</p></article>": "Baking Text.",
    "<div class='no-print sidebar'>Side</div><article class='comment has-avatar'><p>A reader</p></article>": "",
}


def make_non_semantic_page(page_id: int) -> tuple[str, str]:
    """Return an HTML page without semantic markup and its expected article text."""
    paragraphs = [generate_text(100 * page_id + i, 40) for i in range(1 + page_id % 4)]
    quote = [generate_text(-page_id, 8)] * (page_id % 3 == 0)
    body = "".join(f"<p>{text}</p>" for text in paragraphs) + "".join(
        f"<pre>{text}</pre>" for text in quote
    )
    page = f"""<div class=a>{"<div><a href=/>Section</a></div>" * (2 + page_id % 3)}</div>
        <div class=b><div class=c><h2>Story {page_id}</h2>{body}<div class=d>Tell a friend about us.</div></div>
        <div class=e>{generate_text(5000 + page_id, 6)}</div></div><div class=f>{generate_text(7, 30)}</div>"""
    return page, " ".join([f"Story {page_id}", *paragraphs, *quote])


def make_irregular_blocks(seed: int, count: int) -> tuple[str, str]:
    """Return HTML blocks of randomly chosen types and their plain text."""
    templates = random.Random(seed).choices(
        ["<h2>{}</h2>", "<p>{}</p>", "<ul><li>{}</ul>", "<pre>{}</pre>"], k=count
    )
    texts = [generate_text(1000 * seed + i, 12) for i in range(count)]
    return "".join(map(str.format, templates, texts)), " ".join(texts)


def extract_texts_by_host(spark, **hosts: list[str]) -> dict[str, list[str]]:
    rows = [
        (n, f"https://{host}.example.com/", page)
        for host, pages in hosts.items()
        for n, page in enumerate(pages)
    ]
    extracted = (
        extract_main_text(documents(spark, rows, COLUMNS)).sort("page_id").collect()
    )
    return {
        host: [
            row.text for row in extracted if row.url == f"https://{host}.example.com/"
        ]
        for host in hosts
    }


def parse_page_structure(page: str) -> Node:
    tree, _ = parse_page(page)
    fold_repeats(tree)
    return tree


def find_match_ends(node: Node, items: list[Node], starts: set[int]) -> set[int]:
    """Return the positions in ``items`` where a match of ``node`` beginning at any of ``starts`` can end."""

    def match_sequence(
        patterns: list[Node], sequence: list[Node], positions: set[int]
    ) -> set[int]:
        for pattern in patterns:
            positions = find_match_ends(pattern, sequence, positions)
        return positions

    def match_once(positions: set[int]) -> set[int]:
        if node.label in (GROUP, ANY_ORDER):
            return match_sequence(node.children, items, positions)
        candidates = [
            i for i in positions if i < len(items) and items[i].label == node.label
        ]
        return {
            i + 1
            for i in candidates
            if len(items[i].children)
            in match_sequence(node.children, items[i].children, {0})
        }

    ends = frontier = match_once(starts)
    while node.repeated and (frontier := match_once(frontier) - ends):
        ends = ends | frontier
    return ends | starts if node.optional else ends


def test_mismatches_become_optional_and_repeated_groups():
    wrapper = parse_page_structure("<h1>a</h1><dt>b</dt><dd>c</dd><p>d</p>")
    merge_into_wrapper(
        wrapper,
        parse_page_structure(
            "<dt>e</dt><dd>f</dd><dt>g</dt><dd>h</dd><p>i</p><p>j</p><pre>k</pre>"
        ),
    )
    assert (
        str(wrapper).replace("#text</>", "")
        == "<page><h1>? (<dt> <dd>)+ <p>+ <pre>?</>"
    )


@given(st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=150), min_size=2))
@settings(deadline=None, derandomize=True)
def test_inferred_wrapper_matches_all_source_pages(token_lists):
    pages = ["".join(tokens) for tokens in token_lists]
    wrapper = parse_page_structure(pages[0])
    for page in pages[1:]:
        merge_into_wrapper(wrapper, parse_page_structure(page))
    assert all(
        1 in find_match_ends(wrapper, [parse_page(page)[0]], {0}) for page in pages
    )
    assert sum(len(slot.filling) for slot in wrapper.slots()) == sum(
        len(parse_page(page)[1]) for page in pages
    )


@pytest.mark.usefixtures("as_if_large")
def test_infers_template_from_same_host_pages_without_semantic_markup(spark):
    pages = [
        (n, f"https://News.example.com/{n}", make_non_semantic_page(n)[0])
        for n in range(60)
    ]
    other_host_page = (99, "https://other.example.com/", make_non_semantic_page(1)[0])
    pages_df = documents(spark, [*pages, other_host_page], COLUMNS)
    expected = [(n, make_non_semantic_page(n)[1]) for n in range(60)] + [
        (99, f"{make_non_semantic_page(1)[1]} Tell a friend about us.")
    ]
    assert_same_rows(extract_main_text(pages_df).drop("url"), expected)
    (wrapper,) = infer_wrappers(pages_df).filter("host = 'news.example.com'").collect()
    assert wrapper.pages == 60
    assert "<h2>#text</> <p>#text</>+ <pre>#text</>?" in str(
        Node.from_json(wrapper.expression)
    )


def test_long_or_irregular_pages_do_not_affect_other_pages(spark):
    def make_story(page_id: int, num_blocks: int) -> tuple[str, str]:
        body, text = make_irregular_blocks(page_id, num_blocks)
        header = "<p>Free to read.</p>" * (page_id != 4)
        footer = f"<h3>End {page_id}</h3><p>Tell a friend.</p>"
        page = f"<article>{header}<h1>Story {page_id}</h1>{body}{footer}</article>"
        return page, f"Story {page_id} {text} End {page_id}"

    short_stories = [make_story(page_id, 1 + page_id % 3) for page_id in range(8)]
    hosts = {
        "short": short_stories,
        "long": [*short_stories, make_story(8, 200)],
        "varied": short_stories + [make_story(n, 30) for n in range(9, 70)],
    }
    actual = extract_texts_by_host(
        spark,
        **{host: [page for page, _ in stories] for host, stories in hosts.items()},
    )
    assert actual == {
        host: [text for _, text in stories] for host, stories in hosts.items()
    }


def test_extracts_full_article_split_across_containers(spark):
    lead = generate_text(1, 30)
    body = generate_text(2, 70)
    containers = (
        f"<div class=lead><p>{lead}</p></div><div class=body><p>{body}</p></div>"
    )
    layouts = {
        "main": f"<main><h1>Title</h1>{containers}</main>",
        "plain": f"<div><h1>Title</h1><div>{containers}</div></div>",
        "bare": f"<div><h1>Title</h1><div class=lead>{lead}</div><div class=body>{body}</div></div>",
        "sections": f"<section><h2>Title</h2><p>{lead}</p></section><section><p>{body}</p></section>",
    }
    actual = extract_texts_by_host(
        spark, **{host: [page] for host, page in layouts.items()}
    )
    assert actual == dict.fromkeys(layouts, [f"Title {lead} {body}"])


def test_keeps_main_text_in_container_that_is_short_on_other_pages(spark):
    texts = [(generate_text(n, 200), generate_text(100 + n, 5)) for n in range(9)] + [
        (generate_text(9, 10), generate_text(109, 200))
    ]
    pages = [
        f"<div class=a><h2>Story {n}</h2><p>{a}</p></div><div class=b>{b}</div>"
        for n, (a, b) in enumerate(texts)
    ]
    assert extract_texts_by_host(spark, news=pages)["news"][9] == " ".join(
        ["Story 9", *texts[9]]
    )


def test_detects_boilerplate_after_wrapper_reaches_size_limit(spark):
    def make_large_page(page_id: int) -> str:
        def make_subtree(tag: str) -> str:
            return f"<{tag}>{''.join(f'<leaf-{leaf}>{tag} {leaf}</leaf-{leaf}>' for leaf in range(25))}</{tag}>"

        return "".join(make_subtree(f"part-{page_id}-{part}") for part in range(21))

    def make_story(page_id: int) -> str:
        return f"<article><text-{page_id}>{generate_text(page_id, 20)}</text-{page_id}><div>Tell a friend.</div></article>"

    # The stories are exactly half of the pages, so all of them must be counted to detect the boilerplate.
    actual = extract_texts_by_host(
        spark, news=[*map(make_story, range(20)), *map(make_large_page, range(20))]
    )
    assert actual["news"][:20] == [generate_text(page_id, 20) for page_id in range(20)]


def test_extraction_is_independent_of_nesting_depth(spark):
    def make_story(page_id: int, depth: int) -> str:
        return f"""<form>{"<div>" * depth}<main><article><h1>Story {page_id}</h1><p>See <a href=x>source {page_id}</a></p>
            <div class=a>{generate_text(page_id, 20)}</div><div class=b>Tell a friend.</div>
            <form><p>Rate story {page_id}</p></form></article></main>"""

    hosts = {
        f"depth{depth}": [make_story(page_id, depth) for page_id in range(4)]
        for depth in (1, 44, 45, 46, 47, 60, 5000)
    }
    expected = [
        f"Story {page_id} See source {page_id} {generate_text(page_id, 20)}"
        for page_id in range(4)
    ]
    actual = extract_texts_by_host(
        spark, nested=["<main><article><blockquote>word " * 2000], **hosts
    )
    assert actual == dict.fromkeys(hosts, expected) | {
        "nested": [" ".join(["word"] * 2000)]
    }


def test_handles_edge_case_and_malformed_pages(spark):
    pages = [
        (n, f"http://host{n}.example.com", page, text)
        for n, (page, text) in enumerate(SINGLE_PAGES.items())
    ]
    pages += [(None, None, "<p>The same</p><nav>menu</nav>", "The same")] * 4
    extracted_df = extract_main_text(
        documents(spark, [page[:3] for page in pages], COLUMNS)
    )
    assert_same_rows(
        extracted_df, [(page_id, url, text) for page_id, url, _, text in pages]
    )


def test_extracts_article_element_text_from_sample_pages(spark):
    def get_article_text(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    data_dir = data_folder("sf0.01")
    pages = read_table(spark, data_dir, "pages").collect()
    expected = [
        (
            page.page_id,
            page.url,
            get_article_text(page.html),
            len(get_article_text(page.html)),
        )
        for page in pages
    ]
    assert_same_rows(page_texts(spark, data_dir), expected)


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(documents(spark, [], COLUMNS)).collect() == []
