import html
import math
import random
import re
from xml.etree import ElementTree

import pytest

from tests.llm.samples import LONG_TEXT, make_pages_df, generate_text
from tillhouse.llm import html_extraction, queries
from tillhouse.llm.corpus import read_pages
from tillhouse.llm.html_extraction import (
    composite_density,
    extract_main_text,
    main_text,
)

A, B, C, NOISE = (generate_text(seed, 60) for seed in range(4))
LINKS = "".join(f'<li><a href="/{n}">link number {n}</a></li>' for n in range(12))


def test_links_reduce_text_density():
    plain, mixed, menu = (
        composite_density(400, 8, chars, tags, 0.2)
        for chars, tags in ((0, 0), (100, 2), (400, 8))
    )
    assert plain > mixed > menu == 0


@pytest.mark.parametrize(
    "page",
    [
        f"<div><ul>{LINKS}</ul></div><div><h1>Title</h1><p>{A}<p>{B}</div><div><a href=/>Home</a> (c) us</div>",
        f"<table><tr><td><ul>{LINKS}</ul><td><h1>Title</h1>{A}<br><br>{B}</table>",
        f"<header><h1>Site</h1></header><div><h1>Title</h1><div><p>{A}</p><p>{B}</p></div></div><footer>{C}</footer>",
        f'<article><header><h1>Title</h1></header><p>{A}</p><div class="ad-slot">{C}</div><p>{B}</p></article>'
        f'<section id="userComments">{f"<article><p>{NOISE}</p></article>" * 9}</section>',
        f'<form><div class="has-sidebar"><main><h1>Title</h1><p>{A}</p><p>{B}</p><ul>{LINKS}</ul></main></div></form>',
        f'<head><title>No</title><script>x="</p>{C}"</script><style>p{{}}</style></head><div hidden><p>{C}</div>'
        f"<div><h1>Title</h1><!-- {C} --><p><b>{A}<br><p>{B}<noscript>{C}</noscript><button>Go</button></div>",
    ],
    ids=[
        "density alone",
        "table",
        "title outside",
        "comments",
        "marked wrappers",
        "unseen and unclosed",
    ],
)
def test_extracts_article_text(page):
    assert main_text(f"<html><body>{page}</body></html>") == f"Title {A} {B}"


def test_threshold_keeps_multipart_article_and_drops_short_aside():
    parts = f"<div><p>{A}</p><p>{B}</p></div><div><ul>{LINKS}</ul></div><div><p>{C}</p><p>{A}</p></div>"
    assert main_text(f"{parts}<div><p>Short note.</p></div>") == f"{A} {B} {C} {A}"


@pytest.mark.parametrize(
    ("part", "text"),
    [
        (f"<div><p>{C}</p></div>", C),
        (f"<p>{C}</p>", C),
        (f"<div><div>{C}</div><div>{B}</div></div>", f"{C} {B}"),
    ],
    ids=["small part", "bare paragraph", "several containers"],
)
def test_block_meeting_threshold_is_kept_intact_regardless_of_size(part, text):
    largest_block = f"<div>{f'<p>{A}</p>' * 12}</div>"
    page = f"<div><ul>{LINKS * 3}</ul></div>{largest_block}{part}<div><p>Short note.</p></div>"
    assert main_text(page) == " ".join([*[A] * 12, text])


@pytest.mark.parametrize(
    "wrapper",
    [
        'article class="post tag-social-media"',
        'div class="content has-sidebar"',
        'div class="widget Blog"',
        "form",
    ],
)
def test_boilerplate_marker_does_not_remove_article_wrapper(wrapper):
    article = f"<{wrapper}><h3>Title</h3><p>{A}</p><p>{B}</p></{wrapper.split()[0]}>"
    assert (
        main_text(
            f'<ul>{LINKS}</ul>{article}<div class="widget"><h3>About</h3><p>{C}</p></div>'
        )
        == f"Title {A} {B}"
    )


def test_preserves_article_content_that_resembles_boilerplate():
    parts = {
        '<section id="related-work"><h2>Related work</h2><p>Little.</p></section>': "Related work Little.",
        '<pre>x = 1 <span class="hljs-comment"># one</span></pre>': "x = 1 # one",
        "<p>See <a>the annual report</a> and <a>the ruling</a>.</p>": "See the annual report and the ruling.",
    }
    page = f"<ul>{LINKS}</ul><div><h1>Title</h1><section>{f'<p>{A}</p>' * 9}</section>{''.join(parts)}</div>"
    assert main_text(page) == " ".join(["Title", *[A] * 9, *parts.values()])


def test_threshold_applies_to_sibling_text_of_best_subtree():
    page = f"<ul>{LINKS * 3}</ul><div>{B} <i>too</i><div>{f'<p>{A}</p>' * 5}</div>Back to <a>the top</a></div>"
    assert main_text(page) == " ".join([B, "too", *[A] * 5])


def test_nesting_depth_does_not_affect_result():
    page = f"<nav><ul>{LINKS}</ul></nav><div><p>{A}</p><p>{B}</p></div><footer>{C}</footer>"
    assert main_text("<font>" * 30_000 + page) == main_text(page) == f"{A} {B}"


def reference_main_text(page: str) -> str:
    """Extract the main text by brute force from a well-formed page that has no boilerplate markers."""
    body = ElementTree.fromstring(page)
    parents = {child: parent for parent in body.iter() for child in parent}

    def count_chars(*nodes) -> int:
        return sum(len(text.strip()) for node in nodes for text in node.itertext())

    def compute_density(node) -> float:
        chars = count_chars(node)
        link_chars = count_chars(*node.iter("a"))
        tag_count = max(len(node.findall(".//*")), 1)
        link_count = max(len(node.findall(".//a")), 1)
        base = math.log(
            chars / max(chars - link_chars, 1) * link_chars
            + count_chars(*body.iter("a")) / count_chars(body) * chars
            + math.e
        )
        return (
            chars
            / tag_count
            * math.log(chars / max(link_chars, 1) * tag_count / link_count, 1 + base)
        )

    path = [max(body.iter("div"), key=lambda node: sum(map(compute_density, node)))]
    while path[-1] in parents:
        path.append(parents[path[-1]])

    def extract_content(node) -> list[str]:
        if node in path[1:]:
            return [text for child in node for text in extract_content(child)]
        return (
            list(node.itertext())
            if compute_density(node) >= min(map(compute_density, path))
            else []
        )

    return " ".join(" ".join(extract_content(body)).split())


def test_random_layouts_match_reference():
    def generate_block(depth: int) -> str:
        if depth and rng.random() < 0.7:
            return f"<div>{''.join(generate_block(depth - 1) for _ in range(rng.randint(1, 4)))}</div>"
        links = f" <a>{generate_text(rng.random(), 3)}</a> " * rng.choice((0, 0, 1, 5))
        return f"<p>{generate_text(rng.random(), rng.choice((2, 10, 80)))}{links}</p>"

    rng = random.Random(0)
    for _ in range(200):
        page = f"<body>{''.join(f'<div>{generate_block(3)}</div>' for _ in range(3))}</body>"
        assert main_text(page) == reference_main_text(page)


def test_entities_are_decoded_and_inline_tags_do_not_split_words():
    page = "<p>Fish\n &amp;\t<i>chi</i>ps&nbsp;&#x1F600; &lt;b&gt;</p><p>two</p>"
    assert main_text(page) == "Fish & chips 😀 <b> two"


@pytest.mark.parametrize(
    "broken", ["<div>" * 5000 + "deep", "<![bogus[ x ]]>deep", "</p></div></body>deep<"]
)
def test_extracts_text_from_malformed_html(broken):
    assert main_text(broken).startswith("deep")


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", "<nav>x</nav>"),
        (3, "u", "😀"),
        (3, "u", "😀"),
    ]
    actual = extract_main_text(
        make_pages_df(spark, [*rows, (4, "u", f"<p>{LONG_TEXT}")], clashing=True)
    ).collect()
    expected = [
        (1, None, "", 0),
        (2, "u", "", 0),
        (None, "u", "", 0),
        (3, "u", "😀", 1),
        (3, "u", "😀", 1),
    ]
    assert list(map(tuple, actual)) == [*expected, (4, "u", LONG_TEXT, len(LONG_TEXT))]
    assert extract_main_text(make_pages_df(spark, [])).count() == 0


def extract_article_text(page: str) -> str:
    inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())


def test_extracts_article_from_every_corpus_page(spark, shop):
    expected = {
        row.page_id: extract_article_text(row.html)
        for row in read_pages(spark, shop).collect()
    }
    assert {
        row.page_id: row.text for row in queries.main_texts(spark, shop).collect()
    } == expected


def test_extraction_relies_on_density_not_semantic_tags(spark, shop, monkeypatch):
    pages = [row.html for row in read_pages(spark, shop).collect()]
    assert all(
        main_text(re.sub("(</?)(?:article|nav|footer)>", r"\1div>", page))
        == extract_article_text(page)
        for page in pages
    )
    monkeypatch.setattr(html_extraction, "composite_density", lambda *_: 1.0)
    assert not any(main_text(page) == extract_article_text(page) for page in pages)
