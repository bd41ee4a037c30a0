"""Extract the main text of web pages using composite text density.

Each DOM node is scored by characters per tag, adjusted for its link ratio relative to the whole body
(Sun, Song and Liao, "DOM based content extraction via text density", 2011). The main content is the
subtree with the highest sum of child densities. The minimum density on the path from that subtree
to the body is the threshold for including additional content.

Menus and link lists are detected by density alone, but density cannot distinguish a long user comment
from an article paragraph. Text marked up as a comment, advert, notice, sidebar, header or footer is
therefore excluded from both selection and output as boilerplate, unless its element wraps the article.
"""

import math
import re
from collections import defaultdict
from collections.abc import Collection, Iterator
from html.parser import HTMLParser
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import null_to_empty

# HTML tags grouped by behavior.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = frozenset(
    "article body center div fieldset form header main section td".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    """address aside blockquote caption dd details dialog dl dt figcaption figure footer h1 h2 h3 h4 h5 h6 hgroup
    hr li menu nav ol p pre summary table tbody tfoot th thead tr ul""".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form".split())
# All text inside these tags counts as link text.
_LINK_TAGS = frozenset("a menu nav".split())
# Rules for omitted end tags: start tag -> (open tags it implicitly closes, scope boundary tags).
_IMPLICIT_CLOSE_RULES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, _BLOCK_TAGS),
}

# Words in a class, id or role that mark an element as boilerplate: either unrelated content or a
# layout region. A name only matches if all of its other words are neutral.
_UNRELATED_CONTENT_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising comment comments promo replies reply sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _UNRELATED_CONTENT_WORDS | frozenset(
    """alert banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies dialog footer masthead
    menu modal nav navbar navigation newsletter notice pagination popup related share sharing sidebar social
    subscribe toolbar widget""".split()
)
_NEUTRAL_WORDS = frozenset(
    """area article articles bar block body bottom box buttons container content entry form global header inline
    inner item left links list main media page panel post posts primary reader right secondary section signup site
    slot stories text thread top unit user wrap wrapper""".split()
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

_LAYOUT_SHARE = 0.9


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Apply ``main_text`` to each page's full ``html`` and return ``page_id``, ``url``, ``text`` and ``n_chars``.

    Returns exactly one row per input row, including duplicates. Null ids and URLs are passed through.
    Null, empty or boilerplate-only HTML yields an empty string. There is no limit on page length or
    nesting depth, and other columns are ignored.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array(
                [main_text(html.as_py()) for html in batch["text"]], batch["text"].type
            )
            yield batch.set_column(2, "text", texts)

    html_df = pages.select("page_id", "url", null_to_empty("html").alias("text"))
    return html_df.mapInArrow(extract_batches, html_df.schema).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def main_text(html: str) -> str:
    """Return the article text in document order, with character references decoded and whitespace collapsed.

    Malformed markup is parsed roughly as in a browser. Ties in density sum go to the first subtree.
    """
    nodes = _TreeBuilder.parse(html)
    _count(nodes)
    _classify_boilerplate(nodes)
    _compute_densities(nodes)
    path = _find_best_subtree(nodes[0]).path()
    return " ".join(
        "".join(_iter_text_fragments(_select_content(path), path[0])).split()
    )


class _Node:
    """A DOM element with the character, tag and link counts of its subtree."""

    __slots__ = (
        *(
            "tag",
            "parent",
            "children",
            "marks",
            "is_furniture",
            "in_article",
            "in_link",
            "has_words",
        ),
        *(
            "own_chars",
            "chars",
            "tags",
            "link_chars",
            "link_tags",
            "density",
            "density_sum",
            "densest",
        ),
    )

    def __init__(self, tag: str, parent: "_Node | None", marks: Collection[str] = ()):
        self.tag = tag
        self.parent = parent
        self.marks = marks
        self.children: list[_Node | str] = []
        self.in_article = tag in ("article", "main") or (
            parent is not None and parent.in_article
        )
        self.in_link = tag in _LINK_TAGS or (parent is not None and parent.in_link)
        # ``has_words`` flags alphanumeric text outside links; ``is_furniture`` flags boilerplate.
        self.own_chars = 0
        self.has_words = False
        self.is_furniture = False

    def elements(self) -> list["_Node"]:
        """Return the child elements that are not boilerplate."""
        return [
            child
            for child in self.children
            if not isinstance(child, str) and not child.is_furniture
        ]

    def path(self) -> list["_Node"]:
        """Return this node and its ancestors, ending with the body."""
        path = [self]
        while path[-1].parent:
            path.append(path[-1].parent)
        return path

    def is_menu(self, best_subtree: "_Node") -> bool:
        """Return whether this is a link-only block less dense than the best subtree. Paragraphs never qualify."""
        is_link_list = self.tag in _LINK_TAGS or (
            self.link_tags > 1 and self.tag != "p" and self.tag not in _HEADING_TAGS
        )
        return (
            is_link_list
            and self.tag in _BLOCK_TAGS
            and not self.has_words
            and self.density < best_subtree.density
        )


class _TreeBuilder(HTMLParser):
    """HTML parser that collects visible elements in document order, starting with the body."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.nodes = [_Node("body", None)]
        self.open = self.nodes[:]
        # Indices into ``open`` by tag, so end tags do not need to scan a deep stack.
        self.depths: dict[str, list[int]] = defaultdict(list)
        # Nesting depth within the outermost hidden or ignored element, counting that element.
        self.unseen = 0

    @classmethod
    def parse(cls, html: str) -> list[_Node]:
        parser = cls()
        parser.feed(html)
        parser.close()
        return parser.nodes

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        return self.parse_bogus_comment(start)

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in _IMPLICIT_CLOSE_RULES:
            self._end(*_IMPLICIT_CLOSE_RULES[tag])
        if tag in _BLOCK_TAGS:
            self._end(
                _HEADING_TAGS | {"p"} if tag in _HEADING_TAGS else {"p"}, _BLOCK_TAGS
            )
        parent = self.open[-1]
        if tag in _VOID_TAGS:
            if not self.unseen and (tag == "br" or tag in _BLOCK_TAGS):
                parent.children.append(" ")
            return

        attribute_map = dict(attributes)
        is_hidden = "hidden" in attribute_map or _HIDDEN_STYLE_PATTERN.search(
            attribute_map.get("style") or ""
        )
        node = _Node(tag, parent, _find_boilerplate_markers(tag, attribute_map, parent))
        self.depths[tag].append(len(self.open))
        self.open.append(node)
        if self.unseen or is_hidden or tag in _IGNORED_TAGS:
            self.unseen += 1
        else:
            parent.children.append(node)
            self.nodes.append(node)

    def handle_endtag(self, tag: str) -> None:
        closed = tag != "body" and self._end(
            {tag}, () if tag in _BLOCK_TAGS or tag in _IGNORED_TAGS else _CONTAINER_TAGS
        )
        if not closed and not self.unseen and (tag == "br" or tag in _BLOCK_TAGS):
            self.open[-1].children.append(" ")

    def handle_data(self, data: str) -> None:
        if self.unseen:
            return
        node, text = self.open[-1], data.strip()
        if (
            text.startswith("©")
            and not node.own_chars
            and node.tag in _CONTAINER_TAGS
            and len(node.children) == 0
        ):
            node.marks = {*node.marks, "notice"}
        node.children.append(data)
        node.own_chars += len(text)
        node.has_words = node.has_words or (
            not node.in_link and any(map(str.isalnum, text))
        )

    def _end(self, tags: Collection[str], boundary_tags: Collection[str]) -> bool:
        """Close the innermost open element in ``tags`` and its descendants, unless a scope boundary intervenes."""
        depth = self._innermost(tags)
        if not depth or (
            depth < len(self.open) - 1 and self._innermost(boundary_tags) > depth
        ):
            return False
        self.unseen = max(self.unseen - (len(self.open) - depth), 0)
        while len(self.open) > depth:
            self.depths[self.open.pop().tag].pop()
        return True

    def _innermost(self, tags: Collection[str]) -> int:
        return max(
            (depths[-1] for depths in map(self.depths.get, tags) if depths), default=0
        )


def _find_boilerplate_markers(
    tag: str, attributes: dict[str, str | None], parent: _Node
) -> set[str]:
    """Return any tag name and class, id or role words that mark the element as boilerplate."""
    header_markers = set() if parent.in_article else {"header"}
    markers = {tag} & (_BOILERPLATE_TAGS | header_markers)
    for name in (
        " ".join(attributes.get(key) or "" for key in ("class", "id", "role")).split()
        if attributes
        else ()
    ):
        words = {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}
        if words - _NEUTRAL_WORDS <= _BOILERPLATE_WORDS:
            markers |= words & (_BOILERPLATE_WORDS | header_markers)
    return markers


def _count(nodes: list[_Node]) -> None:
    for node in nodes:
        node.chars, node.link_chars = node.own_chars, (
            node.own_chars if node.in_link else 0
        )
        node.tags = node.link_tags = 0
    for node in reversed(nodes[1:]):
        parent = node.parent
        parent.chars += node.chars
        parent.link_chars += node.link_chars
        parent.tags += node.tags + 1
        parent.link_tags += node.link_tags + (node.tag == "a")
        parent.has_words |= node.has_words


def _classify_boilerplate(nodes: list[_Node]) -> None:
    """Flag boilerplate nodes, ignoring layout markers on elements that wrap the article.

    A wrapper contains more than half of the page's non-link text and the first heading, if there is one.
    """
    non_link_chars = nodes[0].chars - nodes[0].link_chars

    def flag_boilerplate(exempt_nodes: Collection[_Node]) -> None:
        for node in nodes[1:]:
            node.is_furniture = node.parent.is_furniture or (
                bool(node.marks) and node not in exempt_nodes
            )

    candidates = (
        node
        for node in nodes
        if node.marks
        and _UNRELATED_CONTENT_WORDS.isdisjoint(node.marks)
        and node.tag != "header"
    )
    wrappers = {
        node
        for node in candidates
        if node.tag in _CONTAINER_TAGS
        and 2 * (node.chars - node.link_chars) > non_link_chars
    }
    flag_boilerplate(wrappers)
    if wrappers and (
        title := next(
            (
                node
                for node in nodes
                if node.tag in _HEADING_TAGS and not node.is_furniture
            ),
            None,
        )
    ):
        flag_boilerplate(wrappers.intersection(title.path()))


def composite_density(
    chars: int, tags: int, link_chars: int, link_tags: int, body_link_ratio: float
) -> float:
    """Compute characters per tag, weighted up for text with few links and down for link-heavy text."""
    if not chars:
        return 0.0
    tags = max(tags, 1)
    non_link_weight = math.log(chars / max(link_chars, 1) * tags / max(link_tags, 1))
    expected_link_chars = (
        chars / max(chars - link_chars, 1) * link_chars + body_link_ratio * chars
    )
    # Add 1 to the paper's logarithm base, which would otherwise be 1 on a page without links.
    return (
        chars
        / tags
        * non_link_weight
        / math.log(1 + math.log(expected_link_chars + math.e))
    )


def _compute_densities(nodes: list[_Node]) -> None:
    """Compute each node's density, its sum of child densities, and the container in its subtree with the highest sum."""
    link_ratio = nodes[0].link_chars / max(nodes[0].chars, 1)
    for node in nodes:
        node.density = composite_density(
            node.chars, node.tags, node.link_chars, node.link_tags, link_ratio
        )
        # Treat an element's direct text as one additional child.
        node.density_sum = composite_density(
            node.own_chars, 1, node.own_chars * node.in_link, 0, link_ratio
        )
        node.densest = None
    for node in reversed(nodes):
        if node.is_furniture:
            continue
        if node.tag in _CONTAINER_TAGS and (
            not node.densest or node.density_sum >= node.densest.density_sum
        ):
            node.densest = node
        if parent := node.parent:
            parent.density_sum += node.density
            if node.densest and (
                not parent.densest
                or node.densest.density_sum >= parent.densest.density_sum
            ):
                parent.densest = node.densest


def _find_best_subtree(body: _Node) -> _Node:
    """Return the subtree with the highest density sum, skipping the body if its sum merely aggregates layout regions."""
    children = body.elements()
    regions = [child for child in children if child.densest]
    non_link_chars, region_chars = (
        sum(node.chars - node.link_chars for node in nodes)
        for nodes in (children, regions)
    )
    if body.densest is body and region_chars > _LAYOUT_SHARE * (
        non_link_chars + body.own_chars
    ):
        return max(
            (region.densest for region in regions), key=lambda node: node.density_sum
        )
    return body.densest


def _select_content(path: list[_Node]) -> list[_Node | str]:
    """Return the best subtree (``path[0]``) and siblings along the path that meet the threshold, in document order."""
    body, threshold, before, after = (
        path[-1],
        min(node.density for node in path),
        [],
        [],
    )
    if body.chars == body.link_chars:
        return []

    def meets_threshold(part: list[_Node | str]) -> bool:
        elements = [child for child in part if not isinstance(child, str)]
        if len(part) == 1 and elements:
            return elements[0].density >= threshold
        chars = sum(
            len(child.strip()) if isinstance(child, str) else child.chars
            for child in part
        )
        counts = [
            (node.tags + 1, node.link_chars, node.link_tags + (node.tag == "a"))
            for node in elements
        ]
        return (
            composite_density(
                chars, *map(sum, zip((0, 0, 0), *counts)), body.link_chars / body.chars
            )
            >= threshold
        )

    for current, parent in zip(path, path[1:]):
        index = parent.children.index(current)
        preceding, following = _split_into_blocks(
            parent.children[:index]
        ), _split_into_blocks(parent.children[index + 1 :])
        # Headings are too short to meet a threshold. Keep all siblings if a heading precedes, unless one is a menu.
        has_heading = parent is not body and any(map(_is_heading, preceding))
        keep_all = has_heading and not any(
            child.is_menu(path[0]) for child in parent.elements()
        )
        before += [
            part
            for part in reversed(preceding)
            if keep_all or _is_heading(part) or meets_threshold(part)
        ]
        after += [part for part in following if keep_all or meets_threshold(part)]
    return [
        child
        for part in (*reversed(before), path[:1], *after)
        for child in (*part, " ")
    ]


def _split_into_blocks(children: list[_Node | str]) -> list[list[_Node | str]]:
    """Split children into individual block elements and runs of consecutive text and inline elements."""
    parts = []
    for is_block, group in groupby(
        children, lambda child: not isinstance(child, str) and child.tag in _BLOCK_TAGS
    ):
        parts += [[block] for block in group] if is_block else [list(group)]
    return parts


def _is_heading(part: list[_Node | str]) -> bool:
    node = part[0]
    return (
        not isinstance(node, str)
        and not node.is_furniture
        and (node.tag in _HEADING_TAGS or node.tag == "header")
    )


def _iter_text_fragments(
    content: list[_Node | str], best_subtree: _Node
) -> Iterator[str]:
    """Yield text fragments, padding block elements with spaces and skipping boilerplate and menus."""
    stack = content[::-1]
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            yield node
        elif node.is_furniture or node.is_menu(best_subtree):
            yield " "
        else:
            stack += (
                [" ", *reversed(node.children), " "]
                if node.tag in _BLOCK_TAGS
                else reversed(node.children)
            )
