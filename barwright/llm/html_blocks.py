"""Parse possibly malformed HTML into text blocks, dropping elements that the markup identifies as boilerplate."""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import groupby
from operator import itemgetter

# Standard HTML tags, grouped by role.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "p pre li dt dd blockquote address caption figcaption summary".split()
)
GROUPING_TAGS = frozenset(
    "section header hgroup ul ol dl table thead tbody tfoot tr figure details".split()
)
CONTAINER_TAGS = frozenset(
    "main article div center td th nav aside footer form fieldset menu dialog hr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
UNRENDERED_TAGS = frozenset(
    "title script style noscript template iframe object svg canvas audio video".split()
)
FORM_CONTROL_TAGS = frozenset("button select option textarea label legend".split())
# Maps a start tag to the open tags it implicitly closes. Any block tag also closes an open paragraph or heading.
IMPLICIT_CLOSE_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLICIT_CLOSE_TAGS["tr"] = {"td", "th", "tr"}

# Tags, ARIA roles and class/id keywords that indicate boilerplate.
BOILERPLATE_TAGS = (
    UNRENDERED_TAGS
    | FORM_CONTROL_TAGS
    | frozenset("nav aside footer menu dialog".split())
)
BOILERPLATE_ROLES = frozenset(
    "banner navigation menu search complementary contentinfo dialog alertdialog alert".split()
)
BOILERPLATE_WORDS = frozenset("""
    nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar skip
    footer foot copyright sidebar side aside widget related recommended share sharing social
    notice cookie cookies consent gdpr alert popup modal newsletter subscribe signup login search form
    ad ads advert adverts advertisement advertising banner promo sponsor sponsored
    comment comments reply replies respond discussion
    """.split())
HEADER_WORDS = frozenset("header masthead".split())
ARTICLE_WORDS = frozenset("article entry post story".split())
LAYOUT_WORDS = frozenset("layout page main content wrap".split())
# Matches comment section headings in English, German, Spanish and French.
COMMENTS_TITLE = re.compile(
    r"(?:(?:\d+ )?(?:readers?'? |user )?(?:comments|kommentare|comentarios|commentaires)(?: \(\d+\))?"
    r"|\d+ (?:comments?|responses?|reply|replies|thoughts?)(?: (?:on|to) [\"“].*)?|leave a (?:comment|reply)):?",
    re.IGNORECASE,
)
# If a page has at most this many non-boilerplate characters, its article may be inside a flagged element.
STRAY_CHARS = 80

WHITE_SPACE = re.compile(r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]")
NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Class/id names that don't describe the element: has-sidebar and tag-social describe the page, and x9ad4 is generated.
IGNORED_NAME = re.compile(
    r"\b(?:(?:has|with|no|tag|category)[-_]\S*|[A-Za-z]*+\d++[A-Za-z][A-Za-z\d]*)"
)
INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Boilerplate confidence levels. A LIKELY element is reset to CONTENT if it contains the article's headline.
CONTENT, LIKELY, CERTAIN = range(3)


@dataclass(eq=False, repr=False)
class Element:
    """An HTML element, with its class or id in ``name`` and its boilerplate level in ``furniture``.

    ``block`` is the nearest block-level ancestor, and ``opens_with`` is the tag of the first block-level descendant.
    ``end`` is the index of the first text segment after the element.
    """

    tag: str
    name: str = ""
    parent: Element | None = None
    block: Element | None = None
    furniture: int = CONTENT
    in_link: bool = False
    in_article: bool = False
    in_main: bool = False
    opens_with: str = ""
    end: int = sys.maxsize

    @property
    def own_block(self) -> Element:
        """The block-level element that owns this element's direct text."""
        return self if self.block is None or _is_block(self.tag) else self.block

    @property
    def is_box(self) -> bool:
        """Whether this may be a layout container. Includes named sections outside ``article`` and ``main``."""
        in_landmark = self.in_article or self.in_main
        return self.tag in CONTAINER_TAGS or (
            self.tag == "section" and self.name != "" and not in_landmark
        )

    @property
    def is_named_article(self) -> bool:
        """Whether the element's class or id contains an article keyword."""
        return not ARTICLE_WORDS.isdisjoint(_tokenize_names(self.name))

    def lineage(self) -> Iterator[Element]:
        """Yield this element and its ancestors, innermost first."""
        element = self
        while element:
            yield element
            element = element.parent


@dataclass
class Block:
    """A text segment between block-level tags, with whitespace collapsed. ``stretch`` is the segment index."""

    stretch: int
    element: Element
    text: str
    link_chars: int


def _is_block(tag: str) -> bool:
    return tag in PARAGRAPH_TAGS or tag in GROUPING_TAGS or tag in CONTAINER_TAGS


def _tokenize_names(names: str) -> list[str]:
    return [word.lower() for word in NAME_WORD.findall(IGNORED_NAME.sub("", names))]


def extract_blocks(html: str) -> list[Block]:
    """Return the non-boilerplate text blocks in document order, with character references decoded."""
    parser = _BlockParser()
    # Truncate numeric references: the parser fails on thousands of digits, and all values beyond Unicode decode alike.
    parser.feed(re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", html))
    if not parser.rawdata.startswith("<"):
        parser.close()
    levels = _propagate_boilerplate_levels(parser.elements)
    if _unflag_article_wrappers(parser, levels):
        levels = _propagate_boilerplate_levels(parser.elements)

    blocks = []
    for segment_index, segment in groupby(
        (node for node in parser.nodes if not levels[node[1]]), key=itemgetter(0)
    ):
        nodes = list(segment)
        text = WHITE_SPACE.sub(" ", "".join(text for _, _, text in nodes)).strip()
        if text:
            link_chars = sum(
                len(text.strip()) for _, element, text in nodes if element.in_link
            )
            blocks.append(
                Block(
                    segment_index,
                    nodes[0][1].own_block,
                    text,
                    min(link_chars, len(text)),
                )
            )

    sections = [
        elem
        for elem in parser.elements
        if elem.tag == "section" and not (elem.in_article or levels[elem])
    ]
    if _are_layout_sections(sections, blocks):
        for section in sections:
            section.tag = "div"
    return list(_drop_comment_sections(blocks))


def _are_layout_sections(sections: list[Element], blocks: list[Block]) -> bool:
    """Return whether the sections are layout containers, which is assumed if one ends before the headline.

    An ``h2`` counts as the headline only if a link-only block, such as a menu, precedes it.
    """
    headings = (
        block
        for block in blocks
        if block.element.tag in ("h1", "h2") and not block.link_chars
    )
    headline = min(headings, key=lambda block: block.element.tag, default=None)
    if headline is None or all(section.end > headline.stretch for section in sections):
        return False
    preceding_blocks = (block for block in blocks if block.stretch < headline.stretch)
    return headline.element.tag == "h1" or any(
        block.link_chars == len(block.text) for block in preceding_blocks
    )


def _drop_comment_sections(blocks: list[Block]) -> Iterator[Block]:
    """Drop blocks from a comments heading to the end of its container or a sibling heading of equal or higher rank.

    Comments follow the article, so a match in a link or directly below the headline is just a comment count.
    """
    comments_heading, chars_read = None, 0
    for block in blocks:
        element = block.element
        is_heading = block.element.tag in HEADING_TAGS
        is_peer = (
            comments_heading
            and is_heading
            and element.block is comments_heading.block
            and element.tag <= comments_heading.tag
        )
        if comments_heading and (
            is_peer
            or element.tag == "h1"
            or block.stretch >= comments_heading.block.end
        ):
            comments_heading = None
        chars_read = (
            0
            if element.tag == "h1"
            else chars_read + (not is_heading) * (len(block.text) - block.link_chars)
        )
        can_start_comments = (
            is_heading and chars_read > STRAY_CHARS and not block.link_chars
        )
        if (
            not comments_heading
            and can_start_comments
            and COMMENTS_TITLE.fullmatch(block.text)
        ):
            comments_heading = element
        if not comments_heading:
            yield block


def _propagate_boilerplate_levels(elements: list[Element]) -> dict[Element | None, int]:
    levels: dict[Element | None, int] = {None: CONTENT}
    for element in elements:
        levels[element] = max(element.furniture, levels[element.parent])
    return levels


def _unflag_article_wrappers(
    parser: _BlockParser, levels: dict[Element | None, int]
) -> bool:
    """Reclassify article wrappers, such as a page-wide form, as content. Return whether any were found."""
    landmarks = [
        elem
        for elem in parser.elements
        if elem.tag in ("main", "h1") and levels[elem] < CERTAIN
    ]
    wrappers = []
    for tag in ("main", "h1"):
        if best := min(
            (elem for elem in landmarks if elem.tag == tag),
            key=levels.get,
            default=None,
        ):
            wrappers += [element for element in best.lineage() if element.furniture]
    if not landmarks:
        content_chars = sum(
            len(text.strip())
            for _, element, text in parser.nodes
            if not levels[element]
        )
        if not content_chars:
            wrappers += [
                elem
                for elem in parser.elements
                if elem.tag == "form" and elem.parent is parser.elements[0]
            ]
        if content_chars <= STRAY_CHARS:
            wrappers += _find_layout_wrappers(parser.elements, levels)
    for element in wrappers:
        element.furniture = CONTENT
    return bool(wrappers)


def _find_layout_wrappers(
    elements: list[Element], levels: dict[Element | None, int]
) -> list[Element]:
    """Return the flagged forms and layout containers (e.g. ``layout-sidebar``) enclosing the first article element."""
    unflagged = (
        elem for elem in elements if not elem.furniture and levels[elem] < CERTAIN
    )
    article = next(
        (elem for elem in unflagged if elem.tag == "article" or elem.is_named_article),
        elements[0],
    )
    ancestors = (elem for elem in article.lineage() if elem.furniture)
    return [
        elem
        for elem in ancestors
        if elem.tag == "form" or LAYOUT_WORDS.intersection(_tokenize_names(elem.name))
    ]


def _classify_boilerplate(tag: str, attributes: dict[str, str], parent: Element) -> int:
    if tag in BOILERPLATE_TAGS:
        return CERTAIN
    words = {tag}
    if attributes:
        hidden = "hidden" in attributes or INVISIBLE_STYLE.search(
            attributes.get("style", "")
        )
        if hidden or attributes.get("role") in BOILERPLATE_ROLES:
            return CERTAIN
        # Ignore heading ids, which usually just repeat the heading text.
        element_id = "" if tag in HEADING_TAGS else attributes.get("id", "")
        words.update(_tokenize_names(f"{attributes.get('class', '')} {element_id}"))
    if words & HEADER_WORDS and not (
        parent.in_article or parent.is_named_article or words & ARTICLE_WORDS
    ):
        return LIKELY if parent.in_main else CERTAIN
    return (
        LIKELY
        if words & BOILERPLATE_WORDS or (tag == "article" and parent.in_article)
        else CONTENT
    )


class _BlockParser(HTMLParser):
    """Collects ``elements`` (parents first) and text ``nodes`` as (segment index, element, text) tuples."""

    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element("body")]
        self.nodes: list[tuple[int, Element, str]] = []
        self._current = self.elements[0]
        self._open: Counter[str] = Counter()
        self._stretch = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if _is_block(tag):
            self._stretch += 1
            while (
                (open_tag := self._current.own_block.tag) == "p"
                or open_tag in HEADING_TAGS
                or open_tag in IMPLICIT_CLOSE_TAGS.get(tag, ())
            ):
                self.handle_endtag(open_tag)
            parent_block = self._current.own_block
            parent_block.opens_with = parent_block.opens_with or tag
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        attributes = {name: value or "" for name, value in attrs}
        parent = self._current
        self._current = Element(
            tag,
            attributes.get("class") or attributes.get("id", ""),
            parent,
            parent.own_block,
            _classify_boilerplate(tag, attributes, parent),
            in_link=parent.in_link or (tag == "a" and "href" in attributes),
            in_article=parent.in_article or tag == "article",
            in_main=parent.in_main or tag == "main" or attributes.get("role") == "main",
        )
        self.elements.append(self._current)
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open[tag]:
            closed, self._current = self._current, self._current.parent
            self._open[closed.tag] -= 1
            self._stretch += _is_block(closed.tag)
            closed.end = self._stretch
            if closed.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        self.nodes.append((self._stretch, self._current, data))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![`` as a comment, as browsers do. The base class would raise on an unknown keyword."""
        return self.parse_bogus_comment(i, report)
