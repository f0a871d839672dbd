"""Main-text extraction using tag-path ratios (based on Wu, Li, Hu and Wu, CIKM 2013).

Blocks that share a tag path from the root have the same role in a page, and article paths contain long,
punctuated text. For each page:

1. Aggregate text length and punctuation per path, and compute a ratio for each.
2. Fuse the ratios into a score. Penalize threads of entries with bylines, such as comments, and boost paths
   inside ``article``, ``main`` or the headline's container.
3. Smooth the scores over the path tree, so that headings, lists and captions inherit from the surrounding
   paragraphs.
4. Keep the blocks of every path that scores close to the maximum, unless they are mostly links.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from barwright.llm.arrays import split_text_batches
from barwright.llm.corpus import encode_utf8
from barwright.llm.html_blocks import HEADING_TAGS, Block, Element, extract_blocks

THRESHOLD = 0.5
SENTENCE_ENDS = ".!?。！？"
PUNCTUATION = SENTENCE_ENDS + ",;:、，；："
LANDMARK_BONUS = 8
# Score multiplier for text in the headline's container, keyed by headline tag.
HEADLINE_BONUS = {"h1": 8, "h2": 3}
# Maximum length of the byline that starts a thread entry, and the score multiplier for such entries.
BYLINE_CHARS, IN_THREAD = 60, 0.25
ENTRY_TAGS = {"div", "li", "article"}
TITLES = {"h1", "h2", "h3"}
SUBHEADINGS = HEADING_TAGS - {"h1"}
# Decay factors for scores propagating out of and into a layout container. There is no decay through other
# elements, or out of a container nested in the headline's container.
OUT_OF_BOX, INTO_BOX = 0.25, 0.7
# Unnamed containers up to this depth define the page layout, so each gets its own path. Deeper ones are
# distinguished by their first block-level tag.
LAYOUT_DEPTH = 3
SLICE_BYTES = 2**22


@dataclass(eq=False, repr=False)
class _PathNode:
    """A tag-path tree node, holding a representative element, the path's blocks and each element's first block."""

    example: Element
    parent: _PathNode | None = None
    depth: int = 0
    blocks: list[Block] = field(default_factory=list)
    openers: list[Block] = field(default_factory=list)
    in_thread: bool = False
    shut_out: bool = False
    beside_headline: bool = False
    in_story: bool = False
    is_box: bool = False
    score: float = 0.0

    def is_mostly_links(self) -> bool:
        return 2 * sum(block.link_chars for block in self.blocks) > sum(
            len(block.text) for block in self.blocks
        )

    def recurs_with_byline(self) -> bool:
        return (
            self.example.tag in ENTRY_TAGS
            and len(self.openers) > 1
            and all(map(_is_byline, self.openers))
        )


def extract_main_text(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Apply :func:`main_text` to each page's ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    Null HTML is treated as empty. Rows are processed independently, with no deduplication or shuffle.
    """
    html_df = pages.select("page_id", "url", encode_utf8("html").alias("text"))
    text_df = html_df.mapInArrow(
        partial(_extract_text_batches, threshold), html_df.schema
    )
    return text_df.withColumn("text", col("text").cast("string")).withColumn(
        "n_chars", length("text").cast("long")
    )


def main_text(html: str, threshold: float = THRESHOLD) -> str:
    """Return the blocks whose path scores at least ``threshold`` times the maximum, space-joined in document order."""
    blocks = extract_blocks(html)
    paths = _build_path_tree(blocks)
    _fuse_ratios(paths)
    _penalize_comment_threads(paths)
    headline = _find_headline(paths)
    _boost_landmarks(paths, headline)
    _smooth_scores(paths)
    min_score = threshold * max((path.score for path in paths), default=0)

    def is_content(path: _PathNode) -> bool:
        is_prose = path.example.tag in HEADING_TAGS or (
            path.example.tag == "p" and path.example.in_article
        )
        # Relax the cutoff for the headline, which is often just outside the article's container.
        cutoff_factor = (
            OUT_OF_BOX * INTO_BOX
            if path is headline and not path.is_mostly_links()
            else 1
        )
        return path.score >= min_score * cutoff_factor and (
            is_prose or not path.is_mostly_links()
        )

    selected = {
        block.element
        for path in paths
        if is_content(path) and not path.shut_out
        for block in path.blocks
    }
    return " ".join(block.text for block in blocks if block.element in selected)


def _extract_text_batches(
    threshold: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, SLICE_BYTES):
        texts = [
            main_text(html.decode(errors="replace"), threshold).encode()
            for html in batch["text"].to_pylist()
        ]
        yield batch.set_column(2, "text", pa.array(texts, pa.binary()))


def _build_path_tree(blocks: list[Block]) -> list[_PathNode]:
    """Return the tag paths to ``blocks``, parents first. Each step is a block tag, plus the name for containers."""
    nodes: dict[tuple, _PathNode] = {}
    path_by_element: dict[Element | None, _PathNode | None] = {None: None}
    for block in blocks:
        unvisited = [block.element]
        while unvisited[-1] not in path_by_element:
            unvisited.append(unvisited[-1].block)
        for element in reversed(unvisited[:-1]):
            parent = path_by_element[element.block]
            depth = parent.depth + 1 if parent else 0
            is_outer = (
                depth <= LAYOUT_DEPTH or element.tag == "td"
            ) and not element.in_article
            is_layout = is_outer and element.opens_with and not _is_linked_byline(block)
            name = (
                (element.name or (element if is_layout else element.opens_with))
                if element.is_box
                else ""
            )
            if (key := (parent, element.tag, name)) not in nodes:
                nodes[key] = _PathNode(element, parent, depth)
            path_by_element[element] = nodes[key]
            nodes[key].openers.append(block)
        path_by_element[block.element].blocks.append(block)
    return list(nodes.values())


def _count_landmarks(path: _PathNode) -> int:
    return path.example.in_article + path.example.in_main


def _fuse_ratios(paths: list[_PathNode]) -> None:
    """Score each path by combining its text length and punctuation ratios.

    Length is averaged per parent element, because article paragraphs share a parent while each comment has its own.
    """
    for path in paths:
        elements = {block.element for block in path.blocks}
        parents = {element.block for element in elements}
        # Treat containers that have direct text and repeat under the same parent as paragraphs.
        path.is_box = path.example.is_box and len(elements) == len(parents)
        if path.blocks:
            text = "".join(block.text for block in path.blocks)
            length_ratio = (
                len(text) - sum(block.link_chars for block in path.blocks)
            ) / len(parents)
            punctuation_ratio = sum(map(text.count, PUNCTUATION)) / len(path.blocks)
            path.score = length_ratio * math.sqrt(1 + punctuation_ratio)


def _penalize_comment_threads(paths: list[_PathNode]) -> None:
    """Lower the scores inside repeated elements that each start with a byline.

    If every byline is partly a link (e.g. to the author), the entries are treated as definite comments and
    excluded, along with their container if its only other content is a heading.
    """
    text_ancestors = _get_ancestors(
        path for path in paths if not all(map(_is_byline, path.blocks))
    )
    title_ancestors = _get_ancestors(
        path for path in paths if path.example.tag in ("h1", "h2", "main")
    )
    entries = {
        path for path in text_ancestors - title_ancestors if path.recurs_with_byline()
    }
    for path in paths[1:]:
        path.in_thread = path.parent in entries or path.parent.in_thread
        is_comment = path in entries and all(map(_is_linked_byline, path.openers))
        path.shut_out = is_comment or path.parent.shut_out
    content_paths = [
        path
        for path in paths
        if path.blocks and not path.shut_out and path.example.tag not in SUBHEADINGS
    ]
    threads = (
        {path.parent for path in entries if path.shut_out}
        - _get_ancestors(content_paths)
        - {*content_paths, *paths[:1]}
    )
    for path in paths[1:]:
        path.shut_out = path.shut_out or path in threads or path.parent.shut_out
        path.score *= 0 if path.shut_out else IN_THREAD if path.in_thread else 1


def _is_byline(block: Block) -> bool:
    return (
        len(block.text) <= BYLINE_CHARS
        and block.text[-1] not in SENTENCE_ENDS
        and block.element.tag not in TITLES
    )


def _is_linked_byline(block: Block) -> bool:
    return 0 < block.link_chars < len(block.text) and _is_byline(block)


def _get_ancestors(paths: Iterable[_PathNode]) -> set[_PathNode]:
    """Return all ancestors of the given paths."""
    ancestors: set[_PathNode] = set()
    for path in paths:
        while (path := path.parent) and path not in ancestors:
            ancestors.add(path)
    return ancestors


def _find_headline(paths: list[_PathNode]) -> _PathNode | None:
    """Find the article headline, as opposed to the site title.

    Prefer a heading inside a landmark, then the one whose container has the most text. Only ``h1`` headings are
    considered if the page has one that isn't a link. Otherwise, an ``h2`` also qualifies if it starts a container
    with a substantial share of the text.
    """
    subtree_scores = {path: path.score for path in paths}
    min_score = THRESHOLD * max(subtree_scores.values(), default=0)
    for path in reversed(paths[1:]):
        subtree_scores[path.parent] += subtree_scores[path]
    candidates = [path for path in paths if path.example.tag == "h1"]
    if all(path.is_mostly_links() for path in candidates):
        leading_h2s = (
            path
            for path in paths
            if path.example.tag == "h2" and path.parent.openers == path.blocks[:1]
        )
        candidates += [
            path for path in leading_h2s if subtree_scores[path.parent] >= min_score
        ]
    return max(
        candidates,
        key=lambda path: (
            _count_landmarks(path),
            path.depth > 1,
            subtree_scores[path.parent],
        ),
        default=None,
    )


def _boost_landmarks(paths: list[_PathNode], headline: _PathNode | None) -> None:
    """Boost scores inside ``article`` and ``main``, and in the headline's container unless it spans the whole page."""
    headline_parent = headline.parent if headline else None
    for path in paths[1:]:
        path.beside_headline = (
            path.parent is headline_parent or path.parent.beside_headline
        )
    has_outside_text = any(
        path.blocks and path is not headline_parent and not path.beside_headline
        for path in paths
    )
    for path in paths[1:]:
        path.beside_headline = path.beside_headline and (
            has_outside_text or headline_parent.depth > 1
        )
        parent_element = path.parent.example
        path.in_story = (
            path.parent.in_story
            or parent_element.in_article
            or parent_element.is_named_article
        )
        path.is_box &= not path.in_story
        if path is not headline or path.example.in_article:
            path.score *= LANDMARK_BONUS ** _count_landmarks(path)
            path.score *= (
                HEADLINE_BONUS[headline.example.tag] if path.beside_headline else 1
            )


def _smooth_scores(paths: list[_PathNode]) -> None:
    """Propagate scores up and then down the tree with decay, keeping the maximum at each path."""
    for path in reversed(paths[1:]):
        should_decay = path.is_box and not path.beside_headline
        path.parent.score = max(
            path.parent.score, path.score * (OUT_OF_BOX if should_decay else 1)
        )
    for path in paths[1:]:
        path.score = max(
            path.score, path.parent.score * (INTO_BOX if path.is_box else 1)
        )
