"""Main text extraction from HTML using two-pass, rule-based block classification (based on Pomikálek, 2011)."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from snaplake.llm.columns import make_text_udf, expand_struct
from snaplake.llm.html_blocks import HEADING_TAGS, Block, Element, parse_blocks
from snaplake.llm.stop_words import STOP_WORDS

# CONTENT and BOILERPLATE are decided in the first pass; LIKELY and SHORT are resolved in the second.
CONTENT = "content"
BOILERPLATE = "boilerplate"
LIKELY = "likely"
SHORT = "short"


@dataclass(frozen=True)
class BlockThresholds:
    """First-pass thresholds. Lengths are in characters; densities are fractions of words or characters."""

    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.1
    high_stop_density: float = 0.2
    max_link_density: float = 0.5
    stop_words: frozenset[str] = STOP_WORDS


def extract_main_text(
    pages: DataFrame, thresholds: BlockThresholds = BlockThresholds()
) -> DataFrame:
    """Add a ``text`` column with the content blocks of ``html``, one per line in document order. Does not shuffle.

    Character references are decoded and whitespace within a block is collapsed. Null, empty or boilerplate-only pages
    yield an empty string. Rows are processed independently, so duplicates get the same text.
    """
    return expand_struct(
        pages,
        struct(
            make_text_udf(lambda html: html_to_main_text(html, thresholds), "string")(
                "html"
            ).alias("text")
        ),
    )


def html_to_main_text(
    html: str, thresholds: BlockThresholds = BlockThresholds()
) -> str:
    blocks, elements = parse_blocks(html)
    boilerplate_elements, articles = _find_regions(blocks, elements)
    blocks = _drop_boilerplate_blocks(blocks, boilerplate_elements, articles)
    labels = [_classify_block(block, thresholds, bool(articles)) for block in blocks]
    if not articles:
        labels = _promote_likely_content(blocks, labels, thresholds)
    # When labeling the first and last blocks, treat article boundaries as content and page boundaries as boilerplate.
    labels = _propagate_labels(
        blocks, labels, border=CONTENT if articles else BOILERPLATE
    )
    return "\n".join(
        block.text for block, label in zip(blocks, labels) if label == CONTENT
    )


def _find_regions(
    blocks: Sequence[Block], elements: Sequence[Element]
) -> tuple[set[Element], set[Element]]:
    """Return the page's boilerplate elements and article containers, ignoring misleading markup.

    Some sites wrap the whole page in a form or give the body the class "sidebar", so an element that contains both the
    headline and most of the text is not treated as boilerplate. An article container counts only if it has the
    headline or at least half as much text as the largest region.
    """
    non_link_chars = Counter()
    headline_containers = {
        block.element for block in blocks if block.element.tag == "h1"
    }
    for block in blocks:
        non_link_chars[block.element] += (
            0
            if block.element in headline_containers
            else len(block.text) * (1 - block.link_density)
        )
    for element in reversed(elements[1:]):
        non_link_chars[element.parent] += non_link_chars[element]
        if element in headline_containers:
            headline_containers.add(element.parent)

    root, boilerplate_elements = elements[0], set()
    for element in elements[1:]:
        has_most_text = 2 * non_link_chars[element] > non_link_chars[root]
        is_page_wrapper = element.tag in ("html", "body") or (
            element in headline_containers and has_most_text
        )
        is_headline = (
            element.tag == "h1"
            and element.article
            and element.article not in boilerplate_elements
        )
        if (
            element.parent in boilerplate_elements
            or (element.furniture and not is_page_wrapper)
        ) and not is_headline:
            boilerplate_elements.add(element)

    chars_by_article = Counter()
    articles_with_headline = set()
    for block in blocks:
        if block.element not in boilerplate_elements:
            chars_by_article[block.element.article] += len(block.text) * (
                1 - block.link_density
            )
            if block.element.tag == "h1":
                articles_with_headline.add(block.element.article)
    max_chars = max(chars_by_article.values(), default=0)
    articles = {
        article
        for article, chars in chars_by_article.items()
        if article in articles_with_headline or 2 * chars >= max_chars
    }
    return boilerplate_elements, articles - {None}


def _drop_boilerplate_blocks(
    blocks: Sequence[Block], boilerplate_elements: set[Element], articles: set[Element]
) -> list[Block]:
    """Drop the blocks excluded by the markup and recompute ``shared_depth`` between the remaining ones."""
    remaining, shared_depth = [], 0
    for block in blocks:
        shared_depth = min(shared_depth, block.shared_depth)
        if block.element not in boilerplate_elements and (
            not articles or block.element.article in articles
        ):
            remaining.append(
                Block(block.text, block.link_density, block.element, shared_depth)
            )
            shared_depth = block.element.depth
    return remaining


def _classify_block(block: Block, thresholds: BlockThresholds, in_article: bool) -> str:
    """Assign the first-pass label. Low stop-word density is inconclusive in an article: it may be a table or list."""
    if block.link_density > thresholds.max_link_density and not (
        in_article and block.element.tag == "h1"
    ):
        return BOILERPLATE
    if len(block.text) < thresholds.short_length:
        return BOILERPLATE if "©" in block.text and not in_article else SHORT
    words = block.text.lower().split()
    stop_density = sum(map(thresholds.stop_words.__contains__, words)) / len(words)
    if (
        stop_density >= thresholds.high_stop_density
        and len(block.text) >= thresholds.long_length
    ):
        return CONTENT
    return (
        LIKELY
        if stop_density >= thresholds.low_stop_density or in_article
        else BOILERPLATE
    )


def _promote_likely_content(
    blocks: Sequence[Block], labels: Sequence[str], thresholds: BlockThresholds
) -> list[str]:
    """Recover content on pages without article markup.

    Promotes LIKELY blocks if no block is CONTENT, then reclassifies boilerplate paragraphs that are siblings of a
    content paragraph as if they were inside an article.
    """
    if CONTENT not in labels:
        labels = [CONTENT if label == LIKELY else label for label in labels]
    content_groups = {
        (block.element.parent, block.element.tag)
        for block, label in zip(blocks, labels)
        if label == CONTENT
    }
    return [
        (
            _classify_block(block, thresholds, in_article=True)
            if label == BOILERPLATE
            and block.element.tag == "p"
            and (block.element.parent, "p") in content_groups
            else label
        )
        for block, label in zip(blocks, labels)
    ]


def _propagate_labels(
    blocks: Sequence[Block], labels: Sequence[str], border: str
) -> list[str]:
    """Run the second pass, labeling each undecided block from its nearest decided neighbors.

    Inside an article, only short blocks between two boilerplate blocks are dropped. Elsewhere, if the neighbors
    disagree, the one closer in the DOM tree wins. Ties resolve to content for LIKELY blocks and headings above content.
    """
    shared_depths = [block.shared_depth for block in blocks]
    prev_neighbors = _find_previous_decided_labels(labels, shared_depths, border)
    next_neighbors = _find_previous_decided_labels(
        labels[::-1], [0, *shared_depths[:0:-1]], border
    )[::-1]
    final_labels = []
    for block, label, (prev_label, prev_depth), (next_label, next_depth) in zip(
        blocks, labels, prev_neighbors, next_neighbors
    ):
        if label in (CONTENT, BOILERPLATE):
            final_labels.append(label)
        elif border == CONTENT:
            final_labels.append(
                CONTENT
                if label == LIKELY or CONTENT in (prev_label, next_label)
                else BOILERPLATE
            )
        elif prev_label == next_label or prev_depth != next_depth:
            final_labels.append(prev_label if prev_depth > next_depth else next_label)
        else:
            is_content_heading = (
                block.element.tag in HEADING_TAGS and next_label == CONTENT
            )
            final_labels.append(
                CONTENT if label == LIKELY or is_content_heading else BOILERPLATE
            )
    return final_labels


def _find_previous_decided_labels(
    labels: Sequence[str], shared_depths: Sequence[int], border: str
) -> list[tuple[str, int]]:
    """For each block, return the previous decided block's label and the depth of their lowest common ancestor."""
    neighbors, prev_label, depth = [], border, 0
    for label, shared_depth in zip(labels, shared_depths):
        depth = min(depth, shared_depth)
        neighbors.append((prev_label, depth))
        if label in (CONTENT, BOILERPLATE):
            prev_label, depth = label, float("inf")
    return neighbors
