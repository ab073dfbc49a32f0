"""Extract the main text of web pages using their line-block distribution.

Stripping the markup turns a page into a list of lines, with blank lines in place of layout elements.
Text density, the text length summed over a sliding window of lines, rises sharply where the article
begins and drops to zero where it ends; the lines in between are kept (Chen Xin, "General Web Page Text
Extraction Based on the Line-Block Distribution Function"). Link text does not count towards density,
and lines marked up as boilerplate (navigation, ads, comments and so on) are removed.

Each page is processed independently in linear time, so the plan is a single scan with no shuffle.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.batches import make_chunked_udf, text_of
from spendlens.llm.html_lines import (
    ARTICLE,
    CLUTTER,
    LAYOUT_TAGS,
    MAIN,
    PLAIN,
    Element,
    Page,
)


@dataclass(frozen=True)
class LineBlockParams:
    """Window size and density thresholds for detecting main text.

    A region counts as dense if one of its windows reaches ``surge_chars`` (or the largest region's peak,
    if that is lower), and it has at least ``min_share`` times as much text as the largest region.
    """

    window: int = 3
    surge_chars: int = 80
    min_share: float = 0.3


def extract_main_text(
    pages: DataFrame,
    blocks: LineBlockParams = LineBlockParams(),
    html_col: str = "html",
) -> DataFrame:
    """Add each page's main ``text`` and its length in code points, ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are
    joined with newlines in page order. A null, empty or boilerplate-only page yields an empty string;
    a truncated page yields the text available. Duplicate rows each get the same text.
    """
    extract_udf = make_chunked_udf(
        partial(_extract_text_batch, blocks=blocks), "string"
    )
    return pages.withColumn("text", extract_udf(text_of(html_col))).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def _extract_text_batch(pages: pa.Array, blocks: LineBlockParams) -> pa.Array:
    return pa.array(
        [extract_page_text(html, blocks) for html in pages.to_pylist()], pa.string()
    )


def extract_page_text(html: str, blocks: LineBlockParams = LineBlockParams()) -> str:
    """Return the main text of a single page."""
    page = Page(html)
    weights = _weights(page)
    is_headline = _nesting_depths(
        page, (element for element in page.elements if element.tag == "h1")
    )
    content_elements = _find_content_elements(page, weights, is_headline)
    if content_elements:
        in_content = _nesting_depths(page, content_elements)
        keep_mask = (
            in_content
            if any(map(min, in_content, is_headline))
            else map(max, in_content, is_headline)
        )
        weights = [weight if keep else 0 for weight, keep in zip(weights, keep_mask)]
    boxes = _find_layout_boxes(page, weights)
    regions = _find_density_regions(
        weights,
        _count_blank_lines(page, boxes, content_elements, blocks.window),
        blocks.window,
    )
    main_regions = (
        _select_main_regions(page, regions, boxes, is_headline, blocks)
        if regions
        else []
    )
    return "\n".join(
        page.lines[line] for region in main_regions for line in region.lines
    )


@dataclass
class _DensityRegion:
    """A run of lines with nonzero text density, along with its peak density and total weight."""

    lines: list[int] = field(default_factory=list)
    peak: int = 0
    mass: int = 0


def _find_density_regions(
    weights: list[int], blank_counts: list[int], window_size: int
) -> list[_DensityRegion]:
    """Group weighted lines into regions with a sliding window, inserting ``blank_counts`` zeros before each line."""
    regions = []
    window = deque([0], maxlen=window_size)
    for line, weight in enumerate(weights):
        window.extend([0] * blank_counts[line])
        if weight:
            if sum(window) == 0:
                regions.append(_DensityRegion())
            window.append(weight)
            regions[-1].lines.append(line)
            regions[-1].peak = max(regions[-1].peak, sum(window))
            regions[-1].mass += weight
    return regions


def _select_main_regions(
    page: Page,
    regions: list[_DensityRegion],
    boxes: list[Element],
    is_headline: list[int],
    blocks: LineBlockParams,
) -> list[_DensityRegion]:
    """Select dense regions, the headline's region, and those separated from the largest only by an embedded box.

    They must lie within the smallest element enclosing the largest region and the preceding headline.
    """
    largest = max(regions, key=lambda region: region.mass)
    depths = _nesting_depths(page, boxes)
    first_line = largest.lines[0]
    last_line = largest.lines[-1]
    headline = max(
        (
            line
            for region in regions
            for line in region.lines
            if is_headline[line] and line <= last_line
        ),
        default=None,
    )
    parent_box = _find_enclosing_element(page, boxes, first_line, last_line)
    if headline is None:
        scope = _find_enclosing_element(
            page,
            (element for element in page.elements if element.role == MAIN),
            first_line,
            last_line,
        )
    else:
        scope = _find_enclosing_element(
            page, boxes, min(headline, first_line), last_line
        )

    def is_main(region: _DensityRegion) -> bool:
        line = region.lines[0]
        is_dense = (
            region.peak >= min(blocks.surge_chars, largest.peak)
            and region.mass >= blocks.min_share * largest.mass
        )
        is_continuation = (
            parent_box.first_line <= line < parent_box.end_line
            and depths[line] == depths[first_line]
        )
        in_scope = scope.first_line <= line < scope.end_line
        return in_scope and (
            is_dense
            or is_continuation
            or headline in region.lines
            or scope.role == MAIN
        )

    return list(filter(is_main, regions))


def _find_enclosing_element(
    page: Page, elements: Iterable[Element], first_line: int, last_line: int
) -> Element:
    """Return the innermost of ``elements`` that encloses both lines, falling back to the whole page."""
    enclosing = (
        element
        for element in elements
        if element.first_line <= first_line and last_line < element.end_line
    )
    return next(enclosing, Element("html", PLAIN, 0, len(page.lines)))


def _weights(page: Page) -> list[int]:
    """Return each line's non-link character count (at least 1), or 0 for boilerplate and menu lines."""
    non_link_chars = [
        max(len(line) - link_chars, 1)
        for line, link_chars in zip(page.lines, page.link_chars)
    ]
    char_cumsum = [0, *accumulate(non_link_chars)]
    landmark_depths = _nesting_depths(
        page, (element for element in page.elements if element.tag in ("h1", "main"))
    )
    landmark_cumsum = [0, *accumulate(landmark_depths)]

    def is_boilerplate(element: Element) -> bool:
        # A form or "has-sidebar" box enclosing the headline and most of the text is a wrapper, not boilerplate.
        wraps_page = (
            _sum_within_element(landmark_cumsum, element)
            and 2 * _sum_within_element(char_cumsum, element) > char_cumsum[-1]
        )
        return element.role == CLUTTER and not (
            wraps_page and element.tag in (*LAYOUT_TAGS, "form")
        )

    boilerplate_mask = _nesting_depths(page, filter(is_boilerplate, page.elements))
    # Only consecutive link-heavy lines count as a menu; an isolated one is part of the surrounding text.
    link_mask = [
        False,
        *(
            not excluded and 3 * n_chars < len(line)
            for excluded, n_chars, line in zip(
                boilerplate_mask, non_link_chars, page.lines
            )
        ),
        False,
    ]
    menu_mask = (
        current and (before or after)
        for before, current, after in zip(link_mask, link_mask[1:], link_mask[2:])
    )
    return [
        0 if excluded or in_menu else weight
        for weight, excluded, in_menu in zip(
            non_link_chars, boilerplate_mask, menu_mask
        )
    ]


def _find_content_elements(
    page: Page, weights: list[int], is_headline: list[int]
) -> list[Element]:
    """Return the elements marked up as the article, falling back to those marked up as main content.

    Articles with no headline and only a small share of the page's text are ignored as teasers.
    """
    weight_cumsum = [0, *accumulate(weights)]
    headline_cumsum = [0, *accumulate(map(min, weights, is_headline))]
    candidates = [
        element
        for element in page.elements
        if element.role in (ARTICLE, MAIN)
        and _sum_within_element(weight_cumsum, element)
    ]
    articles = [element for element in candidates if element.role == ARTICLE]
    if articles_with_headline := [
        article for article in articles if _sum_within_element(headline_cumsum, article)
    ]:
        return articles_with_headline
    article_weight = sum(
        weight
        for weight, inside in zip(weights, _nesting_depths(page, articles))
        if inside
    )
    return (
        articles
        if 4 * article_weight > weight_cumsum[-1]
        else [element for element in candidates if element.role == MAIN]
    )


def _find_layout_boxes(page: Page, weights: list[int]) -> list[Element]:
    """Return the layout elements that separate text, excluding table cells and boxes used as paragraphs."""
    weight_cumsum = [0, *accumulate(weights)]
    text_line_cumsum = [0, *accumulate(weight > 0 for weight in weights)]
    layout_elements = (
        element
        for element in page.elements
        if element.tag in LAYOUT_TAGS and _sum_within_element(weight_cumsum, element)
    )
    boxes = [
        element
        for element in layout_elements
        if element.tag != "section" or element.role != PLAIN
    ]

    def is_paragraph(box: Element) -> bool:
        return box.role == PLAIN and _sum_within_element(text_line_cumsum, box) == 1

    paragraph_weights = [
        weight
        for weight, inside in zip(
            weights, _nesting_depths(page, filter(is_paragraph, boxes))
        )
        if inside
    ]
    has_boxed_paragraphs = (
        4 * (sum(paragraph_weights) - max(paragraph_weights, default=0))
        > weight_cumsum[-1]
        and 2 * sum(paragraph_weights) > weight_cumsum[-1]
    )
    return [
        box
        for box in boxes
        if not (is_paragraph(box) and (has_boxed_paragraphs or box.tag == "td"))
    ]


def _count_blank_lines(
    page: Page, boxes: list[Element], content_elements: list[Element], window_size: int
) -> list[int]:
    """Count the blank lines that box boundaries insert before each line. Articles are never split."""
    blank_counts = [0] * (len(page.lines) + 1)
    for box in boxes:
        blank_counts[box.first_line] = blank_counts[box.end_line] = window_size
    article_interiors = (
        Element(element.tag, element.role, element.first_line + 1, element.end_line)
        for element in content_elements
        if element.role == ARTICLE
    )
    return [
        0 if inside else count
        for count, inside in zip(blank_counts, _nesting_depths(page, article_interiors))
    ]


def _nesting_depths(page: Page, elements: Iterable[Element]) -> list[int]:
    """Count how many of ``elements`` enclose each line."""
    deltas = [0] * (len(page.lines) + 1)
    for element in elements:
        deltas[element.first_line] += 1
        deltas[element.end_line] -= 1
    return list(accumulate(deltas[:-1]))


def _sum_within_element(running_totals: list[int], element: Element) -> int:
    return running_totals[element.end_line] - running_totals[element.first_line]
