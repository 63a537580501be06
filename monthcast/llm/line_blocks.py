"""Extract the main text of web pages using the line-block distribution (Chen 2010).

With markup stripped, a page is a sequence of lines, with blank lines marking layout changes.
A line block is a sliding window of lines. Its total text length rises sharply where an article
begins and drops to zero where it ends, while staying low for menus and link lists.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby, takewhile
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.llm.markup import Element, Line, parse_page_lines

# Score multiplier for a region with a headline, applied again inside main or article markup.
_EMPHASIS_WEIGHT = 4


@dataclass(frozen=True)
class LineBlockConfig:
    """Blocks of ``window`` lines, with a ``surge`` character threshold capped at the page's peak."""

    window: int = 3
    surge: int = 100

    def __post_init__(self) -> None:
        if min(self.window, self.surge) < 1:
            raise ValueError("the window and the surge level must be positive")

    def distribution(self, lengths: Sequence[int]) -> list[int]:
        """Return the total text length of each block, indexed by its first line."""
        prefix_sums = [0, *accumulate(lengths)]
        return [
            end - start for start, end in zip(prefix_sums, prefix_sums[self.window :])
        ]


class _DenseRegion(NamedTuple):
    """The lines between two zeros of the distribution, and their peak block length."""

    lines: list[Line]
    peak: int

    @property
    def length(self) -> int:
        return sum(line.length for line in self.lines)

    @property
    def has_headline(self) -> bool:
        return any(line.element.in_headline for line in self.lines)


def extract_main_text(
    pages: DataFrame, config: LineBlockConfig = LineBlockConfig()
) -> DataFrame:
    """Replace ``html`` with ``text``: the article's blocks in page order, joined by newlines.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and user comments are
    removed. Character references are decoded, and whitespace in a block is collapsed to one space.

    Null HTML and pages without an article produce an empty string. Pages of any length are parsed
    in full, in linear time, and malformed markup or UTF-8 is tolerated. If two regions score the
    same, the first is selected. Rows are processed independently, so duplicates give identical
    output, and empty input returns an empty DataFrame. Other columns pass through, but an existing
    ``text`` column is overwritten.
    """

    @F.arrow_udf("string")
    def extract_page_text(html_batch: pa.Array) -> pa.Array:
        decoded = (
            (raw_html.as_py() or b"").decode(errors="replace")
            for raw_html in html_batch
        )
        return pa.array([main_text(html, config) for html in decoded], pa.string())

    return pages.withColumn(
        "text", extract_page_text(F.col("html").cast("binary"))
    ).drop("html")


def main_text(html: str, config: LineBlockConfig = LineBlockConfig()) -> str:
    """Extract the article text around the highest-scoring dense region.

    The article continues across a gap if the same layout part resumes after it, or if an inset
    follows at the end of the article's container. A title immediately before the article is
    included if it stands alone or shares a container with the article.
    """
    regions = list(_find_dense_regions(parse_page_lines(html), config))
    if not regions:
        return ""
    title_indices = {
        i
        for i, region in enumerate(regions)
        if region.has_headline and len(region.lines) == 1
    }
    main_part = _select_main_region(regions, title_indices, config.surge).lines[0].part
    article_indices = [
        i for i, region in enumerate(regions) if region.lines[0].part == main_part
    ]
    lacks_title = not any(regions[i].has_headline for i in article_indices)
    first = article_indices[0]
    last = article_indices[-1]
    if (
        lacks_title
        and first
        and (
            first - 1 in title_indices
            or _is_title_of(regions[first - 1], regions[first])
        )
    ):
        first -= 1
    article_regions = [
        *regions[first : last + 1],
        *_find_trailing_insets(regions[last].lines[-1].box, regions[last + 1 :]),
    ]
    return "\n".join(line.text for region in article_regions for line in region.lines)


def _is_title_of(candidate: _DenseRegion, body: _DenseRegion) -> bool:
    """Return whether ``candidate`` is the title of ``body``, including any summary or byline."""
    title_box = candidate.lines[0].box
    body_box = body.lines[0].box
    return candidate.has_headline and any(
        box and box.encloses(body_box) for box in (title_box, title_box.outer)
    )


def _find_trailing_insets(
    box: Element, trailing_regions: Sequence[_DenseRegion]
) -> Iterator[_DenseRegion]:
    """Yield listings and notes at the end of a container, stopping at a repeated card layout."""
    card_counts = Counter(
        region.lines[0].part for region in trailing_regions if len(region.lines) > 1
    )
    return takewhile(
        lambda region: box.encloses(region.lines[0].box)
        and card_counts[region.lines[0].part] < 2,
        trailing_regions,
    )


def _find_dense_regions(
    lines: Sequence[Line], config: LineBlockConfig
) -> Iterator[_DenseRegion]:
    padding = [None] * config.window
    padded_lines: list[Line | None] = [*padding]
    for _, group in groupby(lines, attrgetter("box", "part")):
        padded_lines += [*group, *padding]
    block_lengths = config.distribution(
        [line.length if line else 0 for line in padded_lines]
    )
    gap_indices = [i for i, total in enumerate(block_lengths) if total == 0]
    for start, end in zip(gap_indices, gap_indices[1:]):
        if end > start + 1:
            yield _DenseRegion(
                padded_lines[start + config.window : end], max(block_lengths[start:end])
            )


def _select_main_region(
    regions: Sequence[_DenseRegion], title_indices: set[int], min_peak: int
) -> _DenseRegion:
    def get_weight(i: int) -> int:
        element = regions[i].lines[0].element
        is_main_content = element.in_main or element.article is not None
        return _EMPHASIS_WEIGHT ** (
            is_main_content + (regions[i].has_headline or i - 1 in title_indices)
        )

    weighted_peaks = [region.peak * get_weight(i) for i, region in enumerate(regions)]
    threshold = min(min_peak, max(weighted_peaks))
    candidates = (i for i, peak in enumerate(weighted_peaks) if peak >= threshold)
    return regions[max(candidates, key=lambda i: regions[i].length * get_weight(i))]
