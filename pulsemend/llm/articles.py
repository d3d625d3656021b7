"""Article extraction from web pages using text-to-tag ratios.

Parser events are grouped into lines, one per text block. A line's ratio is its characters per tag,
excluding link text and elements marked up as boilerplate. The ratios are smoothed with a Gaussian
kernel and clustered into high and low; runs of high-ratio lines are the content regions. The
article is the element with the most text in those regions, which are then expanded to its
boundaries to retain short headings and closing lines.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import dropwhile, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pulsemend.llm.frames import add_computed_columns, text_column
from pulsemend.llm.page_lines import Element, Line, parse_lines

# Score multiplier for text in an element marked up as content, applied again under a headline.
_HINT_WEIGHT = 4
_OPENING_LINES = 4
# Minimum fraction of the top score for a similarly structured element to count as another section.
_SECTION_SHARE = 0.2


def extract_articles(
    pages: DataFrame, html: str = "html", smoothing: float = 1.0
) -> DataFrame:
    """Add a ``text`` column with each full page's article, its blocks separated by blank lines.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments
    are removed. Character references are decoded, and whitespace within a block, including a single
    ``<br>``, collapses to one space. ``smoothing`` is the kernel's standard deviation, in lines.

    Malformed or truncated markup is parsed on a best-effort basis. A null or empty page, or one
    without an article, yields an empty string. Pages are processed independently, so there is no
    shuffle and duplicate rows get identical text.
    """
    kernel = gaussian_kernel(smoothing)

    def extract_batch(sources: pa.Array) -> list[tuple[str]]:
        return [
            (extract_article_text(source, kernel),) for source in sources.to_pylist()
        ]

    return add_computed_columns(pages, text_column(html), extract_batch, "text string")


def extract_article_text(html: str, kernel: np.ndarray) -> str:
    """Extract the article text from a single page."""
    return "\n\n".join(
        line.text for line in _select_article_lines(parse_lines(html), kernel)
    )


def gaussian_kernel(sigma: float) -> np.ndarray:
    """Return a normalised Gaussian kernel truncated at three standard deviations."""
    if sigma <= 0:
        raise ValueError("the smoothing must be positive")
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return kernel / kernel.sum()


def detect_content_regions(ratios: np.ndarray, kernel: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the lines in the high cluster of the smoothed ratios.

    Ratios are log-scaled so that a single long paragraph does not form its own cluster. The
    threshold comes from k-means (k=2) with the low centroid fixed at 0, so that a page that is all
    content is not split.
    """
    radius = len(kernel) // 2
    smoothed = np.convolve(np.log1p(ratios), kernel)[radius : radius + len(ratios)]
    is_high = smoothed > 0
    while is_high.any():
        next_is_high = is_high & (smoothed >= smoothed[is_high].mean() / 2)
        if np.array_equal(next_is_high, is_high):
            break
        is_high = next_is_high
    return is_high


def _select_article_lines(lines: list[Line], kernel: np.ndarray) -> list[Line]:
    if not lines:
        return []
    ratios = np.array([line.prose / max(line.tags, 1) for line in lines])
    in_region = detect_content_regions(ratios, kernel)
    if not (content := np.flatnonzero(in_region & (ratios > 0)).tolist()):
        return []
    candidates = [
        i for i in range(len(lines)) if not _is_boilerplate(lines, i, in_region)
    ]
    containers = _find_article_containers(lines, content, candidates)
    in_container = np.zeros(len(lines), bool)
    for container in containers:
        in_container[container.first_line : container.end_line] = True
    # Skip nested articles, which are reader comments or teasers.
    contained = [
        i
        for i in candidates
        if in_container[i] and lines[i].box.article is containers[0].article
    ]

    # Expand the regions to the boundaries of the boxes they overlap, but not to the whole page.
    content_boxes = set(containers)
    if not containers[0].is_page:
        content_boxes.update(lines[i].box for i in content if in_container[i])
    extent = [i for i in contained if lines[i].box in content_boxes]
    body = [
        i for i in contained if i <= extent[-1] and (i >= extent[0] or lines[i].heads)
    ]
    return [lines[i] for i in _find_opening_lines(lines, candidates, body) + body]


def _find_article_containers(
    lines: list[Line], content: list[int], candidates: list[int]
) -> list[Element]:
    """Return the article's container element, or its sections in descending order of score."""
    after_h1 = {
        lines[j].box for i, j in pairwise(candidates) if lines[i].element.tag == "h1"
    }
    scores, shapes = Counter(), defaultdict(Counter)
    for line in (lines[i] for i in content):
        box = line.box
        scores[box] += line.prose * _HINT_WEIGHT ** (
            bool(box.article) + (box in after_h1)
        )
        shapes[box][line.element.shape] += line.prose
    [(best_box, best_score)] = scores.most_common(1)
    if best_box.article and best_box.article.tag == "article":
        return [best_box.article]
    [(shape, _)] = shapes[best_box].most_common(1)
    min_score = 0 if best_box.is_named else _SECTION_SHARE * best_score
    return [
        box
        for box, score in scores.most_common()
        if shape in shapes[box] and score >= min_score
    ]


def _find_opening_lines(
    lines: list[Line], candidates: list[int], body: list[int]
) -> list[int]:
    """Return the line indices of the headline and lead if they appear shortly before the body."""
    if any(lines[i].element.tag == "h1" for i in body):
        return []
    preceding = [i for i in candidates if i < body[0]][-_OPENING_LINES:]
    return list(dropwhile(lambda i: lines[i].element.tag != "h1", preceding))


def _is_boilerplate(lines: list[Line], i: int, in_region: np.ndarray) -> bool:
    """Check if a line is marked-up boilerplate or links, except an isolated link within content."""
    line = lines[i]
    if line.element.is_furniture or not line.is_links:
        return line.element.is_furniture
    context = [
        other
        for other in lines[max(i - 1, 0) : i + 2]
        if not other.element.is_furniture
    ]
    is_link_list = line.links > 1 or sum(other.is_links for other in context) > 1
    return is_link_list or not (in_region[i] or line.heads)
