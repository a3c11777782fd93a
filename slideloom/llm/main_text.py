"""Extract the article text blocks from a page, given which of its subtrees recur across pages on the same host."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from itertools import accumulate
from typing import NamedTuple

from slideloom.llm.html_tree import PROSE_TAGS, Element, Page

# Tags that mark parts of an article rather than its container.
_CONTENT_PART_TAGS = PROSE_TAGS | frozenset(
    "caption dd dl dt figcaption figure header hgroup li ol section table tbody td tfoot th thead tr ul".split()
)
# Weight multipliers for a container that is marked up as the content, and for one that contains the headline.
_DECLARED, _HEADED = 2, 4
# Weight multiplier for text outside paragraphs, and the minimum for recurring text in a container boosted as above.
_LOOSE_TEXT, _RECURRING_TEXT = 0.5, 0.1
# Article elements weighing less than this fraction of the best one are treated as teasers or comments.
_SECONDARY_ARTICLE_RATIO = 0.25


class _ArticleSelection(NamedTuple):
    """The root elements of the article, and whether the markup declares them to be the only content."""

    tops: set[Element]
    is_declared: bool


def extract_article_blocks(
    page: Page, doc_freqs: Mapping[int, float], article_threshold: float
) -> tuple[list[str], int]:
    """Return the article's text blocks and the number of characters removed as template.

    `doc_freqs` maps each recurring subtree's key to the fraction of the host's pages that contain it. The article is
    the container with the most non-recurring text. Outside it, every recurring subtree is template. Inside it, a
    subtree's frequency must reach `article_threshold`, because articles quote and repeat each other. Markup heuristics
    then remove boilerplate that recurrence cannot detect, such as comments, rotating ads or menus on single-page hosts.
    """
    count_chars = _make_range_sum(map(len, page.blocks))
    with_h1 = _with_ancestors(
        page, {element for element in page.elements if element.tag == "h1"}
    )
    boilerplate = _find_boilerplate(page, count_chars, with_h1)
    roots, is_declared = _select_article(page, boilerplate, doc_freqs)
    ancestors = _with_ancestors(page, roots)
    boilerplate |= _with_descendants(
        page,
        {e for e in page.elements if roots and e.role == "article"}
        - ancestors
        - with_h1,
    )
    article = _with_descendants(page, roots) - boilerplate

    recurring = [element for element in page.elements if element.key in doc_freqs]
    inner_template = {
        element
        for element in recurring
        if element in article and doc_freqs[element.key] >= article_threshold
    }
    n_article_chars = sum(
        len(block)
        for block, owner in zip(page.blocks, page.owners, strict=True)
        if owner in article
    )
    if (
        2
        * sum(
            count_chars(element)
            for element in inner_template
            if element.tag in PROSE_TAGS
        )
        > n_article_chars
    ):
        # Keep recurring paragraphs that make up most of the article, even if most of the host's pages duplicate them.
        inner_template -= _with_ancestors(
            page, {element for element in inner_template if element.tag in PROSE_TAGS}
        )
    template = _with_descendants(
        page, inner_template | (set(recurring) - ancestors - article)
    )

    article_blocks, n_template_chars = [], 0
    for block, link_chars, owner in zip(
        page.blocks, page.link_chars, page.owners, strict=True
    ):
        if owner in template:
            n_template_chars += len(block)
        elif owner in article or not (
            is_declared or owner in boilerplate or 2 * link_chars > len(block)
        ):
            article_blocks.append(block)
    return article_blocks, n_template_chars


def _make_range_sum(block_values: Iterable[float]) -> Callable[[Element], float]:
    """Return a function that sums `block_values` over an element's range of blocks."""
    prefix_sums = [0, *accumulate(block_values)]
    return lambda element: prefix_sums[element.end] - prefix_sums[element.first]


def _with_descendants(page: Page, roots: set[Element]) -> set[Element]:
    result = set(roots)
    for element in page.elements if roots else ():
        if element.parent in result:
            result.add(element)
    return result


def _with_ancestors(page: Page, elements: set[Element]) -> set[Element]:
    result = set(elements)
    for element in reversed(page.elements) if elements else ():
        if element in result:
            result.add(element.parent)
    return result


def _find_boilerplate(
    page: Page, count_chars: Callable[[Element], float], with_h1: set[Element]
) -> set[Element]:
    """Return all elements that the markup identifies as boilerplate.

    Forms and elements with boilerplate-like names are exempt if they wrap the page, meaning they contain the main
    element, or both the headline and most of the text. An element whose name is only a weak hint is also exempt if it
    contains prose and is inside the content. A header counts as content if it is inside the content, or contains the
    headline and has sibling paragraphs. An article nested in another article is treated as a comment.
    """
    by_role = {
        role: set()
        for role in (
            "article",
            "main",
            "header",
            "furniture",
            "likely furniture",
            "hinted",
            None,
        )
    }
    for element in page.elements:
        by_role[element.role].add(element)
    candidates = by_role["likely furniture"] | by_role["hinted"]
    large_candidates = {
        element
        for element in candidates
        if 2 * count_chars(element) > count_chars(page.elements[0])
    }
    wrappers = _with_ancestors(page, by_role["main"]) | (with_h1 & large_candidates)
    in_article = _with_descendants(page, by_role["article"])
    in_main = _with_descendants(page, by_role["main"])
    comments = {
        element
        for element in by_role["article"] - with_h1
        if element.parent in in_article
    }
    prose_divs = {
        element.parent
        for element in page.elements
        if element.tag == "p" and element.parent.tag == "div"
    }
    headers = {
        element
        for element in by_role["header"]
        if element.parent not in prose_divs or element not in with_h1
    }
    headers -= in_article | in_main | wrappers
    if by_role["hinted"]:
        count_link_chars = _make_range_sum(page.link_chars)
        content = (
            in_article
            | in_main
            | (with_h1 & {e for e in page.elements if e.tag in ("div", "section")})
        )
        with_prose = by_role["hinted"] & _with_ancestors(
            page, {element for element in page.elements if element.tag == "p"}
        )
        candidates -= {
            e
            for e in with_prose
            if e.parent in content and 2 * count_link_chars(e) < count_chars(e)
        }
    return _with_descendants(
        page, by_role["furniture"] | (candidates - wrappers) | headers | comments
    )


def _select_article(
    page: Page, boilerplate: set[Element], doc_freqs: Mapping[int, float]
) -> _ArticleSelection:
    """Select the container with the most page-specific text. Semantic tags and the headline only boost its weight.

    Text is attributed to its enclosing article element, falling back to the main element and then to the element that
    contains its paragraph, list or section.
    """
    containers: dict[Element, Element] = {}
    for element in page.elements:
        enclosing = containers.get(element.parent, element)
        is_part = enclosing.role in ("article", "main") or (
            element.tag in _CONTENT_PART_TAGS and element.role != "main"
        )
        containers[element] = (
            enclosing if is_part and element.role != "article" else element
        )

    h1_containers = {
        containers[element]
        for element in page.elements
        if element.tag == "h1" and element not in boilerplate
    }
    weights = Counter()
    for block, link_chars, owner in zip(
        page.blocks, page.link_chars, page.owners, strict=True
    ):
        if owner not in boilerplate and 2 * link_chars <= len(block):
            container = containers[owner]
            boost = (_DECLARED if container.role in ("article", "main") else 1) * (
                _HEADED if container in h1_containers else 1
            )
            novelty = max(
                1 - 2 * doc_freqs.get(owner.key, 0), _RECURRING_TEXT if boost > 1 else 0
            )
            weights[container] += (
                (len(block) - link_chars)
                * novelty
                * boost
                * (1 if owner.tag in PROSE_TAGS else _LOOSE_TEXT)
            )
    for best, best_weight in (+weights).most_common(1):
        if best.role == "article":
            candidates = (
                element
                for element, weight in weights.items()
                if weight >= _SECONDARY_ARTICLE_RATIO * best_weight
            )
            return _ArticleSelection(
                {element for element in candidates if element.role == "article"}, True
            )
        if best.tag in ("", "body"):
            return _ArticleSelection(_find_top_level_content(page, best), False)
        return _ArticleSelection({best}, best.role == "main")
    return _ArticleSelection(set(), False)


def _find_top_level_content(page: Page, body: Element) -> set[Element]:
    """Return the direct children of `body` that are paragraphs, or lists and tables with link density below 50%."""
    count_chars = _make_range_sum(map(len, page.blocks))
    count_link_chars = _make_range_sum(page.link_chars)
    children = (
        element
        for element in page.elements
        if element.parent is body and element.tag in _CONTENT_PART_TAGS
    )
    return {
        element
        for element in children
        if element.tag in PROSE_TAGS
        or 2 * count_link_chars(element) < count_chars(element)
    }
