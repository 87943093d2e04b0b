"""Locate a page's main content, hash candidate template subtrees, and extract the text without boilerplate."""

from __future__ import annotations

from collections import Counter
from collections.abc import Container, Iterable
from itertools import accumulate, compress
from typing import NamedTuple

from ballast.llm.html_tree import (
    BLOCK_END,
    Element,
    Page,
    TextFragment,
    hash_text,
    is_block,
)

# Pages are duplicates if they differ only in blocks shorter than this, such as dates and counters.
_MIN_INFORMATIVE_WORDS = 5
# If a larger fraction of an article (or of a page without one) recurs, it is a near-duplicate, not a template.
_MAX_TEMPLATE_OF_ARTICLE = 0.5
_MAX_TEMPLATE_OF_PAGE = 0.8
# A form with this much prose in one block may be a wrapper around the main content.
_MIN_MAIN_CONTENT_CHARS = 200
_ROOT_TAGS = ("", "html", "body")


class SubtreeHashes(NamedTuple):
    """Distinct content and structure (shape) hashes of a page's blocks, outside and inside its main content."""

    content_beside: list[int]
    content_within: list[int]
    shapes_beside: list[int]
    shapes_within: list[int]


class _FragmentRange(NamedTuple):
    first: int
    last: int


class _MainContent(NamedTuple):
    """The location of a page's main content.

    ``marked`` holds the elements identified by semantic markup. ``sure`` and ``likely`` hold the ranges
    that definitely and probably belong to the main content. ``block`` is its densest container, and is
    not set when the main content consists of articles.
    """

    marked: list[Element]
    sure: list[Element | _FragmentRange]
    likely: list[Element | _FragmentRange]
    block: Element | None = None


class PageLayout:
    """The layout of one page of a host. If ``use_markup`` is false, tags, roles and names never flag boilerplate."""

    def __init__(self, html: str, host: str = "", use_markup: bool = True) -> None:
        self._page = Page(html)
        self._host = hash_text(host)
        self._use_markup = use_markup
        self._blocks = list(filter(is_block, self._page.elements))
        self._clutter = self._marked_clutter() if use_markup else []
        self._prose = self._prose_outside(self._clutter)
        self._story = self._locate(self._prose)

    def subtrees(self) -> SubtreeHashes:
        """Return the subtree hashes, each salted with the host.

        A shape that occurs both inside and outside the main content counts as inside.
        """
        shapes_inside = {
            element.shape ^ self._host for element in self._touching(self._story.likely)
        }
        shapes_outside = {
            element.shape ^ self._host for element in self._blocks
        } - shapes_inside
        content_hashes = set(), set()
        for element in self._blocks:
            content_hashes[self._is_within(element)].add(self._content(element))
        return SubtreeHashes(
            *map(sorted, (*content_hashes, shapes_outside, shapes_inside))
        )

    def identity(self) -> int:
        """Return a hash that is the same for near-duplicate pages."""
        blocks = list(
            filter(
                None,
                map(
                    str.split, self._shown(self._clutter, self._story).split(BLOCK_END)
                ),
            )
        )
        headline = [
            self._page.fragments[fragment.at]
            for fragment in self._prose
            if fragment.is_headline
        ]
        informative_blocks = [
            words for words in blocks if len(words) >= _MIN_INFORMATIVE_WORDS
        ]
        return hash_text(
            " ".join(map(" ".join, [headline, *(informative_blocks or blocks)]))
        )

    def main_text(self, template_hashes: Container[int] = ()) -> str:
        """Extract the text, removing template subtrees and then boilerplate identified by markup.

        Recurring content is removed first. The main content is then located again, and its blocks are
        exempt from removal by shape.
        """
        recurring = [
            element
            for element in self._blocks
            if self._content(element) in template_hashes
        ]
        main_content = (
            self._locate(self._prose_outside([*self._clutter, *recurring]))
            if recurring
            else self._story
        )
        protected = set(self._touching(main_content.sure))
        if recurring and self._is_near_copy(recurring):
            main_content = self._story
            main_blocks = set(self._touching(self._story.sure))
            recurring, protected = [
                element for element in recurring if element not in main_blocks
            ], protected | main_blocks
        recurring += [
            element
            for element in self._blocks
            if element not in protected
            and element.shape ^ self._host in template_hashes
        ]
        if not self._use_markup:
            main_content = main_content._replace(marked=[])
        return " ".join(self._shown([*recurring, *self._clutter], main_content).split())

    def _is_within(self, element: Element) -> bool:
        if self._story.block is None:
            return element.in_article or element.has_article
        return element.container is self._story.block

    def _content(self, element: Element) -> int:
        return element.digest ^ self._host ^ self._is_within(element)

    def _is_near_copy(self, recurring: list[Element]) -> bool:
        is_article = self._story.block is None
        recurring_mask = self._mask(recurring)
        prose = [
            fragment
            for fragment in self._prose
            if fragment.container.in_article or not is_article
        ]
        max_fraction = _MAX_TEMPLATE_OF_ARTICLE if is_article else _MAX_TEMPLATE_OF_PAGE
        return _size(
            fragment for fragment in prose if recurring_mask[fragment.at]
        ) > max_fraction * _size(prose)

    def _locate(self, prose: list[TextFragment]) -> _MainContent:
        """Locate the main content.

        Uses the articles if they contain the headline or the most prose, then falls back to ``<main>``,
        and finally to the densest block.
        """
        main_prose = [fragment for fragment in prose if fragment.container.in_main]
        other_article_prose = (
            fragment
            for fragment in prose
            if fragment.container.in_article and not fragment.container.in_main
        )
        is_in_main = bool(main_prose) and _size(main_prose) >= _size(
            other_article_prose
        )
        prose = main_prose if is_in_main else prose
        sizes = _sizes(prose)
        headlines = [fragment for fragment in prose if fragment.is_headline]
        max_non_article_size = max(
            (size for block, size in sizes.items() if not block.in_article), default=1
        )
        article_size = sum(size for block, size in sizes.items() if block.in_article)
        if article_size >= max_non_article_size or (
            headlines and all(fragment.container.in_article for fragment in headlines)
        ):
            articles = [
                element
                for element in self._page.elements
                if element.is_article and element.in_main >= is_in_main
            ]
            if articles:
                return _MainContent(articles, articles, articles)
        if not prose:
            return _MainContent([], [], [])

        block = max(sizes, key=sizes.get)
        if is_in_main:
            main_elements = [
                element for element in self._blocks if element.tag == "main"
            ]
            return _MainContent(main_elements, main_elements, main_elements, block)
        positions = [
            fragment.at
            for fragment in prose
            if fragment.container is block
            or _are_similar_containers(fragment.container, block)
        ]
        if (
            headline := [
                fragment for fragment in headlines if fragment.at <= positions[0]
            ][-1:]
            or headlines[:1]
        ):
            positions += [
                fragment.at
                for fragment in prose
                if fragment.container is headline[0].container
            ]
        if block.tag not in _ROOT_TAGS:
            positions += [block.first, block.last - 1]
        likely_positions = positions + [
            fragment.at
            for fragment in prose
            if 2 * sizes[fragment.container] >= sizes[block]
        ]
        return _MainContent(
            [],
            [_FragmentRange(min(positions), max(positions) + 1)],
            [_FragmentRange(min(likely_positions), max(likely_positions) + 1)],
            block,
        )

    def _marked_clutter(self) -> list[Element]:
        """Return the elements that markup flags as boilerplate, except forms or misnamed wrappers around the main content."""
        boilerplate = [element for element in self._page.elements if element.is_clutter]
        boilerplate_mask = self._mask(boilerplate)
        retained_prose = self._prose_outside(boilerplate)
        if any(
            fragment.container.in_article or fragment.container.in_main
            for fragment in retained_prose
        ):
            return boilerplate
        removed_prose = [
            fragment for fragment in self._page.prose if boilerplate_mask[fragment.at]
        ]
        sizes = _sizes(removed_prose)
        form_mask = self._mask(
            element for element in boilerplate if element.tag == "form"
        )
        needs_headline = any(fragment.is_headline for fragment in retained_prose)

        def is_main_content_candidate(fragment: TextFragment) -> bool:
            is_long_form_text = (
                form_mask[fragment.at]
                and sizes[fragment.container] >= _MIN_MAIN_CONTENT_CHARS
            )
            is_article = (
                fragment.container.in_article and not fragment.container.is_clutter
            )
            return (
                fragment.container.in_main
                or fragment.is_headline
                or (not needs_headline and (is_article or is_long_form_text))
            )

        block = max(
            (
                fragment.container
                for fragment in removed_prose
                if is_main_content_candidate(fragment)
            ),
            key=sizes.get,
            default=None,
        )
        wrappers = []
        is_in_main = block is not None and block.in_main
        while block is not None:
            wrappers += [block] * block.is_clutter
            block = block.parent
        non_wrappers = list(set(boilerplate).difference(wrappers))
        return (
            non_wrappers
            if is_in_main
            or _size(self._prose_outside(non_wrappers)) > 2 * _size(retained_prose)
            else boilerplate
        )

    def _mask(self, spans: Iterable[Element | _FragmentRange]) -> list[int]:
        """Return the number of spans that cover each fragment."""
        deltas = [0] * (len(self._page.fragments) + 1)
        for span in spans:
            deltas[span.first] += 1
            deltas[span.last] -= 1
        return list(accumulate(deltas))

    def _touching(self, spans: Iterable[Element | _FragmentRange]) -> list[Element]:
        prefix_sums = [0, *accumulate(self._mask(spans))]
        return [
            element
            for element in self._blocks
            if prefix_sums[element.last] > prefix_sums[element.first]
        ]

    def _prose_outside(self, removed: list[Element]) -> list[TextFragment]:
        removed_mask = self._mask(removed)
        return [
            fragment for fragment in self._page.prose if not removed_mask[fragment.at]
        ]

    def _shown(self, removed: list[Element], main_content: _MainContent) -> str:
        keep_mask = [not is_removed for is_removed in self._mask(removed)]
        fragments = self._page.fragments
        if main_content.marked:
            fragments = [
                text if is_marked else BLOCK_END
                for text, is_marked in zip(fragments, self._mask(main_content.marked))
            ]
        return "".join(compress(fragments, keep_mask))


def _size(prose: Iterable[TextFragment]) -> int:
    return sum(fragment.n_chars for fragment in prose)


def _sizes(prose: Iterable[TextFragment]) -> Counter[Element]:
    sizes = Counter()
    for fragment in prose:
        sizes[fragment.container] += fragment.n_chars
    return sizes


def _are_similar_containers(left: Element, right: Element) -> bool:
    """Return whether two containers are sibling parts of the same text.

    Unnamed top-level containers other than sections do not count, as they may be unrelated.
    """
    if left.parent is not right.parent or left.tag != right.tag:
        return False
    return left.tag == "section" or (
        left.names == right.names
        and (left.names != "" or left.parent.tag not in _ROOT_TAGS)
    )
