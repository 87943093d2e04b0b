"""A lenient HTML parser that annotates each element with subtree and layout hashes and its text span."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

import xxhash

# Separator fragment inserted between blocks. It counts as whitespace.
BLOCK_END = "\x1e"

# Every alternative also matches at the end of the input, so unclosed markup is scanned only once.
_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*"""
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(script|style|title|textarea|noscript|iframe)(?![^\s/>]){_ATTRIBUTES}(?:>.*?(?:</\1\b[^>]*>?|\Z)|\Z)"
    rf"|<(/?)([a-z][^\s/>]*)({_ATTRIBUTES})(?:>|\Z)"
    r"|<[!?/][^>]*>?",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
# Blocks that group other blocks. Paragraphs, lists and tables are treated as part of the surrounding text.
_CONTAINER_TAGS = frozenset(
    "article aside body dialog div footer form header main menu nav section".split()
)
# Maps a start tag to the open sibling tags that it implicitly closes.
_IMPLICITLY_CLOSED_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}

# Tags, roles and class/id keywords that mark an element as boilerplate, never article content.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav select svg template".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "footer menu modal nav navbar navigation newsletter notice pagination popup promo related replies share "
    "sidebar social sponsor sponsored subscribe teaser".split()
)
_HEADER_WORDS = frozenset(("header", "masthead"))
# Keywords that describe an element's position or layout rather than its topic.
_LAYOUT_WORDS = frozenset(
    "area article articles bar block bottom box buttons container form left links list main page post posts right "
    "section site slot top widget wrap wrapper".split()
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element that spans the page's text fragments from ``first`` to ``last`` (exclusive).

    ``digest`` is a hash of the tags and text in its subtree. ``shape`` is a hash of its layout path
    (the tags and classes from the root) and does not depend on its text.
    """

    tag: str
    first: int
    parent: Element | None = field(default=None, repr=False)
    container: Element | None = field(default=None, repr=False)
    names: str = ""
    last: int = 0
    digest: int = 0
    shape: int = 0
    n_chars: int = 0
    n_link_chars: int = 0
    n_unnamed_children: int = 0
    in_article: bool = False
    in_main: bool = False
    is_article: bool = False
    is_clutter: bool = False
    has_article: bool = False
    content: list[str] = field(default_factory=list)


class TextFragment(NamedTuple):
    """A fragment of non-link or headline text, with its innermost container element."""

    at: int
    n_chars: int
    container: Element
    is_headline: bool


class Page:
    """A parsed page. ``elements`` lists the elements that contain text, in post-order (children first)."""

    def __init__(self, markup: str) -> None:
        self.fragments: list[str] = []
        self.elements: list[Element] = []
        self.prose: list[TextFragment] = []
        self._open = [Element("", 0)]
        self._n_open = Counter()
        pos = 0
        for match in _MARKUP.finditer(markup):
            self._add_text(markup[pos : match.start()])
            pos = match.end()
            _, is_end_tag, tag, attributes = match.groups()
            if tag and is_end_tag:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._add_text(markup[pos:])
        while len(self._open) > 1:
            self._close()

    def _add_text(self, text: str) -> None:
        if text:
            self.fragments.append(text := html.unescape(text))
            if text := text.strip():
                parent = self._open[-1]
                index = len(self.fragments) - 1
                parent.content.append(text)
                parent.n_chars += len(text)
                if self._n_open["a"]:
                    parent.n_link_chars += len(text)
                if self._n_open["h1"] or not self._n_open["a"]:
                    self.prose.append(
                        TextFragment(
                            index,
                            len(text),
                            parent.container or parent,
                            self._n_open["h1"] > 0,
                        )
                    )

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            if tag != "br" and self._n_open["p"]:
                self._end("p")
            if self._open[-1].tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
                self._close()
            self.fragments.append(BLOCK_END)
        if tag in _VOID_TAGS or (tag == "svg" and attributes.endswith("/")):
            return
        parent = self._open[-1]
        element = Element(
            tag,
            len(self.fragments),
            parent,
            in_article=parent.in_article,
            is_article=tag == "article",
        )
        element.in_main = parent.in_main or tag == "main"
        element.is_clutter = tag in _BOILERPLATE_TAGS or (
            tag == "header" and not element.in_article
        )
        if (
            attributes
            and tag not in ("html", "body")
            and (tag != "a" or "class" in attributes)
        ):
            _apply_attributes(element, attributes)
        element.in_article |= element.is_article
        if tag not in _CONTAINER_TAGS and not element.is_article:
            element.container = parent.container or parent
        element.shape = parent.shape
        if tag in _BLOCK_TAGS:
            # Divs without a class or id can only be distinguished by their sibling order.
            is_unnamed = tag == "div" and not element.names
            parent.n_unnamed_children += is_unnamed
            element.shape = hash_text(
                f"{parent.shape}>{tag}.{element.names}:{is_unnamed and parent.n_unnamed_children}"
            )
        self._open.append(element)
        self._n_open[tag] += 1

    def _end(self, tag: str) -> None:
        # As in browsers, an inline element's end tag does not close a block nested inside it.
        if self._n_open[tag] and (
            tag in _BLOCK_TAGS
            or self._open[-1].tag not in _BLOCK_TAGS
            or tag in _BOILERPLATE_TAGS
        ):
            while self._close() != tag:
                pass
        elif tag in _BLOCK_TAGS:
            self.fragments.append(BLOCK_END)

    def _close(self) -> str:
        element = self._open.pop()
        parent, element.last = self._open[-1], len(self.fragments)
        self._n_open[element.tag] -= 1
        if element.n_chars:
            element.digest, element.content = (
                hash_text("\0".join([element.tag, *element.content])),
                [],
            )
            parent.content.append(str(element.digest))
            parent.n_chars += element.n_chars
            parent.n_link_chars += element.n_link_chars
            parent.has_article |= element.has_article or element.is_article
            is_menu = (
                element.tag in ("ul", "ol", "div")
                and element.n_link_chars > 0.8 * element.n_chars
            )
            element.is_clutter |= (
                is_menu and not element.in_article and not element.has_article
            )
            self.elements.append(element)
        if element.tag in _BLOCK_TAGS:
            self.fragments.append(BLOCK_END)
        return element.tag


def hash_text(text: str) -> int:
    """Return a 63-bit hash of the text, which fits in Spark's signed long."""
    return xxhash.xxh3_64_intdigest(text.encode(errors="replace")) >> 1


def is_block(element: Element) -> bool:
    return element.tag in _BLOCK_TAGS


def _apply_attributes(element: Element, attributes: str) -> None:
    attrs = {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    classes = attrs.get("class", "")
    element_id = attrs.get("id", "")
    element.names = re.sub(r"\d+", "", classes or element_id).strip()
    # An article's classes often name its topics (e.g. "tag-social"), so match only the first word of each.
    word_pattern = r"(?<!\S)[a-z]+" if element.is_article else r"[a-z]+"
    words = set(
        re.findall(word_pattern, re.sub(r"(?<!\S)(?:has|no|with)[-_]\S*", "", classes))
    )
    # Inside article content, an id is usually a heading slug (e.g. "related-work").
    id_words = set(re.findall(word_pattern, element_id))
    may_be_topic = element.in_article or element.tag == "section"
    if not re.fullmatch(r"h[1-6]", element.tag) and (
        not may_be_topic or id_words - _LAYOUT_WORDS <= _BOILERPLATE_WORDS
    ):
        words |= id_words
    element.is_article |= (
        attrs.get("role") == "article" or attrs.get("itemprop") == "articlebody"
    )
    element.is_clutter |= (
        attrs.get("role") in _BOILERPLATE_ROLES
        or not words.isdisjoint(_BOILERPLATE_WORDS)
        or not (element.in_article or words.isdisjoint(_HEADER_WORDS))
        or "hidden" in attrs
        or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
    )
