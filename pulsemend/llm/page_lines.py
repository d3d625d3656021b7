"""Parse HTML into text lines with tag counts, using the standard library's HTML parser."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags, grouped by their role in text extraction.
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
_CONTAINER_TAGS = {
    "article",
    "body",
    "center",
    "div",
    "html",
    "main",
    "section",
    "td",
} | _BOILERPLATE_TAGS
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _HEADING_TAGS
    | set(
        "address blockquote caption dd details dl dt fieldset figcaption figure hgroup hr li ol p pre "
        "summary table tbody tfoot th thead tr ul".split()
    )
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = set(
    "audio button canvas iframe noembed noframes noscript object script select style svg template "
    "textarea title video".split()
)
_IMPLICITLY_CLOSED_BY = {
    **dict.fromkeys(("p", *_HEADING_TAGS), _BLOCK_TAGS),
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Words in a class, id or role attribute that commonly mark adverts and other boilerplate.
_ADVERT_WORDS = set(
    "ad ads adsbygoogle advert advertisement promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | set(
    "alert alertdialog banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog discussion disqus foot footer gdpr header login "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup "
    "recommended related replies reply search share sharing side sidebar signup social subscribe "
    "toolbar topbar widget".split()
)
# A form with more text characters than this may be treated as a page wrapper.
_MAX_FORM_LENGTH = 1000
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as "has-comments" or "tag-social" do not indicate an element's role.
_QUALIFIER = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# The parser fails on decimal character references with thousands of digits. Truncating to eight
# significant digits is safe, since that is still not a valid code point.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Element:
    """An HTML element spanning the lines from ``first_line`` to ``end_line`` (exclusive).

    Among the element and its ancestors, ``block`` is the nearest block-level element, ``box`` the
    nearest container, and ``article`` the nearest marked as main content. Elements with the same
    ``shape`` have the same path of tags and classes from the root.
    """

    def __init__(
        self, tag: str, attributes: dict, parent: Element | None, first_line: int
    ) -> None:
        self.tag = tag
        self.parent = parent
        self.first_line = first_line
        self.end_line = None
        classes = attributes.get("class") or ""
        words = _extract_attribute_words(attributes)
        is_main = tag == "main" or attributes.get("role") == "main"
        is_block = tag in _BLOCK_TAGS

        self.is_page = tag in ("html", "body")
        self.is_named = bool(classes) or tag == "section"
        self.is_header = tag == "header" or "header" in words
        check_keywords = is_block and not self.is_page and tag not in _HEADING_TAGS
        self.is_furniture = tag in _BOILERPLATE_TAGS or (
            check_keywords and bool(words & _BOILERPLATE_WORDS)
        )
        self.wraps_article = is_main
        if parent is None:
            self.block = self.box = self
            self.article = None
            self.shape = 0
            self.is_unread = False
            self.is_link = False
            return
        self.block = self if is_block else parent.block
        self.box = self if tag in _CONTAINER_TAGS else parent.box
        self.article = self if is_main or tag == "article" else parent.article
        self.shape = hash((parent.shape, tag, classes))
        self.is_link = parent.is_link or (tag == "a" and "href" in attributes)
        is_advert = not is_block and not words.isdisjoint(_ADVERT_WORDS)
        self.is_unread = (
            parent.is_unread
            or tag in _SKIPPED_TAGS
            or is_advert
            or _is_hidden(attributes)
        )


class Line(NamedTuple):
    """A block's text, with its tag count since the previous line, link count and link text length."""

    text: str
    element: Element
    tags: int
    links: int
    linked: int

    @property
    def box(self) -> Element:
        """The enclosing container. A div that wraps only this line is treated as a paragraph."""
        container = self.element.box
        while container.end_line - container.first_line == 1 and container.tag == "div":
            if container is container.article or container.parent.box.is_page:
                break
            container = container.parent.box
        return container

    @property
    def prose(self) -> int:
        """The number of non-link characters, or 0 if the line is boilerplate or mostly links."""
        return (
            0
            if self.element.is_furniture or self.is_links
            else len(self.text) - self.linked
        )

    @property
    def is_links(self) -> bool:
        """Whether the line consists mostly of links and their separators."""
        return self.linked + 3 * max(self.links - 1, 0) > 0.8 * len(self.text)

    @property
    def heads(self) -> bool:
        """Whether the line is a heading."""
        return self.element.tag in _HEADING_TAGS


def parse_lines(html: str) -> list[Line]:
    """Return a page's non-empty text lines in document order."""
    parser = _LineParser()
    # Browsers treat marked sections as comments, but some versions of the parser reject them.
    parser.feed(
        _LONG_CHAR_REFERENCE.sub(r"&#\1", html).replace("<![", "<! [").lstrip("\ufeff")
    )
    parser.finish()
    _propagate_boilerplate(parser.elements, parser.lines)
    return parser.lines


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self._current = Element("html", {}, None, 0)
        self.elements, self.lines = [self._current], []
        self._open = Counter()
        self._pieces = []
        self._tags = self._links = self._linked = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _BLOCK_TAGS or (tag == "br" and self._after_break):
            self._end_line()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._current.block.tag, ()):
                self._close(self._current.block.tag)
        self._tags += 1
        self._links += tag == "a"
        if tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        elif tag not in _VOID_TAGS:
            self._current = Element(tag, dict(attrs), self._current, len(self.lines))
            self.elements.append(self._current)
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open[tag]:
            self._tags += 1
            self._close(tag)
        elif tag == "p":
            self._end_line()

    def handle_data(self, data: str) -> None:
        if not self._current.is_unread:
            self._pieces.append(data)
            self._after_break = self._after_break and data.isspace()
            if self._current.is_link:
                self._linked += len(" ".join(data.split()))

    def finish(self) -> None:
        """Finish parsing. Unlike ``close``, this does not emit a truncated tag as text."""
        self.feed(" ")
        self._end_line()
        while self._current:
            self._current.end_line, self._current = (
                len(self.lines),
                self._current.parent,
            )

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and any unclosed descendants."""
        while True:
            element = self._current
            if element.tag in _BLOCK_TAGS:
                self._end_line()
            element.end_line, self._current = len(self.lines), element.parent
            self._open[element.tag] -= 1
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            block = self._current.block
            self.lines.append(Line(text, block, self._tags, self._links, self._linked))
            self._tags = 0
        self._pieces, self._links, self._linked, self._after_break = [], 0, 0, False


def _extract_attribute_words(attributes: dict) -> set[str]:
    if not attributes:
        return set()
    values = " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
    return {word.lower() for word in _NAME_WORD.findall(_QUALIFIER.sub("", values))}


def _is_hidden(attributes: dict) -> bool:
    if "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return True
    return bool(_HIDDEN_STYLE.search(attributes.get("style") or ""))


def _propagate_boilerplate(elements: list[Element], lines: list[Line]) -> None:
    """Propagate the boilerplate flag to descendants, except the article's wrappers and heading.

    A form or a class such as ``sidebar-layout`` may wrap a whole page. Such a wrapper is detected
    by the ``main`` element, or by a headline that is followed by most of the page's text.
    """
    text_offsets = [0]
    for line in lines:
        text_offsets.append(
            text_offsets[-1] + (0 if line.heads else len(line.text) - line.linked)
        )
    elements_with_h1 = {line.element for line in lines if line.element.tag == "h1"}
    for element in reversed(elements[1:]):
        if element in elements_with_h1:
            elements_with_h1.add(element.parent)
        text_length = text_offsets[element.end_line] - text_offsets[element.first_line]
        if element.is_furniture and 2 * text_length > text_offsets[-1]:
            if element.tag == "form":
                element.wraps_article |= (
                    element in elements_with_h1 or text_length > _MAX_FORM_LENGTH
                )
            elif element.tag not in _BOILERPLATE_TAGS and not element.is_header:
                element.wraps_article |= element in elements_with_h1
        element.parent.wraps_article |= element.wraps_article
    for element in elements[1:]:
        container = element.box
        is_article_heading = (
            element.tag in _HEADING_TAGS and container.is_header and container.article
        )
        ancestor = container.parent if is_article_heading else element.parent
        is_boilerplate = element.is_furniture or ancestor.is_furniture
        element.is_furniture = is_boilerplate and not element.wraps_article
