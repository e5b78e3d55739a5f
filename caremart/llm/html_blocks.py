"""Parse a web page into leaf text blocks, each with its position in the tag tree.

The parser is lenient and runs in linear time, even on malformed or deeply nested markup. It only
extracts text and structure; classifying the blocks is left to the caller.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Each element tracks which of these tags it contains in a bitmask.
LANDMARK_TAGS = ("article", "h1", "input", "main")


def _words(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Elements that start a block. All others, including custom elements, are treated as inline.
_BLOCK_TAGS = _words(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup html legend li main menu "
    "nav ol p pre search section summary table tbody td tfoot th thead tr ul"
)
# Elements that only style or link their text.
_PHRASING_TAGS = _words(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr picture q rp "
    "rt ruby s samp small span strike strong sub sup time tt u var"
)
_VOID_TAGS = _words(
    "area base br col embed hr img input link meta param source track wbr"
)
# Elements whose content is not markup and is never rendered as page text.
_RAW_TEXT_TAGS = _words("iframe noembed noframes noscript script style textarea title")
_HIDDEN_TAGS = _words("audio button canvas datalist object select svg template video")
# Open elements with optional end tags that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": _words("li"),
    "dt": _words("dt dd"),
    "dd": _words("dt dd"),
    "td": _words("td th"),
    "th": _words("td th"),
    "tr": _words("td th tr"),
    "body": _words("head"),
}
_LANDMARK_BITS = {tag: 1 << bit for bit, tag in enumerate(LANDMARK_TAGS)}

_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*>?",
    re.S,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HINT_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as 'has-sidebar' or 'tag-social' do not describe the element's role.
_MODIFIER_PATTERN = re.compile(r"(?<![a-z])(?:has|no|with|without|tag|category)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
# int() rejects thousands of digits. Eight significant digits already exceed the Unicode range.
_LONG_CHAR_REF_PATTERN = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?|\Z", re.I) for tag in _RAW_TEXT_TAGS
}


@dataclass(slots=True, eq=False)
class Element:
    """An element of the tag tree; the root has no tag and no parent.

    Attributes:
        hints: Lowercase tokens from its class, id and role attributes and any custom tag name.
        id_words: The number of distinct tokens in its id.
        frame: The tag of the nearest non-inline element, starting from this one.
        characters: The total length of its text, of which ``linked`` characters are link text.
        landmarks: A bitmask of the ``LANDMARK_TAGS`` among its descendants.
    """

    tag: str = ""
    hints: tuple[str, ...] = ()
    id_words: int = 0
    unseen: bool = False
    parent: Element | None = None
    depth: int = 0
    frame: str = ""
    characters: int = 0
    linked: float = 0
    landmarks: int = 0


class Block(NamedTuple):
    """The text between two block boundaries, and the innermost element that contains all of it."""

    text: str
    element: Element
    link_share: float


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return a page's visible blocks in order, with entities decoded and whitespace collapsed.

    A line break is treated as whitespace and does not end the block.
    """
    parser, position = _ParserState(), 0
    while markup := _MARKUP_PATTERN.search(html, position):
        if markup.start() > position:
            parser.add_text(html[position : markup.start()])
        closing, tag, attributes = markup.groups("")
        tag, position = tag.lower(), markup.end()
        if closing:
            parser.close(tag)
        elif tag in _RAW_TEXT_TAGS:
            if not attributes.endswith("/"):
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
        elif tag:
            parser.open(tag, attributes)
    parser.add_text(html[position:])
    return parser.finish()


@lru_cache(maxsize=4096)
def _extract_hints(names: str) -> tuple[str, ...]:
    return tuple(
        sorted(
            {
                word.lower()
                for word in _HINT_PATTERN.findall(_MODIFIER_PATTERN.sub("", names))
            }
        )
    )


def _new_element(tag: str, attributes: str) -> Element:
    custom_tag = tag if "-" in tag else ""
    # Classes on <html> and <body> describe the whole page rather than a section of it.
    if not (attributes or custom_tag) or tag in ("html", "body"):
        return Element(tag, unseen=tag in _HIDDEN_TAGS)
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    is_hidden = "hidden" in attrs or bool(
        _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    # A heading's id usually just repeats its text, so it is not a useful hint.
    element_id = "" if re.fullmatch("h[1-6]|a|span", tag) else attrs.get("id", "")
    hints = _extract_hints(
        f"{custom_tag} {attrs.get('class', '')} {element_id} {attrs.get('role', '')}"
    )
    return Element(
        tag, hints, len(_extract_hints(element_id)), is_hidden or tag in _HIDDEN_TAGS
    )


class _ParserState:
    """Tracks the open elements and completed blocks while a page is parsed."""

    def __init__(self):
        self._blocks: list[Block] = []
        self._current, self._open = Element(), Counter()
        self._pieces: list[str] = []
        # The element containing the block's text so far, and the one to use if more text follows.
        self._holder = self._next_holder = None
        self._around_link, self._linked = None, 0

    def add_text(self, text: str) -> None:
        if self._current.unseen:
            return
        if "&" in text:
            text = unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
        if not text.isspace():
            self._holder = self._next_holder = self._next_holder or self._current
        self._pieces.append(text)
        if self._around_link:
            self._linked += len(text)

    def open(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS:
            self._current.landmarks |= _LANDMARK_BITS.get(tag, 0)
            if tag == "br":
                self.add_text(" ")
            elif tag == "hr":
                self._end_block()
            return
        element = _new_element(tag, attributes)
        if tag == "a":
            self._around_link = self._current
        if tag in _PHRASING_TAGS and not (
            element.hints or element.unseen or self._open[tag]
        ):
            return
        if tag in _BLOCK_TAGS:
            if not (element.unseen or self._current.unseen):
                self._end_block()
            while (
                self._current.frame == "p"
                or self._current.frame in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._leave()
        self._enter(element)
        if attributes.endswith("/") and (element.unseen or attributes[-2:-1] in "\"' "):
            self._leave()

    def close(self, tag: str) -> None:
        if tag == "a":
            self._around_link = None
        if self._open[tag]:
            while self._leave() != tag:
                pass
        elif tag == "br":
            self.add_text(" ")
        elif tag == "p":
            self._end_block()

    def finish(self) -> list[Block]:
        self._end_block()
        while self._current.parent:
            self._leave()
        return self._blocks

    def _end_block(self) -> None:
        if not self._pieces:
            return
        raw_text = "".join(self._pieces)
        if text := " ".join(raw_text.split()):
            self._blocks.append(Block(text, self._holder, self._linked / len(raw_text)))
            # Closed inline elements no longer propagate counts, so update their ancestors directly.
            containers = [self._holder]
            while containers[-1] is not self._next_holder:
                containers.append(containers[-1].parent)
            for container in containers:
                container.characters += len(text)
                container.linked += len(text) * self._linked / len(raw_text)
        self._pieces, self._linked, self._next_holder = [], 0, None

    def _enter(self, element: Element) -> None:
        parent = element.parent = self._current
        element.depth = parent.depth + 1
        element.frame = (
            element.tag
            if element.tag in _BLOCK_TAGS or element.unseen
            else parent.frame
        )
        element.unseen |= parent.unseen
        self._open[element.tag] += 1
        self._current = element

    def _leave(self) -> str:
        element = self._current
        parent = self._current.parent
        if not element.unseen:
            if element.tag in _BLOCK_TAGS:
                self._end_block()
            parent.characters += element.characters
            parent.linked += element.linked
            parent.landmarks |= element.landmarks | _LANDMARK_BITS.get(element.tag, 0)
        if element is self._next_holder:
            self._next_holder = parent
        if element is self._around_link:
            self._around_link = None
        self._open[element.tag] -= 1
        self._current = parent
        return element.tag
