"""Lenient, linear-time HTML parser that splits a page into text blocks with their tag paths."""

import html
import math
import re
from collections import Counter
from typing import NamedTuple

# Block-level elements. All other elements are inline and do not split a text block.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body button caption center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup html legend li main menu
    nav ol p pre section select summary table tbody td tfoot th thead tr ul""".split()
)

# Void elements, which never have an end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Class name prefixes that describe an element's contents or topic rather than its role.
QUALIFIERS = ("category", "has", "no", "tag", "topic", "with")

# Maps a start tag to the open elements that it implicitly closes.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:-->|\Z))
      | (script|style|title|textarea|noscript|template|iframe|svg)(?=[\s>])
        (?:[^<>]*+(?<=/)>|.*?(?:</\1\s*+>|\Z))
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | [!?][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_QUALIFIED_NAME_PATTERN = re.compile(
    rf"(?<![A-Za-z])(?:{'|'.join(QUALIFIERS)})[-_][\w-]*+"
)
_DECIMAL_CHAR_REF_PATTERN = re.compile(r"&#0*+(\d{0,8})\d*+")


class Element(NamedTuple):
    """A block-level element. ``cues`` holds its tag and its dot-prefixed class, id and role tokens.

    Inline elements that wrap a whole block are merged into one extra child element, which has the
    block's ``tag`` and ``span`` as its first cue.
    """

    tag: str
    cues: tuple[str, ...]
    parent: int
    depth: int


class Block(NamedTuple):
    """A text block. ``fork`` is the depth at which its path diverges from the previous block's."""

    text: str
    element: int
    link_share: float
    fork: int


class Page(NamedTuple):
    """A parsed page: blocks in document order, and elements root first, parents before children."""

    blocks: list[Block]
    elements: list[Element]

    def frames(self) -> set[int]:
        """Return the indices of the main content containers, which never count as boilerplate.

        A generic container must hold both most of the text and an ``h1`` or ``main`` element. For
        ``article`` and ``main``, either condition is enough. Class names are ignored.
        """
        char_counts = [0] * len(self.elements)
        has_h1_or_main = [element.tag in ("h1", "main") for element in self.elements]
        for block in self.blocks:
            char_counts[block.element] += len(block.text)
        for i in range(len(self.elements) - 1, 0, -1):
            parent = self.elements[i].parent
            char_counts[parent] += char_counts[i]
            has_h1_or_main[parent] |= has_h1_or_main[i]
        min_signals = {
            ("div",): 2,
            ("form",): 2,
            ("section",): 2,
            ("article",): 1,
            ("main",): 1,
        }
        return {
            i
            for i, element in enumerate(self.elements)
            if has_h1_or_main[i] + (2 * char_counts[i] > char_counts[0])
            >= min_signals.get(element.cues[:1], 3)
        }


def parse_page(source: str | None) -> Page:
    """Parse HTML into text blocks, decoding character references and collapsing whitespace.

    Comments, scripts, styles and similar elements produce no text. Unmatched end tags are ignored,
    unclosed elements end with their parent or the page, and ``<br>`` is treated as whitespace.
    """
    parser = _PageParser()
    parts = _MARKUP_PATTERN.split(source or "")
    parser.add_text(parts[0])
    for closing, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if tag:
            parser.add_tag(tag.lower(), attributes, bool(closing))
        if text:
            parser.add_text(text)
    parser.end_block()
    return Page(parser.blocks, parser.elements)


class _Inline(NamedTuple):
    """An open inline element. ``outer`` links to the enclosing inline element, if any."""

    tag: str
    attributes: str
    outer: "_Inline | None"


class _PageParser:
    def __init__(self) -> None:
        self.blocks = []
        self.elements = [Element("", (), 0, 0)]
        self._path, self._open = [0], Counter()
        self._pieces = []
        self._link_chars = 0
        self._in_link = False
        self._fork = 0
        self._inline, self._open_inline = None, {}
        self._wrapper, self._wrapped_chars = None, 0

    def add_text(self, text: str) -> None:
        if "&#" in text:
            text = _DECIMAL_CHAR_REF_PATTERN.sub(_shorten_char_ref, text)
        text = html.unescape(text)
        self._pieces.append(text)
        self._link_chars += self._in_link * len(text)
        # Use the inline wrapper of the block's longest text node, or none if any text is unwrapped.
        n_chars = len(text) if self._inline else math.inf
        if n_chars > self._wrapped_chars and text.strip():
            self._wrapper, self._wrapped_chars = self._inline, n_chars

    def add_tag(self, tag: str, attributes: str, closing: bool) -> None:
        if tag == "a":
            self._in_link = not closing and "href" in attributes.lower()
        if tag == "br":
            self._pieces.append(" ")
        elif closing and self._open_inline.get(tag):
            while self._leave_inline() != tag:
                pass
        elif tag in BLOCK_TAGS or tag == "hr" or closing and self._open[tag]:
            self.end_block()
            if closing and self._open[tag]:
                while self._leave() != tag:
                    pass
                self._in_link = False
            elif not closing and tag != "hr":
                self._start(tag, attributes)
            self._inline, self._open_inline = None, {}
        elif not (closing or tag in VOID_TAGS or attributes.endswith("/")):
            self._inline = _Inline(tag, attributes, self._inline)
            self._open_inline[tag] = self._open_inline.get(tag, 0) + 1

    def end_block(self) -> None:
        raw_text = "".join(self._pieces)
        element_index = self._path[-1]
        if text := " ".join(raw_text.split()):
            if names := [
                name
                for _, wrapper_names in _named_wrappers(self._wrapper)
                for name in wrapper_names
            ]:
                wrapper = self.elements[element_index]._replace(
                    cues=("span", *names), parent=element_index
                )
                element_index = len(self.elements)
                self.elements.append(wrapper)
            self.blocks.append(
                Block(text, element_index, self._link_chars / len(raw_text), self._fork)
            )
            self._fork = len(self._path) - 1
        self._pieces, self._link_chars, self._wrapper, self._wrapped_chars = (
            [],
            0,
            None,
            0,
        )

    def _start(self, tag: str, attributes: str) -> None:
        while self.elements[self._path[-1]].tag in (
            "p",
            *IMPLIED_END_TAGS.get(tag, ()),
        ):
            self._leave()
            self._inline = None
        # Treat a named inline element that contains blocks as a regular container.
        for wrapper_tag, names in _named_wrappers(self._inline):
            self._enter(wrapper_tag, ("div", *names))
        # Ignore attributes on <html> and <body>: they describe the page, not individual blocks.
        names = _names(attributes) if attributes and tag not in ("html", "body") else ()
        self._enter(tag, (tag, *names))

    def _enter(self, tag: str, cues: tuple[str, ...]) -> None:
        self.elements.append(Element(tag, cues, self._path[-1], len(self._path)))
        self._path.append(len(self.elements) - 1)
        self._open[tag] += 1

    def _leave(self) -> str:
        tag = self.elements[self._path.pop()].tag
        self._open[tag] -= 1
        self._fork = min(self._fork, len(self._path) - 1)
        return tag

    def _leave_inline(self) -> str:
        tag, _, self._inline = self._inline
        self._open_inline[tag] -= 1
        return tag


def _named_wrappers(inline: _Inline | None) -> list[tuple[str, list[str]]]:
    """Return ``(tag, names)`` for each open inline element that has name tokens, outermost first.

    The hyphen-separated parts of a custom element's tag also count as name tokens.
    """
    wrappers = []
    while inline:
        tag, attributes, inline = inline
        if names := _names(attributes) + [
            f".{word}" for word in tag.split("-") if "-" in tag
        ]:
            wrappers.append((tag, names))
    return wrappers[::-1]


def _names(attributes: str) -> list[str]:
    words = []
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role"):
            words += _NAME_WORD_PATTERN.findall(_QUALIFIED_NAME_PATTERN.sub("", value))
        elif (
            name == "hidden"
            or name == "style"
            and "display:none" in value.replace(" ", "")
        ):
            words.append("hidden")
    return [f".{word.lower()}" for word in words]


def _shorten_char_ref(reference: re.Match) -> str:
    """Return an equivalent decimal character reference within Python's int conversion limit."""
    return reference[0] if len(reference[0]) < 12 else f"&#{reference[1] or 0}"
