"""Tokenise an HTML page into a sequence of tags and text blocks. Runs on the executors.

A token is a hash of its content and DOM path, so the same `<div>` in two parts of a layout produces
two different tokens. Inline markup is stripped, and missing end tags are inferred.
"""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# HTML elements grouped by content: running text, other blocks, or none.
PARAGRAPH_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre address figure figcaption caption".split()
)
TABLE_TAGS = frozenset("table thead tbody tfoot tr td th".split())
CONTAINER_TAGS = TABLE_TAGS | set(
    "div main article section center details summary fieldset".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Tags, and keywords in a class, id or role attribute, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "nav header footer aside form menu dialog button select label".split()
)
BOILERPLATE_WORDS = frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination header masthead banner footer
    contentinfo sidebar complementary widget related share social cookie cookies consent notice
    newsletter subscribe popup modal ad ads advert advertisement sponsor sponsored promo comment
    comments replies""".split()
)
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
        | (script|style|title|textarea|noscript|template|iframe|svg)(?=[\s>])
          (?:[^>]*+(?<=/)>|.*?(?:</\1\s*>|\Z))
        | (/?)([a-z][^\s/>]*+)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?
        | [!?][^>]*>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none")
# Skip modifier classes: a "has-sidebar" wrapper is not a sidebar, nor a "tag-ads" post an advert.
_NAME_PART_PATTERN = re.compile(
    r"(?:has|with|without|no|tag|category)[-_]\S*|([A-Za-z0-9]+)"
)
_CAMEL_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Matches "sidebar2" or "ad300x250", but not generated names such as "3ad9f".
_NUMBERED_NAME_PATTERN = re.compile(r"[A-Za-z]+\d+(?:x\d+)?")


@dataclass(slots=True, eq=False)
class Element:
    """A block element. `role` hashes its DOM path; `place` adds its index among same-role siblings."""

    tag: str
    parent: "Element | None"
    role: int
    place: int
    is_layout: bool = True
    is_furniture: bool = False
    container: "Element | None" = None
    children: dict[int, int] = field(default_factory=dict)
    span: range = range(0)


class Token(NamedTuple):
    """A tag or a block of `text`. `unlinked` is the number of characters outside links."""

    key: int
    element: Element
    text: str = ""
    unlinked: int = 0


def _hash_text(text: str, seed: int) -> int:
    return xxh3_64_intdigest(text.encode(errors="replace"), seed) >> 1


def _split_words(parts: Iterable[str]) -> list[str]:
    return [word.lower() for word in _CAMEL_WORD_PATTERN.findall(" ".join(parts))]


def _parse_label(attributes: str) -> tuple[str, bool]:
    """Return an element's label (class, id and role words) and whether it is hidden or boilerplate.

    Parts containing digits can vary between pages, so they are excluded from the label.
    """
    attr_values = {
        name.lower(): value for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    raw_label = " ".join(attr_values.get(name, "") for name in ("class", "id", "role"))
    parts = _NAME_PART_PATTERN.findall(raw_label)
    words = _split_words(filter(str.isalpha, parts))
    numbered_words = _split_words(filter(_NUMBERED_NAME_PATTERN.fullmatch, parts))
    is_hidden = "hidden" in attr_values or _HIDDEN_STYLE_PATTERN.search(
        attr_values.get("style", "")
    )
    return " ".join(words), bool(is_hidden) or not BOILERPLATE_WORDS.isdisjoint(
        words + numbered_words
    )


class Page:
    """An HTML page parsed into `tokens` and block `elements`. Accepts any string as input."""

    def __init__(self, html: str):
        root = Element("", None, 0, 0)
        root.container = root
        self.tokens = [Token(root.role, root)]
        self.elements = [root]
        self._open, self._open_tags = [root], Counter()
        self._texts = []
        self._linked = 0
        self._link_in = None
        parts = _MARKUP_PATTERN.split(html)
        for text, closing_slash, tag, attributes in zip(
            *(parts[offset::5] for offset in (0, 2, 3, 4))
        ):
            if text:
                self._texts.append(text)
                self._linked += len(text) if self._link_in else 0
            if tag and closing_slash:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
        self._texts.append(parts[-1])
        self._end_block()
        while self._open:
            self._close()

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            self._texts.append(" " * (tag in ("br", "hr")))
            return
        if tag == "a":
            self._link_in = self._open[-1] if "href" in attributes.lower() else None
        label, is_boilerplate = _parse_label(attributes) if attributes else ("", False)
        is_block = (
            tag in PARAGRAPH_TAGS or tag in CONTAINER_TAGS or tag in BOILERPLATE_TAGS
        )
        if not (is_block or is_boilerplate or self._open_tags[tag]):
            return
        self._end_block()
        while is_block and (
            self._open[-1].tag == "p"
            or self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self._close()
        parent = self._open[-1]
        role = _hash_text(f"<{tag} {label}", parent.role)
        ordinal = parent.children[role] = parent.children.get(role, 0) + 1
        is_layout = bool(label) or tag not in PARAGRAPH_TAGS
        place = (
            _hash_text(f"{role} {ordinal}", parent.place) if is_layout else parent.place
        )
        element = Element(
            tag,
            parent,
            role,
            place,
            is_layout,
            is_boilerplate or tag in BOILERPLATE_TAGS,
        )
        element.container = parent.container if tag in PARAGRAPH_TAGS else element
        element.span = range(len(self.tokens), 0)
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1
        if is_layout:
            self.tokens.append(Token(role, element))

    def _end_tag(self, tag: str) -> None:
        if tag == "a":
            self._link_in = None
        if self._open_tags[tag] or tag == "p":
            self._end_block()
        target_depth = max(self._open_tags[tag] - 1, 0)
        while self._open_tags[tag] > target_depth:
            self._close()

    def _close(self) -> None:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element is self._link_in:
            self._link_in = None
        if element.is_layout:
            self.tokens.append(Token(~element.role, element))
        element.span = range(element.span.start, len(self.tokens))

    def _end_block(self) -> None:
        if text := " ".join("".join(map(unescape, self._texts)).split()):
            element = self._open[-1]
            unlinked_chars = max(len(text) - self._linked, 0)
            self.tokens.append(
                Token(_hash_text(text, element.role), element, text, unlinked_chars)
            )
        self._texts, self._linked = [], 0
