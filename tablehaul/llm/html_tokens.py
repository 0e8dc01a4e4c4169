"""Tokenize a web page into a balanced stream of block element starts, text blocks and block element ends.

Inline markup and anything not rendered as visible text are dropped. Unclosed tags are closed roughly as a browser
would close them.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

# All block elements emit tokens down to MAX_DEPTH, and in the innermost levels of a deeper page. In between, an element
# is dropped if an ancestor in that range has the same tag, unless only one of the two is boilerplate.
MAX_DEPTH, _INNER_LEVELS = 60, 20

# Tags, and words in roles, classes and ids, that indicate boilerplate or a layout modifier.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav search".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies discussion disqus foot footer form header masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo recommended related replies reply share sharing side sidebar
    signup social sponsor sponsored subscribe toolbar widget""".split()
)
_LAYOUT_WORDS = frozenset("has no with without".split())

# HTML element categories.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup legend li main menu nav ol p pre search section summary table td th tr ul""".split()
)
_CONTENTLESS_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object rp rt select svg template video".split()
)
_RAW_TEXT = "script|style|title|textarea|noscript|noframes|iframe"

# The open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"td", "th", "tr"},
    "p": _HEADING_TAGS,
}
_IMPLIED_END_TAGS |= dict.fromkeys(("td", "th"), {"td", "th"}) | dict.fromkeys(
    _HEADING_TAGS, _HEADING_TAGS
)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"<(?:({_RAW_TEXT})(?=[\s/>]){_ATTRIBUTES}.*?(?:</\1(?:[\s/][^>]*+)?>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|(?<!\d)\d{1,2}(?!\d)")


class TextBlock(NamedTuple):
    """A block of text and the number of its characters that are inside links."""

    text: str
    link_chars: int


# A token is an opening element's label, a text block, or CLOSE, which ends the innermost open element.
CLOSE = None
Token = str | TextBlock | None


class _OpenElement(NamedTuple):
    tag: str
    block: int
    depth: int
    unread: bool
    in_link: bool
    has_tokens: bool


def tokenize_html(page: str) -> list[Token]:
    """Tokenize a page. Labels are the element's tag plus the words in its role, class and id, minus long numbers."""
    builder, offset = _TokenStreamBuilder(), 0
    for markup in _MARKUP.finditer(page):
        if markup.start() > offset:
            builder.text(page[offset : markup.start()])
        offset = markup.end()
        _, closing, tag, attributes = markup.groups()
        if closing:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    builder.text(page[offset:])
    tokens = builder.finish()
    return (
        _limit_depth(tokens) if builder.deepest > MAX_DEPTH + _INNER_LEVELS else tokens
    )


def is_furniture(words: Sequence[str], tags: set[str]) -> bool:
    """Return whether an element is boilerplate, given its label's ``words`` and its own and its descendants' ``tags``.

    A name such as "has-sidebar" can also appear on an element that contains the whole article.
    """
    if words[0] in _BOILERPLATE_TAGS:
        return True
    has_headline_and_text = (
        "h1" in tags and {"p", "article"} & tags and "header" not in words
    )
    contains_article = "main" in tags or has_headline_and_text
    has_boilerplate_name = not _BOILERPLATE_WORDS.isdisjoint(
        words
    ) and _LAYOUT_WORDS.isdisjoint(words)
    return has_boilerplate_name and not contains_article and words[0] != "h1"


def _limit_depth(tokens: list[Token]) -> list[Token]:
    """Limit nesting depth for the recursive steps, preserving each text, its enclosing tags and boilerplate status."""
    kinds, stack = {}, [[None, 0, set()]]
    for index, token in enumerate(tokens):
        if isinstance(token, str):
            stack.append([index, 1, {token.partition(" ")[0]}])
        elif token is CLOSE:
            start, height, tags = stack.pop()
            if len(stack) > MAX_DEPTH and height > _INNER_LEVELS:
                words = tokens[start].split()
                kinds[start] = kinds[index] = words[0], is_furniture(words, tags)
            stack[-1][1:] = max(stack[-1][1], height + 1), stack[-1][2] | tags

    result, open_counts = [], Counter()
    for index, token in enumerate(tokens):
        kind = kinds.get(index)
        open_counts[kind] -= token is CLOSE
        if not kind or not open_counts[kind]:
            result.append(token)
        open_counts[kind] += token is not CLOSE
    return result


class _TokenStreamBuilder:
    """Tracks open elements on a stack. Each entry stores the index of its nearest block element, possibly itself."""

    def __init__(self):
        self._tokens = []
        self._pieces = []
        self._link_chars = 0
        self._stack = [_OpenElement("", 0, 0, False, False, False)]
        self._open_tags = Counter()
        self.deepest = 0

    def text(self, raw_text: str) -> None:
        if not self._stack[-1].unread:
            self._pieces.append(html.unescape(raw_text))
            self._link_chars += self._stack[-1].in_link and len(
                self._pieces[-1].strip()
            )

    def start(self, tag: str, attributes: str) -> None:
        if tag in ("br", "hr"):
            self._end_text()
        elif tag in _BLOCK_TAGS:
            while (
                block_tag := self._stack[self._stack[-1].block].tag
            ) == "p" or block_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_from(self._stack[-1].block)
            self._end_text()
            self._push(tag, attributes)
        elif tag not in _CONTENTLESS_TAGS and not (
            tag != "a" and attributes.endswith("/")
        ):
            self._push(tag, attributes)

    def end(self, tag: str) -> None:
        if not self._open_tags[tag]:
            if tag in ("p", "br"):
                self._end_text()
            return
        # An inline end tag does not close block elements, unless the inline element hides its contents.
        lower_bound = (
            0 if tag in _BLOCK_TAGS or self._stack[-1].unread else self._stack[-1].block
        )
        for index in range(len(self._stack) - 1, lower_bound, -1):
            if self._stack[index].tag == tag:
                self._close_from(index)
                return

    def finish(self) -> list[Token]:
        self._close_from(1)
        self._end_text()
        return self._tokens

    def _push(self, tag: str, attributes: str) -> None:
        parent = self._stack[-1]
        is_block = tag in _BLOCK_TAGS
        attr_values = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(attributes)
        }
        is_skipped = (
            parent.unread
            or tag in _SKIPPED_TAGS
            or bool(attr_values)
            and _is_hidden(attr_values)
        )
        has_tokens = is_block and not is_skipped
        if has_tokens:
            self._tokens.append(_build_label(tag, attr_values) if attr_values else tag)
            self.deepest = max(self.deepest, parent.depth + 1)
        block_index = len(self._stack) if is_block else parent.block
        in_link = parent.in_link or tag == "a" and "href" in attr_values
        self._stack.append(
            _OpenElement(
                tag,
                block_index,
                parent.depth + has_tokens,
                is_skipped,
                in_link,
                has_tokens,
            )
        )
        self._open_tags[tag] += 1

    def _close_from(self, index: int) -> None:
        while len(self._stack) > index:
            if self._stack[-1].tag in _BLOCK_TAGS:
                self._end_text()
            element = self._stack.pop()
            self._open_tags[element.tag] -= 1
            if element.has_tokens:
                self._tokens.append(CLOSE)

    def _end_text(self) -> None:
        if self._pieces and not self._stack[-1].unread:
            if text := " ".join("".join(self._pieces).split()):
                self._tokens.append(TextBlock(text, min(self._link_chars, len(text))))
            self._pieces, self._link_chars = [], 0


def _is_hidden(attr_values: dict[str, str]) -> bool:
    return (
        "hidden" in attr_values
        or attr_values.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attr_values.get("style", "")))
    )


def _build_label(tag: str, attr_values: dict[str, str]) -> str:
    names = " ".join(
        attr_values.get(name, "") for name in ("role", "itemprop", "class", "id")
    )
    return " ".join(
        [tag, *sorted({part.lower() for part in _NAME_PART.findall(names)})]
    )
