"""Parse the block structure of HTML pages into flat arrays.

Nodes are block-level elements, inline elements whose attributes suggest boilerplate and, as leaves,
the text runs between their tags. Like a browser, the parser tolerates malformed input: it closes
unclosed elements and ignores unmatched end tags.
"""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from enum import IntEnum, auto
from html import unescape

import numpy as np

from shareledger.llm.hints import Hint, get_hints


class NodeKind(IntEnum):
    TEXT = 0
    PAGE = auto()
    BOX = auto()
    ARTICLE = auto()
    MAIN = auto()
    TITLE = auto()
    HEADING = auto()
    PARAGRAPH = auto()
    LIST = auto()
    ITEM = auto()
    TABLE = auto()
    CELL = auto()
    HEADER = auto()
    FURNITURE = auto()
    FORM = auto()
    CONTROL = auto()
    INLINE = auto()


# HTML elements grouped by layout role. Any other element is treated as inline.
_TAGS_BY_KIND = {
    NodeKind.BOX: "div section center figure details hgroup",
    NodeKind.ARTICLE: "article",
    NodeKind.MAIN: "main",
    NodeKind.TITLE: "h1",
    NodeKind.HEADING: "h2 h3 h4 h5 h6 summary",
    NodeKind.PARAGRAPH: "p pre blockquote figcaption caption address",
    NodeKind.LIST: "ul ol dl",
    NodeKind.ITEM: "li dt dd",
    NodeKind.TABLE: "table tr",
    NodeKind.CELL: "td th",
    NodeKind.HEADER: "header",
    NodeKind.FURNITURE: "nav aside footer menu dialog",
    NodeKind.FORM: "form fieldset",
    NodeKind.CONTROL: "button select label legend",
}
_KIND_BY_TAG = {
    tag: int(kind) for kind, tags in _TAGS_BY_KIND.items() for tag in tags.split()
}
# Elements with no visible text. Raw text contains no markup, and code ends only at its end tag.
_CODE_TAGS = {"script", "style"}
_RAW_TEXT_TAGS = {
    *_CODE_TAGS,
    "title",
    "textarea",
    "noscript",
    "iframe",
    "noframes",
    "noembed",
}
_HIDDEN_TAGS = {
    *_RAW_TEXT_TAGS,
    "template",
    "svg",
    "object",
    "video",
    "audio",
    "canvas",
    "datalist",
}
_END_TAG = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.I) for tag in _RAW_TEXT_TAGS}
_ANY_TAG = {tag: re.compile(rf"<(/?){tag}(?=[\s/>])", re.I) for tag in _HIDDEN_TAGS}
_LOOKAHEAD_CHARS = 500
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr html head body".split()
)
_CELLS, _TERMS = {"td", "th"}, {"dt", "dd"}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": _TERMS,
    "dd": _TERMS,
    "td": _CELLS,
    "th": _CELLS,
    "tr": {*_CELLS, "tr"},
}

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?][^>]*+(?:>|\Z))",
    re.S | re.A,
)
_CLOSING = re.compile(r"</([a-zA-Z][^\s/>]*+)", re.A)
# A trailing slash in an unquoted attribute value is part of that value.
_SELF_CLOSING = re.compile(r"""(?:^|[\s"'])[^\s"'=/]*+/\Z""")
_WHITE_SPACE = re.compile(r"\s+", re.A)
_OVERLONG_NUMBER = re.compile(r"&#0*+([0-9]{0,8})(?<=[0-9])[0-9]*+")
_FURNITURE = int(Hint.FURNITURE | Hint.FURNITURE_ID)
_HIDDEN = int(Hint.HIDDEN)


@dataclass(frozen=True)
class Forest:
    """DOM nodes for a batch of pages in document order. A subtree spans its root up to its `end`.

    A page's root is its own `parent`. Counts cover a node's own text, which only leaves have.
    Text is `spaced` unless it continues the previous text with no whitespace or block boundary.
    """

    parent: np.ndarray
    depth: np.ndarray
    kind: np.ndarray
    hints: np.ndarray
    chars: np.ndarray
    link_chars: np.ndarray
    punctuation: np.ndarray
    spaced: np.ndarray
    end: np.ndarray
    texts: np.ndarray

    @classmethod
    def parse(cls, pages: Iterable[str]) -> "Forest":
        builder = _DomBuilder()
        for html in pages:
            builder.add_page(html)
        columns = np.array(builder.nodes, np.int32).reshape(-1, 8).T.copy()
        return cls(
            *columns, np.array(builder.ends, np.int32), np.array(builder.texts, object)
        )

    def __len__(self) -> int:
        return len(self.parent)

    @property
    def page(self) -> np.ndarray:
        return np.cumsum(self.kind == NodeKind.PAGE) - 1

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node's subtree."""
        prefix_sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its ancestors."""
        sums_by_end = np.bincount(self.end, values, len(self) + 1)[:-1]
        return np.cumsum(values - sums_by_end).astype(np.int64)


class _DomBuilder:
    def __init__(self):
        self.nodes: list[int] = []
        self.ends: list[int] = []
        self.texts: list[str | None] = []

    def add_page(self, html: str) -> None:
        self._html, self._last_closed = html, None
        self._open: list[tuple[str, int]] = []
        self._open_tags: Counter[str] = Counter()
        self._run: list[str] = []
        self._spaced, self._in_code = True, False
        self._link_chars = self._link_depth = 0
        # The tag of the currently open inline node, and the nesting depth of that tag.
        self._inline, self._inline_nesting = None, 0
        self._start_node("", NodeKind.PAGE.value, 0)
        position = 0
        while match := _MARKUP.search(html, position):
            start, end = match.span()
            if start > position:
                self._add_text(html[position:start])
            position = end
            closing, tag, attributes = match.groups()
            if not tag:
                continue
            tag = tag.lower()
            hints = get_hints(attributes) if attributes else 0
            if closing:
                self._end_tag(tag)
            elif kind := _KIND_BY_TAG.get(tag):
                self._start_block(tag, kind, hints)
            elif tag in _HIDDEN_TAGS or hints & _HIDDEN and tag not in _VOID_TAGS:
                position = self._after_unseen(tag, attributes, position)
            else:
                self._start_inline(tag, attributes, hints)
        self._add_text(html[position:])
        self._end_line()
        while self._open:
            self._end_node()

    def _start_block(self, tag: str, kind: int, hints: int) -> None:
        self._end_line()
        while self._is_closed_by(tag):
            self._end_node()
        self._start_node(tag, kind, hints)

    def _is_closed_by(self, tag: str) -> bool:
        """Return whether this start tag implicitly closes the innermost open block."""
        current_tag = self._open[-2 if self._open[-1][0] == self._inline else -1][0]
        return current_tag == "p" or current_tag in _IMPLIED_END_TAGS.get(tag, ())

    def _start_inline(self, tag: str, attributes: str, hints: int) -> None:
        if tag == "br":
            self._run.append(" ")
        elif tag == "hr":
            self._end_line()
        elif tag == "code":
            self._in_code = True
        elif tag == self._inline:
            self._inline_nesting += 1
        elif (
            hints & _FURNITURE
            and tag not in _VOID_TAGS
            and not _SELF_CLOSING.search(attributes)
        ):
            # In code, class names like "comment" indicate syntax highlighting, not boilerplate.
            if not (self._in_code or self._open_tags["pre"]):
                self._end_run()
                self._start_node(tag, NodeKind.INLINE.value, hints)
                self._inline, self._inline_nesting = tag, 1
        if tag == "a" and "href" in attributes.lower():
            self._link_depth = len(self._open)

    def _end_tag(self, tag: str) -> None:
        if tag in _KIND_BY_TAG:
            self._end_line()
            self._close(tag)
        elif tag == self._inline:
            self._inline_nesting -= 1
            if not self._inline_nesting:
                self._end_run()
                self._close(tag)
        elif tag == "code":
            self._in_code = False
        if tag == "a":
            self._link_depth = 0

    def _close(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._end_node() != tag:
                pass

    def _after_unseen(self, tag: str, attributes: str, position: int) -> int:
        """Return the end offset of a hidden element, closed by its own end tag or an ancestor's.

        If no matching end tag follows, the start of the next block also closes it.
        """
        if (end := self._after_plain(tag, attributes, position)) is not None:
            return end
        open_counts = Counter([tag])
        has_end_tag = self._is_closed_after(tag, position)
        while match := _MARKUP.search(self._html, position):
            closing, inner_tag, attributes = match.groups("")
            inner_tag = inner_tag.lower()
            position = match.end()
            if closing and open_counts[inner_tag]:
                open_counts[inner_tag] -= 1
                if not open_counts[tag]:
                    return position
            elif closing and self._open_tags[inner_tag]:
                return match.start()
            elif not has_end_tag and (closing or inner_tag in _KIND_BY_TAG):
                return match.start()
            elif not closing:
                end = self._after_plain(inner_tag, attributes, position)
                open_counts[inner_tag] += end is None
                position = end or position
        return len(self._html)

    def _after_plain(self, tag: str, attributes: str, position: int) -> int | None:
        """Return the end offset of a self-closing or raw text element, otherwise None."""
        if attributes.endswith("/") and _SELF_CLOSING.search(attributes):
            # HTML ignores the self-closing slash except in SVG, so a following end tag still counts.
            pattern = tag != "svg" and _ANY_TAG.get(tag)
            next_match = pattern and pattern.search(self._html, position)
            if not (next_match and next_match[1]):
                return position
        if (
            tag in _CODE_TAGS
            or tag in _RAW_TEXT_TAGS
            and self._is_closed_after(tag, position)
        ):
            end_match = _END_TAG[tag].search(self._html, position)
            return (
                _MARKUP.match(self._html, end_match.start()).end()
                if end_match
                else len(self._html)
            )
        return None

    def _is_closed_after(self, tag: str, position: int) -> bool:
        # Most hidden elements are short, so a lookahead usually avoids indexing all end tags.
        if self._html.find(f"</{tag}>", position, position + _LOOKAHEAD_CHARS) >= 0:
            return True
        if self._last_closed is None:
            end_matches = _CLOSING.finditer(self._html)
            self._last_closed = {
                match[1].lower(): match.start() for match in end_matches
            }
        return self._last_closed.get(tag, -1) >= position

    def _start_node(self, tag: str, kind: int, hints: int) -> None:
        index = len(self.ends)
        parent = self._open[-1][1] if self._open else index
        self._add_node(None, parent, len(self._open), kind, hints, 0, 0, 0, 0)
        self._open.append((tag, index))
        self._open_tags[tag] += 1

    def _end_node(self) -> str:
        if self._link_depth == len(self._open):
            self._link_depth = 0
        tag, index = self._open.pop()
        if tag == self._inline:
            self._inline = None
        self._open_tags[tag] -= 1
        self.ends[index] = len(self.ends)
        return tag

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(
                _OVERLONG_NUMBER.sub(r"&#0\1", text) if "&#" in text else text
            )
        self._run.append(text)
        if self._link_depth:
            self._link_chars += len(text)

    def _end_line(self) -> None:
        if self._run:
            self._end_run()
        self._spaced, self._in_code = True, False

    def _end_run(self) -> None:
        text = "".join(self._run)
        if text.isspace():
            self._spaced = True
        elif text:
            if "  " in text or not text.isprintable():
                text = _WHITE_SPACE.sub(" ", text)
            spaced, self._spaced = self._spaced or text[0] == " ", text[-1] == " "
            text = text.strip(" ")
            length = len(text)
            punctuation = text.count(".") + text.count(",")
            parent_and_depth = self._open[-1][1], len(self._open)
            self._add_node(
                text,
                *parent_and_depth,
                0,
                0,
                length,
                min(self._link_chars, length),
                punctuation,
                spaced,
            )
        self._run, self._link_chars = [], 0

    def _add_node(self, text: str | None, *fields: int) -> None:
        self.nodes += fields
        self.texts.append(text)
        self.ends.append(len(self.texts))
