"""Infer an HTML element's role in a page from its attributes."""

import re
from enum import IntFlag, auto
from functools import lru_cache


class Hint(IntFlag):
    """Role flags for an element.

    `FURNITURE` marks boilerplate. `DOUBTFUL` marks names that could refer to either boilerplate or
    a content topic. `LABELLED` hints are for training only.
    """

    CONTENT = auto()
    HEADER = auto()
    FURNITURE = auto()
    FURNITURE_ID = auto()
    DOUBTFUL = auto()
    HIDDEN = auto()
    LABELLED_MAIN = auto()
    LABELLED_OTHER = auto()


# Keywords that sites use in classes, ids and roles to name page sections.
_HINT_WORDS = {
    Hint.CONTENT: r"article\w*|body|content|entry|main\w*|post|postbody|prose|story\w*|text",
    Hint.HEADER: r"head|header|hdr|top|hero",
    Hint.FURNITURE: (
        r"ads?|adv|adbox|adslot|adsbygoogle|advert\w*|sponsor\w*|promo\w*|banner|teaser\w*"
        r"|\w*nav|navbar|navi\w*|\w*menu\w*|\w*crumbs?|pager|pagination|masthead|topbar|toolbar"
        r"|\w*footer|ftr|copyright|colophon|contentinfo|disclaimer"
        r"|sidebar\w*|aside|widgets?|complementary|trending"
        r"|comment|comments\w*|commentlist|repl(?:y|ies)|respond|disqus"
        r"|cookie\w*|consent|gdpr|notice|notification|alert\w*|modal|popup|overlay|dialog|paywall"
        r"|newsletter|subscribe\w*|subscription|signup|login|byline"
    ),
    Hint.DOUBTFUL: (
        r"foot|legal|skip|side|rail|related|recommend\w*|popular|responses|discussion"
        r"|search\w*|share|sharing|social|tags|meta"
    ),
    Hint(0): (
        r"area|bar|block|bottom|box|buttons?|col|column|container|field|form|global|icons?|inner"
        r"|items?|left|links?|list|outer|page|panel|posts|primary|reader|right|secondary|section"
        r"|site|slot|stories|thread|tools|unit|user|wrap|wrapper"
    ),
}
_HINT_PATTERNS = {hint: re.compile(words) for hint, words in _HINT_WORDS.items()}
# Ambiguous keywords that are also common section titles when used alone.
_SECTION_TITLE = re.compile(r"discussion|legal|rail|recommendations?|responses|sharing")
# A name like "has-sidebar" says what an element contains, not what it is.
_MODIFIER = re.compile(r"\b(?:has|with|without|no)[-_]\S*")
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")

_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


def get_hints(attributes: str) -> int:
    """Return the `Hint` bitmask for a start tag's attribute string."""
    return (_parse_hints_cached if len(attributes) < 200 else _parse_hints)(attributes)


def _parse_hints(attributes: str) -> int:
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    hints = 0
    for attribute in values.keys() & _NAMING_ATTRIBUTES:
        for name in _MODIFIER.sub("", values[attribute]).split():
            hints |= _classify_name(name, attribute == "id")
    if "hidden" in values or _INVISIBLE.search(values.get("style", "")):
        hints |= Hint.HIDDEN
    if "data-main" in values:
        hints |= (
            Hint.LABELLED_MAIN if values["data-main"] == "1" else Hint.LABELLED_OTHER
        )
    return int(hints)


_parse_hints_cached = lru_cache(maxsize=1 << 16)(_parse_hints)


def _classify_name(name: str, is_id: bool) -> Hint:
    """Return the hints for a single class, id, role or itemprop name.

    A name containing a non-layout word, like "side-effects", may describe a content topic. Ids are
    often generated from headings, so they are classified more conservatively than classes.
    """
    hints, only_layout = Hint(0), True
    for word in _NAME_WORD.findall(name):
        matches = [
            hint
            for hint, pattern in _HINT_PATTERNS.items()
            if pattern.fullmatch(word.lower())
        ]
        hints = hints | sum(matches)
        only_layout = only_layout and bool(matches)
    boilerplate = hints & (Hint.FURNITURE | Hint.DOUBTFUL)
    other_hints = hints ^ boilerplate if only_layout or not is_id else Hint(0)
    if not boilerplate:
        return other_hints
    if is_id:
        is_unambiguous = only_layout and not _SECTION_TITLE.fullmatch(name.lower())
        return other_hints | (Hint.FURNITURE_ID if is_unambiguous else Hint.DOUBTFUL)
    return other_hints | (
        Hint.FURNITURE if only_layout or Hint.FURNITURE in hints else Hint.DOUBTFUL
    )
