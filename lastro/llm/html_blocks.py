"""Parse HTML into an element tree and text blocks. Accepts any input and runs in linear time."""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape

_TAG = re.compile(
    r"""<(?: !--.*?(?:-->|\Z) | [!?][^>]*(?:>|\Z)
           | (/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z) )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RELEVANT_ATTRIBUTE = re.compile("class|hidden|id|itemprop|role|style", re.IGNORECASE)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python rejects integer strings with thousands of digits. Eight already exceed the Unicode range.
_LONG_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# HTML element categories: raw text (content is skipped), void (no content) and inline.
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = set(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q
    rp rt ruby s samp small source span strike strong sub sup time tt u var wbr""".split()
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
    "body": ("head",),
}

# Tags, ARIA roles and class/id keywords used to classify page sections.
_TAG_ROLES = {
    "article": "article",
    "main": "content",
    "header": "header",
    "form": "form",
}
_BOILERPLATE_TAGS = set(
    "aside button dialog footer label menu nav select svg template".split()
)
_BOILERPLATE_ROLES = set(
    """alert alertdialog banner complementary contentinfo dialog form menu menubar navigation
    search toolbar""".split()
)
_BOILERPLATE_WORDS = set(
    """ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb
    breadcrumbs byline comment commentlist comments consent cookie cookies copyright disclaimer
    discussion disqus foot footer gdpr login masthead menu modal nav navbar navigation newsletter
    notice overlay pager pagination popular popup promo rail recommended related replies reply
    respond responses share sharing side sidebar signup skip social sponsor sponsored subscribe tags
    toolbar topbar trending widget""".split()
)
_CONTENT_WORDS = set("article body content entry main post story text".split())
_LAYOUT_WORDS = set(
    """area bar block bottom box container item left links list page posts right section site slot
    top wrap wrapper""".split()
)
# A class name with one of these before its last word is a modifier (e.g. has-sidebar), not a role.
_QUALIFIERS = set("category has no tag with without".split())


class Element:
    """A node in the element tree. `role` is inferred from its markup, or "" if unknown.

    The roles are "article", "content" (likely contains an article), "furniture" (boilerplate),
    "header", "form", "suspect" (a class or id indicates boilerplate) and "doubtful" (a class or id
    mixes boilerplate keywords with other words). The element spans the blocks in [start, stop).
    Siblings with the same tag and classes share a `kind`.
    """

    def __init__(
        self, tag: str, classes: str, role: str, parent: Element | None, index: int
    ):
        self.tag = tag
        self.role = role
        self.parent = parent
        self.index = index
        self.kind = (parent, tag, frozenset(classes.split()))
        self.depth, self.parent_tag = (
            (parent.depth + 1, parent.tag) if parent else (0, "")
        )
        self.start = self.stop = 0


class Page:
    """A parsed page: `elements` in pre-order and `blocks` as (text, link text length, element).

    Character references are decoded and whitespace is collapsed. Comments, scripts and styles are
    dropped. Unmatched end tags are ignored and missing ones are implied.
    """

    def __init__(self, html: str) -> None:
        self._current = Element("", "", "", None, 0)
        self.elements = [self._current]
        self.blocks: list[tuple[str, int, Element]] = []
        self._open: dict[str, int] = defaultdict(int)
        self._pending: list[str] = []
        self._linked = 0
        self._link_parent: Element | None = None

        pos, html = 0, _LONG_CHAR_REFERENCE.sub(r"&#\1", html)
        while tag_match := _TAG.search(html, pos):
            if tag_match.start() > pos:
                self._text(html[pos : tag_match.start()])
            pos = tag_match.end()
            slash, name, attributes = tag_match.groups()
            if not name:
                continue
            name = name.lower()
            if slash:
                self._end(name)
            elif name not in _RAW_TEXT_END_PATTERNS:
                self._start(name, attributes)
            elif not attributes.endswith("/"):
                end_match = _RAW_TEXT_END_PATTERNS[name].search(html, pos)
                pos = end_match.end() if end_match else len(html)
        self._text(html[pos:])
        self._end_block()
        while self._current:
            self._pop()

    def _text(self, raw: str) -> None:
        text = unescape(raw)
        self._pending.append(text)
        if self._link_parent:
            self._linked += len(text.strip())

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._link_parent = self._current if "href" in attributes.lower() else None
        attrs = (
            _parse_attributes(attributes)
            if _RELEVANT_ATTRIBUTE.search(attributes)
            else {}
        )
        role = "" if self._open["pre"] else _infer_role(tag, attrs)
        if tag not in _INLINE_TAGS:
            self._end_block()
            tags_to_close = (
                () if tag in _VOID_TAGS or tag in ("button", "label", "svg") else ("p",)
            )
            while self._current.tag in tags_to_close + _IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
        elif role in ("furniture", "suspect"):
            self._end_block()
        elif not self._open[tag]:
            return
        if tag not in _VOID_TAGS and not attributes.endswith("/"):
            classes = attrs.get("class", "")
            self._current = Element(
                tag, classes, role, self._current, len(self.elements)
            )
            self._current.start = len(self.blocks)
            self.elements.append(self._current)
            self._open[tag] += 1

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._link_parent = None
        if self._open[tag]:
            self._end_block()
            while self._pop() != tag:
                pass
        elif tag not in _INLINE_TAGS:
            self._end_block()

    def _pop(self) -> str:
        closed, self._current = self._current, self._current.parent
        closed.stop = len(self.blocks)
        self._open[closed.tag] -= 1
        if closed is self._link_parent:
            self._link_parent = None
        return closed.tag

    def _end_block(self) -> None:
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                self.blocks.append((text, min(self._linked, len(text)), self._current))
            self._pending, self._linked = [], 0


def _parse_attributes(attributes: str) -> dict[str, str]:
    return {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }


def _infer_role(tag: str, attrs: dict[str, str]) -> str:
    if tag in _BOILERPLATE_TAGS:
        return "furniture"
    if not attrs or tag in ("body", "html"):
        return _TAG_ROLES.get(tag, "")

    hidden = "hidden" in attrs or _INVISIBLE.search(attrs.get("style", ""))
    if (
        hidden
        or attrs.get("aria-hidden") == "true"
        or attrs.get("role") in _BOILERPLATE_ROLES
    ):
        return "furniture"
    if attrs.get("itemprop") == "articleBody":
        return "article"
    if tag == "main" or attrs.get("role") == "main":
        return "content"

    words = set()
    is_heading = len(tag) == 2 and tag[1].isdigit()
    for (
        name
    ) in (
        f"{attrs.get('class', '')} {'' if is_heading else attrs.get('id', '')}".split()
    ):
        parts = [part.lower() for part in _NAME_PART.findall(name)]
        if (
            keywords := set(parts) - _LAYOUT_WORDS - _CONTENT_WORDS
        ) and keywords <= _BOILERPLATE_WORDS:
            return "suspect"
        if _QUALIFIERS.isdisjoint(parts[:-1]):
            words.update(parts)
    if words & _BOILERPLATE_WORDS:
        return "doubtful"
    if "header" in words:
        return "header"
    return _TAG_ROLES.get(tag, "content" if words & _CONTENT_WORDS else "")
