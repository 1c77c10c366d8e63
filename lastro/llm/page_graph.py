"""Model a page's text blocks as a graph with per-block features and proximity-weighted edges.

This module does not filter blocks. Markup, position and text statistics all become named features
for a classifier to weigh, so a misleading class name is only one signal among many.
"""

from __future__ import annotations

import math
import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

from lastro.llm.html_blocks import Element, Page

_LENGTH_BINS = (20, 60, 150, 350)
_PART_LENGTH_BINS = (100, 250, 500)
_LINK_DENSITY_BINS = (0.3, 0.7)
_PARAGRAPH_CHARS = 100
_LABEL_CHARS = 40
_MAX_NEIGHBOUR_DISTANCE = 8

_HEADINGS = {f"h{rank}": rank for rank in range(1, 7)}
# Tags that structure text and cannot be the main content container.
_TEXT_TAGS = {
    *_HEADINGS,
    *"blockquote dd dl dt figcaption figure li ol p pre th ul".split(),
}
_RECORD_TAGS = ("article", "div", "li", "section")
# Titles that mark the start of a boilerplate section.
_BOILERPLATE_TITLE = re.compile(
    r"""\W*(\d+\ |reader\ )?(comments?|replies|responses)\W*\d*\W* | leave\ a\ (comment|reply)
      | related(\ (articles|links|posts|stories))?:? | advertisement | sponsored""",
    re.IGNORECASE | re.VERBOSE,
)

# Score multipliers for the heuristics that locate the article start and its container.
_ARTICLE_START_MULTIPLIERS = dict(
    h1=4.0, h2=2.0, furniture=0.0, suspect=0.3, linked=0.5, beside_links=0.1
)
_CONTAINER_MULTIPLIERS = dict(article=3.0, content=1.5, opening=3.0, doubtful=0.1)
_PREFERENCE_FACTOR = 1.4
_NON_CONTENT_ROLES = {"furniture", "suspect", "doubtful", "form", "header", "record"}


class PageGraph:
    """A graph of a page's blocks, exposing their `texts`, `features()` and `edges()`.

    Position features are relative to two heuristic estimates: the article's first block, and the
    main container, which is the element with the most body text in its nearest descendants.
    """

    def __init__(self, html: str) -> None:
        page = self._page = Page(html)
        self.texts = [text for text, _, _ in page.blocks]
        self._chars = [0, *accumulate(map(len, self.texts))]
        self._linked = [0, *accumulate(link_chars for _, link_chars, _ in page.blocks)]
        is_prose = (
            len(text) - 3 * link_chars >= _PARAGRAPH_CHARS
            for text, link_chars, _ in page.blocks
        )
        self._paragraphs = [0, *accumulate(is_prose)]
        self._opening = self._guess_opening()
        self._hints = self._markup_hints()
        self._titled = self._under_furniture_titles()
        self._main = self._guess_container()

    def features(self) -> list[list[str]]:
        ancestors, element = set(), self._main.parent
        while element:
            ancestors.add(element)
            element = element.parent
        # Outside the main container, a block's section is its largest enclosing element that does
        # not also enclose the container.
        sections: list[Element] = []
        for element in self._page.elements:
            is_section_root = element.parent is None or element.parent in ancestors
            sections.append(
                element if is_section_root else sections[element.parent.index]
            )
        get_section_features = cache(
            lambda section: [] if section in ancestors else [*self._later_part(section)]
        )

        main_blocks = self._page.blocks[self._main.start : self._main.stop]
        prose_tags = Counter(
            e.tag for text, _, e in main_blocks if len(text) >= _PARAGRAPH_CHARS
        )
        paragraph_tag = max(prose_tags, key=prose_tags.get, default="p")

        features = []
        for i, (text, link_chars, element) in enumerate(self._page.blocks):
            block_features = [
                *_extract_text_features(text, link_chars, element.tag, paragraph_tag),
                *self._hints[element.index],
            ]
            if self._titled[i]:
                block_features.append("titled_furniture")
            if i == self._opening:
                block_features.append("opening")
            if i >= self._main.stop:
                block_features += [
                    "after_main",
                    *get_section_features(sections[element.index]),
                ]
            elif i >= self._main.start:
                block_features.append("in_main")
            else:
                block_features.append(
                    "before_main" if i >= self._opening else "before_opening"
                )
            features.append(block_features)
        return features

    def edges(self) -> Iterator[tuple[int, int, float]]:
        """Yield weighted edges linking each block to its predecessor and previous same-tag sibling.

        The weight between consecutive blocks decreases with tree distance, is halved when their
        tags differ, and is sharply reduced when their boilerplate signals differ.
        """
        last_sibling: dict[tuple, int] = {}
        previous, previous_signals = None, None
        for i, (_, _, element) in enumerate(self._page.blocks):
            signals = (self._hints[element.index] & _NON_CONTENT_ROLES, self._titled[i])
            if previous:
                tag_similarity = 1.0 if previous.tag == element.tag else 0.5
                weight = tag_similarity / max(_tree_distance(previous, element) - 1, 1)
                yield i - 1, i, weight if signals == previous_signals else weight / 8
            sibling_key = (element.parent, element.tag, signals)
            if last_sibling.get(sibling_key, i) < i - 1:
                yield last_sibling[sibling_key], i, 0.5
            last_sibling[sibling_key], previous, previous_signals = i, element, signals

    def _guess_opening(self) -> int:
        """Estimate the index of the article's first block.

        Picks the most prominent heading or paragraph closely followed by prose, preferring
        earlier blocks when scores are close.
        """
        roles = [frozenset()]
        scopes = [self._page.elements[0]]
        for element in self._page.elements[1:]:
            parent_idx = element.parent.index
            roles.append(
                roles[parent_idx] | {element.role}
                if element.role
                else roles[parent_idx]
            )
            has_prose = element.stop - element.start > 1 and _sum_within_element(
                self._paragraphs, element
            )
            scopes.append(element if has_prose else scopes[parent_idx])

        def score_block(i: int) -> float:
            text, link_chars, element = self._page.blocks[i]
            is_heading = element.tag in _HEADINGS
            scope = scopes[element.index]
            if not is_heading and self._paragraphs[i] == self._paragraphs[i + 1]:
                return 0.0
            prose_score = (0.5, 2, 2.5)[
                min(self._paragraphs[scope.stop] - self._paragraphs[i], 2)
            ]
            relative_depth = (
                element.depth - scope.depth - (element.parent_tag == "header")
            )
            score = (
                prose_score
                / max(relative_depth, 1)
                * (1.5 if scope.role in _CONTAINER_MULTIPLIERS else 1)
            )
            signals = {element.tag, *roles[element.index]}
            if 2 * link_chars > len(text):
                signals.add("linked")
            if (parent := element.parent or element) is not scope and self._has_links(
                parent
            ):
                signals.add("beside_links")
            score *= math.prod(
                _ARTICLE_START_MULTIPLIERS.get(signal, 1.0)
                for signal in sorted(signals)
            )
            return 0.0 if _is_boilerplate_title(text) else score

        article_start, threshold = 0, 0.0
        for i in range(len(self.texts)):
            if (score := score_block(i)) > threshold:
                article_start = i
                threshold = score * _PREFERENCE_FACTOR
        return article_start

    def _markup_hints(self) -> list[frozenset[str]]:
        """Return each element's markup hints, including those inherited from its ancestors."""
        elements = self._page.elements
        record_counts = Counter(
            element.kind for element in elements if self._is_record(element)
        )
        kind_counts = Counter(element.kind for element in elements)
        prose_elements = (
            element
            for element in elements
            if _sum_within_element(self._paragraphs, element)
        )
        non_suspect_kinds = {
            element.kind for element in prose_elements if element.role != "suspect"
        }

        def get_hint(element: Element) -> str:
            role = element.role
            has_article_start = element.start <= self._opening < element.stop
            if role in ("content", "furniture"):
                return role
            if has_article_start:
                return "article" if "article" in (role, element.tag) else ""
            if role in ("suspect", "doubtful"):
                is_prose = _sum_within_element(
                    self._paragraphs, element
                ) and not self._has_links(element)
                is_peer = (
                    element.kind in non_suspect_kinds and kind_counts[element.kind] > 1
                )
                return f"{role}_section" if is_prose and is_peer else role
            is_repeated = record_counts[element.kind] > 1 and self._is_record(element)
            return (
                "record"
                if is_repeated
                else "other_article" if role == "article" else role
            )

        hints = [frozenset()]
        for element in elements[1:]:
            inherited = hints[element.parent.index]
            hint = get_hint(element)
            hints.append(inherited | {hint} if hint else inherited)
        return hints

    def _is_record(self, element: Element) -> bool:
        """Check if an element is a label plus a few blocks, such as an author name and comment."""
        if (
            element.tag not in _RECORD_TAGS
            or not 2 <= element.stop - element.start <= 4
        ):
            return False
        label, _, first_element = self._page.blocks[element.start]
        return _is_label(label) and _HEADINGS.get(first_element.tag, 6) > 3

    def _under_furniture_titles(self) -> list[bool]:
        """Flag each block in a section that starts with a boilerplate title such as "Comments"."""
        flags, stop, heading_level = [], 0, 0
        for i, (text, _, element) in enumerate(self._page.blocks):
            if _HEADINGS.get(element.tag, 7) <= heading_level or i == self._opening:
                stop = 0
            if i >= stop and _is_boilerplate_title(text):
                section = element.parent or element
                heading_level = _HEADINGS.get(element.tag, 0)
                starts_section = section.start == i and section.tag not in (
                    "",
                    "body",
                    "html",
                    "tr",
                )
                stop = (section if heading_level or starts_section else element).stop
                heading_level = 0 if starts_section else heading_level
            flags.append(i < stop)
        return flags

    def _guess_container(self) -> Element:
        elements = self._page.elements
        weights = [0.0] * len(elements)
        has_article_start = [False] * len(elements)
        for i, (text, link_chars, element) in enumerate(self._page.blocks):
            is_likely_boilerplate = (
                self._titled[i] or self._hints[element.index] & _NON_CONTENT_ROLES
            )
            scale = _CONTAINER_MULTIPLIERS["doubtful"] if is_likely_boilerplate else 1.0
            if "furniture" not in self._hints[element.index]:
                weights[element.index] += (len(text) - link_chars) * scale
            has_article_start[element.index] |= i == self._opening

        best, best_score = elements[0], 0.0
        for element in reversed(elements):
            i = element.index
            is_text = element.tag in _TEXT_TAGS
            is_paragraph = element.stop - element.start <= 1
            score = weights[i] * _CONTAINER_MULTIPLIERS.get(
                element.role, 0.5 if is_paragraph else 1.0
            )
            if has_article_start[i] and element.tag not in ("", "body", "html"):
                score *= _CONTAINER_MULTIPLIERS["opening"]
            if score > best_score and not is_text:
                best, best_score = element, score
            if parent := element.parent:
                decay = 1.0 if is_text else 0.8 if is_paragraph else 0.5
                weights[parent.index] += weights[i] * decay
                if is_paragraph or element.tag == "header":
                    has_article_start[parent.index] |= has_article_start[i]

        enclosing = best
        while enclosing and enclosing.tag != "article":
            enclosing = enclosing.parent
        return enclosing or best

    def _later_part(self, section: Element) -> Iterator[str]:
        """Yield features indicating whether a section after the container continues the article."""
        main, (label, _, first_element) = self._main, self._page.blocks[section.start]
        yield f"part_length_{bisect(_PART_LENGTH_BINS, _sum_within_element(self._chars, section))}"
        if section.parent is main.parent:
            yield (
                "part_is_twin"
                if section.kind == main.kind and section.kind[-1]
                else "part_is_sibling"
            )
        if section.parent.role == "content":
            yield "part_within_content"
        if section.role == "content":
            yield "part_named_content"
        if self._has_links(section):
            yield "part_has_links"
        if _HEADINGS.get(first_element.tag, 6) <= 3:
            yield "part_has_heading"
        elif _is_label(label):
            yield "part_has_label"
        if first_element.depth > section.depth + 1:
            yield "part_is_nested"
        elif first_element is section:
            yield "part_is_bare"

    def _has_links(self, element: Element) -> bool:
        return 10 * _sum_within_element(self._linked, element) > _sum_within_element(
            self._chars, element
        )


def _extract_text_features(
    text: str, link_chars: int, tag: str, paragraph_tag: str
) -> Iterator[str]:
    tag_category = (
        "heading"
        if tag in _HEADINGS
        else "text_tag" if tag in _TEXT_TAGS else "other_tag"
    )
    yield "paragraph" if tag == paragraph_tag else tag_category
    yield f"length_{bisect(_LENGTH_BINS, len(text))}"
    if link_density_bin := bisect(_LINK_DENSITY_BINS, link_chars / len(text)):
        yield f"links_{link_density_bin}"


def _is_label(text: str) -> bool:
    return len(text) < _LABEL_CHARS and text[-1] not in ".!?…。"


def _is_boilerplate_title(text: str) -> bool:
    return len(text) < _LABEL_CHARS and bool(_BOILERPLATE_TITLE.fullmatch(text))


def _sum_within_element(prefix_sums: list[int], element: Element) -> int:
    return prefix_sums[element.stop] - prefix_sums[element.start]


def _tree_distance(left: Element, right: Element) -> int:
    distance = 0
    while left is not right and distance < _MAX_NEIGHBOUR_DISTANCE:
        left, right = (
            (left.parent, right) if left.depth > right.depth else (left, right.parent)
        )
        distance += 1
    return distance
