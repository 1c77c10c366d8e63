"""Synthetic web pages with random layouts, each paired with its ground-truth article text.

A page marks its sections with semantic tags, class names, both or neither. Some class names are
deliberately misleading.
"""

from __future__ import annotations

from random import Random

from tests.llm.corpus import generate_text

MISLEADING_CSS_CLASSES = [
    "comments-open",
    "sidebar-left",
    "nav-fixed",
    "ads-on",
    "social-on",
    "menu-shut",
]
SECTION_IDS = [
    "background",
    "related-ideas",
    "side-notes",
    "sharing-costs",
    "data",
    "responses",
]


def generate_labelled_pages(seed: int, n_pages: int) -> list[tuple[str, str]]:
    rng = Random(seed)
    return [PageGenerator(rng).page() for _ in range(n_pages)]


class PageGenerator:
    def __init__(self, rng: Random) -> None:
        self.random, self.article = rng, []
        self.has_tags, self.has_names = self.maybe(0.5), self.maybe(0.6)
        self.paragraph = rng.choice(
            ["<p>{}</p>"] * 6 + ["<div>{}</div>", "{}<br><br>"]
        ).format

    def page(self) -> tuple[str, str]:
        """Generate a page and return its HTML and expected article text."""
        top = self.some(self.notice, self.site_header, self.menu, self.advert)
        content = self.story() + self.some(
            self.advert, self.teasers, self.comments, self.form
        )
        content += self.some(self.widget, chance=0.2)
        if self.maybe(0.5):
            content = self.part("main", ["main", "content"], content)
        columns = [content, self.some(self.sidebar)]
        self.random.shuffle(columns)
        body = self.wrapped("".join(columns)) + self.some(
            self.footer, self.footer, self.notice
        )
        return f"<html><body>{self.wrapped(top + body)}</body></html>", " ".join(
            self.article
        )

    def story(self) -> str:
        headline = self.headline()
        layout = self.random.choice(
            ["flat", "flat", "body", "parts", "parts", "sections"]
        )
        if layout == "parts":
            return self.story_in_parts(headline)
        if layout == "sections":
            inner = headline + "".join(
                self.section() for _ in range(self.random.randint(2, 4))
            )
        elif layout == "body":
            inner = headline + self.part(
                "div", ["entry-content", "body", "text"], self.flow(1, 8)
            )
        else:
            inner = headline + self.flow(1, 8)
        footer_builders = (
            self.pager,
            self.share_bar,
            self.form,
            lambda: self.comments(inside=True),
        )
        inner += self.some(*footer_builders, chance=0.2)
        if self.maybe(0.15):
            tag = "article" if self.has_tags else "div"
            return f"<{tag} class='post {self.random.choice(MISLEADING_CSS_CLASSES)}'>{inner}</{tag}>"
        return self.part("article", ["post", "story", "article", "entry"], inner)

    def story_in_parts(self, headline: str) -> str:
        names = self.random.choice(
            [["story"] * 3, ["lead", "body", "body"], ["intro", "more"]]
        )
        if not self.has_names:
            names = self.random.choice([["k1"] * 3, ["k1"] * 3, ["k1", "k2", "k2"]])
        html = f"<div class={names[0]}>{headline}{self.flow(1, 4)}</div>"
        for name in names[1 : self.random.randint(2, 3)]:
            advert = self.some(self.advert, chance=0.4)
            html += f"{advert}<div class={name}>{self.some(self.subhead)}{self.flow(1, 5)}</div>"
        return self.part("main", ["main", "content"], html) if self.maybe(0.4) else html

    def headline(self) -> str:
        if self.maybe(0.07):
            return ""
        tag = self.random.choice(["h1"] * 4 + ["h2"])
        title = f"<{tag}>{self.kept(2, 12, self.random.choice(['', '', '.']))}</{tag}>"
        if self.has_names and self.maybe(0.3):
            title += f"<p class=byline>{self.words(2, 6, '')}</p>"
        return (
            f"<header>{title}</header>" if self.has_tags and self.maybe(0.3) else title
        )

    def section(self) -> str:
        tag = "section" if self.has_tags else "div"
        id_attr = f" id={self.random.choice(SECTION_IDS)}" if self.maybe(0.5) else ""
        return f"<{tag}{id_attr}>{self.some(self.subhead, chance=0.8)}{self.flow(1, 3)}</{tag}>"

    def subhead(self) -> str:
        tag = self.random.choice(["h2", "h2", "h3"])
        return f"<{tag}>{self.kept(1, 6, self.random.choice(['', '', '.']))}</{tag}>"

    def flow(self, min_paragraphs: int, max_paragraphs: int) -> str:
        """Generate paragraphs interleaved with other article content and boilerplate."""

        def render_items(template: str) -> str:
            return "".join(template.format(self.kept(1, 12, "")) for _ in range(3))

        block_builders = [
            self.subhead,
            lambda: f"<ul>{render_items('<li>{}')}</ul>",
            lambda: f"<table><tr>{render_items('<td>{}')}<tr>{render_items('<td>{}')}</table>",
            lambda: f"<blockquote>{self.kept(5, 40)}</blockquote>",
            lambda: self.paragraph(f"<a href=/s>{self.kept(1, 8, '')}</a>"),
            lambda: self.paragraph(self.kept(1, 12)),
            lambda: self.paragraph(
                f"{self.kept(8, 14)} <a href=s>{self.kept(5, 9)}</a>"
            ),
            lambda: f"<p hidden>{self.words(3, 70)}</p>",
            lambda: f"<aside><p>{self.words(8, 70)}</p></aside>",
            lambda: self.advert(inside=True),
            lambda: self.advert(inside=True),
        ]
        html = self.paragraph(self.kept(2 if self.maybe(0.15) else 20, 110))
        for _ in range(self.random.randint(min_paragraphs, max_paragraphs) - 1):
            html += self.some(self.random.choice(block_builders), chance=0.45)
            html += self.paragraph(self.kept(3 if self.maybe(0.2) else 18, 100))
        return html

    def advert(self, inside: bool = False) -> str:
        text = self.words(3, 45 if self.maybe(0.3) else 14)
        variants = [
            f"<a href=/go>{text}</a>",
            f"<small>Advertisement</small><p>{text}</p>",
        ]
        if self.has_names or not inside:
            variants += [text, text, f"<p>{text}</p>"]
        names = ["ad", "ad-slot", "sponsor-box", "promo", "inline-ad"]
        return self.part("div", names, self.random.choice(variants))

    def comments(self, inside: bool = False) -> str:
        author = self.random.choice(["<b>{}</b>", "<h4>{}</h4>", "<div>{}</div>", ""])
        tag = self.random.choice(
            ["div", "div", "li", "article" if self.has_tags else "div"]
        )
        class_attr = " class=comment" if self.has_names and self.maybe(0.7) else ""
        has_heading = self.maybe(0.5) or not self.has_names and (inside or not author)
        reply = (
            f"<{tag}{class_attr}>{author}<p>{{}}</p></{tag}>"
            if author or class_attr
            else "<p>{}</p>"
        )
        html = (
            f"<h3>{self.random.choice(['Comments', '3 Replies'])}</h3>"
            if has_heading
            else ""
        )
        for _ in range(self.random.randint(1, 6)):
            html += reply.format(
                *([self.words(1, 3, "")] if author else []), self.words(4, 70)
            )
        if inside and has_heading and self.maybe(0.5):
            return html
        return self.part("section", ["comments", "discussion", "comment-list"], html)

    def links(self, max_words: int = 2) -> str:
        labels = [
            self.words(1, max_words, "") for _ in range(self.random.randint(3, 7))
        ]
        if self.maybe(0.3):
            return " | ".join(f"<a href=/x>{label}</a>" for label in labels)
        return f"<ul>{''.join(f'<li><a href=/x>{label}</a>' for label in labels)}</ul>"

    def menu(self) -> str:
        return self.part(
            "nav", ["menu", "navbar", "breadcrumbs", "main-nav"], self.links()
        )

    def pager(self) -> str:
        labels = [self.words(1, 8, "") for _ in range(self.random.randint(2, 4))]
        return "".join(self.paragraph(f"<a href=/x>{label}</a>") for label in labels)

    def widget(self) -> str:
        return self.part("div", ["widget", "disclaimer"], f"<div>{self.blurb()}</div>")

    def share_bar(self) -> str:
        bar = self.links()
        return self.part("footer", ["share", "tags"], bar) if self.maybe(0.7) else bar

    def site_header(self) -> str:
        template = self.random.choice(
            ["<h1>{}</h1>", "<div>{}</div>", "<h1><a href=/>{}</a></h1>"]
        )
        inner = template.format(self.words(1, 3, "")) + self.links()
        return self.part("header", ["header", "masthead", "site-header"], inner)

    def notice(self) -> str:
        template = self.random.choice(
            ["{}", "<p>{}</p>", "<p>{}</p><button>OK</button>"]
        )
        return self.part(
            "div", ["cookie-notice", "consent-ui"], template.format(self.words(6, 45))
        )

    def teasers(self) -> str:
        title = self.random.choice(["Related", self.words(1, 2, "")])
        inner = f"<h3>{title}</h3>{self.some(self.blurb)}{self.links(8)}"
        return self.part("aside", ["related", "popular", "recommended"], inner)

    def sidebar(self) -> str:
        inner = self.some(
            self.blurb, self.teasers, self.advert, self.form
        ) + self.links(5)
        return self.part("aside", ["sidebar", "rail", "widget-area"], inner)

    def footer(self) -> str:
        inner = self.some(self.links) + self.random.choice(
            [self.blurb(), self.words(4, 25)]
        )
        return self.part("footer", ["footer", "site-footer", "copyright"], inner)

    def form(self) -> str:
        return (
            f"<form>{self.blurb()}<label>{self.words(1, 2, '')}</label><input></form>"
        )

    def blurb(self) -> str:
        return f"<p>{self.words(5, 40)}</p>"

    def wrapped(self, inner: str) -> str:
        name = self.random.choice(
            ["wrap", "row", f"'layout {self.random.choice(MISLEADING_CSS_CLASSES)}'"]
        )
        return f"<div class={name}>{inner}</div>" if self.maybe(0.4) else inner

    def part(self, tag: str, names: list[str], inner: str) -> str:
        tag = tag if self.has_tags else "div"
        attribute = self.random.choice(["class", "class", "id"])
        name = (
            self.random.choice(names)
            if self.has_names
            else f"k{self.random.randint(3, 99)}"
        )
        attr_html = f" {attribute}={name}" if self.has_names or self.maybe(0.7) else ""
        return f"<{tag}{attr_html}>{inner}</{tag}>"

    def some(self, *builders, chance: float = 0.5) -> str:
        return "".join(build() for build in builders if self.maybe(chance))

    def kept(self, min_words: int, max_words: int, suffix: str = ".") -> str:
        self.article.append(self.words(min_words, max_words, suffix))
        return self.article[-1]

    def words(self, min_words: int, max_words: int, suffix: str = ".") -> str:
        return (
            generate_text(self.random, self.random.randint(min_words, max_words))
            + suffix
        )

    def maybe(self, chance: float) -> bool:
        return self.random.random() < chance
