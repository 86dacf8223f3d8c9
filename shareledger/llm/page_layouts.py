"""Generate synthetic pages with labelled main content, for training without real labelled data.

The pages cover common site layouts: semantic tags, containers with descriptive class names,
containers with opaque class names, and tables. The text is filler because the model only sees
lengths and punctuation.
"""

from collections.abc import Iterator
from random import Random

_MAIN, _OTHER = ' data-main="1"', ' data-main="0"'
# Candidate tags and class names for each page region.
_REGION_MARKUP = {
    "menu": ("nav", "menu navbar main-nav breadcrumbs"),
    "masthead": ("header", "header site-header masthead top"),
    "footer": ("footer", "footer site-footer legal"),
    "sidebar": ("aside", "sidebar widget related-content " * 2 + "side-extras"),
    "notice": ("dialog div", "cookie-notice consent alert"),
    "advert": ("aside div", "ad advert sponsored-content promo"),
    "share": ("footer div", "share social post-tags social-follow"),
    "comments": ("section", "comments discussion"),
    "comment": ("article div", "comment reply comment-body"),
    "column": ("main", "main content wrapper container"),
    "article": (
        "article",
        "post article-body entry-content story " * 4 + "story-share-enabled",
    ),
    "heading": ("header", "entry-header title"),
    "body": ("section div", "text body inner"),
    "wrapper": ("div", "page layout container has-sidebar row grid sidebar-layout"),
}
# Attributes for article sections and headings that look like boilerplate but are main content.
_TOPIC_ATTRIBUTES = [
    ' id="side-effects"',
    ' id="discussion"',
    ' class="legal-history"',
    "",
]
# Paragraph markup styles, as (outer tag, inner template).
_PARAGRAPHS = [("p", "{}")] * 9 + [("div", "{}")] * 2
_PARAGRAPHS += [("div", "<p>{}</p>"), ("div", "<div><p>{}</p></div>")]


def generate_labelled_pages(num_pages: int, seed: int = 0) -> Iterator[str]:
    """Yield pages with main content in `data-main="1"` elements, except `data-main="0"` parts."""
    for page_index in range(num_pages):
        yield _SiteGenerator(Random(f"{seed} {page_index}")).page()


class _SiteGenerator:
    def __init__(self, random: Random):
        self.random = random
        self.tagged, self.named = random.choice(
            [(1, 1), (1, 0), (0, 1), (0, 0), (0, 0), (0.5, 0.5)]
        )
        self.paragraph_tag, self.paragraph = random.choice(_PARAGRAPHS)
        self.full_stop = "." * self._chance(0.88)
        self.paragraph_words = random.choice([4, 12, 30, 30, 60, 120])
        # Whether markup always identifies the boilerplate. Only then may it resemble an article.
        self.is_clear = 1 in (self.tagged, self.named)

    def page(self) -> str:
        if self._chance(0.08):
            return self._fragment()
        if self._chance(0.15 * self.is_clear):
            return self._article() + self._some(0.3, self._comments, self._sidebar)
        column = self._some(0.2, self._links, self._advert)
        content = self._some(0.3, self._share, self._advert, self._teasers, self._form)
        if self._chance(0.96):
            content = self._article() + content + self._some(0.45, self._comments)
        column += content
        sidebars = [self._sidebar() for _ in range(self.random.choice([0, 1, 1, 2]))]
        header = self._some(0.75, self._masthead, self._menu)
        header += self._some(0.35, self._notice, self._advert)
        footer = self._some(0.9, self._footer) + self._some(0.15, self._notice)
        if self._chance(0.16):
            return self._table(header, [column, *sidebars], footer)
        body = "".join(
            self._shuffled([self._maybe_in("column", column, 0.55), *sidebars])
        )
        html = self._maybe_in(
            "wrapper", header + self._maybe_in("wrapper", body, 0.4) + footer, 0.3
        )
        return f"<form>{html}</form>" if self._chance(0.03) else html

    def _table(self, header: str, columns: list[str], footer: str) -> str:
        """Build a page with a table layout, where some cells may contain unwrapped text."""
        if self._chance(0.6):
            header = self.random.choice([self._words(1, 5), self._link()])
            footer = self._prose(self.random.choice([3, 12]))
            columns = [
                columns[0],
                self._links(),
                *[self._prose(12)] * self._chance(0.3),
            ]
        cells = "".join(f"<td>{cell}</td>" for cell in self._shuffled(columns))
        if self._chance(0.3):
            return f"{header}<table><tr>{cells}</tr></table>{footer}"
        return f"<table><tr><td>{header}<tr>{cells}<tr><td>{footer}</table>"

    def _fragment(self) -> str:
        """Build main content with little or no surrounding boilerplate."""
        is_wrapped = self._chance(0.3)
        text = (
            self._box("article", self._prose(), _MAIN)
            if is_wrapped
            else self._blocks(_MAIN)
        )
        return self._some(0.2, self._menu) + text + self._some(0.2, self._footer)

    def _article(self) -> str:
        title_tag = self.random.choice(["h1"] * 5 + ["h2", "", ""])
        title_text = (
            self._link(14) if self._chance(0.08 * self.is_clear) else self._words(1, 14)
        )
        title = f"<{title_tag}{_MAIN}>{title_text}</{title_tag}>" if title_tag else ""
        if title and self._chance(0.2):
            byline = (
                f'<div class="byline"{_OTHER}>{self._words(2, 6)} {self._link()}</div>'
            )
            title = self._box("heading", title + byline * self._chance(0.5))
        if self._chance(0.06):
            rows = self._several(2, 9, lambda: f"<tr><td>{self._prose()}")
            return f"{title}<table{_MAIN}>{rows}</table>"
        if self._chance(0.12):
            body = "<br><br>".join(
                self._prose() for _ in range(self.random.randint(1, 6))
            )
        elif self._chance(0.2):
            heading = f"<h2>{self._words(1, 5)}</h2>" * self._chance(0.6)
            body = self._several(
                2,
                5,
                lambda: self._box("body", heading + self._blocks()) + self._inset(0.25),
            )
        elif self._chance(0.2):
            sections = [self._section() for _ in range(self.random.randint(1, 3))]
            body = "".join(self._shuffled([*sections, self._some(0.7, self._blocks)]))
        elif self._chance(0.06):
            open_divs = [
                f"<div>{self._aside_text(40)}" for _ in range(self.random.randint(2, 9))
            ]
            body = "".join(open_divs) + "</div>" * len(open_divs)
        else:
            body = self._maybe_in("body", self._blocks(), 0.25)
        if self._chance(0.15):
            parts = [
                self._box("article", part, _MAIN)
                for part in (title + body, self._blocks())
            ]
            return self._inset(1).join(parts)
        if self._chance(0.15):
            return title + self._box("article", body, _MAIN)
        footer = self._some(0.15, self._share)
        footer += self._some(0.15 * (self.named == 1), self._comments)
        if self._chance(0.1 * (self.tagged == 1)):
            nested = self._several(
                1, 5, lambda: f"<article>{self._aside_text(30)}</article>"
            )
            footer += f"<section{_OTHER}>{self._heading()}{nested}</section>"
        return self._box("article", title + body + footer, _MAIN)

    def _section(self) -> str:
        tag = self.random.choice(["section", "div"])
        attrs = self.random.choice(_TOPIC_ATTRIBUTES)
        heading = f"<h2>{self._words(1, 5)}</h2>" * self._chance(0.8)
        return f"<{tag}{attrs}>{heading}{self._blocks()}</{tag}>"

    def _blocks(self, label: str = "") -> str:
        parts = []
        for index in range(self.random.choice([1, 1, 2, 3, 4, 6, 9, 16])):
            tag = self.paragraph_tag
            content = self.paragraph.format(self._prose())
            if index and self._chance(0.22):
                tag, content = self._special_block()
            elif self._chance(0.03 * self.is_clear):
                parts.append(
                    f"<p{label}>{self._link(self.random.choice([3, 12, 40]))}</p>"
                )
            elif self._chance(0.04):
                fragments = [
                    self._prose(),
                    self._inline_advert(),
                    self._some(0.5, self._prose),
                ]
                content = self.paragraph.format(" ".join(self._shuffled(fragments)))
            attrs = self.random.choice(_TOPIC_ATTRIBUTES) * (
                tag[0] == "h" or self._chance(0.02)
            )
            boilerplate = self._inset(0.08) if index else ""
            parts.append(f"{boilerplate}<{tag}{attrs}{label}>{content}</{tag}>")
        return "".join(parts)

    def _special_block(self) -> tuple[str, str]:
        def build_row() -> str:
            return f"<tr>{self._several(2, 4, lambda: f'<td>{self._words(1, 4)}</td>')}</tr>"

        builders = {
            "h2": lambda: self._words(1, 8),
            "h3": lambda: self._words(1, 8),
            "p": lambda: self._prose(2),
            "pre": lambda: self._words(3, 40),
            "ul": lambda: self._several(2, 6, lambda: f"<li>{self._prose(8)}</li>"),
            "table": lambda: self._several(1, 4, build_row),
            "blockquote": lambda: self.random.choice(["{}", "<p>{}</p>"]).format(
                self._prose()
            ),
            "figure": lambda: f"<img><figcaption>{self._prose(8)}</figcaption>",
        }
        if self._chance(0.3 * self.is_clear):
            builders = {
                "p": lambda: self._link(self.random.choice([3, 12, 40])),
                "h2": lambda: self._link(8),
                "ol": lambda: self._several(1, 4, lambda: f"<li>{self._link(9)}</li>"),
            }
        tag = self.random.choice(list(builders))
        return tag, builders[tag]()

    def _inset(self, probability: float) -> str:
        """Build boilerplate to insert within an article, with the given probability."""
        builders = [self._advert, self._advert, self._teasers, self._form, self._share]
        builders.append(self._inline_advert)
        return self.random.choice(builders)() if self._chance(probability) else ""

    def _masthead(self) -> str:
        name = self.random.choice([self._link(), self._words(1, 3)])
        tag = self.random.choice(["h1", "h2", "div", "div"])
        slogan = f"<p>{self._prose(8)}</p>" * self._chance(0.4)
        return self._box(
            "masthead", f"<{tag}>{name}</{tag}>{slogan}{self._some(0.5, self._menu)}"
        )

    def _menu(self) -> str:
        return self._box("menu", self._links())

    def _footer(self) -> str:
        parts = [
            self._some(0.5, self._links),
            self._several(1, 2, lambda: self._aside_text(14)),
        ]
        return self._box("footer", "".join(self._shuffled(parts)))

    def _sidebar(self) -> str:
        def build_about() -> str:
            return self._heading() + self._several(1, 3, lambda: self._aside_text(28))

        def build_widget() -> str:
            builders = [
                build_about,
                self._teasers,
                self._links,
                self._advert,
                self._form,
            ]
            return self._maybe_in("wrapper", self.random.choice(builders)(), 0.4)

        if self._chance(0.1 * self.is_clear):
            return self._box("sidebar", self._long_read())
        return self._box("sidebar", self._several(1, 3, build_widget))

    def _notice(self) -> str:
        action = self.random.choice(
            [f"<button>{self._words(1, 2)}</button>", self._link(), ""]
        )
        return self._box("notice", self._aside_text(25) + action)

    def _advert(self) -> str:
        label = f"<div>{self._words(1, 1)}</div>" * self._chance(0.3)
        variants = [self._link(12), f"{self._prose(10)} {self._link()}"]
        text = self.random.choice(
            variants + [self._aside_text(14)] * (1 + 2 * (self.named == 1))
        )
        return self._box("advert", label + text, _OTHER)

    def _inline_advert(self) -> str:
        text = self.random.choice([self._link(9), self._prose(6), self._prose()])
        return f'<span class="advert"{_OTHER}>{text}</span>'

    def _long_read(self) -> str:
        """Build boilerplate that may be much longer than the article."""
        typical_words = self.random.choice([12, 30, 60, 120])
        return self._heading() + self._several(
            4, 40, lambda: f"<p>{self._prose(typical_words)}</p>"
        )

    def _share(self) -> str:
        return self._box("share", f"{self._words(0, 2)} {self._links()}", _OTHER)

    def _teasers(self) -> str:
        tag = self.random.choice(["div", "li", "article"])
        has_summary = self._chance(0.5)

        def build_teaser() -> str:
            return f"<{tag}>{self._link(9)}{self._aside_text(14) * has_summary}</{tag}>"

        return self._box(
            "sidebar", self._heading() + self._several(2, 5, build_teaser), _OTHER
        )

    def _form(self) -> str:
        fields = f"<label>{self._words(1, 3)}</label><input><button>{self._words(1, 2)}</button>"
        return (
            f"<form{_OTHER}>{self._aside_text(14) * self._chance(0.6)}{fields}</form>"
        )

    def _comments(self) -> str:
        if self._chance(0.2 * (self.named == 1)):
            return self._box("comments", self._long_read(), _OTHER)
        typical_words = self.random.choice([8, 20, 50, 90])
        as_list = self._chance(0.25)
        byline = self.random.choice(
            ["<div>{}</div>", "<b>{}</b> ", "<h4>{}</h4>", "<p>{}</p>", ""]
        )
        has_author_link = self._chance(0.5)
        has_reply_link = self._chance(0.4)

        def build_comment() -> str:
            body = self._several(1, 2, lambda: f"<p>{self._prose(typical_words)}</p>")
            author = byline.format(
                self._link() if has_author_link else self._words(1, 5)
            )
            content = author + body + self._link(1) * has_reply_link
            return f"<li>{content}</li>" if as_list else self._box("comment", content)

        thread = self._several(1, 7, build_comment)
        if not as_list and self._chance(0.25):
            comments = self._several(
                1, 6, lambda: f"<p>{self._prose(min(typical_words, 25))}</p>"
            )
            heading = f"<h3>{self._words(1, 2)}</h3>" * (
                self.tagged < 1 or self._chance(0.3)
            )
            return self._box("comments", heading + comments, _OTHER)
        return self._box(
            "comments",
            self._heading() + (f"<ol>{thread}</ol>" if as_list else thread),
            _OTHER,
        )

    def _links(self) -> str:
        max_words = self.random.choice([1, 2, 7])
        links = [self._link(max_words) for _ in range(self.random.randint(1, 7))]
        if self._chance(0.55):
            return f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>"
        return f"<div>{self.random.choice([' ', ' | ']).join(links)}</div>"

    def _heading(self) -> str:
        return f"<h3>{self._words(1, 3)}</h3>" * self._chance(0.6)

    def _aside_text(self, typical_words: int) -> str:
        return self.random.choice(
            ["{} ", "<p>{}</p>", "<p>{}</p>", "<div>{}</div>"]
        ).format(self._prose(typical_words))

    def _box(self, region: str, content: str, label: str = "") -> str:
        tags, class_names = (options.split() for options in _REGION_MARKUP[region])
        tag = self.random.choice(tags) if self._chance(self.tagged) else "div"
        class_name = (
            self.random.choice(class_names) if self._chance(self.named) else "x"
        )
        return f'<{tag} class="{class_name}"{label}>{content}</{tag}>'

    def _maybe_in(self, region: str, content: str, probability: float) -> str:
        return self._box(region, content) if self._chance(probability) else content

    def _prose(self, typical_words: int | None = None) -> str:
        length = (typical_words or self.paragraph_words) * self.random.lognormvariate(
            0, 0.7
        )
        clauses = [
            self._words(1, min(int(length) + 1, 13))
            for _ in range(int(length) // 7 + 1)
        ]
        if length > 8 and self._chance(0.2):
            clauses.insert(1, self._link(4))
        punctuation = [self.full_stop * self._chance(0.85) for _ in range(2)]
        return f"{punctuation[0]} ".join(clauses) + punctuation[1]

    def _link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self._words(1, max_words)}</a>'

    def _words(self, min_words: int, max_words: int) -> str:
        return self._several(
            min_words, max_words, lambda: "x" * self.random.randint(1, 9) + " "
        ).strip()

    def _several(self, min_count: int, max_count: int, build) -> str:
        return "".join(
            build() for _ in range(self.random.randint(min_count, max_count))
        )

    def _some(self, probability: float, *builders) -> str:
        return "".join(
            build() for build in self._shuffled(builders) if self._chance(probability)
        )

    def _shuffled(self, items) -> list:
        return self.random.sample(list(items), len(items))

    def _chance(self, probability: float) -> bool:
        return self.random.random() < probability
