"""Synthetic labelled pages for training the default classifier when no annotated data is available.

Layouts, tags and class names are randomised. A class name may be semantic, neutral or misleading.
"""

import string
from collections.abc import Callable, Iterator
from random import Random

_NEUTRAL_NAMES = ("", "", "box", "row", "col", "inner", "wrap", "module")
_CONTENT_NAMES = ("content", "post", "entry-content", "story", "article-body", "text")
_MISLEADING_NAMES = (
    "sidebar-left",
    "layout sidebar",
    "social-on",
    "widget-area",
    "page header-fixed",
    "comments-open",
)
_BOILERPLATE_NAMES = (
    "ad",
    "advert",
    "promo",
    "sponsored",
    "related",
    "share",
    "newsletter",
    "comment",
)
_NOTICES = (
    "This site stores cookies on your device.",
    "By browsing further you accept our privacy policy and give your consent.",
    "Subscribe to our newsletter and never miss a story.",
    "Advertisement",
)
_COMMENTS_HEADINGS = (
    "Comments",
    "12 replies",
    "Leave a reply",
    "From our readers",
    "Your reactions",
    "Top comments",
)


class _SyntheticPageBuilder:
    """Generates one page and records its article blocks in ``content``, in document order."""

    def __init__(self, rng: Random):
        self.random, self.content = rng, []
        self.has_landmarks, self.has_telling_names = self.chance(0.5), self.chance(0.65)

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def some(
        self,
        generate: Callable[[], str],
        min_count: int,
        max_count: int,
        separator: str = "",
    ) -> str:
        return separator.join(
            generate() for _ in range(self.random.randint(min_count, max_count))
        )

    def words(self, min_words: int, max_words: int) -> str:
        def generate_word() -> str:
            return "".join(
                self.random.choices(string.ascii_lowercase, k=self.random.randint(2, 8))
            )

        return self.some(generate_word, min_words, max_words, " ").capitalize()

    def sentences(self, max_sentences: int = 4) -> str:
        return self.some(
            lambda: self.words(1, 18) + self.random.choice('........!?:"'),
            1,
            max_sentences,
            " ",
        )

    def kept(self, text: str) -> str:
        self.content.append(text)
        return text

    def box(self, inner_html: str, tag: str = "div", *class_names: str) -> str:
        """Wrap HTML in an element, using the semantic tag and class name only if each is enabled for this page."""
        tag = tag if self.has_landmarks else "div"
        class_name = self.random.choice(
            class_names if class_names and self.has_telling_names else _NEUTRAL_NAMES
        )
        return f"<{tag} class='{class_name}'>{inner_html}</{tag}>"

    def wrapped(self, inner_html: str, probability: float) -> str:
        if not self.chance(probability):
            return inner_html
        class_names = self.random.choice(
            (_NEUTRAL_NAMES, _CONTENT_NAMES, _MISLEADING_NAMES)
        )
        return f"<div class='{self.random.choice(class_names)}'>{inner_html}</div>"

    def links(self) -> str:
        if self.chance(0.3):
            return self.some(lambda: f"<a href=/>{self.words(1, 3)}</a>", 2, 6, " | ")
        return f"<ul>{self.some(lambda: f'<li><a href=/>{self.words(1, 7)}</a>', 2, 6)}</ul>"

    def notice(self) -> str:
        text = self.random.choice(("{}", "<p>{}</p>")).format(
            self.random.choice(_NOTICES)
        )
        return self.box(
            text + "<button>OK</button>" * self.chance(0.5),
            "div",
            "cookie-bar",
            "notice",
            "promo",
        )

    def comments(self) -> str:
        byline = self.random.choice(
            ("<h4>{}</h4>", "<div>{}</div>", "<p><b>{}</b></p>", "")
        )
        template = self.random.choice(
            (
                "<div>{}</div>",
                "<article>{}</article>",
                "<li>{}</li>" if byline else "{}",
            )
        )
        thread = self.some(
            lambda: template.format(
                f"{byline.format(self.words(1, 3))}<p>{self.sentences()}</p>"
            ),
            2,
            5,
        )
        heading = f"<h3>{self.random.choice(_COMMENTS_HEADINGS)}</h3>"
        if self.chance(0.3):
            return heading + thread
        has_cues = byline or self.has_telling_names
        return self.box(
            heading * (not has_cues or self.chance(0.5)) + thread,
            "section",
            "comments",
            "replies",
        )

    def body_part(self) -> str:
        random_value = self.random.random()
        if random_value < 0.1:
            tag = self.random.choice(("h2", "h3"))
            section = f"<{tag}>{self.kept(self.words(1, 6))}</{tag}><p>{self.kept(self.sentences())}</p>"
            return self.box(section, "section") if self.chance(0.3) else section
        if random_value < 0.2:
            opening_tags = self.random.choice(
                ("ul><li", "ol><li", "table><tr><td", "pre", "blockquote")
            )
            outer_tag, _, item_tags = f"<{opening_tags}>".partition(">")
            items = self.some(
                lambda: item_tags + self.kept(self.words(1, 6)),
                1,
                4 if item_tags else 1,
            )
            return f"{outer_tag}>{items}</{outer_tag[1:]}>"
        if random_value < 0.26:
            return f"<p><a href=/>{self.kept(self.words(2, 9))}</a></p><p>{self.kept(self.sentences())}</p>"
        if random_value < 0.32:
            name = self.random.choice(_BOILERPLATE_NAMES)
            return f"<div class={name}>{f'<h3>{self.words(1, 3)}</h3>' * self.chance(0.3)}<p>{self.sentences(2)}</div>"
        if random_value < 0.35:
            return self.notice()
        if random_value < 0.39:
            tag = self.random.choice(("aside", "footer", "form", "nav"))
            return f"<{tag}><p>{self.sentences(2)}</p></{tag}>"
        return f"<p>{self.kept(self.sentences())}</p>"

    def article(self, headline: str) -> str:
        tag = "h1" if self.chance(0.75) else "h2"
        header = f"<{tag}>{self.kept(headline)}</{tag}>" if self.chance(0.9) else ""
        if header and self.chance(0.35):
            lead = (
                f"<p>{self.kept(self.words(10, 30) + '.')}</p>"
                if self.chance(0.5)
                else ""
            )
            template = (
                "<header>{}</header>"
                if self.has_landmarks
                else "<div class=entry-header>{}</div>"
            )
            header = template.format(
                header + lead + f"<p>{self.words(1, 4)}</p>" * self.chance(0.6)
            )
        body = self.wrapped(
            f"<p>{self.kept(self.sentences())}</p>" + self.some(self.body_part, 0, 9),
            0.5,
        )
        related = (
            self.box(f"<h3>{self.words(1, 3)}</h3>{self.links()}", "div", "related")
            if self.chance(0.5)
            else ""
        )
        footer = (related or self.links()) * self.chance(0.4)
        if self.chance(0.25):
            return self.box(
                header + body + footer + self.comments(), "article", *_CONTENT_NAMES
            )
        return self.box(
            header + body + footer, "article", *_CONTENT_NAMES
        ) + self.comments() * self.chance(0.3)

    def sidebar(self) -> str:
        def generate_widget() -> str:
            inner_html = (
                self.links()
                if self.chance(0.5)
                else self.some(lambda: f"<p>{self.sentences(2)}</p>", 1, 2)
            )
            return self.box(
                f"<h3>{self.words(1, 3)}</h3>" * self.chance(0.7) + inner_html,
                "div",
                "widget",
            )

        return self.box(self.some(generate_widget, 1, 3), "aside", "sidebar", "side")

    def page(self) -> str:
        site_name = self.words(1, 2)
        headline = self.words(1, 9)
        brand = self.random.choice(
            ("<h1>{}</h1>", "<h1><a href=/>{}</a></h1>", "<div>{}</div>")
        ).format(site_name)
        header_parts = (
            self.box(brand, "header", "header"),
            self.box(self.links(), "nav", "menu"),
            self.notice(),
        )
        footer_parts = (
            self.box(self.sentences(1), "footer", "footer"),
            f"<div class=ad>{self.sentences(1)}</div>",
        )
        header, footer = (
            "".join(part for part in parts if self.chance(0.6))
            for parts in (header_parts, footer_parts)
        )
        main_html = (
            self.article(headline) if self.chance(0.95) else "<article></article>"
        )
        if self.chance(0.4):
            main_html = self.box(main_html, "main", "main")
        if self.chance(0.5):
            main_html = (
                main_html + self.sidebar()
                if self.chance(0.7)
                else self.sidebar() + main_html
            )
        body = self.wrapped(header + self.wrapped(main_html, 0.4) + footer, 0.3)
        title = f"<title>{headline} | {site_name}</title>" * self.chance(0.6)
        return title + (f"<form>{body}</form>" if self.chance(0.1) else body)


def generate_synthetic_pages(
    n_pages: int = 800, seed: int = 0
) -> Iterator[tuple[str, str]]:
    """Yield an (HTML, main text) pair for each synthetic page."""
    rng = Random(seed)
    for _ in range(n_pages):
        builder = _SyntheticPageBuilder(rng)
        yield builder.page(), "\n\n".join(builder.content)
