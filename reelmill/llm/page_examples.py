"""A small labelled dataset of synthetic pages for training the default block classifier.

The classifier uses no lexical features, so pages are filled with numbered placeholder words. They
combine common page components in four markup styles: semantic elements, divs with descriptive class
names, generic divs, and flat markup, where a block can only be classified by the word count and
link density of the block and its neighbours.
"""

import itertools
import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_STYLES = ("semantic", "named", "bare", "flat")


def generate_example_pages(
    spark: SparkSession, num_pages: int = 600, seed: int = 0
) -> DataFrame:
    """Generate rows of synthetic `html` and the expected `main_text`, one block per line."""
    pages = [
        _Page(random.Random(f"{seed}/{n}"), _STYLES[n % len(_STYLES)])
        for n in range(num_pages)
    ]
    columns = {
        "html": [p.html for p in pages],
        "main_text": ["\n".join(p.main) for p in pages],
    }
    return spark.createDataFrame(pa.table(columns))


class _Page:
    def __init__(self, draw: random.Random, style: str) -> None:
        self._draw = draw
        self._style = style
        self._numbers = itertools.count()
        self._marked = style in ("semantic", "named")
        self.main: list[str] = []
        before_article = self._some(
            self._notice, self._header, self._menu, self._advert
        )
        after_article = self._some(
            self._related, self._comments, self._form, self._sidebar, self._footer
        )
        suffix = self._some(lambda: f"{after_article}</body></html>", chance=0.85)
        self.html = f"<html><body>{before_article}{self._article()}{suffix}"

    def _words(self, least: int, most: int) -> str:
        count = round(least * (most / least) ** self._draw.random())
        return " ".join(f"w{next(self._numbers)}" for _ in range(count))

    def _some(self, *builders, chance: float = 0.65) -> str:
        return "".join(
            builder() for builder in builders if self._draw.random() < chance
        )

    def _times(self, least: int, most: int, builder) -> str:
        return "".join(builder() for _ in range(self._draw.randint(least, most)))

    def _box(self, tag: str, class_name: str, inner_html: str) -> str:
        if self._style == "semantic" and tag != "div":
            return f"<{tag}>{inner_html}</{tag}>"
        if self._style == "flat":
            return f"<hr><p>{inner_html}<hr>".replace("div>", "p>")
        return (
            f'<div class="{class_name if self._marked else "box"}">{inner_html}</div>'
        )

    def _remark(self) -> str:
        """Generate boilerplate text, which can be very long only if the markup identifies it."""
        words = self._words(2, {"bare": 50, "flat": 18}.get(self._style, 250))
        return self._draw.choice([f"<p>{words}</p>", f"{words} "])

    def _link(self, least: int, most: int) -> str:
        return f'<a href="/">{self._words(least, most)}</a>'

    def _links(self, least: int, most: int) -> str:
        return f"<ul>{self._times(2, 6, lambda: f'<li>{self._link(least, most)}</li>')}</ul>"

    def _content(self, tag: str, least: int, most: int) -> str:
        words = self._words(least, most).split()
        self.main.append(" ".join(words))
        num_link_words = self._draw.randint(0, min(8, len(words) // 2)) * (
            self._draw.random() < 0.3
        )
        link = f'<a href="/">{" ".join(words[:num_link_words])}</a>'
        return f"<{tag}>{link} {' '.join(words[num_link_words:])}</{tag}>"

    def _article(self) -> str:
        builder_weights = {
            lambda: self._content("p", 20, 300): 12,
            lambda: self._content("p", 1, 20): 4,
            lambda: self._content("div", 1 if self._marked else 15, 120): 1,
            lambda: self._content("h2", 1, 9) + self._content("p", 15, 150): 2,
            lambda: f"<ul>{self._times(2, 5, lambda: self._content('li', 1, 25))}</ul>": 1,
            lambda: f"<table>{self._times(2, 6, lambda: self._content('td', 1, 6))}</table>": 0.5,
            lambda: self._content("blockquote", 6, 60): 1,
            self._advert: 1,
        }
        builders = self._draw.choices(
            list(builder_weights),
            list(builder_weights.values()),
            k=self._draw.randint(0, 12),
        )
        headline = self._some(lambda: self._content("h1", 1, 14), chance=0.9)
        if self._marked and self._draw.random() < 0.3:
            headline = f"<header>{headline}</header>"
        lead = self._content("p", 2 if self._marked else 40, 200)
        inner_html = headline + lead + "".join(builder() for builder in builders)
        suffix = self._some(lambda: self._links(1, 8), self._comments, chance=0.2)
        return self._box("article", "post", inner_html + suffix)

    def _notice(self) -> str:
        return self._box("div", "cookie", self._remark() + self._link(1, 3))

    def _header(self) -> str:
        tagline = self._some(lambda: f"<p>{self._words(2, 9)}</p>")
        return self._box("header", "masthead", f"<h1>{self._link(1, 3)}</h1>{tagline}")

    def _menu(self) -> str:
        inline_links = self._times(3, 8, lambda: f"{self._link(1, 2)} | ")
        return self._box(
            "nav", "menu", self._draw.choice([self._links(1, 3), inline_links])
        )

    def _advert(self) -> str:
        link = self._some(lambda: self._link(2, 8))
        return self._box("div", "ad", self._remark() + link)

    def _related(self) -> str:
        return self._box(
            "aside", "related", f"<h3>{self._words(1, 3)}</h3>{self._links(3, 12)}"
        )

    def _sidebar(self) -> str:
        about = f"<h3>{self._words(1, 3)}</h3>{self._remark()}"
        return self._box("aside", "sidebar", about + self._links(1, 5))

    def _comments(self) -> str:
        def build_comment() -> str:
            author = f"<div>{self._link(1, 2)} {self._words(1, 4)}</div>"
            return f"<div>{author}{self._remark()}</div>"

        thread = f"<h3>{self._words(1, 3)}</h3>{self._times(1, 4, build_comment)}"
        return self._box("div", "comments", thread)

    def _form(self) -> str:
        return self._box(
            "form", "subscribe", f"<label>{self._words(2, 14)}</label><input>"
        )

    def _footer(self) -> str:
        links = self._some(lambda: self._links(1, 3))
        return self._box("footer", "footer", links + self._remark())
