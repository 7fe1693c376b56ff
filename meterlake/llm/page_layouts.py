"""Synthetic labelled pages used as the block classifier's default training data.

Pages are built from common page sections in four markup styles: semantic tags, named ``div``
elements, bare ``div`` elements, and no wrappers. The words are placeholders, as no feature depends
on their content.
"""

import random
from itertools import count, cycle, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from meterlake.llm.main_text import BLOCK_SEPARATOR

_SEMANTIC, _NAMED, _BARE, _FLAT = _STYLES = range(4)
# Opening tags for each page section, as (semantic style, named style).
_OPENING_TAGS = {
    "header": ("header", 'div class="site-header"'),
    "menu": ("nav", 'div id="menu"'),
    "notice": ('div role="dialog"', 'div class="cookie-notice"'),
    "advert": ("aside", 'div class="advert"'),
    "sidebar": ("aside", 'div class="sidebar"'),
    "form": ("form", 'div class="newsletter"'),
    "comments": ('section id="comments"', 'div class="comment-list"'),
    "footer": ("footer", 'div id="footer"'),
    "article": ("article", 'div class="post-content"'),
}


def generate_labelled_pages(
    spark: SparkSession, n_pages: int = 1_000, seed: int = 0
) -> DataFrame:
    """Generate synthetic pages with their ``html`` and ground-truth ``main_text``."""
    rng = random.Random(seed)
    html, texts = zip(
        *(
            _SyntheticPage(rng, style).written()
            for style in islice(cycle(_STYLES), n_pages)
        )
    )
    return spark.createDataFrame(pa.table({"html": html, "main_text": texts}))


class _SyntheticPage:
    def __init__(self, rng: random.Random, style: int):
        self.chance = rng
        self.style = style
        self.serial = count()
        self.main = []

    def written(self) -> tuple[str, str]:
        before = self.some("header", "menu", "notice", "advert", "sidebar")
        article = self.part("article", self.article())
        after = self.some("form", "comments", "sidebar", "advert", "footer")
        return f"<body>{before}{article}{after}</body>", BLOCK_SEPARATOR.join(self.main)

    def article(self) -> str:
        parts = [self.prose("h1", 1, 14)] if self.chance.random() < 0.85 else []
        paragraph_tag = self.chance.choice(("p",) * 8 + ("div", "br"))
        for _ in range(self.chance.randint(1, 12)):
            draw = self.chance.random()
            if draw < 0.6:
                parts.append(
                    self.prose(
                        paragraph_tag, 15, 160, self.chance.choice((0, 0, 0, 2, 6))
                    )
                )
            elif draw < 0.78:
                parts.append(
                    self.prose(
                        paragraph_tag, 1, 14, self.chance.choice((0, 0, 0, 0, 2))
                    )
                )
            elif draw < 0.84:
                parts.append(self.prose("h2", 1, 8))
            elif draw < 0.88:
                parts.append(
                    self.prose(self.chance.choice(("blockquote", "pre")), 3, 70)
                )
            elif draw < 0.92:
                parts.append(
                    f"<ul>{''.join(self.prose('li', 1, 20) for _ in range(3))}</ul>"
                )
            elif draw < 0.94 and self.style < _BARE:
                parts.append(
                    f"<table>{''.join(self.prose('td', 1, 4) for _ in range(4))}</table>"
                )
            else:
                parts.append(
                    self.some("menu") + f"<aside>{self.some('advert')}</aside>"
                )
        if self.chance.random() < (0.4 if self.style < _BARE else 0.1):
            size = self.chance.randint(1, 4)
            sections = [
                "".join(parts[i : i + size]) for i in range(0, len(parts), size)
            ]
            parts = [f"<div>{section}</div>" for section in sections]
        return "".join(parts)

    def some(self, *names: str) -> str:
        return "".join(
            self.chrome(name) for name in names if self.chance.random() < 0.6
        )

    def chrome(self, name: str) -> str:
        words, links = self.words, self.links
        replies = "".join(
            f"<div><div>{links(1, 1, 2)} {words(2, 4)}</div><p>{words(3, 60)}</p></div>"
            for _ in range(self.chance.randint(1, 4))
        )
        contents = {
            "header": f"<div>{links(1, 1, 3)}</div><div>{words(2, 9)}</div>",
            "menu": self.chance.choice(
                (f"<ul>{links(6, 1, 3, 'li')}</ul>", links(6, 1, 2))
            ),
            "notice": f"<p>{words(8, 35)} {links(1, 1, 3)}</p>",
            "advert": f"{words(2, 25)} {links(self.chance.randint(0, 1), 2, 4)}",
            "sidebar": f"<h3>{words(1, 3)}</h3><ul>{links(4, 3, 12, 'li')}</ul>{words(0, 25)}",
            "form": f"<p>{words(4, 18)}</p><label>{words(1, 2)}</label><input>",
            "comments": f"<h3>{words(1, 3)}</h3>{replies}",
            "footer": f"<p>{words(3, 25)}</p>{links(3, 1, 2)}",
        }
        return self.part(name, contents[name])

    def part(self, name: str, content: str) -> str:
        if self.style == _FLAT:
            return f"{content}<hr>"
        # Pages with semantic or named markup do not always use it for every section.
        is_bare = self.style == _BARE or self.chance.random() < 0.2
        opening_tag = "div" if is_bare else _OPENING_TAGS[name][self.style]
        return f"<{opening_tag}>{content}</{opening_tag.split()[0]}>"

    def prose(
        self, tag: str, min_words: int, max_words: int, n_link_words: int = 0
    ) -> str:
        text = self.words(min_words, max_words)
        anchor = self.words(n_link_words, n_link_words)
        self.main.append(f"{text} {anchor}".strip())
        content = f'{text} <a href="#">{anchor}</a>'
        return f"{content}<br><br>" if tag == "br" else f"<{tag}>{content}</{tag}>"

    def links(
        self, n_links: int, min_words: int, max_words: int, tag: str = "span"
    ) -> str:
        anchors = (self.words(min_words, max_words) for _ in range(n_links))
        return " ".join(
            f'<{tag}><a href="#">{anchor}</a></{tag}>' for anchor in anchors
        )

    def words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            f"w{next(self.serial)}"
            for _ in range(self.chance.randint(min_words, max_words))
        )
