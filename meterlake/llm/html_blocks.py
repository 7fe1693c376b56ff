"""Segment HTML into a flat list of text blocks with features derived from the markup."""

import math
import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlake.llm.expressions import sanitize_utf8

_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table td th tr ul".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# How strongly each tag indicates prose. These tags and list tags do not start a new container.
_PROSE_TAG_SCORES = {
    "li": 1,
    "dd": 1,
    "dt": 1,
    "p": 2,
    "pre": 2,
    "blockquote": 2,
    "h1": 4,
}
_PROSE_TAG_SCORES |= dict.fromkeys(("h2", "h3", "h4", "h5", "h6"), 3)
_LIST_TAGS = frozenset(("ul", "ol", "dl"))
# Tag names and class, id, role or itemprop tokens that indicate article content or boilerplate.
_ARTICLE_KEYWORDS = frozenset(
    "article articlebody content entry main post story".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement alert aside banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog discussion footer form "
    "header login masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo recommended related replies reply search share sidebar signup social sponsor sponsored "
    "subscribe widget".split()
)
# Modifier classes such as "has-sidebar" or "tag-cookies" describe state or topic rather than role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:has|with|without|no|tag|category)[-_]\S+"
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_DISPLAY_NONE_PATTERN = re.compile(r"display\s*:\s*none", re.IGNORECASE)

_BLOCK_FEATURES = (
    "words",
    "link_words",
    "prose",
    "in_chrome",
    "in_article",
    "bare_links",
    "mass",
)
_BLOCKS_ARROW_TYPE = pa.list_(
    pa.struct({"text": pa.string(), **dict.fromkeys(_BLOCK_FEATURES, pa.int32())})
)
_BLOCKS_SCHEMA = (
    f"array<struct<text: string, {', '.join(f'{n}: int' for n in _BLOCK_FEATURES)}>>"
)


def extract_text_blocks(html_col: str) -> Column:
    """Extract a page's text blocks in order, decoding HTML entities and collapsing whitespace.

    Besides text, words and link_words, each block has ``prose`` (tag score from 0 to 4),
    ``in_chrome`` (1 inside boilerplate such as a menu, footer or ad), ``in_article`` (1 inside
    article markup, -1 outside it, 0 if the page has none), ``bare_links`` (the number of link-only
    blocks in its container) and ``mass`` (the container's non-link word count, as a percentage of
    the highest such count on the page).
    """

    @F.arrow_udf(_BLOCKS_SCHEMA)
    def parse_pages(pages: pa.Array) -> pa.Array:
        return pa.array(
            [_BlockParser().blocks_of(page.as_py()) for page in pages],
            _BLOCKS_ARROW_TYPE,
        )

    return parse_pages(sanitize_utf8(html_col))


@dataclass(eq=False)
class _Element:
    """An open HTML element.

    ``chrome`` and ``container`` refer to the nearest enclosing boilerplate and container elements,
    either of which may be the element itself.
    """

    tag: str = ""
    unseen: bool = False
    link: bool = False
    article: bool = False
    prose: int = 0
    chrome: "_Element | None" = None
    container: "_Element | None" = None
    outer_container: "_Element | None" = None
    holds_headline: bool = False


class _BlockParser(HTMLParser):
    def blocks_of(self, html: str) -> list[tuple]:
        self.open, self.open_tags = [_Element()], Counter()
        self.blocks, self.pieces, self.link_words, self.after_break = [], [], 0, False
        # HTMLParser rejects unknown "<![" sections, whereas browsers skip them like any other "<!".
        self.feed(html.replace("<![", "<!_["))
        self.close()
        self.end_block()
        return _add_context_features(self.blocks)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block or tag == "br" and self.after_break:
            self.end_block()
        if tag in _VOID_TAGS:
            if tag == "br":
                self.pieces.append(" ")
                self.after_break = True
            return
        if is_block or tag == "a":
            self.handle_endtag("p" if is_block else "a")
        parent = self.open[-1]
        attr_map = {name: value or "" for name, value in attrs}
        is_hidden = "hidden" in attr_map or _DISPLAY_NONE_PATTERN.search(
            attr_map.get("style", "")
        )
        element = _Element(
            tag,
            bool(parent.unseen or is_hidden or tag in _HIDDEN_TAGS),
            parent.link or tag == "a" and "href" in attr_map,
            parent.article,
            _PROSE_TAG_SCORES.get(tag, 0) if is_block else parent.prose,
            parent.chrome,
            parent.container,
        )
        if is_block and tag not in ("html", "body"):
            attr_text = " ".join(
                attr_map.get(name, "") for name in ("class", "id", "role", "itemprop")
            )
            tokens = {
                tag,
                *map(
                    str.lower,
                    _NAME_TOKEN_PATTERN.findall(
                        _MODIFIER_CLASS_PATTERN.sub("", attr_text)
                    ),
                ),
            }
            if tokens & _BOILERPLATE_KEYWORDS:
                element.chrome = element
            elif tokens & _ARTICLE_KEYWORDS:
                element.article = True
            if tag not in _PROSE_TAG_SCORES and tag not in _LIST_TAGS:
                element.container, element.outer_container = element, parent.container
            if tag in ("h1", "main") and parent.chrome:
                parent.chrome.holds_headline = True
        self.open.append(element)
        self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self.open_tags[tag]:
            closing_tag = self.open[-1].tag
            if closing_tag in _BLOCK_TAGS:
                self.end_block()
            self.open_tags[self.open.pop().tag] -= 1
            if closing_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        element = self.open[-1]
        if not element.unseen:
            self.pieces.append(data)
            self.link_words += element.link and len(data.split())
            self.after_break &= data.isspace()

    def end_block(self) -> None:
        if words := "".join(self.pieces).split():
            link_words = min(self.link_words, len(words))
            self.blocks.append((" ".join(words), len(words), link_words, self.open[-1]))
        self.pieces, self.link_words = [], 0


def _add_context_features(blocks: list[tuple[str, int, int, _Element]]) -> list[tuple]:
    """Replace each block's element with features computed in the context of the whole page."""
    region_words = Counter()
    block_counts = Counter(element.container for *_, element in blocks)
    for _, words, _, element in blocks:
        region_words[element.chrome] += words
        # Treat a div or table cell that contains a single text block as a paragraph.
        is_plain = element.container not in (None, element.chrome) and not element.prose
        if is_plain and block_counts[element.container] == 1:
            element.container = element.container.outer_container
    # A form or layout column that wraps the headline and most of the page is not boilerplate.
    half_page_words = region_words.total() / 2
    content_regions = {
        region
        for region in region_words
        if region is None
        or region.holds_headline
        and region_words[region] > half_page_words
    }
    non_link_words, link_only_blocks, has_article = Counter(), Counter(), False
    for _, words, link_words, element in blocks:
        if element.chrome in content_regions:
            non_link_words[element.container] += words - link_words
            link_only_blocks[element.container] += words == link_words
            has_article |= element.article
    max_non_link_words = max([1, *non_link_words.values()])
    return [
        (
            *block,
            element.prose,
            int(element.chrome not in content_regions),
            1 if element.article else -has_article,
            link_only_blocks[element.container],
            math.ceil(100 * non_link_words[element.container] / max_non_link_words),
        )
        for *block, element in blocks
    ]
