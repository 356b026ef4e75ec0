"""Extract the main text of web pages using composite text density.

Based on Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (2011). Density cannot distinguish an
article from other prose, such as comments and notices, so elements whose markup identifies them as boilerplate are
excluded from both the density sums and the output. So are unmarked comment threads that follow the article.
"""

import math
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from wardlake.llm.html_tree import BLOCKS, HEADINGS, Element, Page
from wardlake.llm.reader_comments import find_comments
from wardlake.llm.tasks import Columns, map_chunks

# Tags that can contain an article, and tags that can be a link list.
_CONTAINER_TAGS = frozenset("body main article section div center td form".split())
_GROUP_TAGS = frozenset("body section div ul ol dl table".split())
_TEXT_BLOCKS = BLOCKS - _CONTAINER_TAGS
_LINE_BREAK_TAGS = BLOCKS | {"br"}

# Tags, ARIA roles and class/id words that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "nav menu header footer aside dialog form button select label template svg video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "navigation menu menubar banner contentinfo complementary search form dialog alertdialog alert comment".split()
)
_BOILERPLATE_WORDS = frozenset(
    """pagination pager toolbar topbar masthead foot copyright side aside rail related recommended trending share
    sharing social ad ads adv adbox adsbygoogle promo promotion notification alert consent gdpr disclaimer popup modal
    overlay paywall subscribe subscription signup login reply replies respond responses discussion disqus""".split()
)
_BOILERPLATE_STEM = re.compile(
    "nav(?:bar|igation|$)|menu|breadcrumb|footer|sidebar|widget|advert|banner|sponsor|notice|cookie|newsletter"
    "|comment(?!ary)|header"
)
# Classes such as "has-sidebar" and "tag-social" are modifiers and do not identify the element's role.
_DESCRIPTIVE_PREFIXES = frozenset("has with without no tag category".split())
_ARTICLE_WORDS = frozenset("article entry post story".split())

_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the article from each row's ``html`` and return ``page_id``, ``url``, ``text`` and ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and block boundaries and line breaks
    become newlines. Each page is processed independently and in full, without a shuffle, so duplicate rows produce
    identical output. Ties go to the first subtree. A null page or one with no content yields an empty string, and
    null ids and URLs are passed through. Other columns are ignored, and empty input returns an empty result.
    """
    html_col = coalesce(col("html").cast("binary"), lit(b"")).alias("html")
    html_df = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), html_col
    )
    text_df = map_chunks(
        html_df,
        _extract_batch,
        "page_id long, url string, text string",
        sized_by="html",
    )
    return text_df.withColumn("n_chars", F.length("text").cast("long"))


def composite_density(
    chars: int, tags: int, link_chars: int, links: int, page_link_ratio: float
) -> float:
    """Return characters per tag, discounted by the proportion of links in both. Zero divisors are treated as one."""
    if not chars:
        return 0.0
    tags = tags or 1
    links = links or 1
    plain_chars = (chars - link_chars) or 1
    link_chars = link_chars or 1
    base = math.log(chars / plain_chars * link_chars + page_link_ratio * chars + math.e)
    return chars / tags * math.log(chars / link_chars * tags / links, base)


def extract_page_text(html: str) -> str:
    """Extract the main text from a single HTML page."""
    page = Page(html)
    is_content = _Densities(page).select_content()
    blocks: list[list[str]] = [[]]
    for index, text in page.texts:
        if text is None:
            blocks.append([])
        elif is_content[index]:
            blocks[-1].append(text)
    return "\n".join(
        filter(None, (" ".join("".join(block).split()) for block in blocks if block))
    )


def _extract_batch(chunk: pa.RecordBatch) -> Columns:
    return {
        "text": [
            extract_page_text(html.decode(errors="replace"))
            for html in chunk["html"].to_pylist()
        ]
    }


class _Densities:
    """Subtree statistics, text density and sum of child densities for each page element, by element index."""

    def __init__(self, page: Page):
        self.elements = elements = page.elements
        self.chars, self.link_chars, tag_counts, link_counts = (
            [0] * len(elements) for _ in range(4)
        )
        text_runs = [
            (index, length)
            for index, text in page.texts
            if text and (length := len(text.strip()))
        ]
        for index, length in text_runs:
            self.chars[index] += length
            self.link_chars[index] += length * elements[index].in_link
        self.holds_title = [element.tag == "h1" for element in elements]
        self.holds_main = [
            element.tag == "main" or element.attributes.get("role") == "main"
            for element in elements
        ]
        self.holds_blocks = [
            element.tag in ("body", "main", "article") for element in elements
        ]
        for index in range(len(elements) - 1, 0, -1):
            parent = elements[index].parent
            self.holds_blocks[parent] |= (
                self.holds_blocks[index] or elements[index].tag in _LINE_BREAK_TAGS
            )
            self.chars[parent] += self.chars[index]
            self.link_chars[parent] += self.link_chars[index]
            tag_counts[parent] += tag_counts[index] + 1
            link_counts[parent] += link_counts[index] + (elements[index].tag == "a")
            self.holds_title[parent] |= self.holds_title[index]
            self.holds_main[parent] |= self.holds_main[index]

        link_ratio = self.link_chars[0] / (self.chars[0] or 1)
        subtree_counts = zip(
            self.chars, tag_counts, self.link_chars, link_counts, strict=True
        )
        self.density = [
            composite_density(*counts, link_ratio) for counts in subtree_counts
        ]

        self.density_sum = [0.0] * len(elements)
        self.is_furniture = [False]
        self.article = [0]
        for index, element in enumerate(elements[1:], start=1):
            self.article.append(
                self.article[element.parent]
                or (index if element.tag == "article" else 0)
            )
            self.is_furniture.append(
                self.is_furniture[element.parent] or self._is_marked(index)
            )
        comments = find_comments(page, self.chars, self.is_furniture)
        for index, element in enumerate(elements[1:], start=1):
            self.is_furniture[index] |= (
                self.is_furniture[element.parent] or index in comments
            )
            if not self.is_furniture[index]:
                self.density_sum[element.parent] += self.density[index]
        for index, length in text_runs:
            if elements[index].tag in _CONTAINER_TAGS and not elements[index].in_link:
                self.density_sum[index] += composite_density(
                    length, 0, 0, 0, link_ratio
                )

    def select_content(self) -> list[bool]:
        """Return a mask of the elements whose direct text belongs to the article.

        Select the container with the highest density sum, and use the minimum density on its path to the body as the
        threshold. An article may have several parts, so for each element that meets the threshold along with all its
        ancestors, also select the subtree's highest-sum container if its structure matches the first selection.
        """
        elements = self.elements
        densest = self._densest_containers()
        best = index = densest[0]
        threshold = self.density[best]
        while index:
            threshold = min(threshold, self.density[index := elements[index].parent])

        parts, meets_threshold = set(), [True]
        for index, element in enumerate(elements[1:], start=1):
            meets_threshold.append(
                meets_threshold[element.parent] and self.density[index] >= threshold
            )
            if meets_threshold[index] and densest[index]:
                parts.add(densest[index])
        regions = {
            self.article[part] or part
            for part in {best, *parts}
            if self._is_built_like(part, best)
        }
        regions.update(self._companions(regions))

        is_content = [0 in regions and not self._is_link_list(0)]
        for index, element in enumerate(elements[1:], start=1):
            inherits = (
                is_content[element.parent] or element.parent in regions
            ) and not self.is_furniture[index]
            is_content.append(
                index in regions or inherits and not self._is_link_list(index)
            )
        return is_content

    def _densest_containers(self) -> list[int]:
        """Return the index of the container with the highest density sum in each subtree, or 0 if there is none.

        Containers without nested blocks are treated as paragraphs and skipped. If the page marks up an article, only
        that article's containers are considered.
        """
        containers = [
            index
            for index, element in enumerate(self.elements)
            if element.tag in _CONTAINER_TAGS
            and self.holds_blocks[index]
            and not self.is_furniture[index]
        ]
        threshold = max(self.density_sum[index] for index in containers) / 4
        titled_articles = {
            self.article[i] for i in containers if self.holds_title[i]
        } - {0}
        articles = titled_articles or {
            self.article[i] for i in containers if self.density_sum[i] >= threshold
        } - {0}

        scores = [(-1.0, 0)] * len(self.elements)
        for index in containers:
            if not articles or self.article[index] in articles:
                scores[index] = (self.density_sum[index], -index)
        for index in range(len(self.elements) - 1, 0, -1):
            parent = self.elements[index].parent
            scores[parent] = max(scores[parent], scores[index])
        return [-negated_index for _, negated_index in scores]

    def _is_built_like(self, index: int, other_index: int) -> bool:
        """Return True if two elements have matching tags and classes up to their lowest common ancestor."""
        while index != other_index:
            element = self.elements[index]
            other = self.elements[other_index]
            if (element.tag, element.attributes.get("class")) != (
                other.tag,
                other.attributes.get("class"),
            ):
                return False
            index, other_index = element.parent, other.parent
        return True

    def _companions(self, regions: set[int]) -> list[int]:
        """Return elements to include regardless of density: title, lead, intervening blocks and matching sections."""
        first, last = min(regions), max(regions)
        if not first:
            return []
        parent = self.elements[first].parent
        # A section's parent is the article body, so the title may be a sibling of that parent.
        is_section = (
            self.elements[first].tag == "section" and not self.holds_title[first]
        )
        scope = self.elements[parent].parent if is_section and parent else parent
        before = [] if self.holds_title[first] else range(scope, first)
        titles = [
            index
            for index in before
            if self.elements[index].tag == "h1" and not self.is_furniture[index]
        ][-1:]
        start = min([first, *titles])
        parents = {parent, *(self.elements[title].parent for title in titles)}
        siblings = [
            index
            for index in range(start, len(self.elements))
            if self.elements[index].parent in parents
        ]
        blocks = [
            index
            for index in siblings
            if index < last and self.elements[index].tag in _TEXT_BLOCKS
        ]
        # Sibling divs without a class always match, so only include those between regions.
        parts = [
            i
            for i in siblings
            if (is_section or first < i < last) and self._is_built_like(i, first)
        ]
        mostly_text = (
            index
            for index in titles + blocks + parts
            if 2 * self.link_chars[index] < self.chars[index]
        )
        return [index for index in mostly_text if not self.is_furniture[index]]

    def _is_link_list(self, index: int) -> bool:
        mostly_links = 3 * self.link_chars[index] > 2 * self.chars[index]
        return (
            mostly_links
            and self.elements[index].tag in _GROUP_TAGS
            and not self.holds_title[index]
        )

    def _is_marked(self, index: int) -> bool:
        """Return True if an element is marked as boilerplate and does not wrap the article."""
        element = self.elements[index]
        if (
            not (
                markers := _find_boilerplate_markers(
                    element, self.elements[element.parent]
                )
            )
            or self.holds_main[index]
        ):
            return False
        if markers == {"header"} and self.article[index]:
            return False
        is_wrapper = (
            element.tag in _CONTAINER_TAGS
            and self.holds_title[index]
            and 2 * self.chars[index] > self.chars[0]
        )
        return not is_wrapper


def _find_boilerplate_markers(element: Element, parent: Element) -> set[str]:
    markers = {element.tag} if element.tag in _BOILERPLATE_TAGS else set()
    if attributes := element.attributes:
        markers |= _BOILERPLATE_ROLES.intersection(attributes.get("role", "").split())
        is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
        if is_hidden or _HIDDEN_STYLE.search(attributes.get("style", "")):
            markers.add("hidden")
        # Avoid false positives: heading ids repeat the heading text, and code classes are for syntax highlighting.
        if element.tag not in HEADINGS and parent.tag not in ("pre", "code"):
            markers |= _find_boilerplate_words(
                f"{attributes.get('class', '')} {attributes.get('id', '')}"
            )
    return markers


@lru_cache(maxsize=4096)
def _find_boilerplate_words(names: str) -> frozenset[str]:
    markers: set[str] = set()
    for name in names.split():
        words = [part.lower() for part in _NAME_PART.findall(name)]
        if words and words[0] not in _DESCRIPTIVE_PREFIXES:
            matches = {
                word
                for word in words
                if word in _BOILERPLATE_WORDS or _BOILERPLATE_STEM.search(word)
            }
            markers |= matches - ({"header"} if words[0] in _ARTICLE_WORDS else set())
    return frozenset(markers)
