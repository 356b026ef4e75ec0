"""Detect reader comments by their heading or thread structure when no tag or class identifies them."""

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

from wardlake.llm.html_tree import HEADINGS, Element, Page

_MAX_BYLINE_CHARS = 80
_POST_TAGS = frozenset("article blockquote div li section".split())
_THREAD_TAGS = frozenset("article div ol section ul".split())

# Terms for reader comments in English, German, French and Spanish, and patterns for comment section headings.
_COMMENTS = "(?:comments?|responses|replies|kommentare?|commentaires?|comentarios?)"
_BARE_HEADING = re.compile(rf"{_COMMENTS}:?", re.IGNORECASE)
_CLEAR_HEADING = re.compile(
    rf"""(?:\d+|readers?'?|user)\s+{_COMMENTS}(?:\s+(?:to|on)\s+["“].*)?:?
    |{_COMMENTS}\s*\(\d+\)|(?:leave|post)\s+a\s+(?:comment|reply)""",
    re.IGNORECASE | re.VERBOSE | re.DOTALL,
)


class _Block(NamedTuple):
    """A text block and the index of the element in which it starts."""

    element: int
    text: str


def find_comments(
    page: Page, char_counts: list[int], is_boilerplate: list[bool]
) -> set[int]:
    """Return the indices of reader comment elements, given each element's character count and boilerplate flag.

    Comments follow an article, so only elements after a title and some body text are considered.
    """
    elements = page.elements
    titles = (
        index
        for index, element in enumerate(elements)
        if element.tag == "h1" and not is_boilerplate[index]
    )
    if not (title_index := next(titles, 0)):
        return set()
    blocks = list(_iter_blocks(page))
    body_candidates = (
        index
        for index, text in blocks
        if index > title_index and len(text) > _MAX_BYLINE_CHARS
    )
    if not (
        body_start := next(
            (
                i
                for i in body_candidates
                if not is_boilerplate[i] and not _is_headline(elements, i)
            ),
            0,
        )
    ):
        return set()

    first_blocks = _find_first_blocks(elements, blocks)
    children_by_parent = defaultdict(list)
    for index in sorted(first_blocks):
        if index > body_start and not is_boilerplate[index]:
            children_by_parent[elements[index].parent].append(index)
    comments = {
        index
        for siblings in children_by_parent.values()
        for index in _find_comments_by_heading(elements, first_blocks, siblings)
    }

    branch_roots = _find_branches_after_article(elements, title_index, body_start)
    for siblings in children_by_parent.values():
        for posts in _find_comment_threads(
            elements,
            first_blocks,
            char_counts,
            [index for index in siblings if index in branch_roots],
        ):
            containers = {branch_roots[post] for post in posts}
            # A list surrounded by body text is part of the article, regardless of how its items are structured.
            if 4 * sum(char_counts[post] for post in posts) >= 3 * sum(
                char_counts[container] for container in containers
            ):
                comments |= containers
    return comments


def _iter_blocks(page: Page) -> Iterator[_Block]:
    for _, group in groupby(page.texts, key=lambda run: run[1] is None):
        runs = [(index, text) for index, text in group if text]
        if non_blank := [index for index, text in runs if not text.isspace()]:
            yield _Block(non_blank[0], "".join(text for _, text in runs).strip())


def _find_first_blocks(
    elements: list[Element], blocks: list[_Block]
) -> dict[int, _Block]:
    """Map each element to the first text block that starts inside it, omitting elements with none."""
    first_blocks: dict[int, _Block] = {}
    for block in blocks:
        index = block.element
        while index and index not in first_blocks:
            first_blocks[index] = block
            index = elements[index].parent
    return first_blocks


def _is_headline(elements: list[Element], index: int) -> bool:
    return not {"h1", "h2", "h3"}.isdisjoint(
        (elements[index].tag, elements[elements[index].parent].tag)
    )


def _find_comments_by_heading(
    elements: list[Element], first_blocks: dict[int, _Block], siblings: list[int]
) -> list[int]:
    """Return the siblings starting at a heading such as "3 comments".

    A bare "Comments" heading could be an article section, so it must be followed by a thread container.
    """
    for position, (index, next_index) in enumerate(pairwise(siblings)):
        start, text = first_blocks[index]
        if elements[index].tag in HEADINGS and not elements[start].in_link:
            precedes_thread = elements[next_index].tag in _THREAD_TAGS
            if (
                _CLEAR_HEADING.fullmatch(text)
                or precedes_thread
                and _BARE_HEADING.fullmatch(text)
            ):
                return siblings[position:]
    return []


def _find_branches_after_article(
    elements: list[Element], title_index: int, body_start: int
) -> dict[int, int]:
    """Map each element after the article container to the root of its branch.

    The article container holds both the title and the first body text; a branch root is the highest ancestor that
    holds neither. The result is empty if an ``<article>`` tag already marks where the article ends.
    """
    path = [body_start]
    while path[-1]:
        path.append(elements[path[-1]].parent)
    article_container, *ancestors = (index for index in path if index <= title_index)
    if any(
        elements[index].tag == "article" for index in (article_container, *ancestors)
    ):
        return {}
    ancestor_set, branch_roots = set(ancestors), {}
    for index in range(body_start + 1, len(elements)):
        if (parent := elements[index].parent) in ancestor_set:
            branch_roots[index] = index
        elif parent in branch_roots:
            branch_roots[index] = branch_roots[parent]
    return branch_roots


def _find_comment_threads(
    elements: list[Element],
    first_blocks: dict[int, _Block],
    char_counts: list[int],
    siblings: list[int],
) -> list[list[int]]:
    """Return groups of siblings that share a structure, each consisting of a byline followed by text."""
    posts_by_structure = defaultdict(list)
    for index in siblings:
        start, text = first_blocks[index]
        is_byline = (
            len(text) <= _MAX_BYLINE_CHARS
            and text[-1] not in ".!?"
            and not _is_headline(elements, start)
        )
        if (
            elements[index].tag in _POST_TAGS
            and is_byline
            and char_counts[index] > len(text)
        ):
            posts_by_structure[
                elements[index].tag,
                elements[start].tag,
                elements[start].attributes.get("class"),
            ].append(index)
    return [posts for posts in posts_by_structure.values() if len(posts) > 1]
