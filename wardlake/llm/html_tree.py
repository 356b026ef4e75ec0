"""A lenient HTML parser that lists elements and text nodes in document order, in linear time at any nesting depth."""

import html
import re
from collections import defaultdict
from dataclasses import dataclass

# Element categories from the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCKS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr
    ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "script|style|title|textarea|noscript|iframe|noembed|noframes"

# Start tag -> (tags it implicitly closes, scope tags). An element stays open if a scope tag is open inside it.
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "a": (("a",), ()),
}

_MARKUP = re.compile(
    rf"""<(?:!--(?:-?>|.*?(?:-->|\Z))
    |({_RAW_TEXT_TAGS})(?=[\s/>])(?:[^<>]*/>|.*?(?:</\1\s*>|\Z))
    |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
    |[!?/][^>]*+>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_OVERLONG_REFERENCE = re.compile(r"&#\d{32,};?")


@dataclass(slots=True)
class Element:
    """An HTML element. ``parent`` is an index into ``Page.elements``."""

    tag: str
    attributes: dict[str, str]
    parent: int
    in_link: bool = False


class Page:
    """A parsed page. ``elements`` starts with the body, and ``texts`` holds (element index, text) pairs.

    A text of None marks a block boundary. Scripts, styles, the title and comments are skipped.
    Missing end tags are implied and unmatched ones are ignored.
    """

    def __init__(self, source: str):
        self.elements = [Element("body", {}, -1)]
        self.texts: list[tuple[int, str | None]] = []
        self._path = [0]
        self._depths: dict[str, list[int]] = defaultdict(list)

        parts = _MARKUP.split(source.removeprefix("\N{BYTE ORDER MARK}"))
        self._add_text(parts[0])
        for slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5], strict=True
        ):
            if tag and (tag := tag.lower()) not in ("html", "head", "body"):
                if tag in BLOCKS or tag == "br":
                    self.texts.append((0, None))
                if not slash:
                    self._open(tag, attributes)
                elif depth := self._innermost(HEADINGS if tag in HEADINGS else (tag,)):
                    self._close(depth)
            if text:
                self._add_text(text)

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(
                _OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text)
            )
        self.texts.append((self._path[-1], text))

    def _open(self, tag: str, raw_attrs: str) -> None:
        if tag in BLOCKS and (depth := self._innermost(("p",))):
            self._close(depth)
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, scope_tags = _IMPLIED_END_TAGS[tag]
            if (depth := self._innermost(tags_to_close)) > self._innermost(scope_tags):
                self._close(depth)

        attributes = (
            {
                name.lower(): "".join(value)
                for name, *value in _ATTRIBUTE.findall(raw_attrs)
            }
            if raw_attrs
            else {}
        )
        parent, index = self._path[-1], len(self.elements)
        in_link = tag == "a" and "href" in attributes or self.elements[parent].in_link
        self.elements.append(Element(tag, attributes, parent, in_link))
        if tag not in _VOID_TAGS and not (
            raw_attrs == "/" or raw_attrs.endswith(('"/', "'/", " /"))
        ):
            self._depths[tag].append(len(self._path))
            self._path.append(index)

    def _innermost(self, tags: tuple[str, ...] | frozenset[str]) -> int:
        """Return the depth of the innermost open element matching any of ``tags``, or 0 if there is none."""
        return max(
            [depths[-1] for tag in tags if (depths := self._depths.get(tag))], default=0
        )

    def _close(self, depth: int) -> None:
        while len(self._path) > depth:
            self._depths[self.elements[self._path.pop()].tag].pop()
