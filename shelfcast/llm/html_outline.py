"""Parse possibly malformed HTML into a sequence of block elements and text blocks, each identified by its DOM path."""

import re
from collections import Counter
from collections.abc import Container, Iterable, Sequence
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset("article body center div form html main section td".split())
# Elements that are never part of an article.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer header menu nav select".split()
)
BLOCK_TAGS = (HEADING_TAGS | CONTAINER_TAGS | BOILERPLATE_TAGS).union(
    "address blockquote caption dd details dl dt fieldset figcaption figure hgroup li ol p pre summary".split(),
    "table tbody tfoot th thead tr ul".split(),
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLICITLY_CLOSED_BY |= {"tr": {"td", "th", "tr"}} | dict.fromkeys(
    [*HEADING_TAGS, "p"], HEADING_TAGS
)
# Keywords in a class, id or role attribute that indicate boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies copyright disclaimer footer header masthead menu modal nav navbar navigation newsletter
    notice pagination popup promo recommended related replies reply share sharing sidebar signup social sponsor
    sponsored subscribe widget""".split()
)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(script|style|title|textarea|noscript|template|iframe|svg)(?=[\s>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Class names such as "has-sidebar" describe the surrounding layout, not the element itself.
_LAYOUT_NAME = re.compile(r"\b(?:has|no|with|category|tag)[-_]\S*")
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z]{2})(?=[A-Z][a-z])")
_NAME_WORD = re.compile(r"(?<![a-z0-9])([a-z]+)[0-9]*(?![a-z0-9])")
# Out-of-range numeric entities, which can exceed Python's digit limit for int conversion.
_OVERSIZED_ENTITY = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False)
class Path:
    """A layout tree node, identified by its tag, class and parent. Pages parsed with the same root share nodes."""

    tag: str = "html"
    parent: "Path | None" = None
    is_furniture: bool = False
    is_suspect: bool = False
    name: str = ""
    children: dict[tuple, "Path"] = field(default_factory=dict, repr=False)

    def child(
        self,
        tag: str,
        name: str,
        is_hidden: bool,
        has_boilerplate_name: bool,
        role: str = "",
    ) -> "Path":
        key = (tag, name, is_hidden, has_boilerplate_name, role)
        if key not in self.children:
            is_boilerplate = is_hidden or tag in BOILERPLATE_TAGS
            is_suspect = has_boilerplate_name or tag == "form"
            self.children[key] = Path(tag, self, is_boilerplate, is_suspect, name)
        return self.children[key]

    @property
    def stem(self) -> str:
        """The name with digits removed."""
        return re.sub(r"\d+", "", self.name)

    def is_like(self, other: "Path") -> bool:
        """Return whether both nodes have the same parent, tag and name, ignoring digits and role."""
        return (
            self.parent is other.parent
            and self.tag == other.tag
            and self.stem == other.stem
        )

    def lineage(self) -> list["Path"]:
        """Return this node and its ancestors, innermost first."""
        nodes = [self]
        while nodes[-1].parent:
            nodes.append(nodes[-1].parent)
        return nodes


class TextBlock(NamedTuple):
    """Whitespace-normalized text between two block tags. `n_plain` counts the characters outside links."""

    path: Path
    words: str
    n_plain: int


Token = Path | TextBlock


def parse_outline(html: str, root: Path) -> list[Token]:
    """Parse a page into block elements and text blocks in document order, skipping scripts, styles and comments."""
    parser, position = _OutlineParser(root), 0
    html = _OVERSIZED_ENTITY.sub("\ufffd", html.removeprefix("\ufeff"))
    for markup in _MARKUP.finditer(html):
        if markup.start() > position:
            parser.text(html[position : markup.start()])
        position = markup.end()
        _, closing_slash, tag, attributes = markup.groups()
        if closing_slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
    parser.text(html[position:])
    parser.end_text()
    return parser.tokens


def find_content_wrappers(paths: Iterable[Path]) -> set[Path]:
    """Return the <h1> and <main> nodes in `paths`, along with all their ancestors."""
    return {
        node for path in paths if path.tag in ("h1", "main") for node in path.lineage()
    }


def is_content_candidate(lineage: Sequence[Path], wrappers: Container[Path]) -> bool:
    """Return whether neither a node nor any of its ancestors is boilerplate.

    Headings in an article's own <header> are allowed, and boilerplate keywords on content wrappers are ignored.
    """
    is_title = lineage[0].tag in HEADING_TAGS and any(
        node.tag in ("article", "main") for node in lineage
    )
    return not any(
        node.is_furniture or (node.is_suspect and node not in wrappers)
        for node in lineage
        if not (is_title and node.tag == "header")
    )


class _OutlineParser:
    # As in browsers, elements that are nested deeper than this become siblings.
    MAX_DEPTH = 256

    def __init__(self, root: Path):
        self.tokens: list[Token] = []
        self._open, self._n_open = [root], Counter()
        self._parts = []
        self._linked = []
        self._in_link = False

    def text(self, raw: str) -> None:
        self._parts.append(unescape(raw))
        if self._in_link:
            self._linked.append(self._parts[-1])

    def start(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag in ("br", "hr"):
            self.text(" ")
        elif tag not in VOID_TAGS and tag not in ("html", "head"):
            name, is_hidden, has_boilerplate_name = _parse_attributes(
                attributes if tag != "body" else ""
            )
            if tag in BLOCK_TAGS or is_hidden or has_boilerplate_name:
                self.end_text()
                if tag in BLOCK_TAGS and tag not in ("button", "select"):
                    if self._n_open["p"]:
                        self.end("p")
                    while self._open[-1].tag in IMPLICITLY_CLOSED_BY.get(tag, ()):
                        self._close()
                if len(self._open) > self.MAX_DEPTH:
                    self._close()
                self._open.append(
                    self._open[-1].child(tag, name, is_hidden, has_boilerplate_name)
                )
                self._n_open[tag] += 1
                self.tokens.append(self._open[-1])

    def end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif self._n_open[tag]:
            self.end_text()
            self._in_link = False
            while self._close() != tag:
                pass
        elif tag in ("p", "br"):
            self.text(" ")

    def end_text(self) -> None:
        if self._parts:
            if words := " ".join("".join(self._parts).split()):
                n_link_chars = len(" ".join(" ".join(self._linked).split()))
                self.tokens.append(
                    TextBlock(self._open[-1], words, max(len(words) - n_link_chars, 0))
                )
            self._parts, self._linked = [], []

    def _close(self) -> str:
        tag = self._open.pop().tag
        self._n_open[tag] -= 1
        return tag


def _parse_attributes(attributes: str) -> tuple[str, bool, bool]:
    """Return an element's first class, id or role, whether it is hidden, and whether it has a boilerplate keyword."""
    if not attributes:
        return "", False, False
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(values.get(key, "") for key in ("class", "id", "role"))
    names = _LAYOUT_NAME.sub("", _CAMEL_CASE_BOUNDARY.sub("-", names).lower())
    is_hidden = "hidden" in values or bool(
        _INVISIBLE_STYLE.search(values.get("style", "").lower())
    )
    return (
        "".join(names.split()[:1]),
        is_hidden,
        not BOILERPLATE_KEYWORDS.isdisjoint(_NAME_WORD.findall(names)),
    )
