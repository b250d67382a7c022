"""A lenient HTML parser that extracts the nodes, text and links needed to compute text density.

A *node* is a block-level element, or a run of text between two of them. Inline formatting neither
splits text nor creates a node. Nodes are stored in document order, so a subtree is a contiguous
range of the list and no recursion is needed, however deeply a page is nested.
"""

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from html.parser import HTMLParser

# Element categories, from the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form header hgroup legend li main menu nav ol p pre search section"
    " summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_PROSE_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg"
    " template textarea title video".split()
)
_DOCUMENT_TAGS = frozenset(["html", "head", "body"])
_SECTION_TAGS = ("article", "main", "section")

# The open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, roles and class or id words that identify the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation"
    " search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments"
    " consent cookie cookies footer masthead menu modal nav navbar navigation newsletter notice"
    " pagination popup promo related replies reply share sharing sidebar signup social sponsor"
    " sponsored subscribe".split()
)
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Python refuses to parse integers with thousands of digits; no code point has more than seven.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class BoilerplateHint(IntEnum):
    """How strongly the markup flags an element as boilerplate, such as a menu, an ad or comments.

    The last word of a class or id identifies the element: ``post-comments`` is ``NAMED``, while
    ``comments-open`` and ``social-history`` are only ``HINTED``.
    """

    NONE, HINTED, NAMED, DECLARED = range(4)


@dataclass(slots=True)
class DomNode:
    """A node of the parsed page. Its counts exclude those of its children."""

    tag: str
    parent: int
    ident: str = ""
    mark: BoilerplateHint = BoilerplateHint.NONE
    text: str = ""
    link_chars: int = 0
    links: int = 0


def parse(html: str) -> list[DomNode]:
    """Parse a page into nodes. The first is the body, and text nodes have an empty ``tag``."""
    parser = _DomParser()
    parser.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", html.removeprefix("\ufeff")))
    parser.close()
    parser.end_text()
    return parser.boxes


class _DomParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.boxes = [DomNode("body", -1)]
        self._current = 0
        # The innermost open element that is not inline, whether visible or hidden.
        self._inner = ""
        # Per open element: (tag, previous _current, previous _inner, whether it hides text).
        self._stack: list[tuple[str, int, str, bool]] = []
        self._open = Counter()
        self._hiding = 0
        self._pieces: list[str] = []
        self._link_chars = self._links = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            if tag in ("br", "hr") and not self._hiding:
                self.end_text()
            return
        element_id, hint, is_hidden = (
            _parse_attributes(dict(attrs))
            if attrs
            else ("", BoilerplateHint.NONE, False)
        )
        while tag in _BLOCK_TAGS and (
            self._inner == "p" or self._inner in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self.handle_endtag(self._inner)
        creates_node = tag in _BLOCK_TAGS and not self._hiding
        if creates_node:
            self.end_text()
        elif tag == "a":
            self.handle_endtag("a")
            self._links += 1

        hides_text = (
            is_hidden
            or tag in _NON_PROSE_TAGS
            or (hint > 0 and not creates_node and self._is_loose())
        )
        self._stack.append((tag, self._current, self._inner, hides_text))
        if tag in _BLOCK_TAGS or tag in _NON_PROSE_TAGS:
            self._inner = tag
        self._open[tag] += 1
        self._hiding += hides_text
        if creates_node:
            is_page_header = tag == "header" and not any(
                map(self._open.get, _SECTION_TAGS)
            )
            hint = (
                BoilerplateHint.DECLARED
                if is_page_header or tag in _BOILERPLATE_TAGS
                else hint
            )
            self.boxes.append(DomNode(tag, self._current, element_id, hint))
            self._current = len(self.boxes) - 1

    def handle_endtag(self, tag: str) -> None:
        if tag in HEADINGS and self.boxes[self._current].tag in HEADINGS:
            tag = self.boxes[self._current].tag
        if tag in _BLOCK_TAGS and not self._hiding:
            self.end_text()
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            closed_tag, parent_index, self._inner, hides_text = self._stack.pop()
            self._open[closed_tag] -= 1
            self._hiding -= hides_text
            if parent_index != self._current:
                self.end_text()
                self._current = parent_index

    def handle_data(self, data: str) -> None:
        if not self._hiding:
            self._pieces.append(data)
            if self._open["a"]:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as a comment, as browsers do. Older Python versions would raise."""
        return self.parse_bogus_comment(i, report)

    def end_text(self) -> None:
        """Flush any buffered text into a text node."""
        if text := " ".join("".join(self._pieces).split()):
            link_chars = min(self._link_chars, len(text))
            self.boxes.append(
                DomNode(
                    "",
                    self._current,
                    "",
                    BoilerplateHint.NONE,
                    text,
                    link_chars,
                    self._links,
                )
            )
        self._pieces.clear()
        self._link_chars = self._links = 0

    def _is_loose(self) -> bool:
        """Return whether an inline element here is standalone rather than part of prose or code."""
        tag = self.boxes[self._current].tag
        return (
            tag not in ("p", "pre", "li")
            and tag not in HEADINGS
            and not self._open["code"]
        )


def words_of(name: str) -> list[str]:
    """Split a class name or id into lowercase words."""
    return [word.lower() for word in _NAME_WORD.findall(name)]


def _parse_attributes(attributes: dict) -> tuple[str, BoilerplateHint, bool]:
    """Return an element's id, its boilerplate hint, and whether it is hidden."""
    class_names, element_id, style = (
        attributes.get(name) or "" for name in ("class", "id", "style")
    )
    hint = (
        BoilerplateHint.DECLARED
        if attributes.get("role") in _BOILERPLATE_ROLES
        else BoilerplateHint.NONE
    )
    for words in map(
        words_of, _MODIFIER_CLASS.sub("", f"{class_names} {element_id}").split()
    ):
        if not _BOILERPLATE_WORDS.isdisjoint(words):
            hint = max(
                hint,
                (
                    BoilerplateHint.NAMED
                    if words[-1] in _BOILERPLATE_WORDS
                    else BoilerplateHint.HINTED
                ),
            )
    return element_id, hint, "hidden" in attributes or bool(_HIDDEN_STYLE.search(style))
