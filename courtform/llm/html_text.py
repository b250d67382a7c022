"""Main text extraction from web pages by composite text density (Sun, Song and Liao, 2011).

Prose has many characters per tag and few links, while menus have the opposite. Every DOM node gets
a link-adjusted density, and the node with the highest sum of child densities is the core node of
the article. The minimum density on the path from the body to that node is the threshold. The
article is expanded up this path while the density stays above the threshold, which is also used to
classify the rest of the page.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from courtform.llm.arrays import as_bytes
from courtform.llm.html_tree import HEADINGS, DomNode, BoilerplateHint, parse, words_of

# Siblings of the article with these tags are treated as part of it.
_PROSE_TAGS = HEADINGS | {
    "",
    "p",
    "blockquote",
    "pre",
    "ul",
    "ol",
    "dl",
    "table",
    "figure",
}

# A separate subtree is included if its density sum exceeds this fraction of the core node's.
_RIVAL_RATIO = 0.5

# Weight of densities under a class or id that hints at boilerplate, when selecting the core node.
_HINTED_RATIO = 0.25

# Maximum length of the byline (such as a name and a date) that starts a post.
_BYLINE_CHARS = 60

# Fraction of link text above which a node can be classified as a link list.
_LINK_DENSITY_THRESHOLD = 0.7


def with_main_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column with the ``main_text`` of each row's ``html``, without a shuffle.

    All rows (including duplicates) and columns are preserved, except that an existing ``text``
    column is replaced. Null, empty and textless pages produce an empty string. Pages are parsed in
    full, however long, deeply nested or malformed. Empty input produces empty output.
    """

    @arrow_udf("string")
    def extract(sources: pa.Array) -> pa.Array:
        texts = [
            main_text(source.decode(errors="replace")) for source in as_bytes(sources)
        ]
        return pa.array(texts, pa.string())

    return pages.withColumn("text", extract(col("html").cast("string")))


def main_text(html: str) -> str:
    """Extract the article's text blocks in document order, one per line.

    Whitespace is collapsed, character references are decoded, and a line break ends a block.
    Elements explicitly marked as a menu, header, footer, sidebar, notice, advert, form or comment
    are excluded. Density overrides a class or id that only hints at boilerplate.
    """
    page = Page(parse(html))
    return "\n".join(text for root in page.article() for text in page.blocks(root))


def composite_density(
    chars: int, tags: int, link_chars: int, links: int, linked: float
) -> float:
    """Compute characters per tag, weighted in favour of nodes with few links.

    ``linked`` is the fraction of the body's text that is link text. As in the paper, zero counts
    are treated as one to avoid division by zero.
    """
    if not chars:
        return 0.0
    tags = max(tags, 1)
    noise = chars / max(chars - link_chars, 1) * link_chars + linked * chars
    signal = chars / max(link_chars, 1) * tags / max(links, 1)
    return chars / tags * math.log(signal) / math.log(math.log(noise + math.e))


class Page:
    """Computes each DOM node's ``density`` and ``density_sum`` and selects the main content.

    ``heart`` is the core node, which has the highest density sum. ``extent`` is the root of the
    main content subtree, found by expanding upwards from the core node.
    """

    def __init__(self, dom_nodes: list[DomNode]):
        self.boxes = dom_nodes
        self._size = self._totals([1] * len(dom_nodes))
        self._chars = self._totals([len(dom_node.text) for dom_node in dom_nodes])
        self._link_chars = self._totals([dom_node.link_chars for dom_node in dom_nodes])
        self._links = self._totals([dom_node.links for dom_node in dom_nodes])
        self._headings = self._totals(
            [dom_node.tag in HEADINGS for dom_node in dom_nodes]
        )
        self._paragraphs = self._totals([dom_node.tag == "p" for dom_node in dom_nodes])

        element_counts = self._totals([bool(dom_node.tag) for dom_node in dom_nodes])
        tag_counts = [
            n - bool(dom_node.tag) + links
            for n, dom_node, links in zip(element_counts, dom_nodes, self._links)
        ]
        body_link_ratio = max(self._link_chars[0], 1) / max(self._chars[0], 1)
        node_counts = zip(self._chars, tag_counts, self._link_chars, self._links)
        self.density = [
            composite_density(*counts, body_link_ratio) for counts in node_counts
        ]

        self._marks = self._inherited_marks()
        self.density_sum = [0.0] * len(dom_nodes)
        for node, dom_node in enumerate(dom_nodes[1:], 1):
            if self._marks[node] < BoilerplateHint.NAMED:
                weight = _HINTED_RATIO if self._marks[node] else 1
                self.density_sum[dom_node.parent] += weight * self.density[node]
        self.heart = self._densest(0)
        path = self._path(self.heart)
        self._on_path = set(path)
        self.threshold = min(self.density[node] for node in path)
        self._id_words = {
            word for node in path for word in words_of(dom_nodes[node].ident)
        }
        articles = (node for node in path if dom_nodes[node].tag == "article")
        self._anchors_end = max(
            (node + self._size[node] for node in articles), default=0
        )
        self.extent = self._grown(self.heart, 0)

    def article(self) -> Iterator[int]:
        """Yield the roots of the article's subtrees in document order.

        These are the main content subtree, siblings that continue it and, under nodes that meet
        the threshold, subtrees whose density sum is comparable to the core node's.
        """
        ancestors = set(self._path(self.extent)[1:])
        node = 0
        while node < len(self.boxes):
            if node in ancestors:
                node += 1
                continue
            if node == self.extent or self._continues_extent(node):
                yield node
            elif self.density[node] >= self.threshold and not self._is_left_out(node):
                candidate = self._densest(node)
                if (
                    self.density_sum[candidate]
                    > _RIVAL_RATIO * self.density_sum[self.heart]
                ):
                    yield self._grown(candidate, node)
            node += self._size[node]

    def blocks(self, root: int) -> Iterator[str]:
        """Yield a subtree's text blocks, skipping boilerplate and link lists."""
        node = root
        while node < root + self._size[root]:
            if self._is_left_out(node):
                node += self._size[node]
                continue
            if self.boxes[node].text:
                yield self.boxes[node].text
            node += 1

    def _totals(self, values: list[int]) -> list[int]:
        for node in range(len(values) - 1, 0, -1):
            values[self.boxes[node].parent] += values[node]
        return values

    def _children(self, parent: int) -> Iterator[int]:
        node = parent + 1
        while node < parent + self._size[parent]:
            yield node
            node += self._size[node]

    def _densest(self, root: int) -> int:
        return max(
            range(root, root + self._size[root]), key=self.density_sum.__getitem__
        )

    def _path(self, node: int) -> list[int]:
        path = [node]
        while path[-1]:
            path.append(self.boxes[path[-1]].parent)
        return path

    def _inherited_marks(self) -> list[BoilerplateHint]:
        """Return the strongest boilerplate hint on each node or its ancestors.

        Hints on article wrappers are ignored. If ``NAMED`` hints would exclude every paragraph on
        the page, they are downgraded to ``HINTED``.
        """
        h1_counts = self._totals([dom_node.tag == "h1" for dom_node in self.boxes])
        main_counts = self._totals([dom_node.tag == "main" for dom_node in self.boxes])
        hints = [BoilerplateHint.NONE]
        for node, dom_node in enumerate(self.boxes[1:], 1):
            node_hint = dom_node.mark
            if node_hint:
                text_ratio = self._chars[node] / max(self._chars[0], 1)
                has_title = h1_counts[node] and (
                    dom_node.tag == "article" or text_ratio > 0.5
                )
                if (
                    main_counts[node]
                    or has_title
                    or (dom_node.tag == "form" and text_ratio > 0.9)
                ):
                    node_hint = BoilerplateHint.NONE
            hints.append(max(node_hint, hints[dom_node.parent]))
        if (
            min(
                (h for h, dom_node in zip(hints, self.boxes) if dom_node.tag == "p"),
                default=0,
            )
            == BoilerplateHint.NAMED
        ):
            return [
                BoilerplateHint.HINTED if hint == BoilerplateHint.NAMED else hint
                for hint in hints
            ]
        return hints

    def _grown(self, node: int, root: int) -> int:
        """Expand towards ``root`` while the parent exceeds the threshold and has no link list."""
        while (
            node != root
            and self.density[parent := self.boxes[node].parent] > self.threshold
        ):
            content_children = (
                n
                for n in self._children(parent)
                if self._marks[n] < BoilerplateHint.NAMED
            )
            if parent == 0 or any(map(self._is_link_list, content_children)):
                break
            node = parent
        return node

    def _continues_extent(self, node: int) -> bool:
        """Return whether a node is a sibling that continues the main content subtree.

        Matches prose, the title, and paragraphs in a section or in the same tag as ``extent``.
        """
        dom_node = self.boxes[node]
        content_root = self.boxes[self.extent]
        is_section = (
            dom_node.tag in (content_root.tag, "section") and self._paragraphs[node] > 0
        )
        is_title = node + self._size[node] == self.extent and self._headings[node] > 0
        is_title &= (
            self.boxes[min(self.extent + 1, len(self.boxes) - 1)].tag not in HEADINGS
        )
        return dom_node.parent == content_root.parent and (
            dom_node.tag in _PROSE_TAGS or is_section or is_title
        )

    def _is_left_out(self, node: int) -> bool:
        if self._marks[node] >= BoilerplateHint.NAMED or self._is_link_list(node):
            return True
        dom_node = self.boxes[node]
        if node in self._on_path or not dom_node.tag:
            return False
        if dom_node.mark and self._marks[node] and not self._is_section(node):
            return True
        follows_core = (
            node >= self.heart + self._size[self.heart]
            and dom_node.parent in self._on_path
        )
        return follows_core and self._is_discussion(node)

    def _is_link_list(self, node: int) -> bool:
        is_mostly_links = (
            self._link_chars[node] > _LINK_DENSITY_THRESHOLD * self._chars[node]
        )
        return (
            is_mostly_links
            and self._links[node] > 1
            and self.density[node] <= self.threshold
        )

    def _is_section(self, node: int) -> bool:
        """Return whether a node looks like an article section: titled prose without boilerplate."""
        has_title = self._headings[node] > 0 or self.boxes[node].tag == "section"
        no_boilerplate = not any(
            self.boxes[child].mark for child in self._children(node)
        )
        return (
            has_title
            and no_boilerplate
            and self._paragraphs[node] > 0
            and not self._has_posts(node)
        )

    def _has_posts(self, node: int) -> bool:
        """Return whether most of a node's text is in untitled posts that start with a byline."""
        while (first_child := next(self._children(node), 0)) and self._size[
            first_child
        ] == self._size[node] - 1:
            node = first_child
        posts = [
            child
            for child in self._children(node)
            if self.boxes[child].tag in ("div", "article") and not self._headings[child]
            if self._size[child] > 2 and self._size[child + 1] < self._size[child] - 1
            if self._chars[child + 1] <= _BYLINE_CHARS
        ]
        return (
            len(posts) > 1
            and 2 * sum(self._chars[post] for post in posts) > self._chars[node]
        )

    def _is_discussion(self, node: int) -> bool:
        """Return whether a node after the core node is a comment thread or an untitled widget.

        Scripts populate a widget by its id, which shares no words with the article's ids. Inside
        an ``article`` element, ids are treated as plain anchors.
        """
        dom_node = self.boxes[node]
        if dom_node.tag != "div":
            return False
        has_unrelated_id = dom_node.ident != "" and self._id_words.isdisjoint(
            words_of(dom_node.ident)
        )
        is_widget = (
            has_unrelated_id and not self._headings[node] and node >= self._anchors_end
        )
        return is_widget or self._has_posts(node)
