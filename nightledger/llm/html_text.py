"""Extract the main text from web pages using composite text density.

Implements Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (2011). A node's density is its
characters per tag, penalised by its proportion of link text. Its density sum is the total density of its children.
The node with the highest sum is the core of the article, and the minimum density on the path from the core to the
body is the threshold for classifying other nodes.
"""

import math
from collections.abc import Callable
from itertools import filterfalse, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame

from nightledger.llm.html_blocks import PROSE_TAGS, Node, parse_blocks
from nightledger.llm.texts import make_text_udf

# Minimum fraction of the core's density sum for including a sibling block whose markup differs from the article's.
SIBLING_DENSITY_RATIO = 0.5


def with_main_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column with the article extracted from ``html``, or an empty string if null or not found.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with a single
    space in document order. Pages are parsed within their input partitions, so there is no shuffle.
    """
    extract_udf = make_text_udf(
        lambda batch: pa.array(map(main_text, batch.to_pylist()), pa.string()), "string"
    )
    return pages.withColumn("text", extract_udf("html"))


def main_text(html: str) -> str:
    return _Page(parse_blocks(html)).text()


class _Page:
    """A parsed page: nodes indexed in document order, their densities, and the ``path`` from the core to the body."""

    def __init__(self, nodes: list[Node]):
        link_ratio = nodes[0].link_chars / max(nodes[0].chars, 1)
        self.nodes = nodes
        self.children = _remove_boilerplate(nodes)
        self.density = {
            index: composite_density(nodes[index], link_ratio)
            for index in self.children
        }
        self.sums = {
            index: sum(map(self.density.get, children))
            for index, children in self.children.items()
        }
        self.titles = [
            index
            for index in self.children
            if nodes[index].tag == "h1" and not nodes[index].link_chars
        ]

        self.threads = self._threads()
        self.path = self._path_up(
            max(
                self._subtrees([0], without=self.threads.__contains__),
                key=self.sums.get,
            )
        )
        self.threshold = min(map(self.density.get, self.path))

    def text(self) -> str:
        """Return the text of the core node and of any siblings along the path that continue the article.

        ``<article>`` elements only extend the selection: the one enclosing the core is included, as is the one
        enclosing the preceding title if the selection has no title.
        """
        core = self.path[0]
        siblings = (
            (index, child)
            for child, parent in pairwise(self.path)
            for index in self.children[parent]
        )
        roots = [
            index
            for index, child in siblings
            if index not in self.threads and self._continues(index, child)
        ]
        selected = set(
            self._subtrees(
                [self._article_around(core) or core, *roots], without=self._is_link_list
            )
        )
        if selected.isdisjoint(self.titles) and (
            preceding_titles := [title for title in self.titles if title < core]
        ):
            selected.update(self._subtrees(preceding_titles[-1:]))
            if title_article := self._article_around(preceding_titles[-1]):
                selected.update(
                    self._subtrees([title_article], without=self._is_link_list)
                )
        return " ".join(
            filter(
                None,
                (self.nodes[index].text for index in sorted(selected - self.threads)),
            )
        )

    def _threads(self) -> set[int]:
        """Return the node indices of unlabelled comment threads, whose combined posts could outscore the article.

        A thread is an untitled ``<article>`` containing only ``<article>`` or ``<div>`` posts. It follows a titled
        article that has multiple paragraphs and more text than any single post.
        """
        article = self._article_around(self.titles[0]) if self.titles else 0
        article_indices = self._subtrees([article]) if article else []
        if sum(self.nodes[index].tag == "p" for index in article_indices) < 2:
            return set()

        def is_post(index: int) -> bool:
            return (
                self.nodes[index].tag in ("article", "div")
                and self.nodes[index].chars < self.nodes[article].chars
            )

        threads = set()
        content_end = max(article_indices[-1], self.titles[-1])
        for index, posts in self.children.items():
            is_other_article = (
                index > content_end
                and index not in threads
                and self.nodes[index].tag == "article"
            )
            if is_other_article and len(posts) > 1 and all(map(is_post, posts)):
                threads.update(self._subtrees([index]))
        return threads

    def _continues(self, index: int, path_index: int) -> bool:
        """Return whether node ``index`` belongs to the same article as ``path_index``, its sibling on the path."""
        node = self.nodes[index]
        sibling = self.nodes[path_index]
        is_prose = node.tag in PROSE_TAGS or not node.tag
        same_markup = (node.tag, node.kind) == (sibling.tag, sibling.kind) and (
            node.kind or node.tag in ("section", "li")
        )
        if same_markup or (is_prose and sibling.tag in PROSE_TAGS):
            return index != path_index
        is_large = self.sums[index] >= SIBLING_DENSITY_RATIO * self.sums[self.path[0]]
        return (
            index != path_index
            and self.density[index] >= self.threshold
            and (is_prose or is_large)
        )

    def _is_link_list(self, index: int) -> bool:
        node = self.nodes[index]
        return (
            node.link_tags > 1
            and node.link_chars > 0.7 * node.chars
            and self.density[index] <= self.threshold
        )

    def _subtrees(
        self, roots: list[int], without: Callable[[int], bool] = lambda index: False
    ) -> list[int]:
        """Return the node indices of the given subtrees in document order, pruning nodes that match ``without``."""
        indices = list(filterfalse(without, roots))
        for index in indices:
            indices.extend(filterfalse(without, self.children[index]))
        return sorted(indices)

    def _path_up(self, index: int) -> list[int]:
        path = [index]
        while path[-1]:
            path.append(self.nodes[path[-1]].parent)
        return path

    def _article_around(self, index: int) -> int:
        """Return the index of the nearest ``<article>`` at or above ``index``, or 0 (the body) if there is none."""
        return next(
            (
                ancestor
                for ancestor in self._path_up(index)
                if self.nodes[ancestor].tag == "article"
            ),
            0,
        )


def composite_density(node: Node, link_ratio: float) -> float:
    """Return a node's characters per tag, penalised for links. ``link_ratio`` is the page's fraction of link text."""
    if not node.chars:
        return 0.0
    tags = max(node.tags, 1)
    non_link_chars = max(node.chars - node.link_chars, 1)
    text_to_link_ratio = (
        node.chars / max(node.link_chars, 1) * tags / max(node.link_tags, 1)
    )
    # Apply a floor to the link ratio, since the log base would be 1 on a page with no links.
    base = math.log(
        node.chars / non_link_chars * node.link_chars
        + max(link_ratio, 0.01) * node.chars
        + math.e
    )
    return node.chars / tags * math.log(max(text_to_link_ratio, 1), base)


def _remove_boilerplate(nodes: list[Node]) -> dict[int, list[int]]:
    """Prune boilerplate, recompute node counts in place, and return the child indices of each remaining node.

    A content wrapper may be named like boilerplate. It is kept if it contains ``main``, or the title and most of
    the text.
    """
    landmarks = [{node.tag} & {"main", "h1"} for node in nodes]
    for index in reversed(range(1, len(nodes))):
        landmarks[nodes[index].parent] |= landmarks[index]

    children = {0: []}
    for index, node in enumerate(nodes[1:], start=1):
        is_wrapper = "main" in landmarks[index] or (
            "h1" in landmarks[index] and 2 * node.chars > nodes[0].chars
        )
        if node.parent in children and (
            not node.is_furniture or (is_wrapper and node.tag != "header")
        ):
            children[index] = []
            children[node.parent].append(index)

    for index in reversed(children):
        if (node := nodes[index]).tag:
            node.chars = node.link_chars = node.tags = node.link_tags = 0
            for child in children[index]:
                node.count_in(nodes[child])
    return children
