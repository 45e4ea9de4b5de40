"""Parse possibly malformed HTML into a flattened tree of blocks and text runs, flagging or dropping boilerplate."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# HTML tags grouped by role. All other tags are inline, and their text belongs to the enclosing block.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "address blockquote dl figure ol p pre table ul".split()
)
SUB_BLOCK_TAGS = frozenset(
    "caption dd dt figcaption legend li summary tbody td tfoot th thead tr".split()
)
CONTAINER_TAGS = frozenset(
    "article center details div fieldset hgroup main section".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BLOCK_TAGS = PROSE_TAGS | SUB_BLOCK_TAGS | CONTAINER_TAGS | BOILERPLATE_TAGS
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional in HTML.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Keywords in class, id and role attributes that indicate boilerplate.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert aside banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies copyright dialog disqus foot footer gdpr header masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies reply share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar topbar".split()
)

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_STATE_NAME = re.compile(r"\b(?:has|no|with|without|category|tag)[-_]\S+")
_TAG_START = re.compile(r"<[A-Za-z/!?]")
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True)
class Node:
    """A block element, or a text run if ``tag`` is empty. Character and tag counts cover the whole subtree."""

    tag: str
    parent: int
    kind: str = ""
    is_furniture: bool = False
    pieces: list[str] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0

    @property
    def text(self) -> str:
        return " ".join("".join(self.pieces).split())

    def count_in(self, child: "Node") -> None:
        self.chars += child.chars
        self.link_chars += child.link_chars
        self.tags += child.tags + bool(child.tag)
        self.link_tags += child.link_tags


def parse_blocks(html: str) -> list[Node]:
    """Parse a page into a list of nodes in document order, starting with the body."""
    parser = _BlockParser()
    parser.feed(_preprocess_html(html))
    parser.close()
    nodes = parser.nodes
    for node in reversed(nodes[1:]):
        node.chars += len(node.text)
        nodes[node.parent].count_in(node)
    return nodes


def _preprocess_html(html: str) -> str:
    """Handle truncated tags, marked sections and huge char refs as browsers do; they crash or stall ``HTMLParser``."""
    if truncated_tag := _TAG_START.search(html, html.rfind(">") + 1):
        html = html[: truncated_tag.start()]
    return _OVERSIZED_CHAR_REF.sub("\ufffd", html.replace("<![", "<!-["))


class _BlockParser(HTMLParser):
    """HTML parser that tracks a stack of open elements as (tag, block index, is visible) tuples."""

    def __init__(self):
        super().__init__()
        self.nodes = [Node("body", parent=0)]
        self._open = [("body", 0, True)]
        self._open_tags = Counter()
        self._run: Node | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("br", "hr") and self._run:
            self._run.tags, self._run = self._run.tags + 1, None
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        self._end_implied_by(tag)
        _, block_index, is_visible = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        is_visible = (
            is_visible
            and tag not in NON_TEXT_TAGS
            and "hidden" not in attributes
            and not _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
        is_article_header = tag == "header" and self._open_tags["article"] > 0
        is_boilerplate = not is_article_header and (
            tag in BOILERPLATE_TAGS or _has_boilerplate_name(tag, attributes)
        )
        if is_visible and tag in BLOCK_TAGS:
            self.nodes.append(
                Node(tag, block_index, attributes.get("class", ""), is_boilerplate)
            )
            block_index, self._run = len(self.nodes) - 1, None
        elif is_boilerplate:
            is_visible = False
        elif is_visible and tag == "a":
            self._current_run().tags += 1
            self._current_run().link_tags += 1
        self._open.append((tag, block_index, is_visible))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        target_depth = self._open_tags[tag] - 1
        while self._open_tags[tag] > target_depth >= 0:
            innermost_tag, block_index, _ = self._open[-1]
            ends_block = block_index != self._open[-2][1]
            if ends_block and tag not in BLOCK_TAGS:
                return
            self._open.pop()
            self._open_tags[innermost_tag] -= 1
            self._run = None if ends_block else self._run

    def handle_data(self, data: str) -> None:
        if self._open[-1][2] and (self._run or data.strip()):
            self._current_run().pieces.append(data)
            self._run.link_chars += (
                len(" ".join(data.split())) if self._open_tags["a"] else 0
            )

    def _current_run(self) -> Node:
        if not self._run:
            self._run = Node("", self._open[-1][1])
            self.nodes.append(self._run)
        return self._run

    def _end_implied_by(self, tag: str) -> None:
        if tag == "a":
            self.handle_endtag("a")
        while tag in BLOCK_TAGS and (
            block_tag := self.nodes[self._open[-1][1]].tag
        ) in ("p", *IMPLIED_END_TAGS.get(tag, ())):
            self.handle_endtag(block_tag)


def _has_boilerplate_name(tag: str, attributes: dict[str, str]) -> bool:
    """Check the class, role and id attributes for boilerplate keywords.

    Ignores heading ids, which are usually derived from the heading text, and wrapper modifiers like ``has-sidebar``.
    """
    attribute_text = " ".join(
        attributes.get(name, "")
        for name in ("class", "role", "" if tag in HEADING_TAGS else "id")
    )
    return any(
        word.lower() in BOILERPLATE_NAMES
        for word in _NAME_WORD.findall(_STATE_NAME.sub("", attribute_text))
    )
