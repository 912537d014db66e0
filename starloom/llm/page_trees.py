"""Parse a web page into a compact tree of block elements and the text blocks they contain.

Inline markup is flattened, invisible and empty elements are dropped, and adjacent siblings with the
same structure are merged, so that lists and runs of paragraphs align regardless of their length.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# An element's semantic purpose, inferred from its markup. FURNITURE marks boilerplate.
PLAIN = "plain"
ARTICLE = "article"
MAIN = "main"
FURNITURE = "furniture"

# HTML elements grouped by how they are displayed or closed.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup li main menu nav ol p pre "
    "section summary table tbody td tfoot th thead tr ul".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"td", "th", "tr"},
}
_IMPLIED_END_TAGS |= dict.fromkeys(("td", "th"), {"td", "th"})

# Tags, and words in a class, id or role, that indicate boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sidebar "
    "social sponsor sponsored subscribe widget".split()
)
_NAME_WORD = re.compile(
    r"\b(?:has|with|without|no|tag|category)[-_]\S+|([A-Za-z][a-z]*)"
)
_UNFINISHED_MARKUP = re.compile(r"<[A-Za-z/!?]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# As in browsers, text nested beyond this depth is attached to the deepest allowed ancestor.
_MAX_DEPTH = 100


class Node(NamedTuple):
    """A block element, with the indices of the text blocks it directly contains."""

    label: tuple[str, str, str]
    children: list["Node"]
    blocks: list[int]


class Page(NamedTuple):
    """A tree labelled (tag, class, purpose), and its blocks as (text, link character count)."""

    root: Node
    blocks: list[tuple[str, int]]


def parse_page(html: str) -> Page:
    """Parse a full page, tolerating malformed HTML."""
    builder = _TreeBuilder()
    builder.feed(html)
    return builder.finish()


@dataclass(slots=True)
class _Open:
    """An open element on the stack. Inline elements have no node and refer to their parent block."""

    tag: str
    block: "_Open | None" = None
    name: str = ""
    purpose: str = PLAIN
    muted: bool = False
    has_title: bool = False
    has_story: bool = False
    children: list[Node] = field(default_factory=list)
    shapes: list[int] = field(default_factory=list)
    blocks: list[int] = field(default_factory=list)


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self._open = [_Open("body")]
        self._open_tags: Counter[str] = Counter()
        self._depth = 0
        self._blocks: list[tuple[str, int]] = []
        self._text: list[str] = []
        self._linked = 0

    def finish(self) -> Page:
        # If the page is truncated inside a tag or comment, do not emit the partial markup as text.
        if not _UNFINISHED_MARKUP.match(self.rawdata):
            self.close()
        while len(self._open) > 1:
            self._close_element()
        self._end_block()
        body = self._open[0]
        return Page(Node(("body", "", PLAIN), body.children, body.blocks), self._blocks)

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        return self.parse_bogus_comment(i)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            if tag == "br":
                self.handle_data(" ")
            elif tag == "hr":
                self._end_block()
            return
        attributes = {name: value or "" for name, value in attrs}
        identifiers = " ".join(
            attributes[name] for name in ("class", "id", "role") if name in attributes
        )
        words = [word.lower() for word in _NAME_WORD.findall(identifiers) if word]
        purpose = self._purpose(tag, attributes.get("role"), words)
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
            attributes.get("style", "")
        )
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._close_before(tag)
        skip_text = self._open[-1].muted or tag in _INVISIBLE_TAGS or bool(is_hidden)
        if is_block and not skip_text:
            self._end_block()
        if is_block and not skip_text and self._depth < _MAX_DEPTH:
            self._depth += 1
            self._open.append(_Open(tag, None, words[0] if words else "", purpose))
        else:
            self._open.append(
                _Open(tag, self._block, muted=skip_text or purpose == FURNITURE)
            )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._close_element() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._open[-1].muted:
            self._text.append(data)
            self._linked += len(data) if self._open_tags["a"] else 0

    @property
    def _block(self) -> _Open:
        return self._open[-1].block or self._open[-1]

    def _purpose(self, tag: str, role: str | None, words: list[str]) -> str:
        boilerplate_markers = _BOILERPLATE_WORDS.intersection(
            words
        ) | _BOILERPLATE_TAGS.intersection([tag])
        is_article_header = (
            boilerplate_markers == {"header"} and self._open_tags["article"]
        )
        # Highlighted source code has "comment" classes, and a heading's id repeats its own words.
        ignore_markers = (
            self._open_tags["pre"] or self._open_tags["code"] or tag in _HEADING_TAGS
        )
        if boilerplate_markers and not is_article_header and not ignore_markers:
            return FURNITURE
        return next(
            (purpose for purpose in (ARTICLE, MAIN) if purpose in (tag, role)), PLAIN
        )

    def _close_before(self, tag: str) -> None:
        """Close any paragraphs, items and cells whose end tag is implied by opening ``tag``."""
        if any(map(self._open_tags.get, _INVISIBLE_TAGS)):
            return
        self.handle_endtag("p")
        while tags_to_close := {self._open[-1].tag, self._block.tag}.intersection(
            _IMPLIED_END_TAGS.get(tag, ())
        ):
            self.handle_endtag(min(tags_to_close))

    def _end_block(self) -> None:
        if text := " ".join("".join(self._text).split()):
            self._block.blocks.append(len(self._blocks))
            self._blocks.append((text, min(self._linked, len(text))))
        self._text, self._linked = [], 0

    def _close_element(self) -> str:
        element = self._open[-1]
        if element.block is None or (element.tag in _BLOCK_TAGS and not element.muted):
            self._end_block()
        self._open_tags[self._open.pop().tag] -= 1
        if element.block is None:
            self._depth -= 1
            if element.children or element.blocks:
                _attach_element(element, self._block)
        return element.tag


def _attach_element(element: _Open, parent: _Open) -> None:
    # A form or a "sidebar-layout" that wraps the main content is not boilerplate.
    wraps_main_content = element.purpose == FURNITURE and element.has_story
    purpose = PLAIN if wraps_main_content else element.purpose
    parent.has_title |= element.has_title or element.tag == "h1"
    is_main_content = purpose == MAIN or (purpose == ARTICLE and element.has_title)
    parent.has_story |= element.has_story or is_main_content
    node = Node((element.tag, element.name, purpose), element.children, element.blocks)
    structure_hash = hash((node.label, *element.shapes))
    # Anonymous containers are distinguished only by position, so they are never merged.
    if parent.shapes[-1:] == [structure_hash] and node.label[:2] not in (
        ("div", ""),
        ("td", ""),
    ):
        _merge_repeated_node(node, parent.children[-1])
    else:
        parent.children.append(node)
        parent.shapes.append(structure_hash)


def _merge_repeated_node(source: Node, target: Node) -> None:
    target.blocks.extend(source.blocks)
    for source_child, target_child in zip(source.children, target.children):
        _merge_repeated_node(source_child, target_child)
