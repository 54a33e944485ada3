"""Parse a web page into text blocks, each with its tag path."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser

# HTML tags grouped by how extraction handles them.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = set(
    """audio button canvas datalist iframe math noscript object script select style svg template
    textarea title video""".split()
)
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BLOCK_TAGS = HEADING_TAGS | set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split()
)
# Start tags that implicitly close an element with an optional end tag. Any block tag also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_STRIP_DIGITS_TABLE = str.maketrans("", "", "0123456789")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(eq=False, slots=True)
class TagPath:
    """A group of block elements whose tags, classes and ids match from the root down, ignoring digits.

    Plain divs differ only in their content, so a div's key also includes the tag of its first child block.
    """

    tag: str
    classes: str = ""
    anchor: str = ""
    parent: "TagPath | None" = None
    # Number of text blocks that precede the first element with this path.
    place: int = 0
    in_article: bool = False
    elements: int = 0
    children: dict = field(default_factory=dict)
    blocks: list["Block"] = field(default_factory=list)

    def lineage(self) -> list["TagPath"]:
        """Return this path and its ancestors, innermost first."""
        paths = [self]
        while paths[-1].parent:
            paths.append(paths[-1].parent)
        return paths


@dataclass(slots=True)
class Block:
    """Whitespace-normalised text between two block boundaries, with its count of characters outside links."""

    path: TagPath
    place: int
    text: str
    unlinked_chars: int


def parse_blocks(html: str) -> tuple[list[TagPath], list[Block]]:
    """Return all tag paths, parents first, and the blocks in document order. Only non-visible text is skipped."""
    parser = _BlockParser()
    # Browsers treat marked sections as comments, but the standard library parser rejects unknown ones.
    parser.feed(html.replace("<![", "<!_["))
    parser.close()
    paths = [TagPath("")]
    element_paths = paths.copy()
    for element in parser.boxes[1:]:
        parent = element_paths[element.parent]
        key = (*element.names, element.names[0] == "div" and element.first_block)
        if key not in parent.children:
            in_article = parent.in_article or element.names[0] == "article"
            parent.children[key] = TagPath(
                *element.names, parent, element.place, in_article
            )
            paths.append(parent.children[key])
        element_paths.append(parent.children[key])
        element_paths[-1].elements += 1
    blocks = [
        Block(element_paths[index], position, *content)
        for position, (index, *content) in enumerate(parser.texts)
    ]
    for block in blocks:
        block.path.blocks.append(block)
    return paths, blocks


@dataclass(slots=True)
class _BlockElement:
    """A block element with its tag, classes and id, and the index of its parent block element."""

    names: tuple[str, str, str]
    parent: int = 0
    place: int = 0
    first_block: str = ""


@dataclass(slots=True)
class _OpenElement:
    tag: str
    # Index and stack depth of the innermost block element, which may be this element.
    box: int = 0
    box_depth: int = 0
    unread: bool = False
    is_link: bool = False


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.boxes = [_BlockElement(("", "", ""))]
        self.texts = []
        self._stack = [_OpenElement("")]
        self._depths = defaultdict(list)
        self._open_links = 0
        self._parts, self._unlinked_chars = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if (tag in _BLOCK_TAGS or tag == "br") and not self._stack[-1].unread:
            self._end_block()
        while tag in _BLOCK_TAGS and self._ends_innermost_block(tag):
            self._pop_to(self._stack[-1].box_depth)
        if tag in _VOID_TAGS:
            return
        parent = self._stack[-1]
        attributes = {name: value or "" for name, value in attrs}
        is_hidden = (
            "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")) is not None
        )
        is_skipped = parent.unread or is_hidden or tag in _SKIPPED_TAGS
        element = _OpenElement(
            tag, parent.box, parent.box_depth, is_skipped, "href" in attributes
        )
        if tag in _BLOCK_TAGS:
            element.box, element.box_depth = len(self.boxes), len(self._stack)
            self.boxes[parent.box].first_block = (
                self.boxes[parent.box].first_block or tag
            )
            self.boxes.append(
                _BlockElement(
                    _element_signature(tag, attributes), parent.box, len(self.texts)
                )
            )
        self._depths[tag].append(len(self._stack))
        self._stack.append(element)
        self._open_links += element.is_link

    def handle_endtag(self, tag: str) -> None:
        if not self._depths[tag]:
            return
        depth = self._depths[tag][-1]
        if (
            tag in _BLOCK_TAGS
            or self._stack[depth].unread
            or depth > self._stack[-1].box_depth
        ):
            self._pop_to(depth)
        else:
            # Misnested tags: an inline element that closes inside a descendant block leaves that block open.
            self._end_element(self._stack[depth])

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].unread:
            self._parts.append(data)
            self._unlinked_chars += 0 if self._open_links else len(data.strip())

    def close(self) -> None:
        super().close()
        self._end_block()

    def _ends_innermost_block(self, tag: str) -> bool:
        innermost = self._stack[self._stack[-1].box_depth]
        if self._stack[-1].unread and not innermost.unread:
            return False
        return innermost.tag == "p" or innermost.tag in _IMPLIED_END_TAGS.get(tag, ())

    def _pop_to(self, depth: int) -> None:
        while len(self._stack) > depth:
            if self._stack[-1].tag in _BLOCK_TAGS and not self._stack[-1].unread:
                self._end_block()
            self._end_element(self._stack.pop())

    def _end_element(self, element: _OpenElement) -> None:
        if element.tag:
            self._depths[element.tag].pop()
            self._open_links -= element.is_link
            element.tag = ""

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.texts.append(
                (self._stack[-1].box, text, min(self._unlinked_chars, len(text)))
            )
        self._parts, self._unlinked_chars = [], 0


def _element_signature(tag: str, attributes: dict[str, str]) -> tuple[str, str, str]:
    role = attributes.get("role", "")
    classes = f"{role} {attributes.get('class', '')}".translate(_STRIP_DIGITS_TABLE)
    element_id = attributes.get("id", "").translate(_STRIP_DIGITS_TABLE)
    return role if role in ("main", "article") else tag, classes, element_id
