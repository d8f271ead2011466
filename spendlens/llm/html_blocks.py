"""Parse an HTML page into text blocks and their enclosing elements. Accepts any input and runs in linear time."""

import json
import re
from collections import defaultdict
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import batched, count
from typing import NamedTuple

import xxhash
import zstandard

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that form a paragraph of their parent's text, and elements that only group such paragraphs.
PARAGRAPH_TAGS = HEADING_TAGS | frozenset("caption dd dt figcaption li p pre".split())
GROUPING_TAGS = frozenset(
    "blockquote dl figure hgroup ol table tbody tfoot thead tr ul".split()
)
CELL_TAGS = frozenset(["td", "th"])

_CONTAINER_TAGS = frozenset(
    "address article aside center details dialog div fieldset footer form header main menu nav section summary".split()
)
_BLOCK_TAGS = PARAGRAPH_TAGS | GROUPING_TAGS | CELL_TAGS | _CONTAINER_TAGS
_BREAK_TAGS = frozenset("body br hr".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Open elements that each start tag implicitly closes. Omits paragraphs and headings, which any block tag closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": CELL_TAGS,
    "th": CELL_TAGS,
    "tr": CELL_TAGS | {"tr"},
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z][a-z0-9]*|[A-Z][A-Z0-9]*")
# Tokens that mark a class name as a topic or state, and tokens that only describe an element's shape or position.
_QUALIFIERS = frozenset("category has is no tag topic with without".split())
_LAYOUT_WORDS = frozenset(
    """area articles bar block body bottom box button buttons container content form holder icons inner item items left
    links list main outer panel posts primary right secondary section signup slot stories text thread top unit wrap
    wrapper""".split()
)


@dataclass(eq=False)
class Element:
    """A block-level element spanning the blocks ``[first, end)``. ``names`` holds its class, id and role tokens.

    ``kinds`` holds the tokens that identify its type: "comment" for "comment-list", but "work" for "related-work".
    ``slot`` is a hash of its DOM path, shared by elements at the same layout position on any page.
    """

    tag: str
    names: frozenset[str]
    kinds: frozenset[str]
    slot: int
    parent: "Element | None"
    first: int
    end: int = 0
    own_blocks: int = 0
    hidden: bool = False


class Block(NamedTuple):
    """A text block of ``size`` characters. ``is_title`` is set if it makes up much of the page's ``<title>``."""

    element: Element
    size: int
    link_share: float
    is_title: bool
    text: str = ""


@dataclass
class Page:
    """A parsed page. ``elements`` lists parents before their children."""

    elements: list[Element]
    blocks: list[Block]


def parse(html: str, root_slot: int = 0) -> Page:
    """Parse HTML, decoding character references, collapsing whitespace and skipping non-visible content."""
    parser = _BlockParser(root_slot)
    parser.feed(html)
    parser.close()
    return parser.page


def serialize_outlines(pages: list[Page]) -> bytes:
    """Serialize pages without their block text, in a compact format that stays flat at any nesting depth.

    Element signatures (tag, names, kinds and slot) repeat across a site's pages, so they are dictionary-encoded.
    """
    signature_ids: dict[tuple, int] = {}

    def encode_outline(page: Page) -> tuple[list, list]:
        element_ids = {element: i for i, element in enumerate(page.elements)}
        flat_elements = []
        for element in page.elements:
            signature_id = signature_ids.setdefault(
                (element.tag, element.names, element.kinds, element.slot),
                len(signature_ids),
            )
            flat_elements += (
                signature_id,
                element_ids.get(element.parent, -1),
                element.first,
                element.end,
                element.own_blocks,
            )
        return flat_elements, [
            field
            for block in page.blocks
            for field in (element_ids[block.element], *block[1:-1])
        ]

    outlines = [encode_outline(page) for page in pages]
    return zstandard.compress(
        json.dumps(
            [list(signature_ids), outlines], default=sorted, separators=(",", ":")
        ).encode()
    )


def deserialize_outlines(data: bytes) -> Iterator[Page]:
    raw_signatures, outlines = json.loads(zstandard.decompress(data))
    signatures = [
        (tag, frozenset(names), frozenset(kinds), slot)
        for tag, names, kinds, slot in raw_signatures
    ]
    for flat_elements, flat_blocks in outlines:
        elements: list[Element] = []
        for signature_id, parent_id, *fields in batched(flat_elements, 5):
            elements.append(
                Element(
                    *signatures[signature_id],
                    elements[parent_id] if elements else None,
                    *fields,
                )
            )
        yield Page(
            elements,
            [
                Block(elements[element_id], *fields)
                for element_id, *fields in batched(flat_blocks, 4)
            ],
        )


def _extract_names_and_kinds(
    attributes: dict[str, str],
) -> tuple[frozenset[str], frozenset[str]]:
    names, kinds = [], []
    for label in " ".join(
        attributes.get(name, "") for name in ("class", "id", "role")
    ).split():
        tokens = [token.lower() for token in _NAME_WORDS.findall(label)]
        names += tokens
        if _QUALIFIERS.isdisjoint(tokens[:-1]):
            kinds += [token for token in tokens if token not in _LAYOUT_WORDS][-1:]
    return frozenset(names), frozenset(kinds)


class _BlockParser(HTMLParser):
    def __init__(self, root_slot: int):
        super().__init__()
        self._open = [
            Element("body", frozenset(), frozenset(), root_slot, None, first=0)
        ]
        self._title = ""
        self.page = Page(list(self._open), [])
        self._open_tags: dict[str, int] = defaultdict(int)
        self._siblings: dict[tuple, count] = defaultdict(count)
        self._pieces: list[str] = []
        self._link_chars = 0
        self._in_link = False
        self._muted_tag, self._muted_depth = "", 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._stays_muted(tag, 1):
            return
        attributes = {name: value or "" for name, value in attrs}
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
        if tag in _BLOCK_TAGS:
            self._push(tag, attributes, is_hidden)
        elif tag in _BREAK_TAGS:
            self._end_block()
        elif tag in _NON_TEXT_TAGS or is_hidden and tag not in _VOID_TAGS:
            self._muted_tag, self._muted_depth = tag, 1
        elif tag == "a":
            self._in_link = "href" in attributes

    def handle_endtag(self, tag: str) -> None:
        if self._stays_muted(tag, -1):
            return
        if self._open_tags[tag]:
            self._end_block()
            while self._pop() != tag:
                pass
            self._in_link = False
        elif tag == "a":
            self._in_link = False

    def handle_data(self, data: str) -> None:
        if self._muted_depth:
            self._title = self._title or " ".join(
                data.split() if self._muted_tag == "title" else ()
            )
        elif not self._open[-1].hidden:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._in_link else 0

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Treat unknown ``<![`` sections as comments, as browsers do. The base class raises on them."""
        with suppress(AssertionError):
            return super().parse_marked_section(start, report)
        return self.parse_bogus_comment(start)

    def close(self) -> None:
        super().close()
        self._end_block()
        while self._open:
            self._pop()

    def _stays_muted(self, tag: str, depth_delta: int) -> bool:
        """Update the skip depth and return whether to skip the tag. A block tag ends any hidden inline element."""
        if (
            not self._muted_depth
            or tag in _BLOCK_TAGS
            and self._muted_tag not in _NON_TEXT_TAGS
        ):
            self._muted_depth = 0
            return False
        self._muted_depth += depth_delta if tag == self._muted_tag else 0
        return True

    def _push(self, tag: str, attributes: dict[str, str], is_hidden: bool) -> None:
        self._end_block()
        while (
            (open_tag := self._open[-1].tag) == "p"
            or open_tag in HEADING_TAGS
            or open_tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self._pop()
        parent = self._open[-1]
        names, kinds = (
            _extract_names_and_kinds(attributes)
            if attributes
            else (frozenset(), frozenset())
        )
        sibling_index = (
            0 if tag in PARAGRAPH_TAGS else next(self._siblings[parent, tag, names])
        )
        slot_key = f"{parent.slot} {tag} {sorted(names)} {sibling_index}"
        slot = xxhash.xxh3_64_intdigest(slot_key.encode()) >> 1
        first_block = len(self.page.blocks)
        self._open.append(
            Element(
                tag,
                names,
                kinds,
                slot,
                parent,
                first_block,
                hidden=is_hidden or parent.hidden,
            )
        )
        self._open_tags[tag] += 1
        self.page.elements.append(self._open[-1])

    def _pop(self) -> str:
        element = self._open.pop()
        element.end = len(self.page.blocks)
        self._open_tags[element.tag] -= 1
        return element.tag

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            is_title = 3 * len(text) >= len(self._title) > 10 and text in self._title
            link_density = min(1.0, self._link_chars / len(text))
            self.page.blocks.append(
                Block(self._open[-1], len(text), link_density, is_title, text)
            )
            self._open[-1].own_blocks += 1
        self._pieces, self._link_chars = [], 0
