"""Extract a page's article from the text blocks that are not repeated across its host.

Uniqueness alone is not enough: reader comments and teasers are also unique, and a single-page host has no repeats.
Markup is therefore used to choose among the unique blocks. The article comes from the element with the most unique
text and all its continuation sections, however short. Menus, ads and similar boilerplate elements are always excluded.
"""

from collections import Counter
from collections.abc import Sequence
from enum import IntEnum
from itertools import accumulate

from spendlens.llm.html_blocks import (
    CELL_TAGS,
    GROUPING_TAGS,
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Block,
    Element,
    Page,
)

_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
# Element kinds that indicate boilerplate, and class, id or role tokens that indicate the article itself.
_BOILERPLATE_KINDS = frozenset(
    """ad ads advert advertisement banner breadcrumb breadcrumbs byline comment comments complementary consent
    contentinfo cookie cookies discussion footer masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo related replies reply responses share sidebar social sponsor sponsored subscribe toolbar
    widget""".split()
)
_ARTICLE_NAMES = frozenset("article entry main post story".split())

# Link density at which a block counts as navigation. The paragraph limit is higher, as articles may have many links.
_LINK_LIST_SHARE = 0.7
_LINK_PARAGRAPH_SHARE = 0.95
# The weight of duplicate text that may be a republished article, and the score multiplier for each article hint.
_DUPLICATE_WEIGHT = 0.05
_ARTICLE_HINT_WEIGHT = 4
_DUPLICATE_ARTICLE_SHARE = 0.8


class RepeatScope(IntEnum):
    """How widely a block is repeated across a host's pages."""

    OWN = 0  # Not repeated, or repeated in a slot that usually holds page-specific text (a quotation or a reprint).
    TEMPLATE = 1  # Repeated on other pages, in a slot that holds mostly repeated text.
    SITEWIDE = 2  # Repeated on nearly every page of the host.


class ArticleExtractor:
    """Extract an article, given each block's repeat scope and whether it is common on the host in any slot.

    ``all_duplicates`` means that all of the host's content is duplicated, including its articles.
    """

    def __init__(
        self,
        page: Page,
        repeat_scopes: Sequence[RepeatScope],
        is_common: Sequence[bool],
        all_duplicates: bool,
    ):
        self._blocks = page.blocks
        self._reach = repeat_scopes
        self._common = is_common
        self._layout = layout = _PageLayout(page)
        self._containers = [layout.container(block) for block in page.blocks]
        self._usable = [
            i for i, block in enumerate(page.blocks) if layout.may_be_article(block)
        ]
        scores: Counter[Element] = Counter()
        for i in self._usable:
            block = page.blocks[i]
            may_be_republished = (
                all_duplicates or layout.article[block.element] is not None
            )
            weight = (
                1
                if repeat_scopes[i] == RepeatScope.OWN
                else _DUPLICATE_WEIGHT * may_be_republished
            )
            scores[self._containers[i]] += weight * block.size * (1 - block.link_share)
        self._credits = +scores
        self._headline = self._find_headline()

    def best_container(self, preferred_slot: int | None = None) -> Element | None:
        """Return the container with the highest unique-text score.

        The score is boosted for being inside an article element, following the headline or being in ``preferred_slot``.
        """
        return max(
            self._credits,
            key=lambda element: self._merit(element, preferred_slot),
            default=None,
        )

    def deciding_slots(self) -> set[int]:
        """Return the slots that could change the best container if passed as ``preferred_slot``."""
        best = self.best_container()
        candidates = (element for element in self._credits if element.slot != best.slot)
        return {
            element.slot
            for element in candidates
            if self._merit(element, element.slot) >= self._merit(best, None)
        }

    def article(self, preferred_slot: int | None) -> list[int]:
        """Return the indices of the article's blocks.

        Blocks found on many pages are dropped as boilerplate, even plain paragraphs. Blocks found on only a few are
        kept as quotations if they are prose. If most of the selection is widely repeated, it is kept as a republished
        article.
        """
        if not (best := self.best_container(preferred_slot)):
            return []
        sections = self._sections(best)
        indices = self._run_through(sections)
        sitewide_indices = [
            i for i in indices if self._reach[i] == RepeatScope.SITEWIDE
        ]
        max_scope = (
            RepeatScope.SITEWIDE
            if self._is_most(sitewide_indices, indices)
            else RepeatScope.TEMPLATE
        )
        indices = [
            i
            for i in indices
            if self._reach[i] <= max_scope * self._is_prose(i, sections)
        ]
        if self._is_most([i for i in indices if self._common[i]], indices):
            return indices
        return [i for i in indices if not self._common[i]]

    def _is_most(self, subset: list[int], indices: list[int]) -> bool:
        """Check whether ``subset`` covers at least half of the blocks in ``indices`` and enough of their text.

        Half of the text is enough if the subset includes the heading (the first block); otherwise it needs far more.
        """
        subset_size, total_size = (
            sum(self._blocks[i].size for i in group) for group in (subset, indices)
        )
        return (
            2 * len(subset) >= len(indices)
            and subset_size
            >= (0.5 if subset[:1] == indices[:1] else _DUPLICATE_ARTICLE_SHARE)
            * total_size
        )

    def _merit(self, element: Element, preferred_slot: int | None) -> float:
        follows_headline = (
            self._headline is not None
            and element.first - 2 <= self._headline < element.end - 1
        )
        num_hints = (
            follows_headline
            + (self._layout.article[element] is not None)
            + (element.slot == preferred_slot)
        )
        return self._credits[element] * _ARTICLE_HINT_WEIGHT**num_hints

    def _find_headline(self) -> int | None:
        """Return the index of an ``h1`` or a block matching the page title, preferring less repeated, longer ones."""

        def rank(index: int) -> tuple:
            block = self._blocks[index]
            return block.is_title + (block.element.tag == "h1"), block.size

        candidates = [
            i
            for i in self._usable
            if rank(i)[0] and self._containers[i] in self._credits
        ]
        return max(candidates, key=lambda i: (-self._reach[i], rank(i)), default=None)

    def _sections(self, best: Element) -> set[Element]:
        """Return ``best`` and its continuations: similar containers and the other parts of its article element."""
        article = self._layout.article[best]
        scores = self._credits
        similar_containers = {
            element
            for element in self._containers
            if (element.tag, element.names, self._layout.article[element])
            == (best.tag, best.names, article)
            and (best.names or element.parent is best.parent)
        }
        # A container type that also holds boilerplate belongs to the page layout, not the article.
        sections = similar_containers if similar_containers <= scores.keys() else {best}
        if article is not None:
            with_unique_text = {
                self._containers[i]
                for i in self._usable
                if self._reach[i] == RepeatScope.OWN
            }
            parts = {
                element
                for element in scores
                if self._layout.whole_of(element) is article
            }
            sections = (
                (sections | parts) & with_unique_text
                if best in with_unique_text
                else sections | parts
            )
        return sections | ({article} & scores.keys())

    def _run_through(self, sections: set[Element]) -> list[int]:
        """Return the usable block indices from the start to the end of ``sections``, preceded by their heading."""
        section_indices = [i for i in self._usable if self._containers[i] in sections]
        indices = [
            i for i in self._usable if section_indices[0] <= i <= section_indices[-1]
        ]
        if self._headline is not None and self._headline < indices[0]:
            return [self._headline, *indices]
        if (
            self._headline in indices
            and self._blocks[self._headline].element.tag in HEADING_TAGS
        ):
            return indices
        preceding_indices = [
            i for i in self._usable if indices[0] - 2 <= i < indices[0]
        ]
        return [
            i for i in preceding_indices if self._blocks[i].element.tag in HEADING_TAGS
        ][-1:] + indices

    def _is_prose(self, index: int, sections: set[Element]) -> bool:
        element = self._blocks[index].element
        is_plain = not element.names and any(
            element.tag in tags for tags in (PARAGRAPH_TAGS, GROUPING_TAGS, CELL_TAGS)
        )
        return (
            index == self._headline
            or element in sections
            or is_plain
            and self._containers[index] in sections
        )


class _PageLayout:
    """Per-element metadata derived from the markup: boilerplate status, enclosing ``article`` and text container."""

    def __init__(self, page: Page):
        self._chars = [0, *accumulate(block.size for block in page.blocks)]
        self._titles = [
            0,
            *accumulate(block.element.tag == "h1" for block in page.blocks),
        ]
        self._furniture: set[Element] = set()
        self._owner: dict[Element | None, Element] = {None: page.elements[0]}
        self.article: dict[Element | None, Element | None] = {None: None}
        for element in page.elements:
            self.article[element] = (
                element
                if element.tag in ("article", "main")
                else self.article[element.parent]
            )
            is_plain_section = (
                element.tag in ("section", "header") and not element.names
            )
            is_article_section = (
                is_plain_section and self._owner[element.parent].tag == "article"
            )
            inherits_container = (
                is_article_section
                or element.tag in GROUPING_TAGS
                or element.tag in PARAGRAPH_TAGS
            )
            self._owner[element] = (
                self._owner[element.parent] if inherits_container else element
            )
            if element.parent in self._furniture or self._is_furniture(element):
                self._furniture.add(element)

    def container(self, block: Block) -> Element:
        element = block.element
        is_container = (
            element.own_blocks > 1
            and element.tag not in PARAGRAPH_TAGS
            or self.article[element] is element
        )
        return self._owner[element if is_container else element.parent]

    def may_be_article(self, block: Block) -> bool:
        element = block.element
        link_threshold = (
            _LINK_PARAGRAPH_SHARE
            if element.tag == "p" and not element.names
            else _LINK_LIST_SHARE
        )
        return element not in self._furniture and (
            block.link_share < link_threshold or element.tag in HEADING_TAGS
        )

    def whole_of(self, element: Element) -> Element | None:
        """Return the enclosing article if the element is its direct child, a section or the child of a section."""
        article = self.article[element]
        parent = element.parent
        is_in_section = (
            parent is not None and parent.tag == "section" and article is not element
        )
        return (
            article
            if parent is article or element.tag == "section" or is_in_section
            else None
        )

    def _is_furniture(self, element: Element) -> bool:
        """Check whether the element is boilerplate.

        An element containing an ``h1`` and most of the text is a content wrapper, even with a boilerplate tag or kind.
        """
        is_header = element.tag == "header" or "header" in element.names
        is_page_header = (
            is_header
            and self.article[element] is None
            and element.names.isdisjoint(_ARTICLE_NAMES)
        )
        has_boilerplate_hint = (
            element.tag in _BOILERPLATE_TAGS or element.kinds & _BOILERPLATE_KINDS
        )
        has_title = self._titles[element.end] > self._titles[element.first]
        has_most_text = (
            2 * (self._chars[element.end] - self._chars[element.first])
            > self._chars[-1]
        )
        return (
            is_page_header
            or bool(has_boilerplate_hint)
            and not (has_title and has_most_text)
        )
