"""Extract the article from a web page by scoring its element tree.

Each paragraph is scored by length and comma count, and its score propagates to its ancestors with
decreasing weight. An element's score is discounted by its link density. The highest-scoring
container is selected, along with any siblings that appear to belong to the same article.
"""

from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame

from feedloom.llm.batches import apply_text_udf
from feedloom.llm.markup import tokens
from feedloom.llm.page_hints import (
    ADVERT_HEADING,
    APPENDIX_HEADING,
    REPLY_LINK,
    Hints,
    hints_of,
)

_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | set(
    "p pre li dt dd figcaption caption summary address".split()
)
_PROSE_TAGS = _PARAGRAPH_TAGS | set("blockquote ul ol dl table figure hgroup".split())
_BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog".split())
_BLOCK_TAGS = (
    _PROSE_TAGS
    | _BOILERPLATE_TAGS
    | set("article main section div center details fieldset tr td th".split())
)
_NON_CONTENT_TAGS = frozenset(
    "title script style noscript template svg canvas iframe object audio video button select textarea".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED_TAGS = frozenset("html head body tbody thead tfoot".split())

# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS["tr"] = ("td", "th", "tr")

# The fraction of a paragraph's score added to its container and to each successive ancestor.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_HINT_SCORE = 25
_FULL_PARAGRAPH_CHARS = 25
_SIBLING_SHARE, _SIBLING_POINTS = 0.2, 10
_MENU_LINKS, _MENU_DENSITY = 3, 0.7


@dataclass(eq=False)
class _Element:
    tag: str
    parent: "_Element | None"
    first_block: int = 0
    classes: str = ""
    is_clutter: bool = False
    is_hinted: bool = False
    has_landmark: bool = False
    may_wrap: bool = False
    holds_hinted: bool = False
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    prose_chars: int = 0
    points: float = 0

    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)

    def score(self) -> float:
        is_titled_article = self.tag == "article" and self.has_landmark
        return (self.points + _HINT_SCORE * (self.is_hinted + is_titled_article)) * (
            1 - self.link_density()
        )


class _Block(NamedTuple):
    owner: _Element
    text: str
    link_chars: int


class _OpenTag(NamedTuple):
    """An open tag, the innermost block tag at or above it, and the element that owns its text, if visible.

    ``is_suspect`` flags text inside an inline tag with a boilerplate hint. Such text is kept only if
    its block also contains other text.
    """

    name: str
    block: str
    owner: _Element | None
    is_suspect: bool = False


class _Tree:
    """A parsed page: block-level ``elements``, parents first, and text ``blocks`` in document order."""

    def __init__(self, html: str):
        self.elements = [_Element("body", None)]
        self.blocks: list[_Block] = []
        self._hints_of = cache(hints_of)
        self._open = [_OpenTag("body", "body", self.elements[0])]
        self._open_counts: Counter[str] = Counter()
        self._text: list[str] = []
        self._text_owner: _Element | None = None
        self._link_chars = 0
        for kind, tag, content in tokens(html):
            if kind == "start":
                self._start(tag, self._hints_of(content))
            elif kind == "end":
                self._end(tag)
            else:
                self._add_text(content)
        self._end_block()

    def _start(self, tag: str, hints: Hints) -> None:
        if tag in ("br", "hr"):
            self._end_block()
        elif tag == "a":
            self._end("a")
        elif tag in _BLOCK_TAGS:
            while self._open[-1].block in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self._end(self._open[-1].block)
        if (
            tag not in _VOID_TAGS
            and tag not in _IMPLIED_TAGS
            and (tag != "a" or hints.is_link)
        ):
            parent = self._open[-1]
            block = (
                tag if tag in _BLOCK_TAGS or tag in _NON_CONTENT_TAGS else parent.block
            )
            is_suspect = (
                parent.is_suspect
                or hints.is_furniture
                and tag not in _BLOCK_TAGS
                and block != "pre"
            )
            self._open.append(
                _OpenTag(tag, block, self._owner_inside(tag, hints), is_suspect)
            )
            self._open_counts[tag] += 1

    def _owner_inside(self, tag: str, hints: Hints) -> _Element | None:
        owner = self._open[-1].owner
        if owner is None or hints.is_hidden or tag in _NON_CONTENT_TAGS:
            return None
        if tag not in _BLOCK_TAGS:
            owner.links += tag == "a"
            return None if hints.is_advert else owner
        self._end_block()
        element = _Element(
            tag,
            owner,
            first_block=len(self.blocks),
            classes=hints.classes,
            is_clutter=tag in _BOILERPLATE_TAGS
            or hints.is_furniture
            and tag not in _HEADING_TAGS,
            is_hinted=tag in ("article", "main") or hints.is_article,
            has_landmark=tag in ("main", "h1") or hints.is_main,
            may_wrap=tag == "form" or hints.may_wrap and tag not in _BOILERPLATE_TAGS,
        )
        self.elements.append(element)
        return element

    def _end(self, tag: str) -> None:
        if not self._open_counts[tag]:
            # Browsers treat an unmatched </p> as an empty paragraph and </br> as a line break.
            if tag in ("p", "br"):
                self._end_block()
        elif (
            tag in _BLOCK_TAGS
            or tag in _NON_CONTENT_TAGS
            or tag == "a"
            or self._open[-1].name not in _BLOCK_TAGS
        ):
            closed_tag = None
            while closed_tag != tag:
                if self._open[-1].name in _BLOCK_TAGS:
                    self._end_block()
                closed_tag = self._open.pop().name
                self._open_counts[closed_tag] -= 1

    def _add_text(self, text: str) -> None:
        _, _, owner, is_suspect = self._open[-1]
        if owner:
            self._text.append(text)
            if text.strip() and not is_suspect:
                self._text_owner = owner
            if self._open_counts["a"]:
                self._link_chars += len(text.strip())

    def _end_block(self) -> None:
        if self._text_owner:
            text = " ".join("".join(self._text).split())
            self.blocks.append(
                _Block(self._text_owner, text, min(self._link_chars, len(text)))
            )
        self._text, self._text_owner, self._link_chars = [], None, 0


def _count_chars(elements: list[_Element], blocks: list[_Block]) -> None:
    """Recompute each element's character and link character counts from the ``blocks`` in its subtree."""
    for element in elements:
        element.chars = element.link_chars = 0
    for block in blocks:
        block.owner.chars += len(block.text)
        block.owner.link_chars += block.link_chars
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars


def _mark_by_headings(elements: list[_Element], blocks: list[_Block]) -> None:
    """Flag reader comments, related content and ads as boilerplate based on their headings.

    A heading at the start of an element flags that element. An appendix heading such as
    "3 Comments" also flags its following siblings, up to the next heading of equal or higher rank.
    """
    appendix_headings = set()
    for index, (owner, text, _) in enumerate(blocks):
        if owner.tag in _HEADING_TAGS and owner.tag != "h1" and index:
            is_appendix = APPENDIX_HEADING.fullmatch(text)
            if is_appendix or ADVERT_HEADING.fullmatch(text):
                owner.is_clutter = True
                owner.parent.is_clutter |= index == owner.parent.first_block
            if is_appendix:
                appendix_headings.add(owner)
    heading_by_parent: dict[_Element, _Element] = {}
    for element in elements[1:]:
        heading = heading_by_parent.get(element.parent)
        if element in appendix_headings:
            heading_by_parent[element.parent] = element
        elif heading and element.tag in _HEADING_TAGS and element.tag <= heading.tag:
            del heading_by_parent[element.parent]
        elif heading:
            element.is_clutter = True


def _mark_by_structure(elements: list[_Element], blocks: list[_Block]) -> None:
    """Flag unlabeled comments: nested articles after the outer article's text, and repeated rows with reply links."""
    nearest_article: dict[_Element, _Element | None] = {elements[0]: None}
    for element in elements[1:]:
        outer_article = nearest_article[element.parent]
        nearest_article[element] = (
            element if element.tag == "article" else outer_article
        )
        if (
            outer_article
            and element.tag == "article"
            and element.first_block > outer_article.first_block + 1
        ):
            element.is_clutter = True
    reply_row_groups = defaultdict(set)
    for owner, text, link_chars in blocks:
        if link_chars and REPLY_LINK.fullmatch(text):
            row = owner if owner.prose_chars else owner.parent
            if row and row.prose_chars and not row.has_landmark:
                reply_row_groups[row.parent, row.tag, row.classes].add(row)
    for group in reply_row_groups.values():
        for row in group:
            row.is_clutter |= len(group) > 1


def _find_boilerplate(elements: list[_Element], spare_frames: bool) -> set[_Element]:
    """Return the flagged elements, link lists and all their descendants.

    A flagged element is exempt if it contains the title or main landmark and is either an article's
    header or has most of the page's prose, such as a form that wraps the whole page.
    """
    boilerplate = set()
    for element in elements[1:]:
        is_layout = element.tag == "form" or element.tag not in _BOILERPLATE_TAGS
        has_most_prose = 2 * element.prose_chars > elements[0].prose_chars
        wraps_article = is_layout and (element.is_hinted or has_most_prose)
        is_exempt = element.has_landmark and (
            wraps_article or element.parent.tag == "article"
        )
        is_wrapper = (
            spare_frames
            and element.may_wrap
            and element.holds_hinted
            and has_most_prose
        )
        is_menu = (
            element.links >= _MENU_LINKS and element.link_density() > _MENU_DENSITY
        )
        is_teaser = element.tag == "div" and element.link_density() == 1
        if (
            element.parent in boilerplate
            or (element.is_clutter and not is_exempt and not is_wrapper)
            or (
                (is_menu or is_teaser)
                and not element.prose_chars
                and not element.has_landmark
            )
        ):
            boilerplate.add(element)
    return boilerplate


def _remove_boilerplate(elements: list[_Element], blocks: list[_Block]) -> list[_Block]:
    """Drop boilerplate blocks. If no heading remains, retry keeping flagged wrappers that may hold the article."""
    _count_chars(elements, blocks)
    for owner, text, link_chars in blocks:
        if owner.tag not in _HEADING_TAGS and 2 * link_chars < len(text):
            owner.prose_chars += len(text)
    for element in reversed(elements[1:]):
        element.parent.links += element.links
        element.parent.prose_chars += element.prose_chars
        element.parent.has_landmark |= element.has_landmark
        element.parent.holds_hinted |= (
            element.holds_hinted or element.is_hinted and not element.is_clutter
        )
    _mark_by_headings(elements, blocks)
    _mark_by_structure(elements, blocks)
    boilerplate = _find_boilerplate(elements, spare_frames=False)
    if all(
        block.owner in boilerplate
        for block in blocks
        if block.owner.tag in _HEADING_TAGS
    ):
        boilerplate = _find_boilerplate(elements, spare_frames=True)
    return [block for block in blocks if block.owner not in boilerplate]


def _score_blocks(blocks: list[_Block]) -> None:
    for block in blocks:
        length = len(block.text)
        comma_count = sum(map(block.text.count, ",،，、"))
        score = (1 + comma_count + min(length // 100, 3)) * min(
            1, length / _FULL_PARAGRAPH_CHARS
        )
        owner = block.owner
        is_bare_div = (
            owner.tag == "div" and owner.chars == length and not owner.is_hinted
        )
        ancestor = (
            owner.parent
            if owner.tag in _PARAGRAPH_TAGS or is_bare_div and owner.parent.parent
            else owner
        )
        for weight in _ANCESTOR_WEIGHTS:
            ancestor.points += score * weight
            if (ancestor := ancestor.parent) is None:
                break


def _find_best_container(elements: list[_Element]) -> _Element:
    """Return the highest-scoring element, expanded to its enclosing article or to wrappers that add no text."""
    best = ancestor = max(
        (element for element in elements if element.points), key=_Element.score
    )
    while ancestor and ancestor.tag != "article":
        ancestor = ancestor.parent
    if ancestor:
        return ancestor
    while best.parent and (best.parent.chars == best.chars or best.tag in _PROSE_TAGS):
        best = best.parent
    return best


def _with_siblings(best: _Element, elements: list[_Element]) -> set[_Element]:
    """Return ``best``, its siblings that belong to the same article, and all their descendants."""
    max_scores = {
        element: element.score() if element.points else 0 for element in elements
    }
    for element in reversed(elements[1:]):
        max_scores[element.parent] = max(
            max_scores[element.parent], max_scores[element]
        )
    threshold = max(_SIBLING_POINTS, _SIBLING_SHARE * max_scores[best])

    def is_continuation(sibling: _Element) -> bool:
        has_same_markup = (sibling.tag, sibling.classes) == (best.tag, best.classes)
        if sibling.tag == "h1" or sibling.has_landmark and best.tag != "article":
            return not best.has_landmark or max_scores[sibling] >= threshold
        if best.tag in ("article", "main"):
            return has_same_markup and max_scores[sibling] >= threshold
        is_article_section = has_same_markup and (
            bool(best.classes) or best.tag == "section"
        )
        return (
            is_article_section
            or sibling.tag in _PROSE_TAGS
            or max_scores[sibling] >= threshold
        )

    selected = {best}
    for element in elements[1:]:
        is_candidate_sibling = (
            element.parent is best.parent and element.link_density() < 0.5
        )
        if (
            element.parent in selected
            or is_candidate_sibling
            and is_continuation(element)
        ):
            selected.add(element)
    return selected


def extract_main_blocks(html: str) -> list[str]:
    """Return the article's text blocks in document order, with whitespace collapsed."""
    tree = _Tree(html)
    blocks = _remove_boilerplate(tree.elements, tree.blocks)
    if all(block.link_chars == len(block.text) for block in blocks):
        return []
    _count_chars(tree.elements, blocks)
    _score_blocks(blocks)
    article_elements = _with_siblings(
        _find_best_container(tree.elements), tree.elements
    )
    return [block.text for block in blocks if block.owner in article_elements]


def extract_main_text(pages: DataFrame, separator: str = "\n") -> DataFrame:
    """Add a ``text`` column with the article blocks extracted from the full ``html``, joined by ``separator``.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and reader comments
    are removed, and character references are decoded. A page that is null, empty or has no
    article yields an empty string; score ties go to the first container. Rows are processed
    independently, including duplicates. An existing ``text`` is replaced; other columns pass through.
    """

    def extract(html: bytes) -> str:
        return separator.join(extract_main_blocks(html.decode(errors="replace")))

    return pages.withColumn("text", apply_text_udf("html", lambda: extract, "string"))
