"""Parse an HTML page into text blocks and the hashed subtrees that contain them."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import accumulate, compress
from typing import NamedTuple

import xxhash

# HTML tags grouped by their role in a page.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section"
    " summary table tbody td tfoot th thead tr ul".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
NEVER_BOILERPLATE_TAGS = HEADING_TAGS | frozenset("body html main th thead tr".split())

# The open elements that each start tag implicitly closes, in addition to an open paragraph.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role attribute that mark an element as boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar"
    " navigation newsletter notice pagination popup promo related share sharing sidebar social"
    " sponsor sponsored subscribe toolbar widget".split()
)
_LAYOUT_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Subtree(NamedTuple):
    """An element spanning the blocks from ``first`` (inclusive) to ``end`` (exclusive)."""

    hash: int
    in_article: bool
    first: int
    end: int


class Page(NamedTuple):
    """A parsed page: ordered text blocks, indices of blocks excluded by markup, and subtrees."""

    blocks: list[str]
    ruled_out: list[int]
    subtrees: list[Subtree]
    article_hash: int


@dataclass
class _Element:
    tag: str
    first: int
    silent: bool = False
    names: frozenset[str] = frozenset()
    digest: xxhash.xxh64 = field(default_factory=xxhash.xxh64)
    end: int = 0
    n_chars: int = 0
    own_prose: int = 0
    child_prose: int = 0
    has_title: bool = False
    holds_article: bool = False


def _to_signed_int(digest: bytes) -> int:
    return int.from_bytes(digest, signed=True)


class _PageParser(HTMLParser):
    """Streaming parser that stacks open elements and merges each into its parent's hash on close."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[str] = []
        self.mostly_links: list[bool] = []
        self.furniture: list[_Element] = []
        self.closed: list[_Element] = []
        self._open = [_Element("", 0)]
        self._n_open: Counter[str] = Counter()
        self._text: list[str] = []
        self._link_chars = 0
        self._in_link = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in attrs}
        names = self._names(tag, attributes)
        if tag in BLOCK_TAGS:
            self._end_block()
            tags_to_close = (
                {"p", *IMPLICITLY_CLOSED_BY.get(tag, ())} if tag != "br" else ()
            )
            while self._open[-1].tag in tags_to_close:
                self._close()
        self._in_link |= tag == "a" and "href" in attributes
        skip_text = (
            tag in NON_TEXT_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
            or (tag not in BLOCK_TAGS and not names.isdisjoint(BOILERPLATE_KEYWORDS))
        )
        # Track an inline element only if it suppresses text, or if its end tag could be mistaken
        # for that of an open element that does.
        if tag not in VOID_TAGS and (
            tag in BLOCK_TAGS or skip_text or self._n_open[tag]
        ):
            skip_text |= self._open[-1].silent
            self._open.append(_Element(tag, len(self.blocks), skip_text, names))
            self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if tag in BLOCK_TAGS:
            self._end_block()
        if self._n_open[tag] and tag not in ("body", "html"):
            while self._close().tag != tag:
                continue

    def handle_data(self, data: str) -> None:
        if not self._open[-1].silent:
            self._text.append(data)
            self._link_chars += len(data.strip()) * self._in_link

    def read(self, html: str) -> None:
        """Parse a complete page, treating marked sections as comments, as HTML specifies."""
        self.feed(html.replace("<![", "<! ["))
        self.close()
        self._end_block()
        while len(self._open) > 1:
            self._close()

    def _names(self, tag: str, attributes: dict[str, str]) -> frozenset[str]:
        """Return the boilerplate keywords in an element's class and id, plus its role.

        Elements inside ``pre`` are skipped, as classes such as "comment" only control syntax
        highlighting there.
        """
        if not attributes or tag in NEVER_BOILERPLATE_TAGS or self._n_open["pre"]:
            return frozenset()
        labels = _LAYOUT_CLASS_PATTERN.sub(
            "", f"{attributes.get('class', '')} {attributes.get('id', '')}"
        )
        words = {word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", labels)}
        return frozenset(
            words & BOILERPLATE_KEYWORDS | {attributes.get("role", "").lower()}
        )

    def _end_block(self) -> None:
        if text := " ".join("".join(self._text).split()):
            element = self._open[-1]
            element.digest.update(text.encode(errors="replace") + b"\n")
            element.n_chars += len(text)
            element.own_prose += max(len(text) - self._link_chars, 0)
            self.blocks.append(text)
            self.mostly_links.append(2 * self._link_chars > len(text))
        self._text, self._link_chars = [], 0

    def _close(self) -> _Element:
        element, parent = self._open.pop(), self._open[-1]
        self._n_open[element.tag] -= 1
        element.end = len(self.blocks)
        if element.n_chars:
            element.digest.update(element.tag.encode(errors="replace"))
            element.has_title |= element.tag == "h1"
            element.holds_article |= _matches_kind(element, "main") or (
                _matches_kind(element, "article") and element.has_title
            )
            if self._is_furniture(element):
                self.furniture.append(element)
            parent.digest.update(element.digest.digest())
            parent.n_chars += element.n_chars
            parent.child_prose += element.own_prose
            parent.has_title |= element.has_title
            parent.holds_article |= element.holds_article
            self.closed.append(element)
        return element

    def _is_furniture(self, element: _Element) -> bool:
        """Return whether an element's tag, class, id or role marks it as boilerplate.

        Elements that wrap the article, and the header containing its title, are exempt.
        """
        markers = (element.names & BOILERPLATE_KEYWORDS) | (
            {element.tag} & BOILERPLATE_TAGS
        )
        in_article = self._n_open["article"] or self._n_open["main"]
        if element.holds_article or (
            markers == {"header"} and in_article and element.has_title
        ):
            return False
        return bool(markers)


def _matches_kind(element: _Element, kind: str) -> bool:
    return element.tag == kind or kind in element.names


def _mark_covered_blocks(elements: list[_Element], n_blocks: int) -> list[bool]:
    """Flag the blocks inside any of ``elements``, in linear time regardless of nesting depth."""
    depth_deltas = [0] * (n_blocks + 1)
    for element in elements:
        depth_deltas[element.first] += 1
        depth_deltas[element.end] -= 1
    return [depth > 0 for depth in accumulate(depth_deltas[:-1])]


def _find_article_blocks(
    parser: _PageParser, is_boilerplate: list[bool]
) -> tuple[list[bool], bool]:
    """Return a mask of the article's blocks and whether semantic markup identified the article."""
    content_prefix_sums = list(
        accumulate((not boilerplate for boilerplate in is_boilerplate), initial=0)
    )
    candidates = [
        e
        for e in parser.closed
        if content_prefix_sums[e.first] < content_prefix_sums[e.end]
    ]
    semantic_elements = [e for e in candidates if _matches_kind(e, "article")] or [
        e for e in candidates if _matches_kind(e, "main")
    ]
    fallback = sorted(
        candidates, key=lambda element: -element.own_prose - element.child_prose
    )[:1]
    return _mark_covered_blocks(
        semantic_elements or fallback, len(parser.blocks)
    ), bool(semantic_elements)


def parse_page(html: str, min_subtree_chars: int) -> Page:
    """Parse a possibly malformed HTML page and locate its article.

    The article is the content of the ``article`` elements, falling back to ``main``; everything
    outside them is excluded. If the page has neither, the element with the most non-link text in
    its own paragraphs is used, and of the other non-boilerplate blocks only link-heavy ones are
    excluded. Subtree hashes cover tags and text but not attributes, which often vary between pages.
    """
    parser = _PageParser()
    parser.read(html)
    is_boilerplate = _mark_covered_blocks(parser.furniture, len(parser.blocks))
    in_article, has_article_markup = _find_article_blocks(parser, is_boilerplate)
    article_prefix_sums = list(accumulate(in_article, initial=0))
    exclude_if_outside = [
        has_article_markup or link_heavy for link_heavy in parser.mostly_links
    ]
    excluded_indices = [
        i
        for i, inside in enumerate(in_article)
        if is_boilerplate[i] or (exclude_if_outside[i] and not inside)
    ]
    # Keep only the innermost element per block range: it repeats whenever an outer one does.
    large_elements = [
        element for element in parser.closed if element.n_chars >= min_subtree_chars
    ]
    innermost = {
        (element.first, element.end): element for element in reversed(large_elements)
    }
    subtrees = [
        Subtree(
            _to_signed_int(element.digest.digest()),
            article_prefix_sums[first] < article_prefix_sums[end],
            first,
            end,
        )
        for (first, end), element in innermost.items()
    ]
    is_content = [
        inside and not boilerplate
        for inside, boilerplate in zip(in_article, is_boilerplate)
    ]
    article_bytes = "\n".join(compress(parser.blocks, is_content)).encode(
        errors="replace"
    )
    return Page(
        parser.blocks,
        excluded_indices,
        subtrees,
        _to_signed_int(xxhash.xxh64_digest(article_bytes)),
    )
