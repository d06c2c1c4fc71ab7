"""Split HTML into text blocks with shallow features (Kohlschütter et al., WSDM 2010)."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

import numpy as np

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "region",
    "in_furniture",
    "in_header",
    "is_heading",
    "is_paragraph",
)

# Bit flags for the page regions that enclose a text fragment.
HIDDEN, LINK, HEADING, PARAGRAPH, HEADER, FORM, FURNITURE, CONTENT, MAIN, ARTICLE = (
    1 << bit for bit in range(10)
)

# HTML elements by parsing behavior: block-level, void (no end tag), and implicitly closed by the
# next element with the same tag.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_SELF_ENDING_TAGS = frozenset("dd dt li td th tr".split())

# Region flags implied by an element's tag, and by the words in its class, id or role.
_REGION_BY_TAG = {
    **dict.fromkeys(
        "audio button canvas object select svg template video".split(), HIDDEN
    ),
    **dict.fromkeys("h1 h2 h3 h4 h5 h6".split(), HEADING),
    **dict.fromkeys("blockquote p pre".split(), PARAGRAPH),
    **dict.fromkeys("aside dialog footer menu nav".split(), FURNITURE),
    **{"a": LINK, "header": HEADER, "form": FORM, "main": MAIN, "article": ARTICLE},
}
_REGION_BY_NAME = {
    **dict.fromkeys(
        """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs
        comment comments complementary consent contentinfo cookie cookies copyright dialog footer
        login menu modal nav navbar navigation newsletter notice pagination popup promo related
        replies reply search share sharing sidebar signup social sponsor sponsored subscribe
        widget""".split(),
        FURNITURE,
    ),
    **dict.fromkeys("header masthead topbar".split(), HEADER),
    **dict.fromkeys("article content entry main post story".split(), CONTENT),
}

# Matches a comment, raw text element, tag or declaration. As in a browser, an unclosed one extends
# to the end of the page, which also keeps the scan linear.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
# Class names such as "has-sidebar" or "tag-social" describe the page, not the element itself.
_PAGE_MODIFIER_CLASS = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python rejects integer strings with thousands of digits; eight already exceed the Unicode range.
_LONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Block(NamedTuple):
    """Text between two block boundaries, with its word count, link density and region flags."""

    text: str
    words: int
    link_density: float
    place: int


def _region_from_attributes(attributes: str) -> int:
    flags = 0
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role", "itemprop"):
            for word in _NAME_WORD.findall(_PAGE_MODIFIER_CLASS.sub("", value)):
                flags |= _REGION_BY_NAME.get(word.lower(), 0)
        elif name == "hidden" or (name == "style" and _HIDDEN_STYLE.search(value)):
            flags |= HIDDEN
    return flags


class _BlockParser:
    """Tracks open elements and collects text into blocks without building a DOM tree."""

    def __init__(self):
        self.blocks: list[Block] = []
        self._pieces: list[tuple[str, int]] = []
        # Stack of open elements as (tag, region flags, enclosing block tag).
        self._open = [("", 0, "")]
        self._n_open = Counter()

    def text(self, raw: str) -> None:
        if not (flags := self._open[-1][1]) & HIDDEN:
            self._pieces.append((unescape(_LONG_REFERENCE.sub(r"&#\1", raw)), flags))

    def start(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self.end_block()
            if self._open[-1][2] == "p":
                self.end("p")
        if tag == "a" or (tag in _SELF_ENDING_TAGS and self._open[-1][2] == tag):
            self.end(tag)
        if tag == "br":
            self.text(" ")
        if tag in _VOID_TAGS or (attributes.endswith("/") and tag != "a"):
            return
        _, parent_flags, block_tag = self._open[-1]
        attr_flags = (
            _region_from_attributes(attributes)
            if attributes and tag not in ("html", "body")
            else 0
        )
        if tag == "main":
            parent_flags = parent_flags & HIDDEN
            attr_flags = attr_flags & HIDDEN
        elif tag == "article":
            parent_flags &= ~FORM
        self._open.append(
            (
                tag,
                parent_flags | attr_flags | _REGION_BY_TAG.get(tag, 0),
                tag if is_block else block_tag,
            )
        )
        self._n_open[tag] += 1

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        remaining = self._n_open[tag] - 1
        while self._n_open[tag] > max(remaining, 0):
            self._n_open[self._open.pop()[0]] -= 1

    def end_block(self) -> None:
        if not self._pieces:
            return
        fragments, self._pieces = self._pieces, []
        if words := "".join(fragment for fragment, _ in fragments).split():
            n_visible_chars = n_link_chars = 0
            common_flags = -1
            for fragment, flags in fragments:
                if length := len(fragment.strip()):
                    n_visible_chars += length
                    n_link_chars += length if flags & LINK else 0
                    common_flags &= flags
            self.blocks.append(
                Block(
                    " ".join(words),
                    len(words),
                    n_link_chars / n_visible_chars,
                    common_flags,
                )
            )


def split_blocks(html: str) -> list[Block]:
    """Return the visible text blocks in order, with entities decoded and whitespace collapsed."""
    parser, position = _BlockParser(), 0
    for markup in _MARKUP.finditer(html):
        if markup.start() > position:
            parser.text(html[position : markup.start()])
        position = markup.end()
        _, slash, tag, attributes = markup.groups()
        if slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
    parser.text(html[position:])
    parser.end_block()
    return parser.blocks


def block_features(blocks: list[Block]) -> np.ndarray:
    """Return a row of `FEATURES` for each block of one page.

    `region` is 1 inside and -1 outside the page's content region, as defined by the strongest
    marker present (`ARTICLE`, then `MAIN`, then `CONTENT`). It is 0 if the page has no marker.
    """
    candidate_flags = [
        block.place for block in blocks if not block.place & (FURNITURE | FORM | LINK)
    ]
    content_flag = next(
        (
            flag
            for flag in (ARTICLE, MAIN, CONTENT)
            if any(flags & flag for flags in candidate_flags)
        ),
        0,
    )
    sentinel = Block("", 0, 0.0, 0)
    rows = [
        (
            *(block.words, block.link_density),
            *(prev_block.words, prev_block.link_density),
            *(next_block.words, next_block.link_density),
            content_flag and (1 if block.place & content_flag else -1),
            *(
                bool(block.place & flag)
                for flag in (FURNITURE | FORM, HEADER, HEADING, PARAGRAPH)
            ),
        )
        for prev_block, block, next_block in zip(
            [sentinel, *blocks], blocks, [*blocks[1:], sentinel]
        )
    ]
    return np.array(rows, float).reshape(-1, len(FEATURES))
