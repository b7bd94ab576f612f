"""Parse an HTML page into text blocks and the hashed element subtrees that contain them.

The parser tolerates malformed markup: missing end tags are implied and unmatched ones are ignored. It does not recurse,
so it handles any nesting depth in linear time.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_hexdigest

# HTML tag names, grouped by their role in text extraction.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody "
    "td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_RENDERED_TAGS = "script|style|title|textarea|noscript|iframe"
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS["tr"] = ("td", "th", "tr")

# Keywords in classes, ids and ARIA roles that commonly indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies reply share sidebar social sponsor sponsored subscribe".split()
)
# Classes like `has-sidebar` and `tag-social` are modifiers and do not identify the element's role.
_MODIFIER_KEYWORDS = frozenset("category has is no tag with without".split())

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP_RE = re.compile(
    rf"<(?:!--(?:-?>|.*?(?:-->|\Z))|({_NON_RENDERED_TAGS})(?=[\s/>]){_ATTRIBUTES_PATTERN}(?:(?<=/)>|.*?(?:</\1\s*>|\Z))"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?|[!?/][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")


class TextBlock(NamedTuple):
    """Text between two block-level tags, with flags derived from its markup. `is_furniture` flags boilerplate."""

    text: str
    is_furniture: bool
    in_article: bool
    mostly_links: bool


class Subtree(NamedTuple):
    """A block-level element, represented by a hash of its tags and text and the range of blocks it contains."""

    digest: int
    blocks: range


class PageOutline(NamedTuple):
    """A parsed page. `densest` is the block range of the element whose direct paragraphs contain the most prose."""

    blocks: list[TextBlock]
    subtrees: list[Subtree]
    densest: range


@dataclass(slots=True)
class _Element:
    tag: str
    first_block: int = 0
    is_furniture: bool = False
    in_article: bool = False
    in_form: bool = False
    prose: int = 0
    content: list[str] = field(default_factory=list)


def parse_outline(html: str) -> PageOutline:
    """Parse HTML into an outline. Hashes exclude attributes, which often vary between pages that share a template."""
    parser, position = _OutlineParser(), 0
    for match in _MARKUP_RE.finditer(html):
        if match.start() > position:
            parser.text(html[position : match.start()])
        position = match.end()
        _, closing_slash, tag, attributes = match.groups()
        if closing_slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
    parser.text(html[position:])
    return parser.finish()


class _OutlineParser:
    """Stack-based parser that tracks open elements, open block-level elements and the current block's text."""

    def __init__(self) -> None:
        self._open = [_Element("")]
        self._open_blocks = [_Element(""), self._open[0]]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._blocks: list[TextBlock] = []
        self._subtrees: list[Subtree] = []
        self._most_prose, self._densest = 0, range(0)

    def text(self, raw_text: str) -> None:
        is_inline_boilerplate = (
            self._open[-1].is_furniture and not self._open_blocks[-1].is_furniture
        )
        if not is_inline_boilerplate:
            self._pieces.append(unescape(raw_text))
            self._link_chars += len(raw_text) if self._open_tags["a"] else 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while self._open_blocks[-1].tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self._close()
        elif tag == "br":
            self._pieces.append(" ")
        if tag in _VOID_TAGS or (
            tag not in _BLOCK_TAGS and tag != "a" and attributes.endswith("/")
        ):
            return
        parent = self._open[-1]
        has_boilerplate_attr, has_article_attr = (
            _classify_attributes(attributes)
            if tag not in ("html", "body")
            else (False, False)
        )
        is_article = has_article_attr or tag in ("article", "main")
        is_boilerplate = (
            has_boilerplate_attr
            or tag in _BOILERPLATE_TAGS
            or (tag == "header" and not parent.in_article)
        )
        element = _Element(
            tag,
            len(self._blocks),
            is_boilerplate or (parent.is_furniture and tag != "main"),
            parent.in_article or is_article,
            # Some frameworks wrap the whole page in a form, so an article element resets `in_form`.
            (parent.in_form or tag == "form") and not is_article,
        )
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in _BLOCK_TAGS:
            self._open_blocks.append(element)

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > max(remaining, 0):
            self._close()

    def finish(self) -> PageOutline:
        while self._open:
            self._close()
        return PageOutline(self._blocks, self._subtrees, self._densest)

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            parent, element = self._open_blocks[-2:]
            is_boilerplate = element.is_furniture or element.in_form
            self._blocks.append(
                TextBlock(
                    text,
                    is_boilerplate,
                    element.in_article,
                    2 * self._link_chars > len(text),
                )
            )
            element.content.append(text)
            (parent if element.tag == "p" else element).prose += (
                0 if is_boilerplate else len(text) - self._link_chars
            )
        self._pieces, self._link_chars = [], 0

    def _close(self) -> None:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element is not self._open_blocks[-1]:
            return
        self._end_block()
        self._open_blocks.pop()
        if element.content:
            digest = xxh3_64_hexdigest(
                "\n".join((element.tag, *element.content)).encode()
            )
            block_range = range(element.first_block, len(self._blocks))
            self._subtrees.append(Subtree(int(digest, 16) >> 1, block_range))
            self._open_blocks[-1].content.append(digest)
            if element.prose > self._most_prose:
                self._most_prose, self._densest = element.prose, block_range


@lru_cache(maxsize=256)
def _classify_attributes(attributes: str) -> tuple[bool, bool]:
    """Return whether a tag's attributes mark it as boilerplate or hidden, and whether they mark it as the article."""
    values = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_RE.findall(attributes.lower())
    }
    tokenized_names = [
        re.split("[-_]+", name)
        for key in ("class", "id", "role")
        for name in values.get(key, "").split()
    ]
    is_boilerplate = any(
        tokens[0] not in _MODIFIER_KEYWORDS
        and not _BOILERPLATE_KEYWORDS.isdisjoint(tokens)
        for tokens in tokenized_names
    )
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return (
        is_boilerplate or is_hidden,
        values.get("role") in ("main", "article")
        or values.get("itemprop") == "articlebody",
    )
