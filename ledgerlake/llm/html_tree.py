"""Fault-tolerant HTML parsing into text blocks and the hashed subtrees that contain them."""

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from typing import NamedTuple

from xxhash import xxh64_intdigest


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML elements grouped by parsing and rendering behaviour.
_BLOCK_TAGS = _word_set("""
    address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul""")
_VOID_TAGS = _word_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_NON_RENDERED_TAGS = _word_set(
    "iframe noembed noframes noscript script style template textarea title"
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_TAGS = {
    "li": _word_set("li"),
    "dt": _word_set("dt dd"),
    "dd": _word_set("dt dd"),
    "td": _word_set("td th"),
    "th": _word_set("td th"),
    "tr": _word_set("td th tr"),
}

# Tags and class, id or role keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = _word_set(
    "aside audio button dialog footer form menu nav object select svg video"
)
_BOILERPLATE_WORDS = _word_set("""
    ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related share sharing sidebar social sponsor
    sponsored subscribe""")
# Names with these words describe a state or topic ("has-sidebar", "tag-cookies") and are ignored.
_QUALIFIERS = _word_set(
    "and category closed disabled enabled has no open tag with without"
)
_WRAPPER_TAGS = _word_set("html body main")

_MARKUP = re.compile(
    r"""<!(?=--).*?(?:--!?>|\Z)
      | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?:[\s/][^>]*)?>|\Z", re.IGNORECASE)
    for tag in _NON_RENDERED_TAGS
}
# Python rejects integers with thousands of digits, so long numeric entities are truncated.
# Eight significant digits already exceed the largest code point.
_LONG_NUMERIC_ENTITY = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Block(NamedTuple):
    """Text between two block boundaries. ``article`` is the enclosing article's number, or 0."""

    text: str
    is_furniture: bool
    is_all_links: bool
    article: int
    is_in_main: bool
    is_title: bool


class Subtree(NamedTuple):
    """A block element whose text spans ``blocks[start:end]`` of its page.

    ``slot`` hashes the path of tags and classes from the root. ``digest`` also covers the content.
    """

    slot: int
    digest: int
    is_in_article: bool
    start: int
    end: int


class Page(NamedTuple):
    """A parsed page, with blocks in document order and subtrees in post-order."""

    blocks: list[Block]
    subtrees: list[Subtree]


def read_page(source: str, host: str) -> Page:
    """Parse a page in linear time. Hashes are seeded by host, so they differ across hosts."""
    builder = _TreeBuilder(signed_hash(host))
    for text, tag, is_end_tag, attributes in _tokenize_html(source):
        if text:
            builder.add_text(text)
        if is_end_tag:
            builder.end(tag)
        elif tag:
            builder.start(tag, attributes)
    return builder.finish()


def signed_hash(text: str, seed: int = 0) -> int:
    """Return a signed 64-bit hash that fits Spark's ``LongType``."""
    return xxh64_intdigest(text.encode(), seed % 2**64) - 2**63


def _tokenize_html(source: str) -> Iterator[tuple[str, str, bool, str]]:
    """Yield ``(preceding_text, tag, is_end_tag, attributes)`` for each markup token.

    The tag is empty for comments and non-rendered elements.
    """
    position = 0
    while match := _MARKUP.search(source, position):
        text = source[position : match.start()]
        position = match.end()
        slash, tag, attributes = match.groups("")
        tag = tag.lower()
        if tag in _NON_RENDERED_TAGS and not slash:
            if not attributes.endswith("/"):
                position = _END_TAG_PATTERNS[tag].search(source, position).end()
            tag = ""
        yield text, tag, bool(slash), attributes
    yield source[position:], "", False, ""


class _ElementAttributes(NamedTuple):
    classes: str
    words: frozenset[str]
    role: str
    is_hidden: bool


@lru_cache(maxsize=1024)
def _parse_attributes(attributes: str) -> _ElementAttributes:
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    words = set()
    for name in " ".join(
        values.get(key, "") for key in ("class", "id", "role")
    ).split():
        parts = {word.lower() for word in _NAME_WORD.findall(name)}
        if not parts & _QUALIFIERS:
            words |= parts
    return _ElementAttributes(
        " ".join(_NAME_WORD.findall(values.get("class", ""))),
        frozenset(words),
        values.get("role", "").lower(),
        "hidden" in values or bool(_HIDDEN_STYLE.search(values.get("style", ""))),
    )


@dataclass(slots=True)
class _Element:
    tag: str
    slot: int
    block_depth: int = 0
    first_block: int = 0
    is_furniture: bool = False
    is_link: bool = False
    article: int = 0
    is_in_main: bool = False
    content: list[str] = field(default_factory=list)


class _TreeBuilder:
    def __init__(self, seed: int) -> None:
        self._open = [_Element("", seed)]
        self._depths = defaultdict(list)
        self._page = Page([], [])
        self._run = []
        self._has_link = False
        self._has_prose = False
        self._n_articles = 0

    def add_text(self, text: str) -> None:
        element = self._open[-1]
        if element.is_furniture and not self._block().is_furniture:
            return
        self._run.append(
            html.unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", text))
            if "&" in text
            else text
        )
        if element.is_link:
            self._has_link = True
        elif not self._has_prose:
            self._has_prose = any(map(str.isalnum, self._run[-1]))

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_run()
            while (
                self._block().tag == "p"
                or self._block().tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ())
            ):
                self._close_down_to(self._open[-1].block_depth)
        if tag == "br":
            self._run.append(" ")
        is_self_closing = (
            attributes.endswith("/") and tag not in _BLOCK_TAGS and tag != "a"
        )
        if tag not in _VOID_TAGS and not is_self_closing:
            self._depths[tag].append(len(self._open))
            self._open.append(self._child(tag, _parse_attributes(attributes)))

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_run()
        if depths := self._depths[tag]:
            element = self._open[depths[-1]]
            is_formatting = tag not in _BLOCK_TAGS and not (
                element.is_furniture or element.is_link
            )
            # A misnested formatting end tag must not close a block opened after its start tag.
            if not is_formatting or depths[-1] > self._open[-1].block_depth:
                self._close_down_to(depths[-1])

    def finish(self) -> Page:
        self._end_run()
        self._close_down_to(1)
        return self._page

    def _block(self) -> _Element:
        return self._open[self._open[-1].block_depth]

    def _child(self, tag: str, attrs: _ElementAttributes) -> _Element:
        parent = self._open[-1]
        is_block = tag in _BLOCK_TAGS
        is_main = "main" in (tag, attrs.role)
        opens_article = "article" in (tag, attrs.role) and not parent.article
        self._n_articles += opens_article
        words = frozenset() if is_main or tag in _WRAPPER_TAGS else attrs.words
        in_content = parent.article or parent.is_in_main
        is_boilerplate = (
            (parent.is_furniture and not is_main)
            or attrs.is_hidden
            or tag in _BOILERPLATE_TAGS
            or (not words.isdisjoint(_BOILERPLATE_WORDS) and not self._depths["pre"])
            or ((tag == "header" or "header" in words) and not in_content)
        )
        # Classes on these tags are page-specific and do not describe the site's layout.
        classes = "" if tag in _WRAPPER_TAGS or tag == "article" else attrs.classes
        return _Element(
            tag,
            signed_hash(f"{tag} {classes}", parent.slot) if is_block else parent.slot,
            len(self._open) if is_block else parent.block_depth,
            len(self._page.blocks),
            is_boilerplate,
            parent.is_link or tag == "a",
            self._n_articles if opens_article else parent.article,
            parent.is_in_main or is_main,
        )

    def _end_run(self) -> None:
        if not self._run:
            return
        if text := " ".join("".join(self._run).split()):
            container = self._block()
            container.content.append(text)
            is_all_links = self._has_link and not self._has_prose
            flags = (
                container.is_furniture,
                is_all_links,
                container.article,
                container.is_in_main,
            )
            self._page.blocks.append(Block(text, *flags, container.tag == "h1"))
        self._run, self._has_link, self._has_prose = [], False, False

    def _close_down_to(self, depth: int) -> None:
        if self._open[-1].block_depth >= depth:
            self._end_run()
        while len(self._open) > depth:
            element = self._open.pop()
            self._depths[element.tag].pop()
            if element.content:
                digest = signed_hash("\n".join(element.content), element.slot)
                self._block().content.append(f"\t{digest}")
                span = element.first_block, len(self._page.blocks)
                subtree = Subtree(element.slot, digest, element.article > 0, *span)
                self._page.subtrees.append(subtree)
