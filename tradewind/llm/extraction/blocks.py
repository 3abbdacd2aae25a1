"""Parse HTML into leaf blocks: runs of visible text between block-level tags."""

import re
from collections import Counter
from dataclasses import dataclass, replace
from html.parser import HTMLParser
from typing import NamedTuple

# Block zones inferred from markup. `FURNITURE` is boilerplate, `NESTED` is content inside
# boilerplate, and `OUTSIDE` is an unmarked block on a page that marks its content elsewhere.
CONTENT, FURNITURE, NESTED, OUTSIDE, UNMARKED = (
    "content furniture nested outside unmarked".split()
)

# HTML element categories: block-level, non-text and void (no end tag).
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to `<p>`.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags and class/id/role tokens that commonly indicate content or boilerplate.
CONTENT_TAGS = frozenset({"article", "main"})
BOILERPLATE_TAGS = frozenset(
    {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
)
_CONTENT_NAMES = frozenset({"article", "content", "entry", "main", "post", "story"})
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sidebar "
    "social sponsor sponsored subscribe toolbar widget".split()
)


@dataclass(frozen=True, slots=True)
class Block:
    """A text block with its link character count and position in the DOM tree."""

    text: str
    linked: int
    tag: str
    ancestors: frozenset[str]
    names: frozenset[str]
    parent: int
    zone: str


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return blocks in document order, with character references decoded and whitespace collapsed.

    Accepts malformed HTML: unclosed elements end with their parent, unmatched end tags are ignored.
    """
    parser = _BlockParser()
    # Treat marked sections as malformed comments, as browsers do.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    zones = {block.zone for block in parser.blocks}
    zone_overrides = {NESTED: FURNITURE if CONTENT in zones else CONTENT}
    if zones & {CONTENT, NESTED}:
        zone_overrides[UNMARKED] = OUTSIDE
    return [
        (
            replace(block, zone=zone_overrides[block.zone])
            if block.zone in zone_overrides
            else block
        )
        for block in parser.blocks
    ]


class _OpenElement(NamedTuple):
    """An open element and the context inherited by its direct text nodes."""

    tag: str = ""
    block_tag: str = "body"
    block: int = 0
    parent: int = 0
    ancestors: frozenset[str] = frozenset()
    names: frozenset[str] = frozenset()
    zone: str = UNMARKED
    in_link: bool = False
    unseen: bool = False


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [_OpenElement()]
        self._open_tags = Counter()
        self._elements = 0
        self._parts: list[str] = []
        self._linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (element := self._open[-1]).block_tag in (
                "p",
                *tags_to_close,
            ) and not element.unseen:
                self.handle_endtag(element.block_tag)
        if tag == "br":
            self.handle_data(" ")
        if tag not in _VOID_TAGS:
            self._open.append(self._enter(tag, dict(attrs)))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        target_depth = self._open_tags[tag] - 1
        while self._open_tags[tag] > target_depth >= 0:
            if self._open[-1].tag in _BLOCK_TAGS:
                self._end_block()
            self._open_tags[self._open.pop().tag] -= 1

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.unseen:
            self._parts.append(data)
            self._linked += len(data.strip()) * element.in_link

    def close(self) -> None:
        super().close()
        while self._open[-1].unseen:
            self._open.pop()
        self._end_block()

    def _enter(self, tag: str, attributes: dict[str, str | None]) -> _OpenElement:
        parent = self._open[-1]
        tokens = (
            _attribute_tokens(attributes)
            if tag not in ("html", "body")
            else frozenset()
        )
        is_hidden = parent.unseen or tag in _NON_TEXT_TAGS or _is_hidden(attributes)
        is_boilerplate = tag in BOILERPLATE_TAGS or not tokens.isdisjoint(
            _BOILERPLATE_NAMES
        )
        if tag not in _BLOCK_TAGS:
            # Inside `<pre>`, a class such as "comment" is syntax highlighting, not boilerplate.
            is_hidden = is_hidden or is_boilerplate and "pre" not in parent.ancestors
            return parent._replace(
                tag=tag, in_link=parent.in_link or tag == "a", unseen=is_hidden
            )
        zone = parent.zone
        if is_boilerplate:
            zone = FURNITURE
        elif tag in CONTENT_TAGS or not tokens.isdisjoint(_CONTENT_NAMES):
            zone = NESTED if zone in (FURNITURE, NESTED) else CONTENT
        self._elements += 1
        dom_context = (
            self._elements,
            parent.block,
            parent.ancestors | {tag},
            tokens or parent.names,
        )
        return _OpenElement(tag, tag, *dom_context, zone, parent.in_link, is_hidden)

    def _end_block(self) -> None:
        element = self._open[-1]
        if element.unseen or not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            dom_context = (
                element.block_tag,
                element.ancestors,
                element.names,
                element.parent,
                element.zone,
            )
            self.blocks.append(Block(text, self._linked, *dom_context))
        self._parts, self._linked = [], 0


def _attribute_tokens(attributes: dict[str, str | None]) -> frozenset[str]:
    values = [
        attributes[name] for name in ("class", "id", "role") if attributes.get(name)
    ]
    tokens = re.findall(r"[A-Z]?[a-z]+|[A-Z]+", " ".join(values)) if values else ()
    return frozenset(map(str.lower, tokens))


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = attributes.get("style") or ""
    return "hidden" in attributes or "display:none" in style.replace(" ", "")
