"""Parse a web page into flat text blocks with shallow features for boilerplate detection."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

PLAIN = "plain"
CONTENT = "content"
CHROME = "chrome"
# Treated as boilerplate except for a nested article: some sites wrap the whole page in one form.
_OUTER_FORM = "outer form"

# Inline elements, void elements, and elements that render no page text.
_INLINE = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s "
    "samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements whose end tag may be omitted before a sibling of the same name.
_OPTIONAL_END_TAGS = {"li", "dd", "dt", "td", "th", "tr"}

# Tags and class, id or role keywords that indicate main content or boilerplate.
_CONTENT_TAGS = {"article", "main"}
_CONTENT_WORDS = {"article", "content", "entry", "main", "post", "story"}
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "header", "menu", "nav"}
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies reply share "
    "sidebar social sponsor sponsored subscribe widget".split()
)
_PAGE_HEADERS = ("banner", "header", "masthead")
# Class name prefixes that describe a state or topic rather than the element's role.
_STATE_WORDS = {"category", "has", "is", "no", "tag", "with"}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,}")
_NOT_DISPLAYED = re.compile(r"display\s*:\s*none", re.IGNORECASE)


class Block(NamedTuple):
    """Text between two block-level tags."""

    text: str
    words: int
    link_words: int
    heading: bool
    region: str
    """The region implied by the enclosing markup: ``CONTENT``, ``CHROME`` or else ``PLAIN``."""
    hints: frozenset[str] = frozenset()
    """Enclosing classes and ids that suggest boilerplate. These do not affect ``region``."""
    vouched: bool = False
    """Whether it is a top-level heading, or its hinted element is also marked as content."""


class _Element(NamedTuple):
    """An open element and the state inherited by the text inside it."""

    tag: str = ""
    region: str = PLAIN
    link: bool = False
    heading: bool = False
    unseen: bool = False
    is_block: bool = True
    block_tag: str = ""
    hints: frozenset[str] = frozenset()
    vouched: bool = False


def extract_text_blocks(html: str) -> list[Block]:
    """Return a page's blocks in order, decoding character references and collapsing whitespace."""
    parser = _BlockParser()
    # Unlike browsers, HTMLParser rejects unknown marked sections and overlong numeric references.
    parser.feed(_OVERLONG_CHAR_REF.sub("&#65533", html).replace("<![", "<!-["))
    parser.close()
    parser.end_block()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._open = [_Element()]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._link_words = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        parent = self._open[-1]
        is_block = (
            tag not in _INLINE and tag not in _NON_TEXT_TAGS and not parent.unseen
        )
        if is_block and parent.block_tag == "p":
            self.handle_endtag("p")
        elif tag == "a" or tag == parent.block_tag and tag in _OPTIONAL_END_TAGS:
            self.handle_endtag(tag)
        parent = self._open[-1]
        attr_map = {name: value or "" for name, value in attrs}
        region, hints, vouched = _classify_element(tag, attr_map, parent)
        is_hidden = "hidden" in attr_map or bool(
            _NOT_DISPLAYED.search(attr_map.get("style", ""))
        )
        skip_text = parent.unseen or tag in _NON_TEXT_TAGS or is_hidden
        starts_boilerplate = region == CHROME != parent.region or hints > parent.hints
        is_block = is_block or starts_boilerplate and not skip_text and tag not in _VOID
        if is_block:
            self.end_block()
        if tag == "br":
            self.handle_data(" ")
        if tag not in _VOID:
            self._open_tags[tag] += 1
            self._open.append(
                _Element(
                    tag,
                    region if is_block else parent.region,
                    parent.link or tag == "a" and "href" in attr_map,
                    parent.heading or tag in _HEADINGS,
                    skip_text,
                    is_block,
                    tag if is_block else parent.block_tag,
                    hints if is_block else parent.hints,
                    vouched if is_block else parent.vouched,
                )
            )

    def handle_endtag(self, tag: str) -> None:
        """Close the element and any unclosed descendants. Unmatched end tags are ignored."""
        remaining = self._open_tags[tag] - 1
        while 0 <= remaining < self._open_tags[tag]:
            if self._open[-1].is_block:
                self.end_block()
            self._open_tags[self._open.pop().tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._parts.append(data)
            self._link_words += len(data.split()) if self._open[-1].link else 0

    def end_block(self) -> None:
        words = "".join(self._parts).split()
        parent = self._open[-1]
        if words:
            link_words = min(self._link_words, len(words))
            region = CHROME if parent.region == _OUTER_FORM else parent.region
            markup = parent.heading, region, parent.hints, parent.vouched
            self.blocks.append(Block(" ".join(words), len(words), link_words, *markup))
        self._parts, self._link_words = [], 0


def _classify_element(
    tag: str, attributes: dict[str, str], parent: _Element
) -> tuple[str, frozenset[str], bool]:
    """Return the ``region``, ``hints`` and ``vouched`` values for the text in an element."""
    parent_region = parent.region
    if tag in ("html", "body"):
        return parent_region, parent.hints, parent.vouched
    if tag == "main" or attributes.get("role") == "main":
        return CONTENT, frozenset(), False
    # A header inside an article contains its title, so it is not boilerplate.
    exempt = {"header"} if parent_region == CONTENT else set()
    roles = {
        word for tokens in _tokenize_attributes(attributes, "role") for word in tokens
    }
    if (
        parent_region == CHROME
        or (roles & _BOILERPLATE_WORDS | {tag} & _BOILERPLATE_TAGS) - exempt
    ):
        return CHROME, parent.hints, False

    added = set()
    is_content = not _CONTENT_WORDS.isdisjoint(roles)
    for tokens in _tokenize_attributes(attributes, "class", "id"):
        if _BOILERPLATE_WORDS.intersection(tokens) - exempt:
            added.add("-".join(tokens))
        elif not _CONTENT_WORDS.isdisjoint(tokens):
            is_content = True
    hints, vouched = (
        (parent.hints | added, is_content) if added else (parent.hints, parent.vouched)
    )
    if tag == "form" or parent_region == _OUTER_FORM and tag != "article":
        region = CHROME if parent_region == CONTENT else _OUTER_FORM
    else:
        region = CONTENT if tag in _CONTENT_TAGS or is_content else parent_region
    # An h1 in the page header is the site name, not the article title.
    is_title = tag == "h1" and not any(hint.endswith(_PAGE_HEADERS) for hint in hints)
    return region, hints, vouched or is_title


def _tokenize_attributes(attributes: dict[str, str], *keys: str) -> list[list[str]]:
    """Split each name in the given attributes into lowercase words, skipping state/topic names."""
    names = (name for key in keys for name in attributes.get(key, "").split())
    tokenized = ([word.lower() for word in _NAME_WORD.findall(name)] for name in names)
    return [tokens for tokens in tokenized if tokens and tokens[0] not in _STATE_WORDS]
