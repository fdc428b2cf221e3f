"""Split an HTML page into blocks of visible text. Unclosed tags are tolerated."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# HTML tags, grouped by role.
_RAW_TEXT_TAGS = "script style title textarea noscript iframe".split()
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option p td th tr".split())
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
_BLOCK_LEVEL_TAGS = _HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hr html li main menu nav ol p pre section summary table td
    th tr ul""".split()
)

# Keywords in classes, ids and ARIA roles that commonly indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog footer masthead menu
    modal nav navbar navigation newsletter notice pagination popup promo related replies search
    share sidebar social sponsor sponsored subscribe widget""".split()
)
_CONTENT_NAMES = frozenset(
    "article article-body content entry-content main main-content post post-content story".split()
)
# A name such as "has-sidebar" describes the page layout, not the element itself.
_LAYOUT_WORDS = frozenset("has layout no with without".split())
# A name such as "category-advertising" describes a post's topic, so it is not boilerplate.
_TOPIC_PREFIXES = ("category-", "tag-", "topic-")

# How strongly the markup identifies text as main content, from weakest to strongest.
_UNMARKED, _IN_MAIN, _IN_ARTICLE = range(3)

_MARKUP_RE = re.compile(
    rf"""<(?:
        ({"|".join(_RAW_TEXT_TAGS)})(?=[\s>]).*?(?:</\1\s*>|\Z)
        | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
        | !--.*?(?:-->|\Z)
        | [!?][^>]*+>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Block(NamedTuple):
    """Text between block-level tags, with the fraction of its characters that are inside links."""

    text: str
    link_density: float
    tag: str
    marking: int

    @property
    def is_title(self) -> bool:
        return self.tag == "h1"

    @property
    def is_heading(self) -> bool:
        return self.tag in _HEADING_TAGS

    @property
    def is_paragraph(self) -> bool:
        return self.tag == "p"


class _Element(NamedTuple):
    """An open element and the state it inherits from its ancestors."""

    tag: str = ""
    block_tag: str = ""
    marking: int = _UNMARKED
    in_furniture: bool = False
    in_form: bool = False
    in_link: bool = False


def extract_blocks(html: str) -> list[Block]:
    """Return a page's text blocks in document order, excluding hidden and boilerplate elements."""
    parser = _PageParser()
    parts = _MARKUP_RE.split(html.removeprefix("\N{BYTE ORDER MARK}"))
    parser.add_text(parts[0])
    for closing, tag, attributes, text in zip(
        *(parts[offset::5] for offset in range(2, 6))
    ):
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    parser.end_block()
    return parser.blocks


class _PageParser:
    def __init__(self):
        self.blocks: list[Block] = []
        self._open = [_Element()]
        self._open_tags = Counter()
        self._texts: list[str] = []
        self._link_chars = 0
        self._after_break = False

    def add_text(self, text: str) -> None:
        element = self._open[-1]
        if element.in_furniture or element.in_form:
            return
        text = unescape(text)
        self._texts.append(text)
        self._after_break = self._after_break and text.isspace()
        if element.in_link:
            self._link_chars += sum(map(len, text.split()))

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._line_break()
            return
        if tag in _BLOCK_LEVEL_TAGS:
            self.close("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and self._open[-1].tag == tag:
            self.close(tag)
        if (
            tag not in _VOID_TAGS
            and not attributes.endswith(('"/', "'/", " /"))
            and attributes != "/"
        ):
            self._open.append(_make_child_element(self._open[-1], tag, attributes))
            self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_LEVEL_TAGS:
            self.end_block()
        while self._open_tags[tag]:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def end_block(self) -> None:
        if not self._texts:
            return
        if words := "".join(self._texts).split():
            text, element = " ".join(words), self._open[-1]
            link_density = self._link_chars / (len(text) - len(words) + 1)
            self.blocks.append(
                Block(text, link_density, element.block_tag, element.marking)
            )
        self._texts, self._link_chars, self._after_break = [], 0, False

    def _line_break(self) -> None:
        """Treat a single ``<br>`` as whitespace, and end the block on two consecutive ones."""
        if self._after_break:
            self.end_block()
        self._texts.append(" ")
        self._after_break = True


def _make_child_element(parent: _Element, tag: str, attributes: str) -> _Element:
    attr_map = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_RE.findall(attributes.lower())
    }
    marking = parent.marking
    in_boilerplate = parent.in_furniture
    in_form = parent.in_form or tag == "form"
    if tag == "main" or attr_map.get("role") == "main":
        # Some sites wrap the whole page in a form or a layout with a misleading name.
        marking = max(marking, _IN_MAIN)
        in_boilerplate = False
        in_form = False
    elif tag not in ("html", "body"):
        if tag == "article":
            marking, in_form = _IN_ARTICLE, False
        elif attr_map and _CONTENT_NAMES.intersection(_get_element_names(attr_map)):
            marking = max(marking, _IN_MAIN)
        in_boilerplate = in_boilerplate or _is_boilerplate(tag, attr_map, parent)
    block_tag = tag if tag in _BLOCK_LEVEL_TAGS else parent.block_tag
    in_link = parent.in_link or (tag == "a" and "href" in attr_map)
    return _Element(tag, block_tag, marking, in_boilerplate, in_form, in_link)


def _get_element_names(attr_map: dict[str, str]) -> list[str]:
    return " ".join(attr_map.get(key, "") for key in ("class", "id", "role")).split()


def _is_boilerplate(tag: str, attr_map: dict[str, str], parent: _Element) -> bool:
    """Return whether an element is hidden or marked as boilerplate.

    A header inside the main content is kept, as it holds the article title, not the site title.
    """
    if tag in _BOILERPLATE_TAGS or (tag == "header" and not parent.marking):
        return True
    if not attr_map:
        return False
    if "hidden" in attr_map or _HIDDEN_STYLE_RE.search(attr_map.get("style", "")):
        return True
    for name in _get_element_names(attr_map):
        words = set(re.findall("[a-z]+", name))
        is_boilerplate_name = words & _BOILERPLATE_NAMES or (
            name == "header" and not parent.marking
        )
        if is_boilerplate_name and not (
            words & _LAYOUT_WORDS or name.startswith(_TOPIC_PREFIXES)
        ):
            return True
    return False
