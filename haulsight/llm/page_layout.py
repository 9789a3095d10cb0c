"""Parse an HTML page into a tree of boxes and the text blocks they contain.

A *box* is an element that can be distinguished from its siblings across the pages of a site: a container, or
any block-level element with a class or id. Plain paragraphs, headings and list items are just blocks of their
enclosing box. Like a browser, the parser accepts malformed input and implicitly closes unclosed elements.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML elements grouped by how they affect the layout.
_CONTAINER_TAGS = _word_set(
    "article aside center details dialog div dl fieldset figure footer form header main menu nav ol section table td ul"
)
_HEADING_TAGS = _word_set("h1 h2 h3 h4 h5 h6")
_FLOW_TAGS = _HEADING_TAGS | _word_set(
    "address blockquote caption dd dt figcaption hgroup legend li p pre summary tbody tfoot th thead tr"
)
_BREAK_TAGS = _word_set("br hr")
_IGNORED_TAGS = _word_set(
    "area base body col embed head html img input link meta param source track wbr"
)
_NON_PROSE_TAGS = _word_set(
    "audio button canvas datalist label object select svg template video"
)
# Maps a start tag to the tags it implicitly closes when they are the innermost open element.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Box kinds, inferred from the tag, ARIA role, class or id.
PLAIN = "plain"
ARTICLE, MAIN = "article", "main"
# The class or id suggests an article (STORY) or an article header (TITLE).
STORY, TITLE = "story", "title"
HEADER = "header"
# Explicitly marked as boilerplate (FURNITURE), or only likely boilerplate based on its name (SUSPECT).
FURNITURE, SUSPECT = "furniture", "suspect"
_KIND_BY_TAG = {
    "article": ARTICLE,
    "main": MAIN,
    "header": HEADER,
    "form": SUSPECT,
} | dict.fromkeys(("aside", "dialog", "footer", "menu", "nav"), FURNITURE)
_KIND_BY_ROLE = {"article": ARTICLE, "main": MAIN} | dict.fromkeys(
    (
        "alert",
        "alertdialog",
        "banner",
        "complementary",
        "contentinfo",
        "dialog",
        "menu",
        "navigation",
        "search",
    ),
    FURNITURE,
)
# Words commonly used in the classes and ids of boilerplate elements.
_BOILERPLATE_NAMES = _word_set(
    """ad ads adsbygoogle adv advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment
    commentlist comments consent cookie cookies copyright disqus foot footer gdpr login menu menubar modal nav navbar
    navigation newsletter notice pager pagination popup promo recommended related replies reply respond share sharing
    side sidebar signup social sponsor sponsored subscribe toolbar topbar widget"""
)
_HEADER_NAMES = _word_set("header masthead")
_ARTICLE_NAMES = _word_set("article entry post story")
_TITLED_NAMES = _ARTICLE_NAMES | _word_set("content section")
# Classes with these prefixes describe the page's state or topic, not the element.
_STATE_PREFIXES = ("has-", "with-", "no-", "without-", "category-", "tag-")

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|noframes|iframe)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>?|\Z)
      | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
      | [!?/][^>]*>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RELEVANT_ATTRIBUTE = re.compile(r"class|id\s*=|role|hidden|style", re.IGNORECASE)
# Skip letters between digits: they belong to a generated name, even if they happen to spell a word.
_NAME_PART = re.compile(
    r"(?<![0-9])(?:[A-Z][a-z]+|(?<![A-Za-z])[a-z]+|[A-Z]+)(?![0-9]*[a-z])"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
DIGITS = re.compile(r"[0-9]+")


@dataclass(slots=True)
class Box:
    """A layout tree node. ``label`` is the tag plus its id and classes, numbers masked. Parents precede children."""

    label: str
    kind: str
    parent: int
    children: list[int] = field(default_factory=list)


class Block(NamedTuple):
    box: int
    text: str
    link_length: int
    # Tag of the enclosing heading, if any.
    heading: str | None


class Layout(NamedTuple):
    """A parsed page. Box 0 is the root, and blocks are in document order."""

    boxes: list[Box]
    blocks: list[Block]


class _OpenElement(NamedTuple):
    tag: str
    box: int
    is_block: bool
    muted: bool
    heading: str | None


def parse_layout(html: str | None) -> Layout:
    """Parse HTML into a layout, decoding character references and collapsing whitespace in each block.

    Comments, scripts, styles, form controls and hidden elements produce no text. ``None`` is treated as an empty page.
    """
    parser = _LayoutParser()
    tokens = _MARKUP.split((html or "").removeprefix("\N{BYTE ORDER MARK}"))
    parser.text(tokens[0])
    for slash, tag, attributes, text in zip(
        tokens[2::5], tokens[3::5], tokens[4::5], tokens[5::5]
    ):
        if slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
        if text:
            parser.text(text)
    parser.end_block()
    return parser.layout


def _classify_element(tag: str, attribute_text: str) -> tuple[str, str, bool]:
    """Return an element's label, its kind and whether it is hidden."""
    if not _RELEVANT_ATTRIBUTE.search(attribute_text):
        return tag, _KIND_BY_TAG.get(tag, PLAIN), False
    attributes = {
        name.lower(): "".join(values)
        for name, *values in _ATTRIBUTE.findall(attribute_text)
    }
    names = [
        name
        for name in attributes.get("class", "").split()
        if not name.startswith(_STATE_PREFIXES)
    ]
    # Ignore heading ids, which are anchors generated from the heading text.
    names += attributes.get("id", "").split() if tag not in _HEADING_TAGS else []
    parts = {part.lower() for name in names for part in _NAME_PART.findall(name)}

    kind = _KIND_BY_ROLE.get(attributes.get("role", "").lower()) or _KIND_BY_TAG.get(
        tag, PLAIN
    )
    if kind in (PLAIN, ARTICLE) and parts & _BOILERPLATE_NAMES:
        kind = SUSPECT
    elif kind == HEADER or (
        kind == PLAIN and parts & _HEADER_NAMES and tag not in _HEADING_TAGS
    ):
        kind = TITLE if parts & _TITLED_NAMES else HEADER
    elif kind == PLAIN and parts & _ARTICLE_NAMES:
        kind = STORY
    hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )
    return (
        ".".join([tag, *sorted({DIGITS.sub("0", name) for name in names})]),
        kind,
        hidden,
    )


class _LayoutParser:
    def __init__(self) -> None:
        self.layout = Layout([Box("page", PLAIN, 0)], [])
        self._open = [_OpenElement("", 0, True, False, None)]
        self._depths: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_length = 0
        # Depth of the open-element stack when the current link started; 0 outside links.
        self._link_level = 0

    def text(self, raw: str) -> None:
        if not self._open[-1].muted:
            self._pieces.append(decoded := _unescape_html(raw))
            if self._link_level:
                self._link_length += len(" ".join(decoded.split()))

    def start(self, tag: str, attribute_text: str) -> None:
        if tag in _CONTAINER_TAGS or tag in _FLOW_TAGS:
            self._start_block(tag, attribute_text)
        elif tag in _BREAK_TAGS:
            self.end_block()
        elif tag not in _IGNORED_TAGS and not (
            tag in _NON_PROSE_TAGS and attribute_text.endswith("/")
        ):
            self._start_inline(tag, attribute_text)

    def end(self, tag: str) -> None:
        if tag == "a":
            self._link_level = 0
        if self._depths.get(tag):
            while self._close() != tag:
                pass
        elif tag == "p" or tag in _HEADING_TAGS:
            self.end_block()

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                parent = self._open[-1]
                self.layout.blocks.append(
                    Block(
                        parent.box,
                        text,
                        min(self._link_length, len(text)),
                        parent.heading,
                    )
                )
            self._pieces, self._link_length = [], 0

    def _start_block(self, tag: str, attribute_text: str) -> None:
        self.end_block()
        if self._depths.get("p"):
            self.end("p")
        while self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._close()
        parent, boxes = self._open[-1], self.layout.boxes
        label, kind, hidden = _classify_element(tag, attribute_text)
        box = parent.box
        if tag in _CONTAINER_TAGS or label != tag or kind != PLAIN:
            box = len(boxes)
            boxes[parent.box].children.append(box)
            boxes.append(Box(label, kind, parent.box))
        self._push(
            _OpenElement(
                tag,
                box,
                True,
                parent.muted or hidden,
                tag if tag in _HEADING_TAGS else None,
            )
        )

    def _start_inline(self, tag: str, attribute_text: str) -> None:
        """Push an inline element only if it suppresses text, is ``code``, or its end tag could close an outer one."""
        _, kind, hidden = _classify_element(tag, attribute_text)
        in_code = self._depths.get("pre") or self._depths.get("code")
        suppresses_text = (
            hidden
            or tag in _NON_PROSE_TAGS
            or (kind in (SUSPECT, FURNITURE) and not in_code)
        )
        if tag == "a" and "href" in attribute_text.lower():
            self._link_level = len(self._open)
        if suppresses_text or tag == "code" or self._depths.get(tag):
            parent = self._open[-1]
            self._push(
                _OpenElement(
                    tag,
                    parent.box,
                    False,
                    parent.muted or suppresses_text,
                    parent.heading,
                )
            )

    def _push(self, element: _OpenElement) -> None:
        self._open.append(element)
        self._depths[element.tag] += 1

    def _close(self) -> str:
        if self._open[-1].is_block:
            self.end_block()
        tag = self._open.pop().tag
        self._depths[tag] -= 1
        if len(self._open) < self._link_level:
            self._link_level = 0
        return tag


def _unescape_html(raw: str) -> str:
    """Decode HTML character references, truncating oversized numeric ones first.

    Python refuses to parse integers with thousands of digits, and such values aren't valid code points anyway.
    """
    if "&" not in raw:
        return raw
    if "&#" in raw:
        raw = re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", raw)
    return unescape(raw)
