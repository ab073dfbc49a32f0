"""Parse HTML into lines of plain text, tracking the elements that enclose them."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>])(?:[^<>]*/>|.*?(?:</(?P=raw)\s*>|\Z))
      | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^=>]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([\w:-]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_ROLE_HINT_ATTRIBUTE = re.compile(
    r"\b(?:class|hidden|id|itemprop|role|style)\b", re.IGNORECASE
)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# A malformed character reference can have thousands of digits, exceeding Python's integer parsing limit.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
LAYOUT_TAGS = set("article body center div main section td".split())
_BOILERPLATE_BLOCKS = set("aside dialog footer form menu nav".split())
_BOILERPLATE_TAGS = _BOILERPLATE_BLOCKS | set(
    "audio button canvas object select svg template video".split()
)
_TEXT_BLOCKS = set(
    """address blockquote br caption dd details dl dt fieldset figcaption figure header hr li ol p pre summary
    table th tr ul""".split()
)
_BLOCK_TAGS = _HEADINGS | LAYOUT_TAGS | _BOILERPLATE_BLOCKS | _TEXT_BLOCKS
# Open elements, in addition to <p>, that each start tag implicitly closes when their end tags are omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"tr", "td", "th"}

# Keywords in class names, ids and roles that indicate boilerplate or article content.
_BOILERPLATE_NAMES = set(
    """ad ads adsense advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo recommended related replies reply respond share
    sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_ARTICLE_NAMES = {"article", "entry", "post", "story"}
_BODY_NAMES = {"body", "content", "text"}

PLAIN, MAIN, ARTICLE, CLUTTER = range(4)


@dataclass(slots=True)
class Element:
    """An HTML element, the role inferred from its markup, and the range of lines it contains."""

    tag: str
    role: int
    first_line: int
    end_line: int = 0


class Page:
    """A parsed page: its non-empty ``lines``, their ``link_chars``, and the ``elements`` relevant to classifying them.

    Malformed HTML is tolerated: an end tag also closes any unclosed elements nested inside its element.
    """

    def __init__(self, html: str) -> None:
        self.lines: list[str] = []
        self.link_chars: list[int] = []
        self.elements: list[Element] = []
        self._stack: list[Element] = []
        self._blocks: list[str] = []
        self._open: dict[str | int, int] = defaultdict(int)
        self._pieces: list[str] = []
        self._inline_clutter = self._pending_link_chars = 0

        parts = _MARKUP.split(html)
        for text, _, closing, tag, attributes in zip(
            *[iter(parts)] * (_MARKUP.groups + 1)
        ):
            if text:
                self._add_text(text)
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._add_text(parts[-1])
        self._end_line()
        while self._stack:
            self._end(self._stack[-1].tag)

    def _add_text(self, text: str) -> None:
        if not self._inline_clutter:
            text = (
                unescape(_OVERLONG_CHAR_REFERENCE.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._pieces.append(text)
            if self._open["a"]:
                self._pending_link_chars += len(text.strip())

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.lines.append(text)
            self.link_chars.append(min(self._pending_link_chars, len(text)))
        self._pieces, self._pending_link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block and self._pieces:
            self._end_line()
        if (
            tag in _VOID_TAGS
            or attributes == "/"
            or attributes.endswith((" /", '"/', "'/"))
        ):
            return
        if tag == "a" and "href" not in attributes.lower():
            return
        while (
            is_block
            and self._blocks
            and (
                self._blocks[-1] == "p"
                or self._blocks[-1] in _IMPLIED_END_TAGS.get(tag, ())
            )
        ):
            self._end(self._blocks[-1])

        role_hints = (
            attributes if attributes and _ROLE_HINT_ATTRIBUTE.search(attributes) else ""
        )
        role = _classify_element(
            tag,
            role_hints,
            self._open[ARTICLE] > 0,
            self._open["pre"] + self._open["code"] > 0,
        )
        if tag == "article" and self._open["article"]:
            role = CLUTTER  # A nested article is a comment or a teaser.
        if is_block:
            self._blocks.append(tag)
        elif role == CLUTTER:
            self._inline_clutter += 1
        self._stack.append(Element(tag, role, len(self.lines)))
        self._open[tag] += 1
        self._open[role] += 1

    def _end(self, tag: str) -> None:
        if self._pieces and tag in _BLOCK_TAGS:
            self._end_line()
        target_depth = self._open[tag] - 1
        while 0 <= target_depth < self._open[tag]:
            element = self._stack.pop()
            self._open[element.tag] -= 1
            self._open[element.role] -= 1
            if element.tag not in _BLOCK_TAGS:
                self._inline_clutter -= element.role == CLUTTER
                continue
            if self._pieces:
                self._end_line()
            self._blocks.pop()
            element.end_line = len(self.lines)
            is_relevant = (
                element.role != PLAIN
                or element.tag in LAYOUT_TAGS
                or element.tag == "h1"
            )
            if is_relevant and element.first_line < element.end_line:
                self.elements.append(element)


@lru_cache(maxsize=1024)
def _classify_element(
    tag: str, attributes: str, in_article: bool, in_code: bool
) -> int:
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    hint_text = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    names = {part.lower() for part in _NAME_PART.findall(hint_text)}
    if tag in ("html", "body"):
        return PLAIN
    if (
        tag in _BOILERPLATE_TAGS
        or "hidden" in values
        or "display:none" in values.get("style", "").replace(" ", "")
    ):
        return CLUTTER
    # Heading ids are derived from the heading text, and syntax highlighting uses classes such as "comment".
    if tag in _HEADINGS or in_code:
        return PLAIN
    if names & _BOILERPLATE_NAMES:
        return CLUTTER
    if tag == "header" or "header" in names:
        return PLAIN if in_article or names & _ARTICLE_NAMES else CLUTTER
    is_named_article = names & _ARTICLE_NAMES and (
        names & _BODY_NAMES or names <= _ARTICLE_NAMES
    )
    if tag == "article" or (is_named_article and tag in LAYOUT_TAGS):
        return ARTICLE
    return MAIN if tag == "main" or values.get("role") == "main" else PLAIN
