"""Convert HTML to lines of text, with blank lines between layout containers."""

import html
import re
from collections import Counter
from typing import NamedTuple

# Number of blank lines inserted when the layout container changes.
CONTAINER_GAP = 3
# Semantic scope, from least to most specific: unmarked (0), inside the main element, or inside an article.
_MAIN, _ARTICLE = 1, 2

# Tags grouped by their role in text extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = set(
    "article aside body center div footer form header main nav section td th".split()
)
_PARAGRAPH_TAGS = set(
    "address blockquote br caption dd details dialog dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr "
    "legend li menu ol p pre summary table tr ul".split()
)
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form menu nav noscript object select svg template video".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
# Optional end tags: maps a start tag to (tags it implicitly closes, ancestor tags that bound the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, _CONTAINER_TAGS),
}
# Keywords in a class, id or role that indicate boilerplate rather than article content.
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog discussion foot footer gdpr masthead "
    "menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related replies "
    "reply share sharing side sidebar social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Classes such as "has-sidebar" describe an element's context or topic rather than its role, so they are ignored.
_STATE_CLASS = re.compile(
    r"(?<![a-z])(?:has|with|without|no|category|tag)[-_]\S+", re.I
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_MARKUP = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (?P<raw>script|style|title|textarea|iframe|noframes)(?=[\s/>])(?:[^>]*+(?<=/)>|.*?(?:</(?P=raw)\b[^>]*+>?|\Z))
      | (?P<closing>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.I | re.S | re.X | re.A,
)
# Truncate to eight digits: that already exceeds every code point, and Python rejects integers with thousands of digits.
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Line(NamedTuple):
    """One block of text; `weight` is the number of characters outside links."""

    text: str = ""
    weight: int = 0
    is_heading: bool = False


def extract_lines(page: str) -> list[Line]:
    """Return a page's visible text blocks in order, with character references decoded and whitespace collapsed.

    Markup, scripts, styles and boilerplate such as menus, adverts and comments are removed. If an article or main
    element contains an h1 or at least a quarter of the non-link text, content outside it is removed too. Missing
    and unmatched end tags are tolerated, and the running time is linear in the page size.
    """
    blocks = _extract_visible_blocks(page)
    weights = Counter()
    for line, element in blocks:
        weights[element.scope] += line.weight
    h1_scopes = {element.scope for _, element in blocks if element.name == "h1"}
    min_scope = max(
        (
            scope
            for scope in weights
            if scope in h1_scopes or 4 * weights[scope] >= weights.total()
        ),
        default=0,
    )

    lines, previous = [], None
    for line, element in blocks:
        if element.scope >= min_scope:
            if previous and previous.surroundings().isdisjoint(element.surroundings()):
                lines += [Line()] * CONTAINER_GAP
            lines.append(line)
            previous = element
    return lines


class _Element:
    """An HTML element, with the state it inherits from its ancestors."""

    __slots__ = ("name", "parent", "furniture", "scope", "box", "block", "linked")

    def __init__(
        self, name: str, parent: "_Element | None" = None, raw_attrs: str = ""
    ):
        attrs = {
            key.lower(): "".join(values)
            for key, *values in _ATTRIBUTE.findall(raw_attrs)
        }
        self.name, self.parent = name, parent
        self.scope = max(
            _get_semantic_scope(name, attrs), parent.scope if parent else 0
        )
        self.furniture = bool(parent and parent.furniture) or _is_boilerplate(
            name, attrs, self.scope
        )
        self.linked = (name == "a" and "href" in attrs) or bool(
            parent and parent.linked
        )
        self.block = (
            self
            if not parent or name in _CONTAINER_TAGS or name in _PARAGRAPH_TAGS
            else parent.block
        )
        # Containers nested in an article are purely presentational and do not separate content.
        self.box = (
            self
            if not parent or (name in _CONTAINER_TAGS and parent.scope < _ARTICLE)
            else parent.box
        )

    def surroundings(self) -> set["_Element"]:
        """Return the containers this block is a paragraph of. A container with direct text is also one of its parent."""
        return {self.box, (self.parent or self).box}


def _extract_visible_blocks(page: str) -> list[tuple[Line, _Element]]:
    """Parse the visible text blocks, retrying if the article may have been misclassified as boilerplate.

    A wrapper class such as "content-sidebar-wrap" can cause this. If no h1 remains and an article containing one was
    dropped, parse again keeping its wrappers and return the result with more non-link text.
    """
    strict_parser = _BlockParser()
    blocks = strict_parser.read(page)
    if not strict_parser.met_buried_title or any(
        element.name == "h1" for _, element in blocks
    ):
        return blocks
    return max(
        blocks,
        _BlockParser(unbury=True).read(page),
        key=lambda result: sum(line.weight for line, _ in result),
    )


class _BlockParser:
    def __init__(self, unbury: bool = False):
        self.met_buried_title = False
        self._unbury = unbury
        self._open = [_Element("body")]
        self._depths: dict[str, list[int]] = {}
        self._parts: list[tuple[str, bool]] = []
        self._blocks: list[tuple[Line, _Element]] = []

    def read(self, page: str) -> list[tuple[Line, _Element]]:
        offset = 0
        for tag in _MARKUP.finditer(page):
            self._add_text(page[offset : tag.start()])
            offset = tag.end()
            if tag["name"] and tag["closing"]:
                self._end(tag["name"].lower())
            elif tag["name"]:
                self._start(tag["name"].lower(), tag["attributes"])
        self._add_text(page[offset:])
        self._end_line()
        return self._blocks

    def _add_text(self, text: str) -> None:
        if text and not self._open[-1].furniture:
            decoded = (
                html.unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._parts.append((decoded, self._open[-1].linked))

    def _start(self, name: str, raw_attrs: str) -> None:
        if name in _CONTAINER_TAGS or name in _PARAGRAPH_TAGS:
            self._end_line()
            if name != "br":
                self._close_from(self._depth_of("p"))
        if name in _IMPLIED_END_TAGS:
            tags_to_close, boundary_tags = _IMPLIED_END_TAGS[name]
            if (depth := max(map(self._depth_of, tags_to_close))) and depth > max(
                map(self._depth_of, boundary_tags)
            ):
                self._close_from(depth)
        if name == "main":
            self._pardon_wrappers()
        elif name == "h1" and not self.met_buried_title and self._in_buried_article():
            self.met_buried_title = True
            if self._unbury:
                self._pardon_wrappers()
        if (
            name not in _VOID_TAGS
            and not raw_attrs.endswith((" /", '"/', "'/"))
            and raw_attrs != "/"
        ):
            self._depths.setdefault(name, []).append(len(self._open))
            self._open.append(_Element(name, self._open[-1], raw_attrs))

    def _end(self, name: str) -> None:
        depth = self._depth_of(name)
        if name in _CONTAINER_TAGS or name in _PARAGRAPH_TAGS:
            self._end_line()
        elif (
            name not in _BOILERPLATE_TAGS
            and name != "a"
            and self._open[depth].block is not self._open[-1].block
        ):
            # A misnested inline formatting end tag must not close blocks opened after its start tag.
            return
        self._close_from(depth)

    def _depth_of(self, name: str) -> int:
        """Return the depth of the innermost open element with this tag name, or 0 if there is none."""
        depths = self._depths.get(name)
        return depths[-1] if depths else 0

    def _close_from(self, depth: int) -> None:
        while 0 < depth < len(self._open):
            self._depths[self._open.pop().name].pop()

    def _in_buried_article(self) -> bool:
        """Return whether an open article is flagged as boilerplate only because of attributes or an enclosing form."""
        current = self._open[-1]
        return (
            current.furniture
            and current.scope == _ARTICLE
            and not any(map(self._depth_of, _BOILERPLATE_TAGS - {"form"}))
        )

    def _pardon_wrappers(self) -> None:
        """Clear the boilerplate flag on the elements wrapping the main content, regardless of their names."""
        element = self._open[-1]
        while element.furniture:
            element.furniture, element = False, element.parent

    def _end_line(self) -> None:
        parts, self._parts = self._parts, []
        if parts and (text := " ".join("".join(part for part, _ in parts).split())):
            link_chars = sum(
                len(" ".join(part.split())) for part, in_link in parts if in_link
            )
            block = self._open[-1].block
            self._blocks.append(
                (
                    Line(
                        text,
                        max(len(text) - link_chars, 0),
                        block.name in _HEADING_TAGS,
                    ),
                    block,
                )
            )


def _get_semantic_scope(name: str, attrs: dict[str, str]) -> int:
    if name == "article" or attrs.get("role") == "article":
        return _ARTICLE
    return _MAIN if name == "main" or attrs.get("role") == "main" else 0


def _is_boilerplate(name: str, attrs: dict[str, str], scope: int) -> bool:
    if name in _BOILERPLATE_TAGS or (name == "header" and not scope):
        return True
    if not attrs or name in ("html", "body", "main"):
        return False
    if (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attrs.get("style", ""))
    ):
        return True
    # Ignore heading ids, which are usually generated from the heading text.
    keys = ("class", "role") if name in _HEADING_TAGS else ("class", "role", "id")
    attr_text = _STATE_CLASS.sub("", " ".join(attrs.get(key, "") for key in keys))
    words = {
        word.lower().rstrip("0123456789") for word in _NAME_WORD.findall(attr_text)
    }
    is_page_header = (
        not scope
        and "header" in words
        and words.isdisjoint({"article", "entry", "post", "story"})
    )
    return is_page_header or not words.isdisjoint(_BOILERPLATE_KEYWORDS)
