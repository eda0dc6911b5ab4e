"""Parse any string into an HTML element tree, handling the optional tags that HTML lets authors omit."""

import html
import re
from collections.abc import Container, Iterator

# Elements nested deeper than this become siblings, as in browsers, to prevent stack overflows.
MAX_DEPTH = 128


def _tag_set(tag_names: str) -> frozenset[str]:
    return frozenset(tag_names.split())


# Element categories from the HTML standard.
VOID_TAGS = _tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
RAW_TEXT_TAGS = _tag_set(
    "iframe noembed noframes noscript script style textarea title xmp"
)
METADATA_TAGS = _tag_set("base link meta noscript script style template title")
HEADING_TAGS = _tag_set("h1 h2 h3 h4 h5 h6")
LIST_TAGS = _tag_set("dir menu ol ul")
CELL_TAGS = _tag_set("td th")
ROW_GROUP_TAGS = _tag_set("tbody tfoot thead")
BLOCK_TAGS = (HEADING_TAGS | LIST_TAGS) | _tag_set(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form "
    "header hgroup hr li listing main nav p pre search section summary table xmp"
)

_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"caption", "colgroup", "tr"}
_TABLE_SCOPE = _tag_set("table template")
_SCOPE = _TABLE_SCOPE | CELL_TAGS | _tag_set("applet button caption marquee object")
_INLINE_SCOPE = _SCOPE | BLOCK_TAGS
_ITEM_SCOPE = _INLINE_SCOPE - _tag_set("address div p")

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _ITEM_SCOPE),
    "a": ({"a"}, _INLINE_SCOPE),
    "option": ({"option"}, {"select", "datalist"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    "tr": (_TABLE_PART_TAGS - ROW_GROUP_TAGS, _TABLE_SCOPE),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _ITEM_SCOPE)),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, {"ruby"})),
    **dict.fromkeys(CELL_TAGS, (CELL_TAGS | {"caption", "colgroup"}, _TABLE_SCOPE)),
    **dict.fromkeys(ROW_GROUP_TAGS | {"caption"}, (_TABLE_PART_TAGS, _TABLE_SCOPE)),
}

# Every alternative also matches at end of input, to avoid backtracking on unterminated markup.
_MARKUP = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*) ( [^>=]* (?: = \s* (?: "[^"]*"? | '[^']*'? )? [^>=]* )* ) (?:>|\Z)
           | !-- (?: -?> | .*? (?:--!?>|\Z) )
           | [!?/] [^>]* (?:>|\Z) )""",
    re.VERBOSE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""", re.ASCII
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE | re.ASCII)
    for tag in RAW_TEXT_TAGS
}
_OVERLONG_REFERENCE = re.compile("&#0*([0-9]{1,8})[0-9]*")


class Element:
    """An HTML element with a tag, attributes and children (elements or text)."""

    __slots__ = "tag", "attributes", "children"

    def __init__(self, tag: str, attributes: str = ""):
        self.tag = tag
        self.attributes = {
            name.lower(): "".join(value)
            for name, *value in reversed(_ATTRIBUTE.findall(attributes))
        }
        self.children: list[Element | str] = []


def parse_html(page: str) -> Element:
    """Parse an HTML page and return its root element."""
    builder = _TreeBuilder()
    for text, is_end, tag, attributes in _tokens(
        page.replace("\r\n", "\n").replace("\r", "\n").replace("\0", "")
    ):
        if text:
            builder.add_text(text)
        if is_end:
            builder.end(tag)
        elif tag:
            builder.start(tag, attributes)
    return builder.open[0]


def _tokens(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield ``(text, is_end, tag, attributes)`` for each run of text and the tag that follows it."""
    pos = 1 if page.startswith("\ufeff") else 0
    while match := _MARKUP.search(page, pos):
        slash, tag, attributes = match.groups("")
        tag = tag.lower()
        if tag in ("style", "title") and attributes.endswith("/"):
            # These can be self-closing in SVG and must not consume the rest of the page as raw text.
            tag = ""
        yield _unescape_html(page[pos : match.start()]), bool(slash), tag, attributes
        pos = match.end()
        if tag in RAW_TEXT_TAGS and not slash:
            content = page[
                pos : (pos := _RAW_TEXT_END_PATTERNS[tag].search(page, pos).start())
            ]
            yield (
                _unescape_html(content) if tag in ("textarea", "title") else content
            ), False, "", ""
    yield _unescape_html(page[pos:]), False, "", ""


def _unescape_html(text: str) -> str:
    return (
        html.unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
    )


class _TreeBuilder:
    def __init__(self) -> None:
        self.open = [Element("html")]

    def add_text(self, text: str) -> None:
        if self.open[-1].tag == "head" and not text.isspace():
            self.open.pop()
        if (
            self.open[-1].tag in ("listing", "pre", "textarea")
            and not self.open[-1].children
        ):
            text = text.removeprefix("\n")
        self.open[-1].children.append(text)

    def start(self, tag: str, attributes: str = "") -> None:
        if self.open[-1].tag == "head" and tag not in METADATA_TAGS:
            self.open.pop()
        if tag == "html" or (tag in ("head", "body") and len(self.open) > 1):
            return
        if tag in _TABLE_PART_TAGS and not self._depth_of({"table"}, ()):
            return
        if tag in _IMPLIED_END_TAGS:
            while self._close(*_IMPLIED_END_TAGS[tag]):
                pass
        if tag in BLOCK_TAGS:
            self._close({"p"}, _SCOPE)
        if tag in HEADING_TAGS and self.open[-1].tag in HEADING_TAGS:
            self.open.pop()
        if tag in CELL_TAGS and not self._depth_of({"tr"}, _TABLE_SCOPE):
            self.start("tr")

        del self.open[MAX_DEPTH:]
        element = Element(tag, attributes)
        self.open[-1].children.append(element)
        if tag not in VOID_TAGS:
            self.open.append(element)
            if attributes.endswith("/") and self._depth_of({"math", "svg"}, BLOCK_TAGS):
                self.open.pop()

    def end(self, tag: str) -> None:
        if tag == "br":
            self.start(tag)
        elif tag == "p":
            if not self._close({tag}, _SCOPE):
                self.open[-1].children.append(Element(tag))
        elif tag == "table" or tag in _TABLE_PART_TAGS:
            self._close({tag}, _TABLE_SCOPE)
        elif tag == "li":
            self._close({tag}, _SCOPE | LIST_TAGS)
        elif tag not in ("body", "html"):
            self._close(
                HEADING_TAGS if tag in HEADING_TAGS else {tag},
                () if tag == "template" else _SCOPE,
            )

    def _depth_of(self, tags: Container[str], scope: Container[str]) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if there is none within ``scope``."""
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                return depth
            if self.open[depth].tag in scope:
                break
        return 0

    def _close(self, tags: Container[str], scope: Container[str]) -> bool:
        if depth := self._depth_of(tags, scope):
            del self.open[depth:]
        return bool(depth)
