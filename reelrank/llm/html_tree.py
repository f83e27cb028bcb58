"""A lenient HTML tree builder that infers omitted optional tags."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator, Set
from dataclasses import dataclass, field

# A trampolined traversal step: a generator that yields its sub-steps instead of recursing.
Step = Iterator["Step"]


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories from the HTML standard.
HEADING_TAGS = _tag_set("h1 h2 h3 h4 h5 h6")
LIST_TAGS = _tag_set("dir menu ol ul")
CELL_TAGS = _tag_set("td th")
ROW_GROUP_TAGS = _tag_set("tbody tfoot thead")
BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | _tag_set(
        "address article aside blockquote center dd details dialog div dl dt fieldset figcaption "
        "figure footer form header hgroup hr legend li listing main nav p pre search section summary "
        "table xmp"
    )
)
_VOID_TAGS = _tag_set(
    "area base br col embed frame hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = _tag_set(
    "iframe noembed noframes noscript script style textarea title xmp"
)
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | _tag_set("caption colgroup tr")
_SCOPE_TAGS = CELL_TAGS | _tag_set("button caption object table template")

# Maps a start tag to (tags to close, scope boundaries). The start tag implicitly closes the nearest
# open element in the first set, unless an element in the second set lies in between.
_IMPLIED_END_TAGS = {
    "li": (_tag_set("li"), _SCOPE_TAGS | LIST_TAGS),
    **dict.fromkeys(["dd", "dt"], (_tag_set("dd dt"), _SCOPE_TAGS | {"dl"})),
    **dict.fromkeys(["rp", "rt"], (_tag_set("rp rt"), _SCOPE_TAGS | {"ruby"})),
    "option": (_tag_set("option"), _SCOPE_TAGS | {"select"}),
    "a": (_tag_set("a"), _SCOPE_TAGS | BLOCK_TAGS),
}

_MARKUP = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*) ((?: [^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | = )*) >?
           | !-- (?: -?> | .*? (?: --!?> | \Z ) )
           | [!?/] [^>]* >? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_OVERLONG_CHAR_REF = re.compile(r"&#0*[0-9]{100,};?")


@dataclass
class Element:
    """An HTML element whose children are elements or entity-decoded text."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)
    style: dict[str, str] = field(default_factory=dict)


def run_trampoline(root_step: Step) -> None:
    """Run a step and its sub-steps on an explicit stack to avoid the recursion limit."""
    stack = [root_step]
    while stack:
        if sub_step := next(stack[-1], None):
            stack.append(sub_step)
        else:
            stack.pop()


def _decode_entities(text: str) -> str:
    # Python rejects integer strings with thousands of digits, and no code point is that large.
    return (
        html.unescape(_OVERLONG_CHAR_REF.sub("\ufffd", text)) if "&" in text else text
    )


def _parse_attributes(source: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first occurrence of any duplicate."""
    matches = reversed(_ATTRIBUTE.findall(source))
    return {name.lower(): "".join(values) for name, *values in matches}


class _OpenElementStack:
    """The stack of open elements, indexed by tag so that lookup time is independent of depth."""

    def __init__(self, root: Element) -> None:
        self.top = root
        self._stack: list[Element | None] = [root]
        self._depths: dict[str, list[int]] = {}

    def find(self, tags: Set[str], scope_tags: Set[str] = frozenset()) -> int:
        """Return the depth of the innermost open element in `tags`, or 0 if none is in scope.

        The search stops at the innermost open element in `scope_tags`.
        """
        depth = self._innermost(tags)
        return depth if depth and depth >= self._innermost(scope_tags) else 0

    def _innermost(self, tags: Set[str]) -> int:
        return max(
            [self._depths[tag][-1] for tag in self._depths.keys() & tags], default=0
        )

    def push(self, element: Element) -> None:
        self._depths.setdefault(element.tag, []).append(len(self._stack))
        self._stack.append(element)
        self.top = element

    def pop(self, depth: int = -1) -> None:
        """Close the element at `depth`, leaving its descendants open.

        The element must be the innermost open one with its tag.
        """
        tag, self._stack[depth] = self._stack[depth].tag, None
        self._depths[tag].pop()
        if not self._depths[tag]:
            del self._depths[tag]
        while not self._stack[-1]:
            self._stack.pop()
        self.top = self._stack[-1]

    def close_from(self, depth: int) -> None:
        while len(self._stack) > depth:
            self.pop()


class TreeBuilder:
    """Parses a page into a tree at `root` and collects its embedded CSS in `stylesheets`.

    Parsing accepts any input and has no depth limit. The html and body tags are optional and only
    add attributes to the corresponding elements in `frame`.
    """

    def __init__(self, page: str) -> None:
        self.root = Element("body")
        self.frame = {"html": Element("html"), "body": self.root}
        self.stylesheets: list[str] = []
        self._open = _OpenElementStack(self.root)
        self._parse(page.replace("\r\n", "\n").replace("\r", "\n").replace("\0", ""))

    def _parse(self, page: str) -> None:
        position = int(page.startswith("\ufeff"))
        while match := _MARKUP.search(page, position):
            self._add_text(_decode_entities(page[position : match.start()]))
            position = match.end()
            is_end_tag, name, raw_attributes = match.groups()
            if not name or (tag := name.lower()) == "head":
                continue
            if tag in self.frame:
                self.frame[tag].attributes.update(_parse_attributes(raw_attributes))
                continue
            if is_end_tag:
                self._end(tag)
                continue
            self._start(tag, raw_attributes)
            if tag in _RAW_TEXT_TAGS and self._open.top.tag == tag:
                end_match = re.compile(rf"</{tag}[\s/>]", re.IGNORECASE).search(
                    page, position
                )
                content = page[position : end_match.start() if end_match else None]
                position += len(content)
                self._add_text(
                    _decode_entities(content) if tag == "textarea" else content
                )
                media = self._open.top.attributes.get("media", "all")
                if tag == "style" and media in ("all", "screen"):
                    self.stylesheets.append(content)
        self._add_text(_decode_entities(page[position:]))

    def _add_text(self, text: str) -> None:
        if text:
            self._open.top.children.append(text)

    def _close(self, tags: Set[str], scope_tags: Set[str]) -> bool:
        if depth := self._open.find(tags, scope_tags):
            self._open.close_from(depth)
        return depth > 0

    def _insert(self, element: Element, stays_open: bool = True) -> None:
        self._open.top.children.append(element)
        if stays_open:
            self._open.push(element)

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag in _TABLE_PART_TAGS:
            if not self._enter_table(tag):
                return
        elif tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._close({"p"}, _SCOPE_TAGS)
            if tag in HEADING_TAGS and self._open.top.tag in HEADING_TAGS:
                self._open.pop()
        is_self_closing = raw_attributes.endswith("/") and (
            tag == "svg" or self._open.find({"svg", "math"})
        )
        self._insert(
            Element(tag, _parse_attributes(raw_attributes)),
            tag not in _VOID_TAGS and not is_self_closing,
        )

    def _enter_table(self, tag: str) -> bool:
        """Unwind the stack to a valid parent for a table part, inserting an implied row if needed.

        Return False if no table is in scope.
        """
        parent_tags = {"table"}
        if tag == "tr" or tag in CELL_TAGS:
            parent_tags |= ROW_GROUP_TAGS | ({"tr"} if tag in CELL_TAGS else set())
        if depth := self._open.find(parent_tags, _tag_set("template")):
            self._open.close_from(depth + 1)
            if tag in CELL_TAGS and self._open.top.tag != "tr":
                self._insert(Element("tr"))
        return depth > 0

    def _end(self, tag: str) -> None:
        if tag == self._open.top.tag:
            self._open.pop()
        elif tag in ("p", "br"):
            if not self._close({tag}, _SCOPE_TAGS):
                self._insert(Element(tag), stays_open=False)
        elif tag in ("table", "template") or tag in _TABLE_PART_TAGS:
            self._close({tag}, _tag_set("" if tag == "template" else "table template"))
        elif tag in BLOCK_TAGS or tag in _SCOPE_TAGS:
            self._close(
                HEADING_TAGS if tag in HEADING_TAGS else {tag}, _SCOPE_TAGS - {"button"}
            )
        elif not self._close({tag}, _SCOPE_TAGS | BLOCK_TAGS) and (
            depth := self._open.find({tag}, _SCOPE_TAGS)
        ):
            # Misnested tags: close the inline element but keep the blocks inside it open.
            self._open.pop(depth)
