"""Parse HTML into a tree of block elements with text runs as leaves. Tolerates malformed markup."""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

from panelcast.llm.html.names import BoilerplateLevel, doubt_of, words_of

FURNITURE = "furniture"
HEADER = "header"
ARTICLE = "article"
MAIN = "main"
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block-level elements, and void elements (which have no content).
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes. Every block also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Elements that explicitly mark boilerplate, and elements that contain source code.
_BOILERPLATE_TAGS = frozenset("aside button dialog footer menu nav select svg".split())
_CODE_TAGS = frozenset({"code", "pre"})

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z) | [!?][^>]*>?
        | (iframe|noscript|script|style|template|textarea|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)
        | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RELEVANT_ATTRIBUTE = re.compile("class|hidden|id|role|style", re.IGNORECASE)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_MAX_DEPTH = 100
"""Deeper elements become siblings of their parents, as in browsers. Their text is preserved."""


@dataclass(eq=False, slots=True)
class Node:
    """A block element. Elements that contain only ``text`` are leaves; bare text has an empty tag."""

    tag: str
    role: str = ""
    names: str = ""
    doubt: BoilerplateLevel = BoilerplateLevel.NONE
    text: str = ""
    is_link: bool = False
    children: list["Node"] = field(default_factory=list)

    def walk(self) -> Iterator["Node"]:
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += node.children[::-1]


def parse(html: bytes) -> Node:
    """Parse UTF-8 HTML into a tree, decoding character references and collapsing whitespace."""
    builder = _TreeBuilder()
    leading_text, *parts = _MARKUP.split(html.decode("utf-8-sig", errors="replace"))
    builder.add_text(leading_text)
    for slash, tag, attributes, text in zip(
        parts[1::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    return builder.finish()


class _TreeBuilder:
    def __init__(self):
        self._open = [Node("body")]
        self._run: list[str] = []
        self._in_link = self._in_code = False
        self._link_chars = 0
        self._muted: list[str] = []

    def add_text(self, text: str) -> None:
        if not self._muted:
            self._run.append(unescape(text) if "&" in text else text)
            if self._in_link:
                self._link_chars += len(self._run[-1].strip())

    def start(self, tag: str, attributes: str) -> None:
        self._in_code |= tag in _CODE_TAGS
        if tag in _BLOCK_TAGS:
            self._start_block(Node(tag, *_classify_element(tag, attributes)))
        elif tag == "br":
            self._run.append(" ")
        elif tag not in _VOID_TAGS and tag not in ("html", "head", "body"):
            self._in_link |= tag == "a"
            is_self_closing = attributes.endswith("/")
            if not is_self_closing and (
                tag in self._muted or self._is_furniture(tag, attributes)
            ):
                self._muted.append(tag)

    def end(self, tag: str) -> None:
        self._in_code &= tag not in _CODE_TAGS
        if tag not in _BLOCK_TAGS:
            self._in_link &= tag != "a"
            if tag in self._muted:
                self._muted.remove(tag)
            return
        self._end_run()
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag == tag:
                return self._close_from(depth)

    def finish(self) -> Node:
        self._end_run()
        self._close_from(1)
        return self._open[0]

    def _is_furniture(self, tag: str, attributes: str) -> bool:
        """Check if an inline element is boilerplate. In code, a class like ``comment`` is content."""
        role, _, level = _classify_element(tag, attributes)
        return (
            role == FURNITURE
            or level >= BoilerplateLevel.FURNITURE
            and not self._in_code
        )

    def _start_block(self, node: Node) -> None:
        self._end_run()
        while self._open[-1].tag == "p" or self._open[-1].tag in _IMPLIED_END_TAGS.get(
            node.tag, ()
        ):
            self._close_from(len(self._open) - 1)
        if node.tag not in _VOID_TAGS:
            self._close_from(_MAX_DEPTH)
            self._open[-1].children.append(node)
            self._open.append(node)

    def _end_run(self) -> None:
        if self._run:
            if text := _collapse_whitespace("".join(self._run)):
                leaf = Node("", text=text, is_link=2 * self._link_chars > len(text))
                self._open[-1].children.append(leaf)
            self._run, self._link_chars = [], 0

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            node = self._open.pop()
            if len(node.children) == 1 and not node.children[0].tag:
                leaf = node.children.pop()
                node.text, node.is_link = leaf.text, leaf.is_link
            if node.doubt and _has_heading_derived_id(node):
                node.doubt = BoilerplateLevel.HINTED
            self._muted, self._in_link = [], False


def _collapse_whitespace(text: str) -> str:
    """Trim and collapse whitespace. The fast path relies on space being the only printable kind."""
    return (
        text.strip()
        if text.isprintable() and "  " not in text
        else " ".join(text.split())
    )


def _classify_element(tag: str, attributes: str) -> tuple[str, str, BoilerplateLevel]:
    """Return an element's role, the words in its class, id and role, and its boilerplate level."""
    if not attributes or not _RELEVANT_ATTRIBUTE.search(attributes):
        return (
            _infer_role(tag, []),
            "",
            BoilerplateLevel.FURNITURE if tag == "form" else BoilerplateLevel.NONE,
        )
    tokenized_names, is_hidden = [], False
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role"):
            tokenized_names += map(words_of, value.split())
        if name == "role" and value.strip("\"'") in (ARTICLE, MAIN):
            tag = value.strip("\"'")
        is_hidden |= (
            name == "hidden" or name == "style" and bool(_HIDDEN_STYLE.search(value))
        )
    words = [word for name in tokenized_names for word in name]
    level = max(
        [
            BoilerplateLevel.FURNITURE if tag == "form" else BoilerplateLevel.NONE,
            *map(doubt_of, tokenized_names),
        ]
    )
    return FURNITURE if is_hidden else _infer_role(tag, words), " ".join(words), level


def _infer_role(tag: str, words: list[str]) -> str:
    if tag in _BOILERPLATE_TAGS:
        return FURNITURE
    if tag in (ARTICLE, MAIN):
        return tag
    return HEADER if tag == HEADER or HEADER in words else ""


def _has_heading_derived_id(node: Node) -> bool:
    """Check if the id is a slug of the heading, which describes a topic rather than an element type."""
    heading = node.children[0] if node.children else node
    is_topic = node.doubt < BoilerplateLevel.REMARK or node.names.count(" ") > 1
    return (
        is_topic
        and heading.tag in HEADING_TAGS
        and " ".join(words_of(heading.text)) == node.names
    )
