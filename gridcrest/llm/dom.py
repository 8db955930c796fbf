"""Parse HTML into a tree of block elements with text leaves. Malformed markup is handled much as a browser would."""

import re
from collections.abc import Callable, Iterator
from html import unescape

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_CONTROL_TAGS = frozenset("audio button canvas object select svg video".split())

# Open elements that each start tag implicitly closes. Any block element closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
    |(script|style|title|textarea|noscript|template|iframe)(?=[\s/>])[^>]*+(?<!/).*?(?:</\1\s*>|\Z)
    |(/?)([a-z][^\s/>]*+)({ATTRIBUTES_PATTERN})(?:>|\Z)
    |[!?/][^>]*+(?:>|\Z))""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/"']++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_OVERLONG_REFERENCE = re.compile("&#(?=[0-9]{100})0*([0-9]{1,8})[0-9]*")


def decode_references(text: str) -> str:
    """Decode HTML character references. Overlong numeric references are truncated to eight significant digits (already
    out of range), because ``html.unescape`` raises on numbers with thousands of digits.
    """
    return unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


def parse_attributes(source: str) -> dict[str, str]:
    return {
        name.lower(): decode_references("".join(values))
        for name, *values in _ATTRIBUTE.findall(source)
    }


def is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).replace(" ", "")


class Node:
    """A block element, or a text node (tag ``#text``) with its link count and number of link text characters."""

    __slots__ = ("tag", "attributes", "children", "text", "links", "link_chars")

    def __init__(
        self,
        tag: str,
        attributes: dict[str, str],
        text: str = "",
        links: int = 0,
        link_chars: int = 0,
    ):
        self.tag = tag
        self.attributes = attributes
        self.children = []
        self.text = text
        self.links = links
        self.link_chars = link_chars

    def walk(self) -> Iterator["Node"]:
        """Yield this node and all its descendants in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack += reversed(node.children)


def parse(html: str, should_skip: Callable[[dict[str, str]], bool] = is_hidden) -> Node:
    """Parse a page into a tree, dropping scripts, styles, comments and controls. Character references are decoded and
    whitespace within text nodes is collapsed. Nesting depth is unlimited. An inline element is dropped if
    ``should_skip`` returns true for its attributes."""
    stack = [Node("body", {})]
    open_counts = dict.fromkeys(_BLOCK_TAGS, 0)
    text_buffer = []
    links = 0
    link_chars = 0
    in_link = False
    skip_stack = []
    parts = [*_MARKUP.split(html.removeprefix("\ufeff")), None, "", "br", ""]
    for text, closing, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text and not skip_stack:
            text_buffer.append(decode_references(text))
            link_chars += len(text_buffer[-1].strip()) if in_link else 0
        if not tag:
            continue
        tag = tag.lower()
        if tag in _BLOCK_TAGS or tag in ("br", "hr"):
            if text_buffer and (text := " ".join("".join(text_buffer).split())):
                stack[-1].children.append(
                    Node(
                        "#text", {}, text, links or in_link, min(link_chars, len(text))
                    )
                )
            text_buffer = []
            links = 0
            link_chars = 0
            skip_stack = []
            if closing:
                in_link = False
                initial_count = open_counts.get(tag)
                while initial_count and open_counts[tag] == initial_count:
                    open_counts[stack.pop().tag] -= 1
            elif tag in _BLOCK_TAGS:
                while (
                    stack[-1].tag in _IMPLIED_END_TAGS.get(tag, ("p",))
                    or stack[-1].tag in HEADING_TAGS
                ):
                    open_counts[stack.pop().tag] -= 1
                stack[-1].children.append(
                    Node(tag, parse_attributes(attributes) if attributes else {})
                )
                stack.append(stack[-1].children[-1])
                open_counts[tag] += 1
        elif skip_stack:
            if tag == skip_stack[0]:
                skip_stack = skip_stack[1:] if closing else [*skip_stack, tag]
        elif tag == "a":
            in_link = not closing
            links = links + (not closing)
        elif not (closing or tag in _VOID_TAGS or attributes.endswith("/")):
            if (
                tag in _CONTROL_TAGS
                or attributes
                and should_skip(parse_attributes(attributes))
            ):
                skip_stack = [tag]
    return stack[0]


def extract_visible_text(html: str) -> str:
    """Return all the text of a page, one line per block."""
    return "\n".join(node.text for node in parse(html).walk() if node.text)
