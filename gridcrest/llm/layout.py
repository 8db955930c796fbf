"""Page layout extraction, and alignment of two layouts by simple tree matching (Yang, 1991).

Unclosed tags can produce arbitrarily deep nesting, so this module avoids recursion.
"""

import json
import re
from collections import Counter
from collections.abc import Container, Generator, Iterator
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

from gridcrest.llm import dom

# Tags, roles, and class or id tokens that mark an element as boilerplate rather than article content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored".split()
)
_COMMENT_WORDS = frozenset("comment comments disqus replies reply".split())
_BOILERPLATE_WORDS = (
    _ADVERT_WORDS
    | _COMMENT_WORDS
    | frozenset(
        """alert banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies dialog footer gdpr header
    masthead menu modal nav navbar navigation newsletter notice pagination popup related search share sharing sidebar
    signup social subscribe toolbar topbar widget""".split()
    )
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
# Tokens that only describe an element's position or structure.
_LAYOUT_WORDS = _ARTICLE_WORDS | frozenset(
    """area bar block bottom box container left links list main page primary right secondary section site slot top wrap
    wrapper""".split()
)
# Modifier names such as "has-sidebar" or "menu-open", which describe an element's context or contents, not its role.
_QUALIFIED_NAME = re.compile(
    r"(?<!\S)(?:(?:has|no|with|without|tag|category)[-_]\S*|\S+[-_](?:open|closed|enabled|disabled)(?!\S))"
)

# Text weight is multiplied by this factor for each enclosing element marked as boilerplate.
_MARKED_WEIGHT = 1 / 64

# In an article header, a line shorter than this is treated as a byline or date unless it is a heading or a sentence.
_LEAD_CHARS = 80

# Elements that structure body text. Their text is attributed to the enclosing container.
_PROSE_TAGS = dom.HEADING_TAGS | frozenset(
    "blockquote dd dl dt figure header li ol p pre table tbody thead tr ul".split()
)
_DECLARED_WEIGHT = 4

# Bit flags for the kinds of content found in an element's subtree.
_PROSE, _MAIN, _ARTICLE, _TITLE = 1, 2, 4, 8
_CONTENT_FLAGS_BY_TAG = {"main": _MAIN, "article": _ARTICLE, "h1": _TITLE}


class Block(NamedTuple):
    """A layout tree node. Only leaves have ``text``, a ``digest`` and a ``mass`` (weighted non-link character count).

    ``is_marked`` is true if the page's markup identifies the node as boilerplate.
    """

    label: str
    digest: int
    children: list["Block"]
    tag: str = ""
    text: str = ""
    mass: int = 0
    is_marked: bool = False

    def walk(self) -> Iterator["Block"]:
        stack = [self]
        while stack:
            block = stack.pop()
            yield block
            stack += reversed(block.children)

    def content(self, exempt_ids: Container[int] = ()) -> Iterator["Block"]:
        """Yield the leaves of this subtree, skipping boilerplate descendants whose ``id()`` is not in ``exempt_ids``."""
        stack = [self]
        while stack:
            block = stack.pop()
            if block.digest:
                yield block
            stack += [
                child
                for child in reversed(block.children)
                if not child.is_marked or id(child) in exempt_ids
            ]


def _compute_subtree_stats(root: dom.Node) -> dict[dom.Node, tuple[int, int, int, int]]:
    """Return each node's subtree totals: content flags, links, link characters and all characters."""
    stats = {}
    for node in reversed(list(root.walk())):
        flags = _CONTENT_FLAGS_BY_TAG.get(node.tag, 0)
        links = node.links
        link_chars = node.link_chars
        chars = len(node.text)
        if chars > 2 * link_chars + 40 or (
            node.tag == "p" and any(not run.links for run in node.children)
        ):
            flags |= _PROSE
        for child in node.children:
            child_stats = stats[child]
            flags = flags | child_stats[0]
            links = links + child_stats[1]
            link_chars = link_chars + child_stats[2]
            chars = chars + child_stats[3]
        stats[node] = flags, links, link_chars, chars
    return stats


def _contains_article(flags: int) -> bool:
    return bool(flags & _MAIN or (flags & _ARTICLE and flags & _TITLE))


def _is_menu(flags: int, links: int, link_chars: int, chars: int) -> bool:
    """Return whether a node consists mostly of several links, with no article, title or link-free paragraph."""
    return not flags and links >= 3 and link_chars + 3 * links >= 0.8 * chars


def _tokenize_names(names: str) -> frozenset[str]:
    return frozenset(
        word.lower()
        for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", _QUALIFIED_NAME.sub("", names))
    )


def _is_inline_boilerplate(attributes: dict[str, str]) -> bool:
    return dom.is_hidden(attributes) or bool(
        _tokenize_names(attributes.get("class", "")) & _ADVERT_WORDS
    )


def _extract_hint_words(tag: str, attributes: dict[str, str]) -> frozenset[str]:
    """Return the tokens of an element's class and role, and of its id unless that is an anchor named after a topic."""
    id_words = _tokenize_names(attributes.get("id", ""))
    boilerplate_words = (
        _COMMENT_WORDS | {"ad", "ads"} if tag == "section" else _BOILERPLATE_WORDS
    )
    is_topic_anchor = (
        tag in dom.HEADING_TAGS or not id_words - _LAYOUT_WORDS <= boilerplate_words
    )
    return _tokenize_names(
        f"{attributes.get('class', '')} {attributes.get('role', '')}"
    ) | (set() if is_topic_anchor else id_words)


def _classify_element(
    node: dom.Node, in_article: bool, flags: int
) -> tuple[str, str, bool, bool]:
    """Return an element's label and tag, whether it is boilerplate, and whether it is an article header."""
    tag = node.tag
    label = node.tag
    words = frozenset()
    if attributes := node.attributes:
        names = _QUALIFIED_NAME.sub(
            "", " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
        )
        label = " ".join([tag, *re.sub(r"\d", "", names).split()[:1]])
        words = _extract_hint_words(tag, attributes)
        tag = (
            attributes["role"] if attributes.get("role") in ("article", "main") else tag
        )
    elif tag not in _BOILERPLATE_TAGS:
        return label, tag, False, False
    hints = words & _BOILERPLATE_WORDS | {tag} & _BOILERPLATE_TAGS
    is_article_header = hints == {"header"} and bool(
        in_article or words & _ARTICLE_WORDS
    )
    is_marked = (
        bool(hints)
        and not (is_article_header or _contains_article(flags))
        or dom.is_hidden(attributes)
    )
    return label, tag, is_marked, is_article_header


def read_layout(html: str | None) -> Block:
    """Parse HTML into a layout tree, marking boilerplate, dropping link lists and upweighting article or main text."""
    root = dom.parse(html or "", _is_inline_boilerplate)
    stats = _compute_subtree_stats(root)
    blocks = {}
    elements = []
    stack = [(root, False, False)]
    while stack:
        node, in_article, in_header = stack.pop()
        if text := node.text:
            mass = (len(text) - node.link_chars) * (
                _DECLARED_WEIGHT if in_article else 1
            )
            is_byline = (
                in_header and len(text) < _LEAD_CHARS and text[-1] not in ".!?。"
            )
            blocks[node] = Block(
                node.tag,
                xxh3_64_intdigest(text.encode()),
                [],
                node.tag,
                text,
                mass,
                is_byline,
            )
        elif not _is_menu(*stats[node]):
            label, tag, is_marked, is_article_header = _classify_element(
                node, in_article, stats[node][0]
            )
            elements.append((node, label, tag, is_marked))
            in_header = (in_header or is_article_header) and tag not in dom.HEADING_TAGS
            stack += [
                (child, in_article or tag in ("article", "main"), in_header)
                for child in node.children
            ]
    for node, label, tag, is_marked in reversed(elements):
        children = [blocks.pop(child) for child in node.children if child in blocks]
        if (
            len(children) == 1
            and (run := children[0]).tag == "#text"
            and tag not in ("article", "main", "body")
        ):
            blocks[node] = Block(
                label,
                run.digest,
                [],
                tag,
                run.text,
                run.mass,
                is_marked or run.is_marked,
            )
        elif children:
            blocks[node] = Block(label, 0, children, tag, is_marked=is_marked)
    return blocks.get(root) or Block("body", 0, [], "body")


def serialize_layout(layout: Block) -> tuple[str, str]:
    """Return the nodes as JSON, in pre-order with their child counts, and their texts, one line per node."""
    blocks = list(layout.walk())
    nodes = [
        (label, digest, len(children), tag, mass, is_marked)
        for label, digest, children, tag, _, mass, is_marked in blocks
    ]
    return json.dumps(nodes, separators=(",", ":")), "\n".join(
        block.text for block in blocks
    )


def deserialize_layout(layout_json: str, lines: str = "") -> Block:
    stack, texts = [], lines.split("\n")
    for label, digest, n_children, tag, mass, is_marked in reversed(
        json.loads(layout_json)
    ):
        children = [stack.pop() for _ in range(n_children)]
        stack.append(
            Block(
                label,
                digest,
                children,
                tag,
                texts.pop() if lines else "",
                mass,
                is_marked,
            )
        )
    return stack[0]


def get_container_labels(layout: Block) -> set[str]:
    """Return the labels of a page's container elements, which distinguish pages with different layouts."""
    return {
        block.label
        for block in layout.walk()
        if block.label.split()[0] not in _PROSE_TAGS
    } - {"#text"}


def _index_subtrees(block: Block, seed: Block) -> tuple[list[tuple], int, int]:
    """Return the distinct subtrees of two layouts as (label, digest, child ids), and the ids of both roots.

    Text that appears in only one layout can never match, so it is ignored when deduplicating subtrees.
    """
    left_nodes = list(block.walk())
    right_nodes = list(seed.walk())
    shared_digests = {node.digest for node in left_nodes} & {
        node.digest for node in right_nodes
    }
    subtrees, subtree_ids = {}, {}
    for node in reversed(left_nodes + right_nodes):
        child_ids = tuple([subtree_ids[id(child)] for child in node.children])
        subtree = (
            node.label,
            node.digest if node.digest in shared_digests else 0,
            child_ids,
        )
        subtree_ids[id(node)] = subtrees.setdefault(subtree, len(subtrees))
    return list(subtrees), subtree_ids[id(block)], subtree_ids[id(seed)]


def _common_prefix_length(left: tuple, right: tuple) -> int:
    return next(
        (i for i, pair in enumerate(zip(left, right)) if pair[0] != pair[1]),
        min(len(left), len(right)),
    )


def _match_subtrees(
    subtrees: list[tuple], left_id: int, right_id: int
) -> Generator[tuple[int, int], tuple, tuple]:
    """Return the weight of the best matching of two subtrees, and a linked list of their matched children.

    Each list entry is (left index, right index, the pair's own matches, next entry). Instead of recursing, the
    generator yields each pair of children that it needs matched and receives the result through ``send``.
    """
    (_, left_digest, left_children), (_, right_digest, right_children) = (
        subtrees[left_id],
        subtrees[right_id],
    )
    if not (left_children and right_children):
        return 3 if left_digest == right_digest != 0 else 1, None
    # An identical subtree is always an optimal match, so the common prefix and suffix need no search.
    start = _common_prefix_length(left_children, right_children)
    suffix_length = _common_prefix_length(
        left_children[start:][::-1], right_children[start:][::-1]
    )
    left_end = len(left_children) - suffix_length
    right_end = len(right_children) - suffix_length
    weight = 1
    matches = None
    for i, j in [
        *enumerate(range(start)),
        *enumerate(range(right_end, len(right_children)), left_end),
    ]:
        gain, child_matches = yield left_children[i], right_children[j]
        weight = weight + gain
        matches = (i, j, child_matches, matches)
    right_children = right_children[start:right_end]
    row = [(weight, matches)] * (len(right_children) + 1)
    for i, left_child in enumerate(left_children[start:left_end], start):
        if i == start or left_child != left_children[i - 1]:
            gains = dict.fromkeys(right_children, (0, None))
            for right_child in gains:
                if subtrees[right_child][0] == subtrees[left_child][0]:
                    gains[right_child] = yield left_child, right_child
        prev_row, row = row, row[:1]
        for j, right_child in enumerate(right_children):
            best = row[j] if row[j][0] > prev_row[j + 1][0] else prev_row[j + 1]
            gain, child_matches = gains[right_child]
            if prev_row[j][0] + gain > best[0]:
                best = prev_row[j][0] + gain, (
                    i,
                    start + j,
                    child_matches,
                    prev_row[j][1],
                )
            row.append(best)
    return row[-1]


def align_trees(block: Block, seed: Block) -> tuple[int, list[tuple[Block, Block]]]:
    """Return the weight and node pairs of the maximum-weight matching that preserves order, ancestry and labels.

    Leaves with equal text count triple.
    """
    subtrees, *root_ids = _index_subtrees(block, seed)
    call_stack = [_match_subtrees(subtrees, *root_ids)]
    result = None
    while call_stack:
        try:
            call_stack.append(_match_subtrees(subtrees, *call_stack[-1].send(result)))
            result = None
        except StopIteration as stop:
            call_stack.pop()
            result = stop.value
    weight, matches = result
    pairs, stack = [], [(block, seed, matches)]
    while stack:
        left, right, matches = stack.pop()
        pairs.append((left, right))
        while matches:
            i, j, child_matches, matches = matches
            stack.append((left.children[i], right.children[j], child_matches))
    return weight, pairs


def leaves_by_container(layout: Block) -> Iterator[tuple[Block, Block, float]]:
    """Yield (container, leaf, weight) per leaf. The container is the nearest ancestor that is not a prose element."""
    stack = [(layout, child, 1.0) for child in reversed(layout.children)]
    while stack:
        container, block, multiplier = stack.pop()
        multiplier *= _MARKED_WEIGHT if block.is_marked else 1
        if block.children:
            container = container if block.tag in _PROSE_TAGS else block
            stack += [
                (container, child, multiplier) for child in reversed(block.children)
            ]
        else:
            yield container, block, multiplier * block.mass


def find_main_container(layout: Block) -> Block:
    """Estimate the main content container from a single page, by total text weight. Ties go to the first."""
    weights = Counter()
    for container, _, weight in leaves_by_container(layout):
        weights[id(container)] += weight
    return max(layout.walk(), key=lambda block: weights[id(block)])


def extract_article_blocks(layout: Block, container: Block) -> list[Block]:
    """Return a container's leaves, expanded to its enclosing article, or else to similar sections and a preceding title.

    Nested boilerplate is excluded. Boilerplate marks on the container itself and on its ancestors are ignored.
    """
    parents = {id(child): block for block in layout.walk() for child in block.children}
    ancestors = [container]
    while ancestors[-1] is not layout:
        ancestors.append(parents[id(ancestors[-1])])
    exempt_ids = set(map(id, ancestors))
    for block in ancestors:
        if block.tag == "article":
            return list(block.content(exempt_ids))
    while len(ancestors) > 1 and ancestors[0].label not in ("div", "td"):
        if (
            ancestors[0].tag != "section"
            and sum(
                child.label == ancestors[0].label for child in ancestors[1].children
            )
            == 1
        ):
            break
        ancestors.pop(0)
    leaves = list(ancestors[0].content(exempt_ids))
    title = []
    if leaves and not any(leaf.tag == "h1" for leaf in leaves):
        content_ids = set(map(id, ancestors[:3][-1].content(exempt_ids)))
        for block in ancestors[:3][-1].walk():
            if block is ancestors[0]:
                break
            if block.tag == "h1":
                title = [
                    leaf for leaf in block.content() if id(leaf) in content_ids
                ] or title
    return title + leaves
