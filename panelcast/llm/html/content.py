"""Extract a page's main text from its slots, the text blocks that are not part of the template.

Slots are treated as content by default. Comments, ads and link lists also vary between pages, so
they are filtered out by tag, class and id, but a class or id never excludes the main slot. Without
a template, every text block is a slot, and the article is taken to be the smallest subtree that
contains the headline and all long text blocks.
"""

from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from itertools import takewhile
from typing import NamedTuple

from panelcast.llm.html.dom import ARTICLE, FURNITURE, HEADER, HEADING_TAGS, MAIN, Node
from panelcast.llm.html.names import BoilerplateLevel

PROSE_TAGS = HEADING_TAGS | {"", "blockquote", "dl", "figure", "ol", "p", "pre", "ul"}

_LIST_TAGS = frozenset({"dl", "ol", "ul", "table"})
_LIST_ITEM_TAGS = frozenset({"caption", "dd", "dt", "li", "th"})
_LABEL_TAGS = HEADING_TAGS | _LIST_ITEM_TAGS
_LONG_TEXT, _SHORT_ARTICLE = 50, 200
_DOMINANCE_RATIO = 4


@dataclass(eq=False, slots=True)
class TextBlock:
    """A text node and its context in the DOM.

    Attributes:
        weight: The text length, or 0 if the text is mostly a link.
        path: The elements from the root down to the node itself.
        within: Maps each role and tag on the path to the outermost element that has it.
        doubted: The elements on the path flagged as possible boilerplate, innermost first.
    """

    node: Node
    weight: int
    path: tuple[Node, ...]
    within: dict[str, Node]
    doubted: tuple[Node, ...]

    def is_under(self, tags: frozenset[str]) -> bool:
        return not tags.isdisjoint(self.within)


class ContentCandidates(NamedTuple):
    """Candidate content blocks, and whether the markup declares them as article or main content."""

    blocks: list[TextBlock]
    is_declared: bool

    def without_template(self) -> list[Node]:
        """Return the nodes that make up the main text when there is no template."""
        return [
            block.node for block in _select_main_slots(self.blocks, has_template=False)
        ]


def main_text(root: Node, template: Collection[Node] = ()) -> str:
    """Return the article text in document order, given the page's template text nodes."""
    blocks = _blocks(root)
    slots = _filter_candidates(
        [block for block in blocks if block.node not in template]
    ).blocks
    content_nodes = {
        block.node for block in _select_main_slots(slots, has_template=bool(template))
    }
    content_nodes.update(_find_label_nodes(blocks, content_nodes, template))
    return " ".join(block.node.text for block in blocks if block.node in content_nodes)


def find_content_candidates(
    root: Node, template: Collection[Node] = ()
) -> ContentCandidates:
    """Return the candidate blocks for the main text, excluding the given template text nodes."""
    return _filter_candidates(
        [block for block in _blocks(root) if block.node not in template]
    )


def _blocks(root: Node) -> list[TextBlock]:
    """Collect text blocks, skipping boilerplate elements unless an unclosed one wraps the article."""
    blocks, stack = [], [(root, (), {}, ())]
    while stack:
        node, path, within, flagged = stack.pop()
        if node.role == FURNITURE and not any(map(_is_declared_main, node.walk())):
            continue
        path, within = (*path, node), {node.tag: node, node.role: node, **within}
        flagged = (node, *flagged) if node.doubt else flagged
        if node.text:
            blocks.append(
                TextBlock(
                    node, len(node.text) * (not node.is_link), path, within, flagged
                )
            )
        stack += [(child, path, within, flagged) for child in reversed(node.children)]
    return blocks


def _is_declared_main(node: Node) -> bool:
    return (
        node.role == MAIN
        or node.role == ARTICLE
        and any(n.tag == "h1" for n in node.walk())
    )


def _filter_candidates(slots: list[TextBlock]) -> ContentCandidates:
    exempt = _main_slot_ancestors(slots)
    slots = [
        slot
        for slot in slots
        if not _find_boilerplate_ancestor(slot, exempt, BoilerplateLevel.FURNITURE)
    ]
    headline = _find_headline(slots)
    declared_slots = _find_declared_slots(slots)
    if declared_slots:
        has_headline = any("h1" in slot.within for slot in declared_slots)
        slots = [
            slot
            for slot in slots
            if slot in declared_slots or slot is headline and not has_headline
        ]
    headline_header = headline.within.get(HEADER) if headline else None
    prose_scores = defaultdict(int)
    for slot in slots:
        prose_scores[_find_boilerplate_ancestor(slot, exempt)] += 2 * slot.weight - len(
            slot.node.text
        )

    def is_candidate(slot: TextBlock) -> bool:
        if (ancestor := _find_boilerplate_ancestor(slot, exempt)) and prose_scores[
            ancestor
        ] <= 0:
            return False
        if slot.within.get(ARTICLE):
            return True
        is_menu_entry = slot.node.is_link and slot.node.tag not in ("h1", "p")
        return not is_menu_entry and (
            slot in declared_slots or slot.within.get(HEADER) in (None, headline_header)
        )

    return ContentCandidates(list(filter(is_candidate, slots)), bool(declared_slots))


def _find_boilerplate_ancestor(
    slot: TextBlock,
    exempt: Collection[Node],
    min_level: BoilerplateLevel = BoilerplateLevel.HINTED,
) -> Node | None:
    """Return the innermost non-exempt element on the slot's path flagged ``min_level`` or higher."""
    for node in slot.doubted:
        if node.doubt >= min_level and node not in exempt:
            return node
    return None


def _main_slot_ancestors(slots: list[TextBlock]) -> set[Node]:
    """Return the ancestors of the declared or largest slot, which are exempt from class/id filters."""
    main_slots = [slot for slot in slots if MAIN in slot.within]
    article_headlines = [
        slot for slot in slots if ARTICLE in slot.within and "h1" in slot.within
    ]
    exempt = set()
    for role, role_slots in ((MAIN, main_slots), (ARTICLE, article_headlines)):
        for first_slot in role_slots[:1]:
            exempt.update(
                first_slot.path[: first_slot.path.index(first_slot.within[role]) + 1]
            )

    weights = defaultdict(int)
    paths = {}
    headline_containers = set()
    for slot in slots:
        weights[container := _find_boilerplate_ancestor(slot, exempt)] += slot.weight
        if container:
            paths[container] = slot.path[: slot.path.index(container)]
            headline_containers.update([container] * ("h1" in slot.within))

    def is_main_candidate(container: Node) -> bool:
        if any(
            ancestor.doubt == BoilerplateLevel.REMARK and ancestor not in exempt
            for ancestor in paths[container]
        ):
            return False
        if (
            container in headline_containers
            or container.doubt == BoilerplateLevel.HINTED
        ):
            return weights[container] > max(
                weights[None], 0 if container in headline_containers else _LONG_TEXT
            )
        if container.doubt == BoilerplateLevel.REMARK:
            return container.role == ARTICLE and not weights[None]
        return weights[container] > max(
            _DOMINANCE_RATIO * weights[None], _SHORT_ARTICLE
        )

    if main_container := max(
        filter(is_main_candidate, paths), key=weights.get, default=None
    ):
        exempt.update(paths[main_container], [main_container])
    return exempt


def _find_headline(slots: list[TextBlock]) -> TextBlock | None:
    """Return the last ``h1`` up to the longest text, else the first. Skip links, such as logos."""
    h1_indices = [
        i for i, slot in enumerate(slots) if slot.weight and "h1" in slot.within
    ]
    if not h1_indices:
        return None
    longest_index = max(range(len(slots)), key=lambda i: slots[i].weight)
    return slots[
        max((i for i in h1_indices if i <= longest_index), default=h1_indices[0])
    ]


def _find_declared_slots(slots: list[TextBlock]) -> set[TextBlock]:
    """Return the slots in article or main elements that have a headline, or else enough of the text."""
    for role in (ARTICLE, MAIN):
        headline_containers = {
            slot.within.get(role) for slot in slots if "h1" in slot.within
        } - {None}
        role_slots = {
            slot for slot in slots if slot.within.get(role) in headline_containers
        }
        if role_slots:
            return role_slots
    for role in (ARTICLE, MAIN):
        role_slots = {slot for slot in slots if slot.within.get(role)}
        if _DOMINANCE_RATIO * sum(slot.weight for slot in role_slots) > sum(
            slot.weight for slot in slots
        ):
            return role_slots
    return set()


def _select_main_slots(
    slots: list[TextBlock], has_template: bool
) -> Iterator[TextBlock]:
    """Yield the slots in the subtree with the headline and long texts, plus likely content outside it.

    A template has already removed the boilerplate outside that subtree, so with one, the remaining
    slots are kept unless they are flagged by class or id.
    """
    if all(ARTICLE in slot.within for slot in slots):
        yield from slots
        return
    headline = _find_headline(slots)
    longest_slot = max(slots, key=lambda slot: slot.weight, default=None)
    exempt = set(longest_slot.path if longest_slot else ())
    long_slots = [
        s
        for s in slots
        if s.weight >= _LONG_TEXT and not _find_boilerplate_ancestor(s, exempt)
    ]
    levels = zip(
        *(slot.path[:-1] for slot in [*long_slots, *[headline] * bool(headline)])
    )
    common_path = [
        level[0] for level in takewhile(lambda level: len(set(level)) == 1, levels)
    ]
    body_ancestors = {
        ancestor
        for slot in slots
        if not slot.is_under(HEADING_TAGS)
        for ancestor in slot.path
    }
    content_root = next(
        (node for node in reversed(common_path) if node in body_ancestors), None
    )
    for slot in slots:
        if (
            content_root is None
            or content_root in slot.path
            or slot.within.get(ARTICLE)
        ):
            yield slot
        elif not _find_boilerplate_ancestor(slot, exempt):
            is_adjacent_prose = (
                slot.node.tag in PROSE_TAGS and slot.path[-2] in common_path
            )
            if (
                has_template
                or is_adjacent_prose
                or not headline
                and slot.is_under(PROSE_TAGS)
            ):
                yield slot


def _find_label_nodes(
    blocks: list[TextBlock], content_nodes: set[Node], template: Collection[Node]
) -> list[Node]:
    """Return the template nodes that label the content: its headings and items in its lists."""
    content_blocks = [block for block in blocks if block.node in content_nodes]
    if not content_blocks or not any(
        b.node in template and b.is_under(_LABEL_TAGS) for b in blocks
    ):
        return []
    content_lists = {_find_enclosing_list(block) for block in content_blocks} - {None}
    ancestors = {node for block in content_blocks for node in block.path}
    first_index = blocks.index(content_blocks[0])
    labels, precedes_content = [], False
    for i, block in reversed(list(enumerate(blocks))):
        is_constant = block.node in template and not _find_boilerplate_ancestor(
            block, ancestors
        )
        if is_constant and block.is_under(HEADING_TAGS):
            if precedes_content and (
                i > first_index or block.within.get(ARTICLE) in ancestors
            ):
                labels.append(block.node)
        elif (
            is_constant
            and block.node.tag in _LIST_ITEM_TAGS
            and _find_enclosing_list(block) in content_lists
        ):
            labels.append(block.node)
            precedes_content = True
        else:
            precedes_content = block.node in content_nodes
    return labels


def _find_enclosing_list(block: TextBlock) -> Node | None:
    return next(
        (ancestor for ancestor in reversed(block.path) if ancestor.tag in _LIST_TAGS),
        None,
    )
