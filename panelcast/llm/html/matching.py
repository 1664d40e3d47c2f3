"""Tree alignment using simple tree matching (Yang 1991).

Nodes match only if their tags are equal and their parents match, and sibling order is preserved.
The optimal alignment of two child lists is a weighted longest common subsequence. It maximizes
the number of matching texts and breaks ties by matching classes and ids on their ancestors.
"""

import zlib
from collections import defaultdict
from collections.abc import Container, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import count

import numpy as np

from panelcast.llm.html.dom import Node

_TEXT_SCORE = 1 << 32


@dataclass(eq=False)
class Shape:
    """A node reduced to its tag and ``mark``, a checksum of its text or else of its ``names``."""

    tag: str
    mark: int
    children: list["Shape"]
    origin: Node | int | None
    """The original text node of a page, or the index of a text node in an outline."""

    def __post_init__(self):
        self.identity = hash(
            (self.tag, self.mark, *[child.identity for child in self.children])
        )

    @classmethod
    def of_page(cls, node: Node) -> "Shape":
        children = [cls.of_page(child) for child in node.children]
        return cls(
            node.tag, _node_checksum(node), children, node if node.text else None
        )

    @classmethod
    def of_outline(cls, outline: list) -> "Shape":
        tag, checksum, index, children = outline
        return cls(tag, checksum, [cls.of_outline(child) for child in children], index)

    @cached_property
    def texts(self) -> set[int]:
        """The checksums of all text nodes in this tree."""
        nodes = [self]
        for node in nodes:
            nodes += node.children
        return {node.mark for node in nodes if node.origin is not None}

    def full_score(self) -> int:
        return (
            1 + sum(map(Shape.full_score, self.children))
            if self.children
            else _TEXT_SCORE
        )

    def leading_to(self, checksums: Container[int]) -> "Shape | None":
        """Prune the tree to the branches that end in a text node with one of the given checksums."""
        if self.origin is not None:
            return self if self.mark in checksums else None
        children = [
            pruned for child in self.children if (pruned := child.leading_to(checksums))
        ]
        return Shape(self.tag, self.mark, children, None) if children else None


def build_outline(node: Node, counter: Iterator[int] | None = None) -> list:
    """Serialize a tree as nested ``[tag, checksum, index, children]``, indexing its text nodes."""
    counter = counter or count()
    index = next(counter) if node.text else None
    return [
        node.tag,
        _node_checksum(node),
        index,
        [build_outline(child, counter) for child in node.children],
    ]


def prune_outline(outline: list, keep_indices: Container[int]) -> list:
    """Return an outline containing only the given text nodes and their ancestors."""
    *node_fields, children = outline
    children = [prune_outline(child, keep_indices) for child in children]
    return [
        *node_fields,
        [child for child in children if child[3] or child[2] in keep_indices],
    ]


def find_matching_texts(outline: Shape, page: Shape) -> Iterator[tuple[int, Node]]:
    """Align the trees and yield the outline index and page node of each matching text.

    Branches that share no text with the other tree cannot score, so they are pruned first.
    """
    shared_checksums = outline.texts & page.texts
    stack = (
        [(outline.leading_to(shared_checksums), page.leading_to(shared_checksums))]
        if shared_checksums
        else []
    )
    while stack:
        source, target = stack.pop()
        if source.origin is not None:
            yield source.origin, target.origin
        elif source.identity == target.identity:
            stack += zip(source.children, target.children)
        else:
            stack += _align_siblings(source.children, target.children)[1]


def _score_tree_match(source: Shape, target: Shape) -> int:
    """Return the best alignment score of two trees, or 0 if no text matches at the same path."""
    if source.identity == target.identity:
        return source.full_score()
    if source.tag != target.tag:
        return 0
    children_score = _align_siblings(source.children, target.children)[0]
    return children_score and children_score + (source.mark == target.mark)


def _align_siblings(
    sources: list[Shape], targets: list[Shape]
) -> tuple[int, list[tuple[Shape, Shape]]]:
    """Return the best alignment score of two sibling lists and the matched pairs.

    The common prefix and suffix are part of an optimal alignment, so only the remainder needs
    dynamic programming (DP).
    """
    pairs = []
    for _ in range(2):
        mismatches = (
            i
            for i, (a, b) in enumerate(zip(sources, targets))
            if a.identity != b.identity
        )
        n_equal = next(mismatches, min(len(sources), len(targets)))
        pairs += zip(sources[:n_equal], targets)
        sources, targets = sources[n_equal:][::-1], targets[n_equal:][::-1]
    score = sum(child.full_score() for child, _ in pairs)
    if not sources or not targets:
        return score, pairs

    # Store only two traceback bits per DP cell: whether it exceeds its left and upper neighbours.
    row = np.zeros(len(targets) + 1, np.int64)
    traceback_bits = []
    for weights in _pairwise_scores(sources, targets):
        prev_row, row = row, row.copy()
        row[1:] = np.maximum.accumulate(
            np.maximum(prev_row[1:], prev_row[:-1] + weights)
        )
        traceback_bits.append(
            np.packbits([row[1:] > row[:-1], row[1:] > prev_row[1:]], axis=1)
        )
    col = len(targets) - 1
    for child, bits in zip(reversed(sources), reversed(traceback_bits)):
        exceeds_left, exceeds_upper = np.unpackbits(bits, axis=1)
        while col >= 0 and not exceeds_left[col]:
            col -= 1
        if col >= 0 and exceeds_upper[col]:
            pairs.append((child, targets[col]))
            col -= 1
    return score + int(row[-1]), pairs


def _pairwise_scores(
    sources: list[Shape], targets: list[Shape]
) -> Iterator[np.ndarray]:
    """Yield each source's scores against all targets, comparing only trees that share a text."""
    _, first_indices, inverse_indices = np.unique(
        [target.identity for target in targets], return_index=True, return_inverse=True
    )
    inverted_index = defaultdict(list)
    for shape_id, first_index in enumerate(first_indices):
        for checksum in targets[first_index].texts:
            inverted_index[checksum].append(shape_id)
    for source in sources:
        scores = np.zeros(len(first_indices), np.int64)
        for shape_id in {
            shape_id
            for checksum in source.texts
            for shape_id in inverted_index.get(checksum, ())
        }:
            scores[shape_id] = _score_tree_match(
                source, targets[first_indices[shape_id]]
            )
        yield scores[inverse_indices]


def _node_checksum(node: Node) -> int:
    return zlib.crc32((node.text or node.names).encode())
