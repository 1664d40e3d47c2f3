"""Hashes for grouping a host's pages by layout and identifying text by its DOM path."""

import zlib
from collections.abc import Iterator

import xxhash

from panelcast.llm.html.content import PROSE_TAGS
from panelcast.llm.html.dom import Node

BY_HOST, BY_SLOT, BY_TAGS, BY_NAMES = range(4)

_ARTICLE_BODY_TAGS = PROSE_TAGS | {"dd", "dt", "figcaption", "li"}


def layout_signatures(root: Node) -> list[int]:
    """Return a page's four layout signatures, from coarsest to finest.

    They match, in order: all pages; pages with the same path to most of their text; pages with the
    same set of tag paths; and pages whose classes and ids also match. Paragraphs, lists and other
    prose elements vary between articles, so they only count if they have a class, id or role.
    """
    named_paths = set(_iter_tag_paths(root, ()))
    tag_paths = {tuple(tag for tag, _ in path) for path in named_paths}
    levels = enumerate(
        [[], _find_dominant_path(root)[1], sorted(tag_paths), sorted(named_paths)]
    )
    return [xxhash.xxh64_intdigest(ascii(level).encode()) >> 1 for level in levels]


def text_path_hashes(node: Node, parent_hash: int = 0) -> Iterator[int]:
    """Yield a hash of each text and its tag path. Texts that can be aligned have equal hashes."""
    path_hash = zlib.crc32(f"<{node.tag}>".encode(), parent_hash)
    if node.text:
        yield zlib.crc32(node.text.encode(), path_hash)
    for child in node.children:
        yield from text_path_hashes(child, path_hash)


def _find_dominant_path(node: Node) -> tuple[int, list[str]]:
    """Return the non-link text length and the tag path to the prose via each largest child."""
    child_results = [_find_dominant_path(child) for child in node.children]
    tags = (
        []
        if node.tag in _ARTICLE_BODY_TAGS
        else [node.tag, *max(child_results, default=(0, []))[1]]
    )
    return (
        len(node.text) * (not node.is_link) + sum(size for size, _ in child_results),
        tags,
    )


def _iter_tag_paths(node: Node, parent_path: tuple) -> Iterator[tuple]:
    for child in node.children:
        path = (*parent_path, (child.tag, child.names))
        if child.names or child.tag not in _ARTICLE_BODY_TAGS:
            yield path
        yield from _iter_tag_paths(child, path)
