"""Wrapper induction as a Spark job.

Each host's pages are grouped by layout, with one additional group for the whole host. Every text
that occurs in most of a group's stories (distinct articles) is assigned a pivot, a reference page
that contains it. Each page in the group is aligned with the pivots and votes for the nodes whose
text it shares. Nodes with a majority of the votes are constant and form the group's template; the
rest are slots. No task ever loads all of a host's pages at once.
"""

import json
import zlib
from collections.abc import Callable, Hashable, Sequence

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.sql import column
from panelcast.llm.addresses import extract_host
from panelcast.llm.frames import batched_udf, broadcast_if_small, packed, unpack_row
from panelcast.llm.html.content import main_text, find_content_candidates
from panelcast.llm.html.dom import parse
from panelcast.llm.html.layouts import (
    BY_HOST,
    BY_TAGS,
    text_path_hashes,
    layout_signatures,
)
from panelcast.llm.html.matching import (
    Shape,
    find_matching_texts,
    build_outline,
    prune_outline,
)
from panelcast.operators.joins import join_group_facts
from panelcast.workspace import materialize, scratch_tables

_DIGEST_SCHEMA = """struct<
    story: bigint, version: bigint, signatures: array<bigint>, places: array<bigint>, tree: binary
>"""
_MIN_SHARE = 0.5
_CACHED_GROUPS = 1_000


def induce_wrappers(
    pages: DataFrame,
    *,
    url_column: str = "url",
    html_column: str = "html",
    min_share: float = _MIN_SHARE,
) -> DataFrame:
    """Return one row per ``host`` and ``layout`` with its ``wrapper``: JSON trees of constant nodes.

    A pivot node is constant if more than ``min_share`` of the layout's other stories have the same
    text at the same position. Pages without text are ignored. Pages with the same main text count
    as one story, and a page whose declared article mostly matches the pivot's counts as the pivot's
    story, so duplicates do not cause an article to be classified as template. The same applies to a
    page with no declared article if its layout is so rare on the host that all of its pages could
    be versions of one story.
    """
    with scratch_tables(pages.sparkSession) as save:
        return _induce_wrappers(
            save(_compute_digests(_pack_with_host(pages, url_column), html_column)),
            min_share,
        )


def extract_main_text(
    pages: DataFrame,
    wrappers: DataFrame | None = None,
    *,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Add or replace the ``text`` column with each page's article, extracted by template removal.

    Wrappers are induced from ``pages`` unless precomputed ones are given, and each page uses only
    the wrappers for its own four layouts. Character references are decoded, whitespace within a
    block is collapsed, and blocks are joined with a single space in document order. All slots are
    kept regardless of their relative size, and very long pages are not truncated.

    Null HTML yields an empty string. A page whose URL is null or has no host, or that is the only
    page on its host, has no template and is extracted using its markup alone. Duplicate rows and
    other columns are preserved, and empty input yields no rows.
    """
    packed_df = _pack_with_host(pages, url_column)
    html = _html_bytes(html_column)
    signatures_df = packed_df.withColumn(
        "signatures",
        batched_udf(_page_signatures, "array<bigint>")(_html_if_has_host(html)),
    )
    with scratch_tables(pages.sparkSession) as save:
        features_df = (
            save(_compute_digests(packed_df, html_column))
            if wrappers is None
            else signatures_df
        )
        wrappers = (
            _induce_wrappers(features_df, _MIN_SHARE) if wrappers is None else wrappers
        )
        group_counts = features_df.groupBy("host", "signatures").count()
        group_wrappers = (
            group_counts.select(
                _layout_group_key(),
                "count",
                F.explode_outer(_layout_keys()).alias("layout"),
            )
            .join(wrappers, "layout", "left")
            .groupBy("kind", "count")
            .agg(F.sort_array(F.collect_set("wrapper")).alias("wrappers"))
        )
        joined_df = join_group_facts(
            signatures_df.select("row", _layout_group_key()),
            group_wrappers,
            ["kind"],
            "count",
        )
    text = batched_udf(_make_extractor(), "string")("wrappers", html)
    return unpack_row(joined_df.withColumn("text", text), "text")


def _pack_with_host(pages: DataFrame, url_column: str) -> DataFrame:
    return packed(pages, host=extract_host(column(url_column)))


def _html_bytes(html_column: str) -> Column:
    return F.col("row")[html_column].cast("string").cast("binary")


def _html_if_has_host(html: Column) -> Column:
    return F.when(F.isnotnull("host"), html)


def _layout_keys() -> Column:
    return F.transform("signatures", lambda signature: F.xxhash64("host", signature))


def _layout_group_key() -> Column:
    """Return a join key shared by pages with the same host and layout signatures."""
    return F.xxhash64("host", "signatures").alias("kind")


def _compute_digests(packed_df: DataFrame, html_column: str) -> DataFrame:
    digest = batched_udf(_digest_page, _DIGEST_SCHEMA)(
        _html_if_has_host(_html_bytes(html_column))
    )
    digests = packed_df.select("host", digest.alias("digest"))
    return digests.select("host", "digest.*", F.xxhash64("digest.tree").alias("draw"))


def _induce_wrappers(digests: DataFrame, min_share: float) -> DataFrame:
    layout_pages = digests.select(
        "*", F.posexplode(_layout_keys()).alias("level", "layout")
    )
    layout_stats = materialize(
        layout_pages.groupBy("layout", "host", "level")
        .agg(
            F.count("*").alias("n_pages"),
            F.count_distinct("story").alias("n_stories"),
            F.count_distinct("version").alias("n_versions"),
        )
        .filter("n_versions > 1")
    )
    pivots = materialize(
        _select_pivots(layout_pages, layout_stats, min_share).join(
            layout_stats, "layout"
        )
    )
    tree = F.col("trees")[F.col("pivot")]
    return materialize(
        _find_constant_nodes(layout_pages, pivots, min_share)
        .join(pivots, "layout")
        .withColumn("template", batched_udf(_build_template, "string")(tree, "nodes"))
        .groupBy("host", "layout")
        .agg(
            F.array_join(F.sort_array(F.collect_set("template")), ",").alias("wrapper")
        )
        .withColumn("wrapper", F.concat(F.lit("["), "wrapper", F.lit("]")))
    )


def _select_pivots(
    layout_pages: DataFrame, layout_stats: DataFrame, min_share: float
) -> DataFrame:
    """Return, per ``layout``, the ``trees`` of pages that together cover all of its frequent texts.

    Each text selects the page with the lowest hash that contains it, so most texts select the same
    few pages.
    """
    pivot_keys = (
        layout_pages.groupBy("layout", "story")
        .agg(F.min(F.struct("draw", "places")).alias("first"))
        .select("layout", "first.draw", F.explode("first.places").alias("place"))
        .groupBy("layout", "place")
        .agg(F.count("*").alias("n_holders"), F.min("draw").alias("draw"))
        .transform(
            join_group_facts,
            layout_stats.select("layout", "n_stories"),
            ["layout"],
            "n_stories",
        )
        .filter(F.col("n_holders") > min_share * F.col("n_stories"))
        .select("layout", "draw")
        .distinct()
    )
    return (
        layout_pages.join(broadcast_if_small(pivot_keys), ["layout", "draw"])
        .groupBy("layout")
        .agg(F.sort_array(F.collect_set("tree")).alias("trees"))
    )


def _find_constant_nodes(
    layout_pages: DataFrame, pivots: DataFrame, min_share: float
) -> DataFrame:
    """Return, per ``layout`` and ``pivot``, the ``nodes`` with more than ``min_share`` of the votes."""
    is_rare_expr = f"level != {BY_HOST} AND if(level = {BY_TAGS}, n_versions, n_stories) <= 2 AS is_rare"
    layout_pivots = pivots.selectExpr("layout", "trees", "n_pages", is_rare_expr)
    vote_udf = batched_udf(_make_voter(), "array<array<int>>")
    votes = materialize(
        join_group_facts(
            layout_pages.select("layout", "story", "tree"),
            layout_pivots,
            ["layout"],
            "n_pages",
        )
        .select("layout", "story", vote_udf("trees", "tree", "is_rare").alias("agreed"))
        .select("layout", "story", F.posexplode_outer("agreed").alias("pivot", "nodes"))
        .filter("nodes IS NOT NULL")
        .distinct()
    )
    voter_counts = votes.groupBy("layout", "pivot").agg(F.count("*").alias("n_voters"))
    return (
        votes.select("layout", "pivot", F.explode("nodes").alias("node"))
        .groupBy("layout", "pivot", "node")
        .count()
        .join(voter_counts, ["layout", "pivot"])
        .filter(F.col("count") > min_share * F.col("n_voters"))
        .groupBy("layout", "pivot")
        .agg(F.collect_list("node").alias("nodes"))
    )


def _memoize(decode: Callable, capacity: int) -> Callable:
    """Cache ``decode`` so that recurring values are decoded once per task instead of once per row."""
    cache = {}

    def cached_decode(value: Hashable) -> object:
        if value not in cache:
            if len(cache) == capacity:
                cache.clear()
            cache[value] = decode(value)
        return cache[value]

    return cached_decode


def _make_voter() -> Callable:
    """Build the voting function. A page's rows are consecutive, so its tree is decoded only once."""
    decode_pivots = _memoize(_decode_pivot_shapes, _CACHED_GROUPS)
    decode_page = _memoize(_decode_page_shape, 1)
    return lambda trees, tree, is_rare: _compute_votes(
        decode_pivots(tuple(trees)), *decode_page(tree), is_rare
    )


def _make_extractor() -> Callable:
    get_templates = _memoize(_load_templates, _CACHED_GROUPS)
    return lambda wrappers, html: _extract_text(get_templates(tuple(wrappers)), html)


def _digest_page(html: bytes | None) -> tuple | None:
    """Compute all features needed for induction in a single parse, or None if the page has no text.

    The serialized tree holds the page's outline, the length of each candidate content text, and
    whether the markup declares the content.
    """
    root = parse(html or b"")
    text_nodes = [node for node in root.walk() if node.text]
    if not text_nodes:
        return None
    candidates = find_content_candidates(root)
    content_nodes = {slot.node for slot in candidates.blocks}
    is_declared = candidates.is_declared
    # Apparent content may turn out to be template, and a flagged element may be the real main slot.
    fallback_nodes = (
        []
        if is_declared
        else [slot.node for slot in find_content_candidates(root, content_nodes).blocks]
    )
    content_nodes.update(fallback_nodes)
    tree = [
        build_outline(root),
        [len(node.text) * (node in content_nodes) for node in text_nodes],
        is_declared,
    ]
    story_hash, version_hash = (
        xxhash.xxh64_intdigest(" ".join(node.text for node in nodes).encode()) >> 1
        for nodes in (
            candidates.without_template() + fallback_nodes,
            filter(content_nodes.__contains__, text_nodes),
        )
    )
    compressed_tree = zlib.compress(json.dumps(tree).encode(), 1)
    return (
        story_hash,
        version_hash,
        layout_signatures(root),
        sorted(set(text_path_hashes(root))),
        compressed_tree,
    )


def _decode_tree(tree: bytes) -> list:
    return json.loads(zlib.decompress(tree))


def _decode_page_shape(tree: bytes) -> tuple[Shape, list[int], bool]:
    outline, text_lengths, is_declared = _decode_tree(tree)
    return Shape.of_outline(outline), text_lengths, is_declared


def _decode_pivot_shapes(trees: Sequence[bytes]) -> list[Shape]:
    return [_decode_page_shape(tree)[0] for tree in trees]


def _compute_votes(
    pivots: list[Shape],
    page: Shape,
    text_lengths: list[int],
    is_declared: bool,
    is_rare: bool,
) -> list[list[int] | None]:
    """Return, per pivot, the node indices the page shares, or None if it duplicates that pivot."""
    votes, content_length = [], sum(text_lengths)
    for pivot in pivots:
        matches = dict(find_matching_texts(pivot, page))
        shared_length = sum(text_lengths[index] for index in matches.values())
        is_duplicate = (
            shared_length == content_length
            or (is_declared or is_rare)
            and 2 * shared_length > content_length
        )
        votes.append(None if is_duplicate else sorted(matches))
    return votes


def _build_template(tree: bytes, nodes: list[int]) -> str:
    return json.dumps(prune_outline(_decode_tree(tree)[0], set(nodes)))


def _page_signatures(html: bytes | None) -> list[int] | None:
    root = parse(html or b"")
    return layout_signatures(root) if any(node.text for node in root.walk()) else None


def _load_templates(wrappers: Sequence[str]) -> list[Shape]:
    shapes = (
        Shape.of_outline(outline)
        for wrapper in wrappers
        for outline in json.loads(wrapper)
    )
    return list({shape.identity: shape for shape in shapes}.values())


def _extract_text(templates: list[Shape], html: bytes | None) -> str:
    root = parse(html or b"")
    page = Shape.of_page(root)
    return main_text(
        root,
        {node for shape in templates for _, node in find_matching_texts(shape, page)},
    )
