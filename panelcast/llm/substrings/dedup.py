"""Substring deduplication in five grouped passes over document blocks and suffix array shards.

1. Each block emits the anchors (minimizers) of its windows.
2. Each shard counts its anchors. A window with a unique anchor cannot be a duplicate and is not
   sorted.
3. Each block sends the remaining windows, grouped into segments, to the shard for their anchor.
4. Each shard sorts its suffixes with the difference cover algorithm, compares adjacent prefixes,
   and reports which windows also occur in a document with a smaller id.
5. Each block removes those windows from its documents.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from panelcast.functions.sql import column
from panelcast.llm.frames import utf8
from panelcast.llm.substrings import parcels, pieces
from panelcast.llm.substrings.difference_cover import find_first_owners
from panelcast.llm.substrings.parcels import (
    Message,
    partition_by_receiver,
    serialize_messages,
    deserialize_messages,
    groups,
)
from panelcast.llm.substrings.segments import (
    MAX_WINDOWS,
    DocumentBlock,
    Segments,
    content_hashes,
    coverage_mask,
    members,
    find_representatives,
    row_width,
)
from panelcast.workspace import get_full_parallelism

_DEDUPED_CHUNKS_SCHEMA = (
    "id bigint, n_bytes bigint, digest binary, offset int, "
    "removed array<struct<start:bigint,end:bigint>>, kept binary"
)
_OCCURRENCE_INDEX_ID = -1
"""Sentinel sender id for the rows that record where each segment occurs in its block."""
_SINGLE, _SHARED, _HOT = range(3)
_SEGMENTS_PER_BATCH = 1 << 19
_LANES = 64
"""Number of independently sorted sub-partitions per shard, sized to fit in the CPU cache."""


def remove_repeated_substrings(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    length: int = 50,
    block_bytes: int = 8 << 20,
    hot_count: int = 50_000,
    max_tasks: int = 100_000,
) -> DataFrame:
    """Remove every ``length``-byte substring that also occurs in a document with a smaller id.

    Returns one row per document with its integer ``id``, ``n_bytes``, the maximal ``removed`` spans
    as half-open byte ranges, and the ``kept`` bytes. Texts are encoded as UTF-8, and a removal may
    split a multi-byte character. Substrings are matched against the original input, never cross
    document boundaries, and are compared byte for byte; hashes are used only for routing.

    Null text is treated as empty. Rows with the same id, including duplicate rows, are not
    deduplicated against each other, and null ids sort last. Other columns are ignored, and empty
    input returns no rows.

    Each task holds one block or shard of about ``block_bytes``, so the task count scales with the
    corpus. Beyond ``max_tasks``, each task processes several sequentially. Texts larger than a
    quarter of a block are split into overlapping chunks, which does not affect the result. To avoid
    shard skew from duplicates or common phrases, identical segments are sent once per block, and
    windows whose anchor occurs more than ``hot_count`` times are partitioned by their full content.
    """
    if length < 1:
        raise ValueError("The length must be at least one byte")
    texts = docs.select(
        column(id_column).cast("long").alias("id"), utf8(text_column).alias("text")
    )
    total_bytes, max_text_bytes = texts.agg(
        F.sum(F.length("text") + 8), F.max(F.length("text"))
    ).first()
    n_groups = max(
        get_full_parallelism(docs.sparkSession),
        math.ceil((total_bytes or 0) / block_bytes),
    )
    chunk_bytes = max(block_bytes // 4, length)
    passes = _DedupPasses(length, n_groups, hot_count, chunk_bytes)

    def repartition_and_group(
        df: DataFrame, key_column: str = "receiver"
    ) -> GroupedData:
        return df.repartitionById(min(n_groups, max_tasks), key_column).groupBy(
            key_column
        )

    def cogroup_with_blocks(df: DataFrame, func: Callable, schema: str) -> DataFrame:
        return blocks.cogroup(repartition_and_group(df)).applyInArrow(
            lambda a, b: func(a, b), schema
        )

    block_id = F.pmod(F.xxhash64("id", "offset", "text"), n_groups).cast("int")
    chunks = pieces.split(texts, chunk_bytes, length - 1).withColumn("block", block_id)
    blocks = repartition_and_group(chunks, "block")
    anchors = blocks.applyInArrow(
        lambda rows: passes.announce(rows), parcels.MESSAGE_SCHEMA
    )
    anchor_kinds = repartition_and_group(anchors).applyInArrow(
        lambda rows: passes.count(rows), parcels.MESSAGE_SCHEMA
    )
    segments = cogroup_with_blocks(anchor_kinds, passes.send, parcels.MESSAGE_SCHEMA)
    repeats = repartition_and_group(segments).applyInArrow(
        lambda rows: passes.sort(rows), parcels.MESSAGE_SCHEMA
    )
    deduped_chunks = cogroup_with_blocks(repeats, passes.cut, _DEDUPED_CHUNKS_SCHEMA)
    is_unsplit = F.col("digest").isNull()
    unsplit_docs = deduped_chunks.filter(is_unsplit).drop("digest", "offset")
    if (max_text_bytes or 0) <= chunk_bytes:
        return unsplit_docs
    return unsplit_docs.unionByName(
        pieces.reassemble_texts(deduped_chunks.filter(~is_unsplit))
    )


@dataclass(frozen=True)
class _DedupPasses:
    """Task logic for each pass, applied to one of the ``n_groups`` blocks or ``n_groups`` shards."""

    length: int
    n_groups: int
    hot_count: int
    piece_bytes: int

    def announce(self, docs: pa.Table) -> pa.Table:
        anchors = DocumentBlock(docs, self.length).segments().anchor
        tokens, counts = np.unique(self._tokens(anchors), return_counts=True)
        anchor_keys = tokens.astype(np.uint32)
        counts = counts.astype(np.uint32)
        return serialize_messages(
            partition_by_receiver(
                tokens >> 32, docs["block"][0].as_py(), anchor_keys, counts
            )
        )

    def count(self, messages: pa.Table) -> pa.Table:
        block_ids, anchor_keys, counts = deserialize_messages(
            messages, np.uint32, np.uint32
        )
        anchor_idx = np.unique(anchor_keys, return_inverse=True)[1]
        totals = np.bincount(anchor_idx, counts)
        anchor_kinds = np.select(
            [totals == 1, totals <= self.hot_count], [_SINGLE, _SHARED], _HOT
        )
        shard_id = messages["receiver"][0].as_py()
        return serialize_messages(
            partition_by_receiver(
                block_ids, shard_id, anchor_kinds.astype(np.uint8)[anchor_idx]
            )
        )

    def send(self, docs: pa.Table, messages: pa.Table) -> pa.Table:
        return serialize_messages(
            self._segment_parcels(docs, messages) if len(messages) else ()
        )

    def sort(self, messages: pa.Table) -> pa.Table:
        occurrence_index, received = _split_occurrence_index(messages)
        content_dtype = (np.uint8, row_width(self.length))
        block_ids, segment_ids, lanes, contents, counts, doc_ids = deserialize_messages(
            received, np.uint32, np.uint8, content_dtype, np.uint8, np.int64
        )
        masks = np.zeros(len(block_ids), np.uint32)
        for _, lane_idx in groups(lanes):
            masks[lane_idx] = self._repeat_masks(
                contents[lane_idx], counts[lane_idx], doc_ids[lane_idx]
            )
        shard_id = messages["receiver"][0].as_py()
        has_repeat = masks != 0
        responses = serialize_messages(
            partition_by_receiver(
                block_ids[has_repeat],
                shard_id,
                segment_ids[has_repeat],
                masks[has_repeat],
            )
        )
        return pa.concat_tables([occurrence_index.cast(responses.schema), responses])

    def cut(self, docs: pa.Table, messages: pa.Table) -> pa.Table:
        block = DocumentBlock(docs, self.length)
        is_repeat = _find_repeated_windows(len(block.text), messages)
        removed = []
        kept = []
        bounds = block.bounds.tolist()
        for doc_start, doc_end, offset in zip(
            bounds, bounds[1:], block.docs["offset"].to_pylist()
        ):
            text, chunk_start = block.text[doc_start:doc_end], min(
                offset, self.length - 1
            )
            chunk_end, shift = chunk_start + self.piece_bytes, offset - chunk_start
            edges = self._span_edges(
                is_repeat[doc_start:doc_end], chunk_start, chunk_end
            )
            spans = zip(edges[::2], edges[1::2])
            removed.append(
                [(start + shift, end + shift) for start, end in spans if start < end]
            )
            kept_spans = zip([chunk_start, *edges[1::2]], [*edges[::2], chunk_end])
            kept.append(b"".join(text[start:end] for start, end in kept_spans))
        span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
        return (
            block.docs.select(["id", "n_bytes", "digest", "offset"])
            .append_column("removed", pa.array(removed, pa.list_(span_type)))
            .append_column("kept", pa.array(kept, pa.binary()))
        )

    def _shards(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 32).astype(np.int64) % self.n_groups

    def _tokens(self, anchors: np.ndarray) -> np.ndarray:
        """Pack each anchor's shard id and low 32 bits. Collisions only cause extra sorting."""
        return self._shards(anchors) << 32 | anchors.astype(np.uint32)

    def _segment_parcels(self, docs: pa.Table, messages: pa.Table) -> Iterator[Message]:
        """Yield the deduplicated segments for each shard, plus the block's occurrence index."""
        block_id = docs["block"][0].as_py()
        block = DocumentBlock(docs, self.length)
        segments = block.segments()
        token_idx = np.unique(self._tokens(segments.anchor), return_inverse=True)[1]
        anchor_kinds = deserialize_messages(messages, np.uint8)[1][token_idx]
        n_sent = 0
        for batch, is_hot in _iter_segment_batches(segments, anchor_kinds):
            contents = block.contents(batch)
            doc_ids = block.holders(batch)
            counts = batch.count.astype(np.uint8)
            representatives = find_representatives(contents, counts, doc_ids)
            unique_idx, inverse = np.unique(representatives, return_inverse=True)
            is_duplicate = doc_ids > doc_ids[representatives]
            yield block_id, _OCCURRENCE_INDEX_ID, (
                batch.start,
                counts * is_duplicate,
                n_sent + inverse,
            )
            hashes = (
                content_hashes(contents[unique_idx])
                if is_hot
                else batch.anchor[unique_idx]
            )
            yield from partition_by_receiver(
                self._shards(hashes),
                block_id,
                np.arange(n_sent, n_sent + len(unique_idx), dtype=np.uint32),
                (hashes % _LANES).astype(np.uint8),
                contents[unique_idx],
                counts[unique_idx],
                doc_ids[unique_idx],
            )
            n_sent += len(unique_idx)

    def _repeat_masks(
        self, contents: np.ndarray, counts: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Return a bitmask per segment of the windows that occur in a document with a smaller id."""
        representatives = find_representatives(contents, counts, doc_ids)
        unique_idx, inverse = np.unique(representatives, return_inverse=True)
        sizes = counts[unique_idx].astype(np.int64)
        text = contents[unique_idx][
            coverage_mask(sizes, self.length, contents.shape[1])
        ]
        segment_idx = members(sizes)[0]
        starts = np.arange(len(segment_idx)) + segment_idx * (self.length - 1)
        min_doc_ids = find_first_owners(
            text, starts, doc_ids[unique_idx][segment_idx], self.length
        )

        segment_idx, window_idx = members(counts)
        is_repeat = (
            min_doc_ids[(np.cumsum(sizes) - sizes)[inverse][segment_idx] + window_idx]
            < doc_ids[segment_idx]
        )
        return np.bincount(segment_idx, is_repeat << window_idx, len(counts))

    def _span_edges(self, is_repeat: np.ndarray, low: int, high: int) -> list[int]:
        """Merge repeated windows into spans, as alternating starts and ends clipped to the bounds."""
        starts = np.flatnonzero(is_repeat)
        if not len(starts):
            return []
        breaks = np.flatnonzero(np.diff(starts) > self.length)
        inner_edges = np.column_stack(
            [starts[breaks] + self.length, starts[breaks + 1]]
        )
        edges = np.concatenate(
            [starts[:1], inner_edges.ravel(), starts[-1:] + self.length]
        )
        return edges.clip(low, high).tolist()


def _iter_segment_batches(
    segments: Segments, anchor_kinds: np.ndarray
) -> Iterator[tuple[Segments, bool]]:
    """Yield bounded batches of shared segments, then of hot segments split into single windows."""
    shared = segments.take(anchor_kinds == _SHARED)
    hot = segments.take(anchor_kinds == _HOT)
    for offset in range(0, len(shared.start), _SEGMENTS_PER_BATCH):
        yield shared.take(slice(offset, offset + _SEGMENTS_PER_BATCH)), False
    hot_batch_size = _SEGMENTS_PER_BATCH // MAX_WINDOWS
    for offset in range(0, len(hot.start), hot_batch_size):
        yield hot.take(slice(offset, offset + hot_batch_size)).split(1), True


def _split_occurrence_index(messages: pa.Table) -> tuple[pa.Table, pa.Table]:
    is_index_row = pc.equal(messages["sender"], _OCCURRENCE_INDEX_ID)
    return messages.filter(is_index_row), messages.filter(pc.invert(is_index_row))


def _find_repeated_windows(n_bytes: int, messages: pa.Table) -> np.ndarray:
    """Flag repeated window starts by applying the shards' bitmasks to the occurrence index."""
    occurrence_index, received = _split_occurrence_index(messages)
    _, starts, n_local_repeats, segment_ids = deserialize_messages(
        occurrence_index, np.int64, np.uint8, np.int64
    )
    _, matched_ids, matched_masks = deserialize_messages(received, np.uint32, np.uint32)
    masks_by_id = np.zeros(len(starts), np.uint32)
    masks_by_id[matched_ids] = matched_masks
    masks = masks_by_id[segment_ids] | (np.uint32(1) << n_local_repeats) - 1
    is_repeat = np.zeros(n_bytes, bool)
    for window_idx in range(MAX_WINDOWS):
        is_repeat[starts[masks >> window_idx & 1 == 1] + window_idx] = True
    return is_repeat
