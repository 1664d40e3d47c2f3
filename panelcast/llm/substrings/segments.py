"""Split a block of documents into segments so that identical windows are routed to the same shard.

A window's *anchor* is its minimizer: the minimum hash over its substrings of a fixed, shorter
length (Schleimer, Wilkerson and Aiken 2003, "Winnowing"). Identical windows have the same anchor.
Consecutive windows usually share an anchor too, and are shuffled together as one *segment*.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

MAX_WINDOWS = 23
"""Maximum number of windows per segment. Their repeat flags must fit in a 32-bit mask."""

_POSITIONS_PER_CHUNK = 1 << 15
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class Segments(NamedTuple):
    """Runs of ``count`` consecutive windows that share an ``anchor``, at block offset ``start``."""

    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> "Segments":
        return Segments(*(values[indexer] for values in self))

    def split(self, max_windows: int) -> "Segments":
        """Split the segments so that each has at most ``max_windows`` windows."""
        parent_idx, part_idx = members(-(-self.count // max_windows))
        start, count, anchor = self.take(parent_idx)
        return Segments(
            start + part_idx * max_windows,
            np.minimum(count - part_idx * max_windows, max_windows),
            anchor,
        )


class DocumentBlock:
    """Documents concatenated in a deterministic order, so byte offsets are stable across passes."""

    def __init__(self, docs: pa.Table, length: int):
        self.docs = docs.sort_by([("id", "ascending"), ("text", "ascending")])
        self.length = length
        self.width = row_width(length)
        texts = self.docs["text"]
        self.text = np.frombuffer(
            b"".join([*texts.to_pylist(), bytes(self.width)]), np.uint8
        )
        self.bounds = np.concatenate(
            [[0], np.cumsum(pc.binary_length(texts).to_numpy())]
        )
        self._holders = self.docs["id"].fill_null(np.iinfo(np.int64).max).to_numpy()

    def segments(self) -> Segments:
        """Return segments covering every window that does not cross a document boundary."""
        n_bytes = int(self.bounds[-1])
        start_limits = np.maximum(self.bounds[1:] - self.length + 1, self.bounds[:-1])
        is_boundary = np.zeros(n_bytes + 1, bool)
        is_boundary[self.bounds] = is_boundary[start_limits] = is_boundary[
            ::_POSITIONS_PER_CHUNK
        ] = True
        starts = [np.empty(0, np.int64)]
        anchors = [np.empty(0, np.uint64)]
        for chunk_start in range(0, n_bytes, _POSITIONS_PER_CHUNK):
            chunk_end = min(chunk_start + _POSITIONS_PER_CHUNK, n_bytes)
            minimizers = _compute_minimizers(
                self.text[chunk_start : chunk_end + self.length - 1], self.length
            )
            is_boundary[chunk_start + 1 : chunk_end] |= (
                minimizers[1:] != minimizers[:-1]
            )
            boundaries = np.flatnonzero(is_boundary[chunk_start:chunk_end])
            starts.append(chunk_start + boundaries)
            anchors.append(_mix_bits(minimizers[boundaries]))
        run_starts = np.concatenate(starts)
        runs = Segments(
            run_starts, np.diff(run_starts, append=n_bytes), np.concatenate(anchors)
        )
        return runs.take(run_starts < start_limits[self._doc_at(run_starts)]).split(
            MAX_WINDOWS
        )

    def holders(self, segments: Segments) -> np.ndarray:
        """Return the id of the document containing each segment."""
        return self._holders[self._doc_at(segments.start)]

    def contents(self, segments: Segments) -> np.ndarray:
        """Return each segment's bytes as a zero-padded row."""
        rows = sliding_window_view(self.text, self.width)[segments.start]
        return rows * coverage_mask(segments.count, self.length, self.width)

    def _doc_at(self, offsets: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, offsets, side="right") - 1


def row_width(length: int) -> int:
    """Return the maximum segment size in bytes, rounded up to whole 64-bit words."""
    return 8 * -(-(length + MAX_WINDOWS - 1) // 8)


def coverage_mask(counts: np.ndarray, length: int, width: int) -> np.ndarray:
    """Return a boolean mask of the bytes in each padded row that are covered by its windows."""
    return (np.arange(width) < np.arange(MAX_WINDOWS + 1)[:, None] + length - 1)[counts]


def members(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and its position within the group."""
    group_idx = np.repeat(np.arange(len(sizes)), sizes)
    return (
        group_idx,
        np.arange(len(group_idx))
        - (np.cumsum(sizes, dtype=np.int64) - sizes)[group_idx],
    )


def content_hashes(contents: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each padded row."""
    hashes = np.zeros(len(contents), np.uint64)
    for word in contents.view(np.uint64).T:
        hashes = _mix_bits(hashes + word)
    return hashes


def find_representatives(
    contents: np.ndarray, counts: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    """Map each segment to the index of an identical segment with the same or a smaller document id.

    Hashes are used only for sorting and equality is checked on the bytes, so a hash collision only
    means that fewer segments are merged.
    """
    order = np.lexsort((doc_ids, content_hashes(contents)))
    words = contents.view(np.uint64)[order]
    counts = counts[order]
    is_run_start = np.ones(len(order), bool)
    is_run_start[1:] = (words[1:] != words[:-1]).any(axis=1) | (
        counts[1:] != counts[:-1]
    )
    representatives = np.empty_like(order)
    representatives[order] = order[is_run_start][np.cumsum(is_run_start) - 1]
    return representatives


def _compute_minimizers(text: np.ndarray, length: int) -> np.ndarray:
    """Return each window's minimizer, building the k-gram hashes and sliding minima by doubling."""
    hashes = _mix_bits(text.astype(np.uint64) + 1)
    kgram_length = 1
    while 3 * kgram_length <= length:
        hashes = (
            hashes[:-kgram_length] * (_GOLDEN_RATIO + np.uint64(2 * kgram_length))
            + hashes[kgram_length:]
        )
        kgram_length *= 2
    n_covered, n_kgrams = 1, length - kgram_length + 1
    while n_covered < n_kgrams:
        step = min(n_covered, n_kgrams - n_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_covered += step
    return hashes


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = values * _GOLDEN_RATIO
    return values ^ (values >> np.uint64(29))
