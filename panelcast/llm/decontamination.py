"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

A word is a run of digits, ASCII letters and non-ASCII characters, with A-Z lowercased. Each word
is encoded as a short code for the automaton. Indexing every window (word n-gram) of every item
would store each word n times, so items are instead split into *anchors* of half a window, which
guarantees that every window contains a complete anchor. When an anchor matches, the few windows
around it are looked up by hash.
"""

import math
import zlib
from collections.abc import Sequence
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.sql import column, to_aliased_columns
from panelcast.llm.frames import batched_udf, packed, unpack_row, utf8
from panelcast.workspace import materialize

_SPACE = ord(" ")
_NORMALIZATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()
# Each word is encoded as three bytes from disjoint ranges, so matches align with word boundaries.
_CODE_BYTE_OFFSETS = np.array([0, 64, 128], np.uint8)
_BYTES_PER_STATE = 45
_MATCHES_SCHEMA = """struct<n_words: bigint, item_ids: array<string>,
    hit_spans: array<struct<start: bigint, end: bigint, first_word: bigint, n_words: bigint>>>"""


class _BenchmarkIndex(NamedTuple):
    """The anchor automaton, the sorted window ``hashes`` and the ``item_ids`` for each hash."""

    automaton: ahocorasick.Automaton | None
    hashes: np.ndarray
    item_ids: pa.ListArray


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_columns: Sequence[str] = ("text",),
    window: int = 13,
    min_share: Fraction = Fraction(1, 20),
    automaton_bytes: int = 256 << 20,
) -> DataFrame:
    """Flag the words in each document that are covered by a window of a benchmark item.

    A window is ``window`` consecutive words from one of ``item_text_columns``, such as a question
    and its answer. A shorter text forms a single window, and a text without words has none.

    Adds or replaces these columns: ``n_words``; ``n_hit``, the number of matched words;
    ``item_ids``, the sorted distinct ids of the matched items, as strings; ``hit_spans``, the
    maximal runs of matched words with their half-open code point offsets in the original text; and
    ``contaminated``, true when at least one word and at least ``min_share`` of all words match.
    Null texts have no words, and rows are evaluated independently. An item with a null id still
    matches but is omitted from ``item_ids``. An empty benchmark matches nothing, an empty ``docs``
    returns no rows, and long texts are never truncated.

    Documents are scanned once and never shuffled. The benchmark's memory footprint, about 160
    bytes per word, is estimated before it is broadcast. If it exceeds ``automaton_bytes``, the
    benchmark is sharded across several automata with one scan each, which gives the same result.
    """
    if window < 1:
        raise ValueError("A window must have at least one word")
    patterns = materialize(
        _build_anchor_patterns(benchmark, item_id_column, item_text_columns, window)
    )
    n_bytes = patterns.agg(F.sum("n_bytes")).first()[0] or 0
    n_shards = max(1, math.ceil(n_bytes / automaton_bytes))

    df = packed(docs, found=F.lit(None).cast(_MATCHES_SCHEMA))
    text = F.col("row")[text_column].cast("string").cast("binary")
    for shard in range(n_shards):
        shard_patterns = patterns.filter(
            F.pmod(F.xxhash64("anchor"), n_shards) == shard
        )
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            _compile(shard_patterns)
        )
        scan_udf = batched_udf(
            partial(_scan_text, broadcast_index, window), _MATCHES_SCHEMA
        )
        # Truncate the lineage between scans so a worker holds only one automaton in memory.
        df = (materialize(df) if shard else df).withColumn(
            "found", scan_udf(text, "found")
        )

    meets_threshold = (
        f"n_hit * {min_share.denominator} >= n_words * {min_share.numerator}"
    )
    flagged_df = (
        df.select("row", "found.*")
        .withColumn(
            "n_hit",
            F.expr("aggregate(hit_spans, 0L, (sum, span) -> sum + span.n_words)"),
        )
        .withColumn("contaminated", F.expr(f"n_hit > 0 AND {meets_threshold}"))
    )
    return unpack_row(
        flagged_df, "n_words", "n_hit", "item_ids", "hit_spans", "contaminated"
    )


def _build_anchor_patterns(
    benchmark: DataFrame, id_column: str, text_columns: Sequence[str], window: int
) -> DataFrame:
    """Return one row per ``anchor``, with its ``windows`` and their estimated size in bytes."""
    windows_udf = batched_udf(
        partial(_extract_windows, window), "array<struct<anchor: binary, hash: bigint>>"
    )
    texts = benchmark.select(
        column(id_column).cast("string").alias("item_id"),
        F.explode(F.array(*map(utf8, text_columns))).alias("text"),
    )
    id_bytes = "aggregate(item_ids, 12L, (n, id) -> n + 4 + octet_length(id))"
    aggregations = to_aliased_columns(
        windows="collect_list(struct(hash, item_ids))",
        n_bytes=f"{_BYTES_PER_STATE} * length(anchor) + sum({id_bytes})",
    )
    return (
        texts.select("item_id", F.inline(windows_udf("text")))
        .groupBy("anchor", "hash")
        .agg(F.collect_set("item_id").alias("item_ids"))
        .groupBy("anchor")
        .agg(*aggregations)
    )


def _extract_windows(window: int, text: bytes) -> list[tuple[bytes, int]]:
    """Return the first complete anchor and the hash of each window in a text."""
    words = text.translate(_NORMALIZATION_TABLE).split()
    stride = _anchor_length(window)
    if len(words) <= window:
        return [(_encode_words(words), _hash_words(words))] if words else []
    anchors = [
        _encode_words(words[start : start + stride])
        for start in range(0, len(words), stride)
    ]
    starts = range(len(words) - window + 1)
    return [
        (anchors[-(-i // stride)], _hash_words(words[i : i + window])) for i in starts
    ]


def _anchor_length(window: int) -> int:
    return (window + 1) // 2


def _encode_words(words: list[bytes]) -> bytes:
    checksums = np.fromiter(map(zlib.crc32, words), "<u4", len(words))
    return (
        checksums.view(np.uint8).reshape(-1, 4)[:, :3] & 63 | _CODE_BYTE_OFFSETS
    ).tobytes()


def _hash_words(words: list[bytes]) -> int:
    return xxhash.xxh64_intdigest(b" ".join(words)) - (1 << 63)


def _compile(patterns: DataFrame) -> _BenchmarkIndex:
    anchors, windows = patterns.select("anchor", "windows").toArrow().columns
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for anchor in anchors:
        automaton.add_word(anchor.as_py().decode("latin-1"))
    automaton.make_automaton()
    hashes, item_ids = windows.combine_chunks().flatten().sort(by="hash").flatten()
    return _BenchmarkIndex(
        automaton if len(automaton) else None, hashes.to_numpy(), item_ids
    )


def _scan_text(
    broadcast_index: Broadcast, window: int, text: bytes | None, earlier: dict | None
) -> tuple:
    """Return the matches in one text, merged with the matches from ``earlier`` shards."""
    normalized = (text or b"").translate(_NORMALIZATION_TABLE)
    words = normalized.split()
    is_hit = np.zeros(len(words), bool)
    item_ids = set()
    if earlier:
        item_ids.update(earlier["item_ids"])
        for span in earlier["hit_spans"]:
            is_hit[span["first_word"] :][: span["n_words"]] = True
    automaton, hashes, window_item_ids = broadcast_index.value
    if automaton is not None and (
        candidates := _find_candidate_windows(automaton, words, window)
    ):
        candidate_hashes = np.array(
            [_hash_words(words[start:end]) for start, end in candidates]
        )
        bounds = (
            np.searchsorted(hashes, candidate_hashes, side)
            for side in ("left", "right")
        )
        matched_indices = set()
        for (start, end), left, right in zip(candidates, *bounds):
            is_hit[start:end] |= left < right
            matched_indices.update(range(left, right))
        item_ids.update(
            window_item_ids.take(np.fromiter(matched_indices, int))
            .flatten()
            .unique()
            .to_pylist()
        )
    return (
        len(words),
        sorted(item_ids),
        _to_character_spans(normalized, is_hit) if is_hit.any() else [],
    )


def _find_candidate_windows(
    automaton: ahocorasick.Automaton, words: list[bytes], window: int
) -> set:
    """Return candidate word ranges: each matched anchor and the windows that contain it."""
    candidates = set()
    code_size = len(_CODE_BYTE_OFFSETS)
    for last, length in automaton.iter(_encode_words(words).decode("latin-1")):
        start = (last + 1 - length) // code_size
        end = (last + 1) // code_size
        candidates.add((start, end))
        if end - start == _anchor_length(window):
            starts = range(max(end - window, 0), min(start, len(words) - window) + 1)
            candidates.update((i, i + window) for i in starts)
    return candidates


def _to_character_spans(normalized: bytes, is_hit: np.ndarray) -> list[tuple]:
    """Map runs of matched words to code point offsets. Normalization preserves byte offsets."""
    data = np.frombuffer(normalized, np.uint8)
    word_starts, word_ends = _find_runs(data != _SPACE)
    run_starts, run_ends = _find_runs(is_hit)
    continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)
    start, end = (
        offsets - np.searchsorted(continuation_offsets, offsets)
        for offsets in (word_starts[run_starts], word_ends[run_ends - 1])
    )
    return list(
        zip(
            start.tolist(),
            end.tolist(),
            run_starts.tolist(),
            (run_ends - run_starts).tolist(),
        )
    )


def _find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]
