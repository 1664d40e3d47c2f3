"""Feature hashing of character n-grams, and bucket counts per label."""

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

_SPACE = ord(" ")
_FOLDED_PLANES = 3
_CHARACTERS_PER_CHUNK = 1 << 16
_CELLS_PER_SLICE = 1 << 14
_SLICES_SCHEMA = "first bigint, cells binary"
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def build_folding_table(categories: str) -> np.ndarray:
    """Build a case-folding lookup table indexed by code point.

    A character maps to its lowercase form if its Unicode category starts with a letter in
    ``categories``, and to a space otherwise. Code points beyond the table are rare symbols, and
    are clipped to its last entry, which is a space.
    """
    characters = map(chr, range(_FOLDED_PLANES << 16))
    folded = (
        c.lower()[0] if unicodedata.category(c)[0] in categories else " "
        for c in characters
    )
    return np.fromiter(map(ord, folded), np.uint32)


@dataclass(frozen=True)
class NgramHasher:
    """Hashes the case-folded n-grams of the given ``orders`` into ``2 ** bits`` buckets."""

    orders: range
    bits: int
    folding: np.ndarray = field(repr=False)

    @property
    def n_buckets(self) -> int:
        return 1 << self.bits

    def characters(self, text: bytes) -> np.ndarray:
        """Return the case-folded code points of a UTF-8 text.

        Words are separated and surrounded by single spaces. Text with no words gives an empty array.
        """
        padded = f" {text.decode(errors='replace')} ".encode("utf-32-le")
        code_points = self.folding.take(np.frombuffer(padded, np.uint32), mode="clip")
        in_word = code_points != _SPACE
        keep_mask = np.concatenate([[in_word.any()], in_word[1:] | in_word[:-1]])
        return code_points.compress(keep_mask)

    def buckets(self, characters: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(order, bucket indices)`` for each n-gram order in each chunk of the text."""
        for start in range(0, len(characters), _CHARACTERS_PER_CHUNK):
            chunk = characters[start : start + _CHARACTERS_PER_CHUNK + self.orders[-1]]
            hashes = np.zeros(len(chunk) + 1, np.uint32)
            for order in range(1, self.orders.stop):
                hashes = (hashes[:-1] ^ chunk[order - 1 :]) * _HASH_MULTIPLIER
                if order in self.orders:
                    yield order, hashes[:_CHARACTERS_PER_CHUNK] >> (32 - self.bits)


def count_buckets(
    examples: DataFrame,
    extract_buckets: Callable[[bytes], Iterable[np.ndarray]],
    n_labels: int,
    n_buckets: int,
) -> np.ndarray:
    """Count bucket occurrences per ``label`` in a DataFrame with a binary ``text`` column.

    Each task pre-aggregates its partition and shuffles only the non-zero slices of its count
    matrix. Only the summed matrix is collected to the driver.
    """
    counts = np.zeros((n_labels, n_buckets), np.int64)
    summed_slices = (
        examples.select("label", "text")
        .mapInArrow(
            partial(_count_partition, extract_buckets, counts.shape), _SLICES_SCHEMA
        )
        .groupBy("first")
        .applyInArrow(_sum_slices, _SLICES_SCHEMA)
    )
    for offset, cells in summed_slices.collect():
        values = _decompress_counts(cells)
        counts.reshape(-1)[offset : offset + len(values)] = values
    return counts


def _count_partition(
    extract_buckets: Callable, shape: tuple[int, int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(shape, np.int64)
    for batch in batches:
        for label, text in zip(batch["label"].to_pylist(), batch["text"]):
            for buckets in extract_buckets(text.as_py()):
                np.add.at(counts[label], buckets, 1)
    for offset in range(0, counts.size, _CELLS_PER_SLICE):
        if (cells := counts.reshape(-1)[offset : offset + _CELLS_PER_SLICE]).any():
            yield pa.record_batch(
                {"first": [offset], "cells": [zstandard.compress(cells, 1)]}
            )


def _sum_slices(slices: pa.Table) -> pa.Table:
    total = sum(map(_decompress_counts, slices["cells"].to_pylist()))
    return pa.table(
        {"first": slices["first"][:1], "cells": [zstandard.compress(total, 1)]}
    )


def _decompress_counts(cells: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(cells), np.int64)
