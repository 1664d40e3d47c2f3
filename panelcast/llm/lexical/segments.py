"""Build *segments*: small inverted indexes, each covering a consecutive batch of documents.

A term is a run of digits, ASCII letters and non-ASCII characters, with A-Z lowercased.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEGMENT_SCHEMA = """ids array<bigint>, lengths array<int>, terms array<binary>, n_holders array<int>,
    holders array<smallint>, repeats array<int>"""
"""``holders`` stores the posting lists, concatenated in term order, as indices into ``ids``."""

TERM_BITMAP_BITS = 1 << 24

_MAX_SEGMENT_DOCUMENTS = 1 << 14
_NORMALIZATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()


def distinct_terms(text: bytes) -> list[bytes]:
    return sorted(set(text.translate(_NORMALIZATION_TABLE).split()))


def build_segments(
    batches: Iterator[pa.RecordBatch], term_bitmap: np.ndarray, segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Index ``id`` and ``text`` rows by the terms whose CRC-32 bit is set in ``term_bitmap``."""
    ids, texts, n_bytes = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch["id"].to_pylist(), batch["text"]):
            if normalized := text.as_py().translate(_NORMALIZATION_TABLE).strip():
                ids.append(doc_id)
                texts.append(normalized)
                n_bytes += len(normalized)
            if n_bytes >= segment_bytes or len(ids) == _MAX_SEGMENT_DOCUMENTS:
                yield _build_segment(ids, texts, term_bitmap)
                ids, texts, n_bytes = [], [], 0
    if ids:
        yield _build_segment(ids, texts, term_bitmap)


def _build_segment(
    ids: list[int | None], texts: list[bytes], term_bitmap: np.ndarray
) -> pa.RecordBatch:
    tokens = pc.ascii_split_whitespace(
        pa.array(texts, pa.large_binary()).view(pa.large_string())
    )
    encoded = tokens.flatten().view(pa.large_binary()).dictionary_encode()
    bits = (
        np.fromiter(map(zlib.crc32, encoded.dictionary.to_numpy(False)), np.int64)
        % TERM_BITMAP_BITS
    )
    term_mask = (term_bitmap[bits >> 6] >> (bits & 63) & 1).astype(bool)
    term_ids = encoded.indices.to_numpy()
    token_mask = term_mask[term_ids]
    postings = (
        term_ids[token_mask] * np.int64(len(ids))
        + tokens.value_parent_indices().to_numpy()[token_mask]
    )
    postings, term_freqs = np.unique(postings, return_counts=True)
    terms, doc_freqs = np.unique(postings // len(ids), return_counts=True)
    columns = {
        "ids": pa.array(ids, pa.int64()),
        "lengths": tokens.value_lengths().cast(pa.int32()),
        "terms": encoded.dictionary.take(terms).cast(pa.binary()),
        "n_holders": pa.array(doc_freqs, pa.int32()),
        "holders": pa.array(postings % len(ids), pa.int16()),
        "repeats": pa.array(term_freqs, pa.int32()),
    }
    return pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in columns.items()
        }
    )
