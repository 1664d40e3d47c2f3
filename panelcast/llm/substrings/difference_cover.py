"""Suffix sorting for one suffix array shard, using the difference cover {1, 2} modulo 3 (DC3).

See Kärkkäinen, Sanders and Burkhardt (2006), "Linear work suffix array construction".
"""

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def sort_suffixes(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions of a positive integer array, sorted by the first ``depth`` symbols.

    Ties are left in arbitrary order, which limits the recursion to log3(depth) levels.
    """
    n = len(symbols)
    if n <= 1:
        return np.arange(n)
    text = np.concatenate([symbols, np.zeros(3, np.int64)])
    base = int(text.max()) + 1
    pairs = text[:-1] * base + text[1:]
    if base * base * max(base, n + 2) >= 1 << 63:
        pairs = np.unique(pairs, return_inverse=True)[1]

    # A sentinel sample just past the end separates the two residue classes in the reduced string.
    n_sentinels = int(n % 3 == 1)
    sample = np.concatenate([np.arange(1, n + n_sentinels, 3), np.arange(2, n, 3)])
    triples = pairs[sample] * base + text[2:][sample]
    order = np.argsort(triples)
    if depth > 3:
        triple_ranks = np.empty(len(sample), np.int64)
        triple_ranks[order] = np.cumsum(np.diff(triples[order], prepend=-1) != 0)
        if triple_ranks[order[-1]] < len(sample):
            order = sort_suffixes(triple_ranks, math.ceil(depth / 3))
    return _merge_remaining(text, pairs, sample[order[n_sentinels:]])


def find_first_owners(
    text: np.ndarray, starts: np.ndarray, doc_ids: np.ndarray, length: int
) -> np.ndarray:
    """Return, for the ``length``-byte window at each start, the smallest document id containing it.

    Identical windows are adjacent in the suffix array, so comparing adjacent prefixes finds them all.
    """
    window_by_offset = np.full(len(text), -1)
    window_by_offset[starts] = np.arange(len(starts))
    order = window_by_offset[sort_suffixes(text.astype(np.int64) + 1, length)]
    order = order[order >= 0]
    prefixes = sliding_window_view(text, length)[starts[order]]
    is_run_start = np.concatenate([[True], (prefixes[1:] != prefixes[:-1]).any(axis=1)])
    run_min_ids = np.minimum.reduceat(doc_ids[order], np.flatnonzero(is_run_start))
    min_doc_ids = np.empty_like(doc_ids)
    min_doc_ids[order] = run_min_ids[np.cumsum(is_run_start) - 1]
    return min_doc_ids


def _merge_remaining(
    text: np.ndarray, pairs: np.ndarray, sample: np.ndarray
) -> np.ndarray:
    """Sort the non-sample positions (multiples of three) and merge them into the sorted sample.

    Advancing any two suffixes by one or two symbols puts both on sample positions, so the sample
    ranks resolve every comparison.
    """
    n = len(text) - 3
    rank = np.zeros(n + 2, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)
    mod1_keys = text[:n] * (n + 1) + rank[1:-1]
    mod2_keys = pairs[:n] * (n + 1) + rank[2:]
    non_sample = 3 * np.argsort(mod1_keys[::3])
    is_mod1 = sample % 3 == 1
    n_before = np.searchsorted(
        mod1_keys[sample.compress(is_mod1)], mod1_keys[non_sample]
    )
    n_before += np.searchsorted(
        mod2_keys[sample.compress(~is_mod1)], mod2_keys[non_sample]
    )
    insert_idx = np.maximum.accumulate(n_before) + np.arange(len(non_sample))
    merged = np.empty(n, np.int64)
    is_sample = np.ones(n, bool)
    merged[insert_idx], is_sample[insert_idx] = non_sample, False
    merged[np.flatnonzero(is_sample)] = sample
    return merged
