"""Top-k retrieval over impact-ordered posting lists, with early termination.

Akbarinia, Pacitti and Valduriez (2007), "Best position algorithms for top-k queries". A document
found in one list is looked up in all of them, so its position in each list counts as seen. A list's
*best position* is the end of its longest fully seen prefix, which is often well past the last
position scanned. Scanning resumes directly after the best positions, and the impacts there give an
upper bound on the score of any unseen document.
"""

from typing import NamedTuple

import numpy as np

_INITIAL_STRIDE = 4
_TERMS_PER_CHUNK = 128


class Ranking(NamedTuple):
    """Top documents by descending score, then ascending id, and the number of documents scored."""

    ids: np.ndarray = np.empty(0, np.int64)
    scores: np.ndarray = np.empty(0, np.int64)
    n_scored: int = 0

    def merged(self, ids: np.ndarray, scores: np.ndarray, k: int) -> "Ranking":
        all_ids = np.append(self.ids, ids)
        all_scores = np.append(self.scores, scores)
        top_indices = np.lexsort((all_ids, -all_scores))[
            : min(k, np.count_nonzero(all_scores))
        ]
        return Ranking(
            all_ids[top_indices], all_scores[top_indices], self.n_scored + len(ids)
        )


class ImpactLists:
    """Posting lists that map each term to the documents containing it and its impact in each.

    ``holders`` is the concatenation of all posting lists, as indices into ``ids``. Each list is in
    ascending order, and ``sizes`` gives their lengths.
    """

    def __init__(
        self,
        ids: np.ndarray,
        sizes: np.ndarray,
        holders: np.ndarray,
        impacts: np.ndarray,
    ):
        terms = np.repeat(np.arange(len(sizes)), sizes)
        self._ids = ids
        self._bounds = np.cumsum([0, *sizes])
        self._keys = terms * len(ids) + holders
        self._impacts = impacts
        impact_order = np.lexsort((-impacts, terms))
        self._ranked_holders = holders[impact_order]
        self._ranked_impacts = impacts[impact_order]

    def top(
        self, terms: np.ndarray, weights: np.ndarray, k: int, ranking: Ranking
    ) -> Ranking:
        """Return the top ``k`` of these documents and ``ranking``, by weighted sum of impacts.

        The search stops only when the upper bound is strictly below the k-th score, since an unseen
        document with an equal score may have a smaller id.
        """
        cursors = self._bounds[terms]
        ends = self._bounds[terms + 1]
        is_seen = np.zeros(len(self._ids), bool)
        stride = _INITIAL_STRIDE
        while True:
            is_active = cursors < ends
            upper_bound = weights[is_active] @ self._ranked_impacts[cursors[is_active]]
            if upper_bound < (ranking.scores[-1] if len(ranking.scores) == k else 1):
                return ranking
            doc_indices, in_bounds = self._ahead(
                cursors[is_active], ends[is_active], stride
            )
            candidates = np.unique(doc_indices[in_bounds & ~is_seen[doc_indices]])
            is_seen[candidates], stride = True, 2 * stride
            ranking = ranking.merged(
                self._ids[candidates], self._scores(terms, weights, candidates), k
            )
            cursors = self._after_best_positions(cursors, ends, is_seen, stride)

    def _ahead(self, starts: np.ndarray, ends: np.ndarray, count: int):
        """Return the next ``count`` documents of each list and a mask of the in-bounds positions."""
        positions = starts[:, None] + np.arange(count)
        return (
            self._ranked_holders.take(positions, mode="clip"),
            positions < ends[:, None],
        )

    def _scores(
        self, terms: np.ndarray, weights: np.ndarray, doc_indices: np.ndarray
    ) -> np.ndarray:
        """Score the documents by random access into each query term's posting list."""
        scores = np.zeros(len(doc_indices), np.int64)
        for start in range(0, len(terms), _TERMS_PER_CHUNK):
            chunk = slice(start, start + _TERMS_PER_CHUNK)
            keys = terms[chunk, None] * len(self._ids) + doc_indices
            positions = np.minimum(
                np.searchsorted(self._keys, keys), len(self._keys) - 1
            )
            scores += weights[chunk] @ (
                self._impacts[positions] * (self._keys[positions] == keys)
            )
        return scores

    def _after_best_positions(
        self, cursors: np.ndarray, ends: np.ndarray, is_seen: np.ndarray, stride: int
    ) -> np.ndarray:
        cursors, active_lists = cursors.copy(), np.flatnonzero(cursors < ends)
        while len(active_lists):
            doc_indices, in_bounds = self._ahead(
                cursors[active_lists], ends[active_lists], stride
            )
            run_lengths = np.logical_and.accumulate(
                in_bounds & is_seen[doc_indices], axis=1
            ).sum(axis=1)
            cursors[active_lists] += run_lengths
            active_lists = active_lists[run_lengths == stride]
        return cursors
