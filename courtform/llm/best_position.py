"""Top-k document retrieval over impact lists using the Best Position Algorithm.

A term's *impact list* is its posting list sorted by descending impact. The algorithm (Akbarinia,
Pacitti and Valduriez, 2007) looks up each document it encounters in all the lists, and marks those
positions as seen. A list's *best position* is the last position of its contiguous seen prefix.
The impacts at the best positions give an upper bound on the score of any unseen document, and those
positions are at least as deep as the ones last read. Reading continues by direct access just after
the best position, so no position is read twice.
"""

from typing import NamedTuple

import numpy as np


class Ranking(NamedTuple):
    """The top ``docs`` with their ``scores``, and the number of documents scored."""

    docs: np.ndarray
    scores: np.ndarray
    n_scored: int


class ImpactLists:
    """Posting lists concatenated at ``offsets``, built from ascending ``docs`` with ``impacts``."""

    def __init__(self, offsets: np.ndarray, docs: np.ndarray, impacts: np.ndarray):
        list_prefix = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)) << 32
        order = np.argsort(list_prefix - impacts, kind="stable")
        self._offsets = offsets
        self._docs = docs[order]
        self._impacts = impacts[order]
        self._by_doc = docs
        self._positions = np.empty_like(order)
        self._positions[order] = np.arange(len(order))
        self._is_seen = np.zeros(len(order), bool)

    def top(
        self, list_ids: np.ndarray, weights: np.ndarray, k: int, stride: int = 16
    ) -> Ranking:
        """Return the top ``k`` positive weighted impact sums, breaking ties by lower document id.

        The first round reads ``stride`` positions of each list, and the stride doubles every
        round. The search stops once the upper bound is *strictly* below the k-th score, because an
        unseen document with an equal score could still win the tie-break.
        """
        cursors, ends = self._offsets[list_ids], self._offsets[list_ids + 1]
        docs, scores = np.zeros((2, 0), np.int64)
        seen_positions, n_scored = [], 0
        while len(list_ids):
            next_positions = cursors[:, None] + np.arange(stride)
            next_positions = next_positions[next_positions < ends[:, None]]
            candidates = np.unique(
                self._docs[next_positions[~self._is_seen[next_positions]]]
            )
            candidate_scores = np.zeros(len(candidates), np.int64)
            for list_id, weight in zip(list_ids.tolist(), weights.tolist()):
                is_found, positions = self._look_up(list_id, candidates)
                candidate_scores[is_found] += weight * self._impacts[positions]
                self._is_seen[positions] = True
                seen_positions.append(positions)

            docs = np.append(docs, candidates)
            scores = np.append(scores, candidate_scores)
            top_indices = np.lexsort((docs, -scores))[:k]
            docs = docs[top_indices]
            scores = scores[top_indices]
            n_scored = n_scored + len(candidates)

            cursors = np.array(
                [self._first_unseen(*bounds) for bounds in zip(cursors, ends)]
            )
            is_active = cursors < ends
            list_ids, weights, cursors, ends = np.array(
                [list_ids, weights, cursors, ends]
            )[:, is_active]
            if len(docs) == k and weights @ self._impacts[cursors - 1] < scores[-1]:
                break
            stride *= 2

        for positions in seen_positions:
            self._is_seen[positions] = False
        return Ranking(docs[scores > 0], scores[scores > 0], n_scored)

    def _look_up(self, list_id: int, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the ``docs`` found in a list, and their positions."""
        start, stop = self._offsets[list_id : list_id + 2]
        indices = start + self._by_doc[start : stop - 1].searchsorted(docs)
        is_found = self._by_doc[indices] == docs
        return is_found, self._positions[indices[is_found]]

    def _first_unseen(self, start: int, stop: int) -> int:
        """Return the position after the best position, or ``stop`` if the list is exhausted."""
        position = start + self._is_seen[start:stop].argmin()
        return stop if self._is_seen[position] else position
