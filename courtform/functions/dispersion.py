"""Exact branch-and-bound search for the most diverse lineups in a roster.

The matching distance is a metric, so by the triangle inequality the distance between two members
is at most the sum of their *radii* (their distances from a central core). This gives an upper
bound for any partial lineup, and branches whose bound is below the best lineups so far are pruned.
"""

from collections import Counter
from functools import lru_cache
from itertools import permutations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from courtform.functions.point_sets import point_set_udf

# Precision for comparing diversity scores. The tolerance avoids pruning branches that could tie.
DECIMAL_PLACES = 9
_TOLERANCE = 1e-7

_LINEUPS_TYPE = pa.list_(
    pa.struct({"members": pa.list_(pa.int64()), "diversity": pa.float64()})
)


def most_diverse_lineups(
    roster: Column, shard: Column, n_shards: Column, size: int, top_n: int
) -> Column:
    """Return one search shard's ``top_n`` lineups of ``size`` players as ``(members, diversity)``.

    ``roster`` is an array of ``(player_id, core)`` sorted by id. The search is split into
    ``n_shards`` by the first member selected. Merging the shards' results gives the global top
    lineups, with ties broken by the smaller ids.
    """

    def search_rosters(
        rosters: pa.Array, shards: pa.Array, shard_counts: pa.Array
    ) -> pa.Array:
        results = []
        for members, shard_id, shard_count in zip(
            rosters, shards.to_pylist(), shard_counts.to_pylist()
        ):
            ids, cores = _prune_candidates(members.as_py(), size - 1 + top_n)
            best = _LineupSearch(cores, size, top_n).run(shard_id, shard_count)
            results.append(
                [
                    (ids[list(lineup)].tolist(), diversity)
                    for _, lineup, diversity in best
                ]
            )
        return pa.array(results, _LINEUPS_TYPE)

    result_type = "array<struct<members:array<bigint>,diversity:double>>"
    return point_set_udf(search_rosters, result_type)(roster, shard, n_shards)


def _prune_candidates(
    members: list[dict], max_per_core: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the first ``max_per_core`` members for each distinct core.

    With enough earlier members kept, one of them can always replace a later one in a lineup.
    """
    core_counts, ids, cores = Counter(), [], []
    for member in members:
        core = tuple(tuple(centre.values()) for centre in member["core"])
        core_counts[core] += 1
        if core_counts[core] <= max_per_core:
            ids.append(member["player_id"])
            cores.append(core)
    return np.array(ids), np.array(cores)


class _LineupSearch:
    def __init__(self, cores: np.ndarray, size: int, top_n: int):
        pairings = cores[:, list(permutations(range(cores.shape[1])))]

        def distances_to(core: np.ndarray) -> np.ndarray:
            return np.abs(pairings - core).sum(axis=(2, 3)).min(axis=1)

        self._distances = lru_cache(1024)(lambda member: distances_to(cores[member]))
        self._radii = distances_to(np.median(cores, axis=0))
        self._size, self._count = size, top_n
        self._best, self._floor = [], -np.inf

    def run(self, shard: int, n_shards: int) -> list[tuple]:
        """Return the shard's best lineups as ``(sort key, member indices, diversity)`` tuples."""
        candidates = np.arange(len(self._radii))
        initial_gains = np.zeros(len(self._radii))
        # Seed each shard's lower bound with greedy lineups, which may belong to another shard.
        self._extend((), 0.0, candidates, initial_gains, greedy=True)
        self._best = []
        self._extend((), 0.0, candidates, initial_gains, slice(shard, None, n_shards))
        return self._best

    def _extend(
        self, selected, total, candidates, gains, shard_slice=slice(None), greedy=False
    ) -> None:
        """Branch on each candidate. ``gains`` holds their summed distances to ``selected``."""
        open_slots = self._size - len(selected)
        gain_bounds = gains + (open_slots - 1) * self._radii[candidates]
        order = np.argsort(-gain_bounds, kind="stable")
        candidates = candidates[order]
        gains = gains[order]
        bounds = (
            total + np.convolve(gain_bounds[order], np.ones(open_slots), "valid")
        ).tolist()
        for i in range(1 if greedy and open_slots > 1 else len(bounds))[shard_slice]:
            if bounds[i] < self._floor:
                return
            member = int(candidates[i])
            remaining = candidates[i + 1 :]
            if open_slots == 1:
                self._offer(tuple(sorted((*selected, member))), bounds[i])
            else:
                next_gains = gains[i + 1 :] + self._distances(member)[remaining]
                self._extend(
                    (*selected, member),
                    total + gains[i],
                    remaining,
                    next_gains,
                    greedy=greedy,
                )

    def _offer(self, lineup: tuple, total: float) -> None:
        n_pairs = comb(self._size, 2)
        entry = (-round(total / n_pairs, DECIMAL_PLACES), lineup, total / n_pairs)
        self._best = sorted([*self._best, entry])[: self._count]
        if len(self._best) == self._count:
            self._floor = max(
                self._floor, n_pairs * self._best[-1][2] * (1 - 1e-12) - _TOLERANCE
            )
