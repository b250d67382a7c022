"""Encode vectors as binary codes with iterative quantisation (ITQ; Gong and Lazebnik, 2011).

Vectors are centred and rotated to lie as close as possible to the vertices of a hypercube, and
their signs form the code. Centring balances each bit. The rotation uses all input dimensions,
spreads the variance evenly across bits and keeps vectors away from the separating hyperplanes.

Each code is split into substrings, one per table, for multi-index hashing (Norouzi, Punjani and
Fleet, 2012). If the tables need more bits than one rotation provides, more rotations are fitted
from different random initialisations. Centring widens the angles between vectors that share a
common direction, which raises their bit-flip probability. The tables are therefore sized from the
sample and then validated on synthetic pairs generated from it.
"""

import math
from bisect import bisect_left
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from courtform.llm.vectors import normalise_rows

_ITERATIONS = 20
_TRIAL_PAIRS = 4096

# Cost per vector (table entries plus random collisions) below which shorter substrings don't pay.
_CHEAP = 64


class RecallTarget(NamedTuple):
    """Target ``recall`` for pairs of vectors separated by ``angle``."""

    angle: float
    recall: float
    seed: int = 1


@dataclass(frozen=True)
class Quantiser:
    """A fitted quantiser: the sample mean ``centre`` and ``planes`` shaped (dims, tables, bits).

    The Hamming distance between the codes of a target pair almost never exceeds ``radius``.
    """

    centre: np.ndarray
    planes: np.ndarray
    radius: int

    @classmethod
    def fit(cls, sample: np.ndarray, n_rivals: int, aim: RecallTarget) -> "Quantiser":
        """Fit on a sample of unit vectors, for groups of up to ``n_rivals`` candidate vectors.

        If almost all vectors are close together, any bit would separate matching pairs. The
        substrings are then empty and all vectors go into a single table.
        """
        rng = np.random.default_rng(aim.seed)
        centre = sample.mean(axis=0)
        centred, n_dims = sample - centre, len(centre)
        half_chord = math.sin(aim.angle / 2)
        norms = np.maximum(
            np.linalg.norm(centred, axis=1), half_chord * math.sqrt(2) + 1e-12
        )
        flip_probs = 2 * np.arcsin(half_chord / norms) / math.pi
        n_tables, table_bits = _plan(flip_probs, n_rivals, aim.recall)

        n_bits = n_tables * table_bits
        widths = (min(n_dims, n_bits - offset) for offset in range(0, n_bits, n_dims))
        rotations = [_fit_rotation(centred, width, rng) for width in widths]
        planes = np.hstack([np.zeros((n_dims, 0)), *rotations])
        planes = planes.reshape(n_dims, n_tables, table_bits)

        left_bits, right_bits = (
            _sign_bits(vectors - centre, planes)
            for vectors in _generate_trial_pairs(sample, aim, rng)
        )
        flipped = left_bits != right_bits
        allowed_misses = (1 - aim.recall) * _TRIAL_PAIRS
        while flipped.any(axis=2).all(axis=1).sum() > allowed_misses + 2 * math.sqrt(
            allowed_misses
        ):
            flipped, planes = flipped[:, :, 1:], planes[:, :, 1:]
        max_hamming = max(
            flipped.sum(axis=(1, 2)).max(), flip_probs.max() * planes[0].size
        )
        return cls(
            centre, planes.copy(), math.ceil(max_hamming + 3 * math.sqrt(max_hamming))
        )

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each unit vector as one integer substring per table."""
        place_values = 1 << np.arange(self.planes.shape[2], dtype=np.int32)
        return _sign_bits(vectors - self.centre, self.planes) @ place_values


def _sign_bits(centred: np.ndarray, planes: np.ndarray) -> np.ndarray:
    return np.tensordot(centred, planes, 1) > 0


def _plan(flip_probs: np.ndarray, n_rivals: int, recall: float) -> tuple[int, int]:
    """Return the cheapest (tables, bits per table) that meets ``recall`` given ``flip_probs``."""
    best = (max(n_rivals, _CHEAP), 0, 1)
    for bits in range(1, min(n_rivals.bit_length() + 2, 31) + 1):
        miss_probs, cost_per_table = (
            1 - (1 - flip_probs) ** bits,
            1 + n_rivals / 2**bits,
        )
        table_counts = range(1, int(best[0] / cost_per_table) + 1)
        index = bisect_left(
            table_counts, recall, key=lambda n_tables: 1 - (miss_probs**n_tables).mean()
        )
        if index < len(table_counts):
            best = (
                max(table_counts[index] * cost_per_table, _CHEAP),
                bits,
                table_counts[index],
            )
    return best[2], best[1]


def _generate_trial_pairs(
    sample: np.ndarray, aim: RecallTarget, rng: np.random.Generator
) -> tuple:
    """Pair sampled vectors with copies rotated by ``aim.angle`` along directions of variation."""
    anchors, left, right = sample[rng.integers(len(sample), size=(3, _TRIAL_PAIRS))]
    tangents = left - right + 1e-6 * rng.normal(size=anchors.shape)
    tangents = normalise_rows(
        tangents - (tangents * anchors).sum(axis=1, keepdims=True) * anchors
    )
    return anchors, math.cos(aim.angle) * anchors + math.sin(aim.angle) * tangents


def _fit_rotation(
    centred: np.ndarray, n_planes: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit the ITQ rotation by alternating binarisation and orthogonal Procrustes updates."""
    centred = centred.astype(np.float32)
    rotation = np.linalg.qr(
        rng.standard_normal((centred.shape[1], n_planes), np.float32)
    ).Q
    for _ in range(_ITERATIONS):
        u, _, vh = np.linalg.svd(
            centred.T @ np.sign(centred @ rotation), full_matrices=False
        )
        rotation = u @ vh
    return rotation
