"""Recompression (Jeż, 2015) of a word sequence into progressively longer symbols.

Each pass merges every run of one symbol, then every pair of a *left* and a *right* symbol. A symbol
is identified by a hash of what it replaces, and one bit of that hash selects its side. All tasks
therefore compute the same hashes without a shared dictionary, and identical passages anywhere in
the corpus produce identical symbols, except near their boundaries.

Each symbol tracks its *reach*: the range of words that determines whether it is formed. A symbol
whose reach lies within a window therefore appears in every occurrence of that window.
"""

from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from courtform.llm import limits
from courtform.llm.arrays import as_bytes, offsets_from_lengths, is_run_start

_FAR = 2**40


class Symbols(NamedTuple):
    """A sequence of symbols: their hashes (``names``), byte offsets and reach bounds."""

    names: np.ndarray
    offsets: np.ndarray
    reach_start: np.ndarray
    reach_stop: np.ndarray


def hash_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return both halves of each distinct word's 128-bit hash, and the dictionary indices."""
    words = words.dictionary_encode()
    digests = b"".join(map(xxhash.xxh3_128_digest, as_bytes(words.dictionary)))
    return (
        np.frombuffer(digests, "<u8").reshape(-1, 2).T.copy(),
        words.indices.to_numpy(),
    )


def pair_names(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of hashes into one 64-bit hash."""
    mixed = (left ^ left >> 29) * np.uint64(0x9E3779B97F4A7C15) + right
    return (mixed ^ mixed >> 32) * np.uint64(0xD6E8FEB86659FD93)


def apply_passes(
    hashes: Sequence[np.ndarray], is_start: np.ndarray, passes: Sequence[int]
) -> tuple[Sequence[np.ndarray], np.ndarray]:
    """Run the given passes and return each new symbol's hash and first input symbol's index.

    ``hashes`` consists of one or more 64-bit parts. Runs and pairs never cross a sequence boundary
    marked by ``is_start``. A run inherits the side of its repeated symbol, so whether two adjacent
    symbols are merged depends only on those two symbols.
    """
    first_indices = np.arange(len(is_start))
    for pass_no in passes:
        run_starts = np.flatnonzero(is_run_start(hashes[0]) | is_start)
        lengths = np.diff(run_starts, append=len(is_start)).astype(np.uint64)
        hashes, is_start = [part[run_starts] for part in hashes], is_start[run_starts]
        is_left = (hashes[0] >> (63 - pass_no % 32) & 1).astype(bool)
        runs = np.flatnonzero(lengths > 1)
        pairs = np.flatnonzero(is_left[:-1] & ~is_left[1:] & ~is_start[1:])
        for part in hashes:
            part[runs] = pair_names(part[runs], lengths[runs])
            part[pairs] = pair_names(part[pairs], part[pairs + 1])

        retained = np.ones(len(is_start), bool)
        retained[pairs + 1] = False
        retained = np.flatnonzero(retained)
        hashes, is_start = [part[retained] for part in hashes], is_start[retained]
        first_indices = first_indices[run_starts[retained]]
    return hashes, first_indices


def recompress(symbols: Symbols, pass_no: int) -> Symbols:
    """Run one pass of ``apply_passes``, extending the reach by only one symbol on each side."""
    [hashes], first_indices = apply_passes(
        [symbols.names], np.zeros(len(symbols.names), bool), [pass_no]
    )
    boundaries = np.append(first_indices, len(symbols.names))
    return Symbols(
        hashes,
        symbols.offsets[boundaries],
        np.append(-_FAR, symbols.reach_start)[boundaries[:-1]],
        np.append(symbols.reach_stop, _FAR)[boundaries[1:]],
    )


def anchors(word_hashes: np.ndarray, lengths: np.ndarray, width: int) -> np.ndarray:
    """Return the *anchor* hash for every window of ``width`` words.

    The anchor is the longest pair of adjacent symbols, from any pass, whose reach lies within the
    window. Identical windows have the same anchor, adjacent windows often share one, and anchors
    are long enough to be rare. ``lengths`` holds the size of each word in bytes.
    """
    starts = range(0, len(word_hashes) - width + 1, limits.STEP)
    batches = (slice(start, start + limits.STEP + width - 1) for start in starts)
    batch_anchors = [
        _piece_anchors(word_hashes[batch], lengths[batch], width) for batch in batches
    ]
    return np.concatenate([np.empty(0, np.uint64), *batch_anchors])


def _piece_anchors(
    word_hashes: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    n_words = len(word_hashes)
    symbols = Symbols(
        word_hashes,
        offsets_from_lengths(lengths),
        np.arange(n_words),
        np.arange(1, n_words + 1),
    )
    best_by_reach = np.zeros((width + 1, n_words), np.uint64)
    for pass_no in count():
        reach = symbols.reach_stop[1:] - symbols.reach_start[:-1]
        candidates = np.flatnonzero(reach <= width)
        if not len(candidates):
            break
        pair_bytes = np.minimum(
            symbols.offsets[candidates + 2] - symbols.offsets[candidates], 255
        ).astype(np.uint64)
        length_prefixed_hashes = (
            pair_bytes << 56
            | pair_names(symbols.names[candidates], symbols.names[candidates + 1]) >> 8
        )
        flat_indices = reach[candidates] * n_words + symbols.reach_start[candidates]
        np.maximum.at(best_by_reach.ravel(), flat_indices, length_prefixed_hashes)
        symbols = recompress(symbols, pass_no)

    best = best_by_reach[1]
    for best_at_reach in best_by_reach[2:]:
        best = np.maximum(
            np.maximum(best[:-1], best[1:]), best_at_reach[: len(best) - 1]
        )
    return best
