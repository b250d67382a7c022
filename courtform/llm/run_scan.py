"""Find periodic runs in sequences of word ids: split by frequency, then scan by lag.

A run repeats its period at least ``min_repeats`` times, so each of its words occurs at least that
often in any *segment* containing it. A segment can therefore be split at any rarer word. Splitting
makes more words rare, so it repeats until none remain. This prunes most ordinary prose.

The remaining segments are scanned at every lag. The functions take many concatenated texts, with
segments given as arrays of ``starts`` and exclusive ``stops``.
"""

from dataclasses import dataclass

import numpy as np

from courtform.llm.arrays import offsets_from_lengths, is_run_start, ranges

# Initial number of words to check at each end of a segment when searching for rare words.
_RIM = 64


@dataclass(frozen=True)
class RunRule:
    """Thresholds for a run: at least ``min_words`` words and ``min_repeats`` full periods."""

    min_words: int = 24
    min_repeats: int = 3

    def __post_init__(self) -> None:
        if self.min_repeats < 3 or self.min_words < 3:
            raise ValueError("a run takes three words and three repeats at least")


def find_periodic_runs(
    word_ids: np.ndarray, offsets: np.ndarray, rule: RunRule
) -> np.ndarray:
    """Return ``(start, length, period)`` for each run in the texts, sorted by start and period."""
    runs = lag_scan(word_ids, *find_candidate_segments(word_ids, offsets, rule), rule)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def find_candidate_segments(
    word_ids: np.ndarray, offsets: np.ndarray, rule: RunRule
) -> np.ndarray:
    """Return the starts and stops of segments that are long enough and contain no rare word."""
    # Index occurrences by word, then position. Split all texts at once, then each segment in turn.
    index = np.sort(word_ids.astype(np.int64) << 32 | np.arange(len(word_ids)))
    positions = index & 0xFFFFFFFF
    doc_indices = np.repeat(
        np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets)
    )
    group_starts = np.flatnonzero(
        is_run_start(index >> 32) | is_run_start(doc_indices[positions])
    )
    counts = np.diff(group_starts, append=len(word_ids))
    rare_positions = positions[np.repeat(counts < rule.min_repeats, counts)]

    pending = _pieces(offsets[:-1], offsets[1:], rare_positions, rule)
    candidates = []
    while pending:
        start, stop = pending.pop()
        rare_positions = _find_outermost_rare_words(word_ids, index, start, stop, rule)
        if len(rare_positions):
            pending += _pieces([start], [stop], rare_positions, rule)
        else:
            candidates.append((start, stop))
    return np.array(sorted(candidates), np.int64).reshape(-1, 2).T


def _pieces(
    starts, stops, rare_positions: np.ndarray, rule: RunRule
) -> list[tuple[int, int]]:
    starts = np.sort(np.append(starts, rare_positions + 1))
    stops = np.sort(np.append(stops, rare_positions))
    is_long_enough = stops - starts >= rule.min_words
    return list(zip(starts[is_long_enough].tolist(), stops[is_long_enough].tolist()))


def _find_outermost_rare_words(
    word_ids: np.ndarray, index: np.ndarray, start: int, stop: int, rule: RunRule
) -> np.ndarray:
    """Return the positions of some of a segment's rare words, if it has any.

    The search expands inward from both ends, so a split costs roughly in proportion to the part it
    removes. This avoids recounting a whole segment when it shrinks by only one word per split.
    """
    margin = _RIM
    while True:
        is_full_scan = 2 * margin >= stop - start
        positions = (
            np.r_[start:stop]
            if is_full_scan
            else np.r_[start : start + margin, stop - margin : stop]
        )
        keys = word_ids[positions].astype(np.int64) << 32
        counts = index.searchsorted(keys | stop) - index.searchsorted(keys | start)
        rare_positions = positions[counts < rule.min_repeats]
        if len(rare_positions) or is_full_scan:
            return rare_positions
        margin *= 8


def lag_scan(
    word_ids: np.ndarray, starts: np.ndarray, stops: np.ndarray, rule: RunRule
) -> np.ndarray:
    """Return ``(start, length, period)`` for every run within the segments.

    Lags are processed in bands from ``width`` to ``2 * width``. In each band, identical n-grams of
    ``width`` words share an id (Karp, Miller and Rosenberg, 1972). Two id comparisons determine
    exactly whether a phrase recurs one lag later, and a band costs about two comparisons per word.
    """
    runs = np.zeros((0, 3), np.int64)
    lengths, width = stops - starts, 1
    ngram_ids = word_ids[ranges(starts, lengths)]
    while (is_long_enough := lengths >= rule.min_repeats * width).any():
        ngram_ids = ngram_ids[np.repeat(is_long_enough, lengths)]
        starts = starts[is_long_enough]
        lengths = lengths[is_long_enough]
        if width > 1:
            id_pairs = ngram_ids.astype(np.int64) << 32 | np.roll(
                ngram_ids, -width // 2
            )
            ngram_ids = np.unique(id_pairs, return_inverse=True)[1].astype(np.int32)

        segments, lags, span_starts, span_stops = _find_recurring_spans(
            ngram_ids, lengths, width, rule
        )
        span_starts, span_stops = (
            span_starts + starts[segments],
            span_stops + starts[segments],
        )
        is_new = ~_is_covered_by_run(runs, span_starts, span_stops + lags)
        segments, lags, span_starts, span_stops = (
            array[is_new] for array in (segments, lags, span_starts, span_stops)
        )
        span_starts -= _count_matching_words(
            word_ids, span_starts - 1, lags, span_starts - starts[segments], -1
        )
        span_stops += _count_matching_words(
            word_ids,
            span_stops,
            lags,
            (starts + lengths)[segments] - span_stops - lags,
            1,
        )
        candidates = np.column_stack(
            (span_starts, span_stops + lags - span_starts, lags)
        )
        qualifies = candidates[:, 1] >= np.maximum(
            rule.min_words, rule.min_repeats * lags
        )
        runs = np.vstack((runs, candidates[qualifies]))
        width = 2 * width
    return runs


def _find_recurring_spans(
    ngram_ids: np.ndarray, lengths: np.ndarray, width: int, rule: RunRule
) -> tuple:
    """For each segment and lag in the band, find spans of whole blocks that recur one lag later.

    The block size equals the lag, so three periods always contain a recurring block. Returns the
    segments, lags, starts and stops of the spans.
    """
    n_lags = np.minimum(lengths // rule.min_repeats + 1, 2 * width) - width
    segments = np.repeat(np.arange(len(lengths)), n_lags)
    lags = ranges(np.full(len(lengths), width), n_lags)
    n_blocks = lengths[segments] // lags - 1
    scan_ids = np.repeat(np.arange(len(lags)), n_blocks)
    block_starts = ranges(np.zeros_like(lags), n_blocks) * lags[scan_ids]

    head = offsets_from_lengths(lengths)[segments][scan_ids] + block_starts
    lag = lags[scan_ids]
    tail = head + lag - width
    is_match = (ngram_ids[head] == ngram_ids[head + lag]) & (
        ngram_ids[tail] == ngram_ids[tail + lag]
    )
    is_span_start = is_run_start(scan_ids) | is_run_start(is_match)
    first_blocks = np.flatnonzero(is_span_start & is_match)
    last_blocks = np.flatnonzero(np.roll(is_span_start, -1) & is_match)
    return (
        segments[scan_ids[first_blocks]],
        lag[first_blocks],
        block_starts[first_blocks],
        (block_starts + lag)[last_blocks],
    )


def _is_covered_by_run(
    runs: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Check whether a known run covers each span, making its lag a multiple of the run's period."""
    runs = runs[runs[:, 0].argsort()]
    max_stops = np.append(0, np.maximum.accumulate(runs[:, 0] + runs[:, 1]))
    return max_stops[runs[:, 0].searchsorted(starts, side="right")] >= stops


def _count_matching_words(
    word_ids: np.ndarray,
    starts: np.ndarray,
    lags: np.ndarray,
    max_counts: np.ndarray,
    step: int,
) -> np.ndarray:
    """Count consecutive words that recur one lag later, from each start in direction ``step``."""
    counts = np.minimum(max_counts, lags)
    span_indices = np.repeat(np.arange(len(counts)), counts)
    offsets = ranges(np.zeros_like(counts), counts)
    positions = starts[span_indices] + step * offsets
    is_mismatch = word_ids[positions] != word_ids[positions + lags[span_indices]]
    np.minimum.at(counts, span_indices[is_mismatch], offsets[is_mismatch])
    return counts
