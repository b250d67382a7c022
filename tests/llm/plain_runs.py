"""Brute-force reference for periodic runs that checks every period at every position."""

import re
from fractions import Fraction
from hashlib import sha256
from itertools import groupby


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_runs(
    words: list, min_words: int = 24, min_repeats: int = 3
) -> list[tuple[int, int, int]]:
    period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for is_match, group in groupby(a == b for a, b in zip(words, words[period:])):
            count = len(list(group))
            if is_match and count + period >= max(min_words, min_repeats * period):
                period_by_span.setdefault((start, count + period), period)
            start += count
    runs = [
        (start, length, period) for (start, length), period in period_by_span.items()
    ]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def remove_repeated_runs(words: list[str], runs: list[tuple]) -> list[str]:
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return [word for pos, word in enumerate(words) if pos not in dropped_positions]


def build_run_report(doc_id: int | None, words: list[str]) -> dict:
    runs = find_runs(words)
    collapsed_words = remove_repeated_runs(words, runs)
    start, length, period = max(
        runs, key=lambda run: Fraction(*run[1:]), default=(None,) * 3
    )
    return {
        "doc_id": doc_id,
        "n_runs": len(runs),
        "start": start,
        "length": length,
        "period": period,
        "exponent_milli": 1000 * length // period if runs else None,
        "runs_sha256": sha256(
            b"".join(b"%d,%d,%d\n" % run for run in runs)
        ).hexdigest(),
        "collapsed_sha256": sha256(" ".join(collapsed_words).encode()).hexdigest(),
        "n_words": len(words),
        "n_dropped": len(words) - len(collapsed_words),
    }
