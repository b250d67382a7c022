import math
import random
import re
from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from courtform.llm import limits, queries, queries_sql
from courtform.llm.blocks import unpack_blocks
from courtform.llm.long_repeats import SYMBOL_DTYPE, find_shared_symbols
from courtform.llm.recompression import anchors, apply_passes
from courtform.llm.sieve import Routes
from courtform.llm.substring_dedup import assign_chunks, remove_repeated_passages
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    documents,
    prose,
    make_repetitive_rows,
    with_clashing_columns,
)

TOKEN_HASHES = np.random.default_rng(0).integers(0, 2**64, 5000, dtype=np.uint64)


def brute_force_dedup(rows: list[tuple], width: int) -> list[dict]:
    docs = [
        (doc_id, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc_id, text in rows
    ]
    min_id_by_window = {}
    for doc_id, words in docs:
        for window in zip(*(words[i:] for i in range(width))):
            if doc_id is not None:
                min_id_by_window[window] = min(
                    doc_id, min_id_by_window.get(window, doc_id)
                )
    results = []
    for doc_id, words in docs:
        removal_mask = [False] * len(words)
        for offset, window in enumerate(zip(*(words[i:] for i in range(width)))):
            if min_id_by_window.get(window, math.inf) < (
                math.inf if doc_id is None else doc_id
            ):
                removal_mask[offset : offset + width] = [True] * width
        runs = [
            list(run)
            for removed, run in groupby(range(len(words)), removal_mask.__getitem__)
            if removed
        ]
        results.append(
            {
                "doc_id": doc_id,
                "n_words": len(words),
                "n_removed": sum(removal_mask),
                "spans": [{"start": run[0], "stop": run[-1] + 1} for run in runs],
                "text": " ".join(
                    word for word, removed in zip(words, removal_mask) if not removed
                ),
            }
        )
    return results


@settings(max_examples=200, deadline=None, database=None)
@given(*[st.lists(st.integers(0, 3), max_size=40)] * 3, st.integers(2, 25))
def test_window_anchor_is_independent_of_context(prefix, passage, suffix, width):
    def compute_anchors(words: list[int]) -> list[int]:
        words = np.array(words, int)
        return anchors(TOKEN_HASHES[words], words + 1, width).tolist()

    expected = compute_anchors(passage)
    assert len(expected) == max(len(passage) - width + 1, 0) and all(expected)
    assert (
        compute_anchors(prefix + passage + suffix)[len(prefix) :][: len(expected)]
        == expected
    )


def test_anchors_are_sparse_and_span_multiple_words():
    window_anchors = anchors(TOKEN_HASHES, np.ones(len(TOKEN_HASHES), int), 13)
    assert len(set(window_anchors)) < len(TOKEN_HASHES) / 2
    assert (window_anchors >> 56).mean() > 3.5


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 2), st.integers(0, 9)), max_size=80),
    st.integers(0, 12),
)
def test_equal_symbols_expand_to_equal_words_within_sequence_boundaries(
    items, n_passes
):
    words, boundary_draws = np.array(items, int).reshape(-1, 2).T
    [symbols], starts = apply_passes(
        [TOKEN_HASHES[words]], boundary_draws == 0, range(n_passes)
    )
    assert set(np.flatnonzero(boundary_draws == 0)) <= set(starts)
    expansions = set(zip(symbols, map(tuple, np.split(words, starts[1:]))))
    assert len(expansions) == len(set(symbols))


def test_long_repeat_is_mostly_covered_by_high_level_symbols(spark):
    rng = random.Random(0)
    passage = prose(rng, 30_000, 5000)
    texts = {
        n: f"{prose(rng, 40 + n, 5000)} {passage} {prose(rng, 40, 5000)}"
        for n in (1, 2)
    }
    routes = Routes(fan_out=2, hops=2)
    chunked_docs = assign_chunks(documents(spark, list(texts.items())), routes.size)
    symbols = unpack_blocks(
        find_shared_symbols(chunked_docs, routes).toArrow(), SYMBOL_DTYPE
    )
    repeats = symbols[symbols["is_repeat"]]
    assert set(repeats["id"]) == {2}

    first_words, second_words = (text.split() for text in texts.values())
    spans = set(repeats[["start", "stop"]].tolist())
    assert all(
        second_words[start:stop] == first_words[start - 1 : stop - 1]
        for start, stop in spans
    )
    covered = {
        i for start, stop in spans if stop - start > 1000 for i in range(start, stop)
    }
    assert len(covered) > 0.75 * 30_000


@pytest.mark.parametrize(("least", "hops"), [(1, 1), (6, 1), (7, 2), (36, 2), (200, 3)])
def test_routes_connect_all_partitions_with_bounded_fan_out(least, hops, monkeypatch):
    monkeypatch.setattr(limits, "FAN_OUT", 6)
    routes = Routes.between(least)
    assert routes.hops == hops and least <= routes.size < 2 * least
    partitions, destinations = np.indices((routes.size, routes.size)).reshape(2, -1)
    for hop in range(hops):
        senders = partitions
        partitions = routes.step(partitions, destinations, hop)
        assert len(set(zip(senders, partitions))) <= limits.FAN_OUT * routes.size
        assert set(np.bincount(partitions)) == {routes.size}
    assert (partitions == destinations).all()


def test_verification_and_removal_share_one_text_shuffle(spark, sample):
    result = queries.repeated_passages(spark, sample.folder)
    result.collect()
    plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert len(re.findall(r"- Exchange \S*chunk#", plan)) == 1


@pytest.mark.parametrize(("width", "vocabulary"), [(13, 5000), (13, 2), (2, 300)])
def test_matches_brute_force_on_edge_cases(spark, tight, width, vocabulary):
    rows = make_repetitive_rows(width, vocabulary)
    result = remove_repeated_passages(
        with_clashing_columns(documents(spark, rows)), width
    )
    assert_same_rows(result, brute_force_dedup(rows, width))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, "too short")]])
def test_input_empty_or_shorter_than_window(spark, rows):
    assert_same_rows(
        remove_repeated_passages(documents(spark, rows)), brute_force_dedup(rows, 13)
    )


def test_query_matches_sql_and_brute_force(spark, sample):
    result = collect_rows(queries.repeated_passages(spark, sample.folder))
    assert_same_rows(result, sample.sql(queries_sql.REPEATED_PASSAGES))
    rows = [(row["doc_id"], row["text"]) for row in sample.rows("documents")]
    expected = brute_force_dedup(rows, 13)
    for row in expected:
        del row["spans"]
        row["kept_sha256"] = sha256(row.pop("text").encode()).hexdigest()
    assert_same_rows(result, expected)
