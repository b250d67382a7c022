import random
import re
from collections import Counter
from itertools import cycle

import pytest

from courtform.llm import mixing, queries
from courtform.llm.mixing import Recipe
from tests.compare import assert_same_rows, group_rows, collect_rows
from tests.llm.corpora import documents, prose, with_clashing_columns


def count_words(text: str | None) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def compute_expected_targets(sizes: dict, weights: dict, volume: float) -> dict:
    targets = {}
    while pending := [
        source for source in sizes if source not in targets and weights[source]
    ]:
        budget = volume * sum(sizes.values()) - sum(targets.values())
        shares = {
            source: budget * weights[source] / sum(map(weights.get, pending))
            for source in pending
        }
        capped = {
            source: 2 * sizes[source]
            for source in pending
            if shares[source] > 2 * sizes[source]
        }
        targets |= capped or shares
    return dict.fromkeys(sizes, 0) | targets


def assert_plan_matches_recipe(
    plan: list[dict], rows: list[tuple], config: Recipe
) -> None:
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += count_words(text)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    has_named_weights = isinstance(config.weights, dict)
    weights = Counter(
        config.weights
        if has_named_weights
        else dict(zip(sorted_sources, cycle(config.weights)))
    )
    targets = compute_expected_targets(sizes, weights, config.volume)

    expected_sizes = Counter((doc_id, count_words(text)) for doc_id, text, _ in rows)
    assert Counter((row["doc_id"], row["size"]) for row in plan) == expected_sizes
    for source, source_rows in group_rows(plan, "source").items():
        assert {row["source_size"] for row in source_rows} == {sizes[source]}
        assert all(
            row["target"] == pytest.approx(targets[source]) for row in source_rows
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - targets[source])
            <= 0.5 + 1e-9
        )
        epochs = [row["taken"] / row["size"] for row in source_rows if row["size"]] or [
            0
        ]
        assert 0 <= min(epochs) and max(epochs) <= min(2, int(min(epochs)) + 1)
        assert sum(epoch % 1 > 0 for epoch in epochs) <= 1


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(0)
    sources = ["hot"] * 8 + ["", "Zed", "abc", "é", "\uffff", "\U0001f600", None]
    rows = [(n, prose(rng, rng.randrange(60)), rng.choice(sources)) for n in range(300)]
    edge_cases = [
        (None, "no\tid\n", "abc"),
        (400, None, "hollow"),
        (401, " ", "hollow"),
        rows[0],
        rows[0],
    ]
    return [*rows, *edge_cases, (402, prose(rng, 30_000).replace(" ", " \n"), "hot")]


def test_plan_meets_redistributed_targets_regardless_of_partitioning(spark, rows):
    docs = with_clashing_columns(documents(spark, rows))
    plan = collect_rows(mixing.plan_mix(docs, queries.MIX_CONFIG))
    assert_plan_matches_recipe(plan, rows, queries.MIX_CONFIG)
    reordered_docs = documents(spark, rows[::-1]).coalesce(3)
    assert_same_rows(mixing.plan_mix(reordered_docs, queries.MIX_CONFIG), plan)


def test_named_weights_with_volume_exceeding_all_source_caps(spark, rows):
    config = Recipe({"abc": 0.3, None: 0.1, "absent": 5}, volume=3)
    assert_plan_matches_recipe(
        collect_rows(mixing.plan_mix(documents(spark, rows), config)), rows, config
    )


def test_mix_word_counts_match_plan(spark, rows):
    docs = with_clashing_columns(documents(spark, rows))
    config = Recipe((1, 3), volume=0.8)
    mixed = mixing.mix(docs, config)
    planned_counts = Counter()
    actual_counts = Counter()
    assert mixed.columns == docs.columns
    for row in mixing.plan_mix(docs, config).collect():
        planned_counts[row.doc_id] += row.taken
    texts = {doc_id: text for doc_id, text, _ in rows}
    for row in mixed.collect():
        assert texts[row.doc_id].startswith(row.text)
        actual_counts[row.doc_id] += count_words(row.text)
    assert actual_counts == planned_counts


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_input_without_words(spark, rows):
    plan = collect_rows(mixing.plan_mix(documents(spark, rows), queries.MIX_CONFIG))
    assert_plan_matches_recipe(plan, rows, queries.MIX_CONFIG)


def test_query_meets_source_targets(spark, sample):
    rows = [
        (row["doc_id"], row["text"], row["source"]) for row in sample.rows("documents")
    ]
    assert_plan_matches_recipe(
        collect_rows(queries.source_mix(spark, sample.folder)), rows, queries.MIX_CONFIG
    )
