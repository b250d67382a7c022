import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from courtform.llm import queries, simhash
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    prose,
    make_repetitive_rows,
    with_clashing_columns,
)
from tests.llm.reachability import find_connected_components


def compute_reference_simhash(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(0)
    return sum(1 << bit for bit in range(64) if 2 * counts[bit] > len(hashes))


def find_near_duplicate_groups(
    fingerprints: list[int], max_distance: int = 3
) -> list[frozenset]:
    fingerprints = np.array(fingerprints, np.uint64)
    return find_connected_components(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    )


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    fingerprints = [compute_reference_simhash(text) for _, text in rows]
    id_groups = (
        {rows[n][0] for n in group} - {None}
        for group in find_near_duplicate_groups(fingerprints)
    )
    return [
        (row[0], fingerprint, min(ids, default=None))
        for row, fingerprint, ids in zip(rows, fingerprints, id_groups)
    ]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(3)
    original = prose(rng, 1500)
    near_duplicates = [
        (1000 + n, apply_random_edits(rng, original, 4)) for n in range(30)
    ]
    short_rows = [(2000, "Two WÖRDS"), (2001, "two wÖrds"), (None, "só")]
    return [*make_repetitive_rows(3), *near_duplicates, *short_rows]


def test_groups_match_brute_force_on_edge_cases(spark, rows):
    result = simhash.near_duplicate_groups(
        with_clashing_columns(documents(spark, rows))
    ).collect()
    actual = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in result]
    assert sorted(actual, key=repr) == sorted(brute_force_dedup(rows), key=repr)


def test_keeps_exactly_one_row_per_group(spark, rows):
    docs = with_clashing_columns(documents(spark, rows))
    deduped = simhash.drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    expected = {component_id for *_, component_id in brute_force_dedup(rows)}
    assert sorted((row.doc_id for row in deduped.collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_splitting_oversized_buckets_preserves_connected_components(spark, tight):
    rng = random.Random(4)
    centre = rng.getrandbits(64)
    bit_flips = (rng.sample(range(64), rng.randrange(6)) for _ in range(150))
    cluster = {centre ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    fingerprints = np.array(
        sorted(cluster | {rng.getrandbits(64) for _ in range(50)}), np.uint64
    )
    nodes = fingerprints.view(np.int64).tolist()
    edges = simhash.find_near_duplicate_links(
        spark.createDataFrame(zip(nodes), "node bigint"), 3
    ).collect()

    adjacency = np.eye(len(nodes), dtype=bool)
    for edge in edges:
        adjacency[nodes.index(edge.node), nodes.index(edge.other)] = True
    assert find_connected_components(
        adjacency | adjacency.T
    ) == find_near_duplicate_groups(fingerprints.tolist())


def test_pivots_lower_bound_hamming_distance_and_prune_distant_pairs(spark):
    fingerprints = np.random.default_rng(5).integers(0, 2**64, 60, dtype=np.uint64)
    nodes = spark.createDataFrame(
        zip(fingerprints.view(np.int64).tolist()), "node bigint"
    )
    rows = nodes.select(simhash.pivot_distances("node")).collect()
    distance_matrix = np.array([list(distances) for (distances,) in rows]).T
    for i, j in combinations(range(len(fingerprints)), 2):
        lower_bound = np.abs(distance_matrix[:, i] - distance_matrix[:, j]).max()
        assert 3 < lower_bound <= np.bitwise_count(fingerprints[i] ^ fingerprints[j])


def test_empty_input(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample):
    rows = [(row["doc_id"], row["text"]) for row in sample.rows("documents")]
    expected = [
        {
            "doc_id": doc_id,
            "fingerprint": f"{fingerprint:016x}",
            "component_id": component_id,
        }
        for doc_id, fingerprint, component_id in brute_force_dedup(rows)
    ]
    assert_same_rows(queries.fingerprint_groups(spark, sample.folder), expected)
