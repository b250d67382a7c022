import math
import re

import numpy as np
import pytest

from courtform.llm import graph_search, pruned_graph, queries
from courtform.llm.embedding_dedup import near_duplicate_vectors
from courtform.llm.pruned_graph import GraphConfig
from courtform.llm.quantiser import RecallTarget, Quantiser
from courtform.llm.vectors import normalise_rows
from tests.compare import assert_same_rows, group_rows, collect_rows
from tests.llm.corpora import get_query_plan, with_clashing_columns
from tests.llm.reachability import find_connected_components

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, math.nan],
    [math.inf, 1.0],
    [-math.inf, 1.0],
]


def embeddings(spark, rows: list[tuple]):
    return with_clashing_columns(
        spark.createDataFrame(rows, queries.SCHEMAS["embeddings"])
    )


def make_vectors_at_angle(
    rng, centre: np.ndarray, count: int, angle: float
) -> list[list[float]]:
    """Generate float32 vectors of random magnitude at exactly ``angle`` radians from ``centre``."""
    centre = centre / np.linalg.norm(centre)
    noise = rng.normal(size=(count, len(centre)))
    orthogonal = normalise_rows(noise - np.outer(noise @ centre, centre))
    vectors = (math.cos(angle) * centre + math.sin(angle) * orthogonal) * rng.uniform(
        0.1, 9, (count, 1)
    )
    return vectors.astype(np.float32).tolist()


def compute_cosine_similarities(vectors: list) -> np.ndarray:
    """Return pairwise cosine similarities, with NaN for invalid vectors or mismatched dimensions."""
    valid_mask = [
        bool(v) and None not in v and np.isfinite(v).all() and any(v) for v in vectors
    ]
    dims = np.array(
        [len(v) if is_valid else 0 for v, is_valid in zip(vectors, valid_mask)]
    )
    similarities = np.full((len(vectors), len(vectors)), np.nan)
    for dim in set(dims) - {0}:
        indices = np.flatnonzero(dims == dim)
        matrix = np.array([vectors[i] for i in indices])
        norms = np.linalg.norm(matrix, axis=1)
        similarities[np.ix_(indices, indices)] = (
            matrix @ matrix.T / np.outer(norms, norms)
        )
    return similarities


def brute_force_links(rows: list[tuple]) -> list[dict]:
    ids, vectors, labels = zip(*rows)
    labels = np.array(labels, float)
    adjacency = (compute_cosine_similarities(vectors) >= 0.98) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    min_ids = (
        min({ids[n] for n in component} - {None}, default=None)
        for component in find_connected_components(adjacency)
    )
    return [
        {
            "vec_id": vec_id,
            "n_links": int(degree),
            "component_id": min_id,
            "kept": vec_id == min_id,
        }
        for vec_id, degree, min_id in zip(ids, adjacency.sum(axis=1), min_ids)
    ]


def brute_force_nearest_neighbours(
    rows: list[tuple], query_ids: set, k: int = 5
) -> list[dict]:
    scores = compute_cosine_similarities([row[1] for row in rows]).round(13)
    neighbours = []
    for (query_id, *_), query_scores in zip(rows, scores):
        if query_id in query_ids:
            candidates = {
                (-s, row[0])
                for s, row in zip(query_scores, rows)
                if s == s and row[0] != query_id
            }
            neighbours += [
                {
                    "query_id": query_id,
                    "rank": rank,
                    "vec_id": vec_id,
                    "score": -neg_score,
                }
                for rank, (neg_score, vec_id) in enumerate(sorted(candidates)[:k], 1)
            ]
    return neighbours


def recall(actual: list[dict], expected: list[dict]) -> float:
    pairs = [
        {(row["query_id"], row["vec_id"]) for row in rows}
        for rows in (actual, expected)
    ]
    return len(pairs[0] & pairs[1]) / len(pairs[1])


def test_rotation_reduces_quantisation_error_and_balances_bits():
    rng = np.random.default_rng(0)
    sample = normalise_rows(rng.normal(size=(2000, 16)) * np.linspace(0.1, 3, 16) + 0.3)
    quantiser = Quantiser.fit(
        sample, n_rivals=10_000, aim=RecallTarget(angle=0.2, recall=0.9)
    )
    planes = quantiser.planes.reshape(16, -1)
    centred = sample - quantiser.centre
    random_rotation = np.linalg.qr(rng.normal(size=(16, 16))).Q
    assert np.abs(centred @ planes).mean() > np.abs(centred @ random_rotation).mean()
    assert np.abs((centred @ planes > 0).mean(axis=0) - 0.5).max() < 0.06


def test_anisotropic_vectors_get_balanced_bits_and_small_buckets():
    rng = np.random.default_rng(5)
    angle = math.acos(0.98)
    unit_vectors = normalise_rows(math.sqrt(3) + rng.normal(size=(80_000, 384)))
    assert (unit_vectors[:100] @ unit_vectors[100:200].T).mean() == pytest.approx(
        0.75, abs=0.01
    )
    quantiser = Quantiser.fit(
        unit_vectors[:2048], len(unit_vectors), RecallTarget(angle, 0.999)
    )
    codes = np.vstack([quantiser.encode(batch) for batch in np.split(unit_vectors, 20)])
    bit_frequencies = [
        (codes >> bit & 1).mean(axis=0) for bit in range(quantiser.planes.shape[2])
    ]
    assert np.abs(np.array(bit_frequencies) - 0.5).max() < 0.06
    assert (
        max(np.unique_counts(table_codes).counts.max() for table_codes in codes.T) < 16
    )

    near_duplicates = normalise_rows(
        np.array(
            [
                make_vectors_at_angle(rng, row, 1, angle)[0]
                for row in unit_vectors[-2000:]
            ]
        )
    )
    hamming_distances = np.bitwise_count(
        quantiser.encode(near_duplicates) ^ codes[-2000:]
    )
    is_candidate = (hamming_distances.min(axis=1) == 0) & (
        hamming_distances.sum(axis=1) <= quantiser.radius
    )
    assert is_candidate.mean() >= 0.99


def test_higher_dimensional_minority_is_encoded_without_truncation(spark):
    rng, rows = np.random.default_rng(6), []
    for pair in range(500):
        shared_suffix = 10 * rng.normal(size=64)
        rows += [
            (2 * pair + n, [*rng.normal(size=64).tolist(), *shared_suffix.tolist()], 1)
            for n in (0, 1)
        ]
    rows += [
        (1000 + n, vector, 1)
        for n, vector in enumerate(rng.normal(size=(4000, 64)).tolist())
    ]
    expected = sum(row["n_links"] for row in brute_force_links(rows[:1000]))
    actual = (
        near_duplicate_vectors(embeddings(spark, rows)).filter("n_links = 1").count()
    )
    assert expected > 900 and 0.99 * expected <= actual <= expected


def test_near_duplicates_match_brute_force_on_single_dense_cluster(spark, tight):
    rng = np.random.default_rng(7)
    rows = [
        (n, vector, 1)
        for n, vector in enumerate(make_vectors_at_angle(rng, np.ones(32), 90, 0.14))
    ]
    assert_same_rows(
        near_duplicate_vectors(embeddings(spark, rows)), brute_force_links(rows)
    )


def test_near_duplicates_match_brute_force_on_edge_cases_and_dense_cluster(
    spark, tight
):
    rng = np.random.default_rng(1)
    cluster = make_vectors_at_angle(rng, rng.normal(size=32), 50, 0.135)
    chain = [
        [math.cos(step * 0.15), math.sin(step * 0.15), *[0.0] * 30]
        for step in range(12)
    ]
    random_vectors = rng.normal(size=(120, 32)).astype(np.float32).tolist()
    vectors = [
        *cluster,
        *cluster[:3],
        *chain,
        *random_vectors,
        *INVALID_VECTORS * 2,
        [1.0, 2.0],
        [2.0, 4.01],
    ]
    rows = [(900 - n, vector, 1) for n, vector in enumerate(vectors)]
    rows += [(1000, cluster[0], 2), (1001, cluster[0], None), (1002, cluster[0], None)]
    rows += [rows[5], (None, cluster[1], 1), (None, None, None)]
    assert_same_rows(
        near_duplicate_vectors(embeddings(spark, rows)), brute_force_links(rows)
    )


def test_pairs_match_just_above_similarity_threshold_but_not_below(spark):
    rng, rows = np.random.default_rng(2), []
    for pair in range(1000):
        centre = rng.normal(size=64).astype(np.float32)
        neighbour = make_vectors_at_angle(
            rng, centre.astype(float), 1, math.acos(0.9799 if pair % 2 else 0.9801)
        )
        rows += [
            (2 * pair, centre.tolist(), pair % 3),
            (2 * pair + 1, *neighbour, pair % 3),
        ]
    matched_rows = (
        near_duplicate_vectors(embeddings(spark, rows)).filter("n_links > 0").collect()
    )
    assert all(
        row.vec_id % 4 < 2 and row.component_id == row.vec_id // 2 * 2
        for row in matched_rows
    )
    assert len(matched_rows) >= 0.99 * 1000


@pytest.mark.parametrize(
    "rows", [[], [(1, None, 1)], [(1, [1.0, 0.0], 1), (2, [1.0, 0.1], 1)]]
)
def test_near_duplicates_in_empty_and_tiny_tables(spark, rows):
    expected = brute_force_links(rows) if rows else []
    assert_same_rows(near_duplicate_vectors(embeddings(spark, rows)), expected)


def test_embedding_groups_query_matches_brute_force(spark, sample):
    rows = [tuple(row.values()) for row in sample.rows("embeddings")]
    assert_same_rows(
        queries.embedding_groups(spark, sample.folder), brute_force_links(rows)
    )


def test_pruning_keeps_diverse_edges_and_higher_alpha_keeps_more():
    angles = np.array([0.0, 0.1, 0.2, -0.3, 1.0])
    unit_vectors = np.column_stack([np.cos(angles), np.sin(angles)]).astype(np.float32)

    def prune_edges(alpha: float) -> list[int]:
        candidates = np.array([[4, 3, 2, 1, -1]])
        config = GraphConfig(degree=4, alpha=alpha)
        return pruned_graph.robust_prune(
            unit_vectors, np.array([0]), candidates, config
        )[0].tolist()

    assert prune_edges(1.0) == [1, 3, -1, -1]
    assert prune_edges(1.2) == [1, 3, 4, -1]


def test_large_graph_with_dense_cluster_has_high_recall():
    rng = np.random.default_rng(3)
    vectors = [
        *make_vectors_at_angle(rng, rng.normal(size=64), 1000, 0.1),
        *rng.normal(size=(2200, 64)),
    ]
    unit_vectors = rng.permutation(normalise_rows(np.array(vectors))).astype(np.float32)
    query_vectors = unit_vectors[:200]
    unit_vectors = unit_vectors[200:]
    edges, is_entry = pruned_graph.build(unit_vectors, GraphConfig())
    actual = pruned_graph.search(
        unit_vectors, edges, np.flatnonzero(is_entry), query_vectors, 64
    )[:, :5]
    expected = np.argsort(-query_vectors @ unit_vectors.T)[:, :5]
    assert np.mean([len(set(a) & set(b)) for a, b in zip(actual, expected)]) >= 0.95 * 5
    assert is_entry.sum() < 50


def test_search_nearest_matches_brute_force_on_edge_cases_and_ties(spark, tight):
    rng = np.random.default_rng(4)
    random_vectors = rng.normal(size=(150, 8)).astype(np.float32).tolist()
    vectors = [
        *random_vectors,
        *[random_vectors[0]] * 90,
        *INVALID_VECTORS,
        [1.0, 2.0],
        [2.0, 1.0],
        [5.0],
    ]
    rows = [(700 - n, vector, None) for n, vector in enumerate(vectors)]
    embeddings_df = embeddings(spark, [*rows, rows[3], (None, random_vectors[1], 1)])
    index = graph_search.build_index(embeddings_df, shard_rows=25)
    assert index.nodes.selectExpr("sum(size(vec_ids))").first()[0] == len(rows) - len(
        INVALID_VECTORS
    )
    result_df = graph_search.search_nearest(index, embeddings_df)
    assert_same_rows(
        result_df, brute_force_nearest_neighbours(rows, {row[0] for row in rows})
    )


def test_search_nearest_distinguishes_near_duplicates_and_scans_index_once(
    spark, capsys
):
    rng = np.random.default_rng(8)
    vectors = (rng.normal(size=64) + 1e-4 * rng.normal(size=(5000, 64))).astype(
        np.float32
    )
    embeddings_df = embeddings(
        spark, [(n, vector, None) for n, vector in enumerate(vectors.tolist())]
    )
    result_df = graph_search.search_nearest(
        graph_search.build_index(embeddings_df), embeddings_df.filter("vec_id % 50 = 0")
    )
    unit_vectors = normalise_rows(vectors.astype(float))
    expected = [
        {"query_id": query_id, "vec_id": vec_id}
        for query_id in range(0, 5000, 50)
        for vec_id in np.argsort(-unit_vectors @ unit_vectors[query_id])[1:6]
    ]
    assert (
        len(
            re.findall(
                r"FileScan parquet \[shard\S*embedding",
                get_query_plan(result_df, capsys),
            )
        )
        == 1
    )
    assert recall(collect_rows(result_df), expected) >= 0.95


def test_search_nearest_returns_no_rows_for_empty_index_or_queries(spark):
    empty_df = embeddings(spark, [])
    single_row_df = embeddings(spark, [(0, [1.0], 1)])
    assert (
        graph_search.search_nearest(
            graph_search.build_index(empty_df), single_row_df
        ).collect()
        == []
    )
    assert (
        graph_search.search_nearest(
            graph_search.build_index(single_row_df), empty_df
        ).collect()
        == []
    )


def test_nearest_neighbours_query_has_high_recall_and_exact_scores(spark, sample):
    rows = [tuple(row.values()) for row in sample.rows("embeddings")]
    expected = brute_force_nearest_neighbours(
        rows, {row[0] for row in rows if row[0] % 50 == 0}
    )
    actual = collect_rows(queries.nearest_neighbours(spark, sample.folder))
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.95
    expected_by_pair = group_rows(expected, "query_id", "vec_id")
    for row in actual:
        for match in expected_by_pair.get((row["query_id"], row["vec_id"]), []):
            assert row["score"] == pytest.approx(match["score"], abs=1e-12)
