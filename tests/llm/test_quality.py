"""Tests for the quality classifier, using synthetic high- and low-quality text."""

import math
import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import desc, lit

from courtform.llm import byte_network, quality, queries
from courtform.llm.byte_network import (
    CHUNK_BYTES,
    FILTER_BYTES,
    OVERLAP_BYTES,
    Chunks,
    Network,
)
from tests.compare import collect_rows
from tests.llm.corpora import documents, get_query_plan, prose, with_clashing_columns

FAST_TRAINING = quality.Training(max_texts=300, parts=3, rounds=3, min_steps=40)


def good(rng: random.Random) -> str:
    return prose(rng, rng.randrange(10, 90))


def junk(rng: random.Random) -> str:
    words = good(rng).split()
    return rng.choice(
        [" ".join(words[:1] * len(words)), "$$ ".join(words), " | ".join(words)]
    )


def make_labels_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "doc_id bigint, quality int")


def make_training_tables(spark) -> tuple:
    rng = random.Random(0)
    rows = [(n, good(rng) if n % 4 else junk(rng)) for n in range(400)]
    rows += [
        (None, None),
        (401, None),
        (402, prose(rng, 20_000)),
        rows[0],
        (1, good(rng)),
    ]
    labels = [
        *((n, int(n % 4 > 0)) for n in range(403)),
        (0, 0),
        (None, 1),
        (3, None),
        (-5, 0),
    ]
    docs = with_clashing_columns(documents(spark, rows)).withColumn(
        "quality", lit("own")
    )
    return docs, with_clashing_columns(make_labels_df(spark, labels)).withColumn(
        "text", lit("own")
    )


@pytest.fixture(scope="module")
def network(spark) -> Network:
    return quality.train(*make_training_tables(spark), FAST_TRAINING)


def make_random_network() -> Network:
    rng = np.random.default_rng(0)
    return Network(
        *(layer + rng.normal(0, 0.1, layer.shape) for layer in Network.untrained(0))
    )


def compute_reference_score(network: Network, text: bytes) -> float:
    symbols = [*text, *[byte_network.PADDING] * (CHUNK_BYTES - len(text))]
    last_start = len(symbols) - CHUNK_BYTES
    features = []
    for start in [*range(0, last_start, CHUNK_BYTES - OVERLAP_BYTES), last_start]:
        offsets = range(start, start + CHUNK_BYTES - FILTER_BYTES + 1)
        windows = [
            network.embedding[symbols[i : i + FILTER_BYTES]].ravel() for i in offsets
        ]
        max_pooled = np.max([window @ network.filters for window in windows], axis=0)
        centred = max_pooled - byte_network.TYPICAL_MAX_ACTIVATION
        features.append(np.tanh(centred @ network.hidden + network.hidden_bias))
    return 1 / (
        1
        + math.exp(-np.mean(features, axis=0) @ network.output - network.output_bias[0])
    )


@pytest.mark.parametrize("size", [0, 1, CHUNK_BYTES, CHUNK_BYTES + 1, 248, 249, 5000])
def test_chunks_overlap_and_cover_every_byte(size):
    starts = Chunks.of([bytes(size)]).starts
    assert starts[0] == 0 and starts[-1] + CHUNK_BYTES == max(size, CHUNK_BYTES)
    assert all(0 < stride <= CHUNK_BYTES - OVERLAP_BYTES for stride in np.diff(starts))


def test_scores_match_reference_implementation_on_edge_cases(spark, tight, capsys):
    rng = random.Random(1)
    network = make_random_network()
    texts = [
        None,
        "",
        "x",
        "\0字" * 50,
        *(prose(rng, n_words) for n_words in (15, 31, 1000)),
    ]
    rows = [*enumerate(texts), (4, texts[4]), (None, texts[5])]
    docs = with_clashing_columns(documents(spark, rows)).withColumn("score", lit("own"))
    scored = quality.with_scores(docs, network)
    expected = [
        compute_reference_score(network, (text or "").encode()) for _, text in rows
    ]
    assert [row.score for row in scored.collect()] == pytest.approx(expected)
    assert scored.columns == docs.columns and "Exchange" not in get_query_plan(
        scored, capsys
    )


def test_log_loss_gradient_matches_finite_differences():
    rng = random.Random(2)
    network = make_random_network()
    texts = [b"", good(rng).encode(), junk(rng).encode()]
    labels = np.array([0, 1, 0.5])

    def log_loss(weights: np.ndarray) -> float:
        scores = network.with_vector(weights).probabilities(texts)
        return -np.mean(labels * np.log(scores) + (1 - labels) * np.log(1 - scores))

    weights = network.as_vector()
    gradient = network.gradient(texts, labels)
    zero_network = network.with_vector(np.zeros_like(weights))
    for name, layer_gradient in gradient._asdict().items():
        direction = np.random.default_rng(0).normal(0, 1e-8, layer_gradient.shape)
        step = zero_network._replace(**{name: direction}).as_vector()
        loss_delta = (log_loss(weights + step) - log_loss(weights - step)) / 2
        assert loss_delta == pytest.approx(
            (layer_gradient * direction).sum(), rel=1e-4, abs=0
        )


def test_classifies_held_out_texts_of_any_length(network):
    rng = random.Random(3)
    good_texts, junk_texts = (
        [make_text(rng).encode() for _ in range(200)] for make_text in (good, junk)
    )
    assert (network.probabilities(good_texts) >= 0.3).mean() >= 0.98
    assert (network.probabilities(junk_texts) < 0.3).mean() >= 0.95
    good_score, junk_score = network.probabilities(
        [b" ".join(good_texts * 20), b" ".join(good_texts + junk_texts * 20)]
    )
    assert good_score >= 0.3 > junk_score


def test_training_does_not_depend_on_row_order_or_partitions(spark, network):
    docs, labels = make_training_tables(spark)
    retrained = quality.train(
        docs.repartition(3), labels.orderBy(desc("doc_id")), FAST_TRAINING
    )
    assert retrained.as_vector() == pytest.approx(network.as_vector())


def test_filter_keeps_high_quality_rows_unchanged(spark, network):
    text = good(random.Random(4))
    docs = documents(spark, [(1, text), (1, text), (2, text.replace(" ", "$$ "))])
    assert quality.drop_poor(docs, network).collect() == docs.collect()[:2]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "kami")]])
def test_scores_default_to_half_without_training_data(spark, rows):
    docs = documents(spark, rows)
    network = quality.train(docs, make_labels_df(spark, [(1, None), (7, 1)]))
    assert [row.score for row in quality.with_scores(docs, network).collect()] == [
        0.5
    ] * len(rows)


def test_query_is_accurate_on_held_out_labels(spark, large_sample):
    sample = large_sample
    scored = {
        row["doc_id"]: row
        for row in collect_rows(queries.quality_scores(spark, sample.folder))
    }
    assert len(scored) == len(sample.rows("documents"))
    for doc_id, row in scored.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)

    labels = [row for row in sample.rows("labels") if scored[row["doc_id"]]["held_out"]]
    for label, min_recall in ((1, 0.99), (0, 0.95)):
        predictions = [
            scored[row["doc_id"]]["predicted"]
            for row in labels
            if row["quality"] == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions)
