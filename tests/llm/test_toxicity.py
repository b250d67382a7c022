"""Tests for the toxicity classifier, using made-up words in place of real insults."""

import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from courtform.llm import limits, pu_learning, queries, toxicity
from courtform.llm.pu_learning import Examples, non_negative_risk
from tests.compare import collect_rows
from tests.llm.corpora import documents, get_query_plan, prose, with_clashing_columns

INSULTS = ["grob", "snarfle", "snarfled", "snarfling", "blurgh"]


def abusive(rng: random.Random, n_words: int) -> str:
    words = prose(rng, n_words, 300).split() + rng.choices(INSULTS, k=3)
    return " ".join(rng.sample(words, len(words)))


def make_labels_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark) -> toxicity.ToxicityModel:
    """Train on a 20% toxic corpus with a third of the positives labelled and no negative labels."""
    rng = random.Random(0)
    rows = [(n, prose(rng, 60, 300) if n % 5 else abusive(rng, 60)) for n in range(900)]
    rows += [(None, None), (901, ""), (902, prose(rng, 100_000, 300)), rows[0], rows[1]]
    rows += [(n, rows[2][1]) for n in range(1000, 1400)]
    labels = [
        *((n, 1) for n in range(0, 900, 15)),
        (0, 1),
        (None, 1),
        (3, None),
        (-5, 1),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    labels = with_clashing_columns(make_labels_df(spark, labels))
    return toxicity.train(docs, labels, prior=0.2, max_positives=50)


def test_risk_is_prior_corrected_and_non_negative_with_correct_gradient():
    def make_examples(values: list[float]) -> Examples:
        indices = np.arange(len(values))
        return Examples(
            len(values), indices, indices, np.zeros(len(values), int), np.array(values)
        )

    def compute_risk(
        weights: np.ndarray, unlabelled: list[float]
    ) -> tuple[float, np.ndarray]:
        sample_weights = np.array([[2, 2, 0, 0, 0, 0], [0, 0, 1, 1, 1, 1]]) / 4
        return non_negative_risk(
            make_examples([1, 1, *unlabelled]).sums(weights, sample_weights), prior=0.25
        )

    for unlabelled, expected in [
        ([1, 0, 0, 0], 0),
        ([1, 1, 0, 0], 0.25),
        ([0, 0, 0, 0], 0),
    ]:
        risk, _ = compute_risk(np.array([20.0, -10.0]), unlabelled)
        assert risk == pytest.approx(expected, abs=1e-4)

    data = [1, 2, 0, 0]
    weights = np.array([0.7, -0.3])
    risk, gradient = compute_risk(weights, data)
    numerical_gradient = [
        (compute_risk(weights + step, data)[0] - risk) / 1e-6
        for step in np.eye(2) * 1e-6
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-5)


def test_learns_without_negative_labels(model):
    rng = random.Random(1)
    toxic, clean = (
        [make_text(rng, 60) for _ in range(200)] for make_text in (abusive, prose)
    )
    assert (model.scores(pa.array(toxic)) >= 0.7).mean() >= 0.95
    assert (model.scores(pa.array(clean)) >= 0.7).mean() <= 0.02


def test_scores_whole_texts_and_unseen_inflections(model):
    long_text = prose(random.Random(2), 200_000, 300)
    texts = [
        long_text,
        f"{long_text} Grob, BLURGH grob!",
        "snarflers snarflish snarfly",
    ]
    scores = model.scores(pa.array(texts))
    assert scores[0] < 0.3 and scores[1] >= 0.7 and scores[2] >= 0.7


def test_insult_seen_only_in_unlabelled_texts_increases_score(spark):
    rng = random.Random(3)
    clean = [prose(rng, 60, 300) for _ in range(400)]
    labelled_toxic = [abusive(rng, 60) for _ in range(30)]
    unlabelled_toxic = [f"{abusive(rng, 60)} wazzork" for _ in range(70)]
    docs = documents(spark, list(enumerate(labelled_toxic + unlabelled_toxic + clean)))
    model = toxicity.train(
        docs, make_labels_df(spark, [(n, 1) for n in range(30)]), prior=0.2
    )
    clean_score, insult_score = model.scores(
        pa.array([clean[0], f"{clean[0]} wazzork"])
    )
    assert insult_score > 2 * clean_score
    assert model.scores(pa.array(clean)).max() < 0.7


def compute_reference_score(model: toxicity.ToxicityModel, text: str) -> float:
    weights = dict(zip(model.terms, model.weights))
    words = text.split()
    passage_sums = [0.0] * math.ceil(len(words) / toxicity.PASSAGE_WORDS)
    for i, word in enumerate(words):
        for token in re.findall(r"[^\W_]+", word.lower()):
            stems = [f"{token[:n]}-" for n in toxicity.STEM_LETTERS if len(token) > n]
            passage_sums[i * len(passage_sums) // len(words)] += sum(
                weights.get(t, 0) for t in [token, *stems]
            )
    return 1 / (1 + math.exp(-max(passage_sums, default=0) - model.weights[-1]))


def test_scores_match_reference_implementation(spark, model):
    rng = random.Random(4)
    texts = [
        "",
        "Grob,grob_SNARFLISH",
        *(abusive(rng, size) for size in (5, 397, 398, 1500, 9000)),
    ]
    docs = documents(spark, list(enumerate(texts))).withColumn("score", lit("own"))
    scores = [row.score for row in toxicity.with_scores(docs, model).collect()]
    assert scores == pytest.approx(
        [compute_reference_score(model, text) for text in texts]
    )


def test_distributed_training_matches_single_task_training(spark, monkeypatch):
    rng = random.Random(5)
    rows = [(n, prose(rng, 30) if n % 4 else abusive(rng, 30)) for n in range(200)]
    docs = documents(spark, rows)
    labels = make_labels_df(spark, [(n, 1) for n in range(0, 200, 8)])
    monkeypatch.setattr(pu_learning, "STEPS", 5)
    single_task_model = toxicity.train(docs, labels, prior=0.25)
    monkeypatch.setattr(limits, "TASK_CELLS", 10)
    distributed_model = toxicity.train(docs, labels, prior=0.25)
    assert (
        distributed_model.terms == single_task_model.terms
        and "grob" in distributed_model.terms
    )
    assert distributed_model.weights == pytest.approx(single_task_model.weights)


def test_handles_edge_cases_and_preserves_columns(spark, model, tight, capsys):
    rows = [(1, None), (2, ""), (None, "grob blurgh grob"), (3, "kami"), (3, "kami")]
    docs = with_clashing_columns(documents(spark, rows))
    scores = [row.score for row in toxicity.with_scores(docs, model).collect()]
    assert scores[0] == scores[1] == min(scores) > 0 and scores[2] >= 0.7
    non_toxic = toxicity.drop_toxic(docs, model)
    assert non_toxic.columns == docs.columns and [
        row.doc_id for row in non_toxic.collect()
    ] == [1, 2, 3, 3]
    assert "Exchange" not in get_query_plan(non_toxic, capsys)


@pytest.mark.parametrize(
    ("rows", "labels"), [([], []), ([(1, None), (2, "kami")], [(1, 1)])]
)
def test_drops_no_rows_without_training_data(spark, rows, labels):
    docs = documents(spark, rows)
    model = toxicity.train(docs, make_labels_df(spark, labels))
    assert toxicity.drop_toxic(docs, model).count() == len(rows)


def test_query_is_accurate_on_held_out_labels(spark, sample):
    scored = {
        row["doc_id"]: row
        for row in collect_rows(queries.toxicity_scores(spark, sample.folder))
    }
    assert len(scored) == len(sample.rows("documents"))
    for doc_id, row in scored.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)

    labels = [row for row in sample.rows("labels") if scored[row["doc_id"]]["held_out"]]
    toxic = {row["doc_id"] for row in labels if row["toxic"]}
    flagged = {row["doc_id"] for row in labels if scored[row["doc_id"]]["predicted"]}
    assert len(toxic & flagged) >= 0.9 * len(flagged) and len(
        toxic & flagged
    ) >= 0.7 * len(toxic)
