"""Score text quality with a ``byte_network`` trained on labelled documents.

A byte-level model is language-agnostic and needs no tokenizer or hand-written rules. Training is
distributed: the labelled sample is partitioned, each partition trains a model replica on its own
untruncated texts, and the replicas are averaged after every round (McDonald, Hall and Mann, 2010).
Only weights are collected to the driver.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    pmod,
    xxhash64,
)

from courtform.llm import limits
from courtform.llm.arrays import as_bytes, slice_batches, iter_groups, text_slices
from courtform.llm.byte_network import Network
from courtform.llm.layout import materialise
from courtform.sources.scratch import scratch_scope

_REPLICA_SCHEMA = "part int, n_steps bigint, weights binary"


@dataclass(frozen=True)
class Training:
    """Training hyperparameters. Training is deterministic for the same texts and labels.

    Attributes:
        max_texts: Maximum number of labelled rows, sampled by a hash of their ids.
        parts: Number of partitions, each of which trains one replica in parallel.
        rounds: Number of averaging rounds. Each round covers the whole sample.
        min_steps: Minimum steps per replica per round. Small samples get extra epochs to reach it.
        step_texts: Minibatch size for each Adam step.
        learning_rate: Initial learning rate, decayed linearly across rounds.
    """

    max_texts: int = 8_000
    parts: int = 6
    rounds: int = 4
    min_steps: int = 60
    step_texts: int = 16
    learning_rate: float = 0.02
    seed: int = 0


def train(
    docs: DataFrame, labels: DataFrame, training: Training = Training()
) -> Network:
    """Train on the ``docs`` whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Null labels, null ids and extra columns are ignored. Identical texts are deduplicated and their
    labels averaged. If an id has several texts, the lexicographically smallest is used. Null text
    is treated as empty. With no labelled texts, the network always predicts 0.5.
    """
    with scratch_scope():
        sample = materialise(_sample_labelled_docs(docs, labels, training))
        n_texts, n_positive = sample.agg(count("*"), F.sum("quality")).first()
        network = Network.untrained(
            training.seed, ((n_positive or 0) + 1) / (n_texts + 2)
        )
        if not n_texts:
            return network
        steps_per_pass = math.ceil(n_texts / (training.parts * training.step_texts))
        passes = math.ceil(training.min_steps / steps_per_pass)
        for round_no in range(training.rounds):
            task = partial(_train_round_task, network, training, round_no, passes)
            _, step_counts, replicas = zip(
                *sorted(sample.mapInArrow(task, _REPLICA_SCHEMA).collect())
            )
            weights = [np.frombuffer(replica, np.float32) for replica in replicas]
            network = network.with_vector(
                np.average(weights, axis=0, weights=step_counts)
            )
        return network


def with_scores(docs: DataFrame, network: Network) -> DataFrame:
    """Add ``score``, the probability of good quality, based only on the full ``text``.

    No shuffle is required. All rows and columns are preserved, including duplicates and rows with
    null ids, and an existing ``score`` column is overwritten. Null text is treated as empty and
    scored as one chunk of padding. A very long text uses a few times its size in memory. Empty
    input produces empty output.
    """
    return docs.withColumn("score", _score_column(network))


def drop_poor(docs: DataFrame, network: Network, threshold: float = 0.3) -> DataFrame:
    """Filter to rows scoring at least ``threshold`` (see ``with_scores``), adding no columns."""
    return docs.filter(_score_column(network) >= threshold)


def _text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def _score_column(network: Network) -> Column:
    @arrow_udf("double")
    def predict_quality(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in text_slices(texts, limits.SLICE_BYTES):
                yield pa.array(network.probabilities(as_bytes(texts[row_slice])))

    return predict_quality(_text_or_empty())


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, training: Training
) -> DataFrame:
    """Return the sample's ``text``, ``quality`` and ``part``. Only ids and labels are broadcast."""
    sampled_labels = (
        labels.select("doc_id", col("quality").cast("int"))
        .filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id", lit(training.seed)), "doc_id")
        .limit(training.max_texts)
    )
    text_hash = xxhash64("text", lit(training.seed))
    return (
        docs.select("doc_id", _text_or_empty().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "quality")
        .agg(F.min("text").alias("text"))
        .groupBy("text")
        .agg(avg("quality").alias("quality"))
        .withColumn("part", pmod(text_hash, lit(training.parts)).cast("int"))
        .repartitionById(training.parts, "part")
        .sortWithinPartitions(text_hash)
    )


def _train_round_task(
    start: Network,
    training: Training,
    round_no: int,
    passes: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run one round of Adam (Kingma and Ba, 2015) per partition and yield the replica's weights."""
    learning_rate = training.learning_rate * (1 - round_no / training.rounds)
    for (partition_id,), rows in iter_groups(batches, ["part"]):
        rng = np.random.default_rng([training.seed, round_no, partition_id])
        network = start
        first_moment = 0.0
        second_moment = 0.0
        for step, minibatch in enumerate(
            _iter_minibatches(rows, passes, training.step_texts, rng), start=1
        ):
            gradient = network.gradient(*minibatch).as_vector()
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-4)
            )
            network = network.with_vector(network.as_vector() - learning_rate * update)
        weights = network.as_vector().tobytes()
        yield pa.record_batch(
            {"part": np.int32([partition_id]), "n_steps": [step], "weights": [weights]}
        )


def _iter_minibatches(
    batches: Iterable[pa.RecordBatch],
    passes: int,
    batch_size: int,
    rng: np.random.Generator,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(texts, labels)`` minibatches, holding one partition slice in memory at a time."""
    for rows in slice_batches(batches, limits.SLICE_BYTES):
        texts = as_bytes(rows["text"])
        labels = rows["quality"].to_numpy()
        for _ in range(passes):
            for indices in np.array_split(
                rng.permutation(len(rows)), -(-len(rows) // batch_size)
            ):
                yield texts[indices], labels[indices]
