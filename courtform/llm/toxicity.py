"""Score texts for toxicity, having learned from confirmed toxic texts and unlabelled ones.

Reports confirm what is toxic, but nobody certifies the rest, so the classifier is trained by
``pu_learning``. Its *terms* are words and their first few letters, which carry over to inflections
that no report has shown. A text is cut into passages and is as toxic as the worst of them: length
neither dilutes abuse nor adds up harmless words.

Most toxic texts are never reported. Those that a first classifier finds among the unlabelled ones
join the positives of a second, which so gives weight to abuse that few or no reports show.

The whole corpus is the unlabelled set. Its terms are counted and its risk is summed on the cluster,
and only the classifier's terms and weights pass through the driver.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    expr,
    lit,
    log,
    make_valid_utf8,
    rint,
    size,
    when,
    xxhash64,
)

from courtform.llm import limits, pu_learning
from courtform.llm.arrays import (
    to_list_array,
    offsets_from_lengths,
    is_run_start,
    ranges,
    slice_batches,
    split_words,
    text_slices,
)
from courtform.llm.layout import materialise, task_count
from courtform.llm.pu_learning import Examples
from courtform.operators.skew import skew_safe_join
from courtform.sources.scratch import scratch_scope

PASSAGE_WORDS = 400
STEM_LETTERS = (4, 5, 6, 7)

# A term is a candidate if several toxic texts have it, with this log-likelihood ratio against
# chance, and if this share of the texts that have it is thought to be toxic.
_MIN_EVIDENCE = 4.0
_MIN_PRECISION = 0.3

# The price of half a squared weight, in missed positives; and the bias at which training starts.
_PENALTY = 0.02
_START_BIAS = -4.0

# The first classifier's score from which an unlabelled text is a positive for the second.
_SUSPECT_SCORE = 0.5

# Per text that has any of the terms: how many ``times`` each occurs in which of its passages.
_FEATURE_COLUMNS = ("passages", "terms", "times")
_FEATURE_SCHEMA = (
    f"digest bigint, {', '.join(f'{name} array<int>' for name in _FEATURE_COLUMNS)}"
)


@dataclass(frozen=True)
class ToxicityModel:
    """The ``terms`` that count, their ``weights`` followed by the bias, and the ``prior`` used."""

    terms: list[str]
    weights: np.ndarray
    prior: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The score of each text, between 0 and 1."""
        cells = _count_terms(texts, pa.array(self.terms, pa.string()))
        return _build_examples(len(texts), *cells).scores(self.weights)


def train(
    docs: DataFrame,
    labels: DataFrame,
    prior: float | None = None,
    max_positives: int = 6_000,
) -> ToxicityModel:
    """Learn from the ``docs`` whose ``doc_id`` has ``toxic`` = 1 in ``labels``, against all others.

    No text is ever taken as clean. Copies of a text count once, as toxic if any is confirmed. Null
    labels and ids are ignored. Without a confirmed text the model gives everything a low score.

    Args:
        prior: The share of toxic texts in the corpus. By default it is their share among labelled
            texts or, if no label is 0, the share of confirmed texts in the corpus.
        max_positives: The bound on the sample of positives. Confirmed texts come before suspects.
    """
    texts = docs.select("doc_id", _valid_text().alias("text"))
    texts = texts.withColumn("digest", xxhash64("text"))
    verdicts = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    verdicts = verdicts.agg(F.max(expr("int(int(toxic) = 1)")).alias("toxic"))
    with scratch_scope():
        distinct = materialise(
            texts.join(verdicts, "doc_id", "left")
            .groupBy("digest")
            .agg(F.max("toxic").alias("toxic"), F.count("*").alias("copies"))
        )
        n_texts, n_labelled, n_toxic = distinct.selectExpr(
            "count(*)", "count(toxic)", "count_if(toxic = 1)"
        ).first()
        if not n_toxic:
            return ToxicityModel([], np.array([_START_BIAS]), 0.0)
        prior = prior or n_toxic / (n_labelled if n_labelled > n_toxic else n_texts)
        corpus = _Corpus(texts, distinct, n_texts, prior)
        confirmed = distinct.filter("toxic = 1").select("digest", "toxic")
        terms, weights, examples = corpus.fit(confirmed, max_positives)
        suspects = examples.mapInArrow(
            partial(_filter_toxic_candidates, weights), "digest bigint"
        )
        positives = confirmed.join(suspects, "digest", "full")
        terms, weights, _ = corpus.fit(positives, max_positives)
    counts = weights[:-1] > 0
    return ToxicityModel(
        terms.filter(counts).to_pylist(), weights[np.append(counts, True)], prior
    )


def with_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, from the whole of ``text`` and nothing else. Nothing is shuffled.

    Every row is kept with all its columns, repeated rows too, and a column named ``score`` is
    replaced. Null and empty texts get the model's lowest score, and no rows give no rows.
    """
    return docs.withColumn("score", _make_score_udf(model)(_valid_text()))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """The rows, unchanged, whose score as in ``with_scores`` is below ``threshold``."""
    return docs.filter(_make_score_udf(model)(_valid_text()) < threshold)


def _valid_text() -> Column:
    return make_valid_utf8(col("text").cast("string"))


def _make_score_udf(model: ToxicityModel) -> Callable[[Column], Column]:
    @arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in text_slices(texts, limits.SLICE_BYTES):
                yield pa.array(model.scores(texts[rows]))

    return toxicity


class _Corpus:
    """All ``n_texts`` different texts as unlabelled examples, with their terms counted once."""

    def __init__(
        self, texts: DataFrame, distinct: DataFrame, n_texts: int, prior: float
    ):
        self._texts = texts.drop("doc_id")
        self._n_texts = n_texts
        self._prior = prior
        copied = distinct.filter("copies > 1").select("digest", "copies")
        shared = skew_safe_join(self._texts, copied, ["digest"], "left").fillna(
            {"copies": 1}
        )
        self._counts = materialise(_term_counts(shared, "texts"))

    def fit(
        self, positives: DataFrame, bound: int
    ) -> tuple[pa.Array, np.ndarray, DataFrame]:
        """The terms that mark a sample of ``positives``, their weights, and all texts' cells."""
        drawn = materialise(
            positives.orderBy(desc("toxic"), "digest").limit(bound).select("digest")
        )
        sizes = np.array([drawn.count(), self._n_texts])
        candidates = self._candidates(drawn, *sizes.tolist()).toArrow().sort_by("term")
        terms = candidates["term"].combine_chunks()
        evidence = candidates["evidence"].to_numpy()
        cells = self._texts.mapInArrow(
            partial(_featurise_task, terms), _FEATURE_SCHEMA
        ).distinct()
        marked = broadcast(drawn.withColumn("is_positive", lit(True)))
        examples = materialise(cells.join(marked, "digest", "left").fillna(False))

        start = np.append(-_START_BIAS * evidence / (evidence + 10), _START_BIAS)
        penalty = _PENALTY * self._prior / sizes[0]
        learn = partial(
            pu_learning.fit, prior=self._prior, start=start, penalty=penalty
        )
        return terms, _run_training(examples, sizes, learn), examples

    def _candidates(
        self, drawn: DataFrame, n_positives: int, n_texts: int
    ) -> DataFrame:
        sample = self._texts.join(broadcast(drawn), "digest").distinct()
        sample = sample.repartition(
            task_count(drawn.sparkSession, n_positives, 1_000), "digest"
        )
        counts = _term_counts(sample.withColumn("copies", lit(1)), "positives")
        texts = col("texts")
        positives = col("positives")
        expected = texts * (n_positives / n_texts)
        others = texts - positives
        against = when(others > 0, others * log(others / (texts - expected))).otherwise(
            0
        )
        return (
            counts.join(self._counts, "term")
            .filter(
                (positives > expected)
                & (self._prior * positives / expected >= _MIN_PRECISION)
            )
            .select(
                "term",
                (positives * log(positives / expected) + against).alias("evidence"),
            )
            .filter(col("evidence") >= _MIN_EVIDENCE)
        )


def _term_counts(texts: DataFrame, name: str) -> DataFrame:
    """The terms that several texts have, and how many. A text's ``copies`` share its count."""
    shares = texts.mapInArrow(_count_task, "term string, share double")
    counts = shares.groupBy("term").agg(rint(F.sum("share")).alias(name))
    return counts.filter(col(name) > 1)


def _count_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in slice_batches(batches, limits.SLICE_BYTES):
        words, offsets = split_words(docs["text"])
        words = words.dictionary_encode()
        word_nos, terms = _terms(words.dictionary)
        terms = terms.dictionary_encode()
        places, term_nos = _expand_term_positions(
            words, word_nos, terms.indices.to_numpy()
        )
        pairs = np.sort(
            np.repeat(np.arange(len(docs)), np.diff(offsets))[places] << 32 | term_nos
        )
        owners, term_nos = np.divmod(pairs[is_run_start(pairs)], 2**32)
        shares = np.bincount(term_nos, 1 / docs["copies"].to_numpy()[owners]).astype(
            float
        )
        yield pa.record_batch({"term": terms.dictionary, "share": shares})


def _featurise_task(
    terms: pa.Array, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in slice_batches(batches, limits.SLICE_BYTES):
        owners, *cells = _count_terms(docs["text"], terms)
        firsts = np.flatnonzero(is_run_start(owners))
        lists = (
            to_list_array(np.append(firsts, len(owners)), part.astype(np.int32))
            for part in cells
        )
        yield pa.record_batch(
            [docs["digest"].take(owners[firsts]), *lists], ["digest", *_FEATURE_COLUMNS]
        )


def _filter_toxic_candidates(
    weights: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator:
    for rows in batches:
        yield rows.select(["digest"]).filter(
            _unpack_examples(rows)[0].scores(weights) >= _SUSPECT_SCORE
        )


def _run_training(
    examples: DataFrame, sizes: np.ndarray, learn: Callable
) -> np.ndarray:
    """Run ``learn`` in one task if that can hold the cells, and else with a job per step."""

    def means(weights: np.ndarray, excess: np.ndarray) -> np.ndarray:
        return _empty_text_sums(weights, np.ones(2)) + excess / sizes[:, None]

    def in_one_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(map(_unpack_examples, batches))
        yield pa.record_batch(
            {"weights": [learn(lambda at: means(at, _term_contributions(at, held)))]}
        )

    def on_cluster(weights: np.ndarray) -> np.ndarray:
        def own_excess(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            excess = _term_contributions(
                weights, map(_unpack_examples, batches)
            ).ravel()
            yield pa.record_batch(
                {"place": excess.nonzero()[0], "amount": excess[excess != 0]}
            )

        summed = examples.mapInArrow(own_excess, "place bigint, amount double").groupBy(
            "place"
        )
        places, amounts = (
            column.to_numpy() for column in summed.sum("amount").toArrow().columns
        )
        return means(
            weights, np.bincount(places, amounts, 2 * len(weights) + 2).reshape(2, -1)
        )

    n_cells = examples.agg(F.sum(size("terms"))).first()[0]
    if not n_cells:
        return learn(lambda weights: means(weights, _term_contributions(weights, [])))
    if n_cells > limits.TASK_CELLS:
        return learn(on_cluster)
    [learned] = (
        examples.coalesce(1).mapInArrow(in_one_task, "weights array<double>").collect()
    )
    return np.array(learned.weights)


def _empty_text_sums(weights: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return Examples(1, *np.zeros((4, 0), int)).sums(weights, counts[:, None])


def _term_contributions(
    weights: np.ndarray, parts: Iterable[tuple[Examples, np.ndarray]]
) -> np.ndarray:
    """What the examples' terms add to the sums of either role. Texts without any need no row."""
    excess = np.zeros((2, len(weights) + 1))
    for examples, roles in parts:
        excess += examples.sums(weights, roles) - _empty_text_sums(
            weights, roles.sum(axis=1)
        )
    return excess


def _unpack_examples(rows: pa.RecordBatch) -> tuple[Examples, np.ndarray]:
    """Stored cells as examples, and for each whether it is a positive and that it is unlabelled."""
    owners = np.repeat(np.arange(len(rows)), rows["terms"].value_lengths())
    examples = _build_examples(
        len(rows),
        owners,
        *(rows[name].flatten().to_numpy() for name in _FEATURE_COLUMNS),
    )
    return examples, np.array([rows["is_positive"].to_numpy(False), np.ones(len(rows))])


def _build_examples(
    count: int, owners: np.ndarray, passages: np.ndarray, *cells: np.ndarray
) -> Examples:
    opens = is_run_start(owners) | is_run_start(passages)
    return Examples(count, owners[opens], opens.cumsum() - 1, *cells)


def _count_terms(texts: pa.Array, terms: pa.Array) -> tuple[np.ndarray, ...]:
    """In order, each text, passage and one of ``terms`` that go together, and how many times."""
    owners, passages, term_nos = _find_term_matches(texts, terms)
    opens = is_run_start(owners) | is_run_start(passages)
    cells, times = np.unique(opens.cumsum() - 1 << 32 | term_nos, return_counts=True)
    firsts = np.flatnonzero(opens)[cells >> 32]
    return owners[firsts], passages[firsts], cells % 2**32, times


def _find_term_matches(
    texts: pa.Array, terms: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each occurrence of one of ``terms``, in order: its text, its passage there, and its term."""
    words, offsets = split_words(texts)
    words = words.dictionary_encode()
    word_nos, found = _terms(words.dictionary)
    term_nos = pc.index_in(found, terms).fill_null(-1).to_numpy()
    places, term_nos = _expand_term_positions(
        words, word_nos[term_nos >= 0], term_nos[term_nos >= 0]
    )
    owners = np.searchsorted(offsets, places, side="right") - 1
    n_words = np.diff(offsets)[owners]
    n_passages = -(-n_words // PASSAGE_WORDS)
    return owners, (places - offsets[owners]) * n_passages // n_words, term_nos


def _terms(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The terms of some distinct words, and which word each comes from."""
    parts = pc.split_pattern_regex(pc.utf8_lower(words), r"[^\pL\pM\pN]+")
    origins = parts.value_parent_indices().to_numpy()
    parts = parts.flatten()
    lengths = pc.utf8_length(parts).to_numpy()
    word_nos = [origins[lengths > 0]]
    terms = [parts.filter(lengths > 0)]
    for letters in STEM_LETTERS:
        stems = pc.utf8_slice_codeunits(parts.filter(lengths > letters), 0, letters)
        word_nos.append(origins[lengths > letters])
        terms.append(pc.binary_join_element_wise(stems, "", "-"))
    return np.concatenate(word_nos), pa.concat_arrays(terms)


def _expand_term_positions(
    words: pa.DictionaryArray, word_nos: np.ndarray, term_nos: np.ndarray
) -> tuple:
    """Spread the terms of distinct words over the running text: their places, and the terms."""
    n_terms = np.bincount(word_nos, minlength=len(words.dictionary))
    running = words.indices.to_numpy()
    places = np.flatnonzero(n_terms[running])
    firsts = offsets_from_lengths(n_terms)[running[places]]
    counts = n_terms[running[places]]
    by_word = term_nos[np.argsort(word_nos, kind="stable")]
    return np.repeat(places, counts), by_word[ranges(firsts, counts)]
