"""Tests for BM25 lexical search. All texts are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from courtform.llm import queries
from courtform.llm.arrays import offsets_from_lengths
from courtform.llm.best_position import ImpactLists
from courtform.llm.lexical_search import Bm25, LexicalIndex, build_index, search
from courtform.llm.queries_sql import BENCHMARK_MATCHES
from tests.compare import assert_same_rows
from tests.llm.corpora import documents, get_query_plan, prose, with_clashing_columns


def make_impact_lists(posting_lists: list[dict[int, int]]) -> ImpactLists:
    docs, impacts = np.array(
        [entry for postings in posting_lists for entry in sorted(postings.items())]
    ).T
    return ImpactLists(
        offsets_from_lengths([len(postings) for postings in posting_lists]),
        docs,
        impacts,
    )


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_bm25(
    rows: list[tuple], items: list[tuple], k: int, k1: int, b: int
) -> list[dict]:
    docs = [
        (doc_id, Counter(tokenize(text))) for doc_id, text in rows if tokenize(text)
    ]
    n_tokens = sum(term_freqs.total() for _, term_freqs in docs)
    doc_freqs = Counter(term for _, term_freqs in docs for term in term_freqs)
    terms_by_item = defaultdict(set)
    for item_id, text in items:
        terms_by_item[item_id].update(tokenize(text))

    def compute_idf(term: bytes) -> int:
        return math.floor(
            1000 * math.log((2 * len(docs) + 2) / (2 * doc_freqs[term] + 1))
        )

    def score_document(terms: set, term_freqs: Counter) -> int:
        length_norm = 100 - b + b * term_freqs.total() * len(docs) // n_tokens
        return sum(
            compute_idf(t)
            * (10**9 * term_freqs[t] // (1000 * term_freqs[t] + k1 * length_norm))
            for t in terms
        )

    ranked = []
    for item_id, terms in terms_by_item.items():
        hits = sorted(
            (-score_document(terms, term_freqs), doc_id is None, doc_id)
            for doc_id, term_freqs in docs
        )
        ranked += [
            {"item_id": item_id, "rank": rank, "doc_id": doc_id, "score": -neg_score}
            for rank, (neg_score, _, doc_id) in enumerate(hits[:k], start=1)
            if neg_score
        ]
    return ranked


def make_benchmark_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, queries.SCHEMAS["benchmark"])


IMPACT_LIST_STRATEGY = st.dictionaries(
    st.integers(0, 40), st.integers(0, 4), min_size=1
)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(IMPACT_LIST_STRATEGY, st.integers(1, 3)), min_size=1, max_size=5
    ),
    st.integers(1, 8),
)
def test_best_position_search_returns_exact_top_k_with_ties(weighted_lists, k):
    posting_lists, weights = zip(*weighted_lists)
    scores = Counter()
    for postings, weight in weighted_lists:
        scores.update({doc: weight * impact for doc, impact in postings.items()})
    expected = sorted((-score, doc) for doc, score in scores.items() if score)[:k]
    impact_lists = make_impact_lists(posting_lists)
    for stride in (1, 16):
        top_k = impact_lists.top(
            np.arange(len(posting_lists)), np.array(weights), k, stride
        )
        assert list(zip(-top_k.scores, top_k.docs)) == expected


def test_best_position_search_terminates_earlier_than_threshold_algorithm():
    # Sorted access to the first entry of each list gives a score upper bound of 20. Random access has
    # also visited the second entries, which tightens the bound to 8, below the top score of 14.
    tail = dict.fromkeys(range(2, 100), 3)
    impact_lists = make_impact_lists([{0: 10, 1: 4} | tail, {1: 10, 0: 4} | tail])
    top_k = impact_lists.top(np.arange(2), np.ones(2, int), k=1, stride=1)
    assert (top_k.docs.tolist(), top_k.scores.tolist(), top_k.n_scored) == (
        [0],
        [14],
        2,
    )


def test_search_continues_when_upper_bound_equals_kth_score():
    impact_lists = make_impact_lists(
        [{7: 6, 8: 5, 9: 5}, {7: 4, 8: 5, 9: 5}, {1: 1, 7: 1, 8: 1, 9: 1}]
    )
    assert impact_lists.top(np.arange(3), np.ones(3, int), k=2, stride=1).n_scored == 4


@pytest.mark.parametrize(("k", "k1", "b"), [(7, 20, 50), (500, 12, 75)])
def test_sharded_search_matches_brute_force_on_edge_cases(spark, tight, k, k1, b):
    rng = random.Random(0)
    texts = [f"the {prose(rng, rng.randrange(1, 60), 200)}" for _ in range(200)]
    texts += ["the same kami again"] * 100
    texts += [None, "", "?! --", "É é_X9\0x9", f"{prose(rng, 50_000)} needle"]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += [
        rows[0],
        (rows[1][0], "the same kami again"),
        (None, "the same kami again"),
    ]
    items = [(item_id, prose(rng, 8, 200)) for item_id in range(20)]
    items += [(0, "SAME same"), (20, None), (21, "unheard"), (22, "É x9"), (23, "the")]
    items += [(24, "same"), (None, "needle"), (None, "again")]

    clashing_columns = {name: lit("own") for name in ("score", "rank", "n_docs")}
    index = build_index(
        with_clashing_columns(documents(spark, rows)).withColumns(clashing_columns)
    )
    assert index.n_shards > 8
    items_df = with_clashing_columns(make_benchmark_df(spark, items)).withColumn(
        "doc_id", lit(1)
    )
    assert_same_rows(
        search(index, items_df, k, Bm25(k1, b)), brute_force_bm25(rows, items, k, k1, b)
    )


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], [(1, "kami")]), ([(1, None)], [(1, "kami")]), ([(1, "kami")], [])],
)
def test_search_returns_no_rows_for_empty_index_or_queries(spark, rows, items):
    result_df = search(
        build_index(documents(spark, rows)), make_benchmark_df(spark, items)
    )
    assert (
        result_df.columns == ["item_id", "rank", "doc_id", "score"]
        and result_df.count() == 0
    )


def test_saved_index_is_searchable_without_source_documents(spark, tmp_path, capsys):
    docs_df = documents(spark, [(1, "red fox"), (2, "red hen"), (3, "fox fox")])
    build_index(docs_df).postings.write.parquet(f"{tmp_path}/index")
    loaded_index = LexicalIndex.of(spark.read.parquet(f"{tmp_path}/index"))
    result_df = search(loaded_index, make_benchmark_df(spark, [(0, "Fox")]))
    assert [row.doc_id for row in result_df.orderBy("rank").collect()] == [3, 1]
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition", get_query_plan(result_df, capsys)
    )


def test_benchmark_query_matches_reference_sql(spark, sample):
    assert_same_rows(
        queries.benchmark_matches(spark, sample.folder), sample.sql(BENCHMARK_MATCHES)
    )
