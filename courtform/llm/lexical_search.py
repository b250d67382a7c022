"""Rank a corpus by BM25 for a set of queries, for example to find benchmark items in it.

*Terms* are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
The index is sharded by document, so even the most frequent term has a short posting list per shard.
Statistics are corpus-wide. Each shard finds its top-k documents with ``best_position``, and merging
those results gives the exact global top k.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    desc,
    floor,
    ln,
    struct,
)

from courtform.llm import limits, shards
from courtform.llm.arrays import (
    as_bytes,
    to_list_array,
    offsets_from_lengths,
    is_run_start,
    slice_batches,
    split_words,
)
from courtform.llm.best_position import ImpactLists
from courtform.llm.layout import materialise
from courtform.operators.skew import Lookup, skew_safe_join

# Lowercases term bytes and maps all other bytes to spaces.
_NORMALISATION_TABLE = bytes(
    n if n > 127 or chr(n).isalnum() else 32 for n in range(256)
).lower()

_POSTINGS_SCHEMA = (
    "shard bigint, term string, n_docs bigint, n_uses bigint,"
    " docs array<int>, uses array<int>, doc_ids array<bigint>"
)
_HITS_SCHEMA = "item_id bigint, doc_id bigint, score bigint"

# Stride between the shard ids of one task: a prime larger than any partition id.
_SHARD_STRIDE = 2**31 - 1


@dataclass(frozen=True)
class Bm25:
    """BM25 in integer arithmetic, so that sums are order-independent and ties are exact.

    ``k1`` is given in tenths and ``b`` in hundredths. A term in ``df`` of the ``N`` documents has
    the IDF weight ``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``.
    """

    k1: int = 20
    b: int = 50

    def impacts(
        self, term_freqs: np.ndarray, lengths: np.ndarray, n_docs: int, n_uses: int
    ) -> np.ndarray:
        """Return the length-normalised term frequency component of BM25, in millionths."""
        length_norm = 100 - self.b + self.b * lengths * n_docs // n_uses
        return 10**9 * term_freqs // (1000 * term_freqs + self.k1 * length_norm)


class LexicalIndex(NamedTuple):
    """An inverted index of ``n_docs`` documents with ``n_uses`` term occurrences in total.

    ``postings`` has one row per shard and term. ``docs`` holds indices into the shard's ``doc_ids``
    and ``uses`` holds the matching term frequencies. Each shard's header row has an empty term, and
    stores the ascending ids in ``doc_ids`` and the document lengths in ``uses``.
    """

    postings: DataFrame
    n_shards: int
    n_docs: int
    n_uses: int

    @classmethod
    def of(cls, postings: DataFrame) -> "LexicalIndex":
        """Create an index from materialised postings, such as those saved from an earlier index."""
        totals = postings.filter("term = ''").selectExpr(
            "count(*)", "sum(n_docs)", "sum(n_uses)"
        )
        return cls(postings, *(total or 0 for total in totals.first()))


def build_index(docs: DataFrame) -> LexicalIndex:
    """Index the full ``text`` of every row under its ``doc_id``, without a shuffle.

    Every row is a separate document, even if it is a duplicate or has a null id. Rows with no
    terms, such as null and empty texts, are skipped. Other columns are ignored.
    """
    texts = docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))
    return LexicalIndex.of(materialise(texts.mapInArrow(_index_task, _POSTINGS_SCHEMA)))


def search(
    index: LexicalIndex, items: DataFrame, k: int = 50, bm25: Bm25 = Bm25()
) -> DataFrame:
    """Return each item's top ``k`` documents scoring above 0 as ``item_id, rank, doc_id, score``.

    An item's query is the distinct terms of its full ``text``. Rows with the same ``item_id``,
    including null, form one item. Ties are broken by ascending ``doc_id``, nulls last. Items with
    no match produce no rows, so an empty index gives an empty result. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    texts = items.select(col("item_id").cast("bigint"), col("text").cast("string"))
    query_terms = materialise(
        texts.mapInArrow(_tokenise_task, "item_id bigint, term string").distinct()
    )
    matched_postings = Lookup(query_terms.select("term").distinct(), ["term"]).join(
        index.postings, "left_semi"
    )
    idf = floor(1000 * ln((2.0 * index.n_docs + 2) / (2.0 * F.sum("n_docs") + 1)))
    weights = (
        matched_postings.groupBy("term").agg(idf.alias("weight")).filter("weight > 0")
    )
    queries = (
        skew_safe_join(query_terms, weights, ["term"])
        .groupBy("item_id")
        .agg(collect_list(struct("term", "weight")).alias("terms"))
    )
    headers = index.postings.filter("term = ''")
    entries = matched_postings.unionByName(headers).drop("n_docs", "n_uses")
    impacts = partial(bm25.impacts, n_docs=index.n_docs, n_uses=index.n_uses)
    open_shard = partial(_ShardSearcher, impacts=impacts, k=k)
    hits = shards.query_all_shards(
        entries, headers, index.n_shards, queries, open_shard, _HITS_SCHEMA
    )
    order = [desc("score"), asc_nulls_last("doc_id")]
    ranked = shards.merge_top_k(hits, "item_id", order, k, index.n_shards)
    return ranked.select("item_id", "rank", "doc_id", "score")


def _split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    normalised = pa.array(
        [text.translate(_NORMALISATION_TABLE) for text in as_bytes(texts)], pa.binary()
    )
    return split_words(normalised.view(pa.string()))


def _tokenise_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for items in slice_batches(batches, limits.SLICE_BYTES):
        terms, offsets = _split_terms(items["text"])
        item_indices = np.repeat(np.arange(len(items)), np.diff(offsets))
        yield pa.record_batch(
            {"item_id": items["item_id"].take(item_indices), "term": terms}
        )


class _TermCounts(NamedTuple):
    """The vocabulary and per-document term frequencies of a batch of documents."""

    doc_ids: pa.Array
    lengths: np.ndarray
    vocabulary: pa.Array
    terms: np.ndarray
    docs: np.ndarray
    uses: np.ndarray


def _count_terms(docs: pa.RecordBatch) -> _TermCounts:
    terms, offsets = _split_terms(docs["text"])
    terms = terms.dictionary_encode()
    lengths = np.diff(offsets)
    doc_ids = docs["doc_id"].filter(lengths > 0)
    lengths = lengths[lengths > 0]
    doc_indices = np.repeat(np.arange(len(lengths)), lengths)
    pairs = np.sort(terms.indices.to_numpy().astype(np.int64) << 32 | doc_indices)
    run_starts = np.flatnonzero(is_run_start(pairs))
    columns = (
        *np.divmod(pairs[run_starts], 2**32),
        np.diff(run_starts, append=len(pairs)),
    )
    return _TermCounts(
        doc_ids,
        lengths,
        terms.dictionary,
        *(column.astype(np.int32) for column in columns)
    )


def _index_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index one partition. Shards never span tasks, so a retried task replaces whole shards."""
    shard_id = TaskContext.get().partitionId()
    term_counts = []
    shard_bytes = 0
    for docs in slice_batches(batches, limits.SLICE_BYTES):
        term_counts.append(_count_terms(docs))
        shard_bytes += docs.nbytes
        if shard_bytes >= limits.POSTING_SHARD_BYTES:
            yield from _build_postings(shard_id, term_counts)
            shard_id = shard_id + _SHARD_STRIDE
            term_counts = []
            shard_bytes = 0
    if term_counts:
        yield from _build_postings(shard_id, term_counts)


def _build_postings(
    shard_id: int, term_counts: list[_TermCounts]
) -> Iterator[pa.RecordBatch]:
    doc_ids, lengths, vocabularies, terms, docs, term_freqs = zip(*term_counts)
    all_ids = pa.concat_arrays(doc_ids)
    vocabulary = pa.concat_arrays(vocabularies)
    id_order = pc.sort_indices(all_ids).to_numpy()
    vocabulary = vocabulary.dictionary_encode()
    if not len(all_ids):
        return

    def remap_indices(
        local_indices: tuple, tables: tuple, mapping: np.ndarray
    ) -> np.ndarray:
        table_offsets = offsets_from_lengths([len(table) for table in tables])
        return np.concatenate(
            [
                mapping[offset:][indices]
                for indices, offset in zip(local_indices, table_offsets)
            ]
        )

    def build_batch(
        terms: pa.Array, offsets: np.ndarray, docs, term_freqs, ids: pa.Array
    ) -> pa.RecordBatch:
        columns = {
            "shard": np.full(len(terms), shard_id),
            "term": terms,
            "n_docs": np.diff(offsets),
            "n_uses": np.diff(offsets_from_lengths(term_freqs)[offsets]),
            "docs": to_list_array(offsets, docs.astype(np.int32)),
            "uses": to_list_array(offsets, term_freqs.astype(np.int32)),
        }
        return pa.record_batch(columns | {"doc_ids": ids})

    header_offsets = np.array([0, len(id_order)])
    ids = to_list_array(header_offsets, all_ids.take(id_order))
    yield build_batch(
        pa.array([""]),
        header_offsets,
        np.arange(len(id_order)),
        np.concatenate(lengths)[id_order],
        ids,
    )

    terms = remap_indices(terms, vocabularies, vocabulary.indices.to_numpy())
    docs = remap_indices(docs, doc_ids, id_order.argsort().astype(np.int32))
    order = np.argsort(terms.astype(np.int64) << 32 | docs)
    offsets = offsets_from_lengths(np.bincount(terms))
    null_ids = pa.nulls(len(vocabulary.dictionary), ids.type)
    yield build_batch(
        vocabulary.dictionary,
        offsets,
        docs[order],
        np.concatenate(term_freqs)[order],
        null_ids,
    )


class _ShardSearcher:
    """Sorts a shard's posting lists by impact once, then serves any number of queries from them."""

    def __init__(self, entries: pa.RecordBatch, impacts, k: int):
        is_header = pc.equal(entries["term"], "")
        header = entries.filter(is_header)
        postings = entries.filter(pc.invert(is_header))
        docs = postings["docs"].flatten().to_numpy()
        term_freqs, lengths = (
            batch["uses"].flatten().to_numpy().astype(int)
            for batch in (postings, header)
        )
        offsets = offsets_from_lengths(postings["docs"].value_lengths().to_numpy())
        self._lists = ImpactLists(offsets, docs, impacts(term_freqs, lengths[docs]))
        self._terms = postings["term"]
        self._doc_ids = header["doc_ids"].flatten()
        self._k = k

    def __call__(self, queries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        terms, weights = queries["terms"].flatten().flatten()
        list_indices = pc.index_in(terms, self._terms).fill_null(-1).to_numpy()
        weighted_terms = np.column_stack((list_indices, weights.to_numpy()))
        terms_by_query = np.split(
            weighted_terms, queries["terms"].value_lengths().to_numpy().cumsum()[:-1]
        )
        docs, scores, _ = zip(
            *(
                self._lists.top(*query[query[:, 0] >= 0].T, self._k)
                for query in terms_by_query
            )
        )
        query_indices = np.repeat(
            np.arange(len(terms_by_query)), [len(top_docs) for top_docs in docs]
        )
        yield pa.record_batch(
            {
                "item_id": queries["item_id"].take(query_indices),
                "doc_id": self._doc_ids.take(np.concatenate(docs)),
                "score": np.concatenate(scores),
            }
        )
