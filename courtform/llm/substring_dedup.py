"""Remove passages that also occur in an earlier document, using ``recompression`` to find them.

Documents are partitioned into *chunks* of a few megabytes and processed in four steps.

1. Match long repeats: rounds of recompression find the ``long_repeats``. Every window inside a
   symbol that occurs in an earlier document is a duplicate and skips further matching. This leaves
   the ends of repeats, where symbols depend on context, and repeats too short for a high-level
   symbol.
2. Generate candidates: the other windows' anchors, which are low-level symbols, are shuffled by
   hash. A window with a unique anchor cannot be a duplicate, which prunes most of the corpus.
3. Verify: candidate windows are hashed in full to 96 bits and shuffled by that hash. Those outside
   the earliest document with the same hash are duplicates.
4. Remove: the matches are routed back to their chunks, which drop the duplicate words.

Step 1 never marks a window's earliest occurrence, so the later steps miss nothing. All hashes are
compared via ``sieve``, where a passage in a third of the corpus takes no more space than any other.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from courtform.llm import limits
from courtform.llm.arrays import (
    to_list_array,
    byte_lengths,
    merge_spans,
    offsets_from_lengths,
    is_run_start,
    outside,
    ranges,
    split_words,
)
from courtform.llm.blocks import BLOCK_SCHEMA, SETTLED, filter_by_kind, unpack_blocks
from courtform.llm.layout import (
    DOC_KEY,
    MAX_ID,
    key_columns,
    materialise,
    task_count,
    text_bytes,
)
from courtform.llm.long_repeats import SYMBOL_DTYPE, find_shared_symbols
from courtform.llm.recompression import anchors, pair_names, hash_words
from courtform.llm.sieve import Routes, DuplicateFinder

# Block kind for shared symbols.
_SYMBOLS = 0

# A window is identified by its chunk and its ``start`` word offset within that chunk.
_CANDIDATE_DTYPE = np.dtype([("chunk", "i4"), ("start", "i4"), ("n_windows", "i4")])
_ANCHOR_DTYPE = np.dtype([("name", "u8"), *_CANDIDATE_DTYPE.descr])
_WINDOW_DTYPE = np.dtype(
    [("name", "u8"), ("rest", "u4"), ("id", "i8"), ("chunk", "i4"), ("start", "i4")]
)

# A window is a duplicate if the window at ``like`` is. A self-reference marks a confirmed duplicate.
_MATCH_DTYPE = np.dtype([("chunk", "i4"), ("start", "i4"), ("like", "i4")])

_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, n_removed bigint,"
    " spans array<struct<start:bigint,stop:bigint>>, text string"
)


def remove_repeated_passages(docs: DataFrame, width: int = 13) -> DataFrame:
    """Remove every window of ``width`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Windows are matched against the
    original input, so the first document containing a passage keeps every occurrence of it.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` as
    maximal ranges of word positions, and ``text``, the remaining words joined by single spaces.

    A null text has no words, and texts are never truncated. Rows sharing a ``doc_id``, including
    duplicate rows, are not deduplicated against each other. Null ids sort last. Other columns are
    ignored, and empty input produces empty output.
    """
    if width < 2:
        raise ValueError("a window has at least two words")
    total_bytes = docs.agg(text_bytes()).first()[0]
    routes = Routes.between(
        task_count(docs.sparkSession, total_bytes, limits.CHUNK_BYTES)
    )
    chunked_docs = assign_chunks(docs, routes.size)
    symbols = find_shared_symbols(chunked_docs, routes).withColumn(
        "kind", lit(_SYMBOLS)
    )
    anchor_finder = DuplicateFinder(
        routes, _deduplicate_anchors, _ANCHOR_DTYPE, _CANDIDATE_DTYPE
    )
    window_finder = DuplicateFinder(
        routes, _deduplicate_windows, _WINDOW_DTYPE, _MATCH_DTYPE
    )

    def cogroup_chunks(*results: DataFrame):
        # Re-alias the columns on each call, as both sides of the cogroup derive from them.
        chunks = chunked_docs.repartitionById(routes.size, "chunk").toDF(
            *chunked_docs.columns
        )
        blocks = routes.shuffled(reduce(DataFrame.unionByName, results, symbols))
        return chunks.groupBy("chunk").cogroup(blocks.groupBy("target"))

    def emit_anchors(rows: pa.Table, blocks: pa.Table) -> pa.Table:
        chunk = _Chunk(rows, blocks, width)
        return anchor_finder.send(chunk.anchors(), chunk.number)

    def emit_windows(rows: pa.Table, blocks: pa.Table) -> pa.Table:
        chunk = _Chunk(rows, blocks, width)
        candidates = unpack_blocks(filter_by_kind(blocks, SETTLED), _CANDIDATE_DTYPE)
        return window_finder.send(chunk.windows(candidates), chunk.number)

    def remove_duplicates(rows: pa.Table, blocks: pa.Table) -> pa.Table:
        return _Chunk(rows, blocks, width).without(
            unpack_blocks(filter_by_kind(blocks, SETTLED), _MATCH_DTYPE)
        )

    # Materialising reshuffles the text, but avoids having anchors and windows on disk at once.
    candidates = materialise(
        anchor_finder.findings(
            cogroup_chunks().applyInArrow(emit_anchors, BLOCK_SCHEMA)
        )
    )
    matches = window_finder.findings(
        cogroup_chunks(candidates).applyInArrow(emit_windows, BLOCK_SCHEMA)
    )
    return cogroup_chunks(matches).applyInArrow(remove_duplicates, _RESULT_SCHEMA)


def assign_chunks(docs: DataFrame, n_chunks: int) -> DataFrame:
    """Return each document's ``DOC_KEY``, ``doc_id``, ``text`` and hash-assigned ``chunk``."""
    chunk = pmod(xxhash64(*DOC_KEY), lit(n_chunks)).cast("int")
    typed_cols = col("doc_id").cast("bigint"), col("text").cast("string")
    return docs.select(*key_columns("text"), *typed_cols).withColumn("chunk", chunk)


class _Chunk:
    """A chunk's tokenised documents, sorted by key so that positions are deterministic."""

    def __init__(self, rows: pa.Table, blocks: pa.Table, width: int):
        rows = rows.sort_by([(name, "ascending") for name in DOC_KEY])
        self.number = rows["chunk"][0].as_py()
        self.width = width
        self.doc_ids = rows["doc_id"]
        self.ids = rows["id"].to_numpy()
        self.words, self.offsets = split_words(rows["text"].combine_chunks())

        symbols = unpack_blocks(filter_by_kind(blocks, _SYMBOLS), SYMBOL_DTYPE)
        symbols = symbols.compress(
            symbols["is_repeat"] & (symbols["stop"] - symbols["start"] >= width)
        )
        doc_keys = _pack_pairs(self.ids, rows["variant"].to_numpy())
        doc_indices = pc.index_in(
            _pack_pairs(symbols["id"], symbols["variant"]), doc_keys
        ).to_numpy()
        n_windows = symbols["stop"] - symbols["start"] - width + 1
        self.is_settled = np.zeros(len(self.words), bool)
        self.is_settled[
            ranges(self.offsets[doc_indices] + symbols["start"], n_windows)
        ] = True

    def anchors(self) -> np.ndarray:
        """Return one record per run of consecutive unresolved windows with the same anchor."""
        (hashes, _), word_ids = hash_words(self.words)
        starts = ranges(
            self.offsets[:-1], np.maximum(np.diff(self.offsets) - self.width + 1, 0)
        )
        starts = starts[~self.is_settled[starts]]
        hashes = anchors(hashes[word_ids], byte_lengths(self.words), self.width)[starts]
        run_starts = np.flatnonzero(
            is_run_start(hashes) | is_run_start(starts - np.arange(len(starts)))
        )
        records = np.empty(len(run_starts), _ANCHOR_DTYPE)
        records["name"], records["chunk"] = hashes[run_starts], self.number
        records["start"], records["n_windows"] = starts[run_starts], np.diff(
            run_starts, append=len(starts)
        )
        return records

    def windows(self, candidates: np.ndarray) -> np.ndarray:
        """Return one record, with its full hash, for each window covered by ``candidates``."""
        is_candidate = np.zeros(len(self.words), bool)
        is_candidate[ranges(candidates["start"], candidates["n_windows"])] = True
        starts = np.flatnonzero(is_candidate)
        hash_halves, word_ids = hash_words(self.words)
        records = np.empty(len(starts), _WINDOW_DTYPE)
        records["name"], records["rest"] = (
            reduce(
                pair_names,
                (word_hashes[offset:][starts] for offset in range(self.width)),
            )
            >> dropped_bits
            for word_hashes, dropped_bits in zip(
                hash_halves.take(word_ids, axis=1), (0, 32)
            )
        )
        records["id"] = self.ids[self._owners(starts)]
        records["chunk"], records["start"] = self.number, starts
        return records

    def without(self, matches: np.ndarray) -> pa.Table:
        """Return the documents with long repeats and duplicates confirmed by ``matches`` removed."""
        starts = matches["start"]
        reference_starts = matches["like"]
        is_duplicate = np.zeros(len(self.words), bool)
        is_duplicate[starts[starts == reference_starts]] = True
        starts = np.append(
            starts[is_duplicate[reference_starts]], np.flatnonzero(self.is_settled)
        )
        doc_indices = self._owners(starts)
        starts = starts - self.offsets[doc_indices]
        spans = merge_spans(doc_indices, starts, starts + self.width, len(self.doc_ids))
        keep_mask, n_kept = outside(spans, self.offsets)
        return pa.table(
            {
                "doc_id": self.doc_ids,
                "n_words": np.diff(self.offsets),
                "n_removed": np.diff(self.offsets) - n_kept,
                "spans": spans,
                "text": pc.binary_join(
                    to_list_array(
                        offsets_from_lengths(n_kept), self.words.filter(keep_mask)
                    ),
                    " ",
                ),
            }
        )

    def _owners(self, starts: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, starts, side="right") - 1


def _pack_pairs(left: np.ndarray, right: np.ndarray) -> pa.Array:
    """Pack pairs of 64-bit integers into 16-byte values that Arrow can hash."""
    return pa.array(np.column_stack([left, right]).view("S16").ravel(), pa.binary(16))


def _deduplicate_anchors(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one record per hash, and the candidate windows of all records that share a hash."""
    order = np.argsort(records["name"])
    is_first = is_run_start(records["name"][order])
    keep_mask, is_shared = np.empty((2, len(records)), bool)
    keep_mask[order], is_shared[order] = is_first, ~(is_first & np.roll(is_first, -1))
    candidates = records.compress(is_shared)[list(_CANDIDATE_DTYPE.names)].astype(
        _CANDIDATE_DTYPE
    )
    return records.compress(keep_mask), candidates


def _deduplicate_windows(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the earliest records seen so far for each hash, and match records for the rest."""
    group_ids = (
        _pack_pairs(records["name"], records["rest"])
        .dictionary_encode()
        .indices.to_numpy()
    )
    min_ids = np.full(len(records), MAX_ID)
    np.minimum.at(min_ids, group_ids, records["id"].copy())
    is_duplicate = records["id"] > min_ids[group_ids]

    earliest_indices = np.flatnonzero(~is_duplicate)
    representatives = np.zeros(len(records), np.intp)
    representatives[group_ids[earliest_indices]] = earliest_indices
    representatives = representatives[group_ids]
    has_local_reference = (representatives != np.arange(len(records))) & (
        records["chunk"][representatives] == records["chunk"]
    )
    reference_starts = np.where(
        is_duplicate, records["start"], records["start"][representatives]
    )

    is_resolved = is_duplicate | has_local_reference
    matches = np.empty(is_resolved.sum(), _MATCH_DTYPE)
    matches["chunk"], matches["start"] = (
        records["chunk"][is_resolved],
        records["start"][is_resolved],
    )
    matches["like"] = reference_starts[is_resolved]
    return records.compress(~is_resolved), matches
