"""Find long repeats as shared high-level symbols by running rounds of ``recompression`` in Spark.

Each round hashes runs and pairs into new symbols over several passes, shuffles the symbols by hash,
and materialises those that occur more than once in the corpus. A symbol containing a unique one
cannot be shared, so the next round reads only the materialised symbols and no text. Its symbols are
about ten times as long.

Equal 128-bit hashes (``name`` and ``rest``) identify equal word sequences. A symbol that occurs in
an earlier document is thus a verified repeat, and costs a single record regardless of its length.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from courtform.llm import limits
from courtform.llm.arrays import is_run_start, slice_batches, split_words
from courtform.llm.blocks import BLOCK_SCHEMA, unpack_blocks
from courtform.llm.layout import DOC_KEY, materialise
from courtform.llm.recompression import apply_passes, hash_words
from courtform.llm.sieve import Routes, DuplicateFinder

# A symbol covers the words from ``start`` to ``stop`` of the document keyed by ``id``, ``variant``.
SYMBOL_DTYPE = np.dtype(
    [
        ("name", "u8"),
        ("rest", "u8"),
        ("id", "i8"),
        ("variant", "i8"),
        ("chunk", "i4"),
        ("start", "i4"),
        ("stop", "i4"),
        ("is_repeat", "?"),
    ]
)

# The passes of each round. A pass reduces the symbol count by a quarter, giving symbols of roughly
# 24, 240 and 2,400 words.
ROUNDS = (range(0, 11), range(11, 19), range(19, 27))


def find_shared_symbols(docs: DataFrame, routes: Routes) -> DataFrame:
    """Return the shared ``SYMBOL_DTYPE`` records of all rounds, in blocks routed to their chunks.

    ``docs`` needs ``chunk``, ``DOC_KEY`` and ``text`` columns, and is read once without a shuffle.
    A symbol may appear more than once. ``is_repeat`` means that a document with a smaller id
    contains the same words.
    """
    sieve = DuplicateFinder(routes, _deduplicate_symbols, SYMBOL_DTYPE, SYMBOL_DTYPE)

    def run_round(previous_level: DataFrame, passes: range) -> DataFrame:
        def recompress_chunk(blocks: pa.Table) -> pa.Table:
            return sieve.send(
                _recompress_shared(unpack_blocks(blocks, SYMBOL_DTYPE), passes),
                blocks["target"][0].as_py(),
            )

        return (
            routes.shuffled(previous_level)
            .groupBy("target")
            .applyInArrow(recompress_chunk, BLOCK_SCHEMA)
        )

    levels = [
        materialise(
            sieve.findings(docs.mapInArrow(partial(_first_round, sieve), BLOCK_SCHEMA))
        )
    ]
    for passes in ROUNDS[1:]:
        levels.append(materialise(sieve.findings(run_round(levels[-1], passes))))
    return reduce(DataFrame.unionByName, levels)


def _first_round(
    sieve: DuplicateFinder, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in slice_batches(batches, limits.CHUNK_BYTES):
        symbols = np.concatenate(
            list(map(_symbols_from_texts, slice_batches([docs], limits.SLICE_BYTES)))
        )
        yield from sieve.send(symbols, docs["chunk"][0].as_py()).to_batches()


def _symbols_from_texts(docs: pa.RecordBatch) -> np.ndarray:
    words, offsets = split_words(docs["text"])
    hash_halves, word_ids = hash_words(words)
    is_doc_start = np.zeros(len(words) + 1, bool)
    is_doc_start[offsets] = True
    hashes, starts = apply_passes(
        [half[word_ids] for half in hash_halves], is_doc_start[:-1], ROUNDS[0]
    )

    doc_indices = offsets.searchsorted(starts, side="right") - 1
    symbols = np.zeros(len(starts), SYMBOL_DTYPE)
    symbols["name"], symbols["rest"] = hashes
    for field in (*DOC_KEY, "chunk"):
        symbols[field] = docs[field].to_numpy()[doc_indices]
    symbols["start"] = starts - offsets[doc_indices]
    symbols["stop"] = symbols["start"] + np.diff(starts, append=len(words))
    return symbols


def _recompress_shared(shared: np.ndarray, passes: range) -> np.ndarray:
    """Apply further recompression passes to each contiguous span of shared symbols."""
    shared = shared.take(np.lexsort((shared["start"], shared["variant"], shared["id"])))
    is_span_start = is_run_start(shared["id"]) | is_run_start(shared["variant"])
    is_distinct = is_span_start | is_run_start(shared["start"])
    shared = shared.compress(is_distinct)
    is_span_start = is_span_start[is_distinct] | (
        shared["start"] != np.roll(shared["stop"], 1)
    )

    hashes, starts = apply_passes(
        [shared["name"], shared["rest"]], is_span_start, passes
    )
    symbols = shared.take(starts)
    symbols["name"], symbols["rest"] = hashes
    symbols["stop"] = shared["stop"][starts + np.diff(starts, append=len(shared)) - 1]
    return symbols


def _deduplicate_symbols(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one symbol with the smallest id per hash, and all symbols whose hash is shared."""
    symbols = symbols.take(np.lexsort((symbols["id"], symbols["name"])))
    is_first = is_run_start(symbols["name"]) | is_run_start(symbols["rest"])
    symbols["is_repeat"] = (
        symbols["id"] > symbols["id"][is_first][is_first.cumsum() - 1]
    )
    return symbols.compress(is_first), symbols.compress(
        ~(is_first & np.roll(is_first, -1))
    )
