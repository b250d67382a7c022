"""Detect consecutively repeated word sequences in a text and collapse each to a single period.

Crawlers, templates and text generators can get stuck repeating a word, a line or whole pages. Words
are separated by ASCII whitespace. A *run* is a span of words that repeats with a minimal period,
meets the length required by ``RunRule``, and cannot be extended in either direction with that
period. Runs may overlap or nest. There is no upper limit on the period.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, arrow_udf, col, lit, when

from courtform.llm import limits
from courtform.llm.arrays import (
    to_list_array,
    merge_spans,
    offsets_from_lengths,
    outside,
    split_words,
    text_slices,
)
from courtform.llm.run_scan import RunRule, find_periodic_runs

_RUN_TYPE = "struct<start:bigint,length:bigint,period:bigint>"
_RESULT_TYPES = {
    "runs": f"array<{_RUN_TYPE}>",
    "n_words": "bigint",
    "n_dropped": "bigint",
    "collapsed": "string",
}


def with_runs(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Add columns describing the periodic runs in each full ``text``, without a shuffle.

    - ``runs``: each run's ``start`` (a zero-based word index), ``length`` and ``period``, sorted by
      start and then period.
    - ``n_words`` and ``n_dropped``. A word is dropped if it falls in a run after its first period.
    - ``collapsed``: the remaining words, joined by single spaces.

    All rows and columns are preserved, including duplicates and rows with a null id; existing
    columns with these four names are overwritten. A null or empty text has no words and collapses
    to an empty string. Memory use is linear in the longest text. Empty input gives empty output.
    """
    fields = ",".join(f"{name}:{sql_type}" for name, sql_type in _RESULT_TYPES.items())

    @arrow_udf(f"struct<{fields}>")
    def periodic_runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in text_slices(texts, limits.SLICE_BYTES):
                yield _analyse_runs(texts[row_slice], rule)

    result = periodic_runs(col("text").cast("string"))
    return docs.withColumns({name: result[name] for name in _RESULT_TYPES})


def most_repeated_run(runs_col: str = "runs") -> Column:
    """Return the run with the most repetitions, or null if there are no runs.

    ``length / period`` is compared as an exact fraction, and ties go to the first run.
    """

    def max_by_repetitions(best: Column, run: Column) -> Column:
        keep_best = best["length"] * run["period"] >= run["length"] * best["period"]
        return when(keep_best, best).otherwise(run)

    return aggregate(runs_col, lit(None).cast(_RUN_TYPE), max_by_repetitions)


def _analyse_runs(texts: pa.Array, rule: RunRule) -> pa.StructArray:
    words, offsets = split_words(texts)
    word_ids = words.dictionary_encode().indices.to_numpy()
    starts, lengths, periods = find_periodic_runs(word_ids, offsets, rule).T
    doc_indices = offsets.searchsorted(starts, side="right") - 1
    starts = starts - offsets[doc_indices]
    runs = pa.StructArray.from_arrays(
        [starts, lengths, periods], ["start", "length", "period"]
    )
    repeated_spans = merge_spans(
        doc_indices, starts + periods, starts + lengths, len(texts)
    )
    keep_mask, n_kept = outside(repeated_spans, offsets)
    columns = [
        to_list_array(doc_indices.searchsorted(np.arange(len(offsets))), runs),
        np.diff(offsets),
        np.diff(offsets) - n_kept,
        pc.binary_join(
            to_list_array(offsets_from_lengths(n_kept), words.filter(keep_mask)), " "
        ),
    ]
    return pa.StructArray.from_arrays(columns, list(_RESULT_TYPES))
