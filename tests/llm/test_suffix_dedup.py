import hashlib
import random
from collections import Counter
from itertools import groupby

import pytest

from courtform.llm import queries
from courtform.llm.suffix_dedup import remove_indexed_repeats, remove_repeats
from courtform.llm.suffix_index import SuffixIndex
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    documents,
    prose,
    make_repetitive_rows,
    with_clashing_columns,
)


def brute_force_dedup(
    rows: list[tuple], width: int, passage_width: int | None = None
) -> list[dict]:
    def hash_windows(data: bytes, width: int = width) -> list[int]:
        return [hash(data[i : i + width]) for i in range(len(data) - width + 1)]

    window_counts = Counter(
        key for _, text in set(rows) for key in hash_windows((text or "").encode())
    )
    passage_hashes = {
        row: set(hash_windows((row[1] or "").encode(), passage_width or width))
        for row in rows
    }
    doc_counts = Counter(key for hashes in passage_hashes.values() for key in hashes)
    results = []
    for doc_id, text in rows:
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for offset, key in enumerate(hash_windows(data)):
            if window_counts[key] > 1:
                removal_mask[offset : offset + width] = b"\1" * width
        runs = [
            list(run)
            for removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if removed
        ]
        spans = [{"start": run[0], "stop": run[-1] + 1} for run in runs]
        kept_bytes = bytes(
            byte for byte, removed in zip(data, removal_mask) if not removed
        )
        results.append(
            {"doc_id": doc_id, "n_bytes": len(data), "spans": spans, "kept": kept_bytes}
        )
        results[-1]["shares_passage"] = any(
            doc_counts[key] > 1 for key in passage_hashes[doc_id, text]
        )
    return results


@pytest.mark.parametrize(
    ("min_bytes", "vocabulary", "batches"), [(400, 5000, 3), (60, 3, 1)]
)
def test_matches_brute_force_on_edge_cases(spark, min_bytes, vocabulary, batches):
    rows = make_repetitive_rows(min_bytes, vocabulary)
    result = remove_repeats(
        with_clashing_columns(documents(spark, rows)), min_bytes, batches
    )
    assert_same_rows(result, brute_force_dedup(rows, min_bytes))


def test_matches_brute_force_with_skewed_prefixes_and_small_chunks(spark, tight):
    rows = make_repetitive_rows(7)
    expected = brute_force_dedup(rows, 90, 50)
    assert_same_rows(remove_repeats(documents(spark, rows), 90, 2, 50), expected)


def test_repeats_require_min_length_and_do_not_span_documents(spark):
    rng = random.Random(1)
    long, short, split = (rng.randbytes(200).hex()[:size] for size in (400, 399, 400))
    texts = [
        f"<{long}>",
        f"({long})",
        f"<{short}>",
        f"({short})",
        split[:200],
        split[200:],
        split,
    ]
    result = remove_repeats(
        documents(spark, list(enumerate(texts))).coalesce(1), batches=1
    )
    deduped_texts = [row.kept.decode() for row in result.orderBy("doc_id").collect()]
    assert deduped_texts == ["<>", "()", *texts[2:]]


def test_periodic_runs_and_shared_passages_below_removal_threshold(spark):
    rng = random.Random(3)
    texts = []
    for period in (1, 2, 3, 7, 20, 45, 130):
        for length in (70, 119, 125, 150, 700):
            pattern = (
                texts[-1][40:] if length == 119 else rng.randbytes(period).hex()
            )[:period]
            texts.append(
                rng.randbytes(20).hex() + (pattern * 700)[:length] + "!" * (length % 2)
            )
    rows = [*enumerate(texts), (4, texts[4])]
    expected = brute_force_dedup(rows, 120, 60)
    assert len({(row["spans"] != [], row["shares_passage"]) for row in expected}) == 4
    assert_same_rows(remove_repeats(documents(spark, rows), 120, 1, 60), expected)


def test_20mb_single_byte_run_produces_few_index_records(spark, tmp_path):
    text_expr = "concat('<', repeat('a', INT(id) + 20000000), '>') AS text"
    docs = spark.range(1).selectExpr("id AS doc_id", text_expr)
    index = SuffixIndex(spark, str(tmp_path), shards=2, min_bytes=200, max_bytes=400)
    index.add(docs)
    assert index.ties().count() < 1000
    [row] = remove_indexed_repeats(docs, index).collect()
    assert (row.kept, row.shares_passage) == (b"<>", False)


def test_index_levels_merge_like_binary_counter_and_persist_across_reopens(
    spark, tmp_path
):
    rng = random.Random(2)
    passage = prose(rng, 80)
    rows = [(n, f"{prose(rng, 60)} {passage if n % 2 == 0 else ''}") for n in range(5)]
    levels = []
    for row in rows:
        index = SuffixIndex(spark, str(tmp_path), shards=2, min_bytes=20)
        index.add(documents(spark, [row]).coalesce(1))
        levels.append(index.levels)
    assert levels == [{0: 1}, {1: 2}, {0: 3, 1: 2}, {2: 4}, {0: 5, 2: 4}]
    result = remove_indexed_repeats(documents(spark, rows), index)
    assert_same_rows(result, brute_force_dedup(rows, 20))
    with pytest.raises(ValueError, match="holds 20-bytes-2-shards"):
        SuffixIndex(spark, str(tmp_path), shards=3, min_bytes=20)


def test_empty_input(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample):
    rows = [(row["doc_id"], row["text"]) for row in sample.rows("documents")]
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_bytes": row["n_bytes"],
            "n_removed": row["n_bytes"] - len(row["kept"]),
            "n_spans": len(row["spans"]),
            "kept_sha256": hashlib.sha256(row["kept"]).hexdigest(),
            "shares_passage": int(row["shares_passage"]),
        }
        for row in brute_force_dedup(rows, 400, 200)
    ]
    assert_same_rows(queries.repeated_bytes(spark, sample.folder), expected)
