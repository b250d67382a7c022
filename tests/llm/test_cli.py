"""Tests for the corpus CLI. All rows are synthetic."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from courtform.llm.cli import main

DOCS_SCHEMA = "doc_id bigint, source string, text string"
VECTORS_SCHEMA = "vec_id bigint, embedding array<float>, label int"


@pytest.fixture
def table(spark, tmp_path):
    def write_table(
        rows: list[tuple], schema: str = DOCS_SCHEMA, name: str = "input"
    ) -> str:
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(
            str(tmp_path / name)
        )
        return str(tmp_path / name)

    return write_table


@pytest.fixture
def run(spark, tmp_path):
    def run_command(command: str, input_path: str, *options: str) -> list[dict]:
        main([command, input_path, str(tmp_path / command), *options])
        return pq.read_table(tmp_path / command).to_pylist()

    return run_command


def index_by_doc_id(rows: list[dict], column: str = "text") -> dict:
    return {row["doc_id"]: row[column] for row in rows}


def test_extract_converts_html_to_text(table, run):
    pages_path = table(
        [(1, "<nav>Home</nav><p>Tea &amp; cake"), (2, None)], "doc_id int, html string"
    )
    assert index_by_doc_id(run("extract", pages_path)) == {1: "Tea & cake", 2: ""}


def test_deduplication_commands_respect_options(table, run):
    docs_path = table([(1, "a", "Log in now\nred"), (2, "b", "Log in now\nblue")])
    assert index_by_doc_id(run("cut-boilerplate", docs_path, "--min-sites", "2")) == {
        1: "red",
        2: "blue",
    }
    assert index_by_doc_id(run("cut-passages", docs_path, "--words", "3")) == {
        1: "Log in now red",
        2: "blue",
    }
    assert index_by_doc_id(
        run("cut-repeats", docs_path, "--min-bytes", "8"), "kept"
    ) == {1: b"red", 2: b"blue"}


def test_drop_copies_removes_duplicates(table, run):
    docs_path = table(
        [(1, "a", "one two three"), (2, "b", "One two  three"), (3, "a", "other words")]
    )
    assert sorted(index_by_doc_id(run("drop-copies", docs_path))) == [1, 3]


def test_drop_toxic_also_removes_unlabelled_toxic_documents(table, run):
    docs_path = table(
        [
            (n, "a", f"note {n} says {'zorp zorp' if n < 40 else 'hi'}")
            for n in range(400)
        ]
    )
    labels_path = table(
        [(n, 1) for n in range(20)], "doc_id bigint, toxic int", "labels"
    )
    filtered_rows = run(
        "drop-toxic", docs_path, "--labels", labels_path, "--prior", "0.1"
    )
    assert sorted(index_by_doc_id(filtered_rows)) == list(range(40, 400))


def test_drop_poor_removes_low_quality_documents(table, run):
    docs_path = table(
        [
            (n, "a", f"note {n} {'$$$ !!!' if n % 2 else 'reads well'}")
            for n in range(60)
        ]
    )
    labels_path = table(
        [(n, 1 - n % 2) for n in range(40)], "doc_id bigint, quality int", "labels"
    )
    assert sorted(
        index_by_doc_id(run("drop-poor", docs_path, "--labels", labels_path))
    ) == list(range(0, 60, 2))


def test_collapse_runs_rewrites_only_documents_with_runs(table, run):
    docs_path = table([(1, "a", "so la la la la la\nend"), (2, "a", "la la\nend")])
    collapsed_rows = run("collapse-runs", docs_path, "--min-words", "5")
    assert index_by_doc_id(collapsed_rows) == {1: "so la end", 2: "la la\nend"}


def test_rank_orders_documents_by_relevance(table, run):
    docs_path = table([(1, "a", "red fox"), (2, "a", "red hen"), (3, "a", "owl")])
    items_path = table([(7, "Red hen?")], "item_id bigint, text string", "items")
    assert index_by_doc_id(run("rank", docs_path, "--items", items_path), "rank") == {
        2: 1,
        1: 2,
    }


def test_mix_applies_source_weights(table, run):
    docs_path = table([(n, "abc"[n % 3], "word") for n in range(24)])
    mixed_rows = run(
        "mix", docs_path, "--weight", "a=3", "--weight", "b=1", "--volume", "0.5"
    )
    assert Counter(row["source"] for row in mixed_rows) == {"a": 9, "b": 3}


def test_encode_decode_round_trip(table, run, tmp_path):
    texts = {1: "Grüße aus 東京", 2: ""}
    assert (
        "text"
        not in run("encode", table([(n, "a", text) for n, text in texts.items()]))[0]
    )
    assert index_by_doc_id(run("decode", str(tmp_path / "encode"))) == texts


def test_vector_grouping_and_search(table, run):
    vectors_path = table(
        [(1, [1.0, 0.0], 0), (2, [1.0, 0.01], 0), (3, [0.0, 1.0], 0)], VECTORS_SCHEMA
    )
    component_ids = {
        row["vec_id"]: row["component_id"] for row in run("group-vectors", vectors_path)
    }
    assert component_ids == {1: 1, 2: 1, 3: 3}
    neighbours = run("search", vectors_path, "--queries", vectors_path, "--k", "1")
    assert {row["query_id"]: row["vec_id"] for row in neighbours} == {1: 2, 2: 1, 3: 2}


def test_refuses_to_overwrite_table(table):
    docs_path = table([(1, "a", "kept")])
    with pytest.raises(SystemExit):
        main(["drop-copies", docs_path, docs_path])
    assert index_by_doc_id(pq.read_table(docs_path).to_pylist()) == {1: "kept"}
