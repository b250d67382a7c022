import random
from collections import Counter

import corpus_pipeline
from courtform.llm import piece_coding, queries, simhash
from courtform.llm.piece_model import PieceModel
from courtform.sources.scratch import pin
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    documents,
    prose,
    make_repetitive_rows,
    with_clashing_columns,
)


def run_stages_separately(spark, docs, data_dir: str) -> list:
    stage_dfs = [docs]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(pin(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.columns == docs.columns for df in stage_dfs[:-1])
    return stage_dfs


def test_every_stage_takes_effect_on_sample_and_edge_cases(spark, sample):
    docs = queries.read_table(spark, sample.folder, "documents")
    edge_cases = [
        (doc_id and doc_id - 10**6, text, None)
        for doc_id, text in make_repetitive_rows(0)
    ]
    input_df = with_clashing_columns(docs.union(documents(spark, edge_cases)))
    output_columns = ("score", "n_lines", "n_removed", "token_ids")
    input_df = input_df.selectExpr(
        "*", *(f"'own' AS {name}" for name in output_columns)
    )
    stage_dfs = run_stages_separately(spark, input_df, sample.folder)
    raw, non_toxic, cleaned, deduped, mixed = (
        collect_rows(df.select(docs.columns)) for df in stage_dfs[:-1]
    )

    dropped_ids = {row["doc_id"] for row in raw} - {row["doc_id"] for row in non_toxic}
    confusion = Counter(
        (row["toxic"], row["doc_id"] in dropped_ids) for row in sample.rows("labels")
    )
    assert (
        confusion[1, True] > 4 * confusion[1, False]
        and confusion[0, False] > 50 * confusion[0, True]
    )

    lines = {
        (line, row["source"])
        for row in cleaned
        for line in (row["text"] or "").split("\n")
    }
    site_counts = Counter(
        line for line, source in lines if line.strip() and source is not None
    )
    assert (
        len(cleaned) == len(non_toxic)
        and max(site_counts.values()) < queries.BOILERPLATE_MIN_SITES
    )

    assert len(deduped) < len(cleaned)
    assert (
        simhash.near_duplicate_groups(stage_dfs[3])
        .filter("doc_id != component_id")
        .isEmpty()
    )

    assert max(Counter(row["doc_id"] for row in mixed if row["source"]).values()) == 2
    assert all(row["n_chars"] == len(row["text"]) for row in mixed)

    decoded = piece_coding.decode(stage_dfs[-1], PieceModel.load(queries.PIECE_MODEL))
    assert_same_rows(decoded.select(docs.columns), mixed)


def test_keeps_one_intact_copy_of_syndicated_article(spark, sample):
    rng = random.Random(0)
    article = f"{prose(rng, 40, 300)}\n{prose(rng, 40, 300)}"
    unique_texts = {}
    for doc_id in range(100, 130):
        unique_texts[doc_id] = prose(rng, 40, 300)
    texts = dict.fromkeys(range(15), article) | unique_texts
    docs = documents(
        spark, [(n, f"{text}\nSign in", f"s{n % 15}") for n, text in texts.items()]
    )
    cleaned = pin(corpus_pipeline.remove_boilerplate(spark, docs, sample.folder))
    deduped = corpus_pipeline.drop_near_duplicates(
        spark, cleaned, sample.folder
    ).collect()
    assert {row.doc_id: row.text for row in deduped} == {0: article} | unique_texts


def test_empty_input(spark, tmp_path):
    for name in ("documents", "labels"):
        spark.createDataFrame([], queries.SCHEMAS[name]).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    assert "token_ids" in encoded.columns and encoded.collect() == []
