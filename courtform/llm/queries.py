"""Run each corpus operator with its production settings on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from courtform.llm import (
    embedding_dedup,
    graph_search,
    html_text,
    lexical_search,
    line_dedup,
    mixing,
    periodic_runs,
    piece_coding,
    quality,
    simhash,
    substring_dedup,
    suffix_dedup,
    toxicity,
)
from courtform.llm.piece_model import PieceModel
from courtform.llm.run_scan import RunRule

TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.3
BOILERPLATE_MIN_SITES = 10
SHINGLE_WORDS, NEAR_BITS = 3, 3
MIX_CONFIG = mixing.Recipe(weights=(5, 2, 1), volume=1.5, max_epochs=2)
PIECE_MODEL = "piece_bpe_32k.model"

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "benchmark": "item_id bigint, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, which has at least the columns listed in ``SCHEMAS``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out(folds: int = 3, fold: int = 1) -> Column:
    """Return whether a document belongs to the held-out evaluation fold."""
    return coalesce(crc32(col("doc_id").cast("string")) % folds == fold, lit(False))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on documents and labels outside the held-out fold."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    return toxicity.train(*(table.filter(~is_held_out()) for table in tables))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 400-byte substrings duplicated in the corpus and return per-document statistics.

    A copied 50-word passage is often below that threshold and is retained. ``shares_passage`` is 1
    for documents that share a substring of at least 200 bytes with another document.
    """
    docs = read_table(spark, data_dir, "documents")
    deduplicated = suffix_dedup.remove_repeats(docs, min_bytes=400, passage_bytes=200)
    return deduplicated.selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "int(shares_passage) AS shares_passage",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each HTML page."""
    pages = html_text.with_main_text(read_table(spark, data_dir, "pages"))
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove word 13-grams seen in an earlier document and return per-document statistics."""
    docs = read_table(spark, data_dir, "documents")
    deduplicated = substring_dedup.remove_repeated_passages(docs, width=13)
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag those held out from training."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.with_scores(docs, toxicity_model(spark, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and group within its label (cosine >= 0.98)."""
    return embedding_dedup.near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), 0.98
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines that appear in ten or more sources from each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return line_dedup.remove_boilerplate(docs, BOILERPLATE_MIN_SITES)


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document to SentencePiece ids, with round-trip and tokenizer parity checks."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return piece_coding.encode(docs, PieceModel.load(PIECE_MODEL)).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a 150% mix with source weights cycling 5, 2, 1."""
    plan = mixing.plan_mix(read_table(spark, data_dir, "documents"), MIX_CONFIG)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate group (Hamming distance <= 3)."""
    docs = read_table(spark, data_dir, "documents")
    return simhash.near_duplicate_groups(docs, SHINGLE_WORDS, NEAR_BITS).selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each vector whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    index = graph_search.build_index(embeddings)
    return graph_search.search_nearest(index, embeddings.filter("vec_id % 50 = 0"), k=5)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality and flag the 20% held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out(folds=5, fold=0)
    network = quality.train(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return quality.with_scores(docs, network).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def run_report(docs: DataFrame) -> DataFrame:
    """Summarise each document's periodic runs of at least 24 words and 3 periods.

    Includes the most repeated run, plus hashes of the run list and the collapsed text.
    """
    docs_with_runs = periodic_runs.with_runs(
        docs.select("doc_id", "text"), RunRule(24, 3)
    )
    run_lines_expr = r"transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\n'))"
    return docs_with_runs.withColumn(
        "strongest", periodic_runs.most_repeated_run()
    ).selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "strongest.*",
        "1000 * strongest.length div strongest.period AS exponent_milli",
        f"sha2(array_join({run_lines_expr}, ''), 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256",
        "n_words",
        "n_dropped",
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents for each benchmark item, ranked by BM25 (k1 = 2, b = 0.5)."""
    index = lexical_search.build_index(read_table(spark, data_dir, "documents"))
    items = read_table(spark, data_dir, "benchmark")
    return lexical_search.search(
        index, items, k=50, bm25=lexical_search.Bm25(k1=20, b=50)
    )
