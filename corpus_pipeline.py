"""Pipeline that turns raw documents into a tokenised training mix.

The stages filter toxic documents, remove boilerplate lines, drop near-duplicates, mix sources by
weight and tokenise the result. Each stage is checkpointed as Parquet in the shared scratch folder,
so losing an executor requires recomputing at most one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from courtform.llm import line_dedup, mixing, piece_coding, queries, simhash, toxicity
from courtform.llm.layout import materialise
from courtform.llm.piece_model import PieceModel
from courtform.sources.scratch import create_scratch_folder, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the documents and labels in ``sf_dir``.

    Null and empty texts are kept. Nothing is dropped if no label confirms a toxic text. Texts of
    any length are scored by their most toxic passage, and duplicate rows get the same decision.
    All columns are preserved regardless of name. Empty input returns an empty DataFrame.
    """
    return toxicity.drop_toxic(
        docs, queries.toxicity_model(spark, sf_dir), queries.TOXICITY_THRESHOLD
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources. All rows are kept, even if their text becomes empty.

    Syndicated articles keep their body so that the next stage can retain one copy. Null texts stay
    null, null sources are not counted, and texts of any length are processed in full. Duplicate
    rows are cleaned identically. ``n_chars`` is recomputed and extra columns pass through
    regardless of name. Empty input returns an empty DataFrame.
    """
    cleaned = line_dedup.remove_boilerplate(
        docs, queries.BOILERPLATE_MIN_SITES, with_counts=False, spare_syndicated=True
    )
    return _update_char_counts(cleaned)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the row with the smallest id (nulls last) in each group.

    Null texts and texts with no words form one group. Texts of any length are hashed in full, and
    exact duplicate rows are reduced to one. All columns are preserved regardless of name. Empty
    input returns an empty DataFrame.
    """
    return simhash.drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.NEAR_BITS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, emitting each row at most twice and dropping rows with no words.

    A null source is treated as a separate source, and duplicate rows count individually. A text of
    any length is truncated only if its source's budget runs out partway through it. ``n_chars`` is
    recomputed and extra columns pass through regardless of name. Empty input returns an empty
    DataFrame.
    """
    return _update_char_counts(mixing.mix(docs, queries.MIX_CONFIG))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with validated token ids. Null and empty texts produce no tokens.

    Texts of any length are encoded in full, and duplicate rows are each encoded. Extra columns pass
    through unless an output column of the same name overwrites them. Empty input returns an empty
    DataFrame.
    """
    return piece_coding.encode(docs, PieceModel.load(queries.PIECE_MODEL)).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all ``STAGES`` on the ``documents`` table in ``sf_dir``."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        folder = create_scratch_folder(spark)
        with scratch_scope():
            docs = materialise(stage(spark, docs, sf_dir), folder)
    return docs


def _update_char_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("bigint"))
