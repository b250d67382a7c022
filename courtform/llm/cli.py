"""Run one corpus operator from a Parquet table to a new one. Nothing is ever overwritten."""

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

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
    queries,
    simhash,
    substring_dedup,
    suffix_dedup,
    toxicity,
)
from courtform.llm.piece_model import PieceModel
from courtform.llm.run_scan import RunRule
from courtform.session import get_session
from courtform.sources import files
from courtform.sources.scratch import scratch_scope


def extract(pages: DataFrame, args: Namespace) -> DataFrame:
    """Replace each page's html by its main text."""
    return html_text.with_main_text(pages).drop("html")


def drop_toxic(docs: DataFrame, args: Namespace) -> DataFrame:
    """Learn from the documents that are confirmed as toxic, and drop all that are like them."""
    model = toxicity.train(
        docs, docs.sparkSession.read.parquet(args.labels), args.prior
    )
    return toxicity.drop_toxic(docs, model, args.threshold)


def drop_poor(docs: DataFrame, args: Namespace) -> DataFrame:
    """Learn from the documents that are labelled good or poor, and drop the poor ones."""
    labels = docs.sparkSession.read.parquet(args.labels)
    network = quality.train(docs, labels, quality.Training(max_texts=args.max_texts))
    return quality.drop_poor(docs, network, args.threshold)


def collapse_runs(docs: DataFrame, args: Namespace) -> DataFrame:
    """Cut words that go round in circles down to one round. Other texts stay as they are."""
    found = periodic_runs.with_runs(docs, RunRule(args.min_words, args.min_repeats))
    return found.withColumn("text", expr("IF(n_dropped > 0, collapsed, text)")).drop(
        "collapsed"
    )


def cut_boilerplate(docs: DataFrame, args: Namespace) -> DataFrame:
    """Remove the lines that many sites share."""
    return line_dedup.remove_boilerplate(
        docs, args.min_sites, args.site, spare_syndicated=args.spare_syndicated
    )


def cut_repeats(docs: DataFrame, args: Namespace) -> DataFrame:
    """Remove every occurrence of the long byte strings that occur twice."""
    return suffix_dedup.remove_repeats(
        docs, args.min_bytes, passage_bytes=args.passage_bytes
    )


def cut_passages(docs: DataFrame, args: Namespace) -> DataFrame:
    """Remove the passages that a document with a smaller id has too."""
    return substring_dedup.remove_repeated_passages(docs, args.words)


def drop_copies(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, args.shingle_words, args.max_distance)


def mix(docs: DataFrame, args: Namespace) -> DataFrame:
    """Take documents, several times if need be, until each source has its share of the words."""
    weights = dict(args.weight) if args.weight else [1]
    return mixing.mix(
        docs, mixing.Recipe(weights, args.volume, args.max_epochs, args.seed)
    )


def encode(docs: DataFrame, args: Namespace) -> DataFrame:
    """Replace each text by its SentencePiece ids."""
    return piece_coding.encode(docs, PieceModel.load(args.model, args.model_dir)).drop(
        "text"
    )


def decode(rows: DataFrame, args: Namespace) -> DataFrame:
    """Replace SentencePiece ids by their text."""
    return piece_coding.decode(rows, PieceModel.load(args.model, args.model_dir)).drop(
        "token_ids"
    )


def group_vectors(embeddings: DataFrame, args: Namespace) -> DataFrame:
    """Group the near-duplicate embeddings of each label."""
    return embedding_dedup.near_duplicate_vectors(embeddings, args.min_cosine)


def search(embeddings: DataFrame, args: Namespace) -> DataFrame:
    """Find the nearest embeddings to each row of a table of queries."""
    asked = embeddings.sparkSession.read.parquet(args.queries)
    return graph_search.search_nearest(
        graph_search.build_index(embeddings), asked, args.k
    )


def rank(docs: DataFrame, args: Namespace) -> DataFrame:
    """Find the documents that match each row of a table of texts best, by BM25."""
    items = docs.sparkSession.read.parquet(args.items)
    return lexical_search.search(lexical_search.build_index(docs), items, args.k)


def _source_weight(text: str) -> tuple[str, float]:
    source, equals, weight = text.rpartition("=")
    if not equals:
        raise ArgumentTypeError("expected SOURCE=WEIGHT")
    return source, float(weight)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m courtform.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(job: Callable[[DataFrame, Namespace], DataFrame]) -> Callable:
        name = job.__name__.replace("_", "-")
        options = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        options.set_defaults(job=job)
        options.add_argument("input", help="a Parquet file or folder")
        options.add_argument("output", help="a folder that does not exist yet")
        return options.add_argument

    command(extract)

    option = command(drop_toxic)
    option("--labels", required=True, help="a Parquet table of doc_id and toxic")
    option(
        "--prior",
        type=float,
        help="the share of toxic texts; by default from the labels",
    )
    option("--threshold", type=float, default=queries.TOXICITY_THRESHOLD)

    option = command(drop_poor)
    option("--labels", required=True, help="a Parquet table of doc_id and quality")
    option(
        "--max-texts",
        type=int,
        default=quality.Training.max_texts,
        help="to learn from",
    )
    option("--threshold", type=float, default=queries.QUALITY_THRESHOLD)

    option = command(collapse_runs)
    option("--min-words", type=int, default=RunRule.min_words)
    option("--min-repeats", type=int, default=RunRule.min_repeats)

    option = command(cut_boilerplate)
    option("--min-sites", type=int, default=queries.BOILERPLATE_MIN_SITES)
    option("--site", default="source", help="the column that names a document's site")
    option(
        "--spare-syndicated",
        action="store_true",
        help="keep the body of reprinted articles",
    )

    option = command(cut_repeats)
    option("--min-bytes", type=int, default=400)
    option(
        "--passage-bytes",
        type=int,
        help="a shorter length at which sharing is only reported",
    )

    command(cut_passages)("--words", type=int, default=13)

    option = command(drop_copies)
    option("--shingle-words", type=int, default=queries.SHINGLE_WORDS)
    option(
        "--max-distance",
        type=int,
        default=queries.NEAR_BITS,
        help="in fingerprint bits",
    )

    option = command(mix)
    option(
        "--weight",
        type=_source_weight,
        action="append",
        metavar="SOURCE=WEIGHT",
        help="once per source to take; by default all sources weigh the same",
    )
    option(
        "--volume",
        type=float,
        default=mixing.Recipe.volume,
        help="as a multiple of the input",
    )
    option("--max-epochs", type=int, default=mixing.Recipe.max_epochs)
    option("--seed", type=int, default=mixing.Recipe.seed)

    for option in map(command, (encode, decode)):
        option(
            "--model", default=queries.PIECE_MODEL, help="the name of the model file"
        )
        option("--model-dir", help="its folder; by default TOKENIZER_DIR")

    command(group_vectors)("--min-cosine", type=float, default=0.98)

    option = command(search)
    option("--queries", required=True, help="a Parquet table of vec_id and embedding")
    option("--k", type=int, default=5)

    option = command(rank)
    option("--items", required=True, help="a Parquet table of item_id and text")
    option("--k", type=int, default=50)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    spark = get_session()
    # Operators do most of their work before the final write would notice.
    if files.list_names(spark, args.output):
        parser.error(f"{args.output} exists already")
    with scratch_scope():
        args.job(spark.read.parquet(args.input), args).write.parquet(args.output)
