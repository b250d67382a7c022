"""The command line. Run ``python -m courtform --help``, or hand this file to ``spark-submit``."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from courtform.jobs.explore import open_seasons
from courtform.jobs.export import (
    BatchedExport,
    RangeExport,
    export_features,
    export_requested,
)
from courtform.jobs.ingest import SeasonStore
from courtform.jobs.player_index import PlayerIndex
from courtform.jobs.report import analyse_files, publish_requested, build_requests
from courtform.jobs.study import EXTRAS, run_study
from courtform.plans import catalogue
from courtform.session import get_session
from courtform.settings import DEFAULT, Settings, Weights
from courtform.sources.season_files import EVENT_NUM_COLUMN
from courtform.sources.stored import StoredTable
from courtform.sources.tables import read_event_log, read_table
from courtform.streaming.files import stream_season_files


def _weight(text: str) -> tuple[str, float]:
    credit, _, value = text.partition("=")
    known = [weight.name for weight in fields(Weights)]
    if credit not in known:
        raise argparse.ArgumentTypeError(f"the credits are {', '.join(known)}")
    return credit, float(value)


def _settings(args: argparse.Namespace) -> Settings:
    given = vars(args).keys() & {setting.name for setting in fields(Settings)}
    return Settings(
        Weights(**dict(args.weight)), **{name: getattr(args, name) for name in given}
    )


def _show_or_save(result: DataFrame, folder: str | None) -> None:
    if folder:
        result.write.parquet(folder)
    else:
        result.show(truncate=40)


def analyse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score players' consistency from a folder of season CSV files."""
    report = analyse_files(
        spark,
        args.csv_folder,
        args.output_dir,
        args.player,
        _settings(args),
        args.number_column,
    )
    report.orderBy(report.variance_metric.asc_nulls_last(), "player_id").show(
        truncate=40
    )


def study(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the whole analysis of an event table under your own settings."""
    log = read_event_log(spark, args.data_dir)
    weight_sets = (
        read_table(spark, args.data_dir, "weight_sets") if args.weight_sets else None
    )
    run_study(log, args.output_dir, _settings(args), weight_sets, args.also).show()


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load season CSV files into an event table and a quarantine."""
    options = {"number_column": args.number_column, "keep_unknown": args.keep_unknown}
    if not args.every:
        SeasonStore(spark, args.output_dir, **options).load(args.csv_folder)
    elif args.number_column is None:
        raise SystemExit(
            "files without event numbers are loaded all at once, not as they land"
        )
    else:
        stream = stream_season_files(
            spark, args.csv_folder, args.output_dir, args.every, **options
        )
        stream.awaitTermination()


def explore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the inferred types of any CSV files, or ask SQL of their stack, season_files."""
    opened = open_seasons(spark, args.csv_folder)
    types = opened.types.orderBy("column_name", "file_name")
    _show_or_save(spark.sql(args.sql) if args.sql else types, args.save)


def index(spark: SparkSession, args: argparse.Namespace) -> None:
    """Index an event table from name to player to games, or bring some games up to date."""
    log = read_event_log(spark, args.data_dir)
    stored = PlayerIndex(spark, args.index_dir)
    if args.game:
        stored.refresh(log, spark.createDataFrame(zip(args.game), "game_id bigint"))
    else:
        stored.build(log)


def score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score the consistency of some players, from their games of an event table alone."""
    log = read_event_log(spark, args.data_dir)
    requests = build_requests(spark, args.player)
    stored = PlayerIndex(spark, args.index) if args.index else None
    publish_requested(log, requests, args.output_dir, _settings(args), stored).show(
        truncate=40
    )


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export players' features as CSV to OUTPUT_DIR/features."""
    log = read_event_log(spark, args.data_dir)
    settings = _settings(args)
    if args.wide and (args.batches or args.rows):
        raise SystemExit("--wide goes with neither --batches nor --rows")
    if args.batches:
        BatchedExport(spark, args.output_dir).run(log, args.batches, settings=settings)
    elif args.rows:
        RangeExport(log, args.output_dir, settings).run(*args.rows)
    elif args.player:
        requests = build_requests(spark, args.player)
        export_requested(log, requests, args.output_dir, settings, args.wide)
    else:
        export_features(
            log, f"{args.output_dir}/features", args.single_file, settings, args.wide
        )


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query, and show its first rows or save all of them."""
    _show_or_save(catalogue()[args.name](spark, args.data_dir), args.save)


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fold a stored table's writes into one, and list the folders that it no longer needs."""
    table = StoredTable(spark, args.table)
    table.compact()
    print(*table.unused_folders(), sep="\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="courtform")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run, *operands: str, **options) -> argparse.ArgumentParser:
        purpose = run.__doc__
        added = commands.add_parser(
            run.__name__, help=purpose, description=purpose, **options
        )
        added.set_defaults(run=run)
        for operand in operands:
            added.add_argument(operand)
        return added

    valuing = argparse.ArgumentParser(add_help=False)
    valuing.add_argument("--scope", choices=("pooled", "game"), default=DEFAULT.scope)
    valuing.add_argument("--net-free-throws", action="store_true")
    valuing.add_argument(
        "--weight", type=_weight, action="append", default=[], metavar="pts=0.9"
    )

    comparing = argparse.ArgumentParser(add_help=False, parents=[valuing])
    comparing.add_argument("--repeatable", action="store_true")
    for name in (
        "baseline_games",
        "skip_games",
        "compare_games",
        "k",
        "seed",
        "tie_places",
    ):
        flag = "--" + name.replace("_", "-")
        comparing.add_argument(flag, type=int, default=getattr(DEFAULT, name))

    numbering = argparse.ArgumentParser(add_help=False)
    numbering.add_argument(
        "--number-column", default=EVENT_NUM_COLUMN, metavar="HEADER_NAME"
    )
    numbering.add_argument(
        "--unnumbered", dest="number_column", action="store_const", const=None
    )

    scoring = command(
        analyse, "csv_folder", "output_dir", parents=[comparing, numbering]
    )
    scoring.add_argument(
        "--player", action="append", help="a name to score; all if none is given"
    )

    scope = command(study, "data_dir", "output_dir", parents=[comparing])
    scope = scope.add_mutually_exclusive_group()
    scope.add_argument(
        "--also", nargs="+", choices=EXTRAS, default=(), help="further tables"
    )
    scope.add_argument(
        "--weight-sets", action="store_true", help="one run per row of weight_sets"
    )

    loading = command(ingest, "csv_folder", "output_dir", parents=[numbering])
    loading.add_argument(
        "--every", help="keep watching for new files, for example '1 minute'"
    )
    loading.add_argument(
        "--keep-unknown", action="store_true", help="with further columns, typed"
    )

    exploring = command(explore, "csv_folder")
    exploring.add_argument("--sql", help="a statement on the view season_files")
    exploring.add_argument(
        "--save", metavar="FOLDER", help="a new folder for the result"
    )

    indexing = command(index, "data_dir", "index_dir")
    indexing.add_argument(
        "--game", type=int, action="append", help="a game that has changed"
    )

    naming = command(score, "data_dir", "output_dir", parents=[comparing])
    naming.add_argument(
        "--player", action="append", required=True, help="a name to score"
    )
    naming.add_argument(
        "--index", metavar="INDEX_DIR", help="where the table is indexed"
    )

    exporting = command(export, "data_dir", "output_dir", parents=[valuing])
    exporting.add_argument(
        "--wide", action="store_true", help="with floor time, credits and score"
    )
    layout = exporting.add_mutually_exclusive_group()
    layout.add_argument("--single-file", action="store_true")
    layout.add_argument(
        "--batches", type=int, help="append in this many batches, resumably"
    )
    layout.add_argument("--player", action="append", help="a name to export")
    layout.add_argument(
        "--rows", type=int, nargs=2, help="a range of the player directory to add"
    )

    purposes = {name: run.__doc__.splitlines()[0] for name, run in catalogue().items()}
    listing = "\n".join(f"{name}\n    {purpose}" for name, purpose in purposes.items())
    asking = command(
        query, epilog=listing, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    asking.add_argument("name", choices=purposes, metavar="name")
    asking.add_argument("data_dir")
    asking.add_argument(
        "--save", metavar="FOLDER", help="a new folder for the result, as Parquet"
    )

    command(compact, "table")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    args.run(get_session(), args)


if __name__ == "__main__":
    main()
