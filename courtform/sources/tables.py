"""Readers for input tables, each stored as a file or folder at ``<data_dir>/<name>.parquet``."""

from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from courtform.schema import EVENT_TYPES, REVISION_TYPES, to_ddl
from courtform.settings import Weights

SCHEMAS = {
    "play_by_play": to_ddl(EVENT_TYPES),
    "event_revisions": to_ddl(REVISION_TYPES),
    "season_lines": "file_name string, line_no bigint, season string, line_text string",
    "game_teams": "game_id bigint, home_team_id bigint, away_team_id bigint",
    "player_requests": "request_id bigint, player_name string",
    "game_requests": "request_id bigint, game_id bigint",
    "weight_sets": to_ddl(
        {"set_id": "bigint", "set_name": "string"}
        | {f"w_{weight.name}": "double" for weight in fields(Weights)}
    ),
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its fixed schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event log for all seasons, including duplicate rows."""
    return read_table(spark, data_dir, "play_by_play")


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Create a file stream reader that, unlike the default, does not skip old files."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream an input table's existing and newly arriving files."""
    # The file source treats a plain path as a folder. A glob can also match a single file.
    glob = f"{data_dir}/{{{table_name}.parquet}}"
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[table_name])
        .parquet(glob)
    )
