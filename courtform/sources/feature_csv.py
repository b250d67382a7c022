"""Export performance points as CSV features for regression analysis in external tools."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from courtform.schema import CREDITS, POINT_KEY, to_ddl

FEATURE_TYPES = {
    "player_id": "bigint",
    "game_id": "bigint",
    "event_num": "bigint",
    "player_name": "string",
    "total_rest": "bigint",
    "total_play": "bigint",
    "r2p_ratio": "double",
    "bpm_added": "double",
}

WIDE_TYPES = {
    **dict.fromkeys(POINT_KEY, "bigint"),
    "player_name": "string",
    "game_time": "bigint",
    "on_floor": "boolean",
    **dict.fromkeys(("duration", "rest_duration", "play_duration"), "bigint"),
    "total_rest": "bigint",
    "total_play": "bigint",
    "r2p_ratio": "double",
    **dict.fromkeys((*CREDITS, "margin"), "int"),
    "score_multiplier": "double",
    "bpm_added": "double",
}

# Double embedded quotes and disable trimming so that names round-trip unchanged.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Names may contain line breaks, and multiline CSV is not splittable, so keep files small.
_MAX_ROWS_PER_FILE = 2_000_000


def write_features(
    features: DataFrame,
    folder: str,
    single_file: bool = False,
    types: Mapping[str, str] = FEATURE_TYPES,
) -> None:
    """Write the columns in ``types`` as CSV to a new folder.

    ``single_file`` writes all rows from a single partition, so use it only for small exports.
    """
    export_df = features.select(*types)
    writer = (export_df.repartition(1) if single_file else export_df).write
    writer.options(
        **_CSV_OPTIONS, maxRecordsPerFile=0 if single_file else _MAX_ROWS_PER_FILE
    ).csv(folder)


def read_features(
    spark: SparkSession, folder: str, types: Mapping[str, str] = FEATURE_TYPES
) -> DataFrame:
    """Read a feature export, including any appended batches."""
    reader = spark.read.schema(to_ddl(types))
    features = reader.options(
        **_CSV_OPTIONS, multiLine=True, recursiveFileLookup=True
    ).csv(folder)
    return features.fillna({"player_name": ""})
