"""Expose season files with unknown schemas as a SQL view that includes all their columns."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from courtform.operators import inference
from courtform.sources import season_files
from courtform.sources.scratch import pin

VIEW = "season_files"


class SeasonDataset(NamedTuple):
    """The outputs of ``inference.stack_files`` and ``inference.build_type_report``."""

    records: DataFrame
    types: DataFrame


def open_seasons(
    spark: SparkSession, csv_folder: str, view: str = VIEW
) -> SeasonDataset:
    """Infer the schemas of all files under ``csv_folder`` and register their union as ``view``.

    Inference reads every line once. The view rereads the files for each query, so write
    ``records`` to Parquet before querying it repeatedly.
    """
    parsed_files = season_files.read_folder(spark, csv_folder)
    profiles = pin(inference.profile_files(parsed_files))
    records = inference.stack_files(
        parsed_files, inference.infer_stacked_columns(profiles)
    )
    records.createOrReplaceTempView(view)
    return SeasonDataset(records, inference.build_type_report(profiles))
