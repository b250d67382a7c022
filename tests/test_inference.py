"""Test CSV schema inference and unions across files, using synthetic data."""

import re
from collections import Counter
from itertools import permutations
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from courtform.functions.field_types import compatible_type_mask, narrowest_type
from courtform.jobs.explore import open_seasons
from courtform.jobs.ingest import SeasonStore
from courtform.operators import inference
from courtform.plans import files
from courtform.schema import EVENT_TYPES
from courtform.sources import season_files
from courtform.sources.scratch import pin
from courtform.sources.tables import read_table
from courtform.streaming.files import stream_season_files
from tests import brute_force as bf
from tests.compare import assert_same_rows, group_rows, collect_rows
from tests.made_up import read_rows

VALUES_BY_NARROWEST_TYPE = {
    "int": ["0", "-2147483648", "+2147483647", "0" * 30 + "7", "-0"],
    "bigint": ["2147483648", "-9223372036854775808"],
    "double": ["9223372036854775808", "7.0", "-1e3", "+1.5E-7", "1e999"],
    "boolean": ["true", "FALSE", "tRuE"],
    "string": [
        "",
        " 7",
        "7\n",
        ".5",
        "5.",
        "1e",
        "NaN",
        "1d",
        "0x1F",
        "٧",
        "falſe",
        "t",
    ],
}
PARSERS = {"int": int, "bigint": int, "double": float, "string": str}
PARSERS["boolean"] = lambda text: text.lower() == "true"


def write_files(folder: Path, file_contents: dict[str, str]) -> str:
    for name, text in file_contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(text)
    return str(folder)


def infer_type(values: list[str]) -> str:
    if values and all(re.fullmatch(r"[+-]?[0-9]+", value) for value in values):
        for sql_type, bits in (("int", 31), ("bigint", 63)):
            if all(-(2**bits) <= int(value) < 2**bits for value in values):
                return sql_type
    if values and all(
        re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", v) for v in values
    ):
        return "double"
    return (
        "boolean"
        if values and {*map(str.lower, values)} <= {"true", "false"}
        else "string"
    )


def parse_archived_files(data_dir: str) -> dict[str, tuple[list[str], list[list[str]]]]:
    """Return the column names and records of each archived file."""
    parsed = {}
    for file_name, lines in group_rows(
        read_rows(data_dir, "season_lines"), "file_name"
    ).items():
        header, *data_lines = sorted(lines, key=lambda line: line["line_no"])
        names = [
            name or f"_c{index}"
            for index, name in enumerate(bf.parse_header_names(header))
        ]
        texts = (
            line["line_text"]
            for line in data_lines
            if line["line_text"] != header["line_text"]
        )
        parsed[file_name] = names, [
            f for f in map(bf.fields_of, texts) if len(f) == len(names)
        ]
    return parsed


def test_infers_narrowest_type_for_each_value(spark):
    cases = [
        (text, sql_type)
        for sql_type, texts in VALUES_BY_NARROWEST_TYPE.items()
        for text in texts
    ]
    cases_df = spark.createDataFrame(cases, "text string, expected string")
    assert (
        cases_df.select(
            "text", narrowest_type(compatible_type_mask(F.col("text")))
        ).collect()
        == cases
    )


def test_schema_report_matches_reference_implementation(tables):
    columns = [
        {"file_name": file_name, "column_no": index, "column_name": name}
        | {
            "values": [fields[index] for fields in records if fields[index]],
            "n_records": len(records),
        }
        for file_name, (names, records) in parse_archived_files(tables.data_dir).items()
        for index, name in enumerate(names)
    ]
    by_name = group_rows(columns, "column_name").items()
    merged_types = {
        name: infer_type(sum((col["values"] for col in group), []))
        for name, group in by_name
    }
    for column in columns:
        values = column.pop("values")
        n_records = column.pop("n_records")
        numbers = (
            []
            if infer_type(values) in ("string", "boolean")
            else list(map(float, values))
        )
        column |= {
            "file_type": infer_type(values),
            "stacked_type": merged_types[column["column_name"]],
        }
        column |= {"n_values": len(values), "n_nulls": n_records - len(values)}
        column |= {
            "min_value": min(numbers, default=None),
            "max_value": max(numbers, default=None),
        }
    assert_same_rows(tables.run(files.inferred_season_schema), columns)


def test_view_contains_all_records_of_multipart_files(spark, messy, tmp_path):
    archive_df = read_table(spark, messy.data_dir, "season_lines")
    filtered_df = archive_df.filter("file_name != 'lower_case.csv'")
    season_files.unpack_archive(filtered_df, f"{tmp_path}/in", part_lines=500)
    types_df = open_seasons(spark, f"{tmp_path}/in", view="messy_files").types
    merged_types = {row.column_name: row.stacked_type for row in types_df.collect()}
    view_df = spark.sql("SELECT * EXCEPT (_season) FROM messy_files")
    assert dict(view_df.dtypes) == merged_types | {"_file_name": "string"}
    expected = [
        dict.fromkeys(merged_types)
        | {
            name: PARSERS[merged_types[name]](text)
            for name, text in zip(names, fields)
            if text
        }
        | {"_file_name": file_name}
        for file_name, (names, records) in parse_archived_files(messy.data_dir).items()
        for fields in records
        if file_name != "lower_case.csv"
    ]
    actual = Counter(frozenset(row.items()) for row in collect_rows(view_df))
    assert actual == Counter(frozenset(row.items()) for row in expected)


def test_profile_merge_is_commutative_and_associative(spark, tmp_path):
    file_contents = {
        "a": "n,m,b,e\n1,1,true,",
        "b": "e,m,n\n,1e2,4294967296",
        "c": "b,e,n\n1,false,",
    }
    delivery = season_files.read_folder(spark, write_files(tmp_path, file_contents))
    profiles_df = pin(inference.profile_files(delivery))
    expected = collect_rows(inference.merge_profiles(profiles_df, "column_name"))
    for order in permutations(file_contents):
        merged_df = inference.merge_profiles(profiles_df.limit(0), "column_name")
        for name in order:
            file_profile_df = profiles_df.filter(F.col("file_name") == name).select(
                *merged_df.columns
            )
            merged_df = inference.merge_profiles(
                merged_df.union(file_profile_df), "column_name"
            )
        assert_same_rows(merged_df, expected)
    widened_types = [
        (column.name, column.sql_type)
        for column in inference.infer_stacked_columns(profiles_df)
    ]
    assert widened_types == [
        ("b", "string"),
        ("e", "boolean"),
        ("n", "bigint"),
        ("m", "double"),
    ]


def test_duplicate_empty_and_special_headers_get_unique_columns_without_shuffle(
    spark, tmp_path, capsys
):
    file_contents = {
        "season=1/x.csv": 'a,A,a,,"b.`c`",_season\n1,2,3,4,5,6',
        "season=2/x.csv": "A\n7",
    }
    records_df = open_seasons(
        spark, write_files(tmp_path, file_contents), view="awkward"
    ).records
    assert (
        records_df.columns == "A a_2 a_3 _c3 b.`c` _season_2 _file_name _season".split()
    )
    assert sorted(records_df.collect()) == [
        (2, 1, 3, 4, 5, 6, "x.csv", "1"),
        (7, None, None, None, None, None, "x.csv", "2"),
    ]
    records_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_empty_folder_infers_no_columns_and_exceeding_column_limit_raises(
    spark, tmp_path, monkeypatch
):
    result = open_seasons(spark, str(tmp_path), view="nothing")
    assert result.records.collect() == result.types.collect() == []
    monkeypatch.setattr(inference, "MAX_COLUMNS", 2)
    with pytest.raises(ValueError, match="header"):
        open_seasons(spark, write_files(tmp_path, {"a.csv": "1,2,3"}), view="nothing")


def test_store_keeps_unknown_columns_only_when_enabled(spark, tmp_path):
    folder = write_files(
        tmp_path / "in", {"a.csv": ",GAME_ID,EVENT_NUM,TIME,season\n0,1,1,5,x"}
    )
    known_only_store, full_store = (
        SeasonStore(spark, f"{tmp_path}/out", keep_unknown=enabled)
        for enabled in (False, True)
    )
    known_only_store.load(folder)
    full_store.load(folder)
    assert known_only_store.read_events().columns == ["file_name", *EVENT_TYPES]
    assert full_store.read_events().dtypes[-2:] == [
        ("_c0", "int"),
        ("season_2", "string"),
    ]
    assert full_store.read_events().first()[-2:] == (0, "x")


def test_new_file_widens_stored_column_type(spark, tmp_path):
    store = SeasonStore(spark, f"{tmp_path}/out", keep_unknown=True)
    header = "GAME_ID,EVENT_NUM,TIME"
    batches = [
        ({"a.csv": f"{header},CAMERA\n1,1,5,7"}, "int", [7]),
        (
            {"b.csv": f"CAMERA,{header}\n0.5,2,1,5", "c.csv": f"{header}\n3,1,5"},
            "double",
            [7, 0.5],
        ),
        ({"d.csv": f"{header},CAMERA\n4,1,5,roof"}, "string", ["7", "0.5", "roof"]),
    ]
    for file_contents, sql_type, values in batches:
        folder = write_files(tmp_path / "in", file_contents)
        stream_season_files(
            spark, folder, f"{tmp_path}/out", keep_unknown=True
        ).awaitTermination()
        cameras_df = store.read_events().orderBy("game_id").select("CAMERA").dropna()
        assert cameras_df.dtypes == [("CAMERA", sql_type)]
        assert [row.CAMERA for row in cameras_df.collect()] == values
