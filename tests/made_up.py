"""Synthetic event logs for the tests. All names, IDs and games are fictional."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from courtform.schema import CSV_NAMES, EVENT_TYPES, LINEUP, ROLES
from courtform.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

STAR_PLAYER_ID = 7
PLAYER_NAME_VARIANTS = {
    STAR_PLAYER_ID: ["Ada Star", "ada star", "Ada Star "],
    -3: ['Bo "Hook" O\'Neil, Jr.'],
    0: [""],
    11: ["Zoë Twin"],
    12: ["Zoë Twin", "Zoë Twin"],
    13: [" Padded \\ Name "],
    14: ["\U0001f3c0 Ball", "Ａ Wide"],
    15: ["Two\nLines\r\nMore"],
    16: ["player_name"],
    17: ["Rare Guest"],
    2**40: ["Big Id"],
    2**62 + 1: ["Huge Id"],
    99: [None],
}


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the schema of input table ``name``. Missing columns are null."""
    columns = (column.split() for column in SCHEMAS[name].split(", "))
    return pa.Table.from_pylist(
        rows, pa.schema([(col, _ARROW_TYPES[dtype]) for col, dtype in columns])
    )


def frame(spark, rows: list[dict], name: str = "play_by_play"):
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def append_rows(data_dir: Path, name: str, rows: list[dict]) -> None:
    """Append the rows to input table ``name`` as a new Parquet file."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def make_event(
    game_id: int, event_num: int, game_time: int, lead=None, floor=(), **columns
) -> dict:
    """Build an event with ``lead`` as player 1 and the ``floor`` players in the first lineup slots."""
    player_fields = (
        {} if lead is None else {"player1_id": lead, "player1_name": f"Player {lead}"}
    )
    event_fields = {"game_id": game_id, "event_num": event_num, "game_time": game_time}
    return (
        event_fields
        | {"season": "2021_22"}
        | player_fields
        | dict(zip(LINEUP, floor))
        | columns
    )


def made_shot(player_id: int, total_points: int | None) -> dict:
    return {
        "shot_player_id": player_id,
        "shot_made": True,
        "total_points_scored": total_points,
    }


def made_free_throw(player_id: int, total_points: int | None) -> dict:
    return {
        "free_throw_player_id": player_id,
        "free_throw_made": True,
        "total_points_scored": total_points,
    }


def make_revision(revision_id: int, minute: int, change_type: str, row: dict) -> dict:
    issued_at = datetime(2025, 5, 1) + timedelta(minutes=minute)
    return {
        "revision_id": revision_id,
        "issued_at": issued_at,
        "change_type": change_type,
    } | row


def _make_messy_event(
    rng: random.Random, game_id: int, event_num: int, start: int
) -> dict:
    players = list(PLAYER_NAME_VARIANTS)
    weights = [
        8 if player == STAR_PLAYER_ID else 0.05 if player == 17 else 1
        for player in players
    ]

    def sample_player_or_none(probability: float):
        return rng.choices(players, weights)[0] if rng.random() < probability else None

    lead = sample_player_or_none(0.9)
    elapsed = rng.randrange(12)
    margins = [
        "TIE",
        " TIE ",
        "tie",
        "",
        "--",
        "+3",
        " -4",
        "12",
        "0",
        "5\n",
        "٣",
        "1234567890",
    ]
    return dict.fromkeys(EVENT_TYPES) | {
        "game_id": game_id,
        "event_num": event_num,
        "season": rng.choice(["2021_22", "2022_23", "2024_25"]),
        "period_no": rng.choice([None, 0, 1, 2, 3, 4, 5]),
        "game_time": start + 5 * elapsed,
        "player1_id": lead,
        "player1_name": rng.choice(
            [*PLAYER_NAME_VARIANTS.get(lead, ["No Id"]) * 9, None]
        ),
        **{slot: sample_player_or_none(0.97) for slot in LINEUP},
        **(dict(zip(LINEUP, rng.sample(players, 10))) if rng.random() < 0.5 else {}),
        **{role: sample_player_or_none(0.12) for role in ROLES.values()},
        "shot_player_id": sample_player_or_none(0.5),
        "shot_made": rng.choice([True, True, False, None]),
        "free_throw_player_id": sample_player_or_none(0.3),
        "free_throw_made": rng.choice([True, False, None]),
        "total_points_scored": rng.choice(
            [None, -1, 2, 3, elapsed // 2, elapsed // 2 + 2]
        ),
        "scoremargin": rng.choice(margins) if rng.random() < 0.5 else None,
        "play_text": rng.choice([None, "", 'a, "b"']),
    }


def make_messy_log(rng: random.Random, game_ids: list[int]) -> list[dict]:
    """Build a shuffled log with late starts, scores on opening events, tied times and duplicates."""
    rows = []
    for game_id in game_ids:
        start = rng.choice([0, 0, 0, -20, 30, 100])
        event_nums = rng.sample(range(-5, 200), rng.choice([1, 2, 8, 16, 24]))
        rows += [
            _make_messy_event(rng, game_id, event_num, start)
            for event_num in event_nums
        ]
    rows += rng.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _make_messy_revisions(rng: random.Random, log: list[dict]) -> list[dict]:
    game_ids = sorted({row["game_id"] for row in log})[::9]
    keys = sorted(
        {
            (row["game_id"], row["event_num"])
            for row in log
            if row["game_id"] in game_ids
        }
    )
    keys += [(game_id, 500) for game_id in game_ids[:3]]
    keys += [
        (game_id, event_num) for game_id in (501, 502, 503) for event_num in range(30)
    ]
    rows = [
        make_revision(
            revision_id,
            rng.randrange(4),
            rng.choice(["put", "put", "delete", "DELETE"]),
            _make_messy_event(rng, *rng.choice(keys), 0),
        )
        for revision_id in range(2 * len(keys))
    ]
    new_player_event = make_event(503, 99, 20, lead=4242, rebound_player_id=4242)
    return (
        rows
        + rng.sample(rows, 20)
        + [make_revision(len(rows), 0, "put", new_player_event)]
    )


def format_csv_line(fields) -> str:
    def format_field(value) -> str:
        text = "" if value is None else str(value).replace("\n", " ")
        return (
            '"' + text.replace('"', '""') + '"' if "," in text or '"' in text else text
        )

    return ",".join(map(format_field, fields))


def make_season_file_lines(rows: list[dict], columns=tuple(CSV_NAMES)) -> list[str]:
    """Return a season file's CSV lines with ``columns`` in order. Non-event columns are allowed."""
    header = format_csv_line(CSV_NAMES.get(column, column) for column in columns)
    return [
        header,
        *(format_csv_line(row.get(column) for column in columns) for row in rows),
    ]


def _make_messy_season_lines(rng: random.Random, log: list[dict]) -> list[dict]:
    # These values and lines are corrupted on purpose.
    numeric_strings = [
        "7.0",
        "-0",
        "007",
        "7.00",
        "7.5",
        "+7",
        " 7",
        "1e3",
        "\u0667",
        "-",
        ".0",
        "x",
    ]
    numeric_strings += [
        "2147483648",
        "9223372036854775807",
        "9223372036854775808",
        "7\r",
    ]
    edge_case_rows = [
        make_event(900, n, 5, period_no=text) for n, text in enumerate(numeric_strings)
    ]
    edge_case_rows += [
        make_event(901, n, 5, player1_id=text) for n, text in enumerate(numeric_strings)
    ]
    boolean_strings = ["TRUE", "fAlSe", "1", "0.0", "1.00", "yes", "t", " true"]
    edge_case_rows += [
        make_event(902, n, 5, shot_made=text) for n, text in enumerate(boolean_strings)
    ]
    texts = ['"', '""', ",", '","', " ", "back\\", "ends\r", "\u2028", "long, " * 3000]
    edge_case_rows += [
        make_event(903, n, 5, play_text=text) for n, text in enumerate(texts)
    ]
    null_key_rows = [
        make_event(None, 1, 5),
        make_event(904, None, 5),
        make_event(904, 1, None, shot_made="maybe"),
    ]
    conflicting_rows = [
        row | {"game_time": row["game_time"] + 1} for row in log[100:110]
    ]

    base_lines = make_season_file_lines(log[::2] + edge_case_rows + null_key_rows)
    base_lines += [
        "",
        "",
        base_lines[0],
        base_lines[0],
        base_lines[1][:20],
        base_lines[1] + ",wide",
    ]
    shuffled_columns = rng.sample([*CSV_NAMES, "", "CAMERA_NO"], len(CSV_NAMES) + 2)
    files = {
        ("plays_2021_22.csv", "2021_22"): base_lines,
        ("a b+c%20/d=é.csv", "2022/23"): make_season_file_lines(
            log[1::2] + log[:40] + conflicting_rows, shuffled_columns
        ),
        ("_narrow.csv", ""): [
            '"TIME",GAME_ID,EVENT_NUM,PLAY_TEXT',
            '"5","905",1,""',
            "6,905,2,",
        ],
        ("header_only.csv", "2023_24"): base_lines[:1],
        ("lower_case.csv", "2023_24"): ["game_id,event_num,time,time", "1,2,3,3"],
        ("", "2023_24"): ["", "", "1"],
        ("a._COPYING_", "b._COPYING_"): make_season_file_lines([make_event(906, 1, 5)]),
        ("n" * 250, "s" * 300): make_season_file_lines([make_event(907, 1, 5)]),
        ("marked.csv", "2023_24"): ["\ufeffGAME_ID,EVENT_NUM,TIME", "908,1,5"] * 2,
        ("unnumbered.csv", "2023_24"): [
            "GAME_ID,TIME",
            "905,5",
            "909,7",
            "909,7",
            "909,3",
        ],
    }
    return [
        {
            "file_name": name,
            "line_no": 3 + 2 * index,
            "season": season,
            "line_text": line,
        }
        for (name, season), lines in files.items()
        for index, line in reversed(list(enumerate(lines)))
    ]


def write_messy_tables(data_dir: Path) -> None:
    rng = random.Random(5)
    sparse_game_ids = [
        -(2**62),
        -1,
        0,
        2**21 - 1,
        2**21,
        2**42,
        2**42 + 2**22,
        2**63 - 1,
    ]
    large_game_ids = range(2**30, 2**30 + 40 * 2**19, 2**19)
    log = make_messy_log(rng, [*sparse_game_ids, *range(1, 50), *large_game_ids])
    names = [
        "Ada Star",
        "ada star",
        "ADA STAR",
        "Zoë Twin",
        "Zoë Twin",
        "",
        None,
        "No Id",
    ]
    append_rows(data_dir, "play_by_play", log[::2])
    append_rows(data_dir, "play_by_play", log[1::2])
    append_rows(data_dir, "event_revisions", _make_messy_revisions(rng, log))
    append_rows(data_dir, "season_lines", _make_messy_season_lines(rng, log))
    schedule = [
        {
            "game_id": game_id,
            "home_team_id": game_id % 2,
            "away_team_id": game_id % 3 or None,
        }
        for game_id in [*sparse_game_ids, *range(1, 30), *large_game_ids[5:], 1, 404]
    ]
    append_rows(data_dir, "game_teams", schedule)
    append_rows(
        data_dir,
        "player_requests",
        [
            {"request_id": request_id, "player_name": name}
            for request_id, name in enumerate(names)
        ],
    )
    append_rows(
        data_dir,
        "game_requests",
        [
            {"request_id": request_id, "game_id": game_id}
            for request_id, game_id in enumerate([1, 1, -(2**62), 2**63 - 1, None, 404])
        ],
    )
    append_rows(
        data_dir,
        "weight_sets",
        [
            {"set_id": 1},
            {
                "set_id": 2,
                "set_name": "odd",
                "w_pts": float("nan"),
                "w_orb": float("-inf"),
            },
            {
                "set_id": 3,
                "set_name": "cancels",
                "w_pts": 0.335,
                "w_drb": -0.397,
                "w_pf": 0.0,
            },
            {"set_id": 4, "set_name": "tiny", "w_ast": 0.000004, "w_stl": 1.2345678},
        ],
    )
