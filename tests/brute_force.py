"""Brute-force Python reference implementations for logic that SQL cannot express."""

import csv
import re
import statistics
from itertools import permutations

import numpy as np
import pytest

from courtform.schema import CSV_NAMES, EVENT_TYPES
from tests.compare import group_rows

Pair = tuple[float, float]


def approx_or_none(expected):
    return None if expected is None else pytest.approx(expected, rel=1e-9, abs=1e-9)


def extract_pairs(points: list[dict]) -> list[Pair]:
    return [(point["r2p_ratio"], point["bpm_added"]) for point in points]


def extract_centres(clusters: list[dict]) -> list[Pair]:
    """Return the centres of clusters or result rows, ordered by ``cluster_no`` if present."""
    sorted_clusters = sorted(clusters, key=lambda cluster: cluster.get("cluster_no", 0))
    return [(cluster["r2p"], cluster["bpm"]) for cluster in sorted_clusters]


def squared_distance(a: Pair, b: Pair) -> float:
    return (a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2


def find_nearest_centre(pair: Pair, centres: list[Pair]) -> int:
    return min(
        range(len(centres)), key=lambda index: squared_distance(pair, centres[index])
    )


def assign_to_clusters(pairs: list[Pair], centres: list[Pair]) -> list[list[Pair]]:
    clusters = [[] for _ in centres]
    for pair in pairs:
        clusters[find_nearest_centre(pair, centres)].append(pair)
    return clusters


def compute_centroid(pairs: list[Pair]) -> Pair:
    return tuple(statistics.fmean(axis) for axis in zip(*pairs))


def compute_inertia(pairs: list[Pair], centres: list[Pair]) -> float:
    return sum(
        min(squared_distance(pair, centre) for centre in centres) for pair in pairs
    )


def fit_farthest_first_kmeans(
    pairs: list[Pair], k: int = 3
) -> list[tuple[float, float, int]]:
    """Fit k-means with farthest-first initialisation. Return each centre and its cluster size."""
    pairs = sorted(pairs)
    centres = pairs[:1]
    while len(centres) < min(k, len(set(pairs))):
        centres.append(max(pairs, key=lambda pair: compute_inertia([pair], centres)))
    clusters = None
    while clusters != (clusters := assign_to_clusters(pairs, centres)):
        centres = [
            compute_centroid(members) if members else centre
            for centre, members in zip(centres, clusters)
        ]
    fit = [(*centre, len(members)) for centre, members in zip(centres, clusters)]
    return sorted(fit, key=lambda cluster: (round(cluster[0], 9), round(cluster[1], 9)))


def assert_converged(
    pairs: list[Pair], centres: list[Pair], k: int = 3
) -> list[list[Pair]]:
    """Assert that the centres are a converged k-means fit and return each cluster's members."""
    assert len(centres) == min(k, len(set(pairs)))
    assert centres == sorted(centres)
    clusters = assign_to_clusters(pairs, centres)
    for centre, members in zip(centres, clusters):
        assert members
        assert centre == pytest.approx(compute_centroid(members), abs=1e-3)
    return clusters


def matching_distance(a: list, b: list, k: int = 3) -> float | None:
    if len(a) != k or len(b) != k:
        return None
    return min(
        sum(
            abs(left[0] - right[0]) + abs(left[1] - right[1])
            for left, right in zip(a, permutation)
        )
        for permutation in permutations(b)
    )


def assert_valid_comparison(
    row: dict, baseline_points: list[dict], game_points: list[dict]
) -> None:
    """Assert that both of the row's fits converged and its deviation is their matching distance."""
    baseline_centres = extract_centres(row["baseline_set"])
    game_centres = extract_centres(row["game_set"])
    assert_converged(extract_pairs(baseline_points), baseline_centres)
    assert_converged(extract_pairs(game_points), game_centres)
    assert row["comparable"] == (len(baseline_centres) == len(game_centres) == 3)
    assert row["deviation"] == approx_or_none(
        matching_distance(baseline_centres, game_centres)
    )


def nearest_players(centres_by_player: dict[int, list[Pair]]) -> list[dict]:
    complete_fits = {
        player: centres
        for player, centres in centres_by_player.items()
        if len(centres) == 3
    }
    rows = []
    for player, centres in complete_fits.items():
        neighbours = sorted(
            (matching_distance(centres, complete_fits[other]), other)
            for other in complete_fits
            if other != player
        )
        rows += [
            {
                "player_id": player,
                "place": rank,
                "other_player_id": other,
                "distance": distance,
            }
            for rank, (distance, other) in enumerate(neighbours[:5], start=1)
        ]
    return rows


def silhouette(cluster_members: list[list[Pair]]) -> float | None:
    if len(cluster_members) == 1:
        return None
    clusters = [np.array(members) for members in cluster_members]
    scores = []
    for cluster in clusters:
        for pair in cluster:
            intra_distance = ((cluster - pair) ** 2).sum() / max(len(cluster) - 1, 1)
            other_clusters = (other for other in clusters if other is not cluster)
            inter_distance = min(
                ((other - pair) ** 2).sum() / len(other) for other in other_clusters
            )
            scores.append(
                (inter_distance - intra_distance) / max(intra_distance, inter_distance)
                if len(cluster) > 1
                else 0
            )
    return statistics.fmean(scores)


def careers(points: list[dict]) -> dict[int, list[list[dict]]]:
    """Group points by player and then by game, ordered by game ID."""
    return {
        player: [
            game for _, game in sorted(group_rows(player_points, "game_id").items())
        ]
        for player, player_points in group_rows(points, "player_id").items()
    }


def group_cohort_points(points: list[dict]) -> dict[tuple[int, int], list[dict]]:
    """Group baseline and compared-game points by player and game position (-1 for the baseline)."""
    cohorts = {}
    for player, games in careers(points).items():
        cohorts[player, -1] = sum(games[:30], [])
        cohorts |= {
            (player, position): game for position, game in list(enumerate(games))[31:61]
        }
    return cohorts


def mean_or_none(values) -> float | None:
    non_null_values = [value for value in values if value is not None]
    return statistics.fmean(non_null_values) if non_null_values else None


def fit_huber(pairs: list[Pair]) -> tuple[float | None, float | None]:
    x, y = np.array(pairs).T
    if len(set(x)) < 2:
        return None, None
    x_mean = x.mean()
    slope, intercept = np.polyfit(x - x_mean, y, 1)
    for _ in range(50):
        abs_residuals = abs(y - intercept - slope * (x - x_mean))
        scale = statistics.median(abs_residuals) / 0.6745
        if scale < 1e-6:
            break
        weights = [
            min(1, 1.345 * scale / residual) if residual else 1
            for residual in abs_residuals
        ]
        slope, intercept = np.polyfit(x - x_mean, y, 1, w=np.sqrt(weights))
    return slope, intercept - slope * x_mean


def _parse_value(text: str, sql_type: str):
    if text == "" or sql_type == "string":
        return text or None
    if sql_type == "boolean":
        return ["false", "0", "0.0", "true", "1", "1.0"].index(text.lower()) >= 3
    bits = 63 if sql_type == "bigint" else 31
    if not re.fullmatch(r"-?[0-9]+(\.0)?", text):
        raise ValueError(text)
    if not -(2**bits) <= (value := int(text.removesuffix(".0"))) < 2**bits:
        raise ValueError(text)
    return value


def fields_of(line: str) -> list[str]:
    """Split a CSV line, masking carriage returns, which ``csv.reader`` treats as line endings."""
    fields = next(csv.reader([line.replace("\r", "\0")])) or [""]
    return [field.replace("\0", "\r") for field in fields]


def parse_header_names(header: dict) -> list[str]:
    return fields_of(header["line_text"].removeprefix("\ufeff"))


def validate_lines(
    archive: list[dict], require_event_num: bool = True
) -> tuple[list[dict], list[dict]]:
    """Validate archived season files and return the accepted events and rejected lines."""
    events, rejected = [], []
    for lines in group_rows(archive, "file_name").values():
        header, *records = sorted(lines, key=lambda line: line["line_no"])
        column_names = parse_header_names(header)
        for record in records:
            file_metadata = {
                "file_name": record["file_name"],
                "season": record["season"],
            }
            row_or_error = _judge(
                column_names, fields_of(record["line_text"]), require_event_num
            )
            if isinstance(row_or_error, dict):
                events.append(file_metadata | row_or_error)
            else:
                rejected.append(
                    file_metadata
                    | {"reason": row_or_error, "line_text": record["line_text"]}
                )
    return events, rejected


def _judge(
    column_names: list[str], fields: list[str], require_event_num: bool
) -> dict | str:
    if len(fields) != len(column_names):
        return "wrong_width"
    raw_values = dict(zip(column_names, fields)) | (
        {} if require_event_num else {"EVENT_NUM": "0"}
    )
    try:
        row = {
            c: _parse_value(raw_values.get(name, ""), EVENT_TYPES[c])
            for c, name in CSV_NAMES.items()
        }
    except ValueError:
        return "bad_value"
    return (
        "missing_key"
        if None in (row["game_id"], row["event_num"], row["game_time"])
        else row
    )
