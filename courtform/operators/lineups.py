"""Performance totals, diversity scores and lineup recommendations for five-player units."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    rint,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from courtform.functions import geometry
from courtform.functions.dispersion import DECIMAL_PLACES, most_diverse_lineups
from courtform.functions.numeric import BPM_PLACES, array_sum
from courtform.functions.players import (
    LINEUP_MEMBER_COLUMNS,
    is_full_lineup,
    explode_sides,
    lineup_member_columns,
)
from courtform.operators.events import events_with_margin
from courtform.operators.skew import skew_safe_join, spread
from courtform.operators.teams import get_lineup_players
from courtform.schema import LINEUP

UNIT_SIZE = len(LINEUP_MEMBER_COLUMNS)

# Rest phases that a lineup should cover, as fractions of time spent on the bench.
PHASES = tuple(slot / (UNIT_SIZE + 1) for slot in range(1, UNIT_SIZE + 1))

# A roster's search uses one task per _PART_MEMBERS players, capped at _MAX_PARTS tasks.
_PART_MEMBERS, _MAX_PARTS = 32, 64

_SLOT_PAIRS = list(combinations(range(UNIT_SIZE), 2))
_ROSTER_KEY = ("team_id", "season")
_STAT_COLUMNS = ("floor_time", "plus_minus")


def aggregate_matchups(events: DataFrame) -> DataFrame:
    """Aggregate event count, floor time and home margin change (``swing``) per game and matchup."""
    return (
        events_with_margin(events, *LINEUP)
        .groupBy("game_id", *LINEUP)
        .agg(
            count("*").alias("n_events"),
            expr("sum(coalesce(next_time - game_time, 0)) AS floor_time"),
            expr("sum(coalesce(margin, 0) - coalesce(previous_margin, 0)) AS swing"),
        )
    )


def compute_unit_totals(events: DataFrame) -> DataFrame:
    """Compute each unit's event and game counts, floor time and plus/minus, home and away."""
    return (
        aggregate_matchups(events)
        .select("*", explode_sides())
        .filter(is_full_lineup())
        .groupBy(*lineup_member_columns(col("members")))
        .agg(
            F.sum("n_events").alias("n_events"),
            count_distinct("game_id").alias("n_games"),
            F.sum("floor_time").alias("floor_time"),
            F.sum(col("sign") * col("swing")).alias("plus_minus"),
        )
    )


def _get_complete_cores(cores: DataFrame, k: int) -> DataFrame:
    complete_cores = cores.filter(size("clusters") == k)
    return complete_cores.select(
        "player_id", geometry.extract_centres("clusters").alias("core")
    )


def diversity(units: DataFrame, cores: DataFrame, k: int = 3) -> DataFrame:
    """Compute each unit's mean and minimum pairwise distance between its members' core clusters.

    ``units`` comes from ``compute_unit_totals``. Only members with all k clusters are compared.
    """
    unit_members = units.withColumn("player_id", explode(array(*LINEUP_MEMBER_COLUMNS)))
    slot_pairs_sql = ", ".join(
        f"struct({left} AS one, {right} AS other)" for left, right in _SLOT_PAIRS
    )
    return (
        skew_safe_join(
            unit_members, _get_complete_cores(cores, k), ["player_id"], "left"
        )
        .groupBy(*LINEUP_MEMBER_COLUMNS, *_STAT_COLUMNS)
        .agg(sort_array(collect_list("core")).alias("cores"))
        .selectExpr("*", f"inline(array({slot_pairs_sql}))")
        .withColumns({slot: get("cores", col(slot)) for slot in ("one", "other")})
        .withColumn("distance", geometry.matching_distance("one", "other", k))
        .groupBy(
            *LINEUP_MEMBER_COLUMNS, *_STAT_COLUMNS, size("cores").alias("n_profiled")
        )
        .agg(
            avg("distance").alias("diversity"),
            F.min("distance").alias("closest_pair_distance"),
        )
    )


def build_rosters(events: DataFrame, game_teams: DataFrame) -> DataFrame:
    """Return the distinct players who appeared in a lineup for each team and season."""
    players_with_teams = get_lineup_players(events, "season").join(
        game_teams.distinct(), "game_id"
    )
    team_id_expr = "IF(at_home, home_team_id, away_team_id) AS team_id"
    return (
        players_with_teams.selectExpr(team_id_expr, "season", "player_id")
        .dropna()
        .distinct()
    )


def select_most_diverse_lineups(
    rosters: DataFrame, cores: DataFrame, top_n: int = 3, k: int = 3
) -> DataFrame:
    """Return each roster's ``top_n`` lineups by ``diversity``, with their rank in ``place``.

    Any five players with all k core clusters form a candidate, whether or not they have played
    together. The search is exact, and is split across tasks for large rosters.
    """
    profiled_member = when(col("core").isNotNull(), struct("player_id", "core"))
    n_parts = least(ceil(col("n_profiled") / _PART_MEMBERS), lit(_MAX_PARTS))
    search_tasks = (
        skew_safe_join(rosters, _get_complete_cores(cores, k), ["player_id"], "left")
        .groupBy(*_ROSTER_KEY)
        .agg(
            count("*").alias("n_roster"),
            sort_array(collect_list(profiled_member)).alias("profiled"),
        )
        .withColumn("n_profiled", size("profiled").cast("bigint"))
        .filter(col("n_profiled") >= UNIT_SIZE)
        .withColumn("n_parts", n_parts)
        .withColumn("part", explode(sequence(lit(0), col("n_parts") - 1)))
    )
    top_lineups = most_diverse_lineups(
        *map(col, ("profiled", "part", "n_parts")), UNIT_SIZE, top_n
    )
    rank_window = Window.partitionBy(*_ROSTER_KEY).orderBy(
        -F.round("diversity", DECIMAL_PLACES), "members"
    )
    metric_columns = ("n_roster", "n_profiled", "diversity")
    return (
        spread(search_tasks, *_ROSTER_KEY, "part")
        .withColumn("best", top_lineups)
        .select("*", inline("best"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            *_ROSTER_KEY,
            "place",
            *lineup_member_columns(col("members")),
            *metric_columns,
        )
    )


def compute_phase_values(cores: DataFrame) -> DataFrame:
    """Compute each player's per-game value in each rest ``phase``, as a fixed-point integer.

    A rest-to-play ratio r is mapped to r / (1 + r), which lies between 0 and 1 for starters and
    reserves alike. Each core cluster contributes its per-game value, weighted by its squared
    proximity to the phase on that scale. Negative phase values are clipped to zero.
    """

    def score_cluster(cluster: Column) -> Column:
        proximity = 1 - F.abs(cluster.r2p / (1 + cluster.r2p) - col("share"))
        return cluster.bpm * cluster.n_points / col("n_games") * proximity * proximity

    value = greatest(array_sum(transform("clusters", score_cluster)), lit(0.0))
    phases = cores.select("*", posexplode(lit(list(PHASES))).alias("phase", "share"))
    return phases.select(
        "player_id", "phase", rint(value * 10**BPM_PLACES).cast("bigint").alias("value")
    )


def propose_lineups(
    rosters: DataFrame, cores: DataFrame, units: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each roster's ``top_n`` lineups by rest-phase coverage, with their historical stats.

    Each member is assigned one phase, as listed in ``by_phase``, and ``coverage`` is the sum of
    their values from ``compute_phase_values``. Players who peak in different phases thus outrank
    those who peak together, who in turn outrank unproductive players. Ties go to the smaller ids.
    A roster needs at least five players with core clusters.

    The search is exact, and its size is independent of the roster size. A player outranked in a
    phase by ``UNIT_SIZE - 1 + top_n`` others has at least ``top_n`` better replacements there, so
    only the top-ranked players of each phase are combined.
    """
    phase_values = skew_safe_join(rosters, compute_phase_values(cores), ["player_id"])
    phase_window = Window.partitionBy(*_ROSTER_KEY, "phase").orderBy(
        desc("value"), "player_id"
    )
    candidates = (
        phase_values.withColumn("rank", row_number().over(phase_window))
        .filter(col("rank") <= UNIT_SIZE - 1 + top_n)
        .groupBy(*_ROSTER_KEY)
        .agg(collect_list(struct("phase", "player_id", "value")).alias("leaders"))
    )
    rank_window = Window.partitionBy(*_ROSTER_KEY).orderBy("best.shortfall", "members")
    top_lineups = (
        _enumerate_phase_assignments(spread(candidates, *_ROSTER_KEY))
        .groupBy(*_ROSTER_KEY, sort_array("by_phase").alias("members"))
        .agg(expr("min(struct(-value AS shortfall, by_phase)) AS best"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            *_ROSTER_KEY,
            "place",
            *lineup_member_columns(col("members")),
            "best.by_phase",
            (-col("best.shortfall") / 10**BPM_PLACES).alias("coverage"),
        )
    )
    lineups_with_stats = top_lineups.join(
        units.select(*LINEUP_MEMBER_COLUMNS, *_STAT_COLUMNS),
        list(LINEUP_MEMBER_COLUMNS),
        "left",
    )
    return lineups_with_stats.select(*top_lineups.columns, *_STAT_COLUMNS).fillna(
        0, _STAT_COLUMNS
    )


def _enumerate_phase_assignments(candidates: DataFrame) -> DataFrame:
    """Enumerate all assignments of distinct candidates to phases, with their total ``value``."""
    option_exprs = (
        f"filter(leaders, one -> one.phase = {n}) AS options_{n}"
        for n in range(UNIT_SIZE)
    )
    assignments = candidates.selectExpr(
        *_ROSTER_KEY, *option_exprs, "array()::array<bigint> AS by_phase", "0L value"
    )
    for phase in range(UNIT_SIZE):
        assignments = (
            assignments.withColumn("pick", explode(f"options_{phase}"))
            .filter("NOT array_contains(by_phase, pick.player_id)")
            .withColumn("by_phase", array_append("by_phase", col("pick.player_id")))
            .withColumn("value", col("value") + col("pick.value"))
            .drop("pick")
        )
    return assignments
