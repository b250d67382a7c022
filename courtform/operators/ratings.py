"""Per-player totals and summaries of value added."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    inline,
    least,
    lit,
    percentile_approx,
    posexplode,
    sort_array,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from courtform.functions import margins
from courtform.functions.credits import max_recorded_points
from courtform.functions.numeric import (
    BPM_PLACES,
    array_sum,
    snap_to_zero,
    sum_bpm,
    integer_divide,
)
from courtform.operators import scoring
from courtform.operators.directory import get_player_names
from courtform.operators.events import deduplicate_events
from courtform.operators.skew import skew_safe_join
from courtform.schema import CREDIT_SOURCES, CREDITS, PLAYER_GAME_KEY
from courtform.settings import DEFAULT, Settings, Weights
from courtform.sources.scratch import pin


def compute_game_totals(log: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Compute ``n_points``, ``bpm_total`` and ``points_scored`` per player and game, defaulting to 0."""
    careers = scoring.career_games(log, settings.net_free_throws)
    totals = (
        scoring.credit_events(
            deduplicate_events(log, *CREDIT_SOURCES), careers, settings
        )
        .groupBy(*PLAYER_GAME_KEY)
        .agg(
            count_if(col("bpm_added") != 0).alias("n_points"),
            sum_bpm(col("bpm_added")).alias("bpm_total"),
            max_recorded_points().alias("points_scored"),
        )
    )
    return (
        careers.select(*PLAYER_GAME_KEY)
        .join(totals, list(PLAYER_GAME_KEY), "left")
        .fillna(0)
    )


def coverage(log: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Count each player's games and points, and flag whether they cover the baseline and comparison."""
    games_with_points = count_if(col("n_points") > 0)
    counts = (
        compute_game_totals(log, settings)
        .groupBy("player_id")
        .agg(
            count("*").alias("n_games"),
            F.sum("n_points").alias("n_points"),
            games_with_points.alias("n_games_with_points"),
            (games_with_points >= settings.compared_positions.stop).alias(
                "has_full_history"
            ),
        )
    )
    return get_player_names(log).join(counts, "player_id")


def summarise_game_totals(log: DataFrame) -> DataFrame:
    """Compute each player's per-game mean and sample standard deviation of points scored and BPM."""
    metrics = {
        "mean_scored": avg("points_scored"),
        "sd_scored": stddev_samp("points_scored"),
        "mean_bpm": sum_bpm(col("bpm_total")) / count("*"),
        "sd_bpm": stddev_samp("bpm_total"),
    }
    return (
        compute_game_totals(log)
        .groupBy("player_id")
        .agg(
            count("*").alias("n_games"),
            *(snap_to_zero(metric).alias(name) for name, metric in metrics.items()),
        )
    )


def compute_close_game_totals(points: DataFrame) -> DataFrame:
    """Sum each player's raw, close-game-weighted and score-multiplied BPM from points with a margin."""
    value = col("bpm_added")
    abs_margin = F.abs("margin")
    weighted_bpm = F.sum(value * col("close_weight") * col("very_close_weight"))
    multiplied_bpm = coalesce(F.sum(value * col("score_multiplier")), lit(0.0))
    return points.groupBy("player_id").agg(
        count("*").alias("n_points"),
        count_if(abs_margin < margins.CLOSE_MARGIN).alias("n_close"),
        count_if(abs_margin < margins.VERY_CLOSE_MARGIN).alias("n_very_close"),
        sum_bpm(value).alias("bpm_total"),
        snap_to_zero(weighted_bpm).alias("weighted_bpm"),
        snap_to_zero(multiplied_bpm).alias("multiplied_bpm"),
    )


def bin_by_rest_ratio(
    points: DataFrame, bins_per_unit: int = 10, last_bin: int = 50
) -> DataFrame:
    """Bin each player's points by rest-to-play ratio. Integer arithmetic keeps bin edges exact."""
    rest = col("total_rest")
    play = col("total_play")
    exact_bin = when(play > 0, integer_divide(bins_per_unit * rest, play)).otherwise(0)
    value = col("bpm_added")
    return points.groupBy(
        "player_id", least(exact_bin, lit(last_bin)).cast("int").alias("ratio_bin")
    ).agg(
        count("*").alias("n_points"),
        count_if(value > 0).alias("n_positive"),
        count_distinct("game_id").alias("n_games"),
        snap_to_zero(sum_bpm(value) / count("*")).alias("mean_bpm"),
    )


def compute_value_after_rest(
    stints: DataFrame, step_minutes: int = 2, last_minute: int = 20
) -> DataFrame:
    """Compute each player's BPM per 36 minutes in stints after a rest, binned by rest duration.

    ``rest_minutes`` is the lower bound of each bin; the last bin has no upper bound.
    """
    bin_start = integer_divide(col("rest_before"), 60 * step_minutes) * step_minutes
    floor_time = F.sum(col("end_time") - col("start_time"))
    bpm_total = sum_bpm(col("bpm_total"))
    return (
        stints.filter("rest_before IS NOT NULL")
        .groupBy(
            "player_id",
            least(bin_start, lit(last_minute)).cast("int").alias("rest_minutes"),
        )
        .agg(
            count("*").alias("n_stints"),
            floor_time.alias("floor_time"),
            bpm_total.alias("bpm_total"),
            try_divide(bpm_total * 36 * 60, floor_time).alias("bpm_per_36"),
        )
    )


def approximate_quantiles(
    points: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate percentiles of each player's ratio and BPM, with relative rank error <= 1/accuracy."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = points.groupBy("player_id").agg(
        count("*").alias("n_points"),
        percentile_approx("r2p_ratio", probabilities, accuracy).alias("r2p_ratio"),
        percentile_approx("bpm_added", probabilities, accuracy).alias("bpm_added"),
        lit(list(percentiles)).alias("pct"),
    )
    exploded_quantiles = inline(arrays_zip("pct", "r2p_ratio", "bpm_added"))
    return quantiles.select("player_id", "n_points", exploded_quantiles).select(
        "player_id", "pct", "n_points", "r2p_ratio", "bpm_added"
    )


def resolve_weights(defaults: Weights) -> dict[str, Column]:
    """Return a weight set's columns, replacing null or non-finite weights with their defaults."""
    return {
        name: when(F.abs(f"w_{name}") < float("inf"), col(f"w_{name}")).otherwise(
            default
        )
        for name, default in asdict(defaults).items()
    }


def compute_pattern_values(
    patterns: DataFrame, weight_sets: DataFrame, defaults: Weights = DEFAULT.weights
) -> DataFrame:
    """Compute the ``value`` of each ``pattern`` (an event's credit array) under each weight set.

    There are at most 1,024 patterns, so the work per set does not grow with the log.
    """
    patterns = patterns.select("pattern").distinct()
    amounts = patterns.select("*", posexplode("pattern").alias("credit", "amount"))
    weights_by_credit = resolve_weights(defaults)
    weights_by_credit["reb"] = weights_by_credit["orb"] + weights_by_credit["drb"]
    exploded_weights = posexplode(
        array(*(weights_by_credit[credit] for credit in CREDITS))
    )
    weights = weight_sets.select(
        "set_id", "set_name", exploded_weights.alias("credit", "weight")
    )

    term = (col("amount") * col("weight")).alias("term")
    terms = sort_array(collect_list(struct("credit", term))).term
    return (
        weights.join(broadcast(amounts), "credit")
        .groupBy("set_id", "set_name", "pattern")
        .agg(F.round(array_sum(terms), BPM_PLACES).alias("value"))
    )


def rescore(
    credited_events: DataFrame,
    weight_sets: DataFrame,
    defaults: Weights = DEFAULT.weights,
) -> DataFrame:
    """Compute each player's total under each weight set, and its change from their ``bpm_added``."""
    pattern_counts = pin(
        credited_events.groupBy(
            "player_id", array(*CREDITS).alias("pattern"), "bpm_added"
        ).agg(count("*").alias("n_events"))
    )
    pattern_values = compute_pattern_values(pattern_counts, weight_sets, defaults)
    value = col("value")
    n_events = col("n_events")
    return (
        skew_safe_join(pattern_counts, pattern_values, ["pattern"])
        .groupBy("set_id", "player_id", "set_name")
        .agg(
            F.sum(when(value != 0, n_events).otherwise(0)).alias("n_points"),
            F.round(F.sum(value * n_events), BPM_PLACES).alias("bpm_total"),
            F.round(F.sum((value - col("bpm_added")) * n_events), BPM_PLACES).alias(
                "bpm_change"
            ),
        )
    )
