"""Exact nearest-neighbour search over players, without an all-pairs comparison.

Each set of cluster centres is mapped to coordinates by sorting its ratios and its BPM values
separately. The Manhattan distance between two sets' coordinates is a lower bound on their matching
distance, so one bounding-box check can prune many players at once.

Players are sorted along a Z-order curve and packed into the small leaves of an R-tree (Kamel and
Faloutsos, 1993). A player's own leaf gives a search radius guaranteed to contain enough neighbours.
The tree is then traversed with one join per level, visiting only the boxes within that radius.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    asinh,
    col,
    collect_list,
    concat,
    explode,
    expr,
    floor,
    getbit,
    least,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    transform,
)

from courtform.functions import geometry
from courtform.functions.numeric import integer_divide
from courtform.operators.ordering import with_offsets
from courtform.operators.skew import skew_safe_join, spread
from courtform.sources.scratch import pin

# Players per leaf, and children per internal node.
FAN_OUT = 16


def find_nearest_players(
    fits: DataFrame, n_neighbours: int = 5, k: int = 3
) -> DataFrame:
    """Return the nearest neighbours of each player with k clusters, ranked by ``place``.

    ``fits`` must have one fit per player.
    """
    complete_fits = fits.filter(size("clusters") == k)
    players = complete_fits.select(
        "player_id", geometry.extract_centres("clusters").alias("centres")
    )
    coordinates = concat(sort_array(col("centres.r2p")), sort_array(col("centres.bpm")))
    players = pin(players.withColumn("coordinates", coordinates))

    candidates, n_leaves = _pack_leaves(players, n_neighbours)
    radii = _radii(candidates, n_neighbours, k)
    probes = spread(
        players.join(radii, "player_id", "left").fillna({"radius": 0.0}), "player_id"
    )

    level_spans = [1]
    while level_spans[-1] * FAN_OUT < n_leaves:
        level_spans.append(level_spans[-1] * FAN_OUT)
    top_level_boxes = sequence(lit(0), lit((n_leaves - 1) // level_spans[-1]))
    probes = probes.withColumn("parent", explode(top_level_boxes))
    for span in reversed(level_spans[:-1]):
        child_boxes = skew_safe_join(
            probes, _compute_bounding_boxes(candidates, span, 2 * k), ["parent"]
        )
        probes = child_boxes.filter(
            _box_intersects_radius("low", "high", 2 * k)
        ).select(*players.columns, "radius", col("box").alias("parent"))

    other_players = candidates.selectExpr(
        "leaf AS parent",
        "player_id AS other_player_id",
        "centres AS other_centres",
        "coordinates AS other_coordinates",
    )
    distance_window = Window.partitionBy("player_id").orderBy(
        "distance", "other_player_id"
    )
    return (
        skew_safe_join(probes, other_players, ["parent"])
        .filter("other_player_id != player_id")
        .filter(_box_intersects_radius("other_coordinates", "other_coordinates", 2 * k))
        .select(
            "player_id",
            "other_player_id",
            geometry.matching_distance("centres", "other_centres", k).alias("distance"),
        )
        .withColumn("place", row_number().over(distance_window))
        .filter(col("place") <= n_neighbours)
        .select("player_id", "place", "other_player_id", "distance")
    )


def _z_order(coordinates: str, n_bits: int = 24) -> Column:
    """Build a Z-order key by compressing the coordinates' long tail and interleaving their bits.

    The key affects only performance, not results.
    """

    def interleave_bits(bit_index: Column) -> Column:
        def append_bit(acc: Column, value: Column) -> Column:
            return acc * 2 + getbit(
                floor((asinh(value) + 10) / 64 * 2**n_bits), bit_index
            )

        return aggregate(coordinates, lit(0), append_bit)

    return transform(sequence(lit(n_bits - 1), lit(0)), interleave_bits)


def _pack_leaves(players: DataFrame, n_neighbours: int) -> tuple[DataFrame, int]:
    """Return the candidate neighbours, each assigned to a ``leaf``, and the number of leaves.

    Ties are broken by lowest id, so only the first few players with identical centres are eligible.
    The last leaf takes the remainder, so that no leaf is too small to hold a player's neighbours.
    """
    duplicate_rank = row_number().over(
        Window.partitionBy("centres").orderBy("player_id")
    )
    eligible = players.withColumn("copy_no", duplicate_rank).filter(
        col("copy_no") <= n_neighbours + 1
    )
    eligible = eligible.withColumn("z_order", _z_order("coordinates"))
    ranked = with_offsets(eligible, [], ["z_order", "player_id"], "rank")
    ranked = pin(ranked.select(*players.columns, "rank"))
    leaf_size = max(FAN_OUT, n_neighbours + 1)
    n_leaves = max(1, ranked.count() // leaf_size)
    leaf = least(integer_divide(col("rank"), leaf_size), lit(n_leaves - 1))
    return ranked.withColumn("leaf", leaf), n_leaves


def _radii(candidates: DataFrame, n_neighbours: int, k: int) -> DataFrame:
    """Compute the search radius that covers ``n_neighbours`` within each player's own leaf."""
    leaf_centres = collect_list("centres").over(Window.partitionBy("leaf"))
    distances = expr(
        f"transform(mates, mate -> {geometry.matching_distance_sql('centres', 'mate', k)})"
    )
    radius = array_max(F.slice(sort_array(distances), 1, n_neighbours + 1))
    return candidates.withColumn("mates", leaf_centres).select(
        "player_id", radius.alias("radius")
    )


def _compute_bounding_boxes(
    candidates: DataFrame, span: int, dimensions: int
) -> DataFrame:
    """Compute the bounding box and parent node of each group of ``span`` consecutive leaves."""
    axes = [col("coordinates")[axis] for axis in range(dimensions)]
    boxes = candidates.groupBy(integer_divide(col("leaf"), span).alias("box")).agg(
        array(*map(F.min, axes)).alias("low"), array(*map(F.max, axes)).alias("high")
    )
    return boxes.withColumn("parent", integer_divide(col("box"), FAN_OUT))


def _box_intersects_radius(low: str, high: str, dimensions: int) -> Column:
    """Check whether a box intersects the probe's search radius, with floating-point tolerance."""
    axis_distances = (
        f"greatest({low}[{axis}] - coordinates[{axis}], coordinates[{axis}] - {high}[{axis}], 0)"
        for axis in range(dimensions)
    )
    return expr(" + ".join(axis_distances)) <= col("radius") * (1 + 1e-9)
