"""Distance expressions in the 2D feature space of rest-to-play ratio and value added.

Points and centres have the fields ``r2p`` and ``bpm``. Neither axis is scaled. Arguments are column
names or SQL expressions. Per-point loops over centres are unrolled because Spark generates code
for plain expressions but interprets lambdas, which is many times slower.
"""

from itertools import permutations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, greatest, struct, try_divide, when

AXES = ("r2p", "bpm")
CENTRES_TYPE = "array<struct<r2p:double,bpm:double>>"


def point(r2p: Column, bpm: Column) -> Column:
    """Build a point struct from the given coordinates."""
    return struct(r2p.alias("r2p"), bpm.alias("bpm"))


def extract_centres(clusters: str) -> Column:
    """Extract the centres from an array of clusters. Null input returns an empty array."""
    return expr(
        f"coalesce(arrays_zip({clusters}.r2p, {clusters}.bpm)::{CENTRES_TYPE}, array())"
    )


def manhattan_sql(a: str, b: str) -> str:
    """Build SQL for the Manhattan distance between two points."""
    return f"(abs({a}.r2p - {b}.r2p) + abs({a}.bpm - {b}.bpm))"


def matching_distance_sql(a: str, b: str, k: int | str) -> str:
    """Build SQL for the minimum-cost Manhattan matching distance between two sets of k centres.

    The result is null if either set has fewer than k centres. For a literal k up to 3, all
    one-to-one pairings are enumerated. Otherwise, bitmask dynamic programming computes, for each
    subset of ``b``, the minimum cost of matching it to the same number of leading centres of ``a``.
    """
    if isinstance(k, int) and k <= 3:
        distances = [
            [manhattan_sql(f"get({a}, {i})", f"get({b}, {j})") for j in range(k)]
            for i in range(k)
        ]
        totals = (
            " + ".join(distances[i][j] for i, j in enumerate(pairing))
            for pairing in permutations(range(k))
        )
        return f"array_min(array({', '.join(totals)}))"

    pair_cost = manhattan_sql(f"{a}[bit_count(subset) - 1]", "partner")
    return f"""CASE WHEN size({a}) = {k} AND size({b}) = {k} THEN aggregate(
        sequence(1, shiftleft(1, {k}) - 1),
        array(0)::array<double>,
        (cheapest, subset) -> array_append(cheapest, array_min(transform({b}, (partner, j) ->
            IF(getbit(subset, j) = 1, cheapest[subset - shiftleft(1, j)] + {pair_cost}, NULL)
        ))),
        cheapest -> element_at(cheapest, -1)
    ) END"""


def matching_distance(a: str, b: str, k: int | str) -> Column:
    """Return ``matching_distance_sql`` as a column expression."""
    return expr(matching_distance_sql(a, b, k))


def centres_by_axis(centres: str) -> Column:
    """Convert an array of centres to a struct of per-axis arrays, the fastest layout to search."""
    return expr(f"struct({centres}.r2p AS r2p, {centres}.bpm AS bpm)")


def _squared_distance_sql(r2p: str, bpm: str) -> str:
    return f"(r2p - {r2p}) * (r2p - {r2p}) + (bpm - {bpm}) * (bpm - {bpm})"


def nearest_centre(
    centres: str, k: int, places: int | None = None
) -> dict[str, Column]:
    """Return the ``cluster_no`` and ``sq_distance`` of the centre nearest to the row's point.

    ``centres`` holds up to k centres in the ``centres_by_axis`` layout. Ties go to the first
    centre. If ``places`` is set, distances are rounded to that many decimal places.
    """
    sq_dists = (
        _squared_distance_sql(
            f"get({centres}.r2p, {index})", f"get({centres}.bpm, {index})"
        )
        for index in range(k)
    )
    if places is not None:
        sq_dists = (
            f"pow(rint(sqrt({sq_dist}) * 1e{places}) / 1e{places}, 2)"
            for sq_dist in sq_dists
        )
    distances = ", ".join(sq_dists)
    min_distance = f"least({distances}, NULL)"
    return {
        "cluster_no": expr(
            f"INT(array_position(array({distances}), {min_distance}) - 1)"
        ),
        "sq_distance": expr(min_distance),
    }


def silhouette_score(cluster_no: str, clusters: str, k: int) -> Column:
    """Return the squared Euclidean silhouette score of the row's point in cluster ``cluster_no``.

    Each cluster provides its mean (``r2p``, ``bpm``), its size ``n_points`` and its ``sq_cost``
    about that mean. These determine the mean distance from any point to the cluster's members,
    which avoids pairwise comparisons. A point in a singleton cluster scores 0. The result is null
    if there is only one cluster.
    """

    def mean_distance_sql(index: int | str) -> str:
        cluster = f"get({clusters}, {index})"
        variance = f"try_divide({cluster}.sq_cost, {cluster}.n_points)"
        sq_dist_to_mean = _squared_distance_sql(f"{cluster}.r2p", f"{cluster}.bpm")
        return f"({sq_dist_to_mean} + {variance})"

    size = f"get({clusters}, {cluster_no}).n_points"
    intra_dist = expr(
        f"try_divide({mean_distance_sql(cluster_no)} * {size}, {size} - 1)"
    )
    other_dists = (
        f"IF({cluster_no} = {index}, NULL, {mean_distance_sql(index)})"
        for index in range(k)
    )
    inter_dist = expr(f"array_min(array({', '.join(other_dists)}))")
    score = try_divide(inter_dist - intra_dist, greatest(intra_dist, inter_dist))
    return coalesce(score, when(F.size(clusters) > 1, 0.0))
