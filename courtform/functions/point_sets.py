"""Convert Arrow batches of small point sets to matrices for vectorised fitting with NumPy."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from courtform.functions.shipping import register_pickle_by_value

# Target number of points per matrix, small enough to fit in the CPU cache.
_MATRIX_POINTS = 1 << 16


def as_matrices(point_sets: pa.ListArray) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield ``(rows, r2p, bpm, weight)`` for the non-empty sets, with one matrix row per set.

    ``rows`` holds the sets' indices in the batch. Each matrix row is sorted and padded with
    zero-weight copies of its largest point. Its width is the set's own size rounded up slightly,
    so results do not depend on point order or on the other sets in the batch.
    """
    sizes = point_sets.value_lengths().fill_null(0).to_numpy()
    offsets = np.cumsum(sizes) - sizes
    points = point_sets.flatten()
    r2p, bpm = (points.field(axis).to_numpy() for axis in ("r2p", "bpm"))
    is_weighted = points.type.get_field_index("weight") >= 0
    weight = (
        points.field("weight").to_numpy() * 1.0 if is_weighted else np.ones(len(points))
    )

    step = 2 ** np.maximum(np.frexp(sizes)[1] - 3, 2)
    widths = -(-sizes // step) * step
    for width in np.unique(widths[widths > 0]):
        bucket = np.flatnonzero(widths == width)
        max_rows = max(1, _MATRIX_POINTS // width)
        for rows in np.split(bucket, range(max_rows, len(bucket), max_rows)):
            is_padding = np.arange(width) >= sizes[rows, None]
            positions = np.minimum(np.arange(width), sizes[rows, None] - 1)
            indices = offsets[rows, None] + positions
            order = np.lexsort(
                (weight[indices], bpm[indices], r2p[indices], is_padding)
            )
            indices = offsets[rows, None] + np.take_along_axis(order, positions, axis=1)
            yield rows, r2p[indices], bpm[indices], np.where(
                is_padding, 0.0, weight[indices]
            )


def point_set_udf(
    func: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Wrap a function over Arrow batches as a Spark UDF.

    The UDF is marked non-deterministic only to stop the optimizer from duplicating it into a
    filter, which would fit every model twice.
    """
    register_pickle_by_value(func, as_matrices)
    return arrow_udf(func, result_type).asNondeterministic()
