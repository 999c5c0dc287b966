"""Downsample a series by polyline simplification, staying within a tolerance of every point."""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    get,
    inline,
    sort_array,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FIRST_LOOKAHEAD = 64


def _find_next_vertex(
    x: np.ndarray, y: np.ndarray, start: int, tolerance: float
) -> int:
    """Return the furthest index whose line from `start` is within tolerance of all points between.

    Each point narrows the range of feasible slopes. Once it is empty, no later point can qualify.
    """
    lookahead = _FIRST_LOOKAHEAD
    while True:
        candidates = slice(start + 1, start + 1 + lookahead)
        dx = x[candidates] - x[start]
        dy = y[candidates] - y[start]
        min_slope = np.maximum.accumulate((dy - tolerance) / dx)
        max_slope = np.minimum.accumulate((dy + tolerance) / dx)
        if min_slope[-1] > max_slope[-1] or candidates.stop >= len(x):
            slope = dy / dx
            feasible_offsets = np.flatnonzero(
                (min_slope <= slope) & (slope <= max_slope)
            )
            return start + 1 + int(feasible_offsets.max(initial=0))
        lookahead *= 4


def find_vertex_indices(x: np.ndarray, y: np.ndarray, tolerance: float) -> list[int]:
    """Return the indices to keep, including the first and last. `x` must be strictly increasing."""
    indices = [0]
    while indices[-1] < len(x) - 1:
        indices.append(_find_next_vertex(x, y, indices[-1], tolerance))
    return indices


def downsample_series(
    points: DataFrame, keys: Sequence[str], value_column: str, tolerance: float
) -> DataFrame:
    """Keep the rows needed to linearly interpolate each series over `ts` within `tolerance`.

    Each vertex depends on the previous one, which no window function can express. Each series is
    therefore passed to NumPy in full, so `keys` must bound its size, e.g. to one day of seconds.
    """

    @arrow_udf("array<int>")
    def find_vertices(xs: pa.Array, ys: pa.Array) -> pa.Array:
        pairs = ((x.values.to_numpy(), y.values.to_numpy()) for x, y in zip(xs, ys))
        return pa.array(
            [find_vertex_indices(x, y, tolerance) for x, y in pairs],
            pa.list_(pa.int32()),
        )

    # Arrays send thousands of series to Python per batch; a grouped UDF would send one at a time.
    point = struct(unix_micros("ts").alias("x"), col(value_column).alias("y"))
    series = points.groupBy(*keys).agg(sort_array(collect_list(point)).alias("points"))
    vertices = transform("places", lambda index: get("points", index))
    return (
        series.withColumn("places", find_vertices("points.x", "points.y"))
        .select(*keys, inline(vertices))
        .select(*keys, timestamp_micros("x").alias("ts"), col("y").alias(value_column))
    )
