"""Test the error bounds of sketches and lossy compression."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import rand

from tests.comparing import assert_same_rows, run_sql
from ullage.analytics.archive_profile import (
    QUANTILES,
    approx_active_tags,
    approx_tag_quantiles,
)
from ullage.analytics.compression import compress_level_series
from ullage.operators.thinning import find_vertex_indices
from ullage.plain_sql import render_plain_sql
from ullage.sources.tables import Tables


def test_approx_quantiles_are_within_rank_error_bound(spark, either_dir):
    numbers = run_sql(
        either_dir,
        f"""SELECT tag, {render_plain_sql("number", "raw_value")} AS number FROM tag_samples
            WHERE quality = 3 AND number IS NOT NULL ORDER BY number""",
    ).to_pandas()
    stats_by_tag = {
        row.tag: row for row in approx_tag_quantiles(spark, either_dir).collect()
    }
    assert stats_by_tag.keys() == set(numbers["tag"])
    for tag, values in numbers.groupby("tag")["number"]:
        stats, n = stats_by_tag[tag], len(values)
        assert (stats.n_samples, stats.number_min, stats.number_max) == (
            n,
            values.min(),
            values.max(),
        )
        for name, quantile in QUANTILES.items():
            ranks = np.flatnonzero(values == stats[name]) + 1
            assert np.abs(ranks - quantile * n).min() <= 0.005 * n + 1


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    spark, either_dir, tmp_path
):
    exact_counts = run_sql(
        either_dir,
        """SELECT coalesce(day::VARCHAR, 'all') AS period, count(*) AS n,
                  count(DISTINCT tag) AS tags,
                  count(DISTINCT (tag, date_trunc('second', ts))) AS points
           FROM (SELECT *, ts::DATE AS day FROM tag_samples WHERE quality = 3)
           GROUP BY ROLLUP (day)""",
    ).to_pylist()
    baseline_df = approx_active_tags(spark, either_dir)
    estimates = {row.period: row for row in baseline_df.collect()}
    assert len(estimates) == len(exact_counts)
    for expected in exact_counts:
        estimate = estimates[expected["period"]]
        assert estimate.n_samples == expected["n"]
        assert estimate.approx_tags == pytest.approx(expected["tags"], rel=0.05, abs=2)
        assert estimate.approx_points == pytest.approx(
            expected["points"], rel=0.05, abs=2
        )

    samples = Tables(spark, either_dir).samples
    samples.union(samples).orderBy(rand(1)).write.parquet(
        str(tmp_path / "tag_samples.parquet")
    )
    with_duplicates_df = approx_active_tags(spark, str(tmp_path))
    assert_same_rows(
        with_duplicates_df.drop("n_samples"), baseline_df.drop("n_samples")
    )


def count_min_vertices(x: np.ndarray, y: np.ndarray, tolerance: float) -> int:
    """Return the vertex count of the shortest path over all line segments within `tolerance`."""
    min_vertices = np.arange(1, len(x) + 1)
    for start in range(len(x) - 1):
        dx = x[start + 1 :] - x[start]
        dy = y[start + 1 :] - y[start]
        above_min_slope = dy / dx >= np.maximum.accumulate((dy - tolerance) / dx)
        below_max_slope = dy / dx <= np.minimum.accumulate((dy + tolerance) / dx)
        ends = start + 1 + np.flatnonzero(above_min_slope & below_max_slope)
        min_vertices[ends] = np.minimum(min_vertices[ends], min_vertices[start] + 1)
    return min_vertices[-1]


def test_level_compression_meets_error_and_size_bounds(spark, either_dir):
    sql = f"SELECT * FROM ({render_plain_sql('signal_numbers')}) WHERE signal = 'level' ORDER BY ts"
    levels = run_sql(either_dir, sql).to_pandas()
    compressed = (
        compress_level_series(spark, either_dir).toArrow().sort_by("ts").to_pandas()
    )
    assert set(compressed["tank"]) == set(levels["tank"])
    for tank, series in levels.groupby("tank"):
        vertices = compressed[compressed["tank"] == tank]
        x = series["ts"].astype("int64").to_numpy()
        y = series["number"].to_numpy()
        vertex_x = vertices["ts"].astype("int64").to_numpy()
        vertex_y = vertices["level_pct"]
        assert set(zip(vertex_x, vertex_y)) <= set(zip(x, y))
        assert (vertex_x[0], vertex_x[-1]) == (x[0], x[-1])
        assert np.abs(np.interp(x, vertex_x, vertex_y) - y).max() <= 0.500001
        assert (
            len(vertices)
            <= 3 * count_min_vertices(x, y, 0.5) + 2 * series["ts"].dt.date.nunique()
        )


@given(
    st.lists(
        st.tuples(st.integers(1, 10**9), st.floats(-2, 2)), min_size=1, max_size=200
    )
)
def test_vertices_reconstruct_any_series_within_tolerance(steps):
    x, y = (np.cumsum(values) for values in zip(*steps))
    vertex_indices = find_vertex_indices(x, y, 0.5)
    assert (
        np.abs(np.interp(x, x[vertex_indices], y[vertex_indices]) - y).max() <= 0.500001
    )


def test_straight_line_compresses_to_endpoints():
    assert find_vertex_indices(np.arange(5000), np.arange(5000) / 7, 0.5) == [0, 4999]
