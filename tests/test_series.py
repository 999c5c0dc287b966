"""Tests that window expressions match pandas, whether or not a series is split into blocks."""

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from ullage.operators import gaps
from ullage.operators.series import (
    MAX_ROWS_SETTING,
    Series,
    any_in_series,
    first_non_null,
    position,
    running_min,
)

SERIES = Series(["key"], ["place"])
VALUES = st.lists(
    st.none() | st.none() | st.integers(-50, 50).map(float), min_size=1, max_size=25
)


def compute_with_pandas(pdf: pd.DataFrame) -> pd.DataFrame:
    grouped = pdf.groupby("key")["value"]
    return pdf.assign(
        row_no=grouped.cumcount() + 1,
        forward=grouped.ffill(),
        backward=grouped.bfill(),
        lagged=grouped.shift(),
        lowest=grouped.transform(lambda group: group.cummin().ffill()),
        first=grouped.transform("first").where(grouped.ffill().notna()),
        any_large=grouped.transform("max") > 25,
        linear=grouped.transform(lambda group: group.interpolate()),
        local_median=pdf.groupby("key")["noise"].transform(
            lambda group: group.rolling(5, center=True).median()
        ),
    )


def compute_with_spark(df):
    series = SERIES.measured_on(df)
    value = col("value")
    df = series.scan(
        series.arrange(df),
        row_no=position(),
        forward=gaps.forward_filled("value"),
        backward=gaps.backward_filled("value"),
        lagged=gaps.lagged("value"),
        lowest=running_min(value),
        first=first_non_null(value),
        any_large=any_in_series(value > 25),
    )
    df = series.scan(df, linear=gaps.interpolated("value"))
    return gaps.local_median(df, series, "noise", reach=2)


@pytest.mark.parametrize("max_rows", [1000, 3])
@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(several=st.lists(VALUES, min_size=1, max_size=3))
def test_window_expressions_match_pandas(spark, configure, max_rows, several):
    configure(MAX_ROWS_SETTING, max_rows)
    long_gap = [None, 10.0, *[None] * 11, 40.0, None]
    df = spark.createDataFrame(
        [
            (key, index, value, index * 7 % 11)
            for key, values in enumerate([long_gap, [1.0], *several])
            for index, value in enumerate(values)
        ],
        "key int, place int, value double, noise int",
    )
    expected = compute_with_pandas(df.toPandas())
    actual = (
        compute_with_spark(df)
        .orderBy("key", "place")
        .select(*expected.columns)
        .toPandas()
    )
    pd.testing.assert_frame_equal(actual, expected, check_dtype=False)


def test_only_skewed_series_is_split_even_with_identical_timestamps(spark):
    is_hot_key = col("id") % 3 == 0
    df = spark.range(900_000).select(
        "id",
        when(is_hot_key, -1).otherwise(col("id") % 1000).alias("key"),
        lit(0).alias("ts"),
    )
    series = Series(["key"], ["ts", "id"]).measured_on(df)
    assert df.where(series.is_long).select("key").distinct().collect() == [(-1,)]
    block_counts_df = series.arrange(df).groupBy("key", "_block").count()
    max_block_rows, total_rows = block_counts_df.agg(
        F.max("count"), F.sum("count")
    ).first()
    assert total_rows == 900_000
    assert max_block_rows < 10_000
