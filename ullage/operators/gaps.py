"""Gap filling and differencing for time series.

Most functions return window terms for `Series.scan`, so a job can evaluate several in one pass.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, sort_array, struct, when

from ullage.functions.values import on_line
from ullage.operators.series import (
    Series,
    WindowTerm,
    combine_terms,
    next_non_null,
    latest,
    position,
    previous_non_null,
)
from ullage.signals import MEASURES


def forward_filled(column: str) -> WindowTerm:
    """Forward-fill nulls with the column's last non-null value."""
    return latest(col(column))


def backward_filled(column: str) -> WindowTerm:
    """Backward-fill nulls with the column's next non-null value."""
    return combine_terms(
        lambda next_value: coalesce(column, next_value), next_non_null(col(column))
    )


def lagged(column: str) -> WindowTerm:
    """Return the previous row's value, even if it is null."""
    return combine_terms(lambda row: row[column], previous_non_null(struct(column)))


def interpolated(column: str, x_col: str = "row_no") -> WindowTerm:
    """Linearly interpolate nulls along the numeric column `x_col`, usually the row number.

    Leading nulls remain null, and trailing nulls take the last non-null value.
    """
    x = col(x_col)
    y = col(column)
    x_if_known = when(y.isNotNull(), x)
    return combine_terms(
        lambda *endpoints: coalesce(y, on_line(x, *endpoints)),
        *(previous_non_null(x_if_known), previous_non_null(y)),
        *(next_non_null(x_if_known), next_non_null(y)),
    )


def interpolate_linear(
    df: DataFrame, series: Series, columns: Sequence[str]
) -> DataFrame:
    """Linearly interpolate nulls in `columns` by row position rather than by time.

    Expects rows arranged by `Series.arrange`.
    """
    numbered = series.scan(df, row_no=position())
    return series.scan(numbered, **{name: interpolated(name) for name in columns}).drop(
        "row_no"
    )


def fill_gaps(readings: DataFrame, series: Series) -> DataFrame:
    """Interpolate the measures of arranged readings and forward-fill the pump state."""
    return interpolate_linear(
        series.scan(readings, pump=forward_filled("pump")), series, MEASURES
    )


def local_median(df: DataFrame, series: Series, column: str, reach: int) -> DataFrame:
    """Add `local_median`, a centred rolling median with `reach` rows on either side.

    The result is null near the ends of the series, where the window is incomplete.
    """
    window_values = col("_around")
    is_complete = window_values[0].isNotNull() & window_values[2 * reach].isNotNull()
    median = when(is_complete, sort_array(window_values)[reach])
    windowed = series.surroundings(df, "_around", column, reach)
    return windowed.withColumn("local_median", median).drop("_around")


def _level_change_term(formula: Callable[[Column, Column], Column]) -> WindowTerm:
    """Apply `formula` to the previous and current level. The first row uses the second's result."""
    level = col("level_pct")

    def apply_formula(prev_row: Column, next_row: Column) -> Column:
        return when(prev_row.isNotNull(), formula(prev_row["level_pct"], level)).when(
            next_row.isNotNull(), formula(level, next_row["level_pct"])
        )

    return combine_terms(
        apply_formula, previous_non_null(struct(level)), next_non_null(struct(level))
    )


def level_roc() -> WindowTerm:
    """Return the rate of change: 100 times the row-to-row level change, before gap filling."""
    return _level_change_term(lambda previous, current: 100 * (current - previous))


def add_level_changes(readings: DataFrame, series: Series) -> DataFrame:
    """Add `prev_level`, `roc` and `prev_roc` to arranged readings.

    `prev_level` and `roc` are computed from the unfilled levels and then interpolated, so `roc`
    within a gap reflects the neighbouring rates rather than the slope of the interpolated levels.
    """
    prev_level = _level_change_term(lambda previous, current: previous)
    df = series.scan(readings, prev_level=prev_level, roc=level_roc())
    df = interpolate_linear(df, series, ["prev_level", "roc"])
    return series.scan(df, prev_roc=lagged("roc"))
