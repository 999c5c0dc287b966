"""Skew-tolerant window functions over keyed series.

A window processes each series in a single task. That is the fastest plan for typical series, but a
bottleneck for a tag or tank with a large share of all rows. A `Series` therefore counts its rows
first and splits only the long (skewed) series into ordered blocks. Windows then run per block, and
cross-block state (such as the previous value or running count) is joined from a small table with
one row per block. The results are the same either way::

    series = Series(["tank"], ["ts", "reading_id"]).measured_on(readings)
    df = series.arrange(readings)
    df = series.scan(df, last_level=previous_non_null(F.col("level_pct")), row_no=position())
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    first,
    greatest,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from ullage.functions.values import floor_div
from ullage.operators.keyed import join_large
from ullage.storage.scratch import materialize

# Series with more rows than this setting are split. The default is the average row count per
# shuffle partition, capped at the target rows per task, but never below a minimum that any task
# can process quickly.
MAX_ROWS_SETTING = "spark.ullage.maxSeriesRows"
_SHORT_SERIES_ROWS = 200_000
# The split threshold is raised as needed so that at most this many series can exceed it.
_MAX_LONG_SERIES = 20_000
_MIN_BLOCK_ROWS = 4000

# Target number of rows per task when sorting and scanning short series.
TASK_ROWS_SETTING = "spark.ullage.rowsPerTask"
_DEFAULT_TASK_ROWS = 500_000
_TASK_BYTES_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
# A low estimate of the compressed shuffle size of one reading or sample.
_SHUFFLED_ROW_BYTES = 16

_BLOCK = "_block"
_ROW = "_block_row"
_UNSPLIT = -1


@dataclass(frozen=True)
class _WindowFunction:
    """A window function and the steps to merge its partial results across a series' blocks."""

    in_block: Callable[[WindowSpec], Column]
    block_summary: Callable[[Column], Column]
    from_other_blocks: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = coalesce


@dataclass(frozen=True)
class WindowTerm:
    """A column expression over one or more window functions, evaluated by `Series.scan`."""

    functions: Sequence[_WindowFunction]
    formula: Callable[..., Column] = lambda result: result

    def evaluate(self, results: Iterator[Column]) -> Column:
        """Apply the formula, consuming one item of `results` per window function."""
        return self.formula(*[next(results) for _ in self.functions])


def _make_term(*steps: Callable) -> WindowTerm:
    return WindowTerm([_WindowFunction(*steps)])


def _running_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _last_before(value: Column, window: WindowSpec) -> Column:
    return last(value, ignorenulls=True).over(_preceding_frame(window))


def _first_after(value: Column, window: WindowSpec) -> Column:
    """Apply LEAD ... IGNORE NULLS, which is linear; an unbounded following frame is quadratic."""
    return call_function("lead", value, lit(1), lit(None), lit(True)).over(window)


def combine_terms(formula: Callable[..., Column], *terms: WindowTerm) -> WindowTerm:
    """Build a term that applies `formula` to the results of other terms in the same pass."""

    def evaluate(*results: Column) -> Column:
        result_iter = iter(results)
        return formula(*[term.evaluate(result_iter) for term in terms])

    return WindowTerm(
        [function for term in terms for function in term.functions], evaluate
    )


def previous_non_null(value: Column) -> WindowTerm:
    """Return the last non-null value before the row. Wrap `value` in a struct to include nulls."""
    return _make_term(
        lambda window: _last_before(value, window),
        lambda order: max_by(value, when(value.isNotNull(), order)),
        _last_before,
    )


def next_non_null(value: Column) -> WindowTerm:
    """Return the first non-null value after the row. Wrap `value` in a struct to include nulls."""
    return _make_term(
        lambda window: _first_after(value, window),
        lambda order: min_by(value, when(value.isNotNull(), order)),
        _first_after,
    )


def latest(value: Column) -> WindowTerm:
    """Forward-fill `value`, replacing nulls with the previous non-null value."""
    return combine_terms(
        lambda previous: coalesce(value, previous), previous_non_null(value)
    )


def first_non_null(value: Column) -> WindowTerm:
    """Return the first non-null value up to and including the current row."""
    return _make_term(
        lambda window: first(value, ignorenulls=True).over(_running_frame(window)),
        lambda order: min_by(value, when(value.isNotNull(), order)),
        lambda block_first, window: first(block_first, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        lambda in_block, preceding: coalesce(preceding, in_block),
    )


def running_min(value: Column) -> WindowTerm:
    """Return the minimum value up to and including the current row."""
    return _make_term(
        lambda window: F.min(value).over(_running_frame(window)),
        lambda order: F.min(value),
        lambda block_min, window: F.min(block_min).over(_preceding_frame(window)),
        least,
    )


def any_in_series(condition: Column) -> WindowTerm:
    """Return whether any row in the series matches `condition`."""
    is_match = coalesce(condition, lit(False))
    return _make_term(
        lambda window: F.max(is_match).over(_unbounded_frame(window)),
        lambda order: F.max(is_match),
        lambda block_has_match, window: F.max(block_has_match).over(
            _unbounded_frame(window)
        ),
        greatest,
    )


def running_count(condition: Column) -> WindowTerm:
    """Count the rows that match `condition`, up to and including the current row."""
    return _make_term(
        lambda window: count_if(condition).over(_running_frame(window)),
        lambda order: count_if(condition),
        lambda block_count, window: F.sum(block_count).over(_preceding_frame(window)),
        lambda in_block, preceding: in_block + coalesce(preceding, lit(0)),
    )


def position() -> WindowTerm:
    """Return the 1-based row number within the series."""
    return running_count(lit(True))


def _key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(lit(0), *keys)


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows per task."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))


def estimate_num_partitions(spark: SparkSession, n_rows: int) -> int | None:
    """Return a partition count for `n_rows`, or None to defer to adaptive query execution (AQE).

    AQE sizes partitions by compressed bytes, but sensor data is about 30 times larger in memory.
    It is therefore only left to decide when one task per core is enough.
    """
    cores = spark.sparkContext.defaultParallelism
    tasks_per_core = math.ceil(n_rows / (cores * get_rows_per_task(spark)))
    return tasks_per_core * cores if tasks_per_core > 1 else None


def range_partition_and_sort(df: DataFrame, n_rows: int, *order: str) -> DataFrame:
    """Range-partition and sort by `order`, with a partition count suited to about `n_rows` rows."""
    num_partitions = estimate_num_partitions(df.sparkSession, n_rows)
    partitioned = (
        df.repartitionByRange(num_partitions, *order)
        if num_partitions
        else df.repartitionByRange(*order)
    )
    return partitioned.sortWithinPartitions(*order)


@contextmanager
def row_sized_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the AQE advisory partition size to match the target rows per task.

    Use this when counting the rows would mean computing them twice. The setting affects every query
    the session runs meanwhile, so it suits a single-user session, such as a streaming job's.
    """
    original_setting = spark.conf.get(_TASK_BYTES_SETTING, None)
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    advisory_bytes = parse_bytes(spark.conf.get(_TASK_BYTES_SETTING))
    spark.conf.set(
        _TASK_BYTES_SETTING,
        min(advisory_bytes, get_rows_per_task(spark) * _SHUFFLED_ROW_BYTES),
    )
    try:
        yield
    finally:
        if original_setting is None:
            spark.conf.unset(_TASK_BYTES_SETTING)
        else:
            spark.conf.set(_TASK_BYTES_SETTING, original_setting)


@dataclass(frozen=True)
class Series:
    """Rows partitioned by `keys` and sorted by `order`, which must be unique within a series.

    A series whose length is bounded by construction, such as one day on a time grid, can be used
    directly. Otherwise, call `measured_on` first to detect skew.
    """

    keys: Sequence[str]
    order: Sequence[str]
    long_keys: Sequence[int] = ()
    is_long: Column | None = None
    block_rows: int = _MIN_BLOCK_ROWS
    lengths: DataFrame | None = None
    n_rows: int = 0
    unfold: Callable[[DataFrame], DataFrame] | None = None

    def measured_on(
        self, df: DataFrame, at_most: Column | int | None = None
    ) -> "Series":
        """Count rows per key to find series too long for one task, reading only the key columns.

        `df` may be a cheaper upstream table, provided its series are no shorter than those processed.
        `at_most` is a known upper bound on series length: a number, or an aggregate over `df`.
        """
        configured_threshold = int(df.sparkSession.conf.get(MAX_ROWS_SETTING, "0"))
        if isinstance(at_most, int) and at_most <= (
            configured_threshold or _SHORT_SERIES_ROWS
        ):
            return self
        length = least(count("*"), lit(at_most))
        return self.with_lengths(df.groupBy(*self.keys).agg(length.alias("length")))

    def counted_on(self, df: DataFrame) -> "Series":
        """Like `measured_on`, but materialize each series' `length` in `lengths` to avoid rescans."""
        lengths = materialize(df.groupBy(*self.keys).agg(count("*").alias("length")))
        return replace(self.with_lengths(lengths), lengths=lengths)

    def with_lengths(self, lengths: DataFrame) -> "Series":
        """Like `measured_on`, but use a precomputed table of each series' keys and `length`."""
        conf = lengths.sparkSession.conf
        configured_threshold = int(conf.get(MAX_ROWS_SETTING, "0"))
        max_length, total_rows = (
            n or 0 for n in lengths.agg(F.max("length"), F.sum("length")).first()
        )
        avg_partition_rows = total_rows // int(conf.get("spark.sql.shuffle.partitions"))
        target_rows = min(avg_partition_rows, get_rows_per_task(lengths.sparkSession))
        threshold = max(
            configured_threshold or max(_SHORT_SERIES_ROWS, target_rows),
            total_rows // _MAX_LONG_SERIES,
        )
        sized_series = self.sized(total_rows)
        if max_length <= threshold:
            return sized_series
        # Unlike a join, a filter is pushed down to the scan. A hash collision only causes an extra split.
        key_hash = _key_hash(self.keys)
        long_keys = (
            lengths.where(col("length") > threshold)
            .agg(collect_list(key_hash))
            .first()[0]
        )
        # A square-root block size lets both a block and a series' block summaries fit in one task.
        block_rows = min(threshold, max(_MIN_BLOCK_ROWS, math.isqrt(max_length)))
        is_long = key_hash.isin(long_keys)
        return replace(
            sized_series, long_keys=long_keys, is_long=is_long, block_rows=block_rows
        )

    def paired(self, key: str, other_key: str, order: Sequence[str]) -> "Series":
        """Return a `Series` of pairs, each merging the series identified by `key` and `other_key`."""
        pairs = replace(self, keys=[*self.keys, other_key], order=order, lengths=None)
        if self.is_long is None:
            return pairs
        other_hash = _key_hash(
            [other_key if name == key else name for name in self.keys]
        )
        return replace(pairs, is_long=self.is_long | other_hash.isin(self.long_keys))

    def sized(self, n_rows: int) -> "Series":
        """Return a copy with `n_rows` as its estimated total row count."""
        return replace(self, n_rows=n_rows)

    def folded(self, unfold: Callable[[DataFrame], DataFrame]) -> "Series":
        """Return a copy for short series that `arrange` shuffles compactly, then expands with `unfold`."""
        return replace(self, unfold=unfold)

    def within(self, *keys: str) -> "Series":
        """Return a copy with additional partition keys, which cannot make any series longer."""
        return replace(self, keys=[*self.keys, *keys])

    def then_by(self, *order: str) -> "Series":
        """Return a copy with additional sort columns to break ties."""
        return replace(self, order=[*self.order, *order])

    @property
    def block_window(self) -> WindowSpec:
        """The window over arranged rows, covering a whole short series or one block of a long one."""
        block_keys = [] if self.is_long is None else [_BLOCK]
        return Window.partitionBy(*self.keys, *block_keys).orderBy(*self.order)

    def arrange(
        self, df: DataFrame, thin_long: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Repartition for any number of `scan` calls, first applying `thin_long` to long series."""
        if self.is_long is None:
            # Without this, a window would reuse a coarser partitioning left by an earlier join.
            df = self._deal(df, self.keys) if self.keys else df
            return self.unfold(df) if self.unfold else df
        long_rows = thin_long(df.where(self.is_long))
        sorted_rows = range_partition_and_sort(
            long_rows, self.n_rows, *self.keys, *self.order
        )
        # Range boundaries are sampled, so materialize the row IDs to keep them stable.
        numbered = materialize(
            sorted_rows.withColumn(_ROW, monotonically_increasing_id())
        )
        blocks = numbered.withColumn(_BLOCK, floor_div(col(_ROW), self.block_rows))
        short_rows = df.where(~self.is_long).withColumn(
            _BLOCK, lit(_UNSPLIT).cast("bigint")
        )
        return self._deal(
            short_rows.unionByName(blocks, allowMissingColumns=True),
            [*self.keys, _BLOCK],
        )

    def arrange_grouped(
        self, df: DataFrame, *aggregates: Column, small_groups: bool = False
    ) -> DataFrame:
        """Aggregate by the key and sort columns and arrange the result, in one shuffle if unskewed.

        Set `small_groups` only if no group has many rows. Map-side aggregation would then buffer a
        task's whole input for no benefit, so the rows are repartitioned first.
        """
        if self.is_long is None:
            return self.arrange(df).groupBy(*self.keys, *self.order).agg(*aggregates)
        if small_groups:
            df = self._deal(df, [*self.keys, *self.order])
        return self.arrange(df.groupBy(*self.keys, *self.order).agg(*aggregates))

    def spread(self, df: DataFrame, *extra_keys: str) -> DataFrame:
        """Repartition for grouping by the series keys and `extra_keys`, keeping task size bounded.

        Small inputs are returned unchanged and rely on the aggregation's own shuffle.
        """
        if estimate_num_partitions(df.sparkSession, self.n_rows) is None:
            return df
        return self._deal(
            df, self.keys if self.is_long is None else [*self.keys, *extra_keys]
        )

    def scan(self, df: DataFrame, **terms: WindowTerm) -> DataFrame:
        """Add or replace one column per term in a single pass. All terms read the input columns."""
        functions = [function for term in terms.values() for function in term.functions]
        functions_by_name = {
            f"_result_{index}": function for index, function in enumerate(functions)
        }
        # Store results in columns first, or Spark would recompute them for each use in a formula.
        window = self.block_window
        scanned = df.withColumns(
            {
                name: function.in_block(window)
                for name, function in functions_by_name.items()
            }
        )
        if self.is_long is not None:
            carry_functions = {
                f"{name}_carried": function
                for name, function in functions_by_name.items()
            }
            combined = {
                name: function.combine(col(name), col(carry_name))
                for (name, function), carry_name in zip(
                    functions_by_name.items(), carry_functions
                )
            }
            scanned = scanned.join(
                self._carries(df, carry_functions), [*self.keys, _BLOCK], "left"
            )
            scanned = scanned.withColumns(combined).drop(*carry_functions)
        results = map(col, functions_by_name)
        columns = {name: term.evaluate(results) for name, term in terms.items()}
        return scanned.withColumns(columns).drop(*functions_by_name)

    def surroundings(
        self, df: DataFrame, output_column: str, column: str, reach: int
    ) -> DataFrame:
        """Add an array of `column` values from the current row and `reach` rows on either side.

        `column` must not contain nulls. Positions beyond either end of the series are null.
        """
        offsets = range(-reach, reach + 1)
        if self.is_long is None:
            window = self.block_window
            shifted = [
                lead(column, step).over(window) if step else column for step in offsets
            ]
            return df.withColumn(output_column, array(*shifted))
        # Blocks may be shorter than `reach`, so shift values by one row per pass.
        offset_columns = {
            step: f"_at_{step + reach}" if step else column for step in offsets
        }
        for step in range(1, reach + 1):
            lag_term = previous_non_null(col(offset_columns[1 - step]))
            lead_term = next_non_null(col(offset_columns[step - 1]))
            df = self.scan(
                df, **{offset_columns[-step]: lag_term, offset_columns[step]: lead_term}
            )
        return df.withColumn(output_column, array(*offset_columns.values())).drop(
            *set(offset_columns.values()) - {column}
        )

    def with_totals(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        """Add aggregates over each row's entire series. Does not require calling `arrange` first."""
        if self.is_long is None:
            series_window = Window.partitionBy(*self.keys)
            return df.withColumns(
                {name: expr.over(series_window) for name, expr in aggregates.items()}
            )
        df = materialize(df)
        agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
        return join_large(df, df.groupBy(*self.keys).agg(*agg_exprs), list(self.keys))

    def _deal(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Hash-partition by `keys`, with a partition count based on the estimated row count."""
        num_partitions = estimate_num_partitions(df.sparkSession, self.n_rows)
        return (
            df.repartition(num_partitions, *keys)
            if num_partitions
            else df.repartition(*keys)
        )

    def _carries(
        self, df: DataFrame, functions: dict[str, _WindowFunction]
    ) -> DataFrame:
        """Return one row per block of a long series, with each function's cross-block state."""
        cross_block_window = Window.partitionBy(*self.keys).orderBy(_BLOCK)
        summaries = []
        carry_exprs = {}
        for name, function in functions.items():
            summaries.append(function.block_summary(col(_ROW)).alias(name))
            carry_exprs[name] = function.from_other_blocks(
                col(name), cross_block_window
            )
        long_rows = df.where(col(_BLOCK) != _UNSPLIT)
        return materialize(
            long_rows.groupBy(*self.keys, _BLOCK)
            .agg(*summaries)
            .withColumns(carry_exprs)
        )
