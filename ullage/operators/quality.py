"""Data quality rules for samples, and parsing and validation of raw text as numeric readings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    exists,
    greatest,
    inline,
    isnotnull,
    lag,
    lit,
    min_by,
    struct,
    transform,
    unix_seconds,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType

from ullage.functions.times import whole_second
from ullage.functions.values import finite, is_bad_text, to_number
from ullage.operators.keyed import first_per_key, join_lookup
from ullage.operators.master_data import deduplicate_tanks
from ullage.operators.series import Series
from ullage.signals import BAD_QUALITY, GOOD_QUALITY, NUMERIC_COLUMNS

SAMPLE_ORDER = ("ts", "sample_id")
TAG_SERIES = Series(("tag",), ("ts",))
BAD_TEXT_COLUMNS = {signal: f"bad_{signal}" for signal in NUMERIC_COLUMNS}


def filter_good_quality(samples: DataFrame) -> DataFrame:
    """Keep the samples that the historian flags as good quality."""
    return samples.where(col("quality") == GOOD_QUALITY)


def masked_value(raw_value: Column, quality: Column) -> Column:
    """Return the value, or null if its quality is bad. Uncertain and unknown qualities pass."""
    return when(~quality.eqNullSafe(BAD_QUALITY), raw_value)


def mask_bad_quality(samples: DataFrame) -> DataFrame:
    """Set bad-quality values to null but keep their rows, so that they show up as gaps."""
    return samples.withColumn(
        "raw_value", masked_value(col("raw_value"), col("quality"))
    )


def first_per_second(samples: DataFrame) -> DataFrame:
    """Deduplicate to the first sample per tag and second, leaving its timestamp unchanged."""
    with_second = samples.withColumn("_second", unix_seconds("ts"))
    return first_per_key(with_second, ["_second", "tag"], SAMPLE_ORDER).drop("_second")


def clean_samples(samples: DataFrame) -> DataFrame:
    """Keep each tag's first good sample per second, truncate `ts` to seconds, and parse `number`."""
    good_samples = filter_good_quality(samples).select(
        "tag", "ts", "sample_id", "raw_value"
    )
    return first_per_second(good_samples).withColumns(
        {"ts": whole_second("ts"), "number": to_number("raw_value")}
    )


def select_numeric_samples(cleaned: DataFrame) -> DataFrame:
    """Keep the cleaned samples with a numeric value, dropping `sample_id` and `raw_value`."""
    return cleaned.where(col("number").isNotNull()).drop("sample_id", "raw_value")


def get_clean_numeric_samples(samples: DataFrame) -> DataFrame:
    """Clean the samples and return `tag`, `ts` and `number` for those with a numeric value."""
    return select_numeric_samples(clean_samples(samples))


def prepare_clean_series(samples: DataFrame) -> tuple[DataFrame, Series]:
    """Return the same rows as `clean_samples`, arranged by tag, along with their `Series`.

    Deduplication reuses the shuffle and sort that later window functions need anyway. Only skewed
    tags are deduplicated beforehand.
    """
    good_samples = filter_good_quality(samples).select(
        "tag", "ts", "sample_id", "raw_value"
    )
    series = TAG_SERIES.measured_on(good_samples)
    tiebreakers = ["_exact_ts", "sample_id"]
    arranged = series.arrange(
        good_samples.withColumns({"_exact_ts": col("ts"), "ts": whole_second("ts")}),
        thin_long=lambda skewed_samples: first_per_key(
            skewed_samples, ["ts", "tag"], tiebreakers
        ),
    )
    previous_ts = lag("ts").over(series.then_by(*tiebreakers).block_window)
    deduplicated = arranged.withColumn(
        "_repeats", previous_ts.eqNullSafe(col("ts"))
    ).where(~col("_repeats"))
    return (
        deduplicated.drop("_exact_ts", "_repeats").withColumn(
            "number", to_number("raw_value")
        ),
        series,
    )


def get_good_numeric_samples(samples: DataFrame) -> DataFrame:
    """Return all good-quality numeric samples, including duplicates, with the value as `number`."""
    parsed = filter_good_quality(samples).withColumn("number", to_number("raw_value"))
    return parsed.where(col("number").isNotNull())


def mask_non_finite(readings: DataFrame) -> DataFrame:
    """Replace NaN and infinite signal values in numeric readings with null."""
    return readings.withColumns(
        {column: finite(column) for column in NUMERIC_COLUMNS.values()}
    )


def _bad_text(text: Column, number: Column) -> Column:
    return when(is_bad_text(text, number), text)


def cast_measures(readings: DataFrame) -> DataFrame:
    """Cast string signal columns to numbers. A missing `discharge` column is added as null.

    Text that is neither a number nor a missing value also becomes null and is kept in `bad_<signal>`.
    For an array signal, `bad_<signal>` is also an array, or null if no element is unparseable.
    """
    if "discharge" not in readings.columns:
        readings = readings.withColumn("discharge", lit(None).cast("string"))
    parse_exprs = {}
    bad_text_exprs = {}
    for signal, column in NUMERIC_COLUMNS.items():
        text_column = BAD_TEXT_COLUMNS[signal]
        if isinstance(readings.schema[column].dataType, ArrayType):
            parse_exprs[column] = transform(column, to_number)
            bad_values = zip_with(text_column, column, _bad_text)
            bad_text_exprs[text_column] = when(
                exists(bad_values, isnotnull), bad_values
            )
        else:
            parse_exprs[column] = to_number(column)
            bad_text_exprs[text_column] = _bad_text(col(text_column), col(column))
        parse_exprs[text_column] = col(column)
    return readings.withColumns(parse_exprs).withColumns(bad_text_exprs)


def find_unreadable_signals(
    readings: DataFrame, config: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Find signals in cast readings whose unparseable text invalidates a configured tank's series.

    Returns one row per series and signal (`reason`), with the count of bad readings and the first
    occurrence. The pump of a tank with extra pumps is exempt, because it is treated as off.
    """
    bad_text_structs = [
        struct(lit(signal).alias("reason"), col(column).alias("text"))
        for signal, column in BAD_TEXT_COLUMNS.items()
    ]
    parse_errors = (
        readings.where(has_bad_text())
        .select(*keys, "ts", "reading_id", inline(array(*bad_text_structs)))
        .where(col("text").isNotNull())
        .groupBy(*keys, "reason")
        .agg(
            count("*").alias("n_bad"),
            F.min("ts").alias("first_ts"),
            min_by("text", struct("ts", "reading_id")).alias("first_value"),
        )
    )
    is_exempt = (col("reason") == "pump") & col("extra_pumps").isNotNull()
    return (
        join_lookup(parse_errors, deduplicate_tanks(config), "tank")
        .where(~is_exempt)
        .select(*parse_errors.columns)
    )


def has_bad_text() -> Column:
    """Return whether any signal of a cast reading contained unparseable text."""
    return greatest(*map(isnotnull, BAD_TEXT_COLUMNS.values()))
