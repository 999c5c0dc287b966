"""Single-pass profiling of the full sample archive, for alarm limits and capacity planning."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    unix_seconds,
    xxhash64,
)

from ullage.functions.times import utc_date
from ullage.operators.keyed import join_large
from ullage.operators.quality import filter_good_quality, get_good_numeric_samples
from ullage.sources.tables import Tables

QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
# The relative rank error of each quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# A theta sketch retains 2 ** 14 hashes: exact below that cardinality, 0.8% standard error above.
_SKETCH_BITS = 14


def approx_tag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of each tag's good-quality numeric samples using mergeable summaries.

    Alarm limits are best set just outside `p01` and `p99`. Each estimate is an observed value
    with a relative rank error of at most 0.1%. Count, minimum and maximum are exact.
    """
    estimates = percentile_approx(
        "number", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        get_good_numeric_samples(Tables(spark, data_dir).samples)
        .groupBy("tag")
        .agg(
            count("*").alias("n_samples"),
            F.min("number").alias("number_min"),
            F.max("number").alias("number_max"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def approx_active_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct tags and (tag, second) pairs in good-quality samples, daily and overall.

    The pair count is the row count of a deduplicated archive, so it can be used to size storage.
    The 'all' period merges the daily sketches, which avoids a second pass.
    """

    def estimate_distinct(sketch_col: str) -> Column:
        # The union retains exactly the smallest hashes, so the result is independent of row order.
        return theta_sketch_estimate(theta_union_agg(sketch_col, _SKETCH_BITS))

    point_hash = xxhash64("tag", unix_seconds("ts"))
    daily_sketches = (
        filter_good_quality(Tables(spark, data_dir).samples)
        .groupBy(utc_date("ts").alias("data_date"))
        .agg(
            count("*").alias("n_samples"),
            theta_sketch_agg(xxhash64("tag"), _SKETCH_BITS).alias("tags"),
            theta_sketch_agg(point_hash, _SKETCH_BITS).alias("points"),
        )
    )
    periods = explode(array(col("data_date").cast("string"), lit("all")))
    return (
        daily_sketches.withColumn("period", periods)
        .groupBy("period")
        .agg(
            F.sum("n_samples").alias("n_samples"),
            estimate_distinct("tags").alias("approx_tags"),
            estimate_distinct("points").alias("approx_points"),
        )
    )


def approx_chatty_tags(
    spark: SparkSession, data_dir: str, min_percent: float = 1
) -> DataFrame:
    """Find tags with at least `min_percent` of a day's samples, as candidates for throttling.

    Despite the name, counts are exact: tasks pre-aggregate by tag and day before the shuffle.
    """
    samples = Tables(spark, data_dir).samples.select(
        utc_date("ts").alias("data_date"), "tag"
    )
    tag_counts = samples.groupBy("data_date", "tag").agg(
        count("*").alias("approx_samples")
    )
    daily_totals = tag_counts.groupBy("data_date").agg(
        F.sum("approx_samples").alias("day_samples")
    )
    is_heavy_hitter = 100 * col("approx_samples") >= min_percent * col("day_samples")
    return join_large(tag_counts, daily_totals, "data_date").where(is_heavy_hitter)
