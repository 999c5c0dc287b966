"""Compression of level time series for trend charts and long-term storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ullage.functions.times import utc_date
from ullage.operators.keyed import join_lookup
from ullage.operators.master_data import filter_by_tags, get_tank_tags
from ullage.operators.quality import get_clean_numeric_samples
from ullage.operators.thinning import downsample_series
from ullage.sources.tables import Tables


def compress_level_series(
    spark: SparkSession, data_dir: str, tolerance: float = 0.5
) -> DataFrame:
    """Downsample each tank's level series to a piecewise linear approximation.

    Interpolating the retained samples reproduces every dropped one within `tolerance` percentage
    points. Days are downsampled independently, so each retains its first and last sample.
    """
    tables = Tables(spark, data_dir)
    tags = get_tank_tags(tables.registry, "level")
    levels = get_clean_numeric_samples(filter_by_tags(tables.samples, tags)).withColumn(
        "day", utc_date("ts")
    )
    downsampled = downsample_series(levels, ["tag", "day"], "number", tolerance)
    return join_lookup(downsampled, tags, "tag").select(
        "tank", "ts", col("number").alias("level_pct")
    )
