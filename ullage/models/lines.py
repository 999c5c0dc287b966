"""Least-squares regressions between signals. Each takes one aggregation, at any group size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    greatest,
    lit,
    regr_intercept,
    regr_slope,
    regr_sxy,
    regr_syy,
    sqrt,
)

from ullage.functions.values import is_valid_level
from ullage.operators.quality import mask_non_finite
from ullage.sources.tables import Tables

MIN_READINGS = 30
STANDARD_TEMPERATURE = 20


def fit_linear_regressions(
    df: DataFrame, keys: Sequence[str], x: str, y: str, *extra_aggs: Column
) -> DataFrame:
    """Regress `y` on `x` per key, returning `n_readings`, `slope`, `intercept` and `rmse`.

    Rows with a null key, `x` or `y` are dropped, as are groups with too few rows or a constant `x`.
    """
    squared_error = regr_syy(y, x) - regr_slope(y, x) * regr_sxy(y, x)
    return (
        df.dropna(subset=[*keys, x, y])
        .groupBy(*keys)
        .agg(
            count("*").alias("n_readings"),
            regr_slope(y, x).alias("slope"),
            regr_intercept(y, x).alias("intercept"),
            sqrt(greatest(squared_error, lit(0.0)) / count("*")).alias("rmse"),
            (F.min(x) < F.max(x)).alias("x_varies"),
            *extra_aggs,
        )
        .where(col("x_varies") & (col("n_readings") >= MIN_READINGS))
        .drop("x_varies")
    )


def _readings_by_material(tables: Tables) -> DataFrame:
    return mask_non_finite(tables.readings).withColumnRenamed("gcas", "material")


def fit_mass_level_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit mass per level point and heel for each tank and material, and join the current factor.

    The heel is the mass remaining at level 0, which a simple mass-to-level ratio spreads over all
    points. A fit with a low `rmse_kg` can replace the manually maintained factor.
    """
    tables = Tables(spark, data_dir)
    has_positive_level = is_valid_level("level_pct") & (col("level_pct") > 0)
    readings = _readings_by_material(tables).where(has_positive_level)
    regressions = fit_linear_regressions(
        readings, ["tank", "material"], "level_pct", "kilos"
    )
    renames = {"slope": "kg_per_pct", "intercept": "heel_kg", "rmse": "rmse_kg"}
    return regressions.withColumnsRenamed(renames).join(tables.factors, "tank", "left")


def fit_density_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress density on temperature for each material, across all its tanks.

    The fit can estimate density from temperature when a tank's density sensor is missing or broken.
    """
    readings = _readings_by_material(Tables(spark, data_dir))
    n_tanks = count_distinct("tank").alias("n_tanks")
    return fit_linear_regressions(
        readings, ["material"], "temperature", "density", n_tanks
    ).select(
        "material",
        "n_readings",
        "n_tanks",
        col("slope").alias("density_per_degree"),
        (col("intercept") + STANDARD_TEMPERATURE * col("slope")).alias("density_at_20"),
        "rmse",
    )
