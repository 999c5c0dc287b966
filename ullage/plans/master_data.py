"""Load and validate the manually maintained master data sheets."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    trim,
    when,
)

from ullage.functions.values import sum_where
from ullage.operators import master_data
from ullage.operators.components import find_connected_components
from ullage.operators.keyed import join_large, join_lookup
from ullage.operators.pumps import shared_pump_value
from ullage.operators.quality import mask_non_finite
from ullage.sources import sheets
from ullage.sources.tables import Tables
from ullage.storage.scratch import resolve_output_folder, store


def _load_sheet(
    df: DataFrame, headers: Mapping[str, str], output_path: str, name: str
) -> DataFrame:
    """Snapshot the sheet to CSV, read it back and record the ignored lines."""
    sheets.write_sheet(df, f"{output_path}/{name}_sheet", headers)
    sheet = sheets.read_sheet(df.sparkSession, f"{output_path}/{name}_sheet", headers)
    store(master_data.find_ignored_lines(sheet), f"{output_path}/{name}_ignored_lines")
    return sheet


def load_tag_registry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the registry as one row per tank and signal, with its tag and historian lookup name.

    Writes `registry_sheet` as CSV, and ignored lines with a reason to `registry_ignored_lines`.
    """
    raw_registry = Tables(spark, data_dir).registry
    output_path = resolve_output_folder(spark, output_dir)
    registry = _load_sheet(
        raw_registry, sheets.REGISTRY_HEADERS, output_path, "registry"
    )
    return master_data.unpivot_registry(registry).select(
        "tank",
        "signal",
        "line_no",
        "tag",
        master_data.to_historian_name("tag").alias("lookup_tag"),
    )


def load_tank_config(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the configured tanks with their position, extra pumps and fixed factor.

    Writes `config_sheet` as CSV, and ignored lines with a reason to `config_ignored_lines`.
    """
    tables = Tables(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir)
    config = _load_sheet(tables.config, sheets.CONFIG_HEADERS, output_path, "config")
    tanks = master_data.number_tanks(config).join(tables.factors, "tank", "left")
    extra_pumps = master_data.split_extra_pumps().alias("extra_pumps")
    return tanks.select("tank", "tank_position", extra_pumps, "factor")


def _apply_validation_rules(
    sources: Mapping[str, DataFrame], rules: Mapping[str, Column]
) -> DataFrame:
    """Count each name's occurrences per single-column source and apply the rules to the counts."""
    labelled = [
        names.toDF("name").withColumn("source", lit(source))
        for source, names in sources.items()
    ]
    counts = (
        reduce(DataFrame.union, labelled)
        .where(col("name").isNotNull())
        .groupBy("name")
        .agg(*[count_if(col("source") == source).alias(source) for source in sources])
    )
    findings = array(
        *[when(condition, finding) for finding, condition in rules.items()]
    )
    return counts.select(explode(array_compact(findings)).alias("finding"), "name")


def audit_master_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find master data inconsistencies that would drop tanks or tags from the nightly run.

    Each row has a `finding` and the `name` of the affected tank, pump or tag. The checks cover
    duplicate lines, tanks in only one sheet, empty cells, unknown pumps, unused factors, and tags
    that are shared, have no samples or are unregistered.
    """
    tables = Tables(spark, data_dir)
    registry = tables.registry
    config = tables.config
    tag_mappings = master_data.unpivot_registry(registry)
    registry_count = col("registry")
    config_count = col("config")
    tank_findings = _apply_validation_rules(
        {
            "registry": registry.select("tank"),
            "config": config.select("tank"),
            "factors": tables.factors.select("tank"),
            "empty_cells": tag_mappings.where(col("tag").isNull()).select("tank"),
            "pump_lists": master_data.pump_links(config).select("pump_tank"),
        },
        {
            "repeated_in_registry": registry_count > 1,
            "repeated_in_config": config_count > 1,
            "not_registered": (config_count > 0) & (registry_count == 0),
            "not_configured": (registry_count > 0) & (config_count == 0),
            "unused_factor": (col("factors") > 0) & (config_count == 0),
            "missing_tag": col("empty_cells") > 0,
            "unknown_pump": (col("pump_lists") > 0) & (registry_count == 0),
        },
    )
    tag_findings = _apply_validation_rules(
        {
            "registry": tag_mappings.select("tag"),
            "archive": tables.samples.select("tag"),
        },
        {
            "shared_tag": registry_count > 1,
            "silent_tag": col("archive") == 0,
            "unregistered_tag": registry_count == 0,
        },
    )
    return tank_findings.union(tag_findings)


def extra_pump_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tank readings at which each listed extra pump had a value, and at which it ran.

    An entry with no matches is misspelt or on a different time grid. An entry that never runs can
    be removed.
    """
    tables = Tables(spark, data_dir)
    links = master_data.pump_links(tables.config)
    is_running = col("pump") == 1
    grouped = mask_non_finite(tables.readings).groupBy("tank", "ts")
    pump_values = grouped.agg(shared_pump_value()).withColumnRenamed(
        "tank", "pump_tank"
    )
    counts = join_lookup(grouped.count(), links, "tank")
    usage = (
        join_large(counts, pump_values, ["pump_tank", "ts"], "left")
        .groupBy(*links.columns)
        .agg(
            F.sum("count").alias("n_readings"),
            sum_where(col("pump").isNotNull(), "count").alias("n_matched"),
            sum_where(is_running, "count").alias("n_running"),
            F.max(when(is_running, col("ts"))).alias("last_running_at"),
        )
    )
    return links.join(usage, links.columns, "left").fillna(0)


def find_pump_sharing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of tanks connected by shared pumps, which must be rerun or shut down together.

    Groups are the connected components of the undirected pump links. Returns one row per configured
    tank or listed pump, with the size of its group and the smallest name in it.
    """
    config = Tables(spark, data_dir).config
    links = master_data.pump_links(config).where(trim("pump_tank") != "")
    tanks = config.select("tank", lit(True)).where(col("tank").isNotNull())
    nodes = (
        tanks.union(links.select("pump_tank", lit(False)))
        .toDF("node", "is_configured")
        .groupBy("node")
        .agg(F.max("is_configured").alias("is_configured"))
    )
    roots = find_connected_components(links, "tank", "pump_tank")
    members = nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    return join_lookup(members, roots.groupBy("root").count(), "root", "left").select(
        col("node").alias("name"),
        col("root").alias("group_name"),
        (coalesce("count", lit(0)) + 1).alias("group_size"),
        "is_configured",
    )
