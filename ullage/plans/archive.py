"""Maintain the clean sample table and build per-tank views of the archive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from ullage.functions.times import utc_date
from ullage.functions.values import to_number
from ullage.operators.alignment import signals_side_by_side
from ullage.operators.keyed import join_large, last_per_key, join_lookup
from ullage.operators.master_data import get_tank_tags
from ullage.operators.quality import (
    clean_samples,
    filter_good_quality,
    mask_bad_quality,
)
from ullage.plans.responses import parse_distinct_responses
from ullage.signals import SIGNAL_COLUMNS
from ullage.sources import payloads
from ullage.sources.tables import Tables
from ullage.storage import files
from ullage.storage.partitioned import PartitionedTable, collect_distinct_values
from ullage.storage.scratch import materialize, resolve_output_folder, store

_CLEAN_SCHEMA = """
    tag string, ts timestamp, sample_id bigint, raw_value string, number double, data_date date"""
_CLEAN_KEY = ["ts", "tag", "data_date"]


class CleanSampleTable:
    """Table of clean samples, one per tag and second, partitioned by date and tag bucket."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._table = PartitionedTable(spark, path, _CLEAN_SCHEMA, bucket_by="tag")
        self._built_marker = f"{path}/_BUILT"

    @property
    def is_built(self) -> bool:
        """Whether the initial full load has completed."""
        return files.exists(self._spark, self._built_marker)

    def build(self, samples: DataFrame) -> None:
        """Clean the raw samples and overwrite the date partitions they cover."""
        self._table.recover()
        self._table.overwrite(
            clean_samples(samples).withColumn("data_date", utc_date("ts"))
        )
        files.write_marker(self._spark, self._built_marker)

    def read(self) -> DataFrame:
        """Read all samples. Rows merged from a response have a null `sample_id`."""
        return self._table.read()

    def merge(self, updates: DataFrame) -> DataFrame:
        """Upsert values by `tag` and `ts`; return the rows that changed, with their `outcome`."""
        self._table.recover()
        source = materialize(updates.withColumn("data_date", utc_date("ts")))
        target = self._table.read(collect_distinct_values(source, "data_date")).select(
            *_CLEAN_KEY, struct("raw_value").alias("stored")
        )
        outcome = when(col("stored").isNull(), "inserted").when(
            ~col("raw_value").eqNullSafe(col("stored.raw_value")), "updated"
        )
        compared = join_large(source, target, _CLEAN_KEY, "left").withColumn(
            "outcome", outcome
        )
        changes = materialize(compared.where(col("outcome").isNotNull()).drop("stored"))
        upserts = changes.drop("outcome").withColumns(
            {"sample_id": lit(None).cast("bigint"), "number": to_number("raw_value")}
        )
        self._table.replace(upserts, changes.select(*_CLEAN_KEY))
        return changes


def clean_raw_samples(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build `clean_samples`: the first good sample per tag and second, with its numeric value."""
    table = CleanSampleTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/clean_samples"
    )
    table.build(Tables(spark, data_dir).samples)
    return table.read().drop("data_date")


def merge_payloads_into_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Upsert fetched raw samples into `clean_samples` and return every row with its merge outcome.

    The table is first built from the archive if needed. Only date partitions with changes are
    rewritten. Failed responses are excluded and written to `quarantined_responses`.
    If `since` is set, responses for earlier dates are skipped.
    """
    tables = Tables(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir)
    table = CleanSampleTable(spark, f"{output_path}/clean_samples")
    if not table.is_built:
        table.build(tables.samples)

    raw_mode_payloads = tables.payloads_since(since).where(
        payloads.in_mode(*payloads.RAW_MODES)
    )
    responses = materialize(parse_distinct_responses(raw_mode_payloads))
    store(payloads.failed_responses(responses), f"{output_path}/quarantined_responses")
    valid_responses = responses.where(~payloads.has_failed())
    fetched = filter_good_quality(
        payloads.flatten_samples(valid_responses, "tag", "response_id")
    )
    latest_samples = last_per_key(
        fetched, ["ts", "tag"], payloads.sample_precedence_order()
    )
    changes = table.merge(latest_samples.select("tag", "ts", "raw_value"))

    merged = table.read().join(changes.drop("raw_value"), _CLEAN_KEY, "left")
    outcome = coalesce("outcome", lit("unchanged")).alias("outcome")
    return merged.select("tag", "ts", "raw_value", outcome)


def label_samples_by_tank(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map each sample's tag to its tank and signal, masking bad-quality values.

    Samples whose tag is not registered to any tank are written to `unlabelled_samples`.
    """
    tables = Tables(spark, data_dir)
    samples = tables.samples
    tags = get_tank_tags(tables.registry)
    unlabelled = join_lookup(samples, tags.select("tag"), "tag", "left_anti")
    store(unlabelled, f"{resolve_output_folder(spark, output_dir)}/unlabelled_samples")
    labelled = join_lookup(mask_bad_quality(samples), tags, "tag")
    return labelled.select("sample_id", "tank", "signal", "ts", "raw_value", "quality")


def align_signals_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each tank's six clean signals into columns by timestamp, without filling gaps.

    A tank has a row for each second in which any of its tags has a good sample. This shows the
    actual sensor samples, whereas the two-minute readings show only held values.
    """
    tables = Tables(spark, data_dir)
    samples = join_lookup(
        clean_samples(tables.samples), get_tank_tags(tables.registry), "tag"
    )
    aligned = signals_side_by_side(samples, ["ts", "tank"])
    return aligned.select("tank", "ts", *SIGNAL_COLUMNS.values())
