"""Jobs that process ingested historian responses."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, lit, lower

from ullage.operators.alignment import signals_side_by_side, zip_signals
from ullage.operators.keyed import explode_dates, join_large, last_per_key, join_lookup
from ullage.operators.master_data import get_tank_tags
from ullage.operators.quality import mask_bad_quality
from ullage.signals import GOOD_QUALITY, SIGNAL_COLUMNS
from ullage.sources import payloads
from ullage.sources.tables import Tables
from ullage.storage.partitioned import PartitionedTable, collect_distinct_values
from ullage.storage.scratch import materialize, resolve_output_folder, store

_FAILED_TAGS_SCHEMA = (
    "tank string, signal string, tag string, reason string, data_date date"
)


def parse_distinct_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate responses by `response_id` and parse them."""
    return payloads.parse_responses(responses.dropDuplicates(["response_id"]))


def filter_held_responses(responses: DataFrame) -> DataFrame:
    """Filter to held-mode responses, the only ones used to build readings."""
    return responses.where(payloads.in_mode(payloads.HELD_MODE))


def parse_latest_held_responses(responses: DataFrame) -> DataFrame:
    """Parse the latest held-mode response per tag and day, which supersedes earlier ones."""
    latest = last_per_key(
        filter_held_responses(responses), ["data_date", "tag"], ["response_id"]
    )
    return payloads.parse_responses(latest).select(
        "tag", "data_date", "status", "samples"
    )


def failed_tags(
    responses: DataFrame, registry: DataFrame, data_dates: Iterable[date]
) -> DataFrame:
    """Return the tags with a failed or missing response for each tank-day, with a `reason`."""
    expected = explode_dates(get_tank_tags(registry), "data_date", data_dates)
    joined = join_large(
        expected, responses.drop("samples"), ["tag", "data_date"], "left"
    )
    reason = coalesce("status", lit("no_response")).alias("reason")
    failed = joined.where(col("status").isNull() | payloads.has_failed())
    return failed.select("tank", "signal", "tag", reason, "data_date")


def readings_from_responses(
    tables: Tables, data_dates: list[date], output_path: str
) -> tuple[DataFrame, DataFrame]:
    """Return string-valued readings for fully fetched tank-days, and the skipped tank-days.

    Tags with a failed or missing response are written to `failed_tags` under `output_path`.
    """
    ingested = tables.payloads.where(col("data_date").isin(data_dates))
    responses = materialize(parse_latest_held_responses(ingested))
    failure_table = PartitionedTable(
        tables.spark, f"{output_path}/failed_tags", _FAILED_TAGS_SCHEMA
    )
    failure_table.overwrite(
        failed_tags(responses, tables.registry, data_dates), data_dates
    )
    skipped = failure_table.read(data_dates).select("tank", "data_date")

    complete = join_lookup(responses, get_tank_tags(tables.registry), "tag").join(
        skipped, skipped.columns, "left_anti"
    )
    # Repartition before flattening: shuffling six responses per tank-day is cheaper than
    # shuffling individual samples.
    samples = payloads.flatten_samples(
        complete.repartition("tank", "data_date"), "tank", "data_date", "signal"
    )
    readings = signals_side_by_side(
        mask_bad_quality(samples), ["ts", "tank", "data_date"], ["seq"]
    )
    return (
        readings.select("tank", "data_date", "ts", *SIGNAL_COLUMNS.values()),
        skipped.distinct(),
    )


def decode_sample_payloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the JSON responses into one row per sample, with parsed timestamps.

    Failed responses are written to `quarantined_responses` with their payload.
    """
    responses = materialize(parse_distinct_responses(Tables(spark, data_dir).payloads))
    quarantine_path = (
        f"{resolve_output_folder(spark, output_dir)}/quarantined_responses"
    )
    store(payloads.failed_responses(responses), quarantine_path)
    samples = payloads.flatten_samples(responses, "response_id", "tag")
    return samples.select("response_id", "seq", "tag", "ts", "raw_value", "quality")


def triage_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each response a status and flag whether its tag and day must be refetched.

    A refetch is needed if the latest attempt failed. These requests are written to `refetch`.
    """
    ingested = Tables(spark, data_dir).payloads
    request_key = ["tag", "data_date", "retrieval_mode"]
    latest_ids = (
        ingested.withColumn("retrieval_mode", lower("retrieval_mode"))
        .groupBy(*request_key)
        .agg(F.max("response_id").alias("latest_id"))
    )
    good_samples = F.filter("samples", lambda sample: sample["quality"] == GOOD_QUALITY)
    counts = array_size("samples").alias("n_samples"), array_size(good_samples).alias(
        "n_good"
    )
    responses = parse_distinct_responses(ingested).select(
        "response_id", *request_key, "status", *counts
    )
    is_latest = col("response_id") == col("latest_id")
    triaged = materialize(
        join_large(responses, latest_ids, request_key).select(
            *responses.columns,
            is_latest.alias("is_latest"),
            (is_latest & payloads.has_failed()).alias("refetch"),
        )
    )
    refetch_requests = triaged.where("refetch").select(*request_key, "status")
    store(refetch_requests, f"{resolve_output_folder(spark, output_dir)}/refetch")
    return triaged


def extract_payload_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build tank readings from the responses, skipping tank-days with a failed or missing tag.

    Skipped tank-days are recorded in `failed_tags`, along with the affected tags.
    """
    tables = Tables(spark, data_dir)
    data_dates = collect_distinct_values(
        filter_held_responses(tables.payloads), "data_date"
    )
    readings, _ = readings_from_responses(
        tables, data_dates, resolve_output_folder(spark, output_dir)
    )
    return readings


def align_signals_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zip each tank's fetched series by row position and flag rows with mismatched timestamps.

    Spreadsheets of historian data are usually assembled this way, which silently misaligns values
    when a series is shifted, truncated or reversed. `misaligned` flags the affected rows. The
    reports align samples by timestamp instead.
    """
    tables = Tables(spark, data_dir)
    valid_responses = parse_latest_held_responses(tables.payloads).where(
        col("status") == "ok"
    )
    return zip_signals(
        join_lookup(valid_responses, get_tank_tags(tables.registry), "tag"),
        ["tank", "data_date"],
    )
