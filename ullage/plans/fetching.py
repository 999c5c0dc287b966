"""Plan historian requests and reconcile the responses against the archive."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from ullage import defaults
from ullage.functions.times import DAY, SECOND, to_micros, midnight
from ullage.functions.values import is_missing, to_number
from ullage.operators.master_data import to_historian_name, get_tank_tags
from ullage.operators.quality import masked_value
from ullage.operators.resampling import resample_at
from ullage.plans.responses import parse_latest_held_responses
from ullage.signals import READING_INTERVAL_MS
from ullage.sources import payloads
from ullage.sources.tables import Tables
from ullage.storage.scratch import materialize


def _format_request_time(timestamp: datetime) -> Column:
    return lit(timestamp.isoformat(timespec="milliseconds").replace("+00:00", "Z"))


def plan_historian_fetches(
    spark: SparkSession, data_dir: str, run_date: date = defaults.LAST_RUN_DATE
) -> DataFrame:
    """List the historian requests for a nightly run and flag those still pending.

    Returns one request per registered tag, even if several tanks share it, with the name, time
    range and interval in the historian's format. A request `is_due` until a valid response has
    landed. `n_tanks` is the number of tanks that would be skipped that day without it.
    """
    tables = Tables(spark, data_dir)
    data_date = run_date - DAY
    n_tanks = count_distinct("tank").alias("n_tanks")
    required_tags = get_tank_tags(tables.registry).groupBy("tag").agg(n_tanks)
    responses = parse_latest_held_responses(
        tables.payloads.where(col("data_date") == data_date)
    )
    return required_tags.join(responses.select("tag", "status"), "tag", "left").select(
        "tag",
        to_historian_name("tag").alias("lookup_tag"),
        lit(payloads.HELD_MODE).alias("retrieval_mode"),
        lit(READING_INTERVAL_MS).alias("interval_ms"),
        _format_request_time(midnight(data_date)).alias("start_time"),
        _format_request_time(midnight(run_date) - SECOND).alias("end_time"),
        "n_tanks",
        coalesce("status", lit("no_response")).alias("last_status"),
        (col("status").isNull() | payloads.has_failed()).alias("is_due"),
    )


def reconcile_held_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the historian's held values with values resampled from the archive.

    Reports can be built from either source and only match if the sources do. Returns one row per
    tag and day with a valid response. Values match if they are equal as numbers or strings, or are
    both missing. Consecutive mismatches from a given time onward indicate missing archive samples.
    """
    tables = Tables(spark, data_dir)
    valid_responses = materialize(
        parse_latest_held_responses(tables.payloads).where(col("status") == "ok")
    )
    fetched_samples = payloads.flatten_samples(
        valid_responses, "tag", "data_date"
    ).select(
        "tag",
        "ts",
        struct("data_date", "seq").alias("place"),
        masked_value(col("raw_value"), col("quality")).alias("fetched"),
    )
    spans = fetched_samples.groupBy("tag").agg(
        count("*").alias("n_probes"),
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
    )
    spans = spans.withColumns(
        {"tick": lit(to_micros(SECOND)), "is_interpolated": lit(False)}
    )
    resampled = resample_at(
        fetched_samples, tables.samples, materialize(spans), tie="place"
    )

    fetched_value = col("fetched")
    archived_value = col("raw_value")
    is_match = (
        fetched_value.eqNullSafe(archived_value)
        | (is_missing(fetched_value) & is_missing(archived_value))
        | coalesce(to_number(fetched_value) == to_number(archived_value), lit(False))
    )
    return resampled.groupBy("tag", "place.data_date").agg(
        count("*").alias("n_points"),
        count_if(~is_match).alias("n_mismatches"),
        F.min(when(~is_match, col("ts"))).alias("first_mismatch_at"),
        F.max(when(~is_match, col("ts"))).alias("last_mismatch_at"),
    )
