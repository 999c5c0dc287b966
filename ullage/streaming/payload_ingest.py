"""Streaming ingestion of historian responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ullage.functions.times import utc_date
from ullage.operators.keyed import last_per_key
from ullage.operators.quality import mask_bad_quality
from ullage.plans.responses import parse_distinct_responses
from ullage.signals import GOOD_QUALITY
from ullage.sources import payloads
from ullage.sources.tables import SCHEMAS, Tables
from ullage.storage.partitioned import PartitionedTable
from ullage.storage.scratch import materialize, resolve_output_folder
from ullage.streaming.runner import Schedule, run_stream

_SAMPLES_SCHEMA = """
    tag string, retrieval_mode string, ts timestamp, raw_value string, response_id bigint, seq int,
    data_date date"""
_SAMPLE_KEY = ("ts", "tag", "retrieval_mode", "data_date")
_QUARANTINE_SCHEMA = f"{SCHEMAS['sample_payloads']}, status string"


def _extract_usable_samples(responses: DataFrame) -> DataFrame:
    """Extract all held-mode samples, masking bad values, and only good-quality samples in other modes."""
    successful_responses = responses.where(~payloads.has_failed())
    samples = payloads.flatten_samples(
        successful_responses, "tag", "retrieval_mode", "response_id"
    )
    is_usable = payloads.in_mode(payloads.HELD_MODE) | (col("quality") == GOOD_QUALITY)
    masked_samples = mask_bad_quality(samples.where(is_usable)).drop("quality")
    return masked_samples.withColumn("data_date", utc_date("ts"))


def _get_latest_samples(samples: DataFrame) -> DataFrame:
    return last_per_key(samples, _SAMPLE_KEY, payloads.sample_precedence_order())


def stream_payload_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Upsert samples from incoming responses into `fetched_samples`; retries replace stored values.

    New samples are appended, so existing samples are rewritten only on a retry. Failed responses
    leave the samples unchanged and are quarantined in `failed_responses`.
    """
    output_path = resolve_output_folder(spark, output_dir)
    samples_table = PartitionedTable(
        spark, f"{output_path}/fetched_samples", _SAMPLES_SCHEMA, bucket_by="tag"
    )
    quarantine_table = PartitionedTable(
        spark, f"{output_path}/failed_responses", _QUARANTINE_SCHEMA
    )

    def process_batch(raw_responses: DataFrame, batch_id: int) -> None:
        responses = materialize(parse_distinct_responses(raw_responses))
        quarantine_table.upsert(
            payloads.failed_responses(responses), key=["response_id"]
        )
        samples_table.upsert(
            _extract_usable_samples(responses), _get_latest_samples, _SAMPLE_KEY
        )

    stream = Tables(spark, data_dir).stream("sample_payloads", schedule.files_per_batch)
    run_stream(stream, process_batch, samples_table.path, schedule)
    return samples_table.read().drop("seq", "data_date")
