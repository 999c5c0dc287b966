"""Streaming updates to the table of each tank's latest signal values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod, struct

from ullage.functions.values import is_missing
from ullage.operators.keyed import last_per_key, join_lookup
from ullage.operators.master_data import get_tank_tags
from ullage.operators.quality import SAMPLE_ORDER, filter_good_quality
from ullage.sources.tables import Tables
from ullage.storage.partitioned import PartitionedTable
from ullage.storage.scratch import resolve_output_folder
from ullage.streaming.runner import Schedule, run_stream

_STATE_SCHEMA = "tank string, signal string, ts timestamp, sample_id bigint, raw_value string, shard int"
# The table has no date to partition by, so tanks are hashed into shards that are rewritten independently.
_NUM_SHARDS = 16


def _get_latest_states(states: DataFrame) -> DataFrame:
    return last_per_key(states, ["shard", "tank", "signal"], SAMPLE_ORDER)


def stream_tank_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Maintain `tank_state`: the latest good-quality value per tank and signal, by event time.

    Streaming state is bounded to one sample per tag, regardless of how long the query runs.
    """
    tables = Tables(spark, data_dir)
    path = f"{resolve_output_folder(spark, output_dir)}/tank_state"
    state_table = PartitionedTable(spark, path, _STATE_SCHEMA, partition="shard")

    def process_batch(updated_tags: DataFrame, batch_id: int) -> None:
        tank_tags = get_tank_tags(Tables(spark, data_dir).registry)
        signals = join_lookup(updated_tags, tank_tags, "tag").drop("tag")
        state_table.upsert(
            signals.withColumn("shard", pmod(F.hash("tank"), _NUM_SHARDS)),
            _get_latest_states,
        )

    good_samples = filter_good_quality(
        tables.stream("tag_samples", schedule.files_per_batch)
    )
    latest_sample = F.max(struct(*SAMPLE_ORDER, "raw_value")).alias("newest")
    latest_per_tag = (
        good_samples.where(~is_missing("raw_value")).groupBy("tag").agg(latest_sample)
    )
    run_stream(
        latest_per_tag.select("tag", "newest.*"),
        process_batch,
        state_table.path,
        schedule,
    )
    return state_table.read().drop("shard")
